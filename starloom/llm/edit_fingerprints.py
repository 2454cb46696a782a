"""Order MinHash: document fingerprints that are sensitive to edit distance.

A text is read as overlapping runs of ``K`` words.  Repeated runs are told
apart by an occurrence number, so the fingerprint sees multisets.  Under each
of ``ORDERS`` random orders the two smallest runs are selected, put back into
the order of the text, and hashed together; the fingerprint lists those
hashes.  The share of equal hashes of two fingerprints estimates how many
runs the texts have in common and in the same order.

The random orders are rotations of one hash order (order b starts at b / ORDERS
of the hash range and wraps around), so one sort of a text's runs serves all.

A word of more than ``LONG_WORD`` characters goes on character by character, so
texts without spaces, such as Chinese prose or packed code, have many runs too.

Everything stays in arrays of 64-bit numbers within the document's row: no
shuffle, no Python.  Defined results for odd input: null is read as empty; a
text without words has the fingerprint of the empty text; a text of fewer than
``K`` words is one run; runs after the 16.7 millionth share one place; equal
texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

K = 3
ORDERS = 64
LONG_WORD = 32
#: The low bits of a number hold a run's position in its text, the rest a hash.
PLACE_BITS = 24
PLACE = (1 << PLACE_BITS) - 1


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _packed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.cast("long"))


def _numbered(runs: Column) -> Column:
    """Sorted runs, hashed again with their occurrence number.  Equal runs
    stand together, so the number is the distance from the first of them."""
    count = F.size(runs)
    hashed = lambda i: F.shiftright(F.get(runs, i), PLACE_BITS)
    firsts = F.filter(F.sequence(F.lit(0), count - 1), lambda i: (i == 0) | (hashed(i) != hashed(i - 1)))

    def group(starts: Column) -> Column:
        return F.flatten(F.transform(starts, lambda start, j: F.transform(
            F.slice(runs, start + 1, F.coalesce(F.get(starts, j + 1), count) - start),
            lambda run, nth: _packed(F.xxhash64(F.shiftright(run, PLACE_BITS), nth), run.bitwiseAND(F.lit(PLACE))))))

    return _let(firsts, group)


def _signature(runs: Column) -> Column:
    """Hash pairs of the two smallest runs from each starting point on.

    A marker with place 0 per starting point is sorted in with the runs, whose
    places start at 1; the runs after the b-th marker (counted from 0) start
    at its index less b.
    """
    starts = F.array(*[F.lit((b << (64 - ORDERS.bit_length() + 1)) - (1 << 63)) for b in range(ORDERS)])
    place = lambda run: run.bitwiseAND(F.lit(PLACE))

    def pairs(both: Column) -> Column:
        def pick(real: Column) -> Column:
            markers = F.filter(F.sequence(F.lit(0), F.size(both) - 1), lambda i: place(F.get(both, i)) == 0)

            def pair(marker: Column, b: Column) -> Column:
                one = F.get(real, (marker - b) % F.size(real))
                two = F.get(real, (marker - b + 1) % F.size(real))
                first, second = F.when(place(one) <= place(two), one).otherwise(two), \
                    F.when(place(one) <= place(two), two).otherwise(one)
                mixed = F.xxhash64(F.shiftright(first, PLACE_BITS), F.shiftright(second, PLACE_BITS))
                return F.lpad(F.lower(F.hex(mixed.bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")

            return F.array_join(F.transform(markers, pair), "")

        return _let(F.filter(both, lambda run: place(run) != 0), pick)

    return _let(F.sort_array(F.concat(runs, starts)), pairs)


def _words(text: Column) -> Column:
    # Characters that Java stores as two halves, such as emoji, look twice as
    # long backwards and must not be cut in the middle.
    each = rf"\s+|(?<=\S{{{LONG_WORD},{2 * LONG_WORD}}})(?![\uDC00-\uDFFF])"
    parts = F.when(text.rlike(rf"\S{{{LONG_WORD + 1}}}"), F.split(text, each)).otherwise(F.split(text, r"\s+"))
    return F.filter(parts, lambda w: w != "")


def fingerprint(text: Column) -> Column:
    """``ORDERS`` hashes of eight hex digits each."""
    words = _words(F.coalesce(text, F.lit("")))

    def runs(w: Column) -> Column:
        last = F.greatest(F.size(w) - K, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: _packed(
            F.xxhash64(*[F.get(w, i + j) for j in range(K)]), F.least(i + 1, F.lit(PLACE))))

    return _let(words, lambda w: _let(F.sort_array(runs(w)), lambda r: _let(_numbered(r), _signature)))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes of two fingerprints, 0 to 1."""
    at = lambda print_, i: F.substring(print_, i * 8 + 1, F.lit(8))
    equal = F.filter(F.sequence(F.lit(0), F.lit(ORDERS - 1)), lambda i: at(one, i) == at(other, i))
    return F.size(equal) / F.lit(float(ORDERS))
