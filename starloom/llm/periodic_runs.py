"""Periodic runs of words: stretches that repeat one short phrase many times.

A run is a stretch of consecutive words in which words ``period`` apart are
identical, for its smallest period, at least ``EXPONENT`` periods and ``LEAST``
words long, that no neighbouring word extends.  They are found by internal
pattern matching over the word sequence of a whole text:

1. Blocks of 1, 2, 4, ... words are named so that equal blocks have equal
   names, each length from two names of the length before, until all blocks
   differ.  The last names are the suffix array, and all places of one block
   stand in one range of it.
2. A wavelet tree over the suffix array answers where a block occurs next after
   a given place.  Blocks at regular distances are asked for their next place
   within a window as long as themselves.  Inside a run the places of a block
   at least one period long form a progression with the period as its step, so
   the distance to the next place is the candidate.
3. Each candidate grows to both sides as far as the names of ever shorter
   blocks agree, and stays if it is long enough.

Every word of a run occurs in it several times, so rarer words end a stretch
before the search begins; this loses no run.  Many texts are searched at a time.

Defined results for odd input: a null or empty text has no words and no runs;
repeated rows and ids are handled row by row; a text of any length is searched
as a whole; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.byte_hash import SPACE, text_buffers

#: Periods and words that a run has at least.
EXPONENT, LEAST = 4, 6


class WaveletTree:
    """The numbers 0 to n - 1 in a given order, for questions about ranges."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values) - 1).bit_length())
        self.zeros = []  # per bit: zeros before each place
        for bit in reversed(range(self.bits)):
            one = (values >> bit & 1).astype(bool)
            before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(~one, out=before[1:])
            self.zeros.append(before)
            values = np.concatenate([values[~one], values[one]])

    def successor(self, low: np.ndarray, high: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Smallest value above ``after`` among places low to high - 1, or -1."""
        left, right, smaller = low.copy(), high.copy(), np.zeros(len(low), np.int64)
        least = after + 1
        for bit, before in zip(reversed(range(self.bits)), self.zeros):
            one = (least >> bit & 1).astype(bool)
            a, b = before[left], before[right]
            smaller += np.where(one, b - a, 0)
            left, right = np.where(one, before[-1] + left - a, a), np.where(one, before[-1] + right - b, b)
        some = (smaller < high - low) & (least < len(self.zeros[0]) - 1)
        left, right, nth, value = low.copy(), high.copy(), np.where(some, smaller, 0), np.zeros(len(low), np.int64)
        for bit, before in zip(reversed(range(self.bits)), self.zeros):
            a, b = before[left], before[right]
            one = nth >= b - a
            nth = np.where(one, nth - (b - a), nth)
            value |= one.astype(np.int64) << bit
            left, right = np.where(one, before[-1] + left - a, a), np.where(one, before[-1] + right - b, b)
        return np.where(some, value, -1)


def _heads(same: np.ndarray) -> np.ndarray:
    """For sorted keys, where each one's group of equal keys begins."""
    first = np.ones(len(same), bool)
    first[1:] = same[1:] != same[:-1]
    return np.maximum.accumulate(np.where(first, np.arange(len(same)), 0))


def block_names(words: np.ndarray) -> list[np.ndarray]:
    """Names of the blocks of 1, 2, 4, ... words from each place on.  A name is
    the block's first place in the order of suffixes, so the last names give the
    suffix array.  The last word must be unique."""
    order = np.argsort(words, kind="stable")
    names = [np.empty(len(words), np.int64)]
    names[0][order] = _heads(words[order])
    shared = np.flatnonzero(np.bincount(names[0], minlength=len(words))[names[0]] > 1)
    while len(shared):
        old = names[-1]
        keys = old[shared] * len(words) + old[shared + (1 << len(names) - 1)]
        order = np.argsort(keys, kind="stable")
        at, keys = shared[order], keys[order]
        heads, new = _heads(keys), old.copy()
        new[at] = old[at] + heads - _heads(old[at])
        names.append(new)
        sizes = np.bincount(heads, minlength=len(keys))[heads]
        shared = np.sort(at[sizes > 1])
    return names


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of every run, by start and period.  Numbers that
    occur once, such as separators between texts, never lie in a run."""
    words = np.append(words, words.max(initial=0) + 1)
    names = block_names(words)
    order = np.empty(len(words), np.int64)
    order[names[-1]] = np.arange(len(words))
    asked = []
    for level in range(1, len(names)):
        # At such distances at least one block lies far enough inside any run.
        at = np.arange(0, len(words), max(4, 1 << level - 1))
        name = names[level][at]
        size = np.bincount(names[level], minlength=len(words))[name]
        at, name, size = (column[size > 1] for column in (at, name, size))
        asked.append(np.stack([at, name, name + size, np.full(len(at), 1 << level)]))
    if not asked:
        return (np.zeros(0, np.int64),) * 3
    at, low, high, block = np.concatenate(asked, axis=1)
    period = WaveletTree(order).successor(low, high, at) - at
    near = (period > 0) & (period <= block) & ((2 * period > block) | (block == 2))
    at, period = at[near], period[near]
    begin, end = at.copy(), at + period
    for level in reversed(range(len(names))):
        name, step = names[level], 1 << level
        back = np.maximum(begin - step, 0)
        begin = np.where((begin >= step) & (name[back] == name[back + period]), back, begin)
        here = np.minimum(end, len(words) - 1)
        end = np.where(name[here - period] == name[here], end + step, end)
    long = end - begin >= np.maximum(LEAST, EXPONENT * period)
    found = np.unique(np.stack([begin[long], period[long], end[long] - begin[long]], axis=1), axis=0)
    return found[:, 0], found[:, 2], found[:, 1]


def _runs_of_texts(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs in the words of many texts; ``text`` is the number of each word's text."""
    if not len(codes):
        return (np.zeros(0, np.int64),) * 3
    keys = text * (int(codes.max()) + 1) + codes
    order = np.argsort(keys)
    heads = _heads(keys[order])
    own = np.empty(len(keys), np.int64)
    own[order] = heads
    frequent = np.bincount(heads, minlength=len(keys))[own] >= EXPONENT
    # Stretches of frequent words of one text, long enough for a run.
    ends = np.ones(len(codes) + 1, bool)
    ends[1:-1] = (text[1:] != text[:-1]) | (frequent[1:] != frequent[:-1])
    ends = np.flatnonzero(ends)
    use = frequent[ends[:-1]] & (np.diff(ends) >= LEAST)
    starts, sizes = ends[:-1][use], np.diff(ends)[use]
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3
    # Each stretch is followed by a separator of its own.
    places = np.cumsum(sizes + 1) - sizes - 1
    source = np.arange(places[-1] + sizes[-1] + 1) + np.repeat(starts - places, sizes + 1)
    words = own[np.minimum(source, len(own) - 1)]
    words[places + sizes] = len(own) + np.arange(len(sizes))
    start, length, period = find_runs(words)
    return source[start], length, period


def _search(offsets: np.ndarray, data: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """(runs, text without repeats) of each text in ``data``."""
    space = SPACE[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = space[1:] != space[:-1]
    cut[offsets] = True
    cut = np.flatnonzero(cut)
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cut) - 1, [
        None, pa.py_buffer(cut), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode().indices.to_numpy()
    word = ~space[cut[:-1]] if len(data) else np.zeros(0, bool)
    begin, end, codes = cut[:-1][word], cut[1:][word], pieces[word].astype(np.int64)
    first = np.searchsorted(begin, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    start, length, period = _runs_of_texts(codes, text)

    again = np.zeros(len(codes) + 1, np.int64)
    np.add.at(again, start + period, 1)
    np.add.at(again, start + length, -1)
    stay = np.flatnonzero(np.cumsum(again[:-1]) == 0)
    # Each word that stays takes the byte after it along as a space, but for the last of a text.
    begin, end, owner = begin[stay], end[stay], text[stay]
    inner = np.append(owner[1:] == owner[:-1], False)[:len(owner)]
    data = np.append(data, np.uint8(32))
    data[end[inner]] = 32
    keep = np.zeros(len(data) + 1, np.int8)
    keep[begin] += 1
    np.add.at(keep, end + inner, -1)
    keep = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
    at = np.concatenate([[0], np.cumsum(keep)])[offsets]
    kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(at), pa.py_buffer(data[keep])])

    of = text[start]
    runs = pa.StructArray.from_arrays([pa.array(start - first[of]), pa.array(length), pa.array(period)], ["start", "length", "period"])
    bounds = pa.array(np.searchsorted(of, np.arange(len(offsets))), pa.int32())
    return pa.ListArray.from_arrays(bounds, runs), kept.cast(pa.binary()).cast(pa.string())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (start, length and period in words, by start, then period)
    and collapsed of each document: its words, joined by single spaces, without
    those that a run contains after its first period."""
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_buffers(batch.column(1), 1 << 20):
                runs, kept = _search(offsets, data)
                yield pa.record_batch([batch.column(0).slice(row, len(kept)), runs, kept], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        searched, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with most repeats (of equal ones
    the first, then the shortest period), and digests of all runs and of the
    collapsed text."""
    def fewer_repeats(a, b):
        """-1 if a comes first."""
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return F.when(more != 0, F.signum(more)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"])) \
            .otherwise(F.signum(a["period"] - b["period"])).cast("int")

    top = F.get(F.array_sort("runs", fewer_repeats), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"),
                                                               r["period"].cast("string")), F.lit("\n")))
    return periodic_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"),
                                      F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                                      F.sha2("collapsed", 256).alias("collapsed_sha256")) \
        .select("doc_id", "n_runs", "top.start", "top.length", "top.period",
                F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
