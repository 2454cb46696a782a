"""Find personal data: e-mail and IP addresses, payment cards, phone numbers.

Plain rules find the exact formats.  A semi-Markov conditional random field
adds spans that the rules miss, such as a phone number without its plus sign.
It scores whole candidate spans, not single tokens: digit counts, check digit,
groups, brackets, what stands at the edges.  Dynamic programming over spans of
bounded length picks boundaries and kinds of a stretch of text together.

The field is learned from the rules' own spans, with copies that lack a plus
sign.  ``learn`` bounds the sample twice: ``sample_rows`` documents are drawn,
and from their whole texts ``sample_stretches`` passages of each kind, one per
document before any document gives a second.  Only stretches that hold enough
digits or an at sign are looked at, in texts and stretches of any length.

Defined results for odd input: a null text is empty and has no spans; equal
texts have equal spans; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b
from heapq import nsmallest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Tokens that a span may have.
LONGEST = 14
#: Characters after which a passage to learn from ends, outside any span.
PASSAGE = 240
#: Tokens whose spans are scored at a time.
CHUNK = 1_000

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile("[0-9]+")
#: Where the field looks: runs with digits and phone signs, or an address.
CANDIDATE = re.compile(r"[+(]{0,2}[0-9][0-9 ().+-]{7,}[0-9]|[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9.-]{1,255}")
TOKEN = re.compile("[0-9]+|[A-Za-z]+|.", re.DOTALL)

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """(start, place of the kind, end) of all exact formats, in order."""
    found, free = [], 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        at = match.start()
        before = text[max(free, text.rfind("@", 0, at) + 1):at]
        name = len(before) - len(before.rstrip(LOCAL))
        if name:
            found.append((at - name, 0, match.end()))
            free = match.end()
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        if 12 <= match.end() - match.start():
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(len, DIGITS.findall(match[0]))) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def span_features(span: str, left: str, right: str) -> list[float]:
    """What a whole span looks like, with the characters beside it."""
    groups = DIGITS.findall(span)
    count = sum(map(len, groups))
    letters = any(c.isalpha() for c in span)
    name, _, host = span.partition("@")
    dotted = not letters and len(groups) == 4 and span.count(".") == 3 and len(span) == count + 3
    return [
        1.0, bool(name and "." in host.strip(".") and " " not in span), letters,
        dotted and all(len(g) < 4 and int(g) <= 255 for g in groups),
        not letters and 9 <= count <= 15, not letters and 12 <= count <= 19 and passes_luhn("".join(groups)),
        not letters and 12 <= count <= 19, span.startswith("+"), "(" in span and ")" in span, len(groups) >= 3,
        not span[0].isalnum() and span[0] not in "+(", not span[-1].isalnum(),
        left.isalnum() or left == "+", right.isalnum(), any(c not in " ().+-" and not c.isalnum() for c in span),
    ]


N_FEATURES = 15


class Stretch(NamedTuple):
    """Token bounds, and candidate spans with their features."""

    bounds: list[int]
    spans: list[tuple[int, int]]
    features: np.ndarray


def token_bounds(text: str, start: int, end: int) -> list[int]:
    return [m.start() for m in TOKEN.finditer(text, start, end)] + [end]


def lattice(text: str, bounds: list[int], first: int = 0, count: int | None = None) -> Stretch:
    """All candidate spans that begin at ``count`` tokens from ``first`` on."""
    spans, features = [], []
    last = len(bounds) - 1
    for a in range(first, last if count is None else min(first + count, last)):
        if text[bounds[a]].isalnum() or text[bounds[a]] in "+(":
            for b in range(a + 1, min(a + LONGEST, last) + 1):
                if bounds[b] - bounds[a] >= 6 and text[bounds[b] - 1].isalnum():
                    spans.append((a, b))
                    features.append(span_features(text[bounds[a]:bounds[b]], text[max(0, bounds[a] - 1):bounds[a]], text[bounds[b]:bounds[b] + 1]))
    return Stretch(bounds, spans, np.array(features, np.float64).reshape(-1, N_FEATURES))


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Whole runs in which the field looks for spans."""
    for match in CANDIDATE.finditer(text):
        if "@" in match[0] or sum(map(len, DIGITS.findall(match[0]))) >= 9:
            yield match.span()


def decode(text: str, start: int, end: int, weights: np.ndarray) -> list[Span]:
    """The best segmentation: spans with a kind, tokens outside score 0.

    Scores are carried from token to token, so a run of any length is
    segmented as a whole while only a chunk of its spans is in memory.
    """
    bounds = token_bounds(text, start, end)
    best, back = [0.0] * len(bounds), [None] * len(bounds)
    done = 0
    for first in range(0, len(bounds) - 1, CHUNK):
        part = lattice(text, bounds, first, CHUNK)
        scores = part.features @ weights.T
        for (a, b), kind, score in zip(part.spans, scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()):
            done = _settle(best, back, done, a)
            if best[a] + score > best[b]:
                best[b], back[b] = best[a] + score, (a, kind)
    _settle(best, back, done, len(bounds) - 1)
    found, b = [], len(bounds) - 1
    while b:
        if back[b] is None:
            b -= 1
        else:
            a, kind = back[b]
            found.append((bounds[a], kind, bounds[b]))
            b = a
    return found[::-1]


def _settle(best: list[float], back: list[tuple[int, int] | None], done: int, until: int) -> int:
    """Let tokens up to ``until`` stay outside where no span scores more."""
    for at in range(done + 1, until + 1):
        if best[at] <= best[at - 1]:
            best[at], back[at] = best[at - 1], None
    return max(done, until)


def _expected(stretch: Stretch, weights: np.ndarray) -> np.ndarray:
    """Probability of each span and kind under the field (forward-backward)."""
    scores = stretch.features @ weights.T
    size = len(stretch.bounds)
    either = np.logaddexp.reduce(scores, axis=1)
    ahead, behind = np.zeros(size), np.zeros(size)
    by_end: list[list[int]] = [[] for _ in range(size)]
    by_start: list[list[int]] = [[] for _ in range(size)]
    for number, (a, b) in enumerate(stretch.spans):
        by_end[b].append(number)
        by_start[a].append(number)
    for b in range(1, size):
        ahead[b] = np.logaddexp.reduce([ahead[b - 1], *(ahead[stretch.spans[n][0]] + either[n] for n in by_end[b])])
    for a in range(size - 2, -1, -1):
        behind[a] = np.logaddexp.reduce([behind[a + 1], *(behind[stretch.spans[n][1]] + either[n] for n in by_start[a])])
    outside = np.array([ahead[a] + behind[b] for a, b in stretch.spans]) - ahead[-1]
    return np.exp(scores + outside[:, None])


def train(texts: list[str], rounds: int = 40, rate: float = 0.3) -> np.ndarray:
    """Weights (kind, feature) by gradient ascent on the likelihood of the
    rules' segmentation of all stretches."""
    examples: list[tuple[Stretch, np.ndarray]] = []
    for text in texts:
        gold = {(a, b): kind for a, kind, b in rule_spans(text)}
        for start, end in stretches(text):
            copies = [(text, gold)]
            if text[start] == "+" and gold.get((start, end)) == 3 and "(" in text[start:end]:
                bare = f"{text[:start]} {text[start + 1:]}"
                copies.append((bare, {(start + 1, end): 3}))
            for copy, labels in copies:
                stretch = lattice(copy, token_bounds(copy, start, end))
                if stretch.spans:
                    truth = np.zeros((len(stretch.spans), len(KINDS)))
                    for row, (a, b) in enumerate(stretch.spans):
                        kind = labels.get((stretch.bounds[a], stretch.bounds[b]))
                        if kind is not None:
                            truth[row, kind] = 1
                    examples.append((stretch, truth))
    weights, sums = np.zeros((len(KINDS), N_FEATURES)), np.full((len(KINDS), N_FEATURES), 1e-3)
    weights[:, 0] = -5
    for _ in range(rounds):
        slope = -0.01 * weights
        for stretch, truth in examples:
            slope += (truth - _expected(stretch, weights)).T @ stretch.features
        sums += slope ** 2
        weights += rate * 10 * slope / np.sqrt(sums)
    return weights


def find_personal_data(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Spans of the rules, and those with what the field adds beside them."""
    base = rule_spans(text)
    added = []
    for start, end in stretches(text):
        inside = [s for s in base if s[0] < end and s[2] > start]
        if not any(a <= start and end <= b for a, _, b in inside):
            added += [s for s in decode(text, start, end, weights)
                      if not any(s[0] < b and s[2] > a for a, _, b in inside)]
    return base, sorted(base + added)


def passages(text: str) -> Iterator[tuple[int, str]]:
    """(kind, passage) of all stretches, with a character on either side; kind
    is ``len(KINDS)`` without a span.  Long stretches are parted between the
    rules' spans, and a passage with spans of several kinds comes once for each."""
    spans = rule_spans(text)
    starts = [a for a, _, _ in spans]
    for start, end in stretches(text):
        while start < end:
            cut = end
            if end - start > PASSAGE:
                space = text.rfind(" ", start + 1, start + PASSAGE)
                cut = space if space > start else start + PASSAGE
                before = bisect_left(starts, cut) - 1
                if before >= 0 and spans[before][2] > cut:
                    cut = starts[before] if starts[before] > start else min(end, spans[before][2])
            inside = {kind for a, kind, b in spans[bisect_left(starts, start):bisect_left(starts, cut)]}
            for kind in sorted(inside) or [len(KINDS)]:
                yield kind, text[max(0, start - 1):cut + 1]
            start = cut


def learn(docs: DataFrame, sample_rows: int = 2_000, sample_stretches: int = 75) -> np.ndarray:
    """Train on at most ``sample_stretches`` passages of each kind, and as many
    without a span, from ``sample_rows`` documents that hold a candidate.

    Both are drawn by hash.  A document gives a second passage of a kind only
    after all others gave their first, so no long list fills the sample.
    """
    likely = docs.where(F.col("text").rlike(r"@|\+[0-9]|[0-9]{9}")).select(F.xxhash64("doc_id", "text").alias("drawn"), "text")
    sample = likely.select(F.col("drawn").alias("sampled")).distinct().orderBy("sampled").limit(sample_rows)

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for document, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_kind: dict[int, set[tuple[bytes, str]]] = {}
                for kind, passage in passages(text):
                    by_kind.setdefault(kind, set()).add((blake2b(passage.encode(), digest_size=8).digest(), passage))
                found = [(kind, nth, passage) for kind, held in by_kind.items()
                         for nth, (_, passage) in enumerate(nsmallest(sample_stretches, held))]
                yield pa.record_batch([pa.array([document] * len(found), pa.int64()), pa.array([k for k, _, _ in found], pa.int32()),
                                       pa.array([n for _, n, _ in found], pa.int32()), pa.array([p for _, _, p in found], pa.string())],
                                      ["drawn", "kind", "nth", "passage"])

    rank = F.row_number().over(Window.partitionBy("kind").orderBy("nth", "drawn", "passage"))
    rows = likely.join(F.broadcast(sample), F.col("drawn") == F.col("sampled"), "left_semi") \
        .mapInArrow(drawn, "drawn long, kind int, nth int, passage string").distinct() \
        .withColumn("rank", rank).where(F.col("rank") <= sample_stretches).orderBy("kind", "rank").collect()
    return train([row["passage"] for row in rows])


SPANS = "array<struct<start: long, kind: int, end: long>>"


def personal_data_spans(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, base and spans: arrays of (start, kind, end), code points."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))

    def listed(spans: list[Span]) -> list[dict]:
        return [{"start": a, "kind": k, "end": b} for a, k, b in spans]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_personal_data(text or "", weights) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array([listed(base) for base, _ in found], kind),
                                   pa.array([listed(spans) for _, spans in found], kind)], ["doc_id", "base", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, f"doc_id long, base {SPANS}, spans {SPANS}")


def _listed(spans: str) -> Column:
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(name, s["kind"] + 1), s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and a digest of the rules' spans, and all spans as text."""
    def count(number: int) -> Column:
        return F.size(F.filter(F.col("base.kind"), lambda kind: kind == number)).cast("long").alias(f"n_{KINDS[number]}")

    return personal_data_spans(docs, learn(docs)).select(
        "doc_id", *map(count, range(len(KINDS))), F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def run_personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    return personal_data_report(read_table(spark, source, "documents"))
