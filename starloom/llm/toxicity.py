"""Toxicity scores from a weighted lexicon matched by Aho-Corasick.

Texts are folded first: lower case, look-alike letters of other alphabets and
digits or signs that stand for letters become plain letters, punctuation
becomes space.  The lexicon holds word beginnings and whole words that occur
far more often in toxic than in other labelled documents, weighted by their
log-odds.  Exception phrases take back the weight of the entries inside them.
The score is a logistic function of the total weight found and of that weight
per word of text.

The lexicon and the logistic function are learned from a bounded sample of
labelled rows (``sample_rows``); everything is scored.  Defined results for
odd input: a null text is empty; a text without entries, empty ones included,
gets the same low score; without toxic labels no entries are learned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import read_table

#: Letters of other alphabets that look like a Latin one.
LOOKALIKES = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ԁ": "d",
              "ո": "n", "м": "m", "т": "t", "к": "k", "в": "b", "н": "h", "α": "a", "ο": "o", "ι": "i", "ν": "v",
              "τ": "t", "κ": "k", "ρ": "p", "ε": "e"}
#: Digits and signs that stand for letters inside words.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": " "}
PUNCTUATION = dict.fromkeys("\t\n\x0b\x0c\r.,;:?\"'()[]{}<>/\\|-_*#&%+=~`^", " ")
FOLD = str.maketrans(LOOKALIKES | STAND_INS | PUNCTUATION)

#: Phrases in which an entry is meant literally.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "idiot proof")


class Model(NamedTuple):
    """Entries start with a space; ``curve`` holds the logistic function's
    weights for (1, log of 1 + total, total per word)."""

    entries: tuple[tuple[str, float], ...]
    curve: tuple[float, float, float]


def fold(text: str | None) -> str:
    return f" {(text or '').lower().translate(FOLD)} "


@lru_cache(maxsize=4)
def _automaton(entries: tuple[tuple[str, float], ...]):
    found = ahocorasick.Automaton()
    for entry, weight in entries:
        found.add_word(entry, weight)
    if entries:
        found.make_automaton()
    return found


def weigh(text: str | None, entries: tuple[tuple[str, float], ...]) -> tuple[float, int]:
    """Total weight of the entries in a text, and its number of words."""
    folded = fold(text)
    total = sum(weight for _, weight in _automaton(entries).iter(folded)) if entries else 0.0
    return max(0.0, total), len(folded.split()) if total > 0 else 0


def _features(total: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(total)), np.log1p(total), total / np.maximum(words, 1)], axis=1)


def _entry_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each word and word beginning, by label."""
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(fold(text).split())
            counts[toxic].update({f" {w[:n]}" for w in words for n in range(4, 8) if n <= len(w)}
                                 | {f" {w} " for w in words if len(w) > 2})
    entries = list(counts[0].keys() | counts[1].keys())
    yield pa.record_batch([pa.array(entries, pa.string()), pa.array([counts[0][e] for e in entries], pa.int64()),
                           pa.array([counts[1][e] for e in entries], pa.int64())], ["entry", "clean", "toxic"])


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, most_entries: int = 5_000,
          least_toxic: int = 3, least_share: float = 0.01, least_weight: float = 3.0, exceptions: tuple[str, ...] = EXCEPTIONS) -> Model:
    """Learn a model from at most ``sample_rows`` labelled documents."""
    sample = labels.where("toxic IN (0, 1)").select(F.col("doc_id").alias("label_id"), "toxic") \
        .orderBy(F.xxhash64("label_id"), "label_id").limit(sample_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("label_id")) \
        .select("text", F.col("toxic").cast("int").alias("toxic"))
    sizes = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Model((), (-5.0 if not sizes.get(1) else 5.0, 0.0, 0.0))
    odds = F.log((F.col("toxic") + 0.5) / (sizes[1] + 1)) - F.log((F.col("clean") + 0.5) / (sizes[0] + 1))
    ranked = texts.mapInArrow(_entry_counts, "entry string, clean long, toxic long").groupBy("entry") \
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("toxic") >= max(least_toxic, least_share * sizes[1])) \
        .withColumn("weight", odds).where(F.col("weight") >= least_weight) \
        .orderBy(F.desc("toxic"), "entry").limit(most_entries).collect()
    kept: dict[str, float] = {}
    for row in sorted(ranked, key=lambda r: (len(r["entry"]), r["entry"])):
        # A longer entry is dropped if its own beginning says as much.
        shorter = [kept[row["entry"][:n]] for n in range(5, len(row["entry"])) if row["entry"][:n] in kept]
        if not shorter or row["weight"] > max(shorter) + 1:
            kept[row["entry"]] = row["weight"]
    entries = tuple(kept.items())
    inside = [(fold(phrase), -weigh(phrase, entries)[0]) for phrase in exceptions]
    entries = tuple((kept | {phrase: kept.get(phrase, 0) + less for phrase, less in inside if less}).items())

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [weigh(text, entries) for text in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array([t for t, _ in found], pa.float64()), pa.array([n for _, n in found], pa.int64()),
                                   batch.column(1)], ["total", "words", "toxic"])

    rows = texts.mapInArrow(weighed, "total double, words long, toxic int").toPandas()
    return Model(entries, _fit(_features(rows["total"].to_numpy(), rows["words"].to_numpy()), rows["toxic"].to_numpy()))


def _fit(x: np.ndarray, y: np.ndarray, steps: int = 30, penalty: float = 1.0) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, lightly regularised."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w -= np.linalg.solve(bend, slope)
    return tuple(map(float, w))


def _scores(texts: pa.Array, model: Model) -> np.ndarray:
    found = np.array([weigh(text, model.entries) for text in texts.to_pylist()]).reshape(-1, 2)
    return 1 / (1 + np.exp(-np.clip(_features(found[:, 0], found[:, 1]) @ np.array(model.curve), -30, 30)))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1) of every document."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(_scores(batch.column(1), model))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model learned outside the held-out fifth."""
    model = learn(docs, labels.where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``limit`` or more; each row is judged
    by its own text, whatever its id."""
    model = learn(docs, labels.where(~held_out()))
    text = docs.columns.index("text")

    def mild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(text), model) < limit))

    return docs.mapInArrow(mild, docs.schema)


def run_toxicity_report(spark: SparkSession, source: str) -> DataFrame:
    return toxicity_report(read_table(spark, source, "documents"), read_table(spark, source, "labels"))
