"""Near-duplicate documents by MinHash, and their connected components.

1. Every text becomes a set of word shingles.  Texts with equal sets form one
   class, so a group of exact copies goes on as a single row.
2. Many universal hash minima per set are cut into bands; classes that agree
   in a band share a bucket.
3. Within a bucket the full sets are compared.  A search that starts from one
   class and goes on from each class it links leaves out nothing: each class
   is compared with every other that it isn't connected to yet, yet only a
   spanning set of links comes out.  Large buckets are cut into chunks, and
   each pair of chunks is a task of its own.
4. The first bands join most groups; the others only need the buckets that
   still hold classes of different components.
5. Components come from alternating large-star and small-star steps.

Two sets at the limit of 0.8 share no band with a probability of about 1e-7.
Defined results for odd input: a null text, or one without words, is linked
with nothing; a text shorter than a shingle is one shingle; a document without
an id belongs to those with an equal set, and is kept if none of them has an id;
columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.byte_hash import mix, text_buffers, word_shingles
from starloom.session import ensure_checkpoint_dir
from starloom.sources.tables import read_table

BANDS, ROWS = 40, 5
#: Bands compared first, for all buckets.
FIRST_BANDS = 3
#: Classes of a bucket that one task compares with as many others.
CHUNK = 1_000

_drawn = np.random.default_rng(11)
FACTORS = _drawn.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)[:, None] | np.uint32(1)
OFFSETS = _drawn.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)[:, None]
WEIGHTS = _drawn.integers(0, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)


def _bands(shingles: np.ndarray) -> np.ndarray:
    """One number per band from the minima of all hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, (short[at:at + 4096] * FACTORS + OFFSETS).min(axis=1), out=least)
    return mix(least.reshape(BANDS, ROWS).astype(np.uint64) @ WEIGHTS + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, two order-free digests of the set, and its bands."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_buffers(batch.column(1)):
                hashes, at = word_shingles(offsets, data, words)
                sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
                bands = [_bands(s) if len(s) else np.zeros(0, np.int64) for s in sets]
                yield pa.record_batch([
                    batch.column(0).slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "digest2", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        signed, "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>")


def _spanning_links(ids: np.ndarray, parts: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets of different ``parts`` that connect all that can be
    connected, found by breadth-first search over full sets."""
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    size = np.array([len(s) for s in sets])
    own = np.split(codes, np.cumsum(size)[:-1])
    mark = np.zeros(codes.max() + 1, bool)
    left, tokens, links, queue = np.arange(len(ids)), codes, [], []
    while len(left):
        at = queue.pop() if queue else left[0]
        stay = left != at
        if not stay.all():
            tokens, left = tokens[np.repeat(stay, size[left])], left[stay]
            if not len(left):
                break
        mark[own[at]] = True
        shared = np.add.reduceat(mark[tokens], np.cumsum(size[left]) - size[left], dtype=np.int64)
        mark[own[at]] = False
        linked = 100 * shared >= percent * (size[at] + size[left] - shared)
        other = parts[left] != parts[at]
        links += [(int(ids[at]), int(ids[to])) for to in left[linked & other]]
        reached = linked | ~other
        if reached.any():
            queue += left[reached].tolist()
            tokens, left = tokens[np.repeat(~reached, size[left])], left[~reached]
    return links


def _compare(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) within the buckets of ``members`` (key, id, part) that
    hold classes of more than one part."""
    buckets = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("who"),
                                         F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    # Buckets of several bands that hold the same classes are compared once.
    once = buckets.groupBy("n", "who").agg(F.min("key").alias("key"))
    chunks = F.ceil(F.col("n") / CHUNK)
    units = members.join(once, "key").withColumn("chunk", F.pmod(F.xxhash64("id"), chunks)) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1))) \
        .select(F.col("id").alias("class_id"), "part", F.xxhash64("key", F.least("chunk", "other"),
                                                                  F.greatest("chunk", "other")).alias("unit"))

    def linked(unit: pa.Table) -> pa.Table:
        sets = []
        for _, offsets, data in text_buffers(unit.column("text")):
            hashes, at = word_shingles(offsets, data, words)
            sets += [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
        found = _spanning_links(unit.column("class_id").to_numpy(), unit.column("part").to_numpy(), sets, percent) \
            if len(sets) > 1 else []
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    texts = docs.select(F.col("doc_id").alias("text_id"), "text")
    return units.join(texts, F.col("class_id") == F.col("text_id")).select("unit", "class_id", "part", "text") \
        .groupBy("unit").applyInArrow(linked, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, part) of every linked id; ``part`` is the smallest id that it
    reaches.  Each step points ids at smaller neighbours until all point at
    the smallest of their component."""
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*").where("a > b").distinct()
        edges = small.checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("part"))
        before = now


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, texts: DataFrame | None = None) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document; kept is
    the document with the smallest id of each component.

    ``texts`` has one row per id, for ``docs`` that repeat rows.
    """
    texts = docs if texts is None else texts
    ensure_checkpoint_dir(docs.sparkSession)
    sets = shingle_sets(docs, words).checkpoint()
    same = ["n_shingles", "digest", "digest2"]
    classes = sets.where("n_shingles > 0").groupBy(*same).agg(F.min_by("bands", "doc_id").alias("bands"),
                                                              F.min("doc_id").alias("id"))
    keys = classes.select("id", F.posexplode("bands").alias("band", "key"))
    first = _compare(texts, keys.where(F.col("band") < FIRST_BANDS).select("key", "id", F.col("id").alias("part")),
                     words, percent).checkpoint()
    parts = connected_components(first).withColumnRenamed("id", "part_of")
    rest = keys.where(F.col("band") >= FIRST_BANDS).join(parts, F.col("id") == F.col("part_of"), "left") \
        .select("key", "id", F.coalesce("part", "id").alias("part"))
    links = first.union(_compare(texts, rest, words, percent)).checkpoint()
    parts = connected_components(links).withColumnRenamed("id", "part_of")
    final = classes.join(parts, F.col("id") == F.col("part_of"), "left").select(*same, F.coalesce("part", "id").alias("part"))
    component = F.when(F.col("n_shingles") > 0, F.col("part")).otherwise(F.col("doc_id"))
    return sets.drop("bands").join(final, same, "left").select("doc_id", "n_shingles", component.alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one
    with the smallest id, or one without an id if none has any.

    Documents are told apart by a key of id and text, and rows that share it
    are numbered, so null and repeated ids leave one row as well.
    """
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select(key.alias("doc_id"), "text")
    found = near_duplicates(keyed, words, percent, keyed.dropDuplicates(["doc_id"])) \
        .select(F.col("doc_id").alias("row_key"), "n_shingles", "component_id").distinct().checkpoint()
    ids = docs.select(key.alias("row_key"), F.col("doc_id").alias("id")).distinct()
    first = F.min(F.struct(F.col("id").isNull(), "id", "row_key"))["row_key"]
    stay = found.where("n_shingles > 0").join(ids, "row_key").groupBy("component_id").agg(first.alias("row_key")) \
        .select("row_key", F.lit(1).alias("linked")).union(found.where("n_shingles = 0").select("row_key", F.lit(0)))
    numbered = docs.select(F.struct("*").alias("row"), key.alias("row_key")) \
        .withColumn("nth", F.row_number().over(Window.partitionBy("row_key").orderBy("row_key")))
    return numbered.join(stay, "row_key").where("linked = 0 OR nth = 1").select("row.*")


def run_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    return near_duplicates(read_table(spark, source, "documents"), words=2)
