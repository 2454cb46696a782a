"""Mix the sources of a corpus to target weights, in whole blocks of words.

Every source gets a target number of words, the targets are turned into
integer quotas of equal blocks by Sainte-Laguë apportionment (a seat goes to
the highest quotient ``votes / (2 * seats + 1)``), first per source and then
per shard of a source, and each shard takes its quota from its documents in a
seeded random order.  A large source is cut into as many shards as its words
need, so no task receives a whole hot source.

Defined results for odd input: a null text has size 0, a null source is a
source of its own and comes last, documents without words are never taken, an
empty table gives an empty result, and other columns are ignored.  Documents
without an id are dealt by their text, and each of several equal rows counts
on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir
from starloom.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Source weights, repeating over the sources in code-point order.
WEIGHTS = (1, 2, 3)
#: No document is repeated more often than this.
MOST_REPEATS = 3


def row_key() -> Column:
    """Equal for rows with the same id, source and text, and never null."""
    return F.xxhash64("doc_id", F.col("source").isNull(), "source", "text")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """Target words per source, from one row per source with ``source`` and
    ``source_size``.

    The total of all sizes is shared by weight; a target stops at ``repeats``
    times its source's size and the excess is shared again by weight.  In
    order of ``cap / weight`` the stopped sources come first, so running sums
    find the common level at which all others end.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    table = sizes.select("source", "source_size", (F.row_number().over(by_name) - 1).alias("place")).select(
        "*", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")).alias("weight"),
        (F.lit(repeats) * F.col("source_size")).alias("cap"))
    table = table.withColumn("ratio", F.col("cap") / F.col("weight"))
    onward = Window.orderBy("ratio", "place").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.sum("cap").over(everything) + F.sum("cap").over(onward)) \
        / F.sum("weight").over(onward)
    table = table.withColumn("level", level)
    first_free = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "place", "level"))).over(everything)
    return table.withColumn("common", first_free["level"]).select(
        "source", "source_size",
        F.least(F.col("cap").cast("double"), F.col("common") * F.col("weight")).alias("target"))


def apportion(units: DataFrame, group: list[str], key: str, votes: str, seats: str) -> DataFrame:
    """Add ``won``: the seats of each unit by Sainte-Laguë within its group.

    ``seats`` holds the group's number of seats on each of its rows.  With n
    units in a group no unit's seats lie further than about ``n / 2`` times
    its share of the votes from its exact share, so only quotients in that
    range are ranked: about three rows a unit, however many seats there are.
    """
    whole = Window.partitionBy(*group)
    share = F.col(votes) / F.sum(votes).over(whole)
    spread = F.count(F.lit(1)).over(whole) / 2
    low = F.greatest(F.lit(0), F.floor(share * (F.col(seats) - spread) - 0.5))
    high = F.floor(share * (F.col(seats) + spread) + 0.5) + 1
    ranged = units.where(F.col(votes) > 0).select("*", low.alias("low"), high.alias("high")) \
        .withColumn("open", F.col(seats) - F.sum("low").over(whole))
    quotients = ranged.select("*", F.explode(F.sequence("low", "high")).alias("seat")) \
        .withColumn("quotient", F.col(votes) / (2 * F.col("seat") + 1))
    rank = F.row_number().over(whole.orderBy(F.desc("quotient"), key))
    return quotients.withColumn("rank", rank).groupBy(*group, key).agg(
        (F.first("low") + F.count_if(F.col("rank") <= F.col("open"))).alias("won"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS,
                block_words: int = 16, shard_words: int = 500_000, seed: int = 7) -> DataFrame:
    """Words taken from each document: doc_id, size, source_size, target, taken.

    Only (doc_id, source, size) is kept after the one pass over the texts.
    A shard that must give more than it holds gives whole passes first; the
    rest is the head of its seeded order.  Equal input gives equal output.
    """
    return _mixed(docs, weights, repeats, block_words, shard_words, seed).drop("row_key")


def _mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS,
           block_words: int = 16, shard_words: int = 500_000, seed: int = 7) -> DataFrame:
    """The mix with the ``row_key`` of each document."""
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select("doc_id", row_key().alias("row_key"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
                        .alias("size")).checkpoint()
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(per_source, weights, repeats) \
        .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))) \
        .withColumn("all", F.lit(0)) \
        .withColumn("blocks", F.floor(F.sum("source_size").over(Window.partitionBy()) / block_words)).checkpoint()
    quotas = targets.join(apportion(targets, ["all"], "place", "target", "blocks"), "place", "left").select(
        "place", "source", "source_size", "target", F.coalesce("won", F.lit(0)).alias("quota"),
        F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words).alias("shards"))

    placed = sizes.withColumnRenamed("source", "of").join(quotas, F.col("of").eqNullSafe(F.col("source"))).select(
        "doc_id", "row_key", "size", "place", "source_size", "target", "quota",
        F.pmod(F.xxhash64(F.lit(seed), F.coalesce("doc_id", "row_key")), F.col("shards")).alias("shard"))
    shards = placed.groupBy("place", "shard").agg(F.sum("size").alias("shard_size"), F.first("quota").alias("quota"))
    won = shards.join(apportion(shards, ["place"], "shard", "shard_size", "quota"), ["place", "shard"]).select(
        "place", "shard", "shard_size", F.least(F.col("won") * block_words, repeats * F.col("shard_size")).alias("give"))

    order = Window.partitionBy("place", "shard").orderBy(F.xxhash64(F.lit(seed + 1), F.coalesce("doc_id", "row_key")), "doc_id", "row_key") \
        .rowsBetween(Window.unboundedPreceding, -1)
    laid = placed.join(won, ["place", "shard"], "left") \
        .withColumn("start", F.coalesce(F.sum("size").over(order), F.lit(0)))
    return laid.select("doc_id", "row_key", "size", "source_size", "target", _taken().alias("taken"))


def _taken() -> Column:
    size, held, give = F.col("size"), F.col("shard_size"), F.col("give")
    passes = F.floor(give / held)
    rest = F.greatest(F.lit(0), F.least(size, give - passes * held - F.col("start")))
    return F.coalesce((passes * size + rest).cast("long"), F.lit(0).cast("long"))


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it.

    A document cut by the end of a quota stays whole if at least half of it
    was taken.  Columns are those of ``docs``.  Equal rows are numbered on
    both sides, so each gets the copies of one row of the mix.
    """
    nth = Window.partitionBy("row_key")
    copies = _mixed(docs, **options).select("row_key", F.round(F.try_divide("taken", "size")).cast("int").alias("copies")) \
        .withColumn("nth", F.row_number().over(nth.orderBy(F.desc_nulls_last("copies")))).where("copies > 0")
    numbered = docs.select(F.struct("*").alias("row"), row_key().alias("row_key")) \
        .withColumn("nth", F.row_number().over(nth.orderBy("row_key")))
    return numbered.join(copies, ["row_key", "nth"]) \
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def run_mix_sources(spark: SparkSession, source: str) -> DataFrame:
    return mix_sources(read_table(spark, source, "documents"))
