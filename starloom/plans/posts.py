"""Forum posts stored as nested JSON records: flatten and analyse titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import from_epoch_s
from starloom.operators.text import proper_noun_counts, tag_tokens, word_count
from starloom.sources.tables import read_table


def post_fields(posts: DataFrame) -> DataFrame:
    """The nested fields the text jobs use; only these leaves are read."""
    return posts.select(
        F.col("data.id").alias("id"), F.col("data.title").alias("title"), F.col("data.author").alias("author"),
        F.col("data.subreddit").alias("subreddit"), from_epoch_s(F.col("data.created_utc")).alias("created"),
        F.col("data.score").alias("score"),
    )


POST_FIELDS_SQL = """SELECT data.id AS id, data.title AS title, data.author AS author, data.subreddit AS subreddit,
       CAST(to_timestamp(data.created_utc) AS TIMESTAMP) AS created, data.score AS score FROM posts"""


def title_word_count(posts: DataFrame) -> DataFrame:
    """Occurrences of each space-separated token of post titles, each post
    counted once however often it was fetched."""
    titles = posts.select(F.col("data.id").alias("id"), F.col("data.title").alias("title")).distinct()
    return word_count(titles, "title")


WORD_COUNT_SQL = """WITH t AS (SELECT DISTINCT data.id AS id, data.title AS title FROM posts WHERE data.title IS NOT NULL)
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(title, ' ')) AS word FROM t) GROUP BY word"""


def post_noun_extract(posts: DataFrame, lexicon: DataFrame | None = None) -> DataFrame:
    """Tag title words and count proper nouns (NNP, NNPS) per word."""
    titles = posts.select(F.col("data.id").alias("id"), F.col("data.title").alias("title")).distinct() \
        .where(F.col("title").isNotNull())
    return proper_noun_counts(tag_tokens(titles, "id", "title", lexicon))


def run_post_fields(spark: SparkSession, source: str) -> DataFrame:
    return post_fields(read_table(spark, source, "posts"))


def run_word_count(spark: SparkSession, source: str) -> DataFrame:
    return title_word_count(read_table(spark, source, "posts"))


def run_post_noun_extract(spark: SparkSession, source: str) -> DataFrame:
    return post_noun_extract(read_table(spark, source, "posts"))
