"""Ranked lexical search: the documents that best match each item's words.

Every term of an item adds its impact in a document: the more often the term
occurs there, the shorter the document and the rarer the term, the higher.

1. One pass over the texts keeps, for each document, its length in terms and how
   often it holds each term that is asked for.  Document counts per term follow.
2. Each task turns its documents, some thousand at a time, into posting lists in
   order of doc_id, with sparse tables that answer which document has the
   greatest impact in any part of a list.
3. For each item a search over intervals of documents goes best first.  The sum
   of its terms' greatest impacts in an interval bounds every score there.  The
   interval with the highest bound is split at the document of greatest impact,
   which is scored; an interval of few documents is scored as a whole.  The
   search ends when no bound reaches the lowest score among the best so far.
4. The best documents of all tasks are merged per item.

Items are searched in blocks of at most ``BLOCK_TERMS`` terms, so what is sent to
the tasks has a fixed size.  Defined results for odd input: a null text, or one
without terms, matches nothing and isn't counted; rows that share an item_id are
one item with the terms of all; repeated documents are ranked row by row; a
document without an id ranks behind others of its score; other columns are
ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.byte_hash import LOWER, text_buffers
from starloom.session import new_run_dir
from starloom.sources.tables import read_table

#: Terms of items that are searched together, counted per item.
BLOCK_TERMS = 500_000
#: Postings that a task searches at a time.
BLOCK_POSTINGS = 250_000
#: Intervals of up to so many documents are scored as a whole.
LEAF = 64
#: Intervals of an item that are looked at in one step, and items searched side by side.
WIDTH, SIDE_BY_SIDE = 16, 256
#: Stands for a missing doc_id while searching.
NO_ID = np.iinfo(np.int64).max

#: Bytes that terms consist of: digits, letters and all beyond ASCII.
TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER_CASE, LOWER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _spread(at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which run, place) for runs of places that begin at ``at``."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) + np.repeat(at - np.cumsum(sizes) + sizes, sizes)


class Best:
    """The k best (score, doc_id) of each item."""

    def __init__(self, items: int, k: int):
        self.scores, self.ids = np.zeros((items, k), np.int64), np.full((items, k), NO_ID)

    def add(self, item: np.ndarray, score: np.ndarray, doc_id: np.ndarray) -> None:
        good = (score > 0) & (score >= self.scores[item, -1])
        if not good.any():
            return
        touched = np.unique(item[good])
        k = self.scores.shape[1]
        item = np.concatenate([item[good], np.repeat(touched, k)])
        score = np.concatenate([score[good], self.scores[touched].ravel()])
        doc_id = np.concatenate([doc_id[good], self.ids[touched].ravel()])
        order = np.lexsort((doc_id, -score, item))
        order = order[(np.searchsorted(item[order], touched)[:, None] + np.arange(k)).ravel()]
        self.scores[touched], self.ids[touched] = score[order].reshape(-1, k), doc_id[order].reshape(-1, k)


class Postings:
    """Posting lists of some documents, numbered from 0 in order of doc_id."""

    def __init__(self, doc_ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray):
        self.doc_ids, self.count = doc_ids, len(doc_ids)
        self.keys = term * self.count + doc
        order = np.argsort(self.keys)
        self.keys, self.doc, self.impact = self.keys[order], doc[order], impact[order]
        # Equal impacts are told apart at random, so that splits stay balanced.
        chance = np.random.default_rng(1).integers(0, 1 << 16, self.count)
        self.weight = (self.impact << 16) + chance[self.doc]
        longest = int(np.bincount(term).max(initial=1))
        self.log = np.frexp(np.arange(self.count + 1))[1] - 1
        tables = [np.arange(len(order), dtype=np.int32)]
        for level in range(int(self.log[longest])):
            one = tables[-1]
            two = np.append(one[1 << level:], np.repeat(one[-1:], min(len(one), 1 << level)))
            tables.append(np.where(self.weight[one] >= self.weight[two], one, two))
        self.tables = np.stack(tables)

    def _lists(self, terms_at, terms, item, low, high):
        """(interval, first posting, end) for each term with postings there."""
        owner, place = _spread(terms_at[item], np.diff(terms_at)[item])
        key = terms[place] * self.count
        begin, end = np.searchsorted(self.keys, key + low[owner]), np.searchsorted(self.keys, key + high[owner])
        some = end > begin
        return owner[some], begin[some], end[some]

    def _bounded(self, terms_at, terms, item, low, high) -> np.ndarray:
        """Rows item, low, high, highest possible score and the document to
        split at, for intervals that hold any of the item's terms."""
        owner, begin, end = self._lists(terms_at, terms, item, low, high)
        level = self.log[end - begin]
        one, two = self.tables[level, begin], self.tables[level, end - (1 << level)]
        top = np.where(self.weight[one] >= self.weight[two], one, two)
        bound = np.bincount(owner, self.impact[top], len(item)).astype(np.int64)
        order = np.argsort(self.weight[top])
        split = np.zeros(len(item), np.int64)
        split[owner[order]] = self.doc[top[order]]  # the last one written is the greatest
        return np.stack([item, low, high, bound, split])[:, bound > 0]

    def search(self, terms_at: np.ndarray, terms: np.ndarray, items: np.ndarray, best: Best) -> None:
        """Add the best documents for ``items``; item i has the terms from
        terms_at[i] to terms_at[i + 1]."""
        front = self._bounded(terms_at, terms, items, np.zeros_like(items), np.full_like(items, self.count))
        while True:
            front = front[:, front[3] >= best.scores[front[0], -1]]
            if not front.shape[1]:
                return
            front = front[:, np.lexsort((-front[3], front[0]))]
            place = np.arange(front.shape[1]) - np.searchsorted(front[0], front[0])
            now, front = front[:, place < WIDTH], front[:, place >= WIDTH]
            few = now[2] - now[1] <= LEAF
            # Whole intervals of few documents, and the single documents at which others are split.
            item = now[0]
            low, high = np.where(few, now[1], now[4]), np.where(few, now[2], now[4] + 1)
            owner, begin, end = self._lists(terms_at, terms, item, low, high)
            of, posting = _spread(begin, end - begin)
            owner = owner[of]
            scores = np.bincount(owner * LEAF + self.doc[posting] - low[owner], self.impact[posting]).astype(np.int64)
            found = np.flatnonzero(scores)
            best.add(item[found // LEAF], scores[found], self.doc_ids[low[found // LEAF] + found % LEAF])
            item, low, high, _, split = now[:, ~few]
            item, low, high = np.tile(item, 2), np.concatenate([low, split + 1]), np.concatenate([split, high])
            some = high > low
            front = np.concatenate([front, self._bounded(terms_at, terms, item[some], low[some], high[some])], axis=1)


def count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """doc_id, n_terms, and the numbers and counts of those of ``terms`` that
    occur, for each document with any term at all."""
    asked = docs.sparkSession.sparkContext.broadcast([term.encode() for term in terms])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(asked.value, pa.large_binary())
        for batch in batches:
            for row, offsets, data in text_buffers(batch.column(1), 1 << 20):
                if not len(data):
                    continue
                inside = TERM[data]
                cut = np.ones(len(data) + 1, bool)
                cut[1:-1] = inside[1:] != inside[:-1]
                cut[offsets] = True
                cut = np.flatnonzero(cut)
                words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cut) - 1, [
                    None, pa.py_buffer(cut), pa.py_buffer(LOWER[data])]).dictionary_encode()
                number = pc.index_in(words.dictionary, known).fill_null(-1).to_numpy(zero_copy_only=False)
                number = number[words.indices.to_numpy()].astype(np.int64)
                text = np.searchsorted(offsets, cut[:-1], side="right") - 1
                length = np.bincount(text[inside[cut[:-1]]], minlength=len(offsets) - 1)
                keys, times = np.unique((text * (len(known) + 1) + number)[number >= 0], return_counts=True)
                at = np.searchsorted(keys, np.arange(len(offsets)) * (len(known) + 1)).astype(np.int32)
                counted = pa.record_batch([
                    batch.column(0).slice(row, len(length)), pa.array(length, pa.int64()),
                    pa.ListArray.from_arrays(at, pa.array(keys % (len(known) + 1), pa.int32())),
                    pa.ListArray.from_arrays(at, pa.array(times, pa.int64()))], ["doc_id", "n_terms", "terms", "times"])
                yield counted.filter(pa.array(length > 0))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        counted, "doc_id long, n_terms long, terms array<int>, times array<long>")


def _search_block(docs: DataFrame, items: list[tuple[int, list[str]]], k: int) -> DataFrame:
    """item_id, doc_id and score of candidates that include each item's k best."""
    spark = docs.sparkSession
    terms = sorted(set().union(*(own for _, own in items)))
    folder = new_run_dir(spark, "lexical_search")
    count_terms(docs, terms).write.parquet(folder)
    counted = spark.read.parquet(folder)
    documents, total = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(terms))], np.int64)
    number = {term: i for i, term in enumerate(terms)}
    terms_at = np.cumsum([0, *(len(own) for _, own in items)])
    query = spark.sparkContext.broadcast((
        np.array([item_id for item_id, _ in items]), terms_at, np.array([number[t] for _, own in items for t in own], np.int64), weights))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, terms_at, terms, weights = query.value
        best = Best(len(item_ids), k)

        def search(part: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(part).combine_chunks()
            doc_ids, length = table["doc_id"].fill_null(NO_ID).to_numpy(), table["n_terms"].to_numpy()
            order = np.argsort(doc_ids, kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            doc = np.repeat(np.arange(len(order)), pc.list_value_length(table["terms"]).to_numpy())
            term, times = pc.list_flatten(table["terms"]).to_numpy().astype(np.int64), pc.list_flatten(table["times"]).to_numpy()
            norm = 10 + 90 * length * documents // total
            impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * norm[doc]))
            postings = Postings(doc_ids[order], place[doc], term, impact)
            for at in range(0, len(item_ids), SIDE_BY_SIDE):
                postings.search(terms_at, terms, np.arange(at, min(at + SIDE_BY_SIDE, len(item_ids))), best)

        part, size = [], 0
        for batch in batches:
            # Cut where the running number of postings passes the limit.
            ends = size + np.cumsum(pc.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False))
            begin = 0
            while begin < batch.num_rows and ends[-1] >= BLOCK_POSTINGS:
                end = int(np.searchsorted(ends, BLOCK_POSTINGS)) + 1
                search([*part, batch.slice(begin, end - begin)])
                ends -= ends[end - 1]
                part, begin = [], end
            if begin < batch.num_rows:
                part.append(batch.slice(begin))
            size = int(ends[-1]) if len(ends) else size
        if size:
            search(part)
        item, rank = np.nonzero(best.scores)
        ids = best.ids[item, rank]
        yield pa.record_batch([pa.array(item_ids[item], pa.int64()), pa.array(ids, pa.int64(), mask=ids == NO_ID),
                               pa.array(best.scores[item, rank])], ["item_id", "doc_id", "score"])

    return counted.mapInArrow(searched, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the k documents that score
    highest for each row of ``items`` (item_id, text); equal scores go by
    doc_id.  Documents that share no term with an item are left out."""
    spark = docs.sparkSession
    found = F.regexp_extract_all(F.translate("text", UPPER_CASE, LOWER_CASE), F.lit(TERM_PATTERN), F.lit(0))
    asked = items.select(F.col("item_id").cast("long"), F.explode(found).alias("term")).where("item_id IS NOT NULL") \
        .groupBy("item_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))
    result = spark.createDataFrame([], "item_id long, doc_id long, score long")
    block, size = [], 0
    for item_id, terms in asked.toLocalIterator():
        if block and size + len(terms) > BLOCK_TERMS:
            result = result.union(_search_block(docs, block, k))
            block, size = [], 0
        block.append((item_id, terms))
        size += len(terms)
    if block:
        result = result.union(_search_block(docs, block, k))
    # Each task hands in k rows an item; they are thinned out in shares before the last choice.
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    share = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(*order))
    return result.withColumn("place", F.row_number().over(share)).where(F.col("place") <= k) \
        .withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def run_search_documents(spark: SparkSession, source: str) -> DataFrame:
    return search_documents(read_table(spark, source, "documents"), read_table(spark, source, "benchmark"))
