"""Ranked search against scores computed one by one.

All texts are made up for the tests.
"""

import collections
import math
import random
import re

import numpy as np

from starloom.llm.lexical_search import TERM_PATTERN, Best, Postings, search_documents

WORDS = ["a", "B", "b", "é", "x1", "日本", "rare", *(f"w{i}" for i in range(30))]


def ranking(docs, items, k):
    """(item_id, rank, doc_id, score), straight from the definition of a score."""
    def terms(text):
        return re.findall(TERM_PATTERN, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(doc_id, collections.Counter(terms(text))) for doc_id, text in docs]
    counts = [(doc_id, own) for doc_id, own in counts if own]
    total = sum(own.total() for _, own in counts)
    holding = collections.Counter(term for _, own in counts for term in own)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, own in counts:
            norm = 8 * (10 + 90 * own.total() * len(counts) // total)
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + norm))
                        for t in set(terms(text)) & own.keys())
            scores += [(-score, doc_id)] * (score > 0)
        found += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return found


def test_equals_the_definition(spark):
    rng = random.Random(7)
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(WORDS, k=rng.randint(0, 40))) for _ in range(400)]
    texts += [None, "", "...", *texts[:30], "a " * 50_000]
    docs = list(enumerate(texts)) + [(5, texts[5])]
    items = [(1, "rare B"), (2, " ".join(WORDS)), (3, None), (4, "unknown"), (5, "É é"), (6, "w1 w1 w2")]
    frame = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id long, text string, terms string, score long").repartition(3)
    found = search_documents(frame, spark.createDataFrame(items, "item_id long, text string"), 7)
    assert sorted(map(tuple, found.collect())) == ranking(docs, items, 7)


def test_splits_find_what_full_scores_find():
    rng = np.random.default_rng(3)
    for ties in (3, 10**6):
        held = rng.random((40, 3000)) < rng.random((40, 1)) ** 3
        impact = np.where(held, rng.integers(1, ties, held.shape), 0)
        term, doc = np.nonzero(impact)
        postings = Postings(np.arange(3000) * 2, doc, term, impact[term, doc])
        sets = [rng.choice(40, size, replace=False) for size in (1, 2, 9, 40)]
        best = Best(len(sets), 10)
        postings.search(np.cumsum([0, *map(len, sets)]), np.concatenate(sets), np.arange(len(sets)), best)
        for row, own in enumerate(sets):
            scores = impact[own].sum(axis=0)
            order = np.lexsort((np.arange(3000), -scores))[:10]
            assert best.scores[row].tolist() == scores[order].tolist()
            assert best.ids[row][scores[order] > 0].tolist() == (order * 2)[scores[order] > 0].tolist()


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (None, "z")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "z"), (None, "a")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in search_documents(docs, items).orderBy("rank").collect()] == [(1, None), (2, 3), (3, None)]
    assert search_documents(docs.where("false"), items).count() == 0
    assert search_documents(docs, items.where("false")).count() == 0
