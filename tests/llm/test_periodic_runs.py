"""Periodic runs against a search of every start and period.

All texts are made up for the tests.
"""

import hashlib
import random

import numpy as np
import pytest

from starloom.llm.periodic_runs import WaveletTree, periodic_runs, run_summary


def all_runs(words):
    """(start, length, period) of each run, by trying every period everywhere."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            shorter = any(all(words[i] == words[i + p] for i in range(start, end - p)) for p in range(1, period))
            if end - start >= max(6, 4 * period) and not shorter:
                found.append((start, end - start, period))
            start = max(start + 1, end - period)
    return sorted(found, key=lambda run: (run[0], run[2]))


def drawn_text(rng):
    words = []
    for _ in range(rng.randint(0, 9)):
        phrase = [rng.choice("abcde"[:rng.randint(2, 5)]) for _ in range(rng.randint(1, 9))]
        words += phrase * rng.choice([1, 1, 2, 4, 5, 7])
        if rng.random() < 0.3:
            words.pop()
    return words


def test_equals_brute_force(spark):
    rng = random.Random(1)
    texts = [drawn_text(rng) for _ in range(600)]
    docs = [(i, rng.choice(["", "\t"]) + rng.choice([" ", "\n", "  "]).join(w) + rng.choice(["", " "]), "x") for i, w in enumerate(texts)]
    found = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(docs, "doc_id long, text string, runs string")).collect()}
    wanted = list(map(all_runs, texts))
    assert sum(map(len, wanted)) > 300
    for number, (words, runs) in enumerate(zip(texts, wanted)):
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in found[number].runs] == runs
        assert found[number].collapsed == " ".join(w for i, w in enumerate(words) if i not in again)


def test_successor():
    rng = np.random.default_rng(2)
    for size in (1, 2, 7, 64, 100):
        values = rng.permutation(size)
        low, high = np.sort(rng.integers(0, size + 1, (2, 300)), axis=0)
        after = rng.integers(-1, size, 300)
        found = WaveletTree(values).successor(low, high, after)
        for a, b, x, got in zip(low, high, after, found):
            assert got == min((v for v in values[a:b] if v > x), default=-1)


@pytest.mark.parametrize("text, runs, top", [
    (None, 0, None), ("", 0, None), (" \n", 0, None), ("a b c", 0, None), ("a a a a a", 0, None), ("a a a a a a", 1, (0, 6, 1)),
    ("x " + "a b " * 4 + "c c c c c c c c", 2, (9, 8, 1)), ("é ü " * 20_000, 1, (0, 40_000, 2))])
def test_summary_of_odd_texts(spark, text, runs, top):
    docs = spark.createDataFrame([(None, text), (1, text), (1, text)], "doc_id long, text string")
    for row in run_summary(docs).collect():
        assert row.n_runs == runs and (row.start, row.length, row.period) == (top or (None,) * 3)
        assert row.exponent_milli == (1000 * top[1] // top[2] if top else None)
    assert runs or row.runs_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_table(spark):
    assert run_summary(spark.createDataFrame([], "doc_id long, text string")).count() == 0
