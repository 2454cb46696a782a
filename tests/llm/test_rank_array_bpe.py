"""Rank-array BPE against the tokenizers library, and exact round trips.

All texts are made up for the tests.
"""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from starloom.llm import rank_array_bpe

PARTS = ["a", "b", " ", "  ", "\n", "<|endoftext|>", "'s", "é", "\xa0", "　", "1", "!", "<", "\t", "hello", "'ll",
         "<|endof", "\U0001f642", "日本", "\x00", "\x1c"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], rank_array_bpe.VOCABULARY_FILE))


def test_equals_the_library(spark, library):
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    texts += ["", "x" * 5000 + " " + "ab" * 3000, "one two " * 9000, "one two " * 9000, None]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, ids string, decoded string")
    found = {r.doc_id: r for r in rank_array_bpe.encode_texts(docs).collect()}
    for number, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[number].ids == ids
        assert found[number].decoded == (text or "") == library.decode(ids, skip_special_tokens=False)


def test_long_words_merge_as_short_ones(library):
    path = os.path.join(os.environ["TOKENIZER_DIR"], rank_array_bpe.VOCABULARY_FILE)
    with open(path, "rb") as file:
        encoder = rank_array_bpe.RankArrayEncoder(file.read())
    rng = random.Random(4)
    words = ["".join(rng.choice("aehinorst") for _ in range(rng.randint(1, 60))).encode() for _ in range(500)] + [b"aaaaaaa", b"z"]
    assert encoder.merge_short(words) == [encoder.merge_long(word) for word in words]


def test_digests_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, "a"), (None, "a"), (1, "a")], "doc_id long, text string")
    found = sorted(rank_array_bpe.encoding_digests(docs).collect(), key=lambda r: (r.doc_id is None, r.n_tokens))
    assert [(r.doc_id, r.n_tokens) for r in found] == [(1, 0), (1, 1), (1, 1), (None, 1)]
    assert found[0].ids_sha256 == found[0].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[1].ids_sha256 == hashlib.sha256(b"64").hexdigest()
    assert rank_array_bpe.encoding_digests(docs.where("false")).count() == 0
