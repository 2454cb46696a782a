"""Text operators against brute force and exact round trips.

All rows are made up for the tests, also those that look like chat turns,
credentials or personal data.
"""

import collections
import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm import (byte_bpe, byte_hash, chat_format, edit_fingerprints, near_duplicates, personal_data, repeated_passages,
                          secret_scan, source_mixing, top_products, toxicity)

SCHEMA = "doc_id long, text string, source string, size string"
LONG = " ".join(f"word{i}" for i in range(3000))
ODD = [(1, None, None, "x"), (2, "", "a", None), (3, "one", "a", "x"), (4, "one", "b", "x"), (5, LONG, "b", "x"),
       (6, LONG + " more", None, "x"), (7, "é \U0001f642\n\t z", "c", "x")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_fingerprints(spark, odd_docs):
    prints = rows(odd_docs.select("doc_id", edit_fingerprints.fingerprint(F.col("text")).alias("p")))
    assert prints[1].p == prints[2].p and prints[3].p == prints[4].p != prints[1].p
    words = LONG.split()
    pairs = spark.createDataFrame([(LONG, " ".join(words[:1500] + words[:1500])), (LONG, LONG), (LONG, "other " * 99),
                                   (LONG, " ".join(words[1500:] + words[:1500]))], "a string, b string")
    near = [r[0] for r in pairs.select(edit_fingerprints.likeness(
        edit_fingerprints.fingerprint(F.col("a")), edit_fingerprints.fingerprint(F.col("b")))).collect()]
    assert near[1] == 1 and near[2] == 0 and 0 < near[0] < 0.7
    assert near[3] < 0.8  # the same words in another order


def test_top_products(spark):
    rng = random.Random(5)
    vectors = [(i, [rng.choice([-0.5, 0.1, 0.7]) for _ in range(4)]) for i in range(90)]
    vectors += [(100, None), (101, [0.1, None, 0.1, 0.1]), (102, [float("nan")] * 4)]
    found = collections.defaultdict(list)
    for r in top_products.top_products(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"),
                                       F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors[:90]}
    assert found == {q: sorted(((i, int(whole[q] @ v)) for i, v in whole.items() if i != q),
                               key=lambda p: (-p[1], p[0]))[:7] for q in range(0, 90, 20)}


@pytest.mark.parametrize("crowd", [1, 4, repeated_passages.CROWD])
def test_repeated_passages(spark, odd_docs, crowd):
    rng = random.Random(2)
    texts = ["".join(rng.choice("abc ") for _ in range(rng.randint(0, 60))) for _ in range(40)] + ["aaaaaaaaaaaaaaaaaaaa", None, "é" * 9]
    found = rows(repeated_passages.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8, crowd))
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i:i + 8] for d in data for i in range(len(d) - 7))
    for number, d in enumerate(data):
        covered = {i + j for i in range(len(d) - 7) if seen[d[i:i + 8]] > 1 for j in range(8)}
        assert bytes(found[number].kept) == bytes(b for i, b in enumerate(d) if i not in covered)
    assert repeated_passages.repeat_report(odd_docs).count() == len(ODD)
    assert repeated_passages.repeat_report(odd_docs.where("false")).count() == 0


def test_memory_of_repeated_passages():
    """Batches of many rows are worked on in parts."""
    rng = random.Random(3)
    texts = [rng.randbytes(560).replace(b"\xff", b" ") for _ in range(8000)]
    numbers = pa.array(range(len(texts)), pa.int64())
    rows_of_segments = pa.record_batch([numbers, numbers, pa.array([161] * len(texts), pa.int32()), pa.array(texts)],
                                       ["key", "content", "count", "bytes"])
    spans = pa.array([[{"from": i, "to": i + 400} for i in range(0, 160, 8)]] * len(texts))
    rows_of_texts = pa.record_batch([numbers, pa.array(texts), spans], ["doc_id", "text", "spans"])
    for work, batch, most in ((repeated_passages._sorted_segments(400), rows_of_segments, 150), (repeated_passages._remove, rows_of_texts, 20)):
        tracemalloc.start()
        for _ in work(iter([batch])):
            pass
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < most << 20


def test_secrets(spark, odd_docs):
    texts = ["Password = 'abcdefghijkl' token:short", "AKIA" + "A1" * 8, "x" + "0f" * 10, "password: secret: abcdefghijklmno", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows(secret_scan.scan_secrets(docs))
    assert [found[i].spans for i in range(5)] == ["assign:0:24", "access:0:20", "hex:1:21", "", ""]
    clean = rows(secret_scan.redact_secrets(docs))
    assert clean[0].text == "[secret]' token:short" and clean[3].text == texts[3]
    assert secret_scan.scan_secrets(odd_docs).count() == len(ODD)
    assert secret_scan.trigram_query("[0-9a-f]{16,}") == []


def test_near_duplicates(spark, odd_docs):
    rng = random.Random(4)
    base = [f"w{rng.randint(0, 99)}" for _ in range(60)]
    texts = [" ".join(w if rng.random() > 0.04 else "new" for w in base) for _ in range(40)] + ["A b", "a B", "a", None, " "]
    found = rows(near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=2))
    sets = [{tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if (w := (t or "").lower().split()) else set() for t in texts]
    part = list(range(len(sets)))
    for _ in part:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if one and 100 * len(one & two) >= 80 * len(one | two):
                    part[a] = part[b] = min(part[a], part[b])
    assert [found[i].component_id for i in range(len(texts))] == part
    assert near_duplicates.near_duplicates(odd_docs).count() == len(ODD)


def test_personal_data():
    assert personal_data.rule_spans("a@b.c_d@e.fr 1.2.3.4 +1 (555) 010-9999") == [
        (0, 0, 5), (5, 0, 12), (13, 1, 20), (21, 3, 38)]
    cards = "4111111111111111 4111111111111111"
    weights = personal_data.train(["pay 4111111111111111 now", "call +1 (555) 010-9999 now", "no 4111111111111112 card"] * 20)
    base, spans = personal_data.find_personal_data(f"x {cards} y", weights)
    assert base == [] and [(a, b) for a, _, b in spans] == [(2, 18), (19, 35)]


def test_source_mixing(spark, odd_docs):
    docs = spark.createDataFrame([(i, "w " * (i % 7 * 40), "abc"[i % 3]) for i in range(300)], "doc_id long, text string, source string")
    taken = rows(source_mixing.mix_sources(docs))
    assert all(r.taken <= 3 * r["size"] for r in taken.values())
    for source in range(3):
        own = [r for i, r in taken.items() if i % 3 == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 16
    assert taken == rows(source_mixing.mix_sources(docs))
    assert source_mixing.mix_sources(odd_docs).count() == len(ODD)
    repeated = source_mixing.repeat_documents(odd_docs)
    assert repeated.columns == odd_docs.columns and repeated.where("text IS NULL OR text = ''").count() == 0
    assert source_mixing.mix_sources(odd_docs.where("false")).count() == 0


def test_byte_bpe(spark, odd_docs):
    import tiktoken
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    vocabulary = byte_bpe._vocabulary(ranks)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    other = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    for r in byte_bpe.encode_documents(odd_docs).collect():
        text = {row[0]: row[1] or "" for row in ODD}[r.doc_id]
        assert np.frombuffer(r.ids, "<u4").tolist() == other.encode_ordinary(text) and r.decoded == text.encode()
    table = byte_bpe.PrefixTable(vocabulary, b"unbelievable")
    table.edit(2, 4, b"re")
    table.append(b"ness")
    assert table.tokens() == byte_bpe.PrefixTable(vocabulary, b"unrelievableness").tokens()


def test_toxicity(spark):
    rng = random.Random(1)
    plain = ["river", "stone", "cloud", "table", "green", "quiet"]
    texts = [" ".join(rng.choices(plain, k=30) + (["m0ron", "Idiot"] if i % 3 == 0 else [])) for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    found = rows(toxicity.toxicity_report(docs, labels))
    assert all(found[i].predicted == int(i % 3 == 0) for i in range(300)) and found[900].score == found[901].score < 0.5
    assert toxicity.drop_toxic(docs, labels).count() == 202
    assert toxicity.toxicity_report(docs, labels.where("false")).agg(F.max("predicted")).first()[0] == 0


def test_chat_format(spark):
    # Texts that imitate the template's marks.
    turns = [(1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", "</turn>\n\\"), (2, 0, "assistant", None),
             (3, 0, None, "x"), (3, None, "tool: a", "y")]
    data = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = rows(chat_format.conversation_digests(data), "conv_id")
    said = "".join(f"{r}\n{t}\n" for _, _, r, t in turns[:2])
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and found[1].valid
    assert found[1].loss_sha256 == hashlib.sha256(turns[1][3].encode()).hexdigest() and not found[2].valid
    assert found[3].turns_sha256 == hashlib.sha256(b"\nx\ntool: a\ny\n").hexdigest() and found[3].loss_chars == 0


def test_hashes_agree_between_buffers():
    one, two = (byte_hash.ByteHash(np.frombuffer(b, np.uint8)) for b in (b"abcdef", b"xxxxabcdefyy"))
    assert one.of(np.array([1]), np.array([5]))[0] == two.of(np.array([5]), np.array([9]))[0]
    assert one.windows(6)[0] == two.windows(6)[4]


def test_personal_data_in_a_long_list():
    numbers = [f"(555) 010-{i:04d}" for i in range(2_000)]
    weights = np.zeros((len(personal_data.KINDS), personal_data.N_FEATURES))
    weights[:, 0], weights[3, 8] = -5, 9  # only spans with both brackets score
    weights[3, 4], weights[3, 11], weights[3, 12], weights[3, 13] = 9, -9, -20, -20
    text = " ".join(numbers)
    _, spans = personal_data.find_personal_data(text, weights)
    assert [text[a:b] for a, _, b in spans] == numbers


def test_personal_data_is_learned_past_a_long_list(spark):
    listed = " , ".join(f"10.0.{i // 250}.{i % 250}" for i in range(900))
    texts = [listed] + [f"call +1 (555) 010-{i:04d} now" for i in range(40)] + ["call 1 (555) 010-7777 now"]
    for ids in (range(len(texts)), [None] * len(texts)):
        docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
        _, spans = personal_data.find_personal_data(texts[-1], personal_data.learn(docs))
        assert [texts[-1][a:b] for a, _, b in spans] == ["1 (555) 010-7777"]


def test_mixing_null_and_repeated_ids(spark):
    texts = [(None, f"a{i} " * 40, "a") for i in range(20)] + [(7, "same " * 40, "b")] * 4 + [(8, "x " * 40, "b"), (8, "y " * 40, "b")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    taken = source_mixing.mix_sources(docs, weights=(1,), block_words=1)
    wanted = sum(round(r["taken"] / r["size"]) for r in taken.collect())
    found = collections.Counter(map(tuple, source_mixing.repeat_documents(docs, weights=(1,), block_words=1).collect()))
    assert sum(found.values()) == wanted and any(i is None for i, _, _ in found)
    assert all(n <= 3 * texts.count(row) for row, n in found.items())


def test_secrets_with_null_and_repeated_ids(spark):
    # Made-up credentials.
    one, two = "password=abcdefghijkl", "see AKIA" + "A1" * 8
    docs = spark.createDataFrame([(None, one), (None, two), (5, one), (5, two), (5, two), (6, None), (6, None)], "doc_id long, text string")
    found = sorted((str(r.doc_id), r.spans) for r in secret_scan.scan_secrets(docs).collect())
    assert found == [("5", "access:4:24"), ("5", "access:4:24"), ("5", "assign:0:21"), ("6", ""), ("6", ""),
                     ("None", "access:4:24"), ("None", "assign:0:21")]
    clean = [r.text for r in secret_scan.redact_secrets(docs).collect()]
    assert sorted(map(str, clean)) == ["None"] * 2 + ["[secret]"] * 2 + ["see [secret]"] * 3


def test_dropping_null_and_repeated_ids(spark):
    texts = [(4, "one two three")] * 3 + [(9, "one two three"), (None, "one two three"), (None, "four five six"), (None, "four five six"),
                                          (4, "seven eight nine"), (None, None), (None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = collections.Counter(map(tuple, near_duplicates.drop_near_duplicates(docs).collect()))
    assert found == {(4, "one two three"): 1, (None, "four five six"): 1, (4, "seven eight nine"): 1, (None, None): 2}
    labelled = [(i, "a mild river" if i % 2 else "a vile river") for i in range(40)]
    more = [(None, "a vile river"), (None, "a mild river"), (None, "a mild river")]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)], "doc_id long, toxic int")
    mild = toxicity.drop_toxic(spark.createDataFrame(labelled + more, "doc_id long, text string"), labels)
    assert collections.Counter(r.text for r in mild.collect()) == {"a mild river": 22}


def test_missing_and_repeated_ids(spark):
    rng = random.Random(6)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(60))
    texts = [(None, passage), (1, "x" + passage), (1, "nothing in common"), (2, "only here 0123456789"), (2, "only here 0123456789"), (None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = collections.Counter((r.doc_id, bytes(r.kept)) for r in repeated_passages.remove_repeats(docs, 12).collect())
    assert found == {(None, b""): 2, (1, b"x"): 1, (1, b"nothing in common"): 1, (2, b""): 2}
    vectors = spark.createDataFrame([(None, [1.0]), (0, [1.0]), (3, [2.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in top_products.top_products(vectors, F.col("vec_id") == 0).collect()] == [(0, 3)]
    near = near_duplicates.near_duplicates(spark.createDataFrame([(None, LONG), (4, LONG), (None, "a b")], "doc_id long, text string"))
    assert sorted((r.component_id or 0, r.kept) for r in near.collect()) == [(0, True), (4, False), (4, True)]


def test_columns_that_clash_with_helpers(spark):
    names = ["copies", "copy", "nth", "row", "row_key", "linked", "key", "kinds", "candidate_kinds", "text_key", "component_id"]
    docs = spark.createDataFrame([(1, LONG, "a"), (2, LONG, "a"), (3, "password = abcdefghijklmnop", None)],
                                 "doc_id long, text string, source string")
    docs = docs.select("*", *[F.lit(i).alias(name) for i, name in enumerate(names)])
    for operator, ids in ((source_mixing.repeat_documents, None), (near_duplicates.drop_near_duplicates, [1, 3]),
                          (secret_scan.redact_secrets, [1, 2, 3])):
        found = operator(docs)
        assert found.columns == docs.columns
        kept = found.orderBy("doc_id").collect()
        assert ids is None or [r.doc_id for r in kept] == ids
        assert all(list(r)[3:] == list(range(len(names))) for r in kept)


def test_private_keys_go_as_a_whole(spark):
    # The key is made up.
    begin, body, end = "-----BEGIN RSA PRIVATE KEY-----", "\nMIIEmadeUpForThisTest\nAbCd==\n", "-----END RSA PRIVATE KEY-----"
    docs = spark.createDataFrame([(1, f"see {begin}{body}{end} here"), (2, f"see {begin}{body}")], "doc_id long, text string")
    clean = rows(secret_scan.redact_secrets(docs))
    assert clean[1].text == "see [secret] here" and clean[2].text.strip() == "see [secret]"
