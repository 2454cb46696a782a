"""Text operators against plain versions of what they compute, on small rows."""

import hashlib
import heapq
import random
import re
from fractions import Fraction
from itertools import product

import numpy as np
import xxhash
from pyspark.sql import functions as F

from starloom.llm import chat_format, edit_fingerprints, personal_data, secret_scan, source_mixing, toxicity

HALF = 1 << 63


def _hash(*parts) -> int:
    """The signed 64-bit hash that Spark gives texts, longs and (as 4 bytes) ints."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part if isinstance(part, bytes) else part.to_bytes(8, "little", signed=True), seed)
    return (seed ^ HALF) - HALF


def _order_min_hashes(words: list[str]) -> str:
    """Under each order, rank all numbered runs and hash the first two as the text has them."""
    runs, seen = [], {}
    for place in range(max(1, len(words) - 2)):
        run = _hash(*[w.encode() for w in words[place:place + 3]]) >> 24
        seen[run] = seen.get(run, -1) + 1
        runs.append((_hash(run, seen[run].to_bytes(4, "little")) >> 24, place))
    found = ""
    for order in range(64):
        start = (order << 34) - (1 << 39)
        first = heapq.nsmallest(2, runs, key=lambda r: ((r[0] - start) % (1 << 40), r[1]))
        one, two = sorted((first * 2)[:2], key=lambda r: r[1])
        found += f"{_hash(one[0], two[0]) & 0xFFFFFFFF:08x}"
    return found


def test_fingerprints_equal_ranking_all_runs(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcde", k=n)) for n in (1, 2, 3, 4, 5, 9, 40, 200)] + ["same same same same same", ""]
    got = spark.createDataFrame(enumerate(texts), "i int, t string").orderBy("i").select(edit_fingerprints.fingerprint(F.col("t"))).collect()
    assert [r[0] for r in got] == [_order_min_hashes(t.split()) for t in texts]


def test_fingerprints_of_texts_without_spaces(spark):
    rng = random.Random(9)
    prose = "".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(3000))
    emoji = "".join(chr(rng.randrange(0x1F300, 0x1F5FF)) for _ in range(500))
    pairs = [(t, t[:len(t) // 2] + "x" + t[len(t) // 2 + 1:]) for t in (prose, emoji)] + [(prose, prose[::-1])]
    one, two = edit_fingerprints.fingerprint(F.col("a")), edit_fingerprints.fingerprint(F.col("b"))
    near = [r[0] for r in spark.createDataFrame(pairs, "a string, b string").select(edit_fingerprints.likeness(one, two)).collect()]
    assert near[0] > 0.9 and near[1] > 0.9 and near[2] < 0.1
    words = edit_fingerprints._words(F.col("a"))
    split = spark.createDataFrame([(f"ab {emoji} c",)], "a string").select(words).first()[0]
    assert split == ["ab", emoji[:32], *emoji[32:], "c"]


def test_secrets_equal_matching_every_rule_everywhere(spark):
    # Made-up credentials, whole and cut short.
    pieces = ["password", "PASSWD", "api_key", "token", '"', " = ", ": ", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "abc.def-",
              "ghp_" + "a1" * 18, "xoxb-1234567890", "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "\n", " ", "é\U0001f642"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(pieces, k=rng.randrange(14))) + "." for _ in range(300)]
    expected = []
    for text in texts:
        spans = []
        for place, rule in enumerate(secret_scan.RULES):
            spans += [(m.start(), place, f"{rule.kind}:{m.start()}:{m.end()}") for m in re.finditer(rule.pattern, text, re.ASCII)
                      if len(m[rule.group]) >= rule.least]
        expected.append(",".join(s for _, _, s in sorted(spans)))
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in secret_scan.scan_secrets(docs).collect()}
    assert [got[i] for i in range(len(texts))] == expected


def test_seats_equal_dealing_one_by_one(spark):
    rng = random.Random(2)
    rows, expected = [], {}
    for group in range(25):
        votes, seats = [rng.randrange(1, 90) for _ in range(rng.randrange(1, 9))], rng.randrange(0, 60)
        rows += [(group, i, float(v), seats) for i, v in enumerate(votes)]
        won = [0] * len(votes)
        for _ in range(seats):
            won[max(range(len(votes)), key=lambda i: (Fraction(votes[i], 2 * won[i] + 1), -i))] += 1
        expected |= {(group, i): n for i, n in enumerate(won)}
    units = spark.createDataFrame(rows, "place int, unit int, votes double, seats long")
    got = {(r.place, r.unit): r.won for r in source_mixing.apportion(units, ["place"], "unit", "votes", "seats").collect()}
    assert got == expected


def test_toxic_weight_equals_plain_search():
    rng = random.Random(1)
    entries = tuple({" " + "".join(rng.choices("ab ", k=rng.randrange(1, 5))): rng.choice([0.5, 1.0, 2.0]) for _ in range(12)}.items())
    for _ in range(200):
        text = "".join(rng.choices("abAB4а. ", k=rng.randrange(40)))
        folded = toxicity.fold(text)
        total = sum(w for entry, w in entries for i in range(len(folded)) if folded.startswith(entry, i))
        assert toxicity.weigh(text, entries)[0] == total


def test_segmentation_equals_trying_all():
    """Every choice of spans that don't overlap, on short runs."""
    rng = np.random.default_rng(4)
    for text in ("+1 (555) 010-99", "10.0.0.1 12", "a.b@c.de 1234567", "4111 1111 1111"):
        bounds = personal_data.token_bounds(text, 0, len(text))
        whole = personal_data.lattice(text, bounds)
        for _ in range(10):
            weights = rng.normal(size=(len(personal_data.KINDS), personal_data.N_FEATURES))
            scores = (whole.features @ weights.T).max(axis=1)
            value = dict(zip(whole.spans, scores.tolist()))

            def best(a: int) -> float:
                if a == len(bounds) - 1:
                    return 0.0
                return max([best(a + 1), *(value[a, b] + best(b) for b in range(a + 1, len(bounds)) if (a, b) in value)])

            at = {place: i for i, place in enumerate(bounds)}
            found = personal_data.decode(text, 0, len(text), weights)
            assert abs(sum(value[at[a], at[b]] for a, _, b in found) - best(0)) < 1e-9
            assert all(one[2] <= two[0] for one, two in zip(found, found[1:]))


def test_chats_read_back_as_they_were(spark):
    # Made-up turns that imitate the template's marks.
    pieces = ["\\", "### ", "User:", "Assistant:", "</turn>", "\n", " ok", "é\U0001f642", "\\### "]
    rng = random.Random(7)
    turns = [(conv, turn, ("user", "assistant")[turn % 2], "".join(rng.choices(pieces, k=rng.randrange(7))))
             for conv, turn in product(range(60), range(4))]
    data = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in chat_format.conversation_digests(data).collect():
        own = [t for t in turns if t[0] == r.conv_id]
        said = "".join(t[3] for t in own if t[2] == "assistant")
        assert r.n_turns == 4 and r.turns_sha256 == digest("".join(f"{t[2]}\n{t[3]}\n" for t in own))
        assert r.loss_chars == len(said) and r.loss_sha256 == digest(said)
