"""BPE encoding and decoding by contiguous rank arrays.

A short word is held as the boundaries of its parts beside the rank at which
each part would merge with the next.  The smallest rank is looked for in the
whole array, its boundary is deleted, and the ranks of the two neighbours are
made anew, until nothing merges.  Such arrays are short and scanned in no time;
for long words, where scanning again and again would take the square of the
length, a heap hands out the same merges in the same order.

The vocabulary comes as a ``tokenizer.json`` file with a byte-level BPE model.
Texts are cut where a space begins a new word, which is always a seam between
tokens, so each different stretch of a batch is encoded once and the ids of a
text are put together from those of its stretches.

Defined results for odd input: a null text is empty and has no tokens; a
special token's string inside a text stands for that token; repeated rows and
ids are encoded row by row; columns other than ``doc_id`` and ``text`` are
ignored.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.byte_bpe import split_pattern
from starloom.llm.byte_hash import text_buffers
from starloom.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Words of up to this many bytes are merged by scanning their rank array.
SHORT = 200
#: Stretches of text that a task remembers before it starts afresh.
MOST_STRETCHES = 500_000

#: Kinds of bytes between which words part: 0 beyond ASCII or white space,
#: 1 apostrophe, 2 other signs, 3 digits, 4 letters.
KIND = np.array([4 if chr(b).isalpha() else 3 if chr(b).isdigit() else 1 if b == 39 else 0 if b in (32, *range(9, 14)) else 2
                 for b in range(128)] + [0] * 128, np.uint8)
#: Stretches that are a word as they stand.
ONE_WORD = re.compile(rb" ?(?:[A-Za-z]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)")


def printed_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabulary files:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = sorted(set(range(256)).difference(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class RankArrayEncoder:
    """Encodes and decodes texts with the vocabulary of a ``tokenizer.json``."""

    def __init__(self, file: bytes):
        rules = json.loads(file)
        model, steps = rules["model"], rules["pre_tokenizer"] or {}
        added = rules["added_tokens"]
        unsupported = [name for name, used in {
            "normalizer": rules["normalizer"], "model": model["type"] != "BPE", "pre_tokenizer": steps.get("type") != "ByteLevel",
            "prefix space": steps.get("add_prefix_space"), "ignore_merges": model.get("ignore_merges"),
            "added token options": any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)}.items() if used]
        if unsupported:
            raise ValueError(f"the tokenizer file uses what this encoder lacks: {', '.join(unsupported)}")
        byte_of = printed_bytes()

        def raw(token: str) -> bytes:
            return bytes(map(byte_of.__getitem__, token))

        ids = {raw(token): i for token, i in model["vocab"].items()}
        self.special = {t["content"].encode(): t["id"] for t in added}
        tokens = {i: token for token, i in (ids | self.special).items()}
        self.size = max(tokens) + 1
        spelled = [tokens.get(i, b"") for i in range(self.size)]
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_at = np.cumsum([0, *map(len, spelled)])
        self.id_of_byte = np.array([ids[bytes([b])] for b in range(256)], np.int32)

        merges: dict[int, int] = {}  # left id * size + right id -> rank
        self.merged = np.zeros(len(model["merges"]) + 1, np.int32)
        for rank, pair in enumerate(model["merges"]):
            left, right = map(raw, pair.split(" ") if isinstance(pair, str) else pair)
            merges.setdefault(ids[left] * self.size + ids[right], rank)
            self.merged[rank] = ids[left + right]
        self.never = len(model["merges"])
        self.pairs = np.array(sorted(merges), np.int64)
        self.ranks = np.array([merges[pair] for pair in self.pairs.tolist()], np.int32)

        special = "|".join(re.escape(t["content"]) for t in sorted(added, key=lambda t: -len(t["content"])))
        self.cut_special = re.compile(f"({special or '(?!)'})")
        self.find_special = re.compile((special or "(?!)").encode())
        # A space starts a word unless white space or a special token may follow.
        self.opens = np.ones(256, bool)
        self.opens[[32, *range(9, 14), 0xC2, 0xE1, 0xE2, 0xE3, *{token[0] for token in self.special}]] = False
        self.find = split_pattern().findall
        self.always = {token: np.int32(i).tobytes() for token, i in self.special.items()}
        self.known = dict(self.always)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank at which each pair of neighbouring parts merges; parts below 0
        stand for none."""
        pair = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * self.size + right)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], np.int32(self.never))

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word.  All words of a call keep their rank arrays as the
        rows of one table and go through their merges side by side."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        parts = np.full((len(words), sizes.max()), -1, np.int32)
        parts[np.arange(parts.shape[1]) < sizes[:, None]] = self.id_of_byte[np.frombuffer(b"".join(words), np.uint8)]
        ranks, who, found = self.ranks_of(parts[:, :-1], parts[:, 1:]), np.arange(len(words)), [b""] * len(words)
        while len(who):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(who), np.int64)
            rank = ranks[np.arange(len(who)), at] if ranks.shape[1] else np.full(len(who), self.never)
            done = rank == self.never
            if done.any():
                rows = parts[done]
                ids, ends = rows[rows >= 0].tobytes(), np.cumsum((rows >= 0).sum(axis=1)) * 4
                for word, begin, end in zip(who[done].tolist(), [0, *ends.tolist()], ends.tolist()):
                    found[word] = ids[begin:end]
                parts, ranks, who, at, rank = parts[~done], ranks[~done], who[~done], at[~done], rank[~done]
                if not len(who):
                    break
            row, column = np.arange(len(who)), np.arange(parts.shape[1] - 1)
            parts[row, at] = self.merged[rank]
            parts = np.take_along_axis(parts, column + (column > at[:, None]), axis=1)
            ranks = np.take_along_axis(ranks, column[:-1] + (column[:-1] >= at[:, None]), axis=1)
            for near in (at - 1, at):
                use = (near >= 0) & (near < ranks.shape[1])
                row, near = np.flatnonzero(use), near[use]
                ranks[row, near] = self.ranks_of(parts[row, near], parts[row, near + 1])
        return found

    def merge_long(self, word: bytes) -> bytes:
        """The same merges, smallest rank and then leftmost first, from a heap."""
        ids = self.id_of_byte[np.frombuffer(word, np.uint8)]
        ranks, size = self.ranks_of(ids[:-1], ids[1:]).tolist(), len(word)
        part, after, before = [*ids.tolist(), -1], list(range(1, size + 2)), list(range(-1, size))
        heap = [(rank, i, part[i], part[i + 1]) for i, rank in enumerate(ranks) if rank < self.never]
        heapq.heapify(heap)
        while heap:
            rank, at, left, right = heapq.heappop(heap)
            gone = after[at]
            if part[at] != left or gone >= size or part[gone] != right:
                continue
            part[at], part[gone], after[at] = int(self.merged[rank]), -1, after[gone]
            before[after[at]] = at
            for a, b in ((before[at], at), (at, after[at])):
                if a >= 0 and b < size:
                    rank = int(self.ranks_of(np.array(part[a]), np.array(part[b])))
                    if rank < self.never:
                        heapq.heappush(heap, (rank, a, part[a], part[b]))
        return np.array([i for i in part if i >= 0], np.int32).tobytes()

    def _learn(self, stretches: list[bytes]) -> None:
        """Cut stretches into words by the split pattern and encode new words."""
        mixed, words = {}, set()
        for stretch in stretches:
            if ONE_WORD.fullmatch(stretch):
                words.add(stretch)
            elif self.find_special.search(stretch):
                mixed[stretch] = [word for part in self.cut_special.split(stretch.decode())
                                  for word in ([part] if part.encode() in self.special else self.find(part))]
            else:
                found = self.find(stretch.decode())
                if len(found) == 1:
                    words.add(stretch)
                else:
                    mixed[stretch] = found
        parts = {stretch: [word.encode() for word in found] for stretch, found in mixed.items()}
        words = sorted(words.union(*parts.values()).difference(self.known), key=len)
        at = 0
        while at < len(words) and len(words[at]) <= SHORT:
            # Words of like length share a table.
            end = at
            while end < len(words) and end - at < 20_000 and len(words[end]) <= len(words[at]) + 2:
                end += 1
            self.known.update(zip(words[at:end], self.merge_short(words[at:end])))
            at = end
        self.known.update((word, self.merge_long(word)) for word in words[at:])
        for stretch, found in parts.items():
            self.known[stretch] = b"".join(map(self.known.__getitem__, found))

    def encode(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, where each text's begin) for UTF-8 texts
        that lie in ``data`` from each offset to the next."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        if len(self.known) > MOST_STRETCHES:
            self.known = dict(self.always)
        kind, cut = KIND[data], np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 32) & self.opens[data[1:]]
        cut[1:-1] |= (kind[:-1] != kind[1:]) & (kind[:-1] > 1) & ((kind[1:] > 1) | (kind[1:] == 1) & (kind[:-1] > 2))
        for match in self.find_special.finditer(data):
            cut[match.start() + 1:match.end()] = False
        cut[offsets] = True
        cut = np.flatnonzero(cut)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cut) - 1, [
            None, pa.py_buffer(cut), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        _, ends, blob = pieces.dictionary.buffers()
        ends, blob = np.frombuffer(ends, np.int64)[:len(pieces.dictionary) + 1].tolist(), blob.to_pybytes()
        stretches = [blob[begin:end] for begin, end in zip(ends, ends[1:])]
        self._learn([stretch for stretch in stretches if stretch not in self.known])
        found = list(map(self.known.__getitem__, stretches))
        ids, at = _pick(np.frombuffer(b"".join(found), np.int32), np.cumsum([0, *map(len, found)]) // 4, pieces.indices.to_numpy())
        return ids, at[np.searchsorted(cut, offsets)]

    def decode(self, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bytes of all texts in a row, where each text begins)."""
        data, ends = _pick(self.spelled, self.spelled_at, ids)
        return data, ends[at]


def _pick(values: np.ndarray, at: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs values[at[w]:at[w + 1]] for each w, in a row, and their bounds."""
    sizes = np.diff(at)[which]
    bounds = np.zeros(len(which) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return values[np.repeat(at[which] - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds


@lru_cache(maxsize=1)
def _encoder(file: bytes) -> RankArrayEncoder:
    return RankArrayEncoder(file)


def encode_texts(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """doc_id, ids and decoded (the text that the ids stand for) of each
    document.  The vocabulary file, by default the one in the folder that
    ``TOKENIZER_DIR`` names, is read where the job is started and sent to the
    tasks."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, "rb") as opened:
        file = docs.sparkSession.sparkContext.broadcast(opened.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(file.value)
        for batch in batches:
            for row, offsets, data in text_buffers(batch.column(1), 1 << 20):
                ids, at = encoder.encode(offsets, data)
                text, text_at = encoder.decode(ids, at)
                decoded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [
                    None, pa.py_buffer(text_at), pa.py_buffer(text)]).cast(pa.binary()).cast(pa.string())
                yield pa.record_batch([batch.column(0).slice(row, len(at) - 1),
                                       pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids)), decoded],
                                      ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text."""
    return encode_texts(docs, vocabulary_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256)
        .alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def run_encoding_digests(spark: SparkSession, source: str) -> DataFrame:
    return encoding_digests(read_table(spark, source, "documents"))
