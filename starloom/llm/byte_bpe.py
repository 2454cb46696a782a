"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For every prefix of a piece of text exactly one token can end its encoding.
``PrefixTable`` stores that token per prefix: a token ending at a byte is the
right one if it may follow the last token of the prefix before it.  Appending
bytes extends the table, and after an edit only the entries from the edit on
are made anew.  The encoding is read off backwards from the end.

The split pattern cuts a text into pieces that are encoded on their own; each
task remembers the pieces it has met, up to a fixed number.  Defined results
for odd input: a null text is empty and has no tokens; a piece of any length
takes time in proportion to its length; other columns are ignored.
"""

from __future__ import annotations

import base64
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Pieces that a task remembers before it starts afresh.
MOST_PIECES = 400_000
NEVER = 1 << 40


class Vocabulary:
    """Tokens with their ranks, and for each token the two it is merged from."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Lengths of the tokens that end in given three bytes.
        lengths: dict[bytes, set[int]] = {}
        for token in ranks:
            if len(token) > 2:
                lengths.setdefault(token[-3:], {1, 2}).add(len(token))
        self.lengths = {end: sorted(found, reverse=True) for end, found in lengths.items()}
        self.merged = {}  # (left, right) -> token
        # For each token what stands at its right and left edge as it is built:
        # (part, rank of the merge that takes the part up).
        self.right_edge: dict[int, list[tuple[int, int]]] = {}
        self.left_edge: dict[int, list[tuple[int, int]]] = {}
        self.follows: dict[tuple[int, int], bool] = {}
        for rank, token in sorted(self.tokens.items()):
            self.right_edge[rank], self.left_edge[rank] = [(rank, NEVER)], [(rank, NEVER)]
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut], NEVER), ranks.get(token[cut:], NEVER)
                if left < rank and right < rank and self._stay_apart(left, right):
                    self.merged[left, right] = rank
                    self.right_edge[rank] += [(part, min(until, rank)) for part, until in self.right_edge[right]]
                    self.left_edge[rank] += [(part, min(until, rank)) for part, until in self.left_edge[left]]
                    break

    def _stay_apart(self, left: int, right: int) -> bool:
        """No merge crosses the seam while both tokens are being built.  Of
        equal merges the leftmost comes first."""
        for one, taken in self.right_edge[left]:
            for other, gone in self.left_edge[right]:
                merge = self.merged.get((one, other), NEVER)
                if merge < taken and merge <= gone and merge < NEVER:
                    return False
        return True

    def may_follow(self, left: int, right: int) -> bool:
        known = self.follows.get((left, right))
        if known is None:
            if len(self.follows) > 300_000:
                self.follows.clear()
            known = self.follows[left, right] = self._stay_apart(left, right)
        return known


class PrefixTable:
    """The last token of every prefix of ``data``."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        ranks, follow, lengths = self.vocabulary.ranks, self.vocabulary.may_follow, self.vocabulary.lengths
        last = self.last
        begin = len(self.data)
        self.data = data = self.data + more
        for end in range(begin + 1, len(data) + 1):
            for length in lengths.get(data[max(0, end - 3):end], (2, 1)):
                start = end - length
                token = ranks.get(data[start:end]) if start >= 0 else None
                if token is not None and (not start or follow(last[start], token)):
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks single bytes")

    def edit(self, start: int, end: int, new: bytes) -> None:
        """Replace data[start:end]; entries up to ``start`` are kept."""
        rest = new + self.data[end:]
        self.data = self.data[:start]
        del self.last[start + 1:]
        self.append(rest)

    def tokens(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[self.last[end]])
        return found[::-1]


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _vocabulary(ranks_file: bytes) -> Vocabulary:
    pairs = (line.split() for line in ranks_file.splitlines() if line)
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in pairs})


@lru_cache(maxsize=1)
def split_pattern() -> re.Pattern:
    """English clitics, then runs of letters, numbers or other characters with
    an optional space before them, then white space.

    The standard library lacks Unicode categories, so their characters are
    written out as ranges.
    """
    def ranges(wanted) -> str:
        found: list[list[int]] = []
        for code in range(sys.maxunicode + 1):
            if wanted(code):
                if found and found[-1][1] == code - 1:
                    found[-1][1] = code
                else:
                    found.append([code, code])
        return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in found)

    category = [unicodedata.category(chr(code))[0] for code in range(sys.maxunicode + 1)]
    letters, numbers = ranges(lambda c: category[c] == "L"), ranges(lambda c: category[c] == "N")
    white = r"\t-\r \x85" + ranges(lambda c: category[c] == "Z" and c != 32)
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{white}{letters}{numbers}]+"
                      f"|[{white}]+(?![^{white}])|[{white}]+")


class Encoder:
    """Encodes texts to little-endian 32-bit ids and back."""

    def __init__(self, ranks_file: bytes):
        self.vocabulary = _vocabulary(ranks_file)
        self.pieces: dict[str, bytes] = {}
        self.find = split_pattern().findall
        self.bytes_of = [self.vocabulary.tokens.get(i, b"") for i in range(max(self.vocabulary.tokens) + 1)]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces in order, so that each starts from the prefix
        table of the one before and only its own ending is worked out."""
        table = PrefixTable(self.vocabulary)
        for piece in sorted(pieces):
            data = piece.encode()
            whole = self.vocabulary.ranks.get(data)
            if whole is None:
                same = len(os.path.commonprefix((table.data, data)))
                table.edit(same, len(table.data), data[same:])
            self.pieces[piece] = np.array([whole] if whole is not None else table.tokens(), "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.pieces) > MOST_PIECES:
            self.pieces.clear()
        found = [self.find(text) for text in texts]
        self._learn(list(set().union(*found).difference(self.pieces)))
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in found]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _encoder(ranks_file: bytes) -> Encoder:
    return Encoder(ranks_file)


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """doc_id, ids (little-endian 32-bit numbers) and decoded (the bytes that
    the ids stand for) of each document.  The vocabulary file is read where
    the job is started and sent to the tasks."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = encoder.encode([text or "" for text in part.column(1).to_pylist()])
                yield pa.record_batch([part.column(0), pa.array(ids, pa.binary()),
                                       pa.array(map(encoder.decode, ids), pa.binary())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary, decoded binary")


def token_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes."""
    return encode_documents(docs, ranks_path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def run_token_digests(spark: SparkSession, source: str) -> DataFrame:
    return token_digests(read_table(spark, source, "documents"))
