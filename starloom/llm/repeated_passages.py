"""Remove long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes must meet its copies in one task.  For that
each string is keyed by a stretch in its middle, chosen by its own bytes (the
smallest hash among its short substrings), so equal strings have equal keys.
Neighbouring strings with one key travel as one segment; segments that are
equal are sorted once, with the number of their copies.

A passage that very many texts share gives one key many different segments.
Such segments are cut again into narrower ones, whose keys take in more of each
string, so they part by what surrounds the passage; the narrowest hold a single
string each.  No task therefore sorts more than a bounded number under one key.

In a task the segments' suffixes are put in order by two-stage sorting: only
suffixes smaller than their successors are sorted directly, the others follow
from them by scanning the buckets of first bytes.  Neighbours in that order
whose common prefix reaches ``length`` are repeated strings.

Defined results for odd input: a null text is empty, texts shorter than
``length`` stay as they are, matches never cross documents, and columns other
than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.byte_hash import ByteHash, mix, text_buffers
from starloom.session import ensure_checkpoint_dir
from starloom.sources.tables import read_table

LENGTH = 400
#: Closes each segment; never part of UTF-8.
END = 255
#: Bytes of segments sorted at once, more only if they share a key.
BATCH = 1 << 19
#: Different segments under one key that are sorted together.
CROWD = 100
#: Bytes of text that are looked at together; the work takes over a hundred
#: times as much memory.
PIECE = 1 << 19


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[:count], onward[width - 1:width - 1 + count])


def _reach(length: int) -> int:
    """At most so many neighbouring strings share a segment."""
    return -(-(length - max(1, length // 6) + 1) // 2)


def _segments(offsets: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text number, key, content, first string, number of strings and offset
    of the shared stretch of each segment of a buffer of texts."""
    gram = max(1, length // 6)
    half = _reach(length)
    width = length - gram + 1
    hashes = ByteHash(data)
    grams = hashes.windows(gram)
    place = np.arange(len(grams), dtype=np.uint64)
    low = np.uint64((1 << 23) - 1)
    middle = (_least_in_windows((grams & ~low) | place, width) & low).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    start = np.flatnonzero(text[:len(data) - length + 1] == text[length - 1:])
    middle = middle[start]
    part = (middle - start) // half
    core = middle - part * half
    new = np.ones(len(start), bool)
    new[1:] = (middle[1:] != middle[:-1]) | (part[1:] != part[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(start)))
    begin, core, part = start[first], core[first], part[first]
    key = hashes.of(core, core + length - half + 1) ^ mix(part.astype(np.uint64))
    content = hashes.of(begin, begin + count + length - 1) ^ mix((core - begin).astype(np.uint64) * np.uint64(4096)
                                                                + count.astype(np.uint64))
    return text[begin], key.view(np.int64), content.view(np.int64), begin - offsets[text[begin]], count, core - begin


def segments(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, key, content, first (byte offset), count, and core (where the
    stretch that all its strings share begins) of all segments."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_buffers(batch.column(1), PIECE):
                # A very long text is looked at in pieces that overlap.
                for at in range(0, max(1, len(data) - length + 1), PIECE) if len(data) > 2 * PIECE else (0,):
                    piece = data[at:at + PIECE + length - 1] if len(data) > 2 * PIECE else data
                    if len(piece) < length:
                        continue
                    bounds = np.array([0, len(piece)]) if len(data) > 2 * PIECE else offsets
                    text, key, content, first, count, core = _segments(bounds, piece, length)
                    yield pa.record_batch([batch.column(0).take(pa.array(row + text)), pa.array(key), pa.array(content),
                                           pa.array(first + at), pa.array(count.astype(np.int32)), pa.array(core.astype(np.int32))],
                                          ["doc_id", "key", "content", "first", "count", "core"])

    return docs.select("doc_id", "text").where(F.octet_length("text") >= length) \
        .mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, key long, content long, first long, count int, core int")


def _sorted_directly(words: np.ndarray, hashes: ByteHash, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of their first ``depth`` bytes.  Ties are taken
    up again behind what all of a group have in common."""
    order = starts[np.argsort(words[starts], kind="stable")]
    first = words[order]
    new = np.ones(len(order), bool)
    new[1:] = first[1:] != first[:-1]
    group, slots = np.cumsum(new), np.arange(len(order))
    seen = np.full(len(order), 8)
    while True:
        new = np.ones(len(slots), bool)
        new[1:] = group[1:] != group[:-1]
        tied = ~(new & np.append(new[1:], True)) & (seen < depth)
        slots, group, seen = slots[tied], group[tied], seen[tied]
        if not len(slots):
            return order
        new = np.ones(len(slots), bool)
        new[1:] = group[1:] != group[:-1]
        head = np.flatnonzero(new)
        member = np.cumsum(new) - 1
        at = order[slots]
        for step in (depth, 128, 32, 8):
            reach = np.minimum(step, depth - seen)
            content = hashes.of(at + seen, at + seen + reach)
            equal = np.logical_and.reduceat(content == content[head][member], head)[member]
            seen = np.where(equal, seen + reach, seen)
        value = words[at + seen]
        turn = np.lexsort((value, member))
        order[slots] = at[turn]
        value = value[turn]
        split = new.copy()
        split[1:] |= value[1:] != value[:-1]
        group, seen = np.cumsum(split), seen + 8


def suffix_order(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted suffixes of ``data`` in the order of their first ``depth``
    bytes.  ``data`` begins with ``END`` and ends with ``depth + 8`` of it."""
    size = len(data)
    step = np.sign(np.diff(data.astype(np.int16), append=END))
    turn = np.minimum.accumulate(np.where(step != 0, np.arange(size), size - 1)[::-1])[::-1]
    smaller = step[turn] >= 0
    # A suffix larger than its successor needs the successor's place, and so
    # on up to one that is sorted directly.
    last = np.maximum.accumulate(np.where(smaller, np.arange(size), -1))
    chain = np.append(-1, last[:-1]) + 1
    total = np.append(0, np.cumsum(wanted))
    needed = (total[1:] > total[chain]) & (data != END)

    words = np.zeros(size, np.uint64)
    for byte in range(8):
        words[:size - byte] |= data[byte:].astype(np.uint64) << np.uint64(56 - 8 * byte)
    direct = _sorted_directly(words, ByteHash(data), np.flatnonzero(needed & smaller), depth)
    cuts = np.searchsorted(data[direct], np.arange(END + 1))
    induced: list[list[np.ndarray]] = [[] for _ in range(END + 1)]
    larger, buckets = needed & ~smaller, []
    for byte in range(END):
        parts = induced[byte]
        run = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        while len(run):  # the same byte again before it
            run = run[larger[run - 1] & (data[run - 1] == byte)] - 1
            parts.append(run)
        bucket = np.concatenate([*parts, direct[cuts[byte]:cuts[byte + 1]]])
        buckets.append(bucket)
        before = bucket[larger[bucket - 1] & (data[bucket - 1] > byte)] - 1
        if len(before):
            to = data[before]
            by_byte = np.argsort(to, kind="stable")
            before, to = before[by_byte], to[by_byte]
            for piece in np.split(before, np.flatnonzero(to[1:] != to[:-1]) + 1):
                induced[data[piece[0]]].append(piece)
    order = np.concatenate(buckets)
    return order[wanted[order]]


def repeated_starts(texts: list[bytes], counts: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text, which of its first ``counts`` strings of ``length``
    bytes also start elsewhere among those strings."""
    end = bytes([END])
    data = np.frombuffer(end + end.join(texts) + end * (2 * length + 16), np.uint8)
    begin = np.cumsum([1] + [len(t) + 1 for t in texts[:-1]])
    wanted = np.zeros(len(data), bool)
    wanted[np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())] = True
    order = suffix_order(data, wanted, length)
    repeated = np.zeros(len(data), bool)
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    for at in range(0, len(order) - 1, 8192):
        one, two = order[at:at + 8192], order[at + 1:at + 8193]
        one = one[:len(two)]
        alike = (data[one] == data[two]) & (data[one + length - 1] == data[two + length - 1])
        one, two = one[alike], two[alike]
        differ = windows[one] != windows[two]
        common = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
        repeated[one[common >= length]] = True
        repeated[two[common >= length]] = True
    return [repeated[b:b + n] for b, n in zip(begin, counts)]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edge[::2], edge[1::2]


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``BATCH`` bytes: Spark cuts them by rows,
    so they can be many times as large."""
    for batch in batches:
        rows = max(1, batch.num_rows * BATCH // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _sorted_segments(length: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in _portions(batches):
            held.append(batch)
            size += batch.nbytes
            if size >= BATCH:
                table = pa.Table.from_batches(held)
                keys = table.column("key").to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
                if cut:
                    yield from found(table.slice(0, cut))
                    held = table.slice(cut).combine_chunks().to_batches()
                    size = sum(b.nbytes for b in held) * (len(keys) - cut) // max(1, len(keys))
        if held:
            yield from found(pa.Table.from_batches(held))

    def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        counts = table.column("count").to_numpy().astype(np.int64)
        rows, starts, ends = [], [], []
        for row, flags in enumerate(repeated_starts(table.column("bytes").to_pylist(), counts, length)):
            a, b = _runs(flags)
            rows += [row] * len(a)
            starts.append(a)
            ends.append(b)
        if rows:
            yield pa.record_batch([table.column("key").take(rows).combine_chunks(), table.column("content").take(rows).combine_chunks(),
                                   pa.array(np.concatenate(starts)), pa.array(np.concatenate(ends))],
                                  ["key", "content", "from", "to"])

    return search


def _narrower(rows: DataFrame, width: int, length: int) -> DataFrame:
    """Segments cut into ones of at most ``width`` strings.  ``whole_key`` and
    ``whole_content`` name the segment that each comes from, ``at`` its place
    there."""
    back = F.col("core") - F.col("turn") * width
    pieces = rows.withColumn("turn", F.explode(F.sequence(
        F.floor((F.col("core") - F.col("count") + 1) / width).cast("int"), F.floor(F.col("core") / width).cast("int")))) \
        .withColumn("at", F.greatest(F.lit(0), back - width + 1)) \
        .withColumn("strings", F.least("count", back + 1) - F.col("at"))
    return pieces.select(
        F.col("key").alias("whole_key"), F.col("content").alias("whole_content"), "at",
        F.xxhash64("key", "turn", F.substring("bytes", back + 1, F.lit(length - width + 1))).alias("key"),
        F.xxhash64(F.substring("bytes", F.col("at") + 1, F.col("strings") + length - 1), "strings", back - F.col("at"))
        .alias("content"), F.col("strings").alias("count"), (back - F.col("at")).alias("core"))


def _repeated_runs(cut: DataFrame, place: list[str], with_bytes: Callable[[DataFrame], DataFrame], length: int,
                   crowd: int, widths: tuple[int, ...]) -> DataFrame:
    """key, content, from, to: runs of repeated strings in the segments of
    ``cut``.  ``with_bytes`` adds the bytes of segments, found by ``place``;
    segments under crowded keys are cut again to each of ``widths``."""
    distinct = cut.groupBy("key", "content").agg(F.count(F.lit(1)).alias("copies"),
                                                 F.min(F.struct(*place, "count", "core")).alias("one"))
    # A segment with copies is repeated from end to end; it still goes on
    # where others share its key, as their neighbour.
    if not widths:  # one string each: whatever shares a key is equal
        # Written, so that Spark deals the join with all copies anew and can split a string with very many.
        return distinct.where("copies > 1").select("key", "content", F.lit(0).cast("long").alias("from"),
                                                   F.col("one.count").cast("long").alias("to")).checkpoint()
    kinds = distinct.groupBy("key").agg(F.count(F.lit(1)).alias("kinds"), F.max("copies").alias("most"))
    shared = distinct.join(kinds.where("kinds > 1 OR most > 1"), "key") \
        .select("key", "content", "copies", "kinds", "one.*").checkpoint()
    whole = shared.where("copies > 1").select("key", "content", F.lit(0).cast("long").alias("from"),
                                              F.col("count").cast("long").alias("to"))
    few = with_bytes(shared.where((F.col("kinds") > 1) & (F.col("kinds") <= crowd))).select("key", "content", "count", "bytes")
    found = few.repartition("key").sortWithinPartitions("key") \
        .mapInArrow(_sorted_segments(length), "key long, content long, from long, to long")
    many = with_bytes(shared.where(F.col("kinds") > crowd)).select("key", "content", "count", "core", "bytes").checkpoint()
    pieces = _narrower(many, widths[0], length).checkpoint()
    sources = many.select(F.col("key").alias("many_key"), F.col("content").alias("many_content"), F.col("bytes").alias("all"))

    def cut_out(rows: DataFrame) -> DataFrame:
        return rows.join(sources, (F.col("whole_key") == F.col("many_key")) & (F.col("whole_content") == F.col("many_content"))) \
            .withColumn("bytes", F.substring("all", F.col("at") + 1, F.col("count") + length - 1))

    inner = _repeated_runs(pieces, ["whole_key", "whole_content", "at"], cut_out, length, crowd, widths[1:])
    narrow = pieces.join(inner, ["key", "content"]).select(
        F.col("whole_key").alias("key"), F.col("whole_content").alias("content"),
        (F.col("at") + F.col("from")).alias("from"), (F.col("at") + F.col("to")).alias("to"))
    return whole.union(found.union(narrow).join(whole.select("key", "content"), ["key", "content"], "left_anti"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """doc_id, from, to: byte spans covered by repeated strings; they may
    overlap."""
    ensure_checkpoint_dir(docs.sparkSession)
    cut = segments(docs, length).checkpoint()
    texts = docs.select(F.col("doc_id").alias("text_id"), F.col("text").cast("binary").alias("text"))

    def cut_out(rows: DataFrame) -> DataFrame:
        return rows.join(texts, F.col("doc_id") == F.col("text_id")).withColumn(
            "bytes", F.substring("text", (F.col("first") + 1).cast("int"), F.col("count") + length - 1))

    runs = _repeated_runs(cut, ["doc_id", "first"], cut_out, length, crowd, (-(-_reach(length) // 12), 1))
    return cut.join(runs, ["key", "content"]).select(
        "doc_id", (F.col("first") + F.col("from")).alias("from"), (F.col("first") + F.col("to") + length - 1).alias("to"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (doc_id, text, spans) without their spans, which may overlap."""
    for batch in batches:
        for row, offsets, _ in text_buffers(batch.column(1), PIECE):
            part = batch.slice(row, len(offsets) - 1)
            kept, removed = [], []
            for text, spans in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                merged: list[list[int]] = []
                for start, end in sorted((s["from"], s["to"]) for s in spans or ()):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                edges = [0, *(edge for span in merged for edge in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"from": a, "to": b} for a, b in merged])
            kind = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
            yield pa.record_batch([part.column(0), pa.array(np.diff(offsets)), pa.array(removed, kind), pa.array(kept, pa.binary())],
                                  ["doc_id", "n_bytes", "spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """doc_id, n_bytes, spans (from, to: maximal removed runs) and kept (the
    remaining bytes) of every document."""
    # Documents are told apart by id and text; where both are equal, so are the spans.
    docs = docs.select(F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash")).alias("doc_id"), "text")
    spans = repeated_spans(docs, length, crowd).groupBy(F.col("doc_id").alias("span_id")) \
        .agg(F.collect_list(F.struct("from", "to")).alias("spans"))

    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")) \
        .join(spans, F.col("doc_id") == F.col("span_id"), "left").select("doc_id.id", "text", "spans") \
        .mapInArrow(_remove, "doc_id long, n_bytes long, spans array<struct<from: long, to: long>>, kept binary")


def repeat_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What was removed from each document, with a digest of the rest."""
    return remove_repeats(docs, length).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def run_repeat_report(spark: SparkSession, source: str) -> DataFrame:
    return repeat_report(read_table(spark, source, "documents"))
