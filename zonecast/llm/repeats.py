"""Remove long passages that occur more than once in a corpus, found with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.suffix_array import common_prefixes, suffix_array
from zonecast.session import cut_lineage

#: Bytes whose hash marks a place in a window; the next number serves where too much text shares an anchor.
#: Last comes the whole window.
ANCHORS = (64, 232, 384)
#: Bytes of different segments with one anchor, beyond which they are dealt out anew by longer anchors.
CROWD = 1 << 22
#: Bytes of text that one suffix array covers, besides its last group of segments.
SHARD = 1 << 19
#: Bytes of text looked at together; the arrays for them fit a processor's cache.
SLICE = 1 << 17
ODD = 0x9E3779B97F4A7C15


def run_hashes(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Hashes of the runs of each length that start at each byte; runs past the end are cut off there."""
    level = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    level ^= level >> np.uint64(29)
    sums: list[np.ndarray | None] = [None] * len(lengths)
    done, size = [0] * len(lengths), 1
    moved = lambda x, by: np.concatenate([x[by:], np.zeros(min(by, len(x)), np.uint64)])
    while size <= max(lengths):
        for i, length in enumerate(lengths):
            if length & size:
                sums[i] = level.copy() if sums[i] is None else sums[i] * np.uint64(pow(ODD, size, 1 << 64)) + moved(level, done[i])
                done[i] += size
        level = level * np.uint64(pow(ODD, size, 1 << 64)) + moved(level, size)
        size *= 2
    return [x ^ (x >> np.uint64(31)) for x in sums]


def segments(data: np.ndarray, ends: np.ndarray, length: int, anchor: int = ANCHORS[0]) -> tuple[np.ndarray, ...]:
    """Deal all windows of ``length`` bytes out to the smallest hash of ``anchor`` bytes in each.

    ``ends`` are the texts' ends.  Returns, for each run of windows with one
    anchor: its text, first window, number of windows, anchor and a hash of
    all its bytes.  Equal windows have equal anchors, wherever they are.
    """
    n, reach = len(data), length - anchor + 1
    anchors, whole = run_hashes(data, anchor, length)
    keys = (anchors & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    keys = np.append(keys, np.full(-n % reach + reach, np.uint64(2**64 - 1))).reshape(-1, reach)
    after = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(keys, axis=1).ravel()
    least = np.minimum(after[:n], before[reach - 1 : n + reach - 1]) & np.uint64(0xFFFFFFFF)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    inside = np.arange(n) + length <= ends[text]
    starts = np.flatnonzero(inside)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    new = np.flatnonzero(np.concatenate([[True], (np.diff(starts) > 1) | (np.diff(least[starts].astype(np.int64)) != 0)]))
    first = starts[new]
    count = np.diff(np.append(new, len(starts)))
    # A segment is shorter than two windows, so the hashes of its first and last one cover it.
    own = (whole[first] * np.uint64(3) + whole[first + count - 1]) * np.uint64(ODD) + count.astype(np.uint64)
    return text[first], first, count, anchors[least[first].astype(np.int64)].view(np.int64), own.view(np.int64)


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the starts of its windows that occur more than once in all texts together."""
    lengths = np.array([len(t) for t in texts])
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 2
    ends = np.cumsum(lengths + 1)
    data[ends - 1] = 1  # between texts
    data = np.append(data, 0)
    order = suffix_array(data)
    shared = common_prefixes(data, order, int(lengths.max()))
    longest = shared.copy()
    longest[order[:-1]] = np.maximum(longest[order[:-1]], shared[order[1:]])
    left = np.repeat(ends - 1, lengths + 1) - np.arange(len(data) - 1)
    hits = np.flatnonzero(np.minimum(longest[:-1], left) >= length)
    return [h - s for h, s in zip(np.split(hits, np.searchsorted(hits, ends[:-1])), ends - lengths - 1, strict=True)]


def runs(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The spans that windows at these starts cover, in order."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length) + 1
    return [(int(p[0]), int(p[-1]) + length) for p in np.split(starts, cut)]


def repeated_spans(docs: DataFrame, length: int = 400, anchors: tuple[int, ...] = ANCHORS) -> DataFrame:
    """Spans of bytes covered by strings of ``length`` bytes that start more than once in the corpus: key, start, end.

    ``docs`` has key and text.  Each text is dealt into segments by anchors,
    so that all places of a string fall to one anchor.  Segments that are
    equal as a whole are repeated as a whole.  Of anchors with different
    segments, one of each kind meets the others in a suffix array.  If these
    are too many, they are texts to deal out by the next longer anchor; with
    whole windows as anchors, no different segments share one.
    """
    anchor_bytes, *longer = [a for a in anchors if a < length] or [length]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            sizes = np.cumsum([len(t) for t in texts]) // SLICE
            for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes)) + 1):
                part = [texts[i] for i in rows]
                ends = np.cumsum([len(t) for t in part])
                text, first, count, anchor, own = segments(np.frombuffer(b"".join(part), np.uint8), ends, length, anchor_bytes)
                begin = first - np.concatenate([[0], ends])[text]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[rows][text], begin.astype(np.int32), count.astype(np.int32), anchor, own)], ["key", "first", "count", "anchor", "own"])

    binary = docs.select("key", F.col("text").cast("binary").alias("text")).where(F.length("text") >= length)
    dealt = cut_lineage(binary.mapInArrow(deal, "key long, first int, count int, anchor long, own long"), "segments")
    kinds = dealt.groupBy("anchor", "own").agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "count")).alias("one"))
    shared = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum(F.col("one.count") + length - 1).alias("bytes")).where("kinds > 1")
    kinds = cut_lineage(kinds.join(shared, "anchor", "left").where("n > 1 or kinds > 1"), "segment-kinds")

    whole = dealt.join(kinds.where("n > 1").select("anchor", "own"), ["anchor", "own"], "left_semi").select("key", F.col("first").alias("start"), (F.col("first") + F.col("count") + length - 1).alias("end"))

    def pieces(kinds: DataFrame) -> DataFrame:
        mixed = kinds.select("one.*", "anchor", "n").groupBy("key").agg(F.collect_list(F.struct("first", "count", "anchor", "n")).alias("parts"))
        cut = docs.select("key", F.col("text").cast("binary").alias("text")).dropDuplicates(["key"]).join(mixed, "key")
        return cut.select("key", "text", F.explode("parts").alias("p")).select("p.anchor", "key", "p.first", "p.n", F.expr(f"substring(text, p.first + 1, p.count + {length - 1})").alias("piece"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for anchor, *piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > SHARD and anchor != last:
                    yield spans(held)
                    held, size = [], 0
                held.append(piece)
                size, last = size + len(piece[3]), anchor
        if held:
            yield spans(held)

    def spans(held: list[list]) -> pa.RecordBatch:
        found = [(key, first + a, first + b) for (key, first, n, _), starts in zip(held, repeated_windows([p[3] for p in held], length), strict=True) if n == 1 for a, b in runs(starts, length)]
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int32(), pa.int32()))], ["key", "start", "end"])

    apart = pieces(kinds.where(F.col("bytes") <= CROWD)).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "key long, start int, end int")
    found, crowded = whole.unionByName(apart), kinds.where(F.col("bytes") > CROWD)
    if crowded.isEmpty():
        return found
    texts = cut_lineage(pieces(crowded).select(F.xxhash64("key", "first").alias("key"), F.col("key").alias("owner"), "first", F.col("piece").alias("text")), "crowded-segments")
    spans_in = repeated_spans(texts.select("key", "text"), length, (*longer, length))
    return found.unionByName(spans_in.join(texts.select("key", "owner", "first"), "key").select(F.col("owner").alias("key"), (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end")).alias("end")))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Take all bytes out of texts that a repeated string of ``length`` bytes covers.

    Texts count as UTF-8 bytes; matches don't cross documents; all places of a
    repeated string go, the first one too.  ``docs`` has doc_id and text, other
    columns are ignored.  Returns doc_id, n_bytes, removed (spans of bytes) and
    kept (the rest, as bytes, since a cut can fall within a letter).  Null and
    empty texts keep nothing; repeated rows repeat each other; an empty table
    gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    # A key that repeats stands for equal rows, each of which has the same spans.
    spans = repeated_spans(texts, length).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    found = texts.join(spans, "key", "left").select("doc_id", F.col("text").cast("binary").alias("text"), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            texts = batch.column(1).to_pylist()
            for text, spans in zip(texts, batch.column(2).to_pylist(), strict=True):
                merged: list[list[int]] = []
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                edges = [0, *(x for m in merged for x in m), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"start": a, "end": b} for a, b in merged])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    return found.mapInArrow(cut, f"doc_id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
