"""Store token ids of documents in files that need few bits for each boundary.

A file holds segments.  Each has its documents' ids in one array, and two
ascending sequences in Elias-Fano form: where each document ends, and the
documents' own ids.  Elias-Fano form splits numbers into low bits, stored as
they are, and high bits, stored as gaps in unary: about 2 + log2(range / count)
bits a number.  Samples of the unary part let one boundary be read by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.encode import encoded_slices, read_tokenizer

#: Every so many numbers, the place of their high bits is stored.
SAMPLE = 256
#: Ids after which a segment ends with the document at hand.
SEGMENT_IDS = 1 << 18

SEGMENT = pa.schema(
    [("part", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()), ("n_docs", pa.int64()), ("n_unnamed", pa.int64()), ("first_doc", pa.int64()), ("width", pa.int32()), ("ids", pa.binary())]
    + [(f"{kind}_{part}", t) for kind in ("ends", "docs") for part, t in (("bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary()))]
)
SEGMENT_COLUMNS = "part int, ids_before long, n_ids long, n_docs long, n_unnamed long, first_doc long, width int, ids binary, ends_bits int, ends_low binary, ends_high binary, ends_samples binary, docs_bits int, docs_low binary, docs_high binary, docs_samples binary"


class EliasFano:
    """An ascending sequence of numbers from 0 up, repeats allowed."""

    def __init__(self, bits: int, low: bytes, high: bytes, samples: bytes) -> None:
        self.bits, self.low, self.high, self.samples = bits, low, high, samples

    @classmethod
    def of(cls, numbers: np.ndarray) -> "EliasFano":
        n = len(numbers)
        numbers = numbers.astype(np.uint64)
        bits = max(0, int(numbers[-1] // np.uint64(n)).bit_length() - 1) if n else 0
        low = (numbers[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
        ones = (numbers >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(ones[-1] + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(bits, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes(), ones[::SAMPLE].astype("<u4").tobytes())

    def parts(self) -> tuple[int, bytes, bytes, bytes]:
        return self.bits, self.low, self.high, self.samples

    def select(self, i: int) -> int:
        """The i-th number, read by way of the nearest sample before it."""
        at = int.from_bytes(self.samples[i // SAMPLE * 4 : i // SAMPLE * 4 + 4], "little")
        left, byte = i % SAMPLE, at // 8
        word = self.high[byte] >> at % 8 << at % 8
        while left >= word.bit_count():
            left, byte = left - word.bit_count(), byte + 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        one = 8 * byte + (word & -word).bit_length() - 1
        first = i * self.bits
        low = int.from_bytes(self.low[first // 8 : (first + self.bits + 7) // 8], "little") >> first % 8 & (1 << self.bits) - 1
        return (one - i << self.bits) | low

    def numbers(self, n: int) -> np.ndarray:
        """The first n numbers."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:n]
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), count=n * self.bits, bitorder="little").reshape(n, self.bits).astype(np.int64)
        return (ones - np.arange(n) << self.bits) + (low << np.arange(self.bits)).sum(axis=1)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write the ids of all documents, each followed by ``end_id``, in ascending order of doc_id.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  A null or empty text is its end id alone.  Documents without a
    doc_id come first; repeated rows are written as often as they occur; an
    empty table gives files without segments.  Each task writes its range of
    doc_id and holds one segment at a time.
    """
    spec = read_tokenizer(tokenizer)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, held = TaskContext.get().partitionId(), 0, []
        for batch in batches:
            doc_ids = batch.column(0)
            for rows, ids, ends in encoded_slices(spec, batch.column(1), end_id, size=1 << 20):
                held.append((doc_ids[rows[0] : rows[-1] + 1], ids, np.diff(ends, prepend=0)))
                if sum(len(x[1]) for x in held) >= SEGMENT_IDS:
                    yield _segment(part, before, held)
                    before, held = before + sum(len(x[1]) for x in held), []
        if held:
            yield _segment(part, before, held)

    ordered = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENT_COLUMNS).write.option("compression", "zstd").parquet(path)


def _segment(part: int, before: int, held: list[tuple]) -> pa.RecordBatch:
    ids = np.concatenate([x[1] for x in held])
    ends = np.cumsum(np.concatenate([x[2] for x in held]))
    doc_ids = pa.chunked_array([x[0] for x in held]).combine_chunks()
    named = doc_ids.drop_null().to_numpy()
    first = int(named[0]) if len(named) else 0
    width = 2 if ids.max() < 1 << 16 else 4
    row = [part, before, len(ids), len(ends), doc_ids.null_count, first, width, ids.astype(f"<u{width}").tobytes(), *EliasFano.of(ends).parts(), *EliasFano.of(named.astype(np.uint64) - np.uint64(first % (1 << 64))).parts()]
    return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, SEGMENT, strict=True)], schema=SEGMENT)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read such files: doc_id, start, n_tokens and ids of each document.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian 32-bit integers.  Of the files' tasks, only their totals come
    to the driver, one number for each.
    """
    stored = spark.read.schema(SEGMENT_COLUMNS).parquet(path)
    before, total = {}, 0
    for part, n in stored.groupBy("part").agg(F.sum("n_ids")).orderBy("part").collect():
        before[part], total = total, total + n

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                s = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                n, unnamed = s["n_docs"], s["n_unnamed"]
                of = lambda kind: EliasFano(*(s[f"{kind}_{x}"] for x in ("bits", "low", "high", "samples")))
                ends = of("ends").numbers(n)
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(s["ids"], f"<u{s['width']}").astype("<u4")
                names = of("docs").numbers(n - unnamed) + s["first_doc"]
                texts = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((4 * np.concatenate([[0], ends])).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([pa.concat_arrays([pa.nulls(unnamed, pa.int64()), pa.array(names, pa.int64())]), pa.array(starts + before[s["part"]] + s["ids_before"]), pa.array(ends - starts), texts], ["doc_id", "start", "n_tokens", "ids"])

    return stored.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
