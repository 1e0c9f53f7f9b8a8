"""Pack tokenized documents into fixed-length training sequences, harmonic style."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from zonecast.llm.encode import encoded_slices, read_tokenizer

#: Pieces shorter than this are not worth a cut of their own.
SHORT = 16
#: Sequences that one task can number.
PER_TASK = 1 << 40


@lru_cache(maxsize=None)
def cuts(length: int, capacity: int) -> tuple[int, ...]:
    """Lengths of the pieces that a document's last ``length`` tokens are cut into.

    A piece of length l is of class k = capacity // l: k such pieces fill one
    sequence.  It stays whole if they leave little room; else the largest
    piece of the next class, capacity // (k + 1), is cut off.
    """
    pieces = []
    while length:
        k = capacity // length
        room, next_class = capacity - k * length, capacity // (k + 1)
        if room <= capacity // 64 or length - next_class < SHORT and room <= capacity // 16:
            return (*pieces, length)
        pieces.append(next_class)
        length -= next_class
    return tuple(pieces)


class Packer:
    """Fills the sequences of one task; holds one open sequence for each class."""

    def __init__(self, capacity: int, first: int) -> None:
        self.capacity, self.sequence = capacity, first
        self.open: dict[int, list[tuple]] = {}

    def close(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Rows of one finished sequence."""
        offset = 0
        for doc_id, total, start, ids in pieces:
            yield doc_id, start, len(ids) // 4, total, self.sequence, offset, ids
            offset += len(ids) // 4
        self.sequence += 1

    def add(self, doc_id: object, ids: bytes) -> Iterator[tuple]:
        """Cut a document and yield the sequences that its pieces fill."""
        total, start = len(ids) // 4, 0
        whole, rest = divmod(total, self.capacity)
        for length in (self.capacity,) * whole + cuts(rest, self.capacity):
            k = self.capacity // length
            pieces = self.open.setdefault(k, [])
            pieces.append((doc_id, total, start, ids[4 * start : 4 * (start + length)]))
            start += length
            if len(pieces) == k:
                yield from self.close(self.open.pop(k))

    def finish(self) -> Iterator[tuple]:
        """Join what the open sequences hold: full sequences, then one for each power of two left."""
        pieces = [x for k in sorted(self.open) for x in self.open[k]][::-1]
        left = sum(len(x[3]) for x in pieces) // 4
        while left:
            size = min(self.capacity, 1 << (left.bit_length() - 1)) if left < self.capacity else self.capacity
            left, room, taken = left - size, 4 * size, []
            while room:
                doc_id, total, start, ids = pieces.pop()
                taken.append((doc_id, total, start, ids[:room]))
                if len(ids) > room:
                    pieces.append((doc_id, total, start + room // 4, ids[room:]))
                room -= len(taken[-1][3])
            yield from self.close(taken)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Lengths fall into reciprocal-capacity classes, and each sequence of class k
    takes exactly k pieces, so a task fills its sequences without knowing the
    others'.  Nothing is shuffled.  What a task's last open sequences hold is
    joined into full sequences and some whose lengths are powers of two, which
    need no padding.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text is its end token alone; repeated rows are packed as often as
    they occur; an empty table gives no rows.  Returns a row for each piece:
    doc_id, start (tokens of its document before it), length, doc_tokens,
    sequence_id, offset in the sequence, and ids as little-endian 32-bit
    integers.  Each id of each document lies in exactly one piece.
    """
    spec = read_tokenizer(tokenizer)
    kind = docs.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", _arrow(kind)), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, TaskContext.get().partitionId() * PER_TASK)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for rows, ids, ends in encoded_slices(spec, batch.column(1), end_id):
                data, at, out = ids.astype("<u4").tobytes(), 0, []
                for row, end in zip(rows.tolist(), ends.tolist(), strict=True):
                    out += packer.add(doc_ids[row], data[4 * at : 4 * end])
                    at = end
                yield _batch(out, schema)
        yield _batch([*packer.finish()], schema)

    columns = f"doc_id {kind.simpleString()}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return docs.select("doc_id", docs["text"].cast("string")).mapInArrow(fill, columns)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _arrow(kind):
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
