"""Group near-copies of documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.llm.components import components
from zonecast.session import cut_lineage

#: Fingerprints in a tile.
TILE = 2048
#: Shingles hashed before their bits are summed.
SHINGLES = 500_000


def fingerprint_texts(texts: list[bytes | None], shingle_words: int = 3) -> np.ndarray:
    """The fingerprints of texts as unsigned 64-bit integers.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Each shingle counts as often as it occurs.  A bit is set if more than half
    of the shingles' XXH64 values (seed 42) have it.  A text with fewer words
    than a shingle is one shingle; one without words has fingerprint zero.
    """
    found, hashes, counts, held = [], [], [], 0

    def settle() -> np.ndarray:
        n = np.array(counts)
        bits = np.zeros((len(n), 64), np.int64)
        if held:
            each = np.unpackbits(np.concatenate(hashes).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits[n > 0] = np.add.reduceat(each, (np.cumsum(n) - n)[n > 0], axis=0, dtype=np.int32)
        return np.packbits(2 * bits > n[:, None], axis=1, bitorder="little").view("<u8").ravel()

    for text in texts:
        words = (text or b"").lower().split()
        shingles = [b" ".join(words)] if 0 < len(words) < shingle_words else map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
        own = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
        hashes.append(own)
        counts.append(len(own))
        held += len(own)
        if held >= SHINGLES:
            found.append(settle())
            hashes, counts, held = [], [], 0
    return np.concatenate([*found, settle()]) if counts else np.concatenate([np.zeros(0, "<u8"), *found])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of each row of ``docs``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = fingerprint_texts(batch.column(1).to_pylist(), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", docs["text"].cast("string").cast("binary")).mapInArrow(each, f"doc_id {kind}, fingerprint long")


def tile_links(a: np.ndarray, b: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Join each fingerprint of two tiles that has links to the smallest one it reaches within them."""
    i, j = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= max_bits)
    nodes, at = np.unique(np.concatenate([a[i], b[j]]), return_inverse=True)
    i, j = at[: len(i)], at[len(i) :]
    roots, before = np.arange(len(nodes)), None
    while before is None or (roots != before).any():
        before = roots.copy()
        np.minimum.at(roots, i, before[j])
        np.minimum.at(roots, j, before[i])
        roots = roots[roots]
    apart = roots != np.arange(len(nodes))
    return nodes[apart], nodes[roots[apart]]


def near_fingerprints(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links a, b that connect all distinct fingerprints differing in at most ``max_bits`` bits.

    Two such fingerprints agree on at least one of ``max_bits + 1`` equal parts
    of their bits.  So they are dealt into cells by ranges of each part's
    value, about as many as fill a tile.  A cell's fingerprints are laid out
    by their number of set bits, and each pair of tiles within reach of each
    other is compared in full; pairs of tiles whose numbers differ by more
    than the radius are skipped.
    """
    width = 64 // (max_bits + 1)
    cells = min(1 << width, -(-distinct.count() // (TILE // 2)))
    parts = max_bits + 1 if cells > 1 else 1
    cell = lambda p: F.lit(p * cells) + F.floor(F.shiftrightunsigned("fingerprint", p * width).bitwiseAND((1 << width) - 1) * cells / (1 << width))
    dealt = distinct.select("fingerprint", F.bit_count("fingerprint").alias("ones"), F.explode(F.array(*map(cell, range(parts)))).alias("cell"))
    order = Window.partitionBy("cell").orderBy("ones", "fingerprint")
    tiles = dealt.withColumn("tile", F.floor((F.row_number().over(order) - 1) / TILE))
    tiles = tiles.groupBy("cell", "tile").agg(F.collect_list("fingerprint").alias("held"), F.min("ones").alias("low"), F.max("ones").alias("high"))
    tiles = cut_lineage(tiles, "tiles")
    others = tiles.select("cell", F.col("tile").alias("other"), F.col("held").alias("others"), F.col("low").alias("from"))
    pairs = tiles.join(others, "cell").where((F.col("tile") <= F.col("other")) & (F.col("from") - F.col("high") <= max_bits))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                a, b = (batch.column(k)[i].values.to_numpy() for k in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in tile_links(a, b, max_bits)], ["a", "b"])

    return pairs.select("held", "others").mapInArrow(compare, "a long, b long")


def near_copy_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of each document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; component_id is the smallest doc_id that links lead to.  Documents
    without text or words share fingerprint zero, and link like others.
    Repeated rows come back as often as they occur.  Rows without doc_id get a
    component_id if one with a doc_id is in their group, else null.  An empty
    table gives no rows; other columns are ignored.
    """
    stored = cut_lineage(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = components(near_fingerprints(distinct, max_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("fingerprint", "component_id")
    return stored.join(groups, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of each near-copy group, the one with the smallest doc_id, with all its columns.

    Of rows that repeat a doc_id, one stays.  Rows without doc_id all stay, as
    nothing tells them apart from others.
    """
    groups = near_copy_groups(docs, shingle_words, max_bits)
    kept = docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")
    named = kept.where("doc_id is not null").dropDuplicates(["doc_id"])
    return named.unionByName(kept.where("doc_id is null")).select(*docs.columns)
