"""Merge conversations that start alike into one tree of turns.

Each turn becomes an id of fixed width, and each conversation the string of its
ids.  Ranges of these strings go to separate tasks, which keep them in adaptive
radix trees.  Only the turns on the first and the last string of a range can
also stand in other ranges; these few are merged afterwards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.session import cut_lineage

#: Bytes of a turn's id: 4 for the length of its text, big-endian, then 16 of the digest of role and text.
WIDTH = 20
#: Different conversations in the tree of one task, about.
TREE_SIZE = 50_000
#: A text of conversation ids covers ids within a block of this many.
ID_BLOCK = 10_000

NODE = "key string, parent_key string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, size long, ends_sha256 string"


class Branch:
    """A node of a radix tree: the bytes that lead to it, who stands below, its entry and its children by their first byte.

    Up to 16 children stand in order of their bytes, up to 48 in a table of
    places by byte, more in a table of their own by byte.
    """

    __slots__ = ("label", "conv_id", "members", "entry", "bytes", "places", "children")

    def __init__(self, label: bytes, conv_id: int, members: int, entry: str | None = None):
        self.label, self.conv_id, self.members, self.entry = label, conv_id, members, entry
        self.bytes: bytearray | None = bytearray()
        self.places: bytearray | None = None
        self.children: list[Branch | None] = []

    def place(self, byte: int) -> int | None:
        """Where the child of a byte stands in ``children``, if there is one."""
        if self.bytes is not None:
            i = bisect_left(self.bytes, byte)
            return i if i < len(self.bytes) and self.bytes[i] == byte else None
        if self.places is not None:
            return self.places[byte] - 1 if self.places[byte] else None
        return byte if self.children[byte] else None

    def add(self, child: Branch) -> None:
        byte = child.label[0]
        if self.bytes is not None and len(self.bytes) == 16:
            self.places = bytearray(256)
            for i, held in enumerate(self.bytes):
                self.places[held] = i + 1
            self.bytes = None
        elif self.places is not None and len(self.children) == 48:
            self.children = [self.children[i - 1] if i else None for i in self.places]
            self.places = None
        if self.bytes is not None:
            i = bisect_left(self.bytes, byte)
            self.bytes.insert(i, byte)
            self.children.insert(i, child)
        elif self.places is not None:
            self.children.append(child)
            self.places[byte] = len(self.children)
        else:
            self.children[byte] = child

    def ordered(self) -> list[Branch]:
        if self.places is not None:
            return [self.children[i - 1] for i in self.places if i]
        return [c for c in self.children if c]


def insert(root: Branch, key: bytes, conv_id: int, members: int, entry: str) -> None:
    """Put an entry under a key that isn't in the tree yet."""
    node, at = root, 0
    while True:
        node.conv_id, node.members = min(node.conv_id, conv_id), node.members + members
        if at == len(key):
            node.entry = entry
            return
        place = node.place(key[at])
        if place is None:
            node.add(Branch(key[at:], conv_id, members, entry))
            return
        child = node.children[place]
        same = len(child.label)
        if not key.startswith(child.label, at):
            same = next(i for i, byte in enumerate(child.label) if key[at + i : at + i + 1] != bytes([byte]))
            upper = Branch(child.label[:same], child.conv_id, child.members)
            child.label = child.label[same:]
            upper.add(child)
            node.children[place] = child = upper
        node, at = child, at + same


class Turn:
    """A place in the tree where a turn ends; an edge is on the first or the last string of the tree."""

    __slots__ = ("parent", "branch", "depth", "size", "digest", "ends", "children", "leaves", "saved")

    def __init__(self, parent: Turn | None, branch: Branch, turn_id: bytes, edge: bool):
        self.parent, self.branch = parent, branch
        self.depth = parent.depth + 1 if parent else 0
        self.size = int.from_bytes(turn_id[:4], "big")
        self.digest = None
        if edge:
            self.digest = parent.digest.copy() if parent else hashlib.sha256()
            self.digest.update(turn_id)
        self.ends, self.children, self.leaves, self.saved = None, 0, 0, 0

    def row(self) -> tuple:
        """This turn as ``NODE``, once all below it are done.  What lies below edges is left for ``merge`` to add up."""
        above = self.parent
        if not self.digest:
            self.leaves = self.leaves or 1
            self.saved += (self.branch.members - 1) * self.size
            above.children, above.leaves, above.saved = above.children + 1, above.leaves + self.leaves, above.saved + self.saved
        shared = above.digest if above else None
        return (
            self.digest and self.digest.hexdigest(), shared and shared.hexdigest(), self.branch.conv_id, self.depth, None if shared or not above else above.branch.conv_id,
            self.branch.members, self.children, self.leaves, self.saved, self.size, self.ends,
        )


def turns_of(root: Branch) -> list[Turn]:
    """The places in the tree where turns end, parents before children."""
    turns = [Turn(None, root, b"", True)]
    open_branches = [(root, b"", turns[0], True, True)]
    while open_branches:
        branch, begun, turn, first, last = open_branches.pop()
        path = begun + branch.label
        whole = len(path) - len(path) % WIDTH
        for at in range(0, whole, WIDTH):
            turn = Turn(turn, branch, path[at : at + WIDTH], first or last)
            turns.append(turn)
        if branch.entry:
            turn.ends, first = branch.entry, False
        children = branch.ordered()
        for i, child in enumerate(children):
            open_branches.append((child, path[whole:], turn, first and i == 0, last and i == len(children) - 1))
    return turns


def batches_of(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows of ``NODE`` in Arrow batches."""
    fields = [f.split() for f in NODE.split(", ")]
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in fields])
    while held := list(islice(rows, 20_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep a range of different conversations in one tree and list its turns."""
    root = None
    for batch in batches:
        for path, conv_id, members, ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            root = root or Branch(b"", conv_id, 0)
            insert(root, path, conv_id, members, ends)
    if root:
        yield from batches_of(t.row() for t in reversed(turns_of(root)))


def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up edges, which come deepest first, from children to parents."""
    below: dict[str, tuple] = {}

    def rows() -> Iterator[tuple]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            children, leaves, saved = below.pop(row["key"], (0, 0, 0))
            row["n_children"] += children
            row["n_leaves"] = row["n_leaves"] + leaves or 1
            row["saved_tokens"] += saved + (row["n_convs"] - 1) * row["size"]
            if row["parent_key"]:
                children, leaves, saved = below.get(row["parent_key"], (0, 0, 0))
                below[row["parent_key"]] = (children + 1, leaves + row["n_leaves"], saved + row["saved_tokens"])
            yield tuple(row.values())

    yield from batches_of(rows())


def hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path, from rows in order of path and id: smallest id, number of ids, and digest of their text."""
    held = None
    row = lambda: pa.RecordBatch.from_arrays([pa.array([held[0]], pa.binary()), pa.array([held[1]], pa.int64()), pa.array([held[2]], pa.int64()), pa.array([held[3].hexdigest()])], ["path", "conv_id", "n_convs", "ends_sha256"])
    for batch in batches:
        for path, first, count, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and held[0] == path:
                held[2] += count
                held[3].update(b"," + text.encode())
                continue
            if held:
                yield row()
            held = [path, first, count, hashlib.sha256(text.encode())]
    if held:
        yield row()


def turn_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each different start of conversations, from the empty one on.

    ``turns`` has conv_id (a whole number), turn (the order, null first), role
    and text; ``conversations`` can name more conv_ids, which have no turns.
    Null roles and texts count as empty.  Turns of equal order stand in order
    of their ids.  Rows without conv_id and other columns are left out; without
    conversations there is no row at all.

    Columns: conv_id (the smallest that starts so), depth (turns),
    parent_conv_id (that of the start one turn shorter), n_convs, n_children,
    n_leaves (starts below, or itself, that none extends), saved_tokens (bytes
    of text that need no second reading, over all below) and ends_sha256 (of
    the comma-joined ids, in order, that end here).

    One task holds the ids, not the texts, of one conversation or of about
    50,000 different ones.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turn_id = F.concat(F.lpad(F.hex(F.octet_length(text)), 8, "0"), F.substring(digest, 1, 32))
    ids = turns.select(F.col("conv_id").cast("long"), F.struct("turn", turn_id.alias("id")).alias("t"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(ids.schema["t"].dataType).alias("t")))
    ordered = F.transform(F.array_sort(F.collect_list("t")), lambda t: t["id"])
    paths = ids.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))
    # Equal conversations can be very many: their ids are joined by blocks first, then read in order.
    blocks = paths.groupBy("path", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    blocks = blocks.select("path", F.element_at("ids", 1).alias("first"), F.size("ids").cast("long").alias("n"), F.array_join("ids", ",").alias("text"))
    distinct = blocks.repartition("path").sortWithinPartitions("path", "first").mapInArrow(hashed_ids, "path binary, conv_id long, n_convs long, ends_sha256 string")
    distinct = cut_lineage(distinct, "conversation-paths")
    ranges = max(1, -(-distinct.count() // TREE_SIZE))
    found = cut_lineage(distinct.repartitionByRange(ranges, "path").mapInArrow(grow, NODE), "turn-tree")
    parts = found.where("key IS NOT NULL").groupBy("key", "parent_key", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))
    )
    parts = parts.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*found.columns)
    edges = cut_lineage(parts.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(merge, NODE), "turn-tree-edges")
    # Only edges and their children have parents that other ranges can share.
    nodes = found.where("key IS NULL").unionByName(edges)
    shared = nodes.where("parent_key IS NOT NULL").drop("parent_conv_id").join(edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key")
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.where("parent_key IS NULL").unionByName(shared).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ends)
