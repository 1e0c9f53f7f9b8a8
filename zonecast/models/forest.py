"""Random regression forest over a table that no single task can hold.

Features become bins of one byte.  Passes over all rows split the nodes that
are too large for one task; how many nodes a pass takes depends on the memory
of their histograms.  Once a node's rows fit into one task, they are sent there
and all that hangs below it is grown at once.  Trees are fitted a group at a
time, and each group's nodes are stored before the next begins.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.models.trees import Splits, best_splits, count, grow
from zonecast.session import cut_lineage, fresh_folder
from zonecast.settings import ForestParams

#: Rows of a node that one task takes: about 60 bytes each, and as much again to work.
TASK_ROWS = 4_000_000
#: Nodes split in one pass over all rows; a histogram takes up to 1 KB a feature.
PASS_NODES = 1024
#: Trees fitted at the same time, which bounds what a shuffle writes.
GROUP_TREES = 100
#: Rows, about, from which the bins' edges are taken, and rows of a block.
EDGE_ROWS, BLOCK_ROWS = 50_000, 50_000
#: Nodes that are sent to every task at once when rows are scored.
SHARD_NODES = 2_000_000

NODES = "tree long, node long, feature long, threshold double, value double, cover double"


def bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Edges that part values into at most ``max_bins`` bins, half by how many rows and half by how many different values."""
    distinct, counts = np.unique(values, return_counts=True)
    place = np.cumsum(counts) / counts.sum() + np.arange(1, len(distinct) + 1) / len(distinct)
    number = np.ceil(place / 2 * max_bins - 1e-9)
    last = np.flatnonzero(np.diff(number))
    return (distinct[last] + distinct[last + 1]) / 2


def encode(values: Sequence[np.ndarray], edges: Sequence[np.ndarray]) -> np.ndarray:
    """Rows x features of bin numbers; a value on an edge belongs to the bin below it."""
    return np.stack([np.searchsorted(e, v).astype(np.uint8) for v, e in zip(values, edges, strict=True)], axis=1)


def drawn(seeds: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """Which rows a tree sees, by each row's own seed: 1 - 1/e of all, as many different ones as a draw with repeats finds."""
    with np.errstate(over="ignore"):
        mixed = (seeds ^ np.uint64((tree + 1) * 0x9E3779B97F4A7C15 + seed & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return np.flatnonzero(mixed >> np.uint64(32) < np.uint64((1 - np.exp(-1)) * 2**32))


def unpacked(batches: Iterator[pa.RecordBatch], n_features: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Seeds, labels and codes of each stored block."""
    for batch in batches:
        for seeds, labels, codes in zip(*(batch.column(c) for c in ("seeds", "labels", "codes")), strict=True):
            yield np.frombuffer(seeds.as_buffer(), np.uint64), np.frombuffer(labels.as_buffer()), np.frombuffer(codes.as_buffer(), np.uint8).reshape(-1, n_features)


def node_of(codes: np.ndarray, rows: np.ndarray, splits: dict[int, tuple[int, int]]) -> np.ndarray:
    """The node in which each of these rows stands after these splits (node to feature and bin)."""
    node = np.ones(len(rows), np.int64)
    for parent in sorted(splits):
        feature, last = splits[parent]
        here = np.flatnonzero(node == parent)
        node[here] = 2 * parent + (codes[rows.take(here), feature] > last)
    return node


@dataclass
class Tree:
    """One tree as arrays in order of node number.  A split sends row i to child[i], or one further; leaves lead to themselves."""

    node: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def __post_init__(self) -> None:
        self.split = self.feature >= 0
        self.child = np.where(self.split, np.searchsorted(self.node, 2 * self.node), np.arange(len(self.node)))
        self.feature = np.where(self.split, self.feature, 0)
        self.threshold = np.where(self.split, self.threshold, np.inf)

    def parents(self) -> np.ndarray:
        """The place of each node's parent; the first node is its own."""
        return np.maximum(np.searchsorted(self.node, self.node // 2), 0)

    def predict(self, values: np.ndarray) -> np.ndarray:
        """``values`` is features x rows."""
        rows = np.arange(values.shape[1])
        at = np.zeros(len(rows), np.int64)
        for _ in range(int(self.node[-1]).bit_length() - 1):
            at = self.child[at] + (values[self.feature[at], rows] > self.threshold[at])
        return self.value[at]


def trees_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Tree]:
    """Trees from node rows in order of tree and node."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        numbers = batch["tree"].to_numpy()
        for part in np.split(np.arange(len(numbers)), np.flatnonzero(np.diff(numbers)) + 1):
            if held and len(part) and held[0]["tree"][0].as_py() != numbers[part[0]]:
                yield as_tree(held)
                held = []
            held.append(batch.slice(part[0], len(part))) if len(part) else None
    if held:
        yield as_tree(held)


def as_tree(batches: list[pa.RecordBatch]) -> Tree:
    table = pa.Table.from_batches(batches)
    return Tree(*(table[c].to_numpy() for c in ("node", "feature", "threshold", "value", "cover")))


@dataclass
class Forest:
    """A fitted forest: names of its features, and its nodes as a stored table (``NODES``; leaves have feature -1)."""

    features: tuple[str, ...]
    nodes: DataFrame

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns and ``y_pred_raw``, the mean of all trees."""
        trees = sorted(self.nodes.groupBy("tree").count().collect())
        shard_of = np.cumsum([n for _, n in trees]) // SHARD_NODES
        shards = [[t for (t, _), s in zip(trees, shard_of, strict=True) if s == shard] for shard in np.unique(shard_of)]
        inputs = [F.col(f).cast("double").alias(f"feature_{i}") for i, f in enumerate(self.features)]
        scored = rows.select(*keep, F.lit(0.0).alias("y_pred_raw"), *inputs)
        for i, shard in enumerate(shards):
            held = rows.sparkSession.sparkContext.broadcast(list(trees_of(self.nodes.where(F.col("tree").isin(shard)).toArrow().sort_by([("tree", "ascending"), ("node", "ascending")]).to_batches())))
            scored = scored.mapInArrow(add_trees(held, len(keep), len(trees)), scored.schema)
            if i % 4 == 3:  # so that one task never holds more than four shards
                scored = cut_lineage(scored, "forest-scores")
        return scored.select(*keep, "y_pred_raw")


def add_trees(held, n_keep: int, n_trees: int):
    """Add the share of some trees to the score, the column after ``n_keep`` others."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            values = np.stack([c.to_numpy(zero_copy_only=False) for c in columns[n_keep + 1 :]])
            total = sum(tree.predict(values) for tree in held.value) / n_trees
            columns[n_keep] = pa.array(columns[n_keep].to_numpy() + total)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return each


def fit_forest(train: DataFrame, features: Sequence[str], label: str = "trip_count", keys: Sequence[str] = ("zone_id", "time_window"), params: ForestParams = ForestParams()) -> Forest:
    """Fit on all rows of ``train``; ``keys`` name a row, and decide which trees draw it, whatever the layout of the table.

    Labels and features must be numbers without nulls.
    """
    spark, n_features = train.sparkSession, len(features)
    rows = train.select(F.xxhash64(*keys).alias("seed"), F.col(label).cast("double").alias("label"), *(F.col(f).cast("double") for f in features))
    n_rows, low = train.agg(F.count(F.lit(1)), F.min(F.col(label).cast("double"))).first()
    sample = rows.where(F.abs(F.col("seed") / 2.0**63) <= EDGE_ROWS / n_rows).drop("seed", "label").toArrow()
    edges = [bin_edges(sample[f].to_numpy(), params.max_bins) for f in features]
    bins = np.array([len(e) + 1 for e in edges])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        block = lambda: pa.RecordBatch.from_pylist([{"seeds": b"".join(h[0] for h in held), "labels": b"".join(h[1] for h in held), "codes": b"".join(h[2] for h in held)}])
        for batch in batches:
            seed, labels, *values = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            held.append((seed.tobytes(), (labels - low).tobytes(), encode(values, edges).tobytes()))
            size += len(seed)
            if size >= BLOCK_ROWS:
                yield block()
                held, size = [], 0
        if held:
            yield block()

    blocks = cut_lineage(rows.mapInArrow(pack, "seeds binary, labels binary, codes binary"), "forest-blocks")
    blocks = blocks.repartition(2 * spark.sparkContext.defaultParallelism)
    folder = fresh_folder(spark, "forest")
    for first in range(0, params.num_trees, GROUP_TREES):
        trees = range(first, min(first + GROUP_TREES, params.num_trees))
        nodes = fit_trees(blocks, trees, n_rows, bins, params)
        edge = F.create_map(*(F.lit(v) for i, e in enumerate(edges) for v in (i, F.array(*map(F.lit, map(float, e))).cast("array<double>"))))
        threshold = F.when(F.col("feature") >= 0, F.get(F.element_at(edge, F.col("feature")), F.col("bin"))).alias("threshold")
        nodes.select("tree", "node", "feature", threshold, (F.col("value") + low).alias("value"), "cover").write.parquet(os.path.join(folder, f"trees={first}"))
    return Forest(tuple(features), spark.read.parquet(folder).drop("trees"))


def fit_trees(blocks: DataFrame, trees: range, n_rows: int, bins: np.ndarray, params: ForestParams) -> DataFrame:
    """Nodes of some trees: tree, node, feature, bin, value, cover."""
    spark, n_features, least = blocks.sparkSession, len(bins), params.min_instances_per_node
    usual = np.zeros(n_features, int)
    splits: dict[int, dict[int, tuple[int, int]]] = {t: {} for t in trees}
    done: list[tuple] = []
    large = [(t, 1) for t in trees] if n_rows > TASK_ROWS else []
    small = [] if large else [(t, 1) for t in trees]

    while large:
        batch, large = large[:PASS_NODES], large[PASS_NODES:]
        wanted = {t: np.array([n for tree, n in batch if tree == t]) for t in {t for t, _ in batch}}

        def histograms(batches: Iterator[pa.RecordBatch], wanted=wanted) -> Iterator[pa.RecordBatch]:
            found = {t: np.zeros((2, len(nodes), bins.sum())) for t, nodes in wanted.items()}
            for seeds, labels, codes in unpacked(batches, n_features):
                for t, nodes in wanted.items():
                    rows = drawn(seeds, t, params.seed)
                    node = node_of(codes, rows, splits[t])
                    slot = np.minimum(np.searchsorted(nodes, node), len(nodes) - 1)
                    here = np.flatnonzero(nodes[slot] == node)
                    found[t] += count(codes, bins, usual, rows[here], slot[here], len(nodes), labels)
            for t, nodes in wanted.items():
                yield pa.RecordBatch.from_pylist([{"tree": t, "node": int(n), "cells": found[t][:, i].tobytes()} for i, n in enumerate(nodes)])

        def choose(key: tuple, parts: pa.Table) -> pa.Table:
            cells = reduce(np.add, (np.frombuffer(c.as_buffer()) for c in parts["cells"])).reshape(2, 1, -1)
            first_feature = int(np.argmax(bins > 1))
            start = int(bins[:first_feature].sum())
            total, total_sum = cells[:, :, start : start + bins[first_feature]].sum(axis=2)
            best: Splits = best_splits(cells, bins, total, total_sum, least)
            return pa.Table.from_pylist([{"tree": key[0].as_py(), "node": key[1].as_py(), "feature": int(best.feature[0]), "bin": int(best.bin[0]), "total": total[0], "sum": total_sum[0], "left": best.left[0], "left_sum": best.left_sum[0]}])

        counted = blocks.mapInArrow(histograms, "tree long, node long, cells binary").groupBy("tree", "node")
        for t, n, feature, last, total, total_sum, left, left_sum in counted.applyInArrow(choose, "tree long, node long, feature long, bin long, total double, sum double, left double, left_sum double").collect():
            done.append((t, n, feature, last, total_sum / total, total))
            if feature < 0:
                continue
            splits[t][n] = (feature, last)
            for child, rows, rows_sum in ((2 * n, left, left_sum), (2 * n + 1, total - left, total_sum - left_sum)):
                if rows < 2 * least or rows_sum == 0 or child >= 1 << params.max_depth:
                    done.append((t, child, -1, -1, rows_sum / rows, rows))
                else:
                    (large if rows > TASK_ROWS else small).append((t, child))
        large.sort()

    taken = {t: np.array(sorted(n for tree, n in small if tree == t)) for t in {t for t, _ in small}}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seeds, labels, codes in unpacked(batches, n_features):
            for t, nodes in taken.items():
                rows = drawn(seeds, t, params.seed)
                node = node_of(codes, rows, splits[t])
                for n in nodes:
                    here = rows[node == n]
                    if len(here):
                        yield pa.RecordBatch.from_pylist([{"tree": t, "node": int(n), "seeds": b"", "labels": labels[here].tobytes(), "codes": codes.take(here, axis=0).tobytes()}])

    def finish(key: tuple, parts: pa.Table) -> pa.Table:
        _, labels, codes = zip(*unpacked(parts.to_batches(), n_features), strict=True)
        nodes = grow(np.concatenate(codes), np.concatenate(labels), bins, key[1].as_py(), params.max_depth, least)
        columns = [np.full(len(nodes[0]), key[0].as_py()), *nodes]
        return pa.table({name: pa.array(c, kind) for name, c, kind in zip(("tree", "node", "feature", "bin", "value", "cover"), columns, [pa.int64()] * 4 + [pa.float64()] * 2, strict=True)})

    schema = "tree long, node long, feature long, bin long, value double, cover double"
    sent = blocks.mapInArrow(send, "tree long, node long, seeds binary, labels binary, codes binary").repartition(8 * len(trees), "tree", "node")
    return sent.groupBy("tree", "node").applyInArrow(finish, schema).unionByName(spark.createDataFrame(done, schema))
