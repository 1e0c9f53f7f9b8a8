"""Path-dependent Shapley attributions of a regression forest, with its trees spread over tasks.

A feature that isn't known sends a row down both branches, weighted by how many
training rows went there.  The Shapley value of a leaf's feature is then an
integral over t in [0, 1] of a product with one factor for each other feature on
the leaf's path: z (1 - t) + o t, where z is the share of training rows that its
splits let through and o tells whether they let the row through.  As the product
is a polynomial, a few Gauss points give the integral exactly, and the leaves
below a node can be summed at these points before any feature is singled out.
One walk over a tree therefore explains a block of rows, at a cost of a few
numbers for each node and row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from zonecast.models.forest import Forest, Tree, trees_of

#: Rows explained at once, and those that one walk takes: few enough for a cache, and for products that BLAS won't spread over threads.
BLOCK_ROWS, WALK_ROWS = 20_000, 1250


def path_shares(tree: Tree) -> np.ndarray:
    """Nodes x features: the share of training rows that the path's splits on a feature let through; 1 without any."""
    shares = np.ones((len(tree.node), tree.feature.max() + 1))
    parents = tree.parents()
    levels = np.frexp(tree.node.astype(float))[1]
    for level in range(levels[0] + 1, levels[-1] + 1):
        nodes = np.flatnonzero(levels == level)
        above = parents[nodes]
        shares[nodes] = shares[above]
        shares[nodes, tree.feature[above]] *= tree.cover[nodes] / tree.cover[above]
    return shares


def explain_tree(tree: Tree, values: np.ndarray) -> np.ndarray:
    """Attributions (features x rows) of the tree's output for ``values`` (features x rows)."""
    found = np.zeros(values.shape)
    if not tree.split[0]:
        return found
    shares = path_shares(tree)
    points, weights = np.polynomial.legendre.leggauss(int((shares < 1).sum(axis=1).max()) // 2 + 1)
    t, weights = (points + 1) / 2, weights / 2

    # For each node and each of four cases, the factor that its parent's split adds to the product, and what
    # singling out the split's feature changes.  A row goes left (odd) or right there, and the splits above on the same feature
    # let it through (2 and 3) or not; if they didn't, nothing is left to change.
    parents, nodes = tree.parents(), np.arange(len(tree.node))
    f, went_left = tree.feature[parents], tree.child[parents] == nodes
    z, before = shares[nodes, f][:, None], shares[parents, f][:, None]
    known = lambda z: z * (1 - t) + t  # the factor of a feature that lets the row through
    gain = lambda z: (1 - z) / known(z)  # what takes the factor's place if the feature is singled out
    factor = np.repeat((z / before)[:, None] * np.ones((1, 1, len(t))), 4, axis=1)
    factor[nodes, 2 + went_left], factor[nodes, 3 - went_left] = known(z) / known(before), z * (1 - t) / known(before)
    change = np.zeros(factor.shape)
    change[nodes, 2 + went_left], change[nodes, 3 - went_left] = weights * (gain(z) - gain(before)), weights * (-1 / (1 - t) - gain(before))

    # Leaves right below a node are taken together.
    leaves, leaf_changes = np.zeros(factor.shape), np.zeros(factor.shape)
    ends = np.flatnonzero(~tree.split)
    output = tree.value[ends, None, None] * factor[ends]
    np.add.at(leaves, parents[ends], output)
    np.add.at(leaf_changes, parents[ends], output * change[ends])
    change, leaf_changes = change.transpose(0, 2, 1).copy(), leaf_changes.transpose(0, 2, 1).copy()
    feature, child, threshold, split = (a.tolist() for a in (tree.feature, tree.child, tree.threshold, tree.split))
    rows = 4 * np.arange(values.shape[1])

    def walk(i: int, product: np.ndarray, passed: dict[int, np.ndarray]) -> np.ndarray:
        """Sum the leaves below a node; ``product`` holds the factors of the path so far, ``passed`` which rows its features let through."""
        f = feature[i]
        left = values[f] <= threshold[i]
        before = passed.get(f)
        case = left + 2 if before is None else left + 2 * before
        places, below = rows + case, 0.0
        for c in (child[i], child[i] + 1):
            if split[c]:
                goes = left if c == child[i] else ~left
                sums = walk(c, product * factor[c].take(case, axis=0), {**passed, f: goes if before is None else goes & before})
                found[f] += (sums @ change[c]).take(places)
                below = below + sums
            elif c == child[i] or split[c - 1]:
                found[f] += (product @ leaf_changes[i]).take(places)
                below = below + product * leaves[i].take(case, axis=0)
        return below

    walk(0, np.ones((values.shape[1], len(t))), {})
    return found


def tree_shap(rows: DataFrame, forest: Forest, model_name: str = "random_forest", keys: Sequence[str] = ("zone_id", "time_window")) -> DataFrame:
    """A row for each row to explain and feature: model, keys, feature, feature_value, shap_value and base_value.

    ``base_value`` is the mean output over the training rows; with a row's
    attributions it adds up to the forest's output.  Rows are sent to all tasks
    in blocks of 20,000, each task walks its share of the trees, and the
    attributions are summed by row.
    """
    spark, names = rows.sparkSession, list(forest.features)
    n_trees = forest.nodes.select("tree").distinct().count()
    base = forest.nodes.where("feature < 0").groupBy("tree").agg((F.sum(F.col("value") * F.col("cover")) / F.sum("cover")).alias("mean")).agg(F.avg("mean")).first()[0]
    rows = rows.select(*keys, *(F.col(f).cast("double") for f in names))
    inputs = rows.toArrow()
    nodes = forest.nodes.repartitionByRange(min(n_trees, 4 * spark.sparkContext.defaultParallelism), "tree").sortWithinPartitions("tree", "node")
    blocks = []
    for start in range(0, max(len(inputs), 1), BLOCK_ROWS):
        block = inputs.slice(start, BLOCK_ROWS)
        held = spark.sparkContext.broadcast(np.stack([block[f].to_numpy() for f in names]))

        def explain(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            values, total = held.value, np.zeros(held.value.shape)
            for tree in trees_of(batches):
                for at in range(0, values.shape[1], WALK_ROWS):
                    total[:, at : at + WALK_ROWS] += explain_tree(tree, values[:, at : at + WALK_ROWS])
            for at in range(0, total.shape[1], WALK_ROWS):
                part = total[:, at : at + WALK_ROWS].T / n_trees
                ends = pa.array(np.arange(len(part) + 1) * part.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(at, at + len(part))), pa.ListArray.from_arrays(ends, part.ravel())], ["row", "shap"])

        summed = nodes.mapInArrow(explain, "row long, shap array<double>").select("row", F.posexplode("shap").alias("place", "part")).groupBy("row", "place").agg(F.sum("part").alias("shap_value"))
        numbered = spark.createDataFrame(block.append_column("row", pa.array(range(len(block)))), StructType([*rows.schema.fields, StructField("row", LongType())]))
        values = F.explode(F.array(*(F.struct(F.lit(i).alias("place"), F.lit(f).alias("feature"), F.col(f).alias("feature_value")) for i, f in enumerate(names)))).alias("v")
        blocks.append(numbered.select("row", *keys, values).select("row", *keys, "v.*").join(summed, ["row", "place"]))
    return reduce(DataFrame.unionByName, blocks).select(F.lit(model_name).alias("model"), *keys, "feature", "feature_value", "shap_value", F.lit(base).alias("base_value"))
