"""The forest and its Shapley values against plain versions, and the store of fitted models."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os

import numpy as np
import pytest

from zonecast.attribution.tree_shap import explain_tree, tree_shap
from zonecast.models import forest as forests, store, trees
from zonecast.models.forest import Tree, bin_edges
from zonecast.models.trees import count, grow
from zonecast.settings import ForestParams

NAMES = ["a", "b", "c", "flat"]


def plain_tree(x: np.ndarray, y: np.ndarray, node: int, max_depth: int, least: int) -> dict[int, tuple[float, int]]:
    """Mean and size of each node of a tree that tries every split of every feature."""
    found = {node: (y.mean(), len(y))}
    best = (y.sum() ** 2 / len(y) * (1 + 1e-9) + 1e-12, None)
    if node < 1 << max_depth and y.sum():
        for f in range(x.shape[1]):
            for last in range(x[:, f].max()):
                left = x[:, f] <= last
                if least <= left.sum() <= len(y) - least:
                    score = y[left].sum() ** 2 / left.sum() + y[~left].sum() ** 2 / (~left).sum()
                    if score > best[0]:
                        best = (score, left)
    if best[1] is not None:
        found |= plain_tree(x[best[1]], y[best[1]], 2 * node, max_depth, least)
        found |= plain_tree(x[~best[1]], y[~best[1]], 2 * node + 1, max_depth, least)
    return found


@pytest.fixture(scope="module")
def sample() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(4)
    x = draw.integers(0, 7, (900, 4)).astype(np.uint8)
    x[:, 3] = 0
    return x, np.maximum(3.0 * x[:, 0] - 2 * x[:, 1] + draw.integers(0, 4, 900) - 5, 0)


def test_a_tree_equals_one_that_tries_every_split(sample):
    x, y = sample
    node, _, _, value, cover = grow(x, y, np.array([7, 7, 7, 1]), max_depth=6, least=5)
    expected = plain_tree(x, y, 1, 6, 5)
    assert sorted(node) == sorted(expected) and len(node) > 20
    assert np.allclose([expected[n] for n in node], np.stack([value, cover], axis=1))


def test_splits_are_only_sought_for_nodes_that_can_have_one(sample, monkeypatch):
    seen = []
    search = trees.best_splits
    monkeypatch.setattr(trees, "best_splits", lambda cells, bins, total, total_sum, least: seen.extend(zip(total, total_sum, strict=True)) or search(cells, bins, total, total_sum, least))
    node, feature, *_ = grow(*sample, np.array([7, 7, 7, 1]), max_depth=7, least=5)
    assert all(rows >= 10 and labels for rows, labels in seen)
    assert sum(feature >= 0) <= len(seen) < len(node)


@pytest.mark.parametrize("share", [0.1, 0.9])
def test_histograms_are_the_same_with_and_without_usual_bins(sample, share):
    x, bins = sample[0], np.array([7, 7, 7, 1])
    draw = np.random.default_rng(5)
    labels, rows, slot = draw.integers(1, 9, 900) * (draw.random(900) < share), draw.permutation(900)[:700], draw.integers(0, 3, 700)
    expected = np.zeros((2, 3, bins.sum()))
    for feature, start in enumerate((0, 7, 14)):
        np.add.at(expected[0], (slot, start + x[rows, feature]), 1)
        np.add.at(expected[1], (slot, start + x[rows, feature]), labels[rows])
    for usual in ([-1] * 4, [0, 3, 6, 0]):
        assert np.array_equal(count(x, bins, np.array(usual), rows, slot, 3, labels.astype(float)), expected)


def as_tree(x: np.ndarray, y: np.ndarray) -> Tree:
    nodes = grow(x, y, np.array([7, 7, 7, 1]), max_depth=7, least=5)
    order = np.argsort(nodes[0])
    return Tree(nodes[0][order], nodes[1][order], nodes[2][order].astype(float), nodes[3][order], nodes[4][order])


def test_tree_attributions_equal_all_subsets_tried(sample):
    tree = as_tree(*sample)
    rows = sample[0][:25].T.astype(float)

    def output(known: set[int], row: np.ndarray, i: int = 0) -> float:
        if not tree.split[i]:
            return tree.value[i]
        left = tree.child[i]
        if tree.feature[i] in known:
            return output(known, row, left + int(row[tree.feature[i]] > tree.threshold[i]))
        return sum(tree.cover[c] * output(known, row, c) for c in (left, left + 1)) / tree.cover[i]

    found = explain_tree(tree, rows)
    for f, r in itertools.product(range(4), range(25)):
        others, expected = [o for o in range(4) if o != f], 0.0
        for size in range(4):
            for known in itertools.combinations(others, size):
                share = math.factorial(size) * math.factorial(3 - size) / math.factorial(4)
                expected += share * (output({*known, f}, rows[:, r]) - output({*known}, rows[:, r]))
        assert found[f, r] == pytest.approx(expected, abs=1e-12)


def test_edges_keep_few_values_apart_and_give_frequent_ones_room():
    assert bin_edges(np.array([0.0, 0, 1, 5]), 64).tolist() == [0.5, 3.0]
    assert bin_edges(np.zeros(9), 64).tolist() == []
    edges = bin_edges(np.append(np.zeros(10_000), np.arange(1000)), 16)
    assert 7 <= len(edges) < 16 and np.all(np.diff(edges) > 0)


@pytest.fixture(scope="module")
def panel(spark, sample):
    """Rows with keys, four features and a label with a lowest value of 2."""
    start = dt.datetime(2019, 1, 1)
    rows = [(i % 9, start + dt.timedelta(minutes=30 * i), int(label) + 2, *map(float, x)) for i, (x, label) in enumerate(zip(*sample, strict=True))]
    return spark.createDataFrame(rows, "zone_id int, time_window timestamp_ntz, trip_count long, a double, b double, c double, flat double")


SMALL = ForestParams(num_trees=6, max_depth=6)


def test_nodes_split_over_all_tasks_equal_those_of_one_task(panel, monkeypatch):
    rows = lambda f: sorted(map(tuple, f.nodes.select("tree", "node", "feature", "threshold", "value", "cover").collect()))
    whole = rows(forests.fit_forest(panel, NAMES, params=SMALL))
    monkeypatch.setattr(forests, "TASK_ROWS", 100)
    monkeypatch.setattr(forests, "PASS_NODES", 4)
    monkeypatch.setattr(forests, "GROUP_TREES", 4)
    monkeypatch.setattr(forests, "BLOCK_ROWS", 50)
    split = rows(forests.fit_forest(panel.repartition(3), NAMES, params=SMALL))
    assert [r[:3] for r in whole] == [r[:3] for r in split]
    assert np.allclose([[x or 0 for x in r] for r in whole], [[x or 0 for x in r] for r in split])
    assert {r[0] for r in whole} == set(range(6))
