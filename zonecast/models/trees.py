"""Grow a regression tree, or what hangs below one of its nodes, from binned rows in memory.

Nodes are numbered as in a heap: the root is 1, the children of i are 2i and
2i + 1.  Labels are at least 0, so a node whose labels sum to 0 needs no split.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: What is known of a tree's nodes; leaves have feature -1.  A split sends bins up to its own to the left.
NODE_COLUMNS = ("node", "feature", "bin", "value", "cover")
#: Nodes split at once, which bounds the memory of their histograms.
AT_ONCE = 1024
#: Rows whose bins fit into a processor's cache.
CACHED_ROWS = 8192


@dataclass
class Splits:
    """The best split of each node of a list, by the squared error it saves; feature -1 where none helps."""

    feature: np.ndarray
    bin: np.ndarray
    left: np.ndarray
    left_sum: np.ndarray


def best_splits(histograms: np.ndarray, bins: np.ndarray, total: np.ndarray, total_sum: np.ndarray, least: float) -> Splits:
    """Compare all splits that leave at least ``least`` rows on both sides.

    ``histograms`` is 2 x nodes x all features' bins: rows, and their labels' sums.
    It is fastest if the same bin of all nodes lies together in memory, as ``count`` leaves it.
    """
    score = total_sum**2 / total * (1 + 1e-9) + 1e-12  # of leaving a node as it is
    best = Splits(np.full(len(total), -1), np.full(len(total), -1), total.copy(), total_sum.copy())
    work = np.empty((5, bins.max(), len(total)))
    for feature, end in enumerate(np.cumsum(bins)):
        if bins[feature] == 1:
            continue
        left, left_sum, right, right_sum, scores = work[:, : bins[feature] - 1]
        sums = work[:2, : bins[feature] - 1]
        sums[:] = histograms[:, :, end - bins[feature] : end - 1].transpose(0, 2, 1)
        for last in range(1, bins[feature] - 1):
            sums[:, last] += sums[:, last - 1]
        np.subtract(total, left, out=right)
        np.subtract(total_sum, left_sum, out=right_sum)
        few = (left < least) | (right < least)
        with np.errstate(divide="ignore", invalid="ignore"):
            np.divide(np.square(left_sum, out=scores), left, out=scores)
            scores += np.divide(np.square(right_sum, out=right_sum), right, out=right_sum)
        np.copyto(scores, -np.inf, where=few)
        highest = scores.max(axis=0)
        wins = np.flatnonzero(highest > score)
        score[wins] = highest[wins]
        place = np.argmax(scores[:, wins] == highest[wins], axis=0)
        best.feature[wins], best.bin[wins] = feature, place
        best.left[wins], best.left_sum[wins] = left[place, wins], left_sum[place, wins]
    return best


def count(codes: np.ndarray, bins: np.ndarray, usual: np.ndarray, rows: np.ndarray, slot: np.ndarray, nodes: int, labels: np.ndarray) -> np.ndarray:
    """Histograms, as ``best_splits`` takes them, of these rows, which stand in the nodes ``slot``.

    Where a feature has a usual bin (-1: none), it isn't counted but holds the
    rest, and only labels above 0 are summed, which saves most of the work on sparse data.
    """
    found = np.zeros((2, bins.sum(), nodes))
    by_feature = np.empty((len(bins), len(rows)), np.uint8)
    for start in range(0, len(rows), CACHED_ROWS):
        by_feature[:, start : start + CACHED_ROWS] = codes.take(rows[start : start + CACHED_ROWS], axis=0).T
    labels, slot = labels.take(rows), slot.astype(np.int32, copy=False)
    filled = np.flatnonzero(labels) if 2 * np.count_nonzero(labels) < len(labels) else slice(None)
    labels, slot_filled = labels[filled], slot[filled]
    totals = np.bincount(slot, minlength=nodes)
    cell = np.empty(len(rows), np.int64)
    for feature, end in enumerate(np.cumsum(bins)):
        size = bins[feature]
        if size > 1:
            code = by_feature[feature]
            part = found[:, end - size : end]
            cells = lambda code, slot: code * np.int32(nodes) + slot
            if usual[feature] < 0:
                np.multiply(code, np.int64(nodes), out=cell)
                cell += slot
                part[0] = np.bincount(cell, minlength=nodes * size).reshape(size, nodes)
                part[1] = np.bincount(cell[filled], labels, nodes * size).reshape(size, nodes)
                continue
            other = np.flatnonzero(code != usual[feature])
            part[0] = np.bincount(cells(code.take(other), slot.take(other)), minlength=nodes * size).reshape(size, nodes)
            part[1] = np.bincount(cells(code[filled], slot_filled), labels, nodes * size).reshape(size, nodes)
            part[0, usual[feature]] = totals - part[0].sum(axis=0)
    return found.transpose(0, 2, 1)


def move(codes: np.ndarray, rows: np.ndarray, slot: np.ndarray, best: Splits, small_right: np.ndarray) -> list[np.ndarray]:
    """Send rows from split nodes to their children, which stand in pairs.

    Returns rows and children, then those of the smaller children, by pair.
    """
    inner = best.feature >= 0
    pair, cells = np.cumsum(inner) - 1, codes.ravel()
    parts = []
    for start in range(0, len(rows), CACHED_ROWS):
        row, node = rows[start : start + CACHED_ROWS], slot[start : start + CACHED_ROWS]
        stay = np.flatnonzero(inner.take(node))
        row, node = row.take(stay), node.take(stay)
        right = cells.take(row.astype(np.int64) * codes.shape[1] + best.feature.take(node)) > best.bin.take(node)
        node = pair.take(node)
        small = np.flatnonzero(right == small_right.take(node))
        parts.append((row, (2 * node + right).astype(np.int32), row.take(small), node.take(small)))
    return [np.concatenate(columns) for columns in zip(*parts, strict=True)]


def grow(codes: np.ndarray, labels: np.ndarray, bins: np.ndarray, node: int = 1, max_depth: int = 20, least: float = 5) -> list[np.ndarray]:
    """All nodes from ``node`` down, as arrays of ``NODE_COLUMNS``.

    ``codes`` is rows x features.  Only the smaller child of a split is counted;
    the other is the rest of its parent.  Nodes that no split can part further
    get no histogram.
    """
    frequent = [np.bincount(c) for c in codes[:10_000].T]
    usual = np.array([c.argmax() if 2 * c.max() > c.sum() else -1 for c in frequent])
    rows, slot = np.arange(len(labels), dtype=np.int32), np.zeros(len(labels), np.int32)
    parts, done = [(np.array([node]), np.array([float(len(labels))]), np.array([labels.sum()]), count(codes, bins, usual, rows, slot, 1, labels), rows, slot)], []
    while parts:
        ids, total, total_sum, histograms, rows, slot = parts.pop()
        if len(ids) > AT_ONCE:
            half = len(ids) // 2
            low = slot < half
            parts.append((ids[half:], total[half:], total_sum[half:], histograms[:, half:], rows[~low], slot[~low] - half))
            parts.append((ids[:half], total[:half], total_sum[:half], histograms[:, :half], rows[low], slot[low]))
            continue
        best = best_splits(histograms, bins, total, total_sum, least)
        best.feature[(total_sum == 0) | (ids >= 1 << max_depth)] = -1
        done.append((ids, best.feature.copy(), best.bin, total_sum / total, total))
        split = np.flatnonzero(best.feature >= 0)
        left, left_sum = best.left[split], best.left_sum[split]
        # Left and right child of each split; one too small or without labels is a leaf, and needs no histogram.
        ids, total, total_sum = 2 * ids[split] + [[0], [1]], np.stack([left, total[split] - left]), np.stack([left_sum, total_sum[split] - left_sum])
        alive = (total >= 2 * least) & (total_sum != 0) & (ids < 1 << max_depth)
        leaf = np.full(np.count_nonzero(~alive), -1)
        done.append((ids[~alive], leaf, leaf, total_sum[~alive] / total[~alive], total[~alive]))
        kept = alive.any(axis=0)
        best.feature[split[~kept]] = -1
        if not kept.any():
            continue
        split, ids, total, total_sum, alive = split[kept], ids[:, kept], total[:, kept], total_sum[:, kept], alive[:, kept]
        small_right = total[0] > total[1]
        rows, slot, counted, counted_slot = move(codes, rows, slot, best, small_right)
        small = count(codes, bins, usual, counted, counted_slot, len(split), labels).transpose(0, 2, 1)
        # First the smaller children that go on, then the larger ones.
        pairs = np.arange(len(split))
        fewer, more = (np.flatnonzero(alive[side, pairs]) for side in (small_right.astype(int), 1 - small_right))
        child = np.concatenate([2 * fewer + small_right[fewer], 2 * more + 1 - small_right[more]])
        both = np.empty((2, small.shape[1], len(child)))
        both[:, :, : len(fewer)] = small[:, :, fewer]
        np.subtract(histograms.transpose(0, 2, 1)[:, :, split[more]], small[:, :, more], out=both[:, :, len(fewer) :])
        place = np.full(2 * len(split), -1, np.int32)
        place[child] = np.arange(len(child))
        slot = place.take(slot)
        here = np.flatnonzero(slot >= 0)
        parts.append((*(x.T.ravel()[child] for x in (ids, total, total_sum)), both.transpose(0, 2, 1), rows.take(here), slot.take(here)))
    return [np.concatenate(columns) for columns in zip(*done, strict=True)]
