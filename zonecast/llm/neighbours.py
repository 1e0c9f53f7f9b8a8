"""Approximate nearest neighbours by inner product, with a pruned directed graph for each shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.session import cut_lineage

#: Distinct vectors in a shard, and queries searched together.
SHARD, TOGETHER = 16_384, 1_024
#: Edges of a node, and nodes that a search keeps while building.
EDGES, BEAM = 32, 48
#: How much nearer (in squared distance) an edge's end must be to another edge's to make it needless.
RELAXED = 1.44


class Graph:
    """A graph over points in which greedy search leads towards a query's nearest points."""

    def __init__(self, points: np.ndarray, edges: np.ndarray | None = None, entry: int = 0) -> None:
        """``points`` are rows; distance is Euclidean.  Without edges, they are built."""
        self.points = np.ascontiguousarray(points, np.float32)
        self.squares = np.einsum("ij,ij->i", self.points, self.points)
        self.edges, self.entry = edges, entry
        if edges is None:
            self.build()

    def distances(self, to: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Squared distance, less the square of ``to``, from each row of it to its row of nodes."""
        return self.squares[nodes] - 2 * np.matmul(self.points[nodes], to[:, :, None])[:, :, 0]

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nodes found nearest to each query, nearest first, and those walked through; -1 where there are fewer."""
        q, n = len(queries), len(self.points)
        rows = np.arange(q)
        held = np.full((q, beam), -1)
        far = np.full((q, beam), np.inf, np.float32)
        done = np.ones((q, beam), bool)
        seen = np.zeros((q, n), bool)
        held[:, 0], done[:, 0], seen[:, self.entry] = self.entry, False, True
        far[:, 0] = self.distances(queries, held[:, :1])[:, 0]
        walked = []
        while not done.all():
            first = np.argmin(done, axis=1)
            active = ~done[rows, first]
            nodes = np.where(active, held[rows, first], -1)
            walked.append(nodes)
            done[rows, first] = True
            new = self.edges[nodes]
            fresh = ~seen[rows[:, None], new] & active[:, None]
            seen[rows[:, None], new] |= active[:, None]
            d = np.where(fresh, self.distances(queries, new), np.inf)
            all_far = np.concatenate([far, d], axis=1)
            order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
            far = np.take_along_axis(all_far, order, axis=1)
            held = np.where(np.isinf(far), -1, np.take_along_axis(np.concatenate([held, new], axis=1), order, axis=1))
            done = np.take_along_axis(np.concatenate([done, ~fresh], axis=1), order, axis=1) | np.isinf(far)
        return held, np.stack(walked, axis=1)

    def prune(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Edges for nodes: the nearest candidate, then the next that no chosen one is much nearer to, and so on."""
        candidates = np.sort(candidates, axis=1)
        void = (candidates < 0) | (candidates == nodes[:, None])
        void[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
        own = self.points[nodes]
        points = self.points[candidates]
        far = ((points - own[:, None]) ** 2).sum(axis=2)
        left = np.where(void, np.inf, far)
        edges = np.repeat(nodes[:, None], EDGES, axis=1)  # an edge to itself leads nowhere
        rows = np.arange(len(nodes))
        squares = self.squares[candidates]
        for k in range(EDGES):
            pick = np.argmin(left, axis=1)
            some = np.isfinite(left[rows, pick])
            if not some.any():
                break
            edges[some, k] = candidates[rows, pick][some]
            chosen = points[rows, pick]
            between = squares + squares[rows, pick][:, None] - 2 * np.matmul(points, chosen[:, :, None])[:, :, 0]
            left[RELAXED * between <= far] = np.inf
            left[rows, pick] = np.inf
        return edges

    def build(self) -> None:
        """Link all points, some hundreds at a time, to what a search for them meets; then link back."""
        n, random = len(self.points), np.random.default_rng(7)
        self.entry = int(np.argmin(((self.points - self.points.mean(axis=0)) ** 2).sum(axis=1)))
        self.edges = random.integers(0, n, (n, EDGES))
        for nodes in np.array_split(random.permutation(n), -(-n // 512)):
            found, walked = self.search(self.points[nodes], BEAM)
            self.edges[nodes] = self.prune(nodes, np.concatenate([found, walked, self.edges[nodes]], axis=1))
            ends, starts = self.edges[nodes].ravel(), np.repeat(nodes, EDGES)
            real = ends != starts
            ends, starts = ends[real], starts[real]
            order = np.lexsort((((self.points[ends] - self.points[starts]) ** 2).sum(axis=1), ends))
            ends, starts = ends[order], starts[order]
            linked, first = np.unique(ends, return_index=True)
            nth = np.arange(len(ends)) - np.repeat(first, np.diff(np.append(first, len(ends))))
            back = np.full((len(linked), EDGES), -1)
            near = nth < EDGES
            back[np.searchsorted(linked, ends[near]), nth[near]] = starts[near]
            for part in np.array_split(np.arange(len(linked)), -(-len(linked) // 2048) or 1):
                self.edges[linked[part]] = self.prune(linked[part], np.concatenate([self.edges[linked[part]], back[part]], axis=1))


def lifted(vectors: np.ndarray) -> np.ndarray:
    """Points with one more coordinate that makes them equally long, so that the nearest have the largest inner product."""
    squares = (vectors**2).sum(axis=1)
    return np.concatenate([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]], axis=1)


def usable(vector: Column) -> Column:
    """Whether a vector is there, not zero, and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, beam: int = 128) -> DataFrame:
    """For each query, the k rows found with the largest inner product: query_id, rank, vec_id and score.

    ``vectors`` has vec_id (an integer) and embedding; other columns are
    ignored.  Every row is searched, but a query never finds its own vec_id.
    Null or zero vectors and those with null or non-finite components take no
    part, nor do rows without vec_id; vectors are compared with those of the
    same length.  Equal scores are ordered by vec_id; an empty table gives no
    rows.  Of equal vectors, one stands in the graph for all, with as many of
    their smallest vec_ids as a result can hold.

    Each shard's graph is built once and stored.  Blocks of queries then meet
    each shard.  A wider beam finds more and takes longer.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    first = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = rows.distinct().withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1).groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    distinct = cut_lineage(distinct, "vectors")
    sizes = {r[0]: -(-r[1] // SHARD) for r in distinct.groupBy(F.size("embedding")).count().collect()}
    shards = F.lit(1)
    for length, n in sizes.items():
        shards = F.when(F.size("embedding") == length, n).otherwise(shards)

    def build(group: pa.Table) -> pa.Table:
        data = np.stack(group.column("embedding").to_numpy())
        graph = Graph(lifted(data))
        ids = group.column("ids").combine_chunks()
        row = [data.shape[1], data.astype("<f8").tobytes(), graph.edges.astype("<i4").tobytes(), graph.entry, ids.flatten().to_numpy().astype("<i8").tobytes(), np.diff(ids.offsets.to_numpy()).astype("<i4").tobytes()]
        return pa.table([pa.array([x], t) for x, t in zip(row, [pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.binary(), pa.binary()], strict=True)], ["length", "data", "edges", "entry", "ids", "counts"])

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), shards)).withColumn("length", F.size("embedding"))
    index = cut_lineage(dealt.groupBy("length", "shard").applyInArrow(build, "length int, data binary, edges binary, entry int, ids binary, counts binary"), "graphs")

    queries = rows.where(is_query).select("vec_id", "embedding", F.size("embedding").alias("length"))
    blocks = max(1, -(-queries.count() // TOGETHER))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).groupBy("length", "block").agg(F.collect_list("vec_id").alias("asked"), F.flatten(F.collect_list("embedding")).alias("vectors"))
    pairs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(queries.withColumn("block", F.col("block").cast("int")), ["length", "block"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                length, data, edges, entry, ids, counts = (batch.column(c)[i].as_py() for c in range(6))
                asked, wanted = (batch.column(c)[i].values.to_numpy() for c in (6, 7))
                data, wanted = np.frombuffer(data, "<f8").reshape(-1, length), wanted.reshape(-1, length)
                ids, counts = np.frombuffer(ids, "<i8"), np.frombuffer(counts, "<i4")
                starts = np.cumsum(counts) - counts
                graph = Graph(lifted(data), np.frombuffer(edges, "<i4").reshape(-1, EDGES), entry)
                for part in np.array_split(np.arange(len(asked)), -(-len(asked) // TOGETHER)):
                    found, _ = graph.search(np.pad(wanted[part], ((0, 0), (0, 1))).astype(np.float32), beam)
                    row, column = np.nonzero(found >= 0)
                    nodes = found[row, column]
                    scores = np.einsum("ij,ij->i", wanted[part][row], data[nodes])
                    again = np.repeat(np.arange(len(nodes)), counts[nodes])
                    own = ids[starts[nodes][again] + np.arange(len(again)) - np.repeat(np.cumsum(counts[nodes]) - counts[nodes], counts[nodes])]
                    query, score = asked[part][row[again]], scores[again]
                    other = own != query
                    query, own, score = query[other], own[other], score[other]
                    order = np.lexsort((own, -score, query))
                    query, own, score = query[order], own[order], score[order]
                    _, begin, n = np.unique(query, return_index=True, return_counts=True)
                    best = np.arange(len(query)) - np.repeat(begin, n) < k
                    yield pa.RecordBatch.from_arrays([pa.array(x[best]) for x in (query, own, score)], ["query_id", "vec_id", "score"])

    found = pairs.select("length", "data", "edges", "entry", "ids", "counts", "asked", "vectors").mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
