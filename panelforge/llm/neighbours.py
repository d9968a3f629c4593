"""Approximate nearest neighbours through low-dimensional stable projections.

Vectors are projected on a few Gaussian directions and indexed there by a kd-tree.
Its upper part is cut at medians of a bounded sample; every vector is dealt to one of
these cells, and each cell is finished by a tree of its own. For a query, the trees
yield vectors by growing projected distance and their true distances are computed. The
squared projected distance of a vector is its squared true distance times a chi-square
variable, so the search can stop as soon as a closer vector would very unlikely still
be ahead. A query searches its own cell first; what it finds there tells which other
cells can still hold something closer.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from panelforge.llm.tables import stored

DIRECTIONS = 8
LEAF = 64
LEAVES_PER_STEP = 8
VECTORS_PER_TREE = 1 << 14
QUERIES_PER_TREE = 1 << 12
# Vectors that the cells are fitted on, and how many of them a cell needs.
SAMPLE = 1 << 15
SAMPLED_PER_CELL = 16
FOUND = "query_id bigint, version bigint, vec_id bigint, score double"


def chi_square_point(share: float, directions: int = DIRECTIONS) -> float:
    """Value below which a chi-square variable lies with probability ``share`` (``directions`` is even)."""
    def below(x):
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(directions // 2))

    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


def _projection(length: int) -> np.ndarray:
    return np.random.default_rng(17).standard_normal((length, DIRECTIONS))


class Cells:
    """The upper part of a kd-tree: cells that together cover the whole space."""

    def __init__(self, points: np.ndarray, count: int):
        self.low, self.high, self.nodes = [], [], []
        self._cut(points, count, np.full(DIRECTIONS, -np.inf), np.full(DIRECTIONS, np.inf))
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _cut(self, points: np.ndarray, count: int, low: np.ndarray, high: np.ndarray) -> int:
        """Number of the node that parts ``points``, or of the cell that holds them, inverted."""
        spread = np.ptp(points, axis=0) if len(points) else np.zeros(DIRECTIONS)
        axis = int(spread.argmax())
        if count < 2 or not spread[axis]:
            self.low.append(low)
            self.high.append(high)
            return ~(len(self.low) - 1)
        own = points[:, axis]
        value = np.median(own)
        if value == own.min():
            value = own[own > value].min()
        node, under, over = len(self.nodes), high.copy(), low.copy()
        under[axis] = over[axis] = value
        self.nodes.append(None)
        self.nodes[node] = (axis, value, self._cut(points[own < value], count // 2, low, under), self._cut(points[own >= value], count - count // 2, over, high))
        return node

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        at = np.full(len(points), 0 if self.nodes else ~0)
        axis, value, below, above = (np.array(c) for c in zip(*self.nodes)) if self.nodes else [np.empty(0)] * 4
        while len(rows := np.flatnonzero(at >= 0)):
            node = at[rows]
            at[rows] = np.where(points[rows, axis[node]] < value[node], below[node], above[node])
        return ~at

    def within(self, point: np.ndarray, squared: float) -> np.ndarray:
        """Cells that reach into a squared distance of ``point``."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return np.flatnonzero((gap * gap).sum(axis=1) <= squared)


class KdTree:
    """Leaves of a kd-tree over projected vectors, each with its bounding box."""

    def __init__(self, points: np.ndarray):
        self.order, cuts, waiting = np.arange(len(points)), [0], [(0, len(points))]
        while waiting:
            start, end = waiting.pop()
            if end - start <= LEAF:
                cuts.append(end)
                continue
            own = points[self.order[start:end]]
            axis, half = int(np.ptp(own, axis=0).argmax()), (end - start) // 2
            self.order[start:end] = self.order[start:end][np.argpartition(own[:, axis], half)]
            waiting += [(start + half, end), (start, start + half)]
        self.cuts = np.array(cuts)
        self.low = np.minimum.reduceat(points[self.order], self.cuts[:-1])
        self.high = np.maximum.reduceat(points[self.order], self.cuts[:-1])

    def nearest_leaves(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaves by growing distance, and the squared distance that none of their points is below."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        bounds = (gap * gap).sum(axis=1)
        order = bounds.argsort(kind="stable")
        return order, bounds[order]


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _nearest(ids: np.ndarray, vectors: np.ndarray, tree: KdTree, own: int, query: np.ndarray, projected: np.ndarray, radius: float,
             k: int, point: float) -> tuple[np.ndarray, np.ndarray]:
    """Distances and ids of the best ``k`` vectors, in the order of ``tree``; those beyond ``radius`` may be left out."""
    distances, near = np.empty(0), np.empty(0, dtype=np.int64)
    leaves, bounds = tree.nearest_leaves(projected)
    for at in range(0, len(leaves), LEAVES_PER_STEP):
        reach = min(radius, distances[-1]) if len(near) == k else radius
        if bounds[at] > point * reach ** 2:
            break
        rows = np.concatenate([np.arange(tree.cuts[n], tree.cuts[n + 1]) for n in leaves[at:at + LEAVES_PER_STEP]])
        rows = rows[ids[rows] != own]
        distances = np.concatenate([distances, np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))])
        near = np.concatenate([near, ids[rows]])
        best = np.lexsort((near, distances))
        # An id that is there more than once counts where it is nearest.
        best = best[np.sort(np.unique(near[best], return_index=True)[1])[:k]]
        distances, near = distances[best], near[best]
    return distances, near


def _search(vectors: DataFrame, queries: DataFrame, k: int, point: float) -> DataFrame:
    """The best ``k`` vectors of each query in each ``cell`` that it names, as far as they lie within its ``radius``.

    Cells with very many vectors or queries are split into groups of bounded size that meet each other.
    """
    many = lambda n, most: F.ceil(F.col(n) / most).cast("int")
    sizes = (vectors.groupBy("cell").agg(F.count("*").alias("n")).join(queries.groupBy("cell").agg(F.count("*").alias("m")), "cell")
             .select("cell", many("n", VECTORS_PER_TREE).alias("parts"), many("m", QUERIES_PER_TREE).alias("blocks")))
    # One row per cell; the sample bounds their number.
    sizes = F.broadcast(sizes)
    dealt = lambda count, *by: F.pmod(F.xxhash64(*by), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    indexed = vectors.join(sizes, "cell").select("cell", dealt("parts", "vec_id", "embedding").alias("part"), every("blocks").alias("block"), "vec_id", "embedding")
    asked = queries.join(sizes, "cell").select(F.col("cell").alias("of_cell"), every("parts").alias("of_part"), dealt("blocks", "query_id", "version").alias("of_block"),
                                               "query_id", "version", "query", "radius")

    def search(asked: pa.Table, indexed: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(indexed):
            points, ids = _vectors(indexed["embedding"].combine_chunks()), indexed["vec_id"].to_numpy()
            wanted = _vectors(asked["query"].combine_chunks())
            projection = _projection(points.shape[1])
            tree = KdTree(points @ projection)
            ids, points = ids[tree.order], points[tree.order]
            rows = zip(asked["query_id"].to_pylist(), asked["version"].to_pylist(), asked["radius"].to_pylist(), wanted, wanted @ projection)
            for own, version, radius, query, projected in rows:
                distances, near = _nearest(ids, points, tree, own, query, projected, radius, k, point)
                found += [(own, version, i, d) for i, d in zip(near.tolist(), distances.tolist())]
        columns = list(zip(*found)) or [[]] * 4
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "version", "vec_id", "score"), columns, [pa.int64()] * 3 + [pa.float64()])})

    return asked.groupBy("of_cell", "of_part", "of_block").cogroup(indexed.groupBy("cell", "part", "block")).applyInArrow(search, FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query_id", "version").orderBy("score", "vec_id"))
    return found.groupBy("query_id", "version", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", place).where(F.col("rank") <= k)


def _search_all(rows: DataFrame, is_query: Column, length: int, count: int, k: int, point: float) -> DataFrame:
    """Neighbours among ``count`` vectors of one ``length``: first in the cell of each query, then in those that are still open."""
    cells = Cells(np.empty((0, DIRECTIONS)), 1)
    if count > VECTORS_PER_TREE:
        sample = rows.select("embedding").orderBy(F.xxhash64("vec_id", "embedding")).limit(SAMPLE).toArrow()["embedding"].combine_chunks()
        cells = Cells(_vectors(sample) @ _projection(length), min(math.ceil(count / VECTORS_PER_TREE), SAMPLE // SAMPLED_PER_CELL))

    @F.arrow_udf(T.IntegerType())
    def cell(vectors: pa.Array) -> pa.Array:
        return pa.array(cells.of(_vectors(vectors) @ _projection(length)), pa.int32())

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def open_cells(vectors: pa.Array, radius: pa.Array) -> pa.Array:
        near = zip(_vectors(vectors) @ _projection(length), radius.to_numpy())
        return pa.array([cells.within(p, point * r ** 2).tolist() for p, r in near], pa.list_(pa.int32()))

    single = len(cells.low) == 1
    indexed = rows.withColumn("cell", F.lit(0)) if single else stored(rows.withColumn("cell", cell("embedding")), "vector-cells")
    queries = indexed.where(is_query).select("cell", F.col("vec_id").alias("query_id"), F.xxhash64("embedding").alias("version"), F.col("embedding").alias("query"))
    found = _search(indexed, queries.withColumn("radius", F.lit(float("inf"))), k, point)
    if single:
        return found
    found = stored(_best(found, k).drop("rank"), "neighbours-in-own-cell")
    reached = found.groupBy("query_id", "version").agg(F.when(F.count("*") == k, F.max("score")).alias("radius"))
    queries = queries.join(reached, ["query_id", "version"], "left").withColumn("radius", F.coalesce("radius", F.lit(float("inf"))))
    others = queries.withColumnRenamed("cell", "own").withColumn("cell", F.explode(open_cells("query", "radius"))).where("cell != own").drop("own")
    return found.unionByName(_search(indexed, stored(others, "open-cells"), k, point))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is not zero and has finite components only."""
    v = F.col("embedding")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col("vec_id").cast("long"), v.cast("array<double>"))
    return rows.where(F.col("vec_id").isNotNull() & v.isNotNull() & F.forall(v, finite) & F.exists(v, lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, share: float = 0.98) -> DataFrame:
    """The ``k`` nearest vectors, by Euclidean distance, of every row where ``is_query`` holds.

    Returns ``query_id, rank`` (from 1)``, vec_id, score`` (the exact distance).
    Every other row is a candidate, and distances are exact; a true neighbour is
    missed with a probability of at most ``1 - share``. Equal distances rank by
    vec_id. Null, zero and non-finite vectors take no part, nor do rows without
    an id; vectors are only compared with those of their own length. With fewer
    than ``k`` candidates all are returned. Rows repeating a vec_id are no
    neighbours of each other, and a neighbour of others once, where they are nearest.
    A repeated query row is one query; different vectors with the same vec_id are
    queries of their own, each with ranks from 1.

    The cells of the index are fitted on at most ``SAMPLE`` vectors, chosen by a hash.
    """
    rows = stored(usable(vectors).dropDuplicates(["vec_id", "embedding"]), "vectors")
    length = F.size("embedding")
    point, found = chi_square_point(share), None
    for r in rows.groupBy(length.alias("length")).agg(F.count("*").alias("n"), F.count_if(is_query).alias("queries")).where("queries > 0").collect():
        part = _search_all(rows.where(length == r["length"]), is_query, r["length"], r["n"], k, point)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    return _best(found, k).select("query_id", "rank", "vec_id", "score")
