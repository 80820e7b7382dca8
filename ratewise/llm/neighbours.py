"""Approximate nearest neighbours by cosine, from low-dimensional stable projections.

Vectors of length one are projected on a few Gaussian directions. For a pair at
distance ``d`` with projections ``p`` apart, ``(p / d)^2`` follows a chi-square
distribution. A query visits projected neighbours from near to far and computes
their true distances. It stops when a vector nearer than its k-th best would,
with the chosen probability, have been projected within the visited radius.

The projected space is cut into cells by a kd-tree over a bounded sample, and
every cell is indexed by a kd-tree of its own. A query first searches its home
cell, and then only the cells that its radius touches. How many these are depends
on the vectors: few if they form clusters, most if they point everywhere alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import checkpoint_root

PROJECTIONS = 16
CONFIDENCE = 0.93
CELL_ROWS = 16_384
LEAF_ROWS = 256
# Rows in the sample that places the cells. Only their projections are gathered.
SAMPLE_ROWS = 50_000
# One task searches a cell for so many queries at most.
CELL_QUERIES = 50_000
FIRST_VERIFIED = 64
SEED = 7


def stopping_ratio(confidence: float = CONFIDENCE, dimensions: int = PROJECTIONS) -> float:
    """The quantile of the chi-square distribution with an even number of degrees of freedom."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        above = math.exp(-middle / 2) * sum((middle / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (middle, high) if above > 1 - confidence else (low, middle)
    return high


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return np.sqrt((np.maximum(0, np.maximum(low - points, points - high)) ** 2).sum(axis=-1))


class KdTree:
    """Halves the widest side of ``points`` until a leaf has ``most`` of them, or only equal ones.

    The leaves fill the whole space; points on a cut lie above it. Nodes are
    numbered from the root, each before its two children.
    """

    def __init__(self, points: np.ndarray, most: int):
        self.splits: list[tuple[int, float, int] | None] = []
        nodes = [np.arange(len(points))]
        for rows in nodes:
            own = points[rows]
            spread = np.ptp(own, axis=0)
            side = int(spread.argmax())
            if len(rows) <= most or spread[side] == 0:
                self.splits.append(None)
                continue
            cut = np.median(own[:, side])
            if cut == own[:, side].min():
                cut = own[own[:, side] > cut, side].min()
            self.splits.append((side, cut, len(nodes)))
            below = own[:, side] < cut
            nodes += [rows[below], rows[~below]]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf that holds each point."""
        leaves = np.zeros(len(points), dtype=np.int32)
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            if len(rows) and self.splits[node]:
                side, cut, child = self.splits[node]
                below = points[rows, side] < cut
                waiting += [(child, rows[below]), (child + 1, rows[~below])]
            else:
                leaves[rows] = node
        return leaves

    def bound(self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Set the corners of the points in each of ``leaves``; other leaves are empty."""
        self.low = np.full((len(self.splits), low.shape[1]), np.inf)
        self.high = -self.low
        self.low[leaves], self.high[leaves] = low, high
        for node in reversed(range(len(self.splits))):
            if self.splits[node]:
                children = slice(self.splits[node][2], self.splits[node][2] + 2)
                self.low[node], self.high[node] = self.low[children].min(axis=0), self.high[children].max(axis=0)

    def touched(self, points: np.ndarray, radii: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the numbers of the points whose radius reaches its corners."""
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, near = waiting.pop()
            near = near[box_distances(points[near], self.low[node], self.high[node]) <= radii[near]]
            if len(near) and self.splits[node]:
                child = self.splits[node][2]
                waiting += [(child, near), (child + 1, near)]
            elif len(near):
                yield node, near


class Cell:
    """The vectors of one cell with their projections, searched from near to far.

    ``verified`` counts the true distances computed so far.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projected: np.ndarray):
        leaves = KdTree(projected, LEAF_ROWS).leaf_of(projected)
        order = np.argsort(leaves, kind="stable")
        self.ids, self.vectors, self.projected = ids[order], vectors[order], projected[order]
        self.norms = np.sqrt((self.vectors ** 2).sum(axis=1))
        starts = np.flatnonzero(np.diff(leaves[order], prepend=-1))
        self.low, self.high = np.minimum.reduceat(self.projected, starts), np.maximum.reduceat(self.projected, starts)
        self.sizes = np.diff(np.append(starts, len(ids)))
        self.verified = 0

    def _verify(self, rows: np.ndarray, query: np.ndarray, norm: float, found: list, k: int) -> list[tuple[float, int]]:
        """``found`` with those of ``rows`` that are among the ``k`` best by their true cosine."""
        self.verified += len(rows)
        if len(found) == k:
            # The product of a matrix may round equal vectors differently, so it only rules out.
            rows = rows[self.vectors[rows] @ query >= (-found[-1][0] - 1e-9) * self.norms[rows] * norm]
        away = -((self.vectors[rows] * query).sum(axis=1) / (self.norms[rows] * norm))
        return sorted(found + list(zip(away.tolist(), self.ids[rows].tolist())))[:k]

    def nearest(self, query: np.ndarray, projected: np.ndarray, k: int, ratio: float, best: float) -> list[tuple[float, int]]:
        """The ``k`` best ``(-cosine, id)``. ``best`` is a distance within which ``k`` others are known.

        Rows are verified from the nearest projection on, in steps that double,
        until all others are projected too far away.
        """
        norm = float(np.sqrt((query ** 2).sum()))
        found: list[tuple[float, int]] = []
        leaves = box_distances(projected, self.low, self.high) ** 2 <= ratio * best ** 2
        rows = np.flatnonzero(np.repeat(leaves, self.sizes))
        away = ((self.projected[rows] - projected) ** 2).sum(axis=1)
        step = max(FIRST_VERIFIED, k)
        while True:
            near = away <= ratio * best ** 2
            rows, away = rows[near], away[near]
            if len(rows) <= step:
                return self._verify(rows, query, norm, found, k)
            order = np.argpartition(away, step)
            found = self._verify(rows[order[:step]], query, norm, found, k)
            best = min(best, math.sqrt(max(0.0, 2 + 2 * found[-1][0])) + 1e-7)
            rows, away = rows[order[step:]], away[order[step:]]
            step *= 2


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is finite, complete and not zero, as doubles."""
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("id").isNotNull() & whole & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: up to ``k`` rows of ``vectors`` nearest to each row of ``queries``.

    ``score`` is the cosine of the original vectors in double precision; ties go
    to the smaller id. A row is never its own neighbour. Vectors that are null,
    zero, or hold null or non-finite values take no part. All vectors have the
    same length. Repeated rows of ``vectors`` count once, and an id with several
    vectors is one candidate for each. Repeated rows of ``queries`` get the same
    neighbours each.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    named = [F.col(vec_id).cast("bigint").alias("id"), F.col(embedding).cast("array<double>").alias("vector")]
    points, asked = _usable(vectors.select(*named)), _usable(queries.select(*named))
    # Of exact copies with different ids, only the first k + 1 can be among the k nearest of any
    # row. Each task drops the others before copies meet.
    copies = Window.partitionBy("vector").orderBy("id")
    points = (points.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
              .select("id", "vector").checkpoint())
    # A search keeps k hits besides all that can have the query's own id.
    own = points.join(asked.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.count("*").alias("own"))
    wanted = (F.coalesce(F.max("own"), F.lit(0)) + k).cast("int")
    texts = asked.join(own, "id", "left").groupBy("vector").agg(F.min("id").alias("query"), wanted.alias("wanted")).checkpoint()
    schema = "query bigint, id bigint, score double"
    total = points.count()
    if total == 0:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    directions = np.random.default_rng(SEED).standard_normal((len(points.first()["vector"]), PROJECTIONS))
    ratio = stopping_ratio()

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                vectors = np.stack(rows["vector"])
                yield rows.assign(point=list((vectors / np.linalg.norm(vectors, axis=1)[:, None]) @ directions))

    drawn = F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 40)) < math.ceil(min(1, SAMPLE_ROWS / total) * (1 << 40))
    sample = points.where(drawn).mapInPandas(project, "id bigint, vector array<double>, point array<double>").select("point")
    sample = np.array([r["point"] for r in sample.toLocalIterator()]).reshape(-1, PROJECTIONS)
    tree = KdTree(sample, max(1, CELL_ROWS * len(sample) // total))

    def home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in project(batches):
            yield rows.assign(cell=tree.leaf_of(np.stack(rows["point"])))

    def others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                own = rows["cell"].to_numpy()
                for cell, near in tree.touched(np.stack(rows["point"]), math.sqrt(ratio) * rows["best"].to_numpy()):
                    yield rows.iloc[near[own[near] != cell]].assign(cell=np.int32(cell))

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(rows):
            cell = Cell(rows["id"].to_numpy(), np.stack(rows["vector"]), np.stack(rows["point"]))
            for query, vector, point, best, most in zip(*(asked[c] for c in ("query", "vector", "point", "best", "wanted"))):
                found += [(query, i, -s) for s, i in cell.nearest(vector, point, most, ratio, best)]
        return pd.DataFrame(found, columns=["query", "id", "score"])

    def search_cells(asked: DataFrame) -> DataFrame:
        """The hits of each query in its cell. Many queries of one cell are divided among tasks."""
        # One row for each cell, and there are no more cells than rows in the sample.
        parts = F.broadcast(asked.groupBy("cell").agg(F.ceil(F.count("*") / CELL_QUERIES).cast("int").alias("parts")))
        dealt = asked.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("query"), "parts").cast("int")).drop("parts")
        rows = cells.join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
        return dealt.groupBy("cell", "part").cogroup(rows.groupBy("cell", "part")).applyInPandas(search, schema)

    placed = "vector array<double>, point array<double>, cell int"
    cells = points.mapInPandas(home, f"id bigint, {placed}").checkpoint()
    at_home = texts.withColumn("best", F.lit(2.0)).mapInPandas(home, f"query bigint, wanted int, best double, {placed}").checkpoint()
    first = search_cells(at_home).checkpoint()
    corners = cells.groupBy("cell").agg(*[f(F.col("point")[i]) for f in (F.min, F.max) for i in range(PROJECTIONS)]).toPandas().to_numpy()
    tree.bound(corners[:, 0].astype(int), *np.split(corners[:, 1:], 2, axis=1))
    kth = first.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    distance = F.when(F.col("n") >= F.col("wanted"), F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * F.col("least"))) + 1e-7).otherwise(2.0)
    bounded = at_home.drop("best").join(kth, "query", "left").select("query", "wanted", distance.alias("best"), "vector", "point", "cell")
    second = search_cells(bounded.checkpoint().mapInPandas(others, bounded.schema))
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = (first.union(second).withColumn("place", F.row_number().over(nearest))
            .join(texts.select("query", "wanted"), "query").where(F.col("place") <= F.col("wanted")))
    lists = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("found"))
    own = asked.select(F.col("id").alias("query_id"), "vector").join(texts.select("vector", "query"), "vector").join(lists, "query")
    kept = F.slice(F.filter("found", lambda f: f["id"] != F.col("query_id")), 1, k)
    return (own.select("query_id", F.posexplode(kept).alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), F.col("hit.score").alias("score")))
