"""Nearest neighbours by stable projections, a kd-tree and a chi-square stopping test.

Vectors are projected to a few dimensions by a random normal matrix. The
squared distance of two projections, divided by that of the vectors, follows a
chi-square distribution. So once the nearest projection not yet seen is far
beyond the k-th neighbour found, the search can stop: a nearer vector would
have shown up with probability ``SURE``.

The top of the kd-tree deals the vectors to cells, one task each. A query is
first searched in its own cell; the distance reached there tells which other
cells it has to visit.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise.session import work_area

DIMENSIONS = 8
SURE = 0.98
CELL_ROWS = 4096
SAMPLE_ROWS = 1 << 16
LEAF_ROWS = 64


def chi_square_limit(sure: float = SURE, dimensions: int = DIMENSIONS) -> float:
    """The value that a chi-square variable of an even number of dimensions stays below with probability ``sure``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 4
        term = rest = exp(-x)
        for j in range(1, dimensions // 2):
            term *= x / j
            rest += term
        low, high = (2 * x, high) if 1 - rest < sure else (low, 2 * x)
    return high


def projection(length: int) -> np.ndarray:
    return np.random.default_rng(0).standard_normal((length, DIMENSIONS))


@dataclass(frozen=True)
class Split:
    """Points up to ``at`` along ``axis`` go to ``low``, the others to ``high``; leaves are numbers."""

    axis: int
    at: float
    low: object
    high: object

    def leaf(self, points: np.ndarray) -> np.ndarray:
        found, below = np.empty(len(points), np.int64), points[:, self.axis] <= self.at
        for side, there in ((self.low, below), (self.high, ~below)):
            found[there] = side.leaf(points[there]) if isinstance(side, Split) else side
        return found


def build_tree(points: np.ndarray, leaf_rows: int) -> Split | int:
    """Halves the points along their widest axis until at most ``leaf_rows`` are together or all are equal."""
    leaves = iter(range(len(points) + 1))

    def grow(own: np.ndarray) -> Split | int:
        if len(own) > leaf_rows:
            axis = int(np.argmax(np.ptp(own, axis=0)))
            at = float(np.median(own[:, axis]))
            below = own[:, axis] <= at
            if below.all():
                below = own[:, axis] < at
                at = float(own[below, axis].max()) if below.any() else at
            if below.any():
                return Split(axis, at, grow(own[below]), grow(own[~below]))
        return next(leaves)

    return grow(points)


def leaf_of(tree: Split | int, points: np.ndarray) -> np.ndarray:
    return tree.leaf(points) if isinstance(tree, Split) else np.zeros(len(points), np.int64)


def box_distance(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distance of a point from each box."""
    return (np.maximum(0, np.maximum(low - point, point - high)) ** 2).sum(axis=1)


class Cell:
    """The vectors of one cell under a kd-tree of their own. Equal vectors are one entry with several ids."""

    def __init__(self, vectors: np.ndarray, projected: np.ndarray, ids: list[np.ndarray]):
        leaf = leaf_of(build_tree(projected, LEAF_ROWS), projected)
        order = np.argsort(leaf, kind="stable")
        self.vectors, self.ids = vectors[order], [ids[k] for k in order]
        self.copies = np.fromiter(map(len, self.ids), np.int64, len(order))
        projected = projected[order]
        self.starts = np.flatnonzero(np.diff(leaf[order], prepend=-1))
        self.ends = np.append(self.starts[1:], len(order))
        self.low, self.high = np.minimum.reduceat(projected, self.starts), np.maximum.reduceat(projected, self.starts)

    def search(self, vector: np.ndarray, point: np.ndarray, k: int, reached: float, limit: float) -> list[tuple[float, int]]:
        """The ``k`` nearest (distance, id) of this cell, as far as they can be nearer than ``reached``."""
        away = box_distance(self.low, self.high, point)
        distances, entries, copies = np.empty(0), np.empty(0, np.int64), np.empty(0, np.int64)
        for leaf in np.argsort(away):
            if away[leaf] > limit * reached**2:
                break
            own = np.arange(self.starts[leaf], self.ends[leaf])
            distances = np.concatenate([distances, np.sqrt(((self.vectors[own] - vector) ** 2).sum(axis=1))])
            entries, copies = np.concatenate([entries, own]), np.concatenate([copies, self.copies[own]])
            order = np.argsort(distances, kind="stable")
            enough = np.searchsorted(np.cumsum(copies[order]), k)
            if enough < len(order):
                kth = distances[order[enough]]
                reached = min(reached, kth)
                near = distances <= kth
                distances, entries, copies = distances[near], entries[near], copies[near]
        return sorted((float(d), int(i)) for d, e in zip(distances, entries) for i in self.ids[e])[:k]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of the ``k`` nearest rows of each query.

    ``rows`` has vec_id and embedding. A query is no candidate of its own; ties
    go to the smaller vec_id. Rows without a vec_id, vectors that are not
    ``usable`` and those of another length than most take no part.
    """
    spark = rows.sparkSession
    work_area(spark)
    fit = rows.select("vec_id", "embedding", is_query.alias("asked")).where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    lengths = fit.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths["length"] if lengths else 1
    fit = fit.where(F.size("embedding") == length)

    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    first = fit.select("embedding", "vec_id", place.alias("place")).where(F.col("place") <= k + 1)
    entries = first.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    entries = entries.withColumn("entry", F.col("ids")[0]).withColumn("point", _project(length)("embedding")).checkpoint()

    total = entries.count()
    sample = entries.select("point").sample(min(1.0, SAMPLE_ROWS / max(1, total)), seed=0).collect()
    points = np.array([r["point"] for r in sample]).reshape(-1, DIMENSIONS)
    tree = build_tree(points, max(16, int(CELL_ROWS * len(points) / max(1, total))))

    @F.pandas_udf("long")
    def cell_of(point: pd.Series) -> pd.Series:
        return pd.Series(leaf_of(tree, np.stack(point)) if len(point) else [], dtype="int64")

    cells = entries.withColumn("cell", cell_of("point"))
    edges = [f(F.col("point")[d]).alias(f"{name}{d}") for name, f in (("low", F.min), ("high", F.max)) for d in range(DIMENSIONS)]
    boxes = np.array(cells.groupBy("cell").agg(*edges).collect(), float).reshape(-1, 1 + 2 * DIMENSIONS)
    limit = chi_square_limit()

    asked = fit.where("asked").select(F.col("vec_id").alias("query_id"), "embedding").join(entries.select("embedding", "entry"), "embedding")
    asked = asked.select("query_id", "entry").checkpoint()
    queries = cells.join(asked.select("entry").distinct(), "entry", "left_semi").select("entry", "embedding", "point", "cell")

    def search(here: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(here) and len(wanted):
            cell = Cell(np.stack(here["embedding"]).astype(float), np.stack(here["point"]), here["ids"].tolist())
            for entry, vector, point, reached in zip(wanted["entry"], wanted["embedding"], wanted["point"], wanted["reached"]):
                near = cell.search(np.asarray(vector, float), np.asarray(point), k + 1, reached, limit)
                found += [(entry, score, vec_id) for score, vec_id in near]
        return pd.DataFrame(found, columns=["entry", "score", "vec_id"])

    def search_cells(wanted: DataFrame) -> DataFrame:
        wanted = wanted.toDF(*wanted.columns)  # columns of its own, apart from those of ``cells``
        return cells.groupBy("cell").cogroup(wanted.groupBy("cell")).applyInPandas(search, "entry long, score double, vec_id long")

    @F.pandas_udf("array<long>")
    def cells_within(point: pd.Series, reached: pd.Series, home: pd.Series) -> pd.Series:
        number, low, high = boxes[:, 0].astype(int), boxes[:, 1 : 1 + DIMENSIONS], boxes[:, 1 + DIMENSIONS :]
        near = (number[(box_distance(low, high, p) <= limit * r**2) & (number != h)] for p, r, h in zip(point, reached, home))
        return pd.Series(list(near), dtype=object)

    at_home = search_cells(queries.withColumn("reached", F.lit(float("inf")))).checkpoint()
    reached = at_home.groupBy("entry").agg(F.when(F.count("*") > k, F.max("score")).otherwise(float("inf")).alias("reached"))
    others = queries.join(reached, "entry").withColumn("cell", F.explode(cells_within("point", "reached", "cell")))
    found = at_home.union(search_cells(others))

    best = Window.partitionBy("entry").orderBy("score", "vec_id")
    nearest = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).drop("place")
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    answers = asked.join(nearest, "entry").where("query_id != vec_id").withColumn("rank", F.row_number().over(ranked))
    return answers.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _project(length: int):
    matrix = projection(length)

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(vectors).astype(float) @ matrix) if len(vectors) else [], dtype=object)

    return project
