"""Whitening of embeddings: centred, turned to their leading components and scaled to variance 1.

Means and covariances are summed over the vectors where they lie; only one small
table of sums per task is shuffled. The components are worked out once from the
finished covariance, so every row is projected on the same ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm.eigen import leading_components

MOST = 1 << 40
LONG = 1 << 63


def fixed_point(vector: Column, scale: int, shift: int) -> Column:
    """Whole numbers floor(scale * c) + shift for the entries c; null for a vector that is null or has null or non-finite entries.

    Entries of over 2**40 after scaling count as 2**40.
    """

    def whole(c: Column) -> Column:
        scaled = c.cast("double") * F.lit(float(scale))
        return F.floor(F.greatest(F.lit(-float(MOST)), F.least(F.lit(float(MOST)), scaled))) + F.lit(shift).cast("long")

    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, whole))


def sum_tables(vectors: DataFrame, table: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``table`` (of numbers) over all batches of vectors, added up per task and then per table row."""
    number = np.int64 if kind == "long" else float

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = (table(np.stack(batch["x"])) for batch in batches if len(batch))
        total = next(tables, None)
        for more in tables:
            total = total + more
        if total is not None:
            yield pd.DataFrame({"place": np.arange(len(total)), "sums": list(total)})

    def per_row(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"place": rows["place"].iloc[:1], "sums": [np.sum(np.stack(rows["sums"]), axis=0)]})

    schema = f"place long, sums array<{kind}>"
    rows = vectors.select("x").mapInPandas(per_task, schema).groupBy("place").applyInPandas(per_row, schema).collect()
    return np.array([r["sums"] for r in sorted(rows, key=lambda r: r["place"])], number)


@dataclass(frozen=True)
class Whitening:
    """``components`` are unit vectors as rows, ``variances`` theirs; ``identity_error`` is the largest error of the whitened covariance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole = self.sums // self.n
        return (x - whole) - (self.sums - whole * self.n) / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.variances)[:, None]).T

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sums of (n * x - sum)^2 over the entries; None where one is too large for a long."""
        whole = self.sums // self.n
        offsets, rest = x - whole, self.sums - whole * self.n
        largest = self.n * (int(np.abs(offsets).max(initial=0)) + 1)
        if largest**2 * x.shape[1] < LONG:
            return ((self.n * offsets - rest) ** 2).sum(axis=1).tolist()
        exact = ((self.n * offsets.astype(object) - rest.astype(object)) ** 2).sum(axis=1)
        return [int(v) if v < LONG else None for v in exact]


def fit_whitening(vectors: DataFrame, count: int = 32) -> Whitening | None:
    """Fits up to ``count`` components to all vectors ``x`` (arrays of longs of one length). None if there are no vectors.

    Components without variance are left out: nothing can be scaled to 1 there.
    """
    sums = sum_tables(vectors, lambda x: np.column_stack([np.full(x.shape[1], len(x)), x.sum(axis=0)]), "long")
    if not len(sums):
        return None
    n, dimensions = int(sums[0, 0]), len(sums)
    mean = Whitening(n, sums[:, 1], np.ones(dimensions), np.eye(dimensions), np.zeros(dimensions), 0.0)

    def products(of: Callable[[np.ndarray], np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
        def table(x: np.ndarray) -> np.ndarray:
            y = of(x)
            return y.T @ y

        return table

    covariance = sum_tables(vectors, products(mean.centred), "double") / n
    variances, components = leading_components(covariance, count)
    some = variances > dimensions * np.finfo(float).eps * variances[0]
    fit = Whitening(n, sums[:, 1], variances[some], components[some], variances[some] / max(np.trace(covariance), 1e-300), 0.0)
    if not some.any():
        return fit
    whitened = sum_tables(vectors, products(fit.project), "double") / n
    error = float(np.abs(whitened - np.eye(len(whitened))).max())
    return Whitening(fit.n, fit.sums, fit.variances, fit.components, fit.explained, error)


def whiten(x: Column, fit: Whitening) -> Column:
    """A struct of ``deviation`` and ``whitened`` (one number per component) for each vector."""

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"deviation": pd.Series([], dtype="Int64"), "whitened": []})
        rows = np.stack(vectors)
        return pd.DataFrame({"deviation": pd.Series(fit.deviations(rows), dtype="Int64"), "whitened": list(fit.project(rows))})

    return project(x)


def whitened_vectors(rows: DataFrame, scale: int = 64, shift: int = 1_000_000, count: int = 32) -> DataFrame:
    """vec_id, component (from 1), n, deviation, whitened, explained and identity_error of every vector and component.

    ``rows`` has vec_id and embedding. Entries become whole numbers as in
    ``fixed_point``, so sums are exact. Vectors that are null or empty, hold null
    or non-finite entries or are of another length than most take no part.
    Repeated rows count and appear as often as they stand in the table.
    """
    vectors = rows.select("vec_id", fixed_point(F.col("embedding"), scale, shift).alias("x")).where(F.size("x") > 0)
    lengths = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    vectors = vectors.where(F.size("x") == (lengths["length"] if lengths else 0))
    fit = fit_whitening(vectors, count)
    explained = F.array(*[F.lit(float(e)) for e in (fit.explained if fit else [])]).cast("array<double>")
    if fit is None:
        found = F.lit(None).cast("struct<deviation: long, whitened: array<double>>")
    else:
        found = whiten(F.col("x"), fit)
    each = vectors.select("vec_id", found.alias("found")).select(
        "vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened")
    )
    return each.select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(fit.n if fit else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(fit.identity_error if fit else 0.0).alias("identity_error"),
    )
