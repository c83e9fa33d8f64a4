"""Least squares on category indicators with one large factor absorbed.

A factor with many levels, such as the place, needs no column of its own: subtracting each
place's means from outcome and indicators gives the same coefficients. Rows
first shrink to one per place and combination of categories, with their number and the sums of the
outcome and its square, from which coefficients, residuals and robust errors all follow. Only
matrices as wide as the number of indicators reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amaka.operators.relational import join_keys
from amaka.session import materialize


class Term(NamedTuple):
    """A category's coefficient and HC1 error; null where the data don't determine them."""

    term: str
    coef: float | None
    se: float | None


class AbsorbedFit(NamedTuple):
    terms: list[Term]
    nobs: int
    #: Levels of the absorbed factor.
    groups: int
    r2: float | None
    adj_r2: float | None


def _weighted_squares(cells: DataFrame, weight: str, size: int) -> np.ndarray:
    """The sum of weight * z z' over ``cells`` (z, weight), added up where the rows are."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            z = batch.column(0).flatten().to_numpy().reshape(-1, size)
            total += (z * batch.column(1).to_numpy()[:, None]).T @ z
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size)), pa.array(total.ravel())], ["at", "value"])

    parts = cells.select("z", F.col(weight).cast("double")).mapInArrow(add, "at long, value double")
    found = np.zeros(size * size)
    for at, value in parts.groupBy("at").agg(F.sum("value")).collect():  # a row per pair of indicators
        found[at] = value
    return found.reshape(size, size)


def absorbed_ols(rows: DataFrame, y: str, factors: Sequence[str], absorb: Sequence[str]) -> AbsorbedFit:
    """Fit ``y`` on indicators of ``factors`` and of each combination of the ``absorb`` columns.

    Each factor's smallest code is its base. Rows missing any of the columns are left
    out. Errors are HC1: n / (n - k) times the sandwich, k counting independent regressors
    with the absorbed ones.
    """
    used = [y, *factors, *absorb]
    cells = (
        rows.dropna(subset=used)
        .groupBy(*absorb, *factors)
        .agg(F.count("*").alias("n"), F.sum(y).alias("sum"), F.sum(F.col(y) * F.col(y)).alias("squares"))
    )
    cells = materialize(cells)
    totals = cells.agg(F.sum("n"), F.sum("sum"), F.sum("squares"), *[F.sort_array(F.collect_set(f)).alias(f) for f in factors]).first()
    nobs = totals[0] or 0
    if not nobs:
        return AbsorbedFit([], 0, 0, None, None)
    levels = [(f, code) for f in factors for code in totals[f][1:]]
    size, mean = len(levels), totals[1] / nobs
    spread = totals[2] - nobs * mean**2

    flags = [F.when(F.col(f) == code, 1.0).otherwise(0.0) for f, code in levels]
    cells = cells.withColumn("x", F.array(*flags) if flags else F.array().cast("array<double>"))
    means = [F.sum(F.col("n") * F.get("x", F.lit(k))) / F.sum("n") for k in range(size)]
    groups = cells.groupBy(*absorb).agg(
        (F.sum("sum") / F.sum("n")).alias("y_mean"), (F.array(*means) if means else F.array().cast("array<double>")).alias("x_mean")
    )
    groups = materialize(groups)
    inside = join_keys(cells, groups, absorb).withColumn("z", F.zip_with("x", "x_mean", lambda a, b: a - b))
    inside = materialize(inside.select("n", "sum", "squares", "y_mean", "z"))
    n_groups = groups.count()

    gram = _weighted_squares(inside, "n", size) if size else np.zeros((0, 0))
    moments = [F.sum(F.get("z", F.lit(k)) * (F.col("sum") - F.col("n") * F.col("y_mean"))) for k in range(size)]
    cross = np.array(inside.agg(*moments).first() if size else [], float)
    values, vectors = np.linalg.eigh(gram)
    free = values > 1e-9 * max(values.max(initial=0), 1)
    inverse = (vectors[:, free] / values[free]) @ vectors[:, free].T
    coefs, k = inverse @ cross, int(free.sum()) + n_groups
    known = (np.abs(vectors[:, ~free]) < 1e-6).all(axis=1)

    fitted = F.col("y_mean") + sum((F.get("z", F.lit(i)) * float(c) for i, c in enumerate(coefs)), F.lit(0.0))
    left = F.greatest(F.col("squares") - 2 * fitted * F.col("sum") + F.col("n") * fitted * fitted, F.lit(0.0))
    inside = inside.withColumn("left", left)
    missed = inside.agg(F.sum("left")).first()[0]
    errors = [None] * size
    if size and nobs > k:
        spread_of = inverse @ _weighted_squares(inside, "left", size) @ inverse * nobs / (nobs - k)
        errors = np.sqrt(np.maximum(np.diag(spread_of), 0)).tolist()
    terms = [
        Term(f"{f}={code}", float(c) if sure else None, e if sure else None)
        for (f, code), c, e, sure in zip(levels, coefs, errors, known, strict=True)
    ]
    r2 = 1 - missed / spread if spread > 0 else None
    adjusted = 1 - (1 - r2) * (nobs - 1) / (nobs - k) if r2 is not None and nobs > k else None
    return AbsorbedFit(terms, nobs, n_groups, r2, adjusted)
