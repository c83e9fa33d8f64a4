"""Demographic controls for log consumption: a pooled least-squares fit and its residuals.

The fitted rows are the household-waves of the panel's log consumption
joined to household traits, region indicators and the urban flag of each
household's first cover row. Residual log consumption is log consumption
with the demographic part removed, the input of tests that compare
households net of family structure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amaka.operators.regression import ols, residuals
from amaka.plans.accounts import household_demographics
from amaka.plans.cleaning import first_cover_row, region_indicators
from amaka.plans.panel import shifted_log
from amaka.session import materialize

CONTROLS = (
    "age", "age_sq", "familysize", "female", "writeread", "classeduc", "region2", "region3", "region4", "urban",
)


def control_rows(spark: SparkSession, root: str) -> DataFrame:
    """Log consumption with the demographic controls, one row per household and wave, complete rows only."""
    cover = first_cover_row(spark, root).select("src_row", "hh", "wave", "urban")
    regions = region_indicators(spark, root).drop("region")
    place = cover.join(regions, "src_row", "left").drop("src_row")
    demo = household_demographics(spark, root)
    rows = shifted_log(spark, root).select("hh", "wave", "lnc").join(demo, ["hh", "wave"], "inner")
    rows = rows.join(place, ["hh", "wave"], "inner")
    cols = ["hh", "wave", "lnc", *[F.col(c).cast("double").alias(c) for c in CONTROLS]]
    return materialize(rows.select(*cols).dropna())


def ols_demographics(spark: SparkSession, root: str) -> DataFrame:
    fit = ols(control_rows(spark, root), "lnc", list(CONTROLS), cov="classical")
    return fit.select("term", "coef", "se", F.col("nobs").cast("long"), "r2")


def residualize_consumption(spark: SparkSession, root: str) -> DataFrame:
    rows = control_rows(spark, root)
    fit = ols(rows, "lnc", list(CONTROLS), cov="classical")
    res = residuals(rows, fit, "lnc", list(CONTROLS), out="resid_lnc")
    return res.select("hh", "wave", "resid_lnc")
