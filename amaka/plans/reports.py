"""Inequality and summary tables, outlier trimming and quantile bins.

Means and Gini coefficients by wave and segment, composition of consumption,
data-statistics tables, exact and approximate percentiles, and the dependent
trimming rules applied before the wave table is assembled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amaka.functions.columns import bround
from amaka.operators.order_stats import (
    approx_gini,
    approx_quantiles,
    exact_quantiles,
    exact_quantiles_wide,
    gini,
    quantile_bins,
)
from amaka.operators.relational import first_by_min
from amaka.plans.accounts import (
    ANNUAL_WAGES_SQL,
    WAVE_CONSUMPTION_SQL,
    WEALTH_AGGREGATE_SQL,
    annual_wages,
    business_profit,
    household_consumption,
    household_demographics,
    wealth_aggregate,
)
from amaka.plans.cleaning import diary_lines, household_geo
from amaka.plans.crops import level_medians
from amaka.session import materialize
from amaka.sources.tables import read_table

SEGMENTS = ("national", "rural", "urban")
AVERAGE = "Average"


def tag_segments(df: DataFrame, urban: str = "urban") -> DataFrame:
    """One copy of each row per segment it belongs to: national, and rural or urban."""
    u = F.col(urban)
    tags = F.array(
        F.lit("national"),
        F.when(u == 0, F.lit("rural")),
        F.when(u == 1, F.lit("urban")),
    )
    return df.withColumn("segment", F.explode(F.filter(tags, lambda t: t.isNotNull())))


def first_cover_urban(spark: SparkSession, root: str) -> DataFrame:
    h = read_table(spark, root, "households").select("hh", "wave", "src_row", "urban")
    return first_by_min(h, ["hh", "wave"], "src_row").drop("src_row")


def consumption_with_segments(spark: SparkSession, root: str) -> DataFrame:
    c = household_consumption(spark, root)
    return tag_segments(c.join(first_cover_urban(spark, root), ["hh", "wave"], "left"))


# ---------------------------------------------------------------- summaries
def wave_summary(long: DataFrame, by: Sequence[str] = ("segment", "variable")) -> DataFrame:
    """Mean and Gini per (by, wave), plus an ``Average`` row of the wave rows' unweighted means."""
    keys = [*by, "wave"]
    means = long.where(F.col("value").isNotNull()).groupBy(*keys).agg(F.avg("value").alias("mean"))
    g = gini(long, "value", keys)
    rows = means.join(g, keys, "inner").select(*by, F.col("wave").cast("string").alias("wave"), "mean", "gini", "n")
    avg = rows.groupBy(*by).agg(
        F.lit(AVERAGE).alias("wave"), F.avg("mean").alias("mean"), F.avg("gini").alias("gini"), F.sum("n").alias("n")
    )
    return rows.unionByName(avg)


def inequality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and Gini of consumption, total and per capita, per wave and segment."""
    c = consumption_with_segments(spark, root)
    size = household_demographics(spark, root).select("hh", "wave", "familysize")
    c = c.join(size, ["hh", "wave"], "left")
    long = c.select(
        "segment",
        "wave",
        F.explode(
            F.array(
                F.struct(F.lit("ctotal").alias("variable"), F.col("ctotal").alias("value")),
                F.struct(
                    F.lit("ctotal_cap").alias("variable"),
                    F.try_divide(F.col("ctotal"), F.col("familysize")).alias("value"),
                ),
            )
        ).alias("__v"),
    ).select("segment", "wave", "__v.variable", "__v.value")
    out = wave_summary(long)
    return out.select("segment", "wave", "variable", "mean", "gini", F.col("n").cast("long"))


COMPONENTS = ("cfood_purch", "cfood_own", "cfood_gift", "cnodur", "cdur")
TOTALS = ("ctotal", "ctotal_dur", "cfood")


def consumption_composition(spark: SparkSession, root: str) -> DataFrame:
    """Mean among reporters and participation relative to the totals, rounded half to even."""
    c = consumption_with_segments(spark, root)

    def rep(col: str) -> F.Column:
        return F.when(F.col(col) != 0, F.col(col))

    aggs = []
    for comp in COMPONENTS:
        aggs += [F.avg(rep(comp)).alias(f"__m_{comp}"), F.count(rep(comp)).alias(f"__n_{comp}")]
    aggs += [F.count(rep(t)).alias(f"__t_{t}") for t in TOTALS]
    agg = c.groupBy("segment", "wave").agg(*aggs)
    base = F.least(*[F.col(f"__t_{t}") for t in TOTALS])
    long = agg.select(
        "segment",
        "wave",
        base.alias("__base"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(comp).alias("component"),
                        F.col(f"__m_{comp}").alias("mean"),
                        F.col(f"__n_{comp}").alias("reporters"),
                    )
                    for comp in COMPONENTS
                ]
            )
        ).alias("__c"),
    )
    return long.select(
        "segment",
        "wave",
        F.col("__c.component").alias("component"),
        bround(F.col("__c.mean"), 0).alias("mean"),
        bround(F.try_divide(F.col("__c.reporters") * 100.0, F.col("__base")), 1).alias("participation"),
        F.col("__c.reporters").cast("long").alias("reporters"),
    )


def gini_by_wave(spark: SparkSession, root: str) -> DataFrame:
    """Gini of household asset wealth per wave."""
    w = wealth_aggregate(spark, root)
    return gini(w, "asset_value", ["wave"]).select("wave", "gini", "n")


def consumption_quantiles(spark: SparkSession, root: str, ps=(0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    return exact_quantiles(household_consumption(spark, root), "ctotal", ps, ["wave"]).select("wave", "p", "value")


def describe(df: DataFrame, cols: Sequence[str], by: Sequence[str], ps: dict[str, float], with_gini: bool = False) -> DataFrame:
    """Count, mean, sample sd, min, percentiles, max (and Gini) per (by, column).

    A column without values in a group has a row with count 0.
    """
    every = df.unpivot(list(by), list(cols), "column", "value")
    long = every.where(F.col("value").isNotNull())
    keys = [*by, "column"]
    basic = every.groupBy(*keys).agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles_wide(long, "value", ps, keys)
    out = basic.join(q, keys, "left")
    if with_gini:
        out = out.join(gini(long, "value", keys).drop("n"), keys, "left")
    return out


def describe_enterprises(spark: SparkSession, root: str) -> DataFrame:
    e = read_table(spark, root, "enterprises")
    cols = ["months", "revenue", "cost_labor", "cost_inputs", "cost_other"]
    d = describe(e, cols, ["wave"], {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return d.select("wave", "column", F.col("count").cast("long"), "mean", "sd", "min", "p25", "p50", "p75", "max")


def wealth_data_stats(spark: SparkSession, root: str) -> DataFrame:
    w = wealth_aggregate(spark, root)
    ps = {"p1": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    d = describe(w, ["asset_value", "liquid_assets"], ["wave"], ps, with_gini=True)
    return d.select(
        "wave", "column", F.col("count").cast("long"), "mean", "sd", "min", "p1", "p25", "p50", "p75", "p99", "max", "gini"
    )


# ---------------------------------------------------------------- trimming
def trim_to_null(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ("wave",), lq: float = 0.0, hq: float = 1.0
) -> DataFrame:
    """Dependent trimming: for each column in turn, blank all listed columns of rows
    strictly above its hq quantile, recompute, then strictly below its lq quantile.

    Rows are kept. Each cut reads the result of the previous one, so the
    intermediate table is materialised between cuts (pinning the values the
    next quantile is computed on and keeping the plan from doubling). ``by``
    must form few groups, such as waves: their thresholds are broadcast.
    """
    keys = list(by)
    cur = materialize(df)
    for c in cols:
        for q, above in ((hq, True), (lq, False)):
            if (above and q >= 1.0) or (not above and q <= 0.0):
                continue
            thr = exact_quantiles(cur, c, [q], keys).select(*keys, F.col("value").alias("__t"))
            j = cur.join(F.broadcast(thr), keys, "left")
            hit = (F.col(c) > F.col("__t")) if above else (F.col(c) < F.col("__t"))
            hit = F.coalesce(hit, F.lit(False))
            cur = materialize(j.withColumns({x: F.when(~hit, F.col(x)) for x in cols}).drop("__t"))
    return cur


def trim_income_to_null(spark: SparkSession, root: str) -> DataFrame:
    w = annual_wages(spark, root).select("hh", "wave", "wage_total")
    b = business_profit(spark, root).select("hh", "wave", "bs_profit")
    rows = w.join(b, ["hh", "wave"], "full")
    return trim_to_null(rows, ["wage_total", "bs_profit"], ["wave"], 0.01, 0.99).select(
        "hh", "wave", "wage_total", "bs_profit"
    )


def drop_outliers(df: DataFrame, rules: dict[str, tuple[float | None, float | None]], by=("wave",)) -> DataFrame:
    """Drop rows that strictly break any rule; all thresholds from the same input.

    ``rules`` maps a column to (lower quantile, upper quantile). A missing
    value never breaks a rule. ``by`` must form few groups, such as waves:
    their thresholds are broadcast.
    """
    keys = list(by)
    out = df = materialize(df)
    for c, (lo, hi) in rules.items():
        ps = [p for p in (lo, hi) if p is not None]
        t = exact_quantiles(df, c, ps, keys)
        wide = t.groupBy(*keys).agg(
            *[F.max(F.when(F.col("p") == F.lit(float(p)), F.col("value"))).alias(f"__{c}_{i}") for i, p in enumerate((lo, hi)) if p is not None]
        )
        out = out.join(F.broadcast(wide), keys, "left")
        breaks = F.lit(False)
        if lo is not None:
            breaks = breaks | F.coalesce(F.col(c) < F.col(f"__{c}_0"), F.lit(False))
        if hi is not None:
            breaks = breaks | F.coalesce(F.col(c) > F.col(f"__{c}_1"), F.lit(False))
        out = out.where(~breaks).drop(*[x for x in out.columns if x.startswith(f"__{c}_")])
    return out


def drop_consumption_outliers(spark: SparkSession, root: str) -> DataFrame:
    c = household_consumption(spark, root).select("hh", "wave", "ctotal", "cfood", "cnodur")
    return drop_outliers(c, {"ctotal": (0.01, 0.99)}).select("hh", "wave", "ctotal", "cfood", "cnodur")


def wage_quintile_bins(spark: SparkSession, root: str) -> DataFrame:
    w = materialize(annual_wages(spark, root).where(F.col("wage_total").isNotNull()).select("hh", "wave", "wage_total"))
    return quantile_bins(w, "wage_total", 5, ["wave"]).select("hh", "wave", "wage_total", "bin")


# ---------------------------------------------------------------- prices
def food_unit_values(spark: SparkSession, root: str) -> DataFrame:
    columns = ["src_row", "hh", "wave", "item_code", "unit_code", "purch_home_value", "purch_home_qty"]
    bought = "section = 'food' AND purch_home_value > 0 AND purch_home_qty > 0"
    lines = diary_lines(read_table(spark, root, "diary"), bought, columns)
    lines = lines.select(
        "hh", "wave", "item_code", "unit_code", (F.col("purch_home_value") / F.col("purch_home_qty")).alias("uv")
    )
    return lines.join(household_geo(spark, root), ["hh", "wave"], "left")


def food_price_tables(spark: SparkSession, root: str) -> DataFrame:
    """Median unit values of purchased foods per item and unit at four area levels."""
    med = level_medians(food_unit_values(spark, root), "uv", ["wave", "item_code", "unit_code"])
    return med.select("wave", "item_code", "unit_code", "level", "area", "median_price", F.col("n_lines").cast("long"))


def approx_price_medians(spark: SparkSession, root: str) -> DataFrame:
    """Approximate district medians of food unit values from bounded sketches."""
    lines = food_unit_values(spark, root).where(F.col("district_code").isNotNull())
    lines = lines.withColumn("area", F.col("district_code").cast("string"))
    q = approx_quantiles(lines, "uv", [0.5], ["wave", "item_code", "unit_code", "area"], accuracy=10000)
    return q.select("wave", "item_code", "unit_code", "area", F.col("value").alias("approx_median"), F.col("n").alias("n_lines"))


def approx_consumption_quantiles(spark: SparkSession, root: str) -> DataFrame:
    c = consumption_with_segments(spark, root)
    ps = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
    return approx_quantiles(c, "ctotal", ps, ["segment", "wave"], accuracy=10000).select(
        "segment", "wave", "p", "value", F.col("n").cast("long")
    )


def approx_household_gini(spark: SparkSession, root: str) -> DataFrame:
    c = household_consumption(spark, root)
    return approx_gini(c, "ctotal", ["wave"]).select("wave", F.col("gini").alias("gini_approx"), "n")


# ---------------------------------------------------------------- reference SQL
# Exact percentiles, Gini and bins restated in SQL over the same tables.
CONSUMPTION_QUANTILES_SQL = f"""
WITH c AS ({WAVE_CONSUMPTION_SQL}),
q AS (SELECT wave, quantile_cont(ctotal, [0.01, 0.25, 0.5, 0.75, 0.99]) AS v FROM c GROUP BY wave)
SELECT wave, unnest([0.01, 0.25, 0.5, 0.75, 0.99]) AS p, unnest(v) AS value FROM q
"""

GINI_BY_WAVE_SQL = f"""
WITH w AS ({WEALTH_AGGREGATE_SQL}),
s AS (SELECT wave, asset_value AS x, row_number() OVER (PARTITION BY wave ORDER BY asset_value) AS i,
             count(*) OVER (PARTITION BY wave) AS n, min(asset_value) OVER (PARTITION BY wave) AS mn
      FROM w WHERE asset_value IS NOT NULL)
SELECT wave,
  CASE WHEN sum(x + CASE WHEN mn < 0 THEN -mn ELSE 0 END) <> 0 THEN
    sum((2 * i - n - 1) * (x + CASE WHEN mn < 0 THEN -mn ELSE 0 END))
      / (max(n) * sum(x + CASE WHEN mn < 0 THEN -mn ELSE 0 END)) END AS gini,
  count(*) AS n
FROM s GROUP BY wave
"""

WAGE_QUINTILE_BINS_SQL = f"""
WITH w AS (SELECT * FROM ({ANNUAL_WAGES_SQL}) WHERE wage_total IS NOT NULL),
r AS (SELECT hh, wave, wage_total, rank() OVER (PARTITION BY wave ORDER BY wage_total) - 1 AS below,
             count(*) OVER (PARTITION BY wave) AS n FROM w)
SELECT hh, wave, wage_total,
  CAST((below * 5 > (n - 1) * 1)::INT + (below * 5 > (n - 1) * 2)::INT + (below * 5 > (n - 1) * 3)::INT
       + (below * 5 > (n - 1) * 4)::INT AS INT) AS bin
FROM r
"""

DESCRIBE_ENTERPRISES_SQL = """
WITH l AS (FROM (SELECT wave, months, revenue, cost_labor, cost_inputs, cost_other FROM enterprises)
           UNPIVOT INCLUDE NULLS (value FOR "column" IN (months, revenue, cost_labor, cost_inputs, cost_other)))
SELECT wave, "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
  max(value) AS max
FROM l GROUP BY wave, "column"
"""
