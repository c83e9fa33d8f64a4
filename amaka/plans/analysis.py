"""Tables that analyses start from: one row per household and wave, and one per plot and crop.

`build_panels` runs the whole way from survey sections to both of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amaka.functions.columns import log_positive, period_index, row_sum, zero_to_null
from amaka.operators.order_stats import exact_quantiles
from amaka.operators.relational import attach_row
from amaka.plans import accounts, crops, farm, insurance
from amaka.plans.cleaning import household_geo
from amaka.plans.panel import cpi_table, deflate, panel_index
from amaka.plans.sample import INCOME, WEALTH, Cut, always, blank, household_values, limits_of, mark_sample
from amaka.session import materialize, run_folder
from amaka.sources.tables import read_table

KEY = ["hh", "wave"]
TOTALS = {"ctotal": "lnc", "cfood": "lncfood", "inctotal": "lny", "wtotal": "lnw"}


def shifted(rows: DataFrame, logs: dict[str, str], by: list[str]) -> DataFrame:
    """``rows`` with the log of each key of ``logs``, under the name it maps to.

    Values are shifted by their absolute minimum in each group of ``by``. All minima are taken in one pass.
    """
    least = rows.groupBy(*by).agg(*[F.min(value).alias(f"__min_{value}") for value in logs])
    joined = rows.join(F.broadcast(least), by) if by else attach_row(rows, least)
    outs = {out: log_positive(F.col(value) + F.abs(f"__min_{value}")) for value, out in logs.items()}
    return joined.withColumns(outs).drop(*[f"__min_{value}" for value in logs])


#: Other income is blanked above these percentiles.
OTHER_INCOME = [Cut("other_inc", {}, always(0.99, y2011=0.995, y2015=0.995))]


def analysis_rows(rows: DataFrame, cpi: DataFrame) -> DataFrame:
    """The households of ``rows`` that enter the analysis, deflated, per head and in logs.

    ``rows`` holds joined household accounts (see `mark_sample`), which are written once. Money is
    brought to 2013 dollars after the cuts, whose limits are taken wave by wave.
    """
    rows, _ = mark_sample(rows)
    rows = blank(rows, limits_of(rows, OTHER_INCOME, "other income"), {"other_inc": ["other_inc"]})
    rows = rows.where("kept = 1").drop("kept", "round", "reason", "n_copies")
    rows = deflate(rows, ["ctotal", "cfood", "cnodur", "cdur", "other_inc", *INCOME, *WEALTH, "inctotal", "wtotal"], cpi)
    heads = {f"{c}_cap": F.try_divide(F.col(c), F.col("familysize")) for c in ("ctotal", "inctotal", "wtotal")}
    return shifted(materialize(rows.withColumns(heads)), TOTALS, ["wave"])


def assemble_wave_table(spark: SparkSession, root: str) -> DataFrame:
    """One analysis row per household and wave: place, traits, consumption, income and wealth."""
    parts = [
        accounts.household_demographics(spark, root),
        accounts.other_income_totals(spark, root).select(*KEY, "other_inc"),
        household_values(spark, root).drop("urban"),
    ]
    cover = household_geo(spark, root)
    return analysis_rows(reduce(lambda a, b: a.join(b, KEY, "left"), parts, cover), cpi_table(spark))


# ---------------------------------------------------------------- insurance on the survey
def unbalanced_tests(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Insurance tests over all panel households of an analysis table, however often they were seen."""
    panel = index.select("panel_id", *KEY).join(rows, KEY).select(
        F.col("panel_id").alias(insurance.ENTITY), "wave", "region", "urban", "lnc", "lncfood", "lny",
        F.col("ctotal").alias("c"), F.col("inctotal").alias("y"), F.col("wtotal").alias("w"),
    )
    return insurance.insurance_grid(panel, ["unbalanced"])


def insurance_unbalanced_panel(spark: SparkSession, root: str) -> DataFrame:
    """Insurance tests in levels and differences on the unbalanced survey panel."""
    return unbalanced_tests(assemble_wave_table(spark, root), panel_index(spark, root))


# ---------------------------------------------------------------- plots
def plot_crop_rows(lines: DataFrame, index: DataFrame, daily_wage: DataFrame) -> DataFrame:
    """Harvests of panel households with inputs, yields, logs and half-year period.

    ``lines`` are harvest lines with crop_area, input_cost, labor_days,
    harvest_kg and a price per kilogram. Land uses that are no crops, lines
    without a crop and households without a panel id are left out.
    """
    rows = lines.where(crops.is_crop(F.col("crop")) == 1).join(index.select("panel_id", *KEY), KEY)
    area = zero_to_null("crop_area")
    rows = rows.select(
        "src_row", "panel_id", *KEY, "season", period_index("wave", "season").alias("t"), "parcel_id", "plot_id",
        "region", "crop", "crop_area", "labor_days", "harvest_kg",
        zero_to_null(row_sum(["input_cost", "seed_cost", "trans_cost"])).alias("inputs"),
        (F.col("harvest_kg") * F.col("price")).alias("output"),
        F.try_divide(F.col("harvest_kg"), area).alias("kg_per_acre"),
        F.try_divide(F.col("harvest_kg") * F.col("price"), area).alias("output_per_acre"),
    )
    logs = {"inputs": "lnm", "labor_days": "lnl", "crop_area": "lna", "output": "lny", "output_per_acre": "lnyield"}
    return attach_row(shifted(materialize(rows), logs, []), daily_wage)


def plot_crop_panel(spark: SparkSession, root: str) -> DataFrame:
    """One row per plot, crop and season of the linked households, valued at district food prices."""
    plots = crops.plot_cost_rows(read_table(spark, root, "plots"))
    shares = crops.allocate_by_share(read_table(spark, root, "crop_lines"), plots)
    lines = crops.priced_crop_lines(spark, root)
    priced = farm.attach_prices(lines, farm.pair_prices(lines, farm.food_prices(spark, root)))
    priced = priced.withColumn("price", F.col("food_district"))
    priced = priced.join(shares.select("src_row", "crop_area", "input_cost", "labor_days"), "src_row")
    wage = plots.select(F.try_divide(F.col("labor_payment"), F.col("hired_days")).alias("wage"))
    median = exact_quantiles(wage, "wage", [0.5]).select(F.col("value").alias("median_daily_wage"))
    return plot_crop_rows(priced, panel_index(spark, root), median)


# ---------------------------------------------------------------- the whole job
def build_panels(spark: SparkSession, root: str, folder: str) -> dict[str, DataFrame]:
    """Write the household and plot panels under ``folder``; a rerun takes up where the last one stopped.

    A table counts as done once its marker is written, so that one left
    half-written is made again.
    """
    panels = {}
    for name, job in {"household_panel": assemble_wave_table, "plot_panel": plot_crop_panel}.items():
        table, marker = f"{folder}/{name}", f"{folder}/done/{name}"
        try:
            spark.read.parquet(marker)
        except AnalysisException:
            job(spark, root).write.mode("overwrite").partitionBy("wave").parquet(table)
            spark.range(1, numPartitions=1).write.mode("overwrite").parquet(marker)
        panels[name] = spark.read.parquet(table)
    return panels


def survey_to_panel(spark: SparkSession, root: str) -> DataFrame:
    """Build both panels from the survey sections and count their rows and households per wave."""
    panels = build_panels(spark, root, run_folder(spark, "survey_to_panel"))
    counts = [
        table.groupBy("wave").agg(F.count("*").alias("n_rows"), F.count_distinct("hh").alias("n_households"))
        .select(F.lit(name).alias("panel"), "wave", "n_rows", "n_households")
        for name, table in panels.items()
    ]
    return reduce(DataFrame.unionByName, counts)
