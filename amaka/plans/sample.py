"""Which household-waves enter the analysis, and what their income and wealth consist of.

Survey money values have extreme outliers, cut in rounds with limits that differ by
wave. Every limit is a percentile of the rows that the cuts before it left. The rows are
written twice, before any cut and once their totals are known; no cut rewrites the table.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amaka.functions.columns import bround, row_sum, zero_to_null
from amaka.operators.order_stats import stored_quantiles
from amaka.plans import accounts, crops, farm
from amaka.plans.cleaning import DIARY_QTYS, diary_lines, first_cover, household_geo
from amaka.plans.panel import CPI, cpi_table, deflate
from amaka.plans.reports import tag_segments
from amaka.session import materialize, run_folder
from amaka.sources.tables import read_table

KEY = ["hh", "wave"]
WAVES = tuple(CPI)
INCOME = ["wage_total", "bs_profit", "profit_lvstk", "crop_revenue"]
WEALTH = ["asset_value", "land_value", "wealth_lvstk", "farm_capital"]

#: Food codes that are weighed like the harvests of their crop.
WEIGHED_FOODS = (101, 105, 107, 109, 110, 112, 115, 116, 135, 136, 137, 140, 144, 145, 146, 162)


# ---------------------------------------------------------------- food in kilograms
def food_kilogram_lines(diary: DataFrame, crop_lines: DataFrame, units: DataFrame) -> DataFrame:
    """Food lines with their crop, kilograms per unit, and quantities in kilograms.

    A unit weighs what the line's crop weighs in it, else its direct weight, else the
    median over all crops; only positive weights count.
    """
    return weigh_foods(diary_lines(diary, "section = 'food'"), materialize(crops.unit_factor_table(crop_lines, units)), units)


def weigh_foods(lines: DataFrame, table: DataFrame, units: DataFrame) -> DataFrame:
    """Food ``lines`` in kilograms; ``table`` has the unit factors of `crops.unit_factor_table`."""
    usual = table.select("unit_code", "crop", "consensus").distinct().groupBy("unit_code").agg(F.median("consensus").alias("usual"))
    names = F.create_map(*[F.lit(x) for code in WEIGHED_FOODS for x in (code, farm.FOOD_CROPS[code])])
    lines = lines.withColumn("crop", F.try_element_at(names, F.col("item_code")))
    lines = lines.join(F.broadcast(table.select("wave", "unit_code", "crop", "factor")), ["wave", "unit_code", "crop"], "left")
    lines = lines.join(F.broadcast(units.select("unit_code", "kg_direct")), "unit_code", "left")
    lines = lines.join(F.broadcast(usual), "unit_code", "left")
    weight = F.coalesce(*[F.when(F.col(c) > 0, F.col(c)) for c in ("factor", "kg_direct", "usual")])
    lines = lines.withColumn("kg_factor", weight)
    return lines.withColumns({q.replace("_qty", "_kg"): F.col(q) * F.col("kg_factor") for q in DIARY_QTYS if q in lines.columns})


def food_kilograms(spark: SparkSession, root: str) -> DataFrame:
    """Food quantities of the diary in kilograms, by source."""
    lines = food_kilogram_lines(*(read_table(spark, root, t) for t in ("diary", "crop_lines", "units")))
    return lines.select(
        "src_row", *KEY, "item_code", "unit_code", "crop", "kg_factor", "purch_home_kg", "purch_away_kg", "own_kg", "gift_kg"
    )


# ---------------------------------------------------------------- household values
def crop_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sales and the crops kept or given away, at the price that consumers of the district pay."""
    diary, crop_lines, units = (read_table(spark, root, t) for t in ("diary", "crop_lines", "units"))
    factors = materialize(crops.unit_factor_table(crop_lines, units))
    bought = f"section = 'food' AND purch_home_value > 0 AND purch_home_qty > 0 AND item_code IN {WEIGHED_FOODS}"
    foods = diary_lines(diary, bought, ["src_row", *KEY, "item_code", "unit_code", "purch_home_value", "purch_home_qty"])
    foods = weigh_foods(foods, factors, units).where("purch_home_kg > 0").join(household_geo(spark, root), KEY)
    foods = materialize(foods.select("crop", "wave", "district_code", (F.col("purch_home_value") / F.col("purch_home_kg")).alias("price")))
    place = ["crop", "wave", "district_code"]
    price = stored_quantiles(foods.dropna(), "price", [0.5], place).select(*place, F.col("value").alias("food_price"))

    lines = crops.priced_crop_lines(spark, root, factors)
    cell = ["wave", "season", "crop"]
    medians = materialize(crops.level_medians(lines.where("crop IS NOT NULL"), "price", cell))
    lines = crops.hierarchical_prices(lines, medians, cell).join(price, place, "left")
    sold = F.when(F.col("wave") >= 2013, F.col("sold_kg") * F.col("p_district")).otherwise(F.col("value_sells"))
    kept = row_sum([f"{use}_kg" for use in farm.KEPT], "zero") * F.coalesce("food_price", "p_district")
    return lines.groupBy(*KEY).agg(F.sum(row_sum([sold, kept], "zero")).alias("crop_revenue"))


def household_values(spark: SparkSession, root: str) -> DataFrame:
    """The first cover row of every household-wave with consumption, income and wealth; 0 is missing.

    Parts of consumption stay as they are.
    """
    parts = [
        accounts.household_consumption(spark, root).select(*KEY, "ctotal", "cfood", "cnodur", "cdur"),
        accounts.annual_wages(spark, root).select(*KEY, "wage_total"),
        accounts.business_profit(spark, root).select(*KEY, "bs_profit"),
        accounts.livestock_accounts(spark, root).select(*KEY, "profit_lvstk", "wealth_lvstk"),
        crop_revenue(spark, root),
        accounts.wealth_aggregate(spark, root).select(*KEY, "asset_value"),
        farm.land_wealth(spark, root),
        farm.tool_accounts(spark, root).select(*KEY, "farm_capital"),
    ]
    cover = first_cover(read_table(spark, root, "households")).select(*KEY, "urban", "n_copies")
    rows = reduce(lambda a, b: a.join(b, KEY, "left"), parts, cover)
    return rows.withColumns({c: zero_to_null(c) for c in ["ctotal", *INCOME, *WEALTH]})


# ---------------------------------------------------------------- limits
class Cut(NamedTuple):
    """Percentiles outside which a column's values are extreme, by wave."""

    column: str
    below: dict[int, float]
    above: dict[int, float]


class Limit(NamedTuple):
    step: str
    wave: int
    column: str
    side: str
    p: float
    value: float


def always(p: float, **other: float) -> dict[int, float]:
    """The same percentile in all waves but those named, as in ``y2013=0.98``."""
    return {w: other.get(f"y{w}", p) for w in WAVES}


#: Parts that are blanked before any household is left out. Wealth parts of 2009 go together.
TOP_PARTS = [Cut("profit_lvstk", {}, always(0.975)), Cut("asset_value", {}, {2009: 0.99})]
NEXT_PARTS = [Cut("profit_lvstk", always(0.025), {}), Cut("wealth_lvstk", {}, {2009: 0.99})]

#: Households with extreme earnings, then those with extreme totals, are left out.
EARNINGS = [
    Cut("wage_total", {}, always(0.975, y2010=0.98, y2013=0.98)),
    Cut("bs_profit", always(0.025), always(0.975, y2010=0.98, y2013=0.98)),
    Cut("crop_revenue", {}, {2015: 0.99}),
]
EXTREME_TOTALS = [
    Cut("ctotal", always(0.01), always(0.99)),
    Cut("inctotal", always(0.01), {2009: 0.995, 2013: 0.995, 2015: 0.99}),
    Cut("wtotal", always(0.01), always(0.99)),
]


def limits_of(rows: DataFrame, cuts: list[Cut], step: str) -> list[Limit]:
    """The value of every percentile in ``cuts`` among ``rows``, all ranked in one job."""
    pairs = F.array(*[F.struct(F.lit(c.column).alias("column"), F.col(c.column).cast("double").alias("v")) for c in cuts])
    long = rows.select("wave", F.explode(pairs).alias("pair")).select("wave", "pair.*")
    ps = sorted({p for c in cuts for side in (c.below, c.above) for p in side.values()})
    found = {(r.wave, r.column, r.p): r.value for r in stored_quantiles(long, "v", ps, ["wave", "column"]).collect()}
    return [
        Limit(step, wave, cut.column, side, p, found[wave, cut.column, p])
        for cut in cuts
        for side in ("below", "above")
        for wave, p in getattr(cut, side).items()
        if (wave, cut.column, p) in found
    ]


def breaks(column: str, limits: list[Limit]) -> Column:
    """Whether a row's value is outside its wave's limits; a missing value never is."""
    broken = F.lit(False)
    for limit in limits:
        if limit.column == column:
            outside = F.col(column) > limit.value if limit.side == "above" else F.col(column) < limit.value
            broken = broken | ((F.col("wave") == limit.wave) & outside)
    return F.coalesce(broken, F.lit(False))


def blank(rows: DataFrame, limits: list[Limit], together: dict[str, list[str]]) -> DataFrame:
    """Blank the columns that ``together`` lists for each column in rows that break its limits."""
    for column, others in together.items():
        rows = rows.withColumn("_broken", breaks(column, limits))
        rows = rows.withColumns({c: F.when(~F.col("_broken"), F.col(c)) for c in others}).drop("_broken")
    return rows


def mark_sample(rows: DataFrame) -> tuple[DataFrame, list[Limit]]:
    """``rows`` with kept, round and reason, extreme parts blanked and totals added; and all limits used.

    ``rows`` has hh, wave, n_copies, ctotal and the parts of income and wealth. Round 1
    leaves out extreme earnings, round 2 extreme totals, round 3 rows without consumption
    or income and, in the last wave, ids that are used twice.
    """
    rows = materialize(rows)
    wealth = ["asset_value", "wealth_lvstk"]
    top = limits_of(rows, TOP_PARTS, "parts")
    rows = blank(rows, top, {"profit_lvstk": ["profit_lvstk"], "asset_value": wealth})
    rest = limits_of(rows, NEXT_PARTS, "parts")
    rows = blank(rows, rest, {"profit_lvstk": ["profit_lvstk"], "wealth_lvstk": wealth})
    rows = rows.withColumns({"inctotal": zero_to_null(row_sum(INCOME)), "wtotal": zero_to_null(row_sum(WEALTH))})
    rows = materialize(rows)  # every later limit would work out the blanked parts again

    def first_broken(cuts: list[Cut], limits: list[Limit]) -> Column:
        return F.coalesce(*[F.when(breaks(c.column, limits), F.lit(c.column)) for c in cuts])

    earnings = limits_of(rows, EARNINGS, "earnings")
    rows = rows.withColumn("_first", first_broken(EARNINGS, earnings))
    totals = limits_of(rows.where("_first IS NULL"), EXTREME_TOTALS, "totals")
    early = F.col("wave") <= 2013
    third = F.coalesce(
        *[F.when(early & F.col(c).isNull(), F.lit(c)) for c in ("ctotal", "inctotal")],
        F.when(~early & (F.col("n_copies") > 1), F.lit("n_copies")),
    )
    rows = rows.withColumns({"_second": first_broken(EXTREME_TOTALS, totals), "_third": third})
    number = F.when(F.col("_first").isNotNull(), 1).when(F.col("_second").isNotNull(), 2).when(F.col("_third").isNotNull(), 3)
    rows = rows.withColumns({"round": number, "reason": F.coalesce("_first", "_second", "_third")})
    rows = rows.withColumn("kept", F.col("round").isNull().cast("int")).drop("_first", "_second", "_third")
    return rows, [*top, *rest, *earnings, *totals]


def analysis_sample(spark: SparkSession, root: str) -> DataFrame:
    """Every household-wave with whether it enters the analysis, or the first rule that it breaks.

    The limits used are written to the folder ``analysis-limits`` of the run.
    """
    rows, limits = mark_sample(household_values(spark, root))
    schema = "step string, wave int, column string, side string, p double, value double"
    spark.createDataFrame(limits, schema).coalesce(1).write.parquet(run_folder(spark, "analysis-limits"))
    return rows.select(*KEY, "kept", "round", "reason")


# ---------------------------------------------------------------- composition
def composition(rows: DataFrame) -> DataFrame:
    """Mean among reporters and participation of each part, in total and per head.

    ``rows`` has segment, wave, familysize, the totals and their parts.
    """
    columns = ["ctotal", "inctotal", "wtotal", *INCOME, *WEALTH]
    head = lambda c: F.try_divide(F.col(c), F.col("familysize"))
    bases = [F.struct(F.lit("total").alias("basis"), *columns), F.struct(F.lit("per_head").alias("basis"), *[head(c).alias(c) for c in columns])]
    long = rows.select("segment", "wave", F.explode(F.array(*bases)).alias("row")).select("segment", "wave", "row.*")
    sums = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("n", F.count), ("mean", F.avg))]
    found = long.groupBy("segment", "wave", "basis").agg(*sums)
    least = F.least("n_ctotal", "n_inctotal", "n_wtotal")
    part = lambda c: F.struct(F.lit(c).alias("component"), F.col(f"mean_{c}").alias("mean"), F.col(f"n_{c}").alias("reporters"))
    parts = found.select("segment", "wave", "basis", least.alias("least"), F.explode(F.array(*map(part, columns[3:]))).alias("p"))
    share = F.try_divide(100.0 * F.col("p.reporters"), F.col("least"))
    return parts.select(
        "segment", "wave", "basis", "p.component", bround(F.col("p.mean"), 0).alias("mean"), bround(share, 0).alias("participation"), "p.reporters"
    )


def income_wealth_composition(spark: SparkSession, root: str) -> DataFrame:
    """What the income and wealth of analysed households consist of, per wave and segment, in 2013 dollars."""
    rows, _ = mark_sample(household_values(spark, root))
    size = accounts.household_demographics(spark, root).select(*KEY, "familysize")
    rows = deflate(rows.where("kept = 1"), ["ctotal", "inctotal", "wtotal", *INCOME, *WEALTH], cpi_table(spark))
    return composition(tag_segments(rows.join(size, KEY, "left")))
