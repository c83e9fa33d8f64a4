"""Harvest values, farm accounts, total income and total wealth.

A harvest is worth what its crop sells for, or what households pay for the
same food. Both prices are area medians at four levels, which gives eight
valuations of every harvest. Fine areas without a price take that of the next
coarser one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amaka.functions.columns import row_sum, zero_to_null
from amaka.operators.relational import outer_join_all
from amaka.plans import accounts, land
from amaka.plans.crops import AREA_LEVELS, allocate_by_share, area_of, level_medians, plot_cost_rows, priced_crop_lines
from amaka.plans.reports import food_unit_values
from amaka.session import materialize
from amaka.sources.tables import read_table

# The crop that each diary food code is made of.
FOOD_CROPS = {
    101: "Cooking Banana",
    105: "Sweet Potatoes",
    107: "Cassava",
    109: "Irish Potatoes",
    110: "Rice",
    112: "Maize",
    115: "Millet",
    116: "Sorghum",
    130: "Passion Fruit",
    132: "Mango",
    133: "Oranges",
    135: "Onions",
    136: "Tomatoes",
    137: "Cabbage",
    138: "Dodo",
    140: "Beans",
    144: "Groundnuts",
    145: "Pigeon Peas",
    146: "Simsim",
    162: "Field Peas",
    165: "Pumpkins",
    166: "Avocado",
    168: "Eggplants",
    170: "Pineapples",
    171: "Paw Paw",
}
# National prices of crops that nobody sold or bought in a season: that of a
# similar crop, or shillings per kilogram.
DONOR_CROPS = {"Coco Yam": "Yam"}
USUAL_PRICES = {"Coffee Beans": 500.0, "Soya Beans": 650.0}

KINDS = ("sell", "food")  # farmers' selling prices, consumers' food prices
VARIANTS = [(kind, level) for kind in KINDS for level in AREA_LEVELS]
QUANTITIES = ("harvest", "sold", "gift", "cons", "food_prod", "animal", "seeds", "stored")
KEPT = ("gift", "cons", "food_prod", "animal", "stored")  # income in kind; seeds are an input
SEASON = ["wave", "season", "crop"]
AREA = ["region", "district_code", "county_clean"]


# ---------------------------------------------------------------- prices
def food_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price per kilogram of every food purchase that is a crop, with the household's area."""
    crop = F.create_map(*[F.lit(x) for pair in FOOD_CROPS.items() for x in pair])
    weights = F.broadcast(read_table(spark, root, "units").where("kg_direct > 0").select("unit_code", "kg_direct"))
    bought = food_unit_values(spark, root).withColumn("crop", F.element_at(crop, F.col("item_code")))
    bought = bought.where(F.col("crop").isNotNull()).join(weights, "unit_code")
    return bought.select("wave", "crop", *AREA, (F.col("uv") / F.col("kg_direct")).alias("price"))


def pair_prices(lines: DataFrame, foods: DataFrame) -> DataFrame:
    """Selling and food price of each crop, season and area in which it was grown.

    ``lines`` (wave, season, crop, price and area columns) are harvests,
    ``foods`` (the same without season) purchases. A missing price takes the
    other one; nationally, crops without either take a similar crop's or a
    usual price.
    """
    areas = F.array(*[F.struct(F.lit(lv).alias("level"), area_of(lv).alias("area")) for lv in AREA_LEVELS])
    grown = lines.where(F.col("crop").isNotNull()).select(*SEASON, *AREA).distinct()
    grown = grown.select(*SEASON, F.inline(areas)).where("level = 'nation' OR area IS NOT NULL").distinct()

    def medians(rows: DataFrame, cell: list[str], name: str) -> DataFrame:
        found = level_medians(rows.where(F.col("crop").isNotNull()), "price", cell)
        return found.select(*cell, "level", F.coalesce("area", F.lit("")).alias("area"), F.col("median_price").alias(name))

    pairs = grown.withColumn("area", F.coalesce("area", F.lit("")))
    pairs = pairs.join(medians(lines, SEASON, "__sell"), [*SEASON, "level", "area"], "left")
    pairs = pairs.join(medians(foods, ["wave", "crop"], "__food"), ["wave", "crop", "level", "area"], "left")
    pairs = materialize(
        pairs.select(
            *SEASON, "level", F.nullif("area", F.lit("")).alias("area"),
            F.coalesce("__sell", "__food").alias("sell_price"),
            F.coalesce("__food", "__sell").alias("food_price"),
        )
    )
    donor = F.create_map(*[F.lit(x) for pair in DONOR_CROPS.items() for x in pair])
    usual = F.create_map(*[F.lit(x) for pair in USUAL_PRICES.items() for x in pair])
    donors = pairs.where((F.col("level") == "nation") & F.col("crop").isin(*DONOR_CROPS.values())).select(
        "wave", "season", "level", F.col("crop").alias("__donor"),
        F.col("sell_price").alias("__sell"), F.col("food_price").alias("__food"),
    )
    patched = pairs.withColumn("__donor", F.element_at(donor, F.col("crop")))
    patched = patched.join(F.broadcast(donors), ["wave", "season", "level", "__donor"], "left")
    usual_here = F.when(F.col("level") == "nation", F.element_at(usual, F.col("crop")))
    return patched.select(
        *SEASON, "level", "area",
        F.coalesce("sell_price", "__sell", usual_here).alias("sell_price"),
        F.coalesce("food_price", "__food", usual_here).alias("food_price"),
    )


def reconcile_prices(spark: SparkSession, root: str) -> DataFrame:
    """Selling and food prices per kilogram for every crop, season and area, each filling the other."""
    return pair_prices(priced_crop_lines(spark, root), food_prices(spark, root))


def attach_prices(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """``lines`` with the eight prices of their crop (``sell_nation`` to ``food_county``).

    The prices are first put together per crop, season and finest area. That
    table is written, so that its size is known and harvests need no shuffle
    while it is small.
    """
    cells = lines.select(*SEASON, *AREA).distinct()
    wide = cells
    coarser = None
    for level in AREA_LEVELS:
        here = prices.where(F.col("level") == level).select(
            *SEASON, F.coalesce("area", F.lit("")).alias("__area"), *[F.col(f"{k}_price").alias(f"__{k}") for k in KINDS]
        )
        wide = wide.withColumn("__area", F.lit("") if level == "nation" else area_of(level))
        wide = wide.join(here, [*SEASON, "__area"], "left")
        filled = {f"{k}_{level}": F.coalesce(f"__{k}", *([f"{k}_{coarser}"] if coarser else [])) for k in KINDS}
        wide = wide.withColumns(filled).drop("__area", *[f"__{k}" for k in KINDS])
        coarser = level
    # structs with the same missing parts are equal, unlike missing columns
    cell = F.struct(*SEASON, *AREA)
    wide = materialize(wide.select(cell.alias("__cell"), *[f"{k}_{lv}" for k, lv in VARIANTS]))
    return lines.withColumn("__cell", cell).join(wide, "__cell", "left").drop("__cell")


# ---------------------------------------------------------------- values
def value_harvests(lines: DataFrame) -> DataFrame:
    """Harvest and uses per household, season and price variant.

    ``revenue`` takes sales as reported and values what was kept;
    ``revenue_at_medians`` values sales too, at the area's selling price.
    Both are null where nothing has a value.
    """
    worth = [
        F.sum(F.col(f"{q}_kg") * F.col(f"{kind}_{level}")).alias(f"{q}_{kind}_{level}")
        for kind, level in VARIANTS
        for q in QUANTITIES
    ]
    sums = lines.groupBy("hh", "wave", "season").agg(F.sum("value_sells").alias("sales"), *worth)

    def variant(kind: str, level: str) -> F.Column:
        kept = [f"{q}_{kind}_{level}" for q in KEPT]
        return F.struct(
            F.lit(kind).alias("price"),
            F.lit(level).alias("level"),
            *[F.col(f"{q}_{kind}_{level}").alias(f"{q}_value") for q in QUANTITIES],
            zero_to_null(row_sum(["sales", *kept])).alias("revenue"),
            zero_to_null(row_sum([f"sold_sell_{level}", *kept])).alias("revenue_at_medians"),
        )

    return sums.select("hh", "wave", "season", F.inline(F.array(*[variant(*v) for v in VARIANTS])))


def harvest_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Each household's harvest and its uses per season, valued at eight prices."""
    lines = priced_crop_lines(spark, root)
    return value_harvests(attach_prices(lines, pair_prices(lines, food_prices(spark, root))))


# ---------------------------------------------------------------- farms
def tool_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Stated value of a household's farm tools and the rent it paid for others'."""
    return read_table(spark, root, "farm_tools").groupBy("hh", "wave").agg(
        F.sum("tool_value").alias("farm_capital"), F.sum("rent_paid").alias("tool_rent")
    )


def farm_wealth(spark: SparkSession, root: str) -> DataFrame:
    """Livestock at median prices and tools at their stated value, with the rent paid for tools."""
    herds = accounts.livestock_accounts(spark, root).select("hh", "wave", "wealth_lvstk")
    return outer_join_all([herds, tool_accounts(spark, root)], ["hh", "wave"]).withColumn(
        "farm_wealth", row_sum(["wealth_lvstk", "farm_capital"])
    )


def crop_revenue(values: DataFrame) -> DataFrame:
    """Revenue of both seasons per household and wave, one column per price variant."""
    return values.groupBy("hh", "wave").agg(
        *[
            F.sum(F.when((F.col("price") == kind) & (F.col("level") == level), F.col("revenue"))).alias(
                f"revenue_{kind}_{level}"
            )
            for kind, level in VARIANTS
        ]
    )


def farm_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Area, input costs, crop revenue and profit, and farm wealth per household and wave.

    Area is the mean of both seasons. Costs are plot inputs as paid for whole
    plots, hired labour, seeds, transport and rented tools.
    """
    crop_lines = read_table(spark, root, "crop_lines")
    plots = plot_cost_rows(read_table(spark, root, "plots"))
    area = allocate_by_share(crop_lines, plots).groupBy("hh", "wave").agg((F.sum("crop_area") / 2).alias("area"))
    on_plots = plots.groupBy("hh", "wave").agg(F.sum("input_cost").alias("plot_cost"))
    on_crops = crop_lines.groupBy("hh", "wave").agg(
        F.sum("seed_cost").alias("seed_cost"), F.sum("trans_cost").alias("transport_cost")
    )
    revenue = crop_revenue(harvest_valuation(spark, root))
    table = outer_join_all([area, on_plots, on_crops, farm_wealth(spark, root), revenue], ["hh", "wave"])
    table = table.withColumn("cost", row_sum(["plot_cost", "seed_cost", "transport_cost", "tool_rent"]))
    names = [f"{kind}_{level}" for kind, level in VARIANTS]
    return table.select(
        "hh", "wave", "area", "plot_cost", "seed_cost", "transport_cost", "tool_rent", "cost",
        *[f"revenue_{v}" for v in names],
        *[row_sum([F.col(f"revenue_{v}"), -F.col("cost")]).alias(f"profit_{v}") for v in names],
        "farm_capital", "wealth_lvstk", "farm_wealth",
    )


# ---------------------------------------------------------------- households
def income_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Total income per household and wave at each crop price; ``inctotal`` uses district food prices.

    It sums wages, business profit, livestock profit and crop revenue before costs.
    """
    parts = [
        accounts.annual_wages(spark, root).select("hh", "wave", "wage_total"),
        accounts.business_profit(spark, root).select("hh", "wave", "bs_profit"),
        accounts.livestock_accounts(spark, root).select("hh", "wave", "profit_lvstk"),
        crop_revenue(harvest_valuation(spark, root)),
    ]
    other = ["wage_total", "bs_profit", "profit_lvstk"]
    incomes = {f"income_{k}_{lv}": row_sum([*other, f"revenue_{k}_{lv}"]) for k, lv in VARIANTS}
    table = outer_join_all(parts, ["hh", "wave"]).withColumns(incomes)
    return table.withColumn("inctotal", zero_to_null("income_food_district"))


def land_wealth(spark: SparkSession, root: str) -> DataFrame:
    """Imputed land value per household and wave, each wave by its own price model."""
    parcels = materialize(land.parcels_with_area(spark, root))
    first = land.land_values(spark, root, land.MODEL_2009, parcels).groupBy("hh", "wave")
    later = land.land_value_imputation(spark, root, parcels)
    later = later.select("hh", "wave", F.col("land_value_hat").alias("land_value"))
    return first.agg(F.sum("value").alias("land_value")).unionByName(later)


def total_wealth(spark: SparkSession, root: str) -> DataFrame:
    """Assets, farm wealth and land per household and wave, with a liquid subtotal."""
    parts = [
        accounts.wealth_aggregate(spark, root).select("hh", "wave", "asset_value", "liquid_assets"),
        farm_wealth(spark, root).select("hh", "wave", "farm_wealth", "wealth_lvstk"),
        land_wealth(spark, root),
    ]

    def total(*names: str) -> F.Column:
        return sum((F.coalesce(n, F.lit(0.0)) for n in names), F.lit(0.0))

    return outer_join_all(parts, ["hh", "wave"]).select(
        "hh", "wave", "asset_value", "farm_wealth", "land_value",
        total("liquid_assets", "wealth_lvstk").alias("liquid_wealth"),
        total("asset_value", "farm_wealth", "land_value").alias("wtotal"),
    )
