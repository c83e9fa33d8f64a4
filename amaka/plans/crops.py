"""Crop labels, harvest units, crop prices and plot inputs.

Harvests are reported in local units (bunches, sacks, heaps); the jobs here
turn them into kilograms with a consensus factor per unit and crop, price
them with area medians that fall back to coarser areas, and value plot
inputs at the wave's median purchase price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amaka.functions.columns import WAVES, cap_at, flag, row_sum, squish, title_case
from amaka.operators.order_stats import exact_quantiles, stored_quantiles
from amaka.operators.relational import first_by_min
from amaka.plans.cleaning import household_geo
from amaka.session import materialize
from amaka.sources.tables import read_table

# Whole-value spelling fixes applied after title casing, mapping a raw
# spelling to its canonical crop name.
CROP_SPELLING_FIXES = {
    "Maiz": "Maize",
    "Ground Nuts": "Groundnuts",
    "Gr.Nuts": "Groundnuts",
    "S.Potatoes": "Sweet Potatoes",
    "Sweet Potatoe": "Sweet Potatoes",
    "Cookin Banana": "Cooking Banana",
    "Cooking-Banana": "Cooking Banana",
    "Casava": "Cassava",
    "Irish Potato": "Irish Potatoes",
    "Coffee": "Coffee Beans",
    "Sorgum": "Sorghum",
}
# Land uses recorded as crops that are not crops.
NON_CROPS = ("Trees", "Fallow", "Grazing Land", "Bush")
# Units whose weight the farmer states (tokg): "other" units.
SELF_REPORTED_UNITS = (80, 87, 99)
KG_UNIT = 1
MAX_FACTOR = 160.0
USES = ("sold", "gift", "cons", "food_prod", "animal", "seeds", "stored")
PRICE_BAND = (50.0, 10000.0)


# ---------------------------------------------------------------- labels
def crop_label(c: str | F.Column) -> F.Column:
    s = title_case(squish(c))
    return F.when(F.col(c).isNotNull() if isinstance(c, str) else c.isNotNull(), s)


def canonical_crop(c: str | F.Column) -> F.Column:
    """Canonical crop name: title case, then one pass of whole-value fixes."""
    label = crop_label(c)
    fixes = F.create_map(*[F.lit(x) for kv in CROP_SPELLING_FIXES.items() for x in kv])
    return F.coalesce(F.element_at(fixes, label), label)


def is_crop(canonical: F.Column) -> F.Column:
    return flag(~canonical.isin(*NON_CROPS))


def title_case_labels(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "crop_lines").where(F.col("crop").isNotNull())
    counts = lines.groupBy("crop").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("crop", crop_label("crop").alias("label"), "n_rows")


def canonical_crop_labels(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "crop_lines").where(F.col("crop").isNotNull())
    counts = lines.groupBy("crop").agg(F.count(F.lit(1)).alias("n_rows"))
    canon = canonical_crop("crop")
    return counts.select("crop", canon.alias("canonical"), is_crop(canon).alias("is_crop"), "n_rows")


def label_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Canonical crop frequencies per wave, most frequent first."""
    lines = read_table(spark, root, "crop_lines").withColumn("canonical", canonical_crop("crop"))
    groups = lines.groupBy("wave", "canonical").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("hh").alias("n_households"),
        F.count_distinct("crop").alias("n_spellings"),
    )
    wave = Window.partitionBy("wave")
    order = wave.orderBy(F.col("n_rows").desc(), F.col("canonical").asc_nulls_last())
    return groups.select(
        "wave",
        "canonical",
        "n_rows",
        "n_households",
        "n_spellings",
        (F.col("n_rows") / F.sum("n_rows").over(wave)).alias("share"),
        F.row_number().over(order).alias("rank"),
    )


# ---------------------------------------------------------------- unit factors
def unit_factor_table(crop_lines: DataFrame, units: DataFrame, waves=WAVES) -> DataFrame:
    """Kilograms per unit for each (wave, unit, crop) from farmers' own reports.

    Season factor = median stated kg per unit; wave factor = mean over
    seasons; consensus = median over waves, replaced by the unit's direct
    weight when above 160 kg. A wave factor that is missing, 0, above 160 or
    outside half to twice the consensus falls back to the consensus.
    """
    reports = crop_lines.where(
        (F.col("tokg") > 0)
        & F.col("unit_code").isNotNull()
        & ~F.col("unit_code").isin(KG_UNIT, *SELF_REPORTED_UNITS)
        & F.col("crop").isNotNull()
    ).select("wave", "season", "unit_code", canonical_crop("crop").alias("crop"), "tokg")
    season = exact_quantiles(reports, "tokg", [0.5], ["wave", "season", "unit_code", "crop"])
    wave = season.groupBy("wave", "unit_code", "crop").agg(F.avg("value").alias("wave_factor"))
    consensus = wave.groupBy("unit_code", "crop").agg(F.median("wave_factor").alias("__cons"))
    direct = F.broadcast(units.select("unit_code", "kg_direct"))
    consensus = consensus.join(direct, "unit_code", "left").select(
        "unit_code",
        "crop",
        F.when((F.col("__cons") > MAX_FACTOR) & F.col("kg_direct").isNotNull(), F.col("kg_direct"))
        .otherwise(F.col("__cons"))
        .alias("consensus"),
    )
    grid = consensus.withColumn("wave", F.explode(F.array(*[F.lit(w) for w in waves])))
    full = grid.join(wave, ["wave", "unit_code", "crop"], "left")
    wf, cons = F.col("wave_factor"), F.col("consensus")
    bad = wf.isNull() | (wf == 0) | (wf > MAX_FACTOR) | (wf < cons / 2) | (wf > cons * 2)
    return full.select(
        F.col("wave").cast("int"), "unit_code", "crop", "wave_factor", "consensus",
        F.when(bad, cons).otherwise(wf).alias("factor"),
    )


def crop_unit_factors(spark: SparkSession, root: str) -> DataFrame:
    return unit_factor_table(read_table(spark, root, "crop_lines"), read_table(spark, root, "units"))


# ---------------------------------------------------------------- kilograms
def kilogram_lines(crop_lines: DataFrame, units: DataFrame, factors: DataFrame | None = None) -> DataFrame:
    """Every harvest line with its quantity and uses in kilograms.

    Factor: 1 for kilograms, the stated weight for "other" units, else the
    unit-crop factor, else the stated weight. Without a factor the raw
    quantity is kept. Uses are capped at the harvest. Keeps the uncapped use
    total as ``uses_raw_kg`` and the canonical crop as ``crop``. ``factors`` is
    the :func:`unit_factor_table` of the lines, if it is there already.
    """
    if factors is None:
        factors = unit_factor_table(crop_lines, units)
    factors = factors.select("wave", "unit_code", "crop", "factor")
    lines = crop_lines.withColumn("crop", canonical_crop("crop"))
    lines = lines.join(factors, ["wave", "unit_code", "crop"], "left")
    u = F.col("unit_code")
    kg = (
        F.when(u == KG_UNIT, F.lit(1.0))
        .when(u.isin(*SELF_REPORTED_UNITS), F.col("tokg"))
        .otherwise(F.coalesce(F.col("factor"), F.col("tokg")))
    )
    lines = lines.withColumn("kg_factor", kg)

    def to_kg(q: str) -> F.Column:
        return F.when(F.col("kg_factor").isNotNull(), F.col(q) * F.col("kg_factor")).otherwise(F.col(q))

    lines = lines.withColumn("harvest_kg", to_kg("harvest_qty"))
    raw = {f"__raw_{u_}": to_kg(f"{u_}_qty") for u_ in USES}
    lines = lines.withColumns(raw)
    capped = {f"{u_}_kg": cap_at(f"__raw_{u_}", "harvest_kg") for u_ in USES}
    lines = lines.withColumns(capped)
    uses = [f"{u_}_kg" for u_ in USES]
    return lines.withColumns(
        {
            "uses_kg": F.coalesce(row_sum(uses), F.col("harvest_kg")),
            "uses_raw_kg": row_sum([f"__raw_{u_}" for u_ in USES]),
        }
    ).drop(*raw.keys())


KG_COLUMNS = [
    "src_row", "hh", "wave", "season", "crop", "kg_factor", "harvest_kg",
    "sold_kg", "gift_kg", "cons_kg", "food_prod_kg", "animal_kg", "seeds_kg", "stored_kg", "uses_kg",
]


def harvest_kilograms(spark: SparkSession, root: str) -> DataFrame:
    lines = kilogram_lines(read_table(spark, root, "crop_lines"), read_table(spark, root, "units"))
    return lines.select(*KG_COLUMNS)


def harvest_use_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of harvest and the sum of its uses, per wave and season."""
    lines = kilogram_lines(read_table(spark, root, "crop_lines"), read_table(spark, root, "units"))
    x, y = F.col("harvest_kg"), F.col("uses_raw_kg")
    agg = lines.groupBy("wave", "season").agg(
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_count(y, x).alias("n_pairs"),
    )
    denom = F.sqrt(F.col("sxx") * F.col("syy"))
    return agg.select(
        "wave", "season", F.when(denom > 0, F.col("sxy") / denom).alias("corr"), F.col("n_pairs").cast("long")
    )


def harvest_disposition(spark: SparkSession, root: str) -> DataFrame:
    """Shares of the harvest sold, consumed, stored, gifted and used as inputs."""
    lines = kilogram_lines(read_table(spark, root, "crop_lines"), read_table(spark, root, "units"))
    lines = lines.where(F.col("crop").isNotNull() & (is_crop(F.col("crop")) == 1))

    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0.0))

    hw = lines.groupBy("hh", "wave").agg(
        total("harvest_kg").alias("harvest_kg"),
        total("sold_kg").alias("__sold"),
        total("cons_kg").alias("__cons"),
        total("stored_kg").alias("__stored"),
        total("gift_kg").alias("__gift"),
        (total("seeds_kg") + total("animal_kg") + total("food_prod_kg")).alias("__inputs"),
    )
    h = F.col("harvest_kg")

    def share(c: str) -> F.Column:
        return F.when(h != 0, F.col(c) / h)

    hw = hw.select(
        "hh", "wave", "harvest_kg",
        share("__sold").alias("share_sold"),
        share("__cons").alias("share_cons"),
        share("__stored").alias("share_stored"),
        share("__gift").alias("share_gift"),
        share("__inputs").alias("share_inputs"),
        flag(h > 10).alias("over10"),
    )
    return hw.withColumn("avg_share_sold", F.avg("share_sold").over(Window.partitionBy("hh")))


def drop_harvest_outliers(lines: DataFrame, q: float = 0.99, zero_excluded_waves=(2009, 2010)) -> DataFrame:
    """Keep the lines of households whose wave total harvest is at most the wave's q-quantile.

    Totals of zero are left out of the threshold in the listed waves.
    """
    totals = materialize(lines.groupBy("hh", "wave").agg(F.coalesce(F.sum("harvest_kg"), F.lit(0.0)).alias("total")))
    basis = totals.where(~(F.col("wave").isin(*zero_excluded_waves) & (F.col("total") == 0)))
    hi = exact_quantiles(basis, "total", [q], ["wave"]).select("wave", F.col("value").alias("__hi"))
    keep = totals.join(F.broadcast(hi), "wave", "inner").where(F.col("total") <= F.col("__hi"))
    return lines.join(keep.select("hh", "wave", "total"), ["hh", "wave"], "inner")


def drop_harvest_outlier_households(spark: SparkSession, root: str) -> DataFrame:
    lines = materialize(kilogram_lines(read_table(spark, root, "crop_lines"), read_table(spark, root, "units")))
    return drop_harvest_outliers(lines).select("src_row", "hh", "wave", "harvest_kg", "total")


# ---------------------------------------------------------------- prices
def sale_prices(lines: DataFrame) -> DataFrame:
    """Unit selling price per kilogram where sale value and quantity are positive."""
    return lines.withColumn(
        "price", F.when((F.col("value_sells") > 0) & (F.col("sold_kg") > 0), F.col("value_sells") / F.col("sold_kg"))
    )


def trim_prices_by_crop(spark: SparkSession, root: str, q: float = 0.975) -> DataFrame:
    """Blank selling prices above the q-quantile of their (wave, season, crop)."""
    lines = sale_prices(kilogram_lines(read_table(spark, root, "crop_lines"), read_table(spark, root, "units")))
    priced = materialize(lines.where(F.col("price").isNotNull()).select("src_row", "wave", "season", "crop", "price"))
    hi = exact_quantiles(priced.where(F.col("crop").isNotNull()), "price", [q], ["wave", "season", "crop"])
    hi = hi.select("wave", "season", "crop", F.col("value").alias("__hi"))
    j = priced.join(hi, ["wave", "season", "crop"], "left")
    return j.select(
        "src_row", "wave", "season", "crop", "price",
        F.when(F.col("__hi").isNotNull() & (F.col("price") > F.col("__hi")), F.lit(None).cast("double"))
        .otherwise(F.col("price"))
        .alias("price_trimmed"),
    )


AREA_LEVELS = ("nation", "region", "district", "county")


def area_of(level: str) -> F.Column:
    if level == "nation":
        return F.lit(None).cast("string")
    if level == "region":
        return F.col("region").cast("string")
    if level == "district":
        return F.col("district_code").cast("string")
    return F.col("county_clean")


def level_medians(rows: DataFrame, value: str, cell: list[str], levels=AREA_LEVELS) -> DataFrame:
    """Exact medians of ``value`` per cell at each area level (``level``, ``area``).

    Rows are stacked once per level (an area missing at a level drops the row
    from that level only) and all levels run as one grouped computation. The
    rows are written once, before they are stacked, since they are read twice.
    """
    columns = dict.fromkeys([*cell, value, "region", "district_code", "county_clean"])
    rows = materialize(rows.where(F.col(value).isNotNull()).select(*columns))
    stacked = rows.withColumn(
        "__lv",
        F.explode(F.array(*[F.struct(F.lit(lv).alias("level"), area_of(lv).alias("area")) for lv in levels])),
    ).select(*cell, value, F.col("__lv.level").alias("level"), F.col("__lv.area").alias("area"))
    stacked = stacked.where((F.col("level") == "nation") | F.col("area").isNotNull())
    med = stored_quantiles(stacked, value, [0.5], [*cell, "level", "area"]).drop("p")
    return med.withColumnRenamed("value", "median_price").withColumnRenamed("n", "n_lines")


def hierarchical_prices(rows: DataFrame, medians: DataFrame, cell: list[str], prefix: str = "p_") -> DataFrame:
    """Attach nation, region, district and county prices; each level falls back to the coarser one."""
    out = rows
    prev = None
    for lv in AREA_LEVELS:
        m = medians.where(F.col("level") == lv).select(
            *cell, F.col("area").alias(f"__a_{lv}"), F.col("median_price").alias(f"__m_{lv}")
        )
        if lv == "nation":
            m = m.drop(f"__a_{lv}")
            out = out.join(m, cell, "left")
        else:
            out = out.withColumn(f"__a_{lv}", area_of(lv)).join(m, [*cell, f"__a_{lv}"], "left")
        name = f"{prefix}{lv}"
        out = out.withColumn(name, F.col(f"__m_{lv}") if prev is None else F.coalesce(f"__m_{lv}", prev))
        prev = name
    return out.drop(*[c for c in out.columns if c.startswith("__a_") or c.startswith("__m_")])


def priced_crop_lines(spark: SparkSession, root: str, factors: DataFrame | None = None) -> DataFrame:
    """Harvest lines in kg with selling price, banded, and area of the household."""
    crop_lines, units = read_table(spark, root, "crop_lines"), read_table(spark, root, "units")
    if factors is None:
        factors = materialize(unit_factor_table(crop_lines, units))
    lines = sale_prices(kilogram_lines(crop_lines, units, factors))
    lo, hi = PRICE_BAND
    lines = lines.withColumn("price", F.when(F.col("price").between(lo, hi), F.col("price")))
    return materialize(lines.join(household_geo(spark, root), ["hh", "wave"], "left"))


def crop_price_tables(spark: SparkSession, root: str) -> DataFrame:
    """Median crop selling price per kg at four area levels, each falling back to the coarser one."""
    lines = priced_crop_lines(spark, root)
    cell = ["wave", "season", "crop"]
    med = materialize(level_medians(lines.where(F.col("crop").isNotNull()), "price", cell))
    out = hierarchical_prices(lines, med, cell)
    return out.select("src_row", "wave", "season", "crop", "p_nation", "p_region", "p_district", "p_county")


# ---------------------------------------------------------------- plot inputs
INPUTS = ("org_fert", "chem_fert", "pest")


def plot_cost_rows(plots: DataFrame) -> DataFrame:
    """Inputs valued at the wave's median purchase price; labour days totalled."""
    unit = plots.select(
        "wave",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("input"),
                        F.when(
                            (F.col(f"{i}_paid") > 0) & (F.col(f"{i}_bought") > 0),
                            F.col(f"{i}_paid") / F.col(f"{i}_bought"),
                        ).alias("unit_price"),
                    )
                    for i in INPUTS
                ]
            )
        ).alias("__u"),
    ).select("wave", "__u.input", "__u.unit_price")
    med = exact_quantiles(unit, "unit_price", [0.5], ["wave", "input"])
    wide = med.groupBy("wave").agg(*[F.max(F.when(F.col("input") == i, F.col("value"))).alias(f"__p_{i}") for i in INPUTS])
    p = plots.join(F.broadcast(wide), "wave", "left")  # one row per wave
    costs = {f"{i}_cost": F.col(f"{i}_used") * F.col(f"__p_{i}") for i in INPUTS}
    p = p.withColumns(costs)
    hired = row_sum(["hired_men", "hired_women", "hired_children"])
    p = p.withColumn("hired_days", hired)
    p = p.withColumn("labor_days", row_sum(["family_days", "hired_days"]))
    p = p.withColumn("input_cost", row_sum([*costs.keys(), "labor_payment"]))
    return p.drop(*[f"__p_{i}" for i in INPUTS])


def plot_input_costs(spark: SparkSession, root: str) -> DataFrame:
    rows = plot_cost_rows(read_table(spark, root, "plots"))
    return rows.select(
        "src_row", "hh", "wave", "season", "parcel_id", "plot_id",
        "org_fert_cost", "chem_fert_cost", "pest_cost", "hired_days", "labor_days", "input_cost",
    )


PLOT_KEY = ["hh", "wave", "season", "parcel_id", "plot_id"]


def allocate_by_share(crop_lines: DataFrame, plot_costs: DataFrame) -> DataFrame:
    """Split plot area, input cost and labour over crops by percentage share.

    A missing share counts as 100 and shares are not rescaled. The plot row
    is the first (smallest ``src_row``) of its key, so crop lines never
    multiply.
    """
    plot = first_by_min(
        plot_costs.select(*PLOT_KEY, "src_row", "input_cost", "labor_days"), PLOT_KEY, "src_row"
    ).drop("src_row")
    share = F.coalesce(F.col("weightcrop"), F.lit(100.0)) / 100.0
    lines = crop_lines.withColumns({"share": share, "crop": canonical_crop("crop")}).join(plot, PLOT_KEY, "left")
    return lines.select(
        "src_row", "hh", "wave", "season", "plot_id", "crop", "share",
        (F.col("total_area") * F.col("share")).alias("crop_area"),
        (F.col("input_cost") * F.col("share")).alias("input_cost"),
        (F.col("labor_days") * F.col("share")).alias("labor_days"),
    )


def allocate_plot_inputs(spark: SparkSession, root: str) -> DataFrame:
    costs = plot_cost_rows(read_table(spark, root, "plots"))
    return allocate_by_share(read_table(spark, root, "crop_lines"), costs)
