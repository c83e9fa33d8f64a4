"""Land value imputation from parcel sale values.

Few parcels report a sale value, so a price per acre is imputed for every
parcel: the median price of its cell of parcel traits in a training wave,
else the last price seen earlier within ever coarser trait groups (forward
fill in file order), else county, district and national medians. Value =
size x price, brought to each wave's prices with the CPI, summed per
household. A backtest correlates imputed with reported values, and grouped
least squares on trait indicators judge which traits carry the price.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amaka.functions.columns import log_positive
from amaka.operators.absorb import absorbed_ols
from amaka.operators.order_stats import exact_quantiles
from amaka.operators.regression import ols
from amaka.operators.relational import attach_row, first_by_min
from amaka.operators.scan import forward_fill
from amaka.plans.cleaning import cover_rows, parcel_rows
from amaka.plans.panel import CPI
from amaka.session import materialize, run_folder
from amaka.sources.tables import read_table, write_table

TRAITS = ("quality", "distance", "usage_a", "tenure", "water_source", "topography", "certificate")


@dataclass(frozen=True)
class LandModel:
    """Where a price model is trained and how its prices are filled."""

    train_wave: int
    cell: tuple[str, ...]
    fill_groups: tuple[tuple[str, ...], ...]
    apply_waves: tuple[int, ...]
    base_wave: int


# The model trained on 2010 sale values, applied to 2010-2015 parcels.
MODEL_2010 = LandModel(
    train_wave=2010,
    cell=("county", "quality", "distance", "usage_a", "tenure", "water_source", "topography"),
    fill_groups=(
        ("county", "quality", "distance", "tenure", "water_source", "topography"),
        ("county", "quality", "distance", "tenure", "topography"),
        ("county", "quality", "usage_a"),
        ("county", "quality"),
    ),
    apply_waves=(2010, 2011, 2013, 2015),
    base_wave=2010,
)
# The model trained on 2009 sale values with its own cells and fill groups.
MODEL_2009 = LandModel(
    train_wave=2009,
    cell=("district_code", "county", "quality", "usage_a", "tenure", "topography", "certificate"),
    fill_groups=(
        ("county", "quality", "usage_b", "tenure", "topography"),
        ("county", "quality", "usage_b", "tenure"),
        ("county", "quality", "usage_b"),
        ("county", "quality"),
    ),
    apply_waves=(2009,),
    base_wave=2009,
)


def parcels_with_area(spark: SparkSession, root: str) -> DataFrame:
    """Parcels with sentinels blanked, size (GPS else reported) and the household's area."""
    parcels = parcel_rows(read_table(spark, root, "parcels"))
    cover = cover_rows(read_table(spark, root, "households"), read_table(spark, root, "areas"))
    geo = first_by_min(
        cover.select("hh", "wave", "src_row", F.col("county_clean").alias("county"), "district_code"),
        ["hh", "wave"],
        "src_row",
    ).drop("src_row")
    p = parcels.join(geo, ["hh", "wave"], "left")
    return p.withColumn("size", F.coalesce("size_gps", "size_reported"))


def training_parcels(parcels: DataFrame, wave: int) -> DataFrame:
    """Sale-value parcels of one wave after the trims.

    Drops sizes above the 99th percentile; then, with thresholds computed on
    what remains, prices (value / size) and value-to-rent ratios outside the
    5th to 95th percentiles. A missing ratio breaks no rule; the price must
    be present.
    """
    p = parcels.where(F.col("wave") == wave).withColumns(
        {
            "price": F.try_divide(F.col("sell_value"), F.col("size")),
            "ratio": F.try_divide(F.col("sell_value"), F.col("rent_1year")),
        }
    )
    p = materialize(p)
    size_hi = exact_quantiles(p, "size", [0.99]).select(F.col("value").alias("__size_hi"))
    p = attach_row(p, size_hi).where(
        ~F.coalesce(F.col("size") > F.col("__size_hi"), F.lit(False))
    ).drop("__size_hi")
    p = materialize(p)
    bands = []
    for c in ("price", "ratio"):
        q = exact_quantiles(p, c, [0.05, 0.95]).groupBy().agg(
            F.max(F.when(F.col("p") == 0.05, F.col("value"))).alias(f"__{c}_lo"),
            F.max(F.when(F.col("p") == 0.95, F.col("value"))).alias(f"__{c}_hi"),
        )
        bands.append(q)
    for b in bands:
        p = attach_row(p, b)
    breaks = F.lit(False)
    for c in ("price", "ratio"):
        breaks = breaks | F.coalesce((F.col(c) < F.col(f"__{c}_lo")) | (F.col(c) > F.col(f"__{c}_hi")), F.lit(False))
    out = p.where(F.col("price").isNotNull() & ~breaks)
    return materialize(out.drop(*[c for c in out.columns if c.startswith("__")]))


def price_cells(training: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Median price per trait cell; cells with a missing key are dropped."""
    t = training.dropna(subset=list(cell))
    med = exact_quantiles(t, "price", [0.5], list(cell))
    return med.select(*cell, F.col("value").alias("cell_price"), F.col("n").alias("n_parcels"))


def land_price_cells(spark: SparkSession, root: str) -> DataFrame:
    train = training_parcels(parcels_with_area(spark, root), MODEL_2010.train_wave)
    return price_cells(train, MODEL_2010.cell).select(
        "county", "quality", "distance", "usage_a", "tenure", "water_source", "topography", "cell_price", "n_parcels"
    )


def fill_prices(
    parcels: DataFrame, training: DataFrame, model: LandModel, report: list | None = None
) -> DataFrame:
    """Price per acre for every parcel of the model's waves, with the step that set it.

    Steps: cell median; forward fill within each fill group in (wave, src_row)
    order, each pass seeing the fills before it (rows with a missing group
    key untouched); then county, district and national medians of the
    training prices. Groups of any size are filled slice by slice.
    """
    cells = price_cells(training, model.cell)
    p = parcels.where(F.col("wave").isin(*model.apply_waves))
    p = p.join(cells.drop("n_parcels"), list(model.cell), "left")
    p = p.withColumn("price", F.col("cell_price")).withColumn(
        "source", F.when(F.col("price").isNotNull(), F.lit("cell"))
    )
    counts = [("cell", F.count_if(F.col("price").isNull()))]
    for i, group in enumerate(model.fill_groups, 1):
        p = forward_fill(materialize(p), "price", group, ["wave", "src_row"])
        new = F.col("source").isNull() & F.col("price").isNotNull()
        p = p.withColumn("source", F.when(new, F.lit(f"fill{i}")).otherwise(F.col("source")))
        counts.append((f"fill{i}", F.count_if(F.col("price").isNull())))
    for level, key in (("county", "county"), ("district", "district_code")):
        med = exact_quantiles(training.where(F.col(key).isNotNull()), "price", [0.5], [key]).select(
            key, F.col("value").alias(f"__{level}")
        )
        p = p.join(med, key, "left")
        p = p.withColumn(
            "source", F.when(F.col("price").isNull() & F.col(f"__{level}").isNotNull(), F.lit(level)).otherwise(F.col("source"))
        ).withColumn("price", F.coalesce("price", f"__{level}")).drop(f"__{level}")
        counts.append((level, F.count_if(F.col("price").isNull())))
    nation = exact_quantiles(training, "price", [0.5]).select(F.col("value").alias("__nation"))
    p = attach_row(p, nation)
    p = p.withColumn(
        "source", F.when(F.col("price").isNull() & F.col("__nation").isNotNull(), F.lit("nation")).otherwise(F.col("source"))
    ).withColumn("price", F.coalesce("price", "__nation")).drop("__nation", "cell_price")
    counts.append(("nation", F.count_if(F.col("price").isNull())))
    if report is not None:
        report.extend(counts)
    return p


def filled_prices(
    spark: SparkSession, root: str, model: LandModel = MODEL_2010, parcels: DataFrame | None = None
) -> DataFrame:
    """Parcels with filled prices; ``parcels`` are the written `parcels_with_area`, if they are there already."""
    if parcels is None:
        parcels = materialize(parcels_with_area(spark, root))
    train = training_parcels(parcels, model.train_wave)
    return fill_prices(parcels, train, model)


def land_price_fill(spark: SparkSession, root: str) -> DataFrame:
    """Imputed price per acre for 2010-2015 parcels, with a report of missing prices per step."""
    parcels = materialize(parcels_with_area(spark, root))
    train = training_parcels(parcels, MODEL_2010.train_wave)
    steps: list = []
    filled = materialize(fill_prices(parcels, train, MODEL_2010, steps))
    # The null counts are taken on the final table: a step's count is the
    # number of parcels whose price was still missing after it.
    order = [name for name, _ in steps]
    src = F.col("source")
    report_cols = []
    for i, name in enumerate(order):
        later = order[i + 1 :]
        still = src.isNull() | src.isin(*later) if later else src.isNull()
        report_cols.append(F.count_if(still).alias(name))
    report = filled.agg(*report_cols)
    write_table(report, f"{run_folder(spark, 'land_price_fill')}/null_report", partition_by=())
    return filled.select("src_row", "hh", "wave", "parcel_id", "price", "source")


def land_values(
    spark: SparkSession, root: str, model: LandModel = MODEL_2010, parcels: DataFrame | None = None
) -> DataFrame:
    """Parcel value = size x price x CPI(wave) / CPI(base wave)."""
    filled = filled_prices(spark, root, model, parcels)
    cpi = F.create_map(*[x for w, c in CPI.items() for x in (F.lit(w), F.lit(c))])
    factor = F.element_at(cpi, F.col("wave")) / F.lit(CPI[model.base_wave])
    return filled.withColumn("value", F.col("size") * F.col("price") * factor)


def land_value_imputation(spark: SparkSession, root: str, parcels: DataFrame | None = None) -> DataFrame:
    """Imputed land value per household and wave (2010-2015); parcel values are written."""
    values = materialize(land_values(spark, root, parcels=parcels))
    write_table(
        values.select("src_row", "hh", "wave", "parcel_id", "size", "price", "source", "value"),
        f"{run_folder(spark, 'land_value_imputation')}/parcel_values",
    )
    return values.groupBy("hh", "wave").agg(
        F.sum("value").alias("land_value_hat"),
        F.count(F.lit(1)).alias("n_parcels"),
        F.count("value").alias("n_valued"),
    )


def pearson(x: F.Column, y: F.Column) -> list[F.Column]:
    """Pearson correlation over pairwise-complete rows; NULL when either side is constant."""
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    denom = F.sqrt(sxx * syy)
    return [F.when(denom > 0, sxy / denom).alias("corr"), F.regr_count(y, x).alias("n_pairs")]


def backtest(rows: DataFrame) -> DataFrame:
    """Correlate imputed with reported price and value over parcels with both."""
    both_p = F.col("price").isNotNull() & F.col("reported_price").isNotNull()
    both_v = F.col("imputed_value").isNotNull() & F.col("sell_value").isNotNull()
    price = rows.agg(
        F.lit("price").alias("measure"),
        *pearson(F.col("price"), F.col("reported_price")),
        F.avg(F.when(both_p, F.col("price"))).alias("mean_imputed"),
        F.avg(F.when(both_p, F.col("reported_price"))).alias("mean_reported"),
    )
    value = rows.agg(
        F.lit("value").alias("measure"),
        *pearson(F.col("imputed_value"), F.col("sell_value")),
        F.avg(F.when(both_v, F.col("imputed_value"))).alias("mean_imputed"),
        F.avg(F.when(both_v, F.col("sell_value"))).alias("mean_reported"),
    )
    return price.unionByName(value).withColumn("n_pairs", F.col("n_pairs").cast("long"))


def land_value_backtest(spark: SparkSession, root: str) -> DataFrame:
    filled = filled_prices(spark, root).where(
        (F.col("wave") == 2010) & (F.col("sell_value") > 0) & (F.col("size") > 0)
    )
    rows = filled.select(
        "price",
        (F.col("sell_value") / F.col("size")).alias("reported_price"),
        (F.col("size") * F.col("price")).alias("imputed_value"),
        "sell_value",
    )
    return backtest(rows)


# ---------------------------------------------------------------- regressions
def trait_levels(training: DataFrame, traits: Sequence[str]) -> dict[str, list[int]]:
    """Observed codes of each trait (questionnaire codes: a small bounded set)."""
    long = training.select(F.explode(F.array(*[F.struct(F.lit(t).alias("t"), F.col(t).cast("int").alias("v")) for t in traits])).alias("e"))
    rows = long.where(F.col("e.v").isNotNull()).select("e.t", "e.v").distinct().collect()
    levels: dict[str, list[int]] = {t: [] for t in traits}
    for r in rows:
        levels[r["t"]].append(int(r["v"]))
    return {t: sorted(v) for t, v in levels.items()}


def indicator_design(rows: DataFrame, levels: dict[str, list[int]]) -> tuple[DataFrame, list[str], list[str]]:
    """0/1 columns for every level but the smallest (the base) of each trait."""
    cols, names = [], []
    exprs = {}
    for t, lv in levels.items():
        for v in lv[1:]:
            c = f"__d_{t}_{v}"
            exprs[c] = (F.col(t) == v).cast("double")
            cols.append(c)
            names.append(f"{t}={v}")
    return rows.withColumns(exprs), cols, names


def categorical_fit(training: DataFrame, traits: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    data = training.dropna(subset=["price", *traits]).withColumn("__y", log_positive("price"))
    levels = trait_levels(data, traits)
    design, cols, names = indicator_design(data, levels)
    return ols(design, "__y", cols, by=by, cov="hc1", drop_dependent=True, term_names=names)


def land_price_regression(spark: SparkSession, root: str) -> DataFrame:
    """Log price per acre on trait indicators, HC1 errors; dependent levels left out."""
    train = training_parcels(materialize(parcels_with_area(spark, root)), MODEL_2010.train_wave)
    fit = categorical_fit(train, TRAITS)
    kept = fit.where(F.col("coef").isNotNull())
    k = kept.groupBy().agg(F.count(F.lit(1)).alias("__k"))
    out = attach_row(kept, k)
    adj = 1 - (1 - F.col("r2")) * (F.col("nobs") - 1) / (F.col("nobs") - F.col("__k"))
    return out.select("term", "coef", "se", F.col("nobs").cast("long"), "r2", adj.alias("adj_r2"))


# Specifications: quality and usage always; every subset of the other five.
SPEC_BASE = ("quality", "usage_a")
SPEC_OPTIONAL = ("distance", "tenure", "water_source", "topography", "certificate")


def specifications() -> list[tuple[str, ...]]:
    specs = []
    for r in range(len(SPEC_OPTIONAL) + 1):
        for combo in combinations(SPEC_OPTIONAL, r):
            specs.append(SPEC_BASE + combo)
    return specs


def land_price_spec_search(spark: SparkSession, root: str) -> DataFrame:
    """Fit all 32 trait specifications for 2009 and 2010 in one grouped fit and rank them.

    Rows are stacked once per specification with the indicators of traits
    outside it set to zero; those all-zero columns are dropped as dependent,
    so each (wave, spec) group fits exactly its own traits. A parcel takes part in
    every specification whose own traits it has.
    """
    parcels = materialize(parcels_with_area(spark, root))
    train = training_parcels(parcels, 2009).unionByName(training_parcels(parcels, 2010))
    data = materialize(train.dropna(subset=["price"]).withColumn("__y", log_positive("price")))
    levels = trait_levels(data, TRAITS)
    specs = specifications()
    tags = F.array(*[F.struct(F.lit(i).alias("id"), F.lit("+".join(s)).alias("name")) for i, s in enumerate(specs)])
    stacked = data.withColumn("__s", F.explode(tags)).withColumns(
        {"spec_id": F.col("__s.id"), "spec": F.col("__s.name")}
    )
    exprs, cols, names = {}, [], []
    for t, lv in levels.items():
        member = F.array_contains(F.split(F.col("spec"), r"\+"), t)
        stacked = stacked.where(~member | F.col(t).isNotNull())
        for v in lv[1:]:
            c = f"__d_{t}_{v}"
            exprs[c] = F.when(member, (F.col(t) == v).cast("double")).otherwise(F.lit(0.0))
            cols.append(c)
            names.append(f"{t}={v}")
    design = stacked.withColumns(exprs)
    fit = ols(design, "__y", cols, by=["wave", "spec_id", "spec"], cov="hc1", drop_dependent=True, term_names=names)
    kept = fit.where(F.col("coef").isNotNull())
    summary = kept.groupBy("wave", "spec_id", "spec").agg(
        F.count(F.lit(1)).alias("k"), F.max("nobs").alias("nobs"), F.max("r2").alias("r2")
    )
    adj = 1 - (1 - F.col("r2")) * (F.col("nobs") - 1) / (F.col("nobs") - F.col("k"))
    summary = summary.withColumn("adj_r2", adj)
    rank = F.row_number().over(Window.partitionBy("wave").orderBy(F.col("adj_r2").desc_nulls_last(), "spec_id"))
    return summary.select("wave", "spec", "k", F.col("nobs").cast("long"), "r2", "adj_r2", rank.alias("rank"))


def land_value_2009_model(spark: SparkSession, root: str) -> DataFrame:
    """2009 parcels priced by the 2009 model and, as a test, by the 2010 model's cells."""
    parcels = materialize(parcels_with_area(spark, root))
    own = fill_prices(parcels, training_parcels(parcels, 2009), MODEL_2009)
    cross_model = LandModel(
        train_wave=2010,
        cell=MODEL_2010.cell,
        fill_groups=MODEL_2010.fill_groups,
        apply_waves=(2009,),
        base_wave=2010,
    )
    cross = fill_prices(parcels, training_parcels(parcels, 2010), cross_model).select(
        "src_row", F.col("price").alias("price_2010_model")
    )
    out = own.join(cross, "src_row", "left")
    return out.select(
        "src_row",
        "hh",
        "wave",
        "parcel_id",
        "size",
        "sell_value",
        "price",
        "source",
        (F.col("size") * F.col("price")).alias("land_value"),
        "price_2010_model",
        (F.col("size") * F.col("price_2010_model")).alias("land_value_2010_model"),
    )


#: Parcel traits whose premiums are estimated, by wave.
PREMIUM_TRAITS = {
    2009: ("quality", "usage_b", "tenure", "topography", "certificate"),
    2010: ("quality", "distance", "tenure", "water_source", "topography", "usage_a", "certificate"),
}


def land_trait_premiums(spark: SparkSession, root: str) -> DataFrame:
    """What each parcel trait adds to the price per acre among parcels of the same county and district."""
    parcels, rows = materialize(parcels_with_area(spark, root)), []
    for wave, traits in PREMIUM_TRAITS.items():
        fit = absorbed_ols(training_parcels(parcels, wave), "price", traits, ["district_code", "county"])
        rows += [(wave, *term, fit.nobs, fit.groups, fit.r2, fit.adj_r2) for term in fit.terms]
    return spark.createDataFrame(
        rows, "wave int, term string, coef double, se double, nobs long, n_places long, r2 double, adj_r2 double"
    )
