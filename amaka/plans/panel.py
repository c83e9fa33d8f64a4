"""Household panel: one numeric id across the five waves, balance, movers,
log consumption, differences, peer means and quintiles.

Ids change shape across waves: ten digits up to 2011, ``H00000-04-00`` in
2013 (with the earlier id in ``hh_old``) and ``H0000000`` in 2015. The 2015
id is characters 1-6 and 11-12 of the 2013 id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amaka.functions.columns import WAVES, log_positive
from amaka.operators.order_stats import bin_expr, quantile_bins, ranked_values
from amaka.operators.regression import ols
from amaka.operators.relational import first_by_min, join_keys
from amaka.plans.accounts import annual_wages, household_consumption
from amaka.session import materialize, run_folder
from amaka.sources.tables import read_table, read_written, write_table

EARLY_WAVES = (2009, 2010, 2011)
LINK_FROM, LINK_TO = 2013, 2015
INDEX_COLUMNS = ["panel_id", "wave", "hh", "src_row", "region", "urban", "district_code", "linked"]

# Consumer price index of each wave (2013 = 1) and the exchange rate used to
# express money in 2013 US dollars.
CPI = {2009: 0.709890102, 2010: 0.77845969, 2011: 0.886005638, 2013: 1.0, 2015: 1.099176036}
FX_2013 = 2586.89


def link_key(hh: F.Column) -> F.Column:
    """2015 form of a 2013 id: characters 1-6 followed by 11-12."""
    return F.concat(F.substring(hh, 1, 6), F.substring(hh, 11, 2))


def _digits(c: F.Column) -> F.Column:
    return F.when(c.rlike(r"^[0-9]+$"), c.cast("long"))


def household_links(households: DataFrame) -> DataFrame:
    """One row per 2013 id key that reappears in 2015, with its panel id."""
    h13 = households.where(F.col("wave") == LINK_FROM).withColumn("link_key", link_key(F.col("hh")))
    first13 = h13.groupBy("link_key").agg(
        F.min_by(F.struct("hh", "hh_old"), F.col("src_row")).alias("__first"), F.count(F.lit(1)).alias("n_2013")
    )
    n15 = households.where(F.col("wave") == LINK_TO).groupBy(F.col("hh").alias("link_key")).agg(
        F.count(F.lit(1)).alias("n_2015")
    )
    linked = first13.join(n15, "link_key", "inner")
    old = F.col("__first.hh_old")
    return linked.select(
        "link_key",
        F.col("__first.hh").alias("hh_2013"),
        old.alias("hh_old"),
        F.coalesce(_digits(old), F.substring("link_key", 2, 7).cast("long")).alias("panel_id"),
        F.col("n_2013").cast("long"),
        F.col("n_2015").cast("long"),
    )


def link_household_ids(spark: SparkSession, root: str) -> DataFrame:
    return household_links(read_table(spark, root, "households"))


def raw_panel_rows(households: DataFrame) -> DataFrame:
    """Every cover row with its panel id (unlinked and non-numeric ids dropped)."""
    early = households.where(F.col("wave").isin(*EARLY_WAVES)).withColumn("panel_id", _digits(F.col("hh")))
    late = households.where(F.col("wave").isin(LINK_FROM, LINK_TO))
    key = F.when(F.col("wave") == LINK_FROM, link_key(F.col("hh"))).otherwise(F.col("hh"))
    links = household_links(households).select("link_key", "panel_id")
    late = late.withColumn("link_key", key).join(links, "link_key").drop("link_key")
    return early.unionByName(late).where(F.col("panel_id").isNotNull())


def panel_index_rows(households: DataFrame) -> DataFrame:
    rows = raw_panel_rows(households).select(
        "panel_id", "wave", "hh", "src_row", "region", "urban", "district_code"
    )
    first = first_by_min(rows, ["panel_id", "wave"], "src_row")
    return first.withColumn("linked", F.when(F.col("wave").isin(LINK_FROM, LINK_TO), 1).otherwise(0)).select(
        *INDEX_COLUMNS
    )


def panel_index(spark: SparkSession, root: str) -> DataFrame:
    return panel_index_rows(read_table(spark, root, "households"))


def household_panel_index(spark: SparkSession, root: str) -> DataFrame:
    """The panel index, written partitioned by wave."""
    out = run_folder(spark, "household_panel_index")
    write_table(panel_index(spark, root), f"{out}/table")
    return read_written(spark, f"{out}/table").select(*INDEX_COLUMNS)


def balanced(index: DataFrame, n: int = 5) -> DataFrame:
    """Index rows of the households observed in exactly ``n`` waves."""
    counts = index.groupBy("panel_id").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") == n)
    return index.join(counts.select("panel_id"), "panel_id", "left_semi")


def balanced_panel(spark: SparkSession, root: str) -> DataFrame:
    return balanced(panel_index(spark, root)).select(*INDEX_COLUMNS)


def movers(index: DataFrame) -> DataFrame:
    """Always rural, always urban or migrant, from the mean urban flag."""
    agg = index.groupBy("panel_id").agg(
        F.count(F.lit(1)).alias("n_waves"), F.avg("urban").alias("urban_share")
    )
    s = F.col("urban_share")
    cls = F.when(s == 0, "rural").when(s == 1, "urban").when(s.isNotNull(), "migrant")
    return agg.select("panel_id", F.col("n_waves").cast("long"), "urban_share", cls.alias("mover_class"))


def classify_movers(spark: SparkSession, root: str) -> DataFrame:
    return movers(panel_index(spark, root))


def panel_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Households by number of waves seen, with migrants and repeated raw ids."""
    households = read_table(spark, root, "households")
    index = panel_index_rows(households)
    cls = movers(index)
    repeats = (
        raw_panel_rows(households)
        .groupBy("panel_id", "wave")
        .agg((F.count(F.lit(1)) - 1).alias("__extra"))
        .groupBy("panel_id")
        .agg(F.sum("__extra").alias("__extra"))
    )
    per = cls.join(repeats, "panel_id", "left")
    groups = per.groupBy("n_waves").agg(
        F.count(F.lit(1)).alias("households"),
        F.count_if(F.col("mover_class") == "migrant").alias("migrants"),
        F.coalesce(F.sum("__extra"), F.lit(0)).alias("repeated_rows"),
    )
    total = Window.partitionBy()
    return groups.select(
        "n_waves",
        F.col("households").cast("long"),
        F.col("migrants").cast("long"),
        (F.col("households") / F.sum("households").over(total)).alias("share"),
        F.col("repeated_rows").cast("long"),
    )


# ---------------------------------------------------------------- logs, prices
def shifted_logs(consumption: DataFrame, cols=(("ctotal", "lnc"), ("cfood", "lncfood"))) -> DataFrame:
    """ln(x + |min x|) with the minimum taken per wave; NULL at or below zero."""
    mins = consumption.groupBy("wave").agg(*[F.min(c).alias(f"__min_{c}") for c, _ in cols])
    j = consumption.join(F.broadcast(mins), "wave", "left")  # one row per wave
    return j.select(
        "hh", "wave", *[log_positive(F.col(c) + F.abs(F.col(f"__min_{c}"))).alias(out) for c, out in cols]
    )


def shifted_log(spark: SparkSession, root: str) -> DataFrame:
    return shifted_logs(household_consumption(spark, root))


def cpi_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(w, c) for w, c in CPI.items()], "wave int, cpi double")


def deflate(df: DataFrame, cols, cpi: DataFrame, fx: float = FX_2013) -> DataFrame:
    """Money columns to 2013 prices and dollars: / CPI(wave) / exchange rate."""
    j = df.join(F.broadcast(cpi), "wave", "left")
    return j.withColumns({c: F.col(c) / F.col("cpi") / F.lit(fx) for c in cols}).drop("cpi")


def deflate_to_dollars(spark: SparkSession, root: str) -> DataFrame:
    cols = ["cfood", "cnodur", "cdur", "ctotal"]
    c = household_consumption(spark, root).select("hh", "wave", *cols)
    return deflate(c, cols, cpi_table(spark)).select("hh", "wave", *cols)


# ---------------------------------------------------------------- differences
def difference(rows: DataFrame, col: str, entity: str = "panel_id", time: str = "wave") -> DataFrame:
    """col minus the entity's previous row in time order; gaps are not rescaled."""
    w = Window.partitionBy(entity).orderBy(time)
    return rows.withColumn(f"d_{col}", F.col(col) - F.lag(col).over(w))


def panel_logs(spark: SparkSession, root: str) -> DataFrame:
    index = panel_index(spark, root)
    logs = shifted_log(spark, root)
    return index.join(logs, ["hh", "wave"], "left")


def first_difference(spark: SparkSession, root: str) -> DataFrame:
    return difference(panel_logs(spark, root), "lnc").select("panel_id", "wave", "lnc", "d_lnc")


def cell_means(rows: DataFrame, value: str, cell=("wave", "region")) -> DataFrame:
    """Mean per cell; a cell with no values takes the unweighted mean of cell means."""
    cells = rows.where(F.col("region").isNotNull()).groupBy(*cell).agg(
        F.avg(value).alias("__avg"), F.count(F.lit(1)).alias("n_rows")
    )
    overall = Window.partitionBy()
    return cells.select(
        *cell, F.coalesce(F.col("__avg"), F.avg("__avg").over(overall)).alias("avgc"), F.col("n_rows").cast("long")
    )


def peer_mean(spark: SparkSession, root: str) -> DataFrame:
    return cell_means(panel_logs(spark, root), "lnc")


def consumption_quintile_table(index: DataFrame, consumption: DataFrame, q: int = 5) -> DataFrame:
    rows = index.join(consumption.select("hh", "wave", "ctotal"), ["hh", "wave"], "inner").where(
        F.col("ctotal").isNotNull()
    )
    means = materialize(
        rows.groupBy("panel_id").agg(F.avg("ctotal").alias("mean_c"), F.count(F.lit(1)).alias("n_waves"))
    )
    ranked = ranked_values(means, "mean_c", weight="n_waves")
    bins = ranked.select("mean_c", bin_expr(F.col("below"), F.col("n"), q).alias("quintile"))
    return join_keys(means, bins, ["mean_c"], "inner").select(
        "panel_id", "mean_c", F.col("n_waves").cast("long"), "quintile"
    )


def consumption_quintiles(spark: SparkSession, root: str) -> DataFrame:
    return consumption_quintile_table(panel_index(spark, root), household_consumption(spark, root))


def mobility(rows: DataFrame) -> DataFrame:
    """Moves between quintiles from one survey wave to the next.

    ``rows`` has panel_id, wave and quintile. Households that skipped a wave form no pair
    across the gap.
    """
    following = F.create_map(*[F.lit(w) for pair in zip(WAVES, WAVES[1:], strict=False) for w in pair])
    start = rows.select("panel_id", F.col("wave").alias("wave_from"), F.col("quintile").alias("quintile_from"))
    end = rows.select("panel_id", F.col("wave").alias("wave_to"), F.col("quintile").alias("quintile_to"))
    pairs = start.withColumn("wave_to", F.element_at(following, F.col("wave_from"))).join(end, ["panel_id", "wave_to"])
    moves = pairs.groupBy("wave_from", "wave_to", "quintile_from", "quintile_to").agg(F.count("*").alias("n_households"))
    origin = Window.partitionBy("wave_from", "wave_to", "quintile_from")
    return moves.withColumn("share", F.col("n_households") / F.sum("n_households").over(origin))


def consumption_mobility(spark: SparkSession, root: str) -> DataFrame:
    """How households move between consumption quintiles from one wave to the next."""
    consumption = household_consumption(spark, root).select("hh", "wave", "ctotal").where(F.col("ctotal").isNotNull())
    rows = materialize(panel_index(spark, root).select("panel_id", "hh", "wave").join(consumption, ["hh", "wave"]))
    return mobility(quantile_bins(rows, "ctotal", 5, ["wave"], out="quintile"))


def fixed_effects_wages(spark: SparkSession, root: str) -> DataFrame:
    """Within-household slope of log consumption on log wages, clustered by household."""
    rows = difference(panel_logs(spark, root), "lnc")
    wages = annual_wages(spark, root).select("hh", "wave", log_positive("wage_total").alias("lnw"))
    data = rows.join(wages, ["hh", "wave"], "inner")
    fit = ols(
        data, "lnc", ["lnw"], cov="cluster", entity="panel_id", absorb="panel_id", small_sample=False, intercept=False
    )
    return fit.where(F.col("term") == "lnw").select(
        "coef", "se", F.col("nobs").cast("long"), F.col("n_entities").cast("long").alias("n_households")
    )
