"""Canonical survey sections: names normalised, sentinels blanked, copies removed.

Each ``*_rows`` function is DataFrame to DataFrame; the functions named after
a job take ``(spark, root)``, read the raw sections from the survey folder
``root``, and where the job keeps a stage output, write it partitioned by
wave under the session's shared work folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amaka.functions.columns import (
    flag,
    null_if_in,
    period_index as period_expr,
    squish,
    title_case,
)
from amaka.operators.relational import first_by_min
from amaka.session import run_folder
from amaka.sources.tables import read_table, read_written, write_table

# ---------------------------------------------------------------- areas
def area_lookup(areas: DataFrame) -> DataFrame:
    """County by (district_code, normalised subcounty): the alphabetically first
    normalised county when a subcounty name repeats in a district."""
    return areas.groupBy(
        "district_code", title_case(squish("subcounty")).alias("subcounty_clean")
    ).agg(F.min(title_case(squish("county"))).alias("area_county"))


def district_regions(areas: DataFrame) -> DataFrame:
    return areas.groupBy("district_code").agg(F.min("region").alias("area_region"))


# ---------------------------------------------------------------- cover
COVER_COLUMNS = [
    "src_row", "hh", "wave", "hh_old", "region", "urban", "district_code",
    "county_clean", "subcounty_clean", "year", "month", "repeated_id",
]


def cover_rows(households: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per cover row with place names normalised and gaps filled.

    County comes from the areas lookup through (district, subcounty) when the
    cover lacks it (from 2013 on); region from the district when missing.
    ``repeated_id`` flags an (hh, wave) that appears on more than one row.
    Both lookups are fixed-size tables and are broadcast.
    """
    lk = F.broadcast(area_lookup(areas))
    regions = F.broadcast(district_regions(areas))
    h = households.withColumn("subcounty_clean", title_case(squish("subcounty")))
    h = h.join(lk, ["district_code", "subcounty_clean"], "left").join(regions, "district_code", "left")
    dup = F.count(F.lit(1)).over(Window.partitionBy("hh", "wave"))
    return h.select(
        "src_row",
        "hh",
        "wave",
        "hh_old",
        F.coalesce("region", "area_region").alias("region"),
        "urban",
        "district_code",
        F.when(F.col("county").isNotNull(), title_case(squish("county")))
        .otherwise(F.col("area_county"))
        .alias("county_clean"),
        "subcounty_clean",
        "year",
        "month",
        flag(dup > 1).alias("repeated_id"),
    )


def clean_cover(spark: SparkSession, root: str) -> DataFrame:
    """Canonical cover rows, written partitioned by wave, with a no-county report."""
    rows = cover_rows(read_table(spark, root, "households"), read_table(spark, root, "areas"))
    out = run_folder(spark, "clean_cover")
    write_table(rows, f"{out}/table")
    table = read_written(spark, f"{out}/table")
    report = table.groupBy("wave").agg(F.count_if(F.col("county_clean").isNull()).alias("no_county_match"))
    write_table(report, f"{out}/no_county_report", partition_by=())
    return table.select(*COVER_COLUMNS)


def first_cover(households: DataFrame) -> DataFrame:
    """The first cover row (smallest ``src_row``) of each (hh, wave), with ``n_copies``."""
    return first_by_min(households, ["hh", "wave"], "src_row", count_as="n_copies")


def first_cover_row(spark: SparkSession, root: str) -> DataFrame:
    rows = first_cover(read_table(spark, root, "households"))
    return rows.select(
        "src_row", "hh", "wave", "hh_old", "region", "urban", "district_code", "county",
        "subcounty", "parish", "year", "month", "n_copies",
    )


def household_geo(spark: SparkSession, root: str) -> DataFrame:
    """(hh, wave) -> region, district_code, county_clean, urban of the first clean cover row."""
    rows = cover_rows(read_table(spark, root, "households"), read_table(spark, root, "areas"))
    return first_by_min(
        rows.select("hh", "wave", "src_row", "region", "district_code", "county_clean", "urban"),
        ["hh", "wave"],
        "src_row",
    ).drop("src_row")


def county_lookup_first(spark: SparkSession, root: str) -> DataFrame:
    """Attach the county of each cover row's subcounty without fan-out.

    Matching ignores case and white space runs; when the lookup repeats a
    subcounty in a district, the row first by (county, district) wins.
    """
    areas = read_table(spark, root, "areas")
    key = F.lower(squish("subcounty"))
    lk = areas.groupBy("district_code", key.alias("__k")).agg(
        F.min(F.struct("county", "district")).alias("__first"), F.count(F.lit(1)).alias("n_matches")
    )
    h = read_table(spark, root, "households").withColumn("__k", key)
    j = h.join(F.broadcast(lk), ["district_code", "__k"], "left")
    return j.select(
        "src_row",
        "hh",
        "wave",
        "district_code",
        "subcounty",
        F.col("__first.county").alias("lookup_county"),
        F.col("__first.district").alias("lookup_district"),
        F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches"),
    )


def region_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Region dummies with region 1 as base; a missing region gives all zeros."""
    rows = cover_rows(read_table(spark, root, "households"), read_table(spark, root, "areas"))
    return rows.select(
        "src_row", "region", *[flag(F.col("region") == r).alias(f"region{r}") for r in (2, 3, 4)]
    )


# ---------------------------------------------------------------- diary
SECTIONS = ("food", "nondurable", "durable")
DIARY_VALUES = ("purch_home_value", "purch_away_value", "own_value", "gift_value")
DIARY_QTYS = ("purch_home_qty", "purch_away_qty", "own_qty", "gift_qty")
DIARY_COLUMNS = [
    "src_row", "hh", "wave", "section", "item_code", "unit_code",
    "purch_home_qty", "purch_home_value", "purch_away_qty", "purch_away_value",
    "own_qty", "own_value", "gift_qty", "gift_value", "market_price", "farmgate_price",
    "item_other", "captured_at",
]
SENTINEL_VALUE = 99999


def diary_section() -> F.Column:
    """A line's section in lower case, without stray white space."""
    section = F.col("section")
    return F.when(section.isin(*SECTIONS), section).otherwise(F.lower(squish(section)))  # most need no cleaning


def diary_reason() -> F.Column:
    """Why a diary line is invalid, NULL for a valid line."""
    sec = diary_section()
    return (
        F.when(F.col("hh").isNull(), F.lit("missing hh"))
        .when(F.col("wave").isNull(), F.lit("missing wave"))
        .when(sec.isNull() | ~sec.isin(*SECTIONS), F.lit("unknown section"))
    )


def canonical_diary_lines(lines: DataFrame) -> DataFrame:
    """Sentinels blanked on valid, de-duplicated lines (no validity filter here)."""
    cols = {
        "section": diary_section(),
        "market_price": F.when(F.col("market_price") > 0, F.col("market_price")),
        "farmgate_price": F.when(F.col("farmgate_price") > 0, F.col("farmgate_price")),
        "item_other": F.when(squish("item_other") != "", squish("item_other")),
    }
    for c in DIARY_VALUES:
        cols[c] = F.when((F.col(c) != SENTINEL_VALUE) & (F.col(c) >= 0), F.col(c))
    for c in DIARY_QTYS:
        cols[c] = F.when((F.col(c) != SENTINEL_VALUE) & (F.col(c) > 0), F.col(c))
    return lines.withColumns(cols).select(*DIARY_COLUMNS)


def dedupe_copies(lines: DataFrame) -> DataFrame:
    """One row per ``src_row``: re-exported lines are exact copies."""
    return lines.dropDuplicates(["src_row"])


def diary_lines(diary: DataFrame, where: str = "true", columns: Sequence[str] = DIARY_COLUMNS) -> DataFrame:
    """Valid canonical diary lines: copies once, sentinels NULL, invalid lines out.

    ``where`` picks lines and ``columns`` (with src_row) their columns before copies are
    looked for, so that only these are shuffled.
    """
    lines = canonical_diary_lines(diary.where(diary_reason().isNull()))
    return dedupe_copies(lines.where(where).select(*columns))


def clean_diary(spark: SparkSession, root: str) -> DataFrame:
    """Canonical diary lines, written by wave, with a quarantine table and a copy count."""
    raw = read_table(spark, root, "diary")
    d = dedupe_copies(raw).withColumn("reason", diary_reason())
    out = run_folder(spark, "clean_diary")
    write_table(canonical_diary_lines(d.where(F.col("reason").isNull())), f"{out}/table")
    write_table(d.where(F.col("reason").isNotNull()), f"{out}/quarantine", partition_by=())
    copies = raw.agg((F.count(F.lit(1)) - F.count_distinct("src_row")).alias("copies_removed"))
    write_table(copies, f"{out}/copies_report", partition_by=())
    return read_written(spark, f"{out}/table").select(*DIARY_COLUMNS)


# ---------------------------------------------------------------- members
MEMBER_COLUMNS = [
    "src_row", "hh", "wave", "pid", "sex", "hh_member", "age", "writeread", "classeduc",
    "illyes", "illdays", "father_educ", "ethnic",
    "main_period", "main_months", "main_weeks", "main_cash", "main_inkind",
    "second_period", "second_months", "second_weeks", "second_cash", "second_inkind",
]
PERIODS = ("Hour", "Day", "Week", "Month")


def _period(c: str) -> F.Column:
    p = title_case(squish(F.lower(F.col(c))))
    return F.when(F.col(c).isNull(), F.lit(None).cast("string")).when(p.isin(*PERIODS), p).otherwise(F.lit("Other"))


def _yes_no(c: str) -> F.Column:
    """Survey yes/no codes: 1 yes -> 1, 2 no -> 0, anything else NULL."""
    return F.when(F.col(c) == 1, 1).when(F.col(c) == 2, 0).cast("int")


def member_rows(members: DataFrame) -> DataFrame:
    """Person rows with survey sentinels blanked and yes/no recoded to 1/0."""
    yes_no = _yes_no
    cols = {
        "writeread": yes_no("writeread"),
        "illyes": yes_no("illyes"),
        "classeduc": null_if_in("classeduc", [99]),
        "father_educ": null_if_in("father_educ", [98, 99]),
    }
    for job in ("main", "second"):
        cols[f"{job}_months"] = F.when(F.col(f"{job}_months").between(1, 12), F.col(f"{job}_months"))
        cols[f"{job}_weeks"] = F.when(F.col(f"{job}_weeks").between(0, 5), F.col(f"{job}_weeks"))
        cols[f"{job}_cash"] = F.when(F.col(f"{job}_cash") >= 0, F.col(f"{job}_cash"))
        cols[f"{job}_inkind"] = F.when(F.col(f"{job}_inkind") >= 0, F.col(f"{job}_inkind"))
        cols[f"{job}_period"] = _period(f"{job}_period")
    return members.withColumns(cols).select(*MEMBER_COLUMNS)


def clean_members(spark: SparkSession, root: str) -> DataFrame:
    rows = member_rows(read_table(spark, root, "members"))
    out = run_folder(spark, "clean_members")
    write_table(rows, f"{out}/table")
    return read_written(spark, f"{out}/table").select(*MEMBER_COLUMNS)


# ---------------------------------------------------------------- parcels
PARCEL_CODES = (
    "distance", "tenure", "acquired", "usage_a", "usage_b", "quality", "water_source", "topography", "certificate",
)
PARCEL_COLUMNS = [
    "src_row", "hh", "wave", "parcel_id", "size_gps", "size_reported", "sell_value", "rent_1year", "owned",
    *PARCEL_CODES,
]
CODE_SENTINELS = (0, 96, 99)


def parcel_rows(parcels: DataFrame) -> DataFrame:
    """Questionnaire sentinels blanked in parcel traits and sizes (idempotent)."""
    cols = {c: null_if_in(c, CODE_SENTINELS) for c in PARCEL_CODES}
    cols["size_reported"] = F.when(
        (F.col("size_reported") != 99) & (F.col("size_reported") > 0), F.col("size_reported")
    )
    for c in ("size_gps", "sell_value", "rent_1year"):
        cols[c] = F.when(F.col(c) > 0, F.col(c))
    return parcels.withColumns(cols)


def null_parcel_sentinels(spark: SparkSession, root: str) -> DataFrame:
    return parcel_rows(read_table(spark, root, "parcels")).select(*PARCEL_COLUMNS)


def parcel_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing counts of every parcel column per wave (raw input)."""
    parcels = read_table(spark, root, "parcels")
    cols = [c for c in parcels.columns if c != "wave"]
    agg = parcels.groupBy("wave").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    )
    long = agg.unpivot(["wave", "n_rows"], cols, "column", "n_null")
    return long.select(
        "wave",
        F.lower(F.col("column")).alias("column"),
        F.col("n_rows").cast("long"),
        F.col("n_null").cast("long"),
        (F.col("n_null") / F.col("n_rows")).alias("share_null"),
    )


# ---------------------------------------------------------------- plots
def period_index(spark: SparkSession, root: str) -> DataFrame:
    """Half-year index t of every plot season (season 2 of a wave precedes season 1)."""
    plots = read_table(spark, root, "plots")
    return plots.select("src_row", "wave", "season", period_expr("wave", "season").alias("t"))
