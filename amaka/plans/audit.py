"""Whether the survey sections fit together, to be run before any analysis.

Each check looks at every row or key that it concerns. The keys of what fails are
written, so that they can be looked up in the questionnaires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amaka.session import run_folder
from amaka.sources.tables import read_table

COVER = ["hh", "wave"]
PARCEL = [*COVER, "parcel_id"]
PLOT = [*COVER, "season", "parcel_id", "plot_id"]

#: Sections whose rows belong to a household of the cover.
SECTIONS = ("members", "diary", "enterprises", "other_income", "parcels", "plots", "crop_lines", "livestock", "assets", "farm_tools")

#: What a harvest is used for; no use can exceed the harvest.
USES = ("sold_qty", "gift_qty", "cons_qty", "food_prod_qty", "animal_qty", "seeds_qty", "stored_qty")


def outcome(rows: DataFrame, check: str, keys: list[str], failed: Column) -> DataFrame:
    """(wave, check, key, failed) of what a check looks at; ``key`` is null where all is well."""
    failed = F.coalesce(failed, F.lit(False))
    key = F.when(failed, F.to_json(F.struct(*keys)))
    return rows.select("wave", F.lit(check).alias("check"), key.alias("key"), failed.alias("failed"))


def without_match(rows: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with whether ``others`` lacks their keys; a null key has no match."""
    known = others.select(*keys).distinct().withColumn("_known", F.lit(True))
    return rows.join(known, keys, "left").withColumn("lost", F.col("_known").isNull()).drop("_known")


def checks(tables: dict[str, DataFrame]) -> DataFrame:
    """The outcome of all checks for every row or key, from the sections by name."""
    cover = tables["households"].groupBy(*COVER).agg(F.count("*").alias("copies"))
    heads = tables["members"].groupBy(*COVER).agg(F.count_if(F.col("hh_member") == 1).alias("heads"))
    lines = tables["crop_lines"]
    shares = lines.groupBy(*PLOT).agg(F.sum(F.coalesce("weightcrop", F.lit(100))).alias("share"))
    found = [
        outcome(cover, "repeated_cover", COVER, F.col("copies") > 1),
        outcome(without_match(cover, tables["members"], COVER), "no_members", COVER, F.col("lost")),
        outcome(heads, "no_head", COVER, F.col("heads") == 0),
        outcome(heads, "several_heads", COVER, F.col("heads") > 1),
        outcome(without_match(tables["plots"], tables["parcels"], PARCEL), "parcel", PLOT, F.col("lost")),
        outcome(without_match(lines, tables["plots"], PLOT), "plot", ["src_row", *PLOT], F.col("lost")),
        outcome(shares, "shares", PLOT, F.col("share") > 100),
        outcome(lines, "uses", ["src_row", *PLOT], F.greatest(*USES) > F.col("harvest_qty")),
    ]
    for name in SECTIONS:
        rows = tables[name]
        if name == "diary":  # lines that arrived twice are one line
            rows = rows.select("src_row", *COVER).distinct()
        keys = [c for c in ("src_row", *COVER) if c in rows.columns]
        found.append(outcome(without_match(rows.select(*keys), cover, COVER), f"cover:{name}", keys, F.col("lost")))
    every = found[0]
    for one in found[1:]:
        every = every.unionByName(one)
    return every


def survey_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many rows or keys each check looked at and how many failed, per wave.

    The folder ``survey-audit`` of the run lists every failing key with its check; its rows
    without a key count what passed.
    """
    every = checks({name: read_table(spark, root, name) for name in ("households", *SECTIONS)})
    folder = run_folder(spark, "survey-audit")
    every.groupBy("wave", "check", "key").agg(F.count("*").alias("n"), F.count_if("failed").alias("n_failed")).write.parquet(folder)
    found = spark.read.parquet(folder)
    return found.groupBy("wave", "check").agg(F.sum("n").alias("n_checked"), F.sum("n_failed").alias("n_failed"))
