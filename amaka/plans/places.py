"""Right spellings proposed for subcounties that the area lookup doesn't know."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amaka.functions.columns import normalise_name
from amaka.plans.cleaning import area_lookup
from amaka.sources.tables import read_table

#: Characters that may be wrong in a name.
FARTHEST = 2


def spelling_proposals(households: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per unknown (district_code, subcounty) with the nearest known name of its district.

    Names are compared without regard to case, by the fewest characters to insert, delete
    or replace. There is no proposal (null) if no name is near or two are equally near. Known
    names never appear, so no two of them can be merged. Each distinct name meets
    only the names of its own district in the lookup, however many households bear it.
    """
    place = ["district_code", "subcounty"]
    known = area_lookup(areas).where("subcounty_clean <> ''")
    known = known.select("district_code", F.col("subcounty_clean").alias("proposal"), F.col("area_county").alias("county"))
    names = households.groupBy("district_code", normalise_name("subcounty").alias("subcounty")).agg(F.count("*").alias("n_rows"))
    names = names.where("subcounty IS NOT NULL").join(known.withColumnRenamed("proposal", "subcounty"), place, "left_anti")

    distance = F.levenshtein(F.lower("subcounty"), F.lower("proposal"), FARTHEST)
    near = names.select(*place).join(known, "district_code").withColumn("distance", distance).where("distance >= 0")
    best = near.groupBy(*place, "distance").agg(F.count("*").alias("n"), F.min("proposal").alias("proposal"), F.min("county").alias("county"))
    best = best.groupBy(*place).agg(F.min_by(F.struct("n", "proposal", "distance", "county"), "distance").alias("best")).where("best.n = 1")
    return names.join(best, place, "left").select(*place, "n_rows", "best.proposal", "best.distance", "best.county")


def place_name_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Proposed subcounty and county for every misspelt subcounty name of the cover."""
    return spelling_proposals(read_table(spark, root, "households"), read_table(spark, root, "areas"))
