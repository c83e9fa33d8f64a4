"""One lasting household id for every plot, so that no plot is lost between waves.

Households change their ids from wave to wave. All pairs of ids that belong together are
links, and ids that are linked, directly or through others, are one household under its earliest id.
Households that are never linked keep their own id, and a later wave renames no
household unless it joins two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amaka.operators.components import lasting_ids
from amaka.session import materialize, run_folder
from amaka.sources.tables import read_table


def household_registry(households: DataFrame, plots: DataFrame) -> DataFrame:
    """(hh, household) of every id that ``households`` or ``plots`` has in any wave.

    The ids of 2013 name the household's earlier id in ``hh_old``, and their
    characters 1 to 6 and 11 to 12 are its id of 2015.
    """
    seen = households.select("hh", "wave").unionByName(plots.select("hh", "wave")).distinct()
    ids = seen.groupBy(F.col("hh").alias("id")).agg(F.min("wave").cast("int").alias("rank"))
    middle = seen.filter("wave = 2013")
    later = middle.select(F.col("hh").alias("a"), F.concat(F.substring("hh", 1, 6), F.substring("hh", 11, 2)).alias("b"))
    later = later.join(seen.filter("wave = 2015").select(F.col("hh").alias("b")), "b", "left_semi")
    earlier = households.filter("wave = 2013 AND trim(hh_old) <> ''").select(F.col("hh").alias("a"), F.col("hh_old").alias("b"))
    return lasting_ids(ids, earlier.unionByName(later)).select(F.col("id").alias("hh"), F.col("lasting").alias("household"))


def plot_histories(spark: SparkSession, root: str) -> DataFrame:
    """Every plot row with its household's lasting id, whether that was linked, and the plot's waves.

    The registry of all ids is written to the folder ``household-registry`` of the run.
    """
    households = read_table(spark, root, "households").select("hh", "hh_old", "wave")
    plots = read_table(spark, root, "plots").select("src_row", "hh", "wave", "season", "parcel_id", "plot_id")
    folder = run_folder(spark, "household-registry")
    household_registry(households, plots).write.parquet(folder)
    registry = spark.read.parquet(folder)

    waves = households.join(registry, "hh").groupBy("household").agg((F.count_distinct("wave") > 1).cast("int").alias("linked"))
    known = materialize(plots.join(registry, "hh", "left"))
    plot = ["household", "parcel_id", "plot_id"]
    seen = known.select(*plot, "wave").distinct().groupBy(*plot).agg(F.count("*").alias("plot_waves"))
    return (
        known.join(seen, plot)
        .join(waves, "household", "left")
        .select("src_row", "hh", "wave", "season", "parcel_id", "plot_id", "household", F.coalesce("linked", F.lit(0)).alias("linked"), "plot_waves")
    )
