"""How consumption answers to the bad events that households report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amaka.plans.panel import difference, panel_logs
from amaka.session import materialize
from amaka.sources.exports import harmonize_wave_schemas


def shock_gaps(changes: DataFrame, shocks: DataFrame) -> DataFrame:
    """Mean change of log consumption after each kind of shock, less that of unaffected neighbours.

    ``changes`` has hh, wave, region and d_lnc; ``shocks`` has hh, wave and
    kind, which may be null and repeat. Neighbours are the households of the
    same wave and region that reported nothing at all. A household that was hit
    by two kinds counts in both.
    """
    kinds = shocks.where("hh IS NOT NULL").groupBy("hh", "wave").agg(F.collect_set("kind").alias("kinds"))
    rows = changes.where("d_lnc IS NOT NULL AND region IS NOT NULL").join(kinds, ["hh", "wave"], "left")
    rows = materialize(rows.select("wave", "region", "d_lnc", "kinds"))
    unaffected = rows.where("kinds IS NULL").groupBy("wave", "region").agg(F.avg("d_lnc").alias("usual"))
    hit = rows.withColumn("kind", F.explode("kinds")).join(F.broadcast(unaffected), ["wave", "region"])
    gap = F.col("d_lnc") - F.col("usual")
    return hit.groupBy("kind").agg(
        F.count("*").alias("n_hit"), F.avg(gap).alias("mean_gap"), F.stddev_samp(gap).alias("sd_gap")
    )


def shock_consumption_response(spark: SparkSession, root: str) -> DataFrame:
    """How far consumption falls after each reported shock, against unaffected households."""
    shocks = harmonize_wave_schemas(spark, root).where("section = 'shocks'")
    return shock_gaps(difference(panel_logs(spark, root), "lnc"), shocks)
