"""How well land prices are predicted for parcels that the model hasn't seen.

A parcel that helps to set the price of its own cell makes any model look good.
Here each parcel is priced from the other parcels only, and parcels of 2009 from
the sale values of 2010.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amaka.operators.order_stats import median, median_of_others, middle_values
from amaka.plans.land import MODEL_2010, backtest, parcels_with_area, training_parcels
from amaka.plans.panel import CPI
from amaka.session import materialize

#: Keys on which parcels must agree to price each other, from the closest match to none at all.
LEVELS = (MODEL_2010.cell, *MODEL_2010.fill_groups, ("county",), ("district_code",), ())
KEYS = sorted({key for keys in LEVELS for key in keys})


def by_level(parcels: DataFrame) -> DataFrame:
    """Every parcel once for each level on which it has all keys, as ``level`` and ``key``."""
    groups = [
        F.struct(F.lit(level).alias("level"), F.array(*[F.col(k).cast("string") for k in keys]).cast("array<string>").alias("key"))
        for level, keys in enumerate(LEVELS)
    ]
    whole = F.filter(F.array(*groups), lambda g: ~F.exists(g["key"], lambda k: k.isNull()))
    return parcels.withColumn("_group", F.explode(whole)).select("*", "_group.level", "_group.key").drop("_group")


def estimates(parcels: DataFrame, training: DataFrame, without_own: bool) -> DataFrame:
    """``parcels`` with the median price of the training parcels that match them most closely.

    With ``without_own``, ``parcels`` are the training parcels and none counts for itself.
    ``estimate`` is null for parcels that no other one matches.
    """
    middles = middle_values(by_level(training.select("price", *KEYS)), "price", ["level", "key"])
    parcels = materialize(parcels.withColumn("_row", F.monotonically_increasing_id()))
    found = by_level(parcels).join(middles, ["level", "key"])
    price = median_of_others(F.col("middle"), F.col("price")) if without_own else median(F.col("middle"))
    found = found.select("_row", "level", price.alias("estimate")).where("estimate IS NOT NULL")
    closest = found.groupBy("_row").agg(F.min_by("estimate", "level").alias("estimate"))
    return parcels.join(closest, "_row", "left").drop("_row")


def compare(priced: DataFrame, factor: float = 1.0) -> DataFrame:
    """Correlation and means of estimated and reported prices, and of values."""
    price = F.col("estimate") * factor
    rows = priced.select(
        price.alias("price"), F.col("price").alias("reported_price"), (price * F.col("size")).alias("imputed_value"), "sell_value"
    )
    return backtest(rows).withColumnsRenamed({"n_pairs": "n_parcels", "mean_imputed": "mean_estimate"})


def land_price_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Test land prices out of sample: without each parcel's own report, and on the year before."""
    parcels = materialize(parcels_with_area(spark, root))
    training = training_parcels(parcels, MODEL_2010.train_wave)
    others = compare(estimates(training, training, without_own=True))
    earlier = compare(estimates(training_parcels(parcels, 2009), training, without_own=False), CPI[2009] / CPI[2010])
    both = others.withColumn("test", F.lit("without_own")).unionByName(earlier.withColumn("test", F.lit("2009")))
    return both.select("test", "measure", "corr", "n_parcels", "mean_estimate", "mean_reported")
