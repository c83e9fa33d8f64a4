"""Running results over ordered groups of any size.

A window function sorts a whole group in one task. Here the rows are first cut into
slices that follow each other in the wanted order, however large their group is. Each
slice is scanned by itself, and what it hands on to the next ones is one summary row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amaka.session import materialize


def slice_count(spark: SparkSession) -> int:
    """As many slices as the session has shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_numbers(df: DataFrame, order: Sequence, name: str = "number") -> DataFrame:
    """``df`` with each row's place, from 1, in the order of all its rows.

    Rows that are equal in ``order`` get different numbers, in no stated order.
    """
    spark = df.sparkSession
    cut = df.repartitionByRange(slice_count(spark), *order).sortWithinPartitions(*order)
    cut = materialize(cut.withColumn("_place", F.monotonically_increasing_id()))  # slice, then place in it
    slice_ = F.shiftright("_place", 33)
    sizes = cut.groupBy(slice_.alias("_slice")).agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_slice")) - F.col("_rows")  # one row per slice
    sizes = sizes.select("_slice", before.alias("_before"))
    place = F.col("_place").bitwiseAND((1 << 33) - 1)
    return (
        cut.withColumn("_slice", slice_)
        .join(F.broadcast(sizes), "_slice")
        .withColumn(name, F.col("_before") + place + 1)
        .drop("_slice", "_place", "_before")
    )


def _scan(
    df: DataFrame, by: Sequence[str], order: Sequence[str], name: str, in_slice: Column, of_slice: Column,
    of_earlier: Callable[[str], Column], joined: Callable[[Column, Column], Column],
) -> DataFrame:
    """Scan slices by themselves, then join what earlier slices of the same group hand on."""
    cut = df.repartitionByRange(slice_count(df.sparkSession), *by, *order)
    cut = materialize(cut.withColumn("_slice", F.spark_partition_id()))
    so_far = Window.partitionBy("_slice", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    handed = cut.groupBy("_slice", *by).agg(of_slice.alias("_end")).withColumn("_handed", of_earlier("_end").over(earlier))
    # only the first group of a slice can have begun before it: at most one row per slice
    handed = handed.filter("_handed IS NOT NULL").select(
        F.col("_slice").alias("_to"), *[F.col(k).alias(f"_by{i}") for i, k in enumerate(by)], "_handed"
    )
    same = [F.col("_slice") == F.col("_to"), *[F.col(k).eqNullSafe(F.col(f"_by{i}")) for i, k in enumerate(by)]]
    return (
        cut.withColumn(name, in_slice.over(so_far))
        .join(F.broadcast(handed), reduce(Column.__and__, same), "left")
        .withColumn(name, joined(F.col(name), F.col("_handed")))
        .drop("_slice", *handed.columns)
    )


def running_total(df: DataFrame, value: str, by: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """``df`` with the sum of ``value`` up to and with each row of its group.

    ``order`` must tell a group's rows apart. A null key is a group of its own.
    """
    return _scan(
        df, by, order, name, F.sum(value), F.sum(value), F.sum, lambda here, earlier: here + F.coalesce(earlier, F.lit(0))
    )


def forward_fill(df: DataFrame, value: str, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Fill missing ``value`` with the last one before it in its group.

    ``order`` must tell a group's rows apart. Rows with a missing key are in no
    group: they stay as they are and take no part in the shuffle.
    """
    keyed = reduce(Column.__and__, [F.col(k).isNotNull() for k in by])
    known = F.col(value).isNotNull()
    filled = _scan(
        df.filter(keyed), by, order, "_filled", F.last(value, ignorenulls=True),
        F.max_by(F.when(known, F.col(value)), F.when(known, F.struct(*order))),
        lambda end: F.last(end, ignorenulls=True), F.coalesce,
    )
    return filled.withColumn(value, F.col("_filled")).select(*df.columns).unionByName(df.filter(~keyed))
