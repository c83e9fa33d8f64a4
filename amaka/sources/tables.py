"""Reading survey tables from a folder of Parquet files and writing stage outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SURVEY_SECTIONS = (
    "households",
    "members",
    "diary",
    "enterprises",
    "other_income",
    "parcels",
    "plots",
    "crop_lines",
    "livestock",
    "assets",
)
LOOKUPS = ("units", "areas")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating NaN into NULL so aggregates skip it as missing."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(field.name)
            cols.append(F.when(~F.isnan(c), c).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a survey folder (``<root>/<name>.parquet``), NaN read as NULL."""
    return nan_to_null(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"))


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = ("wave",),
    replace_partitions: bool = True,
    fmt: str = "parquet",
) -> None:
    """Write a stage output, partitioned (by wave by default).

    With ``replace_partitions`` a rerun that carries only some waves replaces
    exactly those wave folders and leaves the others in place (dynamic
    partition overwrite); otherwise rows are appended.
    """
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.save(path)


def read_written(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)
