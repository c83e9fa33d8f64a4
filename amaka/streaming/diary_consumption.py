"""Household consumption kept current while diary lines arrive as a stream.

Diary files land in a folder and are read with Structured Streaming. Each
micro-batch, inside ``foreachBatch``:

1. validates and canonicalises its lines (invalid ones go to a quarantine
   folder) and drops every ``src_row`` already stored by an earlier batch,
   so a re-sent copy counts once however late it arrives;
2. appends the new lines to the line store (partitioned by wave);
3. writes what the new lines add to the consumption of the household-waves that
   they touch. No stored line is read again for that.

Every write of batch N goes to folders named ``batch_id=N`` and overwrites
them, and lookups of earlier lines read only ``batch_id < N``. A batch that is
replayed after a stop (the streaming checkpoint records which batches
committed) therefore rewrites the same files and never double-counts. The
current table merges the changes of each (hh, wave): an upsert by key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amaka.plans.accounts import KEY, consumption_from_lines
from amaka.plans.cleaning import canonical_diary_lines, dedupe_copies, diary_reason

OUTPUT_COLUMNS = ["hh", "wave", "cfood", "cnodur", "cdur", "ctotal", "last_captured"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def household_rows(lines: DataFrame) -> DataFrame:
    """Consumption and latest capture time per (hh, wave) from canonical lines."""
    return consumption_from_lines(lines, last_captured=F.max("captured_at")).select(*OUTPUT_COLUMNS)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: str) -> None:
    """Fold one micro-batch of raw diary lines into the line store and the changes of households."""
    lines_path = f"{store}/lines"
    checked = batch.withColumn("reason", diary_reason())
    invalid = dedupe_copies(checked.where(F.col("reason").isNotNull()))
    invalid.write.mode("overwrite").parquet(f"{store}/quarantine/batch_id={batch_id}")
    # Dealt out first, so that lines meet their copies and the stored src_row in one shuffle.
    valid = checked.where(F.col("reason").isNull()).repartition("src_row")
    fresh = canonical_diary_lines(dedupe_copies(valid))
    # An explicit schema: a batch with no new lines writes no files to infer one from.
    schema = T.StructType([*fresh.schema.fields, T.StructField("batch_id", T.IntegerType())])
    if _exists(spark, lines_path):
        seen = spark.read.schema(schema).parquet(lines_path).where(F.col("batch_id") < batch_id)
        fresh = fresh.join(seen.select("src_row"), "src_row", "left_anti")
    fresh.write.mode("overwrite").partitionBy("wave").parquet(f"{lines_path}/batch_id={batch_id}")
    added = spark.read.schema(schema).parquet(lines_path).where(F.col("batch_id") == batch_id)
    household_rows(added).write.mode("overwrite").parquet(f"{store}/changes/batch_id={batch_id}")


def current_table(spark: SparkSession, store: str) -> DataFrame:
    """Consumption of every (hh, wave): the sums of its changes, and the latest capture time."""
    changes = spark.read.parquet(f"{store}/changes").where(F.col("hh").isNotNull())
    sums = [F.sum(c).alias(c) for c in OUTPUT_COLUMNS if c not in (*KEY, "last_captured")]
    return changes.groupBy(*KEY).agg(*sums, F.max("last_captured").alias("last_captured")).select(*OUTPUT_COLUMNS)


def run_stream(spark: SparkSession, source: str, schema, store: str, files_per_trigger: int = 1) -> DataFrame:
    """Consume every file now in ``source`` (resuming from ``store``'s progress) and return the current table."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: merge_batch(spark, df, bid, store))
        .option("checkpointLocation", os.path.join(store, "_progress"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_table(spark, store)
