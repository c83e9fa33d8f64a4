"""Merging diary batches: late batches count, and only touched waves are rewritten."""

from __future__ import annotations

from pyspark.sql import functions as F

from amaka.plans.cleaning import clean_diary
from amaka.plans.diary_merge import MERGED_COLUMNS, merge_batches, merges, tables
from amaka.session import run_folder
from amaka.sources.tables import read_table


def rows(df):
    return sorted(tuple(r) for r in df.select(*MERGED_COLUMNS).collect())


def test_late_batch_is_merged_and_rewrites_only_its_waves(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    diary = read_table(spark, root, "diary")
    parts = {1: F.col("wave") <= 2010, 2: F.col("wave") == 2011, 3: F.col("wave") > 2011}
    batches = {k: diary.where(v) for k, v in parts.items()}
    store = run_folder(spark, "late_batch")
    merge_batches(spark, store, [(1, batches[1]), (3, batches[3])])
    merged = merge_batches(spark, store, batches.items())
    assert [(m.batch_id, m.waves) for m in merges(spark, store)][2] == (2, (2011,))
    assert rows(merged) == rows(clean_diary(spark, root))


def test_each_line_is_written_once_by_its_merge_and_once_by_the_table(spark, data_dir):
    """However many batches a wave comes in, its table is written once for all of them."""
    diary = read_table(spark, f"{data_dir}/sf0.001", "diary").where("wave = 2010")
    store = run_folder(spark, "few_writes")
    batches = [(k, diary.where(F.col("src_row") % 4 == k)) for k in range(4)]
    merged = merge_batches(spark, store, batches)
    n = diary.select("src_row").distinct().count()
    assert merged.count() == n
    merges_hold = [spark.read.parquet(m.path(store)).select("src_row").distinct().count() for m in merges(spark, store)]
    assert sum(merges_hold) == n and list(tables(spark, store).values()) == [3]
    newer = diary.where("src_row % 4 = 1").withColumn("own_value", F.lit(7.0))
    changed = merge_batches(spark, store, [(9, newer)])
    assert changed.count() == n and changed.where("own_value = 7").count() >= newer.select("src_row").distinct().count()
