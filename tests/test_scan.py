"""Running results over sliced groups equal plain windows over whole groups."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from amaka.operators import scan


@pytest.fixture(scope="module")
def rows(spark):
    """One group holds most rows, some keys and values are missing."""
    rng = random.Random(3)
    group = lambda: rng.choice(["big"] * 12 + ["b", "c", None])
    data = [(k, group(), rng.choice([1, 2, None]), rng.choice([None, None, rng.randint(-9, 9)])) for k in range(900)]
    return spark.createDataFrame(data, "id long, g string, h int, v long").repartition(5).cache()


def test_row_numbers_follow_the_order_across_slices(rows):
    found = scan.row_numbers(rows, [F.desc("v"), "id"]).collect()
    expected = sorted(found, key=lambda r: (r.v is None, -(r.v or 0), r.id))
    assert [r.number for r in expected] == list(range(1, 901))
    assert scan.row_numbers(rows.limit(0), ["id"]).count() == 0


def test_running_total_equals_a_window(rows):
    whole = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    expected = {r.id: r.t for r in rows.fillna(0, "v").select("id", F.sum("v").over(whole).alias("t")).collect()}
    found = scan.running_total(rows.fillna(0, "v"), "v", ["g"], ["id"], "t").collect()
    assert {r.id: r.t for r in found} == expected and len(found) == 900


def test_forward_fill_equals_a_window_and_skips_missing_keys(rows):
    whole = Window.partitionBy("g", "h").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    keyed = F.col("g").isNotNull() & F.col("h").isNotNull()
    plain = rows.select("id", F.when(keyed, F.last("v", ignorenulls=True).over(whole)).otherwise(F.col("v")).alias("v"))
    found = scan.forward_fill(rows, "v", ["g", "h"], ["id"])
    assert found.columns == rows.columns
    assert {r.id: r.v for r in found.collect()} == {r.id: r.v for r in plain.collect()}


def test_one_group_is_spread_over_slices(spark):
    one = spark.range(4000).selectExpr("id", "1 AS g", "CASE WHEN id % 1000 = 0 THEN id END AS v")
    found = scan.forward_fill(one, "v", ["g"], ["id"])
    assert found.filter("v <> id - id % 1000").count() == 0 and found.filter("v IS NULL").count() == 0
