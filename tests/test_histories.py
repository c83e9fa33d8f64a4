"""Lasting household ids: chains, forks and waves that come later; all ids are made up."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from amaka.operators.components import lasting_ids
from amaka.plans import histories
from amaka.sources.tables import read_table


def test_lasting_ids_equal_a_plain_search(spark):
    rng = random.Random(12)
    ids = [(f"i{k}", rng.choice([2009, 2010, 2013])) for k in range(300)]
    links = [(f"i{k}", f"i{k + 1}") for k in range(40)]  # one long chain
    links += [(f"i{rng.randrange(60, 330)}", f"i{rng.randrange(60, 330)}") for _ in range(150)] + [(None, "i1"), ("i50", "i50")]
    near = {}
    for a, b in links:
        if a and b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    rank, expected = dict(ids), {}
    for start, _ in ids:
        group, todo = {start}, [start]
        while todo:
            new = near.get(todo.pop(), set()) - group
            group |= new
            todo += new
        expected[start] = min((rank[i], i) for i in group if i in rank)[1]
    found = lasting_ids(spark.createDataFrame(ids, "id string, rank int"), spark.createDataFrame(links, "a string, b string"))
    assert {r.id: r.lasting for r in found.collect()} == expected


def test_later_waves_rename_no_household(spark):
    cover = [("1000000001", None, 2009), ("1000000002", None, 2010), ("H00001-04-01", "1000000001", 2013), ("H00001-09-01", " ", 2013)]
    cover += [("H0000101", None, 2015), ("H00002-04-01", "1000000002", 2013), ("H0000999", None, 2015)]
    frame = spark.createDataFrame(cover, "hh string, hh_old string, wave int")
    plots = spark.createDataFrame([("only-plots", 2011), ("H00002-04-01", 2013)], "hh string, wave int")
    registry = lambda last: {r.hh: r.household for r in histories.household_registry(frame.filter(F.col("wave") <= last), plots).collect()}
    before, after = registry(2013), registry(2015)
    assert after["H0000101"] == after["H00001-09-01"] == "1000000001" and after["H0000999"] == "H0000999"
    assert after["only-plots"] == "only-plots" and after["H00002-04-01"] == "1000000002"
    assert {k: v for k, v in after.items() if k in before and before[k] != v} == {"H00001-09-01": "1000000001"}  # joined by 2015


def test_no_plot_is_lost(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    found, plots = histories.plot_histories(spark, root), read_table(spark, root, "plots")
    assert found.count() == plots.count() == found.select("src_row").distinct().count()
    assert found.filter("household IS NULL OR plot_waves < 1 OR plot_waves > 5").isEmpty()
    assert found.filter("linked = 1").count() > 0 and found.filter("plot_waves > 1").count() > 0
