"""Audit of survey sections that were made up with one fault of each kind."""

from __future__ import annotations

from pyspark.sql import functions as F

from amaka.plans import audit


def test_checks(spark):
    w = 2010
    own = "src_row long, hh string, wave int"
    line = f"{own}, season int, parcel_id int, plot_id int, weightcrop double, harvest_qty double, " + ", ".join(f"{u} double" for u in audit.USES)
    none = [None] * 5
    tables = {name: spark.createDataFrame([], own) for name in audit.SECTIONS}
    tables |= {
        "households": spark.createDataFrame([(1, "a", w), (2, "a", w), (3, "b", w), (4, "c", w), (5, "a", 2011)], own),
        "members": spark.createDataFrame(
            [(1, "a", w, 1), (2, "a", w, 1), (3, "b", w, 2), (4, "b", w, None), (5, "lost", w, 1), (6, None, w, 1)], f"{own}, hh_member int"
        ),
        # line 1 came twice
        "diary": spark.createDataFrame([(1, "x", w), (1, "x", w), (2, "a", w), (3, "a", 2011)], own),
        "parcels": spark.createDataFrame([(1, "a", w, 1)], f"{own}, parcel_id int"),
        "plots": spark.createDataFrame(
            [(1, "a", w, 1, 1, 1), (2, "a", w, 1, 2, 1), (3, "a", w, 1, None, 1)], f"{own}, season int, parcel_id int, plot_id int"
        ),
        "crop_lines": spark.createDataFrame(
            [
                (1, "a", w, 1, 1, 1, 60.0, 5.0, 5.0, 1.0, *none),
                (2, "a", w, 1, 1, 1, 50.0, 5.0, 6.0, None, *none),
                (3, "a", w, 2, 1, 1, None, None, 6.0, None, *none),
                (4, "a", w, 1, 2, 1, 100.0, 5.0, None, None, *none),
            ],
            line,
        ),
    }
    every = audit.checks(tables)
    found = every.groupBy("wave", "check").agg(F.count("*").alias("n"), F.count_if("failed").alias("bad")).collect()
    assert {(r.wave, r.check): (r.n, r.bad) for r in found} == {
        (w, "repeated_cover"): (3, 1), (2011, "repeated_cover"): (1, 0),
        (w, "no_members"): (3, 1), (2011, "no_members"): (1, 1),
        (w, "no_head"): (4, 1), (w, "several_heads"): (4, 1),
        (w, "cover:members"): (6, 2), (w, "cover:diary"): (2, 1), (2011, "cover:diary"): (1, 0),
        (w, "cover:parcels"): (1, 0), (w, "cover:plots"): (3, 0), (w, "cover:crop_lines"): (4, 0),
        (w, "parcel"): (3, 2), (w, "plot"): (4, 1), (w, "shares"): (3, 1), (w, "uses"): (4, 1),
    }
    assert [r.key for r in every.where("check = 'uses' AND key IS NOT NULL").collect()] == [
        '{"src_row":2,"hh":"a","wave":2010,"season":1,"parcel_id":1,"plot_id":1}'
    ]
    assert every.where("failed <> (key IS NOT NULL)").count() == 0
