"""Describe tables and quintile mobility on rows built here."""

from __future__ import annotations

from amaka.operators.order_stats import quantile_bins
from amaka.plans.panel import mobility
from amaka.plans.reports import describe


def test_describe_has_a_row_for_a_column_without_values(spark):
    df = spark.createDataFrame([(2009, 1.0, None), (2009, 3.0, None)], "wave int, a double, b double")
    got = {r["column"]: r for r in describe(df, ["a", "b"], ["wave"], {"p50": 0.5}).collect()}
    assert (got["a"]["count"], got["a"]["mean"], got["a"]["p50"]) == (2, 2.0, 2.0)
    assert (got["b"]["count"], got["b"]["mean"], got["b"]["p50"]) == (0, None, None)


def test_mobility_pairs_neighbouring_waves_only(spark):
    rows = [(h, w, float(h)) for h in range(1, 6) for w in (2009, 2010)] + [(1, 2013, 9.0), (2, 2013, 9.0)]
    table = spark.createDataFrame(rows, "panel_id long, wave int, ctotal double")
    ranked = quantile_bins(table, "ctotal", 5, ["wave"], out="quintile")
    assert {(r.panel_id, r.quintile) for r in ranked.where("wave = 2009").collect()} == {(h, h - 1) for h in range(1, 6)}
    moves = mobility(ranked).collect()  # nobody has a row in 2011, so 2013 has no pair
    assert {(r.wave_from, r.wave_to, r.quintile_from, r.quintile_to, r.n_households, r.share) for r in moves} == {
        (2009, 2010, q, q, 1, 1.0) for q in range(5)
    }
