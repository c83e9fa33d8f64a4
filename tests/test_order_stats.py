"""Exact percentiles, Gini and quantile bins against direct numpy computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from amaka.operators.order_stats import approx_quantiles, exact_quantiles, gini, quantile_bins, ranked_values, stored_quantiles


def _rows() -> pd.DataFrame:
    rng = np.random.default_rng(7)
    # Group "big" holds most rows; values repeat, and include zeros, negatives and extremes.
    big = np.concatenate([rng.lognormal(8, 2, 3000), np.zeros(200), -rng.lognormal(2, 1, 50), [1e12, 1e-9]])
    big = np.concatenate([big, big[:400]])
    small = np.array([5.0, 5.0, 5.0, 1.0])
    one = np.array([42.0])
    df = pd.DataFrame(
        {"g": ["big"] * len(big) + ["small"] * len(small) + ["one"] * len(one), "v": np.concatenate([big, small, one])}
    )
    extra = pd.DataFrame({"g": ["small", "empty"], "v": [np.nan, np.nan]})
    return pd.concat([df, extra], ignore_index=True)


PS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]


def test_exact_quantiles_match_numpy_linear(spark):
    pdf = _rows()
    got = exact_quantiles(spark.createDataFrame(pdf), "v", PS, ["g"]).toPandas()
    assert "empty" not in set(got["g"])
    for g, part in pdf.dropna().groupby("g"):
        want = np.quantile(part["v"].to_numpy(), PS, method="linear")
        mine = got[got.g == g].sort_values("p")["value"].to_numpy()
        np.testing.assert_allclose(mine, want, rtol=1e-12)
        assert set(got[got.g == g]["n"]) == {len(part)}


def test_stored_quantiles_equal_exact_ones(spark):
    rows = spark.createDataFrame(_rows()).withColumn("k", F.when(F.col("g") != "small", F.length("g")))
    for by in (["g"], ["k"], []):
        both = [{tuple(r) for r in f(rows, "v", PS, by).collect()} for f in (exact_quantiles, stored_quantiles)]
        assert both[0] == both[1] and len(both[0]) == len(PS) * (3 if by == ["g"] else 2 if by else 1)


def _brute_gini(x: np.ndarray) -> float:
    x = np.sort(x)
    if x.min() < 0:
        x = x - x.min()
    n = len(x)
    i = np.arange(1, n + 1)
    return float(((2 * i - n - 1) * x).sum() / (n * x.sum()))


def test_gini_matches_sorted_formula(spark):
    pdf = _rows()
    got = gini(spark.createDataFrame(pdf), "v", ["g"]).toPandas().set_index("g")
    for g, part in pdf.dropna().groupby("g"):
        x = part["v"].to_numpy()
        if x.sum() == 0:
            continue
        assert got.loc[g, "gini"] == pytest.approx(_brute_gini(x), rel=1e-9)


def test_quantile_bins_are_right_closed_and_share_ties(spark):
    pdf = _rows()
    got = quantile_bins(spark.createDataFrame(pdf), "v", 5, ["g"]).toPandas()
    assert got["bin"].isna().sum() == pdf["v"].isna().sum()
    for g, part in got.dropna(subset=["v"]).groupby("g"):
        x = part["v"].to_numpy()
        edges = np.quantile(x, [0.2, 0.4, 0.6, 0.8], method="linear")
        want = np.searchsorted(edges, x, side="left")
        np.testing.assert_array_equal(part["bin"].to_numpy(int), want)


def test_approx_quantiles_stay_within_rank_error(spark):
    pdf = _rows()
    got = approx_quantiles(spark.createDataFrame(pdf), "v", [0.25, 0.5, 0.75], ["g"]).toPandas()
    x = np.sort(pdf[pdf.g == "big"]["v"].to_numpy())
    for _, r in got[got.g == "big"].iterrows():
        rank = np.searchsorted(x, r["value"], side="right") / len(x)
        assert abs(rank - r["p"]) <= 0.01


def test_values_are_shuffled_once_for_ranks_and_once_for_slices(spark):
    """Totals and offsets meet the values of a slice where they are; missing keys are groups of their own."""
    rows = [(None, float(x)) for x in range(5)] + [("a", 1.0), ("a", 3.0)]
    df = spark.createDataFrame(rows, "k string, x double")
    ranked = ranked_values(df, "x", ["k"])
    assert {(r.k, r.x): (r.below, r.n) for r in ranked.collect()} == {(None, x): (x, 5) for x in range(5)} | {("a", 1.0): (0, 2), ("a", 3.0): (1, 2)}
    join = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert "<=>" not in join and "coalesce(k" not in join
