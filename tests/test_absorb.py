"""Absorbed fits equal a fit with every indicator as a column."""

from __future__ import annotations

import random

import numpy as np
import pytest

from amaka.operators.absorb import absorbed_ols

SCHEMA = "y double, a int, b int, c int, place string"


def full_fit(rows):
    """Coefficients, HC1 errors, r2 and adjusted r2 with all indicators, by pseudo-inverse."""
    names = [(k, v) for k in (1, 2, 3) for v in sorted({r[k] for r in rows})[1:]]
    places = sorted({r[4] for r in rows})
    x = np.array([[float(r[k] == v) for k, v in names] + [float(r[4] == p) for p in places] for r in rows])
    y = np.array([r[0] for r in rows])
    inverse, rank = np.linalg.pinv(x.T @ x), np.linalg.matrix_rank(x)
    coefs = inverse @ x.T @ y
    left = y - x @ coefs
    covariance = inverse @ (x.T * left**2) @ x @ inverse * len(y) / (len(y) - rank)
    sure = [np.linalg.matrix_rank(np.vstack([x, np.eye(x.shape[1])[k]])) == rank for k in range(len(names))]
    r2 = 1 - (left @ left) / ((y - y.mean()) @ (y - y.mean()))
    terms = {f"{'abc'[k - 1]}={v}": (coefs[i], covariance[i, i] ** 0.5) if sure[i] else (None, None) for i, (k, v) in enumerate(names)}
    return terms, r2, 1 - (1 - r2) * (len(y) - 1) / (len(y) - rank)


def test_fit_equals_all_indicators(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(600):
        a, place = rng.randint(1, 4), rng.choice(["hot"] * 5 + ["p", "q", "r"])
        c = 2 if a == 3 else 1  # the same as a=3, so neither is determined
        rows.append((1000.0 + 30 * a + rng.gauss(0, 20 * a) + len(place) * 50, a, rng.randint(5, 8), c, place))
    frame = spark.createDataFrame([*rows, (1.0, None, 5, 1, "p"), (None, 1, 5, 1, "p"), (9.0, 1, 5, 1, None)], SCHEMA)
    fit = absorbed_ols(frame.repartition(6), "y", ["a", "b", "c"], ["place"])
    terms, r2, adjusted = full_fit(rows)
    assert (fit.nobs, fit.groups) == (600, 4) and [t.term for t in fit.terms] == list(terms)
    for term in fit.terms:
        assert (term.coef, term.se) == (pytest.approx(terms[term.term], rel=1e-6) if terms[term.term][0] is not None else (None, None))
    assert (fit.r2, fit.adj_r2) == pytest.approx((r2, adjusted), rel=1e-8)


def test_too_few_rows(spark):
    frame = spark.createDataFrame([(1.0, 1, 1, 1, "p"), (3.0, 2, 1, 1, "p")], SCHEMA)
    fit = absorbed_ols(frame, "y", ["a", "b"], ["place"])
    assert fit.terms == [("a=2", pytest.approx(2.0), None)] and fit.adj_r2 is None
    assert absorbed_ols(frame.limit(0), "y", ["a"], ["place"]).terms == []
