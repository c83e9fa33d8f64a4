"""Residual log consumption: zero sum and no correlation with any control."""

from __future__ import annotations

import os

import numpy as np

from amaka.plans.controls import CONTROLS, control_rows, residualize_consumption


def test_residuals_are_orthogonal_to_controls(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    res = residualize_consumption(spark, root).toPandas()
    rows = control_rows(spark, root).toPandas().merge(res, on=["hh", "wave"])
    assert len(rows) == len(res)
    e = rows["resid_lnc"].to_numpy()
    scale = np.abs(rows["lnc"]).sum()
    assert abs(e.sum()) <= 1e-8 * scale
    for c in CONTROLS:
        x = rows[c].to_numpy(float)
        assert abs((x * e).sum()) <= 1e-7 * (np.abs(x).sum() * np.abs(e).max() + 1.0), c
