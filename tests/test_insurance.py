"""Insurance tests against direct least squares, and the analysis tables that feed them."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from amaka.plans import analysis


@pytest.fixture(scope="module")
def panel() -> pd.DataFrame:
    """Sixty invented households, of which some skip waves and some move to town."""
    rng = np.random.default_rng(5)
    rows = []
    for hh in range(60):
        for wave in range(2009, 2014):
            if hh % 3 == 0 and rng.random() < 0.3:
                continue
            y = rng.normal(5, 1)
            c = 3 + 0.4 * y + hh / 40 + rng.normal(0, 0.3)
            urban = int(hh % 5 == 0 or (hh % 5 == 1 and wave > 2010))
            rows.append((hh, wave, hh % 2, urban, c, c - 1 + rng.normal(0, 0.1), y, np.exp(c), np.exp(y), rng.random()))
    return pd.DataFrame(rows, columns=["hh", "wave", "region", "urban", "lnc", "lncfood", "lny", "c", "y", "w"])


def quintile(rows: pd.DataFrame, value: str) -> pd.Series:
    means = rows.groupby("hh")[value].transform("mean").round(12)
    below = np.array([(means < m).sum() for m in means])
    return pd.Series(sum((5 * below > (len(rows) - 1) * k).astype(int) for k in range(1, 5)), rows.index)


def within(rows: pd.DataFrame, y: str, xs: list[str]) -> tuple[float, float]:
    """The last coefficient of the fixed-effects fit, and its error clustered by household."""
    rows = rows.dropna(subset=[y, *xs])
    centred = rows[[y, *xs]] - rows.groupby("hh")[[y, *xs]].transform("mean")
    x, target = centred[xs].to_numpy(), centred[y].to_numpy()
    inverse = np.linalg.inv(x.T @ x)
    beta = inverse @ x.T @ target
    scores = pd.DataFrame(x * (target - x @ beta)[:, None]).groupby(rows.hh.to_numpy()).sum().to_numpy()
    return beta[-1], np.sqrt((inverse @ scores.T @ scores @ inverse)[-1, -1])


def test_panels_are_built_once(spark, monkeypatch, tmp_path):
    """A job that stopped after the first table goes on with the second."""
    calls = []

    def job(name, fails=False):
        def run(spark, root):
            calls.append(name)
            if fails:
                raise RuntimeError("stopped")
            return spark.createDataFrame([("h", 2009)], "hh string, wave int")

        return run

    monkeypatch.setattr(analysis, "assemble_wave_table", job("households"))
    monkeypatch.setattr(analysis, "plot_crop_panel", job("plots", fails=True))
    with pytest.raises(RuntimeError):
        analysis.build_panels(spark, "", str(tmp_path))
    monkeypatch.setattr(analysis, "plot_crop_panel", job("plots"))
    panels = analysis.build_panels(spark, "", str(tmp_path))
    assert calls == ["households", "plots", "plots"]
    assert {name: table.count() for name, table in panels.items()} == {"household_panel": 1, "plot_panel": 1}


def test_plot_rows(spark):
    names = "src_row long, hh string, wave int, season int, parcel_id int, plot_id int, region int, crop string, "
    names += "crop_area double, labor_days double, harvest_kg double, input_cost double, seed_cost double, trans_cost double, price double"
    lines = [
        (1, "a", 2009, 1, 1, 1, 1, "Maize", 2.0, 4.0, 10.0, 3.0, None, 1.0, 5.0),
        (2, "a", 2009, 2, 1, 1, 1, "Maize", 0.0, 8.0, 20.0, None, None, None, None),
        (3, "a", 2009, 2, 1, 1, 1, "Fallow", 1.0, 8.0, 20.0, None, None, None, 5.0),
        (4, "unlinked", 2013, 2, 1, 1, 1, "Maize", 1.0, 8.0, 20.0, None, None, None, 5.0),
    ]
    index = spark.createDataFrame([(7, "a", 2009)], "panel_id long, hh string, wave int")
    wage = spark.createDataFrame([(9.0,)], "median_daily_wage double")
    first, second = analysis.plot_crop_rows(spark.createDataFrame(lines, names), index, wage).orderBy("src_row").collect()
    assert (first.panel_id, first.t, first.inputs, first.output, first.output_per_acre) == (7, 2, 4.0, 50.0, 25.0)
    assert (second.t, second.inputs, second.output, second.kg_per_acre) == (1, None, None, None)
    assert first.lnl == pytest.approx(np.log(4 + 4)) and first.median_daily_wage == 9.0


def test_logs_of_many_columns_need_one_pass(spark, tmp_path):
    names = [f"v{i}" for i in range(6)]
    spark.createDataFrame([(2009, *range(6)), (2009, *[-4] * 6), (2010, *[3] * 6)], ["wave", *names]).write.parquet(f"{tmp_path}/rows")
    rows = analysis.shifted(spark.read.parquet(f"{tmp_path}/rows"), {n: f"ln_{n}" for n in names}, ["wave"])
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 2
    assert {(r.v5, r.ln_v5) for r in rows.collect()} == {(5, np.log(9)), (-4, None), (3, np.log(6))}
