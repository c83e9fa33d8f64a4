"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from amaka.plans import accounts, reports

from sqlcheck import compare, duck

CASES = {
    "wave_consumption": (accounts.wave_consumption, accounts.WAVE_CONSUMPTION_SQL),
    "annual_wages": (accounts.annual_wages, accounts.ANNUAL_WAGES_SQL),
    "household_demographics": (accounts.household_demographics, accounts.HOUSEHOLD_DEMOGRAPHICS_SQL),
    "livestock_accounts": (accounts.livestock_accounts, accounts.LIVESTOCK_ACCOUNTS_SQL),
    "wealth_aggregate": (accounts.wealth_aggregate, accounts.WEALTH_AGGREGATE_SQL),
    "consumption_quantiles": (reports.consumption_quantiles, reports.CONSUMPTION_QUANTILES_SQL),
    "gini_by_wave": (reports.gini_by_wave, reports.GINI_BY_WAVE_SQL),
    "wage_quintile_bins": (reports.wage_quintile_bins, reports.WAGE_QUINTILE_BINS_SQL),
    "describe_enterprises": (reports.describe_enterprises, reports.DESCRIBE_ENTERPRISES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    assert compare(job(spark, root), duck(root), sql) == []
