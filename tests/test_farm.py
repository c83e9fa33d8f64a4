"""Crop prices, harvest values, income and wealth: small rows worked out by hand, and sums of parts."""

from __future__ import annotations

import pytest

from amaka.plans import farm
from amaka.plans.accounts import wealth_aggregate

PRICED = "wave int, season int, crop string, region int, district_code int, county_clean string, price double"
FOODS = "wave int, crop string, region int, district_code int, county_clean string, price double"


@pytest.fixture(scope="module")
def prices(spark):
    lines = [
        (2009, 1, "Maize", 1, 11, "a", 100.0),
        (2009, 1, "Maize", 1, 11, "b", None),
        (2009, 1, "Maize", 1, 12, "c", 300.0),
        (2009, 1, "Maize", 2, 21, "d", None),
        (2009, 1, "Maize", None, None, None, None),
        (2009, 1, "Beans", 1, 11, "a", None),
        (2009, 1, "Yam", 1, 11, "a", 70.0),
        (2009, 1, "Coco Yam", 1, 11, "a", None),
        (2009, 1, "Soya Beans", 1, 11, "a", None),
        (2009, 1, None, 1, 11, "a", 5.0),
    ]
    foods = [(2009, "Maize", 2, 21, "d", 900.0), (2009, "Beans", 1, 11, "a", 40.0)]
    lines = spark.createDataFrame(lines, PRICED)
    return lines, farm.pair_prices(lines, spark.createDataFrame(foods, FOODS))


def test_prices_fill_each_other(prices):
    got = {(r.crop, r.level, r.area): (r.sell_price, r.food_price) for r in prices[1].collect()}
    assert got["Maize", "nation", None] == (200.0, 900.0)
    assert got["Maize", "region", "1"] == (200.0, 200.0)
    assert got["Maize", "region", "2"] == (900.0, 900.0)
    assert got["Maize", "county", "b"] == (None, None)
    assert got["Beans", "county", "a"] == (40.0, 40.0)
    assert got["Coco Yam", "nation", None] == (70.0, 70.0)
    assert got["Soya Beans", "nation", None] == (650.0, 650.0)
    assert got["Soya Beans", "region", "1"] == (None, None)


def test_each_level_falls_back_to_the_coarser_one(prices):
    rows = farm.attach_prices(*prices).collect()
    assert len(rows) == 10
    got = {(r.crop, r.county_clean): [r[f"sell_{lv}"] for lv in farm.AREA_LEVELS] for r in rows}
    assert got["Maize", "a"] == [200.0, 200.0, 100.0, 100.0]
    assert got["Maize", "b"] == [200.0, 200.0, 100.0, 100.0]
    assert got["Maize", "c"] == [200.0, 200.0, 300.0, 300.0]
    assert got["Maize", "d"] == [200.0, 900.0, 900.0, 900.0]
    assert got["Maize", None] == [200.0] * 4
    assert got["Soya Beans", "a"] == [650.0] * 4
    assert got[None, "a"] == [None] * 4


def test_harvests_are_valued_at_eight_prices(spark):
    names = [f"{k}_{lv}" for k, lv in farm.VARIANTS]
    columns = ["hh", "wave", "season", "value_sells", *[f"{q}_kg" for q in farm.QUANTITIES], *names]
    types = ["string", "int", "int", *["double"] * (len(columns) - 3)]
    schema = ", ".join(map(" ".join, zip(columns, types, strict=True)))
    kilograms = (10.0, 4.0, 1.0, 2.0, None, 0.0, 1.0, 2.0)  # harvest, sold, gift, eaten, -, fed, seeds, stored
    rows = [
        ("h", 2009, 1, 50.0, *kilograms, *map(float, range(1, 9))),
        ("h", 2009, 1, None, *kilograms, *[None] * 8),
        ("none", 2009, 1, None, *kilograms, *[None] * 8),
    ]
    got = farm.value_harvests(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 16
    for price, variant in enumerate(farm.VARIANTS, 1):
        [r] = [r for r in got if (r.hh, r.price, r.level) == ("h", *variant)]
        selling = farm.AREA_LEVELS.index(variant[1]) + 1
        assert (r.harvest_value, r.seeds_value, r.food_prod_value) == (10 * price, price, None)
        assert (r.revenue, r.revenue_at_medians) == (50 + 5 * price, 4 * selling + 5 * price)
    assert {r.revenue for r in got if r.hh == "none"} == {None}


def close(got, parts):
    return got == pytest.approx(sum(p or 0.0 for p in parts), rel=1e-9, abs=1e-6)


def test_income_is_the_sum_of_its_parts(spark, data_dir):
    rows = farm.income_aggregate(spark, f"{data_dir}/sf0.001").collect()
    assert len({(r.hh, r.wave) for r in rows}) == len(rows) > 0
    assert any(r.revenue_food_district and r.wage_total for r in rows)
    for r in rows:
        assert close(r.inctotal or 0.0, [r.wage_total, r.bs_profit, r.profit_lvstk, r.revenue_food_district])


def test_farm_profit_and_wealth(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    farms = {(r.hh, r.wave): r for r in farm.farm_accounts(spark, root).collect()}
    for r in farms.values():
        assert close(r.profit_sell_county or 0.0, [r.revenue_sell_county, -(r.cost or 0.0)])
        assert close(r.farm_wealth or 0.0, [r.farm_capital, r.wealth_lvstk])
    assets = {(r.hh, r.wave): r for r in wealth_aggregate(spark, root).collect()}
    wealth = farm.total_wealth(spark, root).collect()
    assert assets.keys() <= {(r.hh, r.wave) for r in wealth}
    assert {r.wave for r in wealth if r.land_value} == {2009, 2010, 2011, 2013, 2015}
    for r in wealth:
        a, f = assets.get((r.hh, r.wave)), farms.get((r.hh, r.wave))
        assert close(r.wtotal, [r.asset_value, r.farm_wealth, r.land_value])
        assert close(r.liquid_wealth, [a and a.liquid_assets, f and f.wealth_lvstk])
