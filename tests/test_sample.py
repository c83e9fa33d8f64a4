"""The analysis sample against numpy percentiles taken cut by cut; all rows are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from amaka.plans import sample
from amaka.plans.cleaning import diary_lines
from amaka.sources.tables import read_table

COLUMNS = ["ctotal", *sample.INCOME, *sample.WEALTH]


def plain(rows):
    """(kept, round, reason) of each household of one wave."""
    wave = rows[0]["wave"]
    rows = [dict(r) for r in rows]

    def limit(column, p, among=rows):
        known = [r[column] for r in among if r[column] is not None]
        return np.percentile(known, p) if known else None

    def cut(column, p, above, lose):
        edge = limit(column, p)
        for r in rows:
            if r[column] is not None and (r[column] > edge if above else r[column] < edge):
                r.update(dict.fromkeys(lose))

    cut("profit_lvstk", 97.5, True, ["profit_lvstk"])
    cut("profit_lvstk", 2.5, False, ["profit_lvstk"])
    if wave == 2009:
        cut("asset_value", 99, True, ["asset_value", "wealth_lvstk"])
        cut("wealth_lvstk", 99, True, ["asset_value", "wealth_lvstk"])
    for r in rows:
        r["inctotal"] = sum(r[c] or 0 for c in sample.INCOME) or None
        r["wtotal"] = sum(r[c] or 0 for c in sample.WEALTH) or None
    high = 98 if wave in (2010, 2013) else 97.5
    first = [("wage_total", None, high), ("bs_profit", 2.5, high), ("crop_revenue", None, 99 if wave == 2015 else None)]
    income = {2009: 99.5, 2013: 99.5, 2015: 99}.get(wave)
    second = [("ctotal", 1, 99), ("inctotal", 1, income), ("wtotal", 1, 99)]
    for number, rules in enumerate((first, second), 1):
        left = [r for r in rows if "round" not in r]
        edges = [(c, low and limit(c, low, left), up and limit(c, up, left)) for c, low, up in rules]
        for r in left:
            for c, low, up in edges:
                if r[c] is not None and ((low is not None and r[c] < low) or (up is not None and r[c] > up)):
                    r["round"], r["reason"] = number, c
                    break
    for r in rows:
        missing = [c for c in ("ctotal", "inctotal") if r[c] is None] if wave <= 2013 else ["n_copies"] * (r["n_copies"] > 1)
        if missing and "round" not in r:
            r["round"], r["reason"] = 3, missing[0]
        yield r["hh"], (int("round" not in r), r.get("round"), r.get("reason"), r["inctotal"], r["wtotal"])


def test_sample_equals_cuts_in_turn(spark):
    rng = random.Random(11)
    rows = []
    for wave in sample.WAVES:
        for k in range(400):
            values = {c: rng.choice([None, float(rng.randint(1, 60)), float(round(rng.lognormvariate(5, 2)) + 1)]) for c in COLUMNS}
            rows.append({"hh": f"{wave}-{k}", "wave": wave, "n_copies": rng.choice([1] * 9 + [2])} | values)
    schema = "hh string, wave int, n_copies long, " + ", ".join(f"{c} double" for c in COLUMNS)
    marked, limits = sample.mark_sample(spark.createDataFrame([tuple(r.values()) for r in rows], schema))
    found = {r.hh: (r.kept, r["round"], r.reason, r.inctotal, r.wtotal) for r in marked.collect()}
    for wave in sample.WAVES:
        expected = dict(plain([r for r in rows if r["wave"] == wave]))
        assert {hh: found[hh] for hh in expected} == expected
    assert {(limit.wave, limit.p) for limit in limits if limit.column == "wage_total"} == {(2009, 0.975), (2010, 0.98), (2011, 0.975), (2013, 0.98), (2015, 0.975)}
    assert sample.mark_sample(marked.select(*schema.replace(",", "").split()[::2]).limit(0))[0].count() == 0


def test_composition_counts_reporters(spark):
    columns = ["ctotal", "inctotal", "wtotal", *sample.INCOME, *sample.WEALTH]
    row = lambda size, wage: ("national", 2009, size, 9.0, 8.0, 7.0, wage, *[None] * 7)
    schema = "segment string, wave int, familysize long, " + ", ".join(f"{c} double" for c in columns)
    found = sample.composition(spark.createDataFrame([row(2, 5.0), row(0, 10.0), row(4, None)], schema)).collect()
    wages = {r.basis: (r["mean"], r.participation, r.reporters) for r in found if r.component == "wage_total"}
    assert len(found) == 16 and wages == {"total": (8.0, 67.0, 2), "per_head": (2.0, 50.0, 1)}


def test_foods_are_weighed_by_crop_then_unit_then_usual_weight(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    tables = {t: read_table(spark, root, t) for t in ("diary", "crop_lines", "units")}
    found = sample.food_kilogram_lines(*tables.values())
    assert found.count() == diary_lines(tables["diary"]).where("section = 'food'").count()
    factors = {(r.wave, r.unit_code, r.crop): r for r in sample.crops.unit_factor_table(tables["crop_lines"], tables["units"]).collect()}
    direct = {r.unit_code: r.kg_direct for r in tables["units"].collect()}
    usual = {}
    for unit, _, consensus in {(u, crop, r.consensus) for (_, u, crop), r in factors.items()}:
        usual.setdefault(unit, []).append(consensus)
    for r in found.collect():
        own = factors.get((r.wave, r.unit_code, r.crop))
        weights = [own and own.factor, direct.get(r.unit_code), np.median(usual[r.unit_code]) if r.unit_code in usual else None]
        weight = next((w for w in weights if w and w > 0), None)
        assert r.kg_factor == (weight and pytest.approx(weight))
        assert r.own_kg == (None if None in (weight, r.own_qty) else pytest.approx(r.own_qty * weight))
