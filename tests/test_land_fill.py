"""Parcels priced step by step, compared with a plain loop over rows in file order."""

from __future__ import annotations

import random
from statistics import median

from amaka.plans import land

KEYS = ("county", "quality", "distance", "usage_a", "tenure", "water_source", "topography")


def test_fill_prices_equals_a_plain_loop(spark):
    rng = random.Random(7)
    code = lambda n: rng.choice([None, *range(1, n)])
    rows = []
    for k in range(700):
        county = rng.choice(["big"] * 6 + ["b", "c", None])
        district = {"big": 1, "b": 2, "c": 2, None: None}[county]
        rows.append((k, rng.choice([2010, 2011, 2013]), district, county, *(code(3) for _ in KEYS[1:]), float(rng.randint(50, 99))))
    schema = "src_row long, wave int, district_code int, " + ", ".join(f"{k} {'string' if k == 'county' else 'int'}" for k in KEYS)
    parcels = spark.createDataFrame([r[:-1] for r in rows], schema)
    known = [r for r in rows if r[1] == 2010 and r[0] % 9 == 0 and r[3] != "c"]
    training = spark.createDataFrame(known, schema + ", price double")
    found = {r.src_row: (r.price, r.source) for r in land.fill_prices(parcels, training, land.MODEL_2010).collect()}

    named = [dict(zip(("src_row", "wave", "district_code", *KEYS, "price"), r, strict=True)) for r in rows]
    train = [r for r in named if r["src_row"] in {k[0] for k in known}]
    middle = lambda keys, row: [t["price"] for t in train if all(t[k] == row[k] is not None for k in keys)]
    for row in named:
        cell = middle(land.MODEL_2010.cell, row)
        row["got"], row["source"] = (median(cell), "cell") if cell else (None, None)
    for i, group in enumerate(land.MODEL_2010.fill_groups, 1):
        last = {}
        for row in sorted(named, key=lambda r: (r["wave"], r["src_row"])):
            key = tuple(row[g] for g in group)
            if None in key:
                continue
            if row["got"] is None and key in last:
                row["got"], row["source"] = last[key], f"fill{i}"
            if row["got"] is not None:
                last[key] = row["got"]
    for step, keys in (("county", ["county"]), ("district", ["district_code"]), ("nation", [])):
        for row in named:
            if row["got"] is None and (prices := middle(keys, row)):
                row["got"], row["source"] = median(prices), step
    assert found == {r["src_row"]: (r["got"], r["source"]) for r in named}
    assert {s for _, s in found.values()} >= {"cell", "fill1", "fill3", "district", "nation"}
