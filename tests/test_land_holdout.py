"""Land prices out of sample, compared with plain loops over made-up parcels."""

from __future__ import annotations

import random
from statistics import median

import numpy as np
import pytest

from amaka.plans import land_holdout

KEYS = ("county", "district_code", "quality", "distance", "usage_a", "tenure", "water_source", "topography")
SCHEMA = "src_row long, county string, district_code int, " + ", ".join(f"{k} int" for k in KEYS[2:]) + ", price double, size double, sell_value double"


def parcels(seed: int, n: int) -> list[tuple]:
    draw = random.Random(seed)
    rows = []
    for k in range(n):
        county, district = draw.choice([("big", 1)] * 6 + [("b", 2), ("c", 2), (None, 3), (None, None), (f"own{k}", 9 + k)])
        price, size = float(draw.randint(1, 12)), float(draw.randint(1, 4))
        rows.append((k // 2, county, district, *(draw.choice([None, 1, 1, 2]) for _ in KEYS[2:]), price, size, price * size))
    return rows


def plain(row: dict, others: list[dict]) -> float | None:
    for keys in land_holdout.LEVELS:
        if prices := [o["price"] for o in others if all(o[k] == row[k] is not None for k in keys)]:
            return median(prices)
    return None


@pytest.mark.parametrize(("n", "without_own"), [(300, True), (300, False), (2, True), (1, True), (0, True), (0, False)])
def test_estimates_equal_a_plain_loop(spark, n, without_own):
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    known = [dict(zip(names, r, strict=True)) for r in parcels(1, n)]
    rows = known if without_own else [dict(zip(names, r, strict=True)) for r in parcels(2, 80)]
    frame = lambda rs: spark.createDataFrame([tuple(r.values()) for r in rs], SCHEMA)
    priced = land_holdout.estimates(frame(rows), frame(known), without_own).toPandas()
    expected = [plain(r, [o for o in known if o is not r]) for r in rows]
    order = lambda pairs: sorted(pairs, key=str)
    got = [(int(s), float(p), None if np.isnan(e) else float(e)) for s, p, e in zip(priced.src_row, priced.price, priced.estimate.astype(float), strict=True)]
    assert order(got) == order((r["src_row"], r["price"], e) for r, e in zip(rows, expected, strict=True))

    if n == 300:
        report = {r.measure: r for r in land_holdout.compare(land_holdout.estimates(frame(rows), frame(known), without_own), 0.5).collect()}
        pairs = np.array([(0.5 * e * r["size"], r["sell_value"]) for r, e in zip(rows, expected, strict=True) if e is not None])
        assert report["value"].n_parcels == len(pairs)
        assert report["value"].corr == pytest.approx(np.corrcoef(pairs.T)[0, 1])
        assert report["value"].mean_estimate == pytest.approx(pairs[:, 0].mean())
