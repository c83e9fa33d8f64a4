"""Spelling proposals for place names that were made up or misspelt for the test."""

from __future__ import annotations

from amaka.plans import places

AREAS = [(1, "Kitara", "East"), (1, "Kitara", "Central"), (1, "Bukole", "East"), (1, "Bukola", "West"), (2, "Ñandu", "North"), (2, None, "North"), (2, "", "X")]
HOUSEHOLDS = [
    (1, " KITARA "), (1, "bukole"), (1, "Kitarra"), (1, "kitarra"), (1, "Kitar"), (1, "Kxtxrx"),
    (1, "Bukoly"),  # as near to Bukole as to Bukola
    (1, "Bukolee"),  # nearer to Bukole than to Bukola
    (2, "nandu"), (2, "Kitara"), (None, "Kitara"), (1, None), (1, "  "),
]


def test_proposals(spark):
    households = spark.createDataFrame(HOUSEHOLDS * 3, "district_code int, subcounty string")
    areas = spark.createDataFrame(AREAS, "district_code int, subcounty string, county string")
    found = {(r.district_code, r.subcounty): tuple(r[2:]) for r in places.spelling_proposals(households, areas).collect()}
    assert found == {
        (1, "Kitarra"): (6, "Kitara", 1, "Central"),
        (1, "Kitar"): (3, "Kitara", 1, "Central"),
        (1, "Kxtxrx"): (3, None, None, None),
        (1, "Bukoly"): (3, None, None, None),
        (1, "Bukolee"): (3, "Bukole", 1, "East"),
        (2, "Nandu"): (3, "Ñandu", 1, "North"),
        (2, "Kitara"): (3, None, None, None),
        (None, "Kitara"): (3, None, None, None),
    }
    assert places.spelling_proposals(households, areas.limit(0)).where("proposal IS NOT NULL").count() == 0
    assert places.spelling_proposals(households.limit(0), areas).count() == 0
