"""Raw exports: cells, codes, labels and faults of lines made up for the test."""

from __future__ import annotations

import pytest

from amaka.plans.shocks import shock_gaps
from amaka.sources.exports import harmonize, read_exports

FILES = [
    (1, 2009, "shocks", "HHID,H16Q2,H16Q4,int_id"),
    (2, 2015, "shocks", "h17q2,hhid,h17q4,note"),
    (3, 2015, "credit", "hhid,extra"),
]
CODEBOOK = [
    (2009, "shocks", "HHID", "hh", None, None),
    (2009, "shocks", "h16q2", "kind", None, None),
    (2009, "shocks", "h16q4", "amount", None, None),
    (2009, "shocks", "h16q2", None, "1", "Drought"),
    (2009, "shocks", "h16q2", None, "2", "Theft"),
    (2015, "shocks", "hhid", "hh", None, None),
    (2015, "shocks", "h17q2", "kind", None, None),
    (2015, "shocks", "h17q4", "amount", None, None),
    (2015, "shocks", "note", "note", None, None),
    (2015, "shocks", "h17q2", None, "11", "Drought"),
    (2015, "credit", "hhid", "hh", None, None),
]
LINES = [
    (1, 1, "100,1,5.5,7"),
    (2, 1, '"101","2.0","many",7'),  # a word in a number cell
    (3, 1, "102,9,NA"),  # a code without a label, cut short
    (4, 1, "103"),
    (5, 2, 'dROUGHT ,H1,nan,"rain, ""big"""'),
    (6, 2, "11,H2,3,,"),  # a separator too many
    (7, 2, ""),
    (8, 3, "H3,x"),
]


def test_exports_stack_under_one_schema(spark):
    files = spark.createDataFrame(FILES, "file_id long, wave int, section string, header string")
    names = "wave int, section string, source_name string, field string, code string, label string"
    codebook = spark.createDataFrame(CODEBOOK, names)
    lines = spark.createDataFrame(LINES, "line_id long, file_id long, text string")
    raw = read_exports(files, lines, codebook)
    assert raw.where("src_row = 2").first().answers == {"hhid": "101", "h16q2": "Theft", "h16q4": "many", "int_id": "7"}
    rows = harmonize(raw, codebook).orderBy("src_row").collect()
    assert [(r.src_row, r.section, r.wave, r.hh, r.kind, r.amount, r.note) for r in rows] == [
        (1, "shocks", 2009, "100", "Drought", 5.5, None),
        (2, "shocks", 2009, "101", "Theft", None, None),
        (3, "shocks", 2009, "102", None, None, None),
        (4, "shocks", 2009, "103", None, None, None),
        (5, "shocks", 2015, "H1", "Drought", None, 'rain, "big"'),
        (6, "shocks", 2015, "H2", "Drought", 3.0, None),
        (7, "shocks", 2015, None, None, None, None),
        (8, "credit", 2015, "H3", None, None, None),
    ]


def test_gaps_are_taken_to_unaffected_neighbours(spark):
    changes = [
        ("a", 2010, 1, 0.1), ("b", 2010, 1, 0.3), ("c", 2010, 1, -0.8), ("d", 2010, 1, -0.2),
        ("e", 2010, 1, 9.0), ("f", 2010, 2, 5.0), ("g", 2010, None, 7.0), ("h", 2010, 1, None),
    ]
    shocks = [
        ("c", 2010, "Flood"), ("c", 2010, "Flood"), ("c", 2010, "Fire"), ("d", 2010, "Flood"),
        ("e", 2010, None), ("f", 2010, "Fire"), ("g", 2010, "Fire"), ("a", 2011, "Fire"), (None, 2010, "Fire"),
    ]
    changes = spark.createDataFrame(changes, "hh string, wave int, region int, d_lnc double")
    got = {r.kind: r for r in shock_gaps(changes, spark.createDataFrame(shocks, "hh string, wave int, kind string")).collect()}
    assert {k: r.n_hit for k, r in got.items()} == {"Flood": 2, "Fire": 1}
    assert got["Flood"].mean_gap == pytest.approx(-0.7)
    assert got["Flood"].sd_gap == pytest.approx(0.18**0.5)
    assert (got["Fire"].mean_gap, got["Fire"].sd_gap) == (pytest.approx(-1.0), None)
