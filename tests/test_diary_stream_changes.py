"""Streamed diary batches: no stored line is read again, and copies and replays count once."""

from __future__ import annotations

import datetime

import pytest

from amaka.session import run_folder
from amaka.streaming.diary_consumption import current_table, merge_batch

SCHEMA = """src_row long, hh string, wave int, section string, item_code int, unit_code int, purch_home_qty double,
purch_home_value double, purch_away_qty double, purch_away_value double, own_qty double, own_value double, gift_qty double,
gift_value double, market_price double, farmgate_price double, item_other string, captured_at timestamp"""


def line(src_row, value, day):
    """A purchase of household h1, made up for the test."""
    none = [None] * 9
    return (src_row, "h1", 2010, "food", 101, 1, 1.0, value, *none, datetime.datetime(2010, 1, day))


def test_a_batch_adds_only_its_new_lines(spark):
    store = run_folder(spark, "stream_changes")
    first, second = [line(1, 10.0, 1), line(1, 10.0, 1), line(2, 5.0, 3)], [line(2, 5.0, 3), line(3, 1.0, 2)]
    for number, rows in ((0, first), (1, second), (1, second)):
        merge_batch(spark, spark.createDataFrame(rows, SCHEMA), number, store)
    [row] = current_table(spark, store).collect()
    assert row.cfood == pytest.approx(52 * 16.0) and row.last_captured.day == 3
    [change] = spark.read.parquet(f"{store}/changes/batch_id=1").collect()
    assert change.cfood == pytest.approx(52 * 1.0)
