"""Rows and amounts that must not get lost: stray quotes, late rows, NULL order, overflow, rejects."""

from __future__ import annotations

import datetime as dt

import pytest
from ledgerline.functions.money import stored_cents
from ledgerline.operators.warehouse import assign_ids
from ledgerline.schemas import EXTRACTED_SCHEMA
from ledgerline.streaming.daily_summary import start_daily_summary, summary_table


def test_rows_without_an_ordering_value_get_ids(spark):
    rows = spark.createDataFrame([(1, dt.date(2026, 1, 1)), (2, None), (2, None)], "x int, extraction_date date")
    numbered = {(r.x, r.sales_id) for r in assign_ids(rows).collect()}
    assert numbered == {(2, 1), (2, 2), (1, 3)}


def test_too_large_an_amount_raises(spark):
    rows = spark.createDataFrame([(1.005,), (None,), (float("nan"),)], "x double")
    assert [str(r[0]) for r in rows.select(stored_cents("x", 5)).collect()] == ["1.01", "None", "None"]
    with pytest.raises(Exception, match="exceeds decimal"):
        spark.createDataFrame([(1e9,)], "x double").select(stored_cents("x", 5)).collect()


def test_rows_that_arrive_a_month_late_are_summarised(spark, scratch):
    def land(name: str, *days: dt.date) -> None:
        rows = [(1, "Desk", 10.0, 2, dt.datetime(d.year, d.month, d.day, 2), "job", "db", d) for d in days]
        names = ["product_id", "product_name", "price", "quantity", "extraction_timestamp", "extraction_job", "source_system", "extraction_date"]
        frame = spark.createDataFrame([dict(zip(names, r, strict=True)) for r in rows], EXTRACTED_SCHEMA)
        frame.write.parquet(f"{scratch}/in/{name}")

    lookup = spark.createDataFrame([(1, "Office", "S")], "product_id long, category string, supplier string")

    def summary() -> dict:
        start_daily_summary(spark, f"{scratch}/in/*", lookup, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
        return {r.extraction_date: r.daily_revenue for r in summary_table(spark, f"{scratch}/out").collect()}

    new, old = dt.date(2026, 5, 20), dt.date(2026, 4, 1)
    land("a", new)
    assert summary() == {new: 20.0}
    land("b", old, new)  # the second row of the newer date is an exact duplicate
    assert summary() == {new: 20.0, old: 20.0}
    assert summary() == {new: 20.0, old: 20.0}
