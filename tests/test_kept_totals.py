"""Sums kept between runs: equal to a full run, and refreshed for the dates named only."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from ledgerline.operators import rules
from ledgerline.operators.cleaning import clean_sales
from ledgerline.plans import kept_totals
COLUMNS = (
    "product_id int, product_name string, price double, quantity int, extraction_timestamp timestamp,"
    "extraction_job string, source_system string, extraction_date date"
)
FIRST, SECOND, THIRD = (dt.date(2026, 3, day) for day in (1, 2, 3))


def sale(product, price, instant, filed):
    return (product, "Lamp", price, 1, instant, "extract", "shop", filed)


def at(day, hour):
    return dt.datetime.combine(day, dt.time(hour))


def running(rows):
    amounts = clean_sales(rows).withColumn("total_amount", rules.total_amount())
    return {tuple(r) for r in rules.running_totals(amounts).collect()}


def kept(tables):
    return {(r["extraction_date"], r["product_id"], r["revenue"]) for r in tables.read(kept_totals.TOTALS).collect()}


def test_sales_are_shuffled_once_for_cleaning_and_sums(spark, tiny_dir):
    totals = kept_totals.running_total_from_totals(spark, tiny_dir)
    plan = totals._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert moved and not any("product_name" in line for line in moved)
