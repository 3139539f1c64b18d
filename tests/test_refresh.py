"""Tables that change together, loads that are refused, and the nightly run with its stages."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from ledgerline.streaming.daily_summary import rows_of_dates

NIGHT = "2026-03-02 02:00:00"
DIM = (
    "product_id bigint, product_name string, category string, supplier string, price_category string, "
    "created_timestamp timestamp_ntz, updated_timestamp timestamp_ntz, is_active boolean"
)
SUMMARY = (
    "summary_id bigint, product_id bigint, product_name string, category string, product_total_revenue decimal(15,2), "
    "product_transaction_count int, product_avg_transaction decimal(12,2), aggregation_level string, "
    "created_timestamp timestamp_ntz, updated_timestamp timestamp_ntz"
)


def days(spark, value: str, *numbers: int):
    return spark.createDataFrame([(dt.date(2026, 1, n), value) for n in numbers], "day date, v string")


def sales(spark, *rows):
    """Made-up extracted rows: day of March, product, price."""
    made = [(p, f"P{p}", float(price), 1, dt.datetime(2026, 3, d, 2), "job", "sales_db", dt.date(2026, 3, d)) for d, p, price in rows]
    kinds = "product_id bigint, product_name string, price double, quantity int, extraction_timestamp timestamp_ntz"
    return spark.createDataFrame(made, f"{kinds}, extraction_job string, source_system string, extraction_date date")


def detail_of(spark, category, *rows):
    more = {"total_amount": F.col("price"), "price_category": F.lit("Low"), "discount_tier": F.lit("Basic")}
    return sales(spark, *rows).withColumns(more | {"category": F.lit(category), "supplier": F.lit("S")})


def test_stream_reads_only_the_dates_of_its_batch(spark, scratch):
    rows = sales(spark, (1, 1, 10), (2, 1, 10), (3, 1, 10))
    rows.write.partitionBy("extraction_date").parquet(f"{scratch}/batch=0")
    rows.filter("extraction_date = date'2026-03-02'").write.partitionBy("extraction_date").parquet(f"{scratch}/batch=1")
    found = rows_of_dates(spark, rows.schema, f"{scratch}/batch=1", scratch)
    assert found.count() == 2
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "2026-03-02" in filters and "2026-03-01" not in filters
