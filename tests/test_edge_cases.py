"""Hand-worked rows through cleaning, rules, enrichment and summaries.

The rows and lookup are made up for the test. They cover the boundaries of
the price bands and discount tiers, NULLs, duplicates, ties of the running
total and the cleaning order.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, enrich, rules, summaries
from ledgerline.plans.common import transformed_detail
from ledgerline.schemas import EXTRACTED_SCHEMA

DAY1 = dt.datetime(2024, 1, 1, 2, 0)
DAY2 = dt.datetime(2024, 1, 2, 2, 0)

# (id, name, price, quantity, day)
ROWS = [
    (1, " widget ", 49.99, 1, DAY1),
    (1, " widget ", 49.99, 1, DAY1),
    (1, "WIDGET", 50.00, 10, DAY1),
    (1, "widget", 200.00, 5, DAY2),
    (2, None, 100.10, 10, DAY1),
    (2, "gadget", None, 3, DAY2),
    (9, "gizmo", 10.00, None, DAY1),
    (None, "x", 1.00, 1, DAY1),
    (3, "x", -1.00, 1, DAY1),
    (3, "x", 1.00, -1, DAY1),
]

LOOKUP = [(1, "Lighting", "Lumen Works"), (2, "Garden", "Green Yard"), (3, "Textiles", "Loom and Co")]


@pytest.fixture(scope="module")
def extracted(spark):
    data = [
        (pid, name, price, qty, day, "extract-sales-data", "sales_db", day.date())
        for pid, name, price, qty, day in ROWS
    ]
    return spark.createDataFrame(data, EXTRACTED_SCHEMA)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame(LOOKUP, "product_id bigint, category string, supplier string")


def test_cleaning_audit(extracted):
    row = cleaning.cleaning_audit(extracted).first()
    assert (row.input_rows, row.duplicate_rows, row.invalid_rows, row.final_rows) == (10, 1, 3, 6)


def test_rejected_rows_partition_the_deduplicated_input(extracted):
    rejected = {tuple(r.reasons) for r in cleaning.rejected_rows(extracted).collect()}
    assert rejected == {("missing_product_id",), ("negative_price",), ("negative_quantity",)}
    assert cleaning.clean_sales(extracted).count() + 3 == extracted.distinct().count()


def test_detail_rows(extracted, lookup):
    detail = transformed_detail(extracted, lookup)
    got = sorted(
        (
            r.product_id,
            r.product_name,
            round(r.total_amount, 2),
            r.price_category,
            r.discount_tier,
            round(r.running_total, 2),
            r.category,
        )
        for r in detail.collect()
    )
    assert got == sorted(
        [
            (1, "WIDGET", 49.99, "Low", "Basic", 549.99, "Lighting"),
            (1, "WIDGET", 500.00, "Medium", "Basic", 549.99, "Lighting"),
            (1, "WIDGET", 1000.00, "High", "Standard", 1549.99, "Lighting"),
            (2, "UNKNOWN PRODUCT", 1001.00, "Medium", "Premium", 1001.00, "Garden"),
            (2, "GADGET", 0.00, "Low", "Basic", 1001.00, "Garden"),
            (9, "GIZMO", 0.00, "Low", "Basic", 0.00, "Unknown"),
        ]
    )


def test_summaries(extracted, lookup):
    detail = transformed_detail(extracted, lookup)
    daily = {(r.extraction_date, r.category): r for r in summaries.daily_sales_summary(detail).collect()}
    assert len(daily) == 5
    e1 = daily[(dt.date(2024, 1, 1), "Lighting")]
    assert e1.daily_transaction_count == 2
    assert e1.daily_revenue == pytest.approx(549.99)
    assert e1.daily_avg_transaction == pytest.approx(274.995)
    assert e1.daily_max_transaction == pytest.approx(500.0)
    product = summaries.product_sales_summary(detail).collect()
    assert len(product) == 4
    assert sorted(r.product_id for r in product).count(2) == 2
    total = sum(r.daily_revenue for r in daily.values())
    assert total == pytest.approx(2550.99)
    assert sum(r.product_total_revenue for r in product) == pytest.approx(2550.99)
    recon = summaries.revenue_reconciliation(
        detail, summaries.daily_sales_summary(detail), summaries.product_sales_summary(detail)
    ).first()
    assert recon.consistent and recon.detail_rows == 6


def test_names_keep_tabs_and_no_break_spaces(spark):
    # Made-up names: only U+0020 spaces are trimmed; sharp s upper-cases to SS.
    df = spark.createDataFrame(
        [("\tstraße ",), (" a ",), ("",), ("  ",)], "product_name string"
    )
    out = [r.product_name for r in cleaning.normalize_names(df).collect()]
    assert out == ["\tSTRASSE", " A", "", ""]


def test_nan_price_defaults_to_zero_and_duplicates_compare_nan(spark):
    # Made-up rows: two NaN-price copies are one row; NaN then becomes 0.0.
    nan = float("nan")
    data = [(5, "n", nan, 1, DAY1, "j", "s", DAY1.date())] * 2
    df = spark.createDataFrame(data, EXTRACTED_SCHEMA)
    out = cleaning.clean_sales(df).collect()
    assert len(out) == 1 and out[0].price == 0.0


def test_running_total_ties_share_one_value(spark):
    # Made-up rows: three sales of one product at one instant and one later.
    data = [(7, "a", 1.0, q, DAY1, "j", "s", DAY1.date()) for q in (1, 2, 3)]
    data.append((7, "a", 1.0, 4, DAY2, "j", "s", DAY2.date()))
    df = spark.createDataFrame(data, EXTRACTED_SCHEMA).withColumn("total_amount", rules.total_amount())
    out = sorted((r.extraction_timestamp, r.running_total) for r in rules.add_running_total(df).collect())
    assert [v for _, v in out] == [6.0, 6.0, 6.0, 10.0]


def test_enrichment_multiplies_rows_for_duplicate_lookup_keys(spark):
    sales = spark.createDataFrame([(1,), (None,), (4,)], "product_id bigint")
    lookup = spark.createDataFrame(
        [(1, "A", None), (1, "B ", "S"), (4, None, None)], "product_id bigint, category string, supplier string"
    )
    out = sorted(
        (r.product_id or 0, r.category, r.supplier)
        for r in enrich.enrich_products(sales, lookup).collect()
    )
    assert out == [(0, "Unknown", "Unknown"), (1, "A", "Unknown"), (1, "B ", "S"), (4, "Unknown", "Unknown")]


def test_first_extractions_breaks_ties_by_date_then_job(spark):
    rows = [
        (1, "a", 1.0, 1, DAY2, "extract-sales-data", "sales_db", DAY2.date()),
        (1, "a", 1.0, 1, DAY1, "extract-sales-data-manual", "sales_db", DAY2.date()),
        (1, "a", 1.0, 1, DAY1, "extract-sales-data", "sales_db", DAY2.date()),
        (1, "a", 1.0, 1, DAY1, "extract-sales-data-manual", "sales_db", DAY1.date()),
    ]
    df = spark.createDataFrame(rows, EXTRACTED_SCHEMA)
    out = cleaning.first_extractions(df).collect()
    assert len(out) == 1
    assert (out[0].extraction_timestamp, out[0].extraction_date, out[0].extraction_job) == (
        DAY1,
        DAY1.date(),
        "extract-sales-data-manual",
    )


def test_price_band_boundaries(spark):
    df = spark.createDataFrame([(49.99,), (50.0,), (199.99,), (200.0,), (None,)], "price double")
    out = [r.c for r in df.select(rules.price_category().alias("c")).collect()]
    assert out == ["Low", "Medium", "Medium", "High", "High"]
    amounts = spark.createDataFrame([(500.0,), (500.01,), (1000.0,), (1000.01,)], "total_amount double")
    tiers = [r.t for r in amounts.select(rules.discount_tier().alias("t")).collect()]
    assert tiers == ["Basic", "Standard", "Standard", "Premium"]


def test_detail_keeps_columns_in_order(extracted, lookup):
    from ledgerline.schemas import TRANSFORMED_COLUMNS

    assert transformed_detail(extracted, lookup).columns == TRANSFORMED_COLUMNS
    assert transformed_detail(extracted, lookup).filter(F.col("category") == "Unknown").count() == 1
