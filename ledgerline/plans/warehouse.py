"""Warehouse queries and the load job: date and product dimensions, fact rows,
conformance, key checks and summary merges on Parquet folders."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.literals import ts_lit
from ledgerline.functions.money import half_up, stored_cents
from ledgerline.operators import cleaning as clean_ops
from ledgerline.operators import summaries as summary_ops
from ledgerline.operators import warehouse as ops
from ledgerline.operators.enrich import UNKNOWN, dimension_drift
from ledgerline.plans.common import (
    CLEANED_SALES_CTE,
    DETAIL_CTE,
    TRANSFORM_AS_OF,
    detail_from_tables,
    output_dir,
    table,
)
from ledgerline.session import materialize, remove_scratch, scratch_path, shuffles_removed, stored_at
from ledgerline.sinks.files import layout_for_partitions

log = logging.getLogger(__name__)

LOADER = "sales_loader"
DATE_RANGE = ("2026-01-01", "2026-12-31")
FK_DATE_RANGE = ("2026-01-01", "2026-11-30")
REPORT_DATE_RANGE = ("2025-12-01", "2027-01-31")

DAILY_SUMMARY_COLUMNS = [
    "summary_id",
    "extraction_date",
    "category",
    "daily_revenue",
    "daily_transaction_count",
    "daily_avg_transaction",
    "daily_max_transaction",
    "aggregation_level",
    "created_timestamp",
]
SALES_WITH_AMOUNT = [
    "product_id",
    "product_name",
    "price",
    "quantity",
    "extraction_timestamp",
    "extraction_job",
    "source_system",
    "extraction_date",
    "total_amount",
]


class RejectedRowsError(RuntimeError):
    """Raised by a load when conformance rejected rows and rejects are not allowed."""


def conform_to_schema(spark: SparkSession, root: str) -> DataFrame:
    """Transformed detail rows checked against the fact table's declared columns."""
    checked = ops.conform_to_schema(detail_from_tables(spark, root))
    return checked.select(*SALES_WITH_AMOUNT, "failed", "accepted")


CONFORM_TO_SCHEMA_SQL = f"""
WITH {DETAIL_CTE},
checked AS (
  SELECT *, list_filter([
    CASE WHEN product_id IS NULL OR product_id NOT BETWEEN -2147483648 AND 2147483647 THEN 'product_id' END,
    CASE WHEN product_name IS NULL OR length(product_name) > 255 THEN 'product_name' END,
    CASE WHEN price IS NULL OR isnan(price) OR abs(price) >= 99999999.995 THEN 'price' END,
    CASE WHEN quantity IS NULL THEN 'quantity' END,
    CASE WHEN total_amount IS NULL OR isnan(total_amount) OR abs(total_amount) >= 9999999999.995 THEN 'total_amount' END,
    CASE WHEN extraction_timestamp IS NULL THEN 'extraction_timestamp' END,
    CASE WHEN extraction_date IS NULL THEN 'extraction_date' END,
    CASE WHEN length(category) > 100 THEN 'category' END,
    CASE WHEN length(supplier) > 255 THEN 'supplier' END,
    CASE WHEN length(price_category) > 50 THEN 'price_category' END,
    CASE WHEN length(discount_tier) > 50 THEN 'discount_tier' END], lambda x: x IS NOT NULL) AS failed
  FROM detail)
SELECT product_id, product_name, price, quantity, extraction_timestamp, extraction_job,
       source_system, extraction_date, total_amount, failed, len(failed) = 0 AS accepted
FROM checked
"""


def conform_warehouse_tables(spark: SparkSession, root: str, as_of=TRANSFORM_AS_OF, rejects_path: str | None = None) -> DataFrame:
    """Rows of the product dimension and both summaries that the warehouse can't hold.

    Too long texts and too large figures are found before they are written, with the
    names of the failing columns; dimension rows already stored are checked too. The
    rejected rows are written apart.
    """
    lookup = table(spark, root, "product_lookup")
    known = lookup.select("product_id", *(F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("category", "supplier")))
    cleaned = clean_ops.clean_sales(table(spark, root, "sales_extracted"))
    dim, _ = dimension_with_new_products(table(spark, root, "product_dim"), cleaned, known, as_of)
    detail = detail_from_tables(spark, root)
    mean = (F.col("_revenue") / F.col("_count")).alias("product_avg_transaction")
    totals = summary_ops.product_totals(summary_ops.product_sales_summary(detail)).select(
        "product_id",
        "product_name",
        "category",
        F.col("_revenue").alias("product_total_revenue"),
        F.col("_count").alias("product_transaction_count"),
        mean,
    )
    candidates = {
        "product_dim": (dim, ops.PRODUCT_DIM_SPEC, ["product_id"]),
        "daily_sales_summary": (
            summary_ops.daily_sales_summary(detail),
            ops.DAILY_SUMMARY_SPEC,
            ["extraction_date", "category"],
        ),
        "product_sales_summary": (totals, ops.PRODUCT_SUMMARY_SPEC, ["product_id"]),
    }
    kinds = {"product_id": "bigint", "extraction_date": "date", "category": "string"}
    rejected = [
        ops.conform_to_schema(rows, spec)
        .filter("NOT accepted")
        .select(
            F.lit(name).alias("table_name"),
            *(F.col(c) if c in keys else F.lit(None).cast(kind).alias(c) for c, kind in kinds.items()),
            "failed",
        )
        for name, (rows, spec, keys) in candidates.items()
    ]
    path = output_dir(spark, "warehouse-rejects", rejects_path)
    reduce(DataFrame.unionByName, rejected).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


CONFORM_WAREHOUSE_TABLES_SQL = f"""
WITH {DETAIL_CTE},
pairs AS (
  SELECT product_id, min((coalesce(category, 'Unknown'), coalesce(supplier, 'Unknown'))) AS pair
  FROM product_lookup GROUP BY product_id),
names AS (SELECT product_id, product_name, count(*) AS n FROM cleaned GROUP BY product_id, product_name),
best AS (SELECT product_id, arg_min(product_name, (-n, product_name)) AS product_name FROM names GROUP BY product_id),
dim AS (
  SELECT product_id, product_name, category, supplier, price_category FROM product_dim
  UNION ALL
  SELECT b.product_id, b.product_name, coalesce(struct_extract(pair, 1), 'Unknown'),
         coalesce(struct_extract(pair, 2), 'Unknown'), NULL
  FROM best b LEFT JOIN pairs USING (product_id)
  WHERE b.product_id NOT IN (SELECT product_id FROM product_dim)),
daily AS (
  SELECT extraction_date, category, sum(total_amount) AS revenue, count(*) AS n, max(total_amount) AS largest
  FROM detail GROUP BY extraction_date, category),
detail_names AS (SELECT product_id, product_name, count(*) AS n FROM detail GROUP BY product_id, product_name),
detail_best AS (
  SELECT product_id, arg_min(product_name, (-n, product_name)) AS product_name FROM detail_names GROUP BY product_id),
product AS (
  SELECT product_id, min(category) AS category, sum(total_amount) AS revenue, count(*) AS n
  FROM detail GROUP BY product_id),
checked AS (
  SELECT 'product_dim' AS table_name, product_id, NULL::DATE AS extraction_date, NULL::VARCHAR AS category, [
    CASE WHEN length(category) > 100 THEN 'category' END,
    CASE WHEN length(price_category) > 50 THEN 'price_category' END,
    CASE WHEN abs(product_id + 0.5) > 2147483648 THEN 'product_id' END,
    CASE WHEN length(product_name) > 255 THEN 'product_name' END,
    CASE WHEN length(supplier) > 255 THEN 'supplier' END] AS failed
  FROM dim
  UNION ALL
  SELECT 'daily_sales_summary', NULL, extraction_date, category, [
    CASE WHEN length(category) > 100 THEN 'category' END,
    CASE WHEN isnan(revenue) OR abs(revenue / n) >= 9999999999.995 THEN 'daily_avg_transaction' END,
    CASE WHEN isnan(largest) OR abs(largest) >= 9999999999.995 THEN 'daily_max_transaction' END,
    CASE WHEN isnan(revenue) OR abs(revenue) >= 9999999999999.995 THEN 'daily_revenue' END,
    CASE WHEN n > 2147483647 THEN 'daily_transaction_count' END]
  FROM daily
  UNION ALL
  SELECT 'product_sales_summary', product_id, NULL, NULL, [
    CASE WHEN length(category) > 100 THEN 'category' END,
    CASE WHEN isnan(revenue) OR abs(revenue / n) >= 9999999999.995 THEN 'product_avg_transaction' END,
    CASE WHEN abs(product_id + 0.5) > 2147483648 THEN 'product_id' END,
    CASE WHEN length(product_name) > 255 THEN 'product_name' END,
    CASE WHEN isnan(revenue) OR abs(revenue) >= 9999999999999.995 THEN 'product_total_revenue' END,
    CASE WHEN n > 2147483647 THEN 'product_transaction_count' END]
  FROM product JOIN detail_best USING (product_id)),
kept AS (SELECT * REPLACE (list_filter(failed, lambda x: x IS NOT NULL) AS failed) FROM checked)
SELECT * FROM kept WHERE len(failed) > 0
"""


def record_hash(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows with their 64-character business-value fingerprint."""
    cleaned = clean_ops.clean_sales(table(spark, root, "sales_extracted"))
    hashed = ops.with_record_hash(cleaned)
    return hashed.select(*cleaned.columns, "record_hash")


def surrogate_keys(spark: SparkSession, root: str, start: int = 0) -> DataFrame:
    """Detail rows numbered start+1..start+N, earlier extraction dates first."""
    detail = detail_from_tables(spark, root).select(*SALES_WITH_AMOUNT[:-1])
    return ops.assign_ids(detail, start, "extraction_date", "sales_id")


def date_dimension(
    spark: SparkSession, root: str, first=DATE_RANGE[0], last=DATE_RANGE[1]
) -> DataFrame:
    """One row per calendar day of the range, holidays from the calendar."""
    return ops.date_dimension(spark, first, last, table(spark, root, "holiday_calendar"))


DATE_DIMENSION_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS date_key
  FROM generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS t(d))
SELECT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
       CAST(day(date_key) AS INTEGER) AS day, CAST(quarter(date_key) AS INTEGER) AS quarter,
       monthname(date_key) AS month_name, CAST(isodow(date_key) AS INTEGER) AS day_of_week,
       dayname(date_key) AS day_name, isodow(date_key) >= 6 AS is_weekend,
       date_key IN (SELECT holiday_date FROM holiday_calendar WHERE holiday_date IS NOT NULL) AS is_holiday
FROM days
"""


def foreign_key_violations(
    spark: SparkSession, root: str, first=FK_DATE_RANGE[0], last=FK_DATE_RANGE[1]
) -> DataFrame:
    """Cleaned extraction dates with no date-dimension row in the range."""
    cleaned = clean_ops.clean_sales(table(spark, root, "sales_extracted"))
    parent = ops.date_dimension(spark, first, last, table(spark, root, "holiday_calendar"))
    return ops.foreign_key_violations(cleaned, parent, "extraction_date", "date_key")


FOREIGN_KEY_VIOLATIONS_SQL = f"""
WITH {CLEANED_SALES_CTE}
SELECT extraction_date, count(*)::BIGINT AS row_count
FROM cleaned
WHERE extraction_date IS NOT NULL
  AND NOT (extraction_date BETWEEN DATE '2026-01-01' AND DATE '2026-11-30')
GROUP BY extraction_date
"""


def products_missing_from_dim(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned products absent from the product dimension, with row counts and dates."""
    cleaned = clean_ops.clean_sales(table(spark, root, "sales_extracted"))
    per_product = cleaned.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("extraction_date").alias("first_extraction_date"),
        F.max("extraction_date").alias("last_extraction_date"),
    )
    return ops.new_keys_only(table(spark, root, "product_dim"), per_product, "product_id")


PRODUCTS_MISSING_FROM_DIM_SQL = f"""
WITH {CLEANED_SALES_CTE}
SELECT product_id, count(*)::BIGINT AS row_count, min(extraction_date) AS first_extraction_date,
       max(extraction_date) AS last_extraction_date
FROM cleaned
WHERE product_id NOT IN (SELECT product_id FROM product_dim WHERE product_id IS NOT NULL)
GROUP BY product_id
"""


def new_product_rows(cleaned: DataFrame, lookup: DataFrame, as_of) -> DataFrame:
    """One dimension row per product id of the cleaned sales.

    The name is the cleaned name carried by most rows, ties to the smallest;
    category and supplier come together from one lookup row of the id (the
    smallest pair), 'Unknown' when missing.
    """
    name_counts = cleaned.groupBy("product_id", "product_name").agg(
        F.count(F.lit(1)).alias("_n")
    )
    names = name_counts.groupBy("product_id").agg(
        F.min(F.struct((F.lit(0) - F.col("_n")).alias("neg"), F.col("product_name").alias("name"))).alias("_best")
    )
    attrs = lookup.groupBy("product_id").agg(
        F.min(F.struct("category", "supplier")).alias("_attrs")
    )
    stamp = ts_lit(as_of)
    return names.join(attrs, "product_id", "left").select(
        "product_id",
        F.col("_best.name").alias("product_name"),
        F.coalesce(F.col("_attrs.category"), F.lit(UNKNOWN)).alias("category"),
        F.coalesce(F.col("_attrs.supplier"), F.lit(UNKNOWN)).alias("supplier"),
        F.lit(None).cast("string").alias("price_category"),
        stamp.alias("created_timestamp"),
        stamp.alias("updated_timestamp"),
        F.lit(True).alias("is_active"),
    )


def dimension_with_new_products(
    dim: DataFrame, cleaned: DataFrame, lookup: DataFrame, as_of
) -> tuple[DataFrame, DataFrame]:
    """The dimension's rows unchanged plus new rows for unseen products.

    Returns (whole dimension, new rows only); existing keys are never updated.
    """
    new_rows = ops.new_keys_only(dim, new_product_rows(cleaned, lookup, as_of), "product_id")
    return dim.unionByName(new_rows.select(*dim.columns)), new_rows


def product_dim_insert_new(spark: SparkSession, root: str, as_of=TRANSFORM_AS_OF) -> DataFrame:
    """The product dimension with rows added for products it lacks."""
    cleaned = clean_ops.clean_sales(table(spark, root, "sales_extracted"))
    whole, _ = dimension_with_new_products(
        table(spark, root, "product_dim"), cleaned, table(spark, root, "product_lookup"), as_of
    )
    return whole


def fact_rows_from_tables(
    spark: SparkSession, root: str, as_of=TRANSFORM_AS_OF, created_by: str = LOADER, start: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Fact rows and rejected rows for the whole extracted history under ``root``."""
    return ops.fact_rows(detail_from_tables(spark, root), as_of, created_by, start)


def sales_fact_rows(spark: SparkSession, root: str, as_of=TRANSFORM_AS_OF) -> DataFrame:
    """Warehouse fact rows of the transformed detail, accepted rows only."""
    facts, _ = fact_rows_from_tables(spark, root, as_of)
    return facts


def revenue_by_date_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, rows and distinct products by month, weekend and holiday flag."""
    detail = detail_from_tables(spark, root)
    dates = ops.date_dimension(
        spark, REPORT_DATE_RANGE[0], REPORT_DATE_RANGE[1], table(spark, root, "holiday_calendar")
    ).select(F.col("date_key").alias("extraction_date"), "year", "month", "is_weekend", "is_holiday")
    # Reduce the detail to one row per (date, product) first: the join then
    # moves dates and products, and the distinct count is exact per group.
    per_day = detail.groupBy("extraction_date", "product_id").agg(
        F.sum("total_amount").alias("_revenue"), F.count(F.lit(1)).alias("_rows")
    )
    joined = per_day.join(dates, "extraction_date")
    return joined.groupBy("year", "month", "is_weekend", "is_holiday").agg(
        F.sum("_revenue").alias("revenue"),
        F.sum("_rows").alias("transactions"),
        F.count_distinct("product_id").alias("products"),
    )


REVENUE_BY_DATE_ATTRIBUTES_SQL = f"""
WITH {DETAIL_CTE},
dates AS (
  SELECT CAST(d AS DATE) AS date_key
  FROM generate_series(DATE '2025-12-01', DATE '2027-01-31', INTERVAL 1 DAY) AS t(d)),
dim AS (
  SELECT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
         isodow(date_key) >= 6 AS is_weekend,
         date_key IN (SELECT holiday_date FROM holiday_calendar WHERE holiday_date IS NOT NULL) AS is_holiday
  FROM dates)
SELECT year, month, is_weekend, is_holiday, sum(total_amount) AS revenue,
       count(*)::BIGINT AS transactions, count(DISTINCT product_id)::BIGINT AS products
FROM detail JOIN dim ON detail.extraction_date = dim.date_key
GROUP BY year, month, is_weekend, is_holiday
"""


def daily_summary_rows(detail: DataFrame) -> DataFrame:
    """The daily summary in warehouse types: money in cents, counts as int."""
    daily = summary_ops.daily_sales_summary(detail)
    return daily.select(
        "extraction_date",
        "category",
        stored_cents("daily_revenue", 15).alias("daily_revenue"),
        F.col("daily_transaction_count").cast("int").alias("daily_transaction_count"),
        half_up(
            F.try_divide(
                F.col("daily_revenue").try_cast("decimal(38,10)"),
                F.col("daily_transaction_count").cast("decimal(20,0)"),
            ),
            12,
        ).alias("daily_avg_transaction"),
        stored_cents("daily_max_transaction", 12).alias("daily_max_transaction"),
        "aggregation_level",
    )


def write_through_staging(
    spark: SparkSession, df: DataFrame, target: str, staged_inputs: list[str] | None = None
) -> None:
    """Write ``df`` to a fresh staging folder, then replace ``target`` from it.

    The merged frame usually reads ``target`` itself, so it cannot overwrite
    ``target`` directly; staging first also leaves ``target`` intact if the
    merge fails. ``staged_inputs`` are scratch folders ``df`` was computed
    from; they are removed once the staging folder is written.
    """
    staging = scratch_path(spark, "staging")
    with shuffles_removed(spark):
        df.write.mode("overwrite").parquet(staging)
    for folder in staged_inputs or ():
        remove_scratch(spark, folder)
    spark.read.parquet(staging).write.mode("overwrite").parquet(target)
    remove_scratch(spark, staging)


def merged_product_summary(existing: DataFrame, updates: DataFrame, as_of, staged: list[str]) -> DataFrame:
    """The product summary after a merge of per-product updates, which are computed once."""
    return ops.merge_by_key(
        existing,
        materialize(updates, "product-updates", staged),
        ["product_id"],
        "summary_id",
        as_of,
        ops.max_id(existing, "summary_id"),
        staged=staged,
    ).select(*existing.columns)


def merged_daily_summary(existing: DataFrame | None, updates: DataFrame, as_of, staged: list[str]) -> DataFrame:
    """The daily summary after a merge of ``updates``, which cover each of their dates whole.

    A stored category that a date no longer has is dropped, so that its sales are not
    counted beside those of the category they moved to.
    """
    updates = materialize(updates, "daily-updates", staged)
    if existing is None:
        numbered = ops.assign_ids(updates, 0, "extraction_date", "summary_id", staged=staged)
        return numbered.withColumn("created_timestamp", ts_lit(as_of)).select(*DAILY_SUMMARY_COLUMNS)
    return ops.merge_by_key(
        existing,
        updates,
        ["extraction_date", "category"],
        "summary_id",
        as_of,
        ops.max_id(existing, "summary_id"),
        updated_col=None,
        order_col="extraction_date",
        staged=staged,
        whole_by="extraction_date",
    ).select(*DAILY_SUMMARY_COLUMNS)


def upsert_product_summary(
    spark: SparkSession, target: str, updates: DataFrame, as_of, seed: DataFrame | None = None
) -> DataFrame:
    """Merge per-product updates into the product summary table at ``target``."""
    existing = spark.read.parquet(target) if stored_at(spark, target) else seed
    if existing is None:
        raise ValueError("no product summary at the target and no seed given")
    folders: list[str] = []
    write_through_staging(spark, merged_product_summary(existing, updates, as_of, folders), target, folders)
    return spark.read.parquet(target)


def upsert_daily_summary(spark: SparkSession, target: str, updates: DataFrame, as_of) -> DataFrame:
    """Merge daily summary rows into the table at ``target``, one row per (date, category)."""
    existing = spark.read.parquet(target) if stored_at(spark, target) else None
    folders: list[str] = []
    write_through_staging(spark, merged_daily_summary(existing, updates, as_of, folders), target, folders)
    return spark.read.parquet(target)


def changed_fact_rows(
    stored: DataFrame | None, new_rows: DataFrame, staged: list[str], compare: Sequence[str] = ("record_hash",)
) -> DataFrame:
    """Numbered fact rows of the dates on which ``new_rows`` differ from the stored ones.

    ``new_rows`` are fact rows without ``sales_id``. A date is the same when its rows,
    compared as a multiset of the values of ``compare``, are (see ``partition_digests``).
    New ids lie above every stored one. The rows are written to a scratch folder once,
    without their record hash, which is computed when they are read.
    """
    start = 0
    if stored is not None:
        old = partition_digests(stored, compare).withColumnRenamed("_digest", "_old")
        both = partition_digests(new_rows, compare).join(old, "extraction_date", "left")
        same = both.filter(F.col("_old") == F.col("_digest")).select("extraction_date")
        new_rows = new_rows.join(same, "extraction_date", "left_anti").select(*new_rows.columns)
        start = ops.max_id(stored, "sales_id")
    chunks: list[str] = []
    numbered = ops.assign_ids(new_rows, start, "extraction_date", "sales_id", staged=chunks, derived=ops.fact_hash())
    changed = materialize(numbered.drop(*ops.fact_hash()), "fact-rows", staged)
    changed = changed.withColumns(ops.fact_hash()).select("sales_id", *new_rows.columns)
    for folder in chunks:
        remove_scratch(new_rows.sparkSession, folder)
    return changed


def reload_fact_partitions(
    spark: SparkSession, target: str, new_rows: DataFrame
) -> tuple[DataFrame, int]:
    """Replace the fact partitions of ``target`` whose rows changed.

    Other dates keep their stored rows, ids and load times: changed and new dates are
    written with dynamic partition overwrite. Returns the table and the number of dates
    written.
    """
    stored = spark.read.parquet(target) if stored_at(spark, target) else None
    staged: list[str] = []
    changed = changed_fact_rows(stored, new_rows, staged)
    written = changed.select("extraction_date").distinct().count()
    if written or stored is None:
        _write_fact(changed, target, dynamic=stored is not None)
    for folder in staged:
        remove_scratch(spark, folder)
    return spark.read.parquet(target), written


def partition_digests(facts: DataFrame, compare: Sequence[str] = ("record_hash",)) -> DataFrame:
    """One order-independent digest per date of the multiset of the values of ``compare``.

    The digest is the row count and two sums of independent 64-bit hashes of
    the fingerprints. Equal multisets give equal digests; different ones
    collide with negligible probability. Each date reduces to one row with
    partial aggregation, so comparing two loads moves one row per date
    instead of one row per fact.
    """
    first = F.xxhash64(*compare).cast("decimal(38,0)")
    second = F.xxhash64(F.lit("second"), *compare).cast("decimal(38,0)")
    return facts.groupBy("extraction_date").agg(
        F.struct(
            F.count(F.lit(1)).alias("rows"), F.sum(first).alias("h1"), F.sum(second).alias("h2")
        ).alias("_digest")
    )


def _write_fact(df: DataFrame, target: str, dynamic: bool = False) -> None:
    writer = (
        layout_for_partitions(df, ["extraction_date"], derived=ops.fact_hash())
        .write.mode("overwrite")
        .partitionBy("extraction_date")
    )
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    with shuffles_removed(df.sparkSession):
        writer.parquet(target)


def product_dim_drift(spark: SparkSession, root: str) -> DataFrame:
    """Dimension products that the lookup files under another category or supplier."""
    return dimension_drift(
        table(spark, root, "product_dim"),
        table(spark, root, "product_lookup"),
        clean_ops.clean_sales(table(spark, root, "sales_extracted")),
    )


PRODUCT_DIM_DRIFT_SQL = f"""
WITH {CLEANED_SALES_CTE},
revenue AS (SELECT product_id, sum(price * quantity) AS revenue FROM cleaned GROUP BY product_id),
current AS (
  SELECT product_id, list_sort(list(DISTINCT coalesce(category, 'Unknown'))) AS lookup_categories,
         list_sort(list(DISTINCT coalesce(supplier, 'Unknown'))) AS lookup_suppliers
  FROM product_lookup GROUP BY product_id),
compared AS (
  SELECT d.product_id, d.category, d.supplier,
         coalesce(lookup_categories, ['Unknown']) AS lookup_categories,
         coalesce(lookup_suppliers, ['Unknown']) AS lookup_suppliers
  FROM product_dim d LEFT JOIN current USING (product_id))
SELECT c.*, coalesce(revenue, 0.0) AS revenue FROM compared c LEFT JOIN revenue USING (product_id)
WHERE NOT list_contains(lookup_categories, coalesce(category, 'Unknown'))
   OR NOT list_contains(lookup_suppliers, coalesce(supplier, 'Unknown'))
"""
