"""Queries over the extracted history: stamping, deduplication, cleaning, rules.

Each query takes a session and the folder holding the input tables and returns
a lazy DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL
over the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import cleaning as ops
from ledgerline.operators import enrich as enrich_ops
from ledgerline.operators import quality as quality_ops
from ledgerline.operators import rules as rule_ops
from ledgerline.operators import summaries as summary_ops
from ledgerline.operators.lineage import add_lineage as stamp
from ledgerline.plans.common import (
    CLEANED_SALES_CTE,
    EXTRACT_AS_OF,
    output_dir,
    table,
)
from ledgerline.sinks.files import write_parquet


def add_lineage(
    spark: SparkSession, root: str, as_of=EXTRACT_AS_OF, source_system: str = "sales_db"
) -> DataFrame:
    """Sales database rows stamped with one run's lineage columns."""
    return stamp(table(spark, root, "sales_transactions"), as_of, source_system)


ADD_LINEAGE_SQL = """
SELECT product_id, product_name, price, quantity,
       TIMESTAMP '2026-12-31 02:00:00' AS extraction_timestamp,
       'extract-sales-data' AS extraction_job, 'sales_db' AS source_system,
       DATE '2026-12-31' AS extraction_date
FROM sales_transactions
"""


def deduplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct extracted row once, lineage columns included."""
    return ops.deduplicate(table(spark, root, "sales_extracted"))


DEDUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM sales_extracted"


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated, defaulted, normalised and valid extracted rows."""
    return ops.clean_sales(table(spark, root, "sales_extracted"))


CLEAN_SALES_SQL = f"WITH {CLEANED_SALES_CTE} SELECT * FROM cleaned"


def rejected_sales_rows(
    spark: SparkSession, root: str, quarantine_path: str | None = None
) -> DataFrame:
    """Rows that cleaning drops, with reasons, written to a quarantine table.

    Returns the quarantine table as written.
    """
    path = output_dir(spark, "quarantine-sales", quarantine_path)
    write_parquet(ops.rejected_rows(table(spark, root, "sales_extracted")), path)
    return spark.read.parquet(path)


REJECTED_SALES_ROWS_SQL = (
    "WITH "
    + CLEANED_SALES_CTE
    + """
SELECT *, list_filter([
         CASE WHEN product_id IS NULL THEN 'missing_product_id' END,
         CASE WHEN price < 0 THEN 'negative_price' END,
         CASE WHEN quantity < 0 THEN 'negative_quantity' END], lambda x: x IS NOT NULL) AS reasons
FROM prepared
WHERE product_id IS NULL OR price < 0 OR quantity < 0
"""
)


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row: input, duplicate, invalid and final row counts of cleaning."""
    return ops.cleaning_audit(table(spark, root, "sales_extracted"))


CLEANING_AUDIT_SQL = (
    "WITH "
    + CLEANED_SALES_CTE
    + """
SELECT (SELECT count(*) FROM sales_extracted)::BIGINT AS input_rows,
       ((SELECT count(*) FROM sales_extracted) - (SELECT count(*) FROM dedup))::BIGINT AS duplicate_rows,
       ((SELECT count(*) FROM dedup) - (SELECT count(*) FROM cleaned))::BIGINT AS invalid_rows,
       (SELECT count(*) FROM cleaned)::BIGINT AS final_rows
"""
)


def apply_business_rules(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows with amount, price band, discount tier, running total and date parts."""
    return rule_ops.apply_business_rules(ops.clean_sales(table(spark, root, "sales_extracted")))


APPLY_BUSINESS_RULES_SQL = (
    "WITH "
    + CLEANED_SALES_CTE
    + """,
ruled AS (SELECT *, price * quantity AS total_amount FROM cleaned)
SELECT *,
       CASE WHEN price < 50 THEN 'Low' WHEN price < 200 THEN 'Medium' ELSE 'High' END AS price_category,
       CASE WHEN total_amount > 1000 THEN 'Premium' WHEN total_amount > 500 THEN 'Standard' ELSE 'Basic' END AS discount_tier,
       sum(total_amount) OVER (PARTITION BY product_id ORDER BY extraction_timestamp
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
       CAST(year(extraction_timestamp) AS INTEGER) AS extraction_year,
       CAST(month(extraction_timestamp) AS INTEGER) AS extraction_month,
       CAST(day(extraction_timestamp) AS INTEGER) AS extraction_day
FROM ruled
"""
)


def running_total(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative revenue per product at each distinct extraction instant."""
    cleaned = ops.clean_sales(table(spark, root, "sales_extracted"))
    return rule_ops.running_totals(cleaned.withColumn("total_amount", rule_ops.total_amount()))


RUNNING_TOTAL_SQL = (
    "WITH "
    + CLEANED_SALES_CTE
    + """,
per_instant AS (
  SELECT product_id, extraction_timestamp, sum(price * quantity) AS amount
  FROM cleaned GROUP BY product_id, extraction_timestamp)
SELECT product_id, extraction_timestamp,
       sum(amount) OVER (PARTITION BY product_id ORDER BY extraction_timestamp
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM per_instant
"""
)


def enrich_products(spark: SparkSession, root: str) -> DataFrame:
    """Extracted rows as they are, with category and supplier from the lookup."""
    return enrich_ops.enrich_products(
        table(spark, root, "sales_extracted"), table(spark, root, "product_lookup")
    )


ENRICH_PRODUCTS_SQL = """
SELECT s.*, coalesce(l.category, 'Unknown') AS category, coalesce(l.supplier, 'Unknown') AS supplier
FROM sales_extracted s LEFT JOIN product_lookup l ON s.product_id = l.product_id
"""


def lookup_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Product ids with more than one lookup row."""
    return enrich_ops.lookup_key_duplicates(table(spark, root, "product_lookup"))


LOOKUP_KEY_DUPLICATES_SQL = """
SELECT product_id, count(*)::BIGINT AS row_count,
       list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))) AS categories
FROM product_lookup WHERE product_id IS NOT NULL
GROUP BY product_id HAVING count(*) > 1
"""


def first_extraction_only(spark: SparkSession, root: str) -> DataFrame:
    """The earliest extraction of each distinct source record."""
    return ops.first_extractions(table(spark, root, "sales_extracted"))


FIRST_EXTRACTION_ONLY_SQL = """
SELECT product_id, product_name, price, quantity,
       min(extraction_timestamp) AS extraction_timestamp,
       arg_min(extraction_job, (extraction_timestamp, extraction_date, extraction_job)) AS extraction_job,
       source_system,
       arg_min(extraction_date, (extraction_timestamp, extraction_date, extraction_job)) AS extraction_date
FROM sales_extracted
GROUP BY product_id, product_name, price, quantity, source_system
"""


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count per column of the extracted history."""
    return quality_ops.null_profile(table(spark, root, "sales_extracted"))


NULL_PROFILE_SQL = """
SELECT column_name, null_count::BIGINT AS null_count, row_count::BIGINT AS row_count
FROM (
  SELECT 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count, count(*) AS row_count FROM sales_extracted
  UNION ALL SELECT 'product_name', count(*) FILTER (WHERE product_name IS NULL), count(*) FROM sales_extracted
  UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL), count(*) FROM sales_extracted
  UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL), count(*) FROM sales_extracted
  UNION ALL SELECT 'extraction_timestamp', count(*) FILTER (WHERE extraction_timestamp IS NULL), count(*) FROM sales_extracted
  UNION ALL SELECT 'extraction_job', count(*) FILTER (WHERE extraction_job IS NULL), count(*) FROM sales_extracted
  UNION ALL SELECT 'source_system', count(*) FILTER (WHERE source_system IS NULL), count(*) FROM sales_extracted
  UNION ALL SELECT 'extraction_date', count(*) FILTER (WHERE extraction_date IS NULL), count(*) FROM sales_extracted)
"""


def extraction_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, runs and NULL ids and names per extraction date and source."""
    return summary_ops.extraction_profile(table(spark, root, "sales_extracted"))


EXTRACTION_PROFILE_SQL = """
SELECT extraction_date, source_system, count(*)::BIGINT AS row_count,
       count(DISTINCT extraction_timestamp)::BIGINT AS runs,
       count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS null_product_id,
       count(*) FILTER (WHERE product_name IS NULL)::BIGINT AS null_product_name
FROM sales_extracted GROUP BY extraction_date, source_system
"""


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Extracted rows breaking the fact table's non-negative checks."""
    return quality_ops.constraint_violations(table(spark, root, "sales_extracted"))


CHECK_CONSTRAINTS_SQL = """
WITH t AS (SELECT *, price * quantity AS total_amount FROM sales_extracted)
SELECT *, list_filter([
         CASE WHEN price < 0 THEN 'chk_positive_price' END,
         CASE WHEN quantity < 0 THEN 'chk_positive_quantity' END,
         CASE WHEN total_amount < 0 THEN 'chk_positive_total' END], lambda x: x IS NOT NULL) AS violated
FROM t
WHERE price < 0 OR quantity < 0 OR total_amount < 0
"""


def late_extraction_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows filed under an extraction date other than the date of their run instant.

    Manual re-runs that rewrite earlier days, and runs started just before
    midnight, file rows under a date other than their timestamp's. One row
    per (extraction_date, source_system, extraction_job) with such rows: how
    many, the days between the filed date and the run date, and the runs.
    """
    return summary_ops.late_extractions(table(spark, root, "sales_extracted"))


LATE_EXTRACTION_REPORT_SQL = """
SELECT extraction_date, source_system, extraction_job, count(*)::BIGINT AS row_count,
       CAST(min(date_diff('day', extraction_date, CAST(extraction_timestamp AS DATE))) AS INTEGER) AS min_days_late,
       CAST(max(date_diff('day', extraction_date, CAST(extraction_timestamp AS DATE))) AS INTEGER) AS max_days_late,
       count(DISTINCT extraction_timestamp)::BIGINT AS runs
FROM sales_extracted
WHERE CAST(extraction_timestamp AS DATE) <> extraction_date
GROUP BY extraction_date, source_system, extraction_job
"""
