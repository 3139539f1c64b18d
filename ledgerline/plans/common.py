"""Shared pieces of the runnable queries: table loading, defaults, the detail chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.cleaning import clean_sales
from ledgerline.operators.enrich import enrich_products
from ledgerline.operators.rules import apply_business_rules
from ledgerline.session import read_table, scratch_path

# Default run instants of the jobs.
EXTRACT_AS_OF = "2026-12-31 02:00:00"
TRANSFORM_AS_OF = "2026-12-31 12:00:00"



def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The input table ``name`` under ``root``."""
    return read_table(spark, root, name)


def transformed_detail(extracted: DataFrame, lookup: DataFrame) -> DataFrame:
    """Clean, apply the business rules and enrich: the transform job's detail rows.

    Rows are shuffled once on (product, instant), which spreads a hot product over
    its instants. There they are deduplicated, summed per instant and joined with
    the running total of those sums. The lookup is broadcast when it is small.
    """
    cleaned = clean_sales(extracted, partition_by=("product_id", "extraction_timestamp"))
    return enrich_products(apply_business_rules(cleaned), lookup)


def detail_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Transformed detail rows of the whole extracted history under ``root``."""
    return transformed_detail(
        table(spark, root, "sales_extracted"), table(spark, root, "product_lookup")
    )


def output_dir(spark: SparkSession, label: str, given: str | None = None) -> str:
    """``given`` if set, else a fresh folder below the shared folder."""
    return given or scratch_path(spark, label)


# DuckDB SQL stating the expected result for the cleaning chain over ``sales_extracted``: exact
# duplicates removed, defaults filled, names upper-cased (sharp s as SS) and
# trimmed of spaces only, invalid rows dropped.
CLEANED_SALES_CTE = """
dedup AS (SELECT DISTINCT * FROM sales_extracted),
prepared AS (
  SELECT product_id,
         trim(upper(replace(coalesce(product_name, 'Unknown Product'), 'ß', 'SS')), ' ') AS product_name,
         CASE WHEN price IS NULL OR isnan(price) THEN 0.0 ELSE price END AS price,
         coalesce(quantity, 0) AS quantity,
         extraction_timestamp, extraction_job, source_system, extraction_date
  FROM dedup),
cleaned AS (
  SELECT * FROM prepared
  WHERE price >= 0 AND quantity >= 0 AND product_id IS NOT NULL)
"""

# DuckDB SQL stating the expected result for the transform job's detail rows (CTE ``detail``).
DETAIL_CTE = (
    CLEANED_SALES_CTE
    + """,
ruled AS (
  SELECT *, price * quantity AS total_amount FROM cleaned),
totals AS (
  SELECT *,
         CASE WHEN price < 50 THEN 'Low' WHEN price < 200 THEN 'Medium' ELSE 'High' END AS price_category,
         CASE WHEN total_amount > 1000 THEN 'Premium' WHEN total_amount > 500 THEN 'Standard' ELSE 'Basic' END AS discount_tier,
         sum(total_amount) OVER (PARTITION BY product_id ORDER BY extraction_timestamp
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
         CAST(year(extraction_timestamp) AS INTEGER) AS extraction_year,
         CAST(month(extraction_timestamp) AS INTEGER) AS extraction_month,
         CAST(day(extraction_timestamp) AS INTEGER) AS extraction_day
  FROM ruled),
detail AS (
  SELECT t.product_id, t.product_name, t.price, t.quantity, t.extraction_timestamp,
         t.extraction_job, t.source_system, t.extraction_date, t.total_amount,
         t.price_category, t.discount_tier, t.running_total, t.extraction_year,
         t.extraction_month, t.extraction_day,
         coalesce(l.category, 'Unknown') AS category,
         coalesce(l.supplier, 'Unknown') AS supplier
  FROM totals t LEFT JOIN product_lookup l ON t.product_id = l.product_id)
"""
)
