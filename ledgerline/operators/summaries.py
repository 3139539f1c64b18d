"""Summaries of transformed sales: daily, per product, top products, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import half_up, stored_cents


def daily_sales_summary(df: DataFrame) -> DataFrame:
    """Revenue, count, mean and largest transaction per (extraction_date, category).

    Spark aggregates partially on every partition before the shuffle, so the
    exchange carries one row per group and partition, never the sales rows.
    """
    grouped = df.groupBy("extraction_date", "category").agg(
        F.sum("total_amount").alias("daily_revenue"),
        F.count(F.lit(1)).alias("daily_transaction_count"),
        F.max("total_amount").alias("daily_max_transaction"),
    )
    return grouped.select(
        "extraction_date",
        "category",
        "daily_revenue",
        "daily_transaction_count",
        (F.col("daily_revenue") / F.col("daily_transaction_count")).alias(
            "daily_avg_transaction"
        ),
        "daily_max_transaction",
        F.lit("daily").alias("aggregation_level"),
    )


def product_sales_summary(df: DataFrame) -> DataFrame:
    """Revenue, count and mean transaction per (product_id, product_name, category)."""
    grouped = df.groupBy("product_id", "product_name", "category").agg(
        F.sum("total_amount").alias("product_total_revenue"),
        F.count(F.lit(1)).alias("product_transaction_count"),
    )
    return grouped.select(
        "product_id",
        "product_name",
        "category",
        "product_total_revenue",
        "product_transaction_count",
        (F.col("product_total_revenue") / F.col("product_transaction_count")).alias(
            "product_avg_transaction"
        ),
        F.lit("product").alias("aggregation_level"),
    )


def product_totals(product_summary: DataFrame) -> DataFrame:
    """Total revenue and count of each product_id, as summed, with its name and category.

    The name is the one whose group has the most transactions, ties to the smallest
    name; the category is the product's first in code-point order. Two aggregations,
    the first by (id, name), the second by id; no join.
    """
    by_name = product_summary.groupBy("product_id", "product_name").agg(
        F.sum("product_transaction_count").alias("_name_count"),
        F.sum("product_total_revenue").alias("_name_revenue"),
        F.min("category").alias("_category"),
    )
    return by_name.groupBy("product_id").agg(
        F.sum("_name_count").alias("_count"),
        F.sum("_name_revenue").alias("_revenue"),
        F.min("_category").alias("category"),
        F.min(
            F.struct(
                (F.lit(0) - F.col("_name_count")).alias("neg_count"),
                F.col("product_name").alias("name"),
            )
        )["name"].alias("product_name"),
    )


def product_summary_by_id(product_summary: DataFrame) -> DataFrame:
    """Collapse the product summary to exactly one row per product_id.

    Counts and revenues are added; revenue and mean are rounded half up to
    cents from the exact total. See ``product_totals`` for name and category.
    """
    exact_revenue = F.col("_revenue").try_cast("decimal(38,10)")
    return product_totals(product_summary).select(
        "product_id",
        "product_name",
        "category",
        stored_cents("_revenue", 15).alias("product_total_revenue"),
        F.col("_count").cast("int").alias("product_transaction_count"),
        half_up(
            F.try_divide(exact_revenue, F.col("_count").cast("decimal(20,0)")), 12
        ).alias("product_avg_transaction"),
        F.lit("product").alias("aggregation_level"),
    )


def top_products(product_summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of highest revenue, ranked 1..k with a total tie order.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of at most k rows per partition, never a full sort.
    """
    ordered = product_summary.orderBy(
        F.desc("product_total_revenue"),
        F.asc("product_id"),
        F.asc("product_name"),
        F.asc("category"),
    ).limit(k)
    rank = F.row_number().over(
        Window.orderBy(
            F.desc("product_total_revenue"),
            F.asc("product_id"),
            F.asc("product_name"),
            F.asc("category"),
        )
    )
    return ordered.select(
        rank.cast("int").alias("rank"),
        "product_id",
        "product_name",
        "category",
        "product_total_revenue",
        "product_transaction_count",
    )


def revenue_reconciliation(
    detail: DataFrame, daily: DataFrame, product: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """One row comparing revenue and row counts of detail, daily and product outputs.

    The three inputs are tagged and unioned, then reduced by a single
    aggregation, so the check is one job with partial aggregation everywhere.
    """
    tagged = (
        detail.select(
            F.lit("detail").alias("_part"),
            F.col("total_amount").alias("_revenue"),
            F.lit(1).cast("bigint").alias("_rows"),
        )
        .unionByName(
            daily.select(
                F.lit("daily").alias("_part"),
                F.col("daily_revenue").alias("_revenue"),
                F.col("daily_transaction_count").cast("bigint").alias("_rows"),
            )
        )
        .unionByName(
            product.select(
                F.lit("product").alias("_part"),
                F.col("product_total_revenue").alias("_revenue"),
                F.col("product_transaction_count").cast("bigint").alias("_rows"),
            )
        )
    )

    def part_sum(part: str, column: str):
        return F.sum(F.when(F.col("_part") == part, F.col(column)))

    row = tagged.agg(
        part_sum("detail", "_revenue").alias("detail_revenue"),
        part_sum("daily", "_revenue").alias("daily_revenue"),
        part_sum("product", "_revenue").alias("product_revenue"),
        F.coalesce(part_sum("detail", "_rows"), F.lit(0)).alias("detail_rows"),
        F.coalesce(part_sum("daily", "_rows"), F.lit(0)).alias("daily_rows"),
        F.coalesce(part_sum("product", "_rows"), F.lit(0)).alias("product_rows"),
    )
    revenue = [
        F.coalesce(F.col(c), F.lit(0.0))
        for c in ("detail_revenue", "daily_revenue", "product_revenue")
    ]
    consistent = (
        (F.abs(revenue[0] - revenue[1]) <= tolerance)
        & (F.abs(revenue[0] - revenue[2]) <= tolerance)
        & (F.abs(revenue[1] - revenue[2]) <= tolerance)
        & (F.col("detail_rows") == F.col("daily_rows"))
        & (F.col("detail_rows") == F.col("product_rows"))
    )
    return row.withColumn("consistent", consistent)


def extraction_profile(df: DataFrame) -> DataFrame:
    """Rows, runs and NULL ids and names per (extraction_date, source_system)."""
    return df.groupBy("extraction_date", "source_system").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("extraction_timestamp").alias("runs"),
        F.count_if(F.col("product_id").isNull()).alias("null_product_id"),
        F.count_if(F.col("product_name").isNull()).alias("null_product_name"),
    )


def late_extractions(df: DataFrame) -> DataFrame:
    """Rows whose extraction_date is not the date of their extraction_timestamp.

    Grouped by (extraction_date, source_system, extraction_job): row count,
    the smallest and largest number of days from the filed date to the run
    date (negative when a run before midnight filed under the next day), and
    the number of distinct runs.
    """
    run_date = F.to_date("extraction_timestamp")
    late = df.filter(run_date != F.col("extraction_date")).withColumn(
        "_days", F.datediff(run_date, F.col("extraction_date"))
    )
    return late.groupBy("extraction_date", "source_system", "extraction_job").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("_days").alias("min_days_late"),
        F.max("_days").alias("max_days_late"),
        F.count_distinct("extraction_timestamp").alias("runs"),
    )


def revenue_rollup(detail: DataFrame) -> DataFrame:
    """Revenue by month, category and supplier with subtotals, a grand total and shares.

    ``share`` is a line's part of the line one level up. Rows are summed per
    product first, so the subtotals are built from far fewer rows than ``detail``.
    """
    names = ["month", "category", "supplier"]
    per_product = (
        detail.withColumn("month", F.trunc("extraction_date", "month"))
        .groupBy(*names, "product_id")
        .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("transactions"))
    )
    lines = per_product.rollup(*names).agg(
        F.grouping_id().alias("summed"),
        F.sum("revenue").alias("revenue"),
        F.sum("transactions").alias("transactions"),
        F.count_distinct("product_id").alias("products"),
    )
    # grouping_id sets one bit for each column that is summed over.
    levels = {0: "supplier", 1: "category", 3: "month", 7: "total"}
    revenue, summed = F.col("revenue"), F.col("summed")
    category = F.max(F.when(summed == 1, revenue)).over(Window.partitionBy("month", "category"))
    month = F.max(F.when(summed == 3, revenue)).over(Window.partitionBy("month"))
    total = per_product.agg(F.sum("revenue")).scalar()
    lines = lines.withColumn("above", F.when(summed == 0, category).when(summed == 1, month))
    above = F.when(summed == 3, total).otherwise(F.col("above"))
    level = F.coalesce(*[F.when(summed == bits, F.lit(name)) for bits, name in levels.items()])
    return lines.select(
        level.alias("level"), *names, "revenue", "transactions", "products",
        F.try_divide(revenue, above).alias("share"),
    )
