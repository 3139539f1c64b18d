"""Partial sums of sales that are kept between runs and combined when they are read.

One row holds what a product sold on one day, as filed under one extraction date.
Such rows can be added up to every summary, so a date that is loaded again replaces
its own rows and no other date is computed anew. Categories are looked up on reading:
a product that moves to another one needs no new sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.rules import total_amount


def partial_totals(cleaned: DataFrame) -> DataFrame:
    """Revenue, number and largest amount of the sales of each date, product, name and day.

    ``sale_day`` is the day of the extraction instant, which a late or repeated run may
    file under another ``extraction_date``.
    """
    day = F.to_date("extraction_timestamp").alias("sale_day")
    return cleaned.groupBy("extraction_date", "product_id", "product_name", day).agg(
        F.sum(total_amount()).alias("revenue"),
        F.count(F.lit(1)).alias("sales"),
        F.max(total_amount()).alias("largest_sale"),
    )


def daily_summary(totals: DataFrame) -> DataFrame:
    """``summaries.daily_sales_summary`` from partial sums with their categories."""
    revenue, sales = F.sum("revenue"), F.sum("sales")
    return totals.groupBy("extraction_date", "category").agg(
        revenue.alias("daily_revenue"),
        sales.alias("daily_transaction_count"),
        (revenue / sales).alias("daily_avg_transaction"),
        F.max("largest_sale").alias("daily_max_transaction"),
        F.lit("daily").alias("aggregation_level"),
    )


def product_summary(totals: DataFrame) -> DataFrame:
    """``summaries.product_sales_summary`` from partial sums with their categories."""
    revenue, sales = F.sum("revenue"), F.sum("sales")
    return totals.groupBy("product_id", "product_name", "category").agg(
        revenue.alias("product_total_revenue"),
        sales.alias("product_transaction_count"),
        (revenue / sales).alias("product_avg_transaction"),
        F.lit("product").alias("aggregation_level"),
    )


def opening_balances(totals: DataFrame) -> DataFrame:
    """What each product had sold before each of its days: ``product_id, sale_day, opening``."""
    per_day = totals.groupBy("product_id", "sale_day").agg(F.sum("revenue").alias("revenue"))
    earlier = Window.partitionBy("product_id").orderBy("sale_day").rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select("product_id", "sale_day", F.coalesce(F.sum("revenue").over(earlier), F.lit(0.0)).alias("opening"))


def running_totals(cleaned: DataFrame, totals: DataFrame) -> DataFrame:
    """``rules.running_totals`` of the days that ``cleaned`` has all sales of.

    Earlier days come from ``totals`` and their sales are not read. Each window covers
    one day of a product, so the instants of a hot product spread over tasks. Sales
    without an instant come before all others. ``day`` is taken from the instant when
    absent; sales that are partitioned on product and ``day`` are not shuffled to be summed.
    """
    if "day" not in cleaned.columns:
        cleaned = cleaned.withColumn("day", F.to_date("extraction_timestamp"))
    instants = cleaned.groupBy("product_id", "day", "extraction_timestamp").agg(F.sum(total_amount()).alias("amount"))
    so_far = Window.partitionBy("product_id", "day").orderBy("extraction_timestamp")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = instants.withColumn("amount", F.sum("amount").over(so_far))
    opening = opening_balances(totals)
    same_day = within["product_id"].eqNullSafe(opening["product_id"]) & F.col("day").eqNullSafe(F.col("sale_day"))
    return within.join(opening, same_day).select(
        within["product_id"], "extraction_timestamp", (F.col("opening") + F.col("amount")).alias("running_total")
    )
