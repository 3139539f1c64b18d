"""Summaries and running totals from partial sums that one run leaves for the next.

``refresh_totals`` brings the sums of some extraction dates up to date; everything else
here reads them. A nightly run so reads the sales of its own dates, not the history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import kept_totals as ops
from ledgerline.operators.cleaning import clean_sales
from ledgerline.operators.enrich import enrich_products
from ledgerline.plans.common import output_dir, table
from ledgerline.sinks.tableset import TableSet

TOTALS = "sales_totals"


def _among(date: Column, dates: Collection[dt.date | None]) -> Column:
    """Whether ``date`` is one of ``dates``, as literals that select partitions; None stands for no date."""
    known = date.isin([d for d in dates if d is not None])
    return known | date.isNull() if None in dates else known


def _clean_by_day(extracted: DataFrame) -> DataFrame:
    """Cleaned sales with their ``day``, shuffled once for cleaning and for the running totals."""
    dated = extracted.withColumn("day", F.to_date("extraction_timestamp"))
    return clean_sales(dated, partition_by=("product_id", "day"))


def refresh_totals(tables: TableSet, extracted: DataFrame, dates: Collection[dt.date | None] | None = None) -> None:
    """Sum up the extracted sales of ``dates`` anew, or of all dates.

    The sums of other dates stay as they are. A date without sales any more loses its sums.
    """
    rows = extracted if dates is None else extracted.filter(_among(F.col("extraction_date"), dates))
    with tables.change() as change:
        if dates is not None:
            change.drop_partitions(TOTALS, dates)
        totals = ops.partial_totals(clean_sales(rows, partition_by=("extraction_date", "product_id")))
        change.replace_partitions(TOTALS, totals, "extraction_date", keep_others=dates is not None)


def running_totals_of_days(tables: TableSet, extracted: DataFrame, days: Collection[dt.date | None]) -> DataFrame:
    """Running total of each product at each instant of ``days``.

    The sums tell which extraction dates hold sales of those days; only these are read.
    """
    totals = tables.read(TOTALS)
    dates = [row[0] for row in totals.filter(_among(F.col("sale_day"), days)).select("extraction_date").distinct().collect()]
    rows = extracted.filter(_among(F.col("extraction_date"), dates) & _among(F.to_date("extraction_timestamp"), days))
    return ops.running_totals(_clean_by_day(rows), totals)


def _all_totals(spark: SparkSession, root: str, totals_path: str | None) -> DataFrame:
    tables = TableSet(spark, output_dir(spark, "kept-totals", totals_path))
    refresh_totals(tables, table(spark, root, "sales_extracted"))
    return tables.read(TOTALS)


def daily_summary_from_totals(spark: SparkSession, root: str, totals_path: str | None = None) -> DataFrame:
    """The daily sales summary, combined from sums kept for each extraction date."""
    totals = _all_totals(spark, root, totals_path)
    return ops.daily_summary(enrich_products(totals, table(spark, root, "product_lookup")))


def product_summary_from_totals(spark: SparkSession, root: str, totals_path: str | None = None) -> DataFrame:
    """The product sales summary, combined from sums kept for each extraction date."""
    totals = _all_totals(spark, root, totals_path)
    return ops.product_summary(enrich_products(totals, table(spark, root, "product_lookup")))


def running_total_from_totals(spark: SparkSession, root: str, totals_path: str | None = None) -> DataFrame:
    """Cumulative revenue per product at each instant, day by day from opening balances."""
    totals = _all_totals(spark, root, totals_path)
    return ops.running_totals(_clean_by_day(table(spark, root, "sales_extracted")), totals)
