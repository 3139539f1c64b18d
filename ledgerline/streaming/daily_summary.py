"""The daily revenue summary kept current as extracted rows arrive.

Every micro-batch stores its rows by extraction date and then summarises again the
dates that it holds, from all rows stored for them. A row counts however late it
arrives, exact duplicates count once, and a batch that is replayed after a restart
changes nothing. The work of a batch follows the dates it touches, not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.operators.cleaning import default_values, valid_sale
from ledgerline.operators.enrich import enrich_products
from ledgerline.schemas import EXTRACTED_COLUMNS, EXTRACTED_SCHEMA
from ledgerline.session import stored_at

SUMMARY_COLUMNS = [
    "extraction_date",
    "category",
    "daily_revenue",
    "daily_transaction_count",
    "daily_avg_transaction",
    "daily_max_transaction",
    "aggregation_level",
]


def summarize_dates(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """The daily summary of extracted rows, exact duplicates counted once."""
    defaults = {k: v for k, v in default_values().items() if k != "product_name"}
    cleaned = rows.select(*EXTRACTED_COLUMNS).distinct().withColumns(defaults).filter(valid_sale())
    amounts = cleaned.withColumn("total_amount", F.col("price") * F.col("quantity"))
    totals = enrich_products(amounts, lookup).groupBy("extraction_date", "category").agg(
        F.sum("total_amount").alias("daily_revenue"),
        F.count(F.lit(1)).alias("daily_transaction_count"),
        F.max("total_amount").alias("daily_max_transaction"),
    )
    average = F.col("daily_revenue") / F.col("daily_transaction_count")
    return totals.withColumns(
        {"daily_avg_transaction": average, "aggregation_level": F.lit("daily")}
    ).select(*SUMMARY_COLUMNS)


def rows_of_dates(spark: SparkSession, schema: StructType, own: str, rows_path: str) -> DataFrame:
    """All rows stored for the dates of one batch.

    The dates, at most one for each day of the history, become part of the filter, so
    only their partitions are listed and read.
    """
    found = spark.read.parquet(own).select(F.col("extraction_date").cast("date")).distinct().collect()
    dates = [row[0] for row in found]
    arrived = spark.read.schema(schema.add("batch", "long")).parquet(rows_path)
    wanted = F.col("extraction_date").isin([d for d in dates if d is not None])
    return arrived.filter(wanted | F.col("extraction_date").isNull() if None in dates else wanted)


def add_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, lookup: DataFrame, rows_path: str, summary_path: str
) -> None:
    """Store a batch's rows, then summarise again the dates that it holds.

    The batch's own folder is overwritten, so one that is replayed counts once.
    """
    own = f"{rows_path}/batch={batch_id}"
    batch.write.mode("overwrite").partitionBy("extraction_date").parquet(own)
    if not stored_at(spark, own):  # nothing arrived
        return
    summary = summarize_dates(rows_of_dates(spark, batch.schema, own, rows_path), lookup)
    (
        summary.repartition("extraction_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("extraction_date")
        .parquet(summary_path)
    )


def start_daily_summary(
    spark: SparkSession,
    source: str,
    lookup: DataFrame,
    summary_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping the daily summary at ``summary_path`` current from ``source``.

    ``source`` is a folder or glob of Parquet files of extracted rows. Arrived
    rows are kept by date beside the checkpoint, in ``<checkpoint>-rows``.
    """
    reader = spark.readStream.schema(EXTRACTED_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    rows_path = f"{checkpoint.rstrip('/')}-rows"
    writer = (
        reader.parquet(source)
        .writeStream.foreachBatch(
            lambda batch, batch_id: add_batch(spark, batch, batch_id, lookup, rows_path, summary_path)
        )
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def summary_table(spark: SparkSession, summary_path: str) -> DataFrame:
    """The stored summary in its declared column order."""
    return spark.read.parquet(summary_path).select(*SUMMARY_COLUMNS)
