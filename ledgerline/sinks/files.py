"""File and catalog writers.

Writers lay files out for the readers that follow: partitioned tables are
range-partitioned on the partition column and the product id, so one hot day is
split over several tasks instead of one, and each file is sorted by product id,
which gives Parquet tight min/max statistics for later filters.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import shared_dir, shuffles_removed

log = logging.getLogger(__name__)

SUPPORTED_FORMATS = ("parquet", "csv")


def _check_format(file_format: str | None) -> str:
    fmt = (file_format or "parquet").lower()
    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(f"Unsupported file format: {file_format}")
    return fmt


def write_export(df: DataFrame, path: str, file_format: str | None = "parquet") -> str:
    """Replace ``path`` with ``df`` as Parquet (default) or headed CSV.

    The format name is case-insensitive; any other format raises ``ValueError``
    before anything is written.
    """
    fmt = _check_format(file_format)
    if fmt == "parquet":
        write_parquet(df, path)
    else:
        write_csv(df, path)
    return path


def write_parquet(df: DataFrame, path: str) -> str:
    """Replace ``path`` with ``df`` as Parquet."""
    with shuffles_removed(df.sparkSession):
        df.write.mode("overwrite").parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Replace ``path`` with ``df`` as headed CSV that round-trips any text.

    Fields holding commas, quotes or line breaks are quoted, leading and
    trailing spaces are kept, and empty text is written as ``""`` while NULL
    is an empty unquoted field, so the two stay apart. Timestamps are written
    with microseconds.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


# Quoted empty fields are read as this marker and turned back into empty text,
# so they stay apart from NULL, which is written as an unquoted empty field.
_EMPTY_MARKER = "\u0000"


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files written by ``write_csv`` back with ``schema``.

    NULL and empty text are told apart: a quoted empty field is empty text,
    an unquoted empty field is NULL.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARKER)
        .option("multiLine", True)
        .option("enforceSchema", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )
    text = [f.name for f in schema.fields if f.dataType.simpleString() == "string"]
    return raw.withColumns(
        {c: F.when(F.col(c) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(c)) for c in text}
    )


def layout_for_partitions(
    df: DataFrame,
    partition_cols: Sequence[str],
    cluster_col: str | None = "product_id",
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Range-partition on the partition columns, a clustering column and a row hash, and sort.

    Range partitioning samples the keys, so a day holding a large share of the
    rows is spread over several tasks, and by the hash even one product's day; sorting within each task lets the file
    writer stream partitions without another sort. Columns in ``derived`` follow from the
    others by the given expressions: they are computed after the rows have moved.
    """
    columns, derived = df.columns, derived or {}
    df = df.drop(*derived)
    keys = list(partition_cols)
    if cluster_col and cluster_col in df.columns and cluster_col not in keys:
        keys.append(cluster_col)
    hashed = [f.name for f in df.schema if "map<" not in f.dataType.simpleString()]
    laid_out = df.repartitionByRange(*keys, F.xxhash64(*hashed)).sortWithinPartitions(*keys)
    return laid_out.withColumns(derived).select(*columns)


def counted(df: DataFrame, observation: Observation | None, metrics: Sequence[Column] = ()) -> DataFrame:
    """``df`` with a row count and ``metrics`` attached to ``observation``, if one is given.

    Callers attach it after any range repartitioning, so the sampling pass of
    the range partitioner is not counted.
    """
    if observation is None:
        return df
    return df.observe(observation, F.count(F.lit(1)).alias("rows"), *metrics)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = ("extraction_date",),
    cluster_col: str | None = "product_id",
    observation: Observation | None = None,
    small: bool = False,
) -> str:
    """Replace ``path`` with ``df`` partitioned by ``partition_cols``.

    Partition columns the frame lacks are dropped from the list, so a table
    without them is written unpartitioned instead of failing. With an
    ``observation``, the written row count is reported through it. ``small``
    marks a table with few rows per partition value (a summary): it is
    hash-partitioned on the partition columns, one file per value, without
    the sampling pass of range partitioning.
    """
    cols = [c for c in partition_cols if c in df.columns]
    if not cols:
        return write_parquet(counted(df, observation), path)
    if small:
        laid_out = counted(df.repartition(*cols), observation)
    else:
        laid_out = counted(layout_for_partitions(df, cols, cluster_col), observation)
    with shuffles_removed(df.sparkSession):
        laid_out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*cols).parquet(path)
    return path


def write_daily_partition(
    df: DataFrame,
    path: str,
    partition_col: str = "extraction_date",
    cluster_col: str | None = "product_id",
    observation: Observation | None = None,
) -> str:
    """Replace only the partitions present in ``df`` under ``path``; keep the rest.

    Dynamic partition overwrite rewrites exactly the days in the batch, so a
    re-run of the same day replaces it and leaves every other day untouched.
    A batch normally holds one day, so there is no shuffle: every input task
    writes its own file of the day, sorted by product id.
    """
    keys = [partition_col] + ([cluster_col] if cluster_col and cluster_col in df.columns else [])
    laid_out = counted(df.sortWithinPartitions(*keys), observation)
    (
        laid_out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    return path


def register_table(
    spark: SparkSession, path: str, table: str, database: str | None = None
) -> str:
    """Register the Parquet folder ``path`` as catalog table ``database.table``.

    Data is written once; the catalog only points at it. Registering again
    replaces the definition without touching the files. A new database is
    placed below the shared folder.
    """
    name = f"{database}.{table}" if database else table
    if database:
        ensure_database(spark, database)
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(name)}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"ALTER TABLE {_quoted(name)} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    return name


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create catalog database ``database`` below the shared folder if missing."""
    location = f"{shared_dir(spark)}/ledgerline/catalog/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))
