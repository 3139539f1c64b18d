"""Readers for the extract sources and the extracted history.

* ``read_jdbc``        the sales table of the sales database, optionally split
                       into parallel product_id ranges
* ``parse_csv_lines``  landed CSV text lines bound to columns by each file's header
* ``read_csv_files``   landed CSV files read from a folder, then parsed as above
* ``read_records``     API records brought into the sales schema
* ``read_table``       a catalog table by name
* ``read_extracted``   the extracted history, pruned to a range of partitions
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import csv_fields as cf
from ledgerline.functions.literals import date_lit
from ledgerline.schemas import SALES_SCHEMA

log = logging.getLogger(__name__)

# Sales columns and the type each CSV field is read as.
CSV_COLUMN_TYPES = [
    ("product_id", "bigint"),
    ("product_name", "string"),
    ("price", "double"),
    ("quantity", "int"),
]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    split_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole database table; errors propagate.

    With a split column, Spark issues ``num_partitions`` range queries in
    parallel. The first and last ranges are open-ended and NULL keys go to the
    first one, so every row is read exactly once whatever the bounds.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if split_column:
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return reader.load()


def conform_sales(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast the sales columns to the declared schema, adding missing ones as NULL.

    Columns are matched by name, never by position.
    """
    cols = []
    for field in SALES_SCHEMA.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, *[c for c in keep if c in df.columns])


def read_records(df: DataFrame) -> DataFrame:
    """API records in the sales schema; they carry no quantity, so it is NULL.

    ``date_created`` is kept as given text.
    """
    return conform_sales(df, keep=("date_created",))


def csv_data_lines(lines: DataFrame) -> DataFrame:
    """Attach each file's header to its data lines.

    ``lines`` holds ``file_name, line_number, line`` (and any extra columns);
    line 1 of each file is its header. Output: one row per data line with the
    trailing carriage return removed, blank lines dropped, ``fields`` split on
    commas outside quotes and ``header`` the file's column names. The header
    side has one row per file, which adaptive execution broadcasts when small.
    """
    stripped = lines.withColumn("_text", cf.strip_cr(F.col("line")))
    headers = stripped.filter(F.col("line_number") == 1).select(
        "file_name", F.split(F.col("_text"), ",", -1).alias("header")
    )
    data = stripped.filter((F.col("line_number") > 1) & (F.col("_text") != ""))
    joined = data.join(headers, on="file_name", how="inner")
    return joined.withColumn("fields", cf.split_fields(F.col("_text")))


def parse_csv_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_number")) -> DataFrame:
    """Typed sales rows from landed CSV lines, each file bound by its own header.

    Fields bind by header name, extra columns are ignored, missing trailing
    fields and empty fields are NULL, quotes are removed, other text is kept
    exactly, and a value that does not parse as its type is NULL.
    """
    data = csv_data_lines(lines)
    typed = []
    for name, kind in CSV_COLUMN_TYPES:
        value = cf.field_by_name(F.col("fields"), F.col("header"), name)
        typed.append((value if kind == "string" else value.try_cast(kind)).alias(name))
    return data.select(*typed, *keep)


def malformed_csv_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose fields cannot be read as the sales schema, with reasons.

    Reasons, in order: ``field_count`` (a count other than the header's), then
    ``product_id``, ``price`` or ``quantity`` for a non-empty field that is not
    an integer, decimal number or integer. Empty fields are not malformed.
    """
    data = csv_data_lines(lines)
    checks = [F.when(F.size("fields") != F.size("header"), F.lit("field_count"))]
    tests = {"product_id": cf.is_integer_text, "price": cf.is_decimal_text, "quantity": cf.is_integer_text}
    for name, test in tests.items():
        value = cf.field_by_name(F.col("fields"), F.col("header"), name)
        checks.append(F.when(value.isNotNull() & ~test(value), F.lit(name)))
    reasons = F.array_compact(F.array(*checks))
    return (
        data.withColumn("reasons", reasons)
        .filter(F.size("reasons") > 0)
        .select("file_name", "line_number", "line", "reasons")
    )


def csv_header_report(lines: DataFrame, expected: tuple[str, ...] = ("product_id", "product_name", "price", "quantity")) -> DataFrame:
    """One row per file describing its header against the expected columns.

    The header is checked before parsing so a file with columns out of order is
    reported instead of being bound by position.
    """
    stripped = lines.withColumn("_text", cf.strip_cr(F.col("line")))
    per_file = stripped.groupBy("file_name").agg(
        F.max(F.when(F.col("line_number") == 1, F.col("_text"))).alias("header"),
        F.count_if((F.col("line_number") > 1) & (F.col("_text") != "")).alias("data_lines"),
    )
    columns = F.split(F.col("header"), ",", -1)
    expected_arr = F.array(*[F.lit(c) for c in expected])
    has_all = F.lit(True)
    for c in expected:
        has_all = has_all & F.array_contains(F.col("columns"), F.lit(c))
    return (
        per_file.withColumn("columns", columns)
        .select(
            "file_name",
            "header",
            "columns",
            (F.col("columns") == expected_arr).alias("expected_order"),
            has_all.alias("has_required"),
            F.filter("columns", lambda x: ~x.isin(*expected)).alias("extra_columns"),
            "data_lines",
        )
    )


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files under ``path`` with their file and split offset.

    Lines end at a line feed only; a carriage return before it stays on the
    line. Files are read in splits, so a large file spreads over many tasks.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add the exact 1-based ``line_number`` of each line within its file.

    ``lines`` comes from a file scan with ``file_name`` and ``_block`` (the
    split's start offset). A split's lines reach Spark in file order, so a
    line's number is the count of lines in the file's earlier splits plus its
    position in its own split. Those counts form a small table, one row per
    split, joined back to the lines; no file is ever held in one row or task.
    """
    with_row = lines.withColumn("_row", F.monotonically_increasing_id())
    splits = with_row.groupBy("file_name", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = (
        Window.partitionBy("file_name")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    numbered = with_row.join(offsets, ["file_name", "_block"])
    number = F.col("_before") + F.col("_row") - F.col("_first") + 1
    others = [c for c in lines.columns if c not in ("_block",)]
    return numbered.select(*others, number.cast("int").alias("line_number"))


def read_csv(
    spark: SparkSession, path: str, schema=None, header: bool = True
) -> DataFrame:
    """Read well-formed headed CSV files with Spark's CSV reader.

    With ``schema`` no inference pass is made, and a header that does not
    match the schema's column names raises instead of binding by position.
    Files whose headers differ from one another belong to
    ``read_csv_files``, which binds each file by its own header.
    """
    reader = spark.read.option("header", header)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.option("enforceSchema", False).schema(schema).csv(path)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under ``path`` as ``file_name, line_number, line`` rows."""
    return number_lines(text_lines(spark, path)).select("file_name", "line_number", "line")


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed sales rows from the landed CSV files under ``path``."""
    return parse_csv_lines(read_text_files(spark, path))


def read_table(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """Read a whole catalog table by name."""
    return spark.table(f"{database}.{table}" if database else table)


def read_extracted(
    spark: SparkSession,
    path: str,
    first_date: str | dt.date | None = None,
    last_date: str | dt.date | None = None,
    partition_col: str = "extraction_date",
) -> DataFrame:
    """Read the partitioned extracted history, optionally for a date range.

    The bounds are inclusive and filter the partition column, so Spark lists
    and reads only the partitions in the range.
    """
    df = spark.read.parquet(path)
    if first_date is not None:
        df = df.filter(F.col(partition_col) >= date_lit(first_date))
    if last_date is not None:
        df = df.filter(F.col(partition_col) <= date_lit(last_date))
    return df


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Landed files that repeat the content of an earlier file under another name.

    Contents are equal when the same lines stand at the same line numbers, a
    trailing carriage return aside. Each file is reduced to its line count and
    128 bits of hash, in any order of its lines, so no file is gathered in one
    place. ``sales_rows`` is how many rows would count twice.
    """
    text = cf.strip_cr(F.col("line"))
    files = (
        lines.groupBy("file_name", "line_number", text.alias("text"))
        .agg(F.min("landed_at").alias("landed_at"))
        .groupBy("file_name")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("lines"),
            *[F.bit_xor(F.xxhash64(F.lit(i), "line_number", "text")).alias(f"hash{i}") for i in range(2)],
        )
    )
    content = ["lines", "hash0", "hash1"]
    firsts = files.groupBy(*content).agg(F.min(F.struct("landed_at", "file_name")).alias("first"))
    repeats = files.join(firsts, content).filter(F.col("file_name") != F.col("first.file_name"))
    rows = parse_csv_lines(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("sales_rows"))
    return repeats.join(rows, "file_name", "left").select(
        "file_name",
        "landed_at",
        F.col("first.file_name").alias("original_file"),
        F.col("first.landed_at").alias("original_landed_at"),
        F.coalesce("sales_rows", F.lit(0)).alias("sales_rows"),
    )
