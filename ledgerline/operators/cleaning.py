"""Cleaning of extracted sales rows.

The order is fixed: exact duplicates go first, then missing values get
defaults, names are normalised and invalid rows are dropped. Rows that become
equal only after the defaults or the name change therefore all survive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.names import normalize_name

DEFAULT_NAME = "Unknown Product"
# Rows moved to one task to be compared with each other: it may have to hold all of them.
ROWS_PER_TASK = 500_000


def rejection_rules() -> list[tuple[str, Column]]:
    """Validity rules in reporting order: (reason, predicate that breaks the rule)."""
    return [
        ("missing_product_id", F.col("product_id").isNull()),
        ("negative_price", F.col("price") < 0),
        ("negative_quantity", F.col("quantity") < 0),
    ]


def tasks_for(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many tasks share the rows of ``df``, which are counted: at least one for every core."""
    return max(-(-df.count() // rows_per_task), df.sparkSession.sparkContext.defaultParallelism)


def gather_equal(df: DataFrame, columns: Sequence[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Move rows that are equal in ``columns`` to one task, about ``rows_per_task`` rows to each.

    More rows make more tasks, not larger ones, whatever the session's number of shuffle
    partitions is.
    """
    return df.repartition(tasks_for(df, rows_per_task), *columns)


def deduplicate(
    df: DataFrame, subset: Sequence[str] | None = None, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Keep each distinct row once.

    All columns are compared unless ``subset`` is given; NULL equals NULL and
    NaN equals NaN. Rows are shuffled before they are compared, so a task holds
    a bounded number of distinct rows, however large the input and its files are.
    They are shuffled on the compared columns, or on ``partition_by``, which must be
    some of them.
    """
    compared = list(subset or df.columns)
    return gather_equal(df, partition_by or compared).dropDuplicates(compared)


def default_values(name: str = DEFAULT_NAME) -> dict[str, Column]:
    """Default expressions for missing name, price (NULL or NaN) and quantity."""
    return {
        "product_name": F.coalesce(F.col("product_name"), F.lit(name)),
        "price": F.nanvl(F.coalesce(F.col("price"), F.lit(0.0)), F.lit(0.0)),
        "quantity": F.coalesce(F.col("quantity"), F.lit(0)),
    }


def fill_defaults(df: DataFrame, name: str = DEFAULT_NAME) -> DataFrame:
    """Missing name becomes ``name``, NULL or NaN price 0.0, NULL quantity 0."""
    return df.withColumns(default_values(name))


def normalize_names(df: DataFrame, column: str = "product_name") -> DataFrame:
    """Upper-case and trim spaces from product names."""
    return df.withColumn(column, normalize_name(column))


def valid_sale() -> Column:
    """Rows with a product id and no negative price or quantity."""
    return (
        (F.col("price") >= 0)
        & (F.col("quantity") >= 0)
        & F.col("product_id").isNotNull()
    )


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep rows that pass every validity rule."""
    return df.filter(valid_sale())


def prepare(df: DataFrame, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate, fill defaults and normalise names, without the validity filter.

    The deduplication runs in the partitioning on ``partition_by``, if given, and
    later operators that group or join on the same columns need no further shuffle.
    """
    deduped = deduplicate(df, partition_by=partition_by)
    filled = deduped.withColumns(default_values())
    return filled.withColumn("product_name", normalize_name("product_name"))


def clean_sales(df: DataFrame, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate, default, normalise and validate extracted sales rows."""
    return filter_valid(prepare(df, partition_by))


def rejected_rows(df: DataFrame) -> DataFrame:
    """Rows that cleaning drops, with the rules they break in ``reasons``.

    The input is deduplicated, defaulted and normalised exactly as for
    ``clean_sales``; the output and ``clean_sales`` partition that frame.
    """
    prepared = prepare(df)
    reasons = F.array_compact(
        F.array(*[F.when(rule, F.lit(reason)) for reason, rule in rejection_rules()])
    )
    return prepared.withColumn("reasons", reasons).filter(F.size("reasons") > 0)


def cleaning_audit(df: DataFrame) -> DataFrame:
    """One row counting input, duplicate, invalid and final rows of cleaning.

    One shuffle: rows are moved together, then grouped once by all columns, and
    validity is judged on each distinct row with the defaults applied, which is
    what cleaning keeps.
    """
    columns = df.columns
    distinct = gather_equal(df, columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    defaults = default_values()
    keep = (
        (defaults["price"] >= 0)
        & (defaults["quantity"] >= 0)
        & F.col("product_id").isNotNull()
    )
    totals = distinct.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("input_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(keep).alias("final_rows"),
    )
    return totals.select(
        "input_rows",
        (F.col("input_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        (F.col("distinct_rows") - F.col("final_rows")).alias("invalid_rows"),
        "final_rows",
    )


def first_extractions(
    df: DataFrame,
    keys: Sequence[str] = ("product_id", "product_name", "price", "quantity", "source_system"),
) -> DataFrame:
    """The earliest extraction of each distinct combination of ``keys``.

    Re-extracted source rows keep only their first appearance: the smallest
    ``extraction_timestamp``, then the smallest ``extraction_date``, then the
    smallest ``extraction_job``. A ``min`` over a struct does this in one
    aggregation. Rows are shuffled on the keys first, so a task holds a bounded number
    of keys, however large the input and its files are.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order = ["extraction_timestamp", "extraction_date", "extraction_job"]
    order = [c for c in order if c in others] + [c for c in others if c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    picked = gather_equal(df, keys).groupBy(*keys).agg(first)
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order]).select(
        *df.columns
    )
