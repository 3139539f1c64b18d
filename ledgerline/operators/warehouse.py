"""Warehouse operators on plain Parquet: conformance, keys, ids, hashes, merges.

Parquet tables enforce no primary key, check or NOT NULL constraint, so these
operators do it: they return offending rows, assign surrogate ids, merge
summaries by key and replace changed fact partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.fingerprint import fingerprint
from ledgerline.functions.literals import date_lit, ts_lit
from ledgerline.functions.money import cents
from ledgerline.operators.cleaning import tasks_for
from ledgerline.session import materialize

# Rows per id-assignment task: hot groups are split into buckets of about this size.
ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class ColumnSpec:
    """Declared type facts of one warehouse column."""

    name: str
    required: bool = False
    max_length: int | None = None
    fits: str | None = None


# The fact table's declared columns, in reporting order.
FACT_SPEC = [
    ColumnSpec("product_id", required=True, fits="int"),
    ColumnSpec("product_name", required=True, max_length=255),
    ColumnSpec("price", required=True, fits="decimal(10,2)"),
    ColumnSpec("quantity", required=True),
    ColumnSpec("total_amount", required=True, fits="decimal(12,2)"),
    ColumnSpec("extraction_timestamp", required=True),
    ColumnSpec("extraction_date", required=True),
    ColumnSpec("category", max_length=100),
    ColumnSpec("supplier", max_length=255),
    ColumnSpec("price_category", max_length=50),
    ColumnSpec("discount_tier", max_length=50),
]


PRODUCT_DIM_SPEC = [
    ColumnSpec("category", max_length=100),
    ColumnSpec("price_category", max_length=50),
    ColumnSpec("product_id", fits="int"),
    ColumnSpec("product_name", max_length=255),
    ColumnSpec("supplier", max_length=255),
]
DAILY_SUMMARY_SPEC = [
    ColumnSpec("category", max_length=100),
    ColumnSpec("daily_avg_transaction", fits="decimal(12,2)"),
    ColumnSpec("daily_max_transaction", fits="decimal(12,2)"),
    ColumnSpec("daily_revenue", fits="decimal(15,2)"),
    ColumnSpec("daily_transaction_count", fits="int"),
]
PRODUCT_SUMMARY_SPEC = [
    ColumnSpec("category", max_length=100),
    ColumnSpec("product_avg_transaction", fits="decimal(12,2)"),
    ColumnSpec("product_id", fits="int"),
    ColumnSpec("product_name", max_length=255),
    ColumnSpec("product_total_revenue", fits="decimal(15,2)"),
    ColumnSpec("product_transaction_count", fits="int"),
]


def _breaks(spec: ColumnSpec) -> Column:
    c = F.col(spec.name)
    broken = F.lit(False)
    if spec.required:
        broken = broken | c.isNull()
    if spec.max_length is not None:
        broken = broken | (F.coalesce(F.length(c), F.lit(0)) > spec.max_length)
    if spec.fits is not None:
        if spec.fits.startswith("decimal"):
            converted = cents(c, int(spec.fits[8:].split(",")[0]))
        else:
            converted = c.try_cast(spec.fits)
        broken = broken | (c.isNotNull() & converted.isNull())
    return broken


def conform_to_schema(df: DataFrame, spec: Sequence[ColumnSpec] = FACT_SPEC) -> DataFrame:
    """Add ``failed`` (the failing columns in spec order) and ``accepted``."""
    present = [s for s in spec if s.name in df.columns]
    failed = F.array_compact(F.array(*[F.when(_breaks(s), F.lit(s.name)) for s in present]))
    return df.withColumn("failed", failed.cast("array<string>")).withColumn(
        "accepted", F.size("failed") == 0
    )


def unique_key_violations(
    df: DataFrame, keys: Sequence[str], collect: Sequence[str] = ()
) -> DataFrame:
    """Keys held by more than one row, with row counts and sorted distinct values.

    NULL keys are not reported. ``<column>_values`` lists the distinct values
    of each column in ``collect`` in code-point order.
    """
    keys = list(keys)
    nonnull = df
    for k in keys:
        nonnull = nonnull.filter(F.col(k).isNotNull())
    grouped = nonnull.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.array_sort(F.collect_set(c)).alias(f"{c}_values") for c in collect],
    )
    return grouped.filter(F.col("row_count") > 1)


def foreign_key_violations(
    child: DataFrame, parent: DataFrame, child_key: str, parent_key: str
) -> DataFrame:
    """Distinct non-NULL child keys missing from the parent, with their row counts.

    The child is reduced to one row per key (with partial aggregation) before
    the anti join, so the join moves keys, not rows.
    """
    counts = (
        child.filter(F.col(child_key).isNotNull())
        .groupBy(child_key)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    keys = parent.select(F.col(parent_key).alias(child_key)).distinct()
    return counts.join(keys, on=child_key, how="left_anti")


def date_dimension(
    spark: SparkSession,
    first: str | dt.date,
    last: str | dt.date,
    holidays: DataFrame | None = None,
    holiday_col: str = "holiday_date",
) -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive.

    Weekdays run 1 (Monday) to 7 (Sunday); Saturday and Sunday are weekend
    days. A day is a holiday when it appears in ``holidays``; a day listed
    twice still gives one row. The holiday side is cut to the range and made
    distinct, so it never exceeds the dimension itself.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(date_lit(first), date_lit(last), F.expr("INTERVAL 1 DAY"))).alias(
            "date_key"
        )
    )
    dim = days.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.month("date_key").alias("month"),
        F.dayofmonth("date_key").alias("day"),
        F.quarter("date_key").alias("quarter"),
        F.date_format("date_key", "MMMM").alias("month_name"),
        (F.weekday("date_key") + 1).alias("day_of_week"),
        F.date_format("date_key", "EEEE").alias("day_name"),
        (F.weekday("date_key") >= 5).alias("is_weekend"),
    )
    if holidays is None:
        return dim.withColumn("is_holiday", F.lit(False))
    marked = (
        holidays.select(F.col(holiday_col).alias("date_key"))
        .filter(
            (F.col("date_key") >= date_lit(first)) & (F.col("date_key") <= date_lit(last))
        )
        .distinct()
        .withColumn("is_holiday", F.lit(True))
    )
    return dim.join(F.broadcast(marked), "date_key", "left").withColumn(
        "is_holiday", F.coalesce(F.col("is_holiday"), F.lit(False))
    )


def with_record_hash(df: DataFrame) -> DataFrame:
    """Add ``record_hash``; ``total_amount`` is price * quantity when absent."""
    if "total_amount" not in df.columns:
        df = df.withColumn("total_amount", F.col("price") * F.col("quantity"))
    return df.withColumn("record_hash", fingerprint())


def _join_with_nulls(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` in which NULL matches NULL; the keys appear once."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys]
    return left.join(renamed, same).drop(*(f"_right_{k}" for k in keys))


def assign_ids(
    df: DataFrame,
    start: int = 0,
    order_col: str | None = "extraction_date",
    id_col: str = "sales_id",
    rows_per_task: int = ROWS_PER_TASK,
    staged: list[str] | None = None,
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Number the rows ``start + 1`` to ``start + N``, every id used once.

    Rows of a smaller ``order_col`` value get smaller ids, NULL first; within one value
    the order follows a hash of the row, so the same input gives the same
    ids. The work is split so no task holds a hot group:

    1. identical rows are folded into one row with a copy count (partial
       aggregation folds them before the shuffle), and a row with more than
       ``rows_per_task`` copies is cut into chunks of at most that many;
    2. each ``order_col`` value is cut into hash buckets of about
       ``rows_per_task`` rows, chunks of one row landing in different buckets;
    3. a small table of bucket sizes gives each bucket its first id;
    4. ids are numbered within buckets and each chunk expands to its ids.

    The folded chunks are written once to the shared folder, so the input is
    computed once although the numbering reads it three times. So are the bucket
    numbers and offsets: Spark then knows how small they are and sends them to the
    rows, which move once, to be numbered. ``derived`` names columns that follow from the
    others, with their expressions: they take part in the order of the ids, but are
    computed again at the end, not stored and moved. When ``staged`` is given, the folders'
    paths are appended to it so the caller can remove them once the numbered rows
    are written.
    """
    derived = derived or {}
    cols = [c for c in df.columns if c not in derived]
    group_col = order_col or "_all"
    source = df if order_col else df.withColumn("_all", F.lit(0))
    keys = cols if order_col else [*cols, "_all"]
    folded = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    chunk = F.explode(
        F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / F.lit(rows_per_task)))
    )
    chunks = (
        folded.withColumn("_chunk", chunk)
        .withColumn(
            "_n", F.least(F.lit(rows_per_task).cast("long"), F.col("_copies") - F.col("_chunk") * rows_per_task)
        )
        .withColumn("_h", F.xxhash64(*(derived.get(c, F.col(c)) for c in df.columns), "_chunk"))
        .drop("_copies")
    )
    chunks = materialize(chunks, "id-chunks", staged)
    buckets = chunks.groupBy(group_col).agg(
        F.greatest(F.lit(1), F.ceil(F.sum("_n") / F.lit(rows_per_task))).alias("_buckets")
    )
    buckets = materialize(buckets, "id-buckets", staged)
    bucketed = _join_with_nulls(chunks, buckets, [group_col]).withColumn(
        "_bucket", F.pmod(F.col("_h"), F.col("_buckets"))
    )
    sizes = bucketed.groupBy(group_col, "_bucket").agg(F.sum("_n").alias("_size"))
    running = Window.orderBy(group_col, "_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = sizes.select(
        group_col, "_bucket", (F.sum("_size").over(running) - F.col("_size")).alias("_offset")
    )
    offsets = materialize(offsets, "id-offsets", staged)
    within = (
        Window.partitionBy(group_col, "_bucket")
        .orderBy("_h", *cols, "_chunk")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = _join_with_nulls(bucketed, offsets, [group_col, "_bucket"])
    ranged = placed.repartition(tasks_for(chunks), group_col, "_bucket").withColumn(
        "_first", F.lit(start) + F.col("_offset") + F.sum("_n").over(within) - F.col("_n") + 1
    )
    ids = F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_n") - 1))
    return ranged.select(*cols, ids.alias(id_col)).withColumns(derived).select(*df.columns, id_col)


def max_id(df: DataFrame, id_col: str) -> int:
    """The largest id in ``df``, or 0 for an empty frame."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def fact_hash() -> dict[str, Column]:
    """The record hash of fact rows, which follows from their other columns.

    Its 64 characters hardly compress, so steps that store or move fact rows leave it
    out and compute it again.
    """
    return {"record_hash": fingerprint()}


def fact_values(
    detail: DataFrame, as_of, created_by: str = "sales_loader"
) -> tuple[DataFrame, DataFrame]:
    """Fact rows without ids from transformed detail rows, and the rejected rows.

    Accepted rows get fixed-point money, the record hash and load metadata;
    rows failing conformance are returned apart with their failed columns.
    """
    checked = conform_to_schema(detail)
    rejected = checked.filter(~F.col("accepted"))
    accepted = with_record_hash(checked.filter(F.col("accepted")))
    values = accepted.select(
        "product_id",
        "product_name",
        cents("price", 10).alias("price"),
        "quantity",
        cents("total_amount", 12).alias("total_amount"),
        "extraction_timestamp",
        "extraction_date",
        ts_lit(as_of).alias("load_timestamp"),
        "record_hash",
        F.lit(True).alias("is_active"),
        F.lit(created_by).alias("created_by"),
        "price_category",
        "discount_tier",
        "category",
        "supplier",
    )
    return values, rejected


def fact_rows(
    detail: DataFrame,
    as_of,
    created_by: str = "sales_loader",
    start: int = 0,
    rows_per_task: int = ROWS_PER_TASK,
) -> tuple[DataFrame, DataFrame]:
    """Fact rows with surrogate ids after ``start`` (earlier dates first), and rejects."""
    values, rejected = fact_values(detail, as_of, created_by)
    with_ids = assign_ids(values, start, "extraction_date", "sales_id", rows_per_task, derived=fact_hash())
    return with_ids.select("sales_id", *values.columns), rejected


def add_missing_columns(
    spark: SparkSession, table: str, columns: Sequence[tuple[str, str]]
) -> list[str]:
    """Add the nullable ``columns`` the catalog table lacks; return those added.

    Existing files are not rewritten: old rows read NULL in the new columns.
    Running it again adds nothing.
    """
    present = {c.lower() for c in spark.table(table).columns}
    missing = [(n, t) for n, t in columns if n.lower() not in present]
    if missing:
        spec = ", ".join(f"`{n}` {t}" for n, t in missing)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({spec})")
        spark.catalog.refreshTable(table)
    return [n for n, _ in missing]


def new_keys_only(target: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Candidate rows whose key the target lacks; existing keys are skipped."""
    return candidates.join(target.select(key), on=key, how="left_anti")


def first_per_key(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """One row per key, the one with the smallest id; rows with a NULL in their key all stay."""
    whole = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    by_id = F.struct(id_col, *[c for c in df.columns if c != id_col])
    first = df.filter(whole).groupBy(*keys).agg(F.min(by_id).alias("_first"))
    return first.select("_first.*").select(*df.columns).unionByName(df.filter(~whole))


def merge_by_key(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    id_col: str,
    as_of,
    id_start: int,
    created_col: str = "created_timestamp",
    updated_col: str | None = "updated_timestamp",
    order_col: str | None = None,
    staged: list[str] | None = None,
    whole_by: str | None = None,
) -> DataFrame:
    """Merge ``updates`` into ``existing``, one row per key.

    Keys in both keep the existing id and creation time and take the update's
    values; keys only in ``updates`` get new ids after ``id_start`` and
    ``as_of`` as creation time; keys only in ``existing`` stay unchanged.
    ``updated_col``, when given, is ``as_of`` on new and updated rows.
    ``whole_by`` names a key column whose values are updated as a whole: a stored row
    that has such a value but no update is dropped.
    Of several rows that ``existing`` holds for one key, the one with the smallest id stays.
    Scratch folders made while numbering new keys are appended to ``staged``.
    """
    keys = list(keys)
    existing = first_per_key(existing, keys, id_col)
    value_cols = [c for c in existing.columns if c not in keys + [id_col, created_col, updated_col]]
    kept = existing.select(*keys, id_col, created_col).withColumn("_existing", F.lit(True))
    joined = updates.join(kept, on=keys, how="left")
    stamp = ts_lit(as_of)
    matched = joined.filter(F.col("_existing").isNotNull()).drop("_existing")
    fresh = joined.filter(F.col("_existing").isNull()).drop("_existing", id_col, created_col)
    fresh = assign_ids(fresh, id_start, order_col, id_col, staged=staged).withColumn(
        created_col, stamp
    )
    merged_cols = [id_col, *keys, *value_cols, created_col]
    touched = matched.select(*merged_cols).unionByName(fresh.select(*merged_cols))
    if updated_col:
        touched = touched.withColumn(updated_col, stamp)
    untouched = existing.join(updates.select(*([whole_by] if whole_by else keys)), on=whole_by or keys, how="left_anti")
    return untouched.select(*touched.columns).unionByName(touched)
