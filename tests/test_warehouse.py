"""Warehouse queries: expected-result SQL where it can state the result, brute force elsewhere."""

from __future__ import annotations

import hashlib
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import warehouse as ops
from ledgerline.plans import cleaning, warehouse
from tests.compare import assert_same_rows

SQL_CASES = [
    (warehouse.conform_to_schema, warehouse.CONFORM_TO_SCHEMA_SQL),
    (warehouse.date_dimension, warehouse.DATE_DIMENSION_SQL),
    (warehouse.foreign_key_violations, warehouse.FOREIGN_KEY_VIOLATIONS_SQL),
    (warehouse.products_missing_from_dim, warehouse.PRODUCTS_MISSING_FROM_DIM_SQL),
    (warehouse.revenue_by_date_attributes, warehouse.REVENUE_BY_DATE_ATTRIBUTES_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(query(spark, tables), tables, sql)


def cents_text(x: float) -> str:
    return str(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def python_hash(row) -> str:
    fields = [
        None if row["product_id"] is None else str(row["product_id"]),
        row["product_name"],
        None if row["price"] is None else cents_text(row["price"]),
        None if row["total_amount"] is None else cents_text(row["total_amount"]),
        None if row["quantity"] is None else str(row["quantity"]),
        row["extraction_timestamp"].strftime("%Y-%m-%d %H:%M:%S.%f"),
        row["extraction_date"].strftime("%Y-%m-%d"),
    ]
    text = "".join("-1:" if f is None else f"{len(f.encode())}:{f}" for f in fields)
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_record_hash_matches_python(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = (
        warehouse.record_hash(spark, tables)
        .withColumn("total_amount", F.col("price") * F.col("quantity"))
        .collect()
    )
    assert rows
    for row in rows:
        assert row["record_hash"] == python_hash(row.asDict())


def test_record_hash_separates_null_from_text(spark):
    # Made-up rows: a NULL name and the text '-1:' must not hash alike.
    df = spark.createDataFrame(
        [(1, None, 1.0, 1), (1, "-1:", 1.0, 1)],
        "product_id bigint, product_name string, price double, quantity int",
    ).withColumns(
        {
            "extraction_timestamp": F.lit("2026-01-01 02:00:00").cast("timestamp_ntz"),
            "extraction_date": F.lit("2026-01-01").cast("date"),
        }
    )
    hashes = [r["record_hash"] for r in ops.with_record_hash(df).collect()]
    assert len(set(hashes)) == 2 and all(len(h) == 64 for h in hashes)


def check_ids(rows, start: int, id_col: str = "sales_id", order_col: str = "extraction_date"):
    ids = sorted(r[id_col] for r in rows)
    assert ids == list(range(start + 1, start + len(rows) + 1))
    by_date = {}
    for r in rows:
        lo, hi = by_date.get(r[order_col], (None, None))
        v = r[id_col]
        by_date[r[order_col]] = (v if lo is None else min(lo, v), v if hi is None else max(hi, v))
    spans = [by_date[d] for d in sorted(by_date)]
    for (_, hi), (lo, _) in zip(spans, spans[1:], strict=False):
        assert hi < lo


def test_surrogate_keys_are_dense_ordered_and_stable(spark, tiny_dir):
    first = warehouse.surrogate_keys(spark, tiny_dir, start=41).collect()
    check_ids(first, 41)
    second = warehouse.surrogate_keys(spark, tiny_dir, start=41).collect()
    assert Counter(tuple(r) for r in first) == Counter(tuple(r) for r in second)


def test_assign_ids_splits_hot_groups_and_copies(spark):
    # Made-up rows: one date holds most rows, and one row has many copies.
    rows = [("2026-01-01", i % 7) for i in range(300)] + [("2026-01-02", 5)] * 120
    rows += [("2026-01-03", i) for i in range(10)]
    df = spark.createDataFrame(rows, "d string, v int").withColumn("extraction_date", F.col("d").cast("date"))
    out = ops.assign_ids(df.select("extraction_date", "v"), 1000, "extraction_date", "sales_id", rows_per_task=16).collect()
    assert len(out) == len(rows)
    check_ids(out, 1000)


def test_assign_ids_moves_rows_once(spark, capsys):
    rows = spark.range(100).withColumn("extraction_date", F.expr("date_add(DATE '2026-01-01', int(id % 5))"))
    ops.assign_ids(rows).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_assign_ids_without_order(spark):
    df = spark.range(0, 50).select((F.col("id") % 4).alias("k"))
    out = ops.assign_ids(df, 7, None, "new_id", rows_per_task=8).collect()
    assert sorted(r["new_id"] for r in out) == list(range(8, 58))


def test_sales_fact_rows(spark, tiny_dir):
    facts = warehouse.sales_fact_rows(spark, tiny_dir)
    rows = facts.collect()
    check_ids(rows, 0)
    assert facts.schema["price"].dataType.simpleString() == "decimal(10,2)"
    assert facts.schema["total_amount"].dataType.simpleString() == "decimal(12,2)"
    accepted = warehouse.conform_to_schema(spark, tiny_dir).filter("accepted").count()
    assert len(rows) == accepted
    hashes = Counter(r["record_hash"] for r in warehouse.record_hash(spark, tiny_dir).collect())
    assert not Counter(r["record_hash"] for r in rows) - hashes
    for r in rows[:200]:
        assert r["is_active"] is True and r["created_by"] == "sales_loader"


def test_product_dim_insert_new(spark, tiny_dir):
    whole = warehouse.product_dim_insert_new(spark, tiny_dir).collect()
    dim = spark.read.parquet(f"{tiny_dir}/product_dim.parquet").collect()
    cleaned = cleaning.clean_sales(spark, tiny_dir).collect()
    lookup = spark.read.parquet(f"{tiny_dir}/product_lookup.parquet").collect()
    existing = {r["product_id"]: r for r in dim}
    assert len({r["product_id"] for r in whole}) == len(whole)
    for r in whole:
        if r["product_id"] in existing:
            assert r == existing[r["product_id"]]
    names = {}
    for r in cleaned:
        names.setdefault(r["product_id"], Counter())[r["product_name"]] += 1
    new_ids = set(names) - set(existing)
    added = {r["product_id"]: r for r in whole if r["product_id"] not in existing}
    assert set(added) == new_ids
    pairs = {}
    for r in lookup:
        pairs.setdefault(r["product_id"], set()).add((r["category"] or "Unknown", r["supplier"] or "Unknown"))
    for pid, r in added.items():
        counts = names[pid]
        top = max(counts.values())
        assert r["product_name"] == min(n for n, c in counts.items() if c == top)
        assert (r["category"], r["supplier"]) in pairs.get(pid, {("Unknown", "Unknown")})
    again = warehouse.product_dim_insert_new(spark, tiny_dir).count()
    assert again == len(whole)
