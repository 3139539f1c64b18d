"""Physical-plan properties: no Python evaluation, pruned scans, pushed filters,
windows over pre-aggregated rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleaning as clean_ops
from ledgerline.operators import warehouse as warehouse_ops
from ledgerline.plans import cleaning, monitoring, warehouse
from ledgerline.plans.common import transformed_detail
from ledgerline.sinks import files
from ledgerline.sources import readers

LAZY_QUERIES = [
    cleaning.clean_sales,
    cleaning.apply_business_rules,
    cleaning.running_total,
    cleaning.cleaning_audit,
    cleaning.first_extraction_only,
    monitoring.job_status_summary,
    monitoring.slow_runs,
    warehouse.conform_to_schema,
    warehouse.record_hash,
    warehouse.revenue_by_date_attributes,
]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_python_evaluation(spark, tiny_dir, query):
    plan = executed_plan(query(spark, tiny_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_monitoring_scan_reads_only_needed_columns(spark, tiny_dir):
    plan = executed_plan(monitoring.job_status_summary(spark, tiny_dir))
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "error_message" not in columns and "records_processed" not in columns
    assert "start_timestamp" in columns
    assert "PushedFilters: [IsNotNull(start_timestamp), GreaterThanOrEqual(start_timestamp" in plan


def test_running_total_windows_over_instant_sums(spark, tiny_dir):
    plan = executed_plan(cleaning.running_total(spark, tiny_dir))
    window_at = plan.index("Window")
    below = plan[window_at:]
    assert re.search(r"HashAggregate\(keys=\[product_id#\d+L, extraction_timestamp#\d+\]", below)


def test_date_range_read_prunes_partitions(spark, tiny_dir, scratch):
    path = f"{scratch}/extracted"
    files.write_partitioned(spark.read.parquet(f"{tiny_dir}/sales_extracted.parquet"), path)
    df = readers.read_extracted(spark, path, "2026-12-01", "2026-12-31")
    plan = executed_plan(df)
    assert "PartitionFilters: [isnotnull(extraction_date" in plan
    assert re.search(r"PartitionFilters: \[[^\]]*extraction_date#\d+ >= 2026-12-01", plan)
    months = {r.extraction_date.strftime("%Y-%m") for r in df.select("extraction_date").distinct().collect()}
    assert months == {"2026-12"}


def extracted_rows(spark):
    """Two equal extracted sales, made up for the test."""
    row = "1L AS product_id, 'A' AS product_name, 2.5D AS price, 3 AS quantity, TIMESTAMP_NTZ'2026-01-02 02:00:00' AS extraction_timestamp"
    return spark.sql(f"SELECT {row}, 'job' AS extraction_job, 'db' AS source_system, DATE'2026-01-02' AS extraction_date FROM range(2)")


def aggregates_before_shuffle(df) -> bool:
    plan = executed_plan(df)
    return "Aggregate" in plan[plan.rindex("Exchange") :]


def test_rows_are_shuffled_before_they_are_compared(spark):
    distinct = clean_ops.deduplicate(extracted_rows(spark))
    assert not aggregates_before_shuffle(distinct) and distinct.count() == 1


def test_cleaning_audit_shuffles_before_it_groups(spark):
    audit = clean_ops.cleaning_audit(extracted_rows(spark))
    assert not aggregates_before_shuffle(audit) and audit.first().asDict()["duplicate_rows"] == 1


def test_first_extractions_are_shuffled_before_they_are_grouped(spark):
    first = clean_ops.first_extractions(extracted_rows(spark))
    assert not aggregates_before_shuffle(first) and first.count() == 1


def test_detail_is_shuffled_once_for_cleaning_and_running_totals(spark):
    lookup = spark.createDataFrame([(1, "Toys", "Acme")], "product_id bigint, category string, supplier string")
    detail = transformed_detail(extracted_rows(spark), lookup)
    plan = executed_plan(detail)
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert not any("product_name" in line for line in moved), moved
    assert detail.first()["running_total"] == 7.5


def test_more_rows_make_more_tasks_not_larger_ones(spark):
    moved = clean_ops.gather_equal(spark.range(10_000), ["id"], rows_per_task=500)
    sizes = moved.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 20 and max(row["count"] for row in sizes) < 1000


def test_record_hashes_are_computed_after_fact_rows_have_moved(spark):
    lookup = spark.createDataFrame([(1, "Toys", "Acme")], "product_id bigint, category string, supplier string")
    detail = transformed_detail(extracted_rows(spark), lookup)
    facts, _ = warehouse_ops.fact_rows(detail, "2026-01-03 00:00:00")
    assert "record_hash:string" not in executed_plan(facts)
    assert facts.first()["record_hash"] == warehouse_ops.with_record_hash(detail).first()["record_hash"]
