"""Job-health queries over the job and data-quality logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import monitoring as ops
from ledgerline.plans.common import output_dir, table

REPORT_AS_OF = "2026-12-31"


def job_status_summary(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per job and environment over the last 30 days: runs, outcomes, durations."""
    return ops.job_status_summary(table(spark, root, "etl_job_log"), as_of, 30)


JOB_STATUS_SUMMARY_SQL = """
SELECT job_name, environment, count(*)::BIGINT AS total_runs,
       count(*) FILTER (WHERE status = 'success')::BIGINT AS successful_runs,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed_runs,
       avg(date_diff('microsecond', start_timestamp, end_timestamp)) / 1000000.0 AS avg_duration_seconds,
       max(start_timestamp) AS last_run_time,
       max(start_timestamp) FILTER (WHERE status = 'success') AS last_successful_run
FROM etl_job_log
WHERE start_timestamp >= TIMESTAMP '2026-12-01 00:00:00'
GROUP BY job_name, environment
"""


def data_quality_summary(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per table, check type and environment over the last 7 days: outcomes and pass rate."""
    return ops.data_quality_summary(table(spark, root, "data_quality_log"), as_of, 7)


DATA_QUALITY_SUMMARY_SQL = """
SELECT table_name, check_type, environment, count(*)::BIGINT AS total_checks,
       count(*) FILTER (WHERE status = 'pass')::BIGINT AS passed_checks,
       count(*) FILTER (WHERE status = 'fail')::BIGINT AS failed_checks,
       count(*) FILTER (WHERE status = 'warning')::BIGINT AS warning_checks,
       round(CAST(count(*) FILTER (WHERE status = 'pass') AS DECIMAL(20,0)) * 100 / count(*), 2)::DECIMAL(5,2) AS pass_rate_percent
FROM data_quality_log
WHERE check_timestamp >= TIMESTAMP '2026-12-24 00:00:00'
GROUP BY table_name, check_type, environment
"""


def performance_metrics(
    spark: SparkSession, root: str, metrics_path: str | None = None
) -> DataFrame:
    """Duration and throughput per finished run, appended to the metrics table."""
    rows = ops.performance_metrics(table(spark, root, "etl_job_log"))
    path = output_dir(spark, "etl-performance-metrics", metrics_path)
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


PERFORMANCE_METRICS_SQL = """
WITH runs AS (
  SELECT *, date_diff('microsecond', start_timestamp, end_timestamp) AS us
  FROM etl_job_log
  WHERE end_timestamp IS NOT NULL AND end_timestamp >= start_timestamp)
SELECT log_id, job_name, environment, CAST(start_timestamp AS DATE) AS execution_date,
       CAST(us // 1000000 AS INTEGER) AS duration_seconds,
       CASE WHEN us > 0 AND records_processed IS NOT NULL
                 AND round(CAST(records_processed AS DECIMAL(20,0)) * 1000000 / us, 2) < 100000000
            THEN round(CAST(records_processed AS DECIMAL(20,0)) * 1000000 / us, 2)::DECIMAL(10,2) END AS records_per_second,
       CAST(NULL AS DECIMAL(5,2)) AS cpu_usage_percent,
       CAST(NULL AS INTEGER) AS memory_usage_mb
FROM runs
"""


def slow_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs longer than their environment's duration alarm threshold."""
    return ops.slow_runs(table(spark, root, "etl_job_log"))


SLOW_RUNS_SQL = """
WITH t AS (
  SELECT log_id, job_name, environment, status, start_timestamp,
         date_diff('microsecond', start_timestamp, end_timestamp) / 1000000.0 AS duration_seconds,
         CASE environment WHEN 'dev' THEN 1800 WHEN 'staging' THEN 3600 WHEN 'prod' THEN 7200 END AS threshold_seconds
  FROM etl_job_log WHERE end_timestamp IS NOT NULL)
SELECT log_id, job_name, environment, status, start_timestamp, duration_seconds,
       CAST(threshold_seconds AS INTEGER) AS threshold_seconds
FROM t WHERE duration_seconds > threshold_seconds
"""


def chain_completion(spark: SparkSession, root: str) -> DataFrame:
    """Whether extract, transform and load completed in order, per job chain and day."""
    return ops.chain_completion(table(spark, root, "etl_job_log"))


CHAIN_COMPLETION_SQL = """
WITH named AS (
  SELECT regexp_extract(job_name, '(?s)^(.+)-(extract|transform|load)-sales-data$', 1) AS chain,
         regexp_extract(job_name, '(?s)^(.+)-(extract|transform|load)-sales-data$', 2) AS stage,
         CAST(start_timestamp AS DATE) AS run_date, start_timestamp,
         CASE WHEN status = 'success' THEN end_timestamp END AS done
  FROM etl_job_log WHERE start_timestamp IS NOT NULL),
runs AS (SELECT * FROM named WHERE stage <> ''),
days AS (
  SELECT chain, CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS run_date
  FROM runs GROUP BY chain),
counts AS (SELECT chain, run_date, count(*) AS runs FROM runs GROUP BY chain, run_date),
e AS (SELECT chain, run_date, min(done) AS extract_done FROM runs WHERE stage = 'extract' GROUP BY chain, run_date),
t AS (
  SELECT r.chain, r.run_date, min(done) AS transform_done FROM runs r JOIN e USING (chain, run_date)
  WHERE stage = 'transform' AND start_timestamp >= extract_done GROUP BY r.chain, r.run_date),
l AS (
  SELECT r.chain, r.run_date, min(done) AS load_done FROM runs r JOIN t USING (chain, run_date)
  WHERE stage = 'load' AND start_timestamp >= transform_done GROUP BY r.chain, r.run_date)
SELECT chain, run_date, coalesce(runs, 0)::BIGINT AS runs, extract_done, transform_done, load_done,
       CASE WHEN extract_done IS NULL THEN 'extract' WHEN transform_done IS NULL THEN 'transform'
            WHEN load_done IS NULL THEN 'load' END AS stopped_at
FROM days LEFT JOIN counts USING (chain, run_date) LEFT JOIN e USING (chain, run_date)
LEFT JOIN t USING (chain, run_date) LEFT JOIN l USING (chain, run_date)
"""


def open_quality_failures(spark: SparkSession, root: str) -> DataFrame:
    """The quality checks that are failing now."""
    return ops.open_quality_failures(table(spark, root, "data_quality_log"))


OPEN_QUALITY_FAILURES_SQL = """
WITH results AS (
  SELECT *, row_number() OVER (PARTITION BY job_name, table_name, check_name, environment
                               ORDER BY check_timestamp, quality_id) AS n
  FROM data_quality_log WHERE check_timestamp IS NOT NULL),
marked AS (
  SELECT *, max(n) OVER c AS latest,
         coalesce(max(CASE WHEN status IS DISTINCT FROM 'fail' THEN n END) OVER c, 0) AS ended,
         max(CASE WHEN status = 'pass' THEN check_timestamp END) OVER c AS last_passed
  FROM results WINDOW c AS (PARTITION BY job_name, table_name, check_name, environment))
SELECT job_name, table_name, check_name, environment, count(*)::BIGINT AS failures,
       min(check_timestamp) AS failing_since, max(CASE WHEN n = latest THEN actual_value END) AS actual_value,
       max(last_passed) AS last_passed
FROM marked WHERE n > ended GROUP BY job_name, table_name, check_name, environment
"""


def extract_volume_check(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a source was missing or delivered unusually few or many rows."""
    return ops.extract_volumes(table(spark, root, "sales_extracted"))


EXTRACT_VOLUME_CHECK_SQL = """
WITH counts AS (
  SELECT source_system, extraction_date, count(*) AS n FROM sales_extracted GROUP BY source_system, extraction_date),
days AS (
  SELECT source_system, CAST(unnest(generate_series(min(extraction_date),
         (SELECT max(extraction_date) FROM counts), INTERVAL 1 DAY)) AS DATE) AS extraction_date
  FROM counts GROUP BY source_system),
filled AS (
  SELECT d.source_system, d.extraction_date, coalesce(n, 0)::BIGINT AS row_count
  FROM days d LEFT JOIN counts c
    ON c.source_system IS NOT DISTINCT FROM d.source_system AND c.extraction_date = d.extraction_date),
compared AS (
  SELECT *, CASE WHEN count(*) OVER w = 28 THEN CAST(median(row_count) OVER w AS DOUBLE) END AS usual_rows
  FROM filled
  WINDOW w AS (PARTITION BY source_system ORDER BY extraction_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT source_system, extraction_date, row_count, usual_rows,
       CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < 0.5 * usual_rows THEN 'low'
            WHEN row_count > 2 * usual_rows THEN 'high' ELSE 'ok' END AS status
FROM compared
"""
