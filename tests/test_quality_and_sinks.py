"""Quality gates, extract validation and writers on small frames the tests build."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from ledgerline.schemas import EXTRACTED_SCHEMA
from ledgerline.sinks import files

AS_OF = "2024-01-10 12:00:00"
DAY = dt.datetime(2024, 1, 9, 2, 0)


@pytest.fixture()
def sales(spark):
    # Made up for the test.
    return spark.createDataFrame(
        [(1, "Oak stool", 64.0, 7), (2, "Brass hook", 3.5, 40), (3, "Wool rug", 310.0, 1)],
        "product_id bigint, product_name string, price double, quantity int",
    )


def test_parquet_export_overwrites(spark, sales, scratch):
    path = os.path.join(scratch, "out")
    files.write_export(sales, path)
    files.write_export(sales.limit(1), path, "PARQUET")
    assert spark.read.parquet(path).count() == 1


def test_csv_export_round_trips_odd_text(spark, scratch):
    # Made-up names with commas, quotes, tabs, edge spaces, non-ASCII and empty text.
    names = ['a,b', 'say "hi"', "\ttab", " lead", "trail ", "Ærø ß Ω 漢", "", None, "multi\nline"]
    df = spark.createDataFrame(
        [(i, n, 1.5, i, DAY, "j", "s", DAY.date()) for i, n in enumerate(names)], EXTRACTED_SCHEMA
    )
    path = os.path.join(scratch, "csv")
    files.write_export(df, path, "Csv")
    back = files.read_csv_export(spark, path, EXTRACTED_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    header = ",".join(EXTRACTED_SCHEMA.fieldNames())
    for name in (f for f in os.listdir(path) if f.endswith(".csv")):
        with open(os.path.join(path, name), encoding="utf-8") as handle:
            assert handle.readline().rstrip("\n") == header


def test_unknown_format_is_rejected_before_writing(sales, scratch):
    path = os.path.join(scratch, "json")
    with pytest.raises(ValueError, match="Unsupported file format"):
        files.write_export(sales, path, "json")
    assert not os.path.exists(path)


def test_partitioned_write_without_partition_column(spark, sales, scratch):
    path = os.path.join(scratch, "plain")
    files.write_partitioned(sales, path, ["extraction_date"])
    assert spark.read.parquet(path).count() == 3


def test_scratch_removal_refuses_other_folders(spark, scratch):
    from ledgerline.session import remove_scratch, scratch_path

    with pytest.raises(ValueError):
        remove_scratch(spark, scratch)
    own = scratch_path(spark, "probe")
    spark.range(1).write.parquet(own)
    remove_scratch(spark, own)
    assert not os.path.exists(own.removeprefix("file:"))


def test_plain_csv_reader_rejects_reordered_header(spark, sales, scratch):
    from ledgerline.sources import readers

    path = os.path.join(scratch, "plain")
    sales.write.option("header", True).csv(path)
    schema = "product_id bigint, product_name string, price double, quantity int"
    assert sorted(map(tuple, readers.read_csv(spark, path, schema).collect())) == sorted(
        map(tuple, sales.collect())
    )
    assert readers.read_csv(spark, path).count() == 3
    swapped = os.path.join(scratch, "swapped")
    sales.select("product_name", "product_id", "price", "quantity").write.option("header", True).csv(swapped)
    with pytest.raises(Exception, match="(?i)header|schema"):
        readers.read_csv(spark, swapped, schema).collect()
