"""CSV parsing by header against a brute-force parse with Python's csv module."""

from __future__ import annotations

import csv
import math
import os
import re
from collections import Counter

import pytest
from ledgerline.sources import readers

INT = re.compile(r"\s*[+-]?\d+\s*")
DEC = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")


def as_int(text, bits):
    if text is None or not INT.fullmatch(text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def as_float(text):
    if text is None or "_" in text:
        return None
    try:
        return float(text)
    except ValueError:
        return None


def files_of(rows):
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append((r["line_number"], r["line"]))
    return {name: [line for _, line in sorted(lines)] for name, lines in by_file.items()}


def brute_force(rows):
    """Expected rows and malformed lines, parsing each file by its own header."""
    parsed, malformed = [], []
    for name, lines in files_of(rows).items():
        header = lines[0].removesuffix("\r").split(",")
        for number, raw in enumerate(lines[1:], start=2):
            text = raw.removesuffix("\r")
            if text == "":
                continue
            fields = next(csv.reader([text]))
            values = {}
            for column in ("product_id", "product_name", "price", "quantity"):
                i = header.index(column) if column in header else -1
                v = fields[i] if 0 <= i < len(fields) else None
                values[column] = None if v == "" else v
            parsed.append(
                (
                    as_int(values["product_id"], 64),
                    values["product_name"],
                    as_float(values["price"]),
                    as_int(values["quantity"], 32),
                    name,
                    number,
                )
            )
            reasons = []
            if len(fields) != len(header):
                reasons.append("field_count")
            if values["product_id"] is not None and not re.fullmatch(r"[+-]?\d+", values["product_id"]):
                reasons.append("product_id")
            if values["price"] is not None and not DEC.fullmatch(values["price"]):
                reasons.append("price")
            if values["quantity"] is not None and not re.fullmatch(r"[+-]?\d+", values["quantity"]):
                reasons.append("quantity")
            if reasons:
                malformed.append((name, number, raw, tuple(reasons)))
    return parsed, malformed


def norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_parse_matches_python_csv(spark, request, which):
    tables = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{tables}/sales_csv_lines.parquet")
    expected, malformed = brute_force([r.asDict() for r in lines.collect()])
    got = [norm(tuple(r)) for r in readers.parse_csv_lines(lines).collect()]
    assert Counter(got) == Counter(norm(r) for r in expected)
    bad = [(r.file_name, r.line_number, r.line, tuple(r.reasons)) for r in readers.malformed_csv_lines(lines).collect()]
    assert Counter(bad) == Counter(malformed)


def test_files_read_in_many_splits_match_line_table(spark, tiny_dir, scratch):
    lines = spark.read.parquet(f"{tiny_dir}/sales_csv_lines.parquet")
    for name, file_lines in files_of([r.asDict() for r in lines.collect()]).items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as handle:
            handle.write("\n".join(file_lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        parsed = readers.read_csv_files(spark, f"file://{scratch}/raw/sales/*.csv")
        prefix = f"{scratch}/"
        got = [
            norm((*tuple(r)[:4], r.file_name[r.file_name.index(prefix) + len(prefix):], r.line_number))
            for r in parsed.collect()
        ]
        assert readers.text_lines(spark, f"file://{scratch}/raw/sales/*.csv").rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert Counter(got) == Counter(map(norm, map(tuple, readers.parse_csv_lines(lines).collect())))


def test_quoted_fields_made_up(spark):
    # Made-up lines: a quoted name with a comma, doubled quotes, a short line,
    # a blank line with a carriage return and a reordered header.
    rows = [
        ("a.csv", 1, "product_id,product_name,price,quantity\r"),
        ("a.csv", 2, '7,"Lamp, large ""XL""",$1.50,2\r'),
        ("a.csv", 3, "\r"),
        ("a.csv", 4, "8,Short"),
        ("b.csv", 1, "product_name,product_id,quantity,price,store_note"),
        ("b.csv", 2, " spaced ,9,3,4.25,note"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_number int, line string")
    got = sorted(map(tuple, readers.parse_csv_lines(lines).collect()), key=repr)
    assert got == sorted(
        [
            (7, 'Lamp, large "XL"', None, 2, "a.csv", 2),
            (8, "Short", None, None, "a.csv", 4),
            (9, " spaced ", 4.25, 3, "b.csv", 2),
        ],
        key=repr,
    )
