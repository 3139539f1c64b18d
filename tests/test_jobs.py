"""The extract, transform and load jobs end to end, and the job run log."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from ledgerline.operators.warehouse import merge_by_key
from ledgerline.plans.common import table


def test_merge_resolves_repeated_keys_of_its_target(spark):
    stored = spark.createDataFrame([(7, 1, 5.0, None), (3, 1, 4.0, None), (4, 2, 1.0, None), (5, 2, 2.0, None)], "id long, k int, v double, created_timestamp timestamp_ntz")
    updates = spark.createDataFrame([(1, 9.0)], "k int, v double")
    merged = merge_by_key(stored, updates, ["k"], "id", "2026-01-01 00:00:00", 7, updated_col=None)
    assert sorted((r.id, r.k, r.v) for r in merged.collect()) == [(3, 1, 9.0), (4, 2, 1.0)]
