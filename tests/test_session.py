"""Staged tables and what their writes leave behind."""

from __future__ import annotations

import os
import time

from ledgerline.session import materialize, shuffles_removed

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_files(spark) -> set[str]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {f for folder in folders for _, _, files in os.walk(folder) for f in files if f.startswith("shuffle_")}


def test_staging_a_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    materialize(spark.range(1000).repartition(4, "id"), "shuffled")
    until = time.time() + 20
    while (left := {f for f in shuffle_files(spark) - before if f.endswith(".data")}) and time.time() < until:
        time.sleep(0.2)
    assert not left


def test_the_sessions_own_setting_comes_back(spark):
    found = spark.conf.get(CLEANUP)
    with shuffles_removed(spark):
        with shuffles_removed(spark):
            assert spark.conf.get(CLEANUP) == "true"
        assert spark.conf.get(CLEANUP) == "true"
    assert spark.conf.get(CLEANUP) == found
