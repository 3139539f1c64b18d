"""Session helpers: recommended settings, shared scratch folders, table loading."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings that let Spark re-plan at run time: coalesce small shuffle partitions,
# split skewed join partitions and turn joins whose measured side is small into
# broadcast joins. They are SQL settings, so they can be applied to a running session.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the recommended adaptive-execution settings to ``spark``."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)
    return spark


# Bytes of rows that go to a Python worker at once.
BATCH_BYTES = 4 << 20
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """From now on, rows go to Python workers in batches of about ``BATCH_BYTES`` at most.

    By default a batch has 10,000 rows however long their texts are, and both the
    executor and its workers hold several copies of it. A limit that the session sets stays.
    """
    if _BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(_BATCH_BYTES, str(BATCH_BYTES))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write below it, so every
    executor can reach the files and a lost executor loses nothing.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for staging data"
        )
    return base.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run of ``label``."""
    return f"{shared_dir(spark)}/ledgerline/{label}-{uuid.uuid4().hex}"


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``scratch_path`` made for this run.

    Only folders below the library's part of the shared folder are removed;
    any other path raises, so a caller's input or output is never deleted.
    """
    own = f"{shared_dir(spark)}/ledgerline/"
    if not path.startswith(own) or "/../" in path:
        raise ValueError(f"not a scratch folder of this library: {path}")
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if it is not set yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


# Removes an execution's shuffle files as soon as it ends, not when its plan is collected as garbage.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_writing = threading.Lock()
_writers: list[str] = []  # the setting that each write under way found


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark deletes the shuffle files of each write once the write is done.

    A job of many steps then holds the shuffle files of one step, not of all. Writes may
    run side by side; the last one to end puts the session's setting back.
    """
    with _writing:
        _writers.append(_writers[0] if _writers else spark.conf.get(_SHUFFLE_CLEANUP, "false"))
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _writing:
            before = _writers.pop()
            if not _writers:
                spark.conf.set(_SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame, label: str, staged: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and read it back.

    This cuts the lineage: later steps that read the result several times
    scan the written files instead of recomputing the plan, and a lost
    executor loses no state. The folder's path is appended to ``staged``
    when given, for removal once the result has been consumed.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    if staged is not None:
        staged.append(path)
    with shuffles_removed(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


# Error conditions that mean no table is stored at a path yet.
_MISSING_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def stored_at(spark: SparkSession, path: str) -> bool:
    """True when a readable Parquet table is stored at ``path``.

    Reading resolves the folder and its schema eagerly, so a missing or empty
    folder shows here; any other error is raised.
    """
    try:
        spark.read.parquet(path)
    except AnalysisException as exc:
        condition = exc.getCondition() if hasattr(exc, "getCondition") else exc.getErrorClass()
        if condition in _MISSING_TABLE:
            return False
        raise
    return True


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
