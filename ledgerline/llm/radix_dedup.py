"""Exact deduplication by radix partitioning from the first byte on.

Texts are split into groups by their first bytes; each group that still holds
several texts is split again by its next bytes, until a group has one text left
or its texts have ended. Texts that end together in one group are equal byte for
byte, so no digest is needed. Each digit is longer than the one before, so even
very long copies take few passes, and only texts that still share a group with
another are carried on.

The digits are counted before anything is moved together, so a text with
millions of copies costs each task one row, and Spark splits such a text's rows
when the counts are joined back. Texts whose digit is surely their own are settled
where they are: a bitmap of fixed size marks the repeated digits, and a text that it
marks by chance only costs one more row in that join.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.worker_caches import release
from ledgerline.session import materialize, read_table

FIRST_DIGIT = 64
DIGIT_GROWTH = 16
# Numbers of 64 bits in the bitmap of repeated digits.
BITMAP_ROWS = 1 << 18

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _lower_ascii(data: pa.Array) -> pa.Array:
    """A-Z in lower case, every other byte as it is."""
    release()
    data = data.cast(pa.large_binary())
    _, ends, chars = data.buffers()
    lowered = pa.py_buffer(chars.to_pybytes().translate(_LOWER)) if chars else pa.py_buffer(b"")
    out = pa.Array.from_buffers(pa.large_binary(), len(data), [None, ends, lowered], offset=data.offset)
    return out.cast(pa.binary())


def normalized(text: Column) -> Column:
    """The bytes that are compared: UTF-8 with A-Z in lower case; NULL counts as empty."""
    return F.arrow_udf(_lower_ascii, "binary")(F.coalesce(text.cast("binary"), F.lit(b"")))


def _slot(digit: Column) -> dict[str, Column]:
    """The row of the bitmap that stands for a digit of a group, and its bit there."""
    mixed = F.xxhash64("grp", digit)
    bit = F.shiftrightunsigned(mixed, 32).bitwiseAND(F.lit(63)).cast("int")
    return {"slot": F.pmod(mixed, F.lit(BITMAP_ROWS)), "bit": bit}


def _bitmap(groups: DataFrame) -> DataFrame:
    """A bit for every repeated digit, in at most ``BITMAP_ROWS`` rows."""
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    return groups.withColumns(_slot(F.col("digit"))).groupBy("slot").agg(F.bit_or(one).alias("bits"))


def exact_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    first_digit: int = FIRST_DIGIT,
    growth: int = DIGIT_GROWTH,
    digest_col: str | None = None,
) -> DataFrame:
    """Group equal texts; of each group the row with the largest id stays.

    Returns one row per input row: ``id, keep_id, group_size, kept``. NULL counts
    as an empty text. Rows that repeat an id are rows of their own: they count in
    ``group_size``, and if theirs is the largest id, all of them are ``kept``; pass
    a column of unique values, such as a struct of id and row number, to keep one.
    A NULL id stays only where its whole group has none. An empty table gives an
    empty result. Other columns of ``docs`` are not read. With ``digest_col``, a
    column of that name holds the SHA-256 of each row's compared bytes.
    """
    carried = [] if digest_col is None else [digest_col]
    text = normalized(docs[text_col])
    rows = docs.select(
        docs[id_col].alias("id"),
        F.lit(0).cast("long").alias("grp"),
        text.alias("rest"),
        *(F.sha2(text, 256).alias(c) for c in carried),
    )
    finished = []
    width = first_digit
    while True:
        digit = F.substring("rest", 1, width)
        # A digit shorter than the width is a text's last, so equal ones are equal texts.
        groups = rows.groupBy("grp", digit.alias("digit")).agg(
            F.count("*").alias("group_size"), F.max("id").alias("keep_id")
        )
        groups = materialize(
            groups.filter("group_size > 1").withColumn("next", F.monotonically_increasing_id()), "radix-groups"
        )
        marks = materialize(_bitmap(groups), "radix-marks")
        marked = rows.withColumns(_slot(digit)).join(F.broadcast(marks), "slot", "left")
        repeated = F.coalesce(F.call_function("shiftrightunsigned", "bits", "bit").bitwiseAND(F.lit(1)), F.lit(0)) == 1
        own = marked.filter(~repeated)
        finished.append(own.select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), *carried))
        # Always a join by key, so that the work grows evenly whatever the number of repeated digits.
        found = groups.withColumnsRenamed({"grp": "g", "digit": "d"}).hint("merge")
        ended = F.col("d").isNull() | (F.octet_length("d") < width)
        split = materialize(
            marked.filter(repeated)
            .join(found, (F.col("grp") == F.col("g")) & (digit == F.col("d")), "left")
            .select(
                "id",
                F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                F.when(F.col("d").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
                F.when(~ended, F.col("next")).alias("grp"),
                F.when(~ended, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
                *carried,
            ),
            "radix-rows",
        )
        finished.append(split.filter("grp IS NULL").select("id", "keep_id", "group_size", *carried))
        rows = split.filter("grp IS NOT NULL").select("id", "grp", "rest", *carried)
        if rows.isEmpty():
            break
        width *= growth
    result = finished[0]
    for more in finished[1:]:
        result = result.unionByName(more)
    return result.withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays, and a digest to check it by."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    groups = exact_groups(docs, digest_col="text_sha256").withColumnRenamed("id", "doc_id")
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
