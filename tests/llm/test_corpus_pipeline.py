"""What each stage of the corpus pipeline keeps, on small rows that the test makes up."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from ledgerline.llm import ngram_join, radix_dedup


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeinorst", k=rng.randint(2, 7))) for _ in range(words))


def frame(spark, rows):
    made = [(i, t, "aa", "made-up", len(t or "")) for i, t in rows]
    return spark.createDataFrame(made, "doc_id long, text string, lang string, source string, n_chars int")


@pytest.fixture()
def tables(spark, tmp_path):
    items = [(1, prose(1, 30)), (2, "Yes")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def kept(stage, spark, rows, tables) -> list:
    return sorted((r.doc_id is not None, r.doc_id, r.text) for r in stage(spark, frame(spark, rows), tables).collect())


def test_a_stage_does_not_keep_what_an_earlier_one_remembered():
    ngram_join.ngram_set("one two three four five six", 5)
    assert ngram_join._hashes
    radix_dedup._lower_ascii(pa.array([b"One Two"]))
    assert not ngram_join._hashes
