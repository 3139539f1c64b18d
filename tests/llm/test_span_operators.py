"""Fingerprints, infilling and periodic runs against plain brute force, on made-up rows."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.fingerprints import common_ends_of, fingerprint_documents, fingerprint_of, likeness_of
from ledgerline.llm.infilling import document_infilling, rearrange, render, restore
from ledgerline.llm.periodic_runs import find_document_runs, lyndon_lengths, runs_of
from ledgerline.llm.span_hashes import SpanHashes

# Odd texts, made up: missing, empty, without words, characters of several bytes, sentinels.
ODD = [None, "", " \n\t", "x", "É" * 3, " 😀 中文 Σς  ", "has <S> inside", "<", "<P", "a <P b <M> c", "S> P> <S"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeinorst", k=rng.randint(2, 7))) for _ in range(words))


def documents(spark, texts):
    """Documents with ids from 1, and columns whose names an operator might use itself."""
    rows = [(i, t, "k", 1) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, pieces int")


def test_span_hashes_compare_any_two_spans():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2, 60)
    hashes = SpanHashes(items)
    starts, ends = (a.ravel() for a in np.meshgrid(np.arange(61), np.arange(61)))
    starts, ends = starts[starts <= ends], ends[starts <= ends]
    by_hash = dict(zip(hashes.of(starts, ends).tolist(), zip(starts, ends, strict=True), strict=True))
    distinct = {tuple(items[a:b]) for a, b in zip(starts, ends, strict=True)}
    assert len(by_hash) == len(distinct)


def test_common_ends_match_a_plain_comparison():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ("".join(rng.choices("ab", k=rng.randint(0, 12))) for _ in range(2))
        start = max(k for k in range(min(len(a), len(b)) + 1) if a[:k] == b[:k])
        end = max(k for k in range(min(len(a), len(b)) + 1) if a[len(a) - k :] == b[len(b) - k :])
        assert common_ends_of(a, b) == (start, end)


def test_likeness_is_near_the_shared_share_of_spans():
    long = prose(3, 30_000)
    assert len({fingerprint_of(t) for t in (long, long[:-1], long + "x", "x" + long, "", "x")}) == 6
    for text in (long, prose(4, 300), prose(5, 20)):
        own = fingerprint_of(text)
        assert likeness_of(own, fingerprint_of(text)) == 1
        assert likeness_of(own, fingerprint_of(prose(6, 300))) < 0.1
        for cut in (len(text) // 4, len(text) // 2):
            edited = text[:-cut] + prose(7, 30_000)[:cut]
            assert abs(likeness_of(own, fingerprint_of(edited)) - 1 + cut / len(text)) < 0.2
    assert likeness_of(fingerprint_of(""), fingerprint_of("x")) == 0


def test_fingerprints_keep_rows_and_columns(spark):
    docs = documents(spark, [*ODD, "x"])
    got = fingerprint_documents(docs).orderBy("doc_id").collect()
    assert [r.fingerprint for r in got] == [fingerprint_of(t or "") for t in [*ODD, "x"]]
    assert got[0].form == "k" and fingerprint_documents(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="form"):
        fingerprint_documents(docs, column="form")


def test_texts_come_back_from_every_arrangement(spark):
    texts = [*ODD, *(prose(i, i) + " " * (i % 3) for i in range(1, 60))]
    made = documents(spark, texts).withColumn("made", rearrange(F.col("text"), F.col("doc_id"), plain_percent=0))
    made = made.withColumn("output", render(F.col("text"), F.col("made.pieces")))
    made = made.withColumn("back", render(F.col("output"), restore(F.col("output"), F.col("made.form"))))
    rows = made.orderBy("doc_id").collect()
    assert [r.back for r in rows] == [t or "" for t in texts]
    assert {r.made.form for r in rows} == {"plain", "psm", "spm"}
    assert [r.doc_id for r in rows if r.made.form == "plain"] == [1, 2, 7, 10]


def test_infilling_matches_string_slices(spark, tmp_path):
    texts = [*ODD, *(prose(i, i) + "\n" * (i % 3) for i in range(100))]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in document_infilling(spark, str(tmp_path)).collect()}
    for i, text in enumerate([t or "" for t in texts], 1):
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        n, digits = len(units), sha256(f"42:{i}".encode()).hexdigest()
        h = [int(digits[k : k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        first, middle, last = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        form, output, sizes = "plain", text, (None, None)
        if text and not re.search("<[PSM]>", text) and h[2] % 100 < 50:
            form, sizes = ("spm" if h[3] % 100 < 80 else "psm"), (len(first), len(middle))
            output = f"<S>{last}<P>{first}<M>{middle}" if form == "spm" else f"<P>{first}<S>{last}<M>{middle}"
        assert got[i] == (n, form, *sizes, *(sha256(t.encode()).hexdigest() for t in (output, text)))


def test_infilling_of_no_documents(spark, tmp_path):
    documents(spark, ["x"]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert document_infilling(spark, str(tmp_path)).count() == 0


def test_lyndon_lengths_match_their_definition():
    rng = random.Random(3)

    def longest(word: list[int]) -> int:
        whole = word[: word.index(0)] if 0 in word else word
        sizes = [n for n in range(2, len(whole) + 1) if all(whole[:n] < whole[k:n] for k in range(1, n))]
        return max(sizes, default=1)

    for _ in range(1000):
        ranks = rng.choices(range(rng.randint(1, 3) + 1), k=rng.randint(0, 14))
        assert lyndon_lengths(ranks) == [longest(ranks[i:]) for i in range(len(ranks))]


@pytest.mark.parametrize(("min_words", "min_periods"), [(6, 4), (2, 2), (5, 3)])
def test_runs_match_a_search_for_every_period(min_words, min_periods):
    rng = random.Random(4)
    for _ in range(600):
        words = rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(0, 40))
        wanted = []
        for period in range(1, len(words)):
            same = "".join("01"[a == b] for a, b in zip(words, words[period:]))
            for m in re.finditer("1+", same):
                whole = words[m.start() : m.end() + period]
                shorter = any(whole[q:] == whole[:-q] for q in range(1, period))
                if len(whole) >= max(min_words, min_periods * period) and not shorter:
                    wanted.append((m.start(), len(whole), period))
        found = [tuple(r) for r in runs_of(words, min_words, min_periods).tolist()]
        assert found == sorted(wanted, key=lambda r: (r[0], r[2]))


def test_runs_are_cut_to_one_period(spark):
    long = "a b c " * 5000
    docs = documents(spark, [*ODD, f"x {long} y", "no no no no no no yes"])
    got = find_document_runs(docs).orderBy("doc_id").collect()
    assert [r.periodic.collapsed for r in got[-2:]] == ["x a b c y", "no yes"]
    assert [tuple(r) for r in got[-2].periodic.runs] == [(1, 15000, 3)]
    assert [r.periodic.collapsed for r in got[: len(ODD)]] == [" ".join(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in ODD]
    assert find_document_runs(docs.limit(0)).count() == 0
