"""Every column of the corpus queries against plain brute force, on tables that the tests make up."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from ledgerline.llm.bpe_codec import document_round_trip
from ledgerline.llm.decontamination import document_benchmark_items
from ledgerline.llm.language_id import document_languages
from ledgerline.llm.ngram_join import document_components
from ledgerline.llm.personal_data import document_personal_data
from ledgerline.llm.record_files import document_records
from ledgerline.llm.token_counts import document_token_counts
from ledgerline.llm.vocabulary import tokenizer_path

# Odd texts, made up: missing, empty, without words, long, with characters of several bytes.
ODD = [None, "", " \n\t", "x", "É" * 3, "no spaces " + "a" * 3000, "😀 中文 Σς", "<|endoftext|>", "a <|startoftext|>b's"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeinorst", k=rng.randint(2, 7))) for _ in range(words))


def stored(spark, folder, texts, langs=None) -> str:
    """A folder with ``texts`` as its documents, ids from 1."""
    langs = langs or [None] * len(texts)
    rows = [(i, t, lang, "made-up", len(t or "")) for i, (t, lang) in enumerate(zip(texts, langs, strict=True), 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    frame.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def passes_luhn(digits: list[int]) -> bool:
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def digits_of(match: re.Match) -> list[int]:
    return [int(c) for c in match[0] if "0" <= c <= "9"]


BASE_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits_of(m)) <= 19 and passes_luhn(digits_of(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits_of(m)) <= 15),
}


def test_personal_data_matches_plain_search(spark, tmp_path):
    # Made-up addresses and public test card numbers, in pieces that run into each other.
    pieces = ["a.b@c.de", "@", "x@y", "10.0.0.1", "256.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111111111111112"]
    pieces += ["+49 (30) 1234567", "+1-2", "5500-0000-0000-0004", "12", "é", "😀", " ", " ", "-", ".", "\n", "+", "word"]
    rng = random.Random(1)
    texts = [*ODD, *("".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(600))]
    rows = document_personal_data(spark, stored(spark, tmp_path, texts)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1, len(texts) + 1))
    seen = Counter()
    for row in rows:
        spans = [
            (kind, m.start(), m.end())
            for kind, (pattern, holds) in BASE_KINDS.items()
            for m in re.finditer(pattern, texts[row.doc_id - 1] or "")
            if holds(m)
        ]
        counts = Counter(kind for kind, *_ in spans)
        assert [row[f"n_{kind}"] for kind in BASE_KINDS] == [counts[kind] for kind in BASE_KINDS]
        assert row.base_sha256 == sha(",".join(f"{k}:{a}:{b}" for k, a, b in spans))
        assert {f"{k}:{a}:{b}" for k, a, b in spans} <= set(row.spans.split(",")) | {""}
        seen += counts
    assert min(seen[kind] for kind in BASE_KINDS) > 20


def test_benchmark_items_match_a_search_of_every_window(spark, tmp_path):
    rng = random.Random(2)
    items = [prose(i, 100).split() for i in range(6)]
    items[1][:40] = items[0][:40]  # shingles that several items have weigh less
    texts = [*ODD, prose(50, 200)]
    for n in range(40):
        copy = list(items[n % 6])
        for _ in range(n % 5):  # up to four changed words, so that some copies are too different
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join([prose(100 + n, n), *copy, prose(200 + n, 30)]))
    folder = stored(spark, tmp_path, texts)
    rows = [(i, " ".join(words)) for i, words in enumerate(items)]
    spark.createDataFrame(rows, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    def shingles(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    spread = Counter(s for words in items for s in set(shingles(words)))

    def weight(found: Counter) -> float:
        return sum(n * math.log1p(len(items) / spread.get(s, 1)) for s, n in found.items())

    wanted = {}
    for doc_id, text in enumerate(texts, 1):
        own = shingles(re.findall(r"\w+", (text or "").lower()))
        for item_id, words in enumerate(items):
            item = Counter(shingles(words))
            for at in range(max(0, len(own) - 95)):
                window = Counter(own[at : at + 96])
                both = weight(item & window)
                likeness = both / (weight(item) + weight(window) - both)
                if likeness >= 0.8 and likeness > wanted.get((doc_id, item_id), (0,))[0] + 1e-9:
                    wanted[doc_id, item_id] = likeness, at
    got = {(r.doc_id, r.item_id): (r.similarity, r.start_word) for r in document_benchmark_items(spark, folder).collect()}
    assert 20 < len(wanted) < 40
    assert got.keys() == wanted.keys()
    assert all(got[k][0] == pytest.approx(wanted[k][0]) for k in wanted)


def test_languages_are_learned_from_other_documents_only(spark, tmp_path):
    rng = random.Random(3)
    kinds = {"aa": ["kala", "mato", "suli", "pona"], "bb": ["ghry", "schwe", "thrix", "blunk"]}
    langs = [rng.choice(["aa", "bb"]) for _ in range(300)]
    texts = [" ".join(rng.choices(kinds[lang], k=12)) for lang in langs]
    held_out = [zlib.crc32(str(i).encode()) % 4 == 2 for i in range(1, 304)]
    extra = [None, "", "12 + 3"]
    got = []
    # The second table names the wrong language for every held-out document.
    for n, wrong in enumerate([False, True]):
        given = ["aa" if wrong and h and lang == "bb" else "bb" if wrong and h else lang for lang, h in zip(langs, held_out[:300], strict=True)]
        folder = stored(spark, tmp_path / str(n), texts + extra, given + ["aa"] * 3)
        rows = document_languages(spark, folder).orderBy("doc_id").collect()
        assert [r.held_out for r in rows] == held_out
        assert all(0 <= r.score <= 1 for r in rows)
        got.append([r.lang_pred for r in rows])
    assert got[0] == got[1] == langs + ["und"] * 3


def test_components_of_equal_and_similar_documents(spark, tmp_path):
    long = prose(4, 100)
    texts = [*ODD, long, long.upper(), f"{long} more", prose(5, 100)]
    rows = document_components(spark, stored(spark, tmp_path, texts)).collect()
    first = len(ODD) + 1
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    words = [(t or "").lower().split(" ") for t in texts]
    assert got[first] == got[first + 1] == (97, first)
    assert got[first + 2] == (98, first)
    assert got[first + 3] == (len({tuple(words[-1][i : i + 4]) for i in range(97)}), first + 3)
    assert [got[i] for i in range(1, 6)] == [(0, 1), (0, 2), (0, 3), (1, 4), (1, 5)]


def test_token_queries_match_the_library(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    texts = [*ODD, prose(6, 700), prose(7, 40)]
    folder = stored(spark, tmp_path, texts)
    ids = range(1, len(texts) + 1)

    counting = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    counts = [len(counting.encode(t or "", add_special_tokens=False).ids) for t in texts]
    got = document_token_counts(spark, folder).select("doc_id", "n_bytes", "n_tokens", "over_limit").orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, len((t or "").encode()), n, n > 512) for i, t, n in zip(ids, texts, counts, strict=True)]

    words = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    words.no_truncation()
    words.no_padding()
    coded = [words.encode(t or "", add_special_tokens=False).ids for t in texts]
    columns = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    got = document_round_trip(spark, folder).select(*columns).orderBy("doc_id").collect()
    decoded = [words.decode(c, skip_special_tokens=False) for c in coded]
    assert [tuple(r) for r in got] == [(i, len(c), sha(" ".join(map(str, c))), sha(d)) for i, c, d in zip(ids, coded, decoded, strict=True)]

    ended = [np.array([*c, 2], "<u4") for c in coded]
    starts = np.cumsum([0, *map(len, ended)]).tolist()
    got = document_records(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32").orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, s, len(e), zlib.crc32(e.tobytes())) for i, s, e in zip(ids, starts, ended, strict=False)]


def test_queries_of_no_documents(spark, tmp_path):
    folder = stored(spark, tmp_path, [])
    queries = [document_personal_data, document_languages, document_components]
    if "TOKENIZER_DIR" in os.environ:
        queries += [document_token_counts, document_round_trip, document_records]
    assert [query(spark, folder).count() for query in queries] == [0] * len(queries)
