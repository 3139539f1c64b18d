"""The corpus operators against plain brute force, on small rows that the tests make up."""

from __future__ import annotations

import os
import random
import re
import textwrap
from hashlib import sha256

import numpy as np
import pytest

from ledgerline.llm import bpe_codec, language_id, record_files, token_counts
from ledgerline.llm.components import connected_components
from ledgerline.llm.decontamination import drop_contaminated, find_benchmark_items
from ledgerline.llm.license_scan import complete_texts, find_licenses, known_digests
from ledgerline.llm.ngram_join import join_similar
from ledgerline.llm.personal_data import find_personal_data
from ledgerline.llm.radix_dedup import document_copies, exact_groups
from ledgerline.llm.vocabulary import read_vocabulary, tokenizer_path

# Odd texts, made up: missing, empty, without words, long, with characters of several bytes.
ODD = [None, "", " \n\t", "x", "É" * 3, "no spaces " + "a" * 3000, "😀 中文 Σς", "<|endoftext|>", "a <|startoftext|>b's"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeinorst", k=rng.randint(2, 7))) for _ in range(words))


def documents(spark, texts, extra: bool = True):
    """Documents with ids from 1, and columns whose names an operator might use itself."""
    rows = [(i, t, "k", 1) for i, t in enumerate(texts, 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, id string, node int")
    return frame if extra else frame.select("doc_id", "text")


def needs_vocabulary(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_vocabulary(tokenizer_path(name))


def library(vocabulary: str, texts: list) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_round_trip_matches_the_library(spark):
    vocabulary = needs_vocabulary("word_bpe_49k.json")
    texts = [*ODD, prose(1, 300), prose(1, 300)]
    from tokenizers import Tokenizer

    rows = bpe_codec.encode_documents(documents(spark, texts), vocabulary)
    got = rows.select("doc_id", "token_ids", bpe_codec.decode(rows["token_ids"], vocabulary).alias("back")).orderBy("doc_id").collect()
    wanted = library(vocabulary, texts)
    assert [r.token_ids for r in got] == wanted
    decode = Tokenizer.from_str(vocabulary).decode
    assert [r.back for r in got] == [decode(w, skip_special_tokens=False) for w in wanted]


def test_token_counts_match_the_library(spark):
    vocabulary = needs_vocabulary("byte_bpe_50k.json")
    texts = [*ODD, "  a  b\n\n c \n", "it's 'quoted' !'s", prose(2, 300)]
    got = token_counts.count_documents(documents(spark, texts), vocabulary).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == [len(w) for w in library(vocabulary, texts)]


def test_records_come_back_in_order_and_damage_is_found(spark, tmp_path):
    vocabulary = needs_vocabulary("word_bpe_49k.json")
    texts = [*ODD, prose(3, 50)]
    folder = f"file://{tmp_path}/records"
    shards = record_files.write_records(documents(spark, texts), folder, vocabulary, end_id=2)
    rows = record_files.read_records(shards, folder).orderBy("doc_id").collect()
    wanted = [[*w, 2] for w in library(vocabulary, texts)]
    assert [np.frombuffer(r.token_bytes, "<u4").tolist() for r in rows] == wanted
    assert [r.start for r in rows] == [sum(map(len, wanted[:i])) for i in range(len(wanted))]
    shard = next((tmp_path / "records").glob("*.rec"))
    damaged = bytearray(shard.read_bytes())
    damaged[20] ^= 1
    (tmp_path / "damaged").write_bytes(damaged)
    with (tmp_path / "damaged").open("rb") as file, pytest.raises(ValueError, match="damaged"):
        record_files.unframe(file, 0)


def test_record_shards_follow_each_other_by_number(spark, tmp_path):
    vocabulary = needs_vocabulary("word_bpe_49k.json")
    folder = f"file://{tmp_path}/records"
    shards = record_files.write_records(documents(spark, ["a b", "c"]).coalesce(1), folder, vocabulary, end_id=2).collect()
    assert len(shards) > 0
    # The same shard under numbers of different length, as in a very large output.
    names = ["part-99999", "part-100000", "part-00002"]
    for name in names:
        for kind in ("rec", "idx"):
            (tmp_path / "records" / f"{name}.{kind}").write_bytes((tmp_path / "records" / f"{shards[0].shard}.{kind}").read_bytes())
    one = shards[0]
    listed = spark.createDataFrame([(n, one.n_records, one.n_tokens, one.width) for n in names], "shard string, n_records long, n_tokens long, width int")
    rows = record_files.read_records(listed, folder)
    assert rows.rdd.getNumPartitions() > 1
    starts = sorted({r.start for r in rows.collect() if r.doc_id == 1})
    assert starts == [0, one.n_tokens, 2 * one.n_tokens]


def test_exact_groups_follow_whole_texts(spark):
    long = prose(4, 400)
    texts = [*ODD, long, long.upper(), long + "x", long[:-1], "X", "É" * 3, "é" * 3]
    got = {r.id: (r.keep_id, r.group_size) for r in exact_groups(documents(spark, texts), first_digit=4, growth=4).collect()}
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    wanted = {i: (max(j for j, u in enumerate(lower, 1) if u == t), lower.count(t)) for i, t in enumerate(lower, 1)}
    assert got == wanted
    assert exact_groups(documents(spark, [])).count() == 0


def test_copies_have_a_row_for_each_document_row(spark, tmp_path):
    rows = [(None, "a"), (1, "A"), (2, "b"), (2, "c" * 100), (2, "c" * 100), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = [(r.doc_id, r.group_size, r.text_sha256) for r in document_copies(spark, str(tmp_path)).collect()]
    lower = [(t or "").lower() for _, t in rows]
    wanted = [(i, lower.count(t), sha256(t.encode()).hexdigest()) for (i, _), t in zip(rows, lower, strict=True)]
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_similar_documents_are_connected(spark):
    base = prose(5, 120).split()
    texts = [*ODD]
    for cut in range(0, 12, 2):  # a chain: neighbours are similar, its ends are not
        texts.append(" ".join(base[cut : cut + 60]))
    texts += [texts[-1], prose(6, 60), "x"]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.id: (r.n_shingles, r.component_id) for r in join_similar(documents(spark, texts), words=4, percent=85).collect()}
    assert got == {i + 1: (len(s), root[i] + 1) for i, s in enumerate(sets)}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(99, 98), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == dict.fromkeys(range(41), 0) | {98: 98, 99: 98} or got == dict.fromkeys(range(1, 41), 0) | {99: 98}


def test_benchmark_items_are_found_whatever_the_layout(spark):
    item, short = prose(7, 30), "only three words"
    texts = [*ODD, prose(8, 80), f"{prose(9, 40)}\n{item.upper()}. {prose(10, 40)}", "see: Only, three\nwords!", item[: len(item) // 2]]
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "")], "item_id long, text string")
    docs = documents(spark, texts)
    got = {(r.id, r.item_id, r.start_word) for r in find_benchmark_items(docs, items).collect()}
    at = len(ODD)
    assert got == {(at + 2, 1, 40), (at + 3, 2, 1)}
    # The item of three words is reported, but drops no document.
    dropped = {r.doc_id for r in docs.join(drop_contaminated(docs, items), "doc_id", "left_anti").collect()}
    assert dropped == {at + 2}
    assert find_benchmark_items(docs, items.limit(0)).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(1)
    kinds = {"aa": ["kala", "mato", "suli", "pona"], "bb": ["ghry", "schwe", "thrix", "blunk"]}
    rows = [(i, " ".join(rng.choices(kinds[lang], k=12)), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.filter("doc_id < 150"))
    found = model.identify([t for _, t, _ in rows[150:]])
    assert [f[0] for f in found] == [lang for *_, lang in rows[150:]]
    assert all(0 <= f[1] <= 1 and not f[2] for f in found)
    assert [f[0] for f in model.identify([None, "", "12 + 3"])] == ["und"] * 3
    assert language_id.fit(docs.limit(0)).identify(["kala"])[0][0] == "und"


def test_personal_data_spans_match_plain_search(spark):
    # Addresses and numbers are made up; the card and account numbers are public test values.
    texts = [*ODD, "mail a.b@c.de_x@y.org, ip 10.0.0.256 1.2.3.4.5", "card 4111 1111 1111 1111 or 4111111111111112", "+49 (30) 123456-7 IBAN GB82 WEST 1234 5698 7654 32"]
    rows = find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    got = [[(s.kind, t[s.start : s.end]) for s in r.personal_data] for r, t in zip(rows, [t or "" for t in texts], strict=True)]
    assert got[: len(ODD)] == [[]] * len(ODD)
    assert got[len(ODD) :] == [
        [("email", "a.b@c.de"), ("email", "_x@y.org"), ("ip", "1.2.3.4")],
        [("card", "4111 1111 1111 1111")],
        [("phone", "+49 (30) 123456-7"), ("iban", "GB82 WEST 1234 5698 7654 32")],
    ]


def test_account_numbers_end_where_their_country_says(spark):
    # Public example numbers; the words around them are made up.
    gb, de, no = "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"
    texts = [f"{gb} BIC NWBKGB2L", f"{gb} {de} {no} 2024", f"DE12 ITEM 4 {gb}", f"{gb}1", gb.replace(" ", "") + " A1"]
    rows = find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    got = [[t[s.start : s.end] for s in r.personal_data if s.kind == "iban"] for r, t in zip(rows, texts, strict=True)]
    assert got == [[gb], [gb, de, no], [gb], [], [gb.replace(" ", "")]]


def test_licences_match_whole_texts_and_lines_only(spark):
    texts = [*ODD, "Copyright 2020 A. Person\nReleased under the MIT licence", "text\nLicensed under CC BY-NC 4.0.\nmore", "We talk about the MIT License here"]
    got = {r.id: (r.licenses, r.whole_text) for r in find_licenses(documents(spark, texts), known_digests(spark)).collect()}
    assert got == {len(ODD) + 1: (["MIT"], True), len(ODD) + 2: (["CC-BY-NC-4.0"], False)}


def test_complete_licences_are_found_however_they_are_wrapped(spark):
    known = complete_texts()

    def wrapped(text: str, width: int) -> str:
        return "\n\n".join(textwrap.fill(p, width) for p in re.split(r"\n\s*\n", text))

    # The holder is made up.
    mit = known["MIT"].replace("<year> <copyright holders>", "2021 A. Person")
    texts = [wrapped(mit, width) for width in range(40, 100, 7)]
    texts += [f"Some words before.\n\n{wrapped(mit, 60)}\n\nand after.", *known.values()]
    texts += [f"Some words before.\n\n{wrapped(text, 50)}" for name, text in known.items() if name != "BSD-2-Clause"]
    names = ["MIT"] * 10 + list(known) + [name for name in known if name != "BSD-2-Clause"]
    rows = find_licenses(documents(spark, texts), known_digests(spark)).orderBy("id").collect()
    assert [(r.id, r.licenses) for r in rows] == [(i, [name]) for i, name in enumerate(names, 1)]
    assert [r.whole_text for r in rows] == [True] * 9 + [False] + [True] * len(known) + [False] * (len(names) - 10 - len(known))
