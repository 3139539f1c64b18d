"""Count the tokens of whole texts with a map-side lookup in two tiers.

Tier one is a compact table, broadcast to every task: the token counts of the
pre-tokens frequent enough to be entries of the vocabulary itself. Its size is
that of the vocabulary, whatever the corpus. A pre-token that it lacks is
encoded by the tokenizers library once per worker and kept in the worker's
cache. Nothing is shuffled.

Texts: NULL and empty texts count 0 tokens. Texts of any length are counted
whole. Special strings inside a text count as one token each, as the library
has it. Rows are independent, so repeated rows and ties need no rule.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.vocabulary import (
    ChunkCache,
    added_token_pattern,
    added_tokens,
    byte_characters,
    is_plain,
    load_tokenizer,
    plain_class,
    read_vocabulary,
    slices,
    tokenizer_path,
)
from ledgerline.session import read_table

VOCABULARY = "byte_bpe_50k.json"


def frequent_lengths(vocabulary: str) -> dict[str, int]:
    """Token count of every vocabulary entry that can stand as a pre-token of its own."""
    tokenizer = load_tokenizer(vocabulary)
    to_byte = {c: b for b, c in enumerate(byte_characters())}
    texts = []
    for piece in tokenizer.get_vocab(with_added_tokens=False):
        try:
            texts.append(bytes(to_byte[c] for c in piece).decode())
        except (KeyError, UnicodeDecodeError):  # a special piece, or part of a character
            continue
    coded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return {t: len(c.ids) for t, c in zip(texts, coded, strict=True)}


class TokenCounter:
    """Counts tokens of texts; one per worker."""

    def __init__(self, vocabulary: str, frequent: dict[str, int]):
        self.tokenizer = load_tokenizer(vocabulary)
        self.added = added_tokens(vocabulary)
        self.split_added = added_token_pattern(self.added).split
        letters, numbers = plain_class("L"), plain_class("N")
        other = rf"[^\s{letters}{numbers}]"
        self.pre_tokens = re.compile(
            rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?{other}+|\s+(?!\S)|\s+"
        ).findall
        # White space and the text after it: no pre-token reaches past its end.
        self.cut = re.compile(r"\s*\S+|\s+").findall
        self.frequent = frequent
        self.rare = ChunkCache(self._encode)
        self.chunks = ChunkCache(self._count_chunks)

    def _encode(self, pre_tokens: list[str]) -> list[int]:
        coded = self.tokenizer.encode_batch(pre_tokens, add_special_tokens=False)
        return [len(c.ids) for c in coded]

    def _count_chunks(self, chunks: list[str]) -> list[int]:
        split = [self.pre_tokens(c) for c in chunks]
        frequent = self.frequent
        self.rare.learn([p for p in parts if p not in frequent] for parts in split)
        rare = self.rare.known
        return [sum(frequent[p] if p in frequent else rare[p] for p in parts) for parts in split]

    def _count_other(self, text: str) -> int:
        """Texts with special strings or with characters that only the library splits."""
        return sum(
            1 if part in self.added else len(self.tokenizer.encode(part, add_special_tokens=False).ids)
            for part in self.split_added(text)
            if part
        )

    def count(self, texts: list[str]) -> list[int]:
        out: list[int] = []
        for run in slices(texts):
            cut = [
                self.cut(t) if is_plain(t) and not any(a in t for a in self.added) else None for t in run
            ]
            self.chunks.learn(c for c in cut if c is not None)
            known = self.chunks.known.__getitem__
            out.extend(
                self._count_other(t) if c is None else sum(map(known, c)) for t, c in zip(run, cut, strict=True)
            )
        return out


@lru_cache(maxsize=2)
def _counter(shared: Broadcast) -> TokenCounter:
    """One counter per worker and broadcast table."""
    return TokenCounter(*shared.value)


def count_tokens(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Number of tokens of ``text`` under the vocabulary (the content of its file)."""
    shared = spark.sparkContext.broadcast((vocabulary, frequent_lengths(vocabulary)))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counts = _counter(shared).count(["" if t is None else t for t in texts.to_pylist()])
        return pa.array(counts, pa.int64())

    return count(text)


def count_documents(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the token count of each whole text in ``n_tokens``."""
    return docs.withColumn("n_tokens", count_tokens(docs.sparkSession, docs[text_col], vocabulary))


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    vocabulary = read_vocabulary(tokenizer_path(VOCABULARY))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_documents(docs, vocabulary).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
