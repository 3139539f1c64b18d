"""Encode texts to BPE token ids and decode ids to text, with a segment tree of pair ranks.

The merge order of a word is found on a segment tree: its leaves hold the merge
rank of every adjacent pair, each inner node the smaller of its two children, so
the root names the lowest-ranked pair, the leftmost of equals. A merge changes
three leaves and their ancestors. Words of similar length are merged side by
side as rows of numpy arrays, and each distinct word once per worker.

Texts: NULL and empty texts give an empty list of ids and decode to an empty
text. Texts of any length are encoded whole. Rows are independent, so repeated
rows and ties need no rule.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.vocabulary import WordEncoder, added_tokens, load_tokenizer, read_vocabulary, tokenizer_path
from ledgerline.llm.worker_caches import take_over
from ledgerline.session import read_table

VOCABULARY = "word_bpe_49k.json"

_NONE = np.int64(2**62)
# Words merged side by side; bounds the arrays of one step.
_ROWS = 2048
_TEXTS = 256
# Words whose ids a worker keeps.
_WORDS = 100_000


class PairMerger:
    """Merges byte-mapped words into token ids by the ranks of a BPE vocabulary."""

    def __init__(self, model: dict):
        ids: dict[str, int] = model["vocab"]
        self.ids = ids
        self.suffix = model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left = np.array([ids[a] for a, _ in pairs], np.int64)
        right = np.array([ids[b] for _, b in pairs], np.int64)
        merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        keys = left << 32 | right
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.merged = merged

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair; ``_NONE`` where the two do not merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (right >= 0), self.order[at], _NONE)

    def encode(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        by_width: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if word:
                by_width.setdefault(max(2, 1 << (len(word) - 1).bit_length()), []).append(i)
        for width, rows in by_width.items():
            step = max(1, _ROWS * 16 // width)
            for at in range(0, len(rows), step):
                some = rows[at : at + step]
                for i, ids in zip(some, self._merge([words[i] for i in some], width), strict=True):
                    out[i] = ids
        return out

    def _merge(self, words: list[str], width: int) -> list[bytes]:
        n, ids, end = len(words), self.ids, self.suffix
        token = np.full((n, width + 1), -1, np.int64)  # one more column: right of the last
        for row, word in enumerate(words):
            token[row, : len(word)] = [ids[c] for c in word[:-1]] + [ids[word[-1] + end]]
        follow = np.tile(np.arange(1, width + 2), (n, 1))
        follow[:, width] = width
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), _NONE)
        pair = self.ranks(token[:, :-1], token[:, 1:])
        tree[:, width:] = np.where(pair == _NONE, _NONE, pair * width + np.arange(width))
        level = width
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level = half
        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            best = tree[rows, 1]
            at = best % width
            gone = follow[rows, at]
            after = follow[rows, gone]
            token[rows, at] = self.merged[best // width]
            token[rows, gone] = -1
            follow[rows, at] = after
            before[rows, after] = at  # the extra column takes the writes of row ends
            prior = before[rows, at]
            self._update(tree, rows, gone, np.full(len(rows), _NONE), width)
            own = self.ranks(token[rows, at], token[rows, after])
            self._update(tree, rows, at, np.where(own == _NONE, _NONE, own * width + at), width)
            has = prior >= 0
            r, p = rows[has], prior[has]
            own = self.ranks(token[r, p], token[r, at[has]])
            self._update(tree, r, p, np.where(own == _NONE, _NONE, own * width + p), width)
            rows = rows[tree[rows, 1] < _NONE]
        kept = token[:, :-1] >= 0
        flat = token[:, :-1][kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(axis=1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, leaf: np.ndarray, value: np.ndarray, width: int) -> None:
        """Set one leaf of each row and mend its ancestors."""
        node = leaf + width
        tree[rows, node] = value
        while width > 1:
            value = np.minimum(value, tree[rows, node ^ 1])
            node = node >> 1
            tree[rows, node] = value
            width //= 2


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> WordEncoder:
    take_over(_forget)
    return WordEncoder(vocabulary, PairMerger(json.loads(vocabulary)["model"]).encode, _WORDS)


def _forget() -> None:
    _encoder.cache_clear()
    _pieces.cache_clear()
    load_tokenizer.cache_clear()


@lru_cache(maxsize=2)
def _pieces(vocabulary: str) -> pa.Array:
    """The text of every token id."""
    known = json.loads(vocabulary)["model"]["vocab"] | added_tokens(vocabulary)
    texts = [""] * (max(known.values()) + 1)
    for text, i in known.items():
        texts[i] = text
    return pa.array(texts, pa.string())


def _lists(encoded: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, encoded)]) // 4
    ids = np.frombuffer(b"".join(encoded), "<i4")
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids of ``text`` under the vocabulary (the content of its file), without added ones."""

    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # A few texts at a time: the ids of a whole batch take several times its memory.
            for at in range(0, max(1, len(texts)), _TEXTS):
                some = texts.slice(at, _TEXTS).to_pylist()
                yield _lists(_encoder(vocabulary).encode(["" if t is None else t for t in some]))

    return encode_texts(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of token ids: their pieces joined by one space, special ones included."""

    @F.arrow_udf("string")
    def decode_ids(lists: pa.Array) -> pa.Array:
        lists = lists.fill_null([]) if lists.null_count else lists
        flat = _pieces(vocabulary).take(lists.flatten())
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        ends = pa.array(np.cumsum([0, *sizes]), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(ends, flat), " ")

    return decode_ids(ids)


def encode_documents(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the token ids of each whole text in ``token_ids``."""
    return docs.withColumn("token_ids", encode(docs[text_col], vocabulary))


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; per document the token count and digests of both.

    The digests let two runs, or two tokenizer versions, be compared without
    keeping the ids.
    """
    vocabulary = read_vocabulary(tokenizer_path(VOCABULARY))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = encode_documents(docs, vocabulary).select("doc_id", "token_ids")
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("token_ids"), vocabulary), 256).alias("decoded_sha256"),
    )
