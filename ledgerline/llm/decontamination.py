"""Find benchmark items inside documents by SimHash windows and weighted shingles.

A document's windows have the length of an item. Each window and each item has a
64-bit SimHash of its weighted word shingles. The items' fingerprints are indexed
by eight blocks of eight bits: fingerprints within the radius differ by at most
radius/8 bits in one block at least, so looking that near in every block finds
all of them. Candidates are then compared exactly: the weight of shared shingles
over the weight of all, where shingles that few items have weigh more.

Only windows that share a shingle with an item of their length can pass that
comparison, so only those get fingerprints. Documents are read once and never
shuffled. Items are broadcast in blocks of bounded size; a benchmark of more than
one block takes one scan for each.

Texts: documents and items that are NULL or hold no word match nothing. Items of
fewer words than a shingle are one shingle. Items that repeat an id are items of
their own; of several windows of one document that match an item the most similar
is returned, of equals the first. Rows that repeat a document id are searched each.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shingles import WordHashes, plain_words, shingle_hashes
from ledgerline.llm.worker_caches import release
from ledgerline.session import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Shingles of similarity 0.8 give fingerprints 10 bits apart, give or take 3.
RADIUS = 20
# Characters of benchmark items that one broadcast holds at most.
BLOCK_CHARS = 20_000_000

_BLOCKS = 8
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def _signs(shingles: np.ndarray) -> np.ndarray:
    """+1 or -1 for each bit of each shingle."""
    return np.where(shingles[:, None] & _BITS, 1.0, -1.0).astype(np.float32)


def _packed(sums: np.ndarray) -> np.ndarray:
    """Fingerprints, eight bytes each, from the weighted sums of signs."""
    return np.packbits(sums > 0, axis=1, bitorder="little")


class ItemIndex:
    """Items of a benchmark with their fingerprints, ready to be matched with texts."""

    def __init__(self, items: list[tuple[object, str]], size: int, similarity: float, radius: int):
        hashes = WordHashes()
        self.size, self.similarity, self.radius = size, similarity, radius
        self.ids, words = [], []
        for item_id, text in items:
            if found := plain_words(text or ""):
                self.ids.append(item_id)
                words.append(found)
        # Words of the benchmark from 1 on, and their hashes.
        self.words = {w: i for i, w in enumerate(dict.fromkeys(w for found in words for w in found), 1)}
        self.word_hashes = np.concatenate([np.zeros(1, np.uint64), hashes.of(list(self.words))])
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.shingles = [Counter(shingle_hashes(hashes.of(w), size).tolist()) for w in words]
        spread = Counter(s for found in self.shingles for s in found)
        self.rarest = float(np.log1p(len(words)))
        self.weights = {s: float(np.log1p(len(words) / n)) for s, n in spread.items()}
        # For each shingle length (short items have their own), the shingles and the items that hold them.
        self.holders: dict[int, dict[int, list[int]]] = {}
        for i, found in enumerate(self.shingles):
            own = self.holders.setdefault(min(size, len(words[i])), {})
            for s in found:
                own.setdefault(s, []).append(i)
        self.known = {k: np.sort(np.array(list(own), np.uint64)) for k, own in self.holders.items()}
        prints = [
            (_signs(np.array(list(f), np.uint64)) * np.array([n * self.weights[s] for s, n in f.items()])[:, None]).sum(0)
            for f in self.shingles
        ]
        self.prints = _packed(np.array(prints).reshape(len(prints), 64))
        # near[b, v]: the items whose block b is within radius / 8 bits of v, one bit each.
        near = _ONES[np.arange(256)[None, :, None] ^ self.prints.T[:, None, :]] <= radius // _BLOCKS
        self.near = np.packbits(near, axis=2)

    def _weights_of(self, shingles: np.ndarray) -> np.ndarray:
        return np.array([self.weights.get(s, self.rarest) for s in shingles.tolist()])

    def matches(self, text: str, hashes: WordHashes) -> list[dict]:
        """The best window for each item that the text holds: item, first word, end and similarity."""
        found = plain_words(text)
        common = np.fromiter(map(self.words.get, found, repeat(0)), np.int64, len(found))
        # Only runs of words that all occur in the benchmark can be a shared shingle.
        before = np.concatenate([[0], np.cumsum(common > 0)])
        out: list[dict] = []
        for k, holders in self.holders.items():
            starts = np.flatnonzero(before[k:] - before[:-k] == k)
            if not len(starts):
                continue
            run = np.add.outer(starts, np.arange(k))
            known = self.known[k]
            here = shingle_hashes(self.word_hashes[common[run]].T, k)[0]
            shared = starts[known[np.minimum(np.searchsorted(known, here), len(known) - 1)] == here]
            if not len(shared):
                continue
            shingles = shingle_hashes(hashes.of(found), k)
            # Stretches of text around shared shingles, by the length of an item that holds them.
            places: dict[int, set[int]] = {}
            for at in shared.tolist():
                for length in {int(self.lengths[i]) for i in holders[int(shingles[at])]}:
                    places.setdefault(length, set()).update(range(max(0, at - length + k), at + 1))
            for length, starts in places.items():
                out.extend(self._windows(shingles, length - k + 1, length, np.array(sorted(starts))))
        return out

    def _windows(self, shingles: np.ndarray, span: int, length: int, starts: np.ndarray) -> list[dict]:
        """Matches of items of ``length`` words with the windows of ``span`` shingles at ``starts``."""
        starts = np.unique(np.minimum(starts, max(0, len(shingles) - span)))
        best: dict[int, tuple[float, int]] = {}
        # Runs of starts that lie together share their sums.
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > span) + 1):
            low = int(run[0])
            part = shingles[low : int(run[-1]) + span]
            weights = self._weights_of(part)
            sums = np.concatenate([np.zeros((1, 64)), np.cumsum(_signs(part) * weights[:, None], axis=0, dtype=float)])
            begin = run - low
            prints = _packed(sums[np.minimum(begin + span, len(part))] - sums[begin])
            near = reduce(np.bitwise_or, (self.near[b, prints[:, b]] for b in range(_BLOCKS)))
            window, item = np.nonzero(np.unpackbits(near, axis=1, count=len(self.ids)))
            fits = self.lengths[item] == length
            window, item = window[fits], item[fits]
            close = _ONES[prints[window] ^ self.prints[item]].sum(axis=1) <= self.radius
            for w, i in zip(window[close].tolist(), item[close].tolist(), strict=True):
                at = int(begin[w])
                found = self._similarity(part[at : at + span], weights[at : at + span], i)
                if found >= self.similarity and found > best.get(i, (0.0, 0))[0]:
                    best[i] = found, low + at
        return [
            {"item": i, "start_word": at, "end_word": at + length, "similarity": found}
            for i, (found, at) in best.items()
        ]

    def _similarity(self, window: np.ndarray, weights: np.ndarray, item: int) -> float:
        """Weight of the shingles that both have over the weight of those that either has."""
        own, here = self.shingles[item], Counter(window.tolist())
        both = sum(min(n, here[s]) * self.weights[s] for s, n in own.items() if s in here)
        return both / (float(weights.sum()) + sum(n * self.weights[s] for s, n in own.items()) - both)


def _item_blocks(items: DataFrame, id_col: str, text_col: str) -> list[list[tuple[object, str]]]:
    """The benchmark's items in blocks that are each small enough to broadcast."""
    blocks, size = [[]], 0
    for item_id, text in items.select(id_col, text_col).toLocalIterator():
        if size and size + len(text or "") > BLOCK_CHARS:
            blocks.append([])
            size = 0
        blocks[-1].append((item_id, text))
        size += len(text or "")
    return blocks


def _search(spark: SparkSession, text: Column, index: ItemIndex) -> Column:
    shared = spark.sparkContext.broadcast(index)
    fields = [("item", pa.int32()), ("start_word", pa.int32()), ("end_word", pa.int32()), ("similarity", pa.float64())]
    kind = pa.list_(pa.struct(fields))

    @F.arrow_udf("array<struct<item:int,start_word:int,end_word:int,similarity:double>>")
    def matches(texts: pa.Array) -> pa.Array:
        release()
        hashes = WordHashes()
        return pa.array([shared.value.matches(t.as_py() or "", hashes) for t in texts], kind)

    return matches(text.cast("string"))


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    size: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    radius: int = RADIUS,
) -> DataFrame:
    """Every benchmark item that a document holds, with its place and similarity.

    Returns ``id, item_id, start_word, end_word, similarity``, one row per document
    row and item; documents without an item have none.
    """
    found = None
    item_type = items.schema[item_id_col].dataType
    for block in _item_blocks(items, item_id_col, item_text_col):
        index = ItemIndex(block, size, similarity, radius)
        if not index.ids:
            continue
        ids = F.array(*(F.lit(i).cast(item_type) for i in index.ids))
        one = docs.select(docs[id_col].alias("id"), _search(docs.sparkSession, docs[text_col], index).alias("found"))
        one = one.select("id", F.explode("found").alias("m")).select(
            "id", F.get(ids, F.col("m.item")).alias("item_id"), "m.start_word", "m.end_word", "m.similarity"
        )
        found = one if found is None else found.unionByName(one)
    if found is None:
        return docs.limit(0).select(
            docs[id_col].alias("id"), F.lit(None).cast(item_type).alias("item_id"), F.lit(0).alias("start_word"),
            F.lit(0).alias("end_word"), F.lit(0.0).alias("similarity"),
        )
    return found


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    size: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    radius: int = RADIUS,
) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns.

    Items of fewer words than a shingle, such as "Yes", stand in any text and drop none.
    """
    for block in _item_blocks(items, item_id_col, item_text_col):
        block = [item for item in block if len(plain_words(item[1] or "")) >= size]
        index = ItemIndex(block, size, similarity, radius)
        if index.ids:
            docs = docs.filter(F.size(_search(docs.sparkSession, docs[text_col], index)) == 0)
    return docs


def document_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in the documents."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_benchmark_items(docs, read_table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
