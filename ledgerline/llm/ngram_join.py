"""Join documents whose sets of word n-grams have a high Jaccard similarity.

The join works on groups of similar documents instead of pairs:

1. Documents with the same set of n-grams are folded into one.
2. Sets that agree on a band of minimum hashes meet in a bucket. The number of
   bands makes a link at the threshold miss all buckets less than once in 10^9.
3. Every bucket's sets are compared with one of them, in a few rounds with another
   one each. Those linked form groups of similar documents, however many they are,
   from one comparison a round.
4. Buckets in which several groups still meet get a token-group matrix: each group
   stores the union of its n-grams. A set can only be similar to a member of a
   group if the union covers enough of it, so the matrix bounds its overlap with
   every group at once, and only groups that qualify are opened and compared.

Links inside one group change nothing and are not looked for again. In large
buckets the sets outside the largest group meet that group, and each other, block
by block, so no task holds a whole bucket.
All comparisons are exact, on whole texts.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.shingles import WordHashes, shingle_hashes
from ledgerline.llm.worker_caches import take_over
from ledgerline.session import materialize, read_table

WORDS = 5
PERCENT = 80

_BAND = 5  # minimum hashes that a band combines
_MISS = 1e-9
_HASHED = 1 << 15  # n-grams hashed at a time
_ROUNDS = 2  # of comparisons with one set of each bucket
_BLOCK = 500_000  # n-grams of a bucket's sets that meet another block's in one task

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_hashes = WordHashes()


def _forget() -> None:
    _hashes.clear()
    _recent_set.cache_clear()


def ngram_set(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of ``text``.

    Words are what ASCII white space separates, with A-Z in lower case.
    """
    found = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    take_over(_forget)
    return np.unique(shingle_hashes(_hashes.of(found), words))


@lru_cache(maxsize=8)
def _recent_set(text: str, words: int) -> np.ndarray:
    """The set of a text that is compared with many others in a row."""
    return ngram_set(text, words)


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """True when two sets share at least ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    shared = int((large[at] == small).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def band_count(percent: int) -> int:
    """Bands that a linked pair misses with a chance below ``_MISS``."""
    return math.ceil(math.log(_MISS) / math.log(1 - (percent / 100) ** _BAND))


def _bands(sets: list[np.ndarray], count: int) -> np.ndarray:
    """For each set, one hash for each band of its minimum hashes."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 32, count * _BAND, dtype=np.uint32) | np.uint32(1)
    masks = rng.integers(0, 1 << 32, count * _BAND, dtype=np.uint32)
    values = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    lowest = [np.minimum.reduceat((values ^ m) * f, starts) for m, f in zip(masks, factors, strict=True)]
    rows = np.stack(lowest).astype(np.uint64).reshape(count, _BAND, len(sets)).transpose(1, 0, 2)
    number = np.broadcast_to(np.arange(count, dtype=np.uint64)[:, None], rows.shape[1:])
    return shingle_hashes(np.concatenate([rows, number[None]]), _BAND + 1)[0].T


def _sketch(text: Column, words: int, count: int) -> Column:
    kind = pa.struct([("n", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n:long,digest:binary,bands:array<long>>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, digests, bands = [], [], []
        held: list[np.ndarray] = []

        def flush() -> None:
            full = [s for s in held if len(s)]
            rows = iter(_bands(full, count).view(np.int64) if full else ())
            bands.extend(next(rows) if len(s) else [] for s in held)
            held.clear()

        for text in texts:
            own = ngram_set(text.as_py() or "", words)
            sizes.append(len(own))
            digests.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
            held.append(own)
            if sum(map(len, held[-64:])) >= _HASHED or len(held) >= 64:
                flush()
        flush()
        return pa.StructArray.from_arrays(
            [pa.array(sizes, kind[0].type), pa.array(digests, kind[1].type), pa.array(bands, kind[2].type)], fields=list(kind)
        )

    return sketch(text)


def _are_linked(a: Column, b: Column, words: int, percent: int) -> Column:
    @F.arrow_udf("boolean")
    def are_linked(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left, right, strict=True)
        return pa.array(
            [linked(_recent_set(x.as_py(), words), ngram_set(y.as_py(), words), percent) for x, y in pairs], pa.bool_()
        )

    return are_linked(a, b)


class TokenMatrix:
    """Which of some sets hold each n-gram, to count a set's overlap with all of them at once."""

    def __init__(self, sets: list[np.ndarray]):
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self.tokens = tokens[order]
        self.holders = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
        self.count = len(sets)

    def overlap(self, query: np.ndarray) -> np.ndarray:
        low, high = (np.searchsorted(self.tokens, query, side) for side in ("left", "right"))
        sizes = high - low
        places = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self.holders[places], minlength=self.count)


def links_between(sets: list[np.ndarray], group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join different groups of sets, as few as connect the groups.

    The matrix of the groups' unions bounds the overlap with any member; only groups
    whose bound suffices are opened, and their members compared exactly.
    """
    sizes = np.array(list(map(len, sets)))
    count = int(group.max()) + 1
    unions = TokenMatrix([np.unique(np.concatenate([sets[i] for i in np.flatnonzero(group == g)])) for g in range(count)])
    members = TokenMatrix(sets)
    root = np.arange(count)  # each group's smallest connected group
    found = []
    for i, query in enumerate(sets):
        qualifies = 100 * unions.overlap(query) >= percent * len(query)
        opened = qualifies[group] & (root[group] != root[group[i]])
        if not opened.any():
            continue
        shared = members.overlap(query)
        for j in np.flatnonzero(opened & (100 * shared >= percent * (len(query) + sizes - shared))).tolist():
            a, b = sorted((root[group[i]], root[group[j]]))
            if a != b:
                found.append((i, j))
                root[root == b] = a
    return found


def _links_between_groups(buckets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between different groups that meet in a bucket; ``buckets``: band, node, n, root, text."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [ngram_set(t, words) for t in rows["text"]]
        links = links_between(sets, pd.factorize(rows["root"])[0], percent)
        nodes = rows["node"].to_numpy()
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in links], columns=["a", "b"], dtype="int64")

    main = buckets.groupBy("band").agg(F.mode("root").alias("main"))
    sided = buckets.join(main, "band").withColumn("outside", F.col("root") != F.col("main"))
    blocks = sided.groupBy("band").agg(
        F.ceil(F.sum(F.when(~F.col("outside"), F.col("n"))) / _BLOCK).cast("int").alias("inner"),
        F.ceil(F.sum(F.when(F.col("outside"), F.col("n"))) / _BLOCK).cast("int").alias("outer"),
    )
    placed = sided.join(blocks, "band")
    own = F.pmod(F.xxhash64("node"), F.when(F.col("outside"), F.col("outer")).otherwise(F.col("inner"))).cast("int")
    inner, outer = (F.sequence(F.lit(0), F.col(c) - 1) for c in ("inner", "outer"))
    # Tasks (i, j): block i of the main group with block j outside it, or below 0, two blocks outside.
    with_main = F.transform(inner, lambda i: F.struct(i.alias("i"), own.alias("j")))
    with_others = F.transform(outer, lambda o: F.struct((-1 - F.least(o, own)).alias("i"), F.greatest(o, own).alias("j")))
    with_outside = F.transform(outer, lambda o: F.struct(own.alias("i"), o.alias("j")))
    tasks = F.when(F.col("outside"), F.concat(with_main, with_others)).otherwise(with_outside)
    met = placed.select("band", "node", "root", "text", F.explode(tasks).alias("task"))
    return met.groupBy("band", "task.i", "task.j").applyInPandas(compare, "a long, b long")


def _links_to_one(met: DataFrame, texts: DataFrame, number: int, words: int, percent: int) -> DataFrame:
    """Compare the sets of each bucket with one of them that they are not yet linked to.

    ``met``: band, node, n, root. The first round takes the first set, which most
    buckets of similar sets share; later rounds take another for each bucket.
    """
    order = F.lit(0) if number == 0 else F.xxhash64("band", "node", F.lit(number))
    one = met.groupBy("band").agg(F.min(F.struct(order.alias("order"), "node", "n", "root")).alias("one"))
    near = F.least("n", "one.n") * 100 >= F.greatest("n", "one.n") * percent
    pairs = met.join(one, "band").filter(near & (F.col("root") != F.col("one.root")))
    compared = (
        pairs.select("node", F.col("one.node").alias("first"))
        .distinct()
        .join(texts, "node")
        .withColumnRenamed("text", "own")
        .join(texts.withColumnsRenamed({"node": "first", "text": "other"}), "first")
        .select("node", "first", _are_linked(F.col("other"), F.col("own"), words, percent).alias("linked"))
    )
    return compared.filter("linked").select(F.col("node").alias("a"), F.col("first").alias("b"))


def _mixed_buckets(met: DataFrame, groups: DataFrame) -> DataFrame:
    """Buckets in which several groups meet, with each set's group in ``root``."""
    placed = met.drop("root").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size"))
    # A bucket of two has been compared already.
    return placed.join(mixed.filter("low != high AND size > 2").select("band"), "band", "left_semi")


def join_similar(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """Connect documents whose sets of ``words``-grams share ``percent`` of their union or more.

    Returns one row per input row: ``id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id that it reaches by links, itself included.
    A text with fewer words is one n-gram. NULL texts and texts without words have
    an empty set and are linked with nothing. Rows with equal sets are linked, rows
    that repeat an id included; a NULL id is never the smallest unless all are NULL.
    An empty table gives an empty result. Other columns of ``docs`` are not read.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = docs.select(docs[id_col].alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    sketched = rows.select("id", "text_hash", _sketch(F.col("text"), words, band_count(percent)).alias("s"))
    sketches = materialize(sketched.select("id", "text_hash", "s.*"), "ngram-sketches")
    classes = materialize(
        sketches.filter("n > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("least_id"), F.min(F.struct("text_hash", "id")).alias("at"), F.first("n").alias("n"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()),
        "ngram-classes",
    )
    banded = classes.select("node", "n", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    met = materialize(banded.join(shared.select("band"), "band").withColumn("root", F.col("node")), "ngram-buckets")

    wanted = met.select("node").distinct().join(classes.select("node", "at"), "node")
    texts = materialize(
        wanted.join(rows, wanted["at.id"].eqNullSafe(rows["id"]) & (wanted["at.text_hash"] == rows["text_hash"]))
        .groupBy("node")
        .agg(F.first("text").alias("text")),
        "ngram-texts",
    )
    links = None
    for number in range(_ROUNDS):
        found = materialize(_links_to_one(met, texts, number, words, percent), "ngram-links")
        links = found if links is None else links.union(found)
        groups = connected_components(links)
        met = materialize(_mixed_buckets(met, groups), "ngram-buckets")
    marks = met.groupBy("band").agg(F.count("*").alias("size"), F.expr("bit_xor(xxhash64(node))").alias("mark"))
    # Buckets with the same sets need one comparison.
    open_bands = marks.groupBy("size", "mark").agg(F.min("band").alias("band")).select("band")
    buckets = met.join(open_bands, "band").select("band", "node", "n", "root").join(texts, "node")
    more = materialize(_links_between_groups(buckets, words, percent), "ngram-links")
    joined = connected_components(links.union(more))

    roots = classes.select("node", "digest", "least_id").join(joined, "node", "left")
    roots = roots.select("digest", "least_id", F.coalesce("root", "node").alias("root"))
    least = roots.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = roots.join(least, "root").select("digest", "component_id")
    return sketches.join(named, "digest", "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 4-word shingles."""
    docs = read_table(spark, tables_dir, "documents")
    return join_similar(docs, words=4, percent=85).withColumnRenamed("id", "doc_id")
