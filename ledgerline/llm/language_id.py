"""Identify the language of whole texts with character models per language.

Each language has an interpolated Kneser-Ney model of character n-grams. The
n-grams of all languages lie in one sorted array of hashes with a column of
log-probabilities per language, so scoring a text is one short search for each
of its characters. The language with the lowest cross-entropy per character wins.

A text is rejected when no language explains it: its cross-entropy lies beyond a
limit found on labelled texts kept out of the models, by more evidence than a
short text's noise could give. The score of a prediction is how often such
texts were right at a like distance between the best two languages.

Models are fitted on at most about ``sample`` labelled texts a language, so they
have the same size whatever the corpus; every text is scored whole.

Texts: NULL and texts without a letter are ``und`` with score 0 and are rejected.
Equal cross-entropies go to the language first in alphabetical order. Rows are
independent, so repeated rows need no rule. Without any labelled row all texts
are ``und``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.worker_caches import release
from ledgerline.session import materialize, read_table, remove_scratch

UNKNOWN = "und"
ORDER = 4  # characters of 16 bits in a 64-bit code
SAMPLE_PER_LANGUAGE = 2000
# Nats of evidence against every language before a text is rejected.
REJECT_EVIDENCE = 20.0

_SPACE = 32
_SLICE = 1 << 20  # characters of a text read at a time
_BLOCK = 1 << 16  # characters scored at a time
_SPREAD = np.uint64(0x9E3779B97F4A7C15)  # odd, so that different codes keep different hashes
_CALIBRATION = 5  # one labelled text in so many is kept out of the models


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code point -> its lower-case letter in 16 bits; a space for all that is no letter."""
    table = np.full(0x110000, _SPACE, np.uint16)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            lower = char.lower()
            table[point] = min(ord(lower) if len(lower) == 1 else point, 0xFFFF)
    return table


def letter_codes(text: str) -> Iterator[np.ndarray]:
    """The text's letters with single spaces between words, a slice at a time."""
    for at in range(0, len(text), _SLICE):
        points = np.frombuffer(text[at : at + _SLICE].encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = _letters()[points]
        keep = codes != _SPACE
        keep[1:] |= keep[:-1]
        codes = codes[keep]
        if (codes != _SPACE).any():
            yield codes


def grams(codes: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each character, packed; the text starts after spaces."""
    padded = np.concatenate([np.full(ORDER - 1, _SPACE, np.uint64), codes.astype(np.uint64)])
    packed = np.zeros(len(codes), np.uint64)
    for i in range(ORDER):
        packed = packed << np.uint64(16) | padded[i : i + len(codes)]
    return packed


def _suffix(codes: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` characters of each packed n-gram."""
    return codes & np.uint64((1 << 16 * order) - 1)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted code in sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """Interpolated Kneser-Ney probabilities from distinct n-grams and their counts."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, alphabet: int):
        self.uniform = 1.0 / (alphabet + 1)
        counted = [(codes, counts)]
        for order in range(ORDER - 1, 0, -1):
            # A shorter n-gram counts once for each character seen before it.
            counted.append(np.unique(_suffix(counted[-1][0], order), return_counts=True))
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for order, (keys, n) in enumerate(reversed(counted), 1):
            by = np.argsort(keys)
            keys, n = keys[by], n[by].astype(float)
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
            contexts, first = np.unique(keys >> np.uint64(16), return_index=True)
            total = np.add.reduceat(n, first)
            kinds = np.diff(np.append(first, len(keys)))
            back = discount * kinds / total
            context = np.searchsorted(contexts, keys >> np.uint64(16))
            own = np.maximum(n - discount, 0) / total[context] + back[context] * self.prob(keys, order - 1)
            self.levels.append((keys, own, contexts, back))

    def prob(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Probability of each n-gram's last character after the ones before it."""
        if order == 0:
            return np.full(len(codes), self.uniform)
        keys, own, contexts, back = self.levels[order - 1]
        codes = _suffix(codes, order)
        at, seen = _find(keys, codes)
        out = own[at]
        rest = codes[~seen]
        if len(rest):
            where, known = _find(contexts, rest >> np.uint64(16))
            out[~seen] = np.where(known, back[where], 1.0) * self.prob(rest, order - 1)
        return out


class HashArray:
    """Codes in a sorted array of their hashes, found from the hash's first bits."""

    def __init__(self, codes: np.ndarray):
        hashes = codes * _SPREAD
        self.order = np.argsort(hashes)
        self.hashes = np.append(hashes[self.order], np.uint64(2**64 - 1))
        bits = max(8, len(codes).bit_length() + 2)
        self.shift = np.uint64(64 - bits)
        starts = np.arange(1 << bits, dtype=np.uint64) << self.shift
        self.first = np.searchsorted(self.hashes[:-1], starts).astype(np.int32)
        self.steps = int(np.diff(np.append(self.first, len(codes))).max())

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the sorted array of each code, and whether it is there."""
        hashes = codes * _SPREAD
        at = self.first[hashes >> self.shift]
        for _ in range(self.steps):
            at += self.hashes[at] < hashes
        return at, (self.hashes[at] == hashes) & (at < len(self.order))


@dataclass
class LanguageModel:
    """Models of all languages with what calibrates their predictions."""

    languages: list[str]
    models: list[KneserNey]
    limit: float = np.inf
    gaps: list[float] = field(default_factory=lambda: [0.0])
    right: list[float] = field(default_factory=lambda: [0.5])

    def __post_init__(self):
        if self.models:
            codes = np.unique(np.concatenate([m.levels[-1][0] for m in self.models]))
            self.seen = HashArray(codes)
            last = np.zeros((1, len(self.models)), np.float32)  # for hashes beyond the last
            self.logs = np.concatenate([self._logs(codes[self.seen.order]), last])

    def _logs(self, codes: np.ndarray) -> np.ndarray:
        return np.stack([np.log(m.prob(codes)) for m in self.models], axis=1).astype(np.float32)

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats a character of each text under each language, and its number of characters."""
        total, sizes = np.zeros((len(texts), len(self.models))), np.zeros(len(texts), np.int64)
        rows: list[int] = []
        block: list[np.ndarray] = []
        held = 0

        def score() -> None:
            packed = np.concatenate(block)
            at, seen = self.seen.find(packed)
            logs = self.logs[at]
            if not seen.all():
                logs[~seen] = self._logs(packed[~seen])
            starts = np.cumsum([0, *map(len, block[:-1])])
            np.subtract.at(total, rows, np.add.reduceat(logs, starts, axis=0, dtype=float))

        for row, text in enumerate(texts):
            for codes in letter_codes(text or ""):
                rows.append(row)
                block.append(grams(codes))
                sizes[row] += len(codes)
                held += len(codes)
                if held >= _BLOCK:
                    score()
                    rows.clear(), block.clear()
                    held = 0
        if block:
            score()
        return total / np.maximum(sizes, 1)[:, None], sizes

    def identify(self, texts: list[str | None]) -> list[tuple[str, float, bool, float]]:
        """Of each text: language, score, whether it is rejected, nats a character."""
        if not self.models:
            return [(UNKNOWN, 0.0, True, 0.0)] * len(texts)
        out = []
        for costs, n in zip(*self.entropies(texts), strict=True):
            best = int(np.argmin(costs))
            gap = float(np.partition(costs, 1)[1] - costs[best]) if len(costs) > 1 else np.inf
            rejected = bool(n * (costs[best] - self.limit) > REJECT_EVIDENCE)
            found = (self.languages[best], float(np.interp(gap, self.gaps, self.right)), rejected, float(costs[best]))
            out.append(found if n else (UNKNOWN, 0.0, True, 0.0))
        return out


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release()
    for batch in batches:
        found: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found.setdefault(lang, []).extend(grams(c) for c in letter_codes(text))
        for lang, parts in found.items():
            if parts:
                codes, counts = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"lang": [lang] * len(codes), "code": codes.view(np.int64), "n": counts.astype(np.int64)}
                )


def fit(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Fit and calibrate on about ``sample`` texts of each language that labels ``docs``.

    Which texts are taken depends on a hash of id and text. Rows without text or
    label are left out.
    """
    spark = docs.sparkSession
    labelled = docs.select(
        docs[lang_col].cast("string").alias("lang"),
        docs[text_col].cast("string").alias("text"),
        F.xxhash64(docs[id_col], docs[text_col]).alias("draw"),
    ).filter("lang IS NOT NULL AND text IS NOT NULL")
    rows = labelled.groupBy("lang").count()
    share = F.lit(float(sample)) / F.col("count")
    taken = labelled.join(F.broadcast(rows), "lang").filter(F.pmod("draw", F.lit(1_000_003)) < share * 1_000_003)
    staged: list[str] = []
    drawn = materialize(taken.select("lang", "text", F.pmod("draw", F.lit(_CALIBRATION)).alias("part")), "language-sample", staged)
    counts = (
        drawn.filter("part > 0")
        .select("lang", "text")
        .mapInArrow(_count_grams, "lang string, code long, n long")
        .groupBy("lang", "code")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    counts["code"] = counts["code"].to_numpy().view(np.uint64)
    alphabet = len(np.unique(_suffix(counts["code"].to_numpy(), 1)))
    languages = sorted(counts["lang"].unique())
    models = []
    for lang in languages:
        own = counts[counts["lang"] == lang].sort_values("code")
        models.append(KneserNey(own["code"].to_numpy(), own["n"].to_numpy(), alphabet))
    model = LanguageModel(languages, models)
    if models:
        _calibrate(model, drawn.filter("part = 0"), np.log(alphabet + 1))
    for path in staged:
        remove_scratch(spark, path)
    return model


def _calibrate(model: LanguageModel, kept_out: DataFrame, chance: float) -> None:
    """Set the rejection limit and the scores from labelled texts that no model has seen.

    The limit lies halfway between what all but one in a hundred of them cost and
    what characters drawn by chance would cost.
    """
    shared = kept_out.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<best:string,gap:double,cost:double>")
    def measured(texts: pa.Array) -> pa.Array:
        release()
        out = []
        for costs, n in zip(*shared.value.entropies(texts.to_pylist()), strict=True):
            order = np.argsort(costs, kind="stable")
            gap = float(costs[order[1]] - costs[order[0]]) if len(order) > 1 else 1.0
            out.append({"best": shared.value.languages[order[0]], "gap": gap, "cost": float(costs[order[0]])} if n else None)
        return pa.array(out, pa.struct([("best", pa.string()), ("gap", pa.float64()), ("cost", pa.float64())]))

    seen = kept_out.select("lang", measured("text").alias("m")).filter("m IS NOT NULL").select("lang", "m.*").toPandas()
    if len(seen):
        model.limit = (float(np.quantile(seen["cost"], 0.99)) + chance) / 2
        ordered = seen.sort_values("gap")
        parts = np.array_split(np.arange(len(ordered)), min(20, max(1, len(ordered) // 20)))
        hits = (ordered["best"] == ordered["lang"]).to_numpy()
        gaps = ordered["gap"].to_numpy()
        model.gaps = [float(gaps[p].mean()) for p in parts]
        model.right = np.maximum.accumulate([(hits[p].sum() + 1) / (len(p) + 2) for p in parts]).tolist()


def identify(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Prediction of ``text``: a struct of ``lang, score, rejected, nats_per_char``.

    The model's size is bounded by the sample it was fitted on, so it is broadcast.
    """
    shared: Broadcast = spark.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_()), ("nats_per_char", pa.float64())])

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean,nats_per_char:double>")
    def predicted(texts: pa.Array) -> pa.Array:
        release()
        found = shared.value.identify(texts.to_pylist())
        columns = list(zip(*found, strict=True)) or [[]] * len(kind)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind, strict=True)], fields=list(kind))

    return predicted(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, from models that never saw a quarter of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(spark, F.col("text"), model).alias("found"))
    return found.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.rejected").alias("rejected"),
    )
