"""Fingerprints that tell how alike two documents are, from hashes of all their spans.

A fingerprint is text of up to 528 hexadecimal digits: the hash of the whole
document, then the smallest hashes of its spans of a dozen characters. Prefix
hashes give every span in constant time. Two fingerprints are compared without
the documents; where both texts are at hand, ``common_ends`` finds by binary search
over the same hashes how far they agree from either end.

NULL counts as an empty text. Equal texts have equal fingerprints whatever their
rows hold besides. Long texts are fingerprinted in blocks, so memory does not grow with them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shingles import mixed
from ledgerline.llm.span_hashes import SpanHashes

SPAN_CHARS = 12
# Span hashes that a fingerprint keeps. Texts with fewer spans are compared exactly.
KEPT = 64

_BLOCK = 1 << 16
_DIGITS = 16  # of the whole document's hash


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _smallest(values: np.ndarray) -> np.ndarray:
    """The smallest distinct values, in order."""
    if len(values) > 16 * KEPT:
        # Few values lie below this bound, but nearly always enough.
        few = np.unique(values[values < np.uint64((4 * KEPT << 32) // len(values))])
        if len(few) >= KEPT:
            return few[:KEPT]
    return np.unique(values)[:KEPT]


def fingerprint_of(text: str) -> str:
    """The fingerprint of one text."""
    # Blanks before the text give every character a span that ends with it.
    points = np.concatenate([np.zeros(SPAN_CHARS - 1, np.uint32), _code_points(text) + np.uint32(1)])
    whole, kept = 0, np.zeros(0, np.uint64)
    for at in range(0, len(points) - SPAN_CHARS + 1, _BLOCK):
        block = points[at : at + _BLOCK + SPAN_CHARS - 1]
        hashes = SpanHashes(block)
        whole = int(mixed(hashes.of(np.array([0]), np.array([len(block)])) + np.uint64(whole))[0])
        spans = hashes.of(slice(0, len(block) - SPAN_CHARS + 1), slice(SPAN_CHARS, None))
        kept = _smallest(np.concatenate([kept, mixed(spans) >> np.uint64(32)]))
    return f"{whole:0{_DIGITS}x}{kept.astype('>u4').tobytes().hex()}"


def likeness_of(one: str, other: str) -> float:
    """The share of spans that two documents have in common, by their fingerprints."""
    if one == other:
        return 1.0
    a, b = ({f[i : i + 8] for i in range(_DIGITS, len(f), 8)} for f in (one, other))
    union = sorted(a | b)
    if max(len(a), len(b)) == KEPT:
        union = union[:KEPT]
    both = len(a & b & set(union))
    return 2 * both / (len(union) + both)


def common_ends_of(one: str, other: str) -> tuple[int, int]:
    """How many characters two texts share from their start on, and before their end."""
    most = min(len(one), len(other))
    size = 64  # most texts part early, so only a piece as long as needed is hashed
    while size < most and one[:size] == other[:size]:
        size *= 8
    a, b = _code_points(one[:size]), _code_points(other[:size])
    limit, from_a, from_b = np.array([min(len(a), len(b))]), np.array([0]), np.array([len(a)])
    start = SpanHashes(np.concatenate([a, b])).common_after(from_a, from_b, limit)
    size = 64
    while size < most and one[-size:] == other[-size:]:
        size *= 8
    a, b = _code_points(one[-size:]), _code_points(other[-size:])
    limit, to_a, to_b = np.array([min(len(a), len(b))]), np.array([len(a)]), np.array([len(a) + len(b)])
    end = SpanHashes(np.concatenate([a, b])).common_before(to_a, to_b, limit)
    return int(start[0]), int(end[0])


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text."""

    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py() or "") for t in texts], pa.string())

    return fingerprints(text)


def fingerprints(*texts: Column) -> Column:
    """The fingerprints of several texts of each row, as an array.

    A text that the row before holds too, such as that of a neighbour, is read once.
    """

    @F.arrow_udf("array<string>")
    def of_rows(*columns: pa.Array) -> pa.Array:
        out, known = [], {}
        for row in zip(*columns, strict=True):
            values = [t.as_py() or "" for t in row]
            known = {t: known.get(t) or fingerprint_of(t) for t in values}
            out.append([known[t] for t in values])
        return pa.array(out, pa.list_(pa.string()))

    return of_rows(*texts)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; NULL if either is missing."""

    @F.arrow_udf("double")
    def likenesses(ones: pa.Array, others: pa.Array) -> pa.Array:
        pairs = zip(ones.to_pylist(), others.to_pylist(), strict=True)
        return pa.array([None if a is None or b is None else likeness_of(a, b) for a, b in pairs], pa.float64())

    return likenesses(one, other)


def common_ends(one: Column, other: Column) -> Column:
    """``start`` and ``end``: how many characters two texts share from either end."""

    @F.arrow_udf("struct<start:long,end:long>")
    def ends(ones: pa.Array, others: pa.Array) -> pa.Array:
        found = [common_ends_of(a.as_py() or "", b.as_py() or "") for a, b in zip(ones, others, strict=True)]
        return pa.array([{"start": s, "end": e} for s, e in found], pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    return ends(one, other)


def fingerprint_documents(docs: DataFrame, text_col: str = "text", column: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text in ``column``, which must be a new name."""
    if column in docs.columns:
        raise ValueError(f"documents already have a column {column}")
    return docs.withColumn(column, fingerprint(docs[text_col]))
