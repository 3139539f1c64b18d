"""Rearrange documents so that a model learns to fill in a missing middle.

A document is a piece table: a list of pieces, each a stretch of one of four
buffers that never change - the text itself and the three sentinels. Cutting the
document at a place splits a piece in two, an arrangement puts prefix, middle and
suffix in another order between sentinels, and the inverse arrangement restores the
text. No text is copied until it is rendered, and digests read the pieces in turn.

Texts are cut between units of words with the space before them. Which documents
are rearranged, where and how is drawn from a digest of the seed and the document's
id, so a second run gives the same result. NULL counts as an empty text. Empty texts
and texts that hold a sentinel stay plain. Rows without an id draw as one with the
empty id would, and rows of equal id and text come out alike.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import read_table

PREFIX, SUFFIX, MIDDLE = SENTINELS = (b"<P>", b"<S>", b"<M>")
# Order of the parts: 0 is the prefix, 1 the middle, 2 the suffix; each with its sentinel before it.
ARRANGEMENTS = {
    "psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)),
    "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1)),
}
# Of a hundred documents, how many stay plain; of a hundred others, how many start with the suffix.
PLAIN_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
SEED = 42

# A piece is a buffer's number, a start and an end in bytes. Buffer 0 is the text.
Pieces = list[tuple[int, int, int]]

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_PIECE = pa.struct([("buffer", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
_RESULT = pa.struct([
    ("form", pa.string()),
    ("n_units", pa.int64()),
    ("prefix_chars", pa.int64()),
    ("middle_chars", pa.int64()),
    ("pieces", pa.list_(_PIECE)),
])
_PIECES_SQL = "array<struct<buffer:int,start:long,end:long>>"


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit ends: a word with the space before it, or the space at the end."""
    if not text:
        return np.zeros(0, np.int64)
    space = _SPACE[np.frombuffer(text, np.uint8)]
    return np.append(np.flatnonzero(~space[:-1] & space[1:]) + 1, len(text))


def cut(pieces: Pieces, at: int) -> tuple[Pieces, Pieces]:
    """The pieces before and after byte ``at`` of the document they make up."""
    before: Pieces = []
    for i, (buffer, start, end) in enumerate(pieces):
        if at < end - start:
            left = [(buffer, start, start + at)] if at else []
            return before + left, [(buffer, start + at, end), *pieces[i + 1 :]]
        before.append((buffer, start, end))
        at -= end - start
    return before, []


def arranged(parts: tuple[Pieces, Pieces, Pieces], form: str) -> Pieces:
    """Prefix, middle and suffix in the order of ``form``, each behind its sentinel."""
    out: Pieces = []
    for sentinel, part in ARRANGEMENTS[form]:
        out += [(SENTINELS.index(sentinel) + 1, 0, len(sentinel)), *parts[part]]
    return out


def restored(output: bytes, form: str) -> Pieces:
    """The original text as pieces of ``output``, which was made in ``form``."""
    whole: Pieces = [(0, 0, len(output))]
    if form == "plain":
        return whole
    order = ARRANGEMENTS[form]
    parts: list[Pieces] = [[], [], []]
    # The text holds no sentinel, so each one's first place is where it was put.
    places = [output.index(sentinel) for sentinel, _ in order] + [len(output)]
    for (sentinel, part), start, end in zip(order, places[:-1], places[1:], strict=True):
        behind = cut(whole, start + len(sentinel))[1]
        parts[part] = cut(behind, end - start - len(sentinel))[0]
    return parts[0] + parts[1] + parts[2]


def digest(text: bytes, pieces: Pieces) -> str:
    """SHA-256 of the document that ``pieces`` make up, read piece by piece."""
    buffers = [memoryview(b) for b in (text, *SENTINELS)]
    out = sha256()
    for buffer, start, end in pieces:
        out.update(buffers[buffer][start:end])
    return out.hexdigest()


def _drawn(text: bytes, drawn: str, plain_percent: int, suffix_first_percent: int) -> dict:
    """The arrangement of one text; ``drawn`` are the hexadecimal digits that decide it."""
    h1, h2, h3, h4 = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    ends, pieces = unit_ends(text), [(0, 0, len(text))]
    n = len(ends)
    plain = {"form": "plain", "n_units": n, "prefix_chars": None, "middle_chars": None, "pieces": pieces}
    if not n or h3 % 100 >= 100 - plain_percent or any(s in text for s in SENTINELS):
        return plain
    first, last = (int(ends[k - 1]) if k else 0 for k in sorted((h1 % (n + 1), h2 % (n + 1))))
    rest, suffix = cut(pieces, last)
    prefix, middle = cut(rest, first)
    form = "spm" if h4 % 100 < suffix_first_percent else "psm"
    return {
        "form": form,
        "n_units": n,
        "prefix_chars": len(text[:first].decode()),
        "middle_chars": len(text[first:last].decode()),
        "pieces": arranged((prefix, middle, suffix), form),
    }


def rearrange(
    text: Column,
    row_id: Column,
    seed: int = SEED,
    plain_percent: int = PLAIN_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> Column:
    """The piece table of each text: form, number of units, characters of prefix and middle, pieces."""

    @F.arrow_udf(f"struct<form:string,n_units:long,prefix_chars:long,middle_chars:long,pieces:{_PIECES_SQL}>")
    def rearranged(texts: pa.Array, draws: pa.Array) -> pa.Array:
        rows = zip(texts, draws.to_pylist(), strict=True)
        return pa.array([_drawn(t.as_py(), d, plain_percent, suffix_first_percent) for t, d in rows], _RESULT)

    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(row_id.cast("string"), F.lit(""))), 256)
    return rearranged(_bytes(text), digits)


def _bytes(text: Column) -> Column:
    return F.coalesce(text.cast("binary"), F.lit(b""))


def render(text: Column, pieces: Column) -> Column:
    """The text that ``pieces`` make up."""
    source = _bytes(text)
    sentinels = F.array(*map(F.lit, SENTINELS))

    def stretch(piece: Column) -> Column:
        buffer = F.when(piece["buffer"] == 0, source).otherwise(F.get(sentinels, piece["buffer"] - 1))
        return F.substring(buffer, (piece["start"] + 1).cast("int"), (piece["end"] - piece["start"]).cast("int"))

    joined = F.aggregate(pieces, F.lit(b""), lambda done, piece: F.concat(done, stretch(piece)))
    return joined.cast("string")


def digest_pieces(text: Column, pieces: Column) -> Column:
    """SHA-256 of what ``pieces`` make up, without rendering it."""

    @F.arrow_udf("string")
    def digests(texts: pa.Array, tables: pa.Array) -> pa.Array:
        rows = zip(texts, tables, strict=True)
        return pa.array([digest(t.as_py(), [tuple(p.values()) for p in ps.as_py()]) for t, ps in rows], pa.string())

    return digests(_bytes(text), pieces)


def restore(output: Column, form: Column) -> Column:
    """The pieces of ``output`` that make up the original text."""

    @F.arrow_udf(_PIECES_SQL)
    def pieces(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        names = [field.name for field in _PIECE]
        rows = zip(outputs, forms.to_pylist(), strict=True)
        return pa.array([[dict(zip(names, p, strict=True)) for p in restored(o.as_py(), f)] for o, f in rows], pa.list_(_PIECE))

    return pieces(_bytes(output), form)


def document_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange every document, restore it from the result, and digest both."""
    docs = read_table(spark, tables_dir, "documents")
    rows = docs.select("doc_id", "text", rearrange(F.col("text"), F.col("doc_id")).alias("made"))
    rows = rows.select("doc_id", "text", "made.*").withColumn("output", render(F.col("text"), F.col("pieces")))
    return rows.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        digest_pieces(F.col("text"), F.col("pieces")).alias("output_sha256"),
        digest_pieces(F.col("output"), restore(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
