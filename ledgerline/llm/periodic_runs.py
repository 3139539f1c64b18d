"""Find stretches of a text that repeat with a fixed period, from Lyndon words.

A run is a stretch of words in which words a period apart are equal, and which no
neighbouring word extends. Each run holds a Lyndon word as long as its period - one
smaller than all its own endings - under the usual order of words or the reverse one,
and it is the longest Lyndon word that starts where it starts. So the longest Lyndon
words of both orders name every period worth trying. They come from the first phase
of a suffix sorter: places are grouped by their words, and group after group, from
the largest down, is appended to the places right before it. What a place has
gathered when its own group's turn comes is its longest Lyndon word.

Each candidate is extended to both sides as far as words a period apart agree, which
prefix hashes tell in a few steps.

Words are separated by white space and compared as they are. NULL, empty and short
texts have no runs. Rows are independent, so repeated rows and ties need no rule.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.span_hashes import SpanHashes

MIN_WORDS = 6
MIN_PERIODS = 4

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUNS_SQL = "array<struct<start:long,length:long,period:long>>"


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place of ``ranks``.

    Rank 0 separates stretches: no word reaches across it, and its own length is 1.
    """
    length = [1] * len(ranks)
    group = list(ranks)  # the group that each place is in now
    top = max(ranks, default=0)
    members: list[list[int]] = [[] for _ in range(top + 1)]
    for place, rank in enumerate(ranks):
        members[rank].append(place)
    gathered = [1] * (top + 1)  # length of the word that all places of a group start with
    below = list(range(-1, top))  # the next smaller group
    above = list(range(1, top + 2))
    left = list(range(len(ranks)))  # leads to the nearest place before that is not done
    current = top
    while current > 0:
        here = [place for place in members[current] if group[place] == current]
        for place in here:
            left[place] = place - 1
        followed: dict[int, int] = {}
        for place in here:
            before = place - 1
            while before >= 0 and left[before] != before:
                left[place] = before = left[before]
            if before >= 0 and group[before]:
                followed[before] = followed.get(before, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for place, times in followed.items():
            moves.setdefault((times, group[place]), []).append(place)
        # More copies make a larger word, so each new group goes right above the old one.
        for times, old in sorted(moves, reverse=True):
            new, places = len(members), moves[times, old]
            size = gathered[old] + times * gathered[current]
            members.append(places)
            gathered.append(size)
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for place in places:
                group[place], length[place] = new, size
        current = below[current]
    return length


def _recurring(words: np.ndarray, hashes: SpanHashes, size: int, shortest: int) -> np.ndarray:
    """Places in unbroken stretches of ``shortest`` words or more, any ``size`` of which the text repeats."""
    n = len(words) - size + 1
    spans = hashes.of(slice(0, n), slice(size, None))
    order = np.argsort(spans)
    same = spans[order[1:]] == spans[order[:-1]]
    starts = np.zeros(n + 2, np.int8)
    starts[order[1:][same] + 1] = starts[order[:-1][same] + 1] = 1
    edges = np.diff(starts)
    first, last = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0) + size - 1
    long = last - first >= shortest
    marks = np.zeros(len(words) + 1, np.int64)
    np.add.at(marks, first[long], 1)
    np.add.at(marks, last[long], -1)
    return np.cumsum(marks[:-1]) > 0


def runs_of(words: list, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """The runs of ``words``: rows of start, length and period, by start, then period.

    A run has ``min_words`` words or more, and ``min_periods`` (2 at least) periods.
    """
    none = np.zeros((0, 3), np.int64)
    if len(words) < max(min_words, min_periods):
        return none
    number = defaultdict(count(1).__next__)
    text = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    hashes = SpanHashes(text)
    # Any stretch this long of a run stands in it again, one period on or back.
    size = min(max(min_words, min_periods * p) - 2 * p + 1 for p in range(1, min_words + 1))
    inside = _recurring(text, hashes, size, min_words)
    if not inside.any():
        return none
    # Other places can't be in a run. One of them stays beside each stretch, as its end.
    kept = np.flatnonzero(inside | np.append(inside[1:], False) | np.insert(inside[:-1], 0, False))
    ranks = np.where(inside[kept], np.unique(text[kept], return_inverse=True)[1] + 1, 0)
    found = []
    for order in (ranks, np.where(ranks > 0, ranks.max() + 1 - ranks, 0)):
        period = np.array(lyndon_lengths(order.tolist()), np.int64)
        # A word next to a run's Lyndon word, on one side at least, goes on with the period.
        end = kept + period
        goes_on = text[np.minimum(end, len(text) - 1)] == np.where(end < len(text), text[kept], 0)
        goes_on |= (kept > 0) & (text[kept - 1] == text[end - 1])
        found.append(np.stack([kept, period])[:, goes_on & (order > 0)])
    start, period = np.concatenate(found, axis=1)
    after = hashes.common_after(start, start + period, len(text) - start - period)
    before = hashes.common_before(start, start + period, start)
    length = before + period + after
    runs = np.stack([start - before, period, length], axis=1)[length >= np.maximum(min_words, min_periods * period)]
    return np.unique(runs, axis=0)[:, [0, 2, 1]]


def collapsed(words: list, runs: np.ndarray) -> list:
    """``words`` with each run cut down to its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(edges[:-1]) > 0
    return [w for w, gone in zip(words, dropped.tolist(), strict=True) if not gone] if len(runs) else words


def find_runs(text: Column, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> Column:
    """``runs`` of each text, in order, and ``collapsed``: its words with each run cut to one period."""

    @F.arrow_udf(f"struct<runs:{_RUNS_SQL},collapsed:string>")
    def found(texts: pa.Array) -> pa.Array:
        ends, runs, kept = [0], [np.zeros((0, 3), np.int64)], []
        for text in texts:
            words = (text.as_py() or b"").split()
            runs.append(runs_of(words, min_words, min_periods))
            ends.append(ends[-1] + len(runs[-1]))
            kept.append(b" ".join(collapsed(words, runs[-1])).decode())
        columns = [pa.array(c) for c in np.concatenate(runs).T]
        rows = pa.StructArray.from_arrays(columns, fields=list(_RUN))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)
        return pa.StructArray.from_arrays([lists, pa.array(kept, pa.string())], names=["runs", "collapsed"])

    return found(text.cast("binary"))


def find_document_runs(docs: DataFrame, text_col: str = "text", column: str = "periodic") -> DataFrame:
    """``docs`` with what ``find_runs`` gives for each whole text in ``column``, a new name."""
    if column in docs.columns:
        raise ValueError(f"documents already have a column {column}")
    return docs.withColumn(column, find_runs(docs[text_col]))
