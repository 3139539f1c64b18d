"""Typed literals for run instants and dates.

Sales and log timestamps are wall-clock values without a zone
(``timestamp_ntz``). A Python ``datetime`` passed to ``lit`` would become a
zoned timestamp, so run instants are always built here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(value) -> str:
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.strftime("%Y-%m-%d")
    return str(value)


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal for a run instant."""
    return F.lit(_text(value)).cast("timestamp_ntz")


def date_lit(value) -> Column:
    """A ``date`` literal; a timestamp value is cut to its date."""
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(_text(value)[:10]).cast("date")


def to_datetime(value) -> dt.datetime:
    """Parse a run instant given as text, date or datetime."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))
