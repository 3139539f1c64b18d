"""Product name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(col: Column | str) -> Column:
    """Upper-case with full Unicode mapping, then strip leading and trailing spaces.

    ``upper`` maps ``ß`` to ``SS``; ``trim`` removes only U+0020, so tabs and
    no-break spaces stay, and an empty name stays empty.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.upper(c))
