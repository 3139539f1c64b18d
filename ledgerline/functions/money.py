"""Fixed-point money from double amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(col: Column | str, precision: int = 38) -> Column:
    """Round a double to ``decimal(precision, 2)``, half up.

    Spark converts a double to a decimal through its shortest decimal text, so
    ``1.005`` becomes ``1.01`` rather than the ``1.00`` of its binary value. A
    value too large for the precision becomes NULL instead of failing.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(f"decimal({precision},2)")


def stored_cents(col: Column | str, precision: int) -> Column:
    """Like ``cents``, for columns that must hold every amount: one too large raises."""
    c = F.col(col) if isinstance(col, str) else col
    fixed = cents(c, precision)
    too_large = fixed.isNull() & c.isNotNull() & ~F.isnan(c)
    message = F.concat(F.lit("amount "), c.cast("string"), F.lit(f" exceeds decimal({precision},2)"))
    return F.when(too_large, F.raise_error(message).cast(f"decimal({precision},2)")).otherwise(fixed)


def half_up(col: Column | str, precision: int, scale: int = 2) -> Column:
    """Round an exact decimal expression half up to ``decimal(precision, scale)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, scale).try_cast(f"decimal({precision},{scale})")
