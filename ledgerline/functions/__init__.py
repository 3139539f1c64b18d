"""Column expressions built only from Spark built-in functions.

Everything here returns a ``Column`` and stays inside whole-stage code
generation; no Python runs per row.
"""

from ledgerline.functions.literals import date_lit, ts_lit
from ledgerline.functions.money import cents
from ledgerline.functions.names import normalize_name

__all__ = ["cents", "date_lit", "normalize_name", "ts_lit"]
