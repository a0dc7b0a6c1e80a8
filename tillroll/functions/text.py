"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Longest text the base tables accept, in Unicode characters.
MAX_TEXT_LENGTH = 100


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_label(value: Column | str) -> Column:
    """A double as its shortest decimal text, without exponent or trailing
    ``.0``: 3.0 becomes ``3``, 2.57 stays ``2.57``, 0.0 becomes ``0``,
    1e-4 becomes ``0.0001``; NULL stays NULL.

    The double goes through ``decimal(38,18)``, which keeps the digits of its
    shortest round-trip form, and trailing zeros are cut. Magnitudes beyond
    that decimal (10^20 and up) fall back to Spark's plain text form.
    """
    col = _col(value)
    # format_number writes plain digits (never an exponent), with thousands
    # commas, whatever the session's ANSI setting; the commas are removed.
    digits = F.regexp_replace(F.format_number(col.try_cast("decimal(38,18)"), 18), ",", "")
    plain = F.regexp_replace(digits, r"\.?0+$", "")
    return F.coalesce(plain, F.regexp_replace(col.cast("string"), r"\.0$", ""))


def over_length(text: Column | str, limit: int = MAX_TEXT_LENGTH) -> Column:
    """True when the text has more than ``limit`` characters (not bytes)."""
    return F.coalesce(F.char_length(_col(text)) > F.lit(limit), F.lit(False))
