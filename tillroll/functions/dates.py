"""Date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A calendar date written as four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text: Column | str) -> Column:
    """The text without white space at either end: spaces, tabs, line ends."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def trimmed_blank(text: Column | str) -> Column:
    """True when the text is NULL, empty or only white space."""
    t = _col(text)
    return t.isNull() | (strip_space(t) == F.lit(""))


def strict_iso_date(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` after trimming white space; anything else is NULL.

    Impossible dates such as ``2023-02-30`` and other layouts such as
    ``31/12/2023`` or ``NA`` give NULL instead of failing the query.
    """
    t = strip_space(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))

