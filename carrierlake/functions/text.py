"""Text standardisation used by the curated layer.

Trimming removes leading and trailing spaces only (tabs are data), and case
folding uses Spark's Unicode-aware ``upper``/``lower``.  NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing spaces (not tabs or other white space)."""
    return F.trim(col_(c))


def upper_trimmed(c: Column | str) -> Column:
    return F.upper(F.trim(col_(c)))


def lower_trimmed(c: Column | str) -> Column:
    return F.lower(F.trim(col_(c)))


def digits_only(c: Column | str) -> Column:
    """Keep the ASCII digits of a value: ``(555) 010-1234`` -> ``5550101234``."""
    return F.regexp_replace(col_(c), "[^0-9]", "")


def is_blank(c: Column | str) -> Column:
    """TRUE when the value is NULL or empty after trimming spaces; never NULL."""
    c = col_(c)
    return c.isNull() | (F.trim(c) == F.lit(""))
