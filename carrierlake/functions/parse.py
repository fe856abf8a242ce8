"""Strict parsers for dates, timestamps and money held as text.

Every cast of raw text is a ``try_`` form guarded by a shape check, so that the
ANSI mode of Spark never raises on bad input and lenient casts (``2026`` as a
date, ``1e3`` as a number) never slip through.  All of it is JVM-side Column
arithmetic, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carrierlake.functions.text import col_

# Accepted date layouts: ISO yyyy-MM-dd, US M/d/yyyy and dd-MMM-yyyy with
# English month abbreviations.
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
DMY_DATE = r"^([0-9]{2})-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-([0-9]{4})\z"

# yyyy-MM-dd, optionally with T or a space and HH:mm:ss, optionally followed by
# a zone offset that is ignored (the wall time is kept).
TIMESTAMP_SHAPE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?\z"
)

# An optional minus sign, digits, and optionally a point with one or two digits.
MONEY_SHAPE = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def parse_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd``, ``M/d/yyyy`` or ``dd-MMM-yyyy``; NULL otherwise.

    Only real calendar dates parse: ``2026-02-30`` gives NULL.  Cheap length
    and separator tests pick the one layout a value can have, so each value
    costs at most one pattern match and one strict parse.
    """
    c = col_(c)
    n = F.length(c)
    iso = F.when((n == 10) & c.rlike(ISO_DATE), c.try_cast("date"))
    us = F.when(c.contains("/") & c.rlike(US_DATE), F.try_to_date(c, "M/d/yyyy"))
    dmy = F.when((n == 11) & c.rlike(DMY_DATE), F.try_to_date(c, "dd-MMM-yyyy"))
    return F.coalesce(iso, us, dmy)


def parse_timestamp(c: Column | str) -> Column:
    """Parse an ISO date with optional time and ignored offset to timestamp_ntz.

    Once the shape matches, the date and time sit at fixed positions, so they
    are cut out by position instead of by further pattern matches.
    """
    c = col_(c)
    time = F.substring(c, 12, 8)
    text = F.concat(F.substring(c, 1, 10), F.lit(" "), F.when(time == "", F.lit("00:00:00")).otherwise(time))
    return F.when(c.rlike(TIMESTAMP_SHAPE), text.try_cast("timestamp_ntz"))


def parse_money(c: Column | str) -> Column:
    """Parse money text to ``decimal(12,2)`` after dropping commas and spaces.

    Values of 10^10 or more overflow the type and give NULL, as do signs,
    currency symbols, exponents and more than two decimals.
    """
    text = F.trim(F.replace(col_(c), F.lit(","), F.lit("")))
    return F.when(text.rlike(MONEY_SHAPE), text.try_cast("decimal(12,2)"))


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or ISO text, free of time zones.

    A naive Python datetime would otherwise be read in the driver's zone and
    shifted by the session zone on the way to ``timestamp_ntz``.
    """
    if hasattr(value, "isoformat"):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")
