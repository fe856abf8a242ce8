"""Column masks applied for readers who may not see personal data.

A NULL stays NULL; a masked value never reveals more than the last four digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carrierlake.functions.text import col_, digits_only

SSN_MASK_PREFIX = "XXX-XX-"
EMAIL_MASK = "***MASKED***"
ADDRESS_MASK = "***MASKED ADDRESS***"
PHONE_MASK_PREFIX = "***-***-"


def mask_ssn(c: Column | str) -> Column:
    """``900-12-3456`` -> ``XXX-XX-3456``; fewer digits show fewer, ``---`` shows none."""
    c = col_(c)
    return F.when(c.isNotNull(), F.concat(F.lit(SSN_MASK_PREFIX), F.right(digits_only(c), F.lit(4))))


def mask_email(c: Column | str) -> Column:
    c = col_(c)
    return F.when(c.isNotNull(), F.lit(EMAIL_MASK))


def mask_address(c: Column | str) -> Column:
    c = col_(c)
    return F.when(c.isNotNull(), F.lit(ADDRESS_MASK))


def mask_phone(c: Column | str) -> Column:
    """Show at most the last four digits of a phone number."""
    c = col_(c)
    return F.when(c.isNotNull(), F.concat(F.lit(PHONE_MASK_PREFIX), F.right(digits_only(c), F.lit(4))))
