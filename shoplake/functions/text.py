"""Text normalisation for comparing open enum values, keywords and contacts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_upper(c: str | Column) -> Column:
    """Trim and upper-case an enum-like value, so 'failed ' equals 'FAILED'."""
    return F.upper(F.trim(_col(c)))


def normalise_keyword(c: str | Column) -> Column:
    """Trim, collapse runs of white space to one space and lower-case.

    Empty results become null so that they can be left out.
    """
    collapsed = F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))
    return F.when(collapsed != "", collapsed)


def normalise_email(c: str | Column) -> Column:
    """Trimmed, lower-cased email; empty text becomes null."""
    value = F.lower(F.trim(_col(c)))
    return F.when(value != "", value)


def normalise_phone(c: str | Column) -> Column:
    """Digits of a phone number only; empty results become null."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(digits != "", digits)
