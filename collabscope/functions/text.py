"""Text helpers expressed as JVM-side column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squish(c) -> Column:
    """Collapse every run of white space (Unicode-aware) to one space and trim."""
    return F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def to_int(c) -> Column:
    """Read text as an integer: whole numbers (``12``, ``12.0``) only, else null.

    Safe under ANSI mode: text that is not a whole number, or does not fit an
    int, gives null instead of an error.
    """
    t = F.trim(_col(c).cast("string"))
    digits = F.regexp_extract(t, r"^[+-]?[0-9]+", 0)
    return F.when(t.rlike(_WHOLE_NUMBER), digits.try_cast("int"))


def nonblank(c) -> Column:
    """The value, or null when it is null, empty or only spaces."""
    c = _col(c)
    return F.when(F.trim(c) != "", c)


def contains_ci(c, term) -> Column:
    """Literal, case-insensitive substring test; null cells give null (no match)."""
    term = F.lit(term) if isinstance(term, str) else term
    return F.contains(F.lower(_col(c)), F.lower(term))


def truncate_display(c, limit: int = 100) -> Column:
    """The first ``limit`` characters plus ``...`` when longer, else the value."""
    c = _col(c)
    return F.when(F.length(c) > limit, F.concat(F.substring(c, 1, limit), F.lit("..."))).otherwise(c)


def strip_prefix(c, prefix: str) -> Column:
    """Remove ``prefix`` from the start of the value when it is there."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)
