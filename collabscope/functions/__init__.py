"""Column expressions shared by the operators; all are built-in Spark functions."""

from collabscope.functions.text import (
    contains_ci,
    nonblank,
    squish,
    strip_prefix,
    to_int,
    truncate_display,
)

__all__ = ["contains_ci", "nonblank", "squish", "strip_prefix", "to_int", "truncate_display"]
