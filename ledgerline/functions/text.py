"""Text cleanup expressions that stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: (?U) makes \s match all Unicode white space (tabs, U+3000, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def unicode_trim(col: Column) -> Column:
    """Trim every kind of Unicode white space from both ends."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_blank(col: Column) -> Column:
    """Null, or nothing left after trimming Unicode white space."""
    return col.isNull() | (unicode_trim(col) == F.lit(""))


def missing_to_empty(col: Column, missing: tuple[str, ...]) -> Column:
    """Null and the given placeholder texts become empty text; others unchanged."""
    return F.when(col.isNull() | col.isin(*missing), F.lit("")).otherwise(col)


def hyphen_join(*cols: Column) -> Column:
    """'a-b-c' that is null when any part is null."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("-"))
        parts.append(c)
    return F.concat(*parts)
