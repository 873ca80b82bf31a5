"""Text helpers shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def like_escape(text: Column) -> Column:
    """Make a backslash in search text literal; % and _ stay wildcards."""
    return F.replace(text, F.lit("\\"), F.lit("\\\\"))


def contains_pattern(col: Column, text: Column, case_sensitive: bool) -> Column:
    """``col LIKE '%text%'`` where % and _ in text act as wildcards."""
    pattern = F.concat(F.lit("%"), like_escape(text), F.lit("%"))
    if case_sensitive:
        return F.like(col, pattern)
    return F.ilike(col, pattern)
