"""Finish times: printed clock text to seconds, and seconds to clock labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip

_INT_PART = r"(?U)^\s*[+-]?\d+\s*$"
_DECIMAL_PART = r"(?U)^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"


def _no_space(col: Column) -> Column:
    return F.regexp_replace(col, r"(?U)\s", "")


def time_seconds(raw: Column) -> Column:
    """Whole seconds of a printed time such as ``41:05``, ``0:41:05`` or ``2:05:33.4``.

    The text is stripped and split on ``:``; two parts are minutes and seconds,
    three are hours, minutes and seconds.  The last part may carry a decimal
    point and is truncated toward zero; the others are integers.  There is no
    range check (``1:75`` is 135 s).  Anything else is NULL.
    """
    parts = F.split(strip(raw), ":")
    n = F.size(parts)
    last = F.element_at(parts, -1)
    first = F.get(parts, 0)
    middle = F.get(parts, 1)
    last_s = F.when(last.rlike(_DECIMAL_PART), _no_space(last).try_cast("double").try_cast("long"))
    first_i = F.when(first.rlike(_INT_PART), _no_space(first).try_cast("long"))
    middle_i = F.when(middle.rlike(_INT_PART), _no_space(middle).try_cast("long"))
    total = (
        F.when(n == 2, first_i * 60 + last_s)
        .when(n == 3, first_i * 3600 + middle_i * 60 + last_s)
    )
    return total.try_cast("int")


def clock_label(seconds: Column) -> Column:
    """``H:MM:SS`` from one hour, else ``M:SS``, after rounding half to even.

    Works on whole or fractional seconds: 59.5 and 60.5 both give ``1:00``.
    """
    s = F.bround(seconds.cast("double"), 0).cast("long")
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s >= 3600, F.format_string("%d:%02d:%02d", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60))
        .otherwise(F.format_string("%d:%02d", F.floor(s / 60), s % 60))
    )


def pace_label(pace_seconds: Column) -> Column:
    """Seconds per km, floored, written ``M:SS``."""
    p = F.floor(pace_seconds).cast("long")
    return F.when(p.isNotNull(), F.format_string("%d:%02d", F.floor(p / 60), p % 60))


def pace_per_km(seconds: Column, metres: Column) -> Column:
    """Seconds per kilometre as a double; NULL for a missing or zero distance."""
    return F.try_divide(seconds.cast("double"), metres.cast("double") / 1000.0)


# The same rules as SQL text for DuckDB check queries.

def sql_clock_label(seconds: str) -> str:
    """SQL text of the clock label of ``seconds`` (whole or fractional), rounded half to even."""
    s = f"CAST(round_even(CAST({seconds} AS DOUBLE), 0) AS BIGINT)"
    return (
        f"(CASE WHEN {s} >= 3600 THEN format('{{}}:{{:02d}}:{{:02d}}', {s} // 3600, ({s} % 3600) // 60, {s} % 60)"
        f" ELSE format('{{}}:{{:02d}}', {s} // 60, {s} % 60) END)"
    )


def sql_pace_label(pace: str) -> str:
    """SQL text of ``M:SS`` for a pace in seconds per km, floored."""
    p = f"CAST(floor({pace}) AS BIGINT)"
    return f"format('{{}}:{{:02d}}', {p} // 60, {p} % 60)"


def sql_time_seconds(raw: str) -> str:
    """SQL text of whole seconds of a printed time, or NULL."""
    ws = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
    int_re = f"{ws}*[+-]?[0-9]+{ws}*"
    dec_re = f"{ws}*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+){ws}*"

    def clean(x: str) -> str:
        return f"regexp_replace({x}, '{ws}', '', 'g')"

    def as_int(x: str) -> str:
        return f"(CASE WHEN regexp_full_match({x}, '{int_re}') THEN TRY_CAST({clean(x)} AS BIGINT) END)"

    def as_trunc(x: str) -> str:
        return f"(CASE WHEN regexp_full_match({x}, '{dec_re}') THEN CAST(trunc(TRY_CAST({clean(x)} AS DOUBLE)) AS BIGINT) END)"

    stripped = f"regexp_replace({raw}, '^{ws}+|{ws}+$', '', 'g')"
    p = f"string_split({stripped}, ':')"
    return (
        f"TRY_CAST((CASE WHEN len({p}) = 2 THEN {as_int(p + '[1]')} * 60 + {as_trunc(p + '[2]')}"
        f" WHEN len({p}) = 3 THEN {as_int(p + '[1]')} * 3600 + {as_int(p + '[2]')} * 60 + {as_trunc(p + '[3]')}"
        f" END) AS INTEGER)"
    )
