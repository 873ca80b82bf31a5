"""Race distances: label text to metres, canonical distances, minimum times and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config

_KM = r"(?iU)([\d.,]+)\s*km"
_M = r"(?iU)([\d.,]+)\s*m(?:eet|$)"
_NUMBER = r"^(\d+\.?\d*|\.\d+)$"


def _number(text: Column) -> Column:
    dotted = F.translate(text, ",", ".")
    return F.when(dotted.rlike(_NUMBER), dotted.try_cast("double"))


def label_metres(label: Column) -> Column:
    """Metres stated in a free-text race label.

    A number before ``km`` (comma read as a point) is kilometres, truncated
    after multiplying, so ``32.3 km`` is 32299.  Failing that, a number before
    ``m`` that ends the label or starts ``meet…`` is metres.  Else NULL.
    """
    km_text = F.nullif(F.regexp_extract(label, _KM, 1), F.lit(""))
    m_text = F.nullif(F.regexp_extract(label, _M, 1), F.lit(""))
    km = (_number(km_text) * 1000.0).try_cast("int")
    m = _number(m_text).try_cast("int")
    return F.coalesce(km, m)


def canonical_distance(metres: Column) -> Column:
    """Stated metres read as a canonical distance: 21000 is 21100, 42000 and 42200 are 42195."""
    out = metres
    for stated, canonical in config.DISTANCE_MERGES.items():
        out = F.when(metres == stated, F.lit(canonical)).otherwise(out)
    return out.cast("int")


def min_plausible_time(dm: Column) -> Column:
    """Fastest plausible finish in whole seconds at a canonical distance."""
    pace = F.lit(config.MIN_PACE_DEFAULT)
    for start, value in reversed(config.MIN_PACE_FROM):
        pace = F.when(dm >= start, F.lit(value)).otherwise(pace)
    return F.floor(dm.cast("double") / 1000.0 * pace).cast("int")


def is_nonstandard(label: Column) -> Column:
    """Virtual, combined or relay race by its label, in any case."""
    cond = F.lit(False)
    for word in config.NONSTANDARD_LABEL_WORDS:
        cond = cond | F.coalesce(label.ilike(f"%{word}%"), F.lit(False))
    return cond


def _km_decimals(m: Column, decimals: int) -> Column:
    """Kilometres with fixed decimals, rounded half up on integer metres."""
    unit = 10 ** (3 - decimals)
    v = F.floor((m + unit // 2) / unit).cast("long")
    if decimals == 0:
        return F.format_string("%d km", v)
    scale = 10 ** decimals
    return F.format_string(f"%d.%0{decimals}d km", F.floor(v / scale), v % scale)


def profile_label(m: Column) -> Column:
    """``5 km``, ``21.1 km``, ``42.20 km``: as few decimals as the metres need, at most two."""
    return (
        F.when(m.isNull(), F.lit(None).cast("string"))
        .when(m < 1000, F.format_string("%d m", m))
        .when(m % 1000 == 0, _km_decimals(m, 0))
        .when(m % 100 == 0, _km_decimals(m, 1))
        .otherwise(_km_decimals(m, 2))
    )


def chart_label(m: Column) -> Column:
    """``5.0 km``, ``42.2 km``: always one decimal."""
    return (
        F.when(m.isNull(), F.lit(None).cast("string"))
        .when(m < 1000, F.format_string("%d m", m))
        .otherwise(_km_decimals(m, 1))
    )


def history_label(m: Column) -> Column:
    """Kilometres rounded to two places and printed shortest: ``5.0 km``, ``21.1 km``, ``42.25 km``."""
    v = F.floor((m + 5) / 10).cast("long")
    return (
        F.when(m.isNull(), F.lit(None).cast("string"))
        .when(m < 1000, F.format_string("%d m", m))
        .when(v % 100 == 0, F.format_string("%d.0 km", F.floor(v / 100)))
        .when(v % 10 == 0, F.format_string("%d.%d km", F.floor(v / 100), F.floor((v % 100) / 10)))
        .otherwise(F.format_string("%d.%02d km", F.floor(v / 100), v % 100))
    )


def canonical_label(dm: Column) -> Column:
    """Label of one of the four canonical distances, else NULL."""
    out = F.lit(None).cast("string")
    for metres, label in config.CANONICAL_LABELS.items():
        out = F.when(dm == metres, F.lit(label)).otherwise(out)
    return out


def predicted_time(known_seconds: Column, known_metres: Column, target_metres: Column) -> Column:
    """Riegel's prediction: ``t * (target / known) ^ 1.06``."""
    return known_seconds.cast("double") * F.pow(
        target_metres.cast("double") / known_metres.cast("double"), F.lit(config.RIEGEL_EXPONENT)
    )


# The same rules as SQL text for DuckDB check queries.

_SQL_WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def sql_label_metres(label: str) -> str:
    """SQL text of the metres stated in a race label."""

    def number(pattern: str) -> str:
        text = f"nullif(regexp_extract({label}, '{pattern}', 1, 'i'), '')"
        dotted = f"replace({text}, ',', '.')"
        return f"(CASE WHEN regexp_full_match({dotted}, '[0-9]+\\.?[0-9]*|\\.[0-9]+') THEN TRY_CAST({dotted} AS DOUBLE) END)"

    km = number(f"([0-9.,]+){_SQL_WS}*km")
    m = number(f"([0-9.,]+){_SQL_WS}*m(?:eet|$)")
    return f"coalesce(TRY_CAST(trunc({km} * 1000) AS INTEGER), TRY_CAST(trunc({m}) AS INTEGER))"


def _sql_km(m: str, decimals: int) -> str:
    unit = 10 ** (3 - decimals)
    v = f"(({m} + {unit // 2}) // {unit})"
    if decimals == 0:
        return f"format('{{}} km', {v})"
    scale = 10 ** decimals
    return f"format('{{}}.{{:0{decimals}d}} km', {v} // {scale}, {v} % {scale})"


def sql_profile_label(m: str) -> str:
    return (
        f"(CASE WHEN {m} IS NULL THEN NULL WHEN {m} < 1000 THEN format('{{}} m', {m})"
        f" WHEN {m} % 1000 = 0 THEN {_sql_km(m, 0)} WHEN {m} % 100 = 0 THEN {_sql_km(m, 1)}"
        f" ELSE {_sql_km(m, 2)} END)"
    )


def sql_chart_label(m: str) -> str:
    return f"(CASE WHEN {m} IS NULL THEN NULL WHEN {m} < 1000 THEN format('{{}} m', {m}) ELSE {_sql_km(m, 1)} END)"


def sql_history_label(m: str) -> str:
    v = f"(({m} + 5) // 10)"
    return (
        f"(CASE WHEN {m} IS NULL THEN NULL WHEN {m} < 1000 THEN format('{{}} m', {m})"
        f" WHEN {v} % 100 = 0 THEN format('{{}}.0 km', {v} // 100)"
        f" WHEN {v} % 10 = 0 THEN format('{{}}.{{}} km', {v} // 100, ({v} % 100) // 10)"
        f" ELSE format('{{}}.{{:02d}} km', {v} // 100, {v} % 100) END)"
    )


def sql_canonical_label(dm: str) -> str:
    return (
        f"(CASE {dm} WHEN 5000 THEN '5 km' WHEN 10000 THEN '10 km' WHEN 21100 THEN '21.1 km'"
        f" WHEN 42195 THEN '42.2 km' END)"
    )
