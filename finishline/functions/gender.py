"""Gender from an age-class text such as ``M40``, ``NU16``, ``Noormehed`` or ``P U19``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip


def category_gender(category: Column) -> Column:
    """``M``, ``N`` or NULL by ordered rules on the stripped category; first match wins.

    1. A leading upper-case ``M`` or ``N`` followed by the end, a non-letter or ``U``.
    2. The lower-cased text holds ``nais`` (women) or ``tüdruk`` (girls): ``N``.
    3. It holds ``mees``, ``meh`` (men) or ``pois`` (boys): ``M``.
    4. A leading ``P`` (boys, ``M``) or ``T`` (girls, ``N``) whose stripped rest is
       empty or not all letters.
    """
    c = strip(category)
    low = F.lower(c)
    first = F.substring(c, 1, 1)
    rest = strip(F.substring(c, 2, 1 << 30))
    rest_ok = (rest == "") | ~rest.rlike(r"^\p{L}+$")
    return (
        F.when(c.rlike(r"^[MN](?:$|[^\p{L}]|U)"), first)
        .when(low.contains("nais") | low.contains("tüdruk"), F.lit("N"))
        .when(low.contains("mees") | low.contains("meh") | low.contains("pois"), F.lit("M"))
        .when((first == "P") & rest_ok, F.lit("M"))
        .when((first == "T") & rest_ok, F.lit("N"))
        .otherwise(F.lit(None).cast("string"))
    )


def sql_category_gender(category: str) -> str:
    """The same rules as SQL text for DuckDB check queries."""
    ws = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

    def strip_sql(x: str) -> str:
        return f"regexp_replace({x}, '^{ws}+|{ws}+$', '', 'g')"

    c = strip_sql(category)
    low = f"lower({c})"
    first = f"left({c}, 1)"
    rest = strip_sql(f"substr({c}, 2)")
    rest_ok = f"({rest} = '' OR NOT regexp_full_match({rest}, '\\pL+'))"
    return (
        f"(CASE WHEN regexp_matches({c}, '^[MN](?:$|[^\\pL]|U)') THEN {first}"
        f" WHEN contains({low}, 'nais') OR contains({low}, 'tüdruk') THEN 'N'"
        f" WHEN contains({low}, 'mees') OR contains({low}, 'meh') OR contains({low}, 'pois') THEN 'M'"
        f" WHEN {first} = 'P' AND {rest_ok} THEN 'M'"
        f" WHEN {first} = 'T' AND {rest_ok} THEN 'N' END)"
    )
