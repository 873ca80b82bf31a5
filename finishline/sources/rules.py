"""Rule lists kept as text lines: name merges and the three exclusion lists.

``rule_lines(list_name, line_no, text)`` holds every list file line by line.
Lines are stripped; blank lines and ``#`` comments are skipped.  The lists are
hand-kept and stay small whatever the size of the result tables, so the
DataFrames built from them are broadcast into joins after a row count
confirms they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.text import strip


def _clean_lines(rule_lines: DataFrame) -> DataFrame:
    return (
        rule_lines.select("list_name", "line_no", strip(F.col("text")).alias("value"))
        .filter((F.col("value") != "") & ~F.col("value").startswith("#"))
    )


def read_rule_list(rule_lines: DataFrame) -> DataFrame:
    """Distinct clean values of the three exclusion lists: ``(list_name, value)``."""
    return (
        _clean_lines(rule_lines)
        .filter(F.col("list_name").isin(*config.EXCLUSION_LISTS))
        .select("list_name", "value")
        .distinct()
    )


def rule_values(rule_lines: DataFrame, list_name: str) -> DataFrame:
    """Distinct values of one exclusion list, as ``(value)``."""
    return (
        _clean_lines(rule_lines)
        .filter(F.col("list_name") == list_name)
        .select("value")
        .distinct()
    )


def read_alias_map(rule_lines: DataFrame) -> DataFrame:
    """Name merges ``variant -> canonical`` as ``(variant, canonical)``; the last line for a variant wins.

    A line splits at its first ``" -> "``, so the canonical side may itself hold
    the arrow.  Lines without the arrow are skipped.
    """
    lines = _clean_lines(rule_lines).filter(
        (F.col("list_name") == config.NAME_MERGES) & F.col("value").contains(" -> ")
    )
    parts = F.split(F.col("value"), " -> ", 2)
    pairs = lines.select(
        "line_no",
        strip(F.get(parts, 0)).alias("variant"),
        strip(F.get(parts, 1)).alias("canonical"),
    )
    return pairs.groupBy("variant").agg(F.max_by("canonical", "line_no").alias("canonical"))


# Check SQL (DuckDB) over the stored tables registered as views under their
# table names.  Tests run it next to the DataFrame jobs and compare the answers.

# Unicode white space, as Python's and Java's string stripping know it.
SQL_WHITE_SPACE = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def sql_strip(expr: str) -> str:
    """SQL text stripping Unicode white space from both ends of ``expr``."""
    return f"regexp_replace({expr}, '^{SQL_WHITE_SPACE}+|{SQL_WHITE_SPACE}+$', '', 'g')"


RULE_KEPT_CTE = f"""rule_kept AS (
  SELECT list_name, line_no, value
  FROM (SELECT list_name, line_no, {sql_strip('text')} AS value FROM rule_lines)
  WHERE value <> '' AND NOT starts_with(value, '#')
)"""

ALIAS_MAP_CTE = f"""alias_map AS (
  SELECT variant, arg_max(canonical, line_no) AS canonical
  FROM (
    SELECT line_no,
           {sql_strip("substr(value, 1, strpos(value, ' -> ') - 1)")} AS variant,
           {sql_strip("substr(value, strpos(value, ' -> ') + 4)")} AS canonical
    FROM rule_kept
    WHERE list_name = 'name_merges' AND contains(value, ' -> ')
  )
  GROUP BY variant
)"""

EXCLUDED_RUNNERS_CTE = """excluded_runners AS (
  SELECT DISTINCT value FROM rule_kept WHERE list_name = 'excluded_runners'
)"""

READ_RULE_LIST_SQL = f"""WITH {RULE_KEPT_CTE}
SELECT DISTINCT list_name, value FROM rule_kept
WHERE list_name IN ('excluded_runners', 'excluded_events', 'excluded_results')"""

READ_ALIAS_MAP_SQL = f"""WITH {RULE_KEPT_CTE}, {ALIAS_MAP_CTE}
SELECT variant, canonical FROM alias_map"""
