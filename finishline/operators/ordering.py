"""Numbering and ranking that stay partitioned when one group is huge.

A plain ``row_number()`` or ``rank()`` over a whole cohort moves the cohort
into one task.  These helpers first count rows per (group, bucket) -- a table
bounded by the number of distinct bucket values, not by the rows -- take
running sums over that small table, and join the offsets back, so the only
full-size windows run inside single buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(
    df: DataFrame,
    keys: list[str],
    bucket: Column,
    order: list[Column],
    bucket_descending: bool = False,
    name: str = "position",
) -> DataFrame:
    """1-based row numbers per ``keys`` group in ``order``.

    ``bucket`` must be a coarsening of the first ``order`` column (e.g. the
    date, or whole seconds of a time) that sorts the same way; set
    ``bucket_descending`` when that column sorts descending.  NULL buckets
    sort first ascending and last descending, as the order columns must.
    """
    b = "__bucket"
    tagged = df.withColumn(b, bucket)
    counts = tagged.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("__n"))
    bcol = F.col(b).desc_nulls_last() if bucket_descending else F.col(b).asc_nulls_first()
    w = Window.partitionBy(*keys).orderBy(bcol).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__before", F.coalesce(F.sum("__n").over(w), F.lit(0))).drop("__n")
    local = Window.partitionBy(*keys, b).orderBy(*order)
    numbered = tagged.withColumn("__local", F.row_number().over(local))
    join_cols = [*keys, b]
    renamed = offsets.select(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(join_cols)], "__before")
    cond = [numbered[c].eqNullSafe(renamed[f"__o{i}"]) for i, c in enumerate(join_cols)]
    return (
        numbered.join(renamed, cond, "inner")
        .withColumn(name, (F.col("__before") + F.col("__local")).cast("int"))
        .drop(b, "__before", "__local", *[f"__o{i}" for i in range(len(join_cols))])
    )


def value_ranks(cohort: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Competition rank (1, 2, 2, 4) of every distinct value per group, with the group size.

    Returns ``(keys..., value, rank, total)`` with one row per distinct value.
    """
    counts = cohort.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy(F.col(value).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*keys)
    return counts.select(
        *keys,
        value,
        (F.coalesce(F.sum("__n").over(before), F.lit(0)) + 1).cast("long").alias("rank"),
        F.sum("__n").over(whole).cast("long").alias("total"),
    )


def count_below(cohort: DataFrame, probes: DataFrame, keys: list[str], value: str, probe_value: str) -> DataFrame:
    """For each probe row, cohort rows in its group strictly below its value, and the group size.

    Adds ``below`` and ``total`` (both 0 for a group with no cohort rows) to every
    probe row.  Cohort and probes are both reduced to distinct values per group
    before one window pass, and the answers are joined back to the probes by
    value, so neither a huge cohort nor many probes land in one task.
    """
    counts = cohort.groupBy(*keys, F.col(value).alias("__v")).agg(F.count(F.lit(1)).cast("long").alias("__n"))
    wanted = probes.select(*keys, F.col(probe_value).alias("__v")).distinct().withColumn(
        "__n", F.lit(0).cast("long")
    )
    merged = counts.unionByName(wanted).groupBy(*keys, "__v").agg(F.sum("__n").alias("__n"))
    before = Window.partitionBy(*keys).orderBy(F.col("__v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*keys)
    table = merged.select(
        *[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
        "__v",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).cast("long").alias("below"),
        F.sum("__n").over(whole).cast("long").alias("total"),
    )
    cond = [probes[k].eqNullSafe(table[f"__k{i}"]) for i, k in enumerate(keys)]
    cond.append(probes[probe_value].eqNullSafe(table["__v"]))
    return probes.join(table, cond, "left").select(
        *probes.columns,
        F.coalesce(F.col("below"), F.lit(0)).alias("below"),
        F.coalesce(F.col("total"), F.lit(0)).alias("total"),
    )


def exact_quantile(df: DataFrame, keys: list[str], value: str, q: float, bucket_width: float) -> DataFrame:
    """Exact ``q`` quantile per group with linear interpolation between order statistics.

    Values are counted per (group, bucket of ``bucket_width``); running sums over
    that small table locate the buckets holding the two order statistics, and
    only rows of those buckets are ordered exactly.  Returns ``(keys..., quantile)``.
    """
    v = F.col(value)
    tagged = df.filter(v.isNotNull()).withColumn("__b", F.floor(v / F.lit(bucket_width)))
    counts = tagged.groupBy(*keys, "__b").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    cum = counts.select(
        *keys, "__b", "__n",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"),
        F.sum("__n").over(whole).alias("__total"),
    )
    h = (F.col("__total") - 1) * F.lit(q)
    cum = cum.withColumn("__lo", F.floor(h)).withColumn("__hi", F.ceil(h)).withColumn("__frac", h - F.floor(h))
    hits = cum.filter(
        ((F.col("__lo") >= F.col("__before")) & (F.col("__lo") < F.col("__before") + F.col("__n")))
        | ((F.col("__hi") >= F.col("__before")) & (F.col("__hi") < F.col("__before") + F.col("__n")))
    ).select(*keys, "__b", "__before", "__lo", "__hi", "__frac")
    rows = tagged.join(hits, [*keys, "__b"], "inner")
    ranked = rows.withColumn(
        "__idx", F.row_number().over(Window.partitionBy(*keys, "__b").orderBy(v)) - 1 + F.col("__before")
    )
    picked = ranked.groupBy(*keys).agg(
        F.max(F.when(F.col("__idx") == F.col("__lo"), v)).alias("__x_lo"),
        F.max(F.when(F.col("__idx") == F.col("__hi"), v)).alias("__x_hi"),
        F.first("__frac").alias("__frac"),
    )
    return picked.select(
        *keys, (F.col("__x_lo") + (F.col("__x_hi") - F.col("__x_lo")) * F.col("__frac")).alias("quantile")
    )


# Rows of one task, and values of one window, where a column is dealt out by its ranges.
TASK_ROWS = 250_000
RANGE_BITS = 12
_DIGIT_BITS = 4


def deal_by_range(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Deal rows over tasks by ``keys`` and range of ``order``, a whole number, kept as column ``__range``.

    A range spans ``2^RANGE_BITS`` values.  There are as many tasks as the row count asks for, so a task's share stays
    the same size however many rows there are or however large one group is.
    """
    tasks = -(-df.count() // TASK_ROWS) or 1
    return df.withColumn("__range", F.shiftright(F.col(order).cast("long"), RANGE_BITS)).repartition(tasks, *keys, "__range")


def _pairs_across(group: list[Column], digit: Column) -> Column:
    """For each row, ``__n`` times the rows of its group with a lower ``digit`` and a higher ``__v``."""
    above = Window.partitionBy(*group).orderBy(F.col("__v").desc(), digit.desc()).rowsBetween(Window.unboundedPreceding, -1)
    higher = [F.coalesce(F.sum(F.when(digit == d, F.col("__n"))).over(above), F.lit(0)) for d in range(2**_DIGIT_BITS - 1)]
    before = F.lit(0)
    for d, n in enumerate(higher):
        before = before + F.when(digit > d, n).otherwise(F.lit(0))
    return F.col("__n") * before


def count_inversions(df: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """Per group, pairs of rows where one has a lower ``order`` and a strictly higher ``value``.

    ``df`` may come from ``deal_by_range``.  Rows with a NULL ``order`` or ``value`` take no part.  Read as hexadecimal
    numbers, two different orders first differ at exactly one digit, so every pair is counted at that digit, among the
    rows that share all digits before it: one pass in descending ``value`` with a running count per digit.  No pair is
    ever formed.  Digits within a range are counted where the rows are.  For those above it, which only groups of
    several ranges need, rows are first reduced to counts per range and value.  Returns ``(keys..., inversions)`` for
    groups with rows.
    """
    dealt = df if "__range" in df.columns else deal_by_range(df, keys, order)
    rows = dealt.filter(F.col(order).isNotNull() & F.col(value).isNotNull()).select(
        *keys, "__range", F.col(order).cast("long").alias("__o"), F.col(value).alias("__v"), F.lit(1).cast("long").alias("__n")
    )
    near, pairs = rows, F.lit(0)
    for shift in range(0, RANGE_BITS, _DIGIT_BITS):
        digit = F.shiftright("__o", shift).bitwiseAND(F.lit(2**_DIGIT_BITS - 1))
        group = [*map(F.col, keys), F.col("__range"), F.shiftright("__o", shift + _DIGIT_BITS)]
        near = near.withColumn(f"__p{shift}", _pairs_across(group, digit))
        pairs = pairs + F.col(f"__p{shift}")
    near = near.select(*keys, pairs.alias("__pairs"))

    several = rows.groupBy(*keys).agg(F.min("__range").alias("__a"), F.max("__range").alias("__b")).filter("__a < __b")
    counts = rows.groupBy(*keys, "__range", "__v").agg(F.sum("__n").alias("__n")).join(several.select(*keys), keys, "left_semi")
    # Orders are 32-bit numbers; the offset makes negative ones the lowest.
    shifts = F.array(*[F.lit(s) for s in range(0, 32 - RANGE_BITS, _DIGIT_BITS)])
    far = counts.withColumn("__range", F.col("__range") + 2 ** (31 - RANGE_BITS)).withColumn("__shift", F.explode(shifts)).groupBy(
        *keys, "__shift", F.expr(f"shiftright(__range, __shift + {_DIGIT_BITS})").alias("__block"),
        F.expr(f"shiftright(__range, __shift) & {2**_DIGIT_BITS - 1}").alias("__digit"), "__v",
    ).agg(F.sum("__n").alias("__n"))
    group = [*map(F.col, keys), F.col("__shift"), F.col("__block")]
    far = far.select(*keys, _pairs_across(group, F.col("__digit")).alias("__pairs"))
    return near.unionByName(far).groupBy(*keys).agg(F.sum("__pairs").cast("long").alias("inversions"))
