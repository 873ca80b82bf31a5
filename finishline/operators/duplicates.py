"""Findings for the keepers of the catalogue: races stored twice, and names that are probably misspelt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources import rules
from ..session import Stage, keep
from . import facts as FX


def duplicate_races(facts: DataFrame, stage: Stage = keep) -> DataFrame:
    """For each race, the other race with which it shares the most finishes.

    A finish is a distinct (runner, time).  Only finishes that several races
    hold are joined, and each pair of races is counted once, so the cost
    follows what races have in common rather than their number.
    """
    rows = facts.filter((F.col("runner") != "") & F.col("time_seconds").isNotNull())
    own = stage(rows.select("distance_id", "runner", "time_seconds").distinct(), "finishes")
    several = own.groupBy("runner", "time_seconds").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    common = own.join(several, ["runner", "time_seconds"])
    pairs = (
        common.join(common.withColumnRenamed("distance_id", "match_id"), ["runner", "time_seconds"])
        .filter(F.col("distance_id") < F.col("match_id"))
        .groupBy("distance_id", "match_id").agg(F.count(F.lit(1)).alias("shared"))
    )
    both = pairs.select(F.explode(F.array(
        F.struct("distance_id", "match_id", "shared"),
        F.struct(F.col("match_id").alias("distance_id"), F.col("distance_id").alias("match_id"), "shared"),
    )).alias("p")).select("p.*")
    best = both.groupBy("distance_id").agg(F.min(F.struct((-F.col("shared")).alias("less"), "match_id")).alias("m"))
    sizes = own.groupBy("distance_id").agg(F.count(F.lit(1)).alias("finishes"))
    return best.join(sizes, "distance_id").select(
        "distance_id", F.col("m.match_id").alias("match_id"), "finishes", (-F.col("m.less")).alias("shared"),
        (-F.col("m.less") / F.col("finishes")).alias("share"),
    )


def _is_swap(a: Column, b: Column) -> Column:
    """Whether texts of equal length differ by two neighbouring characters swapped."""
    places = F.sequence(F.lit(1), F.length(a))
    at = F.array_position(F.transform(places, lambda i: F.substr(a, i, F.lit(1)) != F.substr(b, i, F.lit(1))), True).cast("int")
    swapped = F.concat(
        F.substr(a, F.lit(1), at - 1), F.substr(a, at + 1, F.lit(1)), F.substr(a, at, F.lit(1)), F.substr(a, at + 2)
    )
    return (at > 0) & (swapped == b)


def one_edit_pairs(forms: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of the distinct texts ``form`` that are one edit apart.

    An edit inserts, deletes or replaces a character or swaps two neighbours.
    Two such texts have a common form among themselves and what remains when one
    character is left out.  So texts meet on these forms, of which each has only as
    many as characters, and every meeting is then checked.
    """
    form = F.col("form")
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(form)),
        lambda i: F.concat(F.substr(form, F.lit(1), i - 1), F.substr(form, i + 1)),
    )
    keyed = forms.select("form", F.explode(F.array_distinct(F.transform(
        F.concat(F.array(form), shorter), lambda text: F.xxhash64(text)
    ))).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key")
    met = keyed.join(shared, "key")
    pairs = (
        met.withColumnRenamed("form", "a").join(met.withColumnRenamed("form", "b"), "key")
        .filter(F.col("a") < F.col("b")).select("a", "b").distinct()
    )
    a, b = F.col("a"), F.col("b")
    return pairs.filter(
        (F.levenshtein(a, b, 1) >= 0) | F.when(F.length(a) == F.length(b), _is_swap(a, b)).otherwise(False)
    )


def suggest_name_merges(facts: DataFrame, stage: Stage = keep) -> DataFrame:
    """Pairs of runner names that are equal or one edit apart, ignoring case and outer spaces.

    ``canonical`` is the name with more results, on a tie the lower one.
    ``shared_races`` counts races in which both have a result, a hint that they are two people.
    """
    races = stage(facts.groupBy("runner", "distance_id").agg(F.count(F.lit(1)).alias("n")), "races")
    names = stage(
        races.groupBy("runner").agg(F.sum("n").alias("results"))
        .withColumn("form", F.lower(F.trim("runner"))).filter(F.col("form") != ""),
        "names",
    )
    forms = names.select("form").distinct()
    close = one_edit_pairs(forms).unionByName(forms.select(F.col("form").alias("a"), F.col("form").alias("b")))

    def side(name: str, form: str) -> DataFrame:
        return names.select(F.struct((-F.col("results")).alias("less"), "runner").alias(name), F.col("form").alias(form))

    pairs = close.join(side("x", "a"), "a").join(side("y", "b"), "b").filter(
        (F.col("a") != F.col("b")) | (F.col("x.runner") < F.col("y.runner"))
    )
    first, second = F.least("x", "y"), F.greatest("x", "y")
    pairs = stage(pairs.select(
        second["runner"].alias("variant"), first["runner"].alias("canonical"),
        (-second["less"]).alias("variant_results"), (-first["less"]).alias("canonical_results"),
    ), "pairs")
    together = (
        pairs.select("variant", "canonical")
        .join(races.select(F.col("runner").alias("variant"), "distance_id"), "variant")
        .join(races.select(F.col("runner").alias("canonical"), "distance_id"), ["canonical", "distance_id"])
        .groupBy("variant", "canonical").agg(F.count(F.lit(1)).alias("shared_races"))
    )
    return pairs.join(together, ["variant", "canonical"], "left").na.fill(0, ["shared_races"])


# Check SQL (DuckDB); see ``finishline.sources.rules``.

DUPLICATE_RACES_SQL = f"""WITH {rules.RULE_KEPT_CTE}, {rules.ALIAS_MAP_CTE}, {FX.FACTS_CTE},
own AS (SELECT DISTINCT distance_id, runner, time_seconds FROM facts WHERE runner <> '' AND time_seconds IS NOT NULL),
pairs AS (
  SELECT a.distance_id, b.distance_id AS match_id, count(*) AS shared
  FROM own a JOIN own b ON a.runner = b.runner AND a.time_seconds = b.time_seconds AND a.distance_id <> b.distance_id
  GROUP BY ALL
),
best AS (SELECT *, row_number() OVER (PARTITION BY distance_id ORDER BY shared DESC, match_id) AS place FROM pairs)
SELECT distance_id, match_id, finishes, shared, shared / finishes AS share
FROM best JOIN (SELECT distance_id, count(*) AS finishes FROM own GROUP BY ALL) USING (distance_id) WHERE place = 1"""
