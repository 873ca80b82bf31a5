"""What changed between two saves of the same result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Stage, keep
from . import extract as X

COMPARED = ["name", "category", "time_raw", "dnf"]


def _side(pages: DataFrame, stage: Stage, earliest: bool) -> DataFrame:
    """One row per (race, result id) of one version of the archive, as struct ``r``."""
    parsed = X.parse_result_pages(X.current_result_pages(pages, stage, earliest), stage)
    return parsed.groupBy("distance_id", "id").agg(F.max_by(F.struct(*COMPARED), "position").alias("r"))


def result_corrections(pages: DataFrame, stage: Stage = keep) -> DataFrame:
    """Results that were added, removed or changed between the first and the last fetch of each page.

    A result is changed if its name, category, printed time or DNF mark differs; a
    new rank alone is no change.  Only races with a page fetched at two times are parsed.
    """
    pages = pages.withColumn("page", F.col("page").cast("int"))
    again = (
        pages.groupBy("distance_id", "page").agg((F.min("fetched_at") < F.max("fetched_at")).alias("again"))
        .filter("again").select("distance_id").distinct()
    )
    pages = pages.join(again, "distance_id", "left_semi")
    old = _side(pages, stage, True).withColumnRenamed("r", "old")
    new = _side(pages, stage, False).withColumnRenamed("r", "new")
    both = old.join(new, ["distance_id", "id"], "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(
        "distance_id", "id", change.alias("change"),
        *[F.col(side)[c].alias(f"{side}_{c}") for c in COMPARED for side in ("old", "new")],
    )
