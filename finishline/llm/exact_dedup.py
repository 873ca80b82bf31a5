"""Exact deduplication by deterministic block naming.

Texts are cut into blocks of fixed size.  Equal blocks get one integer name, given in sorted order; then adjacent
names are paired and the pairs named in the same way, until one name is left for each text.  Names are given by
comparing contents, so two texts share the last name only if they are equal.  A text with a block that occurs nowhere
else has no copy and leaves before any block is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finishline.llm.common import materialize, numbered, read

BLOCK_CHARS = 4096

# Only runs that are not already one space are rewritten.
SPACE_RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

EXACT_COPIES_SQL = r"""
WITH t AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM t WINDOW same AS (PARTITION BY text_sha256)
"""


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUNS, " ")


def _named(df: DataFrame, *keys: str) -> DataFrame:
    """Replace the key columns by ``name``: an integer that follows the sorted order of distinct keys.

    Tasks get ranges of the first key, so that the last key, a block's text, is compared only where it must be.
    """
    names = df.select(*keys).distinct().repartitionByRange(keys[0]).sortWithinPartitions(*keys).withColumn(
        "name", F.monotonically_increasing_id()
    )
    same = [df[k].eqNullSafe(names[k]) for k in keys]
    return df.join(names, same).select("row", "pos", "name")


def text_names(rows: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(row, name) of each text that may have a copy; equal names mean equal normalised texts."""
    text = normalised(F.col("input.text"))
    cut = F.when(F.octet_length("text") <= block_chars, F.array("text")).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    )
    blocks = rows.select("row", text.alias("text")).select("row", F.posexplode(cut).alias("pos", "block")).withColumn(
        "hash", F.xxhash64("block")
    )
    hashes = materialize(blocks.select("row", "hash"), "exact_dedup", "hashes")
    repeated = hashes.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash", F.lit(1).alias("seen"))
    candidates = hashes.join(repeated, "hash", "left").groupBy("row").agg(
        F.count("*").alias("blocks"), F.count("seen").alias("seen")
    ).where("blocks = seen").select("row")
    blocks = materialize(blocks.join(candidates, "row"), "exact_dedup", "blocks")
    names = materialize(_named(blocks, "hash", "block"), "exact_dedup", "names")
    while (names.agg(F.max("pos")).first()[0] or 0) > 0:
        odd = F.col("pos") % 2 == 1
        pairs = names.groupBy("row", F.expr("pos div 2").alias("pos")).agg(
            F.max(F.when(~odd, F.col("name"))).alias("left"), F.max(F.when(odd, F.col("name"))).alias("right")
        )
        names = materialize(_named(pairs, "left", "right"), "exact_dedup", "names")
    return names.select("row", "name")


def mark_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group texts that are equal once every run of white space is one space.

    Returns every input row as struct ``input`` with keep_id (smallest doc_id of its group), group_size and kept.
    Null texts equal empty ones.  A null doc_id comes after all others.  Where the smallest doc_id of a group is
    repeated, one of its rows is kept.  An empty table gives an empty result.
    """
    rows = numbered(docs, "exact_dedup")
    names = text_names(rows, block_chars)
    owned = rows.select("row", "input.doc_id").join(names, "row").withColumn(
        "key", F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    )
    groups = owned.groupBy("name").agg(F.min("key").alias("first"), F.count("*").alias("group_size")).where(
        "group_size > 1"
    )
    grouped = names.join(groups, "name").select("row", "first", "group_size")
    alone = F.col("first").isNull()
    return rows.join(grouped, "row", "left").select(
        "input", F.when(alone, F.col("input.doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("first.row") == F.col("row"))).alias("kept"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The input rows and columns without all but one of each group of equal texts."""
    return mark_copies(docs).where("kept").select("input.*")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the id of the copy that stays, its group's size and the hash of its normalised text."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    marked = mark_copies(docs.withColumn("text_sha256", F.sha2(normalised(F.col("text")), 256)))
    return marked.select("input.doc_id", "keep_id", "group_size", "kept", "input.text_sha256")
