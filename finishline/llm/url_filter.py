"""URL rules behind a blocked Bloom filter.

Rules are listed as canonical keys, host and path.  Each URL yields the keys that could match it: every suffix of its
host made of whole labels, with every beginning of its path as long as some listed path.  A blocked Bloom filter, all
of a key's bits in one 64-bit word, passes the few keys that may be listed; a hash join with the rules themselves then
removes the false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finishline.llm.common import materialize, power_of_two, read
from finishline.llm.tokens import mix
from finishline.session import broadcast_if_small

FILTER_BYTES = 16 << 20
BITS_PER_KEY = 16

# Host, path and verdict: the production rules.
RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]

URL_VERDICTS_SQL = r"""
WITH rules(host, path, verdict) AS (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), rest AS (
    SELECT page_id, coalesce(CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) END, '') AS rest
    FROM pages
), p AS (
    SELECT page_id, rest, regexp_extract(rest, '^[^/?#]*') AS raw FROM rest
), q AS (
    SELECT page_id, translate(raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(substr(rest, length(raw) + 1), '^[^?#]*') AS path
    FROM p
)
SELECT q.page_id, q.host, q.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
       coalesce(arg_max(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM q LEFT JOIN rules r
  ON (q.host = r.host OR ends_with(q.host, '.' || r.host)) AND starts_with(q.path, r.path)
GROUP BY q.page_id, q.host, q.path
"""


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty for a null URL or one without ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    raw = F.regexp_extract("rest", r"^[^/?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return pages.withColumn("rest", F.coalesce(rest, F.lit(""))).withColumns({
        "host": F.translate(raw, upper, lower), "path": F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1),
    }).drop("rest")


def _word_and_bits(keys: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each key and its bits there."""
    spread = mix(keys.view(np.uint64))
    bits = np.zeros(len(keys), dtype=np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((spread >> np.uint64(shift)) & np.uint64(63))
    return ((spread >> np.uint64(24)) % np.uint64(words)).astype(np.int64), bits


def build_filter(keys: DataFrame, filter_bytes: int = FILTER_BYTES) -> np.ndarray:
    """A filter over ``keys`` (key long) of at most ``filter_bytes``; more keys only make it pass more."""
    words = max(1, min(filter_bytes // 8, power_of_two(keys.count() * BITS_PER_KEY / 64)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, bits = _word_and_bits(batch.column("key").to_numpy(), words)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(bits.view(np.int64))], ["word", "bits"])

    filled = keys.select("key").mapInArrow(place, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    placed = filled.toArrow()  # at most one row for each word of the filter
    table = np.zeros(words, dtype=np.uint64)
    table[placed["word"].to_numpy()] = placed["bits"].to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys may be in a filter; no listed key is ever missed."""
    word, wanted = _word_and_bits(keys, len(table))
    return table[word] & wanted == wanted


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Apply ``rules`` (host, path, verdict) to ``pages`` (page_id, url): the longest fitting rule decides.

    A rule fits its host and all subdomains where the URL's path starts with the rule's path.  Returns every input row
    as struct ``input`` with host, path, rule (host and path together, null if none fits) and verdict (``otherwise`` if
    none fits).  Repeated rules count once; of contradicting ones the verdict first in the alphabet holds.
    """
    rules = materialize(
        rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
        .select(F.concat("host", "path").alias("rule"), F.length("path").alias("size"), "verdict"),
        "url_filter", "rules",
    )
    # One entry for each length of a listed path, however many rules there are.
    sizes = rules.agg(F.sort_array(F.collect_set("size"))).first()[0] or []
    rows = materialize(
        with_host_and_path(pages.select(F.struct("*").alias("input"), "url")).withColumn(
            "row", F.monotonically_increasing_id()
        ).drop("url"), "url_filter", "rows",
    )
    bits = build_filter(rules.select(F.xxhash64("rule").alias("key")))
    sent = pages.sparkSession.sparkContext.broadcast(bits)

    def pass_likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        for batch in batches:
            yield batch.filter(pa.array(may_hold(table, batch.column("key").to_numpy())))

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(
        F.filter(F.array(*map(F.lit, sizes)).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    keys = (
        rows.where("host <> ''").select("row", F.explode(suffixes).alias("suffix"), starts.alias("starts"))
        .select("row", "suffix", F.explode("starts").alias("start"))
        .select("row", F.concat("suffix", "start").alias("rule")).withColumn("key", F.xxhash64("rule"))
    )
    likely = keys.mapInArrow(pass_likely, "row long, rule string, key long")
    fits = likely.join(broadcast_if_small(rules), "rule").groupBy("row").agg(
        F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best")
    )
    return rows.join(fits, "row", "left").select(
        "input", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host and path, the production rule that decides it and the verdict."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read(spark, root, "pages").select("page_id", "url"), rules).select(
        "input.page_id", "host", "path", "rule", "verdict"
    )
