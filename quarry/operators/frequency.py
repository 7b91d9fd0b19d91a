"""Exact item frequencies, probabilities, entropy and heavy hitters.

An item stream is a table of ``(group keys, seq, item)`` rows.  All of these
are plain aggregates that Spark combines map-side before the shuffle, so a hot
item or a hot group costs one partial-aggregate row per task, not one row per
occurrence.  Group-level totals are joined back instead of computed with a
window, which would put a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stream_items(freq_stream: DataFrame) -> DataFrame:
    """The item streams of a ``freq_stream`` table: ``stream_id, seq, item``.

    Null values are dropped, a redelivered ``seq`` counts once, and the item is
    the value truncated toward zero (``-0.7`` gives ``0``).
    """
    return (freq_stream.filter(F.col("value").isNotNull())
            .select("seq", "stream_id", "value")
            .dropDuplicates(["seq"])
            .select("stream_id", "seq", F.col("value").try_cast("bigint").alias("item"))
            .filter(F.col("item").isNotNull()))


def item_counts(df: DataFrame, by: Sequence[str], item: str = "item") -> DataFrame:
    """``by..., item, n``: occurrences of every item in every group."""
    return df.groupBy(*by, item).agg(F.count(F.lit(1)).alias("n"))


def group_totals(counts: DataFrame, by: Sequence[str], n: str = "n") -> DataFrame:
    """``by..., total, n_distinct`` from an item-count table."""
    return counts.groupBy(*by).agg(F.sum(n).alias("total"), F.count(F.lit(1)).alias("n_distinct"))


def _join_totals(counts: DataFrame, by: Sequence[str], n: str) -> DataFrame:
    totals = group_totals(counts, by, n)
    if by:
        return counts.join(totals, list(by))
    return counts.crossJoin(F.broadcast(totals))  # one-row side


def item_frequencies(df: DataFrame, by: Sequence[str] = ("stream_id",), item: str = "item") -> DataFrame:
    """``by..., item, n, n_distinct``: exact counts and each group's distinct count."""
    counts = item_counts(df, by, item)
    return _join_totals(counts, by, "n").select(*by, item, "n", "n_distinct")


def item_probabilities(df: DataFrame, by: Sequence[str] = ("stream_id",), item: str = "item") -> DataFrame:
    """``by..., item, p``: relative frequency within the group, a plain ratio."""
    counts = item_counts(df, by, item)
    return _join_totals(counts, by, "n").select(*by, item, (F.col("n") / F.col("total")).alias("p"))


def entropy_from_counts(counts: DataFrame, by: Sequence[str], n: str = "n") -> DataFrame:
    """``by..., n, n_distinct, entropy_bits`` from an item-count table.

    With counts n of total N, ``-sum(p * log2 p)`` is ``log2 N - sum(n * log2 n) / N``:
    one aggregate, combined before the shuffle, however hot a group is.
    """
    total, weighted = F.sum(n), F.sum(F.col(n) * F.log2(F.col(n)))
    return (counts.groupBy(*by).agg(total.cast("bigint").alias("_n"), F.count(F.lit(1)).alias("n_distinct"),
                                    F.greatest(F.log2(total) - weighted / total, F.lit(0.0)).alias("entropy_bits"))
            .select(*by, F.col("_n").alias("n"), "n_distinct", "entropy_bits"))


def item_entropy(df: DataFrame, by: Sequence[str] = ("stream_id",), item: str = "item") -> DataFrame:
    """``by..., n, n_distinct, entropy_bits`` for every group."""
    return entropy_from_counts(item_counts(df, by, item), by, "n")


def heavy_hitters_exact(df: DataFrame, k: int = 100, by: Sequence[str] = ("stream_id",),
                        item: str = "item") -> DataFrame:
    """Items whose count exceeds ``total / (k + 1)``: ``by..., item,
    occurrences, threshold``.  These are exactly the items every summary of k
    counters must report."""
    counts = item_counts(df, by, item)
    joined = _join_totals(counts, by, "n")
    threshold = F.col("total") / F.lit(float(k + 1))
    return (joined.filter(F.col("n") > threshold)
            .select(*by, item, F.col("n").alias("occurrences"), threshold.alias("threshold")))


# DuckDB statement for the item streams of freq_stream; the oracle queries
# below start from it.  DuckDB's cast rounds, so trunc() gives Spark's
# truncation toward zero.
STREAM_ITEMS_SQL = """
WITH items AS (
  SELECT DISTINCT ON (seq) stream_id, seq, trunc(value)::BIGINT AS item
  FROM freq_stream WHERE value IS NOT NULL
), counts AS (
  SELECT stream_id, item, count(*) AS n FROM items GROUP BY stream_id, item
), totals AS (
  SELECT stream_id, sum(n) AS total, count(*) AS n_distinct FROM counts GROUP BY stream_id
)
"""

ITEM_FREQUENCIES_ORACLE_SQL = STREAM_ITEMS_SQL + """
SELECT stream_id, item, n::BIGINT AS n, n_distinct::BIGINT AS n_distinct
FROM counts JOIN totals USING (stream_id)
"""

ITEM_COUNTS_ORACLE_SQL = STREAM_ITEMS_SQL + """
SELECT stream_id, item, n::BIGINT AS n FROM counts
"""

ITEM_PROBABILITIES_ORACLE_SQL = STREAM_ITEMS_SQL + """
SELECT stream_id, item, n / total AS p FROM counts JOIN totals USING (stream_id)
"""

ITEM_ENTROPY_ORACLE_SQL = STREAM_ITEMS_SQL + """
SELECT stream_id, any_value(total)::BIGINT AS n, any_value(n_distinct)::BIGINT AS n_distinct,
       -sum((n / total) * log2(n / total)) AS entropy_bits
FROM counts JOIN totals USING (stream_id) GROUP BY stream_id
"""

HEAVY_HITTERS_EXACT_ORACLE_SQL = STREAM_ITEMS_SQL + """
SELECT stream_id, item, n::BIGINT AS occurrences, total / 101.0 AS threshold
FROM counts JOIN totals USING (stream_id) WHERE n > total / 101.0
"""
