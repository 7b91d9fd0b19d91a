"""Item-stream summaries on Structured Streaming.

``freq_stream`` rows arrive as Parquet files.  Redelivered rows (a repeated
``seq``) are dropped by streaming deduplication, whose state lives in the
checkpoint, so a redelivery in a later micro-batch or after a restart is still
recognised.

Exact counts, entropy and Count-Min cells are streaming aggregations; after
every micro-batch their whole current table is published.

Misra-Gries and Space-Saving summaries can be merged, so each micro-batch is
summarised where its rows lie, merged with the summaries of all rows before it, and
published as one whole table.  Items that were evicted are gone from it, and reading
it costs the same however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import frequency as fq
from quarry.operators import sketches as sk
from quarry.session import run_dir
from quarry.streaming.logs import published, run_until_caught_up, start_aggregate, start_merging

FREQ_STREAM_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("stream_id", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])


def item_stream(spark: SparkSession, folder: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Deduplicated streaming items ``stream_id, seq, item`` from files in ``folder``."""
    reader = spark.readStream.schema(FREQ_STREAM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return fq.stream_items(reader.parquet(folder))


def entropy_table(counts: DataFrame) -> DataFrame:
    """``stream_id, n, n_distinct, entropy_bits`` from current item counts."""
    return fq.entropy_from_counts(counts, ["stream_id"], "n")


def run_item_counts_stream(items: DataFrame, out: str, build=lambda d: d) -> DataFrame:
    counts = items.groupBy("stream_id", "item").agg(F.count(F.lit(1)).alias("n"))
    run_until_caught_up(start_aggregate(counts, f"{out}/published", f"{out}/checkpoint", build))
    return published(items.sparkSession, f"{out}/published")


def run_count_min_stream(items: DataFrame, out: str) -> DataFrame:
    cells = sk.count_min_build(items)
    run_until_caught_up(start_aggregate(cells, f"{out}/published", f"{out}/checkpoint", lambda d: d))
    return published(items.sparkSession, f"{out}/published")


def run_summary_stream(items: DataFrame, kind: str, out: str, k: int = 100) -> DataFrame:
    """Catch the Misra-Gries (``kind='mg'``) or Space-Saving (``'ss'``) summaries at
    ``out`` up with ``items``: ``stream_id, item, estimate``."""
    parts = run_dir(items.sparkSession, "batch-summaries")

    def merge(before: DataFrame | None, batch: DataFrame) -> DataFrame:
        return sk.continue_summaries(kind, before, batch, parts, k)

    run_until_caught_up(start_merging(items, f"{out}/published", merge, f"{out}/checkpoint"))
    return published(items.sparkSession, f"{out}/published")
