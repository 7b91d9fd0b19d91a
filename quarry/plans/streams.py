"""Streaming jobs over a folder of Parquet tables.

Each job reads its input table as a file stream (new files in the folder are
new input), keeps its state and progress in a checkpoint under the shared
folder, runs until it has caught up with the files present, and returns the
table it publishes.  Called again with the same output folder, a job resumes
from its checkpoint and only processes new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.crawler import ingest_catalog
from quarry.session import run_dir
from quarry.sources import logs as src
from quarry.streaming import items as item_streams
from quarry.streaming import logs as log_streams
from quarry.streaming import recrawl

# Files per micro-batch: a backlog is worked off in bounded micro-batches.
FILES_PER_TRIGGER = 64


def arriving(tables: str, table: str) -> str:
    """The path of a table as a stream source: all files of its folder, later ones
    included, or its one file.  As a pattern with one alternative it fits both."""
    return f"{tables.rstrip('/')}/{{{table}.parquet}}"


def log_ingest_stream_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The typed log table kept current from arriving files."""
    return log_streams.run_log_ingest_stream(spark, arriving(tables, "crawl_log"), out or run_dir(spark, "log_ingest_stream"),
                                           FILES_PER_TRIGGER)


def stream_top_failing_clients_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The top five failing clients kept current from arriving files."""
    return log_streams.run_top_failing_clients_stream(
        spark, arriving(tables, "crawl_log"), out or run_dir(spark, "stream_top_failing_clients"), FILES_PER_TRIGGER)


def stream_catalog_match_count_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Pairs per catalog name kept current from arriving log files."""
    out = out or run_dir(spark, "stream_catalog_match_count")
    catalog = src.read_catalog_table(spark, ingest_catalog(spark, tables, f"{out}/catalog_table"))
    return log_streams.run_catalog_match_stream(spark, arriving(tables, "crawl_log"), catalog, out, FILES_PER_TRIGGER)


def stream_log_activity_report_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The activity report kept current from arriving files."""
    return log_streams.run_log_activity_report_stream(
        spark, arriving(tables, "crawl_log"), out or run_dir(spark, "stream_log_activity_report"), FILES_PER_TRIGGER)


def stream_item_frequencies_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Exact item counts kept current from arriving files."""
    items = item_streams.item_stream(spark, arriving(tables, "freq_stream"), FILES_PER_TRIGGER)
    return item_streams.run_item_counts_stream(items, out or run_dir(spark, "stream_item_frequencies"))


def stream_item_entropy_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Stream entropy kept current from arriving files."""
    items = item_streams.item_stream(spark, arriving(tables, "freq_stream"), FILES_PER_TRIGGER)
    return item_streams.run_item_counts_stream(items, out or run_dir(spark, "stream_item_entropy"),
                                               item_streams.entropy_table)


def stream_count_min_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Count-Min cells kept current from arriving files."""
    items = item_streams.item_stream(spark, arriving(tables, "freq_stream"), FILES_PER_TRIGGER)
    return item_streams.run_count_min_stream(items, out or run_dir(spark, "stream_count_min"))


def stream_misra_gries_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Misra-Gries summaries kept current from arriving files."""
    items = item_streams.item_stream(spark, arriving(tables, "freq_stream"), FILES_PER_TRIGGER)
    return item_streams.run_summary_stream(items, "mg", out or run_dir(spark, "stream_misra_gries"))


def stream_space_saving_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Space-Saving summaries kept current from arriving files."""
    items = item_streams.item_stream(spark, arriving(tables, "freq_stream"), FILES_PER_TRIGGER)
    return item_streams.run_summary_stream(items, "ss", out or run_dir(spark, "stream_space_saving"))


def stream_recrawl_list_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """API paths whose last request failed, kept current from arriving files."""
    return recrawl.run_recrawl_stream(spark, arriving(tables, "crawl_log"), out or run_dir(spark, "stream_recrawl_list"), FILES_PER_TRIGGER)
