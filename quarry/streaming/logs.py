"""Crawler log jobs on Structured Streaming.

Log lines arrive as Parquet files in a folder.  Every job keeps its progress
and state in a checkpoint folder, so it can be stopped at any point and
restarted without losing or double-counting a line:

* ingest appends typed rows and quarantined lines (told apart by ``status``)
  to one table through the exactly-once Parquet file sink;
* reports keep their counters as streaming aggregation state and publish a
  whole report after every micro-batch (the publish step is a pure function of
  the state, so re-running a micro-batch after a failure rewrites the same
  report).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.logs import log_filter
from quarry.operators.logs import repo_join_keys
from quarry.plans.crawler import activity_counts, report_from_counts
from quarry.sources import logs as src

CRAWL_LOG_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
])


def line_stream(spark: SparkSession, folder: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Crawler log lines arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(CRAWL_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def start_log_ingest(lines: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append parsed lines to ``table`` (with a ``status`` column) through the
    Parquet file sink, whose commit log makes every line land exactly once."""
    parsed = src.parse_log_lines(lines)
    accepted = F.col("status") == src.ACCEPTED
    out = parsed.select(
        "line_id",
        F.when(~accepted, F.col("source_file")).alias("source_file"),
        F.when(~accepted, F.col("line")).alias("line"),
        "level", "ts", "client_id", "stage", "message", "reason", "status")
    writer = (out.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start(table)


def _publish(path: str, build):
    """Write ``build(current counts)`` as a new version, named by its micro-batch.
    Of the versions that this run made, the last two stay for readers under way."""
    made = []

    def write(batch: DataFrame, batch_id: int) -> None:
        version = f"{path}/{batch_id:012d}"
        build(batch).write.mode("overwrite").parquet(version)
        made.append(version)
        if len(made) > 2:
            delete_folder(batch.sparkSession, made.pop(0))
    return write


def delete_folder(spark: SparkSession, path: str) -> None:
    folder = _hadoop_path(spark, path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def start_merging(rows: DataFrame, out: str, merge, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep a table current that is merged from its last version and new rows.

    After every micro-batch ``merge(before, batch)`` is published under ``out``;
    ``before`` is the version of the micro-batch before, None at first.  A micro-batch
    that runs again after a failure starts from that same version, so its rows count
    once.  Readers always find one whole version, whatever the length of the history.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        publish(merge(published(batch.sparkSession, out, before=batch_id), batch), batch_id)

    publish = _publish(out, lambda table: table)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def published(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest finished version of a published table, or the newest from before a
    micro-batch, None if there is none."""
    done = _hadoop_path(spark, f"{path}/*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    versions = {int(f.getPath().getParent().getName()): str(f.getPath().getParent()) for f in found or []}
    if before is not None:
        versions = {n: folder for n, folder in versions.items() if n < before}
        if not versions:
            return None
    if not versions:
        raise ValueError(f"nothing has been published under {path} yet")
    return spark.read.parquet(versions[max(versions)])


def start_aggregate(counts: DataFrame, publish_path: str, checkpoint: str, build, once: bool = True) -> StreamingQuery:
    """Run a streaming aggregation in complete mode and publish
    ``build(current counts)`` to ``publish_path`` after every micro-batch."""
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_publish(publish_path, build)))
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def top_failing_clients_counts(lines: DataFrame) -> DataFrame:
    """Streaming per-client counts of failed api_client requests."""
    logs = src.log_ingest(lines)
    return (log_filter(logs, stage="api_client", prefix="Failed")
            .groupBy("client_id").agg(F.count(F.lit(1)).alias("n")))


def top_five(counts: DataFrame, k: int = 5) -> DataFrame:
    return counts.orderBy(F.desc("n"), F.asc("client_id")).limit(k).select("client_id", "n")


def catalog_pair_counts(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Streaming pair counts per catalog name.

    Each micro-batch's join keys are joined to the static per-name catalog
    counts; a log row with name ``x`` adds as many pairs as the catalog has
    rows named ``x``.  State holds one counter per matched catalog name.
    """
    per_name = catalog.groupBy("name").agg(F.count(F.lit(1)).alias("n_catalog"))
    keys = repo_join_keys(src.log_ingest(lines)).select("name")
    return (keys.join(per_name, "name")
            .groupBy("name").agg(F.sum("n_catalog").cast("bigint").alias("n")))


def activity_report_counts(lines: DataFrame) -> DataFrame:
    """Streaming counters of the activity report (one aggregation state)."""
    return activity_counts(src.log_ingest(lines))


def run_log_ingest_stream(spark: SparkSession, folder: str, out: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Catch the typed log table at ``out`` up with the lines in ``folder``
    and return its typed rows.  Progress is kept in ``out``'s checkpoint, so
    a later call only processes new files."""
    lines = line_stream(spark, folder, max_files_per_trigger)
    run_until_caught_up(start_log_ingest(lines, f"{out}/table", f"{out}/checkpoint"))
    return src.read_log_table(spark, f"{out}/table")


def run_top_failing_clients_stream(spark: SparkSession, folder: str, out: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    lines = line_stream(spark, folder, max_files_per_trigger)
    q = start_aggregate(top_failing_clients_counts(lines), f"{out}/top", f"{out}/checkpoint", top_five)
    run_until_caught_up(q)
    return published(spark, f"{out}/top")


def run_catalog_match_stream(spark: SparkSession, folder: str, catalog: DataFrame, out: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    lines = line_stream(spark, folder, max_files_per_trigger)
    q = start_aggregate(catalog_pair_counts(lines, catalog), f"{out}/pairs", f"{out}/checkpoint", lambda d: d)
    run_until_caught_up(q)
    return published(spark, f"{out}/pairs")


def run_log_activity_report_stream(spark: SparkSession, folder: str, out: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the activity report and the quarantine current.

    The report is published with every micro-batch of arriving lines.  A second
    query with its own checkpoint writes the typed table and the rejected lines.
    """
    lines = line_stream(spark, folder, max_files_per_trigger)
    ingest = start_log_ingest(lines, f"{out}/table", f"{out}/checkpoint_ingest")
    report = start_aggregate(activity_report_counts(lines), f"{out}/report", f"{out}/checkpoint_report", report_from_counts)
    run_until_caught_up(ingest)
    run_until_caught_up(report)
    return published(spark, f"{out}/report")
