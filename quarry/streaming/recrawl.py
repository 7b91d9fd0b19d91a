"""The list of API paths to fetch again, kept current while log files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.requests import path_requests
from quarry.sources import logs as src
from quarry.streaming.logs import line_stream, published, run_until_caught_up, start_merging


def still_open(before: DataFrame | None, requests: DataFrame) -> DataFrame:
    """Of all requests so far, each path's last success and the failures after it.

    Time decides, not arrival: a success that arrives late settles the failures before
    it, and a late failure counts if no later success is known.
    """
    known = requests if before is None else before.unionByName(requests)
    place = F.struct("ts", "line_id")
    settled = known.filter("not failed").groupBy("path").agg(F.max(place).alias("settled"))
    return (known.join(settled, "path", "left").filter(F.col("settled").isNull() | (place >= F.col("settled")))
            .drop("settled"))


def recrawl_list(open_requests: DataFrame) -> DataFrame:
    """``path, n_failed, first_failed_ts, last_failed_ts, status_code`` of every path
    with failures after its last success."""
    return (open_requests.filter("failed").groupBy("path")
            .agg(F.count("*").alias("n_failed"), F.min("ts").alias("first_failed_ts"), F.max("ts").alias("last_failed_ts"),
                 F.max_by("status_code", F.struct("ts", "line_id")).alias("status_code")))


def run_recrawl_stream(spark: SparkSession, folder: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Catch the open requests at ``out`` up with the lines in ``folder`` and return
    the list.  Every micro-batch publishes all open requests; the list is read from them."""
    requests = path_requests(src.log_ingest(line_stream(spark, folder, max_files_per_trigger)))
    run_until_caught_up(start_merging(requests, f"{out}/open", still_open, f"{out}/checkpoint"))
    return recrawl_list(published(spark, f"{out}/open"))
