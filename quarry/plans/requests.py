"""Reports on the crawler's API requests: what fails and why, each client's
failure runs, how the crawl covers the catalog, and which places resolve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import with_computed
from quarry.operators.catalog import CATALOG_INGEST_SQL
from quarry.operators.logs import LOG_ROWS_SQL, log_filter
from quarry.plans.crawler import parsed_catalog, parsed_logs


def url_parts(text: Column) -> Column:
    """The parts of the path after the first ``github.com/repos/`` of a text."""
    return F.split(F.regexp_extract(text, r"github\.com/repos/([^?, ]*)", 1), "/", -1)


def full_name(parts: Column) -> Column:
    """``owner/name`` of path parts, null when either is missing or empty."""
    owner, name = F.try_element_at(parts, F.lit(1)), F.try_element_at(parts, F.lit(2))
    return F.when((owner != "") & (name != ""), F.concat_ws("/", owner, name))


def requests(logs: DataFrame) -> DataFrame:
    """Finished API requests: ``client_id, line_id, ts, message, failed``."""
    api = log_filter(logs, stage="api_client")
    failed = F.col("message").startswith("Failed")
    return (api.filter(failed | F.col("message").startswith("Successful"))
            .select("client_id", "line_id", "ts", "message", failed.alias("failed")))


def status_code(message: Column) -> Column:
    """The number after the first ``Status code: ``, null without one or beyond int."""
    return F.regexp_extract(message, r"(?s)^.*?Status code: ([0-9]*)", 1).try_cast("int")


def path_requests(logs: DataFrame) -> DataFrame:
    """``path, ts, line_id, failed, status_code`` of finished requests for an API path:
    the text after the first ``github.com/``, up to ``?``, a comma or a blank."""
    path = F.regexp_replace(F.regexp_extract("message", r"github\.com/([^?, ]*)", 1), r"/+\z", "")
    return (with_computed(requests(logs), path=path).filter("path != ''")
            .select("path", "ts", "line_id", "failed", status_code(F.col("message")).alias("status_code")))


def failure_causes(logs: DataFrame) -> DataFrame:
    """``resource, status_code, n_failed, n_clients, n_repos`` of failed requests.

    The resource is the part of the path after the repository, such as ``issues``;
    null is a value of its own for both keys.
    """
    rows = with_computed(requests(logs).filter("failed"), parts=url_parts(F.col("message")))
    third = F.try_element_at("parts", F.lit(3))
    return (rows.select("client_id", F.when(third != "", third).alias("resource"), status_code(F.col("message")).alias("status_code"),
                        full_name(F.col("parts")).alias("repo"))
            .groupBy("resource", "status_code")
            .agg(F.count("*").alias("n_failed"), F.countDistinct("client_id").alias("n_clients"),
                 F.countDistinct("repo").alias("n_repos")))


def client_failure_runs(logs: DataFrame) -> DataFrame:
    """Each client's unbroken runs of failed requests: ``client_id, first_line_id,
    start_ts, end_ts, n_failed, recovered_ts``.

    A request's run is the number of successes before it, and the success with
    that number ends the run.  Successes are counted per client and minute first, so
    only one minute of a client is ever sorted in one task.
    """
    rows = requests(logs).withColumn("minute", F.date_trunc("minute", "ts"))
    success = (~F.col("failed")).cast("int")
    earlier = Window.partitionBy("client_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("client_id", "minute").agg(F.sum(success).alias("successes"))
               .select("client_id", "minute", F.coalesce(F.sum("successes").over(earlier), F.lit(0)).alias("carried")))
    inside = Window.partitionBy("client_id", "minute").orderBy("ts", "line_id").rowsBetween(Window.unboundedPreceding, -1)
    numbered = (rows.withColumn("inside", F.coalesce(F.sum(success).over(inside), F.lit(0)))
                .join(carried, ["client_id", "minute"]).withColumn("run", F.col("inside") + F.col("carried")))
    when_failed = lambda c: F.when(F.col("failed"), F.col(c))
    return (numbered.groupBy("client_id", "run")
            .agg(F.min(F.when(F.col("failed"), F.struct("ts", "line_id"))).alias("first"),
                 F.max(when_failed("ts")).alias("end_ts"), F.count_if("failed").alias("n_failed"),
                 F.max(F.when(~F.col("failed"), F.col("ts"))).alias("recovered_ts"))
            .filter("n_failed > 0")
            .select("client_id", F.col("first.line_id").alias("first_line_id"), F.col("first.ts").alias("start_ts"),
                    "end_ts", "n_failed", "recovered_ts"))


def catalog_crawl_coverage(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """``full_name, n_requests, n_failed, last_success_ts`` of every catalog
    repository, requested or not.  Requests are counted before the join."""
    named = with_computed(requests(logs), full_name=full_name(url_parts(F.col("message")))).filter("full_name is not null")
    seen = named.groupBy("full_name").agg(F.count("*").alias("n_requests"), F.count_if("failed").alias("n_failed"),
                                          F.max(F.when(~F.col("failed"), F.col("ts"))).alias("last_success_ts"))
    known = catalog.select(full_name(url_parts(F.col("url"))).alias("full_name")).filter("full_name is not null").distinct()
    return known.join(seen, "full_name", "left").select(
        "full_name", F.coalesce("n_requests", F.lit(0)).alias("n_requests"),
        F.coalesce("n_failed", F.lit(0)).alias("n_failed"), "last_success_ts")


RESOLVED, UNRESOLVED = "Successful geolocation for location: ", "Geolocation failed for location: "


def geolocation_coverage(logs: DataFrame) -> DataFrame:
    """``place, n, n_resolved, resolved_share`` of the geolocator's messages, with
    every place name exactly as written."""
    resolved = F.col("message").startswith(RESOLVED)
    rows = (log_filter(logs, stage="geolocator").filter(resolved | F.col("message").startswith(UNRESOLVED))
            .select(resolved.alias("resolved"), F.when(resolved, F.substring("message", len(RESOLVED) + 1, 1 << 30))
                    .otherwise(F.substring("message", len(UNRESOLVED) + 1, 1 << 30)).alias("place")))
    return (rows.groupBy("place").agg(F.count("*").alias("n"), F.count_if("resolved").alias("n_resolved"))
            .withColumn("resolved_share", F.col("n_resolved") / F.col("n")))


def failure_causes_job(spark: SparkSession, tables: str) -> DataFrame:
    """Failed API requests by requested resource and status code."""
    return failure_causes(parsed_logs(spark, tables))


def client_failure_runs_job(spark: SparkSession, tables: str) -> DataFrame:
    """Unbroken runs of failed requests per client, and when each one ended."""
    return client_failure_runs(parsed_logs(spark, tables))


def catalog_crawl_coverage_job(spark: SparkSession, tables: str) -> DataFrame:
    """Requests, failures and last success of every catalog repository."""
    return catalog_crawl_coverage(parsed_logs(spark, tables), parsed_catalog(spark, tables))


def geolocation_coverage_job(spark: SparkSession, tables: str) -> DataFrame:
    """Share of geolocator messages per place name that resolved."""
    return geolocation_coverage(parsed_logs(spark, tables))


REQUESTS_SQL = LOG_ROWS_SQL + r""", requests AS (
  SELECT *, starts_with(message, 'Failed') AS failed,
         string_split(regexp_extract(message, 'github\.com/repos/([^?, ]*)', 1), '/') AS parts
  FROM typed WHERE stage = 'api_client' AND (starts_with(message, 'Failed') OR starts_with(message, 'Successful'))
), named AS (
  SELECT *, CASE WHEN parts[1] <> '' AND parts[2] <> '' THEN parts[1] || '/' || parts[2] END AS full_name FROM requests
)
"""

FAILURE_CAUSES_SQL = REQUESTS_SQL + """
SELECT nullif(parts[3], '') AS resource,
       TRY_CAST(regexp_extract(message, 'Status code: ([0-9]*)', 1) AS INTEGER) AS status_code,
       count(*) AS n_failed, count(DISTINCT client_id) AS n_clients, count(DISTINCT full_name) AS n_repos
FROM named WHERE failed GROUP BY 1, 2
"""

CLIENT_FAILURE_RUNS_SQL = REQUESTS_SQL + """, runs AS (
  SELECT *, coalesce(sum((NOT failed)::INT) OVER (PARTITION BY client_id ORDER BY ts, line_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM requests
)
SELECT client_id, arg_min(line_id, (ts, line_id)) FILTER (WHERE failed) AS first_line_id,
       min(ts) FILTER (WHERE failed) AS start_ts, max(ts) FILTER (WHERE failed) AS end_ts,
       count(*) FILTER (WHERE failed) AS n_failed, max(ts) FILTER (WHERE NOT failed) AS recovered_ts
FROM runs GROUP BY client_id, run HAVING count(*) FILTER (WHERE failed) > 0
"""

CATALOG_CRAWL_COVERAGE_SQL = REQUESTS_SQL + "," + CATALOG_INGEST_SQL.strip()[len("WITH"):] + r""", paths AS (
  SELECT DISTINCT string_split(regexp_extract(url, 'github\.com/repos/([^?, ]*)', 1), '/') AS p FROM catalog
), known AS (SELECT DISTINCT p[1] || '/' || p[2] AS full_name FROM paths WHERE p[1] <> '' AND p[2] <> '')
SELECT full_name, count(message) AS n_requests, count(*) FILTER (WHERE failed) AS n_failed,
       max(ts) FILTER (WHERE NOT failed) AS last_success_ts
FROM known LEFT JOIN named USING (full_name) GROUP BY full_name
"""

GEOLOCATION_COVERAGE_SQL = LOG_ROWS_SQL + """, told AS (
  SELECT starts_with(message, 'Successful geolocation for location: ') AS resolved, message
  FROM typed WHERE stage = 'geolocator' AND (starts_with(message, 'Successful geolocation for location: ')
                                             OR starts_with(message, 'Geolocation failed for location: '))
)
SELECT substr(message, position('location: ' IN message) + 10) AS place, count(*) AS n,
       count(*) FILTER (WHERE resolved) AS n_resolved, count(*) FILTER (WHERE resolved) / count(*) AS resolved_share
FROM told GROUP BY 1
"""

RECRAWL_LIST_SQL = REQUESTS_SQL + r""", paths AS (
  SELECT *, rtrim(regexp_extract(message, 'github\.com/([^?, ]*)', 1), '/') AS path FROM requests
), last AS (
  SELECT path, max((ts, line_id)) FILTER (WHERE NOT failed) AS settled FROM paths WHERE path <> '' GROUP BY path
)
SELECT path, count(*) AS n_failed, min(ts) AS first_failed_ts, max(ts) AS last_failed_ts,
       arg_max_null(TRY_CAST(regexp_extract(message, 'Status code: ([0-9]*)', 1) AS INTEGER), (ts, line_id)) AS status_code
FROM paths JOIN last USING (path) WHERE failed AND (settled IS NULL OR (ts, line_id) > settled) GROUP BY path
"""
