"""Crawler log and catalog jobs: each reads the raw tables from a folder of
Parquet tables and returns its result as a DataFrame.

Jobs that the crawler team runs as reports (the activity report, the catalog
report, the index report) parse the raw lines once into a written table with
a quarantine, then answer every question from that table.  Written tables
live under the shared folder named by ``spark.checkpoint.dir``; writing them
also cuts the lineage, so a lost executor never forces a re-parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import with_computed
from quarry.functions.repos import failed_access_key, repo_mention
from quarry.operators import catalog as cat_ops
from quarry.operators import index as idx
from quarry.operators import logs as ops
from quarry.operators.catalog import CATALOG_INGEST_SQL
from quarry.operators.sketches import top_per_group
from quarry.session import read_table, run_dir, spread
from quarry.sources import logs as src

def parsed_logs(spark: SparkSession, tables: str) -> DataFrame:
    """Typed log rows parsed from ``crawl_log`` (not written)."""
    return src.log_ingest(spread(read_table(spark, tables, "crawl_log")))


def parsed_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Typed catalog rows parsed from ``repo_catalog`` (not written)."""
    return src.catalog_ingest(read_table(spark, tables, "repo_catalog"))


def ingest_logs(spark: SparkSession, tables: str, out: str | None = None) -> str:
    """Parse ``crawl_log`` once into a typed table with a quarantine; return its path."""
    out = out or run_dir(spark, "log_table")
    src.write_log_table(spread(read_table(spark, tables, "crawl_log")), out)
    return out


def ingest_catalog(spark: SparkSession, tables: str, out: str | None = None) -> str:
    """Parse ``repo_catalog`` once into a typed table with a quarantine; return its path."""
    out = out or run_dir(spark, "catalog_table")
    src.write_catalog_table(read_table(spark, tables, "repo_catalog"), out)
    return out


# --- the log_ingest and catalog_ingest jobs ---------------------------------

def log_ingest_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the typed log table and its quarantine; return the typed rows."""
    return src.read_log_table(spark, ingest_logs(spark, tables))


def catalog_ingest_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the typed catalog table and its quarantine; return the typed rows."""
    return src.read_catalog_table(spark, ingest_catalog(spark, tables))


# --- single questions, answered straight from the raw lines -----------------

def log_filter_job(spark: SparkSession, tables: str) -> DataFrame:
    """Failed requests of the api_client stage."""
    return ops.log_filter(parsed_logs(spark, tables), stage="api_client", prefix="Failed")


def repo_mentions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Log rows that mention an owner/name repository, with it."""
    return ops.repo_mentions(parsed_logs(spark, tables))


def repo_join_keys_job(spark: SparkSession, tables: str) -> DataFrame:
    """Log rows with the bare repository name used to join the catalog."""
    return ops.repo_join_keys(parsed_logs(spark, tables))


def failed_access_keys_job(spark: SparkSession, tables: str) -> DataFrame:
    """Failed requests with the access key they name."""
    return ops.failed_access_keys(parsed_logs(spark, tables))


def record_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed rows in the log and in the catalog."""
    return ops.record_counts(parsed_logs(spark, tables), parsed_catalog(spark, tables))


def level_count_job(spark: SparkSession, tables: str) -> DataFrame:
    """Log rows at level WARN."""
    return ops.level_count(parsed_logs(spark, tables), "WARN")


def repo_activity_job(spark: SparkSession, tables: str) -> DataFrame:
    """Mention rows per repository over all stages."""
    return ops.repo_activity(parsed_logs(spark, tables))


def stage_distinct_repos_job(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct repositories mentioned in the api_client stage."""
    return ops.stage_distinct_repos(parsed_logs(spark, tables), "api_client")


def client_distinct_repos_job(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct repositories client 22 touched, by full scan."""
    return ops.client_distinct_repos(parsed_logs(spark, tables), 22)


def distinct_repos_per_client_job(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct repositories and mention rows per client."""
    return ops.distinct_repos_per_client(parsed_logs(spark, tables))


def top_clients_job(spark: SparkSession, tables: str) -> DataFrame:
    """The five clients with the most api_client requests."""
    return ops.top_clients(parsed_logs(spark, tables), 5)


def top_failing_clients_job(spark: SparkSession, tables: str) -> DataFrame:
    """The five clients with the most failed api_client requests."""
    return ops.top_failing_clients(parsed_logs(spark, tables), 5)


def busiest_hour_job(spark: SparkSession, tables: str) -> DataFrame:
    """The hour of day with the most log rows."""
    return ops.busiest_hour(parsed_logs(spark, tables), 1)


def top_repos_job(spark: SparkSession, tables: str) -> DataFrame:
    """The most mentioned repository."""
    return ops.top_repos(parsed_logs(spark, tables), 1)


def top_failing_keys_job(spark: SparkSession, tables: str) -> DataFrame:
    """The five access keys that fail most often."""
    return ops.top_failing_keys(parsed_logs(spark, tables), 5)


def repo_first_last_seen_job(spark: SparkSession, tables: str) -> DataFrame:
    """First and last mention time and mention rows per repository."""
    return ops.repo_first_last_seen(parsed_logs(spark, tables))


def client_key_rotation_job(spark: SparkSession, tables: str) -> DataFrame:
    """Failed requests per client and access key, with first and last failure time."""
    return ops.client_key_rotation(parsed_logs(spark, tables))


def stage_latency_profile_job(spark: SparkSession, tables: str) -> DataFrame:
    """Request times per stage and hour of day: count, mean and maximum."""
    return ops.stage_latency_profile(parsed_logs(spark, tables))


def stage_repo_entropy_job(spark: SparkSession, tables: str) -> DataFrame:
    """Entropy of repository mentions per stage."""
    return ops.stage_repo_entropy(parsed_logs(spark, tables))


# --- the activity report ------------------------------------------------------

# Report entries: name, kind ('count', 'distinct' or 'top'), list length.
ACTIVITY_REPORTS = [
    ("parsed_rows", "count", 1),
    ("warn_rows", "count", 1),
    ("api_client_repos", "distinct", 1),
    ("top_clients", "top", 5),
    ("top_failing_clients", "top", 5),
    ("busiest_hour", "top", 1),
    ("top_repo", "top", 1),
    ("top_failing_keys", "top", 5),
]


def activity_counts(logs: DataFrame) -> DataFrame:
    """``report, key, num, n``: every counter of the activity report from one
    scan and one aggregation.

    Each log row contributes one tagged entry per report it counts towards;
    the aggregate over ``(report, key)`` is combined map-side, so hot clients
    or repositories cost one row per task.  ``num`` is the numeric key for
    client and hour lists (they sort numerically).
    """
    logs = with_computed(logs.select("level", "ts", "client_id", "stage", "message"),
                         _repo=repo_mention(F.col("message")), _key=failed_access_key(F.col("message")))
    repo, key = F.col("_repo"), F.col("_key")
    api = F.col("stage") == "api_client"
    failed = api & F.col("message").startswith("Failed")
    cid = F.col("client_id").cast("bigint")
    hour = F.hour("ts").cast("bigint")

    def entry(name, k=None, num=None):
        return F.struct(F.lit(name).alias("report"),
                        (k if k is not None else F.lit(None)).cast("string").alias("key"),
                        (num if num is not None else F.lit(None)).cast("bigint").alias("num"))

    tagged = F.array(
        entry("parsed_rows"),
        F.when(F.col("level") == "WARN", entry("warn_rows")),
        F.when(api & repo.isNotNull(), entry("api_client_repos", repo)),
        F.when(api, entry("top_clients", cid, cid)),
        F.when(failed, entry("top_failing_clients", cid, cid)),
        entry("busiest_hour", hour, hour),
        F.when(repo.isNotNull(), entry("top_repo", repo)),
        F.when(key.isNotNull(), entry("top_failing_keys", key)),
    )
    return (logs.select(F.explode(F.filter(tagged, lambda x: x.isNotNull())).alias("e"))
            .groupBy("e.report", "e.key", "e.num").agg(F.count(F.lit(1)).alias("n")))


def report_from_counts(counts: DataFrame, reports=ACTIVITY_REPORTS) -> DataFrame:
    """Turn ``report, key, num, n`` counters into ``report, rank, key, n`` rows.

    All top lists come from one per-report top-k (limited within every task
    before the shuffle); the counts come from one aggregate per report.
    """
    spark = counts.sparkSession
    kinds = spark.createDataFrame(list(reports), "report string, kind string, k int")
    longest = max(k for _, kind, k in reports if kind == "top")
    top_names = [name for name, kind, _ in reports if kind == "top"]
    ranked = top_per_group(counts.filter(F.col("report").isin(top_names)), ["report"], longest,
                           F.desc("n"), F.asc_nulls_last("num"), F.asc("key"))
    tops = (ranked.join(F.broadcast(kinds), "report")  # one row per report kind
            .filter(F.col("_r") <= F.col("k"))
            .select("report", F.col("_r").cast("int").alias("rank"), "key", "n"))
    totals = counts.groupBy("report").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("keys"))
    scalars = (F.broadcast(kinds).filter(F.col("kind") != "top").join(totals, "report", "left")
               .select("report", F.lit(1).alias("rank"), F.lit(None).cast("string").alias("key"),
                       F.when(F.col("kind") == "count", F.coalesce(F.col("total"), F.lit(0)))
                       .otherwise(F.coalesce(F.col("keys"), F.lit(0))).cast("bigint").alias("n")))
    return scalars.unionByName(tops)


def log_activity_report(logs: DataFrame, out: str) -> None:
    """Write the activity report of typed log rows to ``out``.

    The counters are written first (a small table), and the report is read
    from them, so the log is scanned once.
    """
    counts_path = out.rstrip("/") + "_counts"
    activity_counts(logs).write.mode("overwrite").parquet(counts_path)
    counts = logs.sparkSession.read.parquet(counts_path)
    report_from_counts(counts).coalesce(1).write.mode("overwrite").parquet(out)


def log_activity_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the log once (with quarantine), write and return the report."""
    base = run_dir(spark, "log_activity_report")
    log_path = ingest_logs(spark, tables, f"{base}/log_table")
    log_activity_report(src.read_log_table(spark, log_path), f"{base}/report")
    return spark.read.parquet(f"{base}/report")


# --- index --------------------------------------------------------------------

INDEX_FIELD = "client_id"
INDEX_KEY = 22


def client_index(spark: SparkSession, tables: str, index: str | None = None) -> DataFrame:
    """Postings of the client index at ``index``, or of one built from the log if none
    is given.  With an existing index the log is neither read nor parsed."""
    if index is None:
        index = run_dir(spark, "client_index")
        idx.index_build(parsed_logs(spark, tables), INDEX_FIELD, index)
    return idx.read_index(spark, index)


def index_build_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the client index; return its postings."""
    return client_index(spark, tables)


def index_lookup_job(spark: SparkSession, tables: str, index: str | None = None) -> DataFrame:
    """Entries of client 22 read back from the written client index."""
    return idx.index_lookup(client_index(spark, tables, index), INDEX_KEY)


def index_distinct_repos_job(spark: SparkSession, tables: str, index: str | None = None) -> DataFrame:
    """Distinct repositories of client 22 answered from the client index."""
    return idx.index_distinct_repos(client_index(spark, tables, index), INDEX_KEY)


def failing_client_history_job(spark: SparkSession, tables: str, index: str | None = None) -> DataFrame:
    """The whole history of the five clients with the most failed requests, each row
    with its client's place, all from the client index."""
    postings = client_index(spark, tables, index)
    place = F.row_number().over(Window.orderBy(F.desc("n"), "client_id"))  # five rows
    clients = ops.top_failing_clients(postings, 5).select(F.col("client_id").alias("index_key"), place.alias("failing_rank"))
    return idx.index_lookup_many(postings, clients).select("failing_rank", *src.LOG_COLUMNS)


def client_repo_index_report(logs: DataFrame, index_path: str, client_id: int = INDEX_KEY) -> DataFrame:
    """Distinct repositories of one client by scan and through the index."""
    spark = logs.sparkSession
    scan = ops.client_distinct_repos(logs, client_id).select(F.lit("scan").alias("method"), "n")
    via = idx.index_distinct_repos(idx.read_index(spark, index_path), client_id)
    return scan.unionByName(via.select(F.lit("index").alias("method"), "n"))


def client_repo_index_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Client 22's distinct repositories by scan and by index, from one parse."""
    base = run_dir(spark, "client_repo_index_report")
    log_path = ingest_logs(spark, tables, f"{base}/log_table")
    logs = src.read_log_table(spark, log_path)
    idx.index_build(logs, INDEX_FIELD, f"{base}/client_index")
    return client_repo_index_report(logs, f"{base}/client_index")


# --- catalog join -------------------------------------------------------------

def catalog_join_job(spark: SparkSession, tables: str) -> DataFrame:
    """Log-catalog pairs on bare repository name (catalog written first, broadcast when small)."""
    base = run_dir(spark, "catalog_join")
    catalog = src.read_catalog_table(spark, ingest_catalog(spark, tables, f"{base}/catalog_table"))
    return cat_ops.catalog_join(parsed_logs(spark, tables), catalog)


def catalog_match_count_job(spark: SparkSession, tables: str) -> DataFrame:
    """Number of log-catalog pairs, from per-name counts on both sides."""
    return cat_ops.catalog_match_count(parsed_logs(spark, tables), parsed_catalog(spark, tables))


def top_failing_catalog_repos_job(spark: SparkSession, tables: str) -> DataFrame:
    """The five catalog names with the most joined failed requests."""
    return cat_ops.top_failing_catalog_repos(parsed_logs(spark, tables), parsed_catalog(spark, tables), 5)


def catalog_failure_report(logs: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """``report, rank, key, n``: catalog rows, joined pairs and the names with
    the most joined failed requests.

    Each side is aggregated once per name (all log rows and failed log rows
    in the same aggregate); pair counts are products of per-name counts.
    """
    keys = ops.repo_join_keys(logs)
    per_name_log = keys.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_log"),
        F.count_if(F.col("message").startswith("Failed")).alias("n_failed"))
    per_name_cat = catalog.groupBy("name").agg(F.count(F.lit(1)).alias("n_catalog"))
    pairs = per_name_log.join(per_name_cat, "name").select(
        "name", (F.col("n_log") * F.col("n_catalog")).alias("n_pairs"),
        (F.col("n_failed") * F.col("n_catalog")).alias("n"))
    joined = pairs.agg(F.coalesce(F.sum("n_pairs"), F.lit(0)).cast("bigint").alias("n"))
    failing = pairs.filter(F.col("n") > 0).orderBy(F.desc("n"), F.asc("name")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("name"))
    none = F.lit(None).cast("string")
    catalog_rows = ops.count_rows(catalog)
    return (catalog_rows.select(F.lit("catalog_rows").alias("report"), F.lit(1).alias("rank"), none.alias("key"), "n")
            .unionByName(joined.select(F.lit("joined_pairs").alias("report"), F.lit(1).alias("rank"),
                                       none.alias("key"), "n"))
            .unionByName(failing.select(F.lit("top_failing_names").alias("report"),
                                        F.row_number().over(w).cast("int").alias("rank"),
                                        F.col("name").alias("key"), F.col("n").cast("bigint").alias("n"))))


def catalog_failure_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Parse catalog and log once (with quarantines), write and return the report."""
    base = run_dir(spark, "catalog_failure_report")
    catalog = src.read_catalog_table(spark, ingest_catalog(spark, tables, f"{base}/catalog_table"))
    logs = src.read_log_table(spark, ingest_logs(spark, tables, f"{base}/log_table"))
    catalog_failure_report(logs, catalog).coalesce(1).write.mode("overwrite").parquet(
        f"{base}/report")
    return spark.read.parquet(f"{base}/report")


# --- DuckDB statements stating what the report jobs return ---------------------

_MENTIONS_AND_KEYS_SQL = ops.REPO_MENTIONS_SQL + """, failed_keys AS (
  SELECT line_id, client_id, stage, regexp_extract(message, 'Access: ([^,]*)', 1) AS access_key
  FROM typed WHERE starts_with(message, 'Failed') AND contains(message, 'Access: ')
)
"""

LOG_ACTIVITY_REPORT_ORACLE_SQL = _MENTIONS_AND_KEYS_SQL + """
SELECT 'parsed_rows' AS report, 1 AS rank, NULL::VARCHAR AS key, (SELECT count(*) FROM typed)::BIGINT AS n
UNION ALL SELECT 'warn_rows', 1, NULL, (SELECT count(*) FROM typed WHERE level = 'WARN')::BIGINT
UNION ALL SELECT 'api_client_repos', 1, NULL,
  (SELECT count(DISTINCT repo) FROM mentions WHERE repo IS NOT NULL AND stage = 'api_client')::BIGINT
UNION ALL SELECT * FROM (
  SELECT 'top_clients', row_number() OVER (ORDER BY count(*) DESC, client_id)::INTEGER, client_id::VARCHAR, count(*)::BIGINT
  FROM typed WHERE stage = 'api_client' GROUP BY client_id ORDER BY count(*) DESC, client_id LIMIT 5)
UNION ALL SELECT * FROM (
  SELECT 'top_failing_clients', row_number() OVER (ORDER BY count(*) DESC, client_id)::INTEGER, client_id::VARCHAR,
         count(*)::BIGINT
  FROM typed WHERE stage = 'api_client' AND starts_with(message, 'Failed')
  GROUP BY client_id ORDER BY count(*) DESC, client_id LIMIT 5)
UNION ALL SELECT * FROM (
  SELECT 'busiest_hour', 1, hour(ts)::VARCHAR, count(*)::BIGINT FROM typed
  GROUP BY hour(ts) ORDER BY count(*) DESC, hour(ts) LIMIT 1)
UNION ALL SELECT * FROM (
  SELECT 'top_repo', 1, repo, count(*)::BIGINT FROM mentions WHERE repo IS NOT NULL
  GROUP BY repo ORDER BY count(*) DESC, repo LIMIT 1)
UNION ALL SELECT * FROM (
  SELECT 'top_failing_keys', row_number() OVER (ORDER BY count(*) DESC, access_key)::INTEGER, access_key,
         count(*)::BIGINT
  FROM failed_keys GROUP BY access_key ORDER BY count(*) DESC, access_key LIMIT 5)
"""

INDEX_BUILD_ORACLE_SQL = ops.LOG_ROWS_SQL + """
SELECT client_id AS index_key, line_id, level, ts, client_id, stage, message FROM typed
"""

INDEX_LOOKUP_ORACLE_SQL = ops.LOG_ROWS_SQL + """
SELECT line_id, level, ts, client_id, stage, message FROM typed WHERE client_id = 22
"""

INDEX_DISTINCT_REPOS_ORACLE_SQL = ops.CLIENT_DISTINCT_REPOS_ORACLE_SQL

CLIENT_REPO_INDEX_REPORT_ORACLE_SQL = ops.REPO_MENTIONS_SQL + """
SELECT m.method, (SELECT count(DISTINCT repo) FROM mentions WHERE repo IS NOT NULL AND client_id = 22)::BIGINT AS n
FROM (VALUES ('scan'), ('index')) m(method)
"""

_BOTH_SQL = ops.REPO_JOIN_KEYS_SQL + "," + CATALOG_INGEST_SQL.strip()[len("WITH"):]

CATALOG_FAILURE_REPORT_ORACLE_SQL = _BOTH_SQL + """
SELECT 'catalog_rows' AS report, 1 AS rank, NULL::VARCHAR AS key, (SELECT count(*) FROM catalog)::BIGINT AS n
UNION ALL SELECT 'joined_pairs', 1, NULL,
  (SELECT count(*) FROM join_keys k JOIN catalog c ON k.name = c.name WHERE k.name <> '')::BIGINT
UNION ALL SELECT * FROM (
  SELECT 'top_failing_names', row_number() OVER (ORDER BY count(*) DESC, k.name)::INTEGER, k.name, count(*)::BIGINT
  FROM join_keys k JOIN catalog c ON k.name = c.name
  WHERE k.name <> '' AND starts_with(k.message, 'Failed')
  GROUP BY k.name ORDER BY count(*) DESC, k.name LIMIT 5)
"""


# --- data-health reports --------------------------------------------------------

def quarantine_report(log_rejects: DataFrame, catalog_rejects: DataFrame) -> DataFrame:
    """``dataset, source_file, reason, n``: rejected lines per input file and
    reason, so a crawler node or export that starts writing bad lines shows up."""
    def per(df, name):
        return (df.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(name).alias("dataset"), "source_file", "reason", "n"))
    return per(log_rejects, "logs").unionByName(per(catalog_rejects, "catalog"))


def quarantine_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected log and catalog lines per source file and reason."""
    base = run_dir(spark, "quarantine_report")
    log_path = ingest_logs(spark, tables, f"{base}/log_table")
    cat_path = ingest_catalog(spark, tables, f"{base}/catalog_table")
    return quarantine_report(src.read_log_quarantine(spark, log_path), src.read_catalog_quarantine(spark, cat_path))


def late_lines(parsed: DataFrame, minutes: int = 60, piece: int = 100_000) -> DataFrame:
    """Accepted lines stamped more than ``minutes`` before the latest stamp seen
    earlier in the same source file (file order is ``line_id``):
    ``source_file, line_id, ts, latest_ts, minutes_early``.

    Files are cut into pieces of ``piece`` line numbers.  A small table carries the
    latest stamp from piece to piece, so no task sorts more than one piece.
    """
    rows = (parsed.filter(F.col("status") == src.ACCEPTED).select("source_file", "line_id", "ts")
            .withColumn("piece", F.floor(F.col("line_id") / F.lit(piece))))
    earlier = Window.partitionBy("source_file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("source_file", "piece").agg(F.max("ts").alias("latest"))
               .withColumn("carried", F.max("latest").over(earlier)).drop("latest"))
    inside = Window.partitionBy("source_file", "piece").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    early = F.timestamp_diff("SECOND", F.col("ts"), F.col("latest_ts")) / F.lit(60.0)
    return (rows.withColumn("latest", F.max("ts").over(inside)).join(carried, ["source_file", "piece"])
            .withColumn("latest_ts", F.greatest("latest", "carried"))
            .filter(F.col("ts") < F.col("latest_ts") - F.make_dt_interval(mins=F.lit(minutes)))
            .select("source_file", "line_id", "ts", "latest_ts", early.alias("minutes_early")))


def late_line_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Lines stamped over an hour before an earlier line of their source file."""
    return late_lines(src.parse_log_lines(spread(read_table(spark, tables, "crawl_log"))))


def node_daily_volume(parsed: DataFrame, minutes: int = 60) -> DataFrame:
    """Per source file (one crawler node's day): ``source_file, lines,
    accepted, rejected, late`` where late lines are those of
    :func:`late_lines`, to compare crawler nodes."""
    totals = parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == src.ACCEPTED).alias("accepted"),
        F.count_if(F.col("status") == src.REJECTED).alias("rejected"))
    late = late_lines(parsed, minutes).groupBy("source_file").agg(F.count(F.lit(1)).alias("late"))
    return (totals.join(late, "source_file", "left")
            .select("source_file", "lines", "accepted", "rejected",
                    F.coalesce(F.col("late"), F.lit(0)).alias("late")))


def node_daily_volume_job(spark: SparkSession, tables: str) -> DataFrame:
    """Total, accepted, rejected and late lines per source file, from one parse."""
    path = run_dir(spark, "node_daily_volume")
    (src.parse_log_lines(spread(read_table(spark, tables, "crawl_log")))
     .select("source_file", "line_id", "ts", "status")
     .write.mode("overwrite").parquet(path))
    return node_daily_volume(spark.read.parquet(path))


def hourly_failure_rate(logs: DataFrame) -> DataFrame:
    """``day, hour, n_requests, n_failed, failure_rate`` of api_client rows per
    calendar day and hour as written, to spot rate-limit storms."""
    api = ops.log_filter(logs, stage="api_client")
    return (api.groupBy(F.to_date("ts").alias("day"), F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count_if(F.col("message").startswith("Failed")).alias("n_failed"))
            .withColumn("failure_rate", F.col("n_failed") / F.col("n_requests")))


def hourly_failure_rate_job(spark: SparkSession, tables: str) -> DataFrame:
    """Failure rate of api_client requests per day and hour."""
    return hourly_failure_rate(parsed_logs(spark, tables))


QUARANTINE_REPORT_ORACLE_SQL = r"""
WITH parsed AS (
  SELECT source_file,
         regexp_extract(line, '(?s)^(\S+), (\S+)\+00:00, ghtorrent-(\S+) -- (\S+).rb: (.*)\z',
                        ['level', 'ts_text', 'id_text', 'stage', 'message']) AS g, line
  FROM crawl_log
), log_reasons AS (
  SELECT source_file,
    CASE WHEN line IS NULL OR g.level = '' THEN 'grammar'
         WHEN NOT regexp_full_match(g.ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              OR TRY_CAST(replace(g.ts_text, 'T', ' ') AS TIMESTAMP) IS NULL THEN 'timestamp'
         WHEN NOT regexp_full_match(g.id_text, '[+-]?[0-9]+') OR TRY_CAST(g.id_text AS INTEGER) IS NULL
              THEN 'client_id'
    END AS reason
  FROM parsed
), cf AS (
  SELECT source_file, string_split(line, ',') AS f FROM repo_catalog
), cat_reasons AS (
  SELECT source_file,
    CASE WHEN f IS NULL OR len(f) <> 9 OR NOT list_bool_and(list_transform(f, lambda x: x <> '')) THEN 'fields'
         WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS INTEGER) IS NULL THEN 'id'
         WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS INTEGER) IS NULL THEN 'owner_id'
         WHEN NOT regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              OR TRY_CAST(f[6] AS TIMESTAMP) IS NULL THEN 'created_at'
         WHEN NOT regexp_full_match(f[8], '[+-]?[0-9]+') OR TRY_CAST(f[8] AS INTEGER) IS NULL THEN 'deleted'
         WHEN NOT regexp_full_match(f[9], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              OR TRY_CAST(f[9] AS TIMESTAMP) IS NULL THEN 'updated_at'
    END AS reason
  FROM cf
)
SELECT 'logs' AS dataset, source_file, reason, count(*)::BIGINT AS n FROM log_reasons
WHERE reason IS NOT NULL GROUP BY source_file, reason
UNION ALL
SELECT 'catalog', source_file, reason, count(*)::BIGINT FROM cat_reasons
WHERE reason IS NOT NULL GROUP BY source_file, reason
"""

HOURLY_FAILURE_RATE_ORACLE_SQL = ops.LOG_ROWS_SQL + """
SELECT ts::DATE AS day, hour(ts)::INTEGER AS hour, count(*)::BIGINT AS n_requests,
       count(*) FILTER (WHERE starts_with(message, 'Failed'))::BIGINT AS n_failed,
       count(*) FILTER (WHERE starts_with(message, 'Failed')) / count(*) AS failure_rate
FROM typed WHERE stage = 'api_client' GROUP BY 1, 2
"""

LATE_LINE_REPORT_ORACLE_SQL = r"""
WITH parsed AS (
  SELECT line_id, source_file,
         regexp_extract(line, '(?s)^(\S+), (\S+)\+00:00, ghtorrent-(\S+) -- (\S+).rb: (.*)\z',
                        ['level', 'ts_text', 'id_text', 'stage', 'message']) AS g
  FROM crawl_log
), typed AS (
  SELECT line_id, source_file,
         CASE WHEN regexp_full_match(g.ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(replace(g.ts_text, 'T', ' ') AS TIMESTAMP) END AS ts,
         CASE WHEN regexp_full_match(g.id_text, '[+-]?[0-9]+') THEN TRY_CAST(g.id_text AS INTEGER) END AS client_id
  FROM parsed WHERE g.level <> ''
), ordered AS (
  SELECT source_file, line_id, ts, max(ts) OVER (PARTITION BY source_file ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_ts
  FROM typed WHERE ts IS NOT NULL AND client_id IS NOT NULL
)
SELECT source_file, line_id, ts, latest_ts, date_diff('second', ts, latest_ts) / 60.0 AS minutes_early
FROM ordered WHERE ts < latest_ts - INTERVAL 60 MINUTE
"""

NODE_DAILY_VOLUME_ORACLE_SQL = r"""
WITH parsed AS (
  SELECT line_id, source_file, line,
         regexp_extract(line, '(?s)^(\S+), (\S+)\+00:00, ghtorrent-(\S+) -- (\S+).rb: (.*)\z',
                        ['level', 'ts_text', 'id_text', 'stage', 'message']) AS g
  FROM crawl_log
), checked AS (
  SELECT line_id, source_file,
         CASE WHEN line IS NOT NULL AND g.level <> ''
                   AND regexp_full_match(g.ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(replace(g.ts_text, 'T', ' ') AS TIMESTAMP) END AS ts,
         CASE WHEN line IS NOT NULL AND g.level <> '' AND regexp_full_match(g.id_text, '[+-]?[0-9]+')
              THEN TRY_CAST(g.id_text AS INTEGER) END AS client_id
  FROM parsed
), typed AS (
  SELECT *, ts IS NOT NULL AND client_id IS NOT NULL AS accepted FROM checked
), ordered AS (
  SELECT source_file, line_id, ts, max(ts) OVER (PARTITION BY source_file ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_ts
  FROM typed WHERE accepted
), late AS (
  SELECT source_file, count(*) AS late FROM ordered WHERE ts < latest_ts - INTERVAL 60 MINUTE GROUP BY 1
)
SELECT t.source_file, count(*)::BIGINT AS lines, count(*) FILTER (WHERE accepted)::BIGINT AS accepted,
       count(*) FILTER (WHERE NOT accepted)::BIGINT AS rejected, coalesce(any_value(l.late), 0)::BIGINT AS late
FROM typed t LEFT JOIN late l USING (source_file) GROUP BY t.source_file
"""
