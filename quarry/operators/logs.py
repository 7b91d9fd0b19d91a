"""Filters, counts and top-k reports over typed crawler log rows.

Every operator is a declarative DataFrame plan: Catalyst pushes the filters
into the scan, prunes columns, and plans each count as a partial aggregate,
one exchange and a final aggregate.  Top-k lists plan as
``TakeOrderedAndProject``, so no task ever sorts a whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import with_computed
from quarry.functions.repos import failed_access_key, repo_join_key, repo_mention


def log_filter(
    logs: DataFrame,
    level: str | None = None,
    stage: str | None = None,
    client_id: int | None = None,
    prefix: str | None = None,
    contains_any: Sequence[str] | None = None,
) -> DataFrame:
    """Rows matching every set predicate (AND); an unset one matches all.

    Comparisons are exact and case-sensitive; ``contains_any`` matches when
    the message contains any of the listed substrings.
    """
    cond: Column = F.lit(True)
    if level is not None:
        cond = cond & (F.col("level") == level)
    if stage is not None:
        cond = cond & (F.col("stage") == stage)
    if client_id is not None:
        cond = cond & (F.col("client_id") == client_id)
    if prefix is not None:
        cond = cond & F.col("message").startswith(prefix)
    if contains_any:
        any_of = F.lit(False)
        for s in contains_any:
            any_of = any_of | F.col("message").contains(s)
        cond = cond & any_of
    return logs.filter(cond)


def repo_mentions(logs: DataFrame) -> DataFrame:
    """Rows that mention an ``owner/name`` repository, with it as ``repo``.

    Columns ``line_id, client_id, stage, repo``.
    """
    return (with_computed(logs.select("line_id", "client_id", "stage", "message"),
                          repo=repo_mention(F.col("message")))
            .filter(F.col("repo").isNotNull()).select("line_id", "client_id", "stage", "repo"))


def repo_join_keys(logs: DataFrame) -> DataFrame:
    """Rows whose message yields a bare repository name, with it as ``name``.

    Columns ``line_id, client_id, stage, message, name``.
    """
    return (with_computed(logs.select("line_id", "client_id", "stage", "message"),
                          name=repo_join_key(F.col("message")))
            .filter(F.col("name").isNotNull()))


def failed_access_keys(logs: DataFrame) -> DataFrame:
    """Failed requests that name an access key, in any stage.

    Columns ``line_id, client_id, stage, access_key``.
    """
    return (logs.filter(F.col("message").startswith("Failed") & F.col("message").contains("Access: "))
            .select("line_id", "client_id", "stage", failed_access_key(F.col("message")).alias("access_key")))


def count_rows(df: DataFrame) -> DataFrame:
    """One row, ``n``: the number of rows (0 for empty input)."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def record_counts(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parsed rows per input: ``dataset, n`` for ``logs`` and ``catalog``."""
    return (count_rows(logs).select(F.lit("logs").alias("dataset"), "n")
            .unionByName(count_rows(catalog).select(F.lit("catalog").alias("dataset"), "n")))


def level_count(logs: DataFrame, level: str = "WARN") -> DataFrame:
    """One row, ``n``: entries whose level equals ``level`` exactly."""
    return logs.agg(F.count_if(F.col("level") == level).alias("n"))


def top_k(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` most frequent values of ``key`` with their counts ``n``.

    Ties are broken by the smaller key.  Plans as a partial aggregate, one
    exchange and a ``TakeOrderedAndProject``.
    """
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc(key)).limit(k))


def repo_activity(logs: DataFrame, stage: str | None = None) -> DataFrame:
    """Mentions per repository: ``repo, n``, overall or for one stage."""
    mentions = repo_mentions(logs)
    if stage is not None:
        mentions = mentions.filter(F.col("stage") == stage)
    return mentions.groupBy("repo").agg(F.count(F.lit(1)).alias("n"))


def stage_distinct_repos(logs: DataFrame, stage: str = "api_client") -> DataFrame:
    """One row, ``n``: distinct repositories mentioned in one stage."""
    return (repo_mentions(log_filter(logs, stage=stage))
            .agg(F.count_distinct("repo").alias("n")))


def client_distinct_repos(logs: DataFrame, client_id: int = 22) -> DataFrame:
    """One row, ``n``: distinct repositories one client touched (full scan)."""
    return (repo_mentions(log_filter(logs, client_id=client_id))
            .agg(F.count_distinct("repo").alias("n")))


def distinct_repos_per_client(logs: DataFrame) -> DataFrame:
    """Per client with a mention: ``client_id, n_repos, n_mentions``.

    Two-level aggregation: first per (client, repo), which is balanced even
    when one client or one repository is hot, then per client.
    """
    per_pair = repo_mentions(logs).groupBy("client_id", "repo").agg(F.count(F.lit(1)).alias("m"))
    return per_pair.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_repos"), F.sum("m").alias("n_mentions"))


def top_clients(logs: DataFrame, k: int = 5) -> DataFrame:
    """Clients with the most HTTP requests (every api_client row is one)."""
    return top_k(log_filter(logs, stage="api_client"), "client_id", k)


def top_failing_clients(logs: DataFrame, k: int = 5) -> DataFrame:
    """Clients with the most failed HTTP requests in the api_client stage."""
    return top_k(log_filter(logs, stage="api_client", prefix="Failed"), "client_id", k)


def busiest_hour(logs: DataFrame, k: int = 1) -> DataFrame:
    """Hours of day (0-23, as written) with the most entries."""
    return top_k(logs.select(F.hour("ts").alias("hour")), "hour", k)


def top_repos(logs: DataFrame, k: int = 1) -> DataFrame:
    """Most mentioned repositories over all stages."""
    return top_k(repo_mentions(logs), "repo", k)


def top_failing_keys(logs: DataFrame, k: int = 5) -> DataFrame:
    """Access keys that fail most often, in any stage."""
    return top_k(failed_access_keys(logs), "access_key", k)


def repo_first_last_seen(logs: DataFrame) -> DataFrame:
    """Per mentioned repository: ``repo, first_seen, last_seen, n`` (written
    times and mention rows), to see how the crawl covers each repository."""
    mentions = (with_computed(logs.select("ts", "message"), repo=repo_mention(F.col("message")))
                .filter(F.col("repo").isNotNull()))
    return mentions.groupBy("repo").agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                                        F.count(F.lit(1)).alias("n"))


def client_key_rotation(logs: DataFrame) -> DataFrame:
    """Per client and access key of its failed requests: ``client_id,
    access_key, n, first_failed, last_failed``, to spot a client stuck on one
    exhausted key."""
    failed = (with_computed(logs.select("client_id", "ts", "message"), access_key=failed_access_key(F.col("message")))
              .filter(F.col("access_key").isNotNull()))
    return failed.groupBy("client_id", "access_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_failed"), F.max("ts").alias("last_failed"))


def stage_latency_profile(logs: DataFrame) -> DataFrame:
    """Per stage and hour of day (as written): ``stage, hour, n, mean_ms,
    max_ms`` of the request times messages report as ``Total: N ms``, to see
    when the crawler slows down."""
    ms = F.regexp_extract(F.col("message"), r"Total: ([0-9]+) ms", 1)
    timed = (logs.select("stage", F.hour("ts").alias("hour"), ms.try_cast("bigint").alias("ms"))
             .filter(F.col("ms").isNotNull()))
    return timed.groupBy("stage", "hour").agg(F.count(F.lit(1)).alias("n"), F.avg("ms").alias("mean_ms"),
                                               F.max("ms").alias("max_ms"))


def stage_repo_entropy(logs: DataFrame) -> DataFrame:
    """Per stage: mention rows ``n``, distinct repositories and the Shannon
    entropy in bits of the repository distribution."""
    from quarry.operators.frequency import entropy_from_counts

    counts = repo_mentions(logs).groupBy("stage", "repo").agg(F.count(F.lit(1)).alias("n"))
    return entropy_from_counts(counts, ["stage"], "n")


# DuckDB statement that parses crawl_log exactly like log_ingest; the oracle
# queries below start from it.
LOG_INGEST_SQL = r"""
WITH parsed AS (
  SELECT line_id,
         regexp_extract(line, '(?s)^(\S+), (\S+)\+00:00, ghtorrent-(\S+) -- (\S+).rb: (.*)\z',
                        ['level', 'ts_text', 'id_text', 'stage', 'message']) AS g
  FROM crawl_log
), logs AS (
  SELECT line_id, g.level AS level,
         CASE WHEN regexp_full_match(g.ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(replace(g.ts_text, 'T', ' ') AS TIMESTAMP) END AS ts,
         CASE WHEN regexp_full_match(g.id_text, '[+-]?[0-9]+') THEN TRY_CAST(g.id_text AS INTEGER) END AS client_id,
         g.stage AS stage, g.message AS message
  FROM parsed
  WHERE g.level <> ''
)
"""

LOG_ROWS_SQL = LOG_INGEST_SQL + """, typed AS (SELECT * FROM logs WHERE ts IS NOT NULL AND client_id IS NOT NULL)
"""

# Repository mention rule in DuckDB, over typed rows.
REPO_MENTIONS_SQL = LOG_ROWS_SQL + r""", mtok AS (
  SELECT *, string_split(message, ' ') AS tok,
         list_position(string_split(message, ' '), 'Repo') AS pos
  FROM typed WHERE message LIKE '%Repo%' OR message LIKE '%repos%'
), mcand AS (
  SELECT line_id, client_id, stage, ts, message,
    CASE WHEN contains(message, 'Repo') THEN
           (CASE WHEN coalesce(pos, 0) = 0 THEN tok[1] ELSE tok[pos + 1] END)
    END AS phrase_token,
    CASE WHEN NOT contains(message, 'Repo') AND contains(message, 'github.com/repos/') THEN
      string_split(regexp_replace(split_part(split_part(message, 'github.com/repos/', 2), '?', 1), '/+$', ''), '/')
    END AS url_parts
  FROM mtok
), mentions AS (
  SELECT line_id, client_id, stage, ts,
    CASE WHEN contains(message, 'Repo') THEN
           CASE WHEN contains(phrase_token, '/') THEN phrase_token END
         WHEN len(url_parts) >= 2 THEN url_parts[1] || '/' || url_parts[2]
    END AS repo
  FROM mcand
)
"""

REPO_MENTIONS_ORACLE_SQL = REPO_MENTIONS_SQL + """
SELECT line_id, client_id, stage, repo FROM mentions WHERE repo IS NOT NULL
"""

LOG_INGEST_ORACLE_SQL = LOG_ROWS_SQL + """
SELECT line_id, level, ts, client_id, stage, message FROM typed
"""

LOG_FILTER_ORACLE_SQL = LOG_ROWS_SQL + """
SELECT line_id, level, ts, client_id, stage, message FROM typed
WHERE stage = 'api_client' AND starts_with(message, 'Failed')
"""

REPO_JOIN_KEYS_SQL = LOG_ROWS_SQL + r""", jk AS (
  SELECT line_id, client_id, stage, message,
         split_part(array_to_string(string_split(regexp_replace(message, '/+$', ''), '/')[5:6], '/'), '?', 1) AS joined
  FROM typed WHERE contains(message, 'repos')
), join_keys AS (
  SELECT line_id, client_id, stage, message,
         CASE WHEN contains(joined, '/') THEN substr(joined, strpos(joined, '/') + 1) ELSE joined END AS name
  FROM jk
)
"""

REPO_JOIN_KEYS_ORACLE_SQL = REPO_JOIN_KEYS_SQL + """
SELECT line_id, client_id, stage, message, name FROM join_keys WHERE name <> ''
"""

FAILED_KEYS_SQL = LOG_ROWS_SQL + """, failed_keys AS (
  SELECT line_id, client_id, stage, regexp_extract(message, 'Access: ([^,]*)', 1) AS access_key
  FROM typed WHERE starts_with(message, 'Failed') AND contains(message, 'Access: ')
)
"""

FAILED_ACCESS_KEYS_ORACLE_SQL = FAILED_KEYS_SQL + """
SELECT line_id, client_id, stage, access_key FROM failed_keys
"""

LEVEL_COUNT_ORACLE_SQL = LOG_ROWS_SQL + """
SELECT count(*) FILTER (WHERE level = 'WARN')::BIGINT AS n FROM typed
"""

REPO_ACTIVITY_ORACLE_SQL = REPO_MENTIONS_SQL + """
SELECT repo, count(*)::BIGINT AS n FROM mentions WHERE repo IS NOT NULL GROUP BY repo
"""

STAGE_DISTINCT_REPOS_ORACLE_SQL = REPO_MENTIONS_SQL + """
SELECT count(DISTINCT repo)::BIGINT AS n FROM mentions WHERE repo IS NOT NULL AND stage = 'api_client'
"""

CLIENT_DISTINCT_REPOS_ORACLE_SQL = REPO_MENTIONS_SQL + """
SELECT count(DISTINCT repo)::BIGINT AS n FROM mentions WHERE repo IS NOT NULL AND client_id = 22
"""

DISTINCT_REPOS_PER_CLIENT_ORACLE_SQL = REPO_MENTIONS_SQL + """
SELECT client_id, count(DISTINCT repo)::BIGINT AS n_repos, count(*)::BIGINT AS n_mentions
FROM mentions WHERE repo IS NOT NULL GROUP BY client_id
"""

TOP_CLIENTS_ORACLE_SQL = LOG_ROWS_SQL + """
SELECT client_id, count(*)::BIGINT AS n FROM typed WHERE stage = 'api_client'
GROUP BY client_id ORDER BY n DESC, client_id LIMIT 5
"""

TOP_FAILING_CLIENTS_ORACLE_SQL = LOG_ROWS_SQL + """
SELECT client_id, count(*)::BIGINT AS n FROM typed
WHERE stage = 'api_client' AND starts_with(message, 'Failed')
GROUP BY client_id ORDER BY n DESC, client_id LIMIT 5
"""

BUSIEST_HOUR_ORACLE_SQL = LOG_ROWS_SQL + """
SELECT hour(ts)::INTEGER AS hour, count(*)::BIGINT AS n FROM typed
GROUP BY 1 ORDER BY n DESC, hour LIMIT 1
"""

TOP_REPOS_ORACLE_SQL = REPO_MENTIONS_SQL + """
SELECT repo, count(*)::BIGINT AS n FROM mentions WHERE repo IS NOT NULL
GROUP BY repo ORDER BY n DESC, repo LIMIT 1
"""

TOP_FAILING_KEYS_ORACLE_SQL = FAILED_KEYS_SQL + """
SELECT access_key, count(*)::BIGINT AS n FROM failed_keys
GROUP BY access_key ORDER BY n DESC, access_key LIMIT 5
"""

STAGE_REPO_ENTROPY_ORACLE_SQL = REPO_MENTIONS_SQL + """, c AS (
  SELECT stage, repo, count(*) AS n FROM mentions WHERE repo IS NOT NULL GROUP BY stage, repo
), t AS (SELECT stage, sum(n) AS total, count(*) AS d FROM c GROUP BY stage)
SELECT c.stage, t.total::BIGINT AS n, t.d::BIGINT AS n_distinct,
       -sum((c.n / t.total) * log2(c.n / t.total)) AS entropy_bits
FROM c JOIN t USING (stage) GROUP BY c.stage, t.total, t.d
"""

REPO_FIRST_LAST_SEEN_ORACLE_SQL = REPO_MENTIONS_SQL + """
SELECT repo, min(ts) AS first_seen, max(ts) AS last_seen, count(*)::BIGINT AS n
FROM mentions WHERE repo IS NOT NULL GROUP BY repo
"""

CLIENT_KEY_ROTATION_ORACLE_SQL = LOG_ROWS_SQL + """
SELECT client_id, regexp_extract(message, 'Access: ([^,]*)', 1) AS access_key, count(*)::BIGINT AS n,
       min(ts) AS first_failed, max(ts) AS last_failed
FROM typed WHERE starts_with(message, 'Failed') AND contains(message, 'Access: ')
GROUP BY 1, 2
"""

STAGE_LATENCY_PROFILE_ORACLE_SQL = LOG_ROWS_SQL + r""", timed AS (
  SELECT stage, hour(ts)::INTEGER AS hour,
         TRY_CAST(regexp_extract(message, 'Total: ([0-9]+) ms', 1) AS BIGINT) AS ms
  FROM typed
)
SELECT stage, hour, count(*)::BIGINT AS n, avg(ms) AS mean_ms, max(ms) AS max_ms
FROM timed WHERE ms IS NOT NULL GROUP BY stage, hour
"""

FAILING_CLIENT_HISTORY_SQL = LOG_ROWS_SQL + """, failing AS (
  SELECT client_id, row_number() OVER (ORDER BY count(*) DESC, client_id) AS failing_rank
  FROM typed WHERE stage = 'api_client' AND starts_with(message, 'Failed') GROUP BY client_id
)
SELECT failing_rank, line_id, level, ts, client_id, stage, message FROM typed JOIN failing USING (client_id) WHERE failing_rank <= 5
"""
