"""Joining crawler log rows to the repository catalog on bare name.

The join is inner, many-to-many and case-sensitive.  Counting operators never
materialise the pairs: each side is aggregated per name first (partial
aggregation absorbs hot names), the per-name counts are joined, and the pair
count is the product.  That keeps the shuffle at one row per name per task
however skewed the names are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.logs import LOG_ROWS_SQL, REPO_JOIN_KEYS_SQL, repo_join_keys


def catalog_join(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every (log row, catalog row) pair with equal bare name.

    Columns ``name, source_file, line_no, id, line_id, client_id, message``.
    Spark broadcasts the catalog side when its bytes are under its threshold; the
    log side is not shuffled then.
    """
    keys = repo_join_keys(logs).select("name", "line_id", "client_id", "message")
    cat = catalog.select("name", "source_file", "line_no", "id")
    return (keys.join(cat, "name")
            .select("name", "source_file", "line_no", "id", "line_id", "client_id", "message"))


def _name_pair_counts(log_keys: DataFrame, catalog: DataFrame) -> DataFrame:
    left = log_keys.groupBy("name").agg(F.count(F.lit(1)).alias("n_log"))
    right = catalog.groupBy("name").agg(F.count(F.lit(1)).alias("n_catalog"))
    return left.join(right, "name").select("name", (F.col("n_log") * F.col("n_catalog")).alias("n"))


def catalog_pairs_per_name(logs: DataFrame, catalog: DataFrame, failed_only: bool = False) -> DataFrame:
    """``name, n``: joined pairs per name, optionally only failed log rows."""
    keys = repo_join_keys(logs)
    if failed_only:
        keys = keys.filter(F.col("message").startswith("Failed"))
    return _name_pair_counts(keys.select("name"), catalog.select("name"))


def catalog_match_count(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row, ``n``: the number of (log row, catalog row) pairs."""
    return (catalog_pairs_per_name(logs, catalog)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n")))


def top_failing_catalog_repos(logs: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Catalog names with the most joined failed requests: ``name, n``."""
    return (catalog_pairs_per_name(logs, catalog, failed_only=True)
            .orderBy(F.desc("n"), F.asc("name")).limit(k))


# DuckDB statement that parses repo_catalog exactly like catalog_ingest.
CATALOG_INGEST_SQL = r"""
WITH cf AS (
  SELECT source_file, line_no, string_split(line, ',') AS f FROM repo_catalog
), cat_typed AS (
  SELECT source_file, line_no,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS id,
    f[2] AS url,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS owner_id,
    f[4] AS name, f[5] AS language,
    CASE WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(f[6] AS TIMESTAMP) END AS created_at,
    f[7] AS forked_from,
    CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS deleted,
    CASE WHEN regexp_full_match(f[9], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(f[9] AS TIMESTAMP) END AS updated_at
  FROM cf
  WHERE len(f) = 9 AND list_bool_and(list_transform(f, lambda x: x <> ''))
), catalog AS (
  SELECT * FROM cat_typed
  WHERE id IS NOT NULL AND owner_id IS NOT NULL AND created_at IS NOT NULL
    AND deleted IS NOT NULL AND updated_at IS NOT NULL
)
"""

CATALOG_INGEST_ORACLE_SQL = CATALOG_INGEST_SQL + """
SELECT source_file, line_no, id, url, owner_id, name, language, created_at, forked_from, deleted, updated_at
FROM catalog
"""

# Both parsers in one statement, for the join oracles.
_JOIN_SQL = REPO_JOIN_KEYS_SQL + "," + CATALOG_INGEST_SQL.strip()[len("WITH"):]

CATALOG_JOIN_ORACLE_SQL = _JOIN_SQL + """
SELECT k.name, c.source_file, c.line_no, c.id, k.line_id, k.client_id, k.message
FROM join_keys k JOIN catalog c ON k.name = c.name WHERE k.name <> ''
"""

CATALOG_MATCH_COUNT_ORACLE_SQL = _JOIN_SQL + """
SELECT count(*)::BIGINT AS n FROM join_keys k JOIN catalog c ON k.name = c.name WHERE k.name <> ''
"""

CATALOG_PAIRS_PER_NAME_ORACLE_SQL = _JOIN_SQL + """
SELECT k.name, count(*)::BIGINT AS n FROM join_keys k JOIN catalog c ON k.name = c.name
WHERE k.name <> '' GROUP BY k.name
"""

TOP_FAILING_CATALOG_REPOS_ORACLE_SQL = _JOIN_SQL + """
SELECT k.name, count(*)::BIGINT AS n FROM join_keys k JOIN catalog c ON k.name = c.name
WHERE k.name <> '' AND starts_with(k.message, 'Failed')
GROUP BY k.name ORDER BY n DESC, k.name LIMIT 5
"""

RECORD_COUNTS_ORACLE_SQL = LOG_ROWS_SQL + "," + CATALOG_INGEST_SQL.strip()[len("WITH"):] + """
SELECT 'logs' AS dataset, (SELECT count(*) FROM typed)::BIGINT AS n
UNION ALL SELECT 'catalog', (SELECT count(*) FROM catalog)::BIGINT
"""
