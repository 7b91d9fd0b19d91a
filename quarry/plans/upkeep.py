"""Reports that keep the crawl's own data in order: the catalog brought up to
date, the crawl's load per fork family, listings fetched only in part, and API
requests that only repeated an earlier fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import with_computed
from quarry.operators.catalog import CATALOG_INGEST_SQL
from quarry.operators.families import family_roots
from quarry.operators.ranking import greatest_before
from quarry.plans.crawler import parsed_logs
from quarry.plans.requests import REQUESTS_SQL, full_name, requests, url_parts
from quarry.session import read_table, run_dir, spread
from quarry.sources import logs as src

GONE = r"(?s)^.*?Status code: ([0-9]*)"


def catalog_refresh(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """One current row per catalog id, its ``deleted`` flag corrected by what the
    crawler last found: the catalog fields and ``checked_ts``.

    The row with the latest ``updated_at`` counts.  A successful request shows that a
    repository is there, a failure with status 404 that it is gone; the last such check
    decides if it is later than the row, and ``checked_ts`` is null otherwise.
    """
    kept = ["url", "owner_id", "name", "language", "created_at", "forked_from", "deleted"]
    current = (catalog.groupBy("id").agg(F.max(F.struct("updated_at", "source_file", "line_no", *kept)).alias("row"))
               .select("id", *(F.col(f"row.{c}").alias(c) for c in [*kept, "updated_at"])))
    gone = F.regexp_extract("message", GONE, 1) == "404"
    checks = (with_computed(requests(logs).filter(~F.col("failed") | gone), repo=full_name(url_parts(F.col("message"))))
              .filter("repo is not null").groupBy("repo")
              .agg(F.max(F.struct("ts", "line_id", F.col("failed").cast("int").alias("gone"))).alias("check")))
    named = with_computed(current, repo=full_name(url_parts(F.col("url"))))
    later = F.col("check.ts") > F.col("updated_at")
    return named.join(checks, "repo", "left").select(
        "id", "url", "owner_id", "name", "language", "created_at", "forked_from",
        F.when(later, F.col("check.gone")).otherwise(F.col("deleted")).alias("deleted"), "updated_at",
        F.when(later, F.col("check.ts")).alias("checked_ts"))


def write_refreshed_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """The refreshed catalog as a written table, beside the parsed catalog and its
    quarantine."""
    base = run_dir(spark, "catalog_refresh")
    src.write_catalog_table(read_table(spark, tables, "repo_catalog"), f"{base}/parsed")
    fresh = catalog_refresh(parsed_logs(spark, tables), src.read_catalog_table(spark, f"{base}/parsed"))
    fresh.write.parquet(f"{base}/catalog")
    return spark.read.schema(fresh.schema).parquet(f"{base}/catalog")


def fork_family_load(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """``root_id, root_name, n_repos, n_requests, n_failed`` of every fork family.

    ``catalog`` has one row per id.  A request counts once per family, even if
    several of its repositories share the name.
    """
    repos = with_computed(catalog, repo=full_name(url_parts(F.col("url")))).select(
        "id", "repo", src.strict_int(F.col("forked_from")).alias("parent"))
    members = repos.join(family_roots(repos.select("id", "parent")), "id")
    families = members.groupBy("root_id").agg(F.count("*").alias("n_repos"),
                                              F.max(F.when(F.col("id") == F.col("root_id"), F.col("repo"))).alias("root_name"))
    seen = (with_computed(requests(logs), repo=full_name(url_parts(F.col("message")))).groupBy("repo")
            .agg(F.count("*").alias("n"), F.count_if("failed").alias("failed")))
    load = (members.select("root_id", "repo").distinct().join(seen, "repo").groupBy("root_id")
            .agg(F.sum("n").alias("n_requests"), F.sum("failed").alias("n_failed")))
    return families.join(load, "root_id", "left").select(
        "root_id", "root_name", "n_repos", F.coalesce("n_requests", F.lit(0)).alias("n_requests"),
        F.coalesce("n_failed", F.lit(0)).alias("n_failed"))


def fetched_urls(logs: DataFrame) -> DataFrame:
    """``client_id, ts, line_id, url`` of successful API requests: the text after the
    first ``github.com/``, up to a comma or a blank."""
    found = requests(logs).filter(~F.col("failed") & F.col("message").contains("github.com/"))
    return found.select("client_id", "ts", "line_id", F.regexp_extract("message", "github\\.com/([^, ]*)", 1).alias("url"))


def listing_gaps(logs: DataFrame) -> DataFrame:
    """``listing, first_page, last_page``: runs of pages that were never fetched, below
    the highest fetched page of their listing.

    A listing is a url without its ``page`` parameter; a url without one is page 1.
    """
    paged = lambda p: p.startswith("page=")
    split = with_computed(fetched_urls(logs), url_parts=F.split("url", r"\?", 2))
    given = with_computed(split.select(F.col("url_parts")[0].alias("path"),
                                       F.split(F.coalesce(F.try_element_at("url_parts", F.lit(2)), F.lit("")), "&", -1).alias("given")),
                          rest=F.array_join(F.filter("given", lambda p: ~paged(p)), "&"),
                          number=F.coalesce(F.substring(F.try_element_at(F.filter("given", paged), F.lit(1)), 6, 1 << 30), F.lit("1")))
    listing = F.when(F.col("rest") != "", F.concat_ws("?", "path", "rest")).otherwise(F.col("path"))
    pages = (given.select(listing.alias("listing"), F.when(F.col("number").rlike(r"^[0-9]+\z"), F.col("number").try_cast("int")).alias("page"))
             .filter("page >= 1").distinct())
    last = F.coalesce(F.col("before"), F.lit(0))
    return (greatest_before(pages, ["listing"], "page", F.col("page"), "before").filter(F.col("page") > last + 1)
            .select("listing", (last + 1).alias("first_page"), (F.col("page") - 1).alias("last_page")))


def repeated_fetches(crawl_log: DataFrame) -> DataFrame:
    """``client_id, n_requests, n_repeat_own, n_repeat_other`` of successful API
    requests: how many repeated a fetch of the same client, or only of others.

    Lines with equal text are one request that was logged twice.  Every client's first
    request for a url is new or a repeat of others; so counts per url and each url's
    first client are enough, and no url's requests are ever sorted.
    """
    once = (crawl_log.filter(F.col("line").contains("Successful") & F.col("line").contains("github.com/"))
            .groupBy("line").agg(F.min("line_id").alias("line_id")))
    fetched = fetched_urls(src.log_ingest(once))
    urls = fetched.groupBy("client_id", "url").agg(F.count("*").alias("n"), F.min(F.struct("ts", "line_id")).alias("first"))
    led = (urls.groupBy("url").agg(F.min(F.struct("first", "client_id")).alias("lead"))
           .groupBy(F.col("lead.client_id").alias("client_id")).agg(F.count("*").alias("n_led")))
    return (urls.groupBy("client_id").agg(F.sum("n").alias("n_requests"), F.count("*").alias("n_urls"))
            .join(led, "client_id", "left")
            .select("client_id", "n_requests", (F.col("n_requests") - F.col("n_urls")).alias("n_repeat_own"),
                    (F.col("n_urls") - F.coalesce("n_led", F.lit(0))).alias("n_repeat_other")))


def catalog_refresh_job(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine rejected catalog lines, write the refreshed catalog and return it."""
    return write_refreshed_catalog(spark, tables)


def fork_family_load_job(spark: SparkSession, tables: str) -> DataFrame:
    """Repositories, requests and failures of every fork family."""
    return fork_family_load(parsed_logs(spark, tables), write_refreshed_catalog(spark, tables))


def listing_gaps_job(spark: SparkSession, tables: str) -> DataFrame:
    """Page ranges of API listings that were never fetched."""
    return listing_gaps(parsed_logs(spark, tables))


def repeated_fetches_job(spark: SparkSession, tables: str) -> DataFrame:
    """Requests per client that only repeated an earlier fetch."""
    return repeated_fetches(spread(read_table(spark, tables, "crawl_log")))


REFRESHED_SQL = REQUESTS_SQL + "," + CATALOG_INGEST_SQL.strip()[len("WITH"):] + r""", current AS (
  SELECT *, string_split(regexp_extract(url, 'github\.com/repos/([^?, ]*)', 1), '/') AS p FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, source_file DESC, line_no DESC) AS r FROM catalog)
  WHERE r = 1
), checks AS (
  SELECT full_name, max(ts) AS ts, arg_max(failed::INTEGER, (ts, line_id)) AS gone FROM named
  WHERE full_name IS NOT NULL AND (NOT failed OR regexp_extract(message, 'Status code: ([0-9]*)', 1) = '404') GROUP BY 1
), refreshed AS (
  SELECT id, url, owner_id, name, language, created_at, forked_from,
         CASE WHEN ts > updated_at THEN gone ELSE deleted END AS deleted, updated_at,
         CASE WHEN ts > updated_at THEN ts END AS checked_ts,
         CASE WHEN p[1] <> '' AND p[2] <> '' THEN p[1] || '/' || p[2] END AS repo
  FROM current LEFT JOIN checks ON full_name = CASE WHEN p[1] <> '' AND p[2] <> '' THEN p[1] || '/' || p[2] END
)
"""

CATALOG_REFRESH_SQL = REFRESHED_SQL + "SELECT * EXCLUDE (repo) FROM refreshed"

FORK_FAMILY_LOAD_SQL = "WITH RECURSIVE" + REFRESHED_SQL.strip()[len("WITH"):] + """, up AS (
  SELECT id, CASE WHEN regexp_full_match(forked_from, '[+-]?[0-9]+') THEN TRY_CAST(forked_from AS INTEGER) END AS parent
  FROM refreshed
), walk(id, place) AS (
  SELECT id, id FROM refreshed UNION SELECT w.id, parent FROM walk w JOIN up ON w.place = up.id WHERE parent IS NOT NULL
), ends AS (  -- an ancestor without a parent, or the places from which a circle leads back to themselves
  SELECT w.id, w.place, up.parent IS NULL AS top,
         EXISTS (FROM walk b WHERE b.id = up.parent AND b.place = w.place) AS circle
  FROM walk w LEFT JOIN up ON w.place = up.id
), roots AS (SELECT id, min(place) AS root_id FROM ends WHERE top OR circle GROUP BY id),
members AS (SELECT root_id, id, repo FROM roots JOIN refreshed USING (id)),
load AS (
  SELECT root_id, count(*) AS n_requests, count(*) FILTER (WHERE failed) AS n_failed
  FROM (SELECT DISTINCT root_id, repo FROM members) JOIN named ON repo = full_name GROUP BY 1
)
SELECT root_id, max(repo) FILTER (WHERE id = root_id) AS root_name, count(*) AS n_repos,
       coalesce(any_value(n_requests), 0) AS n_requests, coalesce(any_value(n_failed), 0) AS n_failed
FROM members LEFT JOIN load USING (root_id) GROUP BY root_id
"""

FETCHED_SQL = REQUESTS_SQL + r""", fetched AS (
  SELECT *, regexp_extract(message, 'github\.com/([^, ]*)', 1) AS url
  FROM requests WHERE NOT failed AND contains(message, 'github.com/')
)
"""

LISTING_GAPS_SQL = FETCHED_SQL + """, given AS (
  SELECT split_part(url, '?', 1) AS path,
         string_split(CASE WHEN contains(url, '?') THEN substr(url, position('?' IN url) + 1) ELSE '' END, '&') AS params FROM fetched
), asked AS (
  SELECT path, array_to_string(list_filter(params, lambda p: NOT starts_with(p, 'page=')), '&') AS rest,
         coalesce(substr(list_filter(params, lambda p: starts_with(p, 'page='))[1], 6), '1') AS number FROM given
), pages AS (
  SELECT DISTINCT path || CASE WHEN rest = '' THEN '' ELSE '?' || rest END AS listing, TRY_CAST(number AS INTEGER) AS page
  FROM asked WHERE regexp_full_match(number, '[0-9]+') AND TRY_CAST(number AS INTEGER) >= 1
)
SELECT listing, before + 1 AS first_page, page - 1 AS last_page
FROM (SELECT *, lag(page, 1, 0) OVER (PARTITION BY listing ORDER BY page) AS before FROM pages) WHERE page > before + 1
"""

REPEATED_FETCHES_SQL = FETCHED_SQL + """, once AS (
  SELECT f.* FROM fetched f JOIN (SELECT min(line_id) AS line_id FROM crawl_log GROUP BY line) USING (line_id)
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY url, client_id ORDER BY ts, line_id) AS own,
         row_number() OVER (PARTITION BY url ORDER BY ts, line_id) AS nth FROM once
)
SELECT client_id, count(*) AS n_requests, count(*) FILTER (WHERE own > 1) AS n_repeat_own,
       count(*) FILTER (WHERE own = 1 AND nth > 1) AS n_repeat_other
FROM placed GROUP BY client_id
"""
