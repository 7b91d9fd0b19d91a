"""Log and catalog parsing, repository extraction, joins and the index."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators import catalog as cat_ops
from quarry.operators import index as idx
from quarry.operators import logs as ops
from quarry.sources import logs as src

# A made-up log line in the crawler's grammar.
GOOD = "WARN, 2024-01-02T10:00:05+00:00, ghtorrent-22 -- api_client.rb: Failed request."


def _lines(spark, lines):
    return spark.createDataFrame([(i, "f.log", line) for i, line in enumerate(lines)],
                                 "line_id long, source_file string, line string")


def test_log_grammar(spark):
    lines = [GOOD, GOOD.replace("+00:00", "+01:00"), " " + GOOD, GOOD.replace("ghtorrent-22", "ghtorrent-x"),
             GOOD.replace("2024-01-02", "2024-02-30"), GOOD.replace("10:00:05", "10:00"), "",
             GOOD.replace("WARN, ", "WARN,  "), "warn, 2024-01-02T10:00:05+00:00, ghtorrent-7 -- retriever.rb: ",
             None]
    rows = src.log_ingest(_lines(spark, lines)).collect()
    got = {r.line_id: tuple(r)[1:] for r in rows}
    assert got == {
        0: ("WARN", dt.datetime(2024, 1, 2, 10, 0, 5), 22, "api_client", "Failed request."),
        8: ("warn", dt.datetime(2024, 1, 2, 10, 0, 5), 7, "retriever", ""),
    }
    rejected = {r.line_id: r.reason for r in src.log_rejects(_lines(spark, lines)).collect()}
    assert set(rejected) == set(range(10)) - {0, 8}
    assert rejected[3] == "client_id" and rejected[4] == "timestamp"


def test_repo_rules(spark):
    u = "Successful request. URL: https://api.github.com"
    messages = [f"{u}/repos/ann/tool/commits?page=2", f"{u}/repos/ann/tool?page=2", f"{u}/repos/ann/tool, Remaining: 4",
                f"{u}/repos/ann/MyRepo?page=2", f"{u}/repos/ann/", f"{u}/users/ann/repos?page=1",
                "Repo ann/tool exists", "Repo tool exists", "Missing Repo", "ann/tool Repository moved"]
    logs = spark.createDataFrame([(i, "INFO", None, 1, "api_client", m) for i, m in enumerate(messages)],
                                 "line_id long, level string, ts timestamp_ntz, client_id int, stage string, "
                                 "message string")
    repo = {r.line_id: r.repo for r in ops.repo_mentions(logs).collect()}
    assert repo == {0: "ann/tool", 1: "ann/tool", 2: "ann/tool, Remaining: 4", 6: "ann/tool", 9: "ann/tool"}
    name = {r.line_id: r.name for r in ops.repo_join_keys(logs).collect()}
    assert name == {0: "tool", 1: "tool", 2: "tool, Remaining: 4", 3: "MyRepo", 4: "ann", 5: "repos"}


def test_access_keys_and_filter(spark):
    # Access keys below are made up for the test.
    msgs = ["Failed request. URL: x, Access: key1, IP: 1", "Failed request. Access: ", "failed. Access: k",
            " Failed. Access: k", "Failed request. Access: a b"]
    logs = spark.createDataFrame([(i, "WARN", None, 3, "api_client", m) for i, m in enumerate(msgs)],
                                 "line_id long, level string, ts timestamp_ntz, client_id int, stage string, "
                                 "message string")
    keys = {r.line_id: r.access_key for r in ops.failed_access_keys(logs).collect()}
    assert keys == {0: "key1", 1: "", 4: "a b"}
    assert ops.log_filter(logs, stage="api_client", prefix="Failed").count() == 3
    assert ops.log_filter(logs, contains_any=["key1", "a b"]).count() == 2
    assert ops.log_filter(logs, level="WARN", client_id=4).count() == 0


def test_catalog_rules_and_join_multiplicity(spark):
    header = "id,url,owner_id,name,language,created_at,forked_from,deleted,updated_at"
    good = "1,https://x/repos/a/tool,5,tool,Go,2015-01-01 00:00:00,\\N,0,2016-01-01 00:00:00"
    lines = [header, good, good, good.replace("1,https", "2,https").replace(",tool,", ",Tool,"),
             good.replace(",Go,", ",,"), good.replace("2015-01-01", "2015-13-01"), good.replace("5,tool", "N/A,tool"),
             good.replace(",tool,", ', "to,ol",'), good.replace(" 00:00:00,\\N", ",\\N"), good.replace(",tool,", ", tool,")]
    df = spark.createDataFrame([("c.csv", i + 1, line) for i, line in enumerate(lines)],
                               "source_file string, line_no long, line string")
    catalog = src.catalog_ingest(df)
    names = sorted(r.name for r in catalog.collect())
    assert names == [" tool", "Tool", "tool", "tool"]
    u = "Failed request. URL: https://api.github.com/repos/ann"
    logs = spark.createDataFrame([(i, "INFO", None, 1, "api_client", f"{u}/tool/x") for i in range(3)],
                                 "line_id long, level string, ts timestamp_ntz, client_id int, stage string, "
                                 "message string")
    assert cat_ops.catalog_join(logs, catalog).count() == 6
    assert cat_ops.catalog_match_count(logs, catalog).first().n == 6
    assert [tuple(r) for r in cat_ops.top_failing_catalog_repos(logs, catalog).collect()] == [("tool", 6)]


def test_index_equals_scan(spark, tmp_path):
    logs = spark.createDataFrame(
        [(1, "INFO", None, 22, "retriever", "Repo ann/tool exists"), (2, "INFO", None, 22, "retriever", "Repo tool exists"),
         (3, "INFO", None, 22, "retriever", "Repo ann/tool exists"), (4, "INFO", None, 5, "retriever", "Repo b/c x")],
        "line_id long, level string, ts timestamp_ntz, client_id int, stage string, message string")
    idx.index_build(logs, "client_id", str(tmp_path / "ix"))
    postings = idx.read_index(spark, str(tmp_path / "ix"))
    assert idx.index_lookup(postings, 22).count() == 3
    assert idx.index_lookup(postings, 99).count() == 0
    assert idx.index_distinct_repos(postings, 22).first().n == 1
    assert ops.client_distinct_repos(logs, 22).first().n == 1


def test_unknown_index_field_is_refused_before_reading():
    import pytest
    with pytest.raises(ValueError):
        idx.check_index_field("message")


def test_top_k_ties_break_by_key(spark):
    df = spark.createDataFrame([(c,) for c in [3, 3, 1, 1, 2, 2, 9]], "client_id int")
    assert [tuple(r) for r in ops.top_k(df, "client_id", 2).collect()] == [(1, 2), (2, 2)]
    assert ops.top_k(df.filter(F.lit(False)), "client_id", 5).count() == 0


def test_empty_log_gives_zero_counts(spark):
    from quarry.plans import crawler
    empty = spark.createDataFrame([], "line_id long, source_file string, line string")
    rows = crawler.report_from_counts(crawler.activity_counts(src.log_ingest(empty))).collect()
    assert sorted(tuple(r) for r in rows) == [("api_client_repos", 1, None, 0), ("parsed_rows", 1, None, 0),
                                              ("warn_rows", 1, None, 0)]


def test_message_patterns_give_no_task_a_whole_stage(spark):
    from quarry.plans.messages import message_patterns
    logs = spark.range(200).selectExpr("'api_client' AS stage", "concat('User ', id, ' exists') AS message", "timestamp_ntz'2017-03-01' AS ts")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = message_patterns(logs)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert [(r.pattern, r.n) for r in found.collect()] == [("User * exists", 200)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
