"""Edges of the raw-line rules.  All lines are made up for the tests."""

import datetime as dt

from quarry.operators import frequency as fq
from quarry.operators import logs as ops
from quarry.plans import crawler
from quarry.sources import logs as src
from quarry.sources.numeric import parse_numeric_lines

LINE = "INFO, 2024-05-06T{}+00:00, ghtorrent-{} -- api_client.rb: {}"


def _logs(spark, lines):
    return spark.createDataFrame([(k, "node", line) for k, line in enumerate(lines)], "line_id long, source_file string, line string")


def test_a_carriage_return_is_no_part_of_a_number_or_stamp(spark):
    lines = spark.createDataFrame([(1, "0 1.5 2.5"), (2, "0 1.5 2.5\r"), (3, "0 1.5\n 2.5")], "line_no long, line string")
    assert {r.line_no: r.reason for r in parse_numeric_lines(lines).collect()} == {1: None, 2: "y", 3: "x"}
    catalog = [f"1,u,2,name,Ruby,2020-01-01 00:00:00,\\N,0,2020-01-01 00:00:00{end}" for end in ("", "\r", "\n")]
    table = spark.createDataFrame([("f", k, line) for k, line in enumerate(catalog)], "source_file string, line_no long, line string")
    assert [r.line_no for r in src.catalog_ingest(table).collect()] == [0]


def test_late_lines_are_measured_from_the_latest_stamp(spark):
    stamps = ["10:00:00", "12:00:00", "10:30:00", "10:31:00", "11:30:00", "13:00:00", "11:00:00"]
    parsed = src.parse_log_lines(_logs(spark, [LINE.format(s, 1, "x") for s in stamps]))
    for piece in (100_000, 2, 1):
        late = {r.line_id: r.latest_ts for r in crawler.late_lines(parsed, piece=piece).collect()}
        noon, one = dt.datetime(2024, 5, 6, 12), dt.datetime(2024, 5, 6, 13)
        assert late == {2: noon, 3: noon, 6: one}


def test_request_times_of_any_length_count(spark):
    logs = src.log_ingest(_logs(spark, [LINE.format("10:00:00", 1, f"done, Total: {n} ms") for n in (5, 12345678901)]))
    row = ops.stage_latency_profile(logs).first()
    assert (row.n, row.max_ms) == (2, 12345678901)


def test_counts_and_top_lists(spark):
    told = ["Successful request. URL: https://api.github.com/repos/o/a/x", "Failed request. URL: https://api.github.com/repos/o/a/y",
            "Repo o/b exists", "other"]
    logs = src.log_ingest(_logs(spark, [LINE.format("10:00:00", k % 2, m) for k, m in enumerate(told)]
                                + [LINE.format("11:00:00", 7, "x").replace("INFO", "WARN")]))
    assert ops.level_count(logs).first()[0] == 1
    assert {r.repo: r.n for r in ops.repo_activity(logs).collect()} == {"o/a": 2, "o/b": 1}
    assert ops.stage_distinct_repos(logs).first()[0] == 2
    assert [tuple(r) for r in ops.top_clients(logs).collect()] == [(0, 2), (1, 2), (7, 1)]
    assert ops.top_repos(logs).first()[0] == "o/a"


def test_entropy_of_known_distributions(spark):
    items = spark.createDataFrame([(1, v) for v in (1, 1, 2, 3)] + [(2, 5)] * 7, "stream_id int, item long")
    assert {r.stream_id: tuple(r)[1:] for r in fq.item_entropy(items).collect()} == {1: (4, 3, 1.5), 2: (7, 1, 0.0)}
