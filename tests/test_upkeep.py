"""Catalog upkeep, message reports and estimates on small made-up rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.families import family_roots
from quarry.operators.ranking import greatest_before
from quarry.plans import messages, regression_study, upkeep
from quarry.sources import numeric

DAY = dt.datetime(2020, 1, 1)
LOGS = "line_id long, level string, ts timestamp_ntz, client_id int, stage string, message string"


def fetched(spark, urls):
    """Made-up log rows of successful requests, one a second."""
    return spark.createDataFrame([(k, "INFO", DAY + dt.timedelta(seconds=k), 1, "api_client", f"Successful request. URL: https://api.github.com/{u}, ok")
                                  for k, u in enumerate(urls)], LOGS)


def root_by_walking(parents, node):
    path = []
    while node not in path:
        path.append(node)
        if parents.get(node) is None:
            return node
        node = parents[node]
    return min(path[path.index(node):])


def test_families_of_long_chains_circles_and_unknown_parents(spark):
    parents = {k: k - 1 for k in range(101, 150)} | {100: None}        # a chain of 50
    parents |= {200: 202, 201: 200, 202: 201, 3: 200, 2: 3}            # ways into a circle, with smaller ids
    parents |= {300: 999, 301: 300, 400: 400, 401: 400, 500: None}     # an unknown parent, an own parent, a single
    rng = np.random.default_rng(1)
    parents |= {int(k): int(rng.integers(1000, 1200)) for k in range(1000, 1200)}
    got = family_roots(spark.createDataFrame(list(parents.items()), "id int, parent int")).collect()
    assert {r.id: r.root_id for r in got} == {k: root_by_walking(parents, k) for k in parents}
    assert len(got) == len(parents)
    assert family_roots(spark.createDataFrame([], "id int, parent int")).count() == 0


def test_greatest_before_looks_back_over_blocks(spark):
    rng = np.random.default_rng(2)
    rows = [(int(g), int(at), int(v) if v % 3 else None) for g, at, v in
            zip(rng.integers(0, 2, 300), rng.permutation(5000), rng.integers(0, 900, 300))]
    df = spark.createDataFrame(rows, "g int, at long, v long")
    for r in greatest_before(df, ["g"], "at", F.col("v"), "top", bits=5).collect():
        assert r.top == max((v for g, at, v in rows if g == r.g and at < r.at and v is not None), default=None)


def test_gaps_of_listings(spark):
    urls = ["a?page=3", "a?page=3", "a?page=6", "b", "b?page=2", "c?per_page=9&page=2", "c?page=4&per_page=9&page=7",
            "d?page=x", "d?page=0", "d?page=99999999999", "e?", "e?page=0003", "f?page="]
    got = {tuple(r) for r in upkeep.listing_gaps(fetched(spark, urls)).collect()}
    assert got == {("a", 1, 2), ("a", 4, 5), ("c?per_page=9", 1, 1), ("c?per_page=9", 3, 3), ("e", 2, 2)}


def test_a_word_is_fixed_from_exactly_one_in_a_hundred_rows(spark):
    rows = [(k, "INFO", DAY, 1, "s", "rare" if k < 7 else f"w{k} tail") for k in range(700)]
    got = {r.pattern: r.n for r in messages.message_patterns(spark.createDataFrame(rows, LOGS)).collect()}
    assert got == {"rare": 7, "* tail": 693}


def test_traces_end_at_files_and_keep_repeated_lines(spark):
    good = "INFO, 2020-01-01T00:00:00+00:00, ghtorrent-1 -- a.rb: hello"
    lines = [(0, "\tstart", "f"), (1, good, "f"), (2, "\tx", "f"), (3, good, "g"), (90_000, "\tx", "f"), (90_001, "bad", "f"), (90_002, "\ty", "f")]
    got = {r.first_line_id: (r.n_lines, r.trace, r.entry_line_id) for r in
           messages.error_traces(spark.createDataFrame(lines, "line_id long, line string, source_file string")).collect()}
    assert got == {0: (1, "\tstart", None), 2: (2, "\tx\n\tx", 1), 90_002: (1, "\ty", None)}


def test_missing_y_is_estimated_in_its_own_units(spark):
    lines = ["a 0 10", "a 10 30", "a 5", "a 20 NA", "a x 1", "a 5 nan z", "", None]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    line = spark.createDataFrame([(1.0, 0.0)], "a double, b double")
    got = regression_study.estimate_missing_y(numeric.rows_without_y(df), numeric.numeric_ingest(df), line).collect()
    assert sorted(map(tuple, got)) == [(2, 5.0, 20.0), (3, 20.0, 50.0), (5, 5.0, 20.0)]


def test_estimates_come_close_to_least_squares(spark, sf001):
    got = np.array([(r.x, r.y_estimate) for r in regression_study.missing_y_estimates_job(spark, sf001).collect()])
    known = numeric.numeric_ingest(spark.read.parquet(f"{sf001}/regression_lines.parquet")).toPandas()
    train, test = known[known.row_id % 10 > 2], known[known.row_id % 10 <= 2]
    slope, start = np.polyfit(got[:, 0], got[:, 1], 1)
    assert got[:, 1] == pytest.approx(slope * got[:, 0] + start)
    best = np.polyfit(train.x, train.y, 1)
    error = lambda a, b: ((test.y - a * test.x - b) ** 2).mean()
    assert error(slope, start) <= 1.05 * error(*best)
