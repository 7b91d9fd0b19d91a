"""Streaming jobs: input arrives as several files in two waves with a stop
and restart in between; the final results equal the batch results."""

import collections
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.operators import frequency as fq
from quarry.operators import logs as ops
from quarry.plans import crawler
from quarry.sources import logs as src
from quarry.streaming import items as item_streams
from quarry.streaming import logs as log_streams


@pytest.fixture(scope="module")
def waves(spark, sf0001):
    """Two waves of input files for crawl_log and freq_stream."""
    root = tempfile.mkdtemp(prefix="quarry-stream-test-")
    out = {}
    for table, key in (("crawl_log", "line_id"), ("freq_stream", "seq")):
        df = spark.read.parquet(os.path.join(sf0001, f"{table}.parquet"))
        cut = df.agg(F.percentile_approx(key, 0.5)).first()[0]
        folder = os.path.join(root, table)
        df.filter(F.col(key) <= cut).repartition(3).write.parquet(folder)
        out[table] = (folder, df.filter(F.col(key) > cut), df)
    return root, out


def _second_wave(spark, folder, rest):
    rest.repartition(2).write.mode("append").parquet(folder)


def test_log_streams_survive_restart(spark, waves):
    root, tables = waves
    folder, rest, whole = tables["crawl_log"]
    out_ingest = os.path.join(root, "out_ingest")
    out_report = os.path.join(root, "out_report")
    out_top = os.path.join(root, "out_top")
    first = log_streams.run_log_ingest_stream(spark, folder, out_ingest, max_files_per_trigger=1).count()
    log_streams.run_log_activity_report_stream(spark, folder, out_report, max_files_per_trigger=1)
    log_streams.run_top_failing_clients_stream(spark, folder, out_top, max_files_per_trigger=1)
    _second_wave(spark, folder, rest)
    typed = log_streams.run_log_ingest_stream(spark, folder, out_ingest, max_files_per_trigger=1)
    report = log_streams.run_log_activity_report_stream(spark, folder, out_report, max_files_per_trigger=1)
    top = log_streams.run_top_failing_clients_stream(spark, folder, out_top, max_files_per_trigger=1)

    batch_typed = src.log_ingest(whole)
    assert first < typed.count() == batch_typed.count()
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, batch_typed.collect()))
    quarantine = src.read_log_quarantine(spark, f"{out_ingest}/table")
    assert quarantine.count() == whole.count() - batch_typed.count()

    want_report = crawler.report_from_counts(crawler.activity_counts(batch_typed))
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, want_report.collect()))
    want_top = ops.top_failing_clients(batch_typed)
    assert [tuple(r) for r in top.orderBy(F.desc("n"), "client_id").collect()] == \
        [tuple(r) for r in want_top.collect()]


def test_item_streams_survive_restart(spark, waves):
    root, tables = waves
    folder, rest, whole = tables["freq_stream"]
    out_counts = os.path.join(root, "out_counts")
    out_mg = os.path.join(root, "out_mg")
    out_ss = os.path.join(root, "out_ss")
    k = 10

    def run():
        items = item_streams.item_stream(spark, folder, max_files_per_trigger=1)
        c = item_streams.run_item_counts_stream(items, out_counts)
        items = item_streams.item_stream(spark, folder, max_files_per_trigger=1)
        mg = item_streams.run_summary_stream(items, "mg", out_mg, k=k)
        items = item_streams.item_stream(spark, folder, max_files_per_trigger=1)
        ss = item_streams.run_summary_stream(items, "ss", out_ss, k=k)
        return c, mg, ss

    run()
    _second_wave(spark, folder, rest)
    counts, mg, ss = run()

    exact = fq.item_counts(fq.stream_items(whole), ["stream_id"])
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, exact.collect()))
    truth = collections.defaultdict(dict)
    for r in exact.collect():
        truth[r.stream_id][r.item] = r.n
    got_mg = collections.defaultdict(dict)
    for r in mg.collect():
        got_mg[r.stream_id][r.item] = r.estimate
    got_ss = collections.defaultdict(dict)
    for r in ss.collect():
        got_ss[r.stream_id][r.item] = r.estimate
    for sid, f in truth.items():
        n = sum(f.values())
        assert len(got_mg[sid]) <= k and len(got_ss[sid]) <= k
        for x, c in f.items():
            assert 0 <= c - got_mg[sid].get(x, 0) <= n / (k + 1)
            if c > n / k:
                assert x in got_ss[sid]
        for x, e in got_ss[sid].items():
            assert f[x] <= e <= f[x] + n / k
