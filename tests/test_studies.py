"""Summaries over real tables checked against brute-force counts, and the
study tables checked against their exact parts."""

import collections
import math
import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import frequency as fq
from quarry.operators import logs as ops
from quarry.plans import crawler, sketch_study
from quarry.sources import logs as src


def test_token_heavy_hitters_bounds(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    counts = collections.Counter()
    for r in docs.select("text").collect():
        if r.text is not None:
            counts.update(t for t in r.text.split(" ") if t != "")
    n = sum(counts.values())
    got = {r.token: r.estimate for r in sketch_study.token_heavy_hitters_job(spark, sf0001).collect()}
    assert len(got) <= 100
    for tok, e in got.items():
        assert 1 <= e and 0 <= counts[tok] - e <= n / 101
    for tok, c in counts.items():
        if c > n / 101:
            assert tok in got


def _mentions(spark, folder):
    logs = src.log_ingest(spark.read.parquet(os.path.join(folder, "crawl_log.parquet")))
    return collections.Counter(r.repo for r in ops.repo_mentions(logs).collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_repo_mention_summaries(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables under the test data folder")
    f = _mentions(spark, folder)
    n = sum(f.values())
    ss = {r.repo: r.estimate for r in sketch_study.repo_mention_heavy_hitters_job(spark, folder).collect()}
    assert len(ss) <= 100
    for repo, e in ss.items():
        assert f[repo] <= e <= f[repo] + n / 100
    for repo, c in f.items():
        if c > n / 100:
            assert repo in ss
    cm = sketch_study.repo_mention_count_min_job(spark, folder).collect()
    assert {r.repo: r.n for r in cm} == dict(f)
    assert all(r.estimate >= r.n for r in cm)
    over = sum(r.estimate - r.n > 2.72 * n / 100 for r in cm)
    assert over <= 0.001 * len(cm) + 1


def test_study_tables_agree_with_exact_parts(spark, sf0001):
    study = {r.stream_id: r for r in sketch_study.sketch_accuracy_study_job(spark, sf0001).collect()}
    items = fq.stream_items(spark.read.parquet(os.path.join(sf0001, "freq_stream.parquet")))
    ent = {r.stream_id: r for r in fq.item_entropy(items).collect()}
    assert set(study) == set(ent)
    for sid, r in study.items():
        assert r.n == ent[sid].n and r.n_distinct == ent[sid].n_distinct
        assert r.entropy_bits == pytest.approx(ent[sid].entropy_bits, abs=1e-9)
        assert 0 <= r.mg_mae <= r.n / 101
        assert 0 <= r.ss_mae <= r.n / 100
        assert r.cm_mae >= 0
        assert r.family is not None
    errors = sketch_study.sketch_errors_job(spark, sf0001)
    assert errors.filter((F.col("algorithm") == "count_min") & (F.col("error") > 0)).count() == 0
    assert errors.filter((F.col("algorithm") == "misra_gries") & (F.col("error") < 0)).count() == 0


def test_event_study_per_event_type(spark, sf0001):
    rows = sketch_study.event_sketch_error_vs_entropy_job(spark, sf0001).collect()
    events = spark.read.parquet(os.path.join(sf0001, "events.parquet")).filter(
        F.col("value").isNotNull() & F.col("event_type").isNotNull()).collect()
    per_type = collections.defaultdict(collections.Counter)
    for e in events:
        per_type[e.event_type][int(e.value)] += 1
    assert {(r.event_type, r.algorithm) for r in rows} == {
        (t, a) for t in per_type for a in ("misra_gries", "space_saving", "count_min")}
    for r in rows:
        c = per_type[r.event_type]
        n = sum(c.values())
        h = -sum(v / n * math.log2(v / n) for v in c.values())
        assert r.entropy_bits == pytest.approx(h, abs=1e-9)


def test_report_rows_shape(spark, sf0001):
    report = crawler.log_activity_report_job(spark, sf0001).collect()
    kinds = collections.Counter(r.report for r in report)
    assert kinds["parsed_rows"] == 1 and kinds["top_clients"] <= 5 and kinds["busiest_hour"] == 1
    assert all(r.key is None for r in report if r.report in ("parsed_rows", "warn_rows", "api_client_repos"))


def test_error_study_on_chosen_algorithms(spark, sf0001):
    items = sketch_study.freq_items(spark, sf0001)
    rows = sketch_study.error_vs_entropy(items, algorithms=["count_min"]).collect()
    assert {r.algorithm for r in rows} == {"count_min"}
    with pytest.raises(ValueError):
        sketch_study.sketch_errors(items, algorithms=["lossy_counting"])


@pytest.mark.parametrize("rank_by", ["item", "frequency"])
def test_decile_errors_equal_a_plain_count(spark, rank_by):
    """The written errors, averaged in plain Python over the tenth chosen there."""
    values = {1: [v * v % 97 - 5 for v in range(3000)], 2: [v % 7 for v in range(50)], 3: [4]}
    items = spark.createDataFrame([(s, i, v) for s, vs in values.items() for i, v in enumerate(vs)],
                                  "stream_id int, seq long, item long")
    algorithms = ("misra_gries", "space_saving", "count_min")
    errors = {(r.stream_id, r.algorithm, r.item): r for r in sketch_study.sketch_errors(items, k=100).collect()}
    counts = {s: collections.Counter(vs) for s, vs in values.items()}
    assert {k: r.n_item for k, r in errors.items()} == {(s, a, v): n for s, c in counts.items() for v, n in c.items() for a in algorithms}
    assert all(r.error == r.n_item - r.estimate for r in errors.values())
    got = {(r.stream_id, r.algorithm): (r.n_items, r.mae) for r in
           sketch_study.sketch_decile_error(sketch_study.counted_once(items), items, rank_by=rank_by).collect()}
    want = {}
    for s, c in counts.items():
        ranked = sorted(c, key=(lambda v: v) if rank_by == "item" else (lambda v: (-c[v], v)))
        chosen = ranked[:math.ceil(len(c) / 10)]
        for a in algorithms:
            want[s, a] = (len(chosen), pytest.approx(sum(abs(errors[s, a, v].error) for v in chosen) / len(chosen)))
    assert got == want
