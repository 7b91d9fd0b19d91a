"""Every streaming job on tables of several part files: stopped, given more
files, started again, and equal to the batch result."""

import collections
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.operators import frequency as fq
from quarry.plans import crawler, sketch_study, streams
from quarry.plans.requests import RECRAWL_LIST_SQL
from quarry.streaming import logs as log_streams
from quarry.streaming import recrawl


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def results(spark, sf0001, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    tables, halves = str(root / "in"), {}
    for table, key in (("crawl_log", "line_id"), ("freq_stream", "seq")):
        df = spark.read.parquet(f"{sf0001}/{table}.parquet")
        cut = df.agg(F.percentile_approx(key, 0.5)).first()[0]
        df.where(F.col(key) <= cut).repartition(3).write.parquet(f"{tables}/{table}.parquet")
        halves[table] = df.where(F.col(key) > cut)
    spark.read.parquet(f"{sf0001}/repo_catalog.parquet").write.parquet(f"{tables}/repo_catalog.parquet")
    jobs = {name: job for name, job in vars(streams).items() if name.endswith("_job")}
    first = {name: job(spark, tables, str(root / name)).count() for name, job in jobs.items()}
    for table, rest in halves.items():
        rest.repartition(2).write.mode("append").parquet(f"{tables}/{table}.parquet")
    return tables, first, {name: job(spark, tables, str(root / name)) for name, job in jobs.items()}


@pytest.mark.parametrize("stream, batch", [
    ("log_ingest_stream_job", crawler.log_ingest_job),
    ("stream_top_failing_clients_job", crawler.top_failing_clients_job),
    ("stream_log_activity_report_job", crawler.log_activity_report_job),
    ("stream_item_entropy_job", sketch_study.item_entropy_job),
    ("stream_count_min_job", sketch_study.count_min_build_job),
])
def test_stream_equals_batch(spark, results, stream, batch):
    tables, first, found = results
    assert first[stream] and _rows(found[stream]) == _rows(batch(spark, tables))


def test_stream_counts_equal_batch(spark, results):
    tables, _, found = results
    items = fq.stream_items(spark.read.parquet(f"{tables}/freq_stream.parquet"))
    assert _rows(found["stream_item_frequencies_job"]) == _rows(fq.item_counts(items, ["stream_id"]))
    pairs = crawler.catalog_join_job(spark, tables).groupBy("name").agg(F.count("*").alias("n"))
    assert _rows(found["stream_catalog_match_count_job"]) == _rows(pairs)


def test_stream_summaries_keep_their_bounds(spark, results):
    _, _, found = results
    truth = collections.defaultdict(dict)
    for r in found["stream_item_frequencies_job"].collect():
        truth[r.stream_id][r.item] = r.n
    under, over = collections.defaultdict(dict), collections.defaultdict(dict)
    for table, job in ((under, "stream_misra_gries_job"), (over, "stream_space_saving_job")):
        for r in found[job].collect():
            table[r.stream_id][r.item] = r.estimate
    for stream, counts in truth.items():
        n = sum(counts.values())
        assert all(0 <= c - under[stream].get(x, 0) <= n / 101 for x, c in counts.items())
        assert all(counts[x] <= e <= counts[x] + n / 100 for x, e in over[stream].items())
        assert all(x in over[stream] for x, c in counts.items() if c > n / 100)


def test_an_unfinished_version_is_not_read(spark, tmp_path):
    """A folder without its success mark stands for a version still being written."""
    publish = log_streams._publish(str(tmp_path), lambda df: df)
    for n in range(4):
        publish(spark.range(n + 1), n)
    (tmp_path / f"{9:012d}").mkdir()
    assert log_streams.published(spark, str(tmp_path)).count() == 4
    assert sorted(p.name for p in tmp_path.iterdir()) == [f"{n:012d}" for n in (2, 3, 9)]


def test_recrawl_list_does_not_depend_on_arrival(spark, results, tmp_path):
    """Stopped and restarted, and with the lines dealt to files at random, one file a
    micro-batch: the list is what SQL finds in the whole log."""
    tables, first, found = results
    con = duckdb.connect()
    con.execute(f"CREATE VIEW crawl_log AS SELECT * FROM read_parquet('{tables}/crawl_log.parquet/*.parquet')")
    right = sorted(con.execute(RECRAWL_LIST_SQL).fetchall())
    assert first["stream_recrawl_list_job"] and sorted(map(tuple, found["stream_recrawl_list_job"].collect())) == right
    lines = spark.read.parquet(f"{tables}/crawl_log.parquet")
    lines.repartition(5, F.xxhash64("line_id")).write.parquet(str(tmp_path / "lines"))
    again = recrawl.run_recrawl_stream(spark, str(tmp_path / "lines"), str(tmp_path / "out"), max_files_per_trigger=1)
    assert sorted(map(tuple, again.collect())) == right


def test_late_requests_correct_the_recrawl_list(spark):
    """Any order of arrival leaves the same requests open."""
    rows = [("a", 3, 1, True, 500), ("a", 5, 2, False, None), ("a", 6, 3, True, 404), ("a", 6, 4, True, None),
            ("b", 1, 5, True, 403), ("b", 2, 6, False, None), ("c", 9, 7, True, 502)]
    schema = "path string, ts int, line_id long, failed boolean, status_code int"
    for seed in range(5):
        known = None
        for row in random.Random(seed).sample(rows, len(rows)):
            known = spark.createDataFrame(recrawl.still_open(known, spark.createDataFrame([row], schema)).collect(), schema)
        assert {tuple(r) for r in recrawl.recrawl_list(known).collect()} == {("a", 2, 6, 6, None), ("c", 1, 9, 9, 502)}


def test_a_whole_summary_is_published_after_every_batch(spark, results, tmp_path):
    """Each version sums up all items so far, those of the batch before included."""
    tables, _, _ = results
    spark.read.parquet(f"{tables}/freq_stream.parquet").repartition(4).write.parquet(str(tmp_path / "items"))
    seen = []
    from quarry.streaming import items as item_streams

    def counted(kind, before, rows, parts, k, whole=item_streams.sk.continue_summaries):
        seen.append((0 if before is None else before.count(), rows.count()))
        return whole(kind, before, rows, parts, k)

    items = item_streams.item_stream(spark, str(tmp_path / "items"), max_files_per_trigger=1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(item_streams.sk, "continue_summaries", counted)
        item_streams.run_summary_stream(items, "mg", str(tmp_path / "out"), k=20)
    assert len(seen) == 4 and seen[0][0] == 0 and all(before for before, _ in seen[1:]) and all(rows for _, rows in seen)
