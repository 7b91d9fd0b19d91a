"""Physical plans: log, catalog and index queries stay in the JVM, scans
read only the columns they need, and top-k lists never sort whole tables."""

import pytest

from quarry.operators import index as idx
from quarry.plans import crawler

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JVM_ONLY = [crawler.top_failing_clients_job, crawler.top_clients_job, crawler.busiest_hour_job,
            crawler.top_repos_job, crawler.top_failing_keys_job, crawler.stage_distinct_repos_job,
            crawler.client_distinct_repos_job, crawler.distinct_repos_per_client_job,
            crawler.catalog_match_count_job, crawler.top_failing_catalog_repos_job,
            crawler.record_counts_job, crawler.stage_repo_entropy_job]


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_no_python_in_log_plans(spark, sf0001, job, capsys):
    plan = _plan(job(spark, sf0001), capsys)
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_k_reads_one_column_and_takes_ordered(spark, sf0001, capsys):
    plan = _plan(crawler.top_failing_clients_job(spark, sf0001), capsys)
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_index_lookup_pushes_the_key_into_the_scan(spark, sf0001, capsys):
    postings = crawler.index_build_job(spark, sf0001)
    plan = _plan(idx.index_lookup(postings, 22), capsys)
    assert "PushedFilters: [IsNotNull(index_key), EqualTo(index_key,22)]" in plan


def test_stage_index_prunes_directories(spark, sf0001, capsys, tmp_path):
    logs = crawler.parsed_logs(spark, sf0001)
    idx.index_build(logs, "stage", str(tmp_path / "stage_index"))
    postings = idx.read_index(spark, str(tmp_path / "stage_index"))
    rows = idx.index_lookup(postings, "retriever")
    assert rows.count() == logs.filter("stage = 'retriever'").count()
    plan = _plan(rows, capsys)
    assert "PartitionFilters: [isnotnull(index_key" in plan
