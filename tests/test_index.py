"""A written index answers many lookups without the log it was built from."""

from quarry.plans import crawler


def test_an_existing_index_needs_no_log(spark, sf0001, tmp_path):
    index = str(tmp_path / "index")
    logs = crawler.parsed_logs(spark, sf0001)
    crawler.idx.index_build(logs, crawler.INDEX_FIELD, index)
    nowhere = str(tmp_path / "no tables here")
    rows = lambda df: sorted(map(tuple, df.collect()))
    for job in (crawler.index_lookup_job, crawler.index_distinct_repos_job, crawler.failing_client_history_job):
        assert rows(job(spark, nowhere, index)) == rows(job(spark, sf0001))
    failing = [r.client_id for r in crawler.top_failing_clients_job(spark, sf0001).collect()]
    found = crawler.failing_client_history_job(spark, nowhere, index)
    assert {(r.failing_rank, r.client_id) for r in found.collect()} == set(enumerate(failing, 1))


def test_lookups_filter_the_scan(spark, sf0001, tmp_path, capsys):
    index = str(tmp_path / "index")
    crawler.idx.index_build(crawler.parsed_logs(spark, sf0001), crawler.INDEX_FIELD, index)
    capsys.readouterr()
    crawler.failing_client_history_job(spark, "", index).explain()
    assert "PushedFilters: [In(index_key" in capsys.readouterr().out
