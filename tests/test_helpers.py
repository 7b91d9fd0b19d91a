"""Session, join and command-line helpers."""

from types import SimpleNamespace

import pytest

from quarry import cli
from quarry.plans import crawler
from quarry.session import run_dir, shared_dir


def test_cli_resolves_jobs_by_module_and_name():
    assert cli.resolve("crawler.top_clients_job") is crawler.top_clients_job
    with pytest.raises(SystemExit):
        cli.resolve("top_clients_job")


def test_a_cluster_needs_a_shared_folder():
    conf = SimpleNamespace(get=lambda *_: None)
    context = SimpleNamespace(master="spark://host:7077", getConf=lambda: conf, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=context, conf=conf))


def test_run_dirs_are_new_folders_under_the_shared_folder(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark))
