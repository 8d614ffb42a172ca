"""The command-line runner: listing jobs and running one into a folder."""

import os

from eventfold.__main__ import main
from eventfold.plans import words
from eventfold.plans.catalog import JOBS
from eventfold.session import scratch_path
from tests.conftest import data_root
from tests.oracle import bag


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(JOBS)


def test_run_writes_the_job_result(spark):
    tables = os.path.join(data_root(), "sf0.001")
    out = scratch_path(spark, "cli-word-count")
    assert main(["run", "word_count", "--tables", tables, "--out", out]) == 0
    assert bag(spark.read.parquet(out).collect()) == bag(words.word_count(spark, tables).collect())
