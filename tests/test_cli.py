"""The command line lists the jobs and writes a job's result."""

import os
import tempfile

from reviewlens.__main__ import main
from reviewlens.jobs import JOBS


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_run_writes_parquet(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "result")
    assert main(["run", "price_length_correlation", "--data", sf0001, "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].n > 0
