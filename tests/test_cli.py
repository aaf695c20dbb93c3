"""The command line lists jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from tidemark.__main__ import main
from tidemark.plans.catalog import JOBS


def test_list_names_every_job(capsys):
    main(["list"])
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_job_result_is_written(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="tidemark-cli-test-"), "candles")
    main(["candles_1m", sf001, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["window_start", "symbol", "open", "high", "low", "close", "volume", "trades_count"]
    assert written.count() == JOBS["candles_1m"].run(spark, sf001).count()
