"""The command line runs a query over a tables folder and stores the result."""

from __future__ import annotations

import os

from lakemart.__main__ import main


def test_run_writes_the_query_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "top")
    assert main(["run", "reports.top_five_countries", "--tables", small_dir, "--out", out]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns == ["Country", "TotalValue_MillionUSD"] and stored.count() == 5
