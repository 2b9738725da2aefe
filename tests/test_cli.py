"""The command-line runner lists every named job and runs one."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from pointstream.__main__ import main


def test_run_writes_result(spark, data_dir, scratch):
    out = f"{scratch}/status"
    assert main(["run", "status_board", "--tables", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5


def test_run_with_parameters(spark, data_dir, scratch):
    out = f"{scratch}/trend"
    args = ["run", "downsample", "--tables", f"{data_dir}/sf0.001", "--out", out,
            "--param", "start=2025-10-20 00:00:00", "--param", "end=2025-10-21 00:00:00", "--param", "max_points=100"]
    assert main(args) == 0
    rows = spark.read.parquet(out).collect()
    assert {r.width_seconds for r in rows} == {900} and len(rows) == 97


def test_out_reaches_jobs_that_write_tables(spark, data_dir, scratch):
    args = ["run", "compact_points", "--tables", f"{data_dir}/sf0.001", "--out", f"{scratch}/compacted"]
    assert main(args) == 0
    before = spark.read.parquet(f"{scratch}/compacted")
    assert "measurement=iot_data" in before.inputFiles()[0]
    with pytest.raises(AnalysisException):
        main(args)
    assert before.count() == spark.read.parquet(f"{scratch}/compacted").count()
