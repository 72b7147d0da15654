"""The command-line runner finds every job and runs one."""

from __future__ import annotations

import os

from adfunnel.__main__ import main


def test_run_one_job(spark, root, tmp_path):
    out = str(tmp_path / "profile")
    assert main(["hour_of_day_profile", os.path.join(root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
