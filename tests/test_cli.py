"""The command-line runner."""

import os

from tableflow import cli


def test_cli_runs_a_job(spark, data_dir, tmp_path, capsys):
    assert cli.main(["--list"]) == 0
    assert "sales_store" in capsys.readouterr().out.split()
    out = str(tmp_path / "daily")
    assert cli.main(["daily_sales_by_channel", "--warehouse", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["sale_date", "channel", "sales", "units"]
