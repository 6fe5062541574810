"""The command-line runs, invoked in-process with the test session."""

from __future__ import annotations

import pytest

from crowdlens import cli
from crowdlens.session import new_work_dir
from tests.conftest import data_dir


def test_aggregate_hour_twice(spark):
    folder = data_dir("sf0.01")
    target = new_work_dir(spark, "cli-hour")
    args = ["aggregate-hour", "--events", f"{folder}/user_events.parquet",
            "--region-cells", f"{folder}/region_cells.parquet", "--target", target,
            "--hour", "2025-06-05 18:00:00"]
    first = cli.run(args, spark)
    second = cli.run(args, spark)
    assert first["inserted"] == first["rows"] > 0
    assert second["inserted"] == 0 and second["rows"] == first["rows"]
    with pytest.raises(ValueError):
        cli.run(args[:-1] + ["2025-06-05 18:30:00"], spark)


def test_load_ingest_and_backfill(spark):
    folder = data_dir("sf0.01")
    loaded = cli.run(["load-static", "--static-lines", f"{folder}/static_lines.parquet",
                      "--tables-folder", folder, "--target", new_work_dir(spark, "cli-static")], spark)
    assert {f["file_name"]: f["loaded"] for f in loaded["files"]}["static/user_info_fix.txt"] is False
    ingested = cli.run(["ingest", "--lines", f"{folder}/signal_lines.parquet",
                        "--events", f"{folder}/user_events.parquet",
                        "--target", new_work_dir(spark, "cli-ingest")], spark)
    assert ingested["appended"] > 0
    presence = new_work_dir(spark, "cli-presence")
    cli.run(["aggregate-hour", "--events", f"{folder}/user_events.parquet",
             "--region-cells", f"{folder}/region_cells.parquet", "--target", presence,
             "--hour", "2025-06-08 20:00:00"], spark)
    args = ["backfill", "--lines", f"{folder}/signal_lines.parquet",
            "--region-cells", f"{folder}/region_cells.parquet", "--presence", presence,
            "--processed-until", "2025-06-09 00:00:00"]
    first = cli.run(args, spark)
    assert first["affected_hours"] > 0 and first["inserted"] > 0
    assert cli.run(args, spark)["inserted"] == 0
