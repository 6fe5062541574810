"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from crowdlens.plans import flow_jobs, portrait_jobs
from crowdlens.plans.inputs import presence_from_events
from crowdlens.tables import read_table
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    """The plan as ``explain("formatted")`` prints it, filters in full."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_presence_scan_is_pruned_and_bridge_broadcast(spark):
    plan = _plan(presence_from_events(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(imsi), IsNotNull(cell_id), IsNotNull(event_time)]" in plan
    assert "ReadSchema: struct<imsi:string,cell_id:string,event_time:timestamp>" in plan
    assert "SortMergeJoin" not in plan


def test_portrait_jobs_stay_in_the_jvm(spark):
    folder = data_dir("sf0.01")
    for job in (portrait_jobs.region_portrait_job, portrait_jobs.user_list_job,
                portrait_jobs.range_portrait_counts_job, flow_jobs.region_flow_job):
        plan = _plan(job(spark, folder))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_flow_window_is_partitioned_by_region_and_subscriber(spark):
    plan = _plan(flow_jobs.flow_transitions_job(spark, data_dir("sf0.01")))
    assert "Window [" in plan
    assert "hashpartitioning(region_id" in plan and "imsi" in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the one-row horizon bounds (first and last hour) meet in one
            # partition, after partial aggregation.
            assert "partial_min" in lines[i + 1] or "partial_max" in lines[i + 1], lines[i + 1]


def test_range_jobs_push_the_time_range_into_the_scan(spark):
    plan = _formatted(portrait_jobs.range_portrait_counts_job(
        spark, data_dir("sf0.01"), "2025-06-03 00:00:00", "2025-06-03 23:00:00"))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "event_time" in line]
    assert pushed and "GreaterThanOrEqual(event_time,2025-06-03" in pushed[0].replace(" ", "")
    assert "LessThan(event_time,2025-06-04" in pushed[0].replace(" ", "")


def test_stored_presence_reads_prune_date_partitions(spark):
    from datetime import datetime, timezone
    from pyspark.sql import functions as F
    from crowdlens.plans import presence_jobs
    from crowdlens.plans.inputs import table
    from crowdlens.session import new_work_dir
    target = new_work_dir(spark, "pruning")
    folder = data_dir("sf0.01")
    hour = datetime(2025, 6, 5, 18, tzinfo=timezone.utc)
    presence_jobs.aggregate_hour(spark, table(spark, folder, "user_events"),
                                 table(spark, folder, "region_cells"), target, "2025-06-05 18:00:00")
    stored = presence_jobs.read_presence(spark, target)
    plan = _plan(spark.read.parquet(target).where(F.col("produce_date") == F.lit(hour.date())))
    assert "PartitionFilters: [isnotnull(produce_date" in plan
    assert stored.count() > 0
