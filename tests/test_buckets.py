"""Presence and profiles stored bucketed by subscriber join without a shuffle."""

from __future__ import annotations

from crowdlens.operators.portrait import crowd
from crowdlens.plans.inputs import presence_from_events, profiles
from crowdlens.session import new_work_dir
from crowdlens.sources.ddl import co_located_crowd, create_tables, store_presence_rows
from tests.conftest import data_dir


def test_bucketed_join_has_no_exchange(spark):
    folder = data_dir("sf0.01")
    database = "crowd_buckets_test"
    create_tables(spark, database, new_work_dir(spark, "bucketed"), folder, buckets=8)
    presence = presence_from_events(spark, folder)
    store_presence_rows(presence, database)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = co_located_crowd(spark, database)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        cols = ["produce_hour", "region_id", "imsi", "gender", "age_group"]
        expected = crowd(presence, profiles(spark, folder)).select(*cols)
        assert joined.exceptAll(expected).count() == 0 and expected.exceptAll(joined).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
