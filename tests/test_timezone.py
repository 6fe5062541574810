"""Hour and date keys are UTC whatever the session time zone: the jobs give
the same rows under a zone with a half-hour offset."""

from __future__ import annotations

import pytest

from crowdlens.plans import feed_jobs, flow_jobs, portrait_jobs, presence_jobs
from tests.compare import assert_matches
from tests.conftest import data_dir, duck_over

CASES = [
    (presence_jobs.hourly_presence_job, presence_jobs.HOURLY_PRESENCE_SQL),
    (presence_jobs.daily_region_visitors_job, presence_jobs.DAILY_REGION_VISITORS_SQL),
    (portrait_jobs.range_user_count_job, portrait_jobs.RANGE_USER_COUNT_SQL),
    (flow_jobs.daily_region_flow_job, flow_jobs.DAILY_REGION_FLOW_SQL),
    (feed_jobs.event_quality_summary_job, feed_jobs.EVENT_QUALITY_SUMMARY_SQL),
    (feed_jobs.parse_signal_lines_job, feed_jobs.PARSE_SIGNAL_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_rows_in_another_session_zone(spark, job, sql):
    folder = data_dir("sf0.01")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_matches(job(spark, folder), duck_over(folder), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
