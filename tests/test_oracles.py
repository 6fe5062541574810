"""Every job with a reference statement returns exactly its rows, on the
regular tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

from functools import partial

import pytest

from crowdlens.plans import (
    bitmap_jobs, erasure_jobs, feed_jobs, flow_jobs, geography_jobs, movement_jobs, portrait_jobs, presence_jobs, site_jobs,
    static_jobs, upkeep_jobs,
)
from tests.compare import assert_matches
from tests.conftest import data_dir, duck_over

REPORT_DAY = {"start": portrait_jobs.REPORT_DAY_START, "end": portrait_jobs.REPORT_DAY_END}
CASES = {
    "hourly_presence": (presence_jobs.hourly_presence_job, presence_jobs.HOURLY_PRESENCE_SQL),
    "aggregate_hour": (presence_jobs.aggregate_hour_job, presence_jobs.AGGREGATE_HOUR_SQL),
    "latest_hour": (presence_jobs.latest_hour_job, presence_jobs.LATEST_HOUR_SQL),
    "hourly_headcount": (presence_jobs.hourly_headcount_job, presence_jobs.HOURLY_HEADCOUNT_SQL),
    "daily_region_visitors": (presence_jobs.daily_region_visitors_job,
                              presence_jobs.DAILY_REGION_VISITORS_SQL),
    "user_dwell_hours": (presence_jobs.user_dwell_hours_job, presence_jobs.USER_DWELL_HOURS_SQL),
    "region_portrait": (portrait_jobs.region_portrait_job, portrait_jobs.REGION_PORTRAIT_SQL),
    "hourly_region_portrait": (portrait_jobs.hourly_region_portrait_job,
                               portrait_jobs.HOURLY_REGION_PORTRAIT_SQL),
    "gender_age_counts": (portrait_jobs.gender_age_counts_job, portrait_jobs.GENDER_AGE_COUNTS_SQL),
    "user_count": (portrait_jobs.user_count_job, portrait_jobs.USER_COUNT_SQL),
    "user_list": (portrait_jobs.user_list_job, portrait_jobs.USER_LIST_SQL),
    "range_portrait_counts": (partial(portrait_jobs.range_portrait_counts_job, **REPORT_DAY),
                              portrait_jobs.RANGE_PORTRAIT_COUNTS_SQL),
    "portrait_shares": (partial(portrait_jobs.portrait_shares_job, **REPORT_DAY),
                        portrait_jobs.PORTRAIT_SHARES_SQL),
    "range_user_count": (portrait_jobs.range_user_count_job, portrait_jobs.RANGE_USER_COUNT_SQL),
    "range_user_detail": (portrait_jobs.range_user_detail_job, portrait_jobs.RANGE_USER_DETAIL_SQL),
    "region_geometry": (portrait_jobs.region_geometry_job, portrait_jobs.REGION_GEOMETRY_SQL),
    "heat_map": (portrait_jobs.heat_map_job, portrait_jobs.HEAT_MAP_SQL),
    "heat_map_totals": (portrait_jobs.heat_map_totals_job, portrait_jobs.HEAT_MAP_TOTALS_SQL),
    "flow_transitions": (flow_jobs.flow_transitions_job, flow_jobs.FLOW_TRANSITIONS_SQL),
    "region_flow": (flow_jobs.region_flow_job, flow_jobs.REGION_FLOW_SQL),
    "hourly_region_flow": (flow_jobs.hourly_region_flow_job, flow_jobs.HOURLY_REGION_FLOW_SQL),
    "daily_region_flow": (flow_jobs.daily_region_flow_job, flow_jobs.DAILY_REGION_FLOW_SQL),
    "region_hour_balance": (flow_jobs.region_hour_balance_job, flow_jobs.REGION_HOUR_BALANCE_SQL),
    "region_transfer_counts": (flow_jobs.region_transfer_counts_job,
                               flow_jobs.REGION_TRANSFER_COUNTS_SQL),
    "parse_signal_lines": (feed_jobs.parse_signal_lines_job, feed_jobs.PARSE_SIGNAL_LINES_SQL),
    "signal_line_rejects": (feed_jobs.signal_line_rejects_job, feed_jobs.SIGNAL_LINE_REJECTS_SQL),
    "signal_file_summary": (feed_jobs.signal_file_summary_job, feed_jobs.SIGNAL_FILE_SUMMARY_SQL),
    "late_event_backfill": (feed_jobs.late_event_backfill_job, feed_jobs.LATE_EVENT_BACKFILL_SQL),
    "event_quality_summary": (feed_jobs.event_quality_summary_job,
                              feed_jobs.EVENT_QUALITY_SUMMARY_SQL),
    "last_known_cell": (feed_jobs.last_known_cell_job, feed_jobs.LAST_KNOWN_CELL_SQL),
    "last_known_region": (feed_jobs.last_known_region_job, feed_jobs.LAST_KNOWN_REGION_SQL),
    "profile_age_recode": (static_jobs.profile_age_recode_job, static_jobs.PROFILE_AGE_RECODE_SQL),
    "load_cells": (static_jobs.load_cells_job, static_jobs.LOAD_CELLS_SQL),
    "load_regions": (static_jobs.load_regions_job, static_jobs.LOAD_REGIONS_SQL),
    "load_user_profiles": (static_jobs.load_user_profiles_job, static_jobs.LOAD_USER_PROFILES_SQL),
    "load_region_cells": (static_jobs.load_region_cells_job, static_jobs.LOAD_REGION_CELLS_SQL),
    "region_cell_orphans": (static_jobs.region_cell_orphans_job, static_jobs.REGION_CELL_ORPHANS_SQL),
    "named_region_portrait": (portrait_jobs.named_region_portrait_job, portrait_jobs.NAMED_REGION_PORTRAIT_SQL),
    "audience_region_ranking": (site_jobs.audience_region_ranking_job, site_jobs.AUDIENCE_REGION_RANKING_SQL),
    "campaign_impact": (site_jobs.campaign_impact_job, site_jobs.CAMPAIGN_IMPACT_SQL),
    "erase_subscribers": (erasure_jobs.erase_subscribers_job, erasure_jobs.ERASE_SUBSCRIBERS_SQL),
    "region_catchment": (site_jobs.region_catchment_job, site_jobs.REGION_CATCHMENT_SQL),
    "catch_up_hours": (upkeep_jobs.catch_up_hours_job, upkeep_jobs.CATCH_UP_HOURS_SQL),
    "new_tower_backfill": (upkeep_jobs.new_tower_backfill_job, upkeep_jobs.NEW_TOWER_BACKFILL_SQL),
    "cells_in_regions": (geography_jobs.cells_in_regions_job, geography_jobs.CELLS_IN_REGIONS_SQL),
    "carried_presence": (movement_jobs.carried_presence_job, movement_jobs.CARRIED_PRESENCE_SQL),
    "frequent_routes": (movement_jobs.frequent_routes_job, movement_jobs.FREQUENT_ROUTES_SQL),
    "user_dictionary": (bitmap_jobs.user_dictionary_job, bitmap_jobs.USER_DICTIONARY_SQL),
    "bitmap_user_count": (bitmap_jobs.bitmap_user_count_job, bitmap_jobs.BITMAP_USER_COUNT_SQL),
    "bitmap_user_list": (bitmap_jobs.bitmap_user_list_job, bitmap_jobs.BITMAP_USER_LIST_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    con = duck_over(folder)
    assert_matches(job(spark, folder), con, sql)
