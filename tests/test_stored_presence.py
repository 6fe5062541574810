"""Jobs read the stored presence table when the folder has one, and give the
same rows as when they derive presence from the sightings."""

from __future__ import annotations

import os
import re
import shutil
import tempfile

import pytest

from crowdlens.plans import flow_jobs, portrait_jobs, presence_jobs
from crowdlens.plans.inputs import STORED_PRESENCE
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder_with_presence(spark):
    source = data_dir("sf0.01")
    folder = tempfile.mkdtemp(prefix="crowdlens-stored-")
    for name in ("user_events", "region_cells", "user_profiles", "regions"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), folder)
    presence_jobs.hourly_presence_job(spark, source, target=os.path.join(folder, STORED_PRESENCE))
    return source, folder


@pytest.mark.parametrize("job", [portrait_jobs.region_portrait_job, portrait_jobs.range_user_count_job,
                                 portrait_jobs.heat_map_totals_job, flow_jobs.region_flow_job,
                                 presence_jobs.user_dwell_hours_job],
                         ids=lambda j: j.__name__)
def test_stored_presence_gives_the_same_rows(spark, folder_with_presence, job):
    derived_from, stored_in = folder_with_presence
    a, b = job(spark, derived_from), job(spark, stored_in)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stored_presence_prunes_dates(spark, folder_with_presence):
    _, stored_in = folder_with_presence
    df = portrait_jobs.range_user_count_job(spark, stored_in)
    plan = re.sub(r"#\d+", "", df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"))
    assert "(produce_date >= 2025-06-03), (produce_date <= 2025-06-03)" in plan
    assert "GreaterThanOrEqual(produce_hour,2025-06-03 00:00:00.0)" in plan
    assert "user_events" not in plan
