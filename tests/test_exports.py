"""Response documents parse back to the rows they were built from."""

from __future__ import annotations

import json
import os

import pytest

from crowdlens.plans import export_jobs, flow_jobs, portrait_jobs
from crowdlens.session import new_work_dir
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _written_lines(path):
    local = path.removeprefix("file:")
    out = []
    for name in sorted(os.listdir(local)):
        if name.startswith("part-"):
            with open(os.path.join(local, name), encoding="utf-8") as fh:
                out += [line for line in fh.read().splitlines() if line]
    return out


def test_region_portrait_documents(spark, folder):
    out = new_work_dir(spark, "portrait-json")
    docs = export_jobs.export_region_portrait_json_job(spark, folder, out)
    rows = {r.regionId: r for r in portrait_jobs.region_portrait_job(spark, folder).collect()}
    written = _written_lines(out)
    assert len(written) == len(rows) == docs.count()
    for line in written:
        doc = json.loads(line)
        assert doc["msg"] == "" and doc["code"] == 200
        data = doc["data"]
        r = rows[data["regionId"]]
        assert "regionName" in data and data["regionName"] is None
        assert [data[k] for k in ("man", "women", "age_10_20", "age_20_40", "age_40", "pepCnt")] == \
            [r.man, r.women, r.age_10_20, r.age_20_40, r.age_40, r.pepCnt]


def test_user_list_documents(spark, folder):
    docs = export_jobs.export_user_list_json_job(spark, folder)
    lists = {(r.produce_hour, r.region_id, r.portrait_id): r for r in portrait_jobs.user_list_job(spark, folder).collect()}
    for r in docs.collect():
        data = json.loads(r.json)["data"]
        src = lists[(r.produce_hour, r.region_id, r.portrait_id)]
        assert data == {"cnt": src.cnt, "userList": list(src.user_list)}


def test_heat_map_document(spark, folder):
    doc = json.loads(export_jobs.export_heat_map_json_job(spark, folder).first().json)
    rows = portrait_jobs.heat_map_job(spark, folder).collect()
    totals = portrait_jobs.heat_map_totals_job(spark, folder).first().asDict()
    assert doc["data"]["statis"] == totals
    assert [(e["regionId"], e["pepCnt"], e["center"], e["boundary"]) for e in doc["data"]["heatDataList"]] == \
        [(r.regionId, r.pepCnt, list(r.center) if r.center is not None else None,
          [list(p) for p in r.boundary] if r.boundary is not None else None) for r in rows]


def test_flow_documents(spark, folder):
    docs = {r.region_id: json.loads(r.json) for r in export_jobs.export_flow_json_job(spark, folder).collect()}
    flows = flow_jobs.region_flow_job(spark, folder).collect()
    assert set(docs) == {r.region_id for r in flows}
    for r in flows:
        doc = docs[r.region_id]
        assert isinstance(doc, list) and len(doc) == 1
        got = doc[0][r.flow_type]
        assert got == {k: getattr(r, k) for k in ("total", "male", "female", "age_10_20", "age_20_40",
                                                    "age_40_plus")}


def test_user_count_documents_keep_zeros(spark, folder):
    docs = export_jobs.export_user_count_json_job(spark, folder)
    counts = [json.loads(r.json)["data"]["cnt"] for r in docs.collect()]
    assert 0 in counts and all(isinstance(c, int) for c in counts)
