"""The hand-sized delivery end to end: loaders, ingestion, presence,
portraits and flows against values worked out by hand."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from crowdlens import schemas
from crowdlens.operators import flow, presence
from crowdlens.sources import static
from tests import fixture


def _members(df, hour, region):
    return sorted(r.imsi for r in df.where((F.col("produce_hour") == F.lit(hour))
                                           & (F.col("region_id") == region)).collect())


def test_malformed_file_is_refused_whole(spark, scratch_dir):
    lines = fixture.lines_frame(spark, {"static/cell_loc_fix.txt": ["7|1.5|2.5", "8|north|2.5"]})
    store = static.TableStore(spark.createDataFrame([], schemas.CELLS), os.path.join(scratch_dir, "refused"))
    with pytest.raises(static.MalformedFileError):
        static.load_file(spark, lines, "static/cell_loc_fix.txt", "cells", store)
    assert store.current(spark, "cells").count() == 0


def test_decimal_rounding_half_away_from_zero(spark):
    lines = fixture.lines_frame(spark, {"static/cell_loc.txt": [
        "1|23.123456785|113.1234567849999", "2|-0.000000005|-113.99999999999", "3|+1|0"]})
    rows = {r.cell_id: (r.latitude, r.longitude)
            for r in static.well_formed_rows(lines, "static/cell_loc.txt", "cells").collect()}
    expected = {"1": ("23.12345679", "113.12345678"), "2": ("-0.00000001", "-114.00000000"),
                "3": ("1.00000000", "0.00000000")}
    assert rows == {k: (Decimal(a), Decimal(b)) for k, (a, b) in expected.items()}


def test_column_helpers(spark):
    from crowdlens.functions import columns as C
    from crowdlens.operators.keys import first_row_per_key
    df = spark.createDataFrame([("2025061110",), ("202506111",), ("2025061199",), (None,)], "k string")
    got = [r.h for r in df.select(C.hour_key("k").alias("h")).collect()]
    assert got[0] is not None and got[1:] == [None, None, None]
    back = df.limit(1).select(C.hour_text(C.hour_key("k")).alias("t")).first().t
    assert back == "2025061110"
    labels = spark.createDataFrame([(1, 2), (0, 4), (2, 1), (None, 35)], "gender int, age_group int")
    assert [tuple(r) for r in labels.select(*C.portrait_labels()).collect()] == [
        ("man", "age_10_20"), ("women", "age_40"), (None, None), (None, None)]
    rows = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("b", 5, "z")], "k string, n int, v string")
    assert sorted(tuple(r) for r in first_row_per_key(rows, ["k"], ["n"]).collect()) == [("a", 1, "y"), ("b", 5, "z")]


def test_centre_coordinate_order(spark):
    lines = fixture.lines_frame(spark, {"static/region_center_loc.txt": ["R|113.29,23.195|b"]})
    row = static.well_formed_rows(lines, "static/region_center_loc.txt", "regions", "lon,lat").first()
    assert (format(row.center_latitude, "f"), format(row.center_longitude, "f")) == ("23.19500000", "113.29000000")
    with pytest.raises(static.MalformedFileError):
        # 113.29 does not fit the latitude column when read as lat,lon.
        static.well_formed_rows(lines, "static/region_center_loc.txt", "regions").collect()
