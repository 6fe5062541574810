"""A hand-sized delivery: static files and a signal file, with duplicate keys,
orphans, a cell in two regions, an empty region, a subscriber without a
profile, an unmapped cell, an unknown age code, junk coordinates and a time
of 10:59:59.500 that rounds into 11:00. Subscriber ids are made up."""

from __future__ import annotations

from datetime import datetime, timezone

STATIC_FILES = {
    "static/cell_loc.txt": ["1|23.19|113.29", "2|23.20|113.29", "3|23.20|113.30", "1|0|0"],
    "static/region_center_loc.txt": [
        "A|23.195,113.29|113.28,23.18;113.295,23.18;113.295,23.21;113.28,23.21",
        "B|23.20,113.295|113.285,23.195;113.31,23.195;113.31,23.21;113.285,23.21",
        "C|23.25,113.40|113.39,23.24;113.41,23.24;113.41,23.26;113.39,23.26",
    ],
    "static/region_cell.txt": ["A|1", "A|2", "B|2", "B|3", "A|1", "A|99", "Z|1"],
    "static/user_info.txt": ["u1|1|2", "u2|0|3", "u3|0|1", "u4|1|4", "u5|0|35", "u1|0|4"],
}

SIGNAL_FILE = "landing/2025-06-11/sig-10-c00-000.txt"
SIGNAL_LINES = [
    "u1|1|0|0|1749636000000",
    "u1|2|0|0|1749636600000",
    "u2|1|0|0|1749637200000",
    "u3|1|x|y|1749637800000",
    "u6|1|0|0|1749638400000",
    "u4|99|0|0|1749639000000",
    "u4|1|0|0|1749639599500",
    "u1|1|0|0|1749639900000",
    "u5|1|0|0|1749640200000",
    "u2|3|0|0|1749640500000",
    "",
    "u1|1|0|0",
    "u1|1|0|0|soon",
]

HOUR_10 = datetime(2025, 6, 11, 10, tzinfo=timezone.utc)
HOUR_11 = datetime(2025, 6, 11, 11, tzinfo=timezone.utc)


def lines_frame(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def static_lines(spark):
    return lines_frame(spark, STATIC_FILES)


def signal_lines(spark):
    return lines_frame(spark, {SIGNAL_FILE: SIGNAL_LINES})
