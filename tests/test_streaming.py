"""Streams over small landed files: stream equals batch, late events, and
restarts from the checkpoint. Subscriber ids and lines are made up."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from crowdlens import schemas
from crowdlens.functions.columns import strip_ws
from crowdlens.operators.presence import hourly_presence

H10 = 1749636000000  # 2025-06-11 10:00:00 UTC in epoch milliseconds
MIN = 60_000

# Delivered files in arrival order. File 3 carries a sighting for 10:05
# after file 2 moved the watermark to 13:00 - 2h = 11:00, so it is late.
FILES = [
    ("landing/f1.txt", [f"u1|1|0|0|{H10}", f"u2|2|0|0|{H10 + 5 * MIN}", "", "u9|1|0|0"]),
    ("landing/f2.txt", [f"u1|1|0|0|{H10 + 30 * MIN}", f"u3|3|0|0|{H10 + 180 * MIN}"]),
    ("landing/f3.txt", [f"u4|1|0|0|{H10 + 5 * MIN}", f"u5|1|0|0|{H10 + 61 * MIN}",
                        f"u1|2|0|0|{H10 + 150 * MIN}", "u6|1|0|0|soon"]),
    ("landing/f4.txt", [f"u2|3|0|0|{H10 + 100 * MIN}", f"u1|1|0|0|{H10 + 181 * MIN}"]),
]


def land(folder: str, files) -> None:
    os.makedirs(folder, exist_ok=True)
    start = len(os.listdir(folder))
    for i, (name, lines) in enumerate(files, start):
        table = pa.table({"file_name": [name] * len(lines),
                          "line_no": pa.array(range(1, len(lines) + 1), pa.int64()),
                          "line": lines})
        path = os.path.join(folder, f"{i:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def all_lines(spark, files):
    rows = [(n, i + 1, line) for n, lines in files for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.TEXT_LINES)


def bridge(spark):
    return spark.createDataFrame([("A", "1"), ("A", "2"), ("B", "2"), ("B", "3")], schemas.REGION_CELLS)


def people(spark):
    return spark.createDataFrame([("u1", 1, 2), ("u2", 0, 3), ("u3", 0, 4), ("u5", 1, 2)],
                                 schemas.USER_PROFILES)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_white_space_leaves_both_ends_of_a_line(spark):
    # Made-up lines; a no-break space stays.
    lines = {" \t a b\r\n": "a b", "a\r": "a", "\n\ta": "a", "\t\r\n ": "", "": "", "a\u00a0": "a\u00a0", "é \t": "é"}
    rows = spark.createDataFrame([*lines.items(), (None, None)], "line string, text string")
    assert all(r.stripped == r.text for r in rows.withColumn("stripped", strip_ws("line")).collect())
