"""Landed text files read back with exact file names and line numbers.
The lines are made up for the test."""

from __future__ import annotations

import os
import tempfile
from crowdlens.sources.landing import read_landed_text

FILES = {
    "landing/2025-06-11/sig-10-c00-000.txt": "u1|1|0|0|1749636000000\r\n\r\n  u2|2|0|0|1749636600000 \t\n",
    "landing/2025-06-11/sig-11-c00-000.txt": "u3|3|x|y|1749640500000\nu1|1|0|0\nno newline at end",
}
EXPECTED = sorted([
    ("landing/2025-06-11/sig-10-c00-000.txt", 1, "u1|1|0|0|1749636000000\r"),
    ("landing/2025-06-11/sig-10-c00-000.txt", 2, "\r"),
    ("landing/2025-06-11/sig-10-c00-000.txt", 3, "  u2|2|0|0|1749636600000 \t"),
    ("landing/2025-06-11/sig-11-c00-000.txt", 1, "u3|3|x|y|1749640500000"),
    ("landing/2025-06-11/sig-11-c00-000.txt", 2, "u1|1|0|0"),
    ("landing/2025-06-11/sig-11-c00-000.txt", 3, "no newline at end"),
])


def _write(root: str) -> None:
    for name, text in FILES.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)


def test_large_file_is_numbered_across_splits(spark):
    root = tempfile.mkdtemp(prefix="crowdlens-landing-big-")
    folder = os.path.join(root, "landing")
    os.makedirs(folder)
    lines = [f"u{i}|{i % 7}|0|0|{1749636000000 + i}" + ("\r" if i % 5 == 0 else "") for i in range(60_000)]
    with open(os.path.join(folder, "big.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        # The file really is read in several splits.
        assert spark.read.text(folder).rdd.getNumPartitions() > 1
        rows = read_landed_text(spark, folder, root="file:" + root)
        got = sorted((r.line_no, r.line) for r in rows.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == [(i + 1, line) for i, line in enumerate(lines)]
