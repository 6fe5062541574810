"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _norm(value):
    if value is None:
        return None
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return ("ts", int(round(value.timestamp() * 1_000_000)))
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, date):
        return value
    return value


def spark_rows(df: DataFrame, columns: list[str]) -> Counter:
    """Rows of ``df`` with timestamps as UTC microseconds, in ``columns`` order."""
    cols = []
    for name in columns:
        dtype = df.schema[name].dataType
        if isinstance(dtype, T.TimestampType):
            cols.append(F.unix_micros(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    out = Counter()
    for row in df.select(*cols).collect():
        vals = []
        for name, v in zip(columns, row):
            if isinstance(df.schema[name].dataType, T.TimestampType) and v is not None:
                vals.append(("ts", int(v)))
            else:
                vals.append(_norm(v))
        out[tuple(vals)] += 1
    return out


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def assert_matches(df: DataFrame, con, sql: str) -> int:
    """Same column names and the same multiset of rows; returns the row count."""
    names, expected = duck_rows(con, sql)
    assert sorted(names) == sorted(df.columns), (names, df.columns)
    got = spark_rows(df, names)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(f"{sum(expected.values())} expected rows, {sum(got.values())} got; "
                             f"missing {missing}; unexpected {extra}")
    return sum(got.values())
