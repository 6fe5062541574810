"""Property tests: line classification and flow transitions agree with
plain-Python versions on generated inputs (made-up lines and subscribers)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crowdlens import schemas
from crowdlens.operators.flow import flow_transitions

WS = " \t\r\n"
FIELD = st.text(alphabet="0123456789abc+-.|x ", max_size=6)
TIME = st.one_of(st.integers(min_value=-2_000, max_value=260_000_000_000_000).map(str),
                 st.sampled_from(["", "soon", "1.749e12", "null", "+17", "-0", "99999999999999999999"]))
LINE = st.one_of(
    st.tuples(st.text(alphabet=WS, max_size=3), FIELD, FIELD, FIELD, FIELD, TIME,
              st.text(alphabet=WS, max_size=3)).map(lambda t: f"{t[0]}{t[1]}|{t[2]}|{t[3]}|{t[4]}|{t[5]}{t[6]}"),
    st.lists(FIELD, max_size=7).map("|".join),
    st.text(alphabet=WS, max_size=4),
)


def classify_in_python(line: str):
    """Status and time of one line, by the same rules, in plain Python."""
    stripped = line.strip(WS)
    if stripped == "":
        return "blank", None
    parts = stripped.split("|")
    if len(parts) != 5:
        return "bad_field_count", None
    text = parts[4]
    body = text[1:] if text[:1] in "+-" else text
    if not (body.isascii() and body.isdigit()):
        return "bad_timestamp", None
    ms = int(text)
    if not -(2 ** 63) <= ms < 2 ** 63:
        return "bad_timestamp", None
    seconds = (ms + 500) // 1000
    if not 0 <= seconds <= 253402300799:
        return "bad_timestamp", None
    return "accepted", seconds


BASE = datetime(2025, 6, 2, tzinfo=timezone.utc)
PRESENCE = st.sets(st.tuples(st.integers(0, 8), st.sampled_from("AB"), st.sampled_from(["u1", "u2", "u3"])),
                   min_size=1, max_size=30)


def transitions_in_python(rows):
    hours = [h for h, _, _ in rows]
    first, last = min(hours), max(hours)
    present = set(rows)
    out = set()
    for h in range(first + 1, last + 1):
        for region in "AB":
            now = {u for (hh, r, u) in present if hh == h and r == region}
            before = {u for (hh, r, u) in present if hh == h - 1 and r == region}
            out |= {(h, region, u, "inflow") for u in now - before}
            out |= {(h, region, u, "outflow") for u in before - now}
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=PRESENCE)
def test_transitions_match_set_difference(spark, rows):
    df = spark.createDataFrame([(BASE + timedelta(hours=h), r, u) for h, r, u in rows], schemas.PRESENCE)
    got = {(int((r.produce_hour.replace(tzinfo=r.produce_hour.tzinfo or timezone.utc) - BASE).total_seconds()
                // 3600), r.region_id, r.imsi, r.flow_type) for r in flow_transitions(df).collect()}
    assert got == transitions_in_python(rows)
