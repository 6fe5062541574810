"""Column expressions: text splitting, time keys, portrait buckets, geometry.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors and works the same in batch and streaming.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a delivered line: space, tab, CR, LF.
EDGE_WHITESPACE = " \t\r\n"
# An integer as delivered: optional sign, ASCII digits.
INT_TEXT = r"\A[+-]?[0-9]+\z"
# A plain decimal as delivered: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# Seconds since the epoch of 1970-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECOND = 0
MAX_EPOCH_SECOND = 253402300799

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def strip_ws(col: Column | str) -> Column:
    """Remove spaces, tabs, CRs and LFs at both ends (plain trim keeps tabs).

    Trimming the right end walks through the whole text, so only texts that end in white space take it.
    """
    c = F.col(col) if isinstance(col, str) else col
    padded = reduce(or_, [c.endswith(space) for space in EDGE_WHITESPACE])
    return F.when(padded, F.btrim(c, F.lit(EDGE_WHITESPACE))).otherwise(F.ltrim(c, F.lit(EDGE_WHITESPACE)))


def split_fields(col: Column | str, sep: str = "|") -> Column:
    """Split on a literal separator, keeping empty fields."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep, -1)


def field(arr: Column, index: int) -> Column:
    """The field at a 0-based position, null when the line is shorter."""
    return F.get(arr, index)


def is_int_text(col: Column) -> Column:
    """Whether the text is an integer: optional sign, ASCII digits."""
    return col.rlike(INT_TEXT)


def is_decimal_text(col: Column) -> Column:
    """Whether the text is a plain decimal: optional sign, digits, optional fraction."""
    return col.rlike(DECIMAL_TEXT)


def epoch_ms_to_seconds(text: Column) -> Column:
    """Epoch milliseconds as text to whole seconds, rounding half up.

    Null unless the text is an integer whose rounded time lies in 1970-9999.
    The range is checked before any arithmetic, which extreme values overflow.
    """
    ms = F.when(is_int_text(text), text.try_cast("bigint"))
    shifted = F.when(ms.between(MIN_EPOCH_SECOND * 1000 - 500, MAX_EPOCH_SECOND * 1000 + 499), ms) + F.lit(500)
    return F.call_function("div", shifted, F.lit(1000))


def utc_hour(ts: Column | str) -> Column:
    """The start of the UTC hour holding a timestamp, independent of the session zone."""
    secs = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(SECONDS_PER_HOUR)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    secs = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    days = ((secs - F.pmod(secs, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def plus_hours(ts: Column | str, hours: int) -> Column:
    """A timestamp shifted by whole hours."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c + F.make_dt_interval(F.lit(0), F.lit(hours))


# ---------------------------------------------------------------- arguments

HOUR_KEY_FORMAT = "%Y%m%d%H"
HOUR_TEXT_FORMAT = "%Y-%m-%d %H:%M:%S"
HOUR_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def parse_hour(value: str | datetime | None, fmt: str = HOUR_TEXT_FORMAT) -> datetime | None:
    """Validate an hour argument and return it as an aware UTC datetime.

    ``fmt`` is ``%Y%m%d%H`` (exactly ten digits) or ``%Y-%m-%d %H:%M:%S``.
    Minutes and seconds must be zero. Raises ``ValueError`` otherwise.
    """
    if value is None:
        return None
    if isinstance(value, datetime):
        dt = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    else:
        text = str(value)
        if fmt == HOUR_KEY_FORMAT and not (len(text) == 10 and text.isascii() and text.isdigit()):
            raise ValueError(f"hour key must be ten digits yyyyMMddHH: {text!r}")
        if fmt == HOUR_TEXT_FORMAT and not HOUR_TEXT.fullmatch(text):
            raise ValueError(f"hour must be written YYYY-MM-DD HH:MM:SS: {text!r}")
        dt = datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
    dt = dt.astimezone(timezone.utc)
    if dt.minute or dt.second or dt.microsecond:
        raise ValueError(f"hour is not aligned to a whole hour: {value!r}")
    return dt


def previous_full_hour(now: datetime) -> datetime:
    """The hour before ``now``, truncated to the hour (the hourly job's default)."""
    now = now if now.tzinfo else now.replace(tzinfo=timezone.utc)
    now = now.astimezone(timezone.utc)
    return now.replace(minute=0, second=0, microsecond=0) - timedelta(hours=1)


def ts_lit(dt: datetime) -> Column:
    """A timestamp literal for an aware datetime."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc))


# ---------------------------------------------------------------- portraits

#: Bucket names of the portrait responses and the code each one counts.
GENDER_BUCKETS = (("man", 1), ("women", 0))
AGE_BUCKETS = (("age_10_20", 2), ("age_20_40", 3), ("age_40", 4))
BUCKET_NAMES = tuple(name for name, _ in GENDER_BUCKETS + AGE_BUCKETS)
#: Names the flow responses use for the same buckets.
FLOW_BUCKET_NAMES = ("male", "female", "age_10_20", "age_20_40", "age_40_plus")
#: Portrait ids served by the count and list endpoints: a gender or age code.
PORTRAIT_IDS = (0, 1, 2, 3, 4)


def bucket_aggs(gender: str = "gender", age_group: str = "age_group",
                names: tuple[str, ...] = BUCKET_NAMES) -> list[Column]:
    """count_if aggregates of the five buckets; other codes count nowhere."""
    conds = [F.col(gender) == code for _, code in GENDER_BUCKETS] + \
            [F.col(age_group) == code for _, code in AGE_BUCKETS]
    return [F.count_if(c).alias(n) for c, n in zip(conds, names)]


def bucket_sum(names: tuple[str, ...] = BUCKET_NAMES) -> Column:
    """The sum of the bucket columns."""
    total = F.col(names[0])
    for n in names[1:]:
        total = total + F.col(n)
    return total


def portrait_match(portrait_id: int | Column, gender: str = "gender",
                   age_group: str = "age_group") -> Column:
    """A portrait id matches a profile by gender code or by age code.

    Id 1 therefore means "male or under 10"; null codes match nothing.
    """
    p = portrait_id if isinstance(portrait_id, Column) else F.lit(portrait_id)
    return F.coalesce((F.col(gender) == p) | (F.col(age_group) == p), F.lit(False))


def recode_age(col: Column | str) -> Column:
    """Age codes 1-4 stay; ages 5-150 in years become codes; anything else null."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c.between(1, 4), c)
            .when(c.between(5, 9), F.lit(1))
            .when(c.between(10, 19), F.lit(2))
            .when(c.between(20, 39), F.lit(3))
            .when(c.between(40, 150), F.lit(4))
            .cast("int"))


# ---------------------------------------------------------------- geometry

def center_point(lon: Column | str, lat: Column | str) -> Column:
    """[longitude, latitude] as plain text with the stored 8 decimals."""
    lo = F.col(lon) if isinstance(lon, str) else lon
    la = F.col(lat) if isinstance(lat, str) else lat
    return F.when(lo.isNotNull() & la.isNotNull(),
                  F.array(lo.cast("decimal(11,8)").cast("string"),
                          la.cast("decimal(10,8)").cast("string")))


def boundary_points(col: Column | str, point_sep: str = ";", coord_sep: str = ",") -> Column:
    """Boundary text split into points and each point into its texts, untrimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(F.split(c, point_sep, -1), lambda p: F.split(p, coord_sep, -1))


def hour_key(col: Column | str, fmt: str = "yyyyMMddHH") -> Column:
    """A text hour key as a UTC timestamp; null when the text is not exactly
    that format (ten digits for ``yyyyMMddHH``) or not on a whole hour."""
    c = F.col(col) if isinstance(col, str) else col
    if fmt == "yyyyMMddHH":
        ok = c.rlike(r"^[0-9]{10}$")
        text = F.concat_ws("", F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"),
                           F.substring(c, 7, 2), F.lit(" "), F.substring(c, 9, 2), F.lit(":00:00"))
    elif fmt == "yyyy-MM-dd HH:mm:ss":
        ok = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00:00$")
        text = c
    else:
        raise ValueError(f"unsupported hour format {fmt!r}")
    # Read as UTC wall-clock text, whatever the session zone.
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.when(ok, parsed)


def hour_text(ts: Column | str, fmt: str = "yyyyMMddHH") -> Column:
    """The reverse of :func:`hour_key`: a timestamp written as its UTC hour key."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz")), fmt)




def portrait_labels(gender: str = "gender", age_group: str = "age_group") -> list[Column]:
    """Bucket names of the codes: 'man' or 'women' for gender, 'age_10_20',
    'age_20_40' or 'age_40' for age; other codes give null."""
    g = F.col(gender)
    a = F.col(age_group)
    gender_label = F.when(g == 1, F.lit("man")).when(g == 0, F.lit("women"))
    age_label = (F.when(a == 2, F.lit("age_10_20")).when(a == 3, F.lit("age_20_40"))
                 .when(a == 4, F.lit("age_40")))
    return [gender_label.alias("gender_label"), age_label.alias("age_label")]
