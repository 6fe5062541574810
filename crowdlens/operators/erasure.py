"""Removing subscribers from tables, delivered text and derived results."""

from __future__ import annotations

from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.columns import field, split_fields, strip_ws
from crowdlens.operators.flow import daily_region_flow

#: Delivered files whose lines begin with a subscriber id.
PROFILE_FILES = "static/user_info"
#: Groups of ids by hash: bounds the broadcast that finds the rows a request may concern.
ID_GROUPS = 1 << 22
FLOW_KEYS = ["analysis_date", "region_id", "flow_type", "gender", "age_group"]


def same_subscriber(imsi: Column | str) -> Column:
    """An id in the form in which requests are compared: no outer white space, ASCII letters in lower case."""
    return F.translate(strip_ws(imsi), ascii_uppercase, ascii_lowercase)


def line_owner(file_names: str | None = None) -> Column:
    """The subscriber id that a delivered line begins with, however malformed the rest is.

    With ``file_names`` only lines of files that start so belong to somebody.
    """
    owner = field(split_fields("line"), 0)
    return owner if file_names is None else F.when(F.startswith("file_name", F.lit(file_names)), owner)


def split_erased(rows: DataFrame, requests: DataFrame, owner: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows that stay and the rows that belong to a request (column ``imsi``); rows without an id stay.

    Only rows whose id shares its hash group with a request are compared exactly, so
    most of a table is never shuffled, however many requests there are.
    """
    wanted = requests.select(same_subscriber("imsi").alias("_owner")).dropna().distinct()
    group = F.pmod(F.xxhash64("_owner"), F.lit(ID_GROUPS)).alias("_group")
    keyed = rows.withColumn("_owner", same_subscriber("imsi" if owner is None else owner)).select("*", group)
    groups = F.broadcast(wanted.select(group).distinct())
    safe, doubtful = (keyed.join(groups, "_group", how).select(*rows.columns, "_owner") for how in ("left_anti", "left_semi"))
    stay, go = (doubtful.join(wanted, "_owner", how).select(*rows.columns) for how in ("left_anti", "left_semi"))
    return safe.select(*rows.columns).unionByName(stay), go


def flow_without(daily_flow: DataFrame, kept: DataFrame, gone: DataFrame, profiles: DataFrame,
                 before: tuple[datetime | None, datetime | None],
                 after: tuple[datetime | None, datetime | None]) -> DataFrame:
    """The daily flow once the presence rows ``gone`` are taken out and ``kept`` is left.

    The erased subscribers' own flow is subtracted, so the work grows with them and
    not with the history. Only when the first or last hour of presence (``before``,
    ``after``) changes, which alters the flow of everybody at that end, is the flow
    counted again.
    """
    if before != after:
        return daily_region_flow(kept, profiles, *after)
    lost = daily_region_flow(gone, profiles, *before).withColumn("user_count", -F.col("user_count"))
    return (daily_flow.unionByName(lost).groupBy(*FLOW_KEYS).agg(F.sum("user_count").alias("user_count"))
            .where("user_count > 0"))
