"""Audiences of any range of hours from a time tree of compact user sets.

A node of the tree is a span of 1, 6, 24 or 168 hours (spans are counted from
1970-01-01). For each region and bucket of 32,768 user numbers it stores who was
there at some time of the span. A range of hours is cut into the widest nodes that
fit, so a year takes about 50 nodes of a region instead of 8,760 hours, and nobody
has to be counted out twice.

A thin crowd is stored as a sorted list of bit positions, two bytes a user, and a
dense one as a bitmap of 4,096 bytes, whichever is smaller.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.operators.bitmaps import bitmap_user_count

#: Hours that a node of each level spans; each divides the next.
WIDTHS = (1, 6, 24, 168)
#: From this number of users on, a bitmap of 4,096 bytes is no larger than a list.
DENSE = 2048
SET_COLUMNS = ["n_users", "users", "bitmap"]


def user_sets(numbered: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., bucket_no, n_users, users, bitmap) of rows with a ``user_no``.

    ``users`` holds the sorted bit positions of a thin set, ``bitmap`` a dense one;
    the other of the two is null. Repeated rows count once.
    """
    groups = [*keys, "bucket_no"]
    sets = (numbered.select(*keys, F.bitmap_bucket_number("user_no").alias("bucket_no"),
                            F.bitmap_bit_position("user_no").cast("smallint").alias("bit"))
            .groupBy(*groups).agg(F.sort_array(F.collect_set("bit")).alias("users"))
            .withColumn("n_users", F.size("users")))
    thin = sets.where(F.col("n_users") < DENSE).select(*groups, *SET_COLUMNS[:2], F.lit(None).cast("binary").alias("bitmap"))
    dense = (sets.where(F.col("n_users") >= DENSE).select(*groups, F.explode("users").alias("bit"))
             .groupBy(*groups).agg(F.count("*").cast("int").alias("n_users"),
                                   F.bitmap_construct_agg(F.col("bit").cast("bigint")).alias("bitmap")))
    return thin.unionByName(dense.withColumn("users", F.lit(None).cast("array<smallint>")))


def union_bitmaps(sets: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., bucket_no, bitmap): bitmaps that together hold all members of ``sets``.

    Thin sets of the same keys and bucket become one bitmap; dense ones stay as
    they are, so the same keys and bucket can come more than once.
    """
    groups = [*keys, "bucket_no"]
    thin = (sets.where("users IS NOT NULL").select(*groups, F.explode("users").alias("bit"))
            .groupBy(*groups).agg(F.bitmap_construct_agg(F.col("bit").cast("bigint")).alias("bitmap")))
    return thin.unionByName(sets.where("bitmap IS NOT NULL").select(*groups, "bitmap"))


def sparse_presence_bitmaps(presence: DataFrame, dictionary: DataFrame) -> DataFrame:
    """User sets of each hour, region and bucket of numbered users present."""
    return user_sets(presence.join(dictionary, "imsi"), ["produce_hour", "region_id"])


def audience_index(presence: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(width, week, first_hour, region_id, bucket_no, n_users, users, bitmap) of all nodes.

    ``first_hour`` counts hours from 1970-01-01, and ``week`` is that of the node of
    168 hours that holds the node. A node is complete if ``presence``
    covers its whole span. Subscribers without a number are left out.
    """
    hour = F.floor(F.unix_seconds("produce_hour") / 3600)
    nodes = F.array(*[F.struct(F.lit(w).alias("width"), (hour - F.pmod(hour, F.lit(w))).alias("first_hour")) for w in WIDTHS])
    rows = presence.join(dictionary, "imsi").select("region_id", "user_no", F.inline(nodes))
    return user_sets(rows, ["width", "first_hour", "region_id"]).withColumn(
        "week", F.col("first_hour") - F.pmod("first_hour", F.lit(WIDTHS[-1])))


def covering_nodes(first: int, last: int) -> list[tuple[int, int, int]]:
    """Fewest nodes that together span exactly the hours first..last, both included.

    Returned as (width, from, to): all nodes of a width whose first hour lies in
    from <= first_hour < to. No width needs more than two such stretches.
    """
    low, high, out = first, last + 1, []
    for width, wider in zip(WIDTHS, [*WIDTHS[1:], None]):
        up, down = (-(-low // wider) * wider, high // wider * wider) if wider else (high, high)
        if up >= down:
            out.append((width, low, high))
            break
        out += [(width, low, up), (width, down, high)]
        low, high = up, down
    return [stretch for stretch in out if stretch[1] < stretch[2]]


def nodes_of_range(index: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """The nodes of the index that make up the hours start..end."""
    wanted: Column = F.lit(False)
    for width, low, high in covering_nodes(int(start.timestamp()) // 3600, int(end.timestamp()) // 3600):
        wanted = wanted | ((F.col("width") == width) & (F.col("week") > low - WIDTHS[-1]) & (F.col("week") < high)
                           & (F.col("first_hour") >= low) & (F.col("first_hour") < high))
    return index.where(wanted)


def range_audience(index: DataFrame, portraits: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """(region_id, portrait_id, cnt): distinct matching users in the hours start..end.

    ``portraits`` are portrait bitmaps over the same user numbers.
    """
    return bitmap_user_count(union_bitmaps(nodes_of_range(index, start, end), ["region_id"]), portraits, None, None)
