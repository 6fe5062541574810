"""Crowds weighted to known totals.

Portraits count only subscribers with a profile. Iterative proportional fitting
scales the profiled users of each region and group until they add up to the whole
crowd of every region and, over all regions, to the make-up of the profiled base.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.operators.presence import presence_in_hours
from crowdlens.session import checkpointed

#: Pairs of gender and age codes that make up a portrait.
GROUPS = [(gender, age) for gender in (0, 1) for age in (1, 2, 3, 4)]
#: Relative error left in the totals over all regions; those of regions are exact.
TOLERANCE = 1e-9


def _group(gender: int, age: int) -> F.Column:
    return (F.col("gender") == gender) & (F.col("age_group") == age)


def weighted_portrait(presence: DataFrame, profiles: DataFrame, start: datetime | None = None,
                      end: datetime | None = None) -> DataFrame:
    """Profiled ``users`` and their ``weighted`` number per region and group.

    Each region's weighted numbers add up to all its distinct visitors in the hours
    ``start`` to ``end``, profiled or not. Each group's share of the profiles is
    added to its users first, so that regions without such a user get a part too.
    Every round is one pass over a table of regions and gives eight sums.
    """
    people = profiles.select("imsi", "gender", "age_group")
    counts = people.agg(*[F.count_if(_group(*g)).alias(f"g{k}") for k, g in enumerate(GROUPS)]).first()
    total = sum(counts)
    share = [count / total if total else 0.0 for count in counts]
    members = presence_in_hours(presence, start, end).select("region_id", "imsi").distinct()
    regions = (members.join(people, "imsi", "left").groupBy("region_id")
               .agg(F.count(F.lit(1)).alias("crowd"), *[F.count_if(_group(*g)).alias(f"n{k}") for k, g in enumerate(GROUPS)]))
    regions = checkpointed(regions.where(F.lit(total > 0)))
    start_value = [F.col(f"n{k}") + F.lit(share[k]) for k in range(len(GROUPS))]
    factors = [1.0] * len(GROUPS)

    def scaled() -> list[F.Column]:
        """Weighted numbers under the present factors, with the totals of all regions right."""
        parts = [value * F.lit(factor) for value, factor in zip(start_value, factors)]
        return [part * F.col("crowd") / sum(parts[1:], parts[0]) for part in parts]

    while total:
        *sums, everyone = regions.agg(*[F.sum(c) for c in scaled()], F.sum("crowd")).first()
        if not everyone:
            break
        ratio = [part * everyone / own if own else 1.0 for part, own in zip(share, sums)]
        if max(abs(r - 1) for r in ratio) < TOLERANCE:
            break
        factors = [factor * r for factor, r in zip(factors, ratio)]
    rows = F.array(*[F.struct(F.lit(gender).alias("gender"), F.lit(age).alias("age_group"), F.col(f"n{k}").alias("users"),
                              value.cast("double").alias("weighted"))
                     for k, ((gender, age), value) in enumerate(zip(GROUPS, scaled()))])
    return regions.select("region_id", F.inline(rows))
