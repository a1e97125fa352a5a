"""Joins that hand a group's values to its members, however large single groups are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is large if it holds more than this part of all rows, so there are at most 1,000 large ones.
LARGE = 0.001


def join_members(members: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Left join of ``members`` to ``groups`` (one row per ``key``, with its number of members in ``size``).

    Large groups are broadcast, so their members stay where they are; the others are
    joined by key.  ``total`` is the number of members.
    """
    large = F.broadcast(groups.where(F.col(size) > LARGE * total + 1))
    others = groups.where(F.col(size) <= LARGE * total + 1)
    return members.join(large, key).unionByName(
        members.join(large.select(key), key, "left_anti").join(others, key, "left"))
