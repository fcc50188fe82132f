"""Row numbers in a stated order, for whole tables and for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscope.operators.keys import join_keys
from peerscope.session import written

# ``monotonically_increasing_id`` holds the partition above these bits and the place inside it below.
PLACE_BITS = 33

# Scores as sort keys, and the key of a missing one, which comes last.
SCORE_KEY, NO_SCORE = "decimal(38, 28)", 9_999_999_999


def number_rows(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (), alias: str = "ordinal") -> DataFrame:
    """``df`` with a row number 1..n in ``order``, counted anew for each value of ``group`` (null being one).

    Spark range-partitions the rows by group and order together, so a large
    group is spread over as many tasks as its size asks for, even if most of
    its rows are equal in the leading columns. Each row keeps its place in its
    partition; what the partitions before hold of its group is added. That
    table of counts has one row for each group and one more for each
    partition boundary inside a group, and is sent to the rows, so that they
    aren't shuffled again.

    The sorted rows are written once to the shared folder: places must not
    change between counting and numbering, and ``df`` is computed only once.
    ``order`` must be total within a group, but for rows equal in all columns.
    """
    placed = df.sort(*group, *order).withColumn("__place", F.monotonically_increasing_id())
    return _with_numbers(written(placed, "numbered"), group, alias, "__place")


def rank_rows(df: DataFrame, score: str, group: Sequence[str], alias: str = "rank") -> DataFrame:
    """``df`` with the competition rank (1, 1, 3) of ``score`` within ``group``, the highest first; null score, null rank.

    Rows are numbered from the best score on, and equal scores share the
    smallest of their numbers. The order ends in the score, so one range of it
    holds all rows of a score, and they are compared where they lie. Each row
    is moved once, however many distinct scores there are. Scores lie below
    ``NO_SCORE`` in size. Doubles are compared to 28 decimals; whole numbers
    take less space on the way.
    """
    # As whole numbers or decimals, scores are the same key to the sort and to the window, which would normalise doubles and move all rows for it.
    kind = "long" if dict(df.dtypes)[score] in ("int", "bigint") else SCORE_KEY
    behind = F.coalesce(-F.col(score).cast(kind), F.lit(NO_SCORE).cast(kind))
    ordered = df.withColumn("__behind", behind).sort(*group, "__behind").withColumn("__place", F.monotonically_increasing_id())
    placed = ordered.withColumn("__number", F.min("__place").over(Window.partitionBy(*group, "__behind"))).drop("__behind")
    ranked = _with_numbers(written(placed, "ranked"), group, alias, "__number")
    return ranked.withColumn(alias, F.when(F.col(score).isNotNull(), F.col(alias)))


def _with_numbers(rows: DataFrame, group: Sequence[str], alias: str, place: str) -> DataFrame:
    """``rows`` with the number 1..n in their group that belongs to the place in column ``place``; ``__place`` is each row's own."""
    rows = rows.withColumn("__part", F.shiftright("__place", PLACE_BITS))
    parts = rows.groupBy(*group, "__part").agg(F.min("__place").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select(*group, "__part", (F.coalesce(F.sum("__n").over(before), F.lit(0)) + 1 - F.col("__first")).alias("__shift"))
    numbered = join_keys(rows, F.broadcast(shifts), [*group, "__part"], "inner", group)
    return numbered.withColumn(alias, F.col(place) + F.col("__shift")).drop("__place", "__number", "__part", "__shift")
