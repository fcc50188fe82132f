"""Periods: the panel calendar, as-of predecessors and previous observations.

"Previous" has two meanings and both are kept. The *calendar* predecessor is
the greatest earlier period present anywhere in the panel (a gap year simply
does not exist). The *observation* predecessor is the entity's own latest
earlier row, which skips the entity's gaps. Neither is ``period - 1``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def calendar(panel: DataFrame) -> DataFrame:
    """(period, prev_period) for every distinct non-null period of ``panel``.

    The window has no partition but runs over the distinct periods only (one
    row per year), so it is tiny whatever the size of the panel.
    """
    periods = panel.select("period").where(F.col("period").isNotNull()).distinct()
    w = Window.orderBy("period")
    return periods.select("period", F.lag("period").over(w).alias("prev_period"))


def with_prev_period(df: DataFrame, cal: DataFrame) -> DataFrame:
    """Attach ``prev_period`` from a calendar.

    The calendar has one row per distinct period; AQE sees its size at run
    time and broadcasts it, or falls back to a shuffled join.
    """
    return df.join(cal, "period", "left")


def predecessor(requested: DataFrame, cal: DataFrame, column: str = "period", alias: str = "prev_period") -> DataFrame:
    """For each row, the greatest calendar period strictly below ``column``.

    The requested period need not exist in the calendar. Distinct requested
    periods and calendar periods are sorted together, requests before a
    calendar entry of the same value, and a running maximum over calendar
    entries gives each request its predecessor: no range or cross join, and
    the window sees only distinct period values.
    """
    asked = requested.select(F.col(column).alias("__p")).where(F.col("__p").isNotNull()).distinct().withColumn("__cal", F.lit(0))
    known = cal.select(F.col("period").alias("__p")).withColumn("__cal", F.lit(1))
    w = Window.orderBy("__p", "__cal").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = asked.unionByName(known).withColumn(alias, F.max(F.when(F.col("__cal") == 1, F.col("__p"))).over(w))
    found = both.where(F.col("__cal") == 0).select(F.col("__p").alias("__asked"), alias)
    return requested.join(found, requested[column] == found["__asked"], "left").drop("__asked")


def previous_observation(df: DataFrame, series: Sequence[str], take: dict[str, str], period: str = "period") -> DataFrame:
    """Values of the series' previous row (one row per series and period).

    ``take`` maps output names to columns read from the previous row. The
    window partition is one entity's series (a handful of periods), so it is
    small however large the table.
    """
    w = Window.partitionBy(*series).orderBy(period)
    return df.select("*", *[F.lag(c).over(w).alias(a) for a, c in take.items()])
