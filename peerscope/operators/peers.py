"""Peer-group statistics: group sizes, competition ranks, means, medians.

A peer group (period and region, maybe a cut or an indicator) can be very
large: one region may hold a third of all rows. So nothing here runs a
window over a whole peer group. Group statistics are aggregations with
map-side partial aggregation, joined back on the group key (AQE broadcasts
the small aggregate or splits skewed partitions). Ranks are computed from
counts per distinct score: a window runs only over that pre-aggregated
table, inside one range of scores. Rows are numbered in ``numbering``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscope.operators.keys import join_keys
from peerscope.session import written


def group_sizes(panel: DataFrame, keys: Sequence[str] = ("period", "region"), name: str = "entity", alias: str = "group_size") -> DataFrame:
    """Distinct non-null entity names per group; a null key value is a group."""
    return panel.groupBy(*keys).agg(F.count_distinct(name).alias(alias))


def attach(df: DataFrame, stats: DataFrame, keys: Sequence[str], null_safe: Sequence[str] = ("region", "subregion", "cut_value", "dimension", "indicator")) -> DataFrame:
    """Left-join per-group statistics back to rows, null keys matching."""
    return join_keys(df, stats, keys, "left", [k for k in keys if k in null_safe])


def attach_groups(df: DataFrame, stats: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join statistics of peer groups to rows; every key matches null with null.

    There are far fewer groups than rows. Their statistics are written first,
    so that Spark knows their size when it plans the join and sends them to
    the rows, instead of shuffling all rows to meet them.
    """
    return join_keys(df, written(stats, "groups"), keys, how, keys)


def competition_rank(
    df: DataFrame, group: Sequence[str], score: str, alias: str = "rank", descending: bool = True, width: float = 0.01,
) -> DataFrame:
    """Competition rank (1, 1, 3) of ``score`` within ``group``; null score, null rank.

    rank = 1 + number of rows of the group with a strictly better score.
    Rows are first counted per distinct (group, score). Distinct scores are
    then split into value ranges of ``width``: a window over range totals
    (one row per range) gives the rows in better ranges, and a window inside
    one range gives the better scores there. No task sees all the distinct
    scores of a large group; with scores on a 0-10 scale and the default
    width, a range holds at most a hundredth of a point.
    """
    tally = df.where(F.col(score).isNotNull()).groupBy(*group, score).agg(F.count(F.lit(1)).alias("__n"))
    by_score = F.col(score).desc() if descending else F.col(score).asc()
    tally = tally.withColumn("__b", F.floor(F.col(score) / F.lit(width)))
    ranges = tally.groupBy(*group, "__b").agg(F.sum("__n").alias("__bn"))
    by_range = F.col("__b").desc() if descending else F.col("__b").asc()
    before = Window.partitionBy(*group).orderBy(by_range).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(*group, "__b", F.coalesce(F.sum("__bn").over(before), F.lit(0)).alias("__better_ranges"))
    scored = join_keys(tally, offsets, [*group, "__b"], "inner", [*group, "__b"])
    inside = Window.partitionBy(*group, "__b").orderBy(by_score).rowsBetween(Window.unboundedPreceding, -1)
    ranks = scored.select(
        *group, score, (F.col("__better_ranges") + F.coalesce(F.sum("__n").over(inside), F.lit(0)) + 1).cast("long").alias(alias)
    )
    return join_keys(df, ranks, [*group, score], "left", [*group])


def means(df: DataFrame, group: Sequence[str], columns: dict[str, str]) -> DataFrame:
    """Mean of non-null values per group: ``{alias: column}``."""
    return df.groupBy(*group).agg(*[F.avg(c).alias(a) for a, c in columns.items()])


def value_range(c: Column, per_doubling: int = 64) -> Column:
    """Number of the range that a value lies in; ranges follow the order of the values.

    Each doubling of the magnitude has ``per_doubling`` ranges, so the cuts
    depend on the value alone and suit any scale. Zero has a range of its own.
    """
    size = F.floor(F.log2(F.abs(c)) * per_doubling) + 2000 * per_doubling
    return F.when(c > 0, size).when(c < 0, -size).otherwise(F.lit(0)).cast("long")


def exact_median(df: DataFrame, group: Sequence[str], value: str, alias: str = "median") -> DataFrame:
    """Exact interpolated median of ``value`` per group, with bounded work per task.

    Returns (group..., ``alias``, ``alias``_count) for groups with a non-null
    value. Values are first counted per range of values; a window over the
    range counts locates the one or two ranges holding the middle positions.
    Only the values in those are shuffled, and ordered one by one. So ``df`` is
    read twice, and should be a written table where it costs much to compute.
    For an even count the median is ``lo + (hi - lo) / 2``, the interpolation
    of Spark's ``median``.
    """
    tagged = df.where(F.col(value).isNotNull()).select(*group, value, value_range(F.col(value)).alias("__b"))
    ranges = tagged.groupBy(*group, "__b").agg(F.count(F.lit(1)).alias("__bn"))
    before = Window.partitionBy(*group).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        *group, "__b", "__bn",
        F.coalesce(F.sum("__bn").over(before), F.lit(0)).alias("__before"),
        F.sum("__bn").over(Window.partitionBy(*group)).alias("__total"),
    )
    ranges = ranges.withColumn("__k1", F.floor((F.col("__total") + 1) / 2)).withColumn("__k2", F.floor(F.col("__total") / 2) + 1)

    def holds(k: Column) -> Column:
        return (k > F.col("__before")) & (k <= F.col("__before") + F.col("__bn"))

    middle = ranges.where(holds(F.col("__k1")) | holds(F.col("__k2"))).select(*group, "__b", "__before", "__total", "__k1", "__k2")
    places = ["__before", "__total", "__k1", "__k2"]
    cand = attach_groups(tagged, middle, [*group, "__b"], "inner").groupBy(*group, "__b", value, *places).agg(F.count(F.lit(1)).alias("__n"))
    upto = Window.partitionBy(*group, "__b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cand = cand.withColumn("__end", F.col("__before") + F.sum("__n").over(upto)).withColumn("__start", F.col("__end") - F.col("__n") + 1)

    def at(k: str) -> Column:
        return F.max(F.when((F.col("__start") <= F.col(k)) & (F.col(k) <= F.col("__end")), F.col(value)))

    picked = cand.groupBy(*group).agg(at("__k1").alias("__lo"), at("__k2").alias("__hi"), F.max("__total").alias(f"{alias}_count"))
    return picked.select(*group, (F.col("__lo") + (F.col("__hi") - F.col("__lo")) * 0.5).alias(alias), F.col(f"{alias}_count").cast("long"))


def attach_medians(target: DataFrame, source: DataFrame, group: Sequence[str], columns: dict[str, str], min_count: int = 1) -> DataFrame:
    """Join to ``target`` the exact medians of ``source`` per group, ``{alias: column}``.

    A median is null when its group has fewer than ``min_count`` non-null
    values (or none). Group keys match null with null.
    """
    out = target
    for alias, column in columns.items():
        med = exact_median(source, group, column, alias)
        med = med.select(*group, F.when(F.col(f"{alias}_count") >= min_count, F.col(alias)).alias(alias))
        out = attach_groups(out, med, list(group))
    return out
