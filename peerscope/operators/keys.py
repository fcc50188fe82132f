"""Keyed operations: null-safe joins, version selection and first rows.

All of them are aggregations or joins that Spark partitions by key. None
needs a window over a whole table or a row order that the data does not
carry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left", null_safe: Sequence[str] = ()) -> DataFrame:
    """Equi-join on same-named ``keys``; keys in ``null_safe`` match null with null.

    The result keeps the left key columns and every non-key column of the
    right side. Spark plans ``<=>`` keys as ordinary hash keys, so the join
    stays a hash or sort-merge join (or a broadcast when AQE finds the right
    side small at run time).
    """
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"]) if k in null_safe else left[k] == renamed[f"__r_{k}"]
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


# So many rows, wide ones too, are sorted within a few dozen MB of memory.
ROWS_A_TASK = 250_000
# Up to so many tasks, Spark writes each row straight to its task's file. Beyond that
# (``spark.shuffle.sort.bypassMergeThreshold``) it collects what it reads first, and large files spill.
DIRECT_TASKS = 200
# So many rows still fit, so this is what a task gets before there are more than ``DIRECT_TASKS``.
MOST_ROWS_A_TASK = 2_000_000


def dealt_out(df: DataFrame, *columns: str, in_ranges: bool = False) -> DataFrame:
    """``df`` with the rows of each value of ``columns`` in one task, and no more values in a task than it can sort in memory.

    Texts that recur take little space in a shuffle and much in memory. Spark
    joins shuffled partitions by their space there, so that on large tables
    the sorts after it would spill all rows to disk. The number of tasks is
    therefore taken from the number of rows, which Parquet files have at hand.
    With ``in_ranges`` each task gets a range of the values instead of scattered ones.
    """
    rows = df.count()
    tasks = max(min(rows // ROWS_A_TASK, DIRECT_TASKS), rows // MOST_ROWS_A_TASK)
    deal = df.repartitionByRange if in_ranges else df.repartition
    return deal(tasks, *columns) if tasks > df.sparkSession.sparkContext.defaultParallelism else deal(*columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], version: Sequence[str] = ("loaded_at", "row_no"), whole_rows: bool = False, ranges: Sequence[str] = ()) -> DataFrame:
    """Keep, per key, the row with the greatest version tuple.

    Rows are dealt out once, by the first key column alone, before anything is
    sorted. All that is compared then lies in one task, whose sort holds a
    share of the keys however large the files are. Neighbours in a delivery
    mostly share that column and their texts, so they stay together and take a
    fraction of the space in the shuffle, in what is written and wherever it
    is read. The first column needs many values, as an id has. Rows tied on
    the version are identical copies, as deliveries promise, so any of them
    is the answer.

    By default every column is taken with its own ``max_by`` over the same
    version order, which lets Spark prune the columns a downstream plan does
    not read. With ``whole_rows`` (the caller keeps every column, for example
    to write the table) one ``max`` over a struct of the row is cheaper.
    A null key value is a key of its own. With ``ranges``, some of the keys,
    each task gets a range of their values, as suits a table that is written by them.
    """
    version_of = F.struct(*[F.col(c) for c in version])
    rest = [c for c in df.columns if c not in keys and c not in version]
    df = dealt_out(df, *ranges, in_ranges=True) if ranges else dealt_out(df, keys[0])
    if whole_rows:
        best = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in (*version, *rest)])).alias("__row"))
        return best.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in (*version, *rest)]).select(*df.columns)
    best = df.groupBy(*keys).agg(F.max(version_of).alias("__version"), *[F.max_by(F.col(c), version_of).alias(c) for c in rest])
    return best.select(*keys, *[F.col(f"__version.{c}").alias(c) for c in version], *rest).select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], take: Sequence[str]) -> DataFrame:
    """Per key, the ``take`` columns of the row that is smallest by ``order``.

    ``order`` should end in columns that make it total within a key, so the
    choice is deterministic.
    """
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__t_{c}") for c in take])).alias("__first")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"__first.__t_{c}").alias(c) for c in take])




def per_distinct(df: DataFrame, column: str, expr, alias: str) -> DataFrame:
    """Add ``expr(column)`` computed once per distinct value of ``column``.

    For column functions that run in Python (Unicode folds), the function
    sees the few distinct values instead of every row; the result is joined
    back on the value, null matching null (AQE broadcasts the small side).
    """
    values = df.select(F.col(column).alias("__v")).distinct()
    mapped = values.select("__v", expr(F.col("__v")).alias(alias))
    return df.join(mapped, df[column].eqNullSafe(mapped["__v"]), "left").drop("__v")
