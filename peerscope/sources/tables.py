"""Reading delivered tables with a declared schema.

A delivery is read with whatever schema its files carry, checked against the
declared one (a missing column fails the job, naming it), then projected and
cast to the declared types. The projection keeps column pruning and filter
pushdown intact: only the columns a plan uses reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscope import schema


class MissingColumnsError(ValueError):
    """A delivered table lacks required columns."""


def as_whole_number(c: F.Column) -> F.Column:
    """Text or decimals as a whole number: ``3.0`` is 3, text that is no number is null, a fraction is an error."""
    exact = c.try_cast("decimal(38, 9)")
    whole = exact.try_cast("long")
    return F.when(exact == whole, whole).when(exact.isNotNull(), F.raise_error(F.concat(F.lit("not a whole number: "), c.cast("string"))).cast("long"))


def conform(df: DataFrame, declared: T.StructType, table: str = "table", required: tuple[str, ...] | None = None) -> DataFrame:
    """Check required columns, add optional ones as null, cast and order.

    ``required`` defaults to every declared column. A column delivered with
    another type is converted leniently (``try_cast``): a cell that does not
    parse becomes null instead of failing the job. Only a fraction in a column
    of whole numbers (an id or a rank) is an error, since any value put in its
    place would be wrong.
    """
    present = set(df.columns)
    needed = [f.name for f in declared.fields] if required is None else list(required)
    missing = [c for c in needed if c not in present]
    if missing:
        raise MissingColumnsError(f"{table}: missing required column(s): {', '.join(missing)}")
    cols = []
    for f in declared.fields:
        if f.name in present:
            actual, c = df.schema[f.name].dataType, F.col(f.name)
            if f.dataType == T.LongType() and isinstance(actual, (T.StringType, T.FractionalType)):
                c = as_whole_number(c)
            elif actual != f.dataType:
                c = c.try_cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def table_path(tables_dir: str, name: str) -> str:
    """Where a table of this name lies in a folder, whether delivered or written by a refresh."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, required: tuple[str, ...] | None = None) -> DataFrame:
    """Read one delivered table of ``tables_dir`` with its declared schema."""
    raw = spark.read.parquet(table_path(tables_dir, name))
    return conform(raw, schema.TABLES[name], name, required)


def scan(
    spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None, **equals
) -> DataFrame:
    """A slice of a delivered or written table: selected columns, ANDed equality filters.

    Filters whose value is None are skipped, so optional selectors can be
    passed straight through; the rest reach the Parquet scan as pushed
    filters, and only the selected columns are read.
    """
    df = read_table(spark, tables_dir, name) if name in schema.TABLES else spark.read.parquet(table_path(tables_dir, name))
    for column, value in equals.items():
        if value is not None:
            df = df.where(F.col(column) == F.lit(value))
    return df.select(*columns) if columns else df
