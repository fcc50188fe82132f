"""Connected components of a link table, by joins and aggregations only."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b): one row (node, component) per node.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then every node links its smaller
    neighbours to the smallest of them. Rows never outnumber the links, a node
    with many links is aggregated before it is shuffled, and each step is
    written to the shared folder, so a lost executor costs no earlier step.
    Links with a null end are ignored; no links give no rows.
    """
    spark, folder = links.sparkSession, run_dir(links.sparkSession, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.schema("a long, b long").parquet(os.path.join(folder, name))

    ordered = links.select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
    edges = written(ordered.where("a > b").distinct(), "0")
    step, before = 0, None
    while True:
        step += 1
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a")
        small = small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = written(small.select("e.a", "e.b").where("a > b").distinct(), str(step))
        # Edges of stars are final; a sum of hashes tells whether a step changed any.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
