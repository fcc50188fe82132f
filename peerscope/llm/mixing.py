"""Mixing sources to target weights by weighted fair queueing.

Every source's documents are shuffled, again for each repeat, and stand in
line. A document finishes at a virtual time: the words of its source up to and
with it, divided by the source's weight. Taking documents in that order serves
all sources in proportion to their weights at any point, and a source that has
used up its repeats leaves its share to the others. The mix is the order's
beginning, up to the budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerscope.session import run_dir

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12


def word_count(text):
    """Words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...] = (1, 2, 3), budget: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """Per row of ``totals`` (source, source_size): its weight and target in words.

    Sources take ``weights`` in turn, by code point with null last. They share
    ``budget`` times all words by weight; a target stops at ``max_repeats``
    times the source's words and the excess is shared by weight among the
    rest. There is one row per source in the running sums.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    rows = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    rows = rows.withColumn("most", F.col("source_size") * float(max_repeats)).withColumn("all_words", F.sum("source_size").over(Window.partitionBy()) * float(budget))
    # Sources that reach their limit first come first: each level is what is left, shared by the weights from here on.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.col("all_words") - full) / open_weight)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(Window.partitionBy())
    return rows.withColumn("target", F.least(F.col("most"), F.coalesce(level * F.col("weight"), F.col("most")))).select("source", "source_size", "weight", "target")


def mix_plan(items: DataFrame, weights: tuple[float, ...] = (1, 2, 3), budget: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """How often the mix takes each document.

    ``items`` has doc_id, source and size. Rows that agree in all three are
    mixed as one. Returns these with source_size, target and ``copies``, the
    times it is taken: 0 to ``max_repeats``. The same rows give the same mix
    in whatever order they come. A null id or source is a value like others.
    """
    spark, folder = items.sparkSession, run_dir(items.sparkSession, "mix")
    items.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items").withColumn("words", F.col("size") * F.col("rows"))
    targets = source_targets(items.groupBy("source").agg(F.sum("words").alias("source_size")), weights, budget, max_repeats)
    targets.write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")

    # A running sum in two steps, so that no source is one task: over buckets of the shuffled order, then inside each.
    line = items.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    line = line.withColumn("place", F.xxhash64("doc_id", "size", "repeat")).withColumn("bucket", F.shiftright("place", 64 - BUCKET_BITS))
    buckets = line.groupBy("source", "repeat", "bucket").agg(F.sum("words").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("repeat", "bucket")) - F.col("n")
    buckets = buckets.select(F.col("source").alias("s"), F.col("repeat").alias("r"), F.col("bucket").alias("b"), before.alias("before"))
    inside = F.sum("words").over(Window.partitionBy("source", "repeat", "bucket").orderBy("place", "doc_id", "size"))
    line = line.withColumn("inside", inside)
    line = line.join(buckets, line.source.eqNullSafe(buckets.s) & (line.repeat == buckets.r) & (line.bucket == buckets.b))
    shares = targets.select(F.col("source").alias("t"), "weight")
    line = line.join(shares, line.source.eqNullSafe(shares.t)).withColumn("finish", (F.col("before") + F.col("inside")) / F.col("weight"))

    order = ["finish", "source", "doc_id", "size", "repeat"]
    line = line.select(*order, "words").repartitionByRange(*order).withColumn("slot", F.spark_partition_id())
    line.write.parquet(f"{folder}/order")
    line = spark.read.parquet(f"{folder}/order")
    slots = line.groupBy("slot").agg(F.sum("words").alias("n"))
    slots = slots.select("slot", (F.sum("n").over(Window.orderBy("slot")) - F.col("n")).alias("before"))
    upto = F.col("before") + F.sum("words").over(Window.partitionBy("slot").orderBy(*order))
    total = targets.agg((F.sum("source_size") * float(budget)).alias("total"))
    taken = line.join(slots, "slot").withColumn("upto", upto).join(F.broadcast(total)).where("upto <= total")
    copies = taken.groupBy("doc_id", "source", "size").agg(F.count("*").cast("int").alias("copies"))

    same = items.doc_id.eqNullSafe(copies.doc_id) & items.source.eqNullSafe(copies.source) & (items["size"] == copies["size"])
    counted = items.join(copies, same, "left").select(items.doc_id, items.source, items["size"], "rows", F.coalesce("copies", F.lit(0)).alias("copies"))
    of = targets.select(F.col("source").alias("t"), "source_size", "target")
    return counted.join(of, counted.source.eqNullSafe(of.t)).drop("t")


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), budget: float = 1.0, max_repeats: int = 3, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as many times as the mix takes it, with their columns unchanged."""
    # The size is a column before anything is joined, so that each text's words are counted once for the plan and once for the join.
    sized = docs.withColumn("__size", word_count(docs[text]))
    plan = mix_plan(sized.select(sized[doc_id].alias("doc_id"), sized[source].alias("source"), F.col("__size").alias("size")), weights, budget, max_repeats)
    plan = plan.where("copies > 0").select(F.col("doc_id").alias("__doc_id"), F.col("source").alias("__source"), F.col("size").alias("__taken"), F.col("copies").alias("__copies"))
    same = sized[doc_id].eqNullSafe(plan["__doc_id"]) & sized[source].eqNullSafe(plan["__source"]) & (sized["__size"] == plan["__taken"])
    return sized.join(plan, same).withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*[sized[c] for c in docs.columns])


def mix_report(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), budget: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """Per row of ``docs`` (doc_id, source, text): doc_id, size, source_size, target and taken, the words that the mix takes of it."""
    plan = mix_plan(docs.select("doc_id", "source", word_count(docs.text).alias("size")), weights, budget, max_repeats)
    every = plan.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    return every.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
