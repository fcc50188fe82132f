"""Properties of the peer operators against brute force on generated groups."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from peerscope.operators.keys import latest_per_key
from peerscope.operators.numbering import number_rows
from peerscope.operators.peers import competition_rank

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["r1", "r2", None]),
        st.one_of(st.none(), st.integers(1, 3000)),
        st.one_of(st.none(), st.integers(1, 40)),
        st.integers(1, 10_000),
    ),
    min_size=1,
    max_size=60,
    unique_by=lambda t: t[3],
)


@settings(max_examples=12, deadline=None)
@given(rows_strategy)
def test_numbering_equals_row_number(spark, rows):
    df = spark.createDataFrame(rows, "g string, a long, b long, id long").repartition(3)
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last(), F.col("id").asc()]
    for group in (["g"], []):
        got = {r.id: r.ordinal for r in number_rows(df, order, group).collect()}
        want = {r.id: r.n for r in df.select("id", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).alias("n")).collect()}
        assert got == want
    assert number_rows(df.limit(0), order).count() == 0


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.one_of(st.none(), st.sampled_from([1.0, 2.5, 2.5, 7.0, 0.0, -3.25, 2.49]))), min_size=1, max_size=40),
    st.sampled_from([0.01, 3.0]),
)
def test_competition_rank_is_one_plus_strictly_better(spark, rows, width):
    data = [(g, s, i) for i, (g, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, s double, i long")
    got = {r.i: r.rank for r in competition_rank(df, ["g"], "s", width=width).collect()}
    for g, s, i in data:
        want = None if s is None else 1 + sum(1 for g2, s2, _ in data if g2 == g and s2 is not None and s2 > s)
        assert got[i] == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 5), st.integers(0, 3), st.integers(0, 3), st.integers(0, 9)), min_size=1, max_size=40))
def test_latest_version_per_key(spark, rows):
    # Rows equal in key and version carry the same value, as deliveries promise.
    data = [(k, v1, v2, (k * 7 + v1 * 3 + v2) % 11) for k, v1, v2, _ in rows]
    df = spark.createDataFrame(data, "k long, v1 long, v2 long, x long").repartition(4)
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ("v1", "v2")).collect())
    best = {}
    for r in data:
        if r[0] not in best or (r[1], r[2]) > (best[r[0]][1], best[r[0]][2]):
            best[r[0]] = r
    assert got == sorted(best.values())


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 5), st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=40))
def test_whole_row_and_pruned_forms_agree(spark, rows):
    data = [(k, v1, v2, (k * 7 + v1 * 3 + v2) % 11, f"t{k}{v1}") for k, v1, v2 in rows]
    df = spark.createDataFrame(data, "k long, v1 long, v2 long, x long, s string")
    a = sorted(tuple(r) for r in latest_per_key(df, ["k"], ("v1", "v2")).collect())
    b = sorted(tuple(r) for r in latest_per_key(df, ["k"], ("v1", "v2"), whole_rows=True).collect())
    assert a == b


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False), st.sampled_from([1.0, 2.0, 2.0]))), min_size=1, max_size=80),
)
def test_exact_median_matches_spark_median(spark, rows):
    from peerscope.operators.peers import exact_median

    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.m, r.m_count) for r in exact_median(df, ["g"], "v", "m").collect()}
    want = {r.g: (r.m, r.n) for r in df.groupBy("g").agg(F.median("v").alias("m"), F.count("v").alias("n")).where("n > 0").collect()}
    assert got.keys() == want.keys()
    for g, (m, n) in want.items():
        assert got[g][1] == n and abs(got[g][0] - m) <= 1e-9 * max(1.0, abs(m)), (g, got[g], m)


def test_one_rank_shared_by_half_a_group_is_spread(spark):
    names = [None, "Água Boa", "São João", "São José", "Sa", "zeta", "Alto"]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(40_000).select(F.lit("g").alias("g"), F.when(F.col("id") % 2 == 0, 5).otherwise(F.col("id") % 900).alias("a"), F.element_at(F.lit(names), (F.col("id") % 7 + 1).cast("int")).alias("name"), "id")
        order = [F.col("a").asc_nulls_last(), F.col("name").asc_nulls_last(), F.col("id").asc()]
        got = number_rows(rows, order, ["g"])
        tied = [spark.read.parquet(f).where("a = 5").count() for f in got.inputFiles()]
        assert sum(tied) > 20_000 and max(tied) < 10_000
        want = rows.withColumn("ordinal", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("long"))
        assert got.exceptAll(want).count() == 0 == want.exceptAll(got).count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
