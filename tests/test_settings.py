"""Results do not depend on the session's time zone or shuffle partitioning."""

from __future__ import annotations

import os

import pytest
from compare import diff, duck, spark_rows, unmatched
from peerscope import jobs
from peerscope.plans.duckdb_sql import QUERY_SQL


def test_time_zone_does_not_change_results(spark, data_root):
    folder = os.path.join(data_root, "odd")
    con = duck(folder)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        for name in ("delivery_quality_report", "panel_as_of_load"):
            only_spark, only_sql = diff(getattr(jobs, name)(spark, folder), con, QUERY_SQL[name])
            assert not only_spark and not only_sql, name
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_partitioning_does_not_change_results(spark, small_dir):
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append([spark_rows(getattr(jobs, q)(spark, small_dir)) for q in ("indicator_detail", "multi_cut_metric_ranking", "ranking_scan")])
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", parts)
    for a, b in zip(*results):
        left, right = unmatched(a, b)
        assert not left and not right


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_load_time_is_utc_in_every_session(spark, small_dir, tmp_path, zone):
    from pyspark.sql import functions as F

    panel = spark.read.parquet(f"{small_dir}/panel_scores.parquet").limit(1)
    second = F.timestamp_seconds(F.unix_seconds(F.lit("2020-06-30 12:00:00+00:00").cast("timestamp")) + F.col("shift"))
    rows = panel.drop("loaded_at", "entity_id").join(spark.createDataFrame([(1, -1), (2, 1)], "entity_id long, shift long")).withColumn("loaded_at", second)
    rows.drop("shift").write.parquet(f"{tmp_path}/panel_scores.parquet")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert [r.entity_id for r in jobs.panel_as_of_load(spark, str(tmp_path), "2020-06-30 12:00:00").collect()] == [1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
