"""Streaming upserts equal the batch ingest whatever the batch split, order and restarts."""

from __future__ import annotations

import os
import random
import shutil

import pytest
from builders import fact_rows
from compare import spark_rows, unmatched
from pyspark.sql import functions as F

from peerscope import jobs


def split_into_files(df, folder: str, parts: int, seed: int) -> list[str]:
    """Write ``df`` as ``parts`` files of shuffled rows; return their folders in a shuffled order."""
    rows = df.withColumn("__part", (F.rand(seed) * parts).cast("int"))
    names = []
    for p in range(parts):
        path = os.path.join(folder, f"part-{p:03d}")
        rows.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(path)
        names.append(path)
    random.Random(seed).shuffle(names)
    return names


def deliver(paths: list[str], landing: str) -> None:
    """Copy delivery files into the landing folder one by one, as an upstream system would."""
    os.makedirs(landing, exist_ok=True)
    for path in paths:
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                shutil.copyfile(os.path.join(path, f), os.path.join(landing, f"{os.path.basename(path)}-{f}"))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def same(a, b):
    x, y = unmatched(spark_rows(a), spark_rows(b.select(*a.columns)))
    assert not x and not y, (x[:3], y[:3])


def test_table_of_one_delivery_is_read_as_it_lies(spark, tmp_path):
    fact_rows(spark, [{"entity_id": 1, "period": p} for p in (2021, 2022, 2022)]).write.parquet(str(tmp_path / "indicator_facts.parquet"))
    facts = jobs.stream_fact_deliveries(spark, str(tmp_path))
    assert sorted((r.period, r.row_no) for r in facts.collect()) == [(2021, 1), (2022, 3)]
    assert "Exchange" not in facts._jdf.queryExecution().executedPlan().toString()
