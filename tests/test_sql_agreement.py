"""Every query that SQL can state agrees with its DuckDB statement.

Run over the small tables and over the deliberately dirty copy (nulls,
repeated rows, repeated keys, NaN and infinities).
"""

from __future__ import annotations

import os

import pytest

from compare import diff, duck
from peerscope import jobs
from peerscope.plans.duckdb_sql import QUERY_SQL

MARTS = [
    "panel_ingest", "facts_ingest", "entity_summary", "dimension_history", "indicator_detail", "region_summary",
    "ranking_movement", "peer_group_history", "multi_cut_metric_ranking", "indicator_peer_medians",
]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_dirty_tables_agree(spark, odd_dir, name):
    con = duck(odd_dir)
    only_spark, only_sql = diff(getattr(jobs, name)(spark, odd_dir), con, QUERY_SQL[name])
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])


@pytest.mark.parametrize("name", MARTS)
def test_small_tables_agree(spark, small_dir, name):
    con = duck(small_dir)
    only_spark, only_sql = diff(getattr(jobs, name)(spark, small_dir), con, QUERY_SQL[name])
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])
