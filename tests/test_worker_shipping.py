"""The Python functions run on workers that cannot import the package."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, {repo!r})
    from peerscope.session import local_session
    from peerscope.functions.text import slug, search_fold
    from peerscope.sources.headers import normalize_headers
    from peerscope import schema
    spark = local_session(cores=2, shuffle_partitions=2)
    df = spark.createDataFrame([("Ação Social",)], "s string")
    row = df.select(slug(df.s).alias("k"), search_fold(df.s).alias("f")).first()
    heads = normalize_headers(spark.createDataFrame([("w", 0, "Nota"), ("w", 1, "nota")], schema.HEADERS))
    print(row.k, row.f, ",".join(r.column_name for r in heads.orderBy("position").collect()))
    spark.stop()
    """
)


def test_udfs_run_without_the_package_on_worker_paths(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(repo=REPO)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert out.stdout.strip().splitlines()[-1] == "acao_social acao social nota,nota_2"
