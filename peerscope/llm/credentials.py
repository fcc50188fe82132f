"""Credentials in texts, told apart from copied examples by who owns them.

A key from a tutorial turns up in many repositories of many owners, a live one
in those of its owner. So the hashes of all candidates are counted over the
corpus by distinct repositories and owners. Candidates in a provider's format
are added to the plain finds where they belong to few owners.
"""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.session import run_dir

KINDS = ("assign", "access", "hex", "key")
ASSIGNED = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]{16,}")
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
# Formats of well-known providers' keys, signed web tokens and private key blocks.
PROVIDER_KEY = re.compile(
    r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{60,}|glpat-[A-Za-z0-9_-]{20,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}|[rs]k_live_[A-Za-z0-9]{16,}"
    r"|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{40,}"
)
CANDIDATES = "array<struct<start: int, `end`: int, kind: string, digest: long>>"


def find_candidates(text: str | None) -> list[tuple[int, int, str, int]]:
    """(start, end, kind, hash of the credential) of all candidates, by start and then kind as in ``KINDS``."""
    text = text or ""
    found = [(m, "assign", m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m, "access", m[0]) for m in ACCESS_ID.finditer(text)]
    found += [(m, "hex", m[0]) for m in LONG_HEX.finditer(text)]
    found += [(m, "key", m[0]) for m in PROVIDER_KEY.finditer(text)]
    found.sort(key=lambda f: (f[0].start(), KINDS.index(f[1])))
    return [(*m.span(), kind, xxhash.xxh64_intdigest(value.encode()) - (1 << 63)) for m, kind, value in found]


def ownership(candidates: DataFrame, copied_from: int = 3) -> DataFrame:
    """Per digest of ``candidates`` (digest, repository, owner): repositories, owners, and ``copied``: whether ``copied_from`` owners or more have it.

    Repeats are dropped before rows meet by digest, so an example that a third
    of all documents hold comes as one row per repository. Null counts as no
    repository and no owner.
    """
    repositories = candidates.select("digest", "repository").distinct().groupBy("digest").agg(F.count("repository").alias("repositories"))
    owners = candidates.select("digest", "owner").distinct().groupBy("digest").agg(F.count("owner").alias("owners"))
    return repositories.join(owners, "digest").withColumn("copied", F.col("owners") >= copied_from)


def find_credentials(docs: DataFrame, repository: str, owner: str, copied_from: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Candidates of every document with their ownership.

    Returns doc_id and ``found``, an array of structs (start, end, kind,
    owners, repositories, copied) by start and kind; empty if there are none
    or the text is null. Repeated rows each have their own result.
    """
    spark, path = docs.sparkSession, f"{run_dir(docs.sparkSession, 'credentials')}/candidates"
    find = F.udf(find_candidates, CANDIDATES, useArrow=True)
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[repository].cast("string").alias("repository"), docs[owner].cast("string").alias("owner"), find(docs[text]).alias("candidates"))
    rows.withColumn("row", F.uuid()).write.parquet(path)
    rows = spark.read.parquet(path)
    single = rows.select("row", "repository", "owner", F.explode("candidates").alias("c")).select("row", "repository", "owner", "c.*")
    judged = single.join(ownership(single, copied_from), "digest")
    details = F.struct("start", F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).alias("place"), "end", "kind", "owners", "repositories", "copied")
    per_row = judged.groupBy("row").agg(F.sort_array(F.collect_list(details)).alias("found"))
    found = rows.select("row", "doc_id").join(per_row, "row", "left")
    return found.select("doc_id", F.coalesce("found", F.array().cast(per_row.schema["found"].dataType)).alias("found"))


def credential_report(found: DataFrame) -> DataFrame:
    """Of ``find_credentials``: counts of plain finds by kind, the SHA-256 of their list, and the list of all spans.

    All plain finds are listed; provider keys only if few owners have them.
    ``n_live`` counts the finds that belong to one owner, ``n_copied`` those
    that are widely copied.
    """
    plain = F.filter("found", lambda f: f.kind != "key")
    every = F.filter("found", lambda f: (f.kind != "key") | ~f.copied)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")

    def count(test):
        return F.size(F.filter("found", test)).cast("long")

    def of_kind(kind):
        return lambda f: f.kind == kind

    return found.select(
        "doc_id",
        *[count(of_kind(k)).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(every).alias("spans"),
        count(lambda f: f.owners <= 1).alias("n_live"), count(lambda f: f.copied).alias("n_copied"),
    )
