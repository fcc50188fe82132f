"""Operators on tables against brute force, on small tables with odd rows; all texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerscope.llm import bpe, components, credentials, language, mixing, pii, quality, simhash, substring_dedup, token_files, top_products
from peerscope.llm.queries import tokenizer_path
from peerscope.llm.units import unpack

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, fingerprint string"


def documents(spark, n: int = 60):
    """Documents with copies, shared passages, nulls, an empty and a long text, repeated rows and columns with clashing names."""
    pick = random.Random(4)
    vocabulary = {"en": "the of and to in is that for it was on with as by from house river stone".split(), "de": "der die und das nicht mit ein auch sich werden haus fluss über schön stein".split()}
    passage = " ".join(pick.choices(vocabulary["en"], k=40))
    rows = []
    for i in range(n):
        lang = "de" if i % 3 == 0 else "en"
        text = " ".join(pick.choices(vocabulary[lang], k=pick.randint(5, 120)))
        text = rows[i - 1][1] if i % 10 == 9 else f"{text} {passage} end{i}" if i % 7 == 0 else text
        rows.append((i, text, lang, f"s{i % 4}" if i % 5 else None, len(text), "x", "y"))
    rows += [(n, None, None, None, None, None, None), (n + 1, "", "en", "s1", 0, None, None), (n + 2, "word " * 30_000, "en", "s1", 150_000, None, None), rows[3], rows[3], (None, "no id here", "en", "s0", 10, None, None)]
    return spark.createDataFrame(rows, SCHEMA), rows


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_files_round_trip_and_selected_documents(spark, tmp_path):
    docs, rows = documents(spark)
    index = token_files.write_tokens(docs, str(tmp_path / "all"), tokenizer_path())
    ordered = sorted(((i is not None, i or 0, t or "") for i, t, *_ in rows))
    encoder, start, want = token_files.LibraryEncoder(tokenizer_path()), 0, []
    for known, i, text in ordered:
        size = len(encoder.encode(text)) // 4 + 1
        want.append((i if known else None, start, size))
        start += size
    got = token_files.with_starts(token_files.digests(token_files.read_tokens(spark, str(tmp_path / "all")))).collect()
    assert sorted(((r.doc_id, r.start, r.n_tokens) for r in got), key=lambda r: r[1]) == want
    one = token_files.read_tokens(spark, str(tmp_path / "all"), index.where("doc_id = 7")).collect()
    assert len(one) == 1 and unpack(one[0].tokens)[-1] == 0
    token_files.write_tokens(empty(spark), str(tmp_path / "none"), tokenizer_path())
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_bpe_round_trip_on_tables(spark):
    docs, rows = documents(spark)
    back = bpe.decode_texts(bpe.encode_texts(docs, tokenizer_path()).drop("text"), tokenizer_path())
    assert sorted((r.doc_id or -1, r.text) for r in back.collect()) == sorted((r[0] or -1, r[1] or "") for r in rows)
    assert bpe.coding_digests(empty(spark), tokenizer_path()).count() == 0


def reachable(links: list[tuple[int, int]]) -> dict[int, int]:
    least = {n: n for link in links for n in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_paths_stars_and_rings(spark):
    links = [(k, k + 1) for k in range(1, 30)] + [(100, k) for k in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == reachable(links)
    assert len(found) == len(reachable(links))
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_links_of_crowded_buckets(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 16)
    draw = np.random.default_rng(0)
    values = draw.integers(0, 1 << 63, 12, dtype=np.uint64)[draw.integers(0, 12, 250)]
    for _ in range(4):
        values = values ^ (np.uint64(1) << draw.integers(0, 64, 250).astype(np.uint64))
    values = np.unique(values).view(np.int64)
    near = np.bitwise_count(values.view(np.uint64)[:, None] ^ values.view(np.uint64)) <= 4
    links = [(int(values[a]), int(values[b])) for a, b in zip(*np.nonzero(np.triu(near, 1)))]
    found = simhash.near_links(spark.createDataFrame([(int(v),) for v in values], "fingerprint long"), radius=4).collect()
    assert reachable([(r.a, r.b) for r in found]) == reachable(links)


def test_one_document_of_each_group_stays(spark):
    docs, rows = documents(spark)
    left = simhash.drop_near_duplicates(docs).collect()
    kept = [r.doc_id for r in left]
    assert 8 in kept and 9 not in kept and kept.count(3) == 1 and None in kept
    assert {r.text for r in left if r.text} <= {r[1] for r in rows}
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_one_row_of_a_group_stays_without_unique_ids(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(None, text), (None, text), (7, "other words stand in this text"), (None, "other words stand in this text"), (8, "Some more words of a text"), (8, "some more words of a text")]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in left) == [(0, text), (7, rows[2][1]), (8, rows[5][1])]


def test_languages_of_held_out_texts(spark):
    pick = random.Random(9)
    spoken = {"en": "the of and to in is that for it was on with as by from house river stone".split(), "de": "der die und das nicht mit ein auch sich werden haus fluss über schön stein".split()}
    rows = [(i, " ".join(pick.choices(spoken[lang], k=12)), lang) for i in range(200) for lang in [pick.choice(["en", "de"])]]
    odd = [(900, None, "en"), (901, "", "de"), (902, "123 !", None), (903, "the house", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(docs, F.col("doc_id") % 4 != 1).collect()}
    held_out = [(i, lang) for i, _, lang in rows if found[i].held_out]
    assert len(held_out) == 50 and sum(found[i].lang_pred == lang for i, lang in held_out) >= 49
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "en"]
    assert language.identify_languages(empty(spark), F.lit(True)).count() == 0


def test_mix_reaches_targets_and_repeats_itself(spark):
    draw = random.Random(8)
    items = [(i, None if i % 6 == 0 else f"s{i % 6}", draw.randint(0, 9)) for i in range(3000)]
    table = spark.createDataFrame(items, "doc_id long, source string, size long")
    plan = mixing.mix_plan(table).collect()
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 20
    assert max(r.copies for r in plan) <= 3 and abs(sum({r.source: r.target for r in plan}.values()) - sum(i[2] for i in items)) < 1e-6
    again = mixing.mix_plan(table.orderBy(F.desc("doc_id")).repartition(5)).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in plan)


def test_mix_keeps_columns_and_odd_rows(spark):
    docs, _ = documents(spark)
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix_report(docs).count() == docs.count()
    assert mixing.mix(empty(spark)).count() == 0


def test_credentials_of_many_owners_are_copied(spark):
    # Keys made up for the test.
    shared, own = "ghp_" + "Zx" * 18, "ghp_" + "Yw" * 18
    rows = [(i, f"key {shared}" + (f" and {own}" if i == 0 else ""), f"o{i}") for i in range(4)] + [(9, None, None)]
    found = credentials.find_credentials(spark.createDataFrame(rows, "doc_id long, text string, owner string"), "doc_id", "owner")
    report = {r.doc_id: r for r in credentials.credential_report(found).collect()}
    assert report[0].spans == f"key:{49}:{89}" and report[1].spans == report[9].spans == ""
    assert report[0].n_live == 1 and report[0].n_copied == 1


def test_quality_and_masking_on_odd_rows(spark):
    docs, rows = documents(spark)
    report = quality.quality_report(docs).collect()
    assert len(report) == len(rows) and all(r.base_failed for r in report if r.n_words < 50)
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(docs).count() == sum(r.kept for r in report)
    assert quality.quality_report(empty(spark)).count() == 0
    assert pii.mask_personal_data(docs).columns == docs.columns


def test_copies_do_not_narrow_the_perplexity_band(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 200))) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:1] * 90)), "doc_id long, text string").withColumn("lang", F.lit("xx"))
    assert quality.keep_good(docs).count() == 120
    same = docs.where("doc_id >= 30").withColumn("text", F.concat("text", F.repeat(F.lit(" "), F.col("doc_id").cast("int"))))
    assert quality.keep_good(same.unionByName(docs.limit(20))).count() == 110


def passages(rows: list[tuple], length: int) -> dict[int, tuple[int, str]]:
    seen, out = set(), {}
    for i, text in sorted(rows):
        words, inside = (text or "").split(), set()
        for k in range(len(words) - length + 1):
            run = tuple(words[k : k + length])
            inside |= set(range(k, k + length)) if run in seen else set()
            seen.add(run)
        out[i] = len(inside), " ".join(w for k, w in enumerate(words) if k not in inside)
    return out


@pytest.mark.parametrize("length", [8, 20])
def test_repeated_passages_match_brute_force(spark, length):
    docs, rows = documents(spark)
    plain = {(r[0], r[1]) for r in rows if r[0] is not None}
    found = substring_dedup.drop_repeated_passages(docs.where("doc_id is not null").distinct(), length).collect()
    assert {r.doc_id: (r.n_removed, r.text) for r in found} == passages(list(plain), length)
    assert substring_dedup.drop_repeated_passages(docs, length).count() == len(rows)
    assert substring_dedup.drop_repeated_passages(empty(spark), length).count() == 0


@pytest.mark.parametrize("spread", [0.0, 3.0])
def test_top_products_match_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(top_products, "BUCKET", 32)
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(400, 8)) * np.exp(spread * draw.random((400, 1)))
    vectors[5] = vectors[6]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None, 1.0]), (902, [float("nan")] * 8), (None, [1.0] * 8)]
    whole = np.floor(1024 * vectors).astype(int)
    want = set()
    for q in range(0, 400, 20):
        order = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:10]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(order)}
    table = top_products.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 1024)
    assert {tuple(r) for r in top_products.top_products(table.where("vec_id % 20 = 0"), table).collect()} == want


def test_buckets_too_short_for_a_query_are_never_joined_with_it(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BUCKET", 32)
    pairs, join = [], top_products.pairs_that_matter
    monkeypatch.setattr(top_products, "pairs_that_matter", lambda asked, buckets: pairs.append((join(asked, buckets).count(), asked.count() * buckets.count())) or join(asked, buckets))
    draw = np.random.default_rng(3)
    vectors = np.floor(1000 * np.abs(draw.normal(size=(640, 4))) * np.where(np.arange(640) < 40, 50, 1)[:, None])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    got = {(r.query_id, r.vec_id) for r in top_products.top_products(table.where("vec_id % 50 = 0"), table, 5).collect()}
    scores = (vectors @ vectors.T).astype(int)
    assert got == {(q, i) for q in range(0, 640, 50) for _, i in sorted((-scores[q, i], i) for i in range(640) if i != q)[:5]}
    (joined, all_pairs), = pairs
    assert 0 < joined < all_pairs / 3


def test_good_documents_keep_their_columns_and_odd_languages(spark):
    text = " ".join(f"word{i % 70} and{i % 11}" for i in range(120))
    rows = [(i, f"{text} {i}", "en", "mine") for i in range(20)] + [(30, "\u00a0", "odd", "mine"), (31, None, None, "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality string")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.quality) for r in kept.collect()} == {(i, "mine") for i in range(20)}
    assert {r.doc_id for r in quality.quality_report(docs).where("not kept").collect()} == {30, 31}
