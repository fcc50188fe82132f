"""Runnable jobs over a folder of tables, one for each operator of this package."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.llm import bpe, collocations, credentials, language, mixing, pii, quality, shingle_join, simhash, substring_dedup, token_files, top_products
from peerscope.session import run_dir

BYTE_BPE = "byte_bpe_50k.json"


def tokenizer_path(name: str = BYTE_BPE) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def token_file_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token-id files, read them back, and return each document's place, length and checksum."""
    folder = run_dir(spark, "token_files")
    token_files.write_tokens(read_documents(spark, tables), folder, tokenizer_path())
    written = f"{folder}/read"
    token_files.digests(token_files.read_tokens(spark, folder)).write.parquet(written)
    return token_files.with_starts(spark.read.parquet(written))


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode all documents; return token counts and digests of ids and text."""
    return bpe.coding_digests(read_documents(spark, tables), tokenizer_path()).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    return simhash.near_duplicates(read_documents(spark, tables), shingle_words=4, radius=4)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; a third of the ids, chosen by checksum, is held out from learning."""
    docs = read_documents(spark, tables)
    return language.identify_languages(docs, F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 != 1, F.lit(False)))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document a mix of all sources takes: weights 1, 2, 3 in turn, at most three repeats."""
    return mixing.mix_report(read_documents(spark, tables), weights=(1, 2, 3), budget=1.0, max_repeats=3)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    measures = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity"]
    return quality.quality_report(read_documents(spark, tables)).select(*measures)


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document, disguised finds included."""
    found = pii.personal_data_report(read_documents(spark, tables))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")


def credential_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document; each document counts as a repository of the source that owns it."""
    return credentials.credential_report(credentials.find_credentials(read_documents(spark, tables), repository="doc_id", owner="source"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that begin earlier in the corpus."""
    left = substring_dedup.drop_repeated_passages(read_documents(spark, tables), length=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others, in steps of 1/1024."""
    vectors = top_products.quantized(spark.read.parquet(f"{tables}/embeddings.parquet"), scale=1024)
    return top_products.top_products(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def language_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Each language's 2000 phrases of two or three words that stand together most, out of those found ten times."""
    return collocations.mine_collocations(read_documents(spark, tables), top=2000, min_count=10, inside_percent=50)


def similar_shingle_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85% of their 4-word shingles."""
    return shingle_join.shingle_groups(read_documents(spark, tables), words=4, percent=85)
