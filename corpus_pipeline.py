"""Corpus pipeline: from raw documents to the token ids of a mixed, clean training corpus.

Each stage takes the documents that its predecessor kept and, but for the
last, returns the same columns. ``run`` writes every stage's result as Parquet
in the session's shared folder and reads it again, so a lost executor costs no
finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerscope.llm import bpe, mixing, pii, quality, simhash
from peerscope.llm.queries import read_documents, tokenizer_path
from peerscope.session import run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or fall outside their language's perplexity band."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: 4-word shingles, at most 4 differing bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask emails, IP addresses, card and phone numbers, disguised ones too."""
    return pii.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by source weight, as many words as there are; small sources repeat up to three times."""
    return mixing.mix(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text by its token ids."""
    return bpe.encode_texts(docs, tokenizer_path()).drop("text")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mix", mix_sources),
    ("encode", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; return the encoded corpus."""
    docs, folder = read_documents(spark, sf_dir), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
