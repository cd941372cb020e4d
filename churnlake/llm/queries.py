"""The operators of this package applied to a folder's tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm import (centroids, exact_dedup, language, mixing, packing, sharding, simhash, url_filters,
                           vectors, warc)
from churnlake.session import new_work_dir

SHINGLE_WORDS = 3
FINGERPRINT_BITS = 2
ARCHIVE_DATE = "2026-07-01T00:00:00Z"
URL_RULES = """
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
"""


def word_tokenizer_path() -> str:
    """The word tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the quarter of all documents whose labels no model may see."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, then find and read each record through the index."""
    return warc.archive_and_read(spark, _read(spark, folder, "pages"), new_work_dir(spark, "warc"), ARCHIVE_DATE)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, none larger than the byte limit."""
    return sharding.assign_shards(_read(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces with their places in training sequences."""
    return packing.packed_sequences(_read(spark, folder, "documents"), word_tokenizer_path())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a network trained on those not held out."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    model = language.train_language_model(docs.where(~F.col("held_out")))
    return language.predict_languages(docs.select("doc_id", "held_out", "text"), model)


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-equal embeddings."""
    return vectors.near_vectors(_read(spark, folder, "embeddings"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mixture(_read(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups of near duplicates they form."""
    return simhash.near_duplicates(_read(spark, folder, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which of each group stays."""
    return exact_dedup.exact_duplicates(_read(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings in eight clusters, with each cluster's spread and a digest of its centroid."""
    found = centroids.cluster_vectors(_read(spark, folder, "embeddings"), clusters=8, rounds=10, seed=3, dimensions=64)
    numbers = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(numbers, 256)).drop("centroid")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    rules = spark.sql(f"SELECT * FROM VALUES {URL_RULES} AS rules(host, path, verdict)")
    return url_filters.judge_urls(_read(spark, folder, "pages"), rules)
