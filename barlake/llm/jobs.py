"""Ready-made training-data jobs: each takes (spark, tables_dir) and covers its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import (
    contamination, divergence, embedding_links, language, mixing, packing, pii, quality, ranked_search, secrets, shingle_join, token_files,
    token_spans,
)
from barlake.llm.tokens import BYTE_FILE, WORD_FILE, tokenizer_path
from barlake.session import new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between vectors of equal label, and the group and keeper of each vector."""
    return embedding_links.link_vectors(_table(spark, tables_dir, "embeddings"))


def section_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return token_spans.section_tokens(_table(spark, tables_dir, "documents"), tokenizer_path(BYTE_FILE))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back and sum up each document's ids."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_path(WORD_FILE))
    ids = token_files.read_token_files(spark, path)
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = docs.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = language.learn(docs.where(~F.col("held_out")), tokenizer_path(language.PIECE_FILE))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_path(BYTE_FILE))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    return mixing.mix(_table(spark, tables_dir, "documents")).drop("source")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures, quality and verdict of every document."""
    return quality.score_documents(_table(spark, tables_dir, "documents"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the fixed kinds, all places, and how widely they are held."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    found = secrets.find_secrets(docs, owner="source", repository="source").drop("text")
    counts = [secrets.count_kind(F.col("secrets"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    base = F.filter("secrets", lambda x: x["kind"] != list(secrets.KINDS).index("mixed"))
    return found.select(
        "doc_id", *counts, F.sha2(secrets.listed(base), 256).alias("base_sha256"), secrets.listed(F.col("secrets")).alias("spans"),
        secrets.count_copied(F.col("secrets")).alias("n_copied"), secrets.count_owned(F.col("secrets")).alias("n_one_owner"),
    )


def private_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return pii.replace_personal_data(docs, key="documents")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near duplicates of every document: sets of five-word shingles at least 80% alike."""
    return shingle_join.link_documents(_table(spark, tables_dir, "documents"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of the benchmark, and a digest of the items they repeat."""
    found = contamination.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the wording of every source lies from the others of its language, and the terms that set it apart."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"))
