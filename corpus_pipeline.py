"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables_dir) over all that the stage before it
kept.  Between stages the documents are written as Parquet, so a lost executor costs the
running stage's tasks only.  All stages but the last return the columns they were given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import mixing, packing, quality, secrets, shingle_join
from barlake.llm.components import kept, sent_if_few
from barlake.llm.tokens import BYTE_FILE, tokenizer_path
from barlake.session import new_work_dir
from barlake.sources.paths import remove_path


#: Names of helper columns that no input should have.
ROW, DOCUMENT, COPIES, COPY = "_corpus_row", "_corpus_document", "_corpus_copies", "_corpus_copy"


def _row() -> Column:
    """What tells rows apart; rows with the same id and text share it and are treated alike."""
    return F.xxhash64("doc_id", F.col("text").isNull(), "text").alias(ROW)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, among them null and empty texts."""
    good = quality.score_documents(docs.select("text", _row()), keep=(ROW,)).where("kept").select(ROW)
    return docs.withColumn(ROW, _row()).join(good, ROW, "left_semi").drop(ROW)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Rows that share a doc_id count as one document and stay or go together; rows without
    one all stay.
    """
    copies = shingle_join.link_documents(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(sent_if_few(kept(copies)), "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret in the texts; all documents stay."""
    whole = docs.select("text", "source", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias(DOCUMENT))
    masked = secrets.mask_secrets(secrets.find_secrets(whole))
    return masked.select(*(F.col("text" if c == "text" else f"{DOCUMENT}.`{c}`").alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of words.

    Documents stay whole: the one at the end of a source's budget is taken if at least half
    of it fits.  Texts without words add nothing and go.
    """
    taken = mixing.mix(docs.select(_row().alias("doc_id"), "source", "text")).where("size > 0")
    copies = taken.groupBy(F.col("doc_id").alias(ROW)).agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias(COPIES))
    rows = docs.withColumn(ROW, _row()).join(copies.where(F.col(COPIES) > 0), ROW)
    return rows.withColumn(COPY, F.explode(F.sequence(F.lit(1), COPIES))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut and pack the documents into training sequences; one row per piece, with its token ids."""
    return packing.pack_documents(docs, tokenizer_path(BYTE_FILE))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs, before = spark.read.parquet(f"{tables_dir}/documents.parquet"), None
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        if before:
            remove_path(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
