"""Corpus preparation: from raw documents to token ids in five stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalrec.llm import bpe, decontaminate, fertility, near_duplicates, personal_data
from petalrec.llm.common import keyed_rows, read_documents
from petalrec.session import work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, null and empty texts among them."""
    return fertility.keep_good(docs, read_documents(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group.

    Rows are told apart by doc_id and text: different texts with one doc_id, or with none, each
    count, and of rows that are equal in both one stays.
    """
    rows = keyed_rows(docs)
    groups = near_duplicates.group_near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"))
    kept = groups.filter("kept").select(F.col("doc_id").alias("key")).distinct()
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key", "check"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark; rows are told apart as for duplicates."""
    rows = keyed_rows(docs)
    leaks = decontaminate.find_overlaps(rows.select(F.col("key").alias("doc_id"), "row.text"),
                                        read_documents(spark, sf_dir, "benchmark"))
    found = leaks.select(F.col("doc_id").alias("key")).distinct()
    return rows.join(found, "key", "left_anti").select("row.*")


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts; no row goes."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, with the text decoded from them."""
    return bpe.encode_documents(docs, bpe.default_vocabulary())


STAGES = [
    ("quality_rules", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_identifiers),
    ("encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's rows are stored before the next reads them."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
