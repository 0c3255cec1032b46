"""Preparing a document table for language-model training, from raw documents to packed sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.credentials import redact_credentials
from tillroll.llm.near_copies import near_copies
from tillroll.llm.packing import pack_documents
from tillroll.llm.toxicity import held_out, toxicity, train_toxicity
from tillroll.llm.vocabulary import vocabulary_path
from tillroll.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half. A fifth of the labels stays unused, to measure the model by."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(held_out("doc_id", 5) != 0)
    return docs.where(toxicity(F.col("text"), train_toxicity(docs, labels)) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id.

    Of rows with the same id and text one stays, and different texts under one id are
    judged apart.  Rows without id come after all others.
    """
    text_key = F.coalesce(F.sha2("text", 256), F.lit("")).alias("text_key")
    keyed = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col("doc_id").cast("string"), F.lit("none")).alias("id"), "text", text_key)
    # Different texts may share an id and rows may have none, so each text takes part under a number of its own.
    # Documents' order by id decides which one stays: the number starts with the id where that is small enough.
    spread = F.shiftrightunsigned(F.xxhash64("id", "text_key"), 44)
    small = F.col("doc.doc_id").cast("long").between(0, 2**42)
    number = F.when(small, F.shiftleft(F.col("doc.doc_id").cast("long"), 20) + spread).otherwise(F.shiftrightunsigned(F.xxhash64("id", "text_key"), 2) + F.lit(2**62))
    numbered = keyed.withColumn("number", number)
    copies = near_copies(numbered.select(F.col("number").alias("doc_id"), "text")).where("component_id <> doc_id")
    single = numbered.select("doc", "number", "text_key").dropDuplicates(["number", "text_key"])
    return single.join(copies.select(F.col("doc_id").alias("number")).distinct(), "number", "left_anti").select("doc.*")


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a placeholder in the place of each credential."""
    return redact_credentials(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in training sequences of 2048."""
    return pack_documents(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("credentials", redact), ("packing", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read by the next."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
