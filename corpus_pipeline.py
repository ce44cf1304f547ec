"""The corpus pipeline: from stored documents to sampled subword pieces.

Each stage takes a session, the documents that its predecessor kept and the folder of
the stored tables, and returns the documents it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelrank.llm.decontamination import find_benchmark_passages
from panelrank.llm.expressions import sendable
from panelrank.llm.fuzzy_lines import remove_repeated_lines
from panelrank.llm.near_duplicates import drop_near_duplicates
from panelrank.llm.piece_sampling import encode_documents
from panelrank.llm.toxicity import learned_model, toxicity_score
from panelrank.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the compression-distance score calls toxic go."""
    return docs.where(toxicity_score(F.col("text"), learned_model(spark, folder)) < 0.7)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeated lines go, and with them the documents of which nothing else is left."""
    rest = remove_repeated_lines(docs).where("removed_lines = 0 or text rlike '[^ \\\\t\\\\r\\\\n]'")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    found = found.where("contaminated").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    found = sendable(materialize(found, "contaminated"))
    return docs.join(found, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash")), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their texts as sampled pieces."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents, each on the written result of the one before."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
