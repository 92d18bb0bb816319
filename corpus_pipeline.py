"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` writes what a
stage returns as Parquet in the shared checkpoint folder and hands it to the next one.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.adaptive_rules import judged
from fraudlens.llm.near_dedup import near_duplicates
from fraudlens.llm.piece_transducer import encoded
from fraudlens.llm.source_mix import mixed
from fraudlens.llm.storage import stored
from fraudlens.llm.weak_labels import quality_scorer


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned on ``docs`` itself, finds more likely good than bad."""
    score = quality_scorer(docs)
    return docs.where(score(F.col("text")) >= 0.5)


def regular_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents within the fixed rules and the limits of their language and source."""
    rows = docs.select(F.struct("*").alias("row"))
    return judged(rows, "row.text", "row.lang", "row.source", keep=["row"]).where("kept").select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Documents that share 80% of their shingles or more are near-duplicates. Repeated rows are one document. Documents without an id stay.
    """
    kept = near_duplicates(docs, percent=80).where("kept").select(F.col("id").alias("doc_id"), "text_hash").distinct()
    same = (docs["doc_id"] == kept["doc_id"]) & (F.xxhash64(docs["text"]) == kept["text_hash"])
    named = docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return named.unionByName(docs.where("doc_id is null"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixed(docs)


def document_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return encoded(docs).select("doc_id", "lang", "source", "piece_ids")


def _in_small_batches(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """The stage, with the session's Python workers set to take 1,000 texts at a time, as texts can be long."""

    @wraps(stage)
    def small(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        return stage(spark, docs, data_dir)

    return small


STAGES = [
    ("quality classifier", _in_small_batches(good_documents)),
    ("quality rules", _in_small_batches(regular_documents)),
    ("near-duplicates", _in_small_batches(distinct_documents)),
    ("source mix", mixed_documents),
    ("sentence pieces", _in_small_batches(document_pieces)),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
