"""Jobs over a folder of Parquet tables: ``f(spark, data_dir) -> DataFrame``.

The tables are ``documents`` (doc_id, text, lang, source), ``embeddings`` (vec_id,
embedding) and ``pages`` (page_id, url, html). Each job runs one operator of this
package over its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.adaptive_rules import judged
from fraudlens.llm.contiguous_shards import assign_shards
from fraudlens.llm.embedding_dedup import similar_embeddings
from fraudlens.llm.embedding_whitening import whitened_components
from fraudlens.llm.host_trust import url_verdicts
from fraudlens.llm.line_blocks import extracted
from fraudlens.llm.near_dedup import near_duplicates
from fraudlens.llm.piece_transducer import encoded
from fraudlens.llm.repeated_spans import without_repeats
from fraudlens.llm.source_mix import copies_to_take
from fraudlens.llm.token_store import read_tokens, write_tokens
from fraudlens.llm.weak_labels import scored
from fraudlens.plans.workspace import run_folder

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their 5-word shingles or more."""
    return near_duplicates(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and, without one, by its host's trust."""
    return url_verdicts(_table(spark, data_dir, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether fixed and adaptive rules keep it."""
    return judged(_table(spark, data_dir, "documents"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is good, by a scorer learned from heuristic votes."""
    return scored(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near equal bytes, with a gapless slot for every document."""
    return assign_shards(_table(spark, data_dir, "documents"), 8).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return similar_embeddings(_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when sources are mixed 3 : 1 : 2 to 150% of all words."""
    taken = copies_to_take(_table(spark, data_dir, "documents"))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from compressed files."""
    path = run_folder(spark, "tokens")
    write_tokens(_table(spark, data_dir, "documents"), path)
    return read_tokens(spark, path).select(
        F.col("id").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    pieces = encoded(_table(spark, data_dir, "documents").select("doc_id", "text"), round_trip=True)
    return pieces.select("doc_id", "piece_ids", F.coalesce(F.size("piece_ids"), F.lit(0)).cast("long").alias("n_pieces"), "round_trip")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, without menus, adverts, footers and markup."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extracted(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four widest whitened components of every embedding."""
    return whitened_components(_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 400 bytes that occur elsewhere too."""
    cut = without_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    size = lambda c: F.octet_length(c).cast("long")
    return cut.select(
        F.col("id").alias("doc_id"),
        size("data").alias("n_bytes"),
        (size("data") - size("rest")).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("rest", 256).alias("kept_sha256"),
    )
