"""Corpus jobs over a folder of Parquet tables: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymatch.llm.decontamination import find_leaks
from paymatch.llm.html_extraction import extract_main_text
from paymatch.llm.language_id import predict_language, train_language_id
from paymatch.llm.license_scan import notice_templates, scan_licenses
from paymatch.llm.near_duplicates import near_duplicates
from paymatch.llm.projection_forest import nearest_by_cosine
from paymatch.llm.quality import text_quality, train_quality
from paymatch.llm.repeated_text import remove_repeated_text
from paymatch.llm.sharding import shuffle_into_shards
from paymatch.llm.subword import encode_documents, read_vocabulary
from paymatch.llm.tables import read
from paymatch.llm.topk_search import top_k
from paymatch.llm.whitening import whitened_components
from paymatch.sources.tables import write_and_reload

SHARDS = 24
# Documents below this quality score are rejected.
KEEP_SCORE = 0.3


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component and kept flag of every document, linking texts of similarity 0.85 or more."""
    found = near_duplicates(read(spark, folder, "documents"), percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in a random order over 24 written shards of equal row counts."""
    records = read(spark, folder, "documents")
    shards = write_and_reload(shuffle_into_shards(records, SHARDS), "shards", ["shard"])
    return shards.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector, over all others."""
    vectors = read(spark, folder, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Five near neighbours by cosine for every fiftieth vector, over all others."""
    vectors = read(spark, folder, "embeddings")
    return nearest_by_cosine(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the eight leading components of all, in units of their deviation.

    ``deviation`` is null where it does not fit a long; ``exact_deviation`` always holds it.
    """
    found = whitened_components(read(spark, folder, "embeddings"), 8)
    return found.select(
        "vec_id", "component", "n", F.expr("try_cast(deviation AS long)").alias("deviation"),
        "whitened", "explained", "identity_error", F.col("deviation").alias("exact_deviation"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents, by line."""
    return scan_licenses(read(spark, folder, "documents"), notice_templates(spark))


def _remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    documents = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(_remainder(5) != 0).select("doc_id", F.col("quality").alias("label"))
    scored = documents.select("doc_id", text_quality("text", train_quality(documents, labels)).alias("score"))
    return scored.select(
        "doc_id",
        F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of those with one."""
    documents = read(spark, folder, "documents")
    found = predict_language(documents, train_language_id(documents.where(_remainder(4) != 2)), ["doc_id"])
    return found.select("doc_id", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, and its length."""
    found = extract_main_text(read(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return encode_documents(read(spark, folder, "documents"), read_vocabulary(vocabulary_path()))


def vocabulary_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and the hash of what remains."""
    found = remove_repeated_text(read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents, one row for each document and passage."""
    found = find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "cosine", "ordered_share")
