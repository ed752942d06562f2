"""Documents to training tokens: filter, deduplicate, decontaminate and encode a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymatch.llm.decontamination import find_leaks
from paymatch.llm.jobs import KEEP_SCORE, vocabulary_path
from paymatch.llm.near_duplicates import near_duplicates
from paymatch.llm.quality import text_quality, train_quality
from paymatch.llm.repeated_text import remove_repeated_text
from paymatch.llm.subword import encode_documents, read_vocabulary
from paymatch.llm.tables import only_keys, read, without_keys
from paymatch.sources.tables import write_and_reload


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = read(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return docs.where(text_quality("text", train_quality(docs, labels)) >= KEEP_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of least id of every group of near duplicates."""
    found = write_and_reload(near_duplicates(docs, percent=80), "near-duplicates")
    kept = without_keys(docs, found.where("not kept"))
    repeated = found.where("kept").groupBy("doc_id", "text_key").count().where("count > 1")
    return without_keys(kept, repeated).unionByName(only_keys(kept, repeated).dropDuplicates(["doc_id", "text"]))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut text that repeats earlier text; parts of a character left at a cut go too."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    # A struct keeps columns apart that are named like those of the result.
    cut = remove_repeated_text(docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("document")))
    left = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, left).otherwise(F.col("text"))
    found = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*(found[c].alias(c) if c in found else F.col(f"document.`{c}`") for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_keys(docs, find_leaks(docs, read(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document that is left."""
    return encode_documents(docs, read_vocabulary(vocabulary_path()))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated-text removal", cut_repeated_text),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("subword encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each is written before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
