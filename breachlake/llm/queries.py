"""Runnable text queries: each takes (spark, folder of Parquet tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlake.llm import (
    decontamination,
    divergence,
    filter_orders,
    html_text,
    language_model,
    licenses,
    near_duplicates,
    packing,
    quality,
    rules,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "source"]
    return rules.apply_quality_rules(_table(spark, folder, "documents")).select(columns)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate documents that each document belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train_severity(docs, _table(spark, folder, "labels"))
    return toxicity.score_severity(docs.select("doc_id", "text"), model).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labelled ones are held out of training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    scored = quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), fold == 0, fold == 4)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length."""
    return html_text.extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out of training."""
    return language_model.score_texts(_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the terms typical of each source."""
    return divergence.audit_divergence(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or quotes, and where it names them."""
    found = licenses.scan_licenses(_table(spark, folder, "documents"))
    named = F.array_distinct("phrases.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.place").cast("bigint").alias("first_word"),
        F.array_max("phrases.place").cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(named), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, "notice_labels")), ",").alias("labels"),
        F.col("covered").alias("score"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language under every order of the filters."""
    marks = _table(spark, folder, "labels").groupBy(F.col("doc_id").alias("_of")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"))
    judged = filter_orders.judge_texts(docs).join(marks, F.col("doc_id") == F.col("_of"), "left")
    return filter_orders.audit_filter_orders(judged, "lang", filter_orders.TEXT_FILTERS, ["good", "toxic"]).select(
        "part",
        "filter_order",
        "step",
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        F.col("lost_good").alias("good_lost"),
        F.col("lost_toxic").alias("toxic_lost"),
        "shapley",
    )
