"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of Parquet tables) and returns the documents it keeps with
their columns; the last returns packed sequences. docs has to be read from Parquet files, as `run` does
between stages: rows are numbered by file and place in the file, so missing or repeated ids do no harm.
A null or empty text is a document like others: it isn't toxic, has no near-duplicates but other empty
texts, no passages and no benchmark items.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlake.llm import decontamination, near_duplicates, packing, passages, toxicity
from breachlake.storage.store import checkpoint_root

# A row's number holds its place in its file in this many bits, and the file's number above them.
FILE_ROW_BITS = 36


def _with_rows(docs: DataFrame) -> DataFrame:
    """docs with the column _row, a number of its own for each row.

    A row has the same number in every scan, however Spark splits the files: it depends on the row's
    place in its file and on the file's place among all files' names, a list like that of the scan itself.
    """
    path, index = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    files = sorted(row[0] for row in docs.select(path).distinct().collect())
    numbered = docs.sparkSession.createDataFrame([(name, number << FILE_ROW_BITS) for number, name in enumerate(files)], "_file string, _first bigint")
    placed = docs.select("*", path.alias("_path"), index.alias("_index")).join(F.broadcast(numbered), F.col("_path") == F.col("_file"))
    return placed.select(*docs.columns, (F.col("_first") + F.col("_index")).alias("_row"))


def _numbered(docs: DataFrame) -> DataFrame:
    """doc_id, here the row's number, and text."""
    return _with_rows(docs).select(F.col("_row").alias("doc_id"), "text")


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """docs without the rows of these numbers (column doc_id)."""
    gone = rows.select(F.col("doc_id").alias("_gone")).distinct()
    return _with_rows(docs).join(gone, F.col("_row") == F.col("_gone"), "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely toxic than not go."""
    return toxicity.drop_toxic(docs, toxicity.train_severity(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each class of near-duplicate documents the first stays."""
    return _without(docs, near_duplicates.near_duplicate_classes(_numbered(docs)).where("doc_id <> class_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages that an earlier document holds are cut out; n_chars follows the text."""
    cut = passages.remove_passages(_with_rows(docs), passages.repeated_passages(_numbered(docs)), "_row")
    return cut.select(*(F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return _without(docs, decontamination.find_leaks(_numbered(docs), spark.read.parquet(f"{folder}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of a fixed length."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents table, storing each stage's result in the checkpoint folder."""
    docs, target = spark.read.parquet(f"{folder}/documents.parquet"), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
