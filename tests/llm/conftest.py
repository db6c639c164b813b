import os
import random

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with columns whose names clash with those the library uses."""

    def make(texts, first_id=0):
        rows = [(first_id + i, t, "en", "web", None if t is None else len(t), "x", 7) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, content string, size int")

    return make


@pytest.fixture(scope="session")
def prose():
    """Made-up text of n words that shares no run of words with other seeds."""

    def write(seed, n):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(2, 8))) for _ in range(n))

    return write


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")


@pytest.fixture(scope="session")
def labels(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")


@pytest.fixture(scope="session")
def fold():
    return lambda parts: F.crc32(F.col("doc_id").cast("string")) % parts
