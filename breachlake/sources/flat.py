"""Reading the staged flat extract under its declared all-text schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breachlake.schema import STAGED_FLAT_SCHEMA


def read_staged_flat(spark: SparkSession, path: str) -> DataFrame:
    """The staged extract: 19 text columns plus ``archivo`` and ``linea``, never inferred."""
    return spark.read.schema(STAGED_FLAT_SCHEMA).parquet(path)
