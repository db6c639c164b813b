"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, column: str, bound: int) -> DataFrame:
    """About `bound` labelled ids at most, chosen by a hash of the id: _id and label.

    Ids without a value are left out; an id with several labels takes the highest.
    """
    known = labels.where(F.col(column).isNotNull() & F.col("doc_id").isNotNull())
    rows = known.count()
    if rows > bound:
        known = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * bound / rows))
    return known.groupBy(F.col("doc_id").alias("_id")).agg(F.max(F.col(column).cast("double")).alias("label"))
