"""What each filter removes under every order in which the filters can be applied.

Documents are first counted by the set of filters they fail. In lexicographic order, the orders that
begin with the same filters have consecutive ranks. So the orders in which a set of failed filters
removes its documents at a given step are a few intervals of ranks: its counts are added where an
interval starts, taken away where it ends, and one running sum over the ranks gives the totals of all
orders. The work after counting depends on the number of filters and parts, not on the documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The filters of `judge_texts`, in alphabetical order of their letters.
TEXT_FILTERS = {"A": "few_words", "B": "repetitive", "C": "capitals", "D": "symbols", "E": "copy"}
MOST_FILTERS = 8


def judge_texts(docs: DataFrame) -> DataFrame:
    """docs without its text, with one boolean per filter of TEXT_FILTERS that tells if a document fails it.

    few_words: under 100 words; repetitive: under 80% of the words are distinct; capitals: over 10% of
    the characters are A to Z; symbols: holds any of # $ % & * |; copy: the text also occurs under a
    smaller doc_id. A null text counts as empty. Rows that repeat an id with its text are not copies of
    each other; rows without an id are copies if their text occurs under an id.
    """
    text = F.coalesce("text", F.lit(""))
    # The text's digest and the earliest id that holds it find copies, so a text with very many copies
    # meets no other row: each document only looks for its own id.
    digest = F.sha2(text, 256)
    first = docs.groupBy(digest.alias("_digest")).agg(F.min("doc_id").alias("_first"))
    words = F.array_remove(F.split(text, r"[\x09-\x0D\x20]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    measured = docs.select(*(c for c in docs.columns if c != "text"), digest.alias("_of"), words.alias("_words"), capitals.alias("_capitals"), F.length(text).alias("_length"), text.rlike(r"[#$%&*|]").alias("symbols"))
    judged = measured.select(
        *(c for c in docs.columns if c != "text"),
        "_of",
        (F.size("_words") < 100).alias("few_words"),
        (100 * F.size(F.array_distinct("_words")) < 80 * F.size("_words")).alias("repetitive"),
        (100 * F.col("_capitals") > 10 * F.col("_length")).alias("capitals"),
        "symbols",
    )
    own = (F.col("_of") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_first"))
    return judged.join(first, own, "left").withColumn("copy", F.col("_digest").isNull()).drop("_of", "_digest", "_first")


def _intervals(filters: int) -> list[tuple[int, int, int, int]]:
    """failed filters (as bits), step, first rank and rank after the last, of the orders in which
    documents that fail exactly these filters go at that step."""
    found = []
    for failed in range(1, 1 << filters):
        passed = [f for f in range(filters) if not failed >> f & 1]
        for step in range(1, len(passed) + 2):
            for before in permutations(passed, step - 1):
                for remover in (f for f in range(filters) if failed >> f & 1):
                    left, rank = list(range(filters)), 0
                    for place, f in enumerate((*before, remover), 1):
                        rank += left.index(f) * factorial(filters - place)
                        left.remove(f)
                    found.append((failed, step, rank, rank + factorial(filters - step)))
    return found


def audit_filter_orders(judged: DataFrame, part: str, filters: Mapping[str, str], marks: Sequence[str] = ()) -> DataFrame:
    """One row per part, order of the filters and step, zeros included.

    judged has one row per document: the column `part`, a boolean column per filter (name of the filter
    to name of the column; null: passes) and boolean columns `marks`. Columns: part, filter_order (the
    filters' names in the order applied), step (from 1), filter; numbers of documents: kept after the
    step, removed by it, redundant (fail its filter but were removed before), unique_fails (fail only
    this filter), lost_<mark> (removed here and marked), shapley (removed by the filter at any step,
    summed over all orders). An empty table gives no rows.
    """
    names = sorted(filters)
    n = len(names)
    if not 1 <= n <= MOST_FILTERS:
        raise ValueError(f"1 to {MOST_FILTERS} filters can be compared, not {n}")
    spark, orders = judged.sparkSession, factorial(n)
    lost = [f"lost_{mark}" for mark in marks]
    measures = ["removed", *lost]
    failed = sum((F.coalesce(F.col(filters[name]), F.lit(False)).cast("int") * (1 << bit) for bit, name in enumerate(names)), F.lit(0))
    counts = (
        judged.select(F.col(part).alias("part"), failed.alias("failed"), *marks)
        .groupBy("part", "failed")
        .agg(F.count(F.lit(1)).alias("removed"), *(F.count_if(F.col(mark)).alias(f"lost_{mark}") for mark in marks))
    )

    intervals = spark.createDataFrame(_intervals(n), "failed int, step int, start int, end int")
    ends = F.explode(F.array(*(F.struct(F.col(at).alias("rank"), *((sign * F.col(m)).alias(m) for m in measures)) for at, sign in (("start", 1), ("end", -1)))))
    changes = counts.join(F.broadcast(intervals), "failed").select("part", "step", ends.alias("_end")).select("part", "step", "_end.*")
    every = counts.select("part").distinct().select("part", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    every = every.select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(orders - 1))).alias("rank"), *(F.lit(0).cast("bigint").alias(m) for m in measures))

    by_filter = [F.array(*(F.coalesce(F.sum(F.when(test(1 << bit), F.col("removed"))), F.lit(0)) for bit in range(n))) for test in (lambda f: F.col("failed").bitwiseAND(f) > 0, lambda f: F.col("failed") == f)]
    totals = counts.groupBy("part").agg(F.sum("removed").alias("_all"), by_filter[0].alias("_fails"), by_filter[1].alias("_only"))

    ranked = spark.createDataFrame([(rank, list(order), [names[f] for f in order]) for rank, order in enumerate(permutations(range(n)))], "rank int, _order array<int>, _names array<string>")
    along_ranks = Window.partitionBy("part", "step").orderBy("rank")
    along_steps = Window.partitionBy("part", "rank").orderBy("step")
    of_filter = Window.partitionBy("part", "_filter")
    # All windows lie within a part, which has at most steps x orders rows: one exchange serves them.
    sums = changes.unionByName(every).groupBy("part", "step", "rank").agg(*(F.sum(m).alias(m) for m in measures)).repartition("part")
    steps = sums.select("part", "step", "rank", *(F.sum(m).over(along_ranks).alias(m) for m in measures)).join(F.broadcast(ranked), "rank")
    steps = steps.withColumn("_filter", F.get("_order", F.col("step") - 1)).join(totals.withColumnRenamed("part", "_part"), F.col("part").eqNullSafe(F.col("_part")))
    return steps.select(
        "part",
        F.array_join("_names", "").alias("filter_order"),
        "step",
        F.get("_names", F.col("step") - 1).alias("filter"),
        (F.col("_all") - F.sum("removed").over(along_steps)).alias("kept"),
        "removed",
        (F.get("_fails", F.col("_filter")) - F.col("removed")).alias("redundant"),
        F.get("_only", F.col("_filter")).alias("unique_fails"),
        *lost,
        F.sum("removed").over(of_filter).alias("shapley"),
    )
