"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

A text's features are its lower-case words and word beginnings, hashed. Those that labelled toxic
texts hold far more often than others form the model's vocabulary. One weight per feature serves
all severity thresholds: P(severity >= j) = sigmoid(x.w - threshold[j]).

Labels only say toxic or not, so the grades of toxic texts come from how many marked words they
hold: grade 1 to GRADES by equal shares of the labelled toxic texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from breachlake.llm.labels import labelled_sample
from breachlake.llm.words import Words, split_words, text_slices
from breachlake.storage.store import checkpoint_root

#: Labelled texts used for fitting, at most (about).
MAX_LABELLED = 20_000
GRADES = 3
FEATURE_BITS = 20
MAX_VOCABULARY = 4096
#: Bytes of the word beginnings that are features besides the whole word.
PREFIXES = (4, 5, 6, 7, 8)
#: A vocabulary feature's share among toxic texts is at least this many times that among others.
MIN_LIFT = 8.0
MIN_TOXIC_TEXTS = 3


@dataclass
class OrdinalModel:
    """Weights of the vocabulary (buckets, ascending), of the marked-word count, and thresholds."""

    buckets: np.ndarray
    weights: np.ndarray
    count_weight: float
    thresholds: np.ndarray

    def at_least(self, texts: np.ndarray, features: np.ndarray, marked: np.ndarray) -> np.ndarray:
        """P(severity >= j) for each text (row) and grade j (column)."""
        logit = np.bincount(texts, self.weights[features], len(marked)) + self.count_weight * np.log1p(marked)
        return 1 / (1 + np.exp(np.clip(self.thresholds - logit[:, None], -60, 60)))


def _features(words: Words) -> Iterator[np.ndarray]:
    shift = np.uint64(64 - FEATURE_BITS)
    yield words.hashes >> shift
    for size in PREFIXES:
        yield (words.prefixes(size) * np.uint64(2 * size + 1)) >> shift


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold each feature, toxic and other, summed over the task."""
    held = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_words(part.column("text"), lower=True, letters_only=True)
            text = words.text_of_word().astype(np.uint64) << np.uint64(FEATURE_BITS)
            toxic = part.column("label").to_numpy() > 0
            pairs = np.unique(np.concatenate([text | feature for feature in _features(words)]))
            bucket, of = (pairs & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64), (pairs >> np.uint64(FEATURE_BITS)).astype(np.int64)
            for kind in (0, 1):
                held[kind] += np.bincount(bucket[toxic[of] == kind], minlength=1 << FEATURE_BITS)
    bucket = np.flatnonzero(held[1])
    yield pa.RecordBatch.from_pydict({"bucket": bucket, "toxic": held[1][bucket], "other": held[0][bucket]})


def _marked(words: Words, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, vocabulary feature) pairs, and each text's number of marked words."""
    place = np.full(1 << FEATURE_BITS, -1, np.int32)
    place[buckets] = np.arange(len(buckets))
    text, pairs, any_mark = words.text_of_word(), [np.zeros(0, np.int64)], np.zeros(len(words.hashes), bool)
    for feature in _features(words):
        found = place[feature.astype(np.int64)]
        hit = np.flatnonzero(found >= 0)
        any_mark[hit] = True
        pairs.append(text[hit] * len(buckets) + found[hit])
    distinct = np.unique(np.concatenate(pairs))
    return distinct // max(1, len(buckets)), distinct % max(1, len(buckets)), np.bincount(text[any_mark], minlength=len(words.first) - 1)


def _sample_marks(buckets: np.ndarray) -> Callable:
    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts, features, marked = _marked(split_words(part.column("text"), lower=True, letters_only=True), buckets)
                per_text = np.split(features, np.searchsorted(texts, np.arange(1, part.num_rows)))
                yield pa.RecordBatch.from_pydict({"label": part.column("label"), "features": pa.array(per_text, pa.list_(pa.int64())), "marked": pa.array(marked)})

    return marks


def fit_ordinal(texts: np.ndarray, features: np.ndarray, marked: np.ndarray, grades: np.ndarray, buckets: np.ndarray, steps: int = 400) -> OrdinalModel:
    """Maximise the penalised likelihood of the grades (0 to GRADES) by Adam on all texts at once."""
    size, rows = len(buckets), len(grades)
    count = np.log1p(marked)
    # How the log-likelihood leans on P(severity >= j): up at a text's own grade, down at the next.
    lean = (np.arange(GRADES) == grades[:, None] - 1) * 1.0 - (np.arange(GRADES) == grades[:, None])
    # Parameters: feature weights, weight of the marked-word count, first threshold, log gaps.
    p = np.concatenate((np.full(size, 0.1), [1.0, 1.0], np.zeros(GRADES - 1)))
    m, v = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1):
        gaps = np.exp(p[size + 2 :])
        model = OrdinalModel(buckets, p[:size], p[size], p[size + 1] + np.concatenate(([0], np.cumsum(gaps))))
        above = model.at_least(texts, features, marked)
        # The grade's probability is a difference of neighbouring columns.
        upper, lower = np.column_stack((np.ones(rows), above)), np.column_stack((above, np.zeros(rows)))
        chance = np.maximum(upper[np.arange(rows), grades] - lower[np.arange(rows), grades], 1e-9)
        by_threshold = lean * above * (1 - above) / chance[:, None]
        by_logit, to_threshold = by_threshold.sum(1), -by_threshold.sum(0)
        tail = np.cumsum(to_threshold[::-1])[::-1]
        g = np.concatenate((np.bincount(features, by_logit[texts], size), [by_logit @ count, tail[0]], tail[1:] * gaps)) / rows
        g[: size + 1] -= 1e-5 * p[: size + 1]
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        p += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    gaps = np.exp(p[size + 2 :])
    return OrdinalModel(buckets, p[:size], p[size], p[size + 1] + np.concatenate(([0], np.cumsum(gaps))))


def train_severity(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Fit the model on a bounded sample of labelled documents (labels: doc_id, toxic 0 or 1)."""
    checkpoint_root(docs.sparkSession)
    ids = F.broadcast(labelled_sample(labels, "toxic", MAX_LABELLED))
    sample = docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("_id")).select("text", "label").checkpoint()
    texts = {row.label > 0: row.n for row in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    lift = (F.col("toxic") / max(1, texts.get(True, 0))) / ((F.col("other") + 0.5) / max(1, texts.get(False, 0)))
    held = sample.mapInArrow(_count_features, "bucket bigint, toxic bigint, other bigint").groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    chosen = held.where((F.col("toxic") >= MIN_TOXIC_TEXTS) & (lift >= MIN_LIFT)).orderBy(F.desc(F.col("toxic") * F.log(lift)), "bucket").limit(MAX_VOCABULARY)
    buckets = np.array(sorted(row.bucket for row in chosen.select("bucket").collect()), np.int64)
    if not len(buckets):
        return OrdinalModel(buckets, np.zeros(0), 0.0, np.full(GRADES, 10.0))
    rows = sample.mapInArrow(_sample_marks(buckets), "label double, features array<bigint>, marked bigint").toArrow()
    marked, toxic = rows.column("marked").to_numpy(), rows.column("label").to_numpy() > 0
    lists = rows.column("features").combine_chunks()
    features, length = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    cuts = np.quantile(marked[toxic], np.arange(1, GRADES) / GRADES)
    grades = np.where(toxic, 1 + (marked[:, None] > cuts).sum(1), 0)
    return fit_ordinal(np.repeat(np.arange(len(marked)), length), features, marked, grades, buckets)


def drop_toxic(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """The documents whose severity is more likely 0 than not, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                above = model.at_least(*_marked(split_words(part.column("text"), lower=True, letters_only=True), model.buckets))
                yield part.filter(pa.array(above[:, 0] < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def score_severity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add expected_severity (0 to GRADES) and toxic (severity 1 or more is likelier than not).

    Null and empty texts have no features and so take the model's lowest severity. Columns of
    docs with these names are replaced.
    """
    kept = docs.drop("expected_severity", "toxic")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                above = model.at_least(*_marked(split_words(part.column("text"), lower=True, letters_only=True), model.buckets))
                columns = {name: part.column(name) for name in part.schema.names}
                yield pa.RecordBatch.from_pydict(columns | {"expected_severity": above.sum(1), "toxic": above[:, 0] >= 0.5})

    schema = StructType([*kept.schema, StructField("expected_severity", DoubleType()), StructField("toxic", BooleanType())])
    return kept.mapInArrow(score, schema)
