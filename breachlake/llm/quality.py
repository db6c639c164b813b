"""Text quality by kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel over a text's standardised statistics. The
ridge solution needs only the normal equations, which tasks sum over their rows. Isotonic
regression on labelled rows left out of that fit turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachlake.llm.labels import labelled_sample
from breachlake.llm.words import mix, split_words, text_slices, totals
from breachlake.storage.store import checkpoint_root

#: Labelled texts used for fitting and calibration, at most (about).
MAX_LABELLED = 200_000
FOURIER_FEATURES = 256
RIDGE = 1e-3
CALIBRATION_STEPS = 400
SUMMING_TASKS = 16
#: Character classes whose share of the text's bytes is a statistic.
CLASSES = {
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "marks": b"!?",
    "stops": b".,;:",
    "digits": b"0123456789",
    "capitals": bytes(range(65, 91)),
    "breaks": b"\n",
    "spaces": b" \t",
}
STATISTICS = ["words", "word_bytes", "distinct", "echoes", "accented", *CLASSES]


def _statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text; all are 0 for a text without words."""
    words = split_words(texts)
    n, size = np.diff(words.first), np.maximum(np.diff(words.offsets), 1)
    some, text = np.maximum(n, 1), words.text_of_word()
    keys = words.hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    new = np.ones(len(order), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    distinct = np.bincount(text[order[new]], minlength=len(n))
    echo = np.zeros(len(text), bool)
    echo[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    columns = [np.log1p(n), totals(words.ends - words.starts, words.first) / some, distinct / np.sqrt(some), totals(echo, words.first) / some, totals(words.data >= 128, words.offsets) / size]
    for members in CLASSES.values():
        member = np.zeros(256, bool)
        member[list(members)] = True
        columns.append(np.sqrt(totals(member[words.data], words.offsets) / size))
    return np.column_stack(columns) * (n > 0)[:, None]


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and x, the STATISTICS of each whole text (null: as an empty one)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "x": pa.array(list(_statistics(part.column("text"))), pa.list_(pa.float64()))})

    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, x array<double>")


@dataclass
class QualityModel:
    center: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def fourier(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.center) / self.scale, -8, 8) @ self.directions + self.phases
        return np.column_stack((np.sqrt(2 / len(self.phases)) * np.cos(z), np.ones(len(x))))

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.fourier(x) @ self.weights, self.raw, self.calibrated)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def isotonic(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The nearest non-decreasing values, by pooling neighbours that are out of order."""
    blocks: list[list[float]] = []
    for v, w in zip(value, weight, strict=True):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks[-1]
            blocks[-1] = [(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2]
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def _equations(model: QualityModel) -> Callable:
    """Each task's sum of the normal equations, one row a task."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOURIER_FEATURES + 1, FOURIER_FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                z = model.fourier(_matrix(batch.column("x")))
                total += z.T @ np.column_stack((z, batch.column("label").to_numpy()))
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    return sums


def fit_quality(statistics: DataFrame, labels: DataFrame, calibrate: Column) -> QualityModel | None:
    """Fit on labelled rows; those where `calibrate` holds serve the calibration. None if no row is labelled."""
    ids = F.broadcast(labelled_sample(labels, "quality", MAX_LABELLED))
    rows = statistics.join(ids, F.col("doc_id") == F.col("_id")).select("x", "label", calibrate.alias("calibrate")).coalesce(SUMMING_TASKS).persist()
    moments = rows.agg(*(f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS)))).first()
    if moments[0] is None:
        rows.unpersist()
        return None
    center, scale = np.array(moments, float).reshape(2, -1)
    rng, size = np.random.default_rng(11), len(STATISTICS)
    model = QualityModel(center, np.maximum(scale, 1e-6), rng.normal(size=(size, FOURIER_FEATURES)) / np.sqrt(size), rng.uniform(0, 2 * np.pi, FOURIER_FEATURES), np.zeros(FOURIER_FEATURES + 1), np.zeros(1), np.zeros(1))
    parts = rows.where("NOT calibrate").mapInArrow(_equations(model), "sums binary").collect()
    total = sum(np.frombuffer(part.sums).reshape(FOURIER_FEATURES + 1, -1) for part in parts)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * max(1.0, total[-1, -2]) / FOURIER_FEATURES * np.eye(FOURIER_FEATURES + 1), total[:, -1])

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                step = np.round(np.clip(model.fourier(_matrix(batch.column("x"))) @ model.weights, -1, 2) * CALIBRATION_STEPS)
                yield pa.RecordBatch.from_pydict({"step": pa.array(step, pa.float64()), "label": batch.column("label")})

    left_out = rows.where("calibrate") if rows.where("calibrate").limit(1).count() else rows
    steps = left_out.mapInArrow(raw, "step double, label double").groupBy("step").agg(F.avg("label"), F.count(F.lit(1))).orderBy("step").collect()
    rows.unpersist()
    step, mean, weight = np.array(steps, float).T
    model.raw, model.calibrated = step / CALIBRATION_STEPS, np.clip(isotonic(mean, weight), 0, 1)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, calibrate: Column) -> DataFrame:
    """Per document: doc_id, held_out and score, the probability that its quality label is 1.

    Labels are learned only from documents where held_out is false. held_out and calibrate are
    conditions on doc_id. Null and empty texts are scored like any other; without any labels
    every score is 0.5.
    """
    checkpoint_root(docs.sparkSession)
    statistics = text_statistics(docs).checkpoint()
    model = fit_quality(statistics.where(~held_out), labels, calibrate)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = model.score(_matrix(batch.column("x"))) if model else np.full(batch.num_rows, 0.5)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "score": values})

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, score double"
    return statistics.select("doc_id", held_out.alias("held_out"), "x").mapInArrow(score, schema)
