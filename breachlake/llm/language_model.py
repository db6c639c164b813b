"""Language model scores from a hashed maximum-entropy model with a class-factored softmax.

P(word | context) = P(class | context) * P(word | class). The class distribution is a softmax over
weights of hashed features: the previous word, the words two and three back (skips), and the pair
before the word. Within a class, words follow their smoothed counts. The commonest words are
classes of their own; other common words share classes by their endings, and all rare and unknown
words are one class.

Tasks train on their share of the text by gradient steps, and their weights are averaged. Counts
of common words fit in memory; each rare word's count comes from a shuffle of its occurrences, so
the counts cover every word of a corpus of any size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachlake.llm.words import mix, split_words, text_slices, totals
from breachlake.storage.store import checkpoint_root

#: Common words, whose counts every task holds in memory.
COMMON_WORDS = 1 << 18
#: Candidates for common words that each task proposes; a word that is common overall is common in some task.
PROPOSED_WORDS = 1 << 16
CLASSES = 64
OWN_CLASSES = 24
CONTEXT_CODES = 2048
PAIR_CODES = 8192
FEATURES = 3 * CONTEXT_CODES + PAIR_CODES
#: Tokens that one task trains on before weights are averaged.
TOKENS_A_TASK = 2_000_000
STEP_TOKENS = 4096
LEARNING_RATE = 0.15
BLOCK_FEATURES = 1024

_RARE, _END_CLASS = 0, 1
_END = np.uint64(0x5851F42D4C957F2D)
_NO_WORD = CONTEXT_CODES - 1


@dataclass
class Vocabulary:
    """Common words by ascending hash, with their class, context code and training count."""

    hashes: np.ndarray
    classes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    prior: np.ndarray  # log of each class's share


@dataclass
class Tokens:
    hashes: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray  # place in the vocabulary, or -1
    classes: np.ndarray
    features: np.ndarray


def _with_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes, ending codes and text bounds; each text ends with an end token."""
    words = split_words(texts, lower=True)
    bounds = words.first + np.arange(len(words.first))
    endings = (words.endings(3) >> np.uint64(40)).astype(np.int64)
    return np.insert(words.hashes, words.first[1:], _END), np.insert(endings, words.first[1:], 0), bounds


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's commonest words with their endings, and its number of tokens."""
    word, ending, count, tokens = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for batch in batches:
        for part in text_slices(batch, "text"):
            hashes, endings, _ = _with_ends(part.column("text"))
            tokens += len(hashes)
            new, at, times = np.unique(hashes, return_index=True, return_counts=True)
            word, first, of = np.unique(np.concatenate((word, new)), return_index=True, return_inverse=True)
            ending, count = np.concatenate((ending, endings[at]))[first], np.bincount(of, np.concatenate((count, times))).astype(np.int64)
            if len(word) > 16 * PROPOSED_WORDS:
                top = np.sort(np.argpartition(-count, 8 * PROPOSED_WORDS)[: 8 * PROPOSED_WORDS])
                word, ending, count = word[top], ending[top], count[top]
    top = np.argsort(-count, kind="stable")[:PROPOSED_WORDS]
    yield pa.RecordBatch.from_pydict({"word": np.append(word[top].view(np.int64), 0), "ending": np.append(ending[top], -1), "n": np.append(count[top], tokens)})


def choose_vocabulary(training: DataFrame) -> tuple[Vocabulary, int]:
    """The common words of the training texts, and the number of training tokens."""
    proposed = training.mapInArrow(_propose, "word bigint, ending bigint, n bigint").groupBy("word", "ending").agg(F.sum("n").alias("n")).checkpoint()
    tokens = proposed.where("ending = -1").agg(F.sum("n")).first()[0] or 0
    top = proposed.where("ending >= 0").orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    hashes, endings, n = (top.column(name).to_numpy() for name in ("word", "ending", "n"))
    rank = np.arange(len(n))
    hashes = hashes.view(np.uint64)
    classes = np.where(rank < OWN_CLASSES, 2 + rank, 2 + OWN_CLASSES + endings % (CLASSES - 2 - OWN_CLASSES))
    classes[hashes == _END] = _END_CLASS
    half = CONTEXT_CODES // 2
    codes = np.where(rank < half, rank, half + endings % (half - 1))
    share = np.bincount(classes, n, CLASSES) + 1
    share[_RARE] += max(0, tokens - n.sum())
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], classes[order], codes[order], np.zeros(len(order), np.int64), np.log(share / share.sum()).astype(np.float32)), tokens


def read_tokens(texts: pa.Array, vocabulary: Vocabulary) -> Tokens:
    hashes, endings, bounds = _with_ends(texts)
    half = CONTEXT_CODES // 2
    ids, classes, codes = np.full(len(hashes), -1), np.full(len(hashes), _RARE), half + endings % (half - 1)
    if len(vocabulary.hashes):
        slot = np.minimum(np.searchsorted(vocabulary.hashes, hashes), len(vocabulary.hashes) - 1)
        known = vocabulary.hashes[slot] == hashes
        ids = np.where(known, slot, -1)
        classes, codes = np.where(known, vocabulary.classes[slot], _RARE), np.where(known, vocabulary.codes[slot], codes)
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    back = [np.where(place >= k, np.roll(codes, k), _NO_WORD) for k in (1, 2, 3)]
    pair = (mix((back[0] * CONTEXT_CODES + back[1]).astype(np.uint64)) % np.uint64(PAIR_CODES)).astype(np.int64)
    features = np.column_stack((back[0], CONTEXT_CODES + back[1], 2 * CONTEXT_CODES + back[2], 3 * CONTEXT_CODES + pair))
    return Tokens(hashes, bounds, ids, classes, features)


def _class_chances(weights: np.ndarray, prior: np.ndarray, features: np.ndarray) -> np.ndarray:
    logits = weights[features[:, 0]]
    for k in range(1, features.shape[1]):
        logits += weights[features[:, k]]
    logits += prior
    logits -= logits.max(1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(1, keepdims=True)
    return logits


def _sums(values: np.ndarray, starts: np.ndarray, counts: np.ndarray, short: int = 8) -> np.ndarray:
    """Sums of consecutive rows; the many short groups are added up together, place by place."""
    total = values[starts]
    for place in range(1, short):
        more = np.flatnonzero((counts > place) & (counts <= short))
        total[more] += values[starts[more] + place]
    for group in np.flatnonzero(counts > short).tolist():
        total[group] = values[starts[group] : starts[group] + counts[group]].sum(0)
    return total


def _train(vocabulary: Vocabulary) -> Callable:
    """One pass of gradient steps over the task's texts: weights times use and use, by block of
    features, and the counts of common words as one more block."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, slopes, used = np.zeros((FEATURES, CLASSES), np.float32), np.full(FEATURES, 1e-6, np.float32), np.zeros(FEATURES, np.float32)
        counts = np.zeros(len(vocabulary.hashes), np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                tokens = read_tokens(part.column("text"), vocabulary)
                counts += np.bincount(tokens.ids[tokens.ids >= 0], minlength=len(counts))
                for at in range(0, len(tokens.ids), STEP_TOKENS):
                    features, wanted = tokens.features[at : at + STEP_TOKENS], tokens.classes[at : at + STEP_TOKENS]
                    error = -_class_chances(weights, vocabulary.prior, features)
                    error[np.arange(len(wanted)), wanted] += 1
                    for k in range(features.shape[1]):
                        own = features[:, k].astype(np.uint16)
                        order = np.argsort(own, kind="stable")
                        own = own[order]
                        starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                        times, rows = np.diff(starts, append=len(own)), own[starts]
                        gradient = _sums(error[order], starts, times)
                        used[rows] += times
                        slopes[rows] += np.square(gradient).mean(1)
                        weights[rows] += LEARNING_RATE * gradient / np.sqrt(slopes[rows])[:, None]
        task = TaskContext.get().partitionId()
        table = np.column_stack((weights * used[:, None], used))
        blocks = [table[at : at + BLOCK_FEATURES].astype(np.float32).tobytes() for at in range(0, FEATURES, BLOCK_FEATURES)]
        yield pa.RecordBatch.from_pydict({"task": pa.array([task] * (len(blocks) + 1), pa.int64()), "block": pa.array([*range(len(blocks)), -1], pa.int64()), "sums": pa.array([*blocks, counts.tobytes()], pa.binary())})

    return train


def _add_up(rows: pa.Table) -> pa.Table:
    block = rows.column("block")[0].as_py()
    kind = np.int64 if block < 0 else np.float32
    total = sum(np.frombuffer(part.as_buffer(), kind) for part in rows.column("sums"))
    return pa.table({"task": [rows.column("group")[0].as_py()], "block": [block], "sums": pa.array([total.tobytes()], pa.binary())})


def train_model(training: DataFrame, vocabulary: Vocabulary, tokens: int) -> np.ndarray:
    """Feature weights averaged over tasks; also fills in the vocabulary's counts."""
    schema = "task bigint, block bigint, sums binary"
    sums = training.coalesce(-(-tokens // TOKENS_A_TASK) or 1).mapInArrow(_train(vocabulary), schema)
    # Each round adds up 64 tasks' sums, so no task ever holds more; four rounds serve 16 million tasks.
    for _ in range(4):
        sums = sums.withColumn("group", F.floor(F.col("task") / 64)).groupBy("block", "group").applyInArrow(_add_up, schema)
    parts = {row.block: row.sums for row in sums.select("block", "sums").collect()}
    if not parts:
        return np.zeros((FEATURES, CLASSES), np.float32)
    vocabulary.counts = np.frombuffer(parts.pop(-1), np.int64)
    table = np.concatenate([np.frombuffer(parts[block], np.float32).reshape(-1, CLASSES + 1) for block in sorted(parts)])
    return table[:, :-1] / np.maximum(table[:, -1:], 1)


def _score(vocabulary: Vocabulary, weights: np.ndarray) -> Callable:
    """Per text one row of sums over its common words, and a row for each of its rare words."""
    log_count = np.log10(vocabulary.counts + 1.0)
    log_class = np.log10(np.maximum(np.bincount(vocabulary.classes, vocabulary.counts + 1.0, CLASSES), 1))
    within = log_count - log_class[vocabulary.classes]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in text_slices(batch, "text"):
                tokens = read_tokens(part.column("text"), vocabulary)
                size, common = part.num_rows, tokens.ids >= 0
                chance = np.zeros(len(common))
                for at in range(0, len(common), STEP_TOKENS):
                    chances = _class_chances(weights, vocabulary.prior, tokens.features[at : at + STEP_TOKENS])
                    chance[at : at + STEP_TOKENS] = chances[np.arange(len(chances)), tokens.classes[at : at + STEP_TOKENS]]
                by_count, by_model = np.zeros(len(common)), np.log10(np.maximum(chance, 1e-30))
                by_count[common] = log_count[tokens.ids[common]]
                by_model[common] += within[tokens.ids[common]]
                text = np.repeat(np.arange(size), np.diff(tokens.bounds))[~common]
                _, at, times = np.unique(tokens.hashes[~common] ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
                rows = next_row + np.arange(size)
                next_row += size
                none = np.zeros(len(at))

                def both(per_text: np.ndarray, per_word: np.ndarray) -> np.ndarray:
                    return np.concatenate((per_text, per_word.astype(per_text.dtype)))

                length, known = np.diff(tokens.bounds), totals(common, tokens.bounds)
                own = pa.array(np.concatenate((np.arange(size), text[at])))
                yield pa.RecordBatch.from_pydict(
                    {
                        "row": both(rows, rows[text[at]]),
                        "doc_id": part.column("doc_id").take(own),
                        "held_out": part.column("held_out").take(own),
                        "word": both(mix(rows.astype(np.uint64)), tokens.hashes[~common][at]).view(np.int64),
                        "n": both(np.zeros(size, np.int64), times),
                        "n_tokens": both(length, none),
                        "n_known": both(known, none),
                        "by_count": both(totals(by_count, tokens.bounds), none),
                        "by_model": both(totals(by_model, tokens.bounds), none),
                    }
                )

    return score


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score all documents with a model of those where held_out (a condition on doc_id) is false.

    Per document: doc_id, held_out, n_tokens (words and an end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under add-one word counts) and score (under the
    model). Letters A to Z are folded. Null texts count as empty ones, which are an end alone.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = texts.where("NOT held_out").select("text")
    vocabulary, tokens = choose_vocabulary(training)
    weights = train_model(training, vocabulary, tokens)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInArrow(_score(vocabulary, weights), f"row bigint, doc_id {id_type}, held_out boolean, word bigint, n bigint, n_tokens bigint, n_known bigint, by_count double, by_model double")
    by_word = Window.partitionBy("word").orderBy("row")
    seen = F.sum(F.when(~F.col("held_out"), F.col("n")).otherwise(0)).over(by_word.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    counted = rows.select("*", seen.alias("seen"), (F.row_number().over(by_word) == 1).alias("first"))
    rare = F.col("n") * F.log10(F.col("seen") + 1)
    sums = (
        counted.groupBy("row")
        .agg(
            F.first("doc_id", ignorenulls=True).alias("doc_id"),
            F.first("held_out").alias("held_out"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(F.col("seen") > 0, F.col("n")).otherwise(0)).alias("n_known"),
            F.sum(F.col("by_count") + rare).alias("by_count"),
            F.sum(F.col("by_model") + rare).alias("by_model"),
            F.sum("n").alias("n_rare"),
            F.sum((F.col("first") & (F.col("seen") > 0)).cast("bigint")).alias("new_words"),
        )
        .checkpoint()
    )
    rare_words = sums.agg(F.sum("new_words")).first()[0] or 0
    common = int((vocabulary.counts > 0).sum())
    rare_tokens = tokens - int(vocabulary.counts.sum())
    return sums.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("by_count") - F.col("n_tokens") * math.log10(tokens + common + rare_words + 1)).alias("base_score"),
        (F.col("by_model") - F.col("n_rare") * math.log10(rare_tokens + rare_words + 1)).alias("score"),
    )
