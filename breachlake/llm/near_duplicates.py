"""Similarity join of documents on the Jaccard similarity of their five-word shingles.

MinHash signatures are cut into bands; texts that agree on a band meet in a bucket. Each text is
first compared with its buckets' first texts only, which joins most classes. Texts that met the
same first text but are still in different classes are then compared in blocks of bounded size;
a block reports no more links than it takes to join its texts. Every link is verified on the full
shingle sets. Last, the links of each text are counted among all texts of its class, again in blocks,
which return one number for each text and no pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlake.llm.components import connected_components
from breachlake.llm.words import mix, shingles, split_words, text_slices, totals
from breachlake.storage.store import checkpoint_root

SIMILARITY = 0.8
RECALL = 0.995
MAX_HASHES = 256
#: Texts in one half of a block.
BLOCK_TEXTS = 512


def choose_bands(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows a band: the most selective bands that find a pair of this similarity with
    this probability, using at most max_hashes hashes."""
    best = (1, 1)
    for rows in range(1, max_hashes + 1):
        agree = similarity**rows
        bands = math.ceil(math.log(1 - recall) / math.log1p(-agree)) if agree < 1 else 1
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def _sign(bands: int, rows: int) -> Callable:
    rng = np.random.default_rng(77)
    factors, shifts = (rng.integers(1, 2**32, bands * rows, dtype=np.uint32) for _ in range(2))
    places = rng.integers(1, 2**63, rows, dtype=np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                runs, bounds = shingles(split_words(part.column("text"), lower=True))
                some = np.flatnonzero(np.diff(bounds))
                keys = np.zeros((part.num_rows, bands), np.int64)
                content = np.zeros(part.num_rows, np.int64)
                if len(some):
                    short, starts = (runs >> np.uint64(32)).astype(np.uint32), bounds[:-1][some]
                    for band in range(bands):
                        key = np.full(len(some), band, np.uint64)
                        for row in range(rows):
                            k = band * rows + row
                            key += np.minimum.reduceat(short * (factors[k] | np.uint32(1)) + shifts[k], starts) * places[row]
                        keys[some, band] = mix(key).view(np.int64)
                    at = np.arange(len(runs)) - np.repeat(bounds[:-1], np.diff(bounds))
                    content = totals(mix(runs ^ mix(at.astype(np.uint64))).view(np.int64), bounds)
                empty = np.diff(bounds) == 0
                lists = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * bands), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "text_key": part.column("text_key"), "content": pa.array(content, mask=empty), "bands": lists})

    return sign


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            runs, bounds = shingles(split_words(part.column("text"), lower=True))
            sets = [np.unique(runs[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({"content": part.column("content"), "shingles": pa.array(sets, pa.binary())})


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similarity = np.zeros(batch.num_rows)
        for i, (one, other) in enumerate(zip(batch.column("one"), batch.column("other"), strict=True)):
            x, y = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
            if min(len(x), len(y)) >= SIMILARITY * max(len(x), len(y)):
                both = np.sort(np.concatenate((x, y)), kind="stable")
                shared = np.count_nonzero(both[1:] == both[:-1])
                similarity[i] = shared / (len(both) - shared)
        yield pa.RecordBatch.from_pydict({"a": batch.column("a"), "b": batch.column("b"), "similarity": similarity})


def _verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    one, other = (sets.select(F.col("content").alias(f"_{name}"), F.col("shingles").alias(name)) for name in ("one", "other"))
    joined = pairs.join(one, F.col("a") == F.col("_one")).join(other, F.col("b") == F.col("_other")).select("a", "b", "one", "other")
    return joined.mapInArrow(_compare, "a bigint, b bigint, similarity double").where(F.col("similarity") >= SIMILARITY)


def _similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which of these sets are similar, as a square table."""
    size = np.array([len(s) for s in sets])
    value, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows, shared = np.repeat(np.arange(len(sets)), size), np.zeros((len(sets), len(sets)), np.float32)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    for start in range(0, int((times > 1).sum()), 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[rows[a:b], column[a:b] - start] = 1
        shared += holds @ holds.T
    return shared >= SIMILARITY * (size[:, None] + size - shared)


def _joining_pairs(sets: list[np.ndarray], components: np.ndarray) -> Iterator[tuple[int, int]]:
    """Similar pairs that join the components of these sets, none that earlier pairs imply."""
    joined = components.copy()
    for x, y in zip(*np.nonzero(np.triu(_similar(sets) & (components[:, None] != components), 1)), strict=True):
        if joined[x] != joined[y]:
            joined[joined == joined[y]] = joined[x]
            yield int(x), int(y)


def _split_blocks(rows: pa.Table) -> tuple[pa.Table, list[np.ndarray], list[tuple[int, int]]]:
    """The rows sorted by block, their shingle sets, and the bounds of blocks with several texts."""
    rows = rows.sort_by([("leader", "ascending"), ("i", "ascending"), ("j", "ascending")])
    keys = np.column_stack([rows.column(name).to_numpy() for name in ("leader", "i", "j")])
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows.column("shingles")]
    bounds = np.concatenate(([0], np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1, [len(keys)])).tolist()
    return rows, sets, [(a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True) if b - a > 1]


def _link_blocks(rows: pa.Table) -> pa.Table:
    rows, sets, blocks = _split_blocks(rows)
    text, component = rows.column("text").to_numpy(), rows.column("component").to_numpy()
    found = [(text[a + x], text[a + y]) for a, b in blocks for x, y in _joining_pairs(sets[a:b], component[a:b])]
    one, other = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": np.minimum(one, other), "b": np.maximum(one, other)})


def _count_blocks(rows: pa.Table) -> pa.Table:
    rows, sets, blocks = _split_blocks(rows)
    own, i, j = (rows.column(name).to_numpy() for name in ("own", "i", "j"))
    similar = np.zeros(len(own), np.int64)
    for a, b in blocks:
        # Two texts of one half are counted in that half's own block only.
        counted = own[a:b, None] != own[a:b] if i[a] != j[a] else ~np.eye(b - a, dtype=bool)
        similar[a:b] = (_similar(sets[a:b]) & counted).sum(1)
    return pa.table({"text": rows.column("text"), "similar": similar})


def _in_blocks(texts: DataFrame, sets: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run work on blocks in which any two texts of a leader meet; size: texts of the leader."""
    halves = F.ceil(F.col("size") / BLOCK_TEXTS)
    own = F.pmod(F.xxhash64("text"), halves)
    blocks = texts.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), halves - 1)))
    paired = blocks.select("leader", "text", "component", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).checkpoint()
    groups = paired.count() // (2 * BLOCK_TEXTS) + 1
    filled = paired.join(sets, F.col("text") == F.col("content")).drop("content").withColumn("group", F.pmod(F.xxhash64("leader", "i", "j"), F.lit(groups)))
    return filled.groupBy("group").applyInArrow(work, schema)


def _count_links(classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Per text, the other texts of its class that are similar to it."""
    sizes = classes.groupBy(F.col("component").alias("leader")).agg(F.count(F.lit(1)).alias("size"))
    placed = classes.join(sizes, F.col("component") == F.col("leader")).select("leader", F.col("node").alias("text"), "component", "size")
    # Two texts that form a class are linked.
    pairs = placed.where("size = 2").select("text", F.lit(1).cast("bigint").alias("similar"))
    counted = _in_blocks(placed.where("size > 2"), sets, _count_blocks, "text bigint, similar bigint")
    return pairs.union(counted).groupBy(F.col("text").alias("_linked")).agg(F.sum("similar").alias("similar"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id and n_links.

    Documents are in one class if a chain of links joins them; class_id is the smallest doc_id in
    it. n_links counts a document's exact copies and all different texts of its class that are
    similar to it, each once however many copies it has.
    Letter case and white space don't matter. A text of under five words counts as one shingle.
    Null texts and texts without words are alone in their class, with no links.
    """
    checkpoint_root(docs.sparkSession)
    bands, rows = choose_bands(SIMILARITY, RECALL)
    keys = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = keys.mapInArrow(_sign(bands, rows), f"doc_id {id_type}, text_key bigint, content bigint, bands array<bigint>").checkpoint()
    texts = signed.where("content IS NOT NULL").groupBy("content").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_key")).alias("shown"), F.first("bands").alias("bands"))
    buckets = texts.select("content", F.explode("bands").alias("bucket"))
    leaders = buckets.groupBy(F.col("bucket").alias("_bucket")).agg(F.min("content").alias("leader"), F.count(F.lit(1)).alias("members")).where("members > 1")
    met = buckets.join(leaders, F.col("bucket") == F.col("_bucket")).where("content != leader").select("bucket", "content", "leader").checkpoint()
    pairs = met.select(F.col("leader").alias("a"), F.col("content").alias("b")).distinct()

    # One document stands for each text that has to be compared. Ids may be missing or repeat with another text.
    wanted = met.select("content").union(met.select("leader")).distinct().withColumnRenamed("content", "_content")
    chosen = texts.join(wanted, F.col("content") == F.col("_content")).select(F.col("shown.doc_id").alias("_id"), F.col("shown.text_key").alias("_key"), "content")
    sets = keys.join(chosen, (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))).select("content", "text").mapInArrow(_shingle_sets, "content bigint, shingles binary").dropDuplicates(["content"]).checkpoint()
    links = _verify(pairs, sets).select("a", "b").checkpoint()
    classes = connected_components(links)

    # Texts that met the same first text but are still in different classes.
    placed = pairs.join(classes, F.col("b") == F.col("node"), "left").select(F.col("a").alias("leader"), F.col("b").alias("text"), F.coalesce("component", "b").alias("component"))
    mixed = placed.groupBy(F.col("leader").alias("_leader")).agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_texts = placed.join(mixed, F.col("leader") == F.col("_leader")).select("leader", "text", "component", "size")
    more = _in_blocks(open_texts, sets, _link_blocks, "a bigint, b bigint").distinct().checkpoint()
    if more.limit(1).count():
        classes = connected_components(links.union(more).distinct())

    linked = _count_links(classes, sets)
    placed_texts = (
        texts.select("content", "copies", "first_id")
        .join(classes, F.col("content") == F.col("node"), "left")
        .join(linked, F.col("content") == F.col("_linked"), "left")
        .select(F.col("content").alias("_content"), F.coalesce("component", "content").alias("component"), "first_id", (F.col("copies") - 1 + F.coalesce("similar", F.lit(0))).alias("n_links"))
    )
    names = placed_texts.groupBy(F.col("component").alias("_component")).agg(F.min("first_id").alias("class_id"))
    named = placed_texts.join(names, F.col("component") == F.col("_component")).select("_content", "class_id", "n_links")
    return signed.join(named, F.col("content") == F.col("_content"), "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
