"""Search for benchmark items in training text with a BM25 index and block-max WAND.

The test items are indexed, and every passage of every training document is a query. An item's
scores are divided by the score of its own full text, so one threshold serves short and long
items. Upper bounds, first of whole posting lists and then of blocks of items, rule out nearly
all items before anything is scored; no item that reaches the threshold is missed. Retrieved
items count as leaked only if the passage holds both their question and their answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlake.llm.words import shingles, split_words, text_slices

K1, B = 1.2, 0.75
#: Share of an item's own score that a passage has to reach.
THRESHOLD = 0.6
#: Share of the question's and of the answer's shingles that the passage has to hold.
OVERLAP = 0.5
BLOCK_ITEMS = 32
#: Items searched for in one pass over the documents; more items take more passes.
MAX_INDEX_ITEMS = 100_000
#: Text searched at a time. Its candidates then fit a core's cache, which makes the search several times faster.
SEARCH_BYTES = 100_000


@dataclass
class ItemIndex:
    """Posting lists by term; terms are numbered by their highest impact, the lowest first."""

    hashes: np.ndarray  # of the terms, ascending
    numbers: np.ndarray  # of the terms, in the same order
    highest: np.ndarray  # impact by term number
    blocks: np.ndarray  # term number * n_blocks + block, ascending
    block_highest: np.ndarray
    block_bounds: np.ndarray  # of each block's postings
    term_bounds: np.ndarray  # of each term's blocks
    items: np.ndarray
    impacts: np.ndarray
    n_blocks: int
    passage_words: int
    item_words: np.ndarray  # length of each item
    item_bounds: np.ndarray  # of each item's terms in the next two
    item_terms: np.ndarray  # hashes, ascending within an item
    item_impacts: np.ndarray


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its count."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def _starts(sorted_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1]))) if len(sorted_keys) else np.zeros(0, np.int64)


def _sums(keys: np.ndarray, weights: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys below size, ascending, and the sum of each one's weights, which are positive."""
    if size <= 16 * len(keys) + 1_000_000:
        sums = np.bincount(keys, weights, size)
        found = np.flatnonzero(sums)
        return found, sums[found]
    found, of = np.unique(keys, return_inverse=True)
    return found, np.bincount(of, weights, len(found))


@dataclass
class ItemStatistics:
    """What scores depend on besides the item itself, over all items."""

    n_items: int
    n_words: int
    longest: int
    hashes: np.ndarray  # of the terms, ascending
    found_in: np.ndarray  # items with each term


def item_statistics(parts: Iterable[list[str]]) -> ItemStatistics:
    """Statistics of all items, given in parts."""
    found = ItemStatistics(0, 0, 0, np.zeros(0, np.uint64), np.zeros(0, np.int64))
    for texts in parts:
        words = split_words(pa.array(texts, pa.string()), lower=True, letters_only=True)
        terms, term = np.unique(words.hashes, return_inverse=True)
        in_items = np.bincount(np.unique(term * len(texts) + words.text_of_word()) // max(1, len(texts)), minlength=len(terms))
        hashes, place = np.unique(np.concatenate((found.hashes, terms)), return_inverse=True)
        found_in = np.zeros(len(hashes), np.int64)
        np.add.at(found_in, place, np.concatenate((found.found_in, in_items)))
        longest = max(found.longest, int(np.diff(words.first).max(initial=0)))
        found = ItemStatistics(found.n_items + len(texts), found.n_words + len(words.hashes), longest, hashes, found_in)
    return found


def build_index(texts: list[str], statistics: ItemStatistics | None = None) -> ItemIndex:
    """Index item texts; each has at least one word. statistics: of all items, if these are a part."""
    statistics = statistics or item_statistics([texts])
    words = split_words(pa.array(texts, pa.string()), lower=True, letters_only=True)
    length = np.diff(words.first)
    hashes, term = np.unique(words.hashes, return_inverse=True)
    pair, times = np.unique(term * len(texts) + words.text_of_word(), return_counts=True)
    term, item = pair // len(texts), pair % len(texts)
    found_in = statistics.found_in[np.searchsorted(statistics.hashes, hashes)]
    weight = np.log1p((statistics.n_items - found_in + 0.5) / (found_in + 0.5))
    impact = weight[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * length[item] * statistics.n_items / statistics.n_words))
    impact /= np.bincount(item, impact, len(texts))[item]
    by_item = np.argsort(item, kind="stable")
    own = length, np.searchsorted(item[by_item], np.arange(len(texts) + 1)), hashes[term[by_item]], impact[by_item]
    highest = np.zeros(len(hashes))
    np.maximum.at(highest, term, impact)
    number = np.empty(len(hashes), np.int64)
    number[np.argsort(highest, kind="stable")] = np.arange(len(hashes))
    order = np.lexsort((item, number[term]))
    term, item, impact = number[term][order], item[order], impact[order]
    n_blocks = -(-len(texts) // BLOCK_ITEMS)
    keys = term * n_blocks + item // BLOCK_ITEMS
    starts = _starts(keys)
    blocks = keys[starts]
    return ItemIndex(hashes, number, np.sort(highest), blocks, np.maximum.reduceat(impact, starts), np.append(starts, len(keys)), np.searchsorted(blocks, np.arange(len(hashes) + 1) * n_blocks), item, impact, n_blocks, 2 * statistics.longest, *own)


def retrieve(index: ItemIndex, passage: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage, item and score of all pairs that reach the threshold, given each passage's words."""
    slot = np.minimum(np.searchsorted(index.hashes, hashes), len(index.hashes) - 1)
    known = index.hashes[slot] == hashes
    size = len(index.hashes)
    query = np.unique(passage[known] * size + index.numbers[slot[known]])
    passage, term = query // size, query % size
    none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    if not len(query):
        return none
    # Terms come lowest impact first. Those before the sum of bounds reaches the threshold can't
    # bring an item over it by themselves, so only blocks of the remaining terms are candidates.
    first = _starts(passage)
    count = np.diff(np.append(first, len(query)))
    running = np.cumsum(index.highest[term])
    running -= np.repeat(running[first] - index.highest[term[first]], count)
    needed = running >= THRESHOLD - 1e-9
    if not needed.any():
        return none
    rest = np.zeros(passage[-1] + 1)
    np.maximum.at(rest, passage[~needed], running[~needed])
    lists = index.term_bounds[term[needed]], np.diff(index.term_bounds)[term[needed]]
    at = _ranges(*lists)
    keys = np.repeat(passage[needed], lists[1]) * index.n_blocks + index.blocks[at] % index.n_blocks
    key, bound = _sums(keys, index.block_highest[at], int(passage[-1] + 1) * index.n_blocks)
    key = key[bound + rest[key // index.n_blocks] >= THRESHOLD - 1e-9]
    if not len(key):
        return none
    # Score the items of the remaining blocks with all terms of the passage.
    group = np.searchsorted(passage[first], key // index.n_blocks)
    terms = term[_ranges(first[group], count[group])]
    wanted = terms * index.n_blocks + np.repeat(key % index.n_blocks, count[group])
    block = np.minimum(np.searchsorted(index.blocks, wanted), len(index.blocks) - 1)
    present = index.blocks[block] == wanted
    postings = np.diff(index.block_bounds)[block[present]]
    at = _ranges(index.block_bounds[block[present]], postings)
    # A pair's number is the place of its block among the candidates and that of the item in its block.
    candidate = np.repeat(np.repeat(np.arange(len(key)), count[group])[present], postings)
    score = np.bincount(candidate * BLOCK_ITEMS + index.items[at] % BLOCK_ITEMS, index.impacts[at], len(key) * BLOCK_ITEMS)
    good = np.flatnonzero(score >= THRESHOLD)
    of = key[good // BLOCK_ITEMS]
    return of // index.n_blocks, of % index.n_blocks * BLOCK_ITEMS + good % BLOCK_ITEMS, score[good]


def own_stretches(index: ItemIndex, item: int, hashes: np.ndarray, start: int, stop: int) -> Iterator[tuple[int, int, float]]:
    """Start, end and score of a text's stretches that reach the threshold for an item.

    Stretches are twice as long as the item and start at every multiple of its length, so a copy of it
    lies wholly in one. Only those that begin in the passage from start to stop, or just before, count.
    """
    size = int(index.item_words[item])
    terms, impacts = (of[index.item_bounds[item] : index.item_bounds[item + 1]] for of in (index.item_terms, index.item_impacts))
    first = max(0, start // size - 1) * size
    held = hashes[first : stop + size]
    slot = np.minimum(np.searchsorted(terms, held), len(terms) - 1)
    at = np.flatnonzero(terms[slot] == held)
    number, slot = at // size, slot[at]
    pairs = np.unique(np.concatenate((number, number[number > 0] - 1)) * len(terms) + np.concatenate((slot, slot[number > 0])))
    scores = np.bincount(pairs // len(terms), impacts[pairs % len(terms)])
    for k in np.flatnonzero(scores >= THRESHOLD).tolist():
        yield first + k * size, first + (k + 2) * size, float(scores[k])


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence or line is its answer, the rest the question.

    An item of one sentence is all question.
    """
    body = text.rstrip()
    cut = max(body[:-1].rfind(mark) for mark in (". ", "? ", "! ", "\n")) + 1
    return (body[:cut], body[cut:]) if body[:cut].strip() else (body, "")


def _part_hashes(text: str) -> tuple[bool, np.ndarray]:
    """Whether the part is long enough for shingles, and its distinct shingles or else words."""
    words = split_words(pa.array([text]), lower=True, letters_only=True)
    long = len(words.hashes) >= 5
    return long, np.unique(shingles(words)[0] if long else words.hashes)


def _search(index: ItemIndex, ids: pa.Array, parts: list[list[tuple[bool, np.ndarray]]]) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = index.passage_words // 2
        for batch in batches:
            for part in text_slices(batch, "text", SEARCH_BYTES):
                words = split_words(part.column("text"), lower=True, letters_only=True)
                runs, bounds = shingles(words)
                # Passages start every half length and overlap, so any item lies wholly in one.
                per_text = np.maximum(1, -(-np.diff(words.first) // step))
                base = np.cumsum(per_text) - per_text
                text = words.text_of_word()
                half = (np.arange(len(text)) - words.first[text]) // step
                earlier = half > 0
                passage = np.concatenate((base[text] + half, (base[text] + half - 1)[earlier]))
                best: dict[tuple[int, int], tuple[float, float, float]] = {}
                for p, item, _ in zip(*retrieve(index, passage, np.concatenate((words.hashes, words.hashes[earlier]))), strict=True):
                    row = int(np.searchsorted(base, p, "right")) - 1
                    start = int(p - base[row]) * step
                    held, held_runs = words.hashes[words.first[row] : words.first[row + 1]], runs[bounds[row] : bounds[row + 1]]
                    for a, b, score in own_stretches(index, int(item), held, start, start + index.passage_words):
                        overlaps = [float(np.isin(wanted, (held_runs if long else held)[a:b]).mean()) if len(wanted) else 1.0 for long, wanted in parts[item]]
                        if min(overlaps) >= OVERLAP:
                            best[row, int(item)] = max(best.get((row, int(item)), (0.0, 0.0, 0.0)), (score, *overlaps))
                rows, items = np.array(list(best), np.int64).reshape(-1, 2).T
                score, question, answer = np.array(list(best.values()), float).reshape(-1, 3).T
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id").take(pa.array(rows)), "item_id": ids.take(pa.array(items)), "score": score, "question_overlap": question, "answer_overlap": answer})

    return search


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items (item_id, text) that training documents hold, one row per pair.

    Columns: doc_id, item_id, score (1: all of the item's words), and the shares of the question
    and of the answer found. Letter case and punctuation don't matter. Documents and items that
    are null or have no words match nothing.
    """
    id_type, item_type = (frame.schema[name].dataType.simpleString() for frame, name in ((docs, "doc_id"), (items, "item_id")))
    schema = f"doc_id {id_type}, item_id {item_type}, score double, question_overlap double, answer_overlap double"
    usable = items.where(F.col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]")).select("item_id", "text")
    shards = max(1, -(-usable.count() // MAX_INDEX_ITEMS))
    texts, found = docs.select("doc_id", "text"), None

    def read(shard: int) -> pa.Table:
        return usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).orderBy("item_id", "text").toArrow()

    # Scores must not depend on how the items are split.
    statistics = item_statistics(read(shard).column("text").to_pylist() for shard in range(shards)) if shards > 1 else None
    for shard in range(shards):
        part = read(shard)
        if part.num_rows:
            listed = part.column("text").to_pylist()
            parts = [[_part_hashes(side) for side in question_and_answer(text)] for text in listed]
            leaks = texts.mapInArrow(_search(build_index(listed, statistics), part.column("item_id").combine_chunks(), parts), schema)
            found = found.union(leaks) if found else leaks
    return found or docs.sparkSession.createDataFrame([], schema)
