"""How far the sources of a language differ in their words.

The index of terms is built in a single pass. Each task counts the terms of its texts in memory; when
its block is full, it hands on one run of counts per source, sorted by term, and starts an empty block.
Runs are dealt out by a hash of language and term, Spark's sort merges those of each shard, and equal
neighbours are added up as they stream by. Comparing two sources means a sum over every term of the
language. Nearly all terms are missing in most sources, so the sum for two sources without any terms is
taken first, and each source and each term that two sources share only adds its correction.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachlake.storage.store import checkpoint_root

#: Documents of a language that must hold a term, for the term to count.
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: Shares are whole parts of this number.
UNIT = 1_000_000_000
#: Terms, counted once per source, that a task holds in memory before it hands on a run.
BLOCK_TERMS = 400_000
ROWS = 50_000
PAIRS = 1_000_000

# Terms are runs of ASCII letters, in lower case, and of characters beyond ASCII; all else is space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_RUN_SCHEMA = "lang string, source string, term string, n bigint, docs bigint"
_TERM_SCHEMA = "lang string, source string, term string, n bigint, lang_n bigint, first boolean"
_PAIR_SCHEMA = "lang string, a string, b string, value bigint"


def _pieces(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded length."""
    text, start = text.translate(_TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _term_runs(block_terms: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def runs(counts: dict, documents: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), times in counts.items():
            terms, held = sorted(times), documents[lang, source]
            for at in range(0, len(terms), ROWS):
                part = terms[at : at + ROWS]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(part)),
                        pa.array([source] * len(part)),
                        pa.array(part, pa.binary()).cast(pa.string()),
                        pa.array([times[t] for t in part], pa.int64()),
                        pa.array([held[t] for t in part], pa.int64()),
                    ],
                    ["lang", "source", "term", "n", "docs"],
                )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents, size = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(batch.column("lang"), batch.column("source"), batch.column("text")):
                group = lang.as_py(), source.as_py()
                times, before, seen = counts[group], len(counts[group]), set()
                for terms in _pieces(text.as_buffer().to_pybytes()):
                    times.update(terms)
                    seen.update(terms)
                documents[group].update(seen)
                size += len(times) - before
                if size >= block_terms:
                    yield from runs(counts, documents)
                    counts, documents, size = defaultdict(Counter), defaultdict(Counter), 0
        yield from runs(counts, documents)

    return build


def _changes(table: pa.Table, columns: list[str]) -> np.ndarray:
    """Rows that differ from the row before them in one of the columns; the first row always does."""
    changed = np.zeros(table.num_rows, bool)
    changed[:1] = True
    for name in columns:
        values = table.column(name).combine_chunks()
        changed[1:] |= pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(changed)


def _whole_terms(batches: Iterator[pa.RecordBatch], merge: Callable[[pa.Table], pa.Table]) -> Iterator[pa.Table]:
    """A stream sorted by term and language, merged, in tables that hold all rows of their terms.

    A term's rows may fill many batches: they are merged each time, so at most one row per source waits.
    """
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = merge(table if rest is None else pa.concat_tables([rest, table]))
        last = _changes(table, ["term", "lang"])[-1]
        if last:
            yield table.slice(0, last)
        rest = table.slice(last)
    if rest is not None:
        yield rest


def _add_up(table: pa.Table) -> pa.Table:
    """Adds up neighbours of the same term, language and source."""
    starts = _changes(table, ["term", "lang", "source"])
    kept = table.take(pa.array(starts))
    for name in ("n", "docs"):
        kept = kept.set_column(kept.schema.get_field_index(name), name, pa.array(np.add.reduceat(table.column(name).to_numpy(), starts)))
    return kept


def _merge_runs(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_terms(batches, _add_up):
            starts = _changes(table, ["term", "lang"])
            sizes = np.diff(np.append(starts, table.num_rows))
            docs, total = (np.repeat(np.add.reduceat(table.column(c).to_numpy(), starts), sizes) for c in ("docs", "n"))
            first = np.zeros(table.num_rows, bool)
            first[starts] = True
            rows = table.select(["lang", "source", "term", "n"]).append_column("lang_n", pa.array(total)).append_column("first", pa.array(first))
            yield from rows.filter(pa.array(docs >= least)).to_batches(ROWS)

    return merge


def term_frequencies(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """Terms that at least so many documents of a language hold: lang, source, term, n (times in the
    source), lang_n (times in the language), first (true on one row per language and term).

    docs has text, lang and source, all read as '' where null.
    """
    columns = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]
    runs = docs.select(columns).mapInArrow(_term_runs(block_terms), _RUN_SCHEMA)
    return runs.repartition("lang", "term").sortWithinPartitions("term", "lang", "source").mapInArrow(_merge_runs(least_documents), _TERM_SCHEMA)


def _share(times: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (times + 2) / (total + 2 * terms)), three digits at a time so that no step overflows."""
    rest, bottom, whole = times + 2, total + 2 * terms, F.lit(0).cast("bigint")
    for _ in range(3):
        scaled = rest * 1000
        whole, rest = whole * 1000 + F.call_function("div", scaled, bottom), scaled % bottom
    return whole + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _shared_term_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per pair of sources, what their shared terms change in the sum."""

    def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    sums: Counter = Counter()

    def rows() -> pa.RecordBatch:
        langs, a, b = zip(*sums) if sums else ((), (), ())
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in (langs, a, b)), pa.array(sums.values(), pa.int64())], ["lang", "a", "b", "value"])

    for table in _whole_terms(batches, lambda t: t):
        starts = _changes(table, ["term", "lang"])
        term = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, table.num_rows)))
        p, absent = table.column("p").to_numpy(), table.column("absent").to_numpy()
        # Languages and sources of this table as numbers.
        names = pa.chunked_array([pa.StructArray.from_arrays([table.column(c).combine_chunks() for c in ("lang", "source")], ["lang", "source"])])
        keys: dict = {}
        codes = np.array([keys.setdefault((row["lang"], row["source"]), len(keys)) for row in names.to_pylist()])
        known = list(keys)
        for step in range(1, int(np.bincount(term).max())):
            at = np.flatnonzero(term[step:] == term[:-step])
            to = at + step
            change = distance(p[at], p[to]) - distance(p[at], absent[to]) - distance(absent[at], p[to]) + distance(absent[at], absent[to])
            pairs, place = np.unique(codes[at] * len(known) + codes[to], return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, place, change)
            for pair, value in zip(pairs.tolist(), total.tolist()):
                (lang, a), (_, b) = known[pair // len(known)], known[pair % len(known)]
                sums[lang, a, b] += value
        if len(sums) > PAIRS:
            yield rows()
            sums.clear()
    yield rows()


def audit_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms typical of each source.

    docs has text, lang and source, all read as '' where null. A term's share in a source is p = 1 +
    floor(UNIT * (times + 2) / (all terms' times + 2 * number of terms)), and the distance of two shares
    is floor((p - q)^2 / (p + q)). Columns: lang, source, part, item, value, rank. In part 'pair', item
    is each other source of the language and value the sum of distances over all terms of the language
    (0 without any). In part 'term', item is a term of the source whose share is above the language's,
    value their distance; the `top` largest are given. Ranks start at 1 for each source and part, largest
    value first, equal values by item. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    terms = term_frequencies(docs, least_documents).checkpoint()
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = terms.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("lang_total"))
    sources = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    sources = sources.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    # Without any terms all shares are 1, and so all distances 0.
    absent = F.when(F.col("terms") > 0, _share(F.lit(0).cast("bigint"), F.col("total"), F.col("terms"))).otherwise(1)
    sources = sources.withColumn("absent", absent).checkpoint()

    shares = terms.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "absent", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"), _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q")
    )
    typical = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    # The result has a row for every two sources of a language, so sources meet each other here.
    others = sources.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"))
    pair = [F.least("source", "other").alias("a"), F.greatest("source", "other").alias("b")]
    neither = sources.join(others, "lang").where("source < other").select("lang", *pair, (F.col("terms") * _distance(F.col("absent"), F.col("other_absent"))).alias("value"))
    alike = shares.groupBy("lang", "source", "absent", "p").agg(F.count(F.lit(1)).alias("times"))
    change = _distance(F.col("p"), F.col("other_absent")) - _distance(F.col("absent"), F.col("other_absent"))
    one = alike.join(others, "lang").where("source <> other").select("lang", *pair, (F.col("times") * change).alias("value"))
    both = (
        shares.select("lang", "source", "term", "p", "absent")
        .repartition("lang", "term")
        .sortWithinPartitions("term", "lang", "source")
        .mapInArrow(_shared_term_corrections, _PAIR_SCHEMA)
    )
    sums = neither.unionByName(one).unionByName(both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    apart = sums.select("lang", "value", ways.alias("_way")).select("lang", "_way.source", F.lit("pair").alias("part"), "_way.item", "value")
    return apart.withColumn("rank", F.row_number().over(order)).unionByName(typical)
