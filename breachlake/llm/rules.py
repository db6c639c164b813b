"""Quality rules with thresholds learned from the data, per language and source.

Each text is measured once. The measures of texts that pass the basic rules feed one mergeable
quantile sketch per language and source; these are merged into one per language, and those into
one for the whole table. The thresholds read from them, blended by the number of texts behind
them, are joined back to the measures and decide which texts stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachlake.llm.words import SHINGLE_WORDS, mix, shingles, split_words, text_slices, totals
from breachlake.storage.store import checkpoint_root

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: The wider group's threshold weighs as much as this many texts of a group's own.
WIDER_WEIGHT = 100
#: Interquartile ranges beyond the quartile at which a measure counts as an outlier.
FENCE = 4.0
SKETCH_K = 800

#: Measures with learned thresholds, and how far each may lie above its group's quartile in any case.
#: Good texts differ by as much: hardly one in a thousand lies further above the quartile.
MEASURES = {"symbol_share": 0.03, "duplicate_line_share": 0.2, "word_length": 1.5}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_WORD_SPACE = " \t\n\v\f\r"


def _lines(text: str | None) -> tuple[int, int]:
    """Lines with a word, and those of them that equal an earlier one."""
    lines = [line for line in (text or "").split("\n") if line.strip(_WORD_SPACE)]
    return len(lines), len(lines) - len(set(lines))


def _repeated_words(words) -> np.ndarray:
    """Per text, the words covered by runs of five words that occur twice or more in it."""
    runs, bounds = shingles(words)
    length = np.diff(words.first)
    text = np.repeat(np.arange(len(length)), np.diff(bounds))
    keys = runs ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(runs), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    at = np.flatnonzero(repeated)
    start = words.first[text[at]] + at - bounds[text[at]]
    change = np.zeros(len(words.hashes) + SHINGLE_WORDS + 1, np.int64)
    change[start] += 1
    change[start + SHINGLE_WORDS] -= 1
    return totals(np.cumsum(change)[: len(words.hashes)] > 0, words.first)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            texts = part.column("text")
            words = split_words(texts)
            in_word = np.zeros(len(words.data) + 1, np.int8)
            in_word[words.starts] += 1
            in_word[words.ends] -= 1
            begins_character = (words.data & 0xC0) != 0x80
            lines = np.array([_lines(text) for text in texts.to_pylist()], np.int64).reshape(-1, 2)
            columns = {name: part.column(name) for name in part.schema.names if name != "text"}
            columns |= {
                "n_words": np.diff(words.first),
                "word_chars": totals(np.cumsum(in_word[:-1], dtype=np.int8).astype(bool) & begins_character, words.offsets),
                "n_symbols": totals(_SYMBOL[words.data], words.offsets),
                "n_dup_lines": lines[:, 1],
                "n_repeat_words": _repeated_words(words),
                "n_lines": lines[:, 0],
            }
            yield pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v, pa.int64()) for k, v in columns.items()})


def measure_texts(docs: DataFrame) -> DataFrame:
    """Word counts and faults of each whole text: doc_id, lang, source and six measures.

    A null text has no words. n_repeat_words counts the words inside any run of five words that
    the text holds twice or more; n_lines the lines with a word; n_dup_lines those that equal an
    earlier line.
    """
    keys = docs.select("doc_id", "lang", "source", "text")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in keys.schema.fields if f.name != "text"]
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
    measured = keys.mapInArrow(_measure, ", ".join(fields + [f"{c} bigint" for c in counts]))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed)


def _shares() -> dict[str, Column]:
    """The measures compared with thresholds. One repeated line is no fault, however short the text."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbol_share": F.col("n_symbols") / chars,
        "duplicate_line_share": F.greatest(F.col("n_dup_lines") - 1, F.lit(0)) / F.greatest("n_lines", F.lit(1)),
        "word_length": F.col("word_chars") / words,
    }


def adaptive_thresholds(measured: DataFrame) -> DataFrame:
    """Upper limit of each measure per language and source (null counts as a value of its own).

    A limit lies FENCE interquartile ranges above the upper quartile, and at least the measure's
    margin above it, so a group in which nearly all texts are alike doesn't reject small
    differences. A group's limits are averaged with its language's, and these with the whole
    table's, by the number of texts; the wider ones weigh like WIDER_WEIGHT texts. So no limit
    jumps as a group grows.
    """
    shares = _shares()
    good = measured.where(~F.col("base_failed")).select("lang", "source", *(value.alias(name) for name, value in shares.items()))
    own = good.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(name, F.lit(SKETCH_K)).alias(name) for name in MEASURES)
    )
    own = own.checkpoint()

    def merged(*by: str) -> DataFrame:
        return own.groupBy(*by).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in MEASURES))

    def limits(sketches: DataFrame, prefix: str, *by: str) -> DataFrame:
        def limit(name: str, margin: float) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
            return high + F.greatest(FENCE * (high - low), F.lit(margin))

        return sketches.select(*by, F.struct(*(limit(name, margin).alias(name) for name, margin in MEASURES.items())).alias(prefix), F.col("n").alias(f"{prefix}_n"))

    by_language = limits(merged("lang"), "language", "lang").withColumnRenamed("lang", "_lang")
    overall = limits(merged(), "overall")

    def blend(own: Column, n: Column, wider: Column) -> Column:
        return (own * n + wider * WIDER_WEIGHT) / (n + WIDER_WEIGHT)

    chosen = F.struct(
        *(
            blend(F.col("own")[name], F.col("own_n"), blend(F.col("language")[name], F.col("language_n"), F.col("overall")[name])).alias(name)
            for name in MEASURES
        )
    )
    return (
        limits(own, "own", "lang", "source")
        .join(by_language, F.col("lang").eqNullSafe(F.col("_lang")))
        .join(F.broadcast(overall))
        .select("lang", "source", chosen.alias("limits"))
    )


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Measures of each document with base_failed and kept.

    A document is kept if it passes the basic rules and no measure exceeds the threshold of its
    language and source. Null texts and texts of under ten words fail the basic rules.
    """
    checkpoint_root(docs.sparkSession)
    measured = measure_texts(docs).checkpoint()
    limits = adaptive_thresholds(measured).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    within = F.lit(True)
    for name, value in _shares().items():
        within &= value <= F.col("limits")[name]
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    return joined.select(*measured.columns, (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"))
