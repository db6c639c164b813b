"""License notices in texts, found by diagonal voting.

Every run of three words of every text is looked up among the runs of known notices. A hit at word i of
the text and word j of the notice votes for the diagonal i - j. A copied notice puts nearly all its hits
on one diagonal; words added or left out move the rest to diagonals nearby, so neighbours are merged.
A merged span counts if its hits cover enough of the notice's words.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN_WORDS = 3
#: Share of a notice's words that a span has to hold.
COVERED = 0.8

# Usual wordings of license notices, by label.
NOTICES = {
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "gpl": [
        "licensed under the GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc-by": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
}
#: Phrases that name a license by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def word_list(text: Column) -> Column:
    """Lower-case words of a text (null: none): runs of digits, letters and characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def phrase_places(words: Column, phrase: str) -> Column:
    """Places (from 0) where the words of a phrase stand one after the other, in ascending order."""
    parts = phrase.split()
    places = F.sequence(F.lit(0), F.size(words) - len(parts))
    found = F.filter(places, lambda at: _all(F.get(words, at + i) == part for i, part in enumerate(parts)))
    return F.when(F.array_contains(words, parts[0]) & (F.size(words) >= len(parts)), found).otherwise(F.array().cast("array<int>"))


def _all(tests) -> Column:
    first, *others = tests
    for test in others:
        first &= test
    return first


def _runs(words: Column) -> Column:
    """Hashes of all runs of RUN_WORDS words, in order."""
    run = F.transform(F.sequence(F.lit(0), F.size(words) - RUN_WORDS), lambda at: F.xxhash64(*(F.get(words, at + i) for i in range(RUN_WORDS))))
    return F.when(F.size(words) >= RUN_WORDS, run)


def find_notices(texts: DataFrame, keys: Sequence[str], notices: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """Spans of texts that repeat a notice: the keys, label, notice (its number), first_word and last_word
    (from 0) and covered, the share of the notice's words in it.

    texts has the columns `keys`, which tell texts apart, and words (see `word_list`); rows that repeat
    keys and words count once. Texts of fewer than RUN_WORDS words have no spans. Notices have at least
    that many words each.
    """
    spark = texts.sparkSession
    listed = spark.createDataFrame([(number, label, text) for number, (label, text) in enumerate((label, text) for label in notices for text in notices[label])], "notice int, label string, text string")
    known = listed.select("notice", "label", word_list(F.col("text")).alias("_known"))
    # As many rows as the notices have words, so the texts' runs meet them without a shuffle.
    places = known.select("notice", "label", F.size("_known").alias("_length"), F.posexplode(_runs(F.col("_known"))).alias("_j", "_run"))
    runs = texts.select(*keys, F.posexplode(_runs(F.col("words"))).alias("_i", "_run"))
    hits = runs.join(F.broadcast(places), "_run")
    diagonals = hits.groupBy(*keys, "notice", "label", "_length", (F.col("_i") - F.col("_j")).alias("_diagonal")).agg(F.collect_set("_j").alias("_places"))

    along = Window.partitionBy(*keys, "notice").orderBy("_diagonal")
    # A notice repeated back to back gives diagonals a whole notice apart, which stay separate.
    apart = F.col("_diagonal") - F.lag("_diagonal").over(along) > 1 + F.col("_length") / 8
    spans = diagonals.withColumn("_starts", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_span", F.sum("_starts").over(along))
    merged = spans.groupBy(*keys, "notice", "label", "_length", "_span").agg(
        F.flatten(F.collect_list("_places")).alias("_places"),
        F.min(F.col("_diagonal") + F.array_min("_places")).alias("first_word"),
        F.max(F.col("_diagonal") + F.array_max("_places") + RUN_WORDS - 1).alias("last_word"),
    )
    held = F.size(F.array_distinct(F.flatten(F.transform("_places", lambda j: F.sequence(j, j + RUN_WORDS - 1)))))
    return merged.select(*keys, "label", "notice", "first_word", "last_word", (held / F.col("_length")).alias("covered")).where(F.col("covered") >= COVERED)


def scan_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Licenses that each document names or quotes.

    docs has doc_id and text (null: empty). One row per document: doc_id, n_words, phrases (structs of
    label and place of each phrase, in order of place), notice_labels (distinct, sorted) and covered, the
    largest share of a notice found (0 if none). Rows that repeat an id are told apart by their text.
    """
    words = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("_text"), word_list(F.col("text")).alias("words"))

    def named(phrase: str, label: str) -> Column:
        return F.transform(phrase_places(F.col("words"), phrase), lambda at: F.struct(at.alias("place"), F.lit(label).alias("label")))

    spans = find_notices(words, ["doc_id", "_text"], notices)
    found = spans.groupBy(F.col("doc_id").alias("_id"), F.col("_text").alias("_of")).agg(F.array_sort(F.collect_set("label")).alias("notice_labels"), F.max("covered").alias("covered"))
    measured = words.select("doc_id", "_text", F.size("words").cast("bigint").alias("n_words"), F.array_sort(F.concat(*(named(p, label) for p, label in phrases.items()))).alias("phrases"))
    same = (F.col("_text") == F.col("_of")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return measured.join(found, same, "left").select(
        "doc_id",
        "n_words",
        "phrases",
        F.coalesce("notice_labels", F.array().cast("array<string>")).alias("notice_labels"),
        F.coalesce("covered", F.lit(0.0)).alias("covered"),
    )
