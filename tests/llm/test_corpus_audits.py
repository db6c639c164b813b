"""Corpus audits against brute force: divergence of sources, license notices, filter interactions."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from breachlake.llm import divergence, filter_orders, licenses, queries

WORDS = "[^\\x20\\x09-\\x0D]+"


def write_tables(spark, folder, docs, labels=None):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = labels or []
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


# --- divergence of sources ---


def brute_divergence(rows, least, top):
    docs = [(lang or "", source or "", [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]) for lang, source, text in rows]
    expected = set()
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        held = Counter(t for d in own for t in set(d[2]))
        kept = {t for t, n in held.items() if n >= least}
        counts = defaultdict(Counter)
        for _, source, terms in own:
            counts[source].update(t for t in terms if t in kept)

        def shares(times):
            total = sum(times.values())
            return {t: 1 + 10**9 * (times[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = shares(sum(counts.values(), Counter()))
        by_source = {s: shares(c) for s, c in counts.items()}

        def distance(p, q):
            return (p - q) ** 2 // (p + q)

        for source, p in by_source.items():
            pairs = [(sum(distance(p[t], q[t]) for t in kept), other) for other, q in by_source.items() if other != source]
            terms = [(distance(p[t], whole[t]), t) for t in kept if counts[source][t] and p[t] > whole[t]]
            for part, found, last in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:last]
                expected |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return expected


def test_divergence_matches_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["Alpha", "alpha", "beta", "señal", "Ñandú", "x1y", "don't", "數據", "gamma", "delta", "rare"]
    rows = [(None, None, None), ("en", "web", ""), ("xx", "a", "only once"), ("xx", "b", None)]
    for i in range(150):
        words = rng.choices(vocabulary[: 4 + i % 7], k=rng.randint(0, 30))
        rows.append((rng.choice(["en", "de", None]), rng.choice(["web", "mail", "", "books", None]), " ".join(words)))
    docs = spark.createDataFrame([(*r, i, "clash") for i, r in enumerate(rows)], "lang string, source string, text string, n long, term string").repartition(5)
    found = divergence.audit_divergence(docs, least_documents=10, top=3).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute_divergence(rows, 10, 3)
    assert divergence.audit_divergence(docs.limit(0)).count() == 0


def test_terms_are_counted_alike_however_small_the_blocks(spark, documents):
    whole, small = (divergence.term_frequencies(documents, block_terms=size) for size in (400_000, 500))
    assert whole.exceptAll(small).count() == small.exceptAll(whole).count() == 0


def test_long_texts_are_cut_between_terms():
    text = ("Long ñandú; words " * 100_000).encode()
    lists = list(divergence._pieces(text))
    assert len(lists) > 1
    assert Counter(t for terms in lists for t in terms) == {b"long": 100_000, "ñandú".encode(): 100_000, b"words": 100_000}


# --- license notices ---


def notice(label, number=0):
    return licenses.NOTICES[label][number]


def test_named_licenses_match_brute_force(spark, make_docs, tmp_path):
    texts = [
        None,
        "",
        "mit",
        "MIT license, mit License! Apache-license",
        "the General Public License of the mit; license",
        "x mit license",
        "ñ mit licensé general public license " + "word " * 3000 + "apache license",
        "license mit license mit",
    ]
    rows = {r.doc_id: r for r in queries.document_licenses(spark, write_tables(spark, tmp_path / "t", make_docs(texts))).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        row, starts = rows[i], [at for at, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""}


def test_notices_are_found_by_their_words(spark, make_docs, prose):
    changed = notice("gpl", 1).replace("redistribute it", "redistribute this program").replace("published by", "most kindly published by")
    texts = [
        prose(1, 200) + " " + notice("mit", 1) + " " + prose(2, 50),
        changed,
        notice("apache") + " " + prose(3, 5) + " " + notice("bsd"),
        notice("cc-by-nc"),
        "Licensed under the terms that the license gives, free of charge, to any person",
        (notice("cc-by") + ". ") * 40,
        prose(4, 300),
    ]
    rows = {r.doc_id: r for r in licenses.scan_licenses(make_docs(texts)).collect()}
    assert [rows[i].notice_labels for i in range(len(texts))] == [["mit"], ["gpl"], ["apache", "bsd"], ["cc-by-nc"], [], ["cc-by"], []]
    assert rows[0].covered == 1 and 0.8 <= rows[1].covered < 1 and rows[4].covered == 0

    docs = make_docs(texts)
    spans = licenses.find_notices(docs.select("doc_id", licenses.word_list(docs.text).alias("words")), ["doc_id"]).collect()
    assert len([s for s in spans if s.doc_id == 5]) == 40
    (mit,) = [s for s in spans if s.doc_id == 0]
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[0].lower())[mit.first_word : mit.last_word + 1]
    assert (found[0], found[-1]) == ("permission", "restriction")


def test_repeated_ids_and_rows_keep_their_own_licenses(spark):
    rows = [(1, notice("mit")), (1, notice("bsd")), (1, notice("bsd")), (None, notice("mpl")), (None, None)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, *r.notice_labels) for r in found) == [(0,), (0, "mpl"), (1, "bsd"), (1, "bsd"), (1, "mit")]
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


# --- filter interactions ---


def test_filter_interactions_match_brute_force(spark, prose, tmp_path):
    rng = random.Random(8)
    texts = [None, "", "short", prose(1, 120), prose(1, 120), "SHOUT " * 130, prose(2, 150) + " 5%", "a b " * 200, "ab c\x0bd " * 10]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(200)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 200, 2)] + [(4, 1, 1)]
    folder = write_tables(spark, tmp_path / "t", spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), labels)
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in queries.filter_interactions(spark, folder).collect()}

    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    first, judged = {}, defaultdict(list)
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(WORDS, text)
        first.setdefault(text, i)
        fails = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search("[#$%&*|]", text)), first[text] < i]
        judged[lang or ""].append((i, {letter for letter, fail in zip("ABCDE", fails) if fail}))
    expected, shapley = {}, Counter()
    for part, docs in judged.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                shapley[part, letter] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left),
                    len(gone),
                    sum(letter in f for _, f in docs) - len(gone),
                    sum(f == {letter} for _, f in docs),
                    sum(i in good for i, _ in gone),
                    sum(i in toxic for i, _ in gone),
                )
    assert found == {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in expected.items()}


def test_copies_are_told_by_smaller_ids_only(spark):
    rows = [(3, "t"), (2, "t"), (2, "t"), (None, "t"), (None, "u"), (5, None), (4, ""), (2, "u")]
    judged = filter_orders.judge_texts(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted((r.doc_id or 0) for r in judged.where("copy").collect()) == [0, 0, 3, 5]
    assert filter_orders.audit_filter_orders(judged.limit(0), "doc_id", {"E": "copy"}).count() == 0


def test_other_numbers_of_filters(spark):
    judged = spark.createDataFrame([(1, True, None), (1, True, True), (1, False, True)], "part int, x boolean, y boolean")
    found = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.shapley) for r in filter_orders.audit_filter_orders(judged, "part", {"X": "x", "Y": "y"}).collect()}
    assert found == {("XY", 1): (1, 2, 0, 1, 3), ("XY", 2): (0, 1, 1, 1, 3), ("YX", 1): (1, 2, 0, 1, 3), ("YX", 2): (0, 1, 1, 1, 3)}
    with pytest.raises(ValueError):
        filter_orders.audit_filter_orders(judged, "part", {})
