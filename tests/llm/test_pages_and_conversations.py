"""Main text of made-up pages, conversations rebuilt from made-up mails, and the whole pipeline."""

import time
import uuid

from breachlake.llm import html_text, quotations


def texts_of(spark, pages):
    rows = [(i, url, html) for i, (url, html) in enumerate(pages)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    return [r.text for r in sorted(found.collect(), key=lambda r: r.page_id)]


def test_articles_without_their_surroundings(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header>Site name</header>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div><!-- <p>old</p> -->
    <article class="post"><h1>Title {0}</h1><p>First &amp; <b>bo</b>ld<br>next   line<p>Unclosed &lt;tag&gt;
    <div class="ad">Buy</div><script>var x = "</p>";</script><form><p>Subscribe</p></form><p>Last {0}</p>
    <section id="comments"><p>Reader says</p></section></article><aside>More</aside><footer>&copy; site</footer>"""
    urls = ["https://a.example/1", "https://a.example/2", None, "not a url"]
    expected = [f"Title {i} First & bold next line Unclosed <tag> Last {i}" for i in range(4)]
    assert texts_of(spark, [(url, page.format(i)) for i, url in enumerate(urls)]) == expected


def test_pages_without_an_article_element_lose_the_hosts_template(spark):
    page = '<html><body><div id="top">My site</div><div class="menu">Home</div><div class="text"><p>Words only of page {0}, many of them here.</p><p>Read on</p></div></body></html>'
    pages = [(f"https://b.example/{i}", page.format(i)) for i in range(8)]
    assert texts_of(spark, pages) == [f"Words only of page {i}, many of them here." for i in range(8)]


def test_template_slots_decide_within_articles(spark, prose):
    # Made-up pages: no class name says what the menu, the slogan and the remarks are.
    def page(i):
        menu = "".join(f'<li><a href="/{j}">{prose(100 * i + j, 2)}</a></li>' for j in range(4))
        remarks = "".join(f'<div class="k4"><b class="user">{prose(i + j, 1)}</b> <time>2024-01-0{j}</time><p>{prose(900 + 10 * i + j, 8)}</p></div>' for j in range(1, 4))
        parts = f"<h1>{prose(i, 4)}</h1><div class='k1'><ul>{menu}</ul></div><p>{prose(i, 30)}</p><div class='k2'>The best site</div><p>{prose(i, 9)}</p>{remarks}"
        return f"<html><body><div class='k0'>{'<article>' + parts + '</article>' if i % 2 else parts}</div></body></html>"

    for layout in (0, 1):
        numbers = range(layout, 16, 2)
        found = texts_of(spark, [(f"https://c{layout}.example/{i}", page(i)) for i in numbers])
        assert found == [f"{prose(i, 4)} {prose(i, 30)} {prose(i, 9)}" for i in numbers]


def test_copies_of_one_article_are_no_template(spark, prose):
    page = f"<article><h1>Title</h1><p>{prose(1, 30)}</p><ul><li>{prose(2, 5)}</li></ul></article>"
    expected = f"Title {prose(1, 30)} {prose(2, 5)}"
    assert texts_of(spark, [(f"https://d.example/{i}", page) for i in range(9)]) == [expected] * 9
    others = [(f"https://d.example/x{i}", f"<article><h1>{prose(50 + i, 3)}</h1><p>{prose(70 + i, 30)}</p></article>") for i in range(6)]
    assert texts_of(spark, [(f"https://d.example/{i}", page) for i in range(9)] + others)[:9] == [expected] * 9


def test_only_whole_names_of_side_parts_count(spark):
    page = '<article><p>One</p><svg/><p>Two</p><button>Go</button><svg><p>Three</p><section class="social-security">Four</section><div class="search-engine-history">Five</div><div class="socialShare">Six</div></article>'
    assert texts_of(spark, [("https://e.example/", page)]) == ["One Two Three Four Five"]


def test_odd_pages(spark):
    pages = [None, "", "just text", "<p>a < b <unclosed", "<" * 50_000, "<p>a<!-->b<!-- c", "</div></p>x<script>y", "<p>&#x41;&amp;lt;&nbsp; b"]
    assert texts_of(spark, [("x", page) for page in pages]) == ["", "", "just text", "a < b <unclosed", "<" * 50_000, "ab", "x", "A&lt; b"]
    assert texts_of(spark, [(None, "<h1>a</h1>b")] * 2) == ["a b"] * 2


def test_no_pages_and_clashing_columns(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a", "b", 2)], "page_id bigint, url string, html string, host string, page int")
    assert [tuple(r) for r in html_text.extract_main_text(pages).collect()] == [(1, "u", "a")]
    assert html_text.extract_main_text(pages.where("false")).count() == 0


def test_conversations_follow_their_quotations(spark):
    mails = [
        (1, 50, "ann", "Shall we  meet?"),
        (1, 40, "bob", "> shall we meet?\nYes.\nWhere?"),
        (1, 30, "ann", ">> Shall we meet?\n> Yes.\n> Where?\nHere."),
        (1, 20, "cy", "> Shall we meet?\nNo."),
        (2, 10, "dee", "> Shall we meet?\nA quotation from elsewhere"),
        (3, 1, "eve", "> b\na"),
        (3, 2, "fay", "> a\nb"),
        (3, 3, None, None),
        (3, 3, None, None),
    ]
    rows = quotations.rebuild_conversations(spark.createDataFrame(mails, "conv_id bigint, message_id bigint, role string, text string")).collect()
    found = {r.message_id: (r.first_id, r.depth, r.parent_id, r.text) for r in rows}
    assert found == {
        50: (50, 0, None, "Shall we  meet?"),
        40: (50, 1, 50, "Yes.\nWhere?"),
        30: (50, 2, 40, "Here."),
        20: (50, 1, 50, "No."),
        10: (10, 0, None, "A quotation from elsewhere"),
        1: (1, 0, None, "a"),
        2: (2, 0, None, "b"),
        3: (3, 0, None, ""),
    }


def test_partial_quotations_find_their_original(spark):
    # Made-up mails; which conversation they belong to is not known.
    mails = [
        (50, "ann", "Hello all.\n\nThe boat leaves at nine. Bring a coat.\n\nWho takes the dog?"),
        (51, "eve", "Hello all.\n\nThe shop is closed today."),
        (40, "bob", "> Who takes the dog?\nI do."),
        (30, "cy", "> Hello all.\n>\n> The boat leaves\n> at nine.\n> [...]\nToo early."),
        (20, "dee", ">> Who takes the dog?\n> I do.\nThanks."),
        (10, "fay", "> Hello all.\n> Nobody wrote this long line of text.\nA quotation from elsewhere"),
    ]
    rows = [(None, *mail) for mail in mails]
    found = quotations.rebuild_conversations(spark.createDataFrame(rows, "conv_id bigint, message_id bigint, role string, text string")).collect()
    assert {r.message_id: (r.first_id, r.parent_id) for r in found} == {50: (50, None), 51: (51, None), 40: (50, 50), 30: (50, 50), 20: (50, 40), 10: (10, None)}


def test_replies_that_quote_one_common_line(spark):
    # Made-up mails: every original ends alike, and the replies quote only that, some with a line nobody wrote.
    n = 6000
    originals = [(None, i, "ann", f"Letter {i} has words of its own.\nBest regards to all of you.") for i in range(n)]
    replies = [(None, n + i, "bob", f"> Best regards to all of you.\n{f'> No {i}.' if i % 2 else ''}\nAnswer {i}") for i in range(n)]
    started = time.monotonic()
    rows = quotations.rebuild_conversations(spark.createDataFrame(originals + replies, "conv_id bigint, message_id bigint, role string, text string")).collect()
    # All pairs, 36 million, would take many minutes.
    assert time.monotonic() - started < 120
    assert len(rows) == 2 * n and {r.parent_id for r in rows if r.message_id >= n} == {0}


def test_odd_messages(spark):
    columns = "conv_id bigint, message_id bigint, role string, text string, h0 string, known int"
    mails = [(1, 1, "a", "b", "x", 1), (1, 1, "a", "a", "y", 2), (1, None, "a", "c", "", 3), (1, 2, None, "> a\nyes", "", 4), (1, 3, None, "", "", 5)]
    messages = spark.createDataFrame(mails, columns)
    rows = quotations.rebuild_conversations(messages).collect()
    assert {(r.message_id, r.parent_id, r.text) for r in rows} == {(1, None, "a"), (2, 1, "yes"), (3, None, "")}
    assert quotations.rebuild_conversations(messages.where("false")).count() == 0


def test_pipeline_stages_act_on_planted_documents(spark, make_docs, prose, scratch, documents, labels):
    import corpus_pipeline

    folder = f"{scratch}/corpus-{uuid.uuid4().hex}"
    passage, item = prose(1, 60), f"{prose(2, 20)}. {prose(3, 10)}."
    # Made-up documents: clean, toxic, a copy, a shared passage and a leaked benchmark item.
    planted = [prose(4, 100), f"{prose(5, 50)} idiot stupid scum", prose(4, 100), f"{prose(6, 40)} {passage}", f"{passage} {prose(7, 40)}", f"{prose(8, 30)} {item}", None, ""]
    known = documents.join(labels.select("doc_id"), "doc_id")
    docs = make_docs(planted, first_id=10**9).select(*documents.columns).union(known.select(*documents.columns))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        columns, docs = docs.columns, spark.read.parquet(f"{folder}/{name}")
        if name != "packing":
            assert docs.columns == columns
        kept.append({r.doc_id - 10**9 for r in docs.where(f"doc_id >= {10**9}").select("doc_id").collect()})
    assert kept[0] == {0, 2, 3, 4, 5, 6, 7}
    assert len(kept[1] & {0, 2}) == 1 and kept[1] >= {3, 4, 5, 6, 7}
    cut = spark.read.parquet(f"{folder}/repeated_passages").where(f"doc_id in ({10**9 + 3}, {10**9 + 4})").collect()
    assert sum(passage in r.text for r in cut) == 1 and all(r.n_chars == len(r.text) for r in cut)
    assert kept[3] == kept[2] - {5} and kept[4] == kept[3]


def test_rows_keep_their_numbers_when_the_cluster_changes(spark, make_docs, scratch):
    import corpus_pipeline

    folder = f"{scratch}/numbered-{uuid.uuid4().hex}"
    make_docs([f"text {i}" for i in range(3000)]).repartition(3).write.option("parquet.block.size", 4096).parquet(folder)
    numbers = []
    try:
        for cores in (2, 6, 11):
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", cores)
            spark.conf.set("spark.sql.files.openCostInBytes", 1)
            numbers.append({r.doc_id: r.text for r in corpus_pipeline._numbered(spark.read.parquet(folder)).collect()})
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(numbers[0]) == 3000 and numbers[0] == numbers[1] == numbers[2]
