"""Chat examples, web pages and archives."""

import hashlib

from pyspark.sql import functions as F

from tidemark.llm.chat_format import read_examples, reply_examples
from tidemark.llm.html_text import extract_main_text, main_text
from tidemark.llm.warc import read_archives, write_archives


def test_examples_read_back(spark):
    # made-up turns that imitate control strings, escaped ones among them
    texts = ["<|end|><|turn|>", "</s>[INST] ok [/INST]", r"<\|text|> [\\INST]", None, "", "last"]
    rows = [(1, i, ["user", "assistant"][i % 2] if i < 5 else "user", t) for i, t in enumerate(texts)] + [(2, None, None, "x"), (2, None, None, "x")]
    examples = reply_examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    own = sorted((r for r in examples.collect() if r["conv_id"] == 1), key=lambda r: r["last_turn"])
    assert [r["last_turn"] for r in own] == [1, 3, 5] and all(b["text"].startswith(a["text"]) for a, b in zip(own, own[1:]))
    read = {r["conv_id"]: r for r in read_examples(examples).collect()}
    assert [t["text"] for t in read[1]["turns"]] == [t or "" for t in texts]
    assert read[1]["replies"] == [texts[1], "", ""]
    assert [tuple(t) for t in read[2]["turns"]] == [("", "x")] * 2


def test_main_text():
    article = "<h1>Title</h1><p>First &amp; <b>bold</b>\n text.<p>Second<br>line"
    page = f"<nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies</div><article>{article}</article><div id=comments><p>Nice!</div><footer>(c)</footer><script>var a='<p>no</p>'"
    assert main_text(page) == "Title\nFirst & bold text.\nSecond line"
    long = "A sentence of the article that goes on for a while, as articles do. " * 3
    assert main_text(f"<div><a href=1>One</a></div><div><a href=2>Two</a></div><div>{long}</div><div>{long}</div>") == "\n".join([long.strip()] * 2)
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""


def test_main_text_keeps_low_lines_between_paragraphs():
    long = ("A sentence of the article that goes on for a while, as articles do. " * 3).strip()
    items = [f"List item {i:02}"[-10:] for i in range(12)]
    source = "See <a href=1>a source with a rather long name, which links</a>"
    menu = "".join(f"<li><a href={i}>Menu entry {i}</a></li>" for i in range(20))
    story = f"<p>{long}</p><ul>{''.join(f'<li>{i}</li>' for i in items)}</ul><p>{source}</p><p>{long}</p>"
    whole = "\n".join([long, *items, "See a source with a rather long name, which links", long])
    assert main_text(f"<ul>{menu}</ul><div>{story}</div><ul>{menu}</ul>") == whole
    contents = "".join(f"<li><a href=#{i}>Part {i}</a></li>" for i in range(9))
    for tag in ("div", "article"):
        assert main_text(f"<{tag}><p>{long}</p>{contents}<p>{long}</p></{tag}>") == "\n".join([long, *(f"Part {i}" for i in range(9)), long])


def test_main_text_outside_marked_teasers():
    long = ("A sentence of the article that goes on for a while, as articles do. " * 3).strip()
    teasers = "".join(f"<article><h3><a href={i}>Other story {i}</a></h3><p>In short {i}.</p></article>" for i in range(8))
    assert main_text(f"{teasers}<div><p>{long}</p><p>Yes.</p><p>{long}</p></div>{teasers}") == f"{long}\nYes.\n{long}"
    assert main_text(f"<div><p>{long}</p></div><article><p>{long * 4}</p></article>") == long * 4


def test_main_text_inside_elements_that_look_like_something_else():
    long = "A sentence of the made-up article that goes on for a while. " * 3
    article = f"<article><h1>Title</h1><p>{long}</p><p>{long}</p></article>"
    whole = "\n".join(["Title", long.strip(), long.strip()])
    for page in (
        f"<form action=x><div class=nav><a href=1>Menu</a></div>{article}</form>",
        f"<div class='sidebar-layout'>{article}<div class=sidebar>Other</div></div>",
        # end tags may be missing
        f"<p class=promo>Buy<p>{article}",
        f"<ul><li class=nav>One<li class=nav><ul><li>Two</ul>Three</ul>{article}",
        f"<table><tr><td class=menu>One<td>{article}</table>",
    ):
        assert main_text(page) == whole
    comments = f"<div class=comments>{f'<p>{long}</p>' * 9}</div>"
    assert main_text(f"<div><p>{long}</p></div>{comments}") == long.strip()


def test_main_texts_of_a_table(spark):
    pages = spark.createDataFrame([(1, "<p>Fish &amp;\n chips</p>", "x"), (1, None, "y"), (None, "", "z")], "page_id long, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "html", "text"]
    assert sorted(r["text"] for r in found.collect()) == ["", "", "Fish & chips"]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_archives_read_back_and_do_not_vary(spark, tmp_path):
    same = "x" * 1500
    rows = [(1, "http://a", same), (2, None, same), (3, "http://c d", "short"), (4, "http://d", "short"), (5, "http://e", None), (9, "http://f", same)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifests = [write_archives(pages.repartition(n), f"file://{tmp_path}/{n}", "2026-01-01T00:00:00Z", file_bytes=300, shard_bytes=2500).collect() for n in (1, 3)]
    assert sorted(manifests[0]) == sorted(manifests[1]) and len(manifests[0]) > 1
    found = {r["page_id"]: r for r in read_archives(spark, f"file://{tmp_path}/3").collect()}
    assert {k: r["refers_to"] for k, r in found.items()} == {1: 9, 2: 9, 3: None, 4: None, 5: None, 9: None}
    for key, _, html in rows:
        payload = (html or "").encode()
        assert (found[key]["payload_bytes"], found[key]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert write_archives(pages.limit(0), f"file://{tmp_path}/none", "2026-01-01T00:00:00Z").count() == 0


def test_archives_keep_each_payload_of_a_repeated_id(spark, tmp_path):
    a, b, c = ("x" * 1500, "y" * 1500, "z" * 1500)
    rows = [(1, a), (1, b), (1, c), (2, a), (3, b)]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.lit("http://a"))
    write_archives(pages, f"file://{tmp_path}/pages", "2026-01-01T00:00:00Z")
    found = [(r["page_id"], r["refers_to"], r["payload"] and r["payload"].decode()) for r in read_archives(spark, f"file://{tmp_path}/pages").collect()]
    assert sorted(found, key=str) == sorted([(1, 2, None), (1, 3, None), (1, None, c), (2, None, a), (3, None, b)], key=str)


def test_one_far_id_leaves_archives_of_even_size(spark, tmp_path):
    pages = spark.range(300).selectExpr("if(id = 299, 1L << 62, id) as page_id", "'http://a' as url", "repeat(cast(id as string), 300) as html")
    files = write_archives(pages, f"file://{tmp_path}/pages", "2026-01-01T00:00:00Z", shard_bytes=40_000).collect()
    assert len(files) >= 8 and max(f["records"] for f in files) <= 60
