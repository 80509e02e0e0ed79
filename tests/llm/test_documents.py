import os
import time

from pyspark.sql import functions as F

from lakemart.llm import html_text, language, sharding
from lakemart.sources.tables import read_source
from tests.llm.rows import ODD_TEXTS, documents


def test_shards_are_near_equal_and_numbered(spark):
    records = spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") % 97 + 16).alias("size"), F.lit(1).alias("shard"))
    records = records.withColumn("bin", sharding.slot_of(F.col("doc_id")))
    sizes = sharding.slot_bytes(records, "bin")
    first = sharding.assign_slots(sizes, 7)
    dealt = sharding.deal(records, first, "bin").groupBy("shard").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n"), F.countDistinct("place").alias("places"), F.max("place").alias("last")).collect()
    assert len(dealt) == 7 and max(x["bytes"] for x in dealt) - min(x["bytes"] for x in dealt) < 200
    assert all(x["places"] == x["n"] == x["last"] + 1 for x in dealt)


def test_rebalancing_moves_few_slots(spark, tmp_path):
    records = spark.range(20000).select(sharding.slot_of(F.col("id")).alias("slot"), F.lit(10).alias("size"))
    sizes = sharding.slot_bytes(records)
    folder = str(tmp_path / "maps")
    sharding.save_map(sharding.assign_slots(sizes, 9), folder, 1)
    sharding.save_map(sharding.assign_slots(sizes, 10, sharding.load_map(spark, folder)), folder, 2)
    old, new = ({x["slot"]: x["shard"] for x in sharding.load_map(spark, folder, version).collect()} for version in (1, 2))
    moved = [slot for slot in old if old[slot] != new[slot]]
    assert len(new) == sharding.SLOTS and len(moved) < 0.1 * sharding.SLOTS and 9 in new.values()
    loads = [x["bytes"] for x in sharding.load_map(spark, folder).groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()]
    assert max(loads) < 1.05 * min(loads)


PAGE = """<html><head><title>T</title></head><body><header>Site <a href=/>home</a></header><nav><ul><li>Menu</ul></nav>
<div class="cookie-notice">We use cookies, a long notice about cookies.</div><div class=wrap{n}><div class="story s{n}"><h1>Head &amp; line</h1>
<p>First   part<br>goes on with <b>bold</b> text, quite long.<p>Second &lt;part&gt; of the text.<ul><li>One<li>Two</ul>
<form><label>Mail</label></form><script>var a="<p>no</p>"</script></div><aside>Aside text</aside>
<section id="comments"><p>A reader's comment that is much longer than the article itself, {long}</p></section></div><footer>Foot</footer>"""


def test_main_text_of_made_up_pages(spark):
    rows = [(i, "http://a.example/x", PAGE.format(n=i, long="and on " * 50)) for i in range(5)]
    rows += [(5, None, None), (6, "http://a.example/y", ""), (7, "bad url", "plain text"), (8, "http://a.example/z", "<nav>only a menu</nav>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {x["page_id"]: x["main_text"] for x in html_text.with_main_text(pages).collect()}
    article = "Head & line\nFirst part goes on with bold text, quite long.\nSecond <part> of the text.\nOne\nTwo"
    assert [found[i] for i in range(5)] == [article] * 5
    assert (found[5], found[6], found[8]) == ("", "", "") and found[7] == "plain text"


def test_headline_and_lead_outside_a_wrapped_body_are_kept():
    body = "".join(f"<p>{'A long paragraph of the body. ' * 10}</p>" for _ in range(12))
    for tag in ("article", "div"):
        page = f"<body><nav>Menu</nav><{tag}><h1>Headline</h1><p>The lead.</p><div class=body>{body}</div></{tag}><footer>Foot</footer></body>"
        text = html_text.main_text(page, html_text.best_container(page)[0])
        assert text.startswith("Headline\nThe lead.\nA long") and text.count("\n") == 13


def test_held_out_languages(spark, sf_mid):
    docs = read_source(spark, sf_mid, "documents")
    model = language.fit(docs.where("doc_id % 3 <> 1"))
    judged = language.with_language(docs.where("doc_id % 3 = 1 and lang is not null and text is not null"), model)
    right, rejected, total = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.sum(F.col("lang_rejected").cast("int")), F.count("*")).first()
    assert right > 0.98 and rejected < 0.02 * total


def test_languages_of_odd_texts(spark):
    model = language.fit_centroids(["the cat and the dog " * 20, "le chat et les chiens " * 20], ["en", "fr"])
    texts = [*ODD_TEXTS, "and the dog", "0123 456 " * 100, "ⅷ²"]
    found = {x["doc_id"]: x for x in language.with_language(documents(spark, texts), model).collect()}
    assert all((found[i]["lang_pred"] == "und") == (not any(c.isalpha() for c in text or "")) for i, text in enumerate(texts[:-1]))
    assert found[len(ODD_TEXTS)]["lang_pred"] == "en" and all(0 <= x["lang_score"] <= 1 for x in found.values())
    strange = model.predict("zqxj kvwq xzzk qqjx " * 20)
    assert strange[2] and not model.predict("the dog and the cat " * 20)[2]
    nothing = language.fit(documents(spark, ["a"]).withColumn("lang", F.lit(None).cast("string")))
    assert nothing.predict("text") == ("und", 0.0, True)


def test_names_that_only_mention_a_sidebar_lose_no_article():
    """Made-up pages in the layouts of common blog themes."""
    body = "".join(f"<p>{'A long paragraph of the body. ' * 10}</p>" for _ in range(5))
    rest = f"<div class='widget sidebar'>Side {'text ' * 50}</div><div class='post-comments'><p>{'Comment by a reader. ' * 200}</p></div>"
    for wrap in ('id="content-sidebar-wrap"', 'class="content has-sidebar"', 'class="entry no-comments"', 'class="post share-price"'):
        page = f"<body><div class=nav>Menu</div><div {wrap}><h1>Headline</h1>{body}</div>{rest}</body>"
        text = html_text.main_text(page, html_text.best_container(page)[0])
        assert text.startswith("Headline\nA long") and text.count("\n") == 5 and "Side" not in text and "reader" not in text
    alone = f"<body><div class=widget>{body}</div></body>"
    assert html_text.main_text(alone).count("\n") == 4
    assert html_text.main_text("<body><div class=cookie-notice>We use cookies.</div></body>") == ""


def test_deeply_nested_pages_take_linear_time():
    page = "<div>text</b></p> " * 20000
    started = time.process_time()
    assert html_text.main_text(page, html_text.best_container(page)[0]).count("text") == 20000
    assert time.process_time() - started < 5


def test_pages_of_many_hosts_and_clashing_columns(spark, monkeypatch):
    monkeypatch.setattr(html_text, "SENT_HOSTS", 0)
    pages = spark.createDataFrame([(i, f"http://h{i % 3}.example/", f"<main><p>Text {i}</p></main>", "x") for i in range(20)],
                                  "page_id long, url string, html string, _host string")
    assert {x["page_id"]: x["main_text"] for x in html_text.with_main_text(pages).collect()} == {i: f"Text {i}" for i in range(20)}
    assert html_text.with_main_text(pages.limit(0)).collect() == []
