"""Page texts, quality scores, source mixing and the pipeline that joins the stages."""

from __future__ import annotations

import functools
import os
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mfgflow.llm.html_text import extract_text, main_text
from mfgflow.llm.mixing import mixed_documents, plan_mix
from mfgflow.llm.quality import held_out, quality_report, score_quality, train_quality_model
from mfgflow.llm.tokens import encode_texts
from tests.llm.corpora import documents, in_order, texts


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain \n text", "plain text"), ("<p>a<p>b<div class='side-bar sidebar'>c</div>", "a\nb"),
    ("<body class=has-menu><header>Site</header><nav>x</nav><main><article><header><h1>A &amp; <i>B</i></h1></header>"
     "<p>One<br>two&nbsp;&eacute; <b>three<p>Four<div class=ad>Buy</div><ul><li>a<li>b</ul><form>f<input></form>"
     "<section id=comments><article class=comment>me</article></section></article></main><aside>s</aside>", "A & B\nOne two é three\nFour\na\nb"),
    ("<script>var a='<p>x</p>'</script><article><p>y</p", "y"), ("<div>" * 3000 + "deep", "deep"),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_site_templates_go(spark):
    page = "<div><p>Our shop is open daily</p><p>Story {0}</p></div>"
    rows = [(k, f"https://Shop.example.com/{k}", page.format(k), "t", 1) for k in range(12)]
    rows += [(100, "https://other.example.com/1", page.format(1), None, 2), (101, None, None, None, 3), (102, "x", "", "", 4)]
    found = extract_text(spark.createDataFrame(rows, "page_id int, url string, html string, text string, host int"))
    assert found.columns == ["page_id", "url", "host", "text"]
    expected = {k: f"Story {k}" for k in range(12)} | {100: "Our shop is open daily\nStory 1", 101: "", 102: ""}
    assert {r.page_id: r.text for r in found.collect()} == expected


@pytest.mark.parametrize("html, text", [
    ("<article class='post has-sidebar'><header class='entry-header'><h1>A</h1></header><p>b</article>", "A\nb"),
    ("<article class='post social'><header class=banner><h1>A</h1></header><p>b</article>", "A\nb"),
])
def test_names_of_articles_do_not_delete_them(html, text):
    assert main_text(html) == text


def test_only_surroundings_are_templates(spark):
    menu = lambda k: f"<div><ul><li>Home {k % 4}</li><li>Shop</li></ul></div>"
    story = lambda k: f"<div><p>Story {k} begins</p><h2>Summary</h2><p>Story {k} ends</p></div>"
    rows = [(k, "http://a.example/", f"<body>{menu(k)}{story(k)}</body>") for k in range(60)]  # no menu is on half of them
    rows += [(100 + k, "http://b.example/", f"<p>{k}</p><article><p>One article</p></article>") for k in range(12)]
    rows += [(200 + k, "http://c.example/", f"<script>{k}</script><div><p>One page</p></div>") for k in range(12)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == ({k: f"Story {k} begins\nSummary\nStory {k} ends" for k in range(60)}
                     | {100 + k: "One article" for k in range(12)} | {200 + k: "One page" for k in range(12)})


@pytest.mark.parametrize("html, text", [
    ("<article>Story</article><aside><article>Teaser</article></aside>", "Story"),
    ("<nav><article>Menu</article></nav><main>Story</main><footer><article>End</article></footer>", "Story"),
    ("<article>Story</article><div><article class=comment>me</article></div>", "Story"),
    ("<article><p>A long story</p><div><article>I agree</article><article>So do I</article></div></article>", "A long story"),
    ("<article><h2>News</h2><article><p>A long story</p></article></article>", "News\nA long story"),
    ("<main><article>One</article><article>Two</article></main>", "One\nTwo"),
    ("<form><div class=widget><article>Story</article></div></form>", "Story"),
])
def test_articles_elsewhere_are_not_the_article(html, text):
    assert main_text(html) == text


def test_boxes_that_different_articles_share_go(spark):
    box = "<div><p>Read our paper every day</p></div>"
    page = "<body><article><h1>Story {0}</h1><div><p>All about story {0}, as told in town</p></div>{1}<p>End {2}</p></article>"
    rows = [(k, "http://a.example/", page.format(k, box, k)) for k in range(12)]
    # Copies of one article, changed a little: what they share is the article itself.
    rows += [(100 + k, "http://a.example/", page.format("X", box, k)) for k in range(15)]
    rows += [(200 + k, "http://b.example/", page.format("Y", box, k)) for k in range(15)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    whole = lambda name, end, box="": f"Story {name}\nAll about story {name}, as told in town\n{box}End {end}"
    assert found == ({k: whole(k, k) for k in range(12)} | {100 + k: whole("X", k) for k in range(15)}
                     | {200 + k: whole("Y", k, "Read our paper every day\n") for k in range(15)})


def test_quality_on_held_out_labels(spark, sf_medium):
    labels = spark.read.parquet(os.path.join(sf_medium, "labels.parquet"))
    scored = quality_report(spark, sf_medium).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in scored) / len(scored) > 0.95
    good = [r.score for r in scored if r.quality == 1]
    bad = [r.score for r in scored if r.quality == 0]
    assert sum(g > b for g in good for b in bad) / (len(good) * len(bad)) > 0.98


def test_quality_of_odd_rows(spark):
    docs = documents(spark, texts())
    labels = docs.where("doc_id IS NOT NULL").select("doc_id", F.when(F.col("doc_id") % 2 == 0, 1).alias("quality")).distinct()
    assert train_quality_model(docs, labels.where("quality = 0")) is None
    assert {r.score for r in score_quality(docs, None).collect()} == {0.5}
    scored = score_quality(docs, train_quality_model(docs, labels, max_rows=20))
    assert scored.count() == docs.count() and scored.where("score BETWEEN 0 AND 1").count() == docs.count()
    assert [r[0] for r in spark.range(30).select(held_out("id")).collect()] == [
        zlib.crc32(str(k).encode()) % 3 == 1 for k in range(30)]


def _sources(spark):
    rows = [(k, "w " * (1 + k % 50), ["a", "b", None, "d"][min(3, k % 7)], 1.0) for k in range(4000)]
    rows += [(9000, None, "a", None), (9001, "", "tiny", None), (9002, "only three words", "small", None)]
    return spark.createDataFrame(rows + [rows[1]] * 3, "doc_id bigint, text string, source string, target double")


def test_mix_meets_its_targets(spark):
    docs = _sources(spark)
    plan = plan_mix(docs, part_docs=100).cache()
    assert plan.count() == docs.count()
    assert plan.where("taken > 3 * size OR taken < 0 OR taken != size * size(positions)").count() == 0
    sources = plan.groupBy("source").agg(F.first("target").alias("target"), F.first("source_size").alias("size"),
                                         F.sum("taken").alias("taken"), F.sum("size").alias("sum")).collect()
    total = sum(r.size for r in sources)
    by_name = {r.source: r for r in sources}
    # Half of the longest text, and rounding.
    assert all(abs(r.taken - r.target) <= 26 and r.size == r.sum and r.target <= 3 * r.size for r in sources)
    assert sum(r.target for r in sources) == pytest.approx(total)
    assert by_name["small"].taken == 9 and by_name["tiny"].taken == 0
    free = {s: r.target / w for s, w in (("a", 1), ("b", 2), ("d", 3), (None, 3)) if (r := by_name[s]).target < 3 * r.size}
    assert max(free.values()) == pytest.approx(min(free.values()))  # weights by name: a, b, d, small, tiny, null
    mix = mixed_documents(docs, part_docs=100)
    assert mix.columns == docs.columns
    assert mix.join(docs, "text", "left_anti").count() == 0  # no text is cut
    # What the plan says of each document is what the mix takes.
    planned = Counter({r.doc_id: r.taken for r in plan.groupBy("doc_id").agg(F.sum("taken").alias("taken")).where("taken > 0").collect()})
    words = mix.groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).collect()
    assert dict(map(tuple, words)) == planned


def test_mix_keeps_the_last_document_whole(spark):
    rows = [(k, " ".join(f"w{k}x{n}" for n in range(101)), source) for k, source in enumerate("aaabbbccc")]
    mix = mixed_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert {r.text for r in mix} <= {text for _, text, _ in rows}
    assert Counter(r.source for r in mix) == {"a": 2, "b": 3, "c": 5}  # of targets of 1.5, 3 and 4.5 documents


def test_mix_of_nothing(spark):
    assert mixed_documents(_sources(spark).limit(0)).collect() == []


def test_pipeline_keeps_columns_and_one_of_each_group(spark, tmp_path):
    docs = documents(spark, texts(rows=120)).withColumn("source", F.lit("web")).withColumn("n_chars", F.lit(0).cast("long"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.where("doc_id IS NOT NULL").select("doc_id", F.lit(1).alias("quality")).write.parquet(str(tmp_path / "labels.parquet"))
    left = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = corpus_pipeline.save(stage(spark, left, str(tmp_path)))
        assert result.columns == docs.columns, name
        left = result
        if stage is corpus_pipeline.keep_one_of_near_copies:
            ids = [r.doc_id for r in left.where("doc_id IS NOT NULL").collect()]
            assert len(ids) == len(set(ids)) > 20
    assert left.where("n_chars != length(text)").count() == 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, left, str(tmp_path))
    assert tokens.count() == left.count() > 20


def test_tokens_come_in_training_order(spark, tmp_path, monkeypatch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(corpus_pipeline, "encode_texts", functools.partial(encode_texts, chunk_bytes=500))
    order = [(k * 7919) % 1000 for k in range(300)] + [5, 5, None]
    mix = spark.createDataFrame([(k, doc, f"text {doc}") for k, doc in enumerate(order)], "k int, doc_id bigint, text string")
    mix.repartitionByRange(5, "k").sortWithinPartitions("k").drop("k").write.parquet(str(tmp_path / "mix"))
    tokens = corpus_pipeline.tokenize(spark, spark.read.parquet(str(tmp_path / "mix")), "")
    assert [(r.position, r.doc_id) for r in tokens.collect()] == list(enumerate(order))


def test_different_texts_of_one_id_stay(spark):
    # The clashing and missing ids are made up for the test.
    story, other, third = (" ".join(f"{name}{k}" for k in range(60)) for name in "abc")
    rows = [(1, story), (2, story + " end"), (2, other), (3, third), (3, third), (4, story), (5, "x"), (5, "y"),
            (None, other + " end"), (None, "z"), (None, "z"), (6, ""), (7, None)]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, documents(spark, rows), "")
    assert in_order(kept.select("doc_id", "text").collect()) == in_order(
        [(1, story), (2, other), (3, third), (5, "x"), (5, "y"), (None, "z"), (6, ""), (7, None)])
