"""Models trained in the test: language, page text and language model."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortrank.llm import language_id, language_model, page_text, recurrent
from tests.llm.rows import documents, table


def test_held_out_languages(spark, sf01):
    got = language_id.document_languages(spark, sf01).join(spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "lang"), "doc_id")
    held = got.where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in held) >= 0.95 * len(held) and all(0 <= r["score"] <= 1 for r in held)


def test_a_language_does_not_depend_on_the_next_text(spark):
    texts = [("a", "en"), ("the house", "en"), ("", None), ("la maison", "fr"), (None, None), ("ü", "de"), ("das Haus\n", "de")]
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(texts)], "row int, text string, lang string")
    model = language_id.learn(docs)
    one = {r["row"]: tuple(r) for r in language_id.predict(docs.coalesce(1).sort("row"), model).collect()}
    other = {r["row"]: tuple(r) for r in language_id.predict(docs.coalesce(1).sort(F.desc("row")), model).collect()}
    assert one == other


def test_odd_texts_have_no_language(spark):
    rows = [("a", "bonjour le monde", "fr"), ("b", "hello the world", "en"), ("c", "12 34", None), ("d", None, "en"), ("e", "", "fr")]
    docs = spark.createDataFrame(rows, "row string, text string, lang string")
    got = {r["row"]: r["lang_pred"] for r in language_id.predict(docs, language_id.learn(docs)).collect()}
    assert got == {"a": "fr", "b": "en", "c": "und", "d": "und", "e": "und"}
    assert {r["lang_pred"] for r in language_id.predict(docs, language_id.learn(docs.limit(0))).collect()} == {"und"}


def test_marginals_equal_enumeration():
    parents, step = [-1, 0, 0, 1, 1], [[0.8, 0.2], [0.3, 0.7]]
    own = [(1.0, 0.5), (0.4, 0.6), (0.9, 0.2), (0.1, 0.8), (0.5, 0.5)]
    weight, total = np.zeros(5), 0.0
    for code in range(32):
        y = [code >> i & 1 for i in range(5)]
        p = math.prod(own[i][y[i]] for i in range(5)) * math.prod(step[y[parents[i]]][y[i]] for i in range(1, 5))
        total += p
        weight += p * np.array(y)
    assert np.allclose(page_text.marginals(parents, own, step), weight / total)


@pytest.mark.parametrize("html, text", [
    ("<body><h1>T</h1><p>¶</p><p>¶</p></body>", "T ¶ ¶"),
    ("<html><body><div>¶</div><div>¶</div></body></html>", "¶ ¶"),
    ("<body><article><h1>T</h1><p>¶</p><div class='notice'>¶</div><p>¶</p></article></body>", "T ¶ ¶"),
    ("<body><div class='nav'><a>A</a><a>B</a></div><div id=x><h1>T</h1><p>¶</p><p>¶</p></div><div class='site-footer footer'>¶</div></body>", "T ¶ ¶"),
    ("<body><center><h2>T</h2></center><div>¶<br><br>¶</div><hr><div class=footer>¶</div></body>", "T ¶ ¶"),
    ("<body><div id='main-menu'><ul><li><a>A</a></li></ul></div><section><dl><dt>T</dt><dd>¶</dd></dl><p>¶</p></section><aside class='newsletter'><p>¶</p></aside></body>", "T ¶ ¶"),
])
def test_main_text_of_plain_layouts(html, text):
    long = "Words of the story go on for a while, and then for a while more, until the line is full of them."
    assert page_text.main_text(html.replace("¶", long), page_text.learn(page_text.made_up_pages())) == text.replace("¶", long)


def test_main_text_of_an_unseen_layout(spark):
    # A made-up page with unclosed tags, character references and text that looks like an article elsewhere.
    long = "Words of the story go on for a while, and then for a while more, until the line is full."
    html = f"""<html><head><title>T</title><script>if (a<b) x="</p>"</script></head><body><div id=menu><a href=/a>Home</a> <a href=/b>News</a></div>
    <div class="cookie-notice">{long}</div><article><h1>Big &amp; small</h1><p>{long}<p>A <b>bold</b>er&nbsp; claim.<br>{long}</article>
    <div class="comments"><p>{long}</p><p>{long}</p></div><footer>&copy; 2025</footer></body></html>"""
    pages = spark.createDataFrame([("a", html), ("b", None), ("c", ""), ("d", "<"), ("e", "<div class='ad'>Buy</div>")], "row string, html string")
    got = {r["row"]: r["text"] for r in page_text.extracted(pages).collect()}
    assert got["a"] == f"Big & small {long} A bolder claim. {long}"
    assert got["b"] == got["c"] == got["e"] == ""


def test_gradients_equal_differences():
    r = np.random.default_rng(0)
    w = {k: v.astype(np.float64) for k, v in recurrent.fresh().items()}
    window, before, h = r.integers(0, 128, (5, 4)), r.integers(0, 128, 4), 0.1 * r.standard_normal((4, recurrent.STATE))
    found = recurrent.gradients(w, h, before, window)[0]
    for name, at in (("input", (window[1, 2], 70)), ("state", (3, 5)), ("output", (4, window[0, 0])), ("bias", (window[0, 0],))):
        losses = []
        for change in (1e-5, -1e-5):
            moved = {k: v.copy() for k, v in w.items()}
            moved[name][at] += change
            losses.append(recurrent.gradients(moved, h, before, window)[2])
        assert np.isclose(found[name][at], (losses[0] - losses[1]) / 2e-5, rtol=1e-3, atol=1e-8)


def test_network_reads_all_training_texts(spark):
    texts = [text for _, text in documents()]
    _, tokens = language_model.train_network(table(spark).select("text"))
    assert tokens == sum(len((text or "").encode().split()) + 1 for text in texts)


def test_scores_of_small_texts(spark):
    rows = documents()
    docs = table(spark, rows)
    got = language_model.scores(docs.select("doc_id", "text"), docs.where("doc_id < 40").select("text")).collect()
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    counts = Counter(t for i, text in rows if i is not None and i < 40 for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    texts = dict(rows)
    assert len(got) == len(rows)
    for r in got:
        mine = tokens(texts[r["doc_id"]]) if r["doc_id"] is not None else None
        if mine:
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(mine), sum(counts[t] > 0 for t in mine), n)
            assert math.isclose(r["base_score"], sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in mine), rel_tol=1e-9)
            assert r["score"] < 0


def test_scored_blocks_follow_the_size_of_the_texts(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"word{i} the end. " * 4) for i in range(40)], "doc_id bigint, text string").coalesce(1)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 256)
    got = language_model.scores(docs, docs)
    assert got.rdd.getNumPartitions() >= 8
    assert {r["doc_id"]: r["n_tokens"] for r in got.collect()} == {i: 13 for i in range(40)}
