"""Quality rules and URL rules against plain Python, and that both run without Python workers."""

import re
from collections import Counter

from pyspark.sql import functions as F

from cohortrank.llm import quality_rules, url_filter
from tests.llm.rows import documents, table


def expected_metrics(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = [False] * len(words)
    for i, run in enumerate(zip(words, words[1:], words[2:])):
        if runs[run] > 1:
            repeated[i : i + 3] = [True] * 3
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), sum(repeated)


def test_metrics(spark):
    texts = [t for _, t in documents()] + ["a b c a b c", "x\nx\n\nx y\n \nx y", "<b>1</b> | #2 *3* $ & %", "a a a a", "a b"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = df.select("i", *[f(F.col("text")) for f in quality_rules.METRICS.values()]).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: expected_metrics(t) for i, t in enumerate(texts)}


def test_good_documents_do_not_depend_on_the_order_of_rules(spark):
    docs = table(spark)
    kept = quality_rules.good_documents(docs)
    assert kept.columns == docs.columns and "Python" not in kept._jdf.queryExecution().toString()
    ids = sorted(r["doc_id"] or 0 for r in kept.collect())
    assert 40 not in ids and 44 not in ids and 47 not in ids and {10, 30, 43} <= set(ids)
    metric = lambda name: quality_rules.METRICS[name](F.col("text"))
    other = docs.where(quality_rules.failed_rule(list(quality_rules.RULES)[::-1], metric).isNull())
    assert ids == sorted(r["doc_id"] or 0 for r in other.collect())
    assert quality_rules.good_documents(table(spark, [])).count() == 0


def test_longest_url_rule_decides(spark):
    urls = ["http://a.example.org/es/1", "https://example.org/en/12?x#y", "HTTP://X.EXAMPLE.ORG/en/2", "http://b.com/de/", "http://b.com/de", "http://notexample.org/es/", "http://org", "nothing", "", None, "http://a.com/fr/?q=://b.com/de/"]
    pages = spark.createDataFrame([(u, 1) for u in [*urls, urls[0]]], "url string, host int")
    judged = url_filter.judged_urls(pages, spark.sql(url_filter.SECTION_RULES))
    assert "Python" not in judged._jdf.queryExecution().toString()
    got = {r["url"]: (r["rule"], r["verdict"]) for r in judged.collect()}
    assert [got[u] for u in urls] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), ("com/de/", "block"), (None, "allow"), ("org/", "allow"),
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("com/fr/", "allow"),
    ]
    assert url_filter.judged_urls(pages, spark.sql(url_filter.SECTION_RULES).limit(0)).where("verdict = 'allow'").count() == len(urls)
