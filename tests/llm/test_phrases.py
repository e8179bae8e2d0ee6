"""Collocations against a count of every phrase."""

import random
import re
from collections import Counter

import pytest

from cohortrank.llm import phrases

LEAST = 3


def expected(rows, reported):
    counts = {}
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        here = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            here.update(tuple(words[i : i + m]) for m in range(1, 5) for i in range(len(words) - m + 1))
    out = []
    for lang, f in counts.items():
        total = sum(n for w, n in f.items() if len(w) == 1)
        wanted = {w: n for w, n in f.items() if n >= LEAST and len(w) > 1}
        around = Counter()
        for w, n in wanted.items():
            for part in {w[i:j] for i in range(len(w)) for j in range(i + 2, len(w) + 1)} - {w}:
                around[part] = max(around[part], n)
        best = []
        for w, n in wanted.items():
            if 100 * around[w] < 80 * n:
                score, _, left, right = min((2000000 * n // (f[w[:k]] + f[w[k:]]), k, f[w[:k]], f[w[k:]]) for k in range(1, len(w)))
                best.append((-score, -n, " ".join(w).encode(), left, right))
        out += [(lang, i + 1, w.decode(), -n, left, right, total, -score) for i, (score, n, w, left, right) in enumerate(sorted(best)[:reported])]
    return sorted(out)


def corpus(seed, docs, words):
    """Made-up texts with fixed phrases, marks, capitals and line ends."""
    r = random.Random(seed)
    fixed = [[f"k{i}{j}" for j in range(r.choice([2, 3, 4, 5]))] for i in range(25)]
    rows = []
    for _ in range(docs):
        out = []
        for _ in range(60):
            part = r.choice(fixed) if r.random() < 0.4 else [f"w{int(r.paretovariate(0.8)) % words}"]
            out += [w.upper() if r.random() < 0.1 else w for w in part]
        text = "".join(w + r.choice([" "] * 12 + ["\t", ". ", ",", "\n", "  ", "\r\n"]) for w in out)
        rows.append((r.choice(["en", "fr", None]), text))
    return rows


def collocations(spark, rows, reported):
    docs = spark.createDataFrame([(i, t, a, "x") for i, (a, t) in enumerate(rows)], "doc_id bigint, text string, lang string, phrase string")
    return sorted(tuple(r) for r in phrases.collocations(docs.repartition(3), LEAST, reported).collect())


@pytest.mark.parametrize("reported, reach", [(5, 2), (2000, 8)])
def test_phrases_equal_a_full_count(spark, monkeypatch, reported, reach):
    monkeypatch.setattr(phrases, "REACH", reach)
    monkeypatch.setattr(phrases, "HELD", 500)
    rows = corpus(reported, 60, 70) + [("en", None), ("de", ""), ("en", "É Ü é ü . é ü , É Ü"), ("en", "a b c d " * 40), (None, "a"), ("en", "a b c d " * 40)]
    assert collocations(spark, rows, reported) == expected(rows, reported)


def test_ties_and_empty_tables(spark):
    rows = [("en", f"x{i} y{i}") for i in range(30)] * 3
    assert collocations(spark, rows, 4) == expected(rows, 4)
    assert collocations(spark, [], 4) == []
    assert collocations(spark, [("en", None)], 4) == []
