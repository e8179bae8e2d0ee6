"""Near-duplicate groups and repeated passages against brute force."""

from cohortrank.llm import near_duplicates, repeated_text
from tests.llm.rows import documents, edited, sentence, table


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(rows):
    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    root = {i: i for i, _ in sets}
    for _ in sets:
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_groups_equal_brute_force(spark):
    rows = documents()
    got = near_duplicates.near_duplicate_groups(table(spark, rows)).collect()
    assert len(got) == len(rows)
    want = expected_groups(rows)
    for r in got:
        if r["doc_id"] is not None:
            assert (r["component_id"], r["kept"]) == (want[r["doc_id"]], want[r["doc_id"]] == r["doc_id"])


def test_divided_families_are_joined_through_hubs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_DOCUMENTS", 10)
    base = sentence(3, 150)
    rows = [(i, edited(base, i, i % 4)) for i in range(60)]
    got = near_duplicates.near_duplicate_groups(table(spark, rows)).collect()
    assert {r["component_id"] for r in got} == {0} and sum(r["kept"] for r in got) == 1


def test_links_between_parts_without_a_hub(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_DOCUMENTS", 5)
    monkeypatch.setattr(near_duplicates, "HUBS", 1)
    frame = sentence(5, 160)
    rows = [(i, edited(f"{frame} {sentence(1000 + i // 2, 40)}", i, i % 2)) for i in range(40)]
    want = expected_groups(rows)
    assert len(set(want.values())) == 20
    got = near_duplicates.near_duplicate_groups(table(spark, rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want


def test_empty_tables(spark):
    assert near_duplicates.near_duplicate_groups(table(spark, [])).count() == 0
    assert repeated_text.without_repeats(table(spark, [])).count() == 0


def expected_words(rows):
    """Kept words by document; rows that repeat id and text are one document."""
    seen, out = {}, {}
    for i, text in sorted({r for r in rows if r[0] is not None}, key=lambda r: (r[0], r[1] or "")):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for s in range(len(words) - 19):
            if seen.setdefault(tuple(words[s : s + 20]), (i, s)) < (i, s):
                gone[s : s + 20] = [True] * 20
        out[i] = [w for w, g in zip(words, gone) if not g]
    return out


def check_repeats(spark):
    rows = documents()
    got = repeated_text.without_repeats(table(spark, rows)).collect()
    assert len(got) == len(rows)
    want = expected_words(rows)
    for r in got:
        words = (r["text"] or "").encode().split()
        if r["row"]["doc_id"] is not None:
            assert words == want[r["row"]["doc_id"]]
        assert r["n_words"] - r["n_removed"] == len(words) and r["row"]["row"] == "r"


def test_repeats_equal_brute_force(spark):
    check_repeats(spark)


def test_repeats_of_very_common_anchors(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "SHARD_OCCURRENCES", 2)
    monkeypatch.setattr(repeated_text, "AUTOMATON_WINDOWS", 5)
    check_repeats(spark)


def test_repeats_keep_columns_with_any_name(spark):
    docs = table(spark, documents()[:3]).selectExpr("*", "1 as `a b-c`")
    assert {r["row"]["a b-c"] for r in repeated_text.without_repeats(docs).collect()} == {1}
