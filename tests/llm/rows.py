"""Small made-up documents, odd ones included."""

import random


def sentence(seed: int, n: int, words: int = 4000) -> str:
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(words)}" for _ in range(n))


def edited(text: str, seed: int, changes: int) -> str:
    r, words = random.Random(seed), text.split(" ")
    for i in r.sample(range(len(words)), changes):
        words[i] = f"x{seed}n{i}"
    return " ".join(words)


def documents() -> list[tuple[int | None, str | None]]:
    base, passage = sentence(1, 200), sentence(2, 60)
    rows = [(i + 10, edited(base, i, i % 7)) for i in range(12)]
    rows += [(i + 30, f"{sentence(i + 50, 40)} {passage}\n{sentence(i + 80, 30)}") for i in range(5)]
    rows += [(40, "same words " * 40), (41, base), (42, base.upper()), (43, sentence(9, 3000)), (44, "one two"), (45, "ONE  two"), (46, "é ü\x0bz")]
    return rows + [(47, None), (48, ""), (49, " \n\t "), (41, base), (None, base), (None, None)]


def table(spark, rows=None):
    """The documents with columns whose names the jobs also use for their own."""
    rows = documents() if rows is None else rows
    return spark.createDataFrame([(a, b, "r", 1, None) for a, b in rows], "doc_id bigint, text string, row string, anchor int, n_words string")
