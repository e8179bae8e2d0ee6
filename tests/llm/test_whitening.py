"""Whitening against numpy's eigenvectors of the covariance, and odd vectors."""

import numpy as np

from cohortrank.llm import whitening

SCHEMA = "id bigint, component string, v array<float>"


def expected(vectors):
    x = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 1000000
    n, sums = len(x), x.sum(axis=0)
    a = (x * n - sums) / n
    e, q = np.linalg.eigh(a.T @ a / n)
    return n, [sum(int(d) ** 2 for d in row) for row in x * n - sums], a @ q[:, ::-1], e[::-1]


def check(rows, vectors, k):
    n, squares, projected, e = expected(vectors)
    got = {(r["id"], r["component"]): r for r in rows}
    assert len(got) == len(rows) == n * k
    for c in range(1, k + 1):
        mine = np.array([got[i, c]["whitened"] for i in range(n)])
        want = projected[:, c - 1] / np.sqrt(e[c - 1])
        assert min(np.abs(mine - want).max(), np.abs(mine + want).max()) < 1e-8
        assert abs(got[0, c]["explained"] / (e[c - 1] / e.sum()) - 1) < 1e-8
    assert all(int(got[i, 1]["deviation"]) == squares[i] and got[i, 1]["n"] == n for i in range(n))
    assert rows[0]["identity_error"] < 1e-9


def test_components_equal_eigenvectors(spark):
    r = np.random.default_rng(1)
    # Spreads from 1 to 1/1000, far from the origin.
    vectors = (r.normal(size=(300, 6)) @ np.diag([50, 20, 9, 4, 1, 0.3]) @ r.normal(size=(6, 6)) + 300).tolist()
    rows = [(i, "x", v) for i, v in enumerate(vectors)]
    odd = [(900, "x", None), (901, None, [1.0, None] * 3), (902, "x", [float("nan")] * 6), (903, "x", [float("inf")] * 6), (904, "x", []), (905, "x", [1.0, 2.0]), (906, "x", [3e38] * 6)]
    got = whitening.whitened_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(4), "id", "v", components=5).collect()
    check(got, vectors, 5)


def test_dependent_and_constant_dimensions(spark):
    r = np.random.default_rng(2)
    base = r.integers(-40, 40, size=(80, 2)) / 64
    vectors = np.column_stack([base, base.sum(axis=1), np.full(80, 0.5)]).tolist()
    got = whitening.whitened_vectors(spark.createDataFrame([(i, "x", v) for i, v in enumerate(vectors)], SCHEMA), "id", "v").collect()
    assert len(got) == 80 * 4
    check([r for r in got if r["component"] <= 2], vectors, 2)
    assert all(r["whitened"] is None and r["explained"] == 0 for r in got if r["component"] > 2)


def test_equal_vectors_and_none(spark):
    one = whitening.whitened_vectors(spark.createDataFrame([(None, "x", [1.0, 2.0])] * 3, SCHEMA), "id", "v").collect()
    assert len(one) == 6 and all(r["whitened"] is None and r["deviation"] == 0 for r in one)
    assert whitening.whitened_vectors(spark.createDataFrame([(1, "x", None)], SCHEMA), "id", "v").count() == 0
    assert whitening.whitened_vectors(spark.createDataFrame([], SCHEMA), "id", "v").count() == 0


def test_squares_beyond_64_bits():
    rows = np.array([[1 << 40, -(1 << 41) + 3], [5, -7]])
    assert whitening.exact_squares(rows) == [sum(int(x) ** 2 for x in row) for row in rows.tolist()]


def test_embedding_table(spark, odd):
    got = whitening.embedding_whitening(spark, odd)
    assert dict(got.dtypes)["deviation"] == "bigint"
    usable = spark.read.parquet(f"{odd}/embeddings.parquet").where("embedding is not null and forall(embedding, c -> c is not null and not isnan(c))").count()
    rows = got.collect()
    assert len(rows) == 32 * usable and max(r["identity_error"] for r in rows) < 1e-6
