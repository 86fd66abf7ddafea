import numpy as np
import pytest

from farewatch.llm import whitening


def matrices():
    """Made-up triangles: any, with equal, nearly equal, graded and missing singular values."""
    draw = np.random.default_rng(0)
    turned = lambda values: np.linalg.qr(np.diag(values) @ np.linalg.qr(draw.normal(size=(len(values),) * 2))[0], mode="r")
    yield np.linalg.qr(draw.normal(size=(64, 64)), mode="r")
    yield from (np.array([[2.0]]), np.eye(2), np.diag([3.0, 3, 3, 1, 1]), np.linalg.qr(np.ones((8, 8)), mode="r"))
    yield turned(np.r_[np.ones(20), 1 + 1e-13 * np.arange(20)])
    yield turned(10.0 ** -np.arange(12))
    wilkinson = np.diag(abs(np.arange(-10, 11.0)) + 1) + np.diag(np.full(20, 0.5), 1) + np.diag(np.full(20, 0.5), -1)
    yield np.linalg.cholesky(wilkinson).T


@pytest.mark.parametrize("triangle", list(matrices()), ids=lambda m: str(m.shape))
def test_directions_match_the_singular_value_decomposition(triangle):
    found, directions = whitening.principal_directions(triangle, len(triangle))
    want = np.linalg.svd(triangle)[1] ** 2
    rank = np.linalg.matrix_rank(triangle)
    assert len(found) == rank
    assert np.allclose(found, want[:rank], rtol=1e-9, atol=1e-14 * want[0])
    assert np.allclose(directions.T @ directions, np.eye(rank), atol=1e-12)
    assert np.allclose(triangle.T @ (triangle @ directions), directions * found, atol=1e-13 * want[0])


def test_no_variance_gives_no_directions():
    assert whitening.principal_directions(np.zeros((6, 6)), 4)[1].shape == (6, 0)


def test_fitted_rows_have_unit_covariance(spark):
    draw = np.random.default_rng(3)
    x = np.floor(draw.normal(size=(700, 9)) * np.arange(1, 10) * 50).astype(int) + 1000
    rows = spark.createDataFrame([(row.tolist(), "x") for row in x], "vector array<long>, whitened string").repartition(40)
    model = whitening.fit(rows, count=9)
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert model.n == 700 and (model.sums == x.sum(axis=0)).all()
    assert np.allclose(model.variances, values) and np.isclose(model.total_variance, values.sum())
    assert whitening.identity_error(model, rows) < 1e-10
    got = rows.select("vector", whitening.whitened(model, rows["vector"]).alias("w"),
                      whitening.scaled_distance(model, rows["vector"]).alias("d")).collect()
    assert np.allclose(np.cov(np.array([r["w"] for r in got]).T, bias=True), np.eye(9), atol=1e-10)
    for r in got[:50]:
        assert r["d"] == sum((700 * v - s) ** 2 for v, s in zip(r["vector"], x.sum(axis=0).tolist()))


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, [3.0, 2.0]), (3, None), (4, []), (5, [None, 1.0]), (6, [nan, 1.0]), (7, [1.0, -inf]), (8, [1.0])]
    kept = whitening.usable(spark.createDataFrame(rows, "vec_id long, vector array<double>"))
    assert {r["vec_id"] for r in kept.collect()} == {1, 2}
    whole = kept.selectExpr("vec_id", "cast(vector as array<long>) as vector")
    model = whitening.fit(whole)
    assert model.directions.shape == (2, 1) and np.isclose(model.variances[0], 1)
    large = spark.createDataFrame([([1 << 40, 0],)], "vector array<long>")
    assert large.select(whitening.scaled_distance(model, large["vector"])).first()[0] is None
    none = whitening.fit(whole.where("false"))
    assert none.n == 0 and whole.where("false").select(whitening.whitened(none, whole["vector"])).count() == 0
    alike = whitening.fit(whole.where("vec_id = 1"))
    assert alike.directions.shape == (2, 0)
    assert whole.select(whitening.whitened(alike, whole["vector"]).alias("w")).first()["w"] == []
    assert whitening.identity_error(alike, whole) == 0
