"""Association measures on a small hand-made table with known values."""

import pytest

from clicklens.operators import association as assoc

X = list("aaaabbbbcccc")
Y = list("ppppppqqqqqq")
Z = list("uuuuuvuvvvvv")
M = [1, 2, 3, 4, 3, 4, 5, 6, 7, 8, 9, 10]
W = [2, 1, 4, 3, 6, 5, 8, 7, 10, 9, 12, 11]


@pytest.fixture(scope="module")
def table(spark):
    codes = {v: i for i, v in enumerate("abcpquv")}
    rows = [(codes[x], codes[y], codes[z], m, w) for x, y, z, m, w in zip(X, Y, Z, M, W)]
    return spark.createDataFrame(rows, "x int, y int, z int, m int, w int")


def one(df, col):
    return df.collect()[0][col]


def test_conditional_entropy(table):
    assert one(assoc.conditional_entropy(table, [("x", "y")]), "entropy") == pytest.approx(0.636514, abs=1e-6)


def test_cramers_v_with_empty_cells(table):
    r = assoc.cramers_v(table, [("x", "y")]).collect()[0]
    assert r["chi2"] == pytest.approx(8.0, abs=1e-9)
    assert r["v"] == pytest.approx(0.730297, abs=1e-6)


def test_cramers_v_yates_on_two_by_two(table):
    r = assoc.cramers_v(table, [("y", "z")]).collect()[0]
    assert r["chi2"] == pytest.approx(3.0, abs=1e-9)
    assert r["v"] == pytest.approx(0.418330, abs=1e-6)


def test_cramers_v_symmetric(table):
    a = assoc.cramers_v(table, [("x", "z"), ("z", "x")]).orderBy("x_column").collect()
    assert a[0]["v"] == pytest.approx(a[1]["v"])


def test_theils_u_is_asymmetric(table):
    rows = {(r["x_column"], r["y_column"]): r["u"] for r in assoc.theils_u(table, [("x", "y"), ("y", "x")]).collect()}
    assert rows[("x", "y")] == pytest.approx(0.420620, abs=1e-6)
    assert rows[("y", "x")] == pytest.approx(0.666667, abs=1e-6)


def test_correlation_ratio(table):
    assert one(assoc.correlation_ratio(table, [("x", "m")]), "eta") == pytest.approx(0.912532, abs=1e-6)


def test_pearson(table):
    assert one(assoc.pearson(table, [("m", "w")]), "r") == pytest.approx(0.927269, abs=1e-6)


def test_constant_column_gives_null(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 3)], "a int, b int")
    assert one(assoc.pearson(df, [("a", "b")]), "r") is None
    assert one(assoc.cramers_v(df, [("a", "b")]), "v") is None
    assert one(assoc.theils_u(df, [("a", "b")]), "u") == 1.0


def test_association_matrix_roles(table):
    out = assoc.association_matrix(table, ["x", "y", "m", "w"], nominal=["x", "y"])
    got = {(r["row_column"], r["col_column"]): (r["measure"], r["value"]) for r in out.collect()}
    assert len(got) == 16
    assert got[("x", "x")] == ("cramers_v", 1.0)
    assert got[("x", "y")][0] == "cramers_v"
    assert got[("m", "x")][0] == "correlation_ratio"
    assert got[("m", "x")][1] == pytest.approx(0.912532, abs=1e-6)
    assert got[("w", "m")][1] == pytest.approx(0.927269, abs=1e-6)
    theil = assoc.association_matrix(table, ["x", "y"], nominal=["x", "y"], use_theil=True)
    got = {(r["row_column"], r["col_column"]): r["value"] for r in theil.collect()}
    assert got[("x", "y")] == pytest.approx(0.420620, abs=1e-6)
