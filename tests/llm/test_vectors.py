"""Vector codes and whitening against plain numpy, on small made-up vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from stationstats.llm.staging import Staging
from stationstats.llm.vector_codes import nearest_entries, vector_codes
from stationstats.llm.whitening import leading_eigenpairs, whitened_vectors

SCHEMA = "vec_id long, embedding array<double>, label string, packed int"
NAN = float("nan")


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(k * 2, (rng.standard_normal(10) * np.linspace(1, 3, 10)).tolist(), [None, "a", "b"][k % 3], 0) for k in range(300)]
    rows += [rows[5], (rows[6][0], rows[7][1], "a", 0)]
    odd = [(1, None, "a", 0), (3, [1.0] * 9 + [None], "a", 0), (5, [NAN] * 10, "a", 0), (7, [float("inf")] * 10, "b", 0), (9, [1.0] * 3, "b", 0), (11, [1e30] * 10, "b", 0)]
    return rows, spark.createDataFrame(rows + odd, SCHEMA).repartition(3)


def test_nearest_entries_equal_all_distances():
    rng = np.random.default_rng(1)
    for entries, spread in ((1, 9), (5, 2), (64, 60), (40, 1)):
        parts, codebooks = rng.integers(-spread, spread, (500, 3, 4)), rng.integers(-spread, spread, (3, entries, 4))
        distances = ((parts[:, :, None] - codebooks[None]) ** 2).sum(axis=3)
        code, least = nearest_entries(parts, codebooks)
        assert (code == distances.argmin(axis=2)).all() and (least == distances.min(axis=2)).all()


def test_vector_codes_equal_plain_rounds(spark, vectors):
    rows, table = vectors
    numbers = np.floor(256 * np.pad([r[1] for r in rows], ((0, 0), (0, 2)))).astype(int).reshape(-1, 4, 3)
    order = sorted(range(len(rows)), key=lambda k: (rows[k][0], numbers[k].astype("<i4").tobytes()))[:7]
    codebooks = numbers[order].transpose(1, 0, 2).copy()
    for last in (False, False, True):
        distances = ((numbers[:, :, None] - codebooks[None]) ** 2).sum(axis=3)
        code = distances.argmin(axis=2)
        for p in range(0 if last else 4):
            for e in set(code[:, p]):
                codebooks[p, e] = numbers[code[:, p] == e, p].sum(axis=0) // (code[:, p] == e).sum()
    found = vector_codes(table, Staging(spark, "t"), parts=4, entries=7)
    assert (found.codebooks == codebooks).all()
    expected = [(r[0], r[2], bytes(c.tolist()), int(d)) for r, c, d in zip(rows, code, distances.min(axis=2).sum(axis=1), strict=True)]
    assert sorted(((r.vec_id, r.label, bytes(r.code), r.error) for r in found.rows.collect()), key=str) == sorted(expected, key=str)


def test_eigenpairs_of_a_large_operator():
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((900, 300)) * np.linspace(1, 2, 300)
    matrix = rows.T @ rows / len(rows)
    values, columns = leading_eigenpairs(lambda x: matrix @ x, 300, 5)
    exact, turns = np.linalg.eigh(matrix)
    assert np.allclose(values, exact[::-1][:5], rtol=1e-12)
    assert np.allclose(np.abs((columns * turns[:, ::-1][:, :5]).sum(axis=0)), 1, atol=1e-12)


def test_whitening_equals_full_decomposition(spark, vectors):
    rows, table = vectors
    numbers = np.floor(1024 * np.array([r[1] for r in rows])).astype(int)
    centred = numbers - numbers.mean(axis=0)
    values, turns = np.linalg.eigh(centred.T @ centred / len(rows))
    along = np.abs(centred @ turns[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    found = whitened_vectors(table, Staging(spark, "t"), 4)
    got = sorted((r.vec_id, r.deviation, *np.abs(r.whitened)) for r in found.rows.collect())
    deviations = ((len(rows) * numbers - numbers.sum(axis=0)) ** 2).sum(axis=1)
    expected = sorted((r[0], int(d), *a) for r, d, a in zip(rows, deviations, along, strict=True))
    assert [g[:2] for g in got] == [e[:2] for e in expected] and np.allclose([g[2:] for g in got], [e[2:] for e in expected], atol=1e-9)
    assert found.n == len(rows) and found.identity_error < 1e-10 and np.allclose(found.explained, values[::-1][:4] / values.sum())


def test_no_vectors_and_equal_vectors(spark, vectors):
    none, same = vectors[1].limit(0), spark.createDataFrame([(k, [0.5, 1.0], "a", 0) for k in range(5)], SCHEMA)
    assert vector_codes(none, Staging(spark, "t")).rows.count() == whitened_vectors(none, Staging(spark, "t")).rows.count() == 0
    assert [r.whitened for r in whitened_vectors(same, Staging(spark, "t")).rows.collect()] == [[]] * 5
    assert {r.error for r in vector_codes(same, Staging(spark, "t")).rows.collect()} == {0}
