"""Whitening against a full eigendecomposition, on vectors with odd and degenerate spectra."""

from __future__ import annotations

import numpy as np
import pytest

from mfgflow.llm.whitening import count_above, fit_whitening, fixed_point, leading_components, whiten, whitening_report

RANDOM = np.random.default_rng(3)


def _spectrum(values) -> np.ndarray:
    turn = np.linalg.qr(RANDOM.normal(size=(len(values), len(values))))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    return (matrix + matrix.T) / 2


SPECTRA = {"spread": np.geomspace(1e6, 1e-3, 20), "near": 5 + np.arange(12) * 1e-7, "equal": [7, 7, 7, 2, 2, 1, 1, 1, 1, 0.5],
           "low rank": [9, 4, 1, 0, 0, 0, 0, 0], "one": [3], "nothing": [0, 0, 0], "close pair": [10, 10 - 1e-12, 3, 1]}


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_components(name):
    matrix, expected = _spectrum(SPECTRA[name]), np.sort(SPECTRA[name])[::-1]
    expected = expected[expected > 0][:8]
    values, vectors = leading_components(matrix, 8)
    assert values == pytest.approx(expected, rel=1e-9, abs=1e-12 * expected.max(initial=0))
    assert vectors @ vectors.T == pytest.approx(np.eye(len(expected)), abs=1e-9)
    assert vectors @ matrix == pytest.approx(values[:, None] * vectors, abs=1e-9 * expected.max(initial=1))


def test_counts_of_indefinite_matrices():
    for size in (1, 2, 7, 30):
        matrix = RANDOM.normal(size=(size, size))
        matrix = matrix + matrix.T
        np.fill_diagonal(matrix, 0)
        values = np.linalg.eigvalsh(matrix)
        for shift in (-2.0, 0.0, 0.3, 5.0):
            assert count_above(matrix, shift) == (values > shift).sum()


def test_report(spark, tmp_path):
    good = (RANDOM.normal(size=(300, 12)) * np.linspace(0.1, 1, 12)).astype(np.float32).tolist()
    odd = [None, [], [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] * 12, [1.0, 2.0], [3e38] * 12]
    rows = [(k, v, "b") for k, v in enumerate(good + odd + [good[0]])] + [(0, good[1], None), (None, good[2], "b")]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, whitened string").repartition(5).write.parquet(
        str(tmp_path / "embeddings.parquet"))
    found = whitening_report(spark, str(tmp_path)).toPandas()

    kept = [r for r in rows if r[1] in good]
    x = np.floor(1024 * np.array([r[1] for r in kept], float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = (x - sums / n)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 8 * n and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    for component in range(1, 9):
        part = found[found["component"] == component]
        exact = ((n * x - sums) ** 2).sum(axis=1)
        assert sorted(part["deviation"]) == sorted(exact)
        assert part["explained"].to_numpy() == pytest.approx(values[-component] / values.sum(), rel=1e-12)
        expected = centred @ vectors[:, -component] / np.sqrt(values[-component])
        got = part.set_index("deviation")["whitened"]
        sign = np.sign(got.loc[exact[5]] * expected[5])
        assert sorted(sign * got) == pytest.approx(sorted(expected), abs=1e-9)


def test_few_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 5), (2, [1.0, 4.0], 6)], "vec_id bigint, embedding array<double>, deviation int")
    for rows, components in ((0, 0), (1, 0), (2, 1)):
        vectors = fixed_point(table.limit(rows))
        fit = fit_whitening(vectors, "embedding")
        assert (fit.n, len(fit.values)) == (rows, components)
        if rows:
            found = whiten(vectors, "embedding", fit)
            assert found.columns == ["vec_id", "embedding", "deviation", "whitened"]
            assert [len(r.whitened) for r in found.collect()] == [components] * rows
