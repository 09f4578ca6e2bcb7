"""Estimates from binary codes, and groups of near-duplicate vectors, against exact values."""

import numpy as np
import pytest

from pointscore.llm import vector_dedup as vd


def pairs_at(cosine, size, n=20_000):
    """Random pairs of unit vectors with the given cosine."""
    rng = np.random.default_rng(int(cosine * 100) + size)
    a, b = rng.normal(size=(2, n, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    return a, cosine * a + np.sqrt(1 - cosine ** 2) * b


@pytest.mark.parametrize("size", [64, 100, 384])
@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.8, 0.93])
def test_estimates_are_unbiased_and_within_their_error(cosine, size):
    a, b = pairs_at(cosine, size)
    code, factor, error = vd.codes(a @ vd.rotations(size), size)
    off = vd.estimate(code, factor, b @ vd.rotations(size)) - cosine
    assert abs(off.mean()) < 0.005
    assert (np.abs(off) <= vd.CONFIDENCE * error * np.sqrt(1 - cosine ** 2) + 1e-9).mean() > 0.9999
    if cosine == 0.5:  # the bound rules nearly all of these out before they are computed in full
        reached = off + cosine >= vd.THRESHOLD - vd.CONFIDENCE * error * np.sqrt(1 - vd.THRESHOLD ** 2)
        assert reached.mean() < 0.01


@pytest.mark.parametrize("bits", [12, 16, 20])
def test_wider_bands_keep_the_recall(bits):
    a, b = (vd.band_values(vd.codes(v @ vd.rotations(64), 64)[0], bits) for v in pairs_at(vd.THRESHOLD, 64, 5_000))
    assert (a == b).any(1).mean() > 0.95


@pytest.mark.parametrize("bits", [vd.BAND_BITS, 3])  # with 3, the label is large enough for wider bands
def test_groups_and_kept_vectors(spark, monkeypatch, bits):
    monkeypatch.setattr(vd, "BAND_BITS", bits)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(6, 64))
    rows = [(i, [float(x) for x in base[i % 6] + 0.05 * rng.normal(size=64)], 1, "x") for i in range(60)]
    rows += [(100, rows[0][1], 1, "x"), (101, rows[0][1], 2, "x"), (102, None, 1, None), (103, [1.0], 1, None), (104, [-1.0], 1, None), (105, [3.0], 1, None)]
    got = vd.near_vectors(spark, spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, copies string"))
    want = {i: (10 if i % 6 == 0 else 9, i % 6, i < 6) for i in range(60)}
    want |= {100: (10, 0, False), 101: (0, 101, True), 102: (0, 102, True), 103: (1, 103, True), 104: (0, 104, True), 105: (1, 103, False)}
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got.collect()} == want


def test_no_vectors(spark):
    assert vd.near_vectors(spark, spark.createDataFrame([], "vec_id bigint, embedding array<double>, label int")).count() == 0
