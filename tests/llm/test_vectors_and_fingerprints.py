"""Hard negatives, whitening and fingerprints against brute force and numpy.

All vectors and texts below are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from grossnet.llm import fingerprints, hard_negatives, whitening

VECTORS = "vec_id bigint, embedding array<float>, label int, leaf string"
ODD = [(900, None, 1, "x"), (901, [float("nan")] * 8, 1, "x"), (902, [0.5, None] * 4, 1, "x"), (903, [3e38] * 8, 1, "x")]


def vectors(spark, x, labels, more=()):
    return spark.createDataFrame([(i, v.tolist(), int(n), "x") for i, (v, n) in enumerate(zip(x, labels))] + list(more), VECTORS)


def expected_negatives(x, labels, anchors):
    x, ids, out = np.floor(256 * x.astype(np.float32).astype(float)).astype(int), np.arange(len(x)), set()
    for a in anchors:
        s = x @ x[a]
        order = np.lexsort((ids, -s))
        others = [i for i in order if labels[i] != labels[a]]
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            found = [i for i in others if 80 * s[p] <= 100 * s[i] <= 100 * s[p]][:5]
            out |= {(a, p, rank, i, s[p], s[i]) for rank, i in enumerate(found, 1)}
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "BLOCK", 7)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    x = np.vstack([centres[i % 6] + 0.2 * rng.normal(size=8) for i in range(300)] + [centres[0]] * 90 + [np.zeros(8)])
    labels = rng.integers(0, 4, len(x))
    df = vectors(spark, x, labels, [*ODD, (904, [1.0] * 8, None, "x")])
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 20 == 0).collect()
    assert {tuple(r) for r in got} == expected_negatives(x, labels, range(0, len(x), 20))
    assert hard_negatives.mine_hard_negatives(df, F.col("vec_id") < 0).count() == 0
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_far_leaves_are_eliminated():
    rng = np.random.default_rng(4)
    x = np.vstack([c + rng.integers(-3, 4, (50, 4)) for c in (np.array([900, 0, 0, 0]), np.array([0, 900, 0, 0]))])
    greatest = float((x ** 2).sum(axis=1).max())
    tree = hard_negatives.Tree(x, 8, greatest)
    leaf = tree.leaf_of(x)
    for number, path in enumerate(tree.paths):
        for step in path:
            below = np.isin(leaf, [i for i, p in enumerate(tree.paths) if step in p])
            away = tree.distances(tree.points[step[0]], x[below])
            tree.ranges[step] = away.min(axis=1), away.max(axis=1)
    anchor = x[:1].astype(float)
    from_points = [np.sqrt((anchor ** 2).sum() + greatest - 2 * anchor @ p.T).T for p in tree.points]
    scores = (x @ x[0]).astype(float)
    near, far = (np.array([[np.sqrt((anchor ** 2).sum() + greatest - 2 * s)]]) for s in (scores.max(), scores[:50].min()))
    kept = {i for i in range(len(tree.paths)) if tree.can_hold(i, from_points, near, far)[0, 0]}
    assert set(leaf[:50]) <= kept and not kept & set(leaf[50:])


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(200, 8)) * np.arange(1, 9)).astype(np.float32)
    df = vectors(spark, np.vstack([x, x[:50]]), np.zeros(250), ODD)
    got = whitening.whiten(df).toPandas().sort_values(["id", "component"])
    exact = np.floor(256 * x.astype(float))
    values, directions = np.linalg.eigh(np.cov(exact.T, bias=True))
    expected = (exact - exact.mean(axis=0)) @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    whitened = got["whitened"].values.reshape(-1, 4)
    assert len(whitened) == 250 and np.allclose(np.abs(whitened[:200]), np.abs(expected), atol=1e-9)
    assert np.allclose(got["explained"].values[:4], values[:-5:-1] / values.sum())
    assert got["identity_error"].max() < 1e-12 and set(got["n"]) == {200}
    deviation = ((200 * exact - exact.sum(axis=0)) ** 2).sum(axis=1)
    assert got["deviation"].values[::4].tolist() == [*map(int, deviation), *map(int, deviation[:50])]


def test_whitening_of_repeated_and_missing_variances(spark):
    corners = np.array([[a, b, 0, 0] for a in (-1, 1) for b in (-1, 1)], float)
    got = whitening.whiten(vectors(spark, corners, range(4))).toPandas()
    assert set(got["component"]) == {1, 2} and np.allclose(got["explained"], 0.5) and np.allclose(got["identity_error"], 0)
    assert np.allclose(got.groupby("id")["whitened"].apply(lambda w: (w ** 2).sum()), 2)
    same = vectors(spark, np.ones((3, 4)), range(3))
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == 0


@pytest.mark.parametrize("p", [5, 2147483647])
def test_characteristic_polynomial_modulo_a_prime(p):
    a = np.random.default_rng(6).integers(-4, 5, (6, 6))
    assert whitening.polynomial_modulo(a.astype(object), p).tolist() == [round(c) % p for c in np.poly(a)[::-1]]


def test_fingerprints_follow_the_window_rule(spark):
    rng = random.Random(7)
    words = [rng.choice("abcdefgh") for _ in range(400)]
    texts = [" ".join(words), " ".join(words).upper() + "!", "x " * 100, "one two", "...", "", None, "日本語の文書を検索する", "a b c d e"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    entries = fingerprints.fingerprint(F.col("text"))
    rows = df.select("id", entries.alias("kept"), fingerprints.positions_of(entries).alias("at")).orderBy("id").collect()
    found = [dict(zip(r["at"], r["kept"])) for r in rows]
    # hashes of all grams, from texts of one gram each
    grams = [" ".join(words[i:i + fingerprints.GRAM]) for i in range(len(words) - fingerprints.GRAM + 1)]
    single = spark.createDataFrame(list(enumerate(grams)), "id int, text string").select("id", entries.alias("kept")).orderBy("id").collect()
    hashes = [r["kept"][0] >> fingerprints.POSITION_BITS for r in single]
    expected = set()
    for start in range(len(hashes) - fingerprints.WINDOW + 1):
        window = hashes[start:start + fingerprints.WINDOW]
        expected.add(start + max(i for i, h in enumerate(window) if h == min(window)))
    assert set(found[0]) == expected
    assert {at: e >> fingerprints.POSITION_BITS for at, e in found[0].items()} == {at: hashes[at] for at in expected}
    assert found[1] == found[0]
    assert len(found[2]) == 100 - fingerprints.GRAM + 1 - fingerprints.WINDOW + 1      # the rightmost of equal ones
    assert [len(f) for f in found[3:]] == [1, 1, 0, 0, 1, 1]


def test_likeness(spark):
    rows = spark.createDataFrame([([1, 2, 3], [2, 3, 4]), ([], []), ([1], [])], "a array<int>, b array<int>")
    assert [r[0] for r in rows.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()] == [0.5, 1.0, 0.0]
