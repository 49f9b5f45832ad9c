"""Vector codes against Lloyd's rounds over every vector and entry."""

from __future__ import annotations

import numpy as np
import pytest

from sensorlake.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, error int"


def table(spark, values, labels=None):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], labels and labels[i], "own", 1)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def expected(points, parts, entries, rounds):
    points = points.reshape(len(points), parts, -1)
    books = points[:entries].copy()
    for last in range(rounds + 1):
        apart = ((points[:, :, None] - books.swapaxes(0, 1)[None]) ** 2).sum(-1)
        codes = apart.argmin(-1)
        if last < rounds:
            for p in range(parts):
                for e in set(codes[:, p].tolist()):
                    books[e, p] = points[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()
    return codes.tolist(), apart.min(-1).sum(-1).tolist(), books.swapaxes(0, 1).tolist()


@pytest.mark.parametrize("spread, width", [(0.02, 8), (1.0, 8), (1.0, 64)])
def test_codes_match_every_comparison(spark, spread, width):
    draw = np.random.default_rng(3)
    values = draw.normal(size=(12, width))[draw.integers(0, 12, 3000)] + spread * draw.normal(size=(3000, width))
    values[500:1800] = values[7]  # copies of one vector
    values = values.astype(np.float32)
    coded, books = vectors.compress_vectors(table(spark, values), parts=4, entries=20, rounds=2)
    codes, errors, wanted = expected(np.floor(values.astype(float) * 256).astype(np.int64), 4, 20, 2)
    rows = sorted(coded.collect())
    assert [r.vec_id for r in rows] == list(range(3000)) and books.tolist() == wanted
    assert [r.codes for r in rows] == codes and [r.error for r in rows] == errors


def test_nodes_are_assigned_whole():
    draw = np.random.default_rng(4)
    centres = draw.integers(-3000, 3000, (30, 4))
    points = (centres[draw.integers(0, 30, 20_000)] + draw.integers(-9, 9, (20_000, 4))).astype(float)
    trees = vectors.build_trees(points[None])
    start, end, _, _ = vectors.assign(trees, centres[None].astype(float))
    assert (end - start).sum() == 20_000 and len(start) < 2_000
    for node in range(0, len(trees.start), 97):
        own = trees.points[trees.start[node] : trees.end[node]]
        assert np.linalg.norm(own - own[0], axis=1).max() <= trees.radius[node] + 1e-9


def test_unusable_vectors_are_left_out(spark):
    good = [[i, -i, 0.5, 1] for i in range(5)]
    odd = [None, [], [1, None, 2, 3], [1, float("nan"), 2, 3], [float("inf"), 1, 2, 3], [1, 2]]
    coded, books = vectors.compress_vectors(table(spark, good + odd, [None, 1, 1, None, 2] + [1] * 6), parts=2)
    assert sorted((r.vec_id, r.codes, r.error, r.label) for r in coded.collect()) == [
        (i, [i, 0], 0, label) for i, label in enumerate([None, 1, 1, None, 2])]
    assert books.shape == (2, 5, 2)
    coded, books = vectors.compress_vectors(table(spark, odd[:2]))
    assert coded.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        vectors.compress_vectors(table(spark, good), parts=3)
    with pytest.raises(ValueError):
        vectors.compress_vectors(table(spark, [[1e30, 1], [2, 3]]), parts=2)
