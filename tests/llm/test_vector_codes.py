"""Vector codes against plain k-means, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from leaguestat.llm import balls, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error double"


def vectors(count: int, width: int = 32) -> list[list[float]]:
    return np.random.default_rng(count).normal(0, 0.3, (count, width)).tolist()


def plain_codes(rows: list, entries: int) -> dict:
    """Every distance worked out, vector by vector."""
    rows = sorted(rows)
    parts = np.floor(np.array([row[1] for row in rows], np.float32).astype(float) * 256).astype(int)
    parts = parts.reshape(len(rows), 16, -1)
    books = parts[:entries].copy()

    def assign():
        return np.square(parts[:, None] - books[None]).sum(-1).argmin(1)

    for _ in range(2):
        chosen = assign()
        for part in range(16):
            for entry in range(len(books)):
                own = parts[chosen[:, part] == entry, part]
                if len(own):
                    books[entry, part] = own.sum(0) // len(own)
    chosen = assign()
    error = [int(sum(np.square(x[p] - books[c[p], p]).sum() for p in range(16))) for x, c in zip(parts, chosen)]
    return {row[0]: ("".join(f"{c:02x}" for c in codes), e) for row, codes, e in zip(rows, chosen, error)}


@pytest.mark.parametrize("count", [3, 64, 700])
def test_codes_equal_plain_k_means(spark, count):
    good = list(enumerate(vectors(count), start=5))
    good += [(900 + k, row) for k, (_, row) in enumerate(good[:3])]  # repeated vectors
    bad = [(1, None), (2, [0.1] * 31 + [None]), (3, [float("nan")] * 32), (4, [0.0] * 31 + [float("inf")])]
    table = spark.createDataFrame([(k, v, None, "?", 0.5) for k, v in good + bad], SCHEMA).repartition(3)
    codes, _ = vector_codes.compress(table)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == plain_codes(good, 64)


def test_tables_without_usable_vectors_have_no_codes(spark):
    for rows in ([], [(1, None, 1, "?", 0.5)]):
        assert vector_codes.compress(spark.createDataFrame(rows, SCHEMA))[0].count() == 0


def test_errors_add_up_by_label(spark, scratch):
    rows = [(k, v, None if k % 3 == 0 else k % 3, "?", 0.5) for k, v in enumerate(vectors(50))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    found = vector_codes.compress_embeddings(spark, scratch).collect()
    by_label: dict = {}
    for row in found:
        by_label.setdefault(row.vec_id % 3, set()).add(row.label_error)
    assert by_label == {k: {sum(r.error for r in found if r.vec_id % 3 == k)} for k in range(3)}


def test_vectors_that_cannot_be_cut_are_refused(spark):
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(spark.createDataFrame([(1, [0.5] * 30, 1, "?", 0.5)], SCHEMA))


@pytest.mark.parametrize("spread", [0, 1, 40])
def test_trees_find_the_first_nearest_entry(spread):
    rng = np.random.default_rng(spread)
    for count in (1, 2, 5, 300, 3000):
        points, entries = (rng.integers(-spread, spread + 1, (n, 3)) for n in (count, 9))
        tree, nearest = balls.grow(points), np.square(points[:, None] - entries).sum(-1).argmin(1)
        assert (balls.nearest(tree, entries) == nearest).all()
        total, number = balls.tally(tree, entries)
        assert (number == np.bincount(nearest, minlength=9)).all()
        assert all((total[k] == points[nearest == k].sum(0)).all() for k in range(9))


def test_a_ball_owned_by_one_entry_is_not_opened():
    points = np.concatenate([np.random.default_rng(1).integers(0, 9, (200, 2)) + shift for shift in (0, 1000)])
    found = balls.find_owners(balls.grow(points), np.array([[0, 0], [1000, 1000]]))
    assert len(found.balls) == 2 and not len(found.points)
