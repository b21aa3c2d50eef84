"""Vector codes against plain distance tables over all entries."""

from __future__ import annotations

import math

import numpy as np

from lendmark.llm.vector_codes import compress_vectors, nearest, with_label_error, written

SCHEMA = "vec_id bigint, embedding array<float>, label int, whole string, near string, code string"


def _vectors(spark, vectors):
    return spark.createDataFrame([(i, v, None if i % 3 == 0 else i % 2, "a", "b", "c") for i, v in enumerate(vectors)], SCHEMA)


def _brute_force(vectors, parts, entries, rounds):
    points = np.floor(256 * np.array(vectors, np.float32)).astype(np.int64).reshape(len(vectors), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        squares = ((points[:, :, None] - books) ** 2).sum(axis=3)
        codes = squares.argmin(axis=2)
        if turn == rounds:
            return codes, squares.min(axis=2).sum(axis=1), books
        for part in range(parts):
            for entry in range(books.shape[1]):
                if (own := points[codes[:, part] == entry, part]).size:
                    books[part, entry] = own.sum(axis=0) // len(own)


def test_codes_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(0, 0.2, (300, 12)).round(2).tolist()
    vectors[50:90] = [vectors[5]] * 40  # repeated vectors, and so entries at equal distance
    codes, errors, books = _brute_force(vectors, 4, 10, 2)
    found = compress_vectors(_vectors(spark, vectors).repartition(5), parts=4, entries=10)
    rows = {r.vec_id: r for r in with_label_error(found.codes).collect()}
    assert (found.codebooks == books).all()
    assert [rows[i].code for i in range(300)] == codes.tolist() and [rows[i].error for i in range(300)] == errors.tolist()
    label = lambda i: None if i % 3 == 0 else i % 2
    for i in (0, 1, 2):
        assert rows[i].label_error == sum(int(errors[j]) for j in range(300) if label(j) == label(i))
    assert written(np.array([[[1, -2]], [[3, 4]]])) == "1,-2,3,4"


def test_pruning_never_misses_the_nearest_entry():
    draw = np.random.default_rng(4)
    for spread in (3, 1000, 1 << 26):
        points, entries = draw.integers(-spread, spread, (500, 4)), draw.integers(-spread, spread, (64, 4))
        pivots = entries[:3]
        near = np.sqrt(((points[:, None] - pivots) ** 2).sum(axis=2)).astype(np.float32)
        code, squares = nearest(points, near, entries, pivots)
        every = ((points[:, None] - entries) ** 2).sum(axis=2)
        assert (code == every.argmin(axis=1)).all() and (squares == every.min(axis=1)).all()


def test_unusable_vectors_are_left_out(spark):
    good = [0.5, -0.25, 1.0, 0.0]
    odd = [None, [], [1.0, None, 1.0, 1.0], [math.nan] * 4, [math.inf] * 4, [1.0] * 3, [1.0] * 8, good, good, [3e38] * 4]
    found = compress_vectors(_vectors(spark, [good, *odd]), parts=2)
    assert sorted(r.vec_id for r in found.codes.collect()) == [0, 8, 9, 10]
    empty = compress_vectors(_vectors(spark, [None]), parts=2)
    assert empty.codes.isEmpty() and empty.codebooks.size == 0 and with_label_error(empty.codes).isEmpty()
