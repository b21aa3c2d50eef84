"""Vectors compressed to short codes: each part of a vector becomes the nearest entry of a codebook.

The nearest entry is found without measuring most of them.  How far each part lies from a
few fixed pivots is worked out once and stored.  In every round only the distances between
pivots and entries are new, and by the triangle inequality the difference of the two
distances can't exceed the distance between part and entry.  Entries are tried in order of
this bound, until it exceeds the best distance found.  Distances are compared as exact
integers, so codes don't depend on the pivots.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmark.llm.staging import stored

STEPS = 256  # integer steps per unit
LARGEST = 1 << 26  # larger components count as this, so that no sum of squares overflows


class Compressed(NamedTuple):
    """``codes``: ``vec_id``, ``label``, ``code`` (one entry number per part) and ``error``; ``codebooks[part, entry]``."""

    codes: DataFrame
    codebooks: np.ndarray


def _usable(vector: Column, parts: int) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & (F.size(vector) % parts == 0) & F.forall(vector, finite)


def _far_apart(entries: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the entries, each as far as possible from those before it."""
    chosen = [0]
    while len(chosen) < min(n, len(entries)):
        gaps = ((entries[:, None] - entries[chosen]) ** 2).sum(axis=2).min(axis=1)
        chosen.append(int(gaps.argmax()))
    return entries[chosen]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a[:, None] - b) ** 2).sum(axis=2)).astype(np.float32)


def nearest(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the number of its nearest entry, the lower among equals, and the squared distance."""
    bound = np.zeros((len(points), len(entries)), np.float32)
    for mine, theirs in zip(to_pivots.T, _distances(pivots, entries)):
        # Less than the difference by what rounding may have added.
        np.maximum(bound, np.abs(mine[:, None] - theirs) - 1e-6 * (mine[:, None] + theirs), out=bound)
    order = np.argsort(bound, axis=1)
    best, code = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
    open_ = np.arange(len(points))
    for k in range(len(entries)):
        entry = order[open_, k]
        possible = bound[open_, entry].astype(np.float64) ** 2 <= best[open_]
        open_, entry = open_[possible], entry[possible]
        if not len(open_):
            break
        squares = ((points[open_] - entries[entry]) ** 2).sum(axis=1)
        better = (squares < best[open_]) | (squares == best[open_]) & (entry < code[open_])
        best[open_[better]], code[open_[better]] = squares[better], entry[better]
    return code, best


def _table(column: pa.Array, rows: int, parts: int) -> np.ndarray:
    """A column of equally long lists as an array ``[row, part, place in the part]``."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, parts, -1)


def compress_vectors(vectors: DataFrame, *, vector: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2, pivots: int = 4) -> Compressed:
    """Learn a codebook for each part position and encode every vector.

    ``vectors`` needs ``vec_id``, ``label`` and the column ``vector``; other columns are
    ignored.  Components become ``floor(256 * x)``.  Codebooks start with the vectors of the
    smallest ``vec_id`` and are replaced ``rounds`` times by the mean of their parts, rounded
    down; unused entries stay.  Left out are null vectors, those with a null or non-finite
    component, and those whose length isn't that of the first one or can't be cut into
    ``parts``.  Repeated rows each count.  Without any vector, codes and codebooks are empty.
    """
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * STEPS, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    kept = vectors.where(_usable(F.col(vector), parts)).select("vec_id", "label", whole.alias("whole"))
    first = [r["whole"] for r in kept.orderBy("vec_id", "whole").limit(entries).collect()]
    length = len(first[0]) if first else parts
    start = np.array([x for x in first if len(x) == length], np.int64).reshape(-1, parts, length // parts)
    books = start.transpose(1, 0, 2)
    fixed = [_far_apart(book, pivots) for book in books] if first else []

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _table(batch["whole"], len(batch), parts).astype(np.int64)
            near = np.concatenate([_distances(points[:, p], fixed[p]) for p in range(parts)], axis=1)
            near = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * near.shape[1], near.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, near], [*batch.schema.names, "near"])

    kinds = ", ".join(f"{name} {kept.schema[name].dataType.simpleString()}" for name in kept.columns)
    measured = stored(kept.where(F.size("whole") == length).mapInArrow(measure, f"{kinds}, near array<float>"), "vectors")

    def assigned(batch: pa.RecordBatch, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = _table(batch["whole"], len(batch), parts).astype(np.int64)
        near = _table(batch["near"], len(batch), parts)
        found = [nearest(points[:, p], near[:, p], books[p], fixed[p]) for p in range(parts)]
        return points, np.stack([x[0] for x in found], axis=1), np.stack([x[1] for x in found], axis=1)

    for _ in range(rounds if first else 0):
        books = _moved(measured, books, assigned)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, codes, squares = assigned(batch, books)
            codes = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * parts, codes.astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], codes, pa.array(squares.sum(axis=1))], ["vec_id", "label", "code", "error"])

    kinds = ", ".join(f"{name} {kept.schema[name].dataType.simpleString()}" for name in ("vec_id", "label"))
    return Compressed(measured.mapInArrow(encode, f"{kinds}, code array<int>, error bigint"), books)


def _moved(measured: DataFrame, books: np.ndarray, assigned) -> np.ndarray:
    """The codebooks with every entry replaced by the mean of the parts nearest to it."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            points, codes, _ = assigned(batch, books)
            slots = codes + np.arange(parts) * entries
            np.add.at(sums, slots.ravel(), points.reshape(-1, width))
            counts += np.bincount(slots.ravel(), minlength=len(counts))
        used = np.flatnonzero(counts)
        totals = pa.ListArray.from_arrays(np.arange(len(used) + 1, dtype=np.int32) * width, sums[used].ravel())
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), totals], ["slot", "n", "totals"])

    # As many rows as there are entries in all codebooks, whatever the number of vectors.
    by_task = measured.mapInArrow(add_up, "slot bigint, n bigint, totals array<bigint>")
    found = by_task.groupBy("slot").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("totals", F.lit(i))) for i in range(width)]).alias("totals")).collect()
    moved = books.copy()
    for slot, n, totals in found:
        moved[slot // entries, slot % entries] = np.array(totals, np.int64) // n
    return moved


def with_label_error(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the errors of all vectors of the same label added up; null labels are one label."""
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).drop("same")


def written(codebooks: np.ndarray) -> str:
    """All components as decimal numbers with commas between, by part, entry and place."""
    return ",".join(map(str, codebooks.ravel().tolist()))
