"""Training sequences filled as full as possible with whole documents.

Only documents longer than a sequence are cut.  Sequences are filled one after the
other by minimum bin slack: the longest piece left goes first, and of all lengths still
available, a subset-sum over bitsets finds the combination that leaves the least room.

There are never more distinct lengths than tokens in a sequence.  So the combinations are
worked out once, on how many pieces have each length, and a combination is used again as
long as there are pieces for it.  Each piece then finds its sequence by its length and its
number among the pieces of that length.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lendmark.llm.packing import WordTokenizer
from lendmark.llm.staging import stored
from lendmark.llm.textscan import blocks


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    # Spark's tasks already use all cores.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


def fullest(available: dict[int, int], room: int) -> list[int]:
    """The lengths whose sum comes nearest to ``room`` without exceeding it.

    ``available`` tells how many pieces there are of each length, longest first.  Bit
    ``i`` of a bitset is set if some of the lengths seen so far add up to ``i``.
    """
    reached, seen, within = 1, [], (1 << room + 1) - 1
    for length, count in available.items():
        if length > room:
            continue
        seen.append((length, reached))
        left, together = min(count, room // length), 1
        while left:
            together = min(together, left)
            reached |= reached << together * length & within
            left, together = left - together, together * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, before in reversed(seen):
        while not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def combinations(counts: dict[int, int], size: int) -> Iterator[tuple[Counter, int]]:
    """How to fill sequences of ``size``: the lengths in each, and how many sequences are filled that way."""
    left = dict(sorted(counts.items(), reverse=True))
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        lengths = Counter([longest, *fullest({length: n for length, n in left.items() if n}, size - longest)])
        left[longest] += 1
        times = min(left[length] // n for length, n in lengths.items())
        for length, n in lengths.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
        yield lengths, times


def _places(counts: dict[int, int], size: int) -> Column:
    """A function of a piece's ``length`` and its number among those, giving ``sequence_id`` and ``offset``."""
    used, sequences, rows = Counter(), 0, []
    for lengths, times in combinations(counts, size):
        offset = 0
        for length, n in lengths.items():
            rows.append((length, used[length], n, sequences, offset))
            used[length] += n * times
            offset += n * length
        sequences += times
    length, first, together, sequence, offset = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    key = (length << 48) + first

    @F.arrow_udf(StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())]))
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        own, number = lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        at = np.searchsorted(key, (own << 48) + number, "right") - 1
        turn, within = np.divmod(number - first[at], together[at])
        return pa.StructArray.from_arrays([pa.array(sequence[at] + turn), pa.array(offset[at] + within * own)], ["sequence_id", "offset"])

    return place


def fill_sequences(
    docs: DataFrame, *, tokenizer: str | None = None, size: int = 2048, end_id: int = 0, content: Column | None = None
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each document ends
    with the token ``end_id``, so an empty or null text is that token alone.  ``ids`` holds
    the tokens as little-endian unsigned 32-bit numbers; ``content``, an expression of
    ``ids``, replaces that column where the tokens themselves aren't needed.  Pieces of a
    sequence lie one behind the other from ``offset`` 0 on.  Every input row is packed, also
    repeated ones; no rows give no sequences.  ``tokenizer`` is as for ``pack_documents``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        task, numbers = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for at, texts in blocks(batch["text"]):
                rows, pieces = [], []
                for i, found in enumerate(encoder.encode(texts.fill_null("").to_pylist()), at):
                    ids = np.append(found, np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), size)):
                        part = ids[start : start + size]
                        rows.append((i, piece, start, len(part), numbers[len(part)]))
                        numbers[len(part)] += 1
                        pieces.append(part.tobytes())
                row, piece, start, length, number = np.array(rows, np.int64).reshape(-1, 5).T
                columns = [batch["doc_id"].take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(pieces, pa.binary())]
                columns += [pa.array(np.full(len(rows), task, np.int32)), pa.array(number)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids", "task", "number"])
        encoder.forget()  # the worker goes on to other tasks

    cut = docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary, task int, number bigint")
    content = F.col("ids") if content is None else content
    cut = stored(cut.select("doc_id", "piece", "start", "length", content, "task", "number"), "pieces")
    found = cut.columns[4]

    # Pieces are numbered within their task so far; those of earlier tasks go before them.
    by_task = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    place = _places(counts, size)(F.col("length"), F.col("number") + F.col("before"))
    placed = cut.join(before, ["length", "task"]).withColumn("place", place)
    return placed.select("doc_id", "piece", "start", "length", found, "place.sequence_id", "place.offset")
