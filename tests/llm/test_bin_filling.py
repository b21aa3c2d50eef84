"""Sequences filled with whole documents: nothing lost, nothing overlapping, few sequences."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from lendmark.llm.bin_filling import combinations, fill_sequences, fullest

SCHEMA = "doc_id bigint, text string, length string, task string, place string"


def test_fullest_equals_trying_all_combinations():
    draw = random.Random(1)
    for _ in range(200):
        pieces = [draw.randrange(1, 30) for _ in range(draw.randrange(0, 9))]
        room = draw.randrange(0, 60)
        found = fullest(dict(sorted(Counter(pieces).items(), reverse=True)), room)
        assert not Counter(found) - Counter(pieces)
        best = max(sum(some) for n in range(len(pieces) + 1) for some in itertools.combinations(pieces, n) if sum(some) <= room)
        assert sum(found) == best


def test_combinations_use_every_piece_once():
    draw = random.Random(2)
    counts = Counter(min(100, int(draw.expovariate(0.03)) + 1) for _ in range(5000))
    used, sequences = Counter(), 0
    for lengths, times in combinations(counts, 100):
        assert sum(length * n for length, n in lengths.items()) <= 100
        used.update({length: n * times for length, n in lengths.items()})
        sequences += times
    assert used == counts
    assert sequences <= -(-sum(length * n for length, n in counts.items()) // 100) + 1


def test_documents_come_back_from_their_sequences(spark):
    words = "alpha beta gamma delta epsilon".split()
    texts = [None, "", " \n", "one", "one", " ".join(words * 60), "x" * 5000, "é ü\n\nñ"] + [" ".join(words * (i % 7)) for i in range(60)]
    docs = spark.createDataFrame([(i, t, "a", "b", "c") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = fill_sequences(docs, size=64).collect()
    ids, sequences = defaultdict(bytes), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == r.piece * 64 == len(ids[r.doc_id]) // 4 and r.length == len(r.ids) // 4
        ids[r.doc_id] += bytes(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert np.frombuffer(ids[i], "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    for pieces in sequences.values():
        pieces.sort()
        ends = list(itertools.accumulate(length for _, length in pieces))
        assert [offset for offset, _ in pieces] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) <= -(-sum(map(len, ids.values())) // 4 // 64) + 1


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(7, "same text")] * 50, "doc_id int, text string")
    rows = fill_sequences(docs, size=16).collect()
    assert len(rows) == 50 and len({(r.sequence_id, r.offset) for r in rows}) == 50
    assert fill_sequences(docs.limit(0)).isEmpty()
