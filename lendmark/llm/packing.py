"""Training sequences of power-of-two lengths, none of which crosses a document.

A document's token ids are cut into pieces of the longest sequence length, and the
rest into pieces by its binary digits, longest first.  Each piece is a sequence of
its own: nothing is padded.  Each task writes its sequences in buckets of equal
length, shortest first, so a trainer reads whole batches of one length in a row.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, count, cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from lendmark.llm.textscan import blocks

CACHED_WORDS = 300_000
TOGETHER = 200

# Latin letters that stay one letter in lower case, and marks that start no special
# token and no short form such as 's.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įıĲ-ɏ"
_MARKS = '.,;:!?$*#%&)]}"-_/+=~'
_PLAIN_WORD = re.compile(f"[{_LETTERS}]+[{re.escape(_MARKS)}]*")
_MARKS_BEHIND = re.compile(f"[{re.escape(_MARKS)}]+")


class WordTokenizer:
    """Token ids of many texts, for tokenizers that never join text across a space.

    Texts are split at spaces and line ends, and each distinct piece is encoded
    once; up to about ``CACHED_WORDS`` are remembered.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        # The same tokens, from the same model in memory, for text that is already in lower case and split into words.
        self.simple = Tokenizer(self.tokenizer.model)
        self.simple.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        letters = [chr(i) for i in range(0x250) if _PLAIN_WORD.fullmatch(chr(i))]
        probe = [f"{x}a{x}{mark}" for x, mark in zip(letters, cycle(_MARKS))]
        self.has_simple_form = np.array_equal(self._encode_plain(probe)[0], self._encode_all(self.tokenizer, probe)[0])
        self.forget()

    def forget(self) -> None:
        """Free the memory that remembered words take."""
        self.places: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    @staticmethod
    def _encode_all(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        found = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for letters with marks behind them, many at a time.

        Tokens that end a word tell where each piece ends: once after the letters,
        once after the marks.
        """
        together = (" ".join(words[i : i + TOGETHER]).lower() for i in range(0, len(words), TOGETHER))
        ids, _ = self._encode_all(self.simple, [_MARKS_BEHIND.sub(r" \g<0>", text) for text in together])
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        parts = np.cumsum([1 + (not x[-1].isalpha()) for x in words], dtype=np.int64)
        if len(words) and len(ends) != parts[-1]:  # another kind of tokenizer
            return np.zeros(0, np.uint32), np.zeros(len(words), np.int64)
        return ids, np.diff(ends[parts - 1], prepend=0) if words else parts

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces, given in the order of their places."""
        plain = np.fromiter((self.has_simple_form and _PLAIN_WORD.fullmatch(x) is not None for x in pieces), bool, len(pieces))
        ids, lengths = self._encode_plain(list(compress(pieces, plain)))
        more_ids, more_lengths = self._encode_all(self.tokenizer, list(compress(pieces, ~plain)))
        length = np.concatenate([lengths, more_lengths])
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        start = np.empty_like(length)
        start[order] = len(self.ids) + np.cumsum(length) - length
        self.starts = np.concatenate([self.starts, start])
        self.lengths = np.concatenate([self.lengths, length[np.argsort(order)]])
        self.ids = np.concatenate([self.ids, ids, more_ids])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.places) > CACHED_WORDS:
            self.forget()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        # Looking up a new piece gives it the next place.
        at = np.fromiter(map(self.places.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
        if new := len(self.places) - len(self.starts):
            self._learn(list(islice(reversed(self.places), new))[::-1])
        start, length = self.starts[at], self.lengths[at]
        ends = np.cumsum(length)
        ids = self.ids[np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]
        return np.split(ids, ends[np.cumsum(counts)[:-1] - 1])


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    # Spark's tasks already use all cores; threads of their own would only take memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


def piece_lengths(total: int, longest: int) -> list[int]:
    """``total`` as pieces of ``longest`` (a power of two), then its remaining binary digits."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << b for b in range(longest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, *, tokenizer: str | None = None, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per training sequence: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty and becomes the one token
    ``end_id``, which closes every document.  ``ids`` holds the tokens as little-endian
    unsigned 32-bit numbers, ``start`` the document's tokens before them.  ``offset`` is
    the place in the sequence, always 0.  Every input row is packed, also repeated ones.
    Within a partition, sequences of equal length stand together and have adjoining ids.
    ``tokenizer`` is a tokenizer file all executors can read (default: the file
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names) whose tokens never span
    spaces.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("the longest sequence must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        for batch in batches:
            for at, texts in blocks(batch["text"]):
                rows, pieces = [], []
                for i, found in enumerate(encoder.encode(texts.fill_null("").to_pylist()), at):
                    ids = np.append(found, np.uint32(end_id)).astype("<u4")
                    start = 0
                    for length in piece_lengths(len(ids), longest):
                        rows.append((i, start, length, len(ids)))
                        pieces.append(ids[start : start + length].tobytes())
                        start += length
                row, start, length, total = np.array(rows, np.int64).reshape(-1, 4).T
                columns = [batch["doc_id"].take(pa.array(row)), pa.array(start), pa.array(length), pa.array(pieces, pa.binary()), pa.array(total)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids", "doc_tokens"])
        encoder.forget()  # the worker goes on to other tasks

    kind = docs.schema["doc_id"].dataType.simpleString()
    packed = docs.select("doc_id", "text").mapInArrow(pack, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint")
    packed = packed.sortWithinPartitions("length", "doc_id", "start")
    return packed.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("bigint"))
