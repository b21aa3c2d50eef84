"""Personal data in text: fixed patterns, and a sequence model for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers in
their usual form.  A linear-chain conditional random field over the shapes of words,
trained from the labelled lines below, finds them in other forms, such as a phone
number without its country code.  It never replaces a pattern's finding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType, StringType, ArrayType

from lendmark.llm.textscan import Words, blocks, split_words

KINDS = ("email", "ip", "card", "phone")

# Made-up lines; {kind text} marks personal data.
LABELLED_LINES = """
please write to {email ana.lopez@mail.example.org} before friday
mail {email j_smith77@example.com} or {email billing@shop.example.net} for help
our contact is {email root@intranet} on weekdays
send it to <{email kim@host}> today
{email office@example.org} answers within a day
the server {ip 192.0.2.17} did not answer
ping {ip 198.51.100.4} then {ip 203.0.113.250} twice
blocked address {ip 10.0.0.1} again
card {card 4111111111111111} was charged
paid with {card 4111 1111 1111 1111} on monday
use {card 5500-0000-0000-0004} for the test
number {card 378282246310005} expired
call {phone +1 (415) 555-0137} now
phone {phone (415) 555-0137} after noon
her number is {phone 415-555-0199} at home
dial {phone +44 20 7946 0958} from abroad
reach us at {phone +49 30 5550123} or {phone (030) 555-0123} daily
fax {phone (212) 555-0101} or mail {email fax@example.com} instead
both {card 4000 0000 0000 0002} and {card 5105 1051 0510 5100} were refused
from {phone (030) 555-0177} to {phone (040) 555-0188} it rang
at {phone +33 1 55 50 12 34} or {phone +33 1 55 50 12 35} only
{email a.b@example.com} and {email c.d@example.com} and {email e@example.com}
{ip 192.0.2.1} and {ip 192.0.2.2} are mirrors
on 2024-05-17 the price was 1,299.00 in total
chapter 12 has 34 pages and 5 tables
version 3.2.1 came out in 2019 after 2.0 failed
from 10:30 to 11:45 in room 204
about 15000 people live within 30 km of it
see (12) and (13) in section 4.1 for more
token = "a4a14da4dc9b206c0209041b0961df01" is secret
key 9f86d081884c7d659a2feaa0c55ad015 must not leak
the score was 3-1 and then 2-2 at the end
order 7731 was sent on 03/04/2021 by ship
in 1998 - 2004 there were 12 (twelve) of them
item @ 5 each or 20 % off with code x7
he said hello to @friends and left
""".strip().split("\n")

_WHOLE = re.compile(r"\{(\w+) ([^}]*)\}")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Looking back keeps a long run of digits from being tried again from each of them.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARGINS = "\"'<>,.;:!?[]{}"


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_ip(text: str) -> bool:
    return all(len(part) <= 3 and int(part or "0") <= 255 for part in (x.lstrip("0") for x in text.split(".")))


def _is_card(text: str) -> bool:
    digits = [int(c) for c in _digits(text)]
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return 12 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every pattern match, leftmost and without overlap within a kind."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for kind, (pattern, valid) in enumerate([(_IP, _is_ip), (_CARD, _is_card), (_PHONE, _is_phone)], 1):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(found)


# Shapes: what a word is made of.  Words with none of the telling bytes all have the same
# shape, which is always ordinary text, so decoding can start anew behind each of them.
_TELLING = np.zeros(256, dtype=bool)
_TELLING[[*b"0123456789@()+"]] = True
N_SHAPES = 18


@lru_cache(maxsize=100_000)
def _shape(word: str) -> tuple[int, ...]:
    """The features of one word, as places in the weight table."""
    core = word.strip(_MARGINS)
    n, letters = len(_digits(core)), any(c.isalpha() for c in core)
    local, at, host = core.partition("@")
    digits_only = bool(n) and not core.strip("0123456789 ()+-.")
    return (
        0,
        1 if n == 0 else 2 if n <= 2 else 3 if n == 3 else 4 if n == 4 else 5 if n <= 6 else 6 if n == 7 else 7 if n <= 11 else 8,
        *([9] if at and local and host else []),
        *([10] if letters and n else []),
        *([11] if core.startswith("+") and n else []),
        *([12] if core.startswith("(") and core.endswith(")") and n == 3 else []),
        *([13] if digits_only and core.count(".") == 3 else []),
        *([14] if digits_only and re.fullmatch(r"[0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}", core) else []),
        *([15] if digits_only and re.fullmatch(r"[0-9]{4}(-[0-9]{4}){3}", core) else []),
        *([16] if n and any(c in "/:,$%=" for c in core) else []),
        *([17] if core.count("-") == 2 and n == 8 else []),
    )


class ShapeModel:
    """A linear-chain conditional random field: shape weights, and weights between neighbouring tags.

    Tag 0 is ordinary text, tag ``k + 1`` is ``KINDS[k]``.
    """

    def __init__(self, lines: list[str], rounds: int = 600, decay: float = 0.002) -> None:
        tags = len(KINDS) + 1
        texts = [self._read(line) for line in lines]
        length = max(len(words) for words, _ in texts)
        shapes = np.zeros((len(texts), length, N_SHAPES))
        gold = np.zeros((len(texts), length), int)
        real = np.zeros((len(texts), length), bool)
        for i, (words, marks) in enumerate(texts):
            for j, word in enumerate(words):
                shapes[i, j, list(_shape(word))] = 1
            gold[i, : len(words)], real[i, : len(words)] = marks, True
        weights, links = np.zeros((N_SHAPES, tags)), np.zeros((tags, tags))
        moments = [np.zeros_like(x) for x in (weights, links, weights, links)]
        for step in range(1, rounds + 1):
            one, two = self._expected(shapes @ weights, links, real)
            by_word = np.eye(tags)[gold] * real[..., None]
            pairs = np.einsum("ija,ijb->ab", by_word[:, :-1], by_word[:, 1:])
            slopes = np.einsum("ijf,ijt->ft", shapes, by_word - one) - decay * weights, pairs - two - decay * links
            for k, (table, slope) in enumerate(zip((weights, links), slopes)):
                moments[k] = 0.9 * moments[k] + 0.1 * slope
                moments[k + 2] = 0.99 * moments[k + 2] + 0.01 * slope**2
                table += 0.1 * (moments[k] / (1 - 0.9**step)) / (np.sqrt(moments[k + 2] / (1 - 0.99**step)) + 1e-8)
        self.weights, self.links = weights, links
        if not self.settled(weights[list(_shape("word"))].sum(axis=0)):
            raise ValueError("the labelled lines don't settle plain words as ordinary text")

    @staticmethod
    def _read(line: str) -> tuple[list[str], list[int]]:
        words, marks, at = [], [], 0
        for m in [*_WHOLE.finditer(line), None]:
            plain = line[at : m.start() if m else len(line)].split()
            words, marks = words + plain, marks + [0] * len(plain)
            if m:
                inside = m[2].split()
                words, marks, at = words + inside, marks + [KINDS.index(m[1]) + 1] * len(inside), m.end()
        return words, marks

    @staticmethod
    def _expected(scores: np.ndarray, links: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each tag, and each pair of tags in a row, is expected (forward-backward)."""
        n, length, tags = scores.shape
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        add = lambda x, axis: np.log(np.exp(x - x.max(axis=axis, keepdims=True)).sum(axis=axis)) + x.max(axis=axis)
        for j in range(1, length):
            step = add(ahead[:, j - 1, :, None] + links, 1) + scores[:, j]
            ahead[:, j] = np.where(real[:, j, None], step, ahead[:, j - 1])
        for j in range(length - 2, -1, -1):
            behind[:, j] = np.where(real[:, j + 1, None], add(links + (scores[:, j + 1] + behind[:, j + 1])[:, None, :], 2), 0)
        total = add(ahead[:, -1], 1)[:, None]
        one = np.exp(ahead + behind - total[..., None]) * real[..., None]
        two = np.zeros((tags, tags))
        for j in range(1, length):
            joint = ahead[:, j - 1, :, None] + links + (scores[:, j] + behind[:, j])[:, None, :] - total[..., None]
            two += (np.exp(joint) * real[:, j, None, None]).sum(axis=0)
        return one, two

    def settled(self, scores: np.ndarray) -> np.ndarray:
        """Words that are ordinary text in the best path, whatever their neighbours are.

        Making such a word ordinary text gains more than both its links can lose.
        """
        links = np.pad(self.links, (0, 1))  # the last row and column: no neighbour
        loss = (links[:, :1] - links[:, :-1]).min(axis=0) + (links[:1] - links[:-1]).min(axis=1)
        return (scores[..., :1] - scores[..., 1:] + loss[1:] > 0).all(axis=-1)

    def decode(self, scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, after: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The best tags (Viterbi) of many runs of words at once.

        Run ``i`` is ``scores[starts[i]:starts[i] + lengths[i]]``; ``after`` and ``before``
        tell whether ordinary text stands ahead of it and behind it.
        """
        tags = np.zeros(len(scores), np.int64)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths, after, before = starts[order], lengths[order], after[order], before[order]
        best = scores[starts] + after[:, None] * self.links[0]
        came = []
        for j in range(1, int(lengths.max(initial=0))):
            live = int(np.searchsorted(-lengths, -j, "left"))  # runs longer than j
            ways = best[:live, :, None] + self.links
            came.append(ways.argmax(axis=1))
            best[:live] = ways.max(axis=1) + scores[starts[:live] + j]
        best += before[:, None] * self.links[:, 0]
        last = best.argmax(axis=1)
        tags[starts + lengths - 1] = last
        for j in range(len(came), 0, -1):
            live = len(came[j - 1])
            last[:live] = came[j - 1][np.arange(live), last[:live]]
            tags[starts[:live] + j - 1] = last[:live]
        return tags


def _runs(words: Words, model: ShapeModel) -> Iterator[tuple[int, int, int, int]]:
    """``(text, kind, first word, last word)`` of everything the model marks."""
    telling = np.flatnonzero(_TELLING[words.data])
    at = np.unique(np.searchsorted(words.start, telling, "right") - 1)
    if not len(at):
        return
    raw = words.data.tobytes()
    shaped = [_shape(raw[words.start[i] : words.end[i]].decode()) for i in at]
    scores = np.stack([model.weights[list(s)].sum(axis=0) for s in shaped])
    open_ = ~model.settled(scores)
    at, scores = at[open_], scores[open_]
    if not len(at):
        return
    text = np.searchsorted(words.first, at, "right") - 1
    fresh = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(text) > 0)])
    starts = np.flatnonzero(fresh)
    lengths = np.diff(np.append(starts, len(at)))
    ends = starts + lengths - 1
    tags = model.decode(scores, starts, lengths, at[starts] > words.first[text[starts]], at[ends] + 1 < words.first[text[ends] + 1])
    edge = np.flatnonzero(np.concatenate([[True], (np.diff(tags) != 0) | fresh[1:], [True]]))
    for a, b in zip(edge[:-1], edge[1:]):
        if tags[a]:
            yield int(text[a]), int(tags[a]) - 1, int(at[a]), int(at[b - 1])


def _model_spans(texts: pa.Array, strings: list[str], model: ShapeModel) -> list[list[tuple[int, int, int]]]:
    """What the model marks in each text, without margins and only where the digits allow it."""
    words = split_words(texts)
    found: list[list[tuple[int, int, int]]] = [[] for _ in strings]
    for i, kind, a, b in _runs(words, model):
        base = words.bounds[i]
        start = len(words.data[base : words.start[a]].tobytes().decode())
        marked = words.data[words.start[a] : words.end[b]].tobytes().decode()
        core = marked.strip(_MARGINS)
        start += len(marked) - len(marked.lstrip(_MARGINS))
        valid = (lambda t: "@" in t[1:-1], lambda t: t.count(".") == 3 and not t.strip("0123456789.") and ".." not in t and _is_ip(t), _is_card, lambda t: 7 <= len(_digits(t)) <= 15)[kind]
        if core and valid(core):
            found[i].append((start, kind, start + len(core)))
    return found


SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``pattern_spans`` and ``model_spans`` of every text, one row per input row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and a null text
    counts as empty.  Spans count code points and exclude their end; they are sorted by
    start, then by the order of ``KINDS``.  ``model_spans`` holds only what overlaps no
    span of a pattern.
    """
    model = ShapeModel(LABELLED_LINES)
    lists = lambda spans: [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in row] for row in spans]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(batch["text"]):
                strings = texts.fill_null("").to_pylist()
                base = [pattern_spans(text) for text in strings]
                more = [
                    [x for x in sorted(own) if all(x[2] <= a or b <= x[0] for a, _, b in known)]
                    for own, known in zip(_model_spans(texts, strings, model), base)
                ]
                columns = [batch["doc_id"].slice(at, len(texts)), pa.array(lists(base), kind), pa.array(lists(more), kind)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "pattern_spans", "model_spans"])

    schema = StructType([docs.schema["doc_id"], StructField("pattern_spans", ArrayType(SPAN)), StructField("model_spans", ArrayType(SPAN))])
    return docs.select("doc_id", "text").mapInArrow(scan, schema)
