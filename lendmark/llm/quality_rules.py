"""Quality rules whose cutoffs come with a guarantee on wrongly rejected documents.

``text_statistics`` measures each text.  ``learn_cutoffs`` turns a labelled holdout into one
cutoff per stratum and measure.  A third of the holdout proposes the cutoffs, and the rest
proves them: measures are added one by one, the least harmful first, for as long as an exact
binomial test shows, at the stated confidence, that all of them together reject at most
``risk`` of the good documents.  Testing in an order fixed beforehand needs no correction
within a stratum; the strata share the error probability (Bonferroni).
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lendmark.llm.staging import stored
from lendmark.llm.textscan import blocks, split_words, window_hashes, word_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_digits", "n_marks")
WINDOW = 5
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?"

# Measures, each larger for worse texts, and the count that bounds them.
MEASURES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "marks": ("n_marks", "word_chars"),
}
STEPS = 200  # cutoffs tried per measure, evenly spaced from 1 down to 0

_KIND = np.zeros((4, 256), dtype=bool)
_KIND[0, list(SYMBOLS)] = True
_KIND[1, 65:91] = True
_KIND[2, 48:58] = True
_KIND[3, list(MARKS)] = True


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_statistics(texts: pa.Array) -> pa.Array:
    """Counts over each whole text; a null counts as empty.

    ``n_words`` and ``word_chars``: words and the characters in them.
    ``n_lines``: lines with a word; ``n_dup_lines``: those equal to an earlier line.
    ``n_repeat_words``: words covered by five-word windows that occur twice or more.
    """
    parts = [_block_statistics(block) for _, block in blocks(texts)]
    columns = np.concatenate(parts, axis=1) if parts else np.zeros((len(COUNTS), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(COUNTS))


# Otherwise Spark may measure a text again for each filter on the counts.
text_statistics = text_statistics.asNondeterministic()


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _block_statistics(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    grams, at = window_hashes(word_hashes(words), words.first, WINDOW)
    text_of = np.searchsorted(words.first, at, "right").astype(np.uint64)
    _, which, times = np.unique(grams + text_of * np.uint64(0x9E3779B97F4A7C15), return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    cover = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW, -1)

    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.start] = 1
    inside[words.end] -= 1
    in_word = np.cumsum(inside[:-1], dtype=np.int8) > 0
    letters = in_word & ((words.data & 0xC0) != 0x80)
    symbols, capitals, digits, marks = (_per_text(kind[words.data], words.bounds) for kind in _KIND)
    lines = [[x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")] for text in texts.fill_null("").to_pylist()]
    n_lines = np.array([len(x) for x in lines], np.int64)
    return np.stack([
        np.diff(words.first), _per_text(letters, words.bounds), symbols, n_lines, n_lines - [len(set(x)) for x in lines],
        _per_text(np.cumsum(cover[:-1]) > 0, words.first), capitals, digits, marks,
    ])


def measure(name: str) -> Column:
    """A measure as a share between 0 and 1; 0 for texts without words."""
    part, whole = MEASURES[name]
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(at most k of n), each with probability p."""
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in logs))


def learn_cutoffs(holdout: DataFrame, *, risk: float = 0.05, confidence: float = 0.95) -> DataFrame:
    """``(stratum, <measure>...)``: a document is rejected where a measure exceeds its cutoff.

    ``holdout`` has a ``stratum`` (a small set of groups, such as languages), the
    statistics and ``good`` (boolean; null rows are ignored).  At most ``risk`` of a stratum's
    good documents exceed any of its cutoffs.  A measure that is not proven safe gets no
    cutoff (null) and rejects nothing, as do all measures of a stratum with too few good documents.
    """
    spark = holdout.sparkSession
    # Equal documents fall into the same part, so that copies prove nothing about each other.
    proposes = (F.pmod(F.xxhash64(*COUNTS), F.lit(3)) == 0).alias("proposes")
    holdout = stored(holdout.where("good is not null").select("stratum", "good", proposes, *COUNTS), "holdout")
    level = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.ceil(measure(m) * STEPS).alias("level")) for m in MEASURES])).alias("x")
    counted = holdout.where("proposes").select("stratum", "good", level).groupBy("stratum", "good", "x.measure", "x.level").count()
    levels = defaultdict(lambda: np.zeros((2, STEPS + 2), np.int64))
    for row in counted.collect():
        levels[row["stratum"], row["measure"]][int(row["good"]), min(row["level"], STEPS + 1)] += row["count"]
    proposed = defaultdict(list)
    for (stratum, name), found in sorted(levels.items(), key=lambda x: x[0][1]):
        if best := _proposal(found, risk / 2):
            proposed[stratum].append((*best, name))
    ranked = {stratum: {name: (rank, cutoff) for rank, (_, _, cutoff, name) in enumerate(sorted(found))} for stratum, found in proposed.items()}

    kind = holdout.schema["stratum"].dataType.simpleString()
    nothing = (None, None)
    rows = [(stratum, *[x for m in MEASURES for x in found.get(m, nothing)]) for stratum, found in ranked.items()]
    limits = spark.createDataFrame(rows, f"_stratum {kind}, " + ", ".join(f"_rank_{m} int, _{m} double" for m in MEASURES))
    good = holdout.where("good and not proposes").join(F.broadcast(limits), F.col("stratum").eqNullSafe(F.col("_stratum")))
    first = F.least(*[F.when(measure(m) > F.col(f"_{m}"), F.col(f"_rank_{m}")).otherwise(len(MEASURES)) for m in MEASURES])
    rejected = defaultdict(lambda: np.zeros(len(MEASURES) + 1, np.int64))
    for row in good.groupBy("stratum", first.alias("first")).count().collect():
        rejected[row["stratum"]][row["first"]] = row["count"]
    proven = {stratum: _proven(rejected[stratum], risk, (1 - confidence) / len(ranked)) for stratum in ranked}
    rows = [(stratum, *[found[m][1] if m in found and found[m][0] < proven[stratum] else None for m in MEASURES]) for stratum, found in ranked.items()]
    return spark.createDataFrame(rows, f"stratum {kind}, " + ", ".join(f"{m} double" for m in MEASURES))


def _proposal(levels: np.ndarray, share: float) -> tuple[float, int, float] | None:
    """``(share of good documents lost, -(bad - good lost), cutoff)`` of the cutoff that separates best.

    ``levels[good, i]`` documents measure more than (i - 1) / STEPS and at most i / STEPS.
    The cutoff loses at most ``share`` of the good ones.  Of cutoffs that reject the same
    documents it is a lenient one, a quarter of the way down, as other bad ones may measure less.
    """
    above = levels[:, ::-1].cumsum(axis=1)[:, ::-1]
    bad, good = above[0, 1:], above[1, 1:]
    allowed = good <= share * above[1, 0]
    gain = np.where(allowed, bad - good, 0)
    if gain.max() <= 0 or above[1, 0] == 0:
        return None
    top = len(gain) - 1 - int(gain[::-1].argmax())
    same = np.flatnonzero((bad == bad[top]) & (good == good[top]))
    return float(good[top] / above[1, 0]), -int(gain[top]), int(top - (top - same[0]) // 4) / STEPS


def _proven(rejected: np.ndarray, risk: float, error: float) -> int:
    """How many measures, in their order, are safe together; ``rejected[i]`` good documents exceed the i-th and none before."""
    n_good, lost = int(rejected.sum()), rejected.cumsum()
    for i in range(len(MEASURES)):
        if n_good == 0 or lost[i] > risk * n_good or binomial_tail(int(lost[i]), n_good, risk) > error:
            return i
    return len(MEASURES)


def verdicts(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``kept``: whether no measure exceeds its stratum's cutoff."""
    limits = F.broadcast(cutoffs.select(F.col("stratum").alias("_stratum"), *[F.col(m).alias(f"_{m}") for m in MEASURES]))
    exceeds = F.lit(False)
    for m in MEASURES:
        exceeds = exceeds | F.coalesce(measure(m) > F.col(f"_{m}"), F.lit(False))
    joined = measured.join(limits, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    return joined.withColumn("kept", ~exceeds).drop("_stratum", *[f"_{m}" for m in MEASURES])


def base_failed() -> Column:
    """Too short, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def judge_documents(docs: DataFrame, labels: DataFrame, **limits: float) -> DataFrame:
    """Statistics, ``base_failed`` and ``kept`` for every document.

    ``docs`` needs ``doc_id``, ``text`` and ``lang`` (the stratum); ``labels`` has
    ``doc_id`` and ``quality`` (1: good).  Cutoffs are learned from the labelled
    documents that pass the base rules.  One row per input row.
    """
    measured = docs.select("doc_id", F.col("lang").alias("stratum"), text_statistics("text").alias("s")).select("doc_id", "stratum", "s.*")
    measured = stored(measured.withColumn("base_failed", base_failed()), "measured")
    cutoffs = document_cutoffs(measured, labels, **limits)
    judged = verdicts(measured, cutoffs)
    return judged.withColumn("kept", F.col("kept") & ~F.col("base_failed")).drop("stratum")


def document_cutoffs(measured: DataFrame, labels: DataFrame, **limits: float) -> DataFrame:
    good = labels.select("doc_id", (F.col("quality") == 1).alias("good"))
    return learn_cutoffs(measured.where("not base_failed").join(good, "doc_id"), **limits)


def keep_good_documents(docs: DataFrame, labels: DataFrame, **limits: float) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they are.

    Texts are measured twice, once to learn the cutoffs and once to apply them,
    which moves no text between machines.
    """
    measured = docs.select("doc_id", F.col("lang").alias("stratum"), text_statistics("text").alias("s")).select("doc_id", "stratum", "s.*")
    # Only labelled documents matter here, and only their counts are shuffled.
    cutoffs = document_cutoffs(measured.withColumn("base_failed", base_failed()), labels, **limits)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    again = docs.select(row, F.col("lang").alias("stratum"), text_statistics("text").alias("s")).select("row", "stratum", "s.*")
    return verdicts(again, cutoffs).where(F.col("kept") & ~base_failed()).select("row.*")
