"""A text quality score from a few readable rules.

Small decision trees are grown on bootstrap samples of labelled documents.  Every
path in them is a rule, such as "many symbols and few words".  A logistic model with
a lasso penalty gives most rules no weight; the rest become one Spark expression.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmark.llm.quality_rules import MEASURES, measure, text_statistics

Rule = tuple[tuple[str, bool, float], ...]  # (feature, whether above, cutoff), all of which hold


def features() -> dict[str, Column]:
    """What the rules look at, from the columns of ``text_statistics``."""
    return {name: measure(name) for name in MEASURES} | {
        "words": F.col("n_words").cast("double"),
        "word_length": F.coalesce(F.try_divide(F.col("word_chars").cast("double"), F.col("n_words")), F.lit(0.0)),
    }


def _grow(x: np.ndarray, y: np.ndarray, rows: np.ndarray, depth: int, least: int, draw: np.random.Generator, path: tuple, rules: set) -> None:
    """Split ``rows`` where the labels separate best, and note every path."""
    if path:
        rules.add(path)
    if depth == 0 or len(rows) < 2 * least or y[rows].min() == y[rows].max():
        return
    best = (0.0, -1, 0.0)
    total, n = y[rows].sum(), len(rows)
    for j in draw.permutation(x.shape[1])[: max(2, x.shape[1] // 2)]:
        order = rows[np.argsort(x[rows, j], kind="stable")]
        value, ones = x[order, j], np.cumsum(y[order])[:-1]
        left = np.arange(1, n)
        gain = ones**2 / left + (total - ones) ** 2 / (n - left) - total**2 / n
        gain[(value[1:] == value[:-1]) | (left < least) | (n - left < least)] = 0
        k = int(gain.argmax())
        if gain[k] > best[0] + 1e-9:
            best = (float(gain[k]), int(j), float((value[k] + value[k + 1]) / 2))
    if best[1] >= 0:
        above = x[rows, best[1]] > best[2]
        for side in (False, True):
            _grow(x, y, rows[above == side], depth - 1, least, draw, (*path, (best[1], side, best[2])), rules)


def _lasso(rules: np.ndarray, y: np.ndarray, penalty: float, rounds: int) -> tuple[np.ndarray, float]:
    """Logistic weights with an L1 penalty, by accelerated proximal steps; the intercept goes free."""
    x = np.column_stack([rules, np.ones(len(y))])
    step = 4 * len(y) / np.linalg.norm(x, 2) ** 2
    now = ahead = np.zeros(x.shape[1])
    pace = 1.0
    for _ in range(rounds):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y) / len(y)
        new = ahead - step * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, now, pace = new + (pace - 1) / faster * (new - now), new, faster
    return now[:-1], float(now[-1])


def fit_rules(
    x: np.ndarray, y: np.ndarray, names: list[str], *, trees: int = 40, depth: int = 3, penalty: float = 0.002, rounds: int = 500, seed: int = 5
) -> tuple[list[tuple[Rule, float]], float]:
    """``[(rule, weight)]`` and the intercept, from feature rows ``x`` and 0/1 labels ``y``."""
    if len(y) == 0:
        return [], 0.0
    draw, paths = np.random.default_rng(seed), set()
    for _ in range(trees):
        _grow(x, y, draw.integers(0, len(y), min(len(y), 4000)), depth, max(3, min(len(y), 4000) // 200), draw, (), paths)
    paths = sorted(paths)
    held = np.ones((len(y), len(paths)))
    for k, path in enumerate(paths):
        for j, above, cut in path:
            held[:, k] *= (x[:, j] > cut) == above
    weights, intercept = _lasso(held, y.astype(float), penalty, rounds)
    return [(tuple((names[j], above, cut) for j, above, cut in path), float(w)) for path, w in zip(paths, weights) if w], intercept


def score(rules: list[tuple[Rule, float]], intercept: float) -> Column:
    """The rules as one expression over the columns of ``features``: the probability of a good text."""
    total = F.lit(intercept)
    for rule, weight in rules:
        holds = F.lit(True)
        for name, above, cut in rule:
            holds = holds & (F.col(name) > cut if above else F.col(name) <= cut)
        total = total + F.when(holds, weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, *, sample: int = 20_000, folds: int = 5, cutoff: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1: good).
    One of ``folds`` parts of all ids, by their CRC-32, is held out and never learned from.
    The rules are fitted on at most ``sample`` labelled documents, chosen by a hash of their
    id.  Scores depend on the text alone; a null text counts as empty.
    """
    fold = lambda: F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))
    learned = labels.where(F.col("quality").isNotNull() & (fold() != 0)).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    statistics = text_statistics("text").alias("s")
    names = list(features())
    known = docs.select("doc_id", "text").join(F.broadcast(learned), "doc_id").select("quality", statistics).select("quality", "s.*")
    rows = np.array(known.select("quality", *[c.alias(n) for n, c in features().items()]).orderBy("quality", *names).collect(), float).reshape(-1, len(names) + 1)
    rules, intercept = fit_rules(rows[:, 1:], rows[:, 0], names)
    held_out = F.coalesce(fold() == 0, F.lit(False)).alias("held_out")
    measured = docs.select("doc_id", held_out, statistics).select("doc_id", "held_out", "s.*")
    measured = measured.select("doc_id", "held_out", *[c.alias(n) for n, c in features().items()])
    scored = measured.select("doc_id", "held_out", score(rules, intercept).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))
