"""Quality classifier: a generalised additive model with pairwise interactions.

Each measurement of a text is cut into bins.  Boosting visits the features in
turn; every visit fits a shallow tree to the current residuals, which for one
binned feature is a small correction per range of bins, and adds it to that
feature's lookup table.  The strongest pairs of features then get tables of
their own.  A score is the sum of looked-up entries, so it is one indexing step
per table for a whole block of texts.

The model is fitted on a bounded sample of labelled rows (``sample_rows``), the
rows whose id hashes lowest, and then scores every text.  Null and empty texts
measure as zero and are scored like all others.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hapstats.llm.text_stats import FIELDS, measure

SAMPLE_ROWS = 20_000
FEATURES = ("log_words", "word_length", "symbols_per_word", "repeated_words", "repeated_lines", "words_per_line",
            "upper_share", "digit_share", "punctuation_share", "distinct_share")


def features(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text."""
    m = dict(zip(FIELDS, measure(texts).T.astype(np.float64)))
    words, chars, lines = (np.maximum(m[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack([
        np.log1p(m["n_words"]), m["word_chars"] / words, m["n_symbols"] / words, m["n_repeat_words"] / words,
        m["n_dup_lines"] / lines, m["n_words"] / lines, m["n_upper"] / chars, m["n_digits"] / chars,
        m["n_punctuation"] / chars, m["n_distinct_words"] / np.sqrt(words),
    ], axis=1)


@dataclass
class AdditiveModel:
    """Lookup tables per feature and per pair of features; scores are their sums."""

    edges: list[np.ndarray]
    intercept: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]
    pair_bins: int

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def coarse(self, bins: np.ndarray, i: int) -> np.ndarray:
        return bins[:, i] * self.pair_bins // (len(self.edges[i]) + 1)

    def margin(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.intercept)
        for i, table in enumerate(self.single):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[self.coarse(bins, i), self.coarse(bins, j)]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(self.bins(x)), -30, 30)))


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, smallest: float) -> np.ndarray:
    """Newton step per bin of a tree with a few leaves over ordered bins."""
    g, h = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))

    def gain(a, b):
        return (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1)

    cuts = [0, len(gradient)]
    while len(cuts) <= leaves:
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            at = np.arange(a + 1, b)
            at = at[(h[at] - h[a] >= smallest) & (h[b] - h[at] >= smallest)]
            if len(at):
                gains = gain(a, at) + gain(at, b) - gain(a, b)
                k = int(np.argmax(gains))
                best = max(best, (float(gains[k]), int(at[k])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    step = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        step[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1)
    return step


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, max_bins: int = 64,
        pairs: int = 5, pair_bins: int = 8, leaves: int = 3) -> AdditiveModel:
    """Fit feature tables by cyclic boosting, then tables of the strongest pairs on what remains."""
    edges = [np.unique(np.quantile(x[:, i], np.linspace(0, 1, max_bins + 1)[1:-1])) if len(x) else np.zeros(0)
             for i in range(x.shape[1])]
    prior = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, float(np.log(prior / (1 - prior))), [np.zeros(len(e) + 1) for e in edges], {}, pair_bins)
    if len(np.unique(y)) < 2:
        return model
    bins = model.bins(x)
    margin = model.margin(bins)

    def residuals():
        p = 1 / (1 + np.exp(-margin))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.single):
            g, h = residuals()
            step = rate * _tree(np.bincount(bins[:, i], g, len(table)), np.bincount(bins[:, i], h, len(table)), leaves, 1.0)
            table += step
            margin += step[bins[:, i]]

    cells = {(i, j): model.coarse(bins, i) * pair_bins + model.coarse(bins, j) for i, j in combinations(range(x.shape[1]), 2)}
    g, h = residuals()
    strength = {k: float(np.sum(np.bincount(c, g, pair_bins**2) ** 2 / (np.bincount(c, h, pair_bins**2) + 1)))
                for k, c in cells.items()}
    for k in sorted(strength, key=strength.get, reverse=True)[:pairs]:
        model.pairs[k] = np.zeros((pair_bins, pair_bins))
    for _ in range(rounds // 3):
        for k, table in model.pairs.items():
            g, h = residuals()
            step = rate * np.bincount(cells[k], g, pair_bins**2) / (np.bincount(cells[k], h, pair_bins**2) + 1)
            table += step.reshape(table.shape)
            margin += step[cells[k]]
    return model


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on at most ``sample_rows`` labelled documents, chosen by the hash of their id.

    ``labels`` has doc_id and label (0 or 1); rows without either are ignored.
    """
    chosen = (labels.select("doc_id", F.col("label").cast("double").alias("label")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows))

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(list(features(texts)), pa.list_(pa.float64()))

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "label", measured("text").alias("x")).toPandas().sort_values(["doc_id", "label"]))
    x = np.array(rows["x"].tolist(), np.float64).reshape(len(rows), len(FEATURES))
    return fit(x, rows["label"].to_numpy(np.float64))


def quality_scores(docs: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """Every document with all its columns in ``row``, and its ``score`` from 0 to 1."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(features(texts)))

    return docs.select(F.struct("*").alias("row"), score.asNondeterministic()(F.col(text)).alias("score"))
