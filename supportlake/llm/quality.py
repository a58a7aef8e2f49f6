"""Text quality by a sparse ensemble of rules over text statistics.

Shallow trees, each fitted to what the trees before it left unexplained, propose
rules: every path is a conjunction of thresholds. A logistic regression with an
L1 penalty keeps the few that matter. The result is a Spark column expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from supportlake.llm.texts import free_name

#: Labelled rows that the rules are fitted on, at most, taken in the order of a hash of the id.
TRAINING_ROWS = 20_000
REJECT_BELOW = 0.3

#: (statistic, upper or not, threshold)
Condition = tuple[str, bool, float]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    # Counting spaces is several times faster than splitting the text for its size.
    words = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1
    return {
        "chars": F.length(text).cast("double"),
        "words": words.cast("double"),
        "chars_per_word": chars / words,
        "distinct_words": F.size(F.array_distinct(F.split(text, " "))) / words,
        "symbols": F.regexp_count(text, F.lit(r"[#$%&*|!<>{}\\^~=+]")) / chars,
        "capitals": F.regexp_count(text, F.lit(r"[A-Z][A-Z]")) * 2 / chars,
        "digits": F.regexp_count(text, F.lit(r"[0-9]")) / chars,
        "lines": F.regexp_count(text, F.lit(r"\n")) / chars,
    }


def _tree_paths(x: np.ndarray, target: np.ndarray, rows: np.ndarray, depth: int, least: int,
                path: tuple, paths: list, fitted: np.ndarray) -> None:
    """Grow a regression tree; collect every node's path and write the leaves' means into ``fitted``."""
    best = (0.0, None, None)
    if depth and len(rows) >= 2 * least:
        sums = target[rows].sum()
        for k in range(x.shape[1]):
            order = rows[np.argsort(x[rows, k], kind="stable")]
            values = x[order, k]
            left = np.cumsum(target[order])[:-1]
            n = np.arange(1, len(order))
            gain = left**2 / n + (sums - left)**2 / (len(order) - n) - sums**2 / len(order)
            gain[(values[1:] == values[:-1]) | (n < least) | (len(order) - n < least)] = 0
            at = int(np.argmax(gain)) if len(gain) else 0
            if len(gain) and gain[at] > best[0] + 1e-9:
                best = (gain[at], k, (values[at] + values[at + 1]) / 2)
    _, k, cut = best
    if k is None:
        fitted[rows] = target[rows].mean()
        return
    for above in (False, True):
        own = path + ((k, above, float(cut)),)
        paths.append(own)
        _tree_paths(x, target, rows[(x[rows, k] > cut) == above], depth - 1, least, own, paths, fitted)


def _lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights and intercept of an L1-penalised logistic regression, by accelerated proximal gradient."""
    x = np.column_stack((x, np.ones(len(x))))
    step = 4 * len(x) / max(np.linalg.norm(x.T @ x, 2), 1e-9)
    w = z = np.zeros(x.shape[1])
    t = 1.0
    for _ in range(steps):
        new = z - step * (x.T @ (1 / (1 + np.exp(-np.clip(x @ z, -30, 30))) - y)) / len(x)
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * penalty, 0)
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        w, z, t = new, new + (t - 1) / t_new * (new - w), t_new
    return w[:-1], float(w[-1])


@dataclass
class RuleEnsemble:
    """Weighted rules; their sum with the intercept is the log odds of good quality."""

    rules: list[tuple[tuple[Condition, ...], float]]
    intercept: float

    @classmethod
    def fit(cls, statistics: pd.DataFrame, good: np.ndarray, trees: int = 24, depth: int = 3,
            penalty: float = 1e-3) -> RuleEnsemble:
        """Without rows of both classes there is nothing to learn: no rules, and the share seen (or one half)."""
        x, y = statistics.to_numpy(float), np.asarray(good, float)
        share = min(max(y.mean() if len(y) else 0.5, 0.01), 0.99)
        if len(np.unique(y)) < 2:
            return cls([], float(np.log(share / (1 - share))))
        paths: list[tuple] = []
        score, rng = np.full(len(y), np.log(share / (1 - share))), np.random.default_rng(5)
        for _ in range(trees):
            rows = np.flatnonzero(rng.random(len(y)) < 0.7)
            if not len(rows):
                continue
            residual, fitted = y - 1 / (1 + np.exp(-score)), np.zeros(len(y))
            _tree_paths(x, residual, rows, depth, max(5, len(y) // 200), (), paths, fitted)
            score += fitted * 2
        paths = list(dict.fromkeys(paths))
        if not paths:
            return cls([], float(np.log(share / (1 - share))))
        met = np.column_stack([reduce(and_, [(x[:, k] > cut) == above for k, above, cut in path]) for path in paths])
        weights, intercept = _lasso_logistic(met.astype(float), y, penalty)
        names = list(statistics.columns)
        return cls([(tuple((names[k], above, cut) for k, above, cut in path), float(w))
                    for path, w in zip(paths, weights) if abs(w) > 1e-6], intercept)

    def column(self) -> Column:
        """Probability of good quality as an expression over the statistics' columns."""
        odds = F.lit(self.intercept)
        for conditions, weight in self.rules:
            met = reduce(and_, [F.col(name) > cut if above else F.col(name) <= cut for name, above, cut in conditions])
            odds = odds + F.when(met, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-odds))


def fit_quality(docs: DataFrame, labels: DataFrame, use: Column, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", most_rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Fit the rules on at most ``most_rows`` labelled documents among those that ``use`` admits.

    Rows without a label or id are left out; ``use`` is an expression over the id column.
    """
    chosen = (labels.where(use & F.col(label_col).isNotNull()).select(id_col, F.col(label_col).alias("_good"))
              .dropDuplicates([id_col]).orderBy(F.xxhash64(id_col), id_col).limit(most_rows))
    # At most ``most_rows`` ids and labels.
    sample = (docs.select(id_col, F.col(text_col).alias("_text")).join(F.broadcast(chosen), id_col)
              .select("_good", *[column.alias(name) for name, column in text_statistics(F.col("_text")).items()])
              .toPandas())
    return RuleEnsemble.fit(sample.drop(columns="_good"), sample["_good"].to_numpy())


def score_quality(docs: DataFrame, ensemble: RuleEnsemble, text_col: str = "text", out: str = "score") -> DataFrame:
    """Add the probability of good quality to every row; null texts score as empty ones."""
    statistics = F.struct(*[column.alias(name) for name, column in text_statistics(F.col(text_col)).items()])
    # A generated row keeps Spark from working out every statistic again for each rule that reads it.
    own = free_name([*docs.columns, out], "_stats")
    scored = docs.select("*", F.explode(F.array(statistics)).alias(own))
    renamed = RuleEnsemble([(tuple((f"{own}.{name}", above, cut) for name, above, cut in conditions), weight)
                            for conditions, weight in ensemble.rules], ensemble.intercept)
    return scored.withColumn(out, renamed.column()).drop(own)
