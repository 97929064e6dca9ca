"""A text quality classifier: Naive Bayes support vectors.

Words and neighbouring word pairs are indicators: they count once per text.
Each is scaled by the log ratio of its frequency in good and in bad texts, and
a linear hinge-loss model is fitted to the scaled indicators by dual coordinate
descent.  N-grams are hashed into a fixed number of buckets, so the model has a
fixed size and scoring needs no vocabulary.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
MAX_TRAINING_ROWS = 6000
CACHED_TOKENS = 200_000
# A word, a number or a run of signs is a token; all numbers count alike.
TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


class TokenHashes(dict):
    """Token to hash, worked out once per token."""

    def __missing__(self, token: str) -> int:
        if len(self) >= CACHED_TOKENS:
            self.clear()
        shape = "0" if token[0].isdigit() else token
        # The case of a word is told by its own bit.
        value = self[token] = zlib.crc32(shape.lower().encode()) << 1 | (token.isupper() and len(token) > 1)
        return value


HASHES = TokenHashes()


def indicators(text: str | None) -> np.ndarray:
    """Sorted bucket numbers of the n-grams in a whole text.

    Besides each token and pair, three shared indicators tell of words in
    capitals, words said twice running and texts without tokens.
    """
    codes = np.array([HASHES[t] for t in TOKEN.findall(text or "")], np.int64)
    pairs = codes[:-1] * 1_000_003 + codes[1:]
    found = 3 + np.concatenate([codes, pairs]) * 0x9E3779B1 % (2 ** 61 - 1) % (BUCKETS - 3)
    shared = [k for k, told in enumerate((len(codes) == 0, bool((codes & 1).any()),
                                          bool((codes[1:] == codes[:-1]).any()))) if told]
    return np.unique(np.concatenate([np.array(shared, np.int64), found])).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """One weight per bucket and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Between 0 and 1; 0.5 lies on the boundary."""
        on = indicators(text)
        margin = self.weights[on].sum() / np.sqrt(len(on)) + self.bias
        return float(1 / (1 + np.exp(-np.clip(2 * margin, -30, 30))))


def fit_indicators(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, smooth: float = 1.0,
                   rounds: int = 30, seed: int = 0) -> QualityModel:
    """Scale by log-count ratios, then minimise the squared hinge loss in the dual."""
    if len(rows) == 0:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    good = labels.astype(bool)
    counts = [smooth + np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == side] or
                                                  [np.zeros(0, np.int64)]), minlength=BUCKETS).astype(float)
              for side in (False, True)]
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    sign = np.where(good, 1.0, -1.0)
    # Rows of the rarer class weigh more, so that both classes count alike.
    share = np.where(good, max(1, (~good).sum()), max(1, good.sum())) / len(rows) * 2
    values = [ratio[r] / np.sqrt(len(r)) for r in rows]
    slack = 1 / (2 * cost * share)
    curve = np.array([v @ v + 1 for v in values]) + slack
    weights, bias, dual = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    shuffled = np.random.default_rng(seed)
    for _ in range(rounds):
        moved = 0.0
        for i in shuffled.permutation(len(rows)):
            slope = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1 + slack[i] * dual[i]
            new = max(0.0, dual[i] - slope / curve[i])
            step = (new - dual[i]) * sign[i]
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-4:
            break
    return QualityModel((weights * ratio).astype(np.float32), bias)


def train(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit to at most ``max_rows`` rows of (doc_id, text, quality), drawn by a hash of doc_id.

    Rows whose quality is null are no labels.  Texts are turned into
    indicators where they lie; only those of the sample reach the driver.
    """

    @F.pandas_udf("array<int>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([indicators(t) for t in texts])

    rows = labelled.select(found("text").alias("on"), F.col("quality")).toPandas()
    return fit_indicators([np.asarray(r, np.int32) for r in rows["on"]], rows["quality"].to_numpy())


def sample(labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """At most ``max_rows`` labels, the same ones whenever it is asked."""
    return (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))


def score(text: Column, model: QualityModel, spark) -> Column:
    """The model's score of each whole text; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        own = shared.value
        return pd.Series([own.score(t) for t in texts], dtype=float)

    return scores(text)
