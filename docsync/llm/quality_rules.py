"""Quality filtering by weak supervision.

Each rule looks at one property of a text and votes good, bad or abstains.  No
rule decides alone: expectation-maximisation estimates from the votes how often
each rule votes either way on good and on bad texts, and Bayes' rule turns a
document's votes into the probability that it is good.  How far a rule can be
trusted is bounded, so several good votes outweigh one bad vote, and two bad
votes of rules that rarely meet still count.

The estimate is made from all texts that pass the plain limits on length and
repetition.  Those that don't are rejected anyway, and their rules fire together
for a reason that the votes on the other texts say nothing about.

Votes depend on a document alone and there are at most 3 ** rules patterns of
them, so the model is fitted exactly from one count per pattern.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.session import cut_lineage

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Least and highest share of good votes that any rule is taken to give to bad and to good texts.
TRUST = (0.4, 0.8), (0.9, 0.99)
# Common function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(w.encode() for w in """
the of and to in a is that for it was on are as with be by at this or an from which not but
der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus
le la les et des en un une du que est pour qui dans par sur au avec ne se pas plus ce il
el los las y por con no para su al lo como más o pero sus del se una""".split())
# Letters that none of these languages uses; a text full of them is in another one.
OTHER_LETTERS = re.compile("[^\x00-\xbfäöüßàâæçéèêëîïôœùûÿáíóúñÄÖÜÀÂÆÇÉÈÊËÎÏÔŒÙÛŸÁÍÓÚÑ\u2000-\u20cf]")

FEATURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_function_words long, n_upper_words long, n_same_neighbours long, n_other_letters long")


def text_features(text: str) -> tuple[int, ...]:
    """The columns of ``FEATURES`` for one whole text.

    Words are runs of anything but ASCII white space.  ``n_repeat_words``
    counts the words inside three-word windows that occur more than once.
    """
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    repeated = same = 0
    if len(words) > 1:
        ids: dict[bytes, int] = {}
        codes = np.array([ids.setdefault(w, len(ids)) for w in words], np.int64)
        same = int((codes[1:] == codes[:-1]).sum())
        if len(words) > 3:
            pairs = np.unique(codes[:-1] * len(ids) + codes[1:], return_inverse=True)[1]
            _, window, times = np.unique(pairs[:-1] * len(ids) + codes[2:], return_inverse=True,
                                         return_counts=True)
            inside = np.zeros(len(words), bool)
            again = times[window] > 1
            for shift in range(3):
                inside[shift:shift + len(again)] |= again
            repeated = int(inside.sum())
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated,
            sum(1 for w in words if w.lower() in FUNCTION_WORDS),
            sum(1 for w in words if w.isupper() and len(w) > 1), same,
            0 if text.isascii() else len(OTHER_LETTERS.findall(text)))


def features(text: Column) -> Column:
    """``text_features`` as a struct; null counts as empty."""

    @F.pandas_udf(FEATURES)
    def measured(texts: pd.Series) -> pd.DataFrame:
        names = [f.split()[0] for f in FEATURES.split(", ")]
        return pd.DataFrame([text_features(t or "") for t in texts], columns=names, dtype="int64")

    return measured(text)


@dataclass(frozen=True)
class Rule:
    """Votes bad (0) where ``share`` is at or over ``bad``, good (1) at or under ``good``."""

    name: str
    share: str
    good: float
    bad: float

    def vote(self) -> Column:
        """1 good, 0 bad, null to abstain; a text without words gets no votes."""
        share = F.expr(f"CASE WHEN n_words > 0 THEN ({self.share}) END")
        low, high = (0, 1) if self.good > self.bad else (1, 0)
        edges = sorted((self.good, self.bad))
        return F.when(share <= edges[0], low).when(share >= edges[1], high)


RULES = (
    Rule("symbols", "n_symbols / n_words", 0.02, 0.1),
    Rule("repeated_words", "n_repeat_words / n_words", 0.1, 0.3),
    Rule("same_neighbours", "n_same_neighbours / n_words", 0.02, 0.1),
    Rule("function_words", "CASE WHEN 100 * n_other_letters <= word_chars THEN n_function_words / n_words END",
         0.12, 0.04),
    Rule("upper_case", "n_upper_words / n_words", 0.1, 0.4),
    Rule("word_length_high", "word_chars / n_words", 8.0, 12.0),
    Rule("word_length_low", "word_chars / n_words", 3.5, 2.5),
    Rule("repeated_lines", "n_dup_lines / n_words", 0.005, 0.03),
)


def fit_votes(votes: np.ndarray, counts: np.ndarray, prior: float = 0.8, rounds: int = 200) -> tuple[
        float, np.ndarray]:
    """Estimate (share of good texts, P(vote good | bad text, good text) per rule).

    ``votes`` has a row per pattern with 1, 0 or -1 for an abstention.  The
    start, in the middle of ``TRUST``, also fixes which class is called good.
    """
    rates = np.tile([[sum(limits) / 2] for limits in TRUST], votes.shape[1])
    for _ in range(rounds):
        good = posterior(votes, prior, rates)
        new = []
        for weight, limits in zip(((1 - good) * counts, good * counts), TRUST):
            yes = weight @ (votes == 1)
            no = weight @ (votes == 0)
            new.append(np.clip((yes + 1) / (yes + no + 2), *limits))
        new_prior = float(np.clip((good @ counts + 1) / (counts.sum() + 2), 0.02, 0.98))
        done = np.abs(np.array(new) - rates).max() < 1e-9 and abs(new_prior - prior) < 1e-9
        rates, prior = np.array(new), new_prior
        if done:
            break
    return prior, rates


def posterior(votes: np.ndarray, prior: float, rates: np.ndarray) -> np.ndarray:
    """Probability that a text with each vote pattern is good."""
    odds = np.log(prior / (1 - prior)) + (votes == 1) @ np.log(rates[1] / rates[0]) + (
        votes == 0) @ np.log((1 - rates[1]) / (1 - rates[0]))
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """Features, ``base_failed``, ``quality`` and ``kept`` for every document.

    ``base_failed`` marks texts that are too short or mostly repetition; they
    are rejected whatever the votes.  A null text is an empty one.
    """
    spark = docs.sparkSession
    pattern = F.concat_ws("", *[F.coalesce(rule.vote().cast("string"), F.lit("-")) for rule in rules])
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = cut_lineage(docs.select("doc_id", features(F.col("text")).alias("f")).select("doc_id", "f.*")
                       .withColumn("votes", pattern).withColumn("base_failed", failed))
    # At most 3 ** rules rows.
    patterns = rows.groupBy("votes").agg(F.count_if(~F.col("base_failed")).alias("count")).toPandas()
    votes = np.array([[{"1": 1, "0": 0, "-": -1}[v] for v in p] for p in patterns["votes"]],
                     int).reshape(-1, len(rules))
    prior, rates = fit_votes(votes, patterns["count"].to_numpy(float))
    table = spark.createDataFrame(
        [(p, float(q)) for p, q in zip(patterns["votes"], posterior(votes, prior, rates))],
        "votes string, quality double")
    return (rows.join(F.broadcast(table), "votes")
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows whose document is kept; rows without a doc_id are judged as one document.

    Repeated rows of a doc_id are kept if any of them is.
    """
    kept = judge(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return (docs.select("doc_id", F.struct("*").alias("doc"))
            .join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi").select("doc.*"))
