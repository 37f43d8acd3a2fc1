"""Document quality by Bradley-Terry ranking.

A document's strength is a weighted sum of measures of its text. The weights are
those that make good documents win against bad ones: logistic loss on the
difference of the measures, over pairs of one good and one bad document. A
quantile of the strengths becomes the threshold.
"""

from __future__ import annotations

from collections.abc import Iterable
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most labelled documents that the model is fitted on, and pairs drawn from them.
MAX_LABELLED = 10_000
PAIRS = 100_000
# Score of a document whose strength is the threshold.
THRESHOLD = 0.7
MEASURES = 12
SIGNS = np.frombuffer(b"#$%&*+/<=>@[\\]^_{|}~", np.uint8)


class Ranking(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cutoff: float


def measures(text: str | None) -> list[float]:
    """Measures of a text's form; none depends on its language or origin. Empty and null texts give zeros."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * MEASURES
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    letters = counts[65:91].sum() + counts[97:123].sum() + counts[192:].sum() + 1
    n, lines = len(words), [line for line in data.split(b"\n") if line.strip()]
    return [
        np.log1p(n),
        len(set(words)) / n,
        np.log(n) * len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        counts[65:91].sum() / letters,
        counts[SIGNS].sum() / n,
        counts[33] / n,
        counts[48:58].sum() / n,
        (counts[44] + counts[46]) / n,
        letters / n,
        np.log1p(n / len(lines)),
    ]


def measure_all(texts: Iterable[str | None]) -> np.ndarray:
    """One row of measures for each text."""
    return np.array([measures(text) for text in texts], float).reshape(-1, MEASURES)


def fit(values: np.ndarray, good: np.ndarray, seed: int = 7) -> Ranking:
    """Weights by Newton's method on preference pairs; the cutoff is the quantile of strengths that leaves out as many as are bad."""
    winners, losers = np.flatnonzero(good), np.flatnonzero(~good)
    weights = np.zeros(MEASURES)
    if not len(winners) or not len(losers):
        return Ranking(weights, weights + 1, weights, np.inf if len(losers) else -np.inf)
    centre, scale = values.mean(axis=0), values.std(axis=0) + 1e-6
    values = (values - centre) / scale
    random = np.random.default_rng(seed)
    gaps = values[random.choice(winners, PAIRS)] - values[random.choice(losers, PAIRS)]
    for _ in range(15):
        lost = 1 / (1 + np.exp(np.clip(gaps @ weights, -30, 30)))
        slope = gaps.T @ lost / PAIRS - 1e-3 * weights
        curve = (gaps * (lost * (1 - lost))[:, None]).T @ gaps / PAIRS + 1e-3 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    between = (len(losers) - 0.5) / (len(values) - 1)
    return Ranking(centre, scale, weights, float(np.quantile(values @ weights, between)))


def scores(texts: Iterable[str | None], model: Ranking) -> np.ndarray:
    """Scores from 0 to 1; ``THRESHOLD`` at the cutoff."""
    over = (measure_all(texts) - model.centre) / model.scale @ model.weights - model.cutoff
    return 1 / (1 + np.exp(-np.clip(over + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> DataFrame:
    """(text, good) of at most about ``max_rows`` labelled documents, chosen by a hash of their ids. Null labels don't count."""
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "good")


def fit_ranking(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> Ranking:
    """The model fitted on a bounded sample of ``labels`` (doc_id, quality 0 or 1).

    Texts are measured where they are; only the measures reach the driver.
    Without bad documents all are kept, without good ones none.
    """

    def measured(batches):
        for batch in batches:
            yield pd.DataFrame({"values": list(measure_all(batch["text"])), "good": batch["good"]})

    sample = labelled_sample(docs, labels, max_rows).mapInPandas(measured, "values array<double>, good boolean").collect()
    return fit(np.array([r["values"] for r in sample]), np.array([r["good"] for r in sample], bool))


def score_column(model: Ranking, text: Column) -> Column:
    """Score of a text, from 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(scores(texts.tolist(), model))

    return score(text)


def score_quality(docs: DataFrame, model: Ranking, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score, predicted) of every document from its text alone; ``predicted`` is 1 from ``THRESHOLD`` on.

    Null and empty texts are scored like any other; other columns are ignored.
    """
    scored = docs.select(F.col(id_col).alias("doc_id"), score_column(model, F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(docs: DataFrame, model: Ranking, text_col: str = "text") -> DataFrame:
    """The documents whose score reaches ``THRESHOLD``; all columns as they were."""
    return docs.where(score_column(model, F.col(text_col)) >= THRESHOLD)
