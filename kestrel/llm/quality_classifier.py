"""Quality scores learned from trusted good texts and unlabelled ones.

A small network minimises the non-negative unbiased risk of positive-unlabelled learning:
the loss on unlabelled texts stands for that on bad ones after the good texts' share of it,
known from the class prior, is taken off; what is left may not fall below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import in_fold, text_blocks
from kestrel.llm.quality_rules import text_counts
from kestrel.session import read_table

FEATURES = 9


def features(text: str | None) -> list[float]:
    """Length, shares of symbols, capitals and repeats, and variety of a text."""
    n, chars, symbols, dup_lines, repeats, lines, marks, upper, distinct = text_counts(text)
    words, letters = max(n, 1), max(chars, 1)
    return [
        np.log1p(n), min(chars / words, 40.0), (symbols / letters) ** 0.5, (marks / letters) ** 0.5, (upper / letters) ** 0.5,
        repeats / words, dup_lines / max(lines, 1), distinct / words, np.log1p(words / max(lines, 1)),
    ]


class Network:
    """One hidden layer over standardised features; its output is the log-odds of a good text."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: list[np.ndarray]):
        self.mean, self.scale, self.weights = mean, scale, weights

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(((x - self.mean) / self.scale) @ self.weights[0] + self.weights[1])

    def score(self, x: np.ndarray) -> np.ndarray:
        odds = self.hidden(x) @ self.weights[2] + self.weights[3]
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 12, steps: int = 500, rate: float = 0.02) -> Network:
    """Fit to rows of trusted texts and of unlabelled ones.

    ``prior`` is the share of good texts among the unlabelled. Without rows of either kind the score is the prior.
    """
    random = np.random.default_rng(7)
    mean, scale = (unlabelled.mean(0), unlabelled.std(0) + 1e-6) if len(unlabelled) else (np.zeros(FEATURES), np.ones(FEATURES))
    odds = np.log(prior / (1 - prior))
    weights = [random.normal(0, 0.4, (FEATURES, hidden)), np.zeros(hidden), np.zeros(hidden), np.array(odds)]
    net = Network(mean, scale, weights)
    if not len(good) or not len(unlabelled):
        return net
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    x = np.concatenate([good, unlabelled])
    z = (x - mean) / scale
    trusted = np.arange(len(x)) < len(good)
    share_good, share_all = trusted / len(good), ~trusted / len(unlabelled)
    for step in range(1, steps + 1):
        inner = net.hidden(x)
        odds = np.clip(inner @ weights[2] + weights[3], -30, 30)
        p = 1 / (1 + np.exp(-odds))
        # Logistic losses: -log p of a good text, -log(1 - p) of a bad one; their slopes are p - 1 and p.
        bad_risk = ((share_all - prior * share_good) * np.logaddexp(0, odds)).sum()
        bad_slope = (share_all - prior * share_good) * p
        slope = prior * share_good * (p - 1) + bad_slope if bad_risk >= 0 else -bad_slope
        back = np.outer(slope, weights[2]) * (1 - inner**2)
        slopes = [z.T @ back + 1e-4 * weights[0], back.sum(0), inner.T @ slope + 1e-4 * weights[2], np.array(slope.sum())]
        for k, (g, (m, v)) in enumerate(zip(slopes, moments)):
            m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
            moments[k] = m, v
            weights[k] = weights[k] - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def with_features(docs: DataFrame) -> DataFrame:
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = [features(t) for t in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measured, "doc_id bigint, x array<double>")


def sampled(rows: DataFrame, most_rows: int) -> DataFrame:
    """About ``most_rows`` of the rows, chosen by a hash of ``doc_id``; all if there are no more."""
    share = min(1.0, most_rows / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))


def feature_rows(docs: DataFrame) -> np.ndarray:
    rows = with_features(docs).orderBy("doc_id", "x").select("x").toPandas()
    return np.array(rows["x"].tolist(), float).reshape(-1, FEATURES)


def train(docs: DataFrame, labels: DataFrame, most_trusted: int = 20_000, most_unlabelled: int = 40_000) -> Network:
    """Fit a network to ``docs`` and the labels of some of them.

    The fit uses about ``most_trusted`` of the texts labelled good and about ``most_unlabelled`` of all texts, whose labels are not
    looked at. So trusted texts stay when the corpus outgrows its labels. The share of good ones among all labels estimates the prior.
    """
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    n_good, n_known = marks.agg(F.count_if(F.col("quality") == 1), F.count("quality")).first()
    trusted = sampled(marks.where("quality = 1").select("doc_id"), most_trusted)
    prior = (n_good + 1) / (n_known + 2)
    good, unlabelled = feature_rows(docs.join(trusted, "doc_id", "left_semi")), feature_rows(sampled(docs, most_unlabelled))
    return fit(good, unlabelled, min(max(prior, 0.02), 0.98))


def quality_scores(docs: DataFrame, net: Network) -> DataFrame:
    """``(doc_id, score)``: how likely each text is good, from 0 to 1. Null texts count as empty and have a score too."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            x = np.array([features(t) for t in block.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(net.score(x))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id bigint, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document in ``documents``; one fold in five is held out from ``labels``."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = in_fold(F.col("doc_id"), 5, 0)
    net = train(docs.where(~held_out), labels.where(~held_out))
    return quality_scores(docs, net).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
