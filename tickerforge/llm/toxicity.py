"""Toxicity scores learned by weak supervision.

Three steps fit the scorer on a bounded sample of labelled rows:

1. Voters. Words, and word beginnings of four and five bytes, that occur mostly
   in toxic rows form lexicons and patterns. They are dealt out over many
   voters, each of which votes for "toxic" where one of its entries occurs.
2. Label model. A generative model explains the votes alone: each class has its
   own vote rates (the voters' accuracies), and voters may be correlated within a
   class. Expectation maximization fits it and yields, for every row, the
   probability that it is toxic, counting agreeing but dependent voters once.
3. Classifier. A linear model over the presence of words and word beginnings is
   trained on those probabilities. It is what scores whole texts.

Scoring looks up each word of a text once, in an array of fixed size. A text
without words, or null, gets the score of the bias alone. Repeated rows are each
scored. Only the text is read for a score, so other columns may have any names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.llm import tables
from tickerforge.llm.words import PLAIN_LOWER, Chunk, chunks, mix

BUCKETS = 1 << 20
BEGINNINGS = (4, 5)
VOTERS_PER_KIND = 12
# Labelled rows that training reads at most, taken in the order of their ids' hashes.
TRAINING_ROWS = 6000


def features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of each word and of its beginnings; a bucket's remainder by 3 tells which of the kinds it is."""
    third = BUCKETS // 3
    place = lambda key, kind: (key % np.uint64(third)).astype(np.int64) * 3 + kind
    rows, buckets = [chunk.row], [place(chunk.key, 0)]
    for kind, n in enumerate(BEGINNINGS, 1):
        long = np.flatnonzero(chunk.end - chunk.begin > n)
        h = np.zeros(len(long), np.uint64)
        for i in range(n):
            h = (h + PLAIN_LOWER.code[chunk.data[chunk.begin[long] + i]]) * np.uint64(0x9E3779B97F4A7C15)
        rows.append(chunk.row[long])
        buckets.append(place(mix(h), kind))
    return np.concatenate(rows), np.concatenate(buckets)


def present(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, bucket) pairs of a string column."""
    found = [np.zeros(0, np.int64)]
    for chunk in chunks(texts, PLAIN_LOWER):
        row, bucket = features(chunk)
        found.append(np.unique((row + chunk.start) * BUCKETS + bucket))
    pairs = np.concatenate(found)
    return pairs // BUCKETS, pairs % BUCKETS


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per hash bucket and a bias: the log odds that a text is toxic."""

    weight: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        z = np.full(len(texts), self.bias)
        for chunk in chunks(texts, PLAIN_LOWER):
            row, bucket = features(chunk)
            telling = np.flatnonzero(self.weight[bucket])
            pairs = np.unique(row[telling] * BUCKETS + bucket[telling])
            z[chunk.start: chunk.start + chunk.rows] += np.bincount(pairs // BUCKETS, self.weight[pairs % BUCKETS], chunk.rows)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def votes(row: np.ndarray, bucket: np.ndarray, labels: np.ndarray, least: int = 4, purity: float = 0.6) -> np.ndarray:
    """One column per voter, 1.0 where one of its lexicon's entries occurs in the row."""
    toxic = np.bincount(bucket[labels[row] == 1], minlength=BUCKETS)
    seen = np.bincount(bucket, minlength=BUCKETS)
    entry = (toxic >= least) & (toxic >= purity * seen)
    hit = np.flatnonzero(entry[bucket])
    kinds = 1 + len(BEGINNINGS)
    voter = (mix(bucket[hit].astype(np.uint64)) % np.uint64(VOTERS_PER_KIND)).astype(np.int64) * kinds + bucket[hit] % kinds
    out = np.zeros((len(labels), VOTERS_PER_KIND * kinds))
    out[row[hit], voter] = 1
    return out


def label_model(votes: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability of "toxic" per row from the votes alone, by expectation maximization.

    A voter's rate in each class says how far its vote, or its silence, speaks
    for "toxic". What voters say in common once the class is known is counted
    once: a voter's evidence is divided by one plus its correlations with the
    others within the classes. Rates, correlations and the rows' probabilities
    are re-estimated in turn, starting from whether anyone votes at all.
    """
    p = np.where(votes.any(1), 0.9, 0.02)
    for _ in range(rounds):
        share = np.clip(p.mean(), 1e-4, 1 - 1e-4)
        rate1 = (p @ votes + 0.5) / (p.sum() + 1)
        rate0 = ((1 - p) @ votes + 0.5) / ((1 - p).sum() + 1)
        apart = votes - np.outer(p, rate1) - np.outer(1 - p, rate0)
        covariance = apart.T @ apart / len(votes) + 1e-9 * np.eye(votes.shape[1])
        spread = np.sqrt(np.diag(covariance))
        alike = np.clip(covariance / np.outer(spread, spread), 0, 1).sum(1)
        voted, silent = np.log(rate1 / rate0) / alike, np.log((1 - rate1) / (1 - rate0)) / alike
        z = votes @ (voted - silent) + silent.sum() + np.log(share / (1 - share))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    return p


def train(texts: pa.Array, labels: np.ndarray, rounds: int = 400) -> ToxicityModel:
    """Voters, label model and classifier; the same rows give the same model."""
    labels = np.asarray(labels, np.int64)
    row, bucket = present(texts)
    target = label_model(votes(row, bucket, labels))
    # Features that occur in several rows and whose rows are toxic far more or less often than others.
    seen = np.bincount(bucket, minlength=BUCKETS)
    mass = np.bincount(bucket, target[row], BUCKETS)
    share = target.mean()
    telling = (seen >= 4) & (np.abs(mass - share * seen) > 5 * np.sqrt(share * (1 - share) * np.maximum(seen, 1)))
    kept = telling[bucket]
    row, bucket = row[kept], bucket[kept]
    weight, bias = np.zeros(BUCKETS), float(np.log(max(share, 1e-4) / max(1 - share, 1e-4)))
    used, place = np.unique(bucket, return_inverse=True)
    w, pace = np.zeros(len(used)), np.full(len(used), 1e-8)
    for _ in range(rounds):
        z = np.bincount(row, w[place], len(labels)) + bias
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - target
        slope = np.bincount(place, error[row], len(used)) + 0.01 * w
        pace += slope * slope
        w -= slope / np.sqrt(pace)
        bias -= 0.5 * error.mean()
    weight[used] = w
    return ToxicityModel(weight.astype(np.float32), bias)


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on at most ``rows`` labelled documents outside the held-out part; without any, every score is 0.5."""
    sample = tables.labelled_sample(documents, labels, "toxic", ~tables.fold("doc_id", 5, 0), rows).toArrow()
    if not sample.num_rows:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0)
    return train(sample["text"], sample["label"].to_numpy())


def score(documents: DataFrame, model: ToxicityModel, key: list[str], text: str = "text") -> DataFrame:
    """The columns of ``key`` and ``score``, the probability of being toxic, for every row."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = documents.select(*key).withColumn("score", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns[:-1] + [pa.array(shared.value.score(batch.columns[-1]))]
            yield pa.RecordBatch.from_arrays(columns, names=[*key, "score"])

    return documents.select(*key, F.col(text).alias("__text")).mapInArrow(run, schema)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, with the fifth held out from training marked."""
    documents = tables.read(spark, folder, "documents")
    model = fit(documents, tables.read(spark, folder, "labels"))
    return (score(documents, model, ["doc_id"])
            .select("doc_id", tables.fold("doc_id", 5, 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
