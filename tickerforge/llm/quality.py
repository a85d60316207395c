"""Document quality from supervised subword embeddings.

Every word and every run of 3 or 5 bytes has a learned vector, found by its
hash. A document is the average of its vectors, and a softmax over that average
gives the probability of good quality. Vectors and output weights are trained
together by stochastic gradient descent on a bounded sample of labelled rows.

Both softmax outputs are linear in the average, so the trained model folds into
one number per hash bucket: scoring a whole text averages those numbers, and a
task holds one megabyte whatever the corpus size.

Null and empty texts, which have no features, get the score of the model's bias
alone. Repeated rows are scored each on their own. Columns other than the id and
the text are never read for a score, so their names may clash with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.llm import tables
from tickerforge.llm.words import SPACED, Chunk, chunks

BUCKETS = 1 << 18
BYTE_RUNS = (3, 5)
# Labelled rows that training reads at most, taken in the order of their ids' hashes.
TRAINING_ROWS = 2000


def features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash bucket of every feature in a chunk; bucket 0 marks a word said twice in a row."""
    word = (chunk.key >> np.uint64(46)).astype(np.int32)
    same = np.flatnonzero((chunk.key[1:] == chunk.key[:-1]) & (chunk.row[1:] == chunk.row[:-1])) + 1
    rows, buckets = [chunk.row, chunk.row[same]], [word, np.zeros(len(same), np.int32)]
    row_of_byte = np.repeat(np.arange(chunk.rows), np.diff(chunk.offsets))
    for n in BYTE_RUNS:
        if len(chunk.data) < n:
            continue
        size = len(chunk.data) - n + 1
        h = np.full(size, n, np.uint32)
        for i in range(n):
            h = (h ^ chunk.data[i: size + i]) * np.uint32(0x01000193)
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        inside = row_of_byte[:size] == row_of_byte[n - 1:]
        rows.append(row_of_byte[:size][inside])
        buckets.append((h >> np.uint32(14)).astype(np.int32)[inside])
    return np.concatenate(rows), np.concatenate(buckets)


@dataclass(frozen=True)
class QualityModel:
    """One number per hash bucket, averaged over a text, plus a bias: the log odds of good quality."""

    weight: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for chunk in chunks(texts, SPACED):
            row, bucket = features(chunk)
            total = np.bincount(row, self.weight[bucket], chunk.rows)
            out[chunk.start: chunk.start + chunk.rows] = total / np.maximum(np.bincount(row, minlength=chunk.rows), 1)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -30, 30)))


def train(texts: pa.Array, labels: np.ndarray, width: int = 8, epochs: int = 4, rate: float = 1.0,
          batch: int = 16, seed: int = 5) -> QualityModel:
    """Fit vectors and softmax weights by mini-batch gradient descent; the same rows give the same model."""
    labels = np.asarray(labels, np.int64)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-0.5, 0.5, (BUCKETS, width)).astype(np.float32)
    out = np.zeros((width, 2), np.float32)
    share = (np.bincount(labels, minlength=2) + 1) / (len(labels) + 2)
    bias = np.log(share).astype(np.float32)
    documents = []
    for chunk in chunks(texts, SPACED):
        row, bucket = features(chunk)
        order, times = np.unique(row.astype(np.int64) * BUCKETS + bucket, return_counts=True)
        row, bucket = order // BUCKETS, (order % BUCKETS).astype(np.int32)
        edges = np.searchsorted(row, np.arange(chunk.rows + 1))
        for i in range(chunk.rows):
            part = slice(edges[i], edges[i + 1])
            if part.start < part.stop:
                documents.append((labels[chunk.start + i], bucket[part], (times[part] / times[part].sum()).astype(np.float32)))
    steps, step = epochs * -(-len(documents) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(len(documents))
        for first in range(0, len(order), batch):
            group = [documents[i] for i in order[first: first + batch]]
            now, step = rate * (1 - step / steps), step + 1
            mean = np.stack([share @ vectors[bucket] for _, bucket, share in group])
            z = mean @ out + bias
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(group)), [label for label, _, _ in group]] -= 1
            back = p @ out.T
            # Steps are measured against the inputs' lengths, so neither short nor long texts overshoot.
            out -= now / len(group) / (0.1 + (mean ** 2).sum(1).mean()) * (mean.T @ p)
            bias -= now / len(group) * p.sum(0)
            for (_, bucket, share), g in zip(group, back):
                vectors[bucket] -= now * 0.05 / (share @ share) * share[:, None] * g
    return QualityModel((vectors @ (out[:, 1] - out[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on at most ``rows`` labelled documents outside the held-out part; without any, every score is 0.5."""
    sample = tables.labelled_sample(documents, labels, "quality", ~tables.fold("doc_id", 3, 1), rows).toArrow()
    if not sample.num_rows:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    return train(sample["text"], sample["label"].to_numpy())


def score(documents: DataFrame, model: QualityModel, key: list[str], text: str = "text") -> DataFrame:
    """The columns of ``key`` and ``score``, the probability of good quality, for every row."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = documents.select(*key).withColumn("score", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns[:-1] + [pa.array(shared.value.score(batch.columns[-1]))]
            yield pa.RecordBatch.from_arrays(columns, names=[*key, "score"])

    return documents.select(*key, F.col(text).alias("__text")).mapInArrow(run, schema)


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality, with the third held out from training marked."""
    documents = tables.read(spark, folder, "documents")
    model = fit(documents, tables.read(spark, folder, "labels"))
    return (score(documents, model, ["doc_id"])
            .select("doc_id", tables.fold("doc_id", 3, 1).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
