"""Nearest neighbours by learned partitions.

Fitting reads a bounded sample. Its neighbour graph is cut into equal parts so that
few neighbours are separated, and a small classifier learns to tell a vector's part,
with the parts of its neighbours as targets. Every row of the table then goes to its
likeliest part, and a query to its several likeliest ones, where all members are
compared exactly. How many parts a query visits is measured while fitting, on sampled
rows that the classifier was not trained on: few where vectors form clusters, most of
the parts where they are spread evenly.

Large parts are split into blocks, for members and queries alike, so no task holds
more than one block of each whatever one part weighs. A query that finds fewer
neighbours than asked is compared with every row, which also serves small tables.

Vectors that are null, zero, of an unusual length, or hold null or non-finite
components take no part, neither as queries nor as candidates. Rows that repeat an
id count once, with the smallest of their vectors. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.llm import tables

SAMPLE_ROWS = 8192
PARTS = 32
# Part of the true neighbours that the visited parts have to hold on the sample.
RECALL = 0.94
GRAPH_NEIGHBOURS = 10
BLOCK_ROWS = 20_000
BLOCK_QUERIES = 2_000


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k nearest rows of each row."""
    out = np.empty((len(vectors), k), np.int64)
    norms = (vectors ** 2).sum(1)
    for a in range(0, len(vectors), 1024):
        part = vectors[a: a + 1024]
        far = norms - 2 * part @ vectors.T
        far[np.arange(len(part)), np.arange(a, a + len(part))] = np.inf
        out[a: a + 1024] = np.argpartition(far, k - 1, 1)[:, :k]
    return out


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Cut the graph into parts of nearly equal size, moving rows to where most of their neighbours are."""
    n, rng = len(vectors), np.random.default_rng(seed)
    # Halves along the direction of greatest spread make a balanced start.
    part = np.zeros(n, np.int64)
    for level in range(int(np.log2(parts))):
        for p in range(1 << level):
            rows = np.flatnonzero(part == p)
            centred = vectors[rows] - vectors[rows].mean(0)
            along = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[rows[np.argsort(centred @ along)[len(rows) // 2:]]] += 1 << level
    room = int(np.ceil(n / parts * 1.1))
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        for column in graph.T:
            votes[np.arange(n), part[column]] += 1
            np.add.at(votes, (column, part), 1)
        wish = votes.argmax(1)
        gain = votes[np.arange(n), wish] - votes[np.arange(n), part]
        size = np.bincount(part, minlength=parts)
        for row in np.argsort(-gain + rng.random(n) * 0.5):
            if gain[row] > 0 and size[wish[row]] < room:
                size[part[row]] -= 1
                size[wish[row]] += 1
                part[row] = wish[row]
    return part


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer, and how many of the parts a query visits."""

    parts: int
    probes: int
    layers: tuple[np.ndarray, ...]

    def likeliest(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The n likeliest parts of each vector, the likeliest first."""
        if self.parts == 1:
            return np.zeros((len(vectors), 1), np.int64)
        scale, w1, b1, w2, b2 = self.layers
        scores = np.maximum(vectors / scale @ w1 + b1, 0) @ w2 + b2
        return np.argsort(-scores, 1, kind="stable")[:, :n]


def fit(sample: np.ndarray, parts: int = PARTS, recall: float = RECALL, hidden: int = 128, epochs: int = 25, seed: int = 3) -> Router:
    """Learn parts from sampled vectors; a sample of under 64 rows a part makes a single one."""
    if len(sample) < 64 * parts:
        return Router(1, 1, ())
    width = sample.shape[1]
    graph = neighbour_graph(sample, GRAPH_NEIGHBOURS)
    part = balanced_parts(sample, graph, parts)
    target = np.zeros((len(sample), parts))
    for column in [np.arange(len(sample)), *graph.T]:
        target[np.arange(len(sample)), part[column]] += 1
    target /= target.sum(1, keepdims=True)
    rng, scale = np.random.default_rng(seed), np.sqrt((sample ** 2).mean()) or 1.0
    x, held_out = sample / scale, len(sample) // 8
    weights = [rng.normal(0, np.sqrt(2 / width), (width, hidden)), np.zeros(hidden), rng.normal(0, np.sqrt(1 / hidden), (hidden, parts)), np.zeros(parts)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(x) - held_out)
        for a in range(0, len(order), 128):
            rows = order[a: a + 128]
            inner = np.maximum(x[rows] @ weights[0] + weights[1], 0)
            z = inner @ weights[2] + weights[3]
            p = np.exp(z - z.max(1, keepdims=True))
            error = (p / p.sum(1, keepdims=True) - target[rows]) / len(rows)
            back = error @ weights[2].T * (inner > 0)
            step += 1
            for i, slope in enumerate((x[rows].T @ back, back.sum(0), inner.T @ error, error.sum(0))):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                weights[i] -= 0.003 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    router = Router(parts, parts, (np.array(scale), *weights))
    visited, home = router.likeliest(sample[-held_out:], parts), router.likeliest(sample, 1)[:, 0]
    turn = np.argsort(visited, 1)[np.arange(held_out)[:, None], home[graph[-held_out:]]]
    return Router(parts, int(np.quantile(turn, recall, method="higher")) + 1, router.layers)


def nearest(queries: pd.DataFrame, members: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest members of each query, by the distance of the original vectors in double precision."""
    out = []
    if len(queries) and len(members):
        ids, vectors = members["vec_id"].to_numpy(), np.stack(members["vector"]).astype(np.float64)
        for query, vector in zip(queries["query_id"], queries["vector"]):
            score = np.sqrt(((vectors - np.asarray(vector, np.float64)) ** 2).sum(1))
            score[ids == query] = np.inf
            near = np.flatnonzero(score <= np.partition(score, k - 1)[k - 1]) if len(score) > k else np.arange(len(score))
            near = near[np.lexsort((ids[near], score[near]))][:k]
            near = near[np.isfinite(score[near])]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": score[near]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _routed(rows: DataFrame, router: Router, n: int) -> DataFrame:
    """Each row once for each of its n likeliest parts."""
    shared = rows.sparkSession.sparkContext.broadcast(router)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                parts = pa.array(list(shared.value.likeliest(vectors.astype(np.float64), n).astype(np.int32)), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, parts], names=[*batch.schema.names, "parts"])

    schema = rows.withColumn("parts", F.array().cast("array<int>")).schema
    return rows.mapInArrow(run, schema).withColumn("part", F.explode("parts")).drop("parts")


def _blocks(rows: DataFrame, size: int, parts: int) -> Column:
    """In how many blocks the rows of each part are dealt; one count a part is read."""
    count = {r.part: r["count"] for r in rows.groupBy("part").count().collect()}
    return F.array(*[F.lit(-(-count.get(p, 1) // size)) for p in range(parts)])[F.col("part")]


def _search(queries: DataFrame, members: DataFrame, parts: int, k: int) -> DataFrame:
    member_blocks, query_blocks = _blocks(members, BLOCK_ROWS, parts), _blocks(queries, BLOCK_QUERIES, parts)
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    members = members.withColumn("mine", F.pmod(F.xxhash64("vec_id"), member_blocks)).withColumn("theirs", every(query_blocks))
    queries = queries.withColumn("theirs", F.pmod(F.xxhash64("query_id"), query_blocks)).withColumn("mine", every(member_blocks))
    key = [F.col("part"), F.col("mine").cast("long"), F.col("theirs").cast("long")]
    found = (queries.groupBy(*key).cogroup(members.groupBy(*key))
             .applyInPandas(lambda q, m: nearest(q, m, k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search(vectors: DataFrame, is_query: Column, k: int = 10, parts: int = PARTS, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score`` of ``vec_id, embedding`` rows: neighbours of those for which ``is_query`` holds."""
    usable = (F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = vectors.where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("vector"))
    rows = tables.keep(rows, "usable-vectors")
    usual = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    if not usual:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    rows = rows.where(F.size("vector") == usual[0].width)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()["vector"].combine_chunks()
    router = fit(sample.flatten().to_numpy(zero_copy_only=False).reshape(len(sample), -1).astype(np.float64), parts, recall)

    members = tables.keep(_routed(rows, router, 1), "routed-vectors")
    asked = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "vector")
    found = tables.keep(_search(_routed(asked, router, router.probes), members, router.parts, k), "neighbours")
    if router.parts == 1:
        return found
    full = found.groupBy("query_id").count().where(F.col("count") >= k).select("query_id")
    short = tables.keep(asked.join(full, "query_id", "left_anti"), "short-queries")
    if short.isEmpty():
        return found
    again = _search(short.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(router.parts - 1)))), members, router.parts, k)
    return found.join(full, "query_id", "left_semi").unionByName(again)


def run_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth id."""
    return search(tables.read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
