"""How quality filters interact: what each removes, alone and after others, in every order.

Five filters give each document a word of 32 bits, one for each subset of filters: a bit
is set where the document passes every filter of that subset. How many documents survive
each subset is then a positional popcount of these words, done with carry-save adders for
every part of the corpus and every label. All figures of all 120 filter orders follow from
these 32 counts a part, so the texts are read once.

The filters, which a text fails if it
A: has fewer than 200 words,
B: has fewer distinct words than half of its words,
C: has capital letters A-Z for more than 3 % of its characters,
D: contains one of # $ % & * |,
E: is the same as the text of a document with a smaller id, whether that is removed or not.

A null text reads as empty; all empty texts are the same text. Rows without an id are
never smaller than others, nor larger, so E lets them pass. Rows that repeat an id and a
text pass or fail together. A label counts if any row of ``labels`` for the id gives it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.llm import tables
from tickerforge.llm.words import SPACED, Chunk, chunks

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = b"#$%&*|"

# For each set of failed filters, the subsets of filters that have none of them.
SURVIVES = np.array([sum(1 << subset for subset in range(SUBSETS) if not subset & failed) for failed in range(SUBSETS)], np.uint32)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of some 32-bit words have each bit set.

    Carry-save adders turn three words into one of sums and one of carries, which count
    double; only what is left over at each weight, two words at most, is unpacked.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third: 2 * third], words[2 * third: 3 * third]
            odd = a ^ b
            carries.append((a & b) | (odd & c))
            words = np.concatenate([odd ^ c, words[3 * third:]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & np.uint32(1)).sum(0, np.int64)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def failures(chunk: Chunk) -> np.ndarray:
    """Filters A to D that each text fails, as bits."""
    sums = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[chunk.offsets])
    words = chunk.counts
    # A chunk has at most 4096 rows, so a row and 52 bits of a word's hash sort as one number.
    keys = np.sort((chunk.row.astype(np.uint64) << np.uint64(52)) | (chunk.key >> np.uint64(12)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[new] >> np.uint64(52)).astype(np.int64), minlength=chunk.rows)
    capitals = sums((chunk.data >= 65) & (chunk.data <= 90))
    characters = sums((chunk.data & 0xC0) != 0x80)
    failed = [words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * words, 100 * capitals > MAX_CAPITALS_PERCENT * characters,
              sums(np.isin(chunk.data, np.frombuffer(SYMBOLS, np.uint8))) > 0]
    return sum(f.astype(np.int32) << i for i, f in enumerate(failed))


def judged(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, good, toxic`` for each document."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text"), SPACED):
                rows = batch.slice(chunk.start, chunk.rows)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("part"), rows.column("same"), pa.array(failures(chunk), pa.int32())],
                                                 names=["doc_id", "part", "same", "failed"])

    text = F.coalesce("text", F.lit(""))
    # The digest stands for the text from here on, so texts are neither shuffled nor stored.
    seen = tables.keep(
        documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("same"), text.alias("text"))
        .mapInArrow(judge, f"doc_id {kind}, part string, same binary, failed int"), "judged-texts")
    known, no_id = seen.where("doc_id IS NOT NULL"), seen.where("doc_id IS NULL")
    # Copies collapse before the shuffle, and the join back is on the id, so a text with many copies is no hot key.
    first = known.groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.when(F.col("is_first"), 0).otherwise(1 << FILTERS.index("E"))
    no = F.lit(False)
    return (known.join(first, ["doc_id", "same"], "left").join(marks, "doc_id", "left")
            .select("part", F.col("failed").bitwiseOR(copy).alias("failed"), F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))
            .unionByName(no_id.select("part", "failed", no.alias("good"), no.alias("toxic"))))


def survivors(documents: DataFrame) -> DataFrame:
    """``part, total, good, toxic`` from judged documents: each an array of how many survive each subset of filters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            word = SURVIVES[batch.column("failed").to_numpy()]
            good, toxic = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("good", "toxic"))
            code = parts.indices.to_numpy()
            order = np.argsort(code, kind="stable")
            edges = np.searchsorted(code[order], np.arange(len(parts.dictionary) + 1))
            groups = [order[a:b] for a, b in zip(edges, edges[1:])]
            found = [np.concatenate([positional_popcount(word[g][label[g]]) for g in groups]) for label in (np.ones(len(word), bool), good, toxic)]
            yield pa.RecordBatch.from_arrays(
                [parts.dictionary.take(pa.array(np.repeat(np.arange(len(groups)), SUBSETS))), pa.array(np.tile(np.arange(SUBSETS, dtype=np.int32), len(groups))),
                 *[pa.array(f) for f in found]], names=["part", "subset", "total", "good", "toxic"])

    counts = (documents.mapInArrow(count, "part string, subset int, total long, good long, toxic long")
              .groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("total", "good", "toxic")]))
    by_subset = F.array_sort(F.collect_list(F.struct("subset", "total", "good", "toxic")))  # 32 rows a part
    return counts.groupBy("part").agg(by_subset.alias("s")).select("part", *[F.col(f"s.{c}").alias(c) for c in ("total", "good", "toxic")])


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part (value of ``lang``, null as empty), order of the filters and step of it, what that step's filter does.

    ``kept`` documents remain after the step and ``removed`` ones go in it, of which
    ``good_lost`` and ``toxic_lost`` have that label. ``redundant`` ones fail the filter too
    but went earlier. ``unique_fails`` fail no other filter. ``shapley`` is what the filter
    removes summed over all orders. An empty table has no parts.
    """
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    rows = survivors(judged(documents, labels)).select("*", F.explode(orders).alias("filter_order"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    bit = "shiftleft(1, ascii(substring(filter_order, i, 1)) - 65)"
    rows = rows.select("*", F.substring("filter_order", F.col("step"), F.lit(1)).alias("filter"),
                       F.expr(f"aggregate(slice(sequence(1, 5), 1, step - 1), 0, (m, i) -> m | {bit})").alias("before"),
                       F.expr(f"aggregate(sequence(1, step), 0, (m, i) -> m | {bit})").alias("after"))
    own, every = F.col("after") - F.col("before"), SUBSETS - 1
    count = lambda column, subset: F.get(F.col(column), subset)
    lost = lambda column: count(column, F.col("before")) - count(column, F.col("after"))
    rows = rows.select("part", "filter_order", "step", "filter", count("total", F.col("after")).alias("kept"), lost("total").alias("removed"),
                       (count("total", F.lit(0)) - count("total", own) - lost("total")).alias("redundant"),
                       (count("total", every - own) - count("total", F.lit(every))).alias("unique_fails"),
                       lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"))
    return rows.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
                       F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents with the labels of the corpus."""
    return audit(tables.read(spark, folder, "documents"), tables.read(spark, folder, "labels"))
