"""Exact removal of word passages that an earlier document already holds.

A window is a fixed number of consecutive words. A word goes if some window over
it also starts in a document with a smaller id. The steps:

1. Every document leaves a sketch: of each window's short phrases, the one with
   the smallest hash. Equal windows leave equal phrases, so phrases seen in two
   documents mark every passage that can recur. Texts repeated as a whole are
   settled here, by their digest.
2. Documents with recurring phrases are streamed in batches. Each batch is a
   shard: the recurring phrases of its documents are compiled into one
   Aho-Corasick automaton, which locates all their occurrences in the batch. An
   automaton thus grows with its batch, never with the corpus.
3. The windows around those occurrences are compared over the whole corpus by
   64-bit hash, which names the first document of each, and covered words go.

A passage that very many documents share is combined before it is shuffled; no
pairs of documents are made.

Documents with a null text have no words. Rows with a null id stay whole and
remove nothing elsewhere. Rows that repeat an id are cut each by their own text,
and never by each other. Texts shorter than a window stay whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.llm import tables
from tickerforge.llm.words import SPACED, Chunk, chunks

WINDOW = 50
PHRASE = 10


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, by doubling the reach."""
    reach = 1
    while reach * 2 <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), reach * 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def sketch(chunk: Chunk, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the phrases that mark the windows of a chunk, each once a row."""
    at, hashes = chunk.runs(phrase)
    width = window - phrase + 1
    if len(at) < width:
        return at[:0], hashes[:0]
    row = chunk.row[at]
    whole = row[: len(row) - width + 1] == row[width - 1:]
    row, hashes = row[: len(whole)][whole], _smallest(hashes, width)[whole]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return row[new], hashes[new]


def _sketches(window: int, phrase: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, texts = batch.columns
            for chunk in chunks(texts, SPACED):
                row, hashes = sketch(chunk, window, phrase)
                edges = np.searchsorted(row, np.arange(chunk.rows + 1)).astype(np.int32)
                data = chunk.data.tobytes()
                digests = [hashlib.sha256(b" ".join(data[a:b].split())).digest() for a, b in zip(chunk.offsets, chunk.offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(chunk.start, chunk.rows), keys.slice(chunk.start, chunk.rows), pa.array(chunk.counts.astype(np.int64)),
                     pa.array(digests, pa.binary()), pa.ListArray.from_arrays(edges, hashes.view(np.int64))],
                    names=["doc_id", "text_key", "n_words", "digest", "phrases"])
    return run


def automaton(chunk: Chunk, wanted: np.ndarray, phrase: int) -> ahocorasick.Automaton | None:
    """An automaton of the wanted phrases' words, each set off by spaces, as the chunk's documents write them."""
    at, hashes = chunk.runs(phrase)
    here = np.flatnonzero(np.isin(hashes, wanted))
    first = here[np.unique(hashes[here], return_index=True)[1]]
    machine = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for i in at[first]:
        machine.add_word(" " + b" ".join(chunk.text(i, i + phrase - 1).split()).decode("latin-1") + " ")
    if not len(machine):
        return None
    machine.make_automaton()
    return machine


def occurrences(machine: ahocorasick.Automaton, chunk: Chunk, phrase: int) -> np.ndarray:
    """First word of every place in a chunk where one of the automaton's phrases stands."""
    found = []
    for row in range(chunk.rows):
        a, b = chunk.bounds[row], chunk.bounds[row + 1]
        # One character for each byte, and one space after each word: a word's end follows from the words' lengths.
        text = " " + b" ".join(chunk.data[chunk.offsets[row]: chunk.offsets[row + 1]].tobytes().split()).decode("latin-1") + " "
        spaces = np.cumsum(chunk.end[a:b] - chunk.begin[a:b] + 1)
        last = np.array([end for end, _ in machine.iter(text)], np.int64)
        found.append(a + np.searchsorted(spaces, last) - (phrase - 1))
    return np.concatenate(found)


def _candidates(window: int, phrase: int):
    runs = pa.list_(pa.struct([("first", pa.int32()), ("hashes", pa.list_(pa.int64()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, versions, texts, phrases = batch.columns
            wanted = np.unique(phrases.flatten().to_numpy()).view(np.uint64)
            for chunk in chunks(texts, SPACED):
                near = np.zeros(len(chunk.key) + 1, np.int64)
                if machine := automaton(chunk, wanted, phrase):
                    places = occurrences(machine, chunk, phrase)
                    np.add.at(near, np.maximum(places - (window - phrase), 0), 1)
                    np.add.at(near, places + 1, -1)
                at, hashes = chunk.runs(window)
                marked = np.cumsum(near)[at] > 0
                at, hashes = at[marked], hashes[marked].view(np.int64)
                row = chunk.row[at]
                # A run of windows ends where the next one does not start a word later, or lies in another row.
                new = np.flatnonzero(np.diff(at, prepend=-2) != 1) if len(at) else np.zeros(0, np.int64)
                new = np.union1d(new, np.flatnonzero(np.diff(row, prepend=-1) != 0)).astype(np.int64)
                lists = pa.ListArray.from_arrays(np.append(new, len(at)).astype(np.int32), hashes)
                first = (at[new] - chunk.bounds[row[new]]).astype(np.int32)
                edges = np.searchsorted(row[new], np.arange(chunk.rows + 1)).astype(np.int32)
                found = pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays([pa.array(first), lists], names=["first", "hashes"]))
                yield pa.RecordBatch.from_arrays(
                    [*(x.slice(chunk.start, chunk.rows) for x in (ids, keys, versions, texts)), found.cast(runs)],
                    names=["doc_id", "text_key", "version", "text", "runs"])
    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, left = [], []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts")):
                words = text.encode().split()
                change = np.zeros(len(words) + 1, np.int64)
                starts = starts.values.to_numpy()
                np.add.at(change, starts, 1)
                np.add.at(change, starts + window, -1)
                stay = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                left.append(len(stay))
                kept.append(b" ".join(words[i] for i in stay).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(left, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "text_key", "n_kept", "kept"])
    return run


@dataclass(frozen=True)
class Repeats:
    """``seen`` has ``doc_id, text_key, n_words, digest`` for every row: xxhash64 of the text, and SHA-256 of its words.

    ``changed`` has ``doc_id, text_key, n_kept, kept`` for the texts that lose words:
    what stays, joined by one space.
    """

    seen: DataFrame
    changed: DataFrame


def find_repeats(documents: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> Repeats:
    """Find the words of ``doc_id, text`` rows that stand in passages an earlier document holds."""
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    seen = tables.keep(rows.mapInArrow(
        _sketches(window, phrase), f"doc_id {kind}, text_key long, n_words long, digest binary, phrases array<long>"), "passage-sketches")

    # Of texts repeated as a whole, only the one with the smallest id goes on.
    long = seen.where(F.col("doc_id").isNotNull() & (F.col("n_words") >= window))
    same_text = long.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    copies = tables.keep(long.select("doc_id", "text_key", "digest").join(same_text, "digest").where("doc_id > first_id")
                         .select("doc_id", "text_key").distinct(), "repeated-texts")
    phrases = tables.keep(long.join(copies, ["doc_id", "text_key"], "left_anti")
                          .select("doc_id", "text_key", F.explode("phrases").alias("phrase")), "phrases")
    recurring = phrases.groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("phrase")
    suspects = phrases.join(recurring, "phrase").groupBy("doc_id", "text_key").agg(F.collect_set("phrase").alias("phrases"))
    # Windows carry this small number instead of the text's hash; it is 1 unless an id is repeated.
    suspects = suspects.withColumn("version", F.row_number().over(Window.partitionBy("doc_id").orderBy("text_key")))

    candidates = tables.keep(
        rows.join(suspects.hint("merge"), ["doc_id", "text_key"]).dropDuplicates(["doc_id", "version"])
        .select("doc_id", "text_key", "version", "text", "phrases")
        .mapInArrow(_candidates(window, phrase), f"doc_id {kind}, text_key long, version int, text string, "
                                                 "runs array<struct<first:int,hashes:array<long>>>"), "passage-candidates")
    windows = (candidates.select("doc_id", "version", F.explode("runs").alias("run"))
               .select("doc_id", "version", "run.first", F.posexplode("run.hashes").alias("at", "hash"))
               .select("doc_id", "version", (F.col("first") + F.col("at")).alias("start"), "hash"))
    firsts = (windows.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
              .where("first_id < last_id").select("hash", "first_id"))
    repeated = (windows.join(firsts, "hash").where("doc_id > first_id")
                .groupBy("doc_id", "version").agg(F.collect_list("start").alias("starts")))
    cut = (candidates.select("doc_id", "text_key", "version", "text").join(repeated, ["doc_id", "version"])
           .select("doc_id", "text_key", "text", "starts")
           .mapInArrow(_cut(window), f"doc_id {kind}, text_key long, n_kept long, kept string"))
    gone = copies.select("doc_id", "text_key", F.lit(0).cast("long").alias("n_kept"), F.lit("").alias("kept"))
    return Repeats(seen.drop("phrases"), cut.unionByName(gone))


def remove_repeats(documents: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """The same rows and columns with repeated passages cut from ``text``; rows that lose all their words go."""
    changed = find_repeats(documents, window, phrase).changed
    changed = tables.keep(changed.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), "n_kept", "kept"), "cut-texts")
    joined = documents.join(changed, (F.col("doc_id") == F.col("__id")) & (F.xxhash64("text") == F.col("__key")), "left")
    text = F.when(F.col("__id").isNotNull(), changed["kept"]).otherwise(documents["text"])
    return (joined.where(F.col("__id").isNull() | (changed["n_kept"] > 0))
            .select(*[text.alias(c) if c == "text" else documents[c] for c in documents.columns]))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, how many of them repeat an earlier document's passages, and a digest of the rest."""
    found = find_repeats(tables.read(spark, folder, "documents"))
    changed = found.changed.select("doc_id", "text_key", "n_kept", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
    return (found.seen.join(changed, ["doc_id", "text_key"], "left")
            .select("doc_id", "n_words", (F.col("n_words") - F.coalesce("n_kept", "n_words")).alias("n_removed"),
                    F.coalesce("kept_sha256", F.lower(F.hex("digest"))).alias("kept_sha256")))
