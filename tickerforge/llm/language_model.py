"""Log probabilities of texts under a backoff model of word pairs, learned from the corpus.

The model is a weighted automaton. Its start state knows every word of the corpus by
its smoothed count. Each word also has a state, with an arc for every word that follows
it at least twice in the corpus, weighted by the discounted probability of that word,
and a failure arc back to the start state, weighted so that all probabilities sum to 1.
Reading a text left to right, each word is scored by its pair's arc, or else by the
failure arc and the word's own weight; the word read then is the next state.

All words and arcs are kept in tables. Only parts with a proven bound are broadcast:
words and pairs that make up at least a fixed share of all words, of which there can be
no more than the share's inverse. The weights of all others are joined: they add the
same to a text's score wherever they stand, so their sums come back by text.

Most word pairs stand in a corpus only once and have no arc. A sketch of fixed size
tells most of them before any pair is shuffled: it has a bit for each cell that pairs
seen at least twice can fall into. Pairs that it lets pass are still counted exactly.
Pairs are shuffled many to a row, sorted and compressed, in parts by their hashes. A part
holds about as many pairs in a large corpus as in a small one, since there are more parts.

A null text reads as empty, and every text ends with one end mark, which counts as a
word. Repeated rows count each time in training and get the same scores. With no
training text at all, each word gets the probability of an unknown one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.llm import tables
from tickerforge.llm.words import SPACED_LOWER, Chunk, chunks, mix

# Least shares of all words for a word and for a pair to be known in every task; the others are joined.
WORD_SHARE = 1e-6
PAIR_SHARE = 1e-6
LEAST_TIMES = 2  # how often a pair stands in the training texts to have an arc
DISCOUNT = 0.75
END = np.uint64(1)
# The sketch of repeated pairs: cells are numbered by this many bits, the last 16 of which count within a part.
CELL_BITS = 28
PART_CELLS = 1 << 16
CELLS_AT_ONCE = 1 << 22
# Pairs are sent once a task holds this many, to parts that each stand for this many bytes of text.
PAIRS_AT_ONCE = 1 << 20
PART_BYTES = 1 << 25
GAIN_UNIT = 2.0 ** -36  # gains are summed as whole numbers of this unit


def tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """63-bit hashes of a chunk's words with an end mark after each row, and the rows they stand in."""
    key = np.full(len(chunk.key) + chunk.rows, END, np.uint64)
    row = np.empty(len(key), np.int64)
    key[np.arange(len(chunk.key)) + chunk.row] = chunk.key >> np.uint64(1)
    row[np.arange(len(chunk.key)) + chunk.row] = chunk.row
    row[chunk.bounds[1:] + np.arange(chunk.rows)] = np.arange(chunk.rows)
    return key, row


def pair_cells(key: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The sketch's cell for each word and the one before it."""
    before = np.roll(key, 1)
    before[np.flatnonzero(np.diff(row, prepend=-1))] = END
    return (mix(before * np.uint64(3) + key) >> np.uint64(64 - CELL_BITS)).astype(np.uint32)


def repeated_cells(training: DataFrame) -> np.ndarray:
    """One bit for each cell, set where the training texts hold at least two pairs.

    Tasks send cells as two-byte places within parts, and a part's counts are added up row by row,
    so that no task holds more than its share of the sketch.
    """
    def batch_of(cells: list[np.ndarray]) -> pa.RecordBatch:
        cell = np.sort(np.concatenate(cells))
        cell = cell[np.append(True, cell[1:] != cell[:-1]) | np.append([True, True], cell[2:] != cell[:-2])[: len(cell)]]
        part, first = np.unique(cell >> np.uint32(16), return_index=True)
        edges = (2 * np.append(first, len(cell))).astype(np.int32)
        places = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(edges), pa.py_buffer(cell.astype(np.uint16))])
        return pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), places], names=["part", "cells"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, held = [], 0
        for batch in batches:
            for chunk in chunks(batch.column(0), SPACED_LOWER):
                cells.append(pair_cells(*tokens(chunk)))
                held += len(cells[-1])
                if held >= CELLS_AT_ONCE:
                    yield batch_of(cells)
                    cells, held = [], 0
        if held:
            yield batch_of(cells)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                times, place = counts.setdefault(part, np.zeros(PART_CELLS, np.uint8)), np.frombuffer(cells, np.uint16)
                times[place] = np.minimum(times[place] + 1, 2)
                times[place[1:][place[1:] == place[:-1]]] = 2
        for part, times in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(times > 1).tobytes()])], names=["part", "cells"])

    schema = "part int, cells binary"
    found = training.select("text").mapInArrow(send, schema).repartition("part").mapInArrow(add, schema).toArrow()
    bits = np.zeros(((1 << CELL_BITS) // PART_CELLS, PART_CELLS // 8), np.uint8)
    for part, cells in zip(found["part"].to_pylist(), found["cells"]):
        bits[part] = np.frombuffer(cells.as_buffer(), np.uint8)
    return bits.reshape(-1)


def may_repeat(bits: np.ndarray, key: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Whether each word and the one before it may stand in the training texts twice; false only where they do not."""
    cell = pair_cells(key, row)
    return (bits[cell >> np.uint32(3)] << (cell & np.uint32(7)).astype(np.uint8) & np.uint8(128)) > 0


def bucket_bits(hashes: int) -> int:
    """How many leading bits to find some hashes by, so that few share a bucket."""
    return max(4, (4 * hashes).bit_length())


def buckets(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where the hashes of each bucket begin among sorted ones, of which all are below ``2 ** width``."""
    bits = bucket_bits(len(hashes))
    return np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << np.uint64(width - bits)).astype(np.int32)


def places(hashes: np.ndarray, starts: np.ndarray, width: int, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted hash among sorted ones, or -1. Hashes are spread evenly, so each is found within a few steps."""
    last = len(hashes) - 1
    place = np.minimum(starts[wanted >> np.uint64(width - bucket_bits(len(hashes)))], last)
    found = hashes[place]
    below = np.flatnonzero(found < wanted)
    while len(below):
        below = below[place[below] < last]
        place[below] += 1
        found[below] = hashes[place[below]]
        below = below[found[below] < wanted[below]]
    return np.where(found == wanted, place, -1)


def distinct(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of some columns in order, and how often each occurs."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    first = np.flatnonzero(new)
    return [c[first] for c in columns], np.diff(np.append(first, len(order)))


def distinct_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of some codes, and how often each occurs. Pairs of frequent words are sorted as single numbers."""
    rare = (first | second) < 0
    pair, times = np.unique((first[~rare] << 32) | second[~rare], return_counts=True)
    (rare_first, rare_second), rare_times = distinct(first[rare], second[rare])
    return (np.concatenate([rare_first, pair >> 32]), np.concatenate([rare_second, pair & 0xFFFFFFFF]), np.concatenate([rare_times, times]))


def pair_order(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """What sorts some pairs by both numbers; those that fit into one number are sorted as such."""
    if len(first) and min(first.min(), second.min()) >= 0 and max(first.max(), second.max()) < 1 << 31:
        return np.argsort((first << 32) | second)
    return np.lexsort((second, first))


def pack(values: np.ndarray) -> bytes:
    """Compressed 64-bit numbers, all their first bytes before all their second ones, since high bytes are mostly alike."""
    return pa.compress(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpack(packed: pa.Array, sizes: pa.Array) -> np.ndarray:
    """The numbers of several packed arrays, one after the other."""
    return np.concatenate([np.frombuffer(pa.decompress(p.as_buffer(), 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n).T.copy().view(np.int64)[:, 0]
                           for p, n in zip(packed, sizes.to_pylist())])


PACKED = "part int, size int, first binary, second binary, value binary"


def packed_pairs(first: np.ndarray, second: np.ndarray, value: np.ndarray, parts: int) -> dict[str, list]:
    """Pairs with a number each as one row for each part, in the columns of ``PACKED``."""
    part = (mix(first.view(np.uint64) * np.uint64(3) + second.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = pair_order(first, second)
    order = order[np.argsort(part[order].astype(np.min_scalar_type(parts)), kind="stable")]
    part, first, second, value = part[order], first[order], second[order], value[order]
    edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
    cuts = [slice(a, b) for a, b in zip(edges, edges[1:])]
    return {"part": part[edges[:-1]].astype(np.int32), "size": np.diff(edges).astype(np.int32),
            "first": [pack(np.diff(first[c], prepend=0)) for c in cuts], "second": [pack(second[c]) for c in cuts], "value": [pack(value[c]) for c in cuts]}


def unpacked_pairs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of a part in order, their numbers, and the row that each came in."""
    size = rows["size"].to_numpy()
    first = np.cumsum(unpack(rows["first"], rows["size"]))
    # Each row's differences begin at zero again.
    ends = np.cumsum(size)
    first -= np.repeat(np.append(0, first[ends[:-1] - 1]), size)
    second = unpack(rows["second"], rows["size"])
    order = pair_order(first, second)
    return first[order], second[order], unpack(rows["value"], rows["size"])[order], np.repeat(np.arange(len(size)), size)[order]


def pair_starts(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Where each distinct pair begins among sorted ones."""
    return np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])))


def count_pairs(training: DataFrame, pairs_of, parts: int) -> DataFrame:
    """``first, second, times`` of the pairs that stand in the training texts at least ``LEAST_TIMES`` times."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(packed_pairs(*distinct_pairs(*[np.concatenate(c) for c in zip(*held)]), parts))
        for batch in batches:
            for chunk in chunks(batch.column(0), SPACED_LOWER):
                held.append(pairs_of(chunk))
                size += len(held[-1][0])
                if size >= PAIRS_AT_ONCE:
                    yield packed()
                    held, size = [], 0
        if size:
            yield packed()

    def add(rows: pa.Table) -> pa.Table:
        first, second, times, _ = unpacked_pairs(rows)
        at = pair_starts(first, second)
        times = np.add.reduceat(times, at)
        at, times = at[times >= LEAST_TIMES], times[times >= LEAST_TIMES]
        return pa.table({"first": first[at], "second": second[at], "times": times})

    return training.select("text").mapInArrow(send, PACKED).groupBy("part").applyInArrow(add, "first long, second long, times long")


@dataclass(frozen=True)
class Automaton:
    """Frequent words and frequent arcs, each in order of their hashes, and the weights of all as log10."""

    word: np.ndarray
    word_buckets: np.ndarray
    weight: np.ndarray
    is_state: np.ndarray  # whether any arc, broadcast or not, begins with the word
    pair: np.ndarray
    pair_hash: np.ndarray
    pair_buckets: np.ndarray
    arc: np.ndarray
    failure: np.ndarray
    total: float  # log10 of what the smoothed counts are divided by

    def code(self, key: np.ndarray) -> np.ndarray:
        """Each word's place among the frequent ones, or a negative number made from its hash."""
        place = places(self.word, self.word_buckets, 63, key)
        return np.where(place >= 0, place, ~key.view(np.int64))

    def before(self, code: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The word before each; a text begins as after an end mark."""
        state = np.empty_like(code)
        state[1:] = code[:-1]
        state[np.flatnonzero(np.diff(row, prepend=-1))] = self.code(np.array([END]))[0]
        return state

    def find(self, state: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Place of each pair's arc among the frequent ones, or -1."""
        if not len(self.pair):
            return np.full(len(code), -1)
        pair = np.where((state >= 0) & (code >= 0), (state << 32) | code, -1)
        return places(self.pair_hash, self.pair_buckets, 64, mix(pair.view(np.uint64)))

    def read(self, code: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word its own weight and its weight in the automaton, both without what is joined."""
        own = np.where(code >= 0, self.weight[np.maximum(code, 0)], 0.0) - self.total
        state = self.before(code, row)
        at = self.find(state, code)
        score = own + np.where(state >= 0, self.failure[np.maximum(state, 0)], 0.0)
        score[at >= 0] = self.arc[at[at >= 0]]
        return own, score


@dataclass(frozen=True)
class Tables:
    """The whole model, by the codes of its words, and how many words the training texts have."""

    words: DataFrame  # word, n, failure
    repeated: Broadcast  # the sketch of pairs that may have arcs
    rare_arcs: DataFrame  # first, second, gain: what an arc of a rare word adds to the failure arc and the second word's own weight
    size: int


def _batches(documents: DataFrame, text: str, rows_of, schema: str) -> DataFrame:
    """Run a function of a chunk that returns columns over the whole texts of a frame."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(text), SPACED_LOWER):
                columns = rows_of(chunk, batch.slice(chunk.start, chunk.rows))
                yield pa.RecordBatch.from_pydict({k: v if isinstance(v, (pa.Array, pa.ChunkedArray)) else pa.array(v) for k, v in columns.items()})
    return documents.mapInArrow(run, schema)


def lists(rows: int, row: np.ndarray, **columns: np.ndarray) -> pa.Array:
    """For each row, a list of its distinct values in some columns, and how many ``times`` each occurs."""
    (row, *values), times = distinct(row, *columns.values())
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)),
                                    pa.StructArray.from_arrays([pa.array(v) for v in (*values, times)], names=[*columns, "times"]))


def part_count(documents: DataFrame) -> int:
    """How many parts to shuffle the pairs of some texts in."""
    return 1 + (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES


def word_counts(training: DataFrame) -> DataFrame:
    """``word, n``: how often each word stands in the ``text`` column, by its hash; end marks included."""
    def count(chunk: Chunk, _) -> dict:
        word, n = np.unique(tokens(chunk)[0], return_counts=True)
        return {"word": word.view(np.int64), "n": n}
    return _batches(training.select("text"), "text", count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _look_up(rows: DataFrame, column: str, words: DataFrame, *values: Column) -> DataFrame:
    """Add values of the words in a column. Only frequent words could make one task large, and those are broadcast."""
    words, frequent = words.select(F.col("word").alias(column), *values), F.col(column) >= 0
    return (rows.where(frequent).join(F.broadcast(words.where(frequent)), column)
            .unionByName(rows.where(~frequent).join(words.where(~frequent), column)))


def learn(training: DataFrame, counts: DataFrame) -> tuple[Automaton, Tables]:
    """The automaton of all training texts: its frequent part, and its tables."""
    spark = training.sparkSession
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    divisor = size.n + size.words + 1
    known = counts.where((F.col("n") >= WORD_SHARE * size.n) | (F.col("word") == int(END))).toArrow()
    word, n = known["word"].to_numpy().view(np.uint64), known["n"].to_numpy()
    if not len(word):
        word, n = np.array([END]), np.array([0])
    order = np.argsort(word)
    word, n = word[order], n[order]
    nothing = np.zeros(0, np.int64)
    start = Automaton(word, buckets(word, 63), np.log10(n + 1), np.zeros(len(word), bool), nothing, nothing, nothing, nothing,
                      np.zeros(len(word)), np.log10(divisor))
    shared = spark.sparkContext.broadcast(start)
    repeated = spark.sparkContext.broadcast(repeated_cells(training))

    def pairs_of(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        key, row = tokens(chunk)
        code, again = shared.value.code(key), may_repeat(repeated.value, key, row)
        return shared.value.before(code, row)[again], code[again]

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = shared.value.code(batch.column("word").to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(code), batch.column("n")], names=["word", "n"])

    with tables.Scratch() as scratch:
        coded = scratch.keep(counts.select("word", "n").mapInArrow(recode, "word long, n long"), "coded-words")
        pairs = scratch.keep(count_pairs(training, pairs_of, part_count(training)), "word-pairs")
        pairs = scratch.keep(_look_up(pairs, "second", coded, (F.col("n") + 1).alias("smoothed")), "weighted-pairs")
        states = pairs.groupBy(F.col("first").alias("word")).agg(
            F.sum(F.col("times") - DISCOUNT).alias("used"), F.sum("smoothed").alias("reached"))
        # A state is left as often as its word stands in the texts; the end mark also begins each text.
        failure = F.log10((1 - F.col("used") / F.col("n")) / ((divisor - F.col("reached")) / divisor))
        words = tables.keep(coded.join(states, "word", "left").select("word", "n", failure.alias("failure")), "word-states")
        arc = F.log10((F.col("times") - DISCOUNT) / F.col("n"))
        # Rare arcs between frequent words are not kept: ``arc_gains`` counts them again where it needs them.
        is_frequent = F.col("times") >= PAIR_SHARE * size.n
        arcs = tables.keep(
            _look_up(pairs.where(is_frequent | F.expr("first < 0 OR second < 0")), "first", words, F.col("n"), F.col("failure"))
            .select("first", "second", "times", (arc - F.log10(F.col("smoothed") / divisor) - F.col("failure")).alias("gain")), "arcs")

    frequent = arcs.where(is_frequent).select(F.shiftleft("first", 32).bitwiseOR(F.col("second")).alias("pair"), "gain").toArrow()
    pair, gain = frequent["pair"].to_numpy(), frequent["gain"].to_numpy()
    pair_hash = mix(pair.view(np.uint64))  # no two pairs have the same
    order = np.argsort(pair_hash)
    pair, pair_hash, gain = pair[order], pair_hash[order], gain[order]
    left = words.where("word >= 0 AND failure IS NOT NULL").select("word", "failure").toArrow()
    start.failure[left["word"].to_numpy()] = left["failure"].to_numpy()
    start.is_state[left["word"].to_numpy()] = True
    arc = gain + start.failure[pair >> 32] + start.weight[pair & 0xFFFFFFFF] - start.total
    return (replace(start, pair=pair, pair_hash=pair_hash, pair_buckets=buckets(pair_hash, 64), arc=arc),
            Tables(words, repeated, arcs.where(~is_frequent).select("first", "second", "gain"), size.n))


def arc_gains(rows: DataFrame, shared: Broadcast, repeated: Broadcast) -> DataFrame:
    """``row_key, gain``: what the rare arcs between frequent words add to the score of each row of ``row_key, learned, text``.

    A part gets its pairs of all texts at once, so it counts those learned from and weighs the arcs in
    one go. The sums go back to the batch of texts that the pairs came from, not to each text alone.
    """
    parts = part_count(rows)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, keys, size, texts, number = [], [], 0, 0, TaskContext.get().partitionId() << 32
        def packed() -> pa.RecordBatch:
            columns = packed_pairs(*[np.concatenate(c) for c in zip(*held)], parts)
            sent = len(columns["part"])
            return pa.RecordBatch.from_pydict({**columns, "batch": np.full(sent, number), "keys": pa.array([np.concatenate(keys).tobytes()] + [None] * (sent - 1), pa.binary())})
        for batch in batches:
            for chunk in chunks(batch.column("text"), SPACED_LOWER):
                key, row = tokens(chunk)
                code = shared.value.code(key)
                state = shared.value.before(code, row)
                away = (state >= 0) & (code >= 0) & shared.value.is_state[np.maximum(state, 0)] & (shared.value.find(state, code) < 0)
                away &= may_repeat(repeated.value, key, row)
                part = batch.slice(chunk.start, chunk.rows)
                learned = part.column("learned").to_numpy(zero_copy_only=False).astype(np.int64)
                held.append((state[away], code[away], 2 * (texts + row[away]) + learned[row[away]]))
                keys.append(part.column("row_key").to_numpy())
                size, texts = size + len(held[-1][0]), texts + chunk.rows
                if size >= PAIRS_AT_ONCE:
                    yield packed()
                    held, keys, size, texts, number = [], [], 0, 0, number + 1
        if size:
            yield packed()

    def weigh(rows: pa.Table) -> pa.Table:
        first, second, value, source = unpacked_pairs(rows)
        at = pair_starts(first, second)
        times = np.repeat(np.add.reduceat(value & 1, at), np.diff(np.append(at, len(first))))
        arc = times >= LEAST_TIMES
        first, second, times, text, source = first[arc], second[arc], times[arc], value[arc] >> 1, source[arc]
        model = shared.value
        gain = np.log10((times - DISCOUNT) / np.round(10 ** model.weight[first] - 1)) - (model.weight[second] - model.total) - model.failure[first]
        order = pair_order(source, text)
        text, source, gain = text[order], source[order], np.rint(gain[order] / GAIN_UNIT).astype(np.int64)
        new = pair_starts(source, text) if len(text) else np.zeros(0, np.int64)
        gain = np.add.reduceat(gain, new) if len(text) else gain
        edges = np.searchsorted(source[new], np.arange(rows.num_rows + 1))
        cuts = [slice(a, b) for a, b in zip(edges, edges[1:])]
        return pa.table({"batch": rows["batch"], "keys": rows["keys"], "size": np.diff(edges).astype(np.int32),
                         "text": [pack(np.diff(text[new][c], prepend=0)) for c in cuts], "gain": [pack(gain[c]) for c in cuts]})

    def add(rows: pa.Table) -> pa.Table:
        keys = np.frombuffer(rows["keys"].drop_null()[0].as_buffer(), np.int64)
        total = np.zeros(len(keys), np.int64)
        for n, text, gain in zip(rows["size"], rows["text"], rows["gain"]):
            n = pa.array([n.as_py()])
            total[np.cumsum(unpack([text], n))] += unpack([gain], n)
        return pa.table({"row_key": keys, "gain": total * GAIN_UNIT})

    return (rows.mapInArrow(send, f"{PACKED}, batch long, keys binary").groupBy("part")
            .applyInArrow(weigh, "batch long, keys binary, size int, text binary, gain binary").groupBy("batch")
            .applyInArrow(add, "row_key long, gain double"))


def score(documents: DataFrame, learns: Column) -> DataFrame:
    """Per row of ``doc_id, text``: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the rows for which ``learns`` holds. ``base_score`` is
    the sum of the words' own weights, ``score`` that of the automaton.
    """
    rows = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    training = documents.where(learns)
    with tables.Scratch() as scratch:
        model, rest = learn(training, scratch.keep(word_counts(training), "word-counts"))
    shared, repeated = documents.sparkSession.sparkContext.broadcast(model), rest.repeated

    def read(chunk: Chunk, batch: pa.RecordBatch) -> dict:
        key, row = tokens(chunk)
        code = shared.value.code(key)
        own, whole = shared.value.read(code, row)
        sums = lambda values: np.bincount(row, values, chunk.rows)
        known = (code >= 0) & (shared.value.weight[np.maximum(code, 0)] > 0)
        state = shared.value.before(code, row)
        away = ((state < 0) | (code < 0)) & ((state < 0) | shared.value.is_state[np.maximum(state, 0)])
        away[away] = may_repeat(repeated.value, key, row)[away]
        return {"doc_id": batch.column("doc_id"), "row_key": batch.column("row_key"), "n_tokens": np.bincount(row, minlength=chunk.rows),
                "n_known": sums(known).astype(np.int64), "base": sums(own), "whole": sums(whole),
                "words": lists(chunk.rows, row[code < 0], word=code[code < 0]),
                "pairs": lists(chunk.rows, row[away], first=state[away], second=code[away])}

    kind = documents.schema["doc_id"].dataType.simpleString()
    # Texts are read once for all that is joined, and what they leave to join is kept.
    read_rows = tables.keep(_batches(rows, "text", read, f"doc_id {kind}, row_key long, n_tokens long, n_known long, base double, whole double, "
                                     "words array<struct<word:long,times:long>>, pairs array<struct<first:long,second:long,times:long>>"), "read-texts")
    times, none = F.col("times"), F.lit(0)
    of_words = (read_rows.select("row_key", F.inline("words")).join(rest.words, "word")
                .select("row_key", none.alias("copies"), times.alias("known"), (times * F.log10(F.col("n") + 1)).alias("weight"),
                        (times * F.coalesce("failure", none)).alias("gain")))
    of_pairs = (read_rows.select("row_key", F.inline("pairs")).join(rest.rare_arcs, ["first", "second"])
                .select("row_key", none.alias("copies"), none.alias("known"), none.alias("weight"), (times * F.col("gain")).alias("gain")))
    learned = documents.select(F.xxhash64("doc_id", "text").alias("row_key"), F.coalesce(learns, F.lit(False)).alias("learned"), "text")
    of_arcs = arc_gains(learned, shared, repeated).select("row_key", none.alias("copies"), none.alias("known"), none.alias("weight"), "gain")
    # Rows that repeat as a whole are summed together; each has its share.
    copies = read_rows.select("row_key", F.lit(1).alias("copies"), none.alias("known"), none.alias("weight"), none.alias("gain"))
    joined = (copies.unionByName(of_words).unionByName(of_pairs).unionByName(of_arcs).groupBy("row_key")
              .agg(F.sum("copies").alias("copies"), *[F.sum(c).alias(c) for c in ("known", "weight", "gain")]))
    share = lambda name: F.col(name) / F.col("copies")
    return (read_rows.drop("words", "pairs").join(joined, "row_key")
            .select("doc_id", "n_tokens", (F.col("n_known") + F.round(share("known"))).cast("long").alias("n_known"),
                    F.lit(rest.size).cast("long").alias("train_tokens"), (F.col("base") + share("weight")).alias("base_score"),
                    (F.col("whole") + share("weight") + share("gain")).alias("score")))


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability, under a model of all documents outside the held-out seventh."""
    held_out = tables.fold("doc_id", 7, 2)
    found = score(tables.read(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
