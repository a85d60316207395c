"""The language of whole texts, by how well text of each language explains them.

For each language a suffix automaton is built over a bounded sample of its labelled
text: it accepts exactly what stands anywhere in the sample. A text is then parsed
against each automaton, left to right, into the longest phrases that the sample
contains (cross-parsing). Text in the sample's language falls into few long phrases,
other text into many short ones. A phrase costs as many bits as it takes to point into
the sample; the language whose phrases cost least wins, and ties go to the name that
sorts first.

Texts are read lower-cased, as UTF-8 bytes; every run of ASCII characters other than
letters counts as one separator. Long texts are parsed whole, in stretches side by side,
which costs at most one phrase more for each.

The sample: of each language, ``SAMPLE_ROWS`` rows, chosen by hash, give a stretch each.
A null text, or one without any letter, gets ``und`` and the score 0, and so do all
texts where nothing was learned. Rows without an id or a language teach nothing;
repeated rows get the same prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.llm import tables

SAMPLE_ROWS = 256  # labelled rows per language that the sample is taken from
SAMPLE_CHARS = 160  # characters that each of them gives
STRETCH = 1024  # symbols of a text that are parsed in one go
BATCH_BYTES = 1 << 21
UNKNOWN = "und"

NEW_PHRASE = np.int32(1 << 30)
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:128] = 32
_FOLDED[97:123] = np.arange(97, 123)


def symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of some texts with each run of separators as one, and where each text then begins and ends."""
    folded = _FOLDED[data]
    keep = np.ones(len(folded), bool)
    keep[1:] = (folded[1:] != 32) | (folded[:-1] != 32)
    return folded[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


@dataclass(frozen=True)
class Automaton:
    """Transitions of a language's suffix automaton, one row of ``width`` numbers per state.

    Each number is the first place of the next state's row. Where no transition exists,
    it is the one from the start state, marked as the beginning of a new phrase.
    """

    language: str
    symbol: np.ndarray  # column of each byte
    step: np.ndarray
    bits: float  # cost of a phrase

    def phrases(self, text: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Phrases of each stretch of a text; stretches come longest first."""
        state, count = np.zeros(len(start), np.int32), np.zeros(len(start), np.int64)
        code = self.symbol[text]
        active = len(start) - np.searchsorted(length[::-1], np.arange(length[0] if len(length) else 0), "right")
        for at, lanes in enumerate(active):
            found = self.step[state[:lanes] + code[start[:lanes] + at]]
            count[:lanes] += found >> 30
            state[:lanes] = found & (NEW_PHRASE - 1)
        return count


def build(language: str, sample: bytes) -> Automaton:
    """The suffix automaton of a sample of text, grown symbol by symbol."""
    text, _ = symbols(np.frombuffer(sample, np.uint8), np.array([0]))
    known = np.unique(text)
    width = len(known) + 1
    symbol = np.full(256, width - 1, np.int32)
    symbol[known] = np.arange(len(known))
    arcs, suffix, longest, last = [{}], [-1], [0], 0
    for c in symbol[text].tolist():
        new = len(arcs)
        arcs.append({})
        longest.append(longest[last] + 1)
        suffix.append(0)
        state = last
        while state >= 0 and c not in arcs[state]:
            arcs[state][c] = new
            state = suffix[state]
        if state >= 0:
            target = arcs[state][c]
            if longest[target] > longest[state] + 1:
                # The target also stands for longer text, so the shorter gets a state of its own.
                copy = len(arcs)
                arcs.append(dict(arcs[target]))
                longest.append(longest[state] + 1)
                suffix.append(suffix[target])
                suffix[target] = copy
                while state >= 0 and arcs[state].get(c) == target:
                    arcs[state][c] = copy
                    state = suffix[state]
                target = copy
            suffix[new] = target
        last = new
    step = np.zeros((len(arcs), width), np.int32)
    for state, row in enumerate(arcs):
        step[state, list(row.keys())] = np.array(list(row.values()), np.int32) * width
    first = step[0] | NEW_PHRASE
    step = np.where(step == 0, first, step)
    step[0] = first
    return Automaton(language, symbol, step.ravel(), float(np.log2(len(text) + 1)))


def learn(training: DataFrame) -> list[Automaton]:
    """One automaton for each value of ``lang`` in ``doc_id, text, lang``, built where Spark puts the language."""
    rows = training.where("doc_id IS NOT NULL AND lang IS NOT NULL")
    # One row for each hash bucket: the choice combines before the shuffle and reads no text.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_ROWS))
    chosen = rows.groupBy("lang", bucket.alias("bucket")).agg(F.min_by("doc_id", F.xxhash64("doc_id", F.lit(1))).alias("doc_id"))
    # A stretch from the middle: at most SAMPLE_CHARS characters of SAMPLE_ROWS rows per language.
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - SAMPLE_CHARS) / 2).cast("int"))
    sample = (rows.join(F.broadcast(chosen), ["doc_id", "lang"])
              .select("lang", "doc_id", F.lower(F.substring("text", middle, F.lit(SAMPLE_CHARS))).alias("text"))
              .groupBy("lang", "doc_id").agg(F.min("text").alias("text")))

    def grow(texts: pd.DataFrame) -> pd.DataFrame:
        texts = texts.sort_values("doc_id")
        made = build(texts["lang"].iloc[0], "\n".join(texts["text"].dropna()).encode())
        return pd.DataFrame({"lang": [made.language], "symbol": [made.symbol.tobytes()], "step": [made.step.tobytes()], "bits": [made.bits]})

    found = sample.groupBy("lang").applyInPandas(grow, "lang string, symbol binary, step binary, bits double").collect()
    return [Automaton(r.lang, np.frombuffer(r.symbol, np.int32), np.frombuffer(r.step, np.int32), r.bits) for r in sorted(found)]


def judge(texts: pa.Array, automata: list[Automaton]) -> tuple[np.ndarray, np.ndarray]:
    """For each text the place of the language that explains it best, and that language's share of the odds."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    text, bounds = symbols(data, offsets - offsets[0])
    pieces = -(-np.diff(bounds) // STRETCH)
    row = np.repeat(np.arange(len(texts)), pieces)
    start = bounds[row] + STRETCH * (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    length = np.minimum(bounds[row + 1] - start, STRETCH)
    order = np.argsort(-length, kind="stable")
    bits = np.array([np.bincount(row[order], a.phrases(text, start[order], length[order]), len(texts)) * a.bits for a in automata])
    best = bits.argmin(0)
    return best, 1 / np.exp2(np.maximum(bits.min(0) - bits, -1000)).sum(0)


def predict(documents: DataFrame, automata: list[Automaton]) -> DataFrame:
    """Per row of ``doc_id, text``: ``doc_id, lang_pred, score``."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(automata)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([a.language for a in shared.value] or [UNKNOWN], object)
        for batch in batches:
            start, sizes = 0, np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
            while start < batch.num_rows:
                before = sizes[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(sizes, before + BATCH_BYTES, "right")))
                part = batch.slice(start, stop - start)
                start = stop
                best, share = np.zeros(part.num_rows, int), np.zeros(part.num_rows)
                if shared.value:
                    best, share = judge(part.column("text"), shared.value)
                has_letter = part.column("has_letter").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.where(has_letter, names[best], UNKNOWN), pa.string()),
                     pa.array(np.where(has_letter, share, 0.0))], names=["doc_id", "lang_pred", "score"])

    # Only letters tell languages apart; any script's count.
    text = F.lower(F.coalesce("text", F.lit("")))
    return (documents.select("doc_id", text.alias("text"), text.rlike(r"\p{L}").alias("has_letter"))
            .mapInArrow(read, f"doc_id {kind}, lang_pred string, score double"))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the labelled documents outside the held-out quarter."""
    documents, held_out = tables.read(spark, folder, "documents"), tables.fold("doc_id", 4, 2)
    found = predict(documents, learn(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
