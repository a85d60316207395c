"""Licence names, notices and texts in documents, found with suffix automata of licence words.

The templates are whole licences and the notices that refer to them, each in a
suffix automaton of its own. Runs of four words that some template contains mark
the parts of a text worth reading. Those are streamed through the automata of the
templates that hold such a run, which give, at every word, the longest stretch
ending there that the template contains. Stretches are chained, in the template's
order and with small gaps, into spans. Where spans of several templates lie on
each other, the one with most words stays, then the one that covers most of its
template; so near-identical licences are told apart. A span that covers enough of
its template, or is long enough, adds the template's label.

Null and empty texts have no words, places or labels, and a score of 0. Repeated
rows are each scanned. Only the id and the text are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.llm import tables
from tickerforge.llm.words import PLAIN_LOWER, chunks

# Names of licences, each with the label its places give.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Whole licences in the folder licence_texts, each with its label.
TEXTS = {
    "agpl-3": "agpl", "apache-2.0": "apache", "bsd-3": "bsd", "cc-by-4.0": "cc-by", "cc0-1.0": "cc0", "gpl-2": "gpl", "gpl-3": "gpl",
    "isc": "isc", "lgpl-2.1": "lgpl", "lgpl-3": "lgpl", "mit": "mit", "mpl-2.0": "mpl", "unlicense": "unlicense",
}

# Notices as their publishers word them for use in files, by label.
NOTICES = {
    "agpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer.""",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "lgpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}

LEAST_STRETCH = 4  # words that a stretch needs to join a chain
MOST_GAP = 12  # words of the text between two stretches of a chain
LEAST_COVER = 0.5  # part of a template that a span covers to add its label
LEAST_WORDS = 40  # or how many of its words, as parts of long licences also stand alone


def templates() -> list[tuple[str, str]]:
    """Label and text of every notice and licence."""
    folder = resources.files("tickerforge.llm") / "licence_texts"
    return [*NOTICES.items(), *((label, (folder / f"{name}.txt").read_text(encoding="utf-8")) for name, label in TEXTS.items())]


class SuffixAutomaton:
    """All stretches of a number sequence; each state knows where one of its stretches ends."""

    def __init__(self, sequence: list[int]):
        self.next, self.link, self.length, self.end = [{}], [-1], [0], [-1]
        last = 0
        for at, number in enumerate(sequence):
            last = self._add(last, number, at)

    def _state(self, moves: dict, link: int, length: int, end: int) -> int:
        for values, value in zip((self.next, self.link, self.length, self.end), (moves, link, length, end)):
            values.append(value)
        return len(self.next) - 1

    def _add(self, last: int, number: int, at: int) -> int:
        new = self._state({}, 0, self.length[last] + 1, at)
        p = last
        while p >= 0 and number not in self.next[p]:
            self.next[p][number] = new
            p = self.link[p]
        if p >= 0:
            q = self.next[p][number]
            if self.length[q] > self.length[p] + 1:
                copy = self._state(dict(self.next[q]), self.link[q], self.length[p] + 1, self.end[q])
                while p >= 0 and self.next[p].get(number) == q:
                    self.next[p][number] = copy
                    p = self.link[p]
                self.link[q] = copy
                q = copy
            self.link[new] = q
        return new

    def stretches(self, numbers: list[int]) -> Iterator[tuple[int, int]]:
        """After each number: how long a stretch ends with it, and where that stretch ends in the sequence."""
        state = length = 0
        for number in numbers:
            while state and number not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if number in self.next[state]:
                state, length = self.next[state][number], length + 1
            yield length, self.end[state]


class Scanner:
    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]]):
        keys = [np.concatenate([c.key for c in chunks(pa.array([t]), PLAIN_LOWER)]) for t in [*phrases, *(t for _, t in notices)]]
        self.known = np.unique(np.concatenate(keys))
        sequences = [np.searchsorted(self.known, key) for key in keys]
        self.phrases = list(zip(sequences, phrases.values()))
        self.labels, sequences = [label for label, _ in notices], sequences[len(phrases):]
        self.sizes = [len(s) for s in sequences]
        self.automata = [SuffixAutomaton(s.tolist()) for s in sequences]
        # Each run of words in any template, and the templates that hold it as bits.
        runs = [np.unique(self.runs(s)) for s in sequences]
        self.run, place = np.unique(np.concatenate(runs), return_inverse=True)
        self.holders = np.zeros(len(self.run), object)
        np.bitwise_or.at(self.holders, place, np.repeat(np.array([1 << i for i in range(len(runs))], object), [len(r) for r in runs]))

    def runs(self, numbers: np.ndarray) -> np.ndarray:
        """A number for each run of LEAST_STRETCH words; vocabularies below 55,000 words give each run its own."""
        count = max(len(numbers) - LEAST_STRETCH + 1, 0)
        found = np.zeros(count, np.int64)
        for i in range(LEAST_STRETCH):
            found = found * (len(self.known) + 1) + numbers[i: i + count]
        return found

    def scan(self, key: np.ndarray) -> tuple[list[dict], list[dict]]:
        """Places of phrases and spans of templates in one text's word hashes."""
        numbers = np.minimum(np.searchsorted(self.known, key), len(self.known) - 1)
        numbers[self.known[numbers] != key] = len(self.known)
        places = []
        for phrase, label in self.phrases:
            at = np.flatnonzero(numbers[: max(len(numbers) - len(phrase) + 1, 0)] == phrase[0])
            for i in range(1, len(phrase)):
                at = at[numbers[at + i] == phrase[i]]
            places += [{"label": label, "word": word} for word in at.tolist()]
        runs = self.runs(numbers)
        found = np.minimum(np.searchsorted(self.run, runs), len(self.run) - 1)
        hits = np.flatnonzero(self.run[found] == runs)
        spans = []
        # Hits further apart than a chain's gap cannot share a span.
        for part in np.split(hits, np.flatnonzero(np.diff(hits) > MOST_GAP + LEAST_STRETCH) + 1) if len(hits) else ():
            first, held = int(part[0]), int(np.bitwise_or.reduce(self.holders[found[part]]))
            words = numbers[first: part[-1] + LEAST_STRETCH].tolist()
            spans += self.best([s for i in range(len(self.labels)) if held >> i & 1 for s in self.chain(i, first, words)])
        return sorted(places, key=lambda p: p["word"]), spans

    def chain(self, template: int, start: int, numbers: list[int]) -> list[dict]:
        """Join stretches that follow each other in a template and in the text."""
        pieces, before = [], (0, -1)
        for i, (length, end) in enumerate([*self.automata[template].stretches(numbers), (0, -1)]):
            if before[0] >= LEAST_STRETCH and length != before[0] + 1:
                pieces.append((start + i - before[0], before[0], before[1] - before[0] + 1))
            before = (length, end)
        spans, span = [], None
        for first, length, at in pieces:
            if span and first - span["last"] <= MOST_GAP and at < span["at"] and length < span["words"]:
                # A short stretch that the template repeats does not end a longer span.
                continue
            if span is None or first - span["last"] > MOST_GAP or at < span["at"]:
                span = {"first": first, "words": 0}
                spans.append(span)
            new = length if span["words"] == 0 else min(length, at + length - span["at"], first + length - 1 - span["last"])
            span.update(last=first + length - 1, at=at + length, words=span["words"] + max(new, 0))
        return [{"label": self.labels[template], "first": s["first"], "last": s["last"], "words": s["words"],
                 "cover": min(1.0, s["words"] / self.sizes[template])} for s in spans]

    @staticmethod
    def best(spans: list[dict]) -> list[dict]:
        """Drop spans that lie by half or more on a better one."""
        kept = []
        for s in sorted(spans, key=lambda s: (-s["words"], -s["cover"], s["first"])):
            if all(2 * (min(s["last"], k["last"]) - max(s["first"], k["first"]) + 1) < s["last"] - s["first"] + 1 for k in kept):
                kept.append(s)
        return sorted(kept, key=lambda s: s["first"])


@cache
def _scanner(phrases: tuple, notices: tuple) -> Scanner:
    return Scanner(dict(phrases), list(notices))


def scan(documents: DataFrame) -> DataFrame:
    """Per row of ``doc_id, text``: ``doc_id, n_words``, the ``places`` of phrases and the ``spans`` of templates."""
    place = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
    span = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("words", pa.int64()), ("cover", pa.float64())]))
    given = tuple(PHRASES.items()), tuple(templates())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(*given)
        for batch in batches:
            for chunk in chunks(batch.column(1), PLAIN_LOWER):
                found = [scanner.scan(chunk.key[a:b]) for a, b in zip(chunk.bounds, chunk.bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.start, chunk.rows), pa.array(chunk.counts.astype(np.int64)),
                     pa.array([x[0] for x in found], place), pa.array([x[1] for x in found], span)],
                    names=["doc_id", "n_words", "places", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, places array<struct<label:string,word:long>>, "
             "spans array<struct<label:string,first:long,last:long,words:long,cover:double>>")


def licences(documents: DataFrame) -> DataFrame:
    """Every document's licence names and notices: where names stand, all labels, and how much of a template is there."""
    names = F.array_sort(F.array_distinct("places.label"))
    notices = F.filter("spans", lambda s: (s["cover"] >= LEAST_COVER) | (s["words"] >= LEAST_WORDS))
    return scan(documents).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        F.array_join(names, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(names, notices["label"])), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.cover"), F.lit(0.0))).alias("score"))


def run_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences of every document."""
    return licences(tables.read(spark, folder, "documents"))
