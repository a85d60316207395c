"""Language prediction, filter audit and manifest against plain versions, on rows that the tests make up."""

import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickerforge.llm import filter_audit, language_id, manifest, tables

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, part string, failed string, score double, hash string"
LABELS = "doc_id long, quality int, toxic int, lang string"


def frame(spark, rows):
    """``doc_id, text, lang, source, n_chars`` with columns whose names the operators use too."""
    return spark.createDataFrame([(*r, "p", "f", 0.5, "h") for r in rows], DOCUMENTS).repartition(3)


# Languages ---------------------------------------------------------------------

def prose(rng, letters, words):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(words))


def test_phrases_are_the_longest_that_the_sample_holds():
    rng = random.Random(2)
    for _ in range(60):
        sample, text = ("".join(rng.choice("abc d") for _ in range(n)) for n in (rng.randint(1, 60), rng.randint(1, 40)))
        sample, text = (re.sub(" +", " ", t) for t in (sample, text + "z" * rng.randint(0, 2)))
        found, at = 0, 0
        while at < len(text):
            n = 1
            while at + n < len(text) and text[at: at + n + 1] in sample:
                n += 1
            at, found = at + n, found + 1
        automaton = language_id.build("x", sample.encode())
        symbols, bounds = language_id.symbols(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
        assert automaton.phrases(symbols, bounds[:1], np.diff(bounds)).tolist() == [found]


def test_languages(spark):
    rng = random.Random(3)
    letters = {"aa": "aeioklm", "bb": "aeiotsřж", "cc": "uyzxwq"}
    rows = [(i, prose(rng, letters[lang], rng.randint(3, 80)), lang, None, None) for i, lang in enumerate(rng.choices(list(letters), k=400))]
    rows += [(400, prose(rng, letters["cc"], 30_000), "cc", None, None), (401, None, "aa", None, None), (402, " 12 $%\n", "aa", None, None),
             (403, "", None, None, None), (None, prose(rng, letters["bb"], 50), None, None, None), (0, rows[0][1], rows[0][2], None, None)]
    documents = frame(spark, rows)
    learned = language_id.learn(documents.where(F.col("doc_id") % 2 == 0))
    assert [a.language for a in learned] == ["aa", "bb", "cc"]
    found = {}
    for r in language_id.predict(documents, learned).collect():
        assert 0 <= r.score <= 1
        assert found.setdefault(r.doc_id, (r.lang_pred, r.score)) == (r.lang_pred, r.score)
    assert found[401] == found[402] == found[403] == ("und", 0.0)
    assert found[None][0] == "bb" and found[400][0] == "cc"
    judged = [r for r in rows[:400] if r[0] % 2]
    assert sum(found[r[0]][0] == r[2] for r in judged) >= 0.97 * len(judged)
    assert {r.lang_pred for r in language_id.predict(documents, []).collect()} == {"und"}
    assert language_id.predict(documents.limit(0), language_id.learn(documents.limit(0))).count() == 0


def test_long_texts_are_parsed_whole():
    """The middle of a long text decides where both ends are of another language."""
    rng = random.Random(5)
    automata = [language_id.build(name, prose(rng, letters, 3000).encode()) for name, letters in (("aa", "aeiokl"), ("bb", "uyzxwq"))]
    text = prose(rng, "aeiokl", 500) + prose(rng, "uyzxwq", 9000) + prose(rng, "aeiokl", 500)
    best, _ = language_id.judge(pa.array(["", text, text[:900]]), automata)
    assert best.tolist()[1:] == [1, 0]


# Filters -----------------------------------------------------------------------

def test_positional_popcount():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 4, 5, 100, 4097):
        words = rng.integers(0, 1 << 32, n, dtype=np.uint32)
        assert filter_audit.positional_popcount(words).tolist() == [int((words >> np.uint32(i) & np.uint32(1)).sum()) for i in range(32)]


def plain_audit(rows, labels):
    first, marks = {}, {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, good, toxic, _ in labels:
        old = marks.get(i, (False, False))
        marks[i] = (old[0] or good == 1, old[1] or toxic == 1)
    parts = {}
    for i, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                  "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and first[text] < i}
        parts.setdefault(lang or "", []).append((failed, *(marks.get(i, (False, False)) if i is not None else (False, False))))
    out = {}
    for part, documents in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left, gone = documents, []
            for step, name in enumerate(order, 1):
                removed = [d for d in left if d[0][name]]
                redundant = sum(d[0][name] for d in gone)
                left, gone = [d for d in left if not d[0][name]], gone + removed
                total[name] += len(removed)
                out[part, "".join(order), step] = [len(left), len(removed), redundant, sum(d[0][name] and sum(d[0].values()) == 1 for d in documents),
                                                   sum(d[1] for d in removed), sum(d[2] for d in removed)]
        for (p, order, step), figures in out.items():
            if p == part:
                figures.append(total[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_filter_audit(spark):
    rng = random.Random(6)
    texts = [None, "", " \t", "é" * 300, "A b", "x | y"]
    for _ in range(60):
        words = [f"w{rng.randint(0, rng.choice([30, 2000]))}" for _ in range(rng.choice([150, 199, 200, 201, 400]))]
        texts.append(" ".join(words) + rng.choice(["", " #", " UPPER CASE WORDS" * 5]))
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), "s", 1) for i in range(200)]
    rows += [(None, texts[7], "en", None, None), (None, texts[7], None, None, None), rows[5], rows[5]]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1]), "x") for i in range(0, 150)] + [(3, 1, 1, "x"), (None, 1, 1, "x"), (9999, 1, 1, "x")]
    found = filter_audit.audit(frame(spark, rows), spark.createDataFrame(labels, LABELS)).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == plain_audit(rows, labels)
    assert len(found) == 3 * 600
    assert filter_audit.audit(frame(spark, rows).limit(0), spark.createDataFrame(labels, LABELS)).count() == 0


# Manifest ----------------------------------------------------------------------

def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_manifest(rows, claimed):
    """Every row's proof by walking up whole trees."""
    def leaf(row):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], row[1])])

    def levels(nodes):
        out = [nodes]
        while len(out[-1]) > 1:
            out.append([digest(*out[-1][i: i + 3]) for i in range(0, len(out[-1]), 3)])
        return out

    def siblings(tree, place):
        out = []
        for nodes in tree[:-1]:
            first = place - place % 3
            out.append((nodes[first:place], nodes[place + 1: first + 3]))
            place //= 3
        return out

    sources = {}
    for row in rows:
        sources.setdefault(row[3], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for rows_of in sources.values():
        rows_of.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    trees = {s: levels([leaf(r) for r in sources[s]]) for s in order}
    top = levels([trees[s][-1][0] for s in order])
    out = []
    for k, source in enumerate(order):
        for place, row in enumerate(sources[source]):
            way = siblings(trees[source], place) + siblings(top, k)
            node = leaf((row[0], claimed(row), *row[2:]))
            for before, after in way:
                node = digest(*before, node, *after)
            out.append((row[0], leaf(row), trees[source][-1][0], top[-1][0], digest(*[n for b, a in way for n in b + a]), node, node == top[-1][0]))
    return sorted(out, key=repr)


def test_manifest(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice([None, "", "one\ntwo", "é\n", "plain", "\r\n"]), rng.choice(["en", None]), "hot", i % 7) for i in range(14_000)]
    rows += [(20_000 + i, "a\nb", "en", s, None) for i, s in enumerate([None, None, "", "-", "é", "Z", "z", "z", "a", "a", "a", "a", "=", "one"])]
    rows += [(None, "no\nid", None, "z", None), (None, "no\nid", None, "z", None), rows[3], (4, "same id", None, "hot", 0)]
    changed = lambda r: r[1].replace("\n", "") if r[1] and r[0] is not None and zlib.crc32(str(r[0]).encode()) % 2 == 0 else r[1]
    claimed = F.when(tables.fold("doc_id", 2, 0), F.translate("text", "\n", "")).otherwise(F.col("text"))
    found = sorted((tuple(r) for r in manifest.manifest(frame(spark, rows), claimed).collect()), key=repr)
    assert found == plain_manifest(rows, changed)
    untouched = manifest.manifest(frame(spark, rows[-9:])).collect()
    assert len(untouched) == 9 and all(r.verified and r.folded_root == r.root for r in untouched)
    assert manifest.manifest(frame(spark, rows[:1]).limit(0)).count() == 0
    (alone,) = manifest.manifest(frame(spark, rows[:1])).collect()
    assert alone.leaf == alone.subroot == alone.root and alone.proof_sha256 == digest()


def test_multiproof_of_scattered_leaves():
    """Any set of leaves gets all its proofs from the fewest nodes."""
    rng = random.Random(9)
    for size in (1, 2, 3, 4, 10, 28, 100):
        tree = [[str(i) for i in range(size)]]
        while len(tree[-1]) > 1:
            tree.append([digest(*tree[-1][i: i + 3]) for i in range(0, len(tree[-1]), 3)])
        places = rng.sample(range(size), min(size, 5))
        wanted = manifest.missing_nodes(np.unique(places), size)
        assert all(not any(place * 3 ** level <= p < (place + 1) * 3 ** level for p in places) for level, place in wanted)
        missing = {(level, place): tree[level][place] for level, place in wanted}
        found = dict(manifest.proofs({p: tree[0][p] for p in places}, missing, size))
        assert sorted(found) == sorted(places)
        assert all(manifest.fold(str(p), way) == tree[-1][0] for p, way in found.items())
