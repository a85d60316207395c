"""Corpus operators against plain versions, on small rows that the tests make up."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickerforge.llm import decontaminate, language_model, licences, mixing, neighbours, ngram_join, page_text, passages, quality, toxicity, words

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, shared passages, near copies, an empty and a null text, and a very long one."""
    rng = random.Random(4)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared, base = prose(80), prose(300)
    found = [None, "", " \t\n", "one", "one two", prose(30_000), base, base]
    found += [f"{prose(40)} {shared}\n{prose(20)}" for _ in range(12)]
    for _ in range(15):
        near = base.split(" ")
        near[rng.randrange(300)] = "changed"
        found.append(" ".join(near))
    return found + [prose(rng.randint(1, 200)) for _ in range(25)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None, f"s{i % 4}" if i % 9 else None, None, 0.5, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_match_regular_expressions():
    rng = random.Random(1)
    for _ in range(200):
        column = [None if rng.random() < 0.1 else "".join(rng.choice("ab AZ\t\n.é0-ß#") for _ in range(rng.randint(0, 12)))
                  for _ in range(rng.randint(1, 9))]
        for separators, pattern, change in ((words.SPACED, SPACED, lambda x: x or ""), (words.PLAIN_LOWER, PLAIN, lower)):
            got = [[change(c.text(i, i).decode()) for i in range(c.bounds[r], c.bounds[r + 1])]
                   for c in words.chunks(pa.array(column, pa.string()), separators) for r in range(c.rows)]
            assert got == [pattern.findall(change(x)) for x in column]


def test_repeated_passages(documents, texts, empty):
    first, split = {}, [SPACED.findall(t or "") for t in texts]
    for i, w in enumerate(split):
        for s in range(len(w) - 49):
            first.setdefault(tuple(w[s:s + 50]), i)
    want = {}
    for i, w in enumerate(split):
        gone = {s + k for s in range(len(w) - 49) if first[tuple(w[s:s + 50])] < i for k in range(50)}
        want[i] = " ".join(x for k, x in enumerate(w) if k not in gone)
    out = {r.doc_id: r.text for r in passages.remove_repeats(documents).collect()}
    for i, w in enumerate(split):
        kept = " ".join(SPACED.findall(out[i] or "")) if i in out else ""
        assert kept == want[i]
        assert i in out or w
    assert passages.remove_repeats(empty).columns == empty.columns
    assert passages.remove_repeats(empty).count() == 0


def test_near_duplicates(documents, texts, empty):
    sets = []
    for t in texts:
        w = SPACED.findall(lower(t))
        sets.append({tuple(w[k:k + 3]) for k in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()})
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(documents, 3, 90).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert ngram_join.near_duplicates(empty, 3, 90).count() == 0


def test_large_groups_are_compared_in_blocks(documents, monkeypatch):
    whole = sorted(map(tuple, ngram_join.near_duplicates(documents, 3, 90).collect()))
    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    assert sorted(map(tuple, ngram_join.near_duplicates(documents, 3, 90).collect())) == whole


def test_repeated_ids_leave_one_row(spark, documents, texts, scratch):
    rows = documents.where("doc_id IN (5, 20, 40, 41)")
    shorter = rows.where("doc_id = 40").withColumn("text", F.lit("a shorter text"))
    nameless = rows.where("doc_id = 41").withColumn("doc_id", F.lit(None).cast("long"))
    given = rows.unionByName(rows.where("doc_id = 5")).unionByName(shorter).unionByName(shorter).unionByName(nameless).unionByName(nameless)
    left = corpus_pipeline.drop_near_duplicates(spark, given, scratch)
    assert left.columns == documents.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, texts[41])] * 2 + [(i, texts[i]) for i in (5, 20, 40, 41)]


def test_contamination(spark, documents, texts, empty):
    long, short = PLAIN.findall(lower(texts[8]))[30:60], PLAIN.findall(lower(texts[20]))[5:9]
    items = [(1, " ".join(long)), (2, " ".join(short)), (3, None), (4, "nowhere to be found"), (2, " ".join(short)), (10, " ".join(long[:12]))]
    windows = {}
    for i, t in items:
        w = PLAIN.findall(lower(t))
        for s in range(max(len(w) - 10, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[s:s + 10]), set()).add(str(i))
    want = {}
    for i, t in enumerate(texts):
        w, hit, found = PLAIN.findall(lower(t)), set(), set()
        for size in {len(x) for x in windows}:
            for s in range(len(w) - size + 1):
                if tuple(w[s:s + size]) in windows:
                    hit |= set(range(s, s + size))
                    found |= windows[tuple(w[s:s + size])]
        want[i] = (len(w), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.contamination(documents, benchmark).collect()}
    assert got == want
    assert decontaminate.contamination(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.contamination(empty, benchmark).count() == 0


def test_contaminated_rows_go_by_their_text(spark, scratch):
    item = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"so {item}"), (None, "clean"), (None, None), (1, f"{item} so"), (1, "clean too"), (2, "clean")]
    left = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert sorted(map(repr, map(tuple, left.collect()))) == sorted(map(repr, [rows[i] for i in (1, 2, 4, 5)]))


def test_mix_meets_targets(documents, texts, empty):
    # Whole copies of one text that outweighs the rest of its source cannot come near any target.
    documents = documents.where("doc_id <> 5")
    rows = mixing.mix(documents).collect()
    assert [r["size"] for r in sorted(rows)] == [len(SPACED.findall(t or "")) for i, t in enumerate(texts) if i != 5]
    total = sum(r["size"] for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * total)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].target <= 2 * own[0].source_size * (1 + 1e-9)
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 200
    assert all(0 <= r.copies <= 2 for r in rows)
    assert sorted(rows) == sorted(mixing.mix(documents).collect())
    assert mixing.mix(empty).count() == 0


def test_language_model(documents, texts, empty):
    counts = Counter(w for i, t in enumerate(texts) if i % 3 for w in [*SPACED.findall(lower(t)), None])
    size = math.log10(sum(counts.values()) + len(counts) + 1)
    for row in language_model.score(documents, documents["doc_id"] % 3 != 0).collect():
        w = [*SPACED.findall(lower(texts[row.doc_id])), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(w), sum(x in counts for x in w), sum(counts.values()))
        assert row.base_score == pytest.approx(sum(math.log10(counts[x] + 1) - size for x in w))
        assert row.score < 0
    assert language_model.score(empty, empty["doc_id"] > 0).count() == 0


def test_automaton_probabilities_sum_to_one(documents, texts):
    counts = language_model.word_counts(documents)
    model, _ = language_model.learn(documents, counts)
    assert model.is_state.any() and len(model.pair)
    state = int(model.pair[0] >> 32)
    place = np.arange(len(model.word))
    own = 10 ** (model.weight - model.total)
    at = model.pair[(model.pair >> 32) == state] & 0xFFFFFFFF
    whole = own * 10 ** model.failure[state]
    whole[at] = 10 ** model.arc[(model.pair >> 32) == state]
    unseen = (1 - own.sum()) * 10 ** model.failure[state]
    assert len(place) == len(own) and whole.sum() + unseen == pytest.approx(1)


def test_sketch_passes_all_repeated_pairs(documents, texts, empty, monkeypatch):
    monkeypatch.setattr(language_model, "CELLS_AT_ONCE", 100)
    bits = language_model.repeated_cells(documents)
    pairs = Counter(p for t in texts for w in [["", *SPACED.findall(lower(t)), ""]] for p in zip(w, w[1:]))
    passed = 0
    for chunk in language_model.chunks(pa.array([t or "" for t in texts]), language_model.SPACED_LOWER):
        passed += int(language_model.may_repeat(bits, *language_model.tokens(chunk)).sum())
    assert passed == sum(n for n in pairs.values() if n > 1) < sum(pairs.values())
    assert not language_model.repeated_cells(empty).any()


def test_scoring_reads_texts_once_for_all_joined_parts(documents):
    plan = language_model.score(documents, documents["doc_id"] % 3 != 0)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1  # only pairs of frequent words are still taken from the texts


def test_hashes_are_found_in_crowded_buckets():
    rng = np.random.default_rng(4)
    spread = rng.integers(0, 2 ** 63, 5000, np.uint64)
    hashes = np.unique(np.concatenate([spread, np.arange(1, 60, 2, np.uint64), np.uint64(2 ** 63 - 1) - np.arange(0, 60, 2, np.uint64)]))
    wanted = np.concatenate([hashes, hashes + np.uint64(1), hashes - np.uint64(1)])
    where = {h: i for i, h in enumerate(hashes.tolist())}
    got = language_model.places(hashes, language_model.buckets(hashes, 63), 63, wanted % np.uint64(2 ** 63))
    assert got.tolist() == [where.get(h % 2 ** 63, -1) for h in wanted.tolist()]


def test_distinct_pairs_of_frequent_and_rare_words():
    rng = np.random.default_rng(6)
    first, second = rng.integers(-20, 20, 3000), rng.integers(-20, 20, 3000)
    a, b, n = language_model.distinct_pairs(first, second)
    assert len(n) == len(set(zip(first, second))) and dict(zip(zip(a, b), n)) == Counter(zip(first, second))


def test_packed_pairs_are_small_and_come_back_whole():
    rng = np.random.default_rng(5)
    first, second, value = rng.integers(0, 40000, 30000), rng.integers(0, 40000, 30000), np.arange(30000) // 300
    first[:9], second[5:20] = rng.integers(-2 ** 63, 0, 9), rng.integers(-2 ** 63, 0, 15)  # rare words
    got, size = [], 0
    halves = [pa.table(language_model.packed_pairs(first[h], second[h], value[h], 3)) for h in (slice(0, 20000), slice(20000, None))]
    for part in range(3):
        rows = pa.concat_tables([t.filter(pa.compute.equal(t["part"], part)) for t in halves])
        size += sum(len(x) for name in ("first", "second", "value") for x in rows[name].to_pylist())
        a, b, v, source = language_model.unpacked_pairs(rows)
        assert sorted(zip(a, b)) == list(zip(a, b)) and set(source) == {0, 1}
        got += zip(a, b, v)
    assert sorted(got) == sorted(zip(first, second, value))
    assert size < 6 * len(first)  # three numbers took 24 bytes


def test_rare_pairs_keep_their_arcs(documents, texts, monkeypatch):
    monkeypatch.setattr(language_model, "WORD_SHARE", 2e-3)
    monkeypatch.setattr(language_model, "PAIR_SHARE", 1e-3)
    split = [["", *SPACED.findall(lower(t)), ""] for t in texts]
    learned = [w for i, w in enumerate(split) if i % 3]
    one, two = Counter(x for w in learned for x in w[1:]), Counter(p for w in learned for p in zip(w, w[1:]))
    arcs = {p: (n - 0.75) / one[p[0]] for p, n in two.items() if n >= 2}
    size = sum(one.values()) + len(one) + 1
    left, free = Counter(), Counter()
    for (a, b), p in arcs.items():
        left[a] += p
        free[a] += (one[b] + 1) / size
    chance = lambda a, b: arcs.get((a, b)) or (one[b] + 1) / size * (1 - left[a]) / (1 - free[a])
    # Rows 9 and 12 come twice; they are not learned from.
    rows = language_model.score(documents.unionByName(documents.where("doc_id IN (9, 12)")), F.col("doc_id") % 3 != 0).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        w = split[row.doc_id]
        assert row.score == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip(w, w[1:])))


def test_neighbours_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8)) * 4
    vectors = np.round(centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 8)), 3)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, [0.0] * 8), (5200, [float("nan")] + [1.0] * 7), (5300, [1.0]), (5400, [None] + [1.0] * 7), (None, [1.0] * 8), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in sorted(neighbours.search(table, F.col("vec_id") % 100 == 0).collect()):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 3000, 100))
    found = 0
    for query, near in got.items():
        far = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        far[query] = np.inf
        true = np.lexsort((np.arange(3000), far))[:10]
        found += len(set(true.tolist()) & {i for i, _ in near})
        assert len(near) == 10 and all(far[i] == s for i, s in near)
    assert found >= 0.9 * 10 * len(got)
    few = spark.createDataFrame(rows[:4], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in sorted(neighbours.search(few, F.col("vec_id") == 0).collect())] == \
        sorted([1, 2, 3], key=lambda i: ((vectors[i] - vectors[0]) ** 2).sum())
    assert neighbours.search(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_page_text(spark):
    page = ("<html><head><title>x</title><script>var a='</p>';</script></head><body><nav>menu</nav><header>top</header>"
            "<article><h1>Title &amp; more</h1><p>One <b>bo</b>ld<br>line<p>Two&#33; <!-- no --><div class='ad box'>buy</div>"
            "<form>name</form><section id=comments>me too</section></article><footer>end</footer>")
    plain = "<body><div>Text {0}</div><div>Read our other sites</div><div>More {0}</div>"
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", None), (3, None, ""), (1, "http://a.example/1", page)]
    rows += [(10 + i, f"https://B.example:80/{i}", plain.format(i)) for i in range(8)]
    got = {(r.page_id, r.text) for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {(1, "Title & more One bold line Two!"), (2, ""), (3, "")} | {(10 + i, f"Text {i} More {i}") for i in range(8)}


def test_copies_of_a_page_keep_their_text(spark):
    boxed = "<body><article><div><p>One story</p><p>told in full</p></div></article></body>"
    plain = "<body><p>A page</p><p>without an article</p></body>"
    rows = [(i, f"http://a.example/{i}", boxed) for i in range(6)] + [(10 + i, f"http://b.example/{i}", plain) for i in range(6)]
    got = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "One story told in full" for i in range(6)} | {10 + i: "A page without an article" for i in range(6)}


@pytest.mark.parametrize("page, text", [
    ("<p>One <svg-icon name=x></svg-icon> two</p><button-bar>three</button-bar><title-bar>four</title-bar>", "One two three four"),
    ("<p>One <svg/>two <svg class='a>b' />three <svg><path d='M0'/><text>no</text></svg>four</p>", "One two three four"),
    ("<html><head><title>no</title><meta charset=utf-8><body><p>One</p><p>two</p>", "One two"),
    ("<head><title>no</title><link rel=x><div>One</div> two", "One two"),
    ("<head><title>no</title> One <b>two</b>", "One two"),
    ("<head><script>no</script></head><body><button type=button>no</button><p>One", "One"),
])
def test_page_text_goes_on_after_skipped_elements(page, text):
    assert " ".join(t for t, _ in page_text.blocks(page)) == text


def test_licences(spark):
    notice = " ".join(licences.NOTICES["mpl"].split()).replace("distributed", "handed out")
    rows = [(1, "Under the MIT  License, or CC-BY; mit license"), (2, None), (3, f"of the {notice} the of"), (4, "mit the license")]
    got = {r.doc_id: r for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(p.label, p.word) for p in got[1].places] == [("mit", 2), ("cc-by", 5), ("mit", 7)]
    assert got[2].n_words == 0 and not got[2].places and not got[4].places
    assert [s.label for s in got[3].spans if s.cover > 0.8] == ["mpl"]


def test_whole_licences_and_their_parts(spark):
    templates = licences.templates()
    rows = [(i, f"Some words before. {text}") for i, (_, text) in enumerate(templates)]
    # The warranty disclaimers alone.
    parts = {100 + i: (label, text[text.index("THE SOFTWARE IS PROVIDED" if label != "bsd" else "THIS SOFTWARE IS"):])
             for i, (label, text) in enumerate(templates[len(licences.NOTICES):]) if label in ("mit", "bsd", "isc", "unlicense")}
    rows += [(i, text) for i, (_, text) in parts.items()]
    want = {i: label for i, (label, _) in enumerate(templates)} | {i: label for i, (label, _) in parts.items()}
    found = licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: max(r.spans, key=lambda s: s.words).label for r in found} == want
    labels = {r.doc_id: r.labels for r in licences.licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(want[i] in labels[i].split(",") for i in want)
    assert labels[[x for x, _ in templates].index("lgpl")] == "lgpl"


@pytest.mark.parametrize("module, label, sign", [(quality, "quality", "### !!! $$$"), (toxicity, "toxic", "blockhead")])
def test_classifiers_tell_held_out_rows(spark, module, label, sign):
    """The marked word stands for junk or an insult; all texts are made up for the test."""
    rng = random.Random(3)
    marked = [rng.random() < 0.3 for _ in range(900)]
    rows = [(i, " ".join(["word%d" % rng.randrange(50) for _ in range(20)] + [sign] * m)) for i, m in enumerate(marked)]
    documents = spark.createDataFrame([*rows, (None, None), (9999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(m == (label == "toxic"))) for i, m in enumerate(marked)] + [(3, None)], f"doc_id long, {label} int")
    model = module.fit(documents, labels)
    scores = {r.doc_id: r.score for r in module.score(documents, model, ["doc_id"]).collect()}
    assert len(scores) == 902 and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.5) == (m == (label == "toxic")) for i, m in enumerate(marked)]
    assert sum(right) >= 0.95 * len(right)
    assert {r.score for r in module.score(documents, module.fit(documents, labels.limit(0)), ["doc_id"]).collect()} == {0.5}


def test_digest_of_kept_words(documents, texts):
    seen = {r.doc_id: r.digest for r in passages.find_repeats(documents).seen.collect()}
    assert seen == {i: bytearray(hashlib.sha256(" ".join(SPACED.findall(t or "")).encode()).digest()) for i, t in enumerate(texts)}
