"""Pipeline stages on made-up documents whose further columns bear the names that the stages use."""

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, length string, copies string, copy string, own_id string"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, 1, "s", "l", "c", "y", "o") for i, text, source in rows], SCHEMA).repartition(3)


def prose(rng, words):
    return " ".join(f"w{rng.randint(0, 999)}" for _ in range(words))


def test_quality_stage_keeps_all_columns(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, prose(rng, 60) if i % 2 else "$$$ ### " * 30, "a") for i in range(200)]
    spark.createDataFrame([(i, i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, rows)
    left = corpus_pipeline.reject_low_quality(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert {r.doc_id: (r.text, r.score) for r in left.collect()} == {i: (text, "s") for i, text, _ in rows if i % 2}


def test_repeated_ids_keep_the_longest_text(spark):
    docs = documents(spark, [(1, "short", "a"), (1, "much longer", "b"), (2, "x", "a"), (None, "n", "a"), (None, "n", "a")])
    left = corpus_pipeline.one_row_per_id(docs)
    assert left.columns == docs.columns
    assert Counter((r.doc_id, r.text, r.length) for r in left.collect()) == {(1, "much longer", "l"): 1, (2, "x", "l"): 1, (None, "n", "l"): 2}


def test_mixing_stage_treats_documents_without_an_id_alone(spark):
    rng = random.Random(2)
    rows = [(None if i % 2 else i, prose(rng, 50), f"s{i % 3}") for i in range(600)] + [(None, None, None)]
    left = corpus_pipeline.mix_sources(spark, documents(spark, rows), "").collect()
    words = Counter()
    for r in left:
        assert r.copies == "c" and r["copy"] >= 1
        words[r.source] += 50
    # 150 % of 30,000 words by weights 5, 2 and 1; no source may exceed twice its 10,000.
    assert abs(words["s0"] - 20_000) <= 100 and abs(words["s1"] - 50_000 / 3) <= 100 and abs(words["s2"] - 25_000 / 3) <= 100
