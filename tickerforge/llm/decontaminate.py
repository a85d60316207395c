"""Benchmark passages in documents, found by winnowed fingerprints.

Both sides are cut into words. Of every run of neighbouring k-word hashes only
the smallest is kept as a fingerprint, so any passage of the guaranteed length
leaves at least one fingerprint that both texts share. Benchmark fingerprints
are joined with those of the documents; each hit is then extended to the windows
around it, which are compared word by word. Items shorter than a window are
matched whole, with a winnowing of their own length.

Everything is DataFrame work inside the JVM. The benchmark's tables are written
first, so the planner broadcasts them only when they are really small; otherwise
the joins shuffle, and adaptive execution splits frequent fingerprints.

Texts that are null or without words have no hits. Rows that repeat a document id
are judged each by its own text, a null id included. Repeated benchmark items
count once by id. Empty tables give an empty or clean result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.llm import tables

WINDOW = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z as a-z."""
    text = F.coalesce(text, F.lit(""))
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.filter(F.split(lowered, NOT_WORD), lambda w: w != "")


def _steps(values: Column, width: int, value: callable) -> Column:
    """``value(i)`` for every start i of ``width`` neighbours; empty for shorter arrays."""
    run = F.transform(F.sequence(F.lit(0), F.size(values) - width), value)
    return F.when(F.size(values) >= width, run).otherwise(F.array().cast("array<bigint>"))


def _gram(span: int) -> tuple[int, int]:
    """Words hashed together, and hashes of which the smallest is kept: a shared span always keeps a common one."""
    gram = (span + 1) // 2
    return gram, span - gram + 1


def with_grams(df: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Add ``grams_<span>``, the hash of each run of words of that span's gram length, to a frame with ``words``."""
    def grams(span: int) -> Column:
        size, hashes = _gram(span)[0], F.col("hashes")
        return _steps(hashes, size, lambda i: F.xxhash64(F.lit(span), *[hashes[i + j] for j in range(size)]))

    df = df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    return df.withColumns({f"grams_{span}": grams(span) for span in spans})


def fingerprints(df: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Replace the gram columns by ``fingerprints``, the distinct smallest hash of every run of grams."""
    def smallest(span: int) -> Column:
        grams, width = F.col(f"grams_{span}"), _gram(span)[1]
        if width == 1:
            return grams
        return _steps(grams, width, lambda i: F.least(*[grams[i + j] for j in range(width)]))

    found = F.array_distinct(reduce(lambda a, b: F.concat(a, b), [smallest(span) for span in spans]))
    return df.withColumn("fingerprints", found).drop("hashes", *[f"grams_{span}" for span in spans])


def item_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """``item_id, span, phrase``: each window of an item, or the whole item where it is shorter."""
    cut = items.select(F.col(item_id).alias("item_id"), words(F.col(text)).alias("words")).where(F.size("words") > 0)
    span = F.least(F.size("words"), F.lit(window))
    return (cut.select("item_id", span.alias("span"), "words", F.explode(F.sequence(F.lit(0), F.size("words") - span)).alias("at"))
            .select("item_id", "span", F.array_join(F.slice("words", F.col("at") + 1, F.col("span")), " ").alias("phrase")).distinct())


def contamination(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document row: ``doc_id, text_key, n_words, n_hit, items``, the sorted ids of the items with windows in it.

    ``text_key`` is the ``xxhash64`` of the row's text; with the id it tells rows of one id, or of none, apart.
    """
    phrases = tables.keep(item_windows(items, item_id, item_text, window), "benchmark-windows")
    # At most one row for each length up to the window.
    spans = sorted(r.span for r in phrases.select("span").distinct().collect()) or [window]
    # Each phrase is as long as its span, so its own fingerprints are those any text sharing it keeps.
    wanted = tables.keep(
        reduce(DataFrame.unionByName, [
            fingerprints(with_grams(phrases.where(F.col("span") == span).select(F.split("phrase", " ").alias("words")), [span]), [span])
            .select(F.explode("fingerprints").alias("fingerprint")) for span in spans]).distinct(), "benchmark-fingerprints")

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    kept = tables.keep(
        fingerprints(with_grams(rows.select("doc_id", "text_key", words(F.col("text")).alias("words")), spans), spans)
        .select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), "fingerprints"), "document-fingerprints")
    hits = tables.keep(
        kept.select("doc_id", "text_key", F.explode("fingerprints").alias("fingerprint")).join(wanted, "fingerprint", "left_semi")
        .groupBy("doc_id", "text_key").agg(F.collect_set("fingerprint").alias("hits")), "fingerprint-hits")

    def around(span: int) -> Column:
        """Starts of the windows that hold a gram whose hash is a hit, with the windows' words."""
        gram, width = _gram(span)
        grams = F.col(f"grams_{span}")
        near = F.filter(F.sequence(F.lit(0), F.size(grams) - 1), lambda i: F.array_contains("hits", grams[i]))
        starts = F.array_distinct(F.flatten(F.transform(near, lambda i: F.sequence(i - (width - 1), i))))
        starts = F.filter(starts, lambda i: (i >= 0) & (i <= F.size("words") - span))
        return F.when(F.size("words") >= span, F.transform(starts, lambda i: F.struct(
            i.alias("start"), (i + span).alias("stop"),
            F.concat_ws(" ", *[F.col("words")[i + j] for j in range(span)]).alias("phrase"))))

    same = lambda a, b: (a["doc_id"].eqNullSafe(b["doc_id"])) & (a["text_key"] == b["text_key"])
    # The ids alone are far smaller than the hits, so texts that have none rarely need a shuffle.
    ids = tables.keep(hits.select(F.col("doc_id").alias("id")).distinct(), "suspect-ids")
    rows = rows.join(ids, rows["doc_id"].eqNullSafe(ids["id"]), "left_semi")
    suspects = rows.join(hits, same(rows, hits)).select(rows["doc_id"], rows["text_key"], "text", "hits").dropDuplicates(["doc_id", "text_key"])
    suspects = with_grams(suspects.select("doc_id", "text_key", "hits", words(F.col("text")).alias("words")), spans)
    windows = reduce(DataFrame.unionByName, [
        suspects.select("doc_id", "text_key", F.explode(around(span)).alias("window")).select("doc_id", "text_key", "window.*")
        for span in spans])
    found = tables.keep(windows.join(phrases.select("phrase").distinct(), "phrase", "left_semi"), "benchmark-matches")

    covered = F.aggregate(
        F.array_sort(F.collect_list(F.struct("start", "stop"))), F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda seen, x: F.struct((seen["n"] + F.greatest(F.lit(0), x["stop"] - F.greatest(x["start"], seen["reach"]))).alias("n"),
                                 F.greatest(seen["reach"], x["stop"]).alias("reach")), lambda seen: seen["n"].cast("long"))
    words_hit = found.groupBy("doc_id", "text_key").agg(covered.alias("n_hit"))
    items_hit = (found.select("doc_id", "text_key", "phrase").distinct().join(phrases.select("phrase", "item_id"), "phrase")
                 .groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    result = words_hit.join(items_hit.withColumnsRenamed({"doc_id": "d", "text_key": "t"}),
                            F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("t"))).drop("d", "t")
    return (kept.join(result, same(kept, result), "left")
            .select(kept["doc_id"], kept["text_key"], "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def run_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words inside benchmark passages, and a digest of the items they come from."""
    found = contamination(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
