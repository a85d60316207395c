"""Documents whose sets of word n-grams are nearly equal, and the groups they form.

Two sets with a Jaccard similarity of at least the threshold share a token among
their first few, in whatever order all tokens are sorted. This join uses two orders.
Both put frequent tokens last, by a count sketch of fixed size, and are otherwise
independent hash orders. The steps:

1. Equal sets are one node, named by a digest, so copies cost nothing further.
2. Under each order, nodes that share a prefix token and a size range meet in a
   bucket, which is named by its smallest node, its hub.
3. Similar nodes share a hub under the first order and one under the second. Nodes
   are grouped by their first-order hubs; each carries a sketch of fixed
   size of its second-order hubs, and members whose sketches share nothing with any
   other are left out. This intersects the two filters before any text is read, without
   a row for every combination of hubs.
4. Counts of each set's tokens by bin bound how much two sets differ. Members of a
   group that are too far from all others by that bound are left out too, first by few
   bins and then by many.
5. Within what is left, similarities are computed exactly. It returns links that connect
   all similar nodes, no more than one a node; larger groups are dealt into blocks,
   and every two blocks are compared.

Tokens that the sketch finds frequent are combined before they are shuffled, so a
hot token or a large group of copies does not gather in one task.

A text with fewer words than n is one token; null and empty texts have none, and are
linked with nothing. Rows without an id are not linked. Rows that repeat an id are
one document with several sets, and their groups are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.llm import tables
from tickerforge.llm.components import components
from tickerforge.llm.words import SPACED_LOWER, Chunk, chunks, mix

CELLS = 1 << 20
CELLS_A_ROW = 1 << 14
BLOCK = 1000
BINS = 512
FEW_BINS = 64
SKETCH_WORDS = 4  # 64-bit words of a sketch of hubs


def token_sets(chunk: Chunk, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each row, with their rows, and where each row begins: rows + 1 numbers."""
    found = [chunk.runs(n)]
    for short in range(1, n):
        at, hashes = chunk.runs(short)
        whole = chunk.counts[chunk.row[at]] == short
        found.append((at[whole], hashes[whole]))
    row = chunk.row[np.concatenate([at for at, _ in found])]
    key = np.concatenate([hashes for _, hashes in found])
    # A chunk has at most 4096 rows, so a row and 52 bits of a hash sort as one number.
    both = np.sort((row.astype(np.uint64) << np.uint64(52)) | (key >> np.uint64(12)))
    if len(both):
        both = both[np.concatenate([[True], both[1:] != both[:-1]])]
    row = (both >> np.uint64(52)).astype(np.int64)
    return row, both & np.uint64((1 << 52) - 1), np.searchsorted(row, np.arange(chunk.rows + 1))


def digest(key: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One number for each row's set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(key, 11))])
    return mix(sums[edges[1:]] - sums[edges[:-1]], 12) ^ np.diff(edges).astype(np.uint64)


def bin_counts(row: np.ndarray, key: np.ndarray, rows: int, bins: int) -> pa.Array:
    """Tokens of each row's set by bin, one byte each; more than 255 count as 255, which only loosens the bound."""
    counts = np.bincount(row * bins + (key % np.uint64(bins)).astype(np.int64), minlength=rows * bins)
    edges = np.arange(0, rows * bins + 1, bins, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(edges), pa.py_buffer(np.minimum(counts, 255).astype(np.uint8))])


def not_far(size: np.ndarray, bins: np.ndarray, percent: int, hubs: np.ndarray | None = None) -> np.ndarray:
    """Which members of a group may be similar to another one: not too far by bins and, if given, with a common hub."""
    near = np.zeros(len(size), bool)
    for i in np.arange(len(size)):
        if not near[i]:
            others = np.flatnonzero((hubs & hubs[i]).any(1)) if hubs is not None else np.arange(len(size))
            others = others[others != i]
            others = others[np.abs(bins[others] - bins[i]).sum(1) <= (size[others] + size[i]) * (100 - percent) / (100 + percent) + 1e-6]
            near[others] = True
            near[i] = len(others) > 0
    return near


def token_levels(documents: DataFrame, n: int) -> np.ndarray:
    """For each cell of the count sketch: 0 for usual tokens, and more the more frequent they are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0), SPACED_LOWER):
                cells += np.bincount((token_sets(chunk, n)[1] >> np.uint64(32)).astype(np.int64), minlength=CELLS)
        parts = cells.astype(np.int32).reshape(-1, CELLS_A_ROW)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts])], names=["part", "counts"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(CELLS_A_ROW, np.int64)
        for counts in parts["counts"]:
            total += np.frombuffer(counts, np.int64 if len(counts) > 4 * CELLS_A_ROW else np.int32)
        return pd.DataFrame({"part": parts["part"][:1], "counts": [total.tobytes()]})

    rows = documents.select("text").mapInArrow(count, "part int, counts binary").groupBy("part").applyInPandas(add, "part int, counts binary").collect()
    cells = np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(rows)]) if rows else np.zeros(CELLS, np.int64)
    return np.minimum(np.floor(np.log2(np.maximum(cells / max(cells.mean(), 4), 1))), 31).astype(np.uint8)


def prefixes(chunk: Chunk, n: int, percent: int, levels: np.ndarray, frequent: bool) -> dict[str, np.ndarray]:
    """``side, node, bucket``: where each row's set meets similar ones under both orders, by frequent or by other tokens."""
    row, key, edges = token_sets(chunk, n)
    size, nodes = np.diff(edges), digest(key, edges).view(np.int64)
    length = size - (percent * size + 99) // 100 + 1
    level = levels[(key >> np.uint64(32)).astype(np.int64)].astype(np.uint64)
    # Ranges of sizes three steps wide; a set also joins the range above where one that similar may lie there.
    width = 3 * np.log(100 / percent)
    own = np.floor(np.log(np.maximum(size, 1)) / width).astype(np.uint64)
    above = np.floor(np.log(np.maximum(size, 1) * (100 / percent) * (1 + 1e-9)) / width).astype(np.uint64)
    out = {"side": [], "node": [], "bucket": []}
    for side in (0, 1):
        # Row, level and 47 bits of the order's hash, as one number; these bits name the token from here on.
        order = np.sort((row.astype(np.uint64) << np.uint64(52)) | (level << np.uint64(47)) | (mix(key, side + 1) >> np.uint64(17)))
        first = np.flatnonzero((np.arange(len(order)) - edges[row] < length[row]) & ((order >> np.uint64(47) & np.uint64(31) > 0) == frequent))
        for ranges, at in ((own, first), (above, first[above[row[first]] != own[row[first]]])):
            token = (order[at] & np.uint64((1 << 52) - 1)) | (ranges[row[at]] << np.uint64(52))
            out["side"].append(np.full(len(at), side, np.int8))
            out["node"].append(nodes[row[at]])
            out["bucket"].append(mix(token, side + 3).view(np.int64))
    return {name: np.concatenate(parts) for name, parts in out.items()}


def link_group(texts: pa.Array, ids: np.ndarray, n: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all similar texts of a group: each id with one it is connected to."""
    codes, order = [], []
    for chunk in chunks(texts, SPACED_LOWER):
        _, key, edges = token_sets(chunk, n)
        codes += [key[a:b] for a, b in zip(edges, edges[1:])]
    order = np.argsort([len(c) for c in codes], kind="stable")
    codes, ids = [codes[i] for i in order], ids[order]
    size = np.array([len(c) for c in codes])
    values, flat = np.unique(np.concatenate(codes), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(size)])
    root = np.arange(len(ids))
    marked = np.zeros(len(values), np.int32)
    for i in range(len(ids) - 1):
        last = np.searchsorted(size, size[i] * 100 / percent + 1e-6, "right")
        if last <= i + 1 or not size[i]:
            continue
        marked[flat[starts[i]: starts[i + 1]]] = 1
        common = np.add.reduceat(marked[flat[starts[i + 1]: starts[last]]], starts[i + 1: last] - starts[i + 1])
        marked[flat[starts[i]: starts[i + 1]]] = 0
        near = i + 1 + np.flatnonzero(100 * common >= percent * (size[i] + size[i + 1: last] - common))
        if len(near):
            joined = np.unique(root[np.append(near, i)])
            root[np.isin(root, joined)] = joined[0]
    apart = root != np.arange(len(ids))
    return ids[apart], ids[root[apart]]


def near_duplicates(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """Per row of ``doc_id, text``: ``doc_id, n_shingles, component_id``.

    Texts are linked whose sets of word n-grams have a Jaccard similarity of at
    least ``percent`` hundredths. ``component_id`` is the smallest id reachable.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(token_levels(documents, n))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1), SPACED_LOWER):
                row, key, edges = token_sets(chunk, n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.start, chunk.rows), pa.array(np.diff(edges)), pa.array(digest(key, edges).view(np.int64)),
                     bin_counts(row, key, chunk.rows, FEW_BINS), bin_counts(row, key, chunk.rows, BINS)],
                    names=["doc_id", "n_shingles", "node", "few_bins", "bins"])

    def posts(frequent: bool) -> DataFrame:
        def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in chunks(batch.column(0), SPACED_LOWER):
                    columns = prefixes(chunk, n, percent, shared.value, frequent)
                    yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})
        return documents.where("doc_id IS NOT NULL").select("text").mapInArrow(post, "side tinyint, node long, bucket long")

    seen = tables.keep(documents.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, n_shingles long, node long, few_bins binary, bins binary"), "token-sets")
    nodes = seen.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"))

    bucket = Window.partitionBy("bucket")
    usual = (posts(frequent=False).select("side", "node", F.min("node").over(bucket).alias("hub"), F.max("node").over(bucket).alias("last"))
             .where("hub < last").select("side", "node", "hub"))
    often = posts(frequent=True).groupBy("side", "bucket", "node").agg(F.count("*").alias("times"))
    hubs = often.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").select("bucket", "hub")
    met = tables.keep(usual.unionByName(often.join(hubs, "bucket").select("side", "node", "hub")).distinct(), "token-hubs")
    # Bit by bit, which second-order hubs a node has. Nodes that share one share its bit.
    bit = F.pmod(F.xxhash64("hub"), F.lit(64 * SKETCH_WORDS))
    word = lambda i: F.bit_or(F.when(F.floor(bit / 64) == i, F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).otherwise(0))
    hubs_b = met.where("side = 1").groupBy("node").agg(F.array(*[word(i) for i in range(SKETCH_WORDS)]).alias("hubs"))
    about = seen.where("n_shingles > 0").dropDuplicates(["node"]).select("node", F.col("n_shingles").alias("size"), "few_bins", "bins")
    grouped = tables.keep(met.where("side = 0").select("node", F.col("hub").alias("group")).join(hubs_b.join(about.drop("bins"), "node"), "node"), "hub-groups")
    # Only large groups are cut into blocks. They are few and known before the others are shuffled.
    large = tables.keep(grouped.groupBy("group").count().where(F.col("count") > BLOCK).select("group", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts")), "large-groups")
    blocks = F.coalesce("parts", F.lit(1))
    mine, other = F.pmod(F.xxhash64("node"), blocks).cast("int"), F.col("other")
    cells = (grouped.join(large, "group", "left").withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("node", F.xxhash64("group", F.least(mine, other), F.greatest(mine, other)).alias("cell"), "size", "hubs", "few_bins"))

    def sieve(table: pa.Table) -> pa.Table:
        column = "few_bins" if "few_bins" in table.column_names else "bins"
        bins = np.frombuffer(b"".join(table.column(column).to_pylist()), np.uint8).reshape(table.num_rows, -1).astype(np.int16)
        hubs = np.array(table.column("hubs").to_pylist(), np.int64) if "hubs" in table.column_names else None
        return table.select(["node", "cell"]).filter(pa.array(not_far(table.column("size").to_numpy(), bins, percent, hubs)))

    kept = "node long, cell long"
    near = tables.keep(cells.groupBy("cell").applyInArrow(sieve, kept), "near-members")
    # Of cells with the same members, one is enough.
    once = (near.groupBy("cell").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("who"))
            .groupBy("members", "who").agg(F.min("cell").alias("cell")).select("cell"))
    near = (near.join(once, "cell", "left_semi").join(about.drop("few_bins"), "node").select("node", "cell", "size", "bins")
            .groupBy("cell").applyInArrow(sieve, kept).join(nodes.drop("size"), "node"))
    members = tables.keep(near.groupBy("first_id", "node").agg(F.collect_list("cell").alias("cells")), "group-members")

    def link(table: pa.Table) -> pa.Table:
        a, b = link_group(table.column("text"), table.column("first_id").to_numpy(), n, percent)
        return pa.table({"a": a, "b": b})

    links = (documents.select("doc_id", "text").join(members.hint("merge"), F.col("doc_id") == F.col("first_id"))
             .select("first_id", "text", F.explode("cells").alias("cell")).groupBy("cell")
             .applyInArrow(link, f"a {kind}, b {kind}"))
    # An id on several rows ties their sets together.
    same_id = seen.where("doc_id IS NOT NULL AND n_shingles > 0").join(nodes, "node").where("doc_id <> first_id").select("doc_id", "node", "first_id")
    ties = seen.where("n_shingles > 0").groupBy("doc_id").agg(F.min("node").alias("x"), F.max("node").alias("y")).where("x < y").select("doc_id")
    ties = same_id.join(ties, "doc_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    found = tables.keep(components(links.unionByName(ties)), "components")
    return (seen.join(nodes, "node", "left").join(found, F.col("first_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNull() | (F.col("n_shingles") == 0), F.col("doc_id"))
                    .otherwise(F.coalesce("component", "first_id")).alias("component_id")))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's set size and group, for word triples that agree to nine tenths."""
    return near_duplicates(tables.read(spark, folder, "documents"), n=3, percent=90)
