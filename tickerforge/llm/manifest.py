"""A Merkle manifest of a corpus: one root hash, and for every document the proof that it belongs to it.

Each document is a leaf. Per source, leaves in the order of their ids are hashed
together three at a time, level by level, up to the source's subroot; subroots in the
order of their sources are hashed likewise up to the root.

A document's proof is the list of its siblings on the way up. Proofs of neighbouring
documents share most of it, so they are made together, as one multiproof per block of
consecutive leaves: going up the levels, the block notes which siblings it can neither
compute from its own leaves nor has noted already. These few nodes are fetched once
for the block, the shared nodes between are computed once, and each document's own proof
is then read off.

Every tree is built the same way: blocks of 3**LEVELS nodes are reduced side by side, and
their tops are the nodes of the next pass, so no task holds more than one block. Nodes
below the tops of the first pass are not stored, as each block computes its own again.

Null columns are hashed as a mark of their own. Rows without an id come first in their
source, and rows that repeat an id are ordered by their hashes. An empty table has no
rows to prove. Further columns are not part of a leaf.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.llm import tables

ARITY = 3
LEVELS = 8  # levels that a block of consecutive nodes spans
BLOCK = ARITY ** LEVELS
Siblings = list[tuple[list[str], list[str]]]  # for each level up, the nodes before and after the own one in its run
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def sha256_hex(parts: Iterable[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def heights(size: int) -> int:
    """Levels above the leaves of a tree with some number of leaves."""
    levels = 0
    while size > 1:
        size, levels = -(-size // ARITY), levels + 1
    return levels


def leaf_hash(**replaced: Column) -> Column:
    """Hash of a document's columns, each led by its length in bytes, so that no two documents read alike."""
    texts = [replaced.get(c, F.col(c)).cast("string") for c in LEAF_COLUMNS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def number_rows(rows: DataFrame, order: list[str], purpose: str) -> DataFrame:
    """Add each row's place within its ``tree`` (``at``, from 0) and that tree's ``size``.

    Rows are sorted by ranges, so a tree that holds most of them is spread over many
    tasks; only the number of rows per range and tree is added up.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # Ids count up within a range. They are written, so they stay as they are.
    ranged = tables.keep(ranged.withColumn("id", F.monotonically_increasing_id()), purpose)
    part, of_tree = F.shiftright("id", 33).alias("part"), Window.partitionBy("tree")
    runs = (ranged.groupBy("tree", part).agg(F.min("id").alias("first"), F.count("*").alias("n"))
            .select("tree", "part", F.sum("n").over(of_tree).alias("size"),
                    (F.sum("n").over(of_tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift")))
    return (ranged.select("*", part).join(tables.keep(runs, f"{purpose}-runs"), ["tree", "part"])
            .withColumn("at", F.col("id") + F.col("shift")).drop("id", "part", "shift"))


def reduce_blocks(nodes: DataFrame, level: int) -> DataFrame:
    """``tree, size, level, at, hash, is_root`` of the nodes above each block of nodes of one level.

    Above leaves only the top is returned. A block that is a whole tree ends in its root.
    """
    def climb(block: pa.Table) -> pa.Table:
        size, places = block.column("size")[0].as_py(), block.column("at").to_numpy()
        hashes = block.column("hash").take(pa.array(np.argsort(places))).to_pylist()
        first, out = int(places.min()), []
        for up in range(level + 1, level + min(LEVELS, heights(size) - level) + 1):
            hashes = [sha256_hex(hashes[i: i + ARITY]) for i in range(0, len(hashes), ARITY)]
            first //= ARITY
            out += [(up, first + i, h) for i, h in enumerate(hashes)]
        if level == 0:
            out = out[-1:] or [(0, 0, hashes[0])]
        return pa.table({"tree": pa.array([block.column("tree")[0].as_py()] * len(out), pa.string()), "size": pa.array([size] * len(out), pa.int64()),
                         "level": pa.array([o[0] for o in out], pa.int32()), "at": pa.array([o[1] for o in out], pa.int64()),
                         "hash": pa.array([o[2] for o in out], pa.string()), "is_root": pa.array([o[0] == heights(size) for o in out], pa.bool_())})

    return (nodes.select("tree", "size", "at", "hash").groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"))
            .applyInArrow(climb, "tree string, size long, level int, at long, hash string, is_root boolean"))


def upper_nodes(leaves: DataFrame, purpose: str) -> DataFrame:
    """All nodes from the tops of the leaves' blocks up to the roots, pass by pass."""
    level, nodes = 0, tables.keep(reduce_blocks(leaves, 0), f"{purpose}-nodes")
    found = nodes
    while True:
        level += LEVELS
        # Only trees with several tops go on.
        rest = found.where((F.col("level") == level) & (F.col("size") > ARITY ** level))
        if rest.isEmpty():
            return nodes
        found = tables.keep(reduce_blocks(rest, level), f"{purpose}-nodes")
        nodes = nodes.unionByName(found)


def missing_nodes(places: np.ndarray, size: int) -> list[tuple[int, int]]:
    """``level, place`` of the fewest nodes that, with some leaves of a tree, give the proofs of all of them."""
    missing, level = [], 0
    while size > 1:
        runs = np.unique(places // ARITY)
        passed = (runs[:, None] * ARITY + np.arange(ARITY)).ravel()
        missing += [(level, int(p)) for p in np.setdiff1d(passed[passed < size], places)]
        places, size, level = runs, -(-size // ARITY), level + 1
    return missing


def proofs(leaves: dict[int, str], missing: dict[tuple[int, int], str], size: int) -> Iterator[tuple[int, Siblings]]:
    """Each leaf's place and siblings. Nodes that several proofs pass are computed once."""
    levels, sizes = [leaves], [size]
    while sizes[-1] > 1:
        level, below = len(levels) - 1, levels[-1]
        below.update({place: node for (at, place), node in missing.items() if at == level})
        above = {run: sha256_hex(below[p] for p in range(run * ARITY, min(run * ARITY + ARITY, sizes[-1]))) for run in {p // ARITY for p in below}}
        levels.append(above)
        sizes.append(-(-sizes[-1] // ARITY))
    fetched = {place for level, place in missing if level == 0}
    for leaf in sorted(leaves.keys() - fetched):
        place, siblings = leaf, []
        for nodes, size in zip(levels, sizes[:-1]):
            first = place - place % ARITY
            siblings.append(([nodes[p] for p in range(first, place)], [nodes[p] for p in range(place + 1, min(first + ARITY, size))]))
            place //= ARITY
        yield leaf, siblings


def fold(leaf: str, siblings: Siblings) -> str:
    """The root that a leaf and its siblings lead to."""
    for before, after in siblings:
        leaf = sha256_hex([*before, leaf, *after])
    return leaf


def multiproofs(leaves: DataFrame, nodes: DataFrame, shared: DataFrame, describe: Callable, schema: str) -> DataFrame:
    """Make the proofs of all leaves, block by block.

    ``describe`` gets a block's rows in the order of their places, the siblings of each,
    and what ``shared`` (``tree, shared``) holds for the tree; it returns a table.
    """
    def want(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, size, block in zip(*[batch.column(c).to_pylist() for c in ("tree", "size", "block")]):
                wanted = missing_nodes(np.arange(block * BLOCK, min(block * BLOCK + BLOCK, size)), size)
                wanted = wanted or [(-1, -1)]  # every block has a row
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree] * len(wanted), pa.string()), pa.array([block] * len(wanted), pa.int64()),
                     pa.array([w[0] for w in wanted], pa.int32()), pa.array([w[1] for w in wanted], pa.int64())], names=["tree", "block", "level", "at"])

    def expand(block: pa.Table, fetched: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        places, size = block.column("at").to_pylist(), block.column("size")[0].as_py()
        missing = {(n["level"], n["at"]): n["hash"] for n in fetched.column("nodes")[0].as_py() if n["level"] >= 0}
        found = proofs(dict(zip(places, block.column("hash").to_pylist())), missing, size)
        return describe(block, [siblings for _, siblings in found], fetched.column("shared")[0].as_py())

    block = F.floor(F.col("at") / BLOCK).alias("block")
    wanted = leaves.select("tree", "size", block).distinct().mapInArrow(want, "tree string, block long, level int, at long")
    fetched = (wanted.join(nodes.select("tree", "level", "at", "hash"), ["tree", "level", "at"], "left")
               .groupBy("tree", "block").agg(F.collect_list(F.struct("level", "at", "hash")).alias("nodes"))  # two a level at most
               .join(shared, "tree"))
    return leaves.withColumn("block", block).groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(expand, schema)


def manifest(documents: DataFrame, claimed_text: Column | None = None) -> DataFrame:
    """Per document: ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.

    ``proof_sha256`` is the hash of all siblings from the leaf up to the root, each level from
    left to right. The proof is checked against a copy of the corpus whose texts are
    ``claimed_text`` (default: the texts themselves): ``folded_root`` is where the copy's leaf
    leads to, and ``verified`` says whether that is the root.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    # Trees are named so that they sort by source, bytewise, null first.
    claimed_text = F.col("text") if claimed_text is None else claimed_text
    claim = F.when(~claimed_text.eqNullSafe(F.col("text")), leaf_hash(text=claimed_text))  # null where it is the leaf itself
    rows = documents.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), "doc_id", leaf_hash().alias("hash"), claim.alias("claim"))
    leaves = number_rows(rows, ["doc_id", "hash", "claim"], "leaves")
    nodes = upper_nodes(leaves, "source")
    subroots = number_rows(nodes.where("is_root").select(F.lit("").alias("tree"), F.col("tree").alias("source"), "hash"), ["source"], "subroots")
    top_nodes = upper_nodes(subroots, "corpus")

    def of_source(block: pa.Table, siblings: list[Siblings], root: str) -> pa.Table:
        shared = [json.dumps([subroot, root, s]) for subroot, s in zip(block.column("hash").to_pylist(), siblings)]
        return pa.table({"tree": block.column("source"), "shared": pa.array(shared, pa.string())})

    def of_document(block: pa.Table, siblings: list[Siblings], shared: str) -> pa.Table:
        subroot, root, above = json.loads(shared)
        whole = [[*s, *above] for s in siblings]
        digests = [sha256_hex(node for before, after in s for node in (*before, *after)) for s in whole]
        folded = [fold(claim or leaf, s) for claim, leaf, s in zip(block.column("claim").to_pylist(), block.column("hash").to_pylist(), whole)]
        return pa.table({"doc_id": block.column("doc_id"), "leaf": block.column("hash"), "subroot": pa.array([subroot] * len(whole), pa.string()),
                         "root": pa.array([root] * len(whole), pa.string()), "proof_sha256": pa.array(digests, pa.string()),
                         "folded_root": pa.array(folded, pa.string()), "verified": pa.array([f == root for f in folded], pa.bool_())})

    of_sources = multiproofs(subroots, top_nodes, top_nodes.where("is_root").select("tree", F.col("hash").alias("shared")), of_source, "tree string, shared string")
    return multiproofs(leaves, nodes, tables.keep(of_sources, "source-proofs"), of_document,
                       f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def run_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof, checked against a copy that lost its line breaks in every other document."""
    kept = F.when(tables.fold("doc_id", 2, 0), F.translate("text", "\n", "")).otherwise(F.col("text"))
    return manifest(tables.read(spark, folder, "documents"), kept)
