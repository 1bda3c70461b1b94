"""A Merkle manifest: one digest for a whole dataset, with which any document can be verified on its own.

Every document is a leaf.  The leaves of a language form a binary hash tree in order of their ids, and the languages'
roots form one more.  A tree is cut into aligned subtrees of 4,096 leaves, each one row of a table; the roots of these
blocks are the leaves of the next tier.  Inside a block the nodes lie in van Emde Boas order: the upper half of the
levels first, then each subtree below it, every part laid out by the same rule.  A walk from leaf to root thus stays
within few stretches of memory, and a node's place follows from its level and number alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aistrail.operators.joins import join_small
from aistrail.operators.numbering import number_rows
from aistrail.sources.tables import stored

BLOCK_LEVELS = 12
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST_BYTES = 32


@lru_cache
def places(levels: int) -> np.ndarray:
    """Place of every node of a full binary tree in van Emde Boas order, by its number from top to bottom."""
    if levels == 1:
        return np.zeros(1, np.int64)
    upper = levels // 2
    top, below = places(upper), places(levels - upper)
    found = [top]
    for level in range(upper, levels):
        number = np.arange(2**level)
        subtree, own = number >> (level - upper), number & (2 ** (level - upper) - 1)
        found.append(len(top) + subtree * len(below) + below[2 ** (level - upper) - 1 + own])
    return np.concatenate(found)


def joint_digest(nodes: list[bytes]) -> bytes:
    """Digest of a run of nodes, taken over their hexadecimal text."""
    return hashlib.sha256("".join(node.hex() for node in nodes).encode()).digest()


def build_block(leaves: list[bytes], height: int) -> bytes:
    """All nodes of the tree over the leaves; places without a node are zero."""
    place, level = places(height + 1), leaves
    nodes = np.zeros((len(place), DIGEST_BYTES), np.uint8)
    for depth in range(height, -1, -1):
        start = 2**depth - 1
        nodes[place[start : start + len(level)]] = np.frombuffer(b"".join(level), np.uint8).reshape(-1, DIGEST_BYTES)
        level = [joint_digest(level[at : at + 2]) for at in range(0, len(level), 2)]
    return nodes.tobytes()


def block_proof(nodes: bytes, leaves: int, leaf: int) -> list[str]:
    """The way from a leaf to the block's root: at each level the siblings' digests, with * in the node's own place."""
    height = (len(nodes) // DIGEST_BYTES).bit_length() - 1
    place, steps = places(height + 1), []
    for depth in range(height, 0, -1):
        if leaf ^ 1 < leaves:
            at = int(place[2**depth - 1 + (leaf ^ 1)]) * DIGEST_BYTES
            sibling = nodes[at : at + DIGEST_BYTES].hex()
            steps.append(sibling + "*" if leaf & 1 else "*" + sibling)
        else:
            steps.append("*")
        leaf, leaves = leaf >> 1, (leaves + 1) >> 1
    return steps


def folded(leaf: str, proof: list[str]) -> str:
    """The root that a leaf leads to."""
    return reduce(lambda node, step: hashlib.sha256(step.replace("*", node).encode()).hexdigest(), proof, leaf)


def leaf_digest() -> Column:
    """Digest of a document: every field with its length in bytes, or a dash for null."""
    fields = [F.col(name).cast("string") for name in LEAF_FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")) for value in fields]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def leaves_of(docs: DataFrame) -> DataFrame:
    """``tree`` (the language, made sortable), ``doc_id``, ``copy`` and ``digest`` of every row with an id."""
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree")
    rows = docs.where("doc_id IS NOT NULL").select(tree, "doc_id", leaf_digest().alias("digest"))
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("digest")))


def block_tiers(leaves: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, lowest tier first, from ``tree``, ``number``, ``total`` and ``digest`` of each leaf."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        total = table["total"][0].as_py()
        nodes = build_block(table["digest"].to_pylist(), min(BLOCK_LEVELS, (total - 1).bit_length()))
        row = {"tree": table["tree"][0].as_py(), "block": table["number"][0].as_py() >> BLOCK_LEVELS, "total": total,
               "leaves": len(table), "nodes": nodes, "digest": nodes[:DIGEST_BYTES]}
        return pa.Table.from_pylist([row])

    tiers = []
    while True:
        block = F.shiftright("number", BLOCK_LEVELS).alias("block")
        tier = leaves.select("tree", "number", "total", "digest").groupBy("tree", block).applyInArrow(
            build, "tree string, block long, total long, leaves long, nodes binary, digest binary")
        tiers.append(stored(tier, "manifest-blocks"))
        parts = tiers[-1].where(F.col("total") > 2**BLOCK_LEVELS)
        if parts.isEmpty():
            return tiers
        total = F.shiftright(F.col("total") + (2**BLOCK_LEVELS - 1), BLOCK_LEVELS).alias("total")
        leaves = parts.select("tree", F.col("block").alias("number"), total, "digest")


def whole_trees(tiers: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of every tree's root."""
    roots = [tier.where(F.col("total") <= 2**BLOCK_LEVELS).select("tree", "digest") for tier in tiers]
    return reduce(DataFrame.union, roots)


def leaf_proofs(blocks: DataFrame) -> DataFrame:
    """``tree``, ``number`` and ``proof`` of every leaf of the given blocks, all the way up."""

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            proofs = [block_proof(row["nodes"], row["leaves"], leaf) + row["proof"] for leaf in range(row["leaves"])]
            numbers = pa.array(np.arange(len(proofs)) + (row["block"] << BLOCK_LEVELS))
            steps = pa.array(proofs, pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(row["tree"]), len(proofs)), numbers, steps], names=["tree", "number", "proof"]
            )

    return blocks.mapInArrow(prove, "tree string, number long, proof array<string>")


def with_proofs(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest blocks with ``proof``, the way on from their root, given that of each tree's root in ``above``."""
    whole = F.col("total") <= 2**BLOCK_LEVELS
    blocks = None
    for tier in reversed(tiers):
        known = join_small(tier.where(whole), above, "tree")
        if blocks is not None:
            higher = leaf_proofs(blocks).withColumnRenamed("number", "block")
            known = known.unionByName(join_small(tier.where(~whole), higher, ["tree", "block"]))
        blocks = known
    return blocks


@dataclass(frozen=True)
class Manifest:
    """The digest of a dataset (``root``, null for no documents) and the tables that lead to it.

    ``leaves`` has one row per document with its tree and number, ``trees`` the root of every language, and ``blocks``
    the stored subtrees, each with the proof that leads from its root to the dataset's.
    """

    root: str | None
    leaves: DataFrame
    trees: DataFrame
    blocks: DataFrame


def build_manifest(docs: DataFrame) -> Manifest:
    """The manifest of documents with the columns ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``.

    Leaves are ordered by id in each language, the languages by their name in bytes, null first.  Every two neighbours
    make one node, and an odd last one makes a node by itself.  Any field but the id may be null, which differs from an
    empty one.  Rows without id are left out.  Rows that share an id, equal ones too, are leaves of their own in order of
    their digests.  Further columns are ignored.
    """
    leaves = number_rows(stored(leaves_of(docs), "manifest-leaves"), ["doc_id", "copy"], "number", ["tree"], "total")
    tiers = block_tiers(leaves)
    trees = stored(number_rows(whole_trees(tiers), ["tree"], "number", total="total"), "manifest-trees")
    top = block_tiers(trees.select(F.lit("").alias("tree"), "number", "total", "digest"))
    root = whole_trees(top).first()
    start = docs.sparkSession.createDataFrame([("", [])], "tree string, proof array<string>")
    above = trees.join(leaf_proofs(with_proofs(top, start)).drop("tree"), "number").select("tree", "proof")
    return Manifest(root and root["digest"].hex(), leaves, trees, stored(with_proofs(tiers, above), "manifest"))


def verify_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Whether each document of the manifest is still the same in ``docs``, with the proof's results.

    One row per document of the manifest: ``doc_id``, ``leaf``, ``subroot`` of its language, ``root``, ``proof_sha256``
    over all siblings on its way, ``folded_root`` that the document as it is now leads to, and ``verified``, which is
    true if that is the root.  A document that is gone has no ``folded_root`` and is not verified; one that the
    manifest does not know has no row.  Each document is read once and compared with its own proof only.
    """
    now = leaves_of(docs).select("doc_id", "copy", F.col("digest").alias("now"))
    block = F.shiftright("number", BLOCK_LEVELS).alias("block")
    checked = manifest.leaves.select("doc_id", "copy", "tree", "number", block, "digest").join(now, ["doc_id", "copy"], "left")

    def fold(documents: pa.Table, blocks: pa.Table) -> pa.Table:
        block, proofs, roots = blocks.to_pylist()[0], [], []
        for number, now in zip(documents["number"].to_pylist(), documents["now"].to_pylist()):
            proof = block_proof(block["nodes"], block["leaves"], number % 2**BLOCK_LEVELS) + block["proof"]
            proofs.append(hashlib.sha256("".join(proof).replace("*", "").encode()).hexdigest())
            roots.append(now and folded(now.hex(), proof))
        columns = [documents[name] for name in ("doc_id", "tree", "digest")] + [pa.array(proofs, pa.string()), pa.array(roots, pa.string())]
        return pa.table(columns, names=["doc_id", "tree", "digest", "proof_sha256", "folded_root"])

    doc_id = checked.schema["doc_id"].dataType.simpleString()
    found = checked.groupBy("tree", "block").cogroup(manifest.blocks.groupBy("tree", "block")).applyInArrow(
        fold, f"doc_id {doc_id}, tree string, digest binary, proof_sha256 string, folded_root string")
    subroots = manifest.trees.select("tree", F.lower(F.hex("digest")).alias("subroot"))
    root = F.lit(manifest.root)
    return join_small(found, subroots, "tree").select(
        "doc_id", F.lower(F.hex("digest")).alias("leaf"), "subroot", root.alias("root"), "proof_sha256", "folded_root",
        F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))
