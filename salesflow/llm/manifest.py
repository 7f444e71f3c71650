"""A manifest that proves which rows a dataset holds: Merkle trees kept as append logs.

The rows of a group, in order, are the leaves of one tree.  Every two
consecutive nodes are hashed into one, an odd last node alone, until one
remains; the groups' roots form a tree of their own.

Each tree is built by aligned builders.  A builder takes 256 consecutive
nodes and appends every node of its part of the tree to a log as soon as it
is complete, which is postorder.  The builders' last nodes are the leaves
of the next tier, so no task ever holds a whole tree.  Where a node lies in
a log follows from the sizes of the subtrees before it, so a proof reads
the sibling of each level by its position and nothing is searched.

Digests are SHA-256; a node's input is its children's digests in hex.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from salesflow.llm.common import stored

# Levels of the tree that one builder completes, and the nodes it starts from.
LEVELS = 8
FAN = 1 << LEVELS
# The first byte of a step of a proof says where the sibling stands.
LEFT, RIGHT, ALONE = b"<", b">", b"-"
_STEP = 33


def row_digest(*values: Column) -> Column:
    """SHA-256 of one row: each value's length in bytes, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def node_digest(*children: bytes) -> bytes:
    return sha256("".join([c.hex() for c in children]).encode()).digest()


def append_log(leaves: list[bytes], levels: int) -> list[bytes]:
    """All nodes up to ``levels`` above ``leaves``, in the order in which they are complete."""
    log: list[bytes] = []
    left = [b""] * levels
    for i, node in enumerate(leaves):
        log.append(node)
        for level in range(levels):
            if i >> level & 1:
                node = node_digest(left[level], node)
            elif i == len(leaves) - 1:
                node = node_digest(node)
            else:
                left[level] = node
                break
            log.append(node)
    return log


def position(leaves: int, level: int, index: int) -> int:
    """Where the log over ``leaves`` leaves holds node ``index`` of ``level``.

    Before leaf m, the log has all complete subtrees over m leaves: twice m
    nodes less one for each subtree, that is for each binary one of m.
    """
    last = min((index + 1) << level, leaves) - 1
    return 2 * last - last.bit_count() + level


def _levels(size: int) -> int:
    """Levels that one builder adds in a tree with ``size`` nodes at its tier."""
    return min(LEVELS, (size - 1).bit_length())


def sibling_steps(log: bytes, leaves: int, levels: int, leaf: int) -> bytes:
    """The proof of one leaf within its builder's log, one step for each level."""
    steps = []
    for level in range(levels):
        other = leaf >> level ^ 1
        if other << level >= leaves:
            steps.append(ALONE + bytes(32))
        else:
            at = 32 * position(leaves, level, other)
            steps.append((RIGHT if other & 1 else LEFT) + log[at : at + 32])
    return b"".join(steps)


def fold(digest: bytes, proof: bytes) -> bytes:
    """The root that ``digest`` leads to when hashed with the siblings of ``proof``."""
    for at in range(0, len(proof), _STEP):
        side, other = proof[at : at + 1], proof[at + 1 : at + _STEP]
        if side == ALONE:
            digest = node_digest(digest)
        else:
            digest = node_digest(digest, other) if side == RIGHT else node_digest(other, digest)
    return digest


def siblings(proof: bytes) -> list[bytes]:
    """The digests in ``proof``, from the leaf's sibling upwards."""
    return [proof[at + 1 : at + _STEP] for at in range(0, len(proof), _STEP) if proof[at : at + 1] != ALONE]


@F.pandas_udf(BinaryType())
def _built_log(leaves: pd.Series, sizes: pd.Series) -> pd.Series:
    return pd.Series([b"".join(append_log(list(x), _levels(n))) for x, n in zip(leaves, sizes, strict=True)], dtype=object)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``index`` in the tree by ``key`` and the tree's ``size``.

    Sorted ranges of rows are counted and the counts added up, so a tree
    with most of the rows is spread over many tasks.
    """
    order = ["tree", "key", "digest"]
    # Sorting by range samples its input first, so that comes from files.
    ranges = stored(leaves, "manifest-leaves").repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranges.withColumn("place", F.monotonically_increasing_id()), "manifest-order")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = (
        placed.groupBy("tree", "part")
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
        .select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    )
    return placed.join(parts, ["tree", "part"]).withColumn("index", F.col("place") + F.col("shift"))


def build_trees(leaves: DataFrame) -> list[DataFrame]:
    """The logs of all trees, tier by tier from the leaves to the roots.

    ``leaves`` has ``tree`` (a struct, whose fields may be null), ``key``,
    ``digest`` and ``row``, a struct that stays with the leaf.  A tier has
    one row per builder: ``tree, size, block, nodes, log``.
    """
    nodes, tiers = _numbered(leaves), []
    while True:
        parts = nodes.groupBy("tree", "size", F.shiftright("index", LEVELS).alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("index", "digest", "row"))).alias("nodes")
        )
        tier = stored(parts.withColumn("log", _built_log("nodes.digest", "size")), "manifest-log")
        tiers.append(tier)
        if tier.filter(F.col("size") > FAN).isEmpty():
            return tiers
        nodes = tier.select(
            "tree",
            F.ceil(F.col("size") / FAN).alias("size"),
            F.col("block").alias("index"),
            F.substring("log", -32, 32).alias("digest"),
            F.lit(None).cast("string").alias("row"),
        )


def tree_roots(tiers: list[DataFrame]) -> DataFrame:
    """``tree, digest`` of every root."""
    return tiers[-1].select("tree", F.substring("log", -32, 32).alias("digest"))


def leaf_proofs(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """``row, digest, proof, root`` for every leaf.

    ``above`` has one row per tree: ``tree``, its ``root`` and the
    ``proof`` that goes on from there, which may be empty.  Proofs are
    handed down from the top tier, each builder adding its own steps.
    """

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                nodes, log, size, rest = (batch.column(c)[at] for c in ("nodes", "log", "size", "proof"))
                log, rest, levels = log.as_py(), rest.as_py(), _levels(size.as_py())
                n = len(nodes)
                yield pa.RecordBatch.from_pydict({
                    "tree": pa.repeat(batch.column("tree")[at], n),
                    "node": nodes.values,
                    "root": pa.repeat(batch.column("root")[at], n),
                    "proof": pa.array([sibling_steps(log, n, levels, i) + rest for i in range(n)], pa.binary()),
                })

    above = above.withColumn("block", F.lit(0).cast("long"))
    for tier in reversed(tiers):
        kind = {f.name: f.dataType.simpleString() for f in tier.schema}
        node = kind["nodes"].removeprefix("array<")[:-1]
        found = tier.join(above, ["tree", "block"]).select("tree", "size", "nodes", "log", "root", "proof").mapInArrow(
            extend, f"tree {kind['tree']}, node {node}, root binary, proof binary"
        )
        above = found.select("tree", F.col("node.index").alias("block"), "root", "proof")
    return found.select("node.row", "node.digest", "proof", "root")


def prove_rows(rows: DataFrame) -> tuple[DataFrame, bytes]:
    """Proofs of all rows, and the root of the whole dataset.

    ``rows`` has ``group`` and ``key`` (the place within the group), a
    ``digest`` and any columns as a struct ``row``.  Groups are ordered by
    value, null first.  Rows with equal keys are ordered by digest; equal
    rows are leaves of their own.  A null key comes first.  Returns
    ``row, digest, proof, root`` per row, where ``root`` is its group's, and
    the root over all groups, which is the digest of nothing without rows.
    """
    logs = build_trees(rows.select(F.struct("group").alias("tree"), "key", "digest", "row"))
    no_tree = F.struct(F.lit(0).alias("all"))
    roots = tree_roots(logs).select(no_tree.alias("tree"), F.col("tree").alias("key"), "digest", F.col("tree").alias("row"))
    top = build_trees(roots)
    found = tree_roots(top).first()
    root = bytes(found["digest"]) if found else node_digest()
    start = tree_roots(top).select("tree", F.col("digest").alias("root"), F.lit(b"").alias("proof"))
    above = leaf_proofs(top, start).select(F.col("row").alias("tree"), F.col("digest").alias("root"), "proof")
    return leaf_proofs(logs, stored(above, "manifest-groups")), root


@F.pandas_udf(StructType().add("folded", BinaryType()).add("proof_sha256", StringType()))
def check_proof(digests: pd.Series, proofs: pd.Series) -> pd.DataFrame:
    """The root that each digest leads to, and the digest of its proof's siblings."""
    return pd.DataFrame({
        "folded": [fold(d, p) for d, p in zip(digests, proofs, strict=True)],
        "proof_sha256": [node_digest(*siblings(p)).hex() for p in proofs],
    })
