"""Merkle manifest of a dataset: digests that prove, row by row, that a copy is unchanged.

Rows are leaves.  Within each group they stand in order, and every eight consecutive nodes are hashed
into one, until one is left: the group's subroot.  The subroots are hashed into the root in the same way.
A row's proof is the list of its siblings on the way up, so one row can be checked without any other.

Leaves are numbered within their group.  The base-8 digits of the numbers are grouped away one by one,
lowest first, inside blocks of 512 leaves; each grouping nests the nodes below it in a struct.  One row per
block then takes the same way up.  Coming down, the paths above a block reach it by grouping on the
block's number, and unfolding its structs gives the proofs of its leaves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

#: Nodes hashed into one, and levels of the tree that one block holds.
WIDTH, LEVELS = 8, 3
BLOCK = WIDTH**LEVELS

OUTPUTS = ("leaf", "subroot", "root", "path")


def digest(columns: Sequence[Column | str]) -> Column:
    """The SHA-256 of some values: each as its length in UTF-8 bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """The SHA-256 of all siblings in a proof, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def merkle_manifest(docs: DataFrame, columns: Sequence[str], group: str, order: str, keep: Sequence[str]) -> DataFrame:
    """The proof of every row: ``keep``, then ``leaf``, ``subroot``, ``root`` and ``path``.

    ``columns`` are hashed.  ``group`` names the column with a tree of its own per value, null among them
    and first, and ``order`` the one that orders its leaves, nulls first; rows that tie are ordered by their
    digest.  ``path`` holds the siblings to the left and right of each node from the leaf up.  Repeated rows are leaves of their own.
    A kept column that is named like an output is left out, and an empty table gives no rows.
    """
    kept = [c for c in keep if c.lower() not in OUTPUTS]
    leaves = docs.select(
        F.col(group).cast("string").alias("tree"),
        F.col(order).alias("at"),
        digest(columns).alias("node"),
        F.struct(F.lit(0).alias("_"), *kept).alias("row"),
    )
    groups = _floors(_numbered(leaves))
    tops = groups[-1].select(
        F.lit("").alias("tree"), F.col("tree").alias("at"), "node", F.struct("tree", F.col("node").alias("subroot")).alias("row")
    )
    crown = _floors(_numbered(tops))
    root = crown[-1].select("tree", "block", F.expr("array() :: array<struct<left string, right string>>").alias("path"), F.struct(F.col("node").alias("root")).alias("top"))
    subroots = _unfolded(crown, root).select(
        "row.tree", F.lit(0).cast("long").alias("block"), "path", F.struct("row.subroot", "top.root").alias("top")
    )
    return _unfolded(groups, subroots).select(
        *(F.col("row")[c].alias(c) for c in kept), F.col("node").alias("leaf"), "top.subroot", "top.root", "path"
    )


def _numbered(nodes: DataFrame) -> DataFrame:
    """Number each tree's nodes from 0 (``rank``) and count them (``size``).

    The nodes are sorted over all tasks.  One small row per tree and task is enough to tell where its run of nodes begins.
    """
    by = ["tree", "at", "node"]
    ordered = nodes.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("place", F.monotonically_increasing_id())
    ordered = materialize(ordered, "ordered-nodes").withColumn("part", F.shiftright("place", 33))
    runs = ordered.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    runs = runs.select(
        F.col("tree").alias("of"), F.col("part").alias("run"), (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    return ordered.join(runs, (F.col("part") == F.col("run")) & F.col("tree").eqNullSafe(F.col("of"))).select(
        "tree", "size", (F.col("place") + F.col("shift")).alias("rank"), "node", "row"
    )


def _floors(nodes: DataFrame) -> list[DataFrame]:
    """Tables of blocks from the nodes up to the last one, which has one block per tree."""
    floors = []
    while True:
        blocks = materialize(_blocks(nodes), "node-blocks")
        floors.append(blocks)
        if (blocks.agg(F.max("block")).first()[0] or 0) == 0:
            return floors
        nodes = blocks.select(
            "tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("rank"), "node", F.struct("block").alias("row")
        )


def _blocks(nodes: DataFrame) -> DataFrame:
    """Hash the nodes of each block into one, which nests them all."""
    digits = [f"digit{level}" for level in range(LEVELS)]
    rows = nodes.select(
        "tree", "size", F.floor(F.col("rank") / BLOCK).alias("block"),
        *(F.pmod(F.floor(F.col("rank") / WIDTH**level), F.lit(WIDTH)).alias(d) for level, d in enumerate(digits)),
        "node", F.col("row").alias("below"),
    ).repartition("tree", "block")
    for level, digit in enumerate(digits):
        run = F.sort_array(F.collect_list(F.struct(digit, "node", "below")))
        rows = rows.groupBy("tree", "size", "block", *digits[level + 1 :]).agg(run.alias("run"))
        joined = F.array_join("run.node", "")
        # A tree that has shrunk to one node stops there.
        grows = F.col("size") > WIDTH**level
        rows = rows.select(
            "tree", "size", "block", *digits[level + 1 :],
            F.when(grows, F.sha2(joined, 256)).otherwise(joined).alias("node"),
            F.transform("run", lambda n, i: F.struct(n["node"].alias("node"), n["below"].alias("below"), _siblings(i, grows).alias("step"))).alias("below"),
        )
    return rows


def _siblings(i: Column, grows: Column) -> Column:
    """What stands to the left and right of a run's node ``i``; null where the tree has no such level."""
    digests = F.col("run.node")
    left = F.array_join(F.slice(digests, F.lit(1), i), "")
    right = F.array_join(F.slice(digests, i + 2, F.lit(WIDTH)), "")
    return F.when(grows, F.struct(left.alias("left"), right.alias("right")))


def _unfolded(floors: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every node of the lowest floor with its path to the root, given the paths of the highest floor's blocks."""
    for floor in reversed(floors):
        both = floor.select("tree", "block", "below").unionByName(above, allowMissingColumns=True)
        blocks = both.groupBy("tree", "block").agg(*(F.first(c, ignorenulls=True).alias(c) for c in ("below", "path", "top")))
        nodes = blocks.select("tree", "path", "top", F.explode(_leaves("below", LEVELS)).alias("leaf"))
        path = F.concat(F.filter("leaf.steps", lambda s: s.isNotNull()), "path")
        nodes = nodes.select("tree", "leaf.row", "leaf.node", path.alias("path"), "top")
        above = nodes.select("tree", "row.block", "path", "top") if floor is not floors[0] else nodes
    return above


def _leaves(nested: Column | str, levels: int, *steps: Column) -> Column:
    """The leaves inside nested runs, each with its steps from the lowest up."""
    if levels == 1:
        return F.transform(nested, lambda n: F.struct(n["below"].alias("row"), n["node"].alias("node"), F.array(n["step"], *steps).alias("steps")))
    return F.flatten(F.transform(nested, lambda n: _leaves(n["below"], levels - 1, n["step"], *steps)))
