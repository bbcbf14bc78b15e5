"""A Merkle manifest of a dataset: one hash for all rows, and for each row a proof that it is among them.

Every parent keeps copies of its hash state as it was before each child. To see
what a changed row would make of the dataset's hash, folding resumes the state
before the row and adds the new hash and the children to the right; what stands
to the left is never hashed again.

Trees are cut into blocks of whole subtrees, one for each task. The roots of the
blocks are the leaves of the next layer, until one root is left. Proofs then pass
down from layer to layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from plume.operators.ranking import global_rank
from plume.session import new_scratch_dir

#: Most leaves in a block.
BLOCK = 4096

_PATH = "siblings array<string>, slots array<int>, sizes array<int>, subroot string, root string"


def leaf_hash(*columns: Column) -> Column:
    """SHA-256 of all values: for each its length in bytes, a colon and the value as text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


class Parent:
    """A node over some children, with its hash state before each of them."""

    def __init__(self, children: Sequence[bytes]):
        self.children, self.before, state = children, [], sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, child: bytes) -> bytes:
        """The node's hash with another child in ``slot``."""
        state = self.before[slot].copy()
        state.update(child)
        for right in self.children[slot + 1 :]:
            state.update(right)
        return state.hexdigest().encode()


def grow(leaves: Sequence[bytes], fanout: int, levels: int | None = None) -> list[list[Parent]]:
    """The parents of each level over ``leaves``: so many levels, or until one node is left."""
    grown: list[list[Parent]] = []
    while len(leaves) > 1 if levels is None else len(grown) < levels:
        grown.append([Parent(leaves[k : k + fanout]) for k in range(0, len(leaves), fanout)])
        leaves = [parent.digest for parent in grown[-1]]
    return grown


def manifest(rows: DataFrame, id_col: str, tree_col: str, leaf_col: str, claim_col: str | None = None,
             fanout: int = 2) -> DataFrame:
    """Each row's id and leaf with its place in the manifest of all rows.

    Rows with the same ``tree_col`` make a tree, in the order of their ids (null
    first). Its root, ``subroot``, is a leaf of the tree of all trees (null
    first), whose root is ``root``. Runs of ``fanout`` nodes have one parent;
    the last run may be shorter. ``siblings`` are the others of the runs on the
    row's way to the root, in order. ``folded_root`` is what the root would be
    if the row's hash were ``claim_col`` (by default what it is). Repeated rows
    are leaves of their own. An empty table has no rows and no root.
    """
    spark = rows.sparkSession
    run = new_scratch_dir(spark, "merkle")
    levels = next(k for k in range(1, 64) if fanout ** (k + 1) > BLOCK)
    block = fanout**levels
    kind = rows.schema[id_col].dataType.simpleString()

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    def placed(nodes: DataFrame, order: list[str], name: str) -> DataFrame:
        """``nodes`` (tree, id, hash, claim) in order: each one's ``place`` in its tree, the tree's ``size``, and its block."""
        ranked = global_rank(nodes, [F.col(c).asc_nulls_first() for c in ("tree", *order)])
        trees = saved(ranked.groupBy("tree").agg(F.min("rank").alias("first"), F.count("*").alias("size")), f"{name}-trees")
        return ranked.join(trees, "tree").select(
            "tree", "id", "hash", "claim", (F.col("rank") - F.col("first")).alias("place"), "size",
            F.concat_ws("/", "tree", F.floor((F.col("rank") - F.col("first")) / block)).alias("part"))

    def own_levels(table: pa.Table) -> tuple[pa.Table, list[list[Parent]]]:
        table = table.sort_by("place")
        hashes = [h.encode() for h in table["hash"].to_pylist()]
        return table, grow(hashes, fanout, levels if table["size"][0].as_py() > block else None)

    def root_of(table: pa.Table) -> pa.Table:
        table, grown = own_levels(table)
        root = grown[-1][0].digest.decode() if grown else table["hash"][0].as_py()
        return pa.table({"tree": table["tree"][:1], "id": table["part"][:1], "hash": [root],
                         "place": [table["place"][0].as_py() // block], "size": [-(-table["size"][0].as_py() // block)]})

    def paths(table: pa.Table, above: pa.Table, in_tree: bool) -> pa.Table:
        """Each node's way to the root: its own block's, then that of the block's root."""
        table, grown = own_levels(table)
        upper, = above.to_pylist() or [None]
        # The runs above the block, with the child that the block hangs on.
        runs, at = [], 0
        beyond = [s.encode() for s in upper["siblings"]] if upper else []
        for slot, size in zip(upper["slots"], upper["sizes"]) if upper else ():
            others = beyond[at : at + size - 1]
            runs.append((Parent([*others[:slot], b"", *others[slot:]]), slot))
            at += size - 1
        columns: dict[str, list] = {"siblings": [], "slots": [], "sizes": [], "subroot": [], "root": [], "folded": []}
        for place, (own, claim) in enumerate(zip(table["hash"].to_pylist(), table["claim"].to_pylist())):
            siblings, slots, sizes, folded = [], [], [], claim.encode()
            for level in grown:
                place, slot = divmod(place, fanout)
                parent = level[place]
                siblings += parent.children[:slot]
                siblings += parent.children[slot + 1 :]
                slots.append(slot)
                sizes.append(len(parent.children))
                folded = parent.fold(slot, folded)
            for parent, slot in runs:
                folded = parent.fold(slot, folded)
            top = grown[-1][0].digest.decode() if grown else own
            columns["siblings"].append(siblings + beyond)
            columns["slots"].append(slots + (upper["slots"] if upper else []))
            columns["sizes"].append(sizes + (upper["sizes"] if upper else []))
            columns["subroot"].append(upper["subroot"] or top if in_tree else None)
            columns["root"].append(upper["root"] if upper else top)
            columns["folded"].append(folded.decode())
        types = {"siblings": pa.list_(pa.string()), "slots": pa.list_(pa.int32()), "sizes": pa.list_(pa.int32())}
        return pa.table({"id": table["id"], "hash": table["hash"],
                         **{c: pa.array(v, types.get(c, pa.string())) for c, v in columns.items()}})

    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    leaves = saved(rows.select(tree.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("hash"),
                               F.col(claim_col or leaf_col).alias("claim"), F.monotonically_increasing_id().alias("row")), "leaves")
    layers = [saved(placed(leaves, ["id", "hash", "row"], "leaves"), "layer-0")]
    trees = None  # the number of the layer that holds the roots of all trees
    while layers[-1].head(1):
        one_each = not layers[-1].where(F.col("size") > block).head(1)
        if one_each and trees:
            break
        roots = saved(layers[-1].groupBy("part").applyInArrow(
            root_of, "tree string, id string, hash string, place long, size long"), f"roots-{len(layers)}")
        if one_each:  # the trees' own roots
            trees = len(layers)
            roots = placed(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "id", "hash",
                                        F.col("hash").alias("claim")), ["name"], "trees")
        else:
            roots = roots.select("tree", "id", "hash", F.col("hash").alias("claim"), "place", "size",
                                 F.concat_ws("/", "tree", F.floor(F.col("place") / block)).alias("part"))
        layers.append(saved(roots, f"layer-{len(layers)}"))

    above = spark.createDataFrame([], f"id string, hash string, {_PATH}, folded string")
    for number, nodes in reversed(list(enumerate(layers))):
        above = nodes.groupBy("part").cogroup(above.groupBy("id")).applyInArrow(
            partial(paths, in_tree=number < (trees or 0)), f"id {'string' if number else kind}, hash string, {_PATH}, folded string")
        if number:
            above = saved(above, f"paths-{number}")
    return above.select(F.col("id").alias(id_col), F.col("hash").alias("leaf"), "subroot", "root", "siblings",
                        F.col("folded").alias("folded_root"))
