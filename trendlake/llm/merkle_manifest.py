"""Merkle tree over documents: one digest for a corpus, and a proof for each of its documents.

Documents are leaves in the order of their ids, one tree per group (such as a language), and the
groups' roots are the leaves of one more tree. A tree is built in aligned blocks. A block keeps
each of its levels as one string of fixed-width digests, so parents are hashes of substrings and
the siblings of a node are the substrings on either side of it. The tops of the blocks are then
the leaves of the next, much smaller round.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.columns import let, stored

FANOUT = 2
#: Levels of a block. A block holds up to ``FANOUT ** BLOCK_LEVELS`` nodes, so no string grows with the corpus.
BLOCK_LEVELS = 8
BLOCK = FANOUT**BLOCK_LEVELS
WIDTH = 64  # hexadecimal digits of a SHA-256 digest


def leaf_hash(values: Sequence[str | Column]) -> Column:
    """Digest of a row's values, each written as its UTF-8 length, a colon and its text; null is ``-``."""
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _parents(level: Column) -> Column:
    """The next level: one digest for every run of ``FANOUT`` nodes; the last run may be shorter."""
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (WIDTH * FANOUT)).cast("int") - 1)
    return F.array_join(
        F.transform(runs, lambda i: F.sha2(F.substr(level, i * WIDTH * FANOUT + 1, F.lit(WIDTH * FANOUT)), 256)), ""
    )


def _levels(nodes: Column, height: Column) -> Column:
    """All levels of a block, from its nodes up to ``height`` levels above them."""
    steps = F.when(height > 0, F.sequence(F.lit(1), height)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(
        steps,
        F.array(F.array_join(nodes, "")),
        lambda done, _: F.concat(done, F.array(let(F.element_at(done, -1), _parents))),
    )


def _path(levels: Column, place: Column) -> Column:
    """Siblings to the left and right of a block's node, on every level below the top."""

    def siblings(level: Column, i: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(FANOUT), i)).cast("int")
        before = node % FANOUT * WIDTH
        run = F.substr(level, (node - node % FANOUT) * WIDTH + 1, F.lit(WIDTH * FANOUT))
        return let(
            run,
            lambda r: F.struct(
                F.substr(r, F.lit(1), before).alias("left"),
                F.substr(r, before + WIDTH + 1, F.lit(WIDTH * FANOUT)).alias("right"),
            ),
        )

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), siblings)


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each node's ``position`` in its ``tree`` and the tree's ``size``.

    Rows are sorted across all partitions, and each partition's share of a tree is counted, so a
    tree that holds most documents is numbered by many tasks.
    """
    keys = ["tree", *order]
    placed = stored(
        nodes.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")),
        "merkle-order",
    )
    whole = Window.partitionBy("of_tree")
    before = whole.orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    shares = placed.groupBy(F.col("tree").alias("of_tree"), F.col("part").alias("of_part")).agg(
        F.count("*").alias("n"), F.min("at").alias("first")
    )
    shares = shares.select(
        "of_tree", "of_part",
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"),
    )
    same = (F.col("tree") == F.col("of_tree")) & (F.col("part") == F.col("of_part"))
    return placed.join(shares, same).select(*nodes.columns, "size", (F.col("at") + F.col("shift")).alias("position"))


def _with_paths(nodes: DataFrame, largest: int, carry: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``tree, position, top, path`` and the carried columns of every node, and ``tree, top`` of every tree.

    ``nodes`` has ``tree, size, position, node``; ``largest`` is the size of the largest tree.
    """
    # A tree of several blocks is higher than a block, so each of its blocks is climbed to the top.
    height = F.least(F.lit(BLOCK_LEVELS), F.ceil(F.round(F.log(float(FANOUT), F.col("size")), 9)).cast("int"))
    blocks = (
        nodes.groupBy("tree", "size", F.floor(F.col("position") / BLOCK).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("position", "node", *carry))).alias("members"))
        .select("*", _levels(F.col("members")["node"], height).alias("levels"))
    )
    blocks = stored(blocks.select("*", F.element_at("levels", -1).alias("top")), "merkle-blocks")
    if largest > BLOCK:
        upper = blocks.select(
            "tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("position"), F.col("top").alias("node")
        )
        above, roots = _with_paths(upper, -(-largest // BLOCK))
        above = above.select(F.col("tree").alias("of_tree"), F.col("position").alias("of_block"), "top", F.col("path").alias("rest"))
        same = (F.col("tree") == F.col("of_tree")) & (F.col("block") == F.col("of_block"))
        blocks = blocks.drop("top").join(above, same)
    else:
        roots = blocks.select("tree", "top")
        blocks = blocks.withColumn("rest", F.array().cast("array<struct<left:string,right:string>>"))
    members = blocks.select("tree", "top", "levels", "rest", F.posexplode("members").alias("place", "member"))
    path = F.concat(_path(F.col("levels"), F.col("place")), F.col("rest"))
    return members.select("tree", "member.position", "top", path.alias("path"), *[f"member.{c}" for c in carry]), roots


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def path_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def prove(leaves: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``id, leaf, subroot, root, path`` and the carried columns of every leaf.

    ``leaves`` has ``tree`` (text that orders the trees), ``id`` and ``leaf``. Leaves of a tree
    follow their id, nulls first, and then their digest, so equal rows may stand in for each other.
    """
    keep = ["id", "leaf", *carry]
    placed = _numbered(leaves.select("tree", *keep), ["id", "leaf"])
    nodes = placed.withColumn("node", F.col("leaf"))
    rows, subroots = _with_paths(nodes, nodes.agg(F.max("size")).first()[0] or 0, keep)
    trees = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("top").alias("node")), ["of"])
    upper, _ = _with_paths(trees, trees.count(), ["of"])
    upper = stored(upper.select("of", F.col("top").alias("root"), F.col("path").alias("rest")), "merkle-roots")
    return rows.join(upper, F.col("tree") == F.col("of")).select(
        *keep, F.col("top").alias("subroot"), "root", F.concat("path", "rest").alias("path")
    )


def audit(
    documents: DataFrame,
    fields: Sequence[str],
    received: Mapping[str, str],
    id_column: str = "doc_id",
    group: str = "lang",
) -> DataFrame:
    """Check the values received for each document against the tree of the original ones.

    ``received`` names, for some of ``fields``, the column that holds the received value. Returns
    per row the id, ``leaf``, ``subroot`` and ``root`` of the originals, ``proof_sha256`` over the
    siblings on its path, ``folded_root`` from the received values and those siblings, and
    ``verified``, whether both roots agree.

    Null values have a digest of their own, null groups form the first tree, and a repeated row is
    one more leaf. Other columns are ignored. An empty table gives no rows.
    """
    changed = ~F.lit(True)
    for field, column in received.items():
        changed = changed | ~F.col(field).eqNullSafe(F.col(column))
    leaves = documents.select(
        # Null before all texts, even the empty one.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(id_column).alias("id"),
        leaf_hash(fields).alias("leaf"),
        F.when(changed, leaf_hash([received.get(f, f) for f in fields])).alias("other_leaf"),
    )
    # Sorting reads its input twice; texts are read and hashed once.
    proved = prove(stored(leaves, "merkle-leaves"), ["other_leaf"])
    root = folded(F.coalesce("other_leaf", "leaf"), F.col("path"))
    checked = proved.select("*", path_digest(F.col("path")).alias("proof_sha256"), root.alias("folded_root"))
    return checked.select(
        F.col("id").alias(id_column), "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
