"""A Merkle manifest of a table: one hash that vouches for every row, and a proof for each of them.

Every row is a leaf.  The leaves of a part, such as a source, are hashed together three by three
up to the part's own root, and these roots likewise up to the root of the table.  The manifest
stores every node with a link to its parent and the hashes beside it, so that a recursive query
can climb from each row to the root: at each node it appends the siblings to the row's proof and
folds them with the hash so far.  A row that was altered ends at another root.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlytics.llm.corpus import stored

#: Nodes that are hashed together.
ARITY = 3

#: The tree above the parts' own trees.
TOP = "parts"

CLIMB = """
    WITH RECURSIVE climb (tree, i, level, parent, folded, siblings) AS (
        SELECT tree, i, 0, parent, folded, siblings FROM {starts}
        UNION ALL
        SELECT c.tree, c.i, c.level + 1, n.parent,
               unhex(sha2(lower(hex(n.before || c.folded || n.after)), 256)), n.before || n.after
        FROM climb c JOIN {nodes} n ON c.parent = n.node
    )
    SELECT tree, i, level, folded, siblings FROM climb
"""


@dataclass
class Manifest:
    """The stored tree of a table.

    ``leaves`` has one row per table row: its columns, tree (the part's number), i (the place in
    the part) and parent, before and after like ``nodes``, which holds all nodes above: node (its
    name), parent, before and after (the hashes of its siblings on each side, joined).
    ``parts`` has tree and subroot.  ``root`` is null for an empty table.
    """

    leaves: DataFrame
    nodes: DataFrame
    parts: DataFrame
    root: bytes | None


def row_hash(fields: Iterable[Column]) -> Column:
    """SHA-256 of a row: each field as its UTF-8 byte count, a colon and its text, or a dash if null."""
    texts = [field.cast("string") for field in fields]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256))


def joint_hash(*hashes: Column) -> Column:
    """SHA-256 of hashes, one after the other as lowercase hexadecimal text."""
    return F.unhex(F.sha2(F.lower(F.hex(F.concat(*hashes))), 256))


def numbered(rows: DataFrame, part: str, order: list[str]) -> DataFrame:
    """Add ``i``, each row's place in its part from 0, and ``n``, the part's size.

    The rows are sorted across all tasks, so that many tasks number a large part.
    """
    placed = rows.repartitionByRange(part, *order).sortWithinPartitions(part, *order).withColumn("_at", F.monotonically_increasing_id())
    placed = stored(placed.withColumn("_task", F.shiftright("_at", 33)), "sorted-rows")
    stretches = placed.groupBy(F.col(part).alias("_part"), F.col("_task").alias("_of")).agg(F.min("_at").alias("_first"), F.count("_at").alias("_rows"))
    within = Window.partitionBy("_part")
    before = within.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")
    starts = stored(stretches.select("_part", "_of", shift.alias("_shift"), F.sum("_rows").over(within).alias("n")), "part-starts")
    found = placed.join(starts, F.col(part).eqNullSafe(F.col("_part")) & (F.col("_task") == F.col("_of")))
    return found.withColumn("i", F.col("_at") + F.col("_shift")).drop("_part", "_of", "_at", "_task", "_shift")


def _levels(leaves: DataFrame, above: Column) -> tuple[list[DataFrame], DataFrame]:
    """Hash leaves (tree, i, n, hash, ...) up to one root for each tree.

    Returns the levels with their nodes' siblings and parents, and the roots (tree, hash).  A
    root's parent is ``above``.  A tree of one leaf has no level: the leaf is its root.
    """
    run = Window.partitionBy("tree", F.floor(F.col("i") / ARITY)).orderBy("i")

    def beside(steps: Iterable[int]) -> Column:
        return F.concat(*(F.coalesce(F.lag("hash", step).over(run), F.lit(b"")) for step in steps))

    largest = leaves.agg(F.max("n")).first()[0] or 0
    levels, roots, level, height = [], leaves.filter("n = 1").select("tree", "hash"), leaves, 0
    while largest > 1:
        height, largest = height + 1, -(-largest // ARITY)
        over = F.floor(F.col("i") / ARITY)
        linked = level.filter("n > 1").select(
            "*",
            beside(range(ARITY - 1, 0, -1)).alias("before"),
            beside(range(-1, -ARITY, -1)).alias("after"),
            F.when(F.col("n") <= ARITY, above).otherwise(_name("tree", height, over)).alias("parent"),
        )
        levels.append(stored(linked.withColumn("node", _name("tree", height - 1, F.col("i"))), "tree-level"))
        first = levels[-1].filter(F.col("i") % ARITY == 0)
        level = first.select("tree", over.alias("i"), F.ceil(F.col("n") / ARITY).alias("n"), joint_hash(F.col("hash"), F.col("after")).alias("hash"))
        roots = roots.unionByName(level.filter("n = 1").select("tree", "hash"))
    return levels, roots


def _name(tree: str, height: int, i: Column) -> Column:
    return F.concat_ws("/", F.col(tree), F.lit(height), i)


def build(rows: DataFrame, part: str, order: list[str]) -> Manifest:
    """Build the manifest of rows (part, order, hash, ...), where ``hash`` is a row's own.

    Parts are ordered by name and the rows of a part by ``order``, nulls first.  Rows that are
    equal in all of it stand side by side.
    """
    placed = stored(numbered(rows, part, [*order, "hash"]), "numbered-rows")
    names = placed.select(part, F.lit(TOP).alias("_all")).distinct()
    trees = stored(numbered(names, "_all", [part]).select(F.col(part).alias("_part"), F.col("i").alias("tree"), F.col("n").alias("parts")), "parts")
    leaves = placed.join(trees.drop("parts"), F.col(part).eqNullSafe(F.col("_part"))).drop("_part")

    top_leaf = F.concat(F.lit(f"{TOP}/0/"), "tree")
    levels, roots = _levels(leaves, top_leaf)
    alone = leaves.filter("n = 1").withColumns({"parent": top_leaf, "before": F.lit(None).cast("binary"), "after": F.lit(None).cast("binary")})
    parts = stored(roots.join(trees, "tree").select("tree", "parts", "hash"), "part-roots")
    top = parts.select(F.lit(TOP).alias("tree"), F.col("tree").alias("i"), F.col("parts").alias("n"), "hash")
    top_levels, root = _levels(top, F.lit(None).cast("string"))

    links = ["node", "parent", "before", "after"]
    nodes = [level.select(links) for level in levels[1:] + top_levels]
    none = rows.sparkSession.createDataFrame([], "node string, parent string, before binary, after binary")
    every = stored(reduce(DataFrame.unionByName, nodes, none), "nodes")
    leaves = levels[0].drop("node").unionByName(alone) if levels else alone
    found = root.first()
    return Manifest(leaves, every, parts.select("tree", F.col("hash").alias("subroot")), found and bytes(found["hash"]))


def climbed(manifest: Manifest, received: str = "hash") -> DataFrame:
    """Climb from every leaf to the root with the hash ``received`` in its place.

    Returns the leaves' columns, proof (SHA-256 of all siblings from the leaf up, left to right)
    and folded_root, which equals the root if the row is as it was.
    """
    starts = manifest.leaves.select(
        "tree",
        "i",
        "parent",
        F.when(F.col("before").isNull(), F.col(received)).otherwise(joint_hash(F.col("before"), F.col(received), F.col("after"))).alias("folded"),
        F.coalesce(F.concat("before", "after"), F.lit(b"")).alias("siblings"),
    )
    spark = manifest.leaves.sparkSession
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # each row takes one step per level, whatever the table's size
    try:
        steps = stored(_proofs(spark.sql(CLIMB, starts=starts, nodes=manifest.nodes)), "proofs")
    finally:
        spark.conf.set(limit, before)
    return manifest.leaves.join(steps, ["tree", "i"])


def _proofs(steps: DataFrame) -> DataFrame:
    siblings = F.sort_array(F.collect_list(F.struct("level", "siblings")))
    whole = F.aggregate(siblings, F.lit(b""), lambda proof, step: F.concat(proof, step["siblings"]))
    return steps.groupBy("tree", "i").agg(joint_hash(whole).alias("proof"), F.max_by("folded", "level").alias("folded_root"))


def verified(rows: DataFrame, fields: list[str], received: dict[str, str], part: str, order: str) -> DataFrame:
    """Check every row as it was received against the root of the rows as they were.

    ``received`` names, for fields that may have changed, the column with the content received.
    Returns order, leaf, subroot, root, proof_sha256, folded_root (hashes in lowercase
    hexadecimal) and verified.  Null fields count as such, repeated rows are leaves of their own,
    an empty table gives no rows, and other columns are left aside.
    """
    hashes = stored(
        rows.select(part, order, row_hash(map(F.col, fields)).alias("hash"), row_hash(F.col(received.get(f, f)) for f in fields).alias("received")),
        "row-hashes",
    )
    manifest = build(hashes, part, [order])
    found = climbed(manifest, "received").join(manifest.parts, "tree")
    root = F.lit(manifest.root).cast("binary")
    return found.select(
        order,
        *(F.lower(F.hex(value)).alias(name) for name, value in (("leaf", "hash"), ("subroot", "subroot"))),
        F.lower(F.hex(root)).alias("root"),
        *(F.lower(F.hex(value)).alias(name) for name, value in (("proof_sha256", "proof"), ("folded_root", "folded_root"))),
        (F.col("folded_root") == root).alias("verified"),
    )
