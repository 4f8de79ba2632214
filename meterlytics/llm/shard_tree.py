"""Sharding by a tree of regions, racks and shards with weighted hash draws.

A row descends from the root: at each level every subtree draws a number from the row's key
and its own name, weighted by the shards it holds, and the best draw wins.  A subtree's draw
changes only with its own weight, so rows move only into subtrees that grew or out of those
that shrank.  A shard that is added opens a region of its own and takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlytics.llm.corpus import bound, documents

#: Regions hold racks, racks hold shards, and shards have weights.
Tree = dict[str, dict[str, dict[int, float]]]

#: Bytes that a stored row takes besides its text.
ROW_OVERHEAD = 8


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """A tree of equal shards, numbered from 0: so many regions, racks in each and shards in each rack."""
    numbers = iter(range(regions * racks * shards))
    return {f"region{g}": {f"rack{r}": {next(numbers): 1.0 for _ in range(shards)} for r in range(racks)} for g in range(regions)}


def grown(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    number = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return tree | {f"region-of-{number}": {"rack0": {number: weight}}}


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _draw(key: Column, name: str, weight: float) -> Column:
    """Weighted draw in (-inf, 0): the log of a uniform number, divided by the weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 0.5) / F.lit(float(1 << 53))
    return F.log(uniform) / weight


def shard_of(key: Column, node: dict, name: str = "") -> Column:
    """The shard that a key reaches below a node of the tree; a null key is a key like any other."""
    names = [n for n in node if _weight(node[n]) > 0]

    def below(child) -> Column:
        return shard_of(key, node[child], f"{name}/{child}") if isinstance(node[child], dict) else F.lit(child)

    if len(names) == 1:
        return below(names[0])
    draws = [F.struct(_draw(key, f"{name}/{n}", _weight(node[n])), F.lit(i)) for i, n in enumerate(names)]

    def descend(winner: Column) -> Column:
        chosen = F.when(winner == 0, below(names[0]))
        for i, n in enumerate(names[1:], 1):
            chosen = chosen.when(winner == i, below(n))
        return chosen

    return bound(F.array_max(F.array(*draws))["col2"], descend)


def with_slots(df: DataFrame, order: list[str], shard: str = "shard", into: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without a gap.

    A shard is too large for one task, so its rows are numbered within hashed parts, and each
    part starts where the parts before it end.  Equal rows may swap numbers.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    sizes = dealt.groupBy(shard, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard, "_part").orderBy(*order)
    numbered = dealt.withColumn("_row", F.row_number().over(within) - 1)
    slots = numbered.join(starts, [shard, "_part"]).withColumn(into, (F.col("_start") + F.col("_row")).cast("long"))
    return slots.drop("_part", "_start", "_row")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of 24 shards by its id, and show where one more shard would put it.

    Null texts have no bytes and the checksum of an empty text.
    """
    tree = even_tree(regions=2, racks=3, shards=4)
    text = F.coalesce("text", F.lit(""))
    placed = documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown(tree)).alias("grown_shard"),
    )
    columns = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    return with_slots(placed, ["doc_id", "size", "text_crc32"]).select(*columns)
