"""Finds benchmark items inside documents by MinHash containment search.

Items are grouped by size, and a size group fixes how many minimum hashes stand for an item:
one more than the shingles that it may miss.  So a document that contains enough of an item
holds at least one of them, however long the document is, and no item is lost.  The
candidates are then confirmed by the exact share of the item's shingles in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.llm.corpus import documents, small, stored, words
from meterlytics.sources.tables import read_table

#: Words of a shingle.
SHINGLE = 5

#: Share of an item's distinct shingles that a document must hold, in percent.
LEAST_PERCENT = 75


def shingles(text: Column) -> Column:
    """Hashes of a text's runs of five words, lower-cased; a shorter text is one run, an empty one has none."""
    tokens = words(F.lower(text))

    def hashed(found: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(found) - SHINGLE, F.lit(0)))
        run = F.transform(starts, lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(SHINGLE)]))
        return F.when(F.size(found) > 0, run)

    return F.transform(F.array(tokens), hashed)[0]


def item_hashes(items: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (item, n_shingles, hash, in_sketch) for the distinct shingles of each distinct item.

    ``in_sketch`` marks the smallest hashes, as many as the item's size group asks for.
    """
    sets = items.select(F.col(key).alias("item"), F.array_sort(F.array_distinct(shingles(F.col(text)))).alias("hashes")).distinct()
    sized = sets.withColumn("n_shingles", F.size("hashes"))
    group_top = F.pow(F.lit(2), F.ceil(F.log2("n_shingles")))
    sketch = F.floor(group_top * (100 - LEAST_PERCENT) / 100) + 1
    return sized.select("item", "n_shingles", sketch.alias("_sketch"), F.posexplode("hashes").alias("_rank", "hash")).select(
        "item", "n_shingles", "hash", (F.col("_rank") < F.col("_sketch")).alias("in_sketch")
    )


def contained_items(docs: DataFrame, items: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id", text: str = "text") -> DataFrame:
    """Pairs of a document and an item of which it holds at least three quarters of the shingles.

    Columns: the two keys, n_shingles (the item's), n_found and containment.  Null and empty
    texts contain nothing and are contained in nothing; an item of fewer than five words is
    found only where it is the whole text.  Copies of an item or a document are all reported.
    """
    hashes = stored(item_hashes(items, item_key, text), "item-shingles")
    texts = docs.select(F.col(doc_key).alias("doc"), F.col(text).alias("_text"))
    sketches = small(hashes.filter("in_sketch").select("item", "hash"))
    runs = texts.select("doc", F.explode(shingles(F.col("_text"))).alias("hash"))
    candidates = stored(runs.join(sketches, "hash").select("doc", "item").distinct(), "item-candidates")
    suspects = texts.join(small(candidates.select("doc").distinct()), "doc", "left_semi")
    held = suspects.select("doc", F.explode(shingles(F.col("_text"))).alias("hash")).join(small(hashes), "hash")
    counted = held.groupBy("doc", "item", "n_shingles").agg(F.count_distinct("hash").alias("n_found"))
    confirmed = counted.join(small(candidates), ["doc", "item"], "left_semi").filter(100 * F.col("n_found") >= LEAST_PERCENT * F.col("n_shingles"))
    return confirmed.select(
        F.col("doc").alias(doc_key),
        F.col("item").alias(item_key),
        F.col("n_shingles").cast("long"),
        "n_found",
        (F.col("n_found") / F.col("n_shingles")).alias("containment"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they contain."""
    return contained_items(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
