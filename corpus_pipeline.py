"""Prepares documents for training: filters them in stages, then encodes those that stay.

Each stage takes the documents that the stage before kept; ``run`` writes every result below
the shared work folder and reads it again, so a lost executor costs one stage at most.

Null and empty texts are documents of bad quality and end there.  Null and repeated ids are kept,
each row judged by its own text; of equal rows one stays.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.llm import byte_bpe, decontamination, near_duplicates, quality_rules, quality_votes
from meterlytics.llm.corpus import documents, small, stored
from meterlytics.sources.tables import read_table


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose nearest labelled texts vote for good quality."""
    votes = quality_votes.fit_on_labels(spark, docs, data_dir)
    scored = quality_votes.with_score(docs, votes, into="_score")
    return scored.filter(F.col("_score") >= quality_votes.ACCEPT_FROM).select(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the line-first rules, with their whole text."""
    return docs.filter(quality_rules.judgement(F.col("text"))["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one of least id, and one row of it.

    Rows are told apart by a number of their own, as ids can repeat or be null; null ids come last.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = stored(near_duplicates.grouped(rows, key="_row").select("_row", "component_id"), "row-groups")
    shared = stored(groups.filter("_row <> component_id").select("component_id").distinct(), "shared-groups")
    members = stored(groups.join(small(shared), "component_id").join(rows.select("_row", "doc_id"), "_row"), "group-members")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    first = stored(members.groupBy("component_id").agg(F.min(order)["_row"].alias("first")), "first-members")
    copies = members.join(small(first), "component_id").filter("_row <> first").select("_row")
    return rows.join(small(stored(copies, "duplicates")), "_row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item.

    Rows and items are told apart by numbers of their own, as ids can repeat or be null.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    items = read_table(spark, data_dir, "benchmark").withColumn("_item", F.monotonically_increasing_id())
    leaks = decontamination.contained_items(rows, items, doc_key="_row", item_key="_item").select("_row").distinct()
    return rows.join(small(stored(leaks, "leaks")), "_row", "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts and keep a document's tokens only if they decode to its text again."""
    ranks = byte_bpe.read_ranks(byte_bpe.tokenizer_file())
    coded = byte_bpe.round_trip(docs, ranks, back="_decoded")
    intact = F.col("_decoded") == F.coalesce("text", F.lit("")).cast("binary")
    tokens = F.when(intact, F.col("token_ids")).otherwise(F.raise_error(F.lit("a text changed in encoding")).cast("binary"))
    return coded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), tokens.alias("token_ids"))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
