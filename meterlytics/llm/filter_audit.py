"""Audits how filters interact: what each removes in every order they could run in.

A text fails some of the filters, and in a given order the first of these removes it.  So texts
with the same failures share their fate: Spark counts them by part and failures, and small
matrices give the rest.  A mask matrix holds 0 where a failure applies and infinity elsewhere, a
position matrix the place of every filter in every order; their min-plus product is the step at
which each kind of text is removed, and weighted scatter counts add up what happens at each step.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.llm.corpus import documents, stored
from meterlytics.sources.tables import read_table

#: The text filters: too few words, too few distinct ones, too many capitals, symbols, and a copy of an earlier text.
FILTERS = "ABCDE"

LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(text: str | None) -> int:
    """The filters A to D that a text fails, as bits from A up; a null text is empty."""
    text = text or ""
    data = text.encode()
    words = data.split()
    return (
        (len(words) < LEAST_WORDS)
        | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
        | (100 * (len(data) - len(data.translate(None, CAPITALS))) > MOST_CAPITALS_PERCENT * len(text)) << 2
        | (len(data) > len(data.translate(None, SYMBOLS))) << 3
    )


def with_failures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, failures, ...) with the filters that each text fails as bits, without the text.

    A text fails the last filter if a smaller key has the same text; a null key has no smaller one
    and is none.  Texts are told apart by their SHA-256.
    """

    @F.pandas_udf("int")
    def failed(texts: pd.Series) -> pd.Series:
        return pd.Series([text_failures(t) for t in texts], dtype=np.int32)

    digest = F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))
    marked = stored(docs.withColumns({"failures": failed(text), "_digest": digest}).drop(text), "failures")
    first = marked.groupBy("_digest").agg(F.min(key).alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    is_copy = F.coalesce(F.col(key) > F.col("_first"), F.lit(False)).cast("int")
    found = marked.join(stored(first, "first-copies"), "_digest", "left")
    return found.withColumn("failures", F.col("failures") + F.shiftleft(is_copy, len(FILTERS) - 1)).drop("_digest", "_first")


def removal_steps(failures: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The step at which each row is removed in each order, infinity if in none: a min-plus product.

    ``failures[i, f]`` tells whether row i fails filter f, ``positions[f, p]`` is f's place in order p.
    """
    masks = np.where(failures, 0.0, np.inf)
    return np.min([masks[:, f, None] + positions[f] for f in range(len(positions))], axis=0)


def interactions(failures: np.ndarray, weights: dict[str, np.ndarray], names: str) -> pd.DataFrame:
    """What each step of each order does to rows of these failures; ``weights`` has n, good and toxic.

    Returns filter_order, step and the counts: kept after the step, removed in it, redundant
    (failing its filter, removed before), unique_fails (failing its filter alone), good_lost and
    toxic_lost (removed in it), and shapley (what its filter removes, summed over all orders).
    """
    size = len(names)
    orders = np.array(list(permutations(range(size))))
    positions = np.argsort(orders, axis=1).T
    steps = removal_steps(failures, positions)
    shape, order = (len(orders), size), np.arange(len(orders))
    removed = {name: np.zeros(shape, np.int64) for name in weights}
    row, column = np.nonzero(np.isfinite(steps))
    for name, weight in weights.items():
        np.add.at(removed[name], (column, steps[row, column].astype(int)), weight[row])
    redundant = np.zeros(shape, np.int64)
    for f in range(size):
        row, column = np.nonzero(failures[:, f, None] & (steps < positions[f]))
        np.add.at(redundant, (column, positions[f][column]), weights["n"][row])
    alone = failures.sum(axis=1) == 1
    unique = np.array([weights["n"][alone & failures[:, f]].sum() for f in range(size)])
    shapley = np.array([removed["n"][order, positions[f]].sum() for f in range(size)])
    columns = {
        "kept": weights["n"].sum() - removed["n"].cumsum(axis=1),
        "removed": removed["n"],
        "redundant": redundant,
        "unique_fails": unique[orders],
        "good_lost": removed["good"],
        "toxic_lost": removed["toxic"],
        "shapley": shapley[orders],
    }
    table = {"filter_order": np.repeat(["".join(names[f] for f in o) for o in orders], size), "step": np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders))}
    return pd.DataFrame(table | {name: values.ravel() for name, values in columns.items()})


def audited(rows: DataFrame, part: str, good: Column, toxic: Column, names: str = FILTERS) -> DataFrame:
    """Audit rows (part, failures, ...) for every part and order of the filters, steps without effect included.

    Rows of a null part belong to the part of an empty name; an empty table has no parts.
    """
    kinds = rows.groupBy(F.coalesce(part, F.lit("")).alias("part"), "failures").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(good).alias("good"), F.count_if(toxic).alias("toxic")
    )

    def judged(key: tuple, kinds: pd.DataFrame) -> pd.DataFrame:
        failures = (kinds["failures"].to_numpy()[:, None] >> np.arange(len(names))) % 2 == 1
        found = interactions(failures, {name: kinds[name].to_numpy() for name in ("n", "good", "toxic")}, names)
        return found.assign(part=key[0])

    counts = ", ".join(f"{name} long" for name in COUNTS)
    return kinds.groupBy("part").applyInPandas(judged, f"part string, filter_order string, step int, {counts}")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit five text filters over all documents, by language.

    Documents without labels are neither good nor toxic; of repeated labels any counts.
    """
    marked = with_failures(documents(spark, data_dir).select("doc_id", "lang", "text"))
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("is_good"), F.max(F.col("toxic") == 1).alias("is_toxic")
    )
    return audited(marked.join(labels, "doc_id", "left"), "lang", F.col("is_good"), F.col("is_toxic"))
