"""What the corpus operators share: tables, work tables, and words as columns."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.session import checkpoint_root
from meterlytics.sources.tables import read_table

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"

#: Rows that a join may broadcast; a larger side is shuffled.
BROADCAST_ROWS = 500_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a data folder: doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, "documents")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame once below the shared work folder and read it back.

    Later steps then start from files that every executor reaches, so a lost executor
    costs only its own tasks, and the optimizer knows the table's real size.
    """
    spark = df.sparkSession
    path = posixpath.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored frame for broadcasting if it has at most ``rows`` rows, else leave it."""
    return F.broadcast(df) if df.count() <= rows else df


def bound(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, in order; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.filter(F.split(trimmed, r"[\x20\x09-\x0D]+"), lambda w: w != "")
