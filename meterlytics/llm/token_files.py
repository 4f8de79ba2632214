"""Counts the tokens of documents in flat token files that have no index.

A file is a sequence of token ids in which one id ends each document.  The file is cut into
blocks of equal size, numpy finds the end ids of each block, and a prefix scan over the blocks
carries the last end before each block, so that documents across blocks are counted whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes of a block.
BLOCK_BYTES = 1 << 24


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or an absolute path."""
    if "://" not in uri:
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder: path and length in bytes.  Their content is not read."""
    return spark.read.format("binaryFile").load(folder).select("path", "length")


def document_lengths(files: DataFrame, end_id: int, id_type: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Rows (path, document, start, n_tokens) for the documents of token files (path, length).

    Documents are numbered from 0 in each file; n_tokens leaves out the end id, so an empty
    document has 0.  A last document without an end id counts; an empty file has no documents.
    """
    width = np.dtype(id_type).itemsize
    step = block_bytes // width * width
    spark = files.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(step).cast("long")))
    blocks = files.filter("length > 0").select("path", "length", starts.alias("offset")).repartition(parts, "path", "offset")

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for path, length, offset in zip(batch["path"], batch["length"], batch["offset"]):
                system, name = open_folder(path)
                with system.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(min(step, length - offset), offset), id_type)
                ends = np.flatnonzero(ids == end_id) + offset // width
                if offset + step >= length and len(ids) and ids[-1] != end_id:
                    ends = np.append(ends, length // width)
                found.append(ends)
            yield batch[["path", "offset"]].assign(ends=found)

    ends = blocks.mapInPandas(scanned, "path string, offset long, ends array<long>")
    before = Window.partitionBy("path").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.filter(F.size("ends") > 0).select(
        "path",
        F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("last_end"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("earlier"),
        "ends",
    )
    # Each document starts behind the end before its own; the first one of a block behind the carried end.
    starts = F.transform(F.concat(F.array("last_end"), F.slice("ends", 1, F.size("ends") - 1)), lambda end: end + 1)
    spans = F.transform(F.arrays_zip(starts.alias("start"), F.col("ends")), lambda d, i: F.struct(i.alias("i"), d["start"].alias("start"), d["ends"].alias("end")))
    each = carried.select("path", "earlier", F.inline(spans))
    return each.select("path", (F.col("earlier") + F.col("i")).alias("document"), "start", (F.col("end") - F.col("start")).alias("n_tokens"))
