"""A keyed table kept current batch by batch, with a commit log for idempotent re-runs.

Each batch writes only the rows of the keys it touches, so untouched keys are never rewritten.
The current table holds, per key, the row of the greatest batch that wrote it; a row whose
``_deleted`` flag is set removes its key.  A batch is computed only from batches before it, so
re-running it writes the same rows.  Batches that wait together are written in one job, each with
the rows it would have written alone, to one folder ``data/batches=<first>-<last>/``.
In it the rows are partitioned by the month of the date column alone, so that the number of files
follows the months and the size of the data, not the number of batches, while a batch still reads
only the months it touches.

``compact`` writes the current table as a snapshot, which later reads take in place of all
batches up to it; a store does so itself after a number of writes.  The old files stay, so that a running reader or a repeated batch still
finds them; remove them by the storage's own retention rules.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = fs_path(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names below a folder that start with a prefix, in order."""
    fs, hpath = fs_path(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return sorted(n for n in names if n.startswith(prefix))


#: Written folders that a read goes through at most before the store writes a snapshot.
COMPACT_AFTER = 50


class KeyedStore:
    """Rows keyed by ``keys``, partitioned on disk by ``date_col``, versioned by batch number."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        schema: T.StructType,
        date_col: str = "date",
        compact_after: int = COMPACT_AFTER,
    ):
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        self.schema = schema
        self.date_col = date_col
        self.compact_after = compact_after
        self.data_path = os.path.join(root, "data")
        self.log_path = os.path.join(root, "_commits")
        self.snapshot_path = os.path.join(root, "snapshots")
        self._runs: set[tuple[int, int]] | None = None
        extra = [("_deleted", T.BooleanType()), ("batch", T.IntegerType()), ("_month", T.StringType())]
        self.stored_schema = T.StructType([*schema.fields, *[T.StructField(name, kind) for name, kind in extra]])

    def _committed_runs(self) -> set[tuple[int, int]]:
        """The first and last batch of each run of batches that is fully written: one empty marker file for each run."""
        if self._runs is None:
            names = folder_names(self.spark, self.log_path, "batches-")
            self._runs = {tuple(map(int, name.split("-")[1:])) for name in names}
        return self._runs

    def committed(self) -> set[int]:
        """Batch numbers whose rows are fully written."""
        return {n for first, last in self._committed_runs() for n in range(first, last + 1)}

    def commit(self, first: int, last: int) -> None:
        """Record the batches from ``first`` to ``last`` as committed at once, after their rows are written."""
        fs, hpath = fs_path(self.spark, os.path.join(self.log_path, f"batches-{first}-{last}"))
        fs.create(hpath, True).close()
        self._committed_runs().add((first, last))

    def _folder(self, first: int, last: int) -> str:
        return os.path.join(self.data_path, f"batches={first}-{last}")

    def _month(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_month", F.date_format(F.col(self.date_col), "yyyy-MM"))

    def _snapshot(self, before: int | None) -> tuple[int, str] | None:
        """The last batch in the newest finished snapshot of batches before ``before``, and its folder."""
        fs, hpath = fs_path(self.spark, self.snapshot_path)
        found = [st.getPath().getName() for st in fs.listStatus(hpath)] if fs.exists(hpath) else []
        for last, name in sorted(((int(n.split("-")[1]), n) for n in found if n.startswith("through-")), reverse=True):
            folder = os.path.join(self.snapshot_path, name)
            if (before is None or last < before) and path_exists(self.spark, os.path.join(folder, "_SUCCESS")):
                return last, folder
        return None

    def _versions(self, before: int | None, snapshot_before: int | None = None) -> DataFrame | None:
        """Rows of all batches before ``before``, those up to the newest usable snapshot in its form."""
        last, folder = self._snapshot(before if snapshot_before is None else snapshot_before) or (-1, None)
        runs = sorted(run for run in self._committed_runs() if run[1] > last and (before is None or run[0] < before))
        parts = []
        if folder:
            parts.append(self.spark.read.schema(self.stored_schema).parquet(folder))
        if runs:
            data = self.spark.read.schema(self.stored_schema).option("basePath", self.data_path).parquet(*[self._folder(*run) for run in runs])
            wanted = F.col("batch") > last if before is None else F.col("batch").between(last + 1, before - 1)
            parts.append(data.filter(wanted).select(*self.stored_schema.names))
        return reduce(DataFrame.unionByName, parts) if parts else None

    def compact(self) -> None:
        """Write the current rows as one snapshot, so that reads no longer go through every batch."""
        if not self.committed():
            return
        last = max(self.committed())
        rows = self.current().withColumns({"_deleted": F.lit(False), "batch": F.lit(last)})
        folder = os.path.join(self.snapshot_path, f"through-{last}-{uuid.uuid4().hex}")
        self._month(rows).write.partitionBy("_month").parquet(folder)

    def _in_months(self, versions: DataFrame, rows: DataFrame) -> DataFrame:
        months = self._month(rows.select(self.date_col)).select("_month").distinct().collect()
        return versions.filter(F.col("_month").isin([r["_month"] for r in months]))

    def current(
        self, before: int | None = None, touched: DataFrame | None = None, dates: DataFrame | None = None
    ) -> DataFrame:
        """Current rows from committed batches (those before ``before`` if given).

        ``touched`` (a frame of keys including the date column) limits the read to those
        keys, ``dates`` (a frame with the date column) to those dates.  Their months, which
        the calendar bounds, become a literal filter that prunes all other partitions.
        """
        cols = [f.name for f in self.schema.fields]
        versions = self._versions(before)
        if versions is None:
            # Known to be empty when a query is planned, so what it is merged with is not dealt out for it.
            return self.spark.range(0).filter(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema])
        if dates is not None:
            versions = self._in_months(versions, dates)
            versions = versions.join(dates.select(self.date_col).distinct(), self.date_col, "left_semi")
        if touched is not None:
            versions = self._in_months(versions, touched)
            versions = versions.join(touched.select(*self.keys).distinct(), self.keys, "left_semi")
        payload = F.struct(*[c for c in cols if c not in self.keys], "_deleted")
        latest = versions.groupBy(*self.keys).agg(F.max_by(payload, "batch").alias("_v"))
        return latest.filter(~F.col("_v._deleted")).select(
            *self.keys, *[F.col(f"_v.{c}").alias(c) for c in cols if c not in self.keys]
        )

    def after_each(self, batches: Sequence[int], group: Sequence[str], **derived: Column) -> DataFrame:
        """The rows of groups of keys as they were after each of a run of batches that wrote to the group, with that ``batch``.

        The columns ``group`` tell groups apart; ``derived`` adds columns to do so.  Removed rows are
        kept and marked ``_deleted``, so that a group that a batch empties still shows.  All rows of a
        group are dealt out together, once.
        """
        versions = self._versions(batches[-1] + 1, snapshot_before=batches[0])
        if min(self.committed()) < batches[0]:
            versions = self._in_months(versions, versions.filter(F.col("batch") >= batches[0]))
        known = reduce(Column.__and__, [F.col(k).isNotNull() for k in self.keys])
        one_key = [*group, *[k for k in self.keys if k not in group]]
        dealt = versions.filter(known).withColumns(derived).repartition(*group).sortWithinPartitions(*one_key, "batch")
        replaced = F.lead("batch").over(Window.partitionBy(*one_key).orderBy("batch"))
        writers = F.collect_set(F.when(F.col("batch") >= batches[0], F.col("batch"))).over(Window.partitionBy(*group))
        dated = dealt.withColumn("_until", replaced).withColumn("_writers", writers)
        held = F.filter("_writers", lambda n: (n >= F.col("batch")) & (F.col("_until").isNull() | (n < F.col("_until"))))
        return dated.select(*self.schema.names, *derived, "_deleted", F.explode(held).alias("batch"))

    def write(self, batch: int, rows: DataFrame, deleted: DataFrame | None = None) -> None:
        """Write one batch's rows (and deleted keys), then record the batch as committed."""
        out = rows.withColumn("_deleted", F.lit(False))
        if deleted is not None:
            out = out.unionByName(deleted.select(*self.keys, F.lit(True).alias("_deleted")), allowMissingColumns=True)
        self.write_all([batch], out.withColumn("batch", F.lit(batch)))

    def write_all(self, batches: Sequence[int], rows: DataFrame) -> None:
        """Write the rows of a run of batches in one job, then record these batches as committed.

        Each row names its ``batch``, and with ``_deleted`` whether the batch removes its key.
        """
        cols = [f.name for f in self.schema.fields]
        first, last = min(batches), max(batches)
        dated = self._month(rows.select(*cols, "_deleted", "batch")).hint("rebalance", "_month")
        # Only the folder of these batches is replaced, so they can be repeated.
        out = dated.write.mode("overwrite").option("partitionOverwriteMode", "static")
        out.partitionBy("_month").parquet(self._folder(first, last))
        self.commit(first, last)
        through, _ = self._snapshot(None) or (-1, None)
        if sum(run[1] > through for run in self._committed_runs()) >= self.compact_after:
            self.compact()
