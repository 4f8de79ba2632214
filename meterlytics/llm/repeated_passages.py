"""Removes passages that repeat anywhere in a corpus, found in suffix order.

A passage repeats if a string of ``length`` bytes starts at two places.  Equal strings hold the
same landmark, their short substring of least hash, so the strings that start side by side with
one landmark form a stretch, and only stretches with a common landmark can hold equal strings.
Stretches of equal text are taken together.  The others are sorted by suffix: next to each start
in this order stand the starts of equal strings, those at smaller places before it.  So its
neighbours tell whether a string occurred earlier in the corpus, and whether it occurs again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlytics.llm.corpus import bound, documents, stored

#: Bytes of a string that counts as repeated.
LENGTH = 200

#: Bytes of text that are searched for landmarks at once, and that are sorted at once.
PIECE_BYTES = 1 << 16
SORTED_BYTES = 1 << 20

#: Stands for a missing key, behind all others.
LAST = (1 << 63) - 1

_RANDOM = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def landmarks(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``length`` bytes, the least hash of the short substrings in it, and whether its own start has that."""
    hashes, size = _RANDOM[data], 1
    while 6 * size <= length:
        hashes = hashes[:-size] * _MIX + hashes[size:]
        hashes ^= hashes >> np.uint64(29)
        size *= 2
    wide, least, every = length - size + 1, 1, hashes
    while 2 * least <= wide:
        hashes = np.minimum(hashes[:-least], hashes[least:])
        least *= 2
    rest = wide - least
    found = np.minimum(hashes[: len(hashes) - rest], hashes[rest:])
    return found, every[: len(found)] == found


def stretches(text: bytes, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """The stretches of a text, piece by piece: where they start, how many strings start in them, and their landmarks.

    The last array tells which stretches hold their landmark twice: it stays after one has passed.
    Only these can hold equal strings themselves.
    """
    data = np.frombuffer(text, np.uint8)
    for offset in range(0, len(data) - length + 1, PIECE_BYTES):
        found, at_start = landmarks(data[offset : offset + PIECE_BYTES + length - 1], length)
        stays = np.append(found[1:] == found[:-1], False)
        starts = np.flatnonzero(np.insert(~stays[:-1], 0, True))
        yield starts + offset, np.diff(starts, append=len(found)), found[starts], np.logical_or.reduceat(at_start & stays, starts)


def repeats(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Whether each string of ``length`` bytes in the texts occurs at a smaller place, and at a greater one.

    Strings are numbered through all texts in order.  They are sorted by suffix, equal ones by
    place, so an equal one at a smaller place stands right before a string.
    """
    windows = np.concatenate([np.lib.stride_tricks.sliding_window_view(np.frombuffer(t, np.uint8), length) for t in texts])
    strings = windows.view(f"S{length}").ravel()
    order = np.argsort(strings, kind="stable")
    ordered = strings[order]
    equal = ordered[1:] == ordered[:-1]
    earlier, again = np.zeros(len(order), bool), np.zeros(len(order), bool)
    earlier[order[1:]], again[order[:-1]] = equal, equal
    return earlier, again


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of the runs of true values."""
    edges = np.diff(np.concatenate(([0], flags.astype(np.int8), [0])))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def _marks(texts: DataFrame, length: int) -> DataFrame:
    """All stretches of the texts: doc, tag, start, n, landmark, twice, and same, the hash of their text."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, tag, text in zip(batch["doc"], batch["tag"], batch["data"]):
                for starts, n, found, twice in stretches(text, length):
                    ends = starts + n + (length - 1)
                    same = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                    columns = {"start": starts, "n": n, "landmark": found.view(np.int64), "twice": twice, "same": np.array(same, np.uint64).view(np.int64)}
                    yield pd.DataFrame({"doc": doc, "tag": tag} | columns)

    def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, rows = [], 0
        for part in listed(batches):
            parts.append(part)
            rows += len(part)
            if rows >= 1 << 16:
                yield pd.concat(parts)
                parts, rows = [], 0
        if parts:
            yield pd.concat(parts)

    return texts.mapInPandas(gathered, "doc long, tag long, start long, n long, landmark long, twice boolean, same long")


def _compared(items: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Rows (landmark, same, first, last): the strings to remove in stretches (landmark, same, blocks, bucket, doc, tag, start, content).

    Stretches of a bucket are sorted together.  Where a landmark has several blocks, the strings
    that are new in theirs are compared across blocks by their hashes.
    """

    def sorted_bucket(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc", "tag", "start"]).drop_duplicates(["doc", "tag", "start"]).reset_index(drop=True)
        earlier, again = repeats(rows["content"].tolist(), length)
        sizes = rows["content"].map(len).to_numpy() - length + 1
        ends = sizes.cumsum()
        row, offset = np.repeat(np.arange(len(rows)), sizes), np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)

        removed = earlier if keep_first else earlier | again
        apart = np.insert(removed, ends[:-1], False)  # a run ends with its stretch
        first, last = _runs(apart)
        of = np.insert(row, ends[:-1], 0)[first]
        shift = (ends - sizes)[of] + of
        decided = rows.loc[of, ["landmark", "same", "doc", "tag", "start"]].assign(first=first - shift, last=last - shift, string=None)

        is_open = np.flatnonzero(~earlier & (rows["blocks"].to_numpy()[row] > 1))
        contents = rows["content"].tolist()
        strings = [xxhash.xxh3_64_intdigest(contents[r][o : o + length]) for r, o in zip(row[is_open].tolist(), offset[is_open].tolist())]
        new = rows.loc[row[is_open], ["landmark", "same", "doc", "tag", "start"]].assign(first=offset[is_open], last=offset[is_open])
        new["string"] = pd.array(np.array(strings, np.uint64).view(np.int64), "Int64")
        return pd.concat([decided.astype({"string": "Int64"}), new])

    found = items.groupBy("bucket").applyInPandas(sorted_bucket, "landmark long, same long, doc long, tag long, start long, first long, last long, string long")
    found = stored(found, "suffix-neighbours")
    across = Window.partitionBy("landmark", "string")
    place = F.struct("doc", "tag", F.col("start") + F.col("first"))
    repeated = place != F.min(place).over(across) if keep_first else F.count(F.lit(1)).over(across) > 1
    new = found.filter("string is not null").withColumn("repeated", repeated).filter("repeated")
    columns = ["landmark", "same", "first", "last"]
    return found.filter("string is null").select(columns).unionByName(new.select(columns))


def repeated_spans(texts: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """Rows (doc, tag, spans) for texts (doc, tag, data) with repeated strings: which bytes these cover, from and up to."""
    marks = stored(_marks(texts, length), "stretches")
    shared = marks.groupBy("landmark").agg(F.count("n").alias("times"), F.max("twice").alias("twice")).filter("times > 1 or twice")
    shared = stored(shared.select("landmark"), "shared-landmarks")
    marks = stored(marks.join(shared, "landmark"), "shared-stretches")
    place = F.struct("doc", "tag", "start", "n")
    kinds = stored(marks.groupBy("landmark", "same").agg(F.count("n").alias("times"), F.max("twice").alias("twice"), F.min(place).alias("at")), "stretch-texts")

    # Stretches that can hold equal strings without being equal: a text of each kind is cut out and compared.
    sizes = kinds.groupBy("landmark").agg(F.count("at").alias("kinds"), F.max("twice").alias("twice"), F.sum(F.col("at.n") + length).alias("bytes"))
    sizes = sizes.filter("kinds > 1 or twice")
    sizes = stored(sizes.select("landmark", "bytes", F.ceil(F.col("bytes") / SORTED_BYTES).alias("blocks")), "mixed-landmarks")
    buckets = -(-(sizes.agg(F.sum("bytes")).first()[0] or 1) // SORTED_BYTES)
    block = F.pmod(F.col("same"), F.col("blocks"))
    bucket = F.pmod(F.xxhash64("landmark", block), F.lit(buckets)).alias("bucket")
    wanted = kinds.join(sizes, "landmark").select("at.*", F.struct("landmark", "same", "blocks", bucket, "at.start", "at.n").alias("item"))
    wanted = stored(wanted.groupBy("doc", "tag").agg(F.collect_list("item").alias("items")), "wanted-stretches")

    def cut(data):
        part = lambda item: F.substring(data, (item["start"] + 1).cast("int"), (item["n"] + length - 1).cast("int"))
        return F.transform("items", lambda item: F.struct(*(item[c].alias(c) for c in ("landmark", "same", "blocks", "bucket", "start")), part(item).alias("content")))

    items = texts.join(wanted, ["doc", "tag"]).select("doc", "tag", F.inline(bound(F.col("data"), cut)))
    runs = _compared(items, length, keep_first).groupBy("landmark", "same").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    fates = stored(kinds.join(runs, ["landmark", "same"], "left"), "stretch-fates")

    is_first = F.struct("doc", "tag", "start", "n") == F.col("at")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("n") - 1).alias("last")))
    removed = F.when(~is_first if keep_first else F.col("times") > 1, whole).otherwise(F.col("runs"))
    spans = F.transform(removed, lambda run: F.struct((F.col("start") + run["first"]).alias("start"), (F.col("start") + run["last"] + length).alias("end")))
    each = marks.join(fates, ["landmark", "same"]).select("doc", "tag", spans.alias("spans")).filter("size(spans) > 0")
    return each.groupBy("doc", "tag").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def without_spans(text: bytes, spans: np.ndarray) -> tuple[bytes, int, int]:
    """The rest of a text without the bytes of any span (start, end), how many bytes went, and in how many runs."""
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, spans[:, 0], 1)
    np.add.at(edges, spans[:, 1], -1)
    removed = edges[:-1].cumsum() > 0
    return np.frombuffer(text, np.uint8)[~removed].tobytes(), int(removed.sum()), len(_runs(removed)[0])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """Add ``rest``: the text's UTF-8 bytes that stay, n_removed (bytes that went) and n_spans (in how many runs).

    Every byte goes that a string covers which also starts at an earlier place, by ``key`` (an
    integer) and then by position; without ``keep_first`` also the first one goes.  Null texts are
    empty, and null keys come last.  Rows equal in key and text share one fate: with ``keep_first``
    both keep what they have first.  Other columns pass through.
    """
    rows = docs.withColumns(
        {
            "_doc": F.coalesce(F.col(key).cast("long"), F.lit(LAST)),
            "_tag": F.xxhash64(F.coalesce(text, F.lit(""))),
            "_data": F.coalesce(text, F.lit("")).cast("binary"),
        }
    )
    texts = rows.select(F.col("_doc").alias("doc"), F.col("_tag").alias("tag"), F.col("_data").alias("data"))
    found = repeated_spans(texts.filter(F.octet_length("data") >= length), length, keep_first)
    spans = stored(found.select(F.col("doc").alias("_doc"), F.col("tag").alias("_tag"), F.col("spans.start").alias("_starts"), F.col("spans.end").alias("_ends")), "repeated-spans")

    @F.pandas_udf("rest binary, n_removed long, n_spans long")
    def cleaned(data: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rest = [(d, 0, 0) if a is None else without_spans(d, np.column_stack([a, b])) for d, a, b in zip(data, starts, ends)]
        return pd.DataFrame(rest, columns=["rest", "n_removed", "n_spans"])

    joined = rows.join(spans, ["_doc", "_tag"], "left").withColumn("_found", cleaned("_data", "_starts", "_ends"))
    return joined.select(*docs.columns, "_found.*")


def document_rests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 200 bytes or more that occurs twice in the documents, all its copies included."""
    found = without_repeats(documents(spark, data_dir).select("doc_id", "text"), keep_first=False)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return found.select("doc_id", size, "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))
