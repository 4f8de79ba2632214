"""Near-duplicate groups by an LSH forest and an exact search for what it leaves.

A text is the set of its five-word runs, and its MinHash signature is cut into the keys of
several trees.  Sorted by a tree's key, the texts with the longest common prefix stand side by
side: where few texts agree one hash is enough to make them neighbours, and where many agree
the order goes as deep as it must.  One tree's neighbours are linked first; the other trees
then only compare neighbours that no link connects yet, so a large group of near copies costs
about one comparison for each of its texts.

The forest can miss a link.  So texts of different groups are then joined on their rarest runs:
with all runs in one order, two similar sets share one early in both.

A text also has parity bits: each run flips one of them.  Two sets differ in at least as many
runs as they do in bits, so pairs with too many different bits are dropped without losing a link.
The full sets confirm all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlytics.llm.corpus import documents, small, stored

#: Words of a run.
SHINGLE = 5

#: Texts are linked if they share so many percent of their joint runs.
LEAST_PERCENT = 75

#: Trees of the forest, and hashes in a tree's key.
TREES = 8
DEPTH = 8

#: One text in so many tells which runs are common, and so many common runs are known at most.
#: They only decide the order of the runs: any order finds the same pairs, this one with few candidates.
SAMPLED = 16
COMMON_RUNS = 500_000

#: Texts with the same run that are compared with as many others at a time.
BLOCK = 2000

#: Words whose hashes a task remembers.
REMEMBERED = 200_000

#: Where on the circle of hash values each hash of a signature starts to look for a set's next value.
_STARTS = np.random.default_rng(7).integers(0, 1 << 64, TREES * DEPTH, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < REMEMBERED:
            self[word] = value
        return value


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Distinct hashes of a text's five-word runs, sorted; a shorter text is one run, an empty one has none."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    numbers = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = (runs ^ numbers[k : k + len(runs)]) * _MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(runs: np.ndarray) -> np.ndarray:
    """The value of a sorted set that comes next after each start, on a circle: two sets agree as often as they are similar."""
    return runs[np.searchsorted(runs, _STARTS) % len(runs)] if len(runs) else _STARTS


def parity_bits(runs: np.ndarray) -> bytes:
    """Bits that the runs of a set flip, about one for each run."""
    width = max(64, 1 << len(runs).bit_length())
    flips = np.bincount((runs & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return np.packbits((flips & 1).astype(np.uint8), bitorder="little").tobytes()


def differing_bits(bits: bytes, other: bytes) -> int:
    """In how many bits two sets differ, with the wider bits folded to the others' width."""
    if len(bits) < len(other):
        bits, other = other, bits
    wide, size = int.from_bytes(bits, "little"), 8 * len(bits)
    while size > 8 * len(other):
        size //= 2
        wide = (wide >> size) ^ (wide & ((1 << size) - 1))
    return (wide ^ int.from_bytes(other, "little")).bit_count()


def _possible(rows: pd.DataFrame, first: np.ndarray, second: np.ndarray) -> pd.DataFrame:
    """The pairs (a, b) of rows at these places whose sizes and bits allow a link."""
    bits, sizes, docs = rows["bits"].to_numpy(), rows["n"].to_numpy(np.int64), rows["doc"].to_numpy()

    def allowed(differ: np.ndarray) -> np.ndarray:
        return (100 + LEAST_PERCENT) * differ <= (100 - LEAST_PERCENT) * (sizes[first] + sizes[second])

    near = allowed(np.abs(sizes[first] - sizes[second]))
    first, second = first[near], second[near]
    near = allowed(np.fromiter(map(differing_bits, bits[first], bits[second]), np.int64, len(first)))
    return pd.DataFrame({"a": docs[first[near]], "b": docs[second[near]]})


def sketches(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (doc, n, same, keys, bits): n counts a text's runs, same identifies equal sets, keys has those of the trees."""

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for content in batch["text"]:
                runs = shingles(content, hashes)
                keys = signature(runs).astype(np.uint16).tobytes()
                rows.append((len(runs), xxhash.xxh3_128_digest(runs.tobytes()), keys, parity_bits(runs)))
            yield pd.concat([batch[["doc"]].reset_index(drop=True), pd.DataFrame(rows, columns=["n", "same", "keys", "bits"])], axis=1)

    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    return texts.mapInPandas(sketched, f"doc {kind}, n long, same binary, keys binary, bits binary")


def neighbours(sets: DataFrame, first: int, last: int) -> DataFrame:
    """Pairs (a, b) of texts with different roots that stand side by side in one of these trees.

    ``sets`` has doc, root, n, keys and bits.  Each task compares the rows of one stretch of the
    sorted forest; neighbours on two sides of a border are left to the exact search.
    """
    kind = sets.schema["doc"].dataType.simpleString()
    width = 2 * DEPTH
    rows = sets.select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("tree"), "*").select(
        "tree", F.expr(f"substring(keys, tree * {width} + 1, {width})").alias("key"), "doc", "root", "n", "bits"
    )
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    forest = rows.repartitionByRange(parts, "tree", "key", "doc").sortWithinPartitions("tree", "key", "doc")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            batch = batch if before is None else pd.concat([before, batch])
            trees, roots = batch["tree"].to_numpy(), batch["root"].to_numpy()
            near = np.flatnonzero((trees[:-1] == trees[1:]) & (roots[:-1] != roots[1:]))
            yield _possible(batch, near, near + 1)
            before = batch.tail(1)

    pairs = forest.mapInPandas(compared, f"a {kind}, b {kind}")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def common_runs(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The runs that several sampled texts share, sorted, and how many of these hold each."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            yield pd.DataFrame({"run": np.concatenate([np.zeros(0, np.uint64), *(shingles(t, hashes) for t in batch["text"])]).view(np.int64)})

    sample = texts.filter(F.pmod(F.xxhash64("doc"), F.lit(SAMPLED)) == 0).select("text")
    counts = stored(sample.mapInPandas(listed, "run long").groupBy("run").count().filter("count >= 3"), "common-runs")
    sizes = dict(counts.groupBy(F.floor(F.log2("count")).alias("size")).count().collect())
    least = next(size for size in range(65) if sum(n for s, n in sizes.items() if s >= size) <= COMMON_RUNS)
    found = counts.filter(F.col("count") >= 2.0**least).toArrow()
    runs, number = found["run"].to_numpy().view(np.uint64), found["count"].to_numpy()
    order = np.argsort(runs)
    return runs[order], number[order]


def rarest_runs(texts: DataFrame) -> DataFrame:
    """Rows (run, doc, root, n, rest, hot) for the runs of each text that a similar text's first common run can be.

    ``n`` counts the text's runs and ``rest`` those from this one on, in an order from rare to
    common.  A run is hot if the sample lets expect more than a block of texts with it.
    """
    shared = texts.sparkSession.sparkContext.broadcast(common_runs(texts))
    kind = texts.schema["doc"].dataType.simpleString()

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, (common, number) = WordHashes(), shared.value
        for batch in batches:
            early, times, sizes, rests, counts = [np.zeros(0, np.uint64)], [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for text in batch["text"]:
                runs = shingles(text, hashes)
                count = np.zeros(len(runs), np.int64)
                if len(common):
                    at = np.searchsorted(common, runs).clip(max=len(common) - 1)
                    count = np.where(common[at] == runs, number[at], 0)
                    order = np.argsort(count, kind="stable")
                    runs, count = runs[order], count[order]
                rest = np.arange(len(runs), 0, -1)
                rest = rest[100 * rest >= LEAST_PERCENT * len(runs)]
                early.append(runs[: len(rest)])
                counts.append(count[: len(rest)])
                rests.append(rest)
                times.append(len(rest))
                sizes.append(len(runs))
            rows = {"run": np.concatenate(early).view(np.int64)}
            rows |= {name: batch[name].repeat(times).to_numpy() for name in ("doc", "root")}
            rows |= {"n": np.repeat(np.array(sizes, np.int64), times), "rest": np.concatenate(rests)}
            yield pd.DataFrame(rows | {"hot": np.concatenate(counts) * SAMPLED > BLOCK})

    return texts.select("doc", "root", "text").mapInPandas(listed, f"run long, doc {kind}, root {kind}, n int, rest int, hot boolean")


def in_cells(rows: DataFrame) -> DataFrame:
    """Deal the texts of each hot run out to cells (i, j), in which block i meets block j.

    The texts of a run's largest group, often near copies by the thousand, have blocks of their
    own that meet the others' only.  So a cell has two blocks at most, and each pair of texts
    with different roots meets in one cell.
    """
    groups = rows.groupBy("run", "root").count().groupBy("run")
    sizes = groups.agg(F.max_by("root", "count").alias("largest"), F.max("count").alias("most"), F.sum("count").alias("texts"))
    sizes = stored(sizes.filter("texts > most"), "hot-runs")
    others, own = F.ceil((F.col("texts") - F.col("most")) / BLOCK), F.ceil(F.col("most") / BLOCK)
    is_own = F.col("root") == F.col("largest")
    number = F.xxhash64("doc")
    dealt = rows.join(small(sizes), "run").withColumn("block", F.when(is_own, others + F.pmod(number, own)).otherwise(F.pmod(number, others)))
    dealt = dealt.withColumn("meets", F.explode(F.sequence(F.lit(0).cast("long"), F.when(is_own, others).otherwise(others + own) - 1)))
    return dealt.select("run", "doc", "root", "n", "rest", "block", F.least("block", "meets").alias("i"), F.greatest("block", "meets").alias("j"))


def open_candidates(texts: DataFrame, bits: DataFrame) -> DataFrame:
    """All pairs (a, b) of texts with different roots that can be similar enough.

    ``texts`` has doc, root and text, ``bits`` has doc and bits.  A pair's first common run
    leaves both texts enough runs for the overlap they need; in the smaller text it comes so
    early that a passage which many dissimilar texts share makes few candidates.
    """
    kind = texts.schema["doc"].dataType.simpleString()
    rare = stored(rarest_runs(texts), "rare-runs")
    starts = F.col("rest") * (100 + LEAST_PERCENT) >= 2 * LEAST_PERCENT * F.col("n")
    same = Window.partitionBy("run")
    cold = rare.filter("not hot").drop("hot").withColumns({"least": F.min("root").over(same), "most": F.max("root").over(same), "starts": F.max(starts).over(same)})
    zero = F.lit(0).cast("long")
    cold = cold.filter("starts and least <> most").select("run", "doc", "root", "n", "rest", zero.alias("block"), zero.alias("i"), zero.alias("j"))
    rows = stored(cold.unionByName(in_cells(rare.filter("hot"))), "shared-runs").join(bits, "doc")
    cells = rows.repartition("run", "i", "j").sortWithinPartitions("run", "i", "j")

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        run, i, j, block, root, n, rest = (rows[name].to_numpy() for name in ("run", "i", "j", "block", "root", "n", "rest"))
        first, apart = np.arange(len(rows)), 0
        found = [_possible(rows, first[:0], first[:0])]
        while len(first):
            apart += 1
            first = first[first + apart < len(rows)]
            second = first + apart
            together = (run[first] == run[second]) & (i[first] == i[second]) & (j[first] == j[second])
            first, second = first[together], second[together]
            fits = (root[first] != root[second]) & ((block[first] != block[second]) | (i[first] == j[first]))
            fits &= np.minimum(rest[first], rest[second]) * (100 + LEAST_PERCENT) >= LEAST_PERCENT * (n[first] + n[second])
            found.append(_possible(rows, first[fits], second[fits]))
        return pd.concat(found).drop_duplicates()

    def by_cell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = None
        for batch in batches:
            rows = batch if rows is None else pd.concat([rows, batch])
            cell = rows[["run", "i", "j"]]
            is_open = (cell == cell.tail(1).squeeze()).all(axis=1)
            yield compared(rows[~is_open])
            rows = rows[is_open]
        if rows is not None:
            yield compared(rows)

    pairs = cells.mapInPandas(by_cell, f"a {kind}, b {kind}")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough; ``texts`` has doc and text."""
    kind = pairs.schema["a"].dataType.simpleString()
    left = texts.join(small(pairs), F.col("doc") == F.col("a")).select("a", "b", F.col("text").alias("other"))
    both = left.join(texts, F.col("doc") == F.col("b")).select("a", "b", "other", "text")

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, last, ours = WordHashes(), object(), None
        for batch in batches:
            keep = []
            for b, text, other in zip(batch["b"], batch["text"], batch["other"]):
                if b != last:
                    last, ours = b, shingles(text, hashes)
                theirs = shingles(other, hashes)
                shared = len(np.intersect1d(ours, theirs, assume_unique=True))
                keep.append(100 * shared >= LEAST_PERCENT * (len(ours) + len(theirs) - shared))
            yield batch.loc[keep, ["a", "b"]]

    return both.mapInPandas(linked, f"a {kind}, b {kind}")


def _ranked(node: str, turn: int):
    return F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), F.col(node).alias("node"))


def connected(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of the links (a, b): nodes that links connect get one root.

    In each round a node follows its neighbour of least random rank, and then that one's
    choice; the links between the chosen ones remain.  A round leaves a fraction of the nodes.
    """
    links = stored(links.select("a", "b").filter("a != b").distinct(), "links")
    roots, turn = None, 0
    while True:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = sides.groupBy("a").agg(F.min(_ranked("b", turn)).alias("best"))
        chosen = best.select(F.col("a").alias("node"), F.least(_ranked("a", turn), "best")["node"].alias("next"))
        chosen = stored(chosen, "choices")
        for _ in range(2):
            after = chosen.select(F.col("node").alias("next"), F.col("next").alias("after"))
            chosen = chosen.join(after, "next").select("node", F.col("after").alias("next"))
        chosen = stored(chosen, "choices")
        if roots is None:
            roots = chosen.withColumnRenamed("next", "root")
        else:
            moved = chosen.select(F.col("node").alias("root"), "next")
            roots = roots.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        for side in ("a", "b"):
            links = links.join(chosen.withColumnRenamed("node", side), side).drop(side).withColumnRenamed("next", side)
        links = stored(links.select("a", "b").filter("a != b").distinct(), "links")
        turn += 1
        if links.isEmpty():
            return stored(roots, "roots")


def merged(groups: DataFrame, pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The groups (doc, root) after the pairs (a, b) are confirmed on ``texts`` (doc, text) and linked."""
    pairs = stored(pairs, "candidates")
    involved = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "involved")
    links = stored(confirmed(pairs, texts.join(small(involved), "doc", "left_semi")), "confirmed")
    for side in ("a", "b"):
        links = links.join(groups.select(F.col("doc").alias(side), F.col("root").alias(f"root_{side}")), side)
    roots = connected(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    moved = groups.join(roots.select(F.col("node").alias("root"), F.col("root").alias("_to")), "root", "left")
    return stored(moved.select("doc", F.coalesce("_to", "root").alias("root")), "groups")


def grouped(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, n_shingles, component_id): texts that links connect share the least key among them.

    Null, empty and blank texts have no runs and are linked with nothing.  A repeated key gives
    repeated rows; a row without a key is in no group, and its component_id is null.
    """
    sets = stored(sketches(docs, key, text), "sketches")
    usable = sets.filter("n > 0 and doc is not null")
    least = usable.groupBy("same").agg(F.min(F.struct("doc", "n", "keys", "bits")).alias("first"))
    distinct = stored(least.select("same", "first.*"), "distinct-sets")
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))

    groups = distinct.select("doc", F.col("doc").alias("root")).distinct()
    for first, last in ((0, 0), (1, TREES - 1)):
        groups = merged(groups, neighbours(distinct.join(groups, "doc"), first, last), texts)
    groups = merged(groups, open_candidates(texts.join(small(groups), "doc"), distinct.select("doc", "bits")), texts)

    names = groups.groupBy("root").agg(F.min("doc").alias("component_id"))
    named = groups.join(names, "root").select("doc", "component_id")
    members = distinct.select("same", "doc").join(named, "doc", "left").select("same", F.coalesce("component_id", "doc").alias("component_id"))
    linked = sets.select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("same")).alias("same"))
    found = F.when(F.col(key).isNotNull(), F.coalesce("component_id", key)).alias("component_id")
    return linked.join(members, "same", "left").select(key, "n_shingles", found)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents; one of each group, the one with the least id, is kept."""
    return grouped(documents(spark, data_dir)).withColumn("kept", F.col("doc_id") == F.col("component_id"))
