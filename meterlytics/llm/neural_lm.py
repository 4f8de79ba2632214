"""Scores texts by a log-bilinear neural language model.

Frequent words are classes of their own; the others fall into classes by how they end.  The
model predicts a token's class from the class before it: a vector of the context class times
a vector of the next class plus a bias.  It is trained by noise-contrastive estimation, with
the class frequencies as noise.  The loss depends on the corpus only through the counts of
neighbouring classes, so Spark counts them over every training text and numpy trains on the
counts.  One matrix product then gives the normalised log-probabilities of all classes after
all contexts, and a word's share of its class follows from the word counts.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.llm.corpus import documents, stored

#: Classes: frequent words, the end of a text, and endings of the other words.
CLASSES = 512
ENDINGS = 64

#: Length of a class's vectors, noise samples for each token, and training steps.
DIMENSIONS = 32
NOISE = 10
STEPS = 600

#: How strongly class vectors are drawn to zero, in tokens.
SHRINKAGE = 3.0

#: Words whose counts are broadcast, at most; the counts of rarer ones are joined.
FREQUENT_WORDS = 500_000

#: Words that a task remembers.
REMEMBERED = 1_000_000

#: Texts that are read together.
TOGETHER = 256

#: Stands for the end of a text; no word holds white space.
END = b"\n"


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, with A-Z lower-cased, and one end."""
    return [*(text or "").encode().lower().split(), END]


def word_id(word: bytes) -> int:
    """A word's 64-bit hash, signed."""
    value = xxhash.xxh3_64_intdigest(word)
    return value - (1 << 64) if value >> 63 else value


def ending(word: bytes) -> int:
    """The number of a word's last two bytes, from 0 to ENDINGS - 1."""
    return zlib.crc32(word[-2:]) % ENDINGS


def word_counts(texts: DataFrame) -> DataFrame:
    """Count every token of a column ``text``: word (its id), ending and n."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()

        def rows() -> pd.DataFrame:
            table = {"word": map(word_id, found), "ending": map(ending, found), "n": found.values()}
            return pd.DataFrame({name: np.fromiter(values, np.int64, len(found)) for name, values in table.items()})

        for batch in batches:
            for text in batch["text"]:
                found.update(tokens(text))
                if len(found) > REMEMBERED:
                    yield rows()
                    found.clear()
        yield rows()

    partial = texts.select("text").mapInPandas(counted, "word long, ending long, n long")
    return partial.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def train(pairs: np.ndarray, seed: int = 1) -> np.ndarray:
    """Natural log-probabilities of each next class (columns) after each class (rows).

    ``pairs[i, j]`` counts class j after class i.  Noise-contrastive estimation tells the
    observed next classes from ``NOISE`` draws by frequency, here with all draws' expectation.
    """
    size = len(pairs)
    total = max(pairs.sum(), 1)
    contexts = pairs.sum(axis=1, keepdims=True)
    noise = (pairs.sum(axis=0) + 0.5) / (total + 0.5 * size)
    random = np.random.default_rng(seed)
    parts = [random.normal(0, 0.1, (size, DIMENSIONS)), random.normal(0, 0.1, (size, DIMENSIONS)), np.log(noise)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    seen, expected = pairs / np.maximum(contexts, 1), NOISE * noise
    weight = contexts / total
    for step in range(1, STEPS + 1):
        context, following, bias = parts
        logit = context @ following.T + bias - np.log(expected)
        from_corpus = 1 / (1 + np.exp(-logit.clip(-30, 30)))
        slope = weight * (expected * from_corpus * (contexts > 0) - seen * (1 - from_corpus))
        pull = SHRINKAGE / total
        slopes = [slope @ following + pull * context, slope.T @ context + pull * following, slope.sum(axis=0)]
        rate = 0.05 * (1 - step / (STEPS + 1))
        for part, (mean, square), gradient in zip(parts, moments, slopes):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            part -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    context, following, bias = parts
    logits = context @ following.T + bias
    top = logits.max(axis=1, keepdims=True)
    return logits - top - np.log(np.exp(logits - top).sum(axis=1, keepdims=True))


class Vocabulary(dict):
    """Places of words in arrays of their id, count and class; as a mapping, from the word's bytes."""

    def __init__(self, classes: dict[int, int], frequent: np.ndarray, counts: np.ndarray):
        super().__init__()
        own = np.array(sorted(classes.items()), np.int64)
        self.own, self.own_class = own[:, 0], own[:, 1]
        self.frequent, self.counts = frequent, counts
        self.ids, self.count_of, self.class_of = (np.zeros(0, np.int64) for _ in range(3))

    def _learn(self, new: list[bytes]) -> None:
        ids = np.fromiter(map(xxhash.xxh3_64_intdigest, new), np.uint64, len(new)).view(np.int64)
        at, is_frequent = _find(self.frequent, ids)
        own_at, is_own = _find(self.own, ids)
        count, ends = np.zeros(len(new), np.int64), np.fromiter(map(ending, new), np.int64, len(new))
        count[is_frequent] = self.counts[at[is_frequent]]
        ends[is_own] = self.own_class[own_at[is_own]]
        self.update(zip(new, range(len(self), len(self) + len(new))))
        self.ids, self.count_of, self.class_of = (
            np.concatenate(pair) for pair in ((self.ids, ids), (self.count_of, count), (self.class_of, ends))
        )

    def read(self, texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For a few texts at a time: the places of all their tokens, and where each text starts."""
        for first in range(0, len(texts), TOGETHER):
            found = [tokens(text) for text in texts.iloc[first : first + TOGETHER]]
            if len(self) > REMEMBERED:
                self.clear()
                self.ids, self.count_of, self.class_of = (np.zeros(0, np.int64) for _ in range(3))
            self._learn(list(set().union(*found).difference(self)))
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            places = np.fromiter(map(self.__getitem__, chain.from_iterable(found)), np.int64, lengths.sum())
            yield places, lengths.cumsum() - lengths


def _find(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the values stand in a sorted array, and which of them it holds."""
    if not len(ordered):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.searchsorted(ordered, values).clip(max=len(ordered) - 1)
    return at, ordered[at] == values


def _classes_before(row: np.ndarray) -> np.ndarray:
    """The class before each token; a text starts after the end of another."""
    return np.concatenate(([ENDINGS], row[:-1]))


def class_pairs(texts: DataFrame, vocabulary: tuple) -> np.ndarray:
    """Count over all texts how often each class follows each; a text starts after an end."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Vocabulary(*shared.value)
        cells = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for places, _ in known.read(batch["text"]):
                row = known.class_of[places]
                cells += np.bincount(_classes_before(row) * CLASSES + row, minlength=len(cells))
        used = np.flatnonzero(cells)
        yield pd.DataFrame({"cell": used, "n": cells[used]})

    rows = texts.select("text").mapInPandas(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(CLASSES * CLASSES)
    pairs[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return pairs.reshape(CLASSES, CLASSES)


def scored(docs: DataFrame, is_training: str, text: str = "text") -> DataFrame:
    """Score all texts by a model of those that the boolean column ``is_training`` marks.

    Adds n_tokens, n_known (tokens that training texts hold), train_tokens, base_score (log10
    of smoothed word frequencies) and score (log10 of the model's probability).  Null texts are
    empty, and an empty text is one end.  Repeated rows are scored each.
    """
    texts = docs.filter(is_training).select(F.col(text).alias("text"))
    counts = stored(word_counts(texts), "word-counts")
    by_size = counts.groupBy(F.floor(F.log2("n")).alias("size")).agg(F.count("n").alias("words"), F.sum("n").alias("n")).collect()
    total, distinct = sum(r["n"] for r in by_size), sum(r["words"] for r in by_size)
    size = 64
    sizes = {r["size"]: r["words"] for r in by_size}
    while size > 0 and sum(n for s, n in sizes.items() if s >= size - 1) <= FREQUENT_WORDS:
        size -= 1
    frequent = counts.filter(F.col("n") >= 2**size).toArrow().sort_by("word")
    ids, ends, number = (frequent[name].to_numpy() for name in ("word", "ending", "n"))
    own = np.lexsort((ids, -number))[: CLASSES - ENDINGS - 1]
    own = own[ids[own] != word_id(END)]
    classes = {int(ids[i]): ENDINGS + 1 + rank for rank, i in enumerate(own)} | {word_id(END): ENDINGS}

    # A word's share of its ending's class is smoothed like the base score.
    ending_size = np.zeros(CLASSES)
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("n").alias("words")).collect():
        ending_size[r["ending"]] += r["n"] + 0.5 * (r["words"] + 1)
    is_own = np.isin(ids, np.fromiter(classes, np.int64))
    np.subtract.at(ending_size, ends[is_own], number[is_own] + 0.5)
    share = np.where(np.arange(CLASSES) < ENDINGS, np.log10(np.maximum(ending_size, 0.5)), 0.0)

    vocabulary = (classes, ids, number)
    log_p = train(class_pairs(texts, vocabulary)) / math.log(10) - share
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, log_p))

    @F.pandas_udf("n_tokens long, n_known long, base double, model double, rare array<long>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words, table = shared.value
        known = Vocabulary(*words)
        for batch in batches:
            parts = []
            for places, starts in known.read(batch):
                row, count = known.class_of[places], known.count_of[places]
                is_rare = (count == 0) & (row != ENDINGS)
                logs = np.where(is_rare, 0.0, np.log10(count + 0.5))
                model = table[_classes_before(row), row] + logs * (row < ENDINGS)
                part = {"n_tokens": np.diff(starts, append=len(places)), "n_known": np.add.reduceat((count > 0).astype(int), starts)}
                part |= {"base": np.add.reduceat(logs, starts), "model": np.add.reduceat(model, starts)}
                rare = np.split(known.ids[places[is_rare]], np.add.reduceat(is_rare.astype(int), starts).cumsum()[:-1])
                parts.append(pd.DataFrame(part).assign(rare=rare))
            yield pd.concat(parts) if parts else pd.DataFrame(columns=["n_tokens", "n_known", "base", "model", "rare"])

    marked = docs.withColumn("_m", measured(F.col(text))).drop(text).withColumn("_row", F.monotonically_increasing_id())
    marked = stored(marked, "text-scores")
    rare = marked.select("_row", F.explode("_m.rare").alias("word")).groupBy("_row", "word").agg(F.count("word").alias("times"))
    rare = rare.join(counts.filter(F.col("n") < 2**size).select("word", "n"), "word", "left")
    rare = rare.groupBy("_row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("_logs"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("_known"),
    )
    logs = F.coalesce("_logs", F.lit(0.0))
    every = math.log10(total + 0.5 * (distinct + 1))
    return (
        marked.join(rare, "_row", "left")
        .withColumn("n_tokens", F.col("_m.n_tokens"))
        .withColumn("n_known", F.col("_m.n_known") + F.coalesce("_known", F.lit(0)))
        .withColumn("train_tokens", F.lit(total).cast("long"))
        .withColumn("base_score", F.col("_m.base") + logs - F.col("_m.n_tokens") * every)
        .withColumn("score", F.col("_m.model") + logs)
        .drop("_m", "_row", "_logs", "_known")
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model of four in five of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = documents(spark, data_dir).select("doc_id", "text", held_out.alias("held_out"))
    columns = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored(docs.withColumn("is_training", ~F.col("held_out")), "is_training").select(*columns)
