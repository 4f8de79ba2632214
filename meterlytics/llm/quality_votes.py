"""A quality classifier by votes of the nearest labelled texts.

Every text becomes a latent-semantic vector: counts of neighbouring character shapes and of
words that repeat the one before, weighted by rarity and projected on the leading singular
vectors of a labelled sample.  The sample's vectors are broadcast, every text is compared
with all of them by blocked matrix products, and the nearest vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.llm.corpus import documents
from meterlytics.sources.tables import read_table

#: Labelled texts that are kept for each label; with the vectors' length it bounds the broadcast.
SAMPLE_PER_LABEL = 2000

#: Length of a latent-semantic vector.
DIMENSIONS = 48

#: Neighbours that vote, and the power of similarity that a vote weighs.
NEIGHBOURS = 16
SHARPNESS = 8

#: Texts compared at once.
BLOCK = 1024

#: Scores from here on predict label 1.
ACCEPT_FROM = 0.3

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

#: Shapes of bytes: other letters and bytes, capitals, digits, space, line end, each punctuation mark.
SHAPES = 6 + len(_PUNCTUATION)


def _shape_table() -> np.ndarray:
    table = np.ones(256, np.int32)
    table[ord("A") : ord("Z") + 1] = 2
    table[ord("0") : ord("9") + 1] = 3
    table[ord(" ")], table[ord("\n")] = 4, 5
    table[list(_PUNCTUATION)] = np.arange(6, SHAPES)
    return table


_SHAPE_OF = _shape_table()


def terms(text: str | None) -> np.ndarray:
    """Term weights of a text: square roots of counts per word; zeros for null and empty texts."""
    data = (text or "").encode()
    counts = np.zeros(SHAPES * SHAPES + 1, np.float32)
    words = data.lower().split()
    if len(data) > 1:
        shapes = _SHAPE_OF[np.frombuffer(data, np.uint8)]
        counts[:-1] = np.bincount(shapes[:-1] * SHAPES + shapes[1:], minlength=SHAPES * SHAPES)
    counts[-1] = sum(map(bytes.__eq__, words, words[1:]))
    return np.sqrt(counts / max(len(words), 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass
class Votes:
    """Labelled vectors and how to compare texts with them."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, labels: np.ndarray, totals: dict[int, int]) -> Votes:
        """Fit on term weights of a sample; ``totals`` counts all labels, to undo the sample's balance."""
        rarity = np.log((1 + len(sample)) / (1 + (sample > 0).sum(axis=0))) + 0.1
        _, _, directions = np.linalg.svd(sample * rarity, full_matrices=False)
        projection = (rarity[:, None] * directions[:DIMENSIONS].T).astype(np.float32)
        share = {label: n / max((labels == label).sum(), 1) for label, n in totals.items()}
        weights = np.array([share[label] for label in labels.tolist()], np.float32)
        return cls(projection, _unit(sample @ projection), labels, weights)

    def score(self, texts: pd.Series) -> np.ndarray:
        """Likelihood of label 1 for each text."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        scores = []
        for start in range(0, len(texts), BLOCK):
            block = np.array([terms(t) for t in texts.iloc[start : start + BLOCK]])
            cosines = _unit(block @ self.projection) @ self.vectors.T
            count = min(NEIGHBOURS, len(self.labels))
            nearest = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
            votes = (np.take_along_axis(cosines, nearest, 1).clip(0) ** SHARPNESS + 1e-9) * self.weights[nearest]
            scores.append((votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1))
        return np.concatenate(scores).astype(float).clip(0, 1) if scores else np.zeros(0)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text") -> Votes:
    """Fit on at most ``SAMPLE_PER_LABEL`` texts of each label, chosen by a hash of their key.

    Rows with a null label or key are left out.  Without any labelled text, all scores are 0.5.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).filter("key is not null and label in (0, 1)")
    totals = dict(known.groupBy("label").count().collect())
    order = [F.xxhash64("key"), F.col("key")]
    chosen = [known.filter(F.col("label") == value).orderBy(*order).limit(SAMPLE_PER_LABEL) for value in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]).dropDuplicates(["key"]))

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "terms": [terms(t).tobytes() for t in batch["text"]]})

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(sample, "key").select("label", "text")
    rows = texts.mapInPandas(weighed, "label int, terms binary").toArrow().to_pylist()
    rows.sort(key=lambda row: (row["label"], row["terms"]))
    if not rows:
        return Votes(*[np.zeros((0, 0))] * 2, *[np.zeros(0)] * 2)
    vectors = np.frombuffer(b"".join(row["terms"] for row in rows), np.float32).reshape(len(rows), -1)
    return Votes.fit(vectors, np.array([row["label"] for row in rows]), totals)


def with_score(docs: DataFrame, votes: Votes, text: str = "text", into: str = "score") -> DataFrame:
    """Add each text's score from 0 to 1; null and empty texts get one too."""
    shared = docs.sparkSession.sparkContext.broadcast(votes)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts))

    return docs.withColumn(into, scored(F.col(text)))


def held_out(key: str = "doc_id", remainder: int = 0):
    """Whether a row is kept from training: by the checksum of its key's text, one row in five."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == remainder, F.lit(False))


def fit_on_labels(spark: SparkSession, docs: DataFrame, data_dir: str) -> Votes:
    """Fit on the quality labels of a data folder, without the held-out ones."""
    return fit(docs, read_table(spark, data_dir, "labels").filter(~held_out()))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document; labels of held-out documents are not learned."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    scored = with_score(docs, fit_on_labels(spark, docs, data_dir))
    predicted = (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)
