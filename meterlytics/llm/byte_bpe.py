"""Byte-level BPE encoding and decoding as a tree of joins.

Encoded texts form a monoid: the halves of a text are encoded on their own and then joined.
A join encodes a window around the boundary anew and widens it until the tokens outside
cannot change.  That is certain once the pair at each edge of the window encodes to itself:
merges run by rank, so the first merge across any token boundary of a whole text would also
happen in the two tokens beside that boundary alone.  A sequence whose neighbouring pairs
are all stable is therefore the encoding of its text.
"""

from __future__ import annotations

import base64
import os
import re
import string
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.llm.corpus import documents

#: How the published rank files split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space in the sense of the split pattern.
_WHITE = r"\t-\r \x85\xa0  -     　"

#: Coarser pieces at whose edges the split pattern always splits; they repeat, so they are cached.
_CHUNKS = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")

#: How a chunk begins that needs no splitting if letters follow.
LETTERS_AND_SPACE = frozenset(string.ascii_letters + " ")

#: Bytes that are merged directly; longer pieces are halved.
LEAF_BYTES = 6

#: Above every rank: two tokens that never merge.
NEVER = 1 << 32

#: Chunks, and as many windows and pairs, whose tokens a task remembers.
CACHED_CHUNKS = 400_000

#: Results that a task hands over at once, which bounds its memory.
TOGETHER = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks of a ``.tiktoken`` file: base64 bytes and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairCoder(dict):
    """Encodes and decodes texts by one table of ranks; as a mapping, the tokens of known chunks."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(SPLIT_PATTERN)
        self.stable_pairs: dict[tuple[int, int], bool] = {}
        self.windows: dict[bytes, list[int]] = {}

    def window(self, data: bytes) -> list[int]:
        """The tokens of a short stretch of bytes; most stretches repeat."""
        known = self.windows.get(data)
        if known is None:
            if len(self.windows) >= CACHED_CHUNKS:
                self.windows.clear()
            known = self.windows[data] = self.merge(data)
        return known

    def merge(self, data: bytes) -> list[int]:
        """Join the neighbours of lowest rank until none are left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        get = self.ranks.get
        costs = [get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while costs and (lowest := min(costs)) < NEVER:
            i = costs.index(lowest)
            parts[i] += parts.pop(i + 1)
            del costs[i]
            if i:
                costs[i - 1] = get(parts[i - 1] + parts[i], NEVER)
            if i < len(costs):
                costs[i] = get(parts[i] + parts[i + 1], NEVER)
        return [self.ranks[p] for p in parts]

    def stable(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens encode to themselves."""
        known = self.stable_pairs.get((left, right))
        if known is None:
            known = self.window(self.tokens[left] + self.tokens[right]) == [left, right]
            if len(self.stable_pairs) >= CACHED_CHUNKS:
                self.stable_pairs.clear()
            self.stable_pairs[left, right] = known
        return known

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two encoded texts put together."""
        if not left or not right:
            return left + right
        start, end = len(left) - 1, 1
        while True:
            window = self.window(b"".join(map(self.tokens.__getitem__, left[start:] + right[:end])))
            settled_left = start == 0 or self.stable(left[start - 1], window[0])
            settled_right = end == len(right) or self.stable(window[-1], right[end])
            if settled_left and settled_right:
                return left[:start] + window + right[end:]
            start -= not settled_left
            end += not settled_right

    def encode_piece(self, data: bytes) -> list[int]:
        """Encode one match of the split pattern, halves first."""
        if data in self.ranks:
            return [self.ranks[data]]
        return self._encode_tree(data)

    def _encode_tree(self, data: bytes) -> list[int]:
        if len(data) <= LEAF_BYTES:
            return self.window(data)
        middle = len(data) // 2
        return self.join(self._encode_tree(data[:middle]), self._encode_tree(data[middle:]))

    def __missing__(self, chunk: str) -> bytes:
        plain_word = chunk.isascii() and chunk[1:].isalpha() and chunk[0] in LETTERS_AND_SPACE
        pieces = [chunk] if plain_word else self.pieces.findall(chunk)
        ids = [i for piece in pieces for i in self.encode_piece(piece.encode())]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < CACHED_CHUNKS and len(chunk) <= 64:  # frequent chunks come early and stay
            self[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, _CHUNKS.findall(text)))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a token sequence, concatenated up a tree of halves."""
        if len(ids) <= 4096:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add a text column's token ids: binary, little-endian unsigned 32-bit integers.

    Null and empty texts get an empty sequence.  Special tokens' strings are ordinary text.
    Other columns pass through; an existing column named ``into`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = BytePairCoder(shared.value)
        for batch in batches:
            for start in range(0, len(batch), TOGETHER):
                yield pd.Series([coder.encode(t or "") for t in batch.iloc[start : start + TOGETHER]], dtype=object)

    return df.withColumn(into, encoded(F.col(text)))


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that a column of token ids stands for; null ids give no bytes."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = BytePairCoder(shared.value)
        for batch in batches:
            for start in range(0, len(batch), TOGETHER):
                part = batch.iloc[start : start + TOGETHER]
                yield pd.Series([coder.decode(np.frombuffer(i or b"", "<u4")) for i in part], dtype=object)

    return df.withColumn(into, decoded(F.col(ids)))


def round_trip(df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids", back: str = "decoded") -> DataFrame:
    """Add a text column's token ids and the bytes that they decode to, as ``encode`` and ``decode`` do.

    Both come from one pass in one Python worker, which takes less memory than a worker for each.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("ids binary, back binary")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = BytePairCoder(shared.value)
        for batch in batches:
            for start in range(0, len(batch), TOGETHER):
                encoded = [coder.encode(t or "") for t in batch.iloc[start : start + TOGETHER]]
                yield pd.DataFrame({"ids": encoded, "back": [coder.decode(np.frombuffer(i, "<u4")) for i in encoded]}, dtype=object)

    both = df.withColumn("_coded", coded(F.col(text)))
    return both.withColumns({ids: F.col("_coded.ids"), back: F.col("_coded.back")}).drop("_coded")


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """Path of a rank file in the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and digests of both results."""
    ranks = read_ranks(tokenizer_file(folder))
    texts = documents(spark, data_dir).select("doc_id", "text")
    coded = round_trip(texts, ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
