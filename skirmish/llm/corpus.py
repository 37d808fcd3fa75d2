"""Shared corpus utilities for word splitting, n-gram hashing and sampling labelled texts.

Within a task, each batch of texts is dictionary-encoded as one array of vocabulary indices. String
operations then run once per distinct word, and the rest is vectorized with NumPy.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

# Intermediate arrays use about 20 times as much memory as the batch itself.
BATCH_BYTES = 1 << 20
# 2**64 divided by the golden ratio, the standard odd multiplier for Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_batches(
    batches: Iterable[Batch], max_bytes: int = BATCH_BYTES
) -> Iterator[Batch]:
    """Halve Arrow batches until each fits in ``max_bytes`` or has one row, preserving order."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            midpoint = len(batch) // 2
            yield from split_batches([batch[:midpoint], batch[midpoint:]], max_bytes)
        elif len(batch):
            yield batch


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixer to uint64 values so each output bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window of ``width`` values."""
    window_count = max(len(hashes) - width + 1, 0)
    windows = np.full(window_count, width, dtype=np.uint64)
    for offset in range(width):
        windows *= HASH_MULTIPLIER
        windows += hashes[offset : offset + window_count]
    return mix64(windows)


class Words(NamedTuple):
    """Dictionary-encoded words of a text batch. Text ``i`` is ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return string_hashes(self.vocabulary)[self.ids]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.sizes() - width + 1, 0))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(sizes_to_offsets(values)[self.offsets])

    def tokens(self, pattern: str) -> "Words":
        """Tokenize each word into its matches of the regex ``pattern``."""
        vocabulary = self.vocabulary.to_numpy(zero_copy_only=False)
        matches = pa.array(
            map(re.compile(pattern).findall, vocabulary), pa.list_(pa.string())
        )
        tokens = matches.values.dictionary_encode()
        match_offsets = matches.offsets.to_numpy()
        sizes = np.diff(match_offsets)[self.ids]
        token_ids = tokens.indices.to_numpy()[
            concat_ranges(match_offsets[self.ids], sizes)
        ]
        return Words(
            tokens.dictionary, token_ids, sizes_to_offsets(sizes)[self.offsets]
        )


def split_words(texts: pa.Array, token_pattern: str | None = None) -> Words:
    """Split texts on ASCII whitespace. Null texts produce no words.

    If ``token_pattern`` is given, each word is replaced by its regex matches.
    """
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    encoded = parts.values.filter(is_word).dictionary_encode()
    ids = encoded.indices.to_numpy()
    offsets = sizes_to_offsets(is_word)[parts.offsets.to_numpy()]
    words = Words(encoded.dictionary, ids, offsets)
    return words if token_pattern is None else words.tokens(token_pattern)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``doc_id``, ``label`` and ``text`` by hashing the id.

    Null ids and labels other than 0 and 1 are excluded. Rows are deduplicated by id, keeping the
    highest label and the lexicographically greatest text.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
