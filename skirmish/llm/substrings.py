"""Substring deduplication: remove word sequences that occur more than once in the corpus.

Each shard builds an FM-index and queries it with its own text. Backward search computes the
matching statistics, the length of the longest repeated sequence starting at each word. Sequences of
at least the window length are removed.

Searching every shard for every document would be quadratic, so text is sharded by content. A
window's *anchor* is its minimizer, the minimum hash of the shorter n-grams inside it, so identical
windows share an anchor. Consecutive windows with the same anchor form a *passage*, and passages are
partitioned by anchor. Only hashes are shuffled until the repeated anchors are known, and identical
passages are indexed once, with their occurrence count.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.corpus import (
    sizes_to_offsets,
    concat_ranges,
    split_batches,
    split_words,
    window_hashes,
)
from skirmish.sources.storage import ensure_checkpoint_dir

MAX_PASSAGE_WINDOWS = 64
# Skewed anchors are tracked modulo this value, which bounds the size of their list.
ANCHOR_SLOTS = 1 << 22
SEPARATOR = 0

KEPT_WORDS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), positions AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS run
    FROM positions
), repeats AS (
    SELECT row_no, place, word,
           place + 34 <= n_words AND count(*) OVER (PARTITION BY run) > 1 AS starts_repeat
    FROM windows
), kept_words AS (
    SELECT row_no, place, word FROM repeats
    QUALIFY NOT bool_or(starts_repeat) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW)
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM kept_words GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
"""


class RankBitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.ones_before = sizes_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - self.ones_before[-1]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = ((1 << (positions & 63)) - 1).view(np.uint64)
        return self.ones_before[word_idx] + np.bitwise_count(
            self.words[word_idx] & low_mask
        )


class FMIndex:
    """An FM-index over passages, given as one symbol array with a separator after each passage.

    The Burrows-Wheeler transform is stored as a wavelet matrix (a level-wise wavelet tree), with
    one bit per symbol per level. A match is a range of rows in the suffix array. The longest common
    prefix (LCP) array lets a search shorten its match without restarting
    (Ohlebusch, Gog and Kügel, SPIRE 2010).
    """

    def __init__(self, symbols: np.ndarray, is_duplicated: np.ndarray):
        self.size = len(symbols)
        suffix_array, self.common = self._sort_suffixes(symbols)
        self.copied_rows = RankBitVector(is_duplicated[suffix_array])

        self.levels = []
        bwt = symbols[suffix_array - 1]
        for level in range(int(symbols.max()).bit_length()):
            bits = (bwt >> level & 1).astype(bool)
            self.levels.append(RankBitVector(bits))
            bwt = np.concatenate([bwt[~bits], bwt[bits]])

        # Precompute the enclosing LCP interval for each boundary between adjacent rows.
        self.enclosing = np.repeat([[0], [self.size]], self.size + 1, axis=1)
        for length in range(1, self.common.max() + 1):
            shorter = np.flatnonzero(self.common < length)
            boundaries = np.flatnonzero(self.common == length)
            next_idx = np.searchsorted(shorter, boundaries)
            self.enclosing[:, boundaries] = shorter[next_idx - 1], shorter[next_idx]

    @staticmethod
    def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build the suffix array by prefix doubling and return it with its LCP array."""
        size = len(symbols)
        # Give each separator a unique rank so that no common prefix crosses a passage boundary.
        keys = np.where(symbols == SEPARATOR, np.arange(size), size + symbols)
        ranks = []
        while True:
            unique_keys, rank = np.unique(keys, return_inverse=True)
            if len(unique_keys) == size:
                break
            keys = rank * size + np.roll(rank, -(1 << len(ranks)))
            ranks.append(rank.astype(np.int32))

        suffix_array = np.empty(size, dtype=np.int64)
        suffix_array[rank] = np.arange(size)
        lcp = np.zeros(size - 1, dtype=np.int32)
        for level, rank in reversed(list(enumerate(ranks))):
            lcp[rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]] += (
                1 << level
            )
        return suffix_array, np.pad(lcp, 1)

    def prepend(self, symbols: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Run one backward search step: prepend a symbol to each match and return its new range."""
        for level, bits in enumerate(self.levels):
            ones = bits.rank(ranges)
            ranges = np.where(symbols >> level & 1, bits.zeros + ones, ranges - ones)
        return ranges

    def matching_statistics(self, symbols: np.ndarray) -> np.ndarray:
        """Return the length of the longest repeated sequence starting at each position.

        A match must occur at least twice, since one occurrence is the query passage itself. The
        search is vectorized across passages and scans each from its last word to its first.
        """
        match_lengths = np.zeros(len(symbols), dtype=np.int64)
        positions = np.flatnonzero(symbols == SEPARATOR) - 1
        ranges = np.repeat([[0], [self.size]], len(positions), axis=1)
        lengths = np.zeros(len(positions), dtype=np.int64)
        while len(positions):
            extended_ranges = self.prepend(symbols[positions], ranges)
            start, end = extended_ranges + self.copied_rows.rank(extended_ranges)
            is_match = end - start >= 2
            # If the match cannot be extended, shorten it from the right and retry the same word.
            should_advance = is_match | (lengths == 0)
            bound = np.where(
                self.common[ranges[0]] >= self.common[ranges[1]], ranges[0], ranges[1]
            )
            ranges = np.where(is_match, extended_ranges, self.enclosing[:, bound])
            lengths = np.where(is_match, lengths + 1, self.common[bound])
            match_lengths[positions] = lengths
            positions = positions - should_advance
            active = symbols[positions] != SEPARATOR
            positions = positions[active]
            ranges = ranges[:, active]
            lengths = lengths[active]
        return match_lengths


def _split_passages(
    batches: Iterator[pa.RecordBatch],
    window: int,
    crowded_slots: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield each document's passage metadata. ``hits`` counts anchor occurrences in a passage.

    If ``crowded_slots`` is given, emit only the windows whose anchors fall in those skewed slots,
    using each window's own hash as its anchor.
    """
    ngram_size = window // 3 + 1
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        hashes = words.hashes()
        starts = words.window_starts(window)
        ngrams = window_hashes(hashes, ngram_size)
        windows = window_hashes(hashes, window)
        anchors = ngrams[: len(windows)].copy()
        for offset in range(1, window - ngram_size + 1):
            np.minimum(anchors, ngrams[offset : offset + len(anchors)], out=anchors)
        if crowded_slots is not None:
            slots = (anchors[starts] % ANCHOR_SLOTS).astype(np.int64)
            starts = starts[np.isin(slots, crowded_slots, kind="table")]
            anchors = windows
        if not len(starts):
            continue

        anchors = anchors[starts]
        rows = words.rows()[starts]
        is_same_run = (
            (np.diff(anchors) == 0) & (np.diff(starts) == 1) & (np.diff(rows) == 0)
        )
        run_lengths = np.diff(
            np.flatnonzero(np.concatenate([[True], ~is_same_run, [True]]))
        )
        positions = (
            concat_ranges(np.zeros_like(run_lengths), run_lengths) % MAX_PASSAGE_WINDOWS
        )
        first = np.flatnonzero(positions == 0)
        fingerprints = np.add.reduceat(
            windows[starts] * (2 * positions + 1).view(np.uint64), first
        )
        lengths = np.diff(first, append=len(starts)) + window - 1
        n_ngrams = lengths - ngram_size + 1
        is_anchor = ngrams[concat_ranges(starts[first], n_ngrams)] == anchors[
            first
        ].repeat(n_ngrams)
        fields = {
            "anchor": anchors[first].view(np.int64),
            "fingerprint": fingerprints.view(np.int64),
            "start": (starts[first] - words.offsets[rows[first]]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "hits": np.add.reduceat(
                is_anchor, sizes_to_offsets(n_ngrams)[:-1], dtype=np.int32
            ),
        }
        passages = pa.ListArray.from_arrays(
            np.searchsorted(rows[first], np.arange(len(batch) + 1)),
            pa.StructArray.from_arrays(fields.values(), list(fields)),
        )
        yield pa.record_batch({"doc": batch["doc"], "passages": passages})


def _read_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the text of the passages listed in each document's ``wanted`` column."""
    for batch in split_batches(batches):
        words = split_words(batch["row"].field("text"))
        passages = batch["wanted"].flatten()
        doc_offsets = np.repeat(words.offsets[:-1], batch["wanted"].value_lengths())
        lengths = passages.field("length").to_numpy()
        positions = concat_ranges(
            doc_offsets + passages.field("start").to_numpy(), lengths
        )
        tokens = words.vocabulary.take(words.ids[positions])
        texts = pc.binary_join(
            pa.ListArray.from_arrays(sizes_to_offsets(lengths), tokens), " "
        )
        metadata = {
            name: passages.field(name) for name in ("anchor", "fingerprint", "copies")
        }
        yield pa.record_batch({**metadata, "text": texts})


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Build an FM-index per shard and yield the duplicated word intervals in its passages."""
    for shard in (row.values for batch in batches for row in batch["passages"]):
        words = split_words(shard.field("text"))
        symbols = np.insert(words.ids + 1, words.offsets[1:], SEPARATOR)
        is_duplicated = np.repeat(
            shard.field("copies").to_numpy() > 1, words.sizes() + 1
        )
        is_repeat = (
            FMIndex(symbols, is_duplicated).matching_statistics(symbols) >= window
        )

        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
        )
        passage_starts = sizes_to_offsets(words.sizes() + 1)
        passage_idx = np.searchsorted(passage_starts, run_starts, side="right") - 1
        yield pa.record_batch(
            {
                "anchor": shard.field("anchor").take(passage_idx),
                "fingerprint": shard.field("fingerprint").take(passage_idx),
                "cut_from": run_starts - passage_starts[passage_idx],
                "cut_to": run_ends - 1 + window - passage_starts[passage_idx],
            }
        )


def _shared_passages(texts: DataFrame, window: int, words_per_shard: int) -> DataFrame:
    """Return all passage occurrences that may contain a duplicate, with anchors that fit a shard.

    Boilerplate phrases cause skew, anchoring more distinct passages as the corpus grows. Those
    passages are split into individual windows, which distribute evenly without losing any matches.
    """
    passage_type = (
        "struct<anchor: long, fingerprint: long, start: int, length: int, hits: int>"
    )
    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, passages array<{passage_type}>"
    passages = (
        texts.mapInArrow(partial(_split_passages, window=window), schema)
        .checkpoint()
        .select("doc", F.inline("passages"))
    )
    anchor_counts = passages.groupBy("anchor").agg(F.sum("hits").alias("count"))
    repeated = anchor_counts.filter(F.col("count") > 1)
    candidates = (
        passages.drop("hits").join(repeated.hint("rebalance"), "anchor").checkpoint()
    )

    max_passages = words_per_shard // window
    slot = F.pmod("anchor", F.lit(ANCHOR_SLOTS))
    skewed_slots_df = (
        candidates.filter(F.col("count") > max_passages)
        .groupBy("anchor")
        .agg(F.count_distinct("fingerprint").alias("passages"))
        .filter(F.col("passages") > max_passages)
        .select(slot.alias("slot"))
        .distinct()
    )
    skewed_slots = skewed_slots_df.toArrow()["slot"].to_numpy()
    if not len(skewed_slots):
        return candidates.drop("count")
    split_skewed = partial(_split_passages, window=window, crowded_slots=skewed_slots)
    windows = texts.mapInArrow(split_skewed, schema).select("doc", F.inline("passages"))
    return (
        candidates.drop("count")
        .join(F.broadcast(skewed_slots_df), slot == F.col("slot"), "left_anti")
        .unionByName(windows.drop("hits"))
        .checkpoint()
    )


def remove_repeats(
    docs: DataFrame, window: int = 35, words_per_shard: int = 200_000
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once.

    Duplicates are detected on the original input and all occurrences are removed, including those
    within one document. Words are split on ASCII whitespace and compared without normalization;
    retained words keep their trailing whitespace. ``words_per_shard`` only affects index size.

    Adds ``n_words``, ``n_removed`` and ``removed_spans``, the removed word ranges as zero-based,
    half-open intervals. Texts with nothing to remove, including null and empty ones, are unchanged.
    Identical rows count as duplicates, and ids may be null or non-unique. Other columns are
    preserved unless their names collide with an output column. Empty input returns no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed_docs = docs.drop("n_words", "n_removed", "removed_spans").select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"),
        F.struct("*").alias("row"),
    )
    occurrences = _shared_passages(
        keyed_docs.select("doc", "row.text"), window, words_per_shard
    )
    deduped = (
        occurrences.groupBy("anchor", "fingerprint")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("doc", "start", "length")).alias("first"),
        )
        .select("anchor", "fingerprint", "copies", "first.*")
        .checkpoint()
    )
    shard_count = (deduped.agg(F.sum("length")).first()[0] or 0) // words_per_shard + 1

    # Both document joins are in the same query plan, so Spark shuffles the text only once.
    passage = F.struct("anchor", "fingerprint", "copies", "start", "length")
    intervals = (
        keyed_docs.join(
            deduped.groupBy("doc").agg(F.collect_list(passage).alias("wanted")), "doc"
        )
        .mapInArrow(
            _read_passages, "anchor long, fingerprint long, copies long, text string"
        )
        .groupBy(F.pmod("anchor", F.lit(shard_count)).alias("shard"))
        .agg(
            F.collect_set(F.struct("anchor", "fingerprint", "copies", "text")).alias(
                "passages"
            )
        )
        .mapInArrow(
            partial(_search_shards, window=window),
            "anchor long, fingerprint long, cut_from long, cut_to long",
        )
    )
    # Intervals are never nested, so starts and ends sort in the same order. Collecting them as sets
    # bounds their size by the document length, regardless of the number of duplicate rows.
    doc_intervals = (
        occurrences.join(intervals, ["anchor", "fingerprint"])
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_set(F.col("start") + F.col("cut_from"))).alias(
                "starts"
            ),
            F.sort_array(F.collect_set(F.col("start") + F.col("cut_to"))).alias("ends"),
        )
    )

    text = F.col("row.text")
    words = F.col("words")
    starts = F.col("starts")
    ends = F.col("ends")
    retained_segments = F.zip_with(
        F.array_prepend(ends, F.lit(0).cast("long")),
        F.array_append(starts, F.size(words).cast("long")),
        lambda start, end: F.slice(words, start + 1, F.greatest(end - start, F.lit(0))),
    )
    merged_spans = F.arrays_zip(
        F.filter(
            starts, lambda start, k: (k == 0) | (start > F.get(ends, k - 1))
        ).alias("start"),
        F.filter(
            ends, lambda end, k: end < F.coalesce(F.get(starts, k + 1), end + 1)
        ).alias("end"),
    )
    words_with_whitespace = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"\S+\s*"), 0
    )
    output_columns = {
        "n_words": F.size(words).cast("long"),
        "n_removed": (F.size(words) - F.size(F.coalesce("kept", words))).cast("long"),
        "removed_spans": F.coalesce(merged_spans, F.array()),
    }
    retained_text = F.coalesce(F.array_join("kept", ""), text)
    return (
        keyed_docs.join(doc_intervals.hint("rebalance"), "doc", "left")
        # The explode prevents a downstream filter from re-tokenizing the text for each interval.
        .withColumn("words", F.explode(F.array(words_with_whitespace)))
        .withColumn("kept", F.flatten(retained_segments))
        .withColumns(
            {**output_columns, "row": F.col("row").withField("text", retained_text)}
        )
        .select("row.*", *output_columns)
    )


def substring_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word duplicates; return per-document word counts and a hash of retained words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    retained_words = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(r"\S+"), 0
    )
    return remove_repeats(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.array_join(retained_words, " "), 256).alias("kept_sha256"),
    )
