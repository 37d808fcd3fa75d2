"""Ranked lexical search with bit-sliced Bloom signatures and exact rescoring.

Every document has a Bloom filter of its terms, its *signature*. Signatures of the same width are
stored transposed, so a *slice* holds one bit from each, and the AND of a term's slices is a bitmap
of the documents that may contain it (Goodwin et al., "BitFunnel", SIGIR 2017). A term is inserted
once for each of the ``LEVELS`` that its frequency reaches. Bloom filters have no false negatives,
so a weighted sum of those bitmaps is an upper bound on a document's BM25 score.

A search first computes exact scores for the documents with the highest upper bounds, which gives
each query a score threshold. It then rescores every document whose bound meets that threshold. No
other text is tokenised or shuffled, and the ranking is identical to exhaustive scoring.

The index is a Parquet table of *segments*, each covering a few megabytes of text. It does not
depend on the queries, and segments for new documents can be appended to it.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skirmish.llm.corpus import (
    HASH_MULTIPLIER,
    Words,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    split_batches,
    split_words,
    string_hashes,
)
from skirmish.sources.storage import ensure_checkpoint_dir, new_run_dir, publishing

# Fixed-point BM25 parameters: k1 in tenths, b in hundredths, and the maximum impact of a term.
K1_TENTHS = 8
B_PERCENT = 75
FULL_IMPACT = 1_000_000
LEVELS = (1, 2, 3, 6)
# Signatures use at least this many bits per entry, keeping the false positive rate below 0.5%.
BITS_PER_ENTRY, HASH_COUNT = 12, 5
SEGMENT_BYTES, SEGMENT_DOCS = 4 << 20, 2048
# Approximate size of each block of queries sent to the tasks.
BLOCK_BYTES, BLOCK_QUERIES = 1 << 18, 1024
MAX_BROADCAST_IDS = 2_000_000

# Translation table: lowercase letters, keep digits and non-ASCII bytes, and map the rest to spaces.
TERM_BYTES = bytes(
    byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalnum() else " ")
    for byte in range(256)
)

TOP_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT DISTINCT true, item_id, text FROM benchmark)
), counts AS MATERIALIZED (
    SELECT row_no, is_item, id, n, term, count(*) AS tf
    FROM (SELECT row_no, is_item, id, len(terms) AS n, unnest(terms) AS term FROM texts)
    GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT row_no) AS n_docs, sum(tf) AS n_terms FROM counts WHERE NOT is_item
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus WHERE NOT is_item GROUP BY term, n_docs
), scores AS (
    SELECT item.row_no, item.id AS item_id, doc.id AS doc_id, sum(item.tf * w * (
        (1000000000 * doc.tf) // (1000 * doc.tf + 8 * (25 + (75 * doc.n * n_docs) // n_terms))
    ))::BIGINT AS score
    FROM counts item JOIN counts doc USING (term) JOIN weights USING (term), corpus
    WHERE item.is_item AND NOT doc.is_item
    GROUP BY item.row_no, item.id, doc.row_no, doc.id
)
SELECT item_id, row_number() OVER (
    PARTITION BY row_no ORDER BY score DESC, doc_id NULLS LAST)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def split_terms(texts: pa.Array) -> Words:
    """Tokenise texts into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""
    compact = pa.concat_arrays([texts.fill_null("")])
    _, offsets, data = compact.buffers()
    cleaned = pa.py_buffer(data.to_pybytes().translate(TERM_BYTES))
    return split_words(
        pa.Array.from_buffers(compact.type, len(compact), [None, offsets, cleaned])
    )


def _count_pairs(
    rows: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, term) pairs, sorted by row then term, and their counts."""
    pairs, counts = np.unique(rows << 32 | terms, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _slice_hashes(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashes whose low bits select each entry's slices."""
    for _ in range(HASH_COUNT):
        keys = keys * HASH_MULTIPLIER + np.uint64(1)
        yield (keys >> np.uint64(32)).view(np.int64)


def _entry_keys(term_hashes: np.ndarray, level: int) -> np.ndarray:
    return mix64(term_hashes + np.uint64(level))


def _split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, SEGMENT_BYTES):
        for start in range(0, len(batch), SEGMENT_DOCS):
            yield batch[start : start + SEGMENT_DOCS]


def _index_segment(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build one index row, with documents sorted by signature width and a bit matrix per width."""
    words = split_terms(docs["text"])
    rows, terms, counts = _count_pairs(words.rows(), words.ids)
    hashes = string_hashes(words.vocabulary)
    keys = np.concatenate(
        [_entry_keys(hashes, level)[terms[counts >= level]] for level in LEVELS]
    )
    doc_idx = np.concatenate([rows[counts >= level] for level in LEVELS])
    required_bits = BITS_PER_ENTRY * np.bincount(doc_idx, minlength=len(docs))
    widths = np.int64(1) << np.frexp(np.maximum(required_bits, 63))[1]

    order = np.argsort(widths, kind="stable")
    buckets, bucket_sizes = np.unique(widths, return_counts=True)
    # Build each signature as a contiguous row for memory locality, then transpose.
    offsets = sizes_to_offsets(widths[order])
    bit_offsets = offsets[np.argsort(order)][doc_idx]
    masks = widths[doc_idx] - 1
    bits = np.zeros(offsets[-1], dtype=bool)
    for slice_hashes in _slice_hashes(keys):
        bits[bit_offsets + (slice_hashes & masks)] = True
    matrices = [
        np.packbits(bits[start:end].reshape(-1, width).T).tobytes()
        for width, (start, end) in zip(
            buckets, pairwise(offsets[sizes_to_offsets(bucket_sizes)])
        )
    ]

    lists = {
        "doc_ids": docs["doc_id"].take(order),
        "lengths": words.sizes()[order],
        "widths": buckets,
        "matrices": pa.array(matrices, pa.binary()),
        "terms": words.vocabulary,
        "term_docs": np.bincount(terms, minlength=len(hashes)).astype(np.int32),
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in lists.items()
        }
    )


def build_search_index(docs: DataFrame, index_dir: str | None = None) -> DataFrame:
    """Index each document's full text in one shuffle-free pass and return the stored segments.

    ``index_dir`` must not already exist. It defaults to a new checkpoint subdirectory.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    index_dir = index_dir or new_run_dir(spark, "search_index")
    segments = docs.select("doc_id", "text").mapInArrow(
        lambda batches: map(_index_segment, _split_segments(batches)),
        f"doc_ids array<{id_type}>, lengths array<long>, widths array<long>, "
        "matrices array<binary>, terms array<string>, term_docs array<int>",
    )
    # Rows are megabytes in size, so the Parquet writer must check its buffer size after every row.
    write_options = {
        "parquet.block.size": 16 << 20,
        "parquet.page.size.row.check.min": 1,
    }
    with publishing(spark, index_dir) as staging_dir:
        segments.write.options(**write_options).parquet(staging_dir, compression="zstd")
    return spark.read.parquet(index_dir)


class _QueryBlock(NamedTuple):
    """A block of queries with corpus statistics. Query ``q``'s entries start at ``offsets[q]``."""

    vocabulary: pa.Array
    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    n_docs: int
    n_terms: int

    def impacts(
        self, term_freqs: np.ndarray | int, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Compute the unweighted BM25 term scores for these frequencies and document lengths."""
        # Use Python ints, since a document length times the document count can overflow 64 bits.
        unique_lengths, inverse = np.unique(doc_lengths, return_inverse=True)
        ratios = (
            unique_lengths.astype(object)
            * B_PERCENT
            * self.n_docs
            // max(self.n_terms, 1)
        )
        norms = 100 - B_PERCENT + ratios.astype(np.int64)[inverse]
        return (
            1000 * FULL_IMPACT * term_freqs // (1000 * term_freqs + K1_TENTHS * norms)
        )

    def bounds(self, segment: pa.StructScalar, slice_hashes: np.ndarray) -> np.ndarray:
        """Compute a score upper bound for each query and document.

        ``slice_hashes`` selects the slices of each term.
        """
        lengths, widths = (
            segment[name].values.to_numpy() for name in ("lengths", "widths")
        )
        matrices = [
            np.unpackbits(np.frombuffer(matrix.as_buffer(), np.uint8)).reshape(
                width, -1
            )
            for width, matrix in zip(widths, segment["matrices"].values)
        ]
        # Byte-align the slices so that each AND processes eight documents.
        slices = [np.packbits(matrix, axis=1) for matrix in matrices]
        columns = concat_ranges(
            8 * sizes_to_offsets([packed.shape[1] for packed in slices])[:-1],
            np.array([matrix.shape[1] for matrix in matrices]),
        )
        max_impacts = [self.impacts(level - 1, lengths) for level in LEVELS] + [
            FULL_IMPACT
        ]
        bounds = np.zeros((len(self.offsets) - 1, len(lengths)), dtype=np.int64)
        present = 255
        for level_hashes, (lower, upper) in zip(slice_hashes, pairwise(max_impacts)):
            present = present & np.hstack(
                [
                    np.bitwise_and.reduce(
                        packed.take(level_hashes & (len(packed) - 1), axis=0)
                    )
                    for packed in slices
                ]
            )
            has_match = present.any(axis=1)[self.terms]
            for query, (start, end) in enumerate(pairwise(self.offsets)):
                matched = start + np.flatnonzero(has_match[start:end])
                bitmaps = np.unpackbits(present[self.terms[matched]], axis=1)
                bounds[query] += np.einsum("t,td", self.weights[matched], bitmaps)[
                    columns
                ] * (upper - lower)
        return bounds

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Compute the exact BM25 score for each query and text."""
        words = split_terms(texts)
        ids = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        rows, terms, counts = _count_pairs(words.rows()[ids >= 0], ids[ids >= 0])
        impacts = self.impacts(counts, words.sizes()[rows])

        by_term = np.argsort(self.terms, kind="stable")
        query_freqs = np.bincount(self.terms, minlength=len(self.vocabulary))
        entries = by_term[
            concat_ranges(sizes_to_offsets(query_freqs)[terms], query_freqs[terms])
        ]
        queries = np.searchsorted(self.offsets, entries, side="right") - 1
        scores = np.zeros((len(self.offsets) - 1, len(texts)), dtype=np.int64)
        term_scores = self.weights[entries] * np.repeat(impacts, query_freqs[terms])
        np.add.at(scores, (queries, np.repeat(rows, query_freqs[terms])), term_scores)
        return scores


def _build_query_block(
    texts: pa.Array, index: DataFrame, n_docs: int, n_terms: int
) -> _QueryBlock:
    """Tokenise the queries and weight each term by its inverse document frequency (IDF)."""
    words = split_terms(texts)
    vocabulary = words.vocabulary

    def sum_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            term_ids = pc.index_in(batch["terms"].flatten(), vocabulary)
            counts = batch["term_docs"].flatten().filter(term_ids.is_valid())
            np.add.at(doc_freqs, term_ids.drop_null().to_numpy(), counts.to_numpy())
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "docs": doc_freqs[doc_freqs > 0]}
        )

    partials = index.select("terms", "term_docs").mapInArrow(
        sum_doc_freqs, "term long, docs long"
    )
    idf = np.zeros(len(vocabulary), dtype=np.int64)
    for term, doc_freq in partials.groupBy("term").sum("docs").collect():
        idf[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))

    queries, terms, term_freqs = _count_pairs(words.rows(), words.ids)
    offsets = np.searchsorted(queries, np.arange(len(texts) + 1))
    return _QueryBlock(
        vocabulary, offsets, terms, term_freqs * idf[terms], n_docs, n_terms
    )


def _segment_score_bounds(
    batches: Iterator[pa.RecordBatch], block: _QueryBlock
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    hashes = string_hashes(block.vocabulary)
    slice_hashes = np.array(
        [list(_slice_hashes(_entry_keys(hashes, level))) for level in LEVELS]
    )
    for batch in batches:
        for segment in batch.to_struct_array():
            yield segment["doc_ids"].values, block.bounds(segment, slice_hashes)


def _top_k_per_query(doc_ids: pa.Array, scores: np.ndarray, k: int) -> pa.RecordBatch:
    """Return each query's ``k`` highest positive scores, breaking ties by ascending id."""
    by_id = pc.sort_indices(doc_ids).to_numpy().astype(np.int64)
    docs = by_id[np.argsort(-scores[:, by_id], axis=1, kind="stable")[:, :k]]
    queries = np.repeat(np.arange(len(docs)), docs.shape[1])
    top_scores = scores[queries, docs.ravel()]
    rows = {"query": queries, "doc_id": doc_ids.take(docs.ravel()), "score": top_scores}
    return pa.record_batch(rows).filter(top_scores > 0)


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return candidates.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _exact_ranking(
    docs: DataFrame, ids: DataFrame, block: _QueryBlock, k: int
) -> DataFrame:
    """Rank the documents in ``ids`` exactly, broadcasting small id sets to avoid shuffling text."""
    ids = ids.select(F.col("doc_id").alias("wanted")).distinct().checkpoint()
    ids = ids.hint("broadcast" if ids.count() <= MAX_BROADCAST_IDS else "merge")

    def rescore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_segments(split_batches(batches)):
            yield _top_k_per_query(batch["doc_id"], block.scores(batch["text"]), k)

    candidates = docs.join(
        ids, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi"
    )
    return _rank_top_k(candidates.mapInArrow(rescore, _top_k_schema(docs)), k)


def _top_k_schema(docs: DataFrame) -> str:
    return f"query long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long"


def _candidate_doc_ids(
    index: DataFrame, docs: DataFrame, block: _QueryBlock, k: int
) -> DataFrame:
    """Return the ids of documents whose upper bound meets any query's top-``k`` threshold."""
    signatures = index.select("doc_ids", "lengths", "widths", "matrices")

    def select_top_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, bounds in _segment_score_bounds(batches, block):
            yield _top_k_per_query(doc_ids, bounds, 2 * k)

    seeds = _rank_top_k(
        signatures.mapInArrow(select_top_bounds, _top_k_schema(docs)), 2 * k
    )
    kth_results = _exact_ranking(docs, seeds, block, k).filter(F.col("rank") == k)
    thresholds = np.ones((len(block.offsets) - 1, 1), dtype=np.int64)
    for query, score in kth_results.select("query", "score").collect():
        thresholds[query] = score

    def filter_by_threshold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, bounds in _segment_score_bounds(batches, block):
            yield pa.record_batch(
                {"doc_id": doc_ids.filter((bounds >= thresholds).any(axis=0))}
            )

    return signatures.mapInArrow(filter_by_threshold, docs.select("doc_id").schema)


def search(
    index: DataFrame, docs: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Return each query's top ``k`` BM25 matches: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``index`` must be built from ``docs``, and ``queries`` must have ``item_id`` and ``text``. Only
    positive scores are returned, with ties broken by ascending id, nulls last. Texts are not
    truncated.

    Null and empty texts have no terms: such documents are excluded from corpus statistics, and such
    queries return no results. Duplicate document rows and ids are each counted and ranked. Query
    rows are deduplicated, but different texts that share an id are ranked separately. Other columns
    are ignored, and an empty table on either side returns no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select("doc_id", "text")
    queries = queries.select("item_id", "text").distinct()
    lengths = index.select(F.explode("lengths").alias("n")).filter(F.col("n") > 0)
    n_docs, n_terms = lengths.agg(
        F.count("*"), F.coalesce(F.sum("n"), F.lit(0))
    ).first()

    texts = queries.select("text").dropna().distinct()
    block_fraction = F.greatest(
        F.octet_length("text") / BLOCK_BYTES, F.lit(1 / BLOCK_QUERIES)
    )
    n_blocks = (
        texts.agg(F.ceil(F.sum(F.least(block_fraction, F.lit(1))))).first()[0] or 1
    )
    results = []
    for block_id in range(n_blocks):
        batch = texts.filter(
            F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block_id
        ).toArrow()
        block = _build_query_block(
            batch["text"].combine_chunks(), index, n_docs, n_terms
        )
        ranking = _exact_ranking(
            docs, _candidate_doc_ids(index, docs, block, k), block, k
        )
        query_lookup = spark.createDataFrame(
            batch.append_column("query", [np.arange(len(batch))])
        )
        results.append(ranking.join(query_lookup, "query"))
    ranked = reduce(DataFrame.unionByName, results)
    return queries.join(ranked, "text").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` matching documents for each benchmark item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return search(build_search_index(docs), docs, benchmark, k)
