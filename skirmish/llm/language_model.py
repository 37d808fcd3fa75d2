"""Language-model scoring with n-gram counts in a log-frequency Bloom filter.

The filter follows Talbot and Osborne, "Smoothed Bloom Filter Language Models" (EMNLP 2007). An
n-gram is inserted once for each binary digit of its count, and is probed at level 1, 2, 3 and so on
until the first miss. Probabilities are interpolated with an absolute discount of one:

    P(word | context) = (count - 1 + successors * P(word | shorter context)) / total

A singleton n-gram therefore contributes to its context's statistics but takes no filter space. The
statistics, ``total`` and the number of distinct ``successors``, are stored exactly. A single word's
total is its count, which gives the base unigram model with add-0.1 smoothing. Most contexts are
rare and share the same statistics, so the pairs are dictionary-encoded: each distinct pair is
stored once, and a context stores the pair's index, its *profile*.

The model is a table of *blocks*, each covering a key range, and their number grows with the corpus.
Counts are pre-aggregated and shuffled as one array per batch and block, so a frequent n-gram costs
one entry per batch. If the model is too large to broadcast, the filter (its smaller part) is still
broadcast when it fits, and the rest is looked up through a shuffle. The shuffle files from counting
are deleted once the model is checkpointed, so training and scoring do not compete for disk space.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.corpus import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    split_batches,
    split_words,
    window_hashes,
)
from skirmish.sources.storage import ensure_checkpoint_dir

UNIGRAM_PRIOR = 0.1
KEY_BITS = 63
# An n-gram key is prefixed with this many bits of its context key. This co-locates a context's
# n-grams more often, while a hot context is still spread over 1/16 of the blocks to limit skew.
CONTEXT_BITS = 4
MAX_ENTRY_COUNT = 127
# Use large batches before a shuffle, so that more duplicate n-grams are combined map-side.
TEXT_BYTES_PER_BATCH = 16 << 20
TEXT_BYTES_PER_BLOCK = 8 << 20
# These settings give a false positive rate of about 0.1%.
BITS_PER_ENTRY = 16
HASH_COUNT = 6
MAX_BROADCAST_BYTES = 192 << 20
# Shuffle-based scoring checkpoints and shuffles each text once, so higher compression pays off.
CHUNK_COMPRESSION_LEVEL = 6
# Index of a loaded model's last profile, a sentinel whose statistics are 0.
UNSEEN = -1
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BLOCK_SCHEMA = "block long, contexts array<long>, totals array<long>, successors array<long>, bits binary"

UNIGRAM_SCORES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '') AS tokens
    FROM documents
), checksums(doc_id, digits, step, crc) AS (
    SELECT DISTINCT doc_id, doc_id::VARCHAR, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, digits, step + 1, xor(
        crc >> 1, 3988292384 * (xor(crc, ascii(digits[step // 8 + 1]) >> (step % 8)) & 1))
    FROM checksums WHERE step < 8 * length(digits)
), folds AS (
    SELECT doc_id, xor(crc, 4294967295) % 10 = 0 AS held_out
    FROM checksums WHERE step = 8 * length(digits)
), tokens AS (
    SELECT row_no, doc_id, held_out, unnest(tokens) AS token
    FROM texts LEFT JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), corpus AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS n_types FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (n_types + 1))))
           AS base_score
FROM tokens LEFT JOIN counts USING (token), corpus
GROUP BY row_no, doc_id, held_out, train_tokens
"""


class BloomModel(NamedTuple):
    """A trained model, range-partitioned into blocks. A key's block id is ``key >> shift``."""

    blocks: DataFrame
    order: int
    shift: int
    n_tokens: int
    n_types: int
    n_bytes: int
    n_filter_bytes: int


def _token_keys(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token keys, one row of context keys per context length, and the text offsets.

    Single-token keys are odd and longer context keys are even. The end token also pads the start of
    each text, so each token appears as a context exactly as often as it occurs.
    """
    words = split_words(pc.ascii_lower(texts))
    sizes = words.sizes() + 1
    starts = sizes_to_offsets(sizes + order - 1)[:-1] + order - 1
    stream = np.zeros(starts[-1] + sizes[-1], dtype=np.uint64)
    stream[concat_ranges(starts, sizes - 1)] = words.hashes()
    positions = concat_ranges(starts, sizes)

    keys = {
        width: (window_hashes(stream, width) >> 2 << 1).view(np.int64) | (width == 1)
        for width in range(1, order)
    }
    contexts = np.stack([keys[width][positions - width] for width in keys])
    return keys[1][positions], contexts, sizes_to_offsets(sizes)


def _short_keys(tokens: np.ndarray) -> np.ndarray:
    """Truncate token keys to 32 bits, enough to distinguish the successors of one context."""
    return (tokens >> 1).astype(np.int32)


def _ngram_keys(contexts: np.ndarray, short_keys: np.ndarray) -> np.ndarray:
    hashes = mix64(
        contexts.view(np.uint64) + short_keys.astype(np.uint64) * HASH_MULTIPLIER
    )
    suffix_bits = KEY_BITS - CONTEXT_BITS
    return contexts >> suffix_bits << suffix_bits | (hashes >> 64 - suffix_bits).view(
        np.int64
    )


def _bit_positions(
    ngrams: np.ndarray, level: int, seed: int, n_bits: np.ndarray | int
) -> np.ndarray:
    """Hash n-gram keys to bit positions in the Bloom filter.

    Only the low 32 bits of a key are used. Within a block, their collision rate is far below the
    filter's false positive rate.
    """
    hashes = mix64((ngrams.view(np.uint64) << 32) + (level * HASH_COUNT + seed))
    return (hashes >> 33).view(np.int64) * n_bits >> 31


def _rows_by_block(
    keys: np.ndarray, shift: int, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Group columns into one row of lists per block. The input must be sorted by ``keys``."""
    blocks, starts = np.unique(keys >> shift, return_index=True)
    offsets = np.append(starts, len(keys))
    lists = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }
    return {"block": pa.array(blocks), **lists}


def _flatten_columns(rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(rows[name]).to_numpy() for name in names]


def _sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return one row index per distinct key, in key order, and each column's per-key sums."""
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return [
        order[starts],
        *[np.add.reduceat(column[order], starts) for column in columns],
    ]


def _pack_counts(
    contexts: np.ndarray, following: np.ndarray, shift: int
) -> pa.RecordBatch:
    """Count a batch's n-grams and encode them as one row per block, with deduplicated contexts.

    Counts are stored as bytes, so large counts span several entries. A negative count marks the
    start of a new context.
    """
    ngrams = _ngram_keys(contexts, following)
    key_idx, counts = _sum_by_key(ngrams, np.ones(len(ngrams), dtype=bool))
    order = np.lexsort([contexts[key_idx], ngrams[key_idx] >> shift])
    key_idx = key_idx[order]
    counts = counts[order] - 1

    n_entries = counts // MAX_ENTRY_COUNT + 1
    entries = np.repeat(key_idx, n_entries)
    packed_counts = np.full(len(entries), MAX_ENTRY_COUNT, dtype=np.int8)
    packed_counts[np.cumsum(n_entries) - 1] = counts % MAX_ENTRY_COUNT + 1
    ngrams = ngrams[entries]
    contexts = contexts[entries]
    is_context_start = (
        np.diff(contexts, prepend=-1) | np.diff(ngrams >> shift, prepend=-1)
    ) != 0
    packed_counts[is_context_start] *= -1
    return pa.record_batch(
        _rows_by_block(
            ngrams[is_context_start], shift, contexts=contexts[is_context_start]
        )
        | _rows_by_block(
            ngrams, shift, following=following[entries], counts=packed_counts
        )
    )


def _unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode ``_pack_counts`` rows into the context, next token and count of each entry."""
    contexts, following, counts = _flatten_columns(
        rows, "contexts", "following", "counts"
    )
    return contexts[np.cumsum(counts < 0) - 1], following, np.abs(counts)


def _build_bloom_filter(ngrams: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a Bloom filter, inserting each n-gram at one level per binary digit of its count."""
    levels = np.frexp(counts)[1]
    bits = np.zeros(BITS_PER_ENTRY * (int(levels.sum()) + 4), dtype=bool)
    for level in range(1, levels.max() + 1):
        ngrams = ngrams[levels >= level]
        levels = levels[levels >= level]
        for seed in range(HASH_COUNT):
            bits[_bit_positions(ngrams, level, seed, len(bits))] = True
    return np.packbits(bits, bitorder="little").tobytes()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each query built in this context once it finishes.

    Otherwise the files remain until the JVM garbage-collects the query plan. This is safe for a
    query that ends in a checkpoint, since a lost executor's output is re-read from the checkpoint.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def train_language_model(docs: DataFrame, order: int = 2) -> BloomModel:
    """Train a model on the n-grams of up to ``order`` tokens in each document's full text.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with one end token.
    Null texts are treated as empty, and duplicate rows are each counted.
    """
    if order < 2:
        raise ValueError("The order must be at least 2")
    ensure_checkpoint_dir(docs.sparkSession)
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shift = KEY_BITS - ((order - 1) * text_bytes // TEXT_BYTES_PER_BLOCK).bit_length()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, TEXT_BYTES_PER_BATCH):
            tokens, contexts, _ = _token_keys(batch["text"], order)
            yield _pack_counts(
                contexts.ravel(), np.tile(_short_keys(tokens), order - 1), shift
            )

    def build_filter(rows: pa.Table) -> pa.Table:
        """Build one block's filter and emit partial context statistics, keyed by context block."""
        contexts, following, counts = _unpack_counts(rows)
        ngrams = _ngram_keys(contexts, following)
        key_idx, counts = _sum_by_key(ngrams, counts)
        bits = _build_bloom_filter(ngrams[key_idx], counts - 1)
        contexts = contexts[key_idx]
        key_idx, totals, successors = _sum_by_key(contexts, counts, counts > 0)
        stats = {
            "contexts": contexts[key_idx],
            "totals": totals,
            "successors": successors,
        }
        partial_stats = pa.table(_rows_by_block(contexts[key_idx], shift, **stats))
        filter_row = pa.table({"block": rows["block"][:1], "bits": [bits]})
        return pa.concat_tables([partial_stats, filter_row], promote_options="default")

    def finalize_block(rows: pa.Table) -> pa.Table:
        contexts, totals, successors = _flatten_columns(
            rows, "contexts", "totals", "successors"
        )
        key_idx, totals, successors = _sum_by_key(contexts, totals, successors)
        bits = b"".join(rows["bits"].drop_null().to_pylist()) or bytes(1)
        is_unigram = contexts[key_idx] & 1 == 1
        stats, profiles = np.unique([totals, successors], axis=1, return_inverse=True)
        block = {
            "block": rows["block"][0],
            "contexts": contexts[key_idx],
            "totals": stats[0],
            "successors": stats[1],
            "bits": bits,
            "profiles": profiles.ravel().astype(np.int32),
            "n_tokens": totals[is_unigram].sum(),
            "n_types": is_unigram.sum(),
        }
        block_table = pa.Table.from_pylist([block])
        return block_table.append_column("n_bytes", pa.array([block_table.nbytes]))

    size_fields = "n_tokens long, n_types long, n_bytes long"
    with _shuffle_cleanup_enabled(docs.sparkSession):
        blocks = (
            docs.select("text")
            .mapInArrow(
                count_ngrams,
                "block long, contexts array<long>, following array<int>, counts array<byte>",
            )
            .groupBy("block")
            .applyInArrow(build_filter, BLOCK_SCHEMA)
            .groupBy("block")
            .applyInArrow(
                finalize_block, f"{BLOCK_SCHEMA}, profiles array<int>, {size_fields}"
            )
            .checkpoint()
        )
    sizes = blocks.agg(
        *map(F.sum, ["n_tokens", "n_types", "n_bytes", F.length("bits")])
    ).first()
    return BloomModel(blocks, order, shift, *[size or 0 for size in sizes])


def _load_filter(blocks: pa.Table) -> dict[str, np.ndarray]:
    """Concatenate the blocks' filters, appending an empty sentinel for keys past the last block."""
    order = pc.sort_indices(blocks["block"]).to_pylist()
    filters = [*(blocks["bits"][row].as_buffer() for row in order), bytes(1)]
    return {
        "blocks": np.sort(blocks["block"].to_numpy()),
        "bit_offsets": 8 * sizes_to_offsets([len(bits) for bits in filters]),
        "bits": np.frombuffer(b"".join(filters), dtype=np.uint8),
    }


def _load_blocks(blocks: pa.Table) -> dict[str, np.ndarray]:
    """Load the filter and context statistics, appending a sentinel for unseen contexts."""
    order = pc.sort_indices(blocks["block"]).to_pylist()
    profile_offsets = sizes_to_offsets(
        [len(blocks["totals"][row]) for row in order]
    ).tolist()
    profiles = [
        blocks["profiles"][row].values.to_numpy() + offset
        for row, offset in zip(order, profile_offsets)
    ]
    arrays = _load_filter(blocks)
    arrays["profiles"] = np.concatenate([*profiles, [UNSEEN]], dtype=np.int32)
    for name, sentinel in [
        ("contexts", np.iinfo(np.int64).max),
        ("totals", 0),
        ("successors", 0),
    ]:
        arrays[name] = np.concatenate(
            [*(blocks[name][row].values for row in order), [sentinel]]
        )
    return arrays


def _probe_levels(
    bloom: dict[str, np.ndarray], ngrams: np.ndarray, shift: int
) -> np.ndarray:
    """Return each n-gram's last matching filter level before the first miss, or 0 if none."""
    block = np.searchsorted(bloom["blocks"], ngrams >> shift)
    offsets = bloom["bit_offsets"][block]
    n_bits = np.diff(bloom["bit_offsets"])[block]
    levels = np.zeros(len(ngrams), dtype=np.int8)
    active = np.arange(len(ngrams))
    for level in range(1, KEY_BITS):
        for seed in range(HASH_COUNT):
            bit_idx = offsets[active] + _bit_positions(
                ngrams[active], level, seed, n_bits[active]
            )
            active = active[bloom["bits"][bit_idx >> 3] >> (bit_idx & 7) & 1 == 1]
        if not len(active):
            break
        levels[active] = level
    return levels


def _look_up(
    arrays: dict[str, np.ndarray], ngrams: np.ndarray, contexts: np.ndarray, shift: int
) -> list[np.ndarray]:
    """Return the n-gram levels, context totals and successor counts, with 0 for unseen keys."""
    idx = np.searchsorted(arrays["contexts"], contexts)
    profiles = np.where(
        arrays["contexts"][idx] == contexts, arrays["profiles"][idx], UNSEEN
    )
    stats = [arrays[name][profiles] for name in ("totals", "successors")]
    return [_probe_levels(arrays, ngrams, shift), *stats]


class _LookupKeys:
    """The sorted, deduplicated n-gram and context keys needed to score a batch of texts."""

    def __init__(self, texts: pa.Array, order: int):
        tokens, contexts, self.offsets = _token_keys(texts, order)
        ngrams = _ngram_keys(contexts, _short_keys(tokens))
        self.ngrams, self.ngram_places = np.unique(ngrams, return_inverse=True)
        codes, self.contexts = pd.factorize(np.append(tokens, contexts), sort=True)
        self.token_places, *self.context_places = codes.reshape(order, -1)

    def scores(
        self, results: list[np.ndarray], unigram_mass: float
    ) -> dict[str, np.ndarray]:
        """Compute the output columns for each text from the results of ``_look_up``."""
        levels, totals, successors = results
        unigram_counts = totals[self.token_places]
        unigram_probs = probs = (unigram_counts + UNIGRAM_PRIOR) / unigram_mass
        # Estimate each count as the geometric mean of the lowest and highest count at its level.
        estimates = np.sqrt(2.0 ** (levels - 1) * (2.0**levels - 1))
        count = np.maximum(unigram_counts - 1, 0)
        for ngram_idx, context_idx in zip(self.ngram_places, self.context_places):
            total = totals[context_idx]
            n_distinct = successors[context_idx]
            # An n-gram cannot be more frequent than its parts. This cap fixes most false positives.
            count = np.minimum.reduce([estimates[ngram_idx], count, total - n_distinct])
            probs = np.where(
                total > 0, (count + n_distinct * probs) / np.maximum(total, 1), probs
            )

        starts = self.offsets[:-1]
        return {
            "n_tokens": np.diff(self.offsets),
            "n_known": np.add.reduceat(unigram_counts > 0, starts),
            "base_score": np.add.reduceat(np.log10(unigram_probs), starts),
            "score": np.add.reduceat(np.log10(probs), starts),
        }


def _compress(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", CHUNK_COMPRESSION_LEVEL)
    )
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _decompress(chunk: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(chunk.as_buffer()).read_next_batch()


def _look_up_by_shuffle(
    chunks: DataFrame, model: BloomModel, ask_ngrams: bool
) -> DataFrame:
    """Cogroup each chunk's lookup keys with the matching model blocks and return the results."""
    order, shift = model.order, model.shift
    model_blocks = (
        model.blocks if ask_ngrams else model.blocks.withColumn("bits", F.lit(bytes(1)))
    )

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, docs in zip(batch["chunk"], batch["docs"]):
                lookup_keys = _LookupKeys(_decompress(docs)["text"], order)
                ngrams = lookup_keys.ngrams if ask_ngrams else lookup_keys.ngrams[:0]
                blocks = np.union1d(ngrams >> shift, lookup_keys.contexts >> shift)
                rows = {"chunk": pa.repeat(chunk, len(blocks)), "block": blocks}
                for name, keys, payload in [
                    ("ngrams", ngrams, ngrams.astype(np.int32)),
                    ("contexts", lookup_keys.contexts, lookup_keys.contexts),
                ]:
                    offsets = np.append(
                        np.searchsorted(keys >> shift, blocks), len(keys)
                    )
                    rows[name] = pa.ListArray.from_arrays(offsets, payload)
                yield pa.record_batch(rows)

    def probe_block(
        key: tuple[pa.Scalar, ...], requests: pa.Table, block: pa.Table
    ) -> pa.Table:
        low_bits, contexts = _flatten_columns(requests, "ngrams", "contexts")
        ngrams = low_bits.view(np.uint32).astype(np.int64) | key[0].as_py() << shift
        results = _look_up(_load_blocks(block), ngrams, contexts, shift)
        rows = requests.select(["chunk", "block"])
        key_columns = {
            "levels": "ngrams",
            "totals": "contexts",
            "successors": "contexts",
        }
        for (name, key_column), values in zip(key_columns.items(), results):
            offsets = sizes_to_offsets(
                pc.list_value_length(requests[key_column]).to_numpy()
            )
            rows = rows.append_column(name, pa.ListArray.from_arrays(offsets, values))
        return rows

    return (
        chunks.mapInArrow(
            emit, "chunk long, block long, ngrams array<int>, contexts array<long>"
        )
        .groupBy("block")
        .cogroup(model_blocks.groupBy("block"))
        .applyInArrow(
            probe_block,
            "chunk long, block long, levels array<byte>, totals array<long>, "
            "successors array<long>",
        )
    )


def score_documents(
    docs: DataFrame, model: BloomModel, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per input row.

    The scores are the full text's log10 probability under the unigram model and the full model.
    The model is broadcast if it fits in ``max_broadcast_bytes``; otherwise just its filter is, if
    that fits. Anything not broadcast is looked up through a shuffle, with identical results.

    A null or empty text consists of only the end token. Null ids and duplicate rows are preserved,
    and other columns are ignored. A model trained on no rows has an empty vocabulary and scores
    everything 0. Empty input returns no rows.
    """
    order, shift = model.order, model.shift
    unigram_mass = model.n_tokens + UNIGRAM_PRIOR * (model.n_types + 1)
    texts = docs.select("doc_id", "text")
    id_field = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}"
    schema = f"{id_field}, n_tokens long, n_known long, base_score double, score double"
    broadcast = docs.sparkSession.sparkContext.broadcast

    if model.n_bytes <= max_broadcast_bytes:
        model_bc = broadcast(_load_blocks(model.blocks.toArrow()))

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                lookup_keys = _LookupKeys(batch["text"], order)
                results = _look_up(
                    model_bc.value, lookup_keys.ngrams, lookup_keys.contexts, shift
                )
                scores = lookup_keys.scores(results, unigram_mass)
                yield pa.record_batch({"doc_id": batch["doc_id"], **scores})

        return texts.mapInArrow(score_batches, schema)

    filter_bc = None
    if model.n_filter_bytes <= max_broadcast_bytes:
        filter_bc = broadcast(
            _load_filter(model.blocks.select("block", "bits").toArrow())
        )

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, TEXT_BYTES_PER_BATCH):
            yield pa.record_batch({"docs": [_compress(batch)]})

    def score_chunk(chunk: pa.Table, results: pa.Table) -> pa.Table:
        rows = _decompress(chunk["docs"][0])
        lookup_keys = _LookupKeys(rows["text"], order)
        levels, *stats = _flatten_columns(
            results.sort_by("block"), "levels", "totals", "successors"
        )
        if filter_bc is not None:
            levels = _probe_levels(filter_bc.value, lookup_keys.ngrams, shift)
        scores = lookup_keys.scores([levels, *stats], unigram_mass)
        return pa.table({"doc_id": rows["doc_id"], **scores})

    chunks = (
        texts.mapInArrow(compress_batches, "docs binary")
        .withColumn("chunk", F.monotonically_increasing_id())
        .checkpoint()
    )
    results = _look_up_by_shuffle(chunks, model, ask_ngrams=filter_bc is None).groupBy(
        "chunk"
    )
    return chunks.groupBy("chunk").cogroup(results).applyInArrow(score_chunk, schema)


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Score every document with a model trained on a 90% split, selected by a hash of the id.

    Rows with a null id belong to neither split: they are scored but excluded from training.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = train_language_model(docs.where(~held_out), order)
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
