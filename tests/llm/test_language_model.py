import math
import random
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from skirmish.llm import language_model
from tests.expected import assert_matches_sql
from tests.llm.corpora import (
    make_documents_df,
    to_multiset,
    edge_case_documents,
    text_of,
)


def generate_markov_text(seed: int, length: int) -> str:
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(length):
        state = (3 * state + rng.randrange(3)) % 50
        words.append(f"w{state}")
    return text_of(words)


def reference_scores(training_texts, texts, order):
    """Score texts with a dict-based reference model, quantising counts as the Bloom filter does."""

    def extract_ngrams(text):
        tokens = [b""] * (order - 1) + (text or "").encode().lower().split() + [b""]
        return [
            tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)
        ]

    counts = Counter(
        ngram[k:]
        for text in training_texts
        for ngram in extract_ngrams(text)
        for k in range(order)
    )
    totals = Counter()
    successors = Counter(ngram[:-1] for ngram in counts)
    for ngram, count in counts.items():
        totals[ngram[:-1]] += count

    def estimate_probability(ngram):
        probability = (counts[ngram[-1:]] + 0.1) / (
            totals[()] + 0.1 * (successors[()] + 1)
        )
        discounted_count = max(counts[ngram[-1:]] - 1, 0)
        for start in reversed(range(order - 1)):
            context = ngram[start:-1]
            level = max(counts[ngram[start:]] - 1, 0).bit_length()
            quantised_count = math.sqrt(2 ** (level - 1) * (2**level - 1))
            discounted_count = min(
                discounted_count, quantised_count, totals[context] - successors[context]
            )
            if totals[context]:
                probability = (
                    discounted_count + successors[context] * probability
                ) / totals[context]
        return probability

    return [
        sum(math.log10(estimate_probability(ngram)) for ngram in extract_ngrams(text))
        for text in texts
    ]


def test_unigram_scores_match_sql(spark, corpus_dir):
    scores = language_model.language_model_scores(spark, corpus_dir).cache()

    sql = language_model.UNIGRAM_SCORES_SQL
    assert_matches_sql(scores.drop("score", "perplexity"), sql, corpus_dir)
    assert all(-math.inf < row.score < 0 for row in scores.collect())


@pytest.mark.parametrize("order", [2, 3])
def test_all_lookup_strategies_match_reference_scores(
    spark, spread_out, monkeypatch, order
):
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_BLOCK", 10_000)
    training_texts = [generate_markov_text(seed, 100) for seed in range(200)] + [
        None,
        "W1 É é",
    ]
    held_out_text = generate_markov_text(-1000, 300)
    permuted_text = text_of(random.Random(0).sample(held_out_text.split(), 300))
    texts = [
        held_out_text,
        permuted_text,
        "never seen",
        *training_texts[:70],
        *[t for _, t in edge_case_documents()],
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))

    model = language_model.train_language_model(
        make_documents_df(spark, [*enumerate(training_texts)]), order
    )
    broadcast_scores = sorted(language_model.score_documents(docs, model).collect())
    shuffle_scores = language_model.score_documents(
        docs, model, max_broadcast_bytes=0
    ).collect()
    filter_only_scores = language_model.score_documents(
        docs, model, model.n_filter_bytes
    ).collect()

    assert model.blocks.count() >= 8 and model.n_filter_bytes < model.n_bytes
    assert (
        to_multiset(broadcast_scores)
        == to_multiset(shuffle_scores)
        == to_multiset(filter_only_scores)
    )
    expected = reference_scores(training_texts, texts, order)
    assert [row.score for row in broadcast_scores] == pytest.approx(expected, rel=0.02)
    # Held-out text scores close to its true log-likelihood, and permuting it lowers the score.
    assert broadcast_scores[0].score / 300 == pytest.approx(math.log10(1 / 3), abs=0.05)
    assert (
        broadcast_scores[1].score
        < broadcast_scores[1].base_score
        < broadcast_scores[0].score
    )


def test_training_cleans_up_ngram_count_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def count_new_shuffle_bytes():
        try:
            return sum(
                path.stat().st_size for path in list_shuffle_files() - existing_files
            )
        except FileNotFoundError:
            return math.inf

    texts = [text_of(f"w{seed}x{k}" for k in range(500)) for seed in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    existing_files = list_shuffle_files()

    model = language_model.train_language_model(docs)

    # Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 10
    while (
        count_new_shuffle_bytes() > model.n_bytes / 10 and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert count_new_shuffle_bytes() <= model.n_bytes / 10
    assert spark.conf.get(language_model.SHUFFLE_CLEANUP_CONF) == "false"
    scores = language_model.score_documents(
        docs, model, max_broadcast_bytes=0
    ).collect()
    assert [row.n_known for row in scores] == [501] * 100


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**63, 60_000)
    counts = np.append(rng.zipf(1.5, 20_000), np.zeros(40_000, dtype=int))
    bits = language_model._build_bloom_filter(keys, counts)
    context_stats = {"contexts": [1], "profiles": [0], "totals": [1], "successors": [1]}
    block = {"block": 0, "bits": bits, **context_stats}

    loaded_blocks = language_model._load_blocks(pa.Table.from_pylist([block]))
    levels = language_model._probe_levels(loaded_blocks, keys, language_model.KEY_BITS)

    level_errors = levels - np.array([int(count).bit_length() for count in counts])
    assert level_errors.min() == 0 and np.mean(level_errors > 0) < 0.002


@pytest.mark.parametrize("n_blocks", [1, 16, 1024])
def test_packed_counts_round_trip(n_blocks):
    rng = np.random.default_rng(0)
    counts = [*rng.integers(1, 4, 2000), 126, 127, 128, 254, 255, 70_000]
    contexts = np.repeat(rng.choice(rng.integers(0, 2**63, 100), len(counts)), counts)
    next_tokens = np.repeat(
        rng.integers(-(2**31), 2**31, len(counts), dtype=np.int32), counts
    )
    shift = language_model.KEY_BITS - (n_blocks - 1).bit_length()

    packed = pa.table(language_model._pack_counts(contexts, next_tokens, shift))

    unpacked = Counter()
    for row_index in range(len(packed)):
        entries = language_model._unpack_counts(packed[row_index : row_index + 1])
        blocks = language_model._ngram_keys(*entries[:2]) >> shift
        assert set(blocks) == {packed["block"][row_index].as_py()}
        assert len(packed["contexts"][row_index]) == len(set(entries[0]))
        for context, token, count in zip(*entries):
            unpacked[context, token] += int(count)
    assert unpacked == Counter(zip(contexts, next_tokens))


def test_hot_context_is_partitioned_across_fixed_fraction_of_blocks():
    next_tokens = np.arange(64_000, dtype=np.int32)

    packed = language_model._pack_counts(np.full(64_000, 12345), next_tokens, 63 - 10)

    block_sizes = [len(counts) for counts in packed["counts"]]
    assert (
        len(block_sizes) == 1024 >> language_model.CONTEXT_BITS
        and max(block_sizes) < 1200
    )


def test_handles_empty_training_and_scoring_data(spark, empty_corpus_dir):
    model = language_model.train_language_model(make_documents_df(spark, []))

    scores = language_model.score_documents(
        make_documents_df(spark, [(1, "a b")]), model
    )

    assert scores.collect() == [(1, 3, 0, 0.0, 0.0)]
    assert language_model.language_model_scores(spark, empty_corpus_dir).collect() == []
