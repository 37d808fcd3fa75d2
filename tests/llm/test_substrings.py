import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skirmish.llm import substrings
from tests.expected import assert_matches_sql
from tests.llm.corpora import (
    make_documents_df,
    ascii_words,
    to_multiset,
    edge_case_documents,
    generate_words,
    text_of,
)


def brute_force_substring_dedup(rows, window):
    """Count all n-grams and yield each row's ID, kept words, removed count and removed spans."""
    tokenized_docs = [ascii_words(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(w[k : k + window]) for k in range(len(w) - window + 1)]
        for w in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, tokenized_docs, ngrams_by_doc):
        removed_positions = {
            k + offset
            for k, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        kept_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        segments = groupby(range(len(words)), removed_positions.__contains__)
        spans = [list(positions) for is_removed, positions in segments if is_removed]
        yield doc_id, tuple(kept_words), len(removed_positions), tuple(
            (span[0], span[-1] + 1) for span in spans
        )


def as_compared(row):
    spans = tuple(map(tuple, row.removed_spans))
    return row.doc_id, tuple(ascii_words(row.text)), row.n_removed, spans


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 5), min_size=1, max_size=20), st.booleans()),
        min_size=1,
        max_size=10,
    )
)
def test_matching_statistics_equal_brute_force_counts(passages):
    counts = Counter()
    for words, has_duplicates in passages:
        for end in range(len(words) + 1):
            for start in range(end):
                counts[tuple(words[start:end])] += 1 + has_duplicates
    expected = [
        sum(
            counts[tuple(words[start:end])] > 1
            for end in range(start + 1, len(words) + 1)
        )
        for words, _ in passages
        for start in range(len(words) + 1)
    ]
    symbols = np.array([symbol for words, _ in passages for symbol in [*words, 0]])
    duplicate_flags = np.array(
        [flag for words, flag in passages for _ in range(len(words) + 1)]
    )

    assert (
        substrings.FMIndex(symbols, duplicate_flags)
        .matching_statistics(symbols)
        .tolist()
        == expected
    )


def test_report_matches_reference_sql(spark, corpus_dir):
    report_df = substrings.substring_removal_report(spark, corpus_dir)
    assert_matches_sql(report_df, substrings.KEPT_WORDS_SQL, corpus_dir)


@pytest.mark.parametrize(("window", "shard_words"), [(8, 100), (1, 10_000)])
def test_matches_brute_force_with_many_shards_and_skewed_anchors(
    spark, spread_out, window, shard_words
):
    rng = random.Random(window)
    rows = [
        (k, text_of(rng.choices("abc", k=rng.randrange(50)), [f"w{k}"]))
        for k in range(120)
    ]
    rows += [(200, "x y " * 200), (201, "z " * 8), (202, "q " * 9)]

    cleaned_df = substrings.remove_repeats(
        make_documents_df(spark, rows), window, shard_words
    )

    assert to_multiset(map(as_compared, cleaned_df.collect())) == to_multiset(
        brute_force_substring_dedup(rows, window)
    )


def test_applies_35_word_threshold_and_preserves_whitespace_and_columns(spark):
    long_passage = text_of(generate_words(20, 35))
    short_passage = text_of(generate_words(21, 34))
    rows = [
        (21, f"First line\n\n{long_passage} last\tline"),
        (22, f"{long_passage}\n"),
        (23, f"  a {short_passage}  b "),
        (24, f"c {short_passage} d"),
        *edge_case_documents(),
    ]

    cleaned_rows = substrings.remove_repeats(make_documents_df(spark, rows)).collect()

    assert to_multiset(map(as_compared, cleaned_rows)) == to_multiset(
        brute_force_substring_dedup(rows, 35)
    )
    texts = {row.doc_id: row.text for row in cleaned_rows}
    assert [texts[k] for k in (21, 22, 23, 1)] == [
        "First line\n\nlast\tline",
        "",
        rows[2][1],
        None,
    ]
    assert {(row.source, row.words, row.row) for row in cleaned_rows} == {
        ("test", "extra", "extra")
    }


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert substrings.substring_removal_report(spark, empty_corpus_dir).collect() == []
