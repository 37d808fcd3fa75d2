"""Test the encoder and decoder against the SentencePiece library."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from skirmish.llm import tokenization
from tests.llm.corpora import make_documents_df, to_multiset
from tests.tables import read_table


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenization.DEFAULT_MODEL)
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def encoder():
    return tokenization.Encoder(tokenization.read_vocabulary())


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text(" ▁\n\tthein.-=é貝🐚"), min_size=1, max_size=5))
def test_encoding_matches_sentencepiece_for_arbitrary_text(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_encoding_matches_sentencepiece_for_merge_ties_and_adjacent_pieces(
    encoder, library
):
    # All runs of spaces have the same score, so ties are broken by the leftmost merge.
    runs = [
        f"{affix}{char * n}{affix}"
        for char in " -=.a0"
        for n in range(70)
        for affix in ("", "x")
    ]
    pieces = random.Random(0).sample(
        list(encoder.vocabulary.ids), len(encoder.vocabulary.ids)
    )
    texts = runs + [
        "".join(pieces[start : start + 4]) for start in range(0, len(pieces), 4)
    ]

    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_round_trip_digests_match_sentencepiece(spark, corpus_dir, library):
    expected = []
    for doc in read_table(corpus_dir, "documents"):
        ids = library.encode(doc["text"] or "")
        results = [",".join(map(str, ids)), library.decode(ids)]
        digests = [hashlib.sha256(result.encode()).hexdigest() for result in results]
        expected.append((doc["doc_id"], len(ids), *digests))

    assert to_multiset(
        tokenization.token_round_trip(spark, corpus_dir).collect()
    ) == to_multiset(expected)


def test_decoding_matches_sentencepiece_for_arbitrary_ids(spark, encoder, library):
    rng = random.Random(0)
    # Mix regular pieces with unknown, control, space and byte IDs, which can form invalid UTF-8.
    edge_case_ids = [
        0,
        1,
        2,
        35,
        198,
        172,
        229,
        153,
        132,
        243,
        258,
        259,
        library.piece_to_id("▁"),
    ]
    id_sequences = [
        rng.choices(edge_case_ids + rng.sample(range(32_000), 6), k=k % 7)
        for k in range(500)
    ]
    encoded_df = spark.createDataFrame(
        [*enumerate(id_sequences), (-1, None)], "doc_id long, ids array<int>"
    )

    decoded_df = tokenization.decode_documents(encoded_df, encoder.vocabulary)

    assert [row.text for row in sorted(decoded_df.collect())] == [
        "",
        *map(library.decode, id_sequences),
    ]


def test_handles_extra_columns_and_empty_corpus(
    spark, encoder, library, empty_corpus_dir
):
    encoded_df = tokenization.encode_documents(
        make_documents_df(spark, [(1, "Hi")]), encoder.vocabulary
    )

    assert encoded_df.collect() == [(1, library.encode("Hi"))]
    assert tokenization.token_round_trip(spark, empty_corpus_dir).collect() == []
