"""Tests for token alignment. Some inputs intentionally consist of random characters."""

import json
import os
import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skirmish.llm import token_alignment
from tests.llm.corpora import make_documents_df, to_multiset
from tests.tables import read_table


@pytest.fixture(scope="module")
def pair():
    return token_alignment.read_tokenizers()


@pytest.fixture(scope="module")
def plain_groups(pair):
    """Return a reference aligner that groups tokens from both libraries' full-text encodings."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    byte_bpe = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    byte_bpe.encode_special_tokens = True
    piece_bpe = SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )
    byte_tables = pair.a_bytes.to_pylist(), pair.b_bytes.to_pylist()

    def align_text(text):
        if not text:
            return []
        encodings = byte_bpe.encode(
            " " + text, add_special_tokens=False
        ).ids, piece_bpe.encode(text)
        token_bytes = [
            [table[k] for k in ids] for table, ids in zip(byte_tables, encodings)
        ]
        if any(b"".join(tokens) != (" " + text).encode() for tokens in token_bytes):
            return []
        end_offsets = [list(accumulate(map(len, tokens))) for tokens in token_bytes]
        shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
        grouped_ids = []
        for ids, offsets in zip(encodings, end_offsets):
            stops = [k + 1 for k, end in enumerate(offsets) if end in shared_boundaries]
            grouped_ids.append(
                [ids[start:stop] for start, stop in zip([0, *stops], stops)]
            )
        return list(zip(*grouped_ids))

    return align_text


def notation(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def test_token_bytes(pair):
    assert pair.a_bytes.take([0, 188, 220, 198, 255, 262]).to_pylist() == [
        b"!",
        b"\x00",
        b" ",
        b"\n",
        b"\xad",
        b" the",
    ]
    assert pair.b_bytes.take([3, 13, 258, 272]).to_pylist() == [
        b"\x00",
        b"\n",
        b"\xff",
        b" the",
    ]


def test_report_matches_reference_alignment(
    spark, corpus_dir, plain_groups, spread_out
):
    docs = [
        (row["doc_id"], plain_groups(row["text"]))
        for row in read_table(corpus_dir, "documents")
    ]
    counts = Counter((a[-1], b[-1]) for _, groups in docs for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    expected = [
        (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(groups),
            sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            sum(counts[a[-1], b[-1]] for a, b in groups),
            sha256(notation(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, groups in docs
    ]

    assert to_multiset(
        token_alignment.alignment_report(spark, corpus_dir).collect()
    ) == to_multiset(expected)


def test_per_word_encoding_matches_full_text_encoding(pair, plain_groups, monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED_BYTES", 5000)
    parts = [
        *"   \n\t\r\x85\xa0\u2003\u3000\u180e\x1cé貝🐚.'7",
        "'s",
        "the",
        "<|endoftext|>",
        "<s>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4000)]
    texts[::50] = [text + "\N{LOWER ONE EIGHTH BLOCK} a" for text in texts[::50]]
    batches = [texts[start : start + 200] for start in range(0, 4000, 200)] + [
        [None, ""],
        ["▁"],
    ]
    aligner = token_alignment._Aligner(pair)

    for batch in batches:
        actual = aligner.align(pa.array(batch, pa.string()))["groups"].to_pylist()
        assert actual == [notation(plain_groups(text)) for text in batch]


def test_parses_groups_and_counts_vocabulary_mappings(spark, pair, plain_groups):
    rows = [(1, "the 12 the"), (2, None)]
    aligned_df = token_alignment.align_tokens(make_documents_df(spark, rows), pair)

    parsed_rows = aligned_df.select(
        "doc_id", token_alignment.parse_groups(F.col("groups"))
    ).collect()
    counts = token_alignment.count_links(aligned_df).collect()

    assert [list(map(tuple, row[1])) for row in sorted(parsed_rows)] == [
        plain_groups(rows[0][1]),
        [],
    ]
    assert sorted(counts) == [(262, 272, 2, True), (1105, 28750, 1, True)]


def test_rejects_vocabulary_with_multi_word_tokens(tmp_path):
    (tmp_path / "spanning.json").write_text(
        json.dumps({"model": {"vocab": {"ofĠthe": 0}}})
    )
    with pytest.raises(ValueError, match="of the"):
        token_alignment.read_tokenizers(f"{tmp_path}/spanning.json")


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert token_alignment.alignment_report(spark, empty_corpus_dir).collect() == []
