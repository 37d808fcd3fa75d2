"""SentencePiece encoding and decoding for BPE models, using a last-token table.

Two properties of byte-pair encoding make a merge queue unnecessary. First, dropping the last token
of an encoding gives the encoding of the remaining prefix. Second, a token sequence is a valid
encoding if and only if every adjacent pair re-encodes to the same two tokens. Each prefix therefore
has a unique last token: the Aho-Corasick match ending there that is compatible with the preceding
token. The ids are then recovered by backtracking through the table.

Encoding and decoding each take one pass with no shuffle. Only the vocabulary is sent to the tasks.
"""

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)
from sentencepiece import SentencePieceProcessor

from skirmish.llm.corpus import sizes_to_offsets, split_batches

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece represents a space with this marker. This module maps both to a plain space.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
MAX_CACHED_SEGMENTS = 200_000
MAX_CACHED_PAIRS = 200_000
# A model is accepted only if SentencePiece and this encoder produce the same ids for this text.
PROBE_TEXT = (
    "  Unbelievably,\tthe ﬁrst  Ångström\nestimates (½ of 1024) were reinterpreted. "
)


class Vocabulary(NamedTuple):
    """Model data needed for encoding and decoding. ``surfaces`` maps each id to its bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]


class Encoder:
    """Encodes batches of texts using bounded LRU caches of segments and piece pairs."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        # Byte pairs that can be adjacent within a piece or a UTF-8 character.
        self.is_joinable = np.zeros((256, 256), dtype=bool)
        self.is_joinable[:, 0x80:0xC0] = True
        byte_pairs = set()
        for piece in vocabulary.ids:
            if len(piece) > 1:
                self.automaton.add_word(piece, piece)
                byte_pairs.update(pairwise(piece.encode()))
        self.automaton.make_automaton()
        self.is_joinable[tuple(zip(*byte_pairs))] = True
        self.merge_history = lru_cache(MAX_CACHED_PAIRS)(self._merge_history)
        self.is_compatible = lru_cache(MAX_CACHED_PAIRS)(self._is_compatible)
        self.segment_ids = lru_cache(MAX_CACHED_SEGMENTS)(self._segment_ids)

    def _merge_history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each merge step of a piece."""
        symbols, history = list(piece), []
        while True:
            scores = [
                self.vocabulary.scores.get(a + b, -math.inf)
                for a, b in pairwise(symbols)
            ]
            best_score = max(scores, default=-math.inf)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return history
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _is_compatible(self, left: str, right: str) -> bool:
        """Check that ``left + right`` encodes to those pieces. ``left`` is empty at the start."""
        right_steps = self.merge_history(right)
        is_reachable = right_steps[-1][0] == right
        if not (left and is_reachable):
            return is_reachable
        left_steps = self.merge_history(left)
        left_step = right_step = 0
        # Replay both merge histories. The highest score merges first, and ties go to the leftmost.
        while True:
            _, left_symbol, left_score = left_steps[left_step]
            right_symbol, _, right_score = right_steps[right_step]
            boundary_score = self.vocabulary.scores.get(
                left_symbol + right_symbol, -math.inf
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

    def _segment_ids(self, segment: str) -> tuple[int, ...]:
        # Entry n is the last token of the length-n prefix, or one character if no piece matches.
        last_tokens, resolved_end = ["", *segment], None
        for end, piece in self.automaton.iter(segment):
            if end != resolved_end and self.is_compatible(
                last_tokens[end + 1 - len(piece)], piece
            ):
                last_tokens[end + 1], resolved_end = piece, end

        piece_to_id = self.vocabulary.ids
        reversed_ids = []
        length = len(segment)
        while length:
            token = last_tokens[length]
            if token in piece_to_id:
                reversed_ids.append(piece_to_id[token])
            else:
                reversed_ids.extend(
                    self.vocabulary.byte_ids[byte] for byte in token.encode()[::-1]
                )
            length -= len(token)
        return tuple(reversed_ids[::-1])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text.

        Texts are split at boundaries no piece can span, and each distinct segment is encoded once.
        """
        text_bytes = [
            f" {text.replace(SPACE_MARKER, ' ')}".encode() if text else b""
            for text in texts.to_pylist()
        ]
        data = np.frombuffer(b"".join(text_bytes), dtype=np.uint8)
        text_offsets = sizes_to_offsets([len(raw) for raw in text_bytes])
        is_boundary = np.ones(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = ~self.is_joinable[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary).astype(np.int32)

        segments = pa.StringArray.from_buffers(
            len(segment_offsets) - 1, pa.py_buffer(segment_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        encodings = map(
            self.segment_ids, segments.dictionary.to_numpy(zero_copy_only=False)
        )
        ids = pa.array(encodings, pa.list_(pa.int32())).take(segments.indices)
        id_offsets = ids.offsets.take(np.searchsorted(segment_offsets, text_offsets))
        return pa.ListArray.from_arrays(id_offsets, ids.values)


def read_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Read a model file on the driver, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    It must be a BPE model with byte fallback that adds a leading space and does not normalise.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=model_path)
    vocabulary = Vocabulary({}, {}, [], [])
    for piece_id in range(model.vocab_size()):
        piece = model.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
        if model.is_byte(piece_id):
            vocabulary.surfaces.append(bytes([len(vocabulary.byte_ids)]))
            vocabulary.byte_ids.append(piece_id)
        elif model.is_control(piece_id) or model.is_unknown(piece_id):
            vocabulary.surfaces.append(model.decode([piece_id]).encode())
        else:
            vocabulary.surfaces.append(piece.encode())
            vocabulary.ids[piece], vocabulary.scores[piece] = piece_id, model.get_score(
                piece_id
            )

    if len(vocabulary.byte_ids) != 256:
        raise ValueError(f"{model_path} has no byte fallback")
    if Encoder(vocabulary).encode(pa.array([PROBE_TEXT])).to_pylist() != model.encode(
        [PROBE_TEXT]
    ):
        raise ValueError(f"{model_path} is not a BPE model that takes text as it is")
    return vocabulary


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each input row, without BOS or EOS tokens.

    Null and empty texts yield empty lists, and long texts are not truncated. Null document ids and
    duplicate rows are preserved. Other columns are ignored, and empty input returns no rows.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
            )
        # Clear the caches, since the worker process outlives the task.
        encoder.segment_ids.cache_clear()
        encoder.is_compatible.cache_clear()

    texts_df = docs.select("doc_id", "text")
    schema = StructType(
        [texts_df.schema["doc_id"], StructField("ids", ArrayType(IntegerType()))]
    )
    return texts_df.mapInArrow(encode_partition, schema)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text`` for each input row.

    Null and empty lists decode to an empty string, and control ids produce no output. Each invalid
    UTF-8 byte is replaced with U+FFFD. An out-of-vocabulary id raises an error.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surfaces = pa.array(vocabulary.surfaces, pa.binary())
        word_start_ids = {
            piece_id for piece, piece_id in vocabulary.ids.items() if piece[0] == " "
        }
        for batch in split_batches(batches):
            ids = batch["ids"].flatten().to_numpy()
            offsets = sizes_to_offsets(
                batch["ids"].value_lengths().fill_null(0).to_numpy()
            )
            text_bytes = pc.binary_join(
                pa.ListArray.from_arrays(offsets, surfaces.take(ids)), b""
            )
            texts = []
            for raw, (start, end) in zip(text_bytes.to_pylist(), pairwise(offsets)):
                first_id = next(
                    (k for k in ids[start:end] if vocabulary.surfaces[k]), None
                )
                text = (raw[1:] if first_id in word_start_ids else raw).decode(
                    errors="surrogateescape"
                )
                texts.append(re.sub("[\udc80-\udcff]", "�", text))
            yield batch.append_column("text", pa.array(texts, pa.string()))

    ids_df = encoded_df.select("doc_id", "ids")
    return ids_df.mapInArrow(
        decode_partition,
        StructType([*ids_df.schema, StructField("text", StringType())]),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the ids and text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    vocabulary = read_vocabulary(model_path)
    return decode_documents(encode_documents(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
