"""Token alignment between two tokenizers for cross-vocabulary distillation.

Tokenizer A is a byte-level BPE and B a SentencePiece BPE. Their shared token end offsets split a
text into *groups*, and the two tokens that end at a shared byte offset form a *link*. Link counts
over a corpus give the best-matching A token for each B token.

Within a task, all processing stays in Arrow. Id lists are flattened along with their parent
indices, a per-document cumulative sum gives the token end offsets, and a hash join on document and
end offset finds the links. Tasks pre-aggregate links with ``Table.group_by`` and Spark sums the
partial counts, so a frequent pair costs one row per task. No text or tokens are shuffled.

When two tokens end at the same offset, one is a suffix of the other. A token has at most one suffix
per byte, so the vocabularies bound the number of distinct pairs, and their counts can be broadcast.
"""

import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skirmish.llm.corpus import sizes_to_offsets, split_batches
from skirmish.sources.storage import new_run_dir

DEFAULT_BYTE_BPE = "byte_bpe_50k.json"
DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Within a token, a space can only follow a byte that may end whitespace or the space marker.
WHITESPACE_END_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
} | {
    character.encode()[-1]
    for character in (SPACE_MARKER, "\N{MONGOLIAN VOWEL SEPARATOR}")
}
REMEMBERED_BYTES = 12 << 20
TEXT_BYTES_PER_BATCH = 512 << 10
LINK_BYTES_PER_BATCH = 8 << 20
WORDS_PER_CALL, WORDS_PER_CHUNK = 8192, 64
# A link is packed into one integer, with B's id in the low ID_BITS bits and A's id above them.
ID_BITS = 32
# Delimiters after an id in serialised groups: within a side, after A, after B, and at the end.
SEPARATORS = [",", "|", ";", ""]


class TokenizerPair(NamedTuple):
    """The contents of both tokenizer files and the id-to-bytes lookup tables for A and B."""

    byte_bpe: str
    piece_model: bytes
    a_bytes: pa.Array
    b_bytes: pa.Array


def read_tokenizers(
    byte_bpe_path: str | None = None, model_path: str | None = None
) -> TokenizerPair:
    """Load both tokenizer files, by default from ``$TOKENIZER_DIR``.

    Raises ``ValueError`` if A normalises its input or if any token spans a word boundary.
    """
    bpe_path = Path(
        byte_bpe_path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_BYTE_BPE}"
    )
    model = Path(
        model_path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_PIECE_MODEL}"
    ).read_bytes()
    bpe_json = bpe_path.read_text(encoding="utf-8")

    # Byte-level BPE maps visible bytes to themselves and the rest to code points starting at 256.
    escaped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(escaped_bytes, start=256))
    config = json.loads(bpe_json)
    if config.get("normalizer"):
        raise ValueError(
            f"{bpe_path} normalises its input, so its tokens have no byte offsets"
        )
    vocab = config["model"]["vocab"]
    a_bytes = [b""] * (max(vocab.values()) + 1)
    for entry, token_id in vocab.items():
        a_bytes[token_id] = entry.translate(byte_decoder).encode("latin-1")

    sp = SentencePieceProcessor(model_proto=model)
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if sp.is_byte(k)
            else piece.replace(SPACE_MARKER, " ").encode()
        )
        for k, piece in enumerate(sp.id_to_piece(list(range(len(sp)))))
    ]
    for token in a_bytes + b_bytes:
        if any(
            byte == 32 and prev not in WHITESPACE_END_BYTES
            for prev, byte in zip(token, token[1:])
        ):
            raise ValueError(f"The token {token!r} runs from one word into the next")
    return TokenizerPair(bpe_json, model, pa.array(a_bytes), pa.array(b_bytes))


def _pretokenize(texts: pa.Array) -> pa.ListArray:
    """Prepend a space and split before spaces that no token spans. Empty texts yield no words."""
    raw = texts.fill_null("").cast(pa.binary())
    is_empty = pc.equal(pc.binary_length(raw), 0)
    prefixed = pc.if_else(is_empty, b"", pc.binary_join_element_wise(b" ", raw, b""))
    text_offsets = sizes_to_offsets(pc.binary_length(prefixed).to_numpy())
    data = np.frombuffer(prefixed.buffers()[2] or b"", np.uint8)[: text_offsets[-1]]

    spaces = np.flatnonzero(data == 32)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[spaces[~np.isin(data[spaces - 1], list(WHITESPACE_END_BYTES))]] = True
    # Keep a trailing space with the preceding word, since B would emit no token for it alone.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), words)


def _token_ends(
    id_lists: pa.Array, doc_indices: pa.Array, token_bytes: pa.Array, count: int
) -> pa.Table:
    """Return ``doc``, ``id`` and in-text ``end`` offset for each token in ``count`` documents."""
    ids = pc.list_flatten(id_lists)
    docs = doc_indices.take(pc.list_parent_indices(id_lists))
    ends = pc.cumulative_sum(pc.binary_length(token_bytes).take(ids))
    first_token_indices = np.searchsorted(docs.to_numpy(), np.arange(count))
    doc_starts = pa.concat_arrays([pa.array([0], ends.type), ends]).take(
        first_token_indices
    )
    return pa.table(
        {"doc": docs, "id": ids, "end": pc.subtract(ends, doc_starts.take(docs))}
    )


class _Aligner:
    """Aligns batches of texts using a bounded cache of word encodings."""

    def __init__(self, tokenizers: TokenizerPair):
        self.pair = tokenizers
        self.byte_bpe = Tokenizer.from_str(tokenizers.byte_bpe)
        self.byte_bpe.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_proto=tokenizers.piece_model)
        self.a_sizes = pc.binary_length(tokenizers.a_bytes).to_numpy()
        self.known = self.encode_words([])
        self.places = {}
        vocab_size = max(len(tokenizers.a_bytes), len(tokenizers.b_bytes))
        self.notation = pa.array(
            [f"{k}{sep}" for k in range(vocab_size) for sep in SEPARATORS]
        )

    def encode_a(self, words: list[str]) -> pa.ListArray:
        """Encode words with A in chunks for speed, joining only at boundaries no token spans."""
        word_bytes = [word.encode() for word in words]
        forced_splits = {
            k + 1
            for k, word in enumerate(word_bytes)
            if word[-1] in WHITESPACE_END_BYTES
        }
        chunk_offsets = sorted(
            {*range(0, len(words), WORDS_PER_CHUNK), *forced_splits, len(words)}
        )
        chunks = ["".join(words[start:end]) for start, end in pairwise(chunk_offsets)]
        encodings = self.byte_bpe.encode_batch_fast(chunks, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        word_ends = sizes_to_offsets(list(map(len, word_bytes)))
        return pa.ListArray.from_arrays(
            sizes_to_offsets(self.a_sizes[ids]).searchsorted(word_ends), ids
        )

    def encode_words(self, words: list[bytes]) -> pa.RecordBatch:
        """Return each word's A and B token ids, and whether both round-trip to its bytes."""
        texts = [word.decode(errors="replace") for word in words]
        word_bytes = pa.array(words, pa.binary())
        a = self.encode_a(texts)
        b = pa.array(
            self.pieces.encode([text[1:] for text in texts], num_threads=1), a.type
        )
        a_decoded, b_decoded = (
            pc.binary_join(
                pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values)), b""
            )
            for ids, token_bytes in [(a, self.pair.a_bytes), (b, self.pair.b_bytes)]
        )
        is_lossless = pc.and_(
            pc.equal(a_decoded, word_bytes), pc.equal(b_decoded, word_bytes)
        )
        return pa.record_batch({"a": a, "b": b, "is_faithful": is_lossless})

    def look_up(self, words: pa.Array) -> pa.RecordBatch:
        if self.known.nbytes > REMEMBERED_BYTES:
            self.known, self.places = self.known[:0], {}
        dict_encoded = words.dictionary_encode()
        word_to_row = self.places
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        indices = np.array(
            [word_to_row.setdefault(word, len(word_to_row)) for word in distinct], int
        )
        uncached = distinct[indices >= len(self.known)].tolist()
        batch_starts = range(0, len(uncached), WORDS_PER_CALL)
        new_batches = [
            self.encode_words(uncached[i : i + WORDS_PER_CALL]) for i in batch_starts
        ]
        self.known = pa.concat_batches([self.known, *new_batches])
        return self.known.take(indices[dict_encoded.indices.to_numpy()])

    def align(self, texts: pa.Array) -> dict[str, pa.Array]:
        words = _pretokenize(texts)
        encoded = self.look_up(pc.list_flatten(words))
        doc_indices = pc.list_parent_indices(words)
        is_valid = pc.invert(
            pc.is_in(doc_indices, doc_indices.filter(pc.invert(encoded["is_faithful"])))
        )
        encoded = encoded.filter(is_valid)
        doc_indices = doc_indices.filter(is_valid).cast(pa.int32())
        a = _token_ends(encoded["a"], doc_indices, self.pair.a_bytes, len(texts))
        b = _token_ends(encoded["b"], doc_indices, self.pair.b_bytes, len(texts))

        a_keys, b_keys = (
            side.select(["doc", "end"]).append_column(
                name, [np.arange(len(side), dtype=np.int32)]
            )
            for side, name in [(a, "a_place"), (b, "b_place")]
        )
        links = a_keys.join(
            b_keys, ["doc", "end"], join_type="inner", use_threads=False
        )
        # Both sides are in text order, so sorting their indices independently preserves the pairs.
        a_last, b_last = (
            np.sort(links[name].to_numpy()) for name in ("a_place", "b_place")
        )
        a_ids = a["id"].to_numpy()
        b_ids = b["id"].to_numpy()
        a_offsets, b_offsets = (
            np.searchsorted(side["doc"].to_numpy(), np.arange(len(texts) + 1))
            for side in (a, b)
        )
        packed = a_ids[a_last].astype(np.int64) << ID_BITS | b_ids[b_last]
        return {
            "n_a": np.diff(a_offsets),
            "n_b": np.diff(b_offsets),
            "groups": self.write_groups(
                a_ids, b_ids, a_last, b_last, a_offsets, b_offsets
            ),
            "links": pa.ListArray.from_arrays(
                np.searchsorted(a_last, a_offsets), packed
            ),
        }

    def write_groups(
        self, a_ids, b_ids, a_last, b_last, a_offsets, b_offsets
    ) -> pa.Array:
        """Serialise each text's groups, given their last token indices and the text offsets."""
        a_indices = a_ids * len(SEPARATORS)
        b_indices = b_ids * len(SEPARATORS)
        a_indices[a_last] += SEPARATORS.index("|")
        b_indices[b_last] += SEPARATORS.index(";")
        b_indices[b_offsets[b_offsets > 0] - 1] += SEPARATORS.index(
            ""
        ) - SEPARATORS.index(";")

        group_sizes = np.column_stack(
            [np.diff(last, prepend=-1) for last in (a_last, b_last)]
        )
        is_a = np.repeat(np.tile([True, False], len(group_sizes)), group_sizes.ravel())
        indices = np.empty(len(is_a), dtype=np.int32)
        indices[is_a], indices[~is_a] = a_indices, b_indices
        fragments = pa.ListArray.from_arrays(
            a_offsets + b_offsets, self.notation.take(indices)
        )
        return pc.binary_join(fragments, "")


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return ``doc_id``, the token counts ``n_a`` and ``n_b``, and the alignment for each row.

    A encodes the text with a space prepended, while B adds that space itself. Special token strings
    are treated as plain text. ``groups`` holds each group's ids in the format '1,2|7;3|8,9', which
    ``parse_groups`` converts to arrays. ``links`` packs each group's last A and B ids into a long.

    Texts are not truncated. A text that is null, empty, or fails to round-trip through either
    tokenizer has no tokens, groups or links. Null ids and duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threads, since Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = None
        for batch in split_batches(batches, TEXT_BYTES_PER_BATCH):
            aligner = aligner or _Aligner(tokenizers_bc.value)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **aligner.align(batch["text"])}
            )
        # Release memory, since later stages reuse this worker.
        del aligner
        pa.default_memory_pool().release_unused()

    id_field = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    return docs.select("doc_id", "text").mapInArrow(
        align_partition,
        f"{id_field}, n_a long, n_b long, groups string, links array<long>",
    )


def parse_groups(groups: Column) -> Column:
    """Parse ``groups`` from ``align_tokens`` into an array of structs of id arrays ``a``, ``b``."""

    def parse_group(group: Column) -> Column:
        a, b = (
            F.split(F.split(group, r"\|")[side], ",").cast("array<int>")
            for side in (0, 1)
        )
        return F.struct(a.alias("a"), b.alias("b"))

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count links per token pair, returning ``a_id``, ``b_id``, ``count`` and ``is_best``.

    ``is_best`` flags the most frequent pair for each B id, including ties.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = pa.table(
            {"link": np.zeros(0, np.int64), "count": np.zeros(0, np.int64)}
        )
        for batch in split_batches(batches, LINK_BYTES_PER_BATCH):
            links = pa.table({"link": pc.list_flatten(batch["links"])})
            counts = links.group_by("link", use_threads=False).aggregate(
                [([], "count_all")]
            )
            combined = pa.concat_tables(
                [totals, counts.rename_columns({"count_all": "count"})]
            )
            summed = combined.group_by("link", use_threads=False).aggregate(
                [("count", "sum")]
            )
            totals = summed.rename_columns({"count_sum": "count"})
        yield from totals.to_batches()

    link, count = F.col("link"), F.col("count")
    return (
        aligned_df.select("links")
        .mapInArrow(count_partition, "link long, count long")
        .groupBy(
            F.shiftright(link, ID_BITS).alias("a_id"),
            link.bitwiseAND((1 << ID_BITS) - 1).alias("b_id"),
        )
        .agg(F.sum(count).alias("count"))
        .withColumn("is_best", count == F.max(count).over(Window.partitionBy("b_id")))
    )


def score_links(aligned_df: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``links`` with ``n_links``, ``n_best`` and ``count_sum``.

    ``counts`` is the output of ``count_links``. ``count_sum`` sums the counts of a row's links, and
    ``n_best`` is the number flagged ``is_best``. Pairs missing from ``counts`` contribute 0. All
    other columns pass through unchanged.
    """
    link = F.shiftleft("a_id", ID_BITS) + F.col("b_id")
    counts_table = (
        counts.select(link.alias("link"), "count", "is_best").toArrow().combine_chunks()
    )
    counts_bc = aligned_df.sparkSession.sparkContext.broadcast(counts_table)

    @F.arrow_udf("n_links long, n_best long, count_sum long")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for links in split_batches(batches, LINK_BYTES_PER_BATCH):
            indices = pc.index_in(
                pc.list_flatten(links), counts_bc.value["link"].combine_chunks()
            )
            offsets = sizes_to_offsets(pc.list_value_length(links).to_numpy())
            sums = [
                np.diff(
                    sizes_to_offsets(values.take(indices).fill_null(0).to_numpy())[
                        offsets
                    ]
                )
                for values in (
                    counts_bc.value["is_best"].cast(pa.int8()),
                    counts_bc.value["count"],
                )
            ]
            field_names = ["n_links", "n_best", "count_sum"]
            yield pa.StructArray.from_arrays([np.diff(offsets), *sums], field_names)

    other_cols = [
        c
        for c in aligned_df.columns
        if c not in ("links", *score_batches.returnType.names)
    ]
    return aligned_df.withColumn("links", score_batches("links")).select(
        *other_cols, "links.*"
    )


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token alignment and the corpus-wide frequency of its links."""
    aligned_df = align_tokens(
        spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizers()
    )
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    # Materialise the links: counting and scoring both need them, and reading beats recomputing.
    path = new_run_dir(spark, "token_links")
    hashed_df = aligned_df.select(
        "doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links"
    )
    hashed_df.write.option("parquet.block.size", 16 << 20).parquet(
        path, compression="zstd"
    )
    links_df = spark.read.parquet(path)
    return score_links(links_df, count_links(links_df)).select(
        "doc_id",
        "n_a",
        "n_b",
        F.col("n_links").alias("n_groups"),
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
