"""Main-text extraction from web pages with a recurrent block labeller.

Each page is parsed into a sequence of text leaves. A bidirectional LSTM labels each leaf as article
or boilerplate from its tag path and hashed words, using the rest of the page as context
(Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model", 2020).

Crawls are unlabelled, so the network is trained on synthetic layouts with known articles, filled
with text from a bounded sample of pages, plus any labelled pages that the user supplies.
Extraction runs in a single pass without a shuffle.
"""

import math
import random
from collections.abc import Iterator
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skirmish.llm.corpus import (
    sizes_to_offsets,
    concat_ranges,
    split_batches,
    split_words,
    string_hashes,
)
from skirmish.llm.html_layouts import BOILERPLATE_WORDS, LayoutGenerator
from skirmish.llm.html_pages import MEASURE_COUNT, PATH_WIDTHS, PageOutline, Page

# ``BOILERPLATE_WORDS`` share the first bucket; all other words are hashed into the remaining ones.
WORD_BUCKETS = 32
FEATURE_COUNT = sum(PATH_WIDTHS) + WORD_BUCKETS + MEASURE_COUNT
STATE_SIZE = 24
# A leading dimension of 2 indexes the forward and backward directions.
WEIGHT_SHAPES = {
    "embed": (FEATURE_COUNT, STATE_SIZE),
    "embed_bias": (STATE_SIZE,),
    "input": (2, STATE_SIZE, 4 * STATE_SIZE),
    "recurrent": (2, STATE_SIZE, 4 * STATE_SIZE),
    "gate_bias": (2, 1, 4 * STATE_SIZE),
    "output": (2, STATE_SIZE),
    "direct": (STATE_SIZE,),
    "bias": (1,),
}
EXAMPLES_PER_STEP = 64
LEARNING_RATE = 0.015
WEIGHT_DECAY = 0.1
LEAVES_PER_CHUNK = 4096
# The maximum number of consecutive leaves in a training example from a labelled page.
EXAMPLE_LEAVES = 128
LAYOUT_TASKS = 8
# Fallback text for synthetic layouts when the sample provides no words.
FILLER_TEXT = "the quick brown fox jumps over the lazy dog and runs back into a wood near our town"

Weights = dict[str, np.ndarray]


def leaf_features(pages: list[Page]) -> Iterator[np.ndarray]:
    """Yield chunks with one uint8 row per leaf: path bits, hashed word frequencies and statistics."""
    structural_features = chain.from_iterable(
        PageOutline(page).describe() for page in pages
    )
    texts = chain.from_iterable(page.texts for page in pages)
    while chunk := list(islice(structural_features, LEAVES_PER_CHUNK)):
        paths, stats = (np.array(part) for part in zip(*chunk))
        path_bits = [
            paths[:, k, None] >> np.arange(width) & 1
            for k, width in enumerate(PATH_WIDTHS)
        ]

        words = split_words(
            pc.utf8_lower(pa.array(islice(texts, len(chunk)), pa.string()))
        )
        trimmed_vocab = pc.utf8_trim(words.vocabulary, ".,:;!|")
        is_boilerplate = np.asarray(
            pc.is_in(trimmed_vocab, pa.array(BOILERPLATE_WORDS))
        )
        hash_buckets = 1 + (string_hashes(trimmed_vocab) % (WORD_BUCKETS - 1)).astype(
            np.int64
        )
        flat_indices = (
            words.rows() * WORD_BUCKETS
            + np.where(is_boilerplate, 0, hash_buckets)[words.ids]
        )
        counts = np.bincount(flat_indices, minlength=len(chunk) * WORD_BUCKETS).reshape(
            len(chunk), -1
        )
        # Cap frequencies so that a repeated word weighs no more than it would in a one-word leaf.
        frequencies = np.minimum(counts / (words.sizes()[:, None] + 4), 1 / 5)
        frequencies[:, 0] = np.minimum(12 * frequencies[:, 0], 1)
        yield (
            np.hstack([*path_bits, frequencies, stats], dtype=np.float32) * 255
        ).astype(np.uint8)


def _embed(weights: Weights, features: np.ndarray) -> np.ndarray:
    return np.tanh(
        features * np.float32(1 / 255) @ weights["embed"] + weights["embed_bias"]
    )


def predict_leaf_logits(
    weights: Weights, chunks: Iterator[np.ndarray], lengths: np.ndarray
) -> np.ndarray:
    """Compute the same per-leaf logits as ``run_network`` for pages with ``lengths`` leaves each.

    Only the embeddings and the current LSTM states are kept, so memory use is about 100 bytes per
    leaf regardless of page length.
    """
    embeddings = np.empty((lengths.sum(), STATE_SIZE), weights["embed"].dtype)
    offset = 0
    for features in chunks:
        embeddings[offset : offset + len(features)] = _embed(weights, features)
        offset += len(features)
    logits = embeddings @ weights["direct"] + weights["bias"]

    page_offsets = sizes_to_offsets(lengths)
    longest_first = np.argsort(-lengths, kind="stable")
    leaf_indices = np.stack(
        [page_offsets[longest_first], page_offsets[longest_first + 1] - 1]
    )
    state = cell = np.zeros((2, len(lengths), STATE_SIZE), dtype=embeddings.dtype)
    strides = np.array([[1], [-1]])
    output_weights = weights["output"][..., None]
    for batch_size in np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max())
    ):
        leaf_indices = leaf_indices[:, :batch_size]
        state = state[:, :batch_size]
        cell = cell[:, :batch_size]
        preactivations = (
            embeddings[leaf_indices] @ weights["input"] + state @ weights["recurrent"]
        )
        preactivations = (preactivations + weights["gate_bias"]).reshape(
            2, batch_size, 4, STATE_SIZE
        )
        gates = (1 + np.tanh(preactivations[:, :, :3] / 2)) / 2
        cell = gates[:, :, 1] * cell + gates[:, :, 0] * np.tanh(preactivations[:, :, 3])
        state = gates[:, :, 2] * np.tanh(cell)
        np.add.at(logits, leaf_indices, (state @ output_weights)[..., 0])
        leaf_indices = leaf_indices + strides
    return logits


def run_network(weights: Weights, features: np.ndarray, lengths: np.ndarray):
    """Run the forward pass and return the per-leaf logits and a function for the backward pass.

    ``features`` concatenates pages with ``lengths`` leaves each. Sequences are packed to avoid
    padding: step t processes the t-th leaf, in each direction, of every page that is long enough.
    """
    page_offsets = sizes_to_offsets(lengths)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
    steps = [
        slice(start, end)
        for start, end in pairwise(sizes_to_offsets(batch_sizes).tolist())
    ]
    page_indices = longest_first[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
    timesteps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    leaf_indices = np.stack(
        [
            page_offsets[page_indices] + timesteps,
            page_offsets[page_indices + 1] - 1 - timesteps,
        ]
    )

    inputs = features * np.float32(1 / 255)
    embeddings = _embed(weights, features)
    # Per direction and leaf: the input, forget and output gates, and the candidate cell state.
    gates = embeddings[leaf_indices] @ weights["input"] + weights["gate_bias"]
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    states, cells, prev_states, prev_cells = np.zeros(
        (4, *input_gate.shape), dtype=gates.dtype
    )
    state = cell = np.zeros((2, len(lengths), STATE_SIZE), dtype=gates.dtype)
    for step, batch_size in zip(steps, batch_sizes):
        prev_states[:, step], prev_cells[:, step] = (
            state[:, :batch_size],
            cell[:, :batch_size],
        )
        preactivations = gates[:, step] + state[:, :batch_size] @ weights["recurrent"]
        gates[:, step, :-STATE_SIZE] = (
            1 + np.tanh(preactivations[..., :-STATE_SIZE] / 2)
        ) / 2
        candidate[:, step] = np.tanh(preactivations[..., -STATE_SIZE:])
        cell = (
            forget_gate[:, step] * cell[:, :batch_size]
            + input_gate[:, step] * candidate[:, step]
        )
        state = output_gate[:, step] * np.tanh(cell)
        states[:, step], cells[:, step] = state, cell

    logits = embeddings @ weights["direct"] + weights["bias"]
    for direction in range(2):
        logits[leaf_indices[direction]] += (
            states[direction] @ weights["output"][direction]
        )

    def backward(logit_grads: np.ndarray) -> Weights:
        """Compute weight gradients from logit gradients using backpropagation through time."""
        tanh_cells = np.tanh(cells)
        dstate_dcell = output_gate * (1 - tanh_cells**2)
        output_state_grads = (
            logit_grads[leaf_indices][..., None] * weights["output"][:, None]
        )
        gate_grads = np.concatenate(
            [
                candidate * input_gate * (1 - input_gate),
                prev_cells * forget_gate * (1 - forget_gate),
                tanh_cells * output_gate * (1 - output_gate),
                input_gate * (1 - candidate**2),
            ],
            axis=2,
        )
        next_state_grad, next_cell_grad = np.zeros(
            (2, 2, len(lengths), STATE_SIZE), dtype=gates.dtype
        )
        for step, batch_size in zip(steps[::-1], batch_sizes[::-1]):
            state_grad = output_state_grads[:, step] + next_state_grad[:, :batch_size]
            cell_grad = (
                state_grad * dstate_dcell[:, step] + next_cell_grad[:, :batch_size]
            )
            gate_grads[:, step] *= np.concatenate(
                [cell_grad, cell_grad, state_grad, cell_grad], axis=2
            )
            next_state_grad[:, :batch_size] = (
                gate_grads[:, step] @ weights["recurrent"].mT
            )
            next_cell_grad[:, :batch_size] = cell_grad * forget_gate[:, step]

        embedding_grads = logit_grads[:, None] * weights["direct"]
        for direction in range(2):
            embedding_grads[leaf_indices[direction]] += (
                gate_grads[direction] @ weights["input"][direction].T
            )
        embedding_grads *= 1 - embeddings**2
        return {
            "embed": inputs.T @ embedding_grads,
            "embed_bias": embedding_grads.sum(axis=0),
            "input": embeddings[leaf_indices].mT @ gate_grads,
            "recurrent": prev_states.mT @ gate_grads,
            "gate_bias": gate_grads.sum(axis=1, keepdims=True),
            "output": (logit_grads[leaf_indices][:, None] @ states)[:, 0],
            "direct": logit_grads @ embeddings,
            "bias": logit_grads.sum(keepdims=True),
        }

    return logits, backward


def fit_network(examples: list[np.ndarray], epochs: int, seed: int) -> Weights:
    """Fit the weights with Adam. Each example has one row per leaf: its features, then its label.

    With no examples, the returned network labels every leaf as article text.
    """
    rng = np.random.default_rng(seed)
    weights = {
        name: rng.normal(0, 0.2 if examples else 0, shape).astype(np.float32)
        for name, shape in WEIGHT_SHAPES.items()
    }
    # Start near zero so that features never seen in training have almost no effect.
    weights["embed"] *= 0.05

    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, start in enumerate(range(0, len(order), EXAMPLES_PER_STEP), start=1):
        batch = [examples[k] for k in order[start : start + EXAMPLES_PER_STEP]]
        rows = np.concatenate(batch)
        lengths = np.array([len(example) for example in batch])
        logits, backward = run_network(weights, rows[:, :-1], lengths)
        logit_grads = ((1 + np.tanh(logits / 2)) / 2 - rows[:, -1]) / len(rows)
        learning_rate = LEARNING_RATE * (1 - start / len(order))
        for name, gradient in backward(logit_grads).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            m_hat = first_moments[name] / (1 - 0.9**step)
            v_hat = second_moments[name] / (1 - 0.99**step)
            weights[name] -= learning_rate * (
                m_hat / (np.sqrt(v_hat) + 1e-6) + WEIGHT_DECAY * weights[name]
            )
    return weights


def _build_examples(
    pages: list[Page], articles: list[set[str]], rng: random.Random
) -> pa.RecordBatch:
    """Sample a window of leaves per page, labelling each by whether its text is in the article."""
    labels = [
        text.strip() in article
        for page, article in zip(pages, articles)
        for text in page.texts
    ]
    features = np.concatenate(
        [np.zeros((0, FEATURE_COUNT), np.uint8), *leaf_features(pages)]
    )
    rows = np.column_stack([features, np.uint8(labels)])
    examples = []
    for start, end in pairwise(
        np.unique(sizes_to_offsets([len(page.texts) for page in pages])).tolist()
    ):
        window_start = rng.randint(start, max(end - EXAMPLE_LEAVES, start))
        examples.append(rows[window_start:end][:EXAMPLE_LEAVES].tobytes())
    return pa.record_batch({"example": pa.array(examples, pa.binary())})


def _sample_pages(pages_df: DataFrame, max_pages: int, seed: int) -> DataFrame:
    """Sample up to ``max_pages`` rows by a seeded hash of page id and URL, added as ``draw``."""
    hashed_df = pages_df.withColumn("draw", F.xxhash64("page_id", "url", F.lit(seed)))
    max_hash = (
        hashed_df.select("draw")
        .orderBy("draw")
        .limit(max_pages)
        .agg(F.max("draw"))
        .first()[0]
    )
    return (
        hashed_df.filter(F.col("draw") <= max_hash)
        .orderBy("draw", "html")
        .limit(max_pages)
    )


def train_block_labeller(
    pages_df: DataFrame,
    labelled_df: DataFrame | None = None,
    max_pages: int = 512,
    layouts: int = 4096,
    epochs: int = 10,
    seed: int = 0,
) -> Weights:
    """Train on about ``layouts`` synthetic pages built from the text of up to ``max_pages`` pages.

    ``labelled_df`` optionally adds pages with their ground-truth main ``text``, in the format that
    ``extract_main_text`` returns; at most ``max_pages`` of them are used. An empty ``pages_df``
    still produces a trained network.
    """
    spark = pages_df.sparkSession

    def generate_synthetic_examples(group: pa.Table) -> pa.Table:
        task_id = group["task"][0].as_py()
        parsed_pages = [
            Page(html) for html in sorted(group["html"].drop_null().to_pylist())
        ]
        generator = LayoutGenerator(
            [FILLER_TEXT, *(text for page in parsed_pages for text in page.texts)],
            seed + task_id,
        )
        htmls, articles = zip(
            *[generator.page() for _ in range(math.ceil(layouts / LAYOUT_TASKS))]
        )
        return pa.table(
            _build_examples([Page(html) for html in htmls], articles, generator.rng)
        )

    def build_labelled_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            article = set((row["text"] or "").split("\n\n"))
            yield _build_examples(
                [Page(row["html"])], [article], random.Random(row["draw"])
            )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serialized = sorted(
            example for batch in batches for example in batch["example"].to_pylist()
        )
        examples = [
            np.frombuffer(data, np.uint8).reshape(-1, FEATURE_COUNT + 1)
            for data in serialized
        ]
        weights = fit_network(examples, epochs, seed)
        yield pa.RecordBatch.from_pylist(
            [
                {"name": k, "shape": v.shape, "values": v.ravel()}
                for k, v in weights.items()
            ]
        )

    sample_df = _sample_pages(
        pages_df.select("page_id", "url", "html"), max_pages, seed
    )
    examples_df = (
        sample_df.select(F.pmod("draw", F.lit(LAYOUT_TASKS)).alias("task"), "html")
        .unionByName(spark.range(LAYOUT_TASKS).toDF("task"), allowMissingColumns=True)
        .repartitionByRange(LAYOUT_TASKS, "task")
        .groupBy("task")
        .applyInArrow(generate_synthetic_examples, "example binary")
    )
    if labelled_df is not None:
        labelled_sample_df = _sample_pages(
            labelled_df.select("page_id", "url", "html", "text"), max_pages, seed
        )
        examples_df = examples_df.union(
            labelled_sample_df.repartition("draw").mapInArrow(
                build_labelled_examples, "example binary"
            )
        )

    # The training set is bounded, so train in a single task. On the driver, NumPy would spread each
    # of the many tiny matrix products over all cores, which is far slower on a busy machine.
    schema = "name string, shape array<long>, values array<float>"
    weights_df = examples_df.repartition(1).mapInArrow(fit_partition, schema)
    weights = {
        name: np.float32(values).reshape(shape)
        for name, shape, values in weights_df.collect()
    }
    return weights or fit_network([], epochs, seed)


def extract_articles(htmls: list[str | None], weights: Weights) -> list[str]:
    """Return each page's article text, built from the leaves the network labels as article."""
    pages = [Page(html) for html in htmls]
    lengths = np.array([len(page.texts) for page in pages])
    logits = np.split(
        predict_leaf_logits(weights, leaf_features(pages), lengths),
        lengths.cumsum()[:-1],
    )
    return [page.text_of(page_logits >= 0) for page, page_logits in zip(pages, logits)]


def extract_main_text(pages_df: DataFrame, weights: Weights) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for each input row.

    Article blocks are joined in document order, separated by a blank line. Pages are parsed in full,
    however long or malformed. Null pages, empty pages and pages without an article produce an empty
    string. Null ids, null URLs and duplicate rows pass through unchanged, other columns are dropped,
    and an empty input produces no rows.
    """

    @F.arrow_udf(StringType())
    def extract_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(batches):
            yield pa.array(extract_articles(batch.to_pylist(), weights), pa.string())

    extracted_df = pages_df.select(
        "page_id", "url", extract_text_udf("html").alias("text")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a block labeller on text from a sample of the pages and extract each page's main text."""
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(pages_df, train_block_labeller(pages_df))
