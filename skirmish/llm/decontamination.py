"""Benchmark decontamination that also detects items with substituted numbers, names or units.

Documents and benchmark items are tokenized into three representations: case-folded verbatim text,
a template with typed placeholders for numbers and units, and a template that also masks names.
Template windows are extended until they contain enough literal tokens, so a question that is mostly
placeholders is still detected, while a purely numeric table only matches verbatim.

Windows are joined by hash. A span that matches only as a template counts if its substitutions are
one-to-one: each name and unit in the item must map to a single value, and distinct ones to distinct
values. Numbers are unconstrained, since two equal numbers are often a coincidence.

Boilerplate phrases occur in thousands of items and many documents, so joining on them would explode
the row count. Documents are therefore joined to *targets*. A target is the set of windows that a
group of items shares at one frequency tier, down to a single item. Candidate (document, target)
pairs come only from the target's rarest windows; its more frequent ones are then joined per pair.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.corpus import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    split_batches,
    split_words,
    string_hashes,
)
from skirmish.sources.storage import ensure_checkpoint_dir

log = logging.getLogger(__name__)

# Scripts without spaces between words: Thai and Lao, Myanmar, Khmer, kana, and Han.
UNSPACED_SCRIPT_CHARS = (
    r"\u0e01-\u0e4e\u0e81-\u0ece\u1000-\u103f\u1780-\u17d3\u3007\u3041-\u30fa\u30fc"
    r"\u3400-\u9fff\U00020000-\U0003ffff"
)
# Matches a number, one unspaced-script character, a run of other letters or a unit symbol.
TOKEN_PATTERN = rf"\d+(?:[.,]\d+)*|[{UNSPACED_SCRIPT_CHARS}]|[^\W\d_{UNSPACED_SCRIPT_CHARS}]+|[$€£¥%°]"
LITERAL, NUMBER, NAME, UNIT = range(4)
# Shorter items, such as 'the end', often occur by chance, so they only match an entire document.
MIN_ITEM_TOKENS = 4
# Fixed size of the bitmap filter that prunes almost all document windows before the join.
FILTER_BITS = 1 << 26
# Log base for frequency tiers, which bucket windows by the number of items that contain them.
TIER_FACTOR = 8
INVERSE_HASH_MULTIPLIER = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))

WINDOW_FIELDS = (
    "start long, width long, template long, is_verbatim boolean, fillers array<long>"
)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
    〇 零 一 二 两 三 四 五 六 七 八 九 十 百 千 万
""".split()
# Money, proportion, length, mass, volume, time and speed.
UNIT_WORDS = """
    $ € £ ¥ dollar dollars cent cents euro euros yen % percent ° degree degrees
    mm cm m km meter meters metre metres centimeters centimetres kilometers kilometres
    inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years mph kph
""".split()
# Words that are capitalised at the start of a sentence and should not be treated as names.
SENTENCE_OPENERS = """
    a about after all also an and answer any are as assume at because before both but by calculate
    can choose compute consider could determine did do does during each every explain find first for
    from given had has have he her here his how however i if in is it its last later let many most
    my next no not now of on once or our question she should since so solve some suppose that the
    their then there these they this those to today was we were what when where which while who why
    will with would write yes yesterday you your
""".split()


def _classify_tokens(vocabulary: pa.Array, lowercased: pa.Array) -> np.ndarray:
    """Classify each token as a number, unit, name (any other capitalised word) or literal."""
    is_opener = pc.is_in(lowercased, pa.array(SENTENCE_OPENERS))
    is_numeric = pc.match_substring_regex(vocabulary, r"^\p{Nd}")
    masks_by_kind = {
        NUMBER: pc.or_(is_numeric, pc.is_in(lowercased, pa.array(NUMBER_WORDS))),
        UNIT: pc.is_in(lowercased, pa.array(UNIT_WORDS)),
        NAME: pc.and_not(pc.utf8_is_title(vocabulary), is_opener),
    }
    conditions = [
        mask.to_numpy(zero_copy_only=False) for mask in masks_by_kind.values()
    ]
    return np.select(conditions, list(masks_by_kind), LITERAL).astype(np.uint8)


def _row_key(id_column: str) -> Column:
    """Build a composite key that distinguishes rows with null or duplicate ids by text hash."""
    return F.struct(id_column, F.xxhash64("text").alias("text_hash")).alias("key")


class _TokenizedBatch:
    """A tokenized batch of texts that generates hashed windows for all three representations."""

    def __init__(self, texts: pa.Array):
        self.tokens = tokens = split_words(texts, TOKEN_PATTERN)
        lowercased = pc.utf8_lower(tokens.vocabulary)
        self.kinds = _classify_tokens(tokens.vocabulary, lowercased)[tokens.ids]
        self.values = string_hashes(lowercased)[tokens.ids]
        self.text_ends = np.repeat(tokens.offsets[1:], tokens.sizes())
        # Polynomial rolling hash: these powers let any window be hashed from two prefix sums.
        self.powers, self.inverse_powers = (
            np.full(len(self.values), factor).cumprod()
            for factor in (HASH_MULTIPLIER, INVERSE_HASH_MULTIPLIER)
        )

    def windows(self, widths: Sequence[int]) -> Iterator[tuple]:
        """Yield (width, starts, ends, hashes, placeholder mask) per representation and width.

        A window has at least ``width`` tokens and at least ``width / 2`` literal tokens. Template
        windows identical to those of the previous representation are skipped. Width 0 denotes a
        whole-text window for texts shorter than ``MIN_ITEM_TOKENS``.
        """
        is_name = self.kinds == NAME
        is_quantity = (self.kinds != LITERAL) & ~is_name
        empty_mask = np.zeros_like(is_name)
        masks = [
            (empty_mask, None),
            (is_quantity, is_quantity),
            (is_quantity | is_name, is_name),
        ]
        for is_masked, is_newly_masked in masks:
            terms = np.where(is_masked, self.kinds, self.values) * self.powers
            prefix_sums = np.concatenate([np.zeros(1, np.uint64), terms.cumsum()])
            literals_before = sizes_to_offsets(~is_masked)
            literal_ends = np.append(np.flatnonzero(~is_masked) + 1, len(is_masked) + 1)
            newly_masked_before = (
                None if is_newly_masked is None else sizes_to_offsets(is_newly_masked)
            )
            for width in widths:
                starts = self.tokens.window_starts(width)
                ends = starts + width
                if is_newly_masked is not None:
                    last_literal = literals_before[starts] + math.ceil(width / 2) - 1
                    ends = np.maximum(
                        ends, literal_ends.take(last_literal, mode="clip")
                    )
                    is_valid = ends <= self.text_ends[starts]
                    is_valid &= (
                        newly_masked_before.take(ends, mode="clip")
                        > newly_masked_before[starts]
                    )
                    starts, ends = starts[is_valid], ends[is_valid]
                yield width, starts, ends, self._hashes(
                    prefix_sums, starts, ends
                ), is_masked
            if is_newly_masked is None:
                sizes = self.tokens.sizes()
                starts = self.tokens.offsets[:-1][
                    (sizes > 0) & (sizes < MIN_ITEM_TOKENS)
                ]
                ends = self.text_ends[starts]
                yield 0, starts, ends, self._hashes(
                    prefix_sums, starts, ends
                ), is_masked

    def _hashes(
        self, prefix_sums: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return mix64(
            (prefix_sums[ends] - prefix_sums[starts]) * self.inverse_powers[starts]
        )


def _extract_windows(
    texts: DataFrame, widths: Sequence[int], bitmap_filter: Broadcast | None = None
) -> DataFrame:
    """Extract windows from each (``key``, ``text``) row, optionally pruned by ``bitmap_filter``.

    ``template`` is the hash of a window including its placeholders. ``fillers`` holds the hash of
    each masked name or unit. Without a filter, the texts are treated as benchmark items and only
    produce windows of the maximum width, or a whole-text window if they are shorter.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokenized = _TokenizedBatch(batch["text"])
            offsets = tokenized.tokens.offsets
            sizes = tokenized.tokens.sizes()
            for width, starts, ends, templates, is_masked in tokenized.windows(widths):
                if bitmap_filter is None:
                    text_sizes = sizes[
                        np.searchsorted(offsets, starts, side="right") - 1
                    ]
                    selected = (np.minimum(text_sizes, max(widths)) == width) | (
                        width == 0
                    )
                else:
                    bits = templates & np.uint64(FILTER_BITS - 1)
                    selected = np.flatnonzero(
                        bitmap_filter.value[bits >> 6] >> (bits & 63) & 1
                    )
                starts = starts[selected]
                ends = ends[selected]
                templates = templates[selected]

                row_indices = np.searchsorted(offsets, starts, side="right") - 1
                filler_indices = np.flatnonzero(is_masked & (tokenized.kinds != NUMBER))
                first, last = np.searchsorted(filler_indices, [starts, ends])
                fillers = tokenized.values[
                    filler_indices[concat_ranges(first, last - first)]
                ].view(np.int64)
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(row_indices),
                        "n_tokens": sizes[row_indices],
                        "start": starts - offsets[row_indices],
                        "width": ends - starts,
                        "template": templates.view(np.int64),
                        "is_verbatim": np.full(len(starts), not is_masked.any()),
                        "fillers": pa.ListArray.from_arrays(
                            sizes_to_offsets(last - first), fillers
                        ),
                    }
                )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        extract_batches, f"key {key_type}, n_tokens long, {WINDOW_FIELDS}"
    )


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(_row_key("item_id"), "text").distinct()
    return _extract_windows(items, range(min(MIN_ITEM_TOKENS, window), window + 1))


def _iter_item_targets(windows: list[dict], required_tokens: int) -> Iterator[dict]:
    """Yield an item's targets, most frequent tier first, skipping any below ``required_tokens``.

    Overlapping windows are grouped into a ``run``. Gaps between runs are removed and fillers are
    replaced by indices, so items with the same phrases at different offsets share a target.
    """
    ancestors = []
    for tier in sorted({window["tier"] for window in windows}, reverse=True):
        shared_windows = [window for window in windows if window["tier"] >= tier]
        normalized = []
        filler_ids_by_run = defaultdict(dict)
        run = 0
        end = 0
        gap_tokens = 0
        for window in sorted(
            shared_windows, key=lambda window: (window["start"], window["template"])
        ):
            if window["start"] >= end:
                run = run + 1
                gap_tokens = gap_tokens + window["start"] - end
            end = max(end, window["start"] + window["width"])
            filler_ids = filler_ids_by_run[run]
            fillers = [
                filler_ids.setdefault(filler, len(filler_ids))
                for filler in window["fillers"]
            ]
            overrides = {
                "start": window["start"] - gap_tokens,
                "fillers": fillers,
                "run": run,
            }
            normalized.append(window | overrides)
        if end - gap_tokens >= required_tokens:
            target = xxhash.xxh3_64_intdigest(repr((required_tokens, normalized))) >> 1
            yield {
                "target": target,
                "ancestors": ancestors,
                "tier": tier,
                "windows": normalized,
            }
            ancestors = [*ancestors, target]


def _build_targets(
    item_windows: DataFrame, min_tokens: int, min_share: float
) -> DataFrame:
    """Return one row per target with its ``windows``, ``n_items`` and minimum ``item_id``."""

    def generate_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows = [
                target | {"row": row_index}
                for row_index, item in enumerate(
                    batch.select(["needed", "windows"]).to_pylist()
                )
                for target in _iter_item_targets(item["windows"], item["needed"])
            ]
            if rows:
                targets = pa.RecordBatch.from_pylist(rows, target_schema)
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.drop_columns("windows").take(targets["row"]).columns,
                        *targets.columns[1:],
                    ],
                    [*batch.schema.names[:-1], *target_schema.names[1:]],
                )

    window_type = pa.struct(
        dict.fromkeys(["start", "width", "template"], pa.int64())
        | {"is_verbatim": pa.bool_(), "fillers": pa.list_(pa.int64())}
        | dict.fromkeys(["tier", "run"], pa.int64())
    )
    target_schema = pa.schema(
        {"row": pa.int64(), "target": pa.int64(), "ancestors": pa.list_(pa.int64())}
        | {"tier": pa.int64(), "windows": pa.list_(window_type)}
    )
    tier = F.floor(F.log(float(TIER_FACTOR), F.count_distinct("key") + 0.5))
    tiers = item_windows.groupBy("template").agg(tier.alias("tier"))
    window_struct = F.struct(
        "start", "width", "template", "is_verbatim", "fillers", "tier"
    )
    required_tokens = F.least(
        F.lit(min_tokens), F.ceil(F.col("n_tokens") * min_share - 1e-9)
    )
    id_type = item_windows.schema["key"].dataType["item_id"].dataType.simpleString()
    return (
        item_windows.join(tiers.hint("rebalance"), "template")
        .groupBy("key", "n_tokens")
        .agg(F.collect_list(window_struct).alias("windows"))
        .select("key.item_id", "n_tokens", required_tokens.alias("needed"), "windows")
        .mapInArrow(
            generate_targets,
            f"item_id {id_type}, n_tokens long, needed long, target long, ancestors array<long>, "
            f"tier long, windows array<struct<{WINDOW_FIELDS}, tier long, run long>>",
        )
        .groupBy("target")
        .agg(
            F.count("*").alias("n_items"),
            *[F.min(name).alias(name) for name in ("item_id", "n_tokens", "needed")],
            *[F.first(name).alias(name) for name in ("ancestors", "tier", "windows")],
        )
    )


def _matching_windows(candidates: DataFrame, targets: DataFrame) -> DataFrame:
    """Join ``doc`` and ``item`` windows on template for each candidate (``key``, ``target``) pair.

    Generating pairs from a target's rarest windows loses no leaks: a document that contains none
    of them has the same matches against the parent target.
    """
    item_windows = targets.select(
        "target", "tier", F.explode("windows").alias("item")
    ).select(
        "target",
        "item",
        "item.template",
        (F.col("item.tier") == F.col("tier")).alias("is_rare"),
    )
    doc_windows = candidates.select(
        "key", "template", F.struct("start", "fillers").alias("doc")
    )
    rare_matches = doc_windows.join(item_windows.filter(F.col("is_rare")), "template")
    common_matches = (
        rare_matches.select("key", "target")
        .distinct()
        .hint("rebalance")
        .join(item_windows.filter(~F.col("is_rare")), "target")
        .join(doc_windows, ["key", "template"])
    )
    columns = ["key", "target", "doc", "item"]
    return rare_matches.select(columns).union(common_matches.select(columns))


def _candidate_windows(
    docs: DataFrame, item_windows: DataFrame, window: int
) -> DataFrame:
    """Return the document windows that pass a broadcast bitmap filter of item template hashes."""
    lengths = (
        item_windows.select(F.least(F.lit(window), "n_tokens")).distinct().collect()
    )
    widths = sorted(
        length for (length,) in lengths if length >= min(MIN_ITEM_TOKENS, window)
    )
    bit = F.pmod("template", F.lit(FILTER_BITS)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
    by_word = item_windows.groupBy(F.shiftright(bit, 6).alias("word"))
    bitmap_words = by_word.agg(F.bit_or(mask).alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    bitmap[bitmap_words["word"].to_numpy()] = (
        bitmap_words["bits"].to_numpy().view(np.uint64)
    )
    bitmap_filter = docs.sparkSession.sparkContext.broadcast(bitmap)
    return _extract_windows(
        docs.select(_row_key("doc_id"), "text"), widths, bitmap_filter
    )


def _array_union_agg(arrays: Column) -> Column:
    """Aggregate all arrays in a group into one array of distinct elements."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_share: float = 0.8,
) -> DataFrame:
    """Return one row per document ``key`` and leaked ``target``.

    An item is leaked if matching windows cover at least ``min_tokens`` tokens or a ``min_share``
    fraction of it. Items shorter than ``window`` must match in full. ``n_matched`` counts the
    covered tokens and ``n_verbatim`` those covered by verbatim matches.

    A target is usually a single item. When text shared by many items is enough for a leak, one row
    represents all ``n_items`` of them under their minimum ``item_id``. Items that the document
    matches more fully get additional rows that list the shared target in ``ancestors``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    item_windows = _item_windows(benchmark, window).checkpoint()
    targets = _build_targets(item_windows, min_tokens, min_share).checkpoint()
    candidates = _candidate_windows(docs, item_windows, window).checkpoint()

    positions = F.sequence("item.start", F.col("item.start") + F.col("item.width") - 1)
    substitutions = F.arrays_zip(
        F.col("item.fillers").alias("old"), F.col("doc.fillers").alias("new")
    )
    # A span groups windows with the same offset between document and item. The size of every
    # array collected here is bounded by the item's length.
    spans = (
        _matching_windows(candidates, targets)
        .groupBy("key", "target", "item.run", F.col("doc.start") - F.col("item.start"))
        .agg(
            _array_union_agg(positions).alias("matched"),
            _array_union_agg(F.when(F.col("item.is_verbatim"), positions)).alias(
                "same"
            ),
            _array_union_agg(substitutions).alias("swaps"),
        )
    )
    is_one_to_one = F.size("swaps") == F.least(
        F.size(F.array_distinct("swaps.old")), F.size(F.array_distinct("swaps.new"))
    )
    valid_positions = F.when(is_one_to_one, F.col("matched")).otherwise(F.col("same"))
    return (
        spans.groupBy("key", "target")
        .agg(
            F.size(_array_union_agg(F.sort_array(valid_positions))).alias("n_matched"),
            F.size(_array_union_agg(F.sort_array("same"))).alias("n_verbatim"),
        )
        .hint("rebalance")
        .join(targets.drop("windows", "tier"), "target")
        .filter(F.col("n_matched") >= F.col("needed"))
        .withColumn("share", F.col("n_matched") / F.col("n_tokens"))
        .select(
            "key",
            "target",
            "ancestors",
            "item_id",
            "n_items",
            "n_matched",
            "n_verbatim",
            "share",
        )
    )


def describe_benchmark(benchmark: DataFrame, window: int = 8) -> DataFrame:
    """Return ``n_tokens`` and the supported match mode (``matched``) for each distinct item.

    Modes are 'template' (allows substituted numbers, names or units), 'wording' (no placeholders or
    too few literal tokens), 'whole text' (under ``MIN_ITEM_TOKENS``) and 'never' (no tokens).
    """
    item_stats = (
        _item_windows(benchmark, window)
        .groupBy("key")
        .agg(
            F.max("n_tokens").alias("n_tokens"),
            F.bool_and("is_verbatim").alias("is_verbatim"),
        )
    )
    match_mode = (
        F.when(F.col("n_tokens").isNull(), "never")
        .when(F.col("n_tokens") < MIN_ITEM_TOKENS, "whole text")
        .when(F.col("is_verbatim"), "wording")
        .otherwise("template")
    )
    return (
        benchmark.select(_row_key("item_id"), "text")
        .distinct()
        .join(item_stats, "key", "left")
        .select("key.item_id", "text", "n_tokens", match_mode.alias("matched"))
        .fillna({"n_tokens": 0})
    )


def flag_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and match details for each input row.

    ``n_items`` counts the leaked items. ``item_ids`` lists them, with only the minimum id for items
    matched solely on shared text. ``share`` is the highest token coverage of any item, and
    ``reparameterised`` indicates that a match relied on placeholders.

    Texts are not truncated. Null and empty texts are never flagged, an empty benchmark flags
    nothing, and empty input returns no rows. See ``describe_benchmark`` for each item's match mode.
    Ids may be null or duplicated: each row is evaluated on its own text. Other columns are ignored.
    ``options`` are passed to ``find_leaks``.
    """
    leaks = F.col("leaks")
    root_leaks = F.filter(
        leaks, lambda leak: ~F.arrays_overlap(leak["ancestors"], leaks["target"])
    )
    n_items = F.aggregate(
        root_leaks, F.lit(0).cast("long"), lambda acc, leak: acc + leak["n_items"]
    )
    leak_summary = (
        find_leaks(docs, benchmark, **options)
        .groupBy("key")
        .agg(
            F.collect_list(F.struct("target", "ancestors", "n_items")).alias("leaks"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("share").alias("share"),
            F.bool_or(F.col("n_verbatim") < F.col("n_matched")).alias(
                "reparameterised"
            ),
        )
        .withColumn("n_items", n_items)
    )
    return (
        docs.select(_row_key("doc_id"))
        .join(leak_summary.hint("rebalance"), "key", "left")
        .select(
            "key.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            F.concat_ws(",", F.col("item_ids").cast("array<string>")).alias("item_ids"),
            "share",
            "reparameterised",
        )
        .fillna({"n_items": 0, "share": 0.0, "reparameterised": False})
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows ``flag_contamination`` would flag, preserving all columns and duplicates."""
    return (
        docs.select(_row_key("doc_id"), F.struct("*").alias("row"))
        .join(find_leaks(docs, benchmark, **options), "key", "left_anti")
        .select("row.*")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a verbatim or reparameterised benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    match_mode_counts = (
        describe_benchmark(benchmark).groupBy("matched").count().collect()
    )
    log.info("Benchmark items by how they can be matched: %s", dict(match_mode_counts))
    return flag_contamination(
        spark.read.parquet(f"{data_dir}/documents.parquet"), benchmark
    )
