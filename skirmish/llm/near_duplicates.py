"""Near-duplicate detection: a Jaccard self-join on word shingles using the chosen-path method.

The method is from Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join"
(ICDE 2018). Two texts are *linked* if their similarity meets the threshold. The job has six steps:

1. Exact duplicates are collapsed into one text, which gets a MinHash signature.
2. Each run recursively splits the texts on signature tokens selected by the current path. A bucket
   is final once it is small, or so dense that further splitting would not shrink it.
3. A large dense bucket is a *dense cluster*. The texts close to its consensus shingle set form a
   *core*: any two of them provably meet the threshold, so their links are counted without pairwise
   comparison.
4. The texts of a cluster with a lot of unique content, such as pages built from one template, form
   its *rim*: the cluster's common shingles alone provably cannot link two of them. They are
   re-bucketed on their rare shingles, which produces small buckets without losing any links.
5. Other texts that share a final bucket are compared on their full shingle sets, in tiles of
   bounded size. Each pair belongs to only one tile, so a link is counted once however many runs
   find it, and a tile emits one row per text rather than one per pair.
6. Connected components over the spanning edges of cores and tiles give the duplicate classes.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ShortType

from skirmish.llm.corpus import (
    sizes_to_offsets,
    concat_ranges,
    mix64,
    split_batches,
    split_words,
    window_hashes,
)
from skirmish.sources.storage import ensure_checkpoint_dir, new_run_dir

SIGNATURE_SIZE = 128
# The number of child buckets per text in each split, and the maximum number of splits per path.
BRANCHES = 2
MAX_SPLITS = 8
# A bucket is dense if its mean similarity reaches this fraction of the threshold.
DENSE_SHARE = 0.75
DENSITY_BITS = 48
# A tile compares two blocks of texts. Long texts hit this byte limit before the text count limit.
BLOCK_BYTES = 1 << 20
SHINGLES_PER_PRODUCT = 4096
# Number of texts sampled to build a cluster's consensus. Any consensus gives the same links.
CONSENSUS_SAMPLE_SIZE = 15
# If no group has more blocks than this, tiling is cheaper than finding and splitting the rim.
MAX_TILED_PARTS = 4
# The zones of a group. Texts outside any dense cluster are assigned to MIDDLE.
CORE, MIDDLE, RIM, SPLIT_RIM = range(4)
# Up to this many 8-byte keys are broadcast, so that only the texts to be compared are shuffled.
MAX_BROADCAST_KEYS = 2_000_000


def _digest() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and each text's offset. Short texts are padded to one shingle."""
    words = split_words(texts)
    padded_sizes = np.maximum(words.sizes(), width)
    starts = sizes_to_offsets(padded_sizes)[:-1]
    padded = np.zeros(padded_sizes.sum(), dtype=np.uint64)
    padded[concat_ranges(starts, words.sizes())] = words.hashes()
    counts = padded_sizes - width + 1
    return window_hashes(padded, width)[
        concat_ranges(starts, counts)
    ], sizes_to_offsets(counts)


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    shingles, offsets = _shingles(texts, width)
    return [
        pd.unique(shingles[start:end]) for start, end in itertools.pairwise(offsets)
    ]


def _distinct_texts(docs: DataFrame, width: int) -> DataFrame:
    """Return one row per distinct text, with its copy count, minimum id, size and signature."""

    @F.arrow_udf(ArrayType(ShortType()))
    def compute_minhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        factors = (
            mix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        for texts in split_batches(batches):
            shingles, offsets = _shingles(texts, width)
            shingles = shingles.astype(np.uint32)
            minhashes = [
                np.minimum.reduceat(shingles * factor, offsets[:-1])
                for factor in factors
            ]
            tokens = np.column_stack(minhashes).astype(np.int16).ravel()
            yield pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * SIGNATURE_SIZE, tokens
            )

    return (
        docs.select(
            "doc_id",
            _digest(),
            F.octet_length("text").alias("n_bytes"),
            compute_minhash("text").alias("signature"),
        )
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.max("n_bytes").alias("n_bytes"),
            F.first("signature").alias("signature"),
        )
        .withColumn("text_id", F.monotonically_increasing_id())
        .checkpoint()
    )


def plan_runs(threshold: float, recall: float) -> tuple[int, int]:
    """Return the tokens per split and the runs needed to reach ``recall`` for a worst-case pair.

    A split uses as many tokens as possible while a pair at the threshold still shares at least one
    path on average. The worst-case pair is exactly at the threshold and in buckets that remain
    oversized through the last split.
    """
    if not (0.5 <= threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be from 0.5 to 1, and the recall between 0 and 1"
        )
    n_tokens = max(count for count in range(1, 9) if BRANCHES * threshold**count >= 1)
    survival_prob = 1.0
    for _ in range(MAX_SPLITS):
        survival_prob = 1 - (1 - threshold**n_tokens * survival_prob) ** BRANCHES
    n_runs = 1
    while (1 - survival_prob) ** n_runs > 1 - recall:
        n_runs += 1
    return n_tokens, n_runs


def _filter_candidate_members(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Compare all signatures within each small bucket, and keep the texts that may have a link."""
    # Five standard deviations below the expected agreement for a pair at the threshold.
    stddev = math.sqrt(SIGNATURE_SIZE * threshold * (1 - threshold))
    min_agreement = SIGNATURE_SIZE * threshold - 5 * stddev
    for batch in split_batches(batches):
        sizes = batch["members"].value_lengths().to_numpy()
        members = batch["members"].flatten()
        buckets = np.repeat(batch["bucket"].to_numpy(), sizes)
        signatures = (
            members.field("signature").flatten().to_numpy().reshape(-1, SIGNATURE_SIZE)
        )
        has_match = np.zeros(len(members), dtype=bool)
        for offset in range(1, sizes.max()):
            left_idx = np.flatnonzero(buckets[:-offset] == buckets[offset:])
            agreement = (signatures[left_idx] == signatures[left_idx + offset]).sum(
                axis=1
            )
            left_idx = left_idx[agreement >= min_agreement]
            has_match[left_idx] = has_match[left_idx + offset] = True
        candidates = pa.record_batch(
            {"bucket": buckets, "text_id": members.field("text_id")}
        )
        yield candidates.filter(has_match)


def _final_buckets(
    texts: DataFrame, threshold: float, recall: float, small_bucket: int
) -> DataFrame:
    """Expand the chosen paths of all runs at once; return ``bucket``, ``text_id`` at the leaves."""
    spark = texts.sparkSession
    work_dir = new_run_dir(spark, "chosen_paths")
    n_tokens, n_runs = plan_runs(threshold, recall)
    bucket = F.col("bucket")
    signature = F.col("signature")

    def hash_child_bucket(branch: int) -> Column:
        hashes = [F.hash(bucket, F.lit(branch), F.lit(i)) for i in range(n_tokens)]
        sampled_tokens = [signature[F.pmod(h, F.lit(SIGNATURE_SIZE))] for h in hashes]
        return F.xxhash64(bucket, F.lit(branch), *sampled_tokens)

    # The lowest bits of two texts' tokens match with probability (1 + similarity) / 2. The squared
    # mean of these bits, mapped to -1 and 1, thus estimates a bucket's mean pairwise similarity.
    mean_signs = [
        F.avg(2 * signature[k].bitwiseAND(1) - 1) for k in range(DENSITY_BITS)
    ]
    similarity_sum = F.aggregate(
        F.array(*mean_signs), F.lit(0.0), lambda acc, x: acc + x * x
    )
    is_dense = similarity_sum / DENSITY_BITS >= DENSE_SHARE * threshold
    children = F.array(
        *[hash_child_bucket(branch) for branch in range(BRANCHES)]
    ).alias("children")

    signatures = texts.select("text_id", "signature")
    oversized = signatures.withColumn("bucket", F.explode(F.lit(np.arange(n_runs))))
    oversized = oversized.select("text_id", children)
    small_dfs, large_dfs = [], []
    for depth in range(MAX_SPLITS):
        members = oversized.select("text_id", F.explode("children").alias("bucket"))
        sizes = members.groupBy("bucket").count().where(F.col("count") > 1)
        members = members.join(sizes.hint("rebalance"), "bucket").checkpoint()
        if depth == 0:
            signatures = signatures.join(members, "text_id", "left_semi").checkpoint()
        small_dfs.append(members.where(F.col("count") <= small_bucket))
        oversized = members.where(F.col("count") > small_bucket)
        if oversized.isEmpty():
            break
        with_signatures = oversized.join(signatures, "text_id")
        density = with_signatures.groupBy("bucket").agg(is_dense.alias("is_dense"))
        # Write to Parquet: a checkpoint would keep Spark's size estimate, which blows up per join.
        oversized = with_signatures.select("bucket", "text_id", children)
        oversized.join(density.hint("rebalance"), "bucket").write.parquet(
            f"{work_dir}/{depth}"
        )
        oversized = spark.read.parquet(f"{work_dir}/{depth}")
        large_dfs.append(oversized.where(F.col("is_dense")).select("bucket", "text_id"))
        oversized = oversized.where(~F.col("is_dense"))
    # Buckets still oversized after the last split are compared in full, like the dense buckets.
    large_dfs.append(oversized.select("bucket", "text_id"))

    small_candidates = (
        reduce(DataFrame.unionByName, small_dfs)
        .join(signatures, "text_id")
        .groupBy("bucket")
        .agg(F.collect_list(F.struct("text_id", "signature")).alias("members"))
        .mapInArrow(
            partial(_filter_candidate_members, threshold=threshold),
            "bucket long, text_id long",
        )
    )
    return reduce(DataFrame.unionByName, large_dfs, small_candidates).checkpoint()


def _join_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each member to its ``text``. For small member sets, no other texts are shuffled."""
    doc_texts = docs.select(_digest(), "text")
    if members.count() <= MAX_BROADCAST_KEYS:
        join_keys = F.broadcast(members.select(F.xxhash64("digest").alias("wanted")))
        doc_texts = doc_texts.join(
            join_keys, F.xxhash64("digest") == F.col("wanted"), "left_semi"
        )
    return doc_texts.dropDuplicates(["digest"]).join(members, "digest")


def _measure_dense_clusters(
    clusters: DataFrame, threshold: float, width: int, max_rare_freq: int
) -> DataFrame:
    """Flag whether each cluster text is ``in_core``; if not, list its shingles in ``own``.

    Given a consensus of p shingles, suppose a text is missing m of them and has x extra. Two texts
    have a similarity of at least (p - m1 - m2) / (p + x1 + x2), which lies between their two values
    of (p - 2m) / (p + 2x). The core consists of the texts for which that value meets the threshold.

    A shingle found in more than ``max_rare_freq`` non-core texts of one part is not listed per
    text. It is emitted once, in a row with a null ``text_id``.
    """

    def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, sample, n_parts in zip(
                batch["members"], batch["voters"], batch["parts"]
            ):
                sample_shingles = np.concatenate(_shingle_sets(sample.values, width))
                shingles, counts = np.unique(sample_shingles, return_counts=True)
                consensus = pd.Index(shingles[2 * counts > len(sample)])

                sets = _shingle_sets(members.values.field("text"), width)
                sizes = np.array([len(hashes) for hashes in sets])
                shingles = np.concatenate(sets)
                starts = sizes_to_offsets(sizes)[:-1]
                n_shared = np.add.reduceat(consensus.get_indexer(shingles) >= 0, starts)
                n_missing = len(consensus) - n_shared
                n_extra = sizes - n_shared
                lower_bound = (len(consensus) - 2 * n_missing) / (
                    len(consensus) + 2 * n_extra
                )
                # A small group's core would save little work and be compared with the full cluster.
                in_core = (lower_bound >= threshold) & (n_parts.as_py() > 1)

                codes, uniques = pd.factorize(shingles)
                is_non_core = np.repeat(~in_core, sizes)
                is_common = (
                    np.bincount(codes[is_non_core], minlength=len(uniques))
                    > max_rare_freq
                )
                is_rare = is_non_core & ~is_common[codes]
                values = np.concatenate([shingles[is_rare], uniques[is_common]]).view(
                    np.int64
                )
                offsets = sizes_to_offsets(
                    [*np.add.reduceat(is_rare, starts), is_common.sum()]
                )
                yield pa.record_batch(
                    {
                        "text_id": pa.array(
                            [*members.values.field("text_id"), None], pa.int64()
                        ),
                        "in_core": np.append(in_core, False),
                        "size": np.append(sizes, 0),
                        "own": pa.ListArray.from_arrays(offsets, values),
                    }
                )

    samples = (
        clusters.groupBy(
            "group", F.pmod(F.hash("digest"), F.lit(CONSENSUS_SAMPLE_SIZE))
        )
        .agg(F.min_by("text", "digest").alias("text"))
        .groupBy("group")
        .agg(F.collect_list("text").alias("voters"))
    )
    return (
        clusters.groupBy("group", "parts", "part")
        .agg(F.collect_list(F.struct("text_id", "text")).alias("members"))
        .join(samples.hint("rebalance"), "group")
        .mapInArrow(
            measure_batches, "text_id long, in_core boolean, size long, own array<long>"
        )
    )


def _assign_zones(
    text_stats: DataFrame, threshold: float, max_rare_freq: int
) -> DataFrame:
    """Assign each cluster text a ``zone``, and list the rare shingles to split rim texts ``on``.

    Two linked texts with s1 and s2 shingles share at least t (s1 + s2) / (1 + t) of them. If they
    have c1 and c2 common shingles, they must share at least d1 + d2 rare ones, where
    d = t s / (1 + t) - c / 2. The rim consists of the texts with a positive d. This allows prefix
    filtering: a rim text can drop its floor(d) most frequent rare shingles and still share one of
    the rest with each of its matches.
    """
    shingles = text_stats.select("text_id", F.explode("own").alias("shingle"))
    weight = F.when(F.col("text_id").isNull(), max_rare_freq + 1).otherwise(1)
    doc_freqs = shingles.groupBy("shingle").agg(F.sum(weight).alias("holders"))
    is_rare = F.col("holders") <= max_rare_freq
    shared_shingles = (
        shingles.join(
            doc_freqs.where(F.col("holders") > 1).hint("rebalance"), "shingle"
        )
        .where(F.col("text_id").isNotNull())
        .groupBy("text_id")
        .agg(
            F.count_if(~is_rare).alias("found_common"),
            F.collect_list(F.when(is_rare, F.struct("holders", "shingle"))).alias(
                "rare"
            ),
        )
    )
    n_common = F.col("size") - F.col("n_own") + F.coalesce("found_common", F.lit(0))
    min_rare_overlap = threshold * F.col("size") / (1 + threshold) - n_common / 2 - 1e-6
    prefix_length = F.greatest(
        F.size("rare") - F.floor(min_rare_overlap), F.lit(0)
    ).cast("int")
    zone = (
        F.when(F.col("in_core"), CORE).when(min_rare_overlap > 0, RIM).otherwise(MIDDLE)
    )
    prefix = F.slice(F.sort_array("rare")["shingle"], 1, prefix_length)
    return (
        text_stats.where(F.col("text_id").isNotNull())
        .select("text_id", "in_core", "size", F.size("own").alias("n_own"))
        .join(shared_shingles, "text_id", "left")
        .select("text_id", zone.alias("zone"), F.when(zone == RIM, prefix).alias("on"))
    )


def _split_groups(members: DataFrame, block_texts: int) -> DataFrame:
    """Hash-partition each ``group`` into ``parts`` of bounded size; set each text's ``part``."""
    block_fraction = F.greatest(F.col("n_bytes") / BLOCK_BYTES, F.lit(1 / block_texts))
    part_counts = members.groupBy("group").agg(
        F.ceil(F.sum(block_fraction)).alias("parts")
    )
    return (
        members.select("text_id", "group", "digest", "copies", "n_bytes")
        .join(part_counts.hint("rebalance"), "group")
        .withColumn("part", F.pmod(F.xxhash64("digest"), "parts"))
        .checkpoint()
    )


def _group_texts(
    buckets: DataFrame, texts: DataFrame, zone: int, block_texts: int
) -> DataFrame:
    """Assign each bucketed text a ``group`` in the given zone, and a part within that group.

    Any grouping gives the same links. The group key ``home`` is the minimum text id across a text's
    buckets, so that most texts are only compared within their own group.
    """
    min_ids = buckets.groupBy("bucket").agg(F.min("text_id").alias("home"))
    members = (
        buckets.join(min_ids.hint("rebalance"), "bucket")
        .groupBy("text_id")
        .agg(
            F.struct(F.min("home").alias("home"), F.lit(zone).alias("zone")).alias(
                "group"
            )
        )
        .join(texts, "text_id")
    )
    return _split_groups(members, block_texts)


def _assign_tiles(buckets: DataFrame, members: DataFrame) -> DataFrame:
    """List the groups each text must be compared with: those that it shares a bucket with.

    Comparisons within a core and between rims are skipped. Texts with no groups left are dropped.
    """
    group = F.col("group")
    groups_in_bucket = (
        buckets.join(members, "text_id")
        .groupBy("bucket")
        .agg(F.collect_set(F.struct("group", "parts")).alias("meets"))
    )

    def needs_comparison(other: Column) -> Column:
        is_same_core = (group["zone"] == CORE) & (other["group"] == group)
        return ~is_same_core & (
            (group["zone"] != RIM) | (other["group"]["zone"] != RIM)
        )

    return (
        buckets.join(groups_in_bucket.hint("rebalance"), "bucket")
        .groupBy("text_id")
        .agg(F.array_distinct(F.flatten(F.collect_set("meets"))).alias("meets"))
        .join(members, "text_id")
        .withColumn("meets", F.filter("meets", needs_comparison))
        .where(F.size("meets") > 0)
        .checkpoint()
    )


def _plan_comparisons(
    buckets: DataFrame,
    texts: DataFrame,
    docs: DataFrame,
    threshold: float,
    width: int,
    small_bucket: int,
    block_texts: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the group assignments and tile assignments for the texts in the final buckets."""
    members = _group_texts(buckets, texts, MIDDLE, block_texts)
    max_parts = members.agg(F.max("parts")).first()[0] or 1
    if max_parts == 1:
        return members, _assign_tiles(buckets, members)

    clusters = members.where(F.col("parts") > 1)
    should_split_rim = max_parts > MAX_TILED_PARTS
    if should_split_rim:
        # Include the small groups that would otherwise be compared with the entire cluster.
        cluster_buckets = (
            buckets.join(clusters, "text_id", "left_semi").select("bucket").distinct()
        )
        cluster_rows = buckets.join(
            cluster_buckets.hint("rebalance"), "bucket", "left_semi"
        )
        clusters = members.join(
            cluster_rows.select("text_id").distinct(), "text_id"
        ).checkpoint()
    max_rare_freq = min(small_bucket, block_texts // 8)
    text_stats = _measure_dense_clusters(
        _join_texts(clusters, docs).checkpoint(), threshold, width, max_rare_freq
    )
    if should_split_rim:
        zones = _assign_zones(
            text_stats.checkpoint(), threshold, max_rare_freq
        ).checkpoint()
    else:
        zones = text_stats.where(F.col("in_core")).select(
            "text_id", F.lit(CORE).alias("zone")
        )

    group = F.col("group").withField("zone", F.coalesce("zone", F.lit(MIDDLE)))
    members = members.join(zones, "text_id", "left").withColumn("group", group)
    members = _split_groups(members, block_texts)
    tile_assignments = _assign_tiles(buckets, members)
    if should_split_rim:
        rim_buckets = zones.select("text_id", F.explode("on").alias("bucket"))
        tile_assignments = tile_assignments.unionByName(
            _assign_tiles(
                rim_buckets, _group_texts(rim_buckets, texts, SPLIT_RIM, block_texts)
            )
        )
    return members, tile_assignments


def _tiles(tile_assignments: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one row per text and ``tile``. A tile pairs two blocks, or one block with itself."""
    other_block = F.xxhash64("other.group", "other_part")
    return (
        _join_texts(tile_assignments, docs)
        .withColumn("block", F.xxhash64("group", "part"))
        .withColumn("other", F.explode("meets"))
        .withColumn(
            "other_part", F.explode(F.sequence(F.lit(0), F.col("other.parts") - 1))
        )
        .withColumn("tile", F.sort_array(F.array("block", other_block)))
    )


def _pairwise_jaccard(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the pairwise Jaccard similarity of the sets using incidence matrix products."""
    sizes = np.array([len(shingles) for shingles in sets])
    codes = pd.factorize(np.concatenate(sets))[0]
    is_shared = np.bincount(codes) > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared[codes]]
    columns = (is_shared.cumsum() - 1)[codes[is_shared[codes]]]
    intersection_sizes = np.zeros((len(sets), len(sets)))
    for start in range(0, is_shared.sum(), SHINGLES_PER_PRODUCT):
        in_chunk = (start <= columns) & (columns < start + SHINGLES_PER_PRODUCT)
        incidence = np.zeros(
            (len(sets), columns[in_chunk].max() - start + 1), dtype=np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float, width: int
) -> Iterator[pa.RecordBatch]:
    """For each linked text in a tile, yield its link counts and the minimum reachable text id."""
    for batch in split_batches(batches):
        members = batch["members"].flatten()
        text_ids, copies, blocks = (
            members.field(name).to_numpy() for name in ("text_id", "copies", "block")
        )
        sets = _shingle_sets(members.field("text"), width)
        roots, linked_texts, linked_docs = np.zeros((3, len(members)), dtype=np.int64)

        bounds = itertools.pairwise(
            sizes_to_offsets(batch["members"].value_lengths().to_numpy())
        )
        for (start, end), (left_block, right_block) in zip(
            bounds, batch["tile"].to_pylist()
        ):
            tile = slice(start, end)
            is_link = _pairwise_jaccard(sets[tile]) >= threshold
            np.fill_diagonal(is_link, False)
            if left_block != right_block:
                is_link &= blocks[tile, None] != blocks[tile]
            linked_texts[tile], linked_docs[tile] = (
                is_link.sum(axis=1),
                is_link @ copies[tile],
            )
            labels, prev_labels = text_ids[tile], None
            while not np.array_equal(labels, prev_labels):
                labels, prev_labels = (
                    np.where(is_link, labels, labels[:, None]).min(axis=1),
                    labels,
                )
            roots[tile] = labels

        names = ["text_id", "root", "linked_texts", "linked_docs"]
        links = pa.record_batch([text_ids, roots, linked_texts, linked_docs], names)
        yield links.filter(linked_texts > 0)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``text_id`` to the minimum id in its connected component.

    Input edges point from a ``text_id`` to a lower ``root``. Alternates the large-star and
    small-star steps of Kiveris et al. (SoCC 2014), which need few iterations even on long chains.
    """
    spark = edges.sparkSession
    work_dir = new_run_dir(spark, "components")
    text_id = F.col("text_id")
    root = F.col("root")
    min_root = F.col("lowest")
    for iteration in itertools.count():
        edges.where(text_id != root).distinct().write.parquet(f"{work_dir}/{iteration}")
        edges = spark.read.parquet(f"{work_dir}/{iteration}")
        # Converged once every component is a star, where each leaf appears in exactly one edge.
        unconverged_nodes = (
            edges.select(F.posexplode(F.array(root, text_id)).alias("is_leaf", "node"))
            .groupBy("node")
            .agg(((F.max("is_leaf") == 1) & (F.count("*") > 1)).alias("is_tangled"))
            .where(F.col("is_tangled"))
        )
        if unconverged_nodes.isEmpty():
            return edges

        root_parents = edges.groupBy(text_id.alias("node")).agg(
            F.min(root).alias("lowest")
        )
        edges = edges.join(
            root_parents.hint("rebalance"), root == F.col("node"), "left"
        ).select(text_id, F.coalesce(min_root, root).alias("root"))
        text_parents = edges.groupBy(text_id).agg(F.min(root).alias("lowest"))
        edges = edges.join(text_parents.hint("rebalance"), "text_id").select(
            F.when(root == min_root, text_id).otherwise(root).alias("text_id"),
            min_root.alias("root"),
        )


def classify_texts(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    small_bucket: int = 64,
    block_texts: int = 512,
) -> DataFrame:
    """Return the class and link counts of each distinct text, keyed by its MD5 ``digest``.

    Two texts are linked if the Jaccard similarity of their sets of ``shingle_words`` consecutive
    words is at least ``threshold``. There are no false positives. ``recall`` is the probability of
    finding a worst-case link; one whose bucket is small after the first split is almost always
    found. ``small_bucket`` and ``block_texts`` only control the size of the units of work.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = _distinct_texts(docs, shingle_words)
    buckets = _final_buckets(texts, threshold, recall, small_bucket)
    grouped, tile_assignments = _plan_comparisons(
        buckets, texts, docs, threshold, shingle_words, small_bucket, block_texts
    )

    cores = grouped.where(F.col("group.zone") == CORE)
    core_sizes = cores.groupBy("group").agg(
        F.min("text_id").alias("root"),
        F.count("*").alias("core_texts"),
        F.sum("copies").alias("core_docs"),
    )
    core_links = cores.join(core_sizes.hint("rebalance"), "group").select(
        "text_id",
        "root",
        (F.col("core_texts") - 1).alias("linked_texts"),
        (F.col("core_docs") - F.col("copies")).alias("linked_docs"),
    )
    links = (
        _tiles(tile_assignments, docs)
        .groupBy("tile")
        .agg(
            F.collect_list(F.struct("text_id", "copies", "block", "text")).alias(
                "members"
            )
        )
        .mapInArrow(
            partial(_compare_tiles, threshold=threshold, width=shingle_words),
            "text_id long, root long, linked_texts long, linked_docs long",
        )
        .unionByName(core_links)
        .checkpoint()
    )

    link_counts = links.groupBy("text_id").agg(
        F.sum("linked_texts").alias("linked_texts"),
        F.sum("linked_docs").alias("linked_docs"),
    )
    members = (
        texts.join(
            connected_components(links.select("text_id", "root")), "text_id", "left"
        )
        .join(link_counts, "text_id", "left")
        .fillna(0, ["linked_texts", "linked_docs"])
        .withColumn("root", F.coalesce("root", "text_id"))
    )
    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "digest")
    representatives = members.groupBy("root").agg(F.min(sort_key).alias("leader"))
    return members.join(representatives.hint("rebalance"), "root").select(
        "digest",
        F.col("leader.first_id").alias("class_id"),
        (F.col("copies") - 1 + F.col("linked_docs")).alias("n_links"),
        F.col("linked_texts").alias("n_linked_texts"),
        (F.col("digest") == F.col("leader.digest")).alias("leads_class"),
    )


def jaccard_join(docs: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``n_linked_texts`` for each input row.

    A class is a connected component of linked documents, identified by its minimum id. ``n_links``
    counts the other rows that meet the threshold, including exact copies and duplicate rows;
    ``n_linked_texts`` counts the other distinct texts among them. The threshold is inclusive.

    The full text is split on ASCII whitespace, and words are compared without normalization. A text
    shorter than a shingle is one shingle, so all null, empty and blank texts form one class. Rows
    with a null id are included; a class of only such rows has a null ``class_id``. Other columns
    are ignored, and empty input returns no rows. ``options`` are passed to ``classify_texts``.
    """
    return (
        docs.select("doc_id", _digest())
        .join(classify_texts(docs, **options), "digest")
        .select("doc_id", "class_id", "n_links", "n_linked_texts")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate each ``jaccard_join`` class, keeping the full row with the lowest id, nulls last.

    Ties on the id are broken by a hash of the row's content.
    """
    representatives = classify_texts(docs, **options).where(F.col("leads_class"))
    sort_key = F.struct(
        F.col("doc_id").isNull(), "doc_id", F.xxhash64(F.to_json("row"))
    )
    return (
        docs.select(_digest(), "doc_id", F.struct("*").alias("row"))
        .withColumn("seniority", sort_key)
        .groupBy("digest")
        .agg(F.min_by("row", "seniority").alias("row"))
        .join(representatives.hint("merge"), "digest")
        .select("row.*")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link counts, for five-word shingles at a 0.8 threshold."""
    return jaccard_join(spark.read.parquet(f"{data_dir}/documents.parquet"))
