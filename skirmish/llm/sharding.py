"""Sharding by extendible hashing: size-bounded files named by hash prefix.

A document's *address* is a hash of its id and text. All documents start in one bucket, and a bucket
is split on the next address bit only if it exceeds the byte limit. Adding documents therefore never
reassigns rows from a shard that stays within the limit. The directory is computed from sizes alone
and stays in a DataFrame; the text is shuffled only once, when the files are written.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skirmish.operators.ordering import with_running_totals
from skirmish.sources.storage import ensure_checkpoint_dir, new_run_dir

ADDRESS_BITS = 60
# Number of additional address bits resolved by each aggregation pass.
BITS_PER_PASS = 12
MAX_BROADCAST_BUCKETS = 200_000
DEFAULT_SHARD_BYTES = 16 << 20


def _with_hash_address(docs: DataFrame) -> DataFrame:
    return docs.drop("shard").select(
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - ADDRESS_BITS).alias(
            "address"
        ),
        F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"),
        F.struct("*").alias("row"),
    )


def build_shard_directory(
    docs: DataFrame, max_bytes: int = DEFAULT_SHARD_BYTES
) -> DataFrame:
    """Build the hash directory, with one row per non-empty leaf bucket.

    ``depth`` is the number of leading address bits shared by the bucket's documents, and ``prefix``
    is their value. ``n_bytes`` and ``n_docs`` are totals; ``largest`` is the maximum text size.
    """
    if max_bytes < 1:
        raise ValueError("A shard must hold at least one byte")
    ensure_checkpoint_dir(docs.sparkSession)
    depth, prefix = F.col("depth"), F.col("prefix")
    sibling_window = Window.partitionBy(depth, F.shiftright(prefix, 1))

    def should_split(
        n_bytes: Column, min_address: Column, max_address: Column
    ) -> Column:
        return (n_bytes > max_bytes) & (min_address < max_address)

    is_parent_split = should_split(
        F.sum("n_bytes").over(sibling_window),
        F.min("lowest").over(sibling_window),
        F.max("highest").over(sibling_window),
    )

    pending = _with_hash_address(docs).drop("row").checkpoint()
    leaf_dfs = []
    min_depth = 0
    for max_depth in range(BITS_PER_PASS, ADDRESS_BITS + 1, BITS_PER_PASS):
        bucket_id = F.shiftright("address", ADDRESS_BITS - max_depth)
        buckets = (
            pending.groupBy(bucket_id.alias("cell"))
            .agg(
                F.sum("size").alias("n_bytes"),
                F.count("*").alias("n_docs"),
                F.max("size").alias("largest"),
                F.min("address").alias("lowest"),
                F.max("address").alias("highest"),
            )
            .withColumn(
                "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
            )
            .withColumn(
                "prefix",
                F.call_function("shiftright", F.col("cell"), max_depth - depth),
            )
            .groupBy(depth, prefix)
            .agg(
                F.sum("n_bytes").alias("n_bytes"),
                F.sum("n_docs").alias("n_docs"),
                F.max("largest").alias("largest"),
                F.min("lowest").alias("lowest"),
                F.max("highest").alias("highest"),
            )
            .withColumn("is_reached", (depth == 0) | is_parent_split)
            .filter(F.col("is_reached"))
            .checkpoint()
        )
        is_split = should_split(F.col("n_bytes"), F.col("lowest"), F.col("highest"))
        leaf_dfs.append(buckets.filter(~is_split))
        oversized = buckets.filter(is_split & (depth == max_depth))
        if oversized.isEmpty():
            break
        pending = pending.join(oversized, bucket_id == prefix, "left_semi")
        min_depth = max_depth + 1

    directory = reduce(DataFrame.unionByName, leaf_dfs)
    return directory.select("depth", "prefix", "n_bytes", "n_docs", "largest")


def assign_shards(docs: DataFrame, max_bytes: int = DEFAULT_SHARD_BYTES) -> DataFrame:
    """Add a ``shard`` column: 'b' followed by the bucket's binary prefix, such as 'b0110'.

    A shard holds at most ``max_bytes`` of UTF-8 text, unless it is a single oversized document,
    which is never split. Duplicate rows share an address, so splitting cannot separate them; if
    they exceed the limit, they go to overflow shards 'b0110-0', 'b0110-1' and so on. Null and empty
    texts count as zero bytes, and ids may be null. An existing ``shard`` column is replaced and
    other columns are preserved. Empty input produces no rows and no shards.
    """
    directory = build_shard_directory(docs, max_bytes)
    has_overflow = (F.col("n_bytes") > max_bytes) & (F.col("n_docs") > 1)
    bucket_count, overflow_count = directory.agg(
        F.count("*"), F.count_if(has_overflow)
    ).first()

    # Index the directory on enough leading bits to give about one slot per bucket. Buckets with
    # shorter prefixes span several slots, while those with longer prefixes share a slot.
    slot_shift = ADDRESS_BITS - bucket_count.bit_length()
    suffix_bits = ADDRESS_BITS - F.col("depth")
    min_address = F.call_function("shiftleft", F.col("prefix"), suffix_bits)
    max_address = F.call_function("shiftleft", F.col("prefix") + 1, suffix_bits) - 1
    slot_ids = F.sequence(
        F.shiftright(min_address, slot_shift), F.shiftright(max_address, slot_shift)
    )
    rows_per_page = F.greatest(F.floor(max_bytes / F.col("largest")), F.lit(1))
    slots = directory.select(
        F.explode(slot_ids).alias("slot"),
        min_address.alias("first"),
        max_address.alias("last"),
        F.concat(F.lit("b"), F.lpad(F.bin("prefix"), F.col("depth"), "0")).alias(
            "shard"
        ),
        F.when(has_overflow, rows_per_page).alias("rows_per_page"),
    )
    address = F.col("address")
    assigned = _with_hash_address(docs).join(
        F.broadcast(slots) if bucket_count <= MAX_BROADCAST_BUCKETS else slots,
        (F.shiftright(address, slot_shift) == F.col("slot"))
        & address.between(F.col("first"), F.col("last")),
    )
    if not overflow_count:
        return assigned.select("row.*", "shard")

    overflow_rows = (
        assigned.filter(F.col("rows_per_page").isNotNull())
        .withColumn("serial", F.monotonically_increasing_id())
        .checkpoint()
    )
    page = F.floor((F.col("rows_so_far") - 1) / F.col("rows_per_page"))
    paged = with_running_totals(
        overflow_rows, ["shard"], ["serial"], rows=F.lit(1)
    ).select("row.*", F.concat_ws("-", "shard", page).alias("shard"))
    return (
        assigned.filter(F.col("rows_per_page").isNull())
        .select("row.*", "shard")
        .union(paged)
    )


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = DEFAULT_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per ``shard=NAME`` partition to a new directory and read them back."""
    assigned = assign_shards(docs, max_bytes)
    assigned.repartition("shard").write.partitionBy("shard").parquet(output_dir)
    return docs.sparkSession.read.schema(assigned.schema).parquet(output_dir)


def shard_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Write the shards and return each document's shard, with its depth and size as written."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    written = write_shards(
        docs, output_dir or new_run_dir(spark, "shards"), max_bytes
    ).select(
        "doc_id",
        "shard",
        (F.length(F.substring_index("shard", "-", 1)) - 1).alias("depth"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    )
    shard_totals = written.groupBy("shard").agg(
        F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_docs")
    )
    return written.join(shard_totals.hint("rebalance"), "shard").select(
        *written.columns, "shard_bytes", "shard_docs"
    )
