"""Streaming upserts into a Parquet table.

To avoid a full table rewrite per micro-batch, each batch only appends its changed rows to
``changes/batch_id=N`` under the table directory. The changes are merged into a new revision once
the stream has caught up. A batch replayed after a restart appends the same rows again, and the
merge deduplicates them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skirmish.sources.storage import (
    current_revision_path,
    exists,
    next_revision_path,
    publishing,
)


def get_latest_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``batch_id`` for each key."""
    value_cols = [name for name in changes.columns if name not in keys]
    return changes.groupBy(*keys).agg(
        *[F.max_by(name, "batch_id").alias(name) for name in value_cols]
    )


def merge_changes(
    spark: SparkSession, table_dir: str, schema: StructType | str, keys: Sequence[str]
) -> str:
    """Upsert any unmerged batches and return the path of the resulting revision."""
    if exists(spark, f"{table_dir}/changes"):
        df = spark.read.parquet(f"{table_dir}/changes")
    else:
        df = spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0))

    current_path = current_revision_path(spark, table_dir)
    if current_path:
        current_df = spark.read.parquet(current_path)
        last_merged_id = current_df.agg(F.max("batch_id")).first()[0]
        pending_df = (
            df
            if last_merged_id is None
            else df.filter(F.col("batch_id") > last_merged_id)
        )
        if pending_df.isEmpty():
            return current_path
        df = current_df.unionByName(pending_df)

    revision_path = next_revision_path(spark, table_dir)
    with publishing(spark, revision_path) as staging:
        get_latest_rows(df, keys).write.parquet(staging)
    return revision_path
