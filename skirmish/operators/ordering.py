"""Row numbers and running totals over groups too large for one task.

A plain window sends a whole group, or without a partition key the whole table, to a single task.
Both helpers instead range-partition the rows by sort order, compute within each partition, and add
an offset for the preceding partitions. Spark finds range bounds by sampling, so the partitioned
data is checkpointed to keep the bounds stable across later stages and retries after executor loss.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skirmish.sources.storage import ensure_checkpoint_dir


def number_rows(df: DataFrame, *order_by: Column | str) -> tuple[DataFrame, int]:
    """Add a zero-based ``position`` column and return the DataFrame and its row count.

    The sort order must have no ties.
    """
    ensure_checkpoint_dir(df.sparkSession)
    partitioned = (
        df.orderBy(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
        .checkpoint()
    )
    # Collects only one row per shuffle partition. Generated IDs are consecutive within a partition.
    stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = np.zeros(stats[-1][0] + 1 if stats else 1, dtype=np.int64)
    row_count = 0
    for partition_id, min_row_id, partition_size in stats:
        offsets[partition_id] = row_count - min_row_id
        row_count += partition_size
    position = F.col("_serial") + F.lit(offsets)[F.col("_range")]
    return (
        partitioned.withColumn("position", position).drop("_range", "_serial"),
        row_count,
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add a running total ``NAME_so_far`` and a group total ``NAME_total`` for each named value.

    The running total includes the current row, so ``rows=F.lit(1)`` gives the one-based row number
    within the group and the group size. The keys must not be null.
    """
    ensure_checkpoint_dir(df.sparkSession)
    partitioned = (
        df.repartitionByRange(*keys, *order_by)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    partition_totals = partitioned.groupBy(*keys, "_range").agg(
        *[F.sum(value).alias(f"{name}_total") for name, value in values.items()]
    )

    group_window = Window.partitionBy(*keys)
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partition_exprs, row_exprs = {}, {}
    for name, value in values.items():
        running, total = f"{name}_so_far", f"{name}_total"
        partition_exprs[running] = F.sum(total).over(
            group_window.orderBy("_range")
        ) - F.col(total)
        partition_exprs[total] = F.sum(total).over(group_window)
        row_exprs[running] = F.col(running) + F.sum(value).over(running_window)
    return (
        partitioned.join(
            partition_totals.withColumns(partition_exprs), [*keys, "_range"]
        )
        .withColumns(row_exprs)
        .drop("_range")
    )
