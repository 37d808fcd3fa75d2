"""Persistent cache of pipeline stage results, keyed by a fingerprint of each stage's inputs.

A stage is computed only on a cache miss. An interrupted run therefore resumes where it stopped,
changed inputs never return a stale result, and downstream stages are not invalidated if a stage's
output is unchanged. Nothing is overwritten or deleted. Fingerprints cover data, not code: use a new
directory after changing a stage's implementation.
"""

import logging
from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.sources.storage import (
    current_revision_path,
    exists,
    next_revision_path,
    publishing,
)

log = logging.getLogger(__name__)


def value_fingerprint(value: object) -> str:
    """Return a digest of plain Python data: strings, bytes, numbers, and lists or dicts of them."""
    return sha256(repr(value).encode()).hexdigest()[:32]


def table_fingerprint(table: DataFrame) -> str:
    """Hash a table's schema and rows in one pass, independent of row order and file layout."""
    columns = [table[f"`{name}`"] for name in table.columns]
    # Spark's hash skips nulls, so add null indicators to distinguish which column is null.
    row_hash = F.xxhash64(*columns, *[column.isNull() for column in columns])
    row_count, hash_sum = table.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(28)"))
    ).first()
    return value_fingerprint((table.schema.simpleString(), row_count, hash_sum))


class StageStore:
    """A cache with one subdirectory per stage, holding results and pointers to the current one."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _current_fingerprint(self, stage: str) -> str | None:
        pointer_path = current_revision_path(
            self.spark, f"{self.folder}/{stage}/current"
        )
        return pointer_path and self.spark.read.text(pointer_path).first().value

    def current(self, stage: str) -> DataFrame:
        """Return the most recently computed or reused result of ``stage``."""
        fingerprint = self._current_fingerprint(stage)
        if fingerprint is None:
            raise FileNotFoundError(
                f"No result of the stage '{stage}' is stored in {self.folder}"
            )
        return self.spark.read.parquet(f"{self.folder}/{stage}/{fingerprint}")

    def result(
        self,
        stage: str,
        input_fingerprints: Sequence[str],
        compute: Callable[[], DataFrame],
    ) -> DataFrame:
        """Return the cached result for ``input_fingerprints``, calling ``compute`` on a miss."""
        spark = self.spark
        fingerprint = value_fingerprint(list(input_fingerprints))
        path = f"{self.folder}/{stage}/{fingerprint}"
        if exists(spark, path):
            log.info("The inputs of %s are unchanged; using %s", stage, path)
        else:
            with publishing(spark, path) as staging_path:
                compute().write.parquet(staging_path)
        if self._current_fingerprint(stage) != fingerprint:
            pointer_path = next_revision_path(spark, f"{self.folder}/{stage}/current")
            with publishing(spark, pointer_path) as staging_path:
                spark.range(1, numPartitions=1).select(F.lit(fingerprint)).write.text(
                    staging_path
                )
        return spark.read.parquet(path)
