"""Structured Streaming jobs over the logs.

Each job processes all available files, stops, and returns its output table. When rerun with the
same ``output_dir``, it resumes from the checkpoint there and reads only new files.

No job sets a watermark, because every row must be counted exactly once however late it arrives.
All seen ids therefore remain in the state store, which is RocksDB unless the session configures
another provider.

Stateful queries run without adaptive query execution (AQE), which handles skewed join keys. A job
that needs both state and skew handling runs as two queries: a stateless one joins incoming rows to
the roster and writes an intermediate log, and a stateful one deduplicates and aggregates that log.

Source paths are glob patterns, such as ``{battles.parquet}``. A plain path must be a directory,
whereas a glob also matches a single-file table.
"""

from pyspark.sql import SparkSession

FILES_PER_BATCH = 1000
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def configure_rocksdb_state_store(spark: SparkSession) -> None:
    """Use RocksDB with changelog checkpointing unless a state store provider is already set.

    State does not have to fit in the JVM heap, and commits write only changes. A query that
    resumes from a checkpoint keeps its original provider.
    """
    if spark.conf.get(STATE_PROVIDER_KEY, None) is None:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
        spark.conf.set(CHANGELOG_CHECKPOINTING_KEY, True)
