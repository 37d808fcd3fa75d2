"""Output paths, atomic writes and versioning for job results.

Nothing is overwritten or deleted. Output is written to a hidden staging directory and then renamed,
so a visible directory is always complete. A table that changes over time is stored as numbered
revision directories, the highest of which is current. Like Structured Streaming checkpoints, this
requires a file system with atomic renames.
"""

import logging
import posixpath
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

LATEST = "latest"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if needed.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode, where all tasks share one
    disk, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="skirmish-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique checkpoint subpath for intermediate tables or runs without an output_dir."""
    return f"{ensure_checkpoint_dir(spark)}/{job_name}-{uuid4().hex}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists on its Hadoop-compatible file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``path`` if the block succeeds."""
    fs, target = _get_fs_and_path(spark, path)
    staging = posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_staging-{uuid4().hex}"
    )
    yield staging
    if fs.exists(target):
        raise FileExistsError(f"{path} is already published")
    if not fs.rename(_get_fs_and_path(spark, staging)[1], target):
        raise OSError(f"Could not rename {staging} to {path}")


def _last_revision_number(spark: SparkSession, table_dir: str) -> int:
    fs, table_path = _get_fs_and_path(spark, table_dir)
    if not fs.exists(table_path):
        return 0
    names = [status.getPath().getName() for status in fs.listStatus(table_path)]
    return max((int(name) for name in names if name.isdigit()), default=0)


def current_revision_path(spark: SparkSession, table_dir: str) -> str | None:
    """Return the path of a table's latest revision, or None if it has no revisions."""
    revision = _last_revision_number(spark, table_dir)
    return f"{table_dir}/{revision:06d}" if revision else None


def next_revision_path(spark: SparkSession, table_dir: str) -> str:
    """Return the path for a table's next revision."""
    return f"{table_dir}/{_last_revision_number(spark, table_dir) + 1:06d}"


def new_model_version() -> str:
    """Return the current UTC time as a yyyyMMdd_HHmmss version string."""
    return datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")


def latest_model_version(spark: SparkSession, model_dir: str) -> str | None:
    """Return the version that 'latest' points to, or None if no model has been saved."""
    pointer_path = current_revision_path(spark, f"{model_dir}/{LATEST}")
    return spark.read.text(pointer_path).first().value if pointer_path else None


def promote_model(spark: SparkSession, model_dir: str, version: str) -> None:
    """Atomically update the 'latest' pointer to a saved model version."""
    with publishing(
        spark, next_revision_path(spark, f"{model_dir}/{LATEST}")
    ) as staging:
        spark.range(1, numPartitions=1).select(F.lit(version)).write.text(staging)


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    model_dir: str,
    version: str | None = None,
) -> str:
    """Save a model with its preprocessing stages, promote it to latest and return its version.

    The version defaults to the current time. Versions are immutable, so reusing one is an error.
    """
    version = version or new_model_version()
    with publishing(spark, f"{model_dir}/{version}") as staging:
        model.save(staging)
    promote_model(spark, model_dir, version)
    return version


def load_model(
    spark: SparkSession, model_dir: str, version: str = LATEST
) -> PipelineModel:
    """Load a saved model by version, defaulting to the one that 'latest' points to."""
    resolved_version = (
        latest_model_version(spark, model_dir) if version == LATEST else version
    )
    if resolved_version is None or not exists(spark, f"{model_dir}/{resolved_version}"):
        raise FileNotFoundError(
            f"No model version '{version}' is stored in {model_dir}"
        )
    return PipelineModel.load(f"{model_dir}/{resolved_version}")


def load_or_fit_model(
    spark: SparkSession,
    model_dir: str,
    version: str | None,
    fit_fn: Callable[[], PipelineModel],
) -> PipelineModel:
    """Promote a version to latest and return its model, calling ``fit_fn`` only if it is not saved.

    This ensures that a restarted job skips retraining and scores with the saved model.
    """
    if version and exists(spark, f"{model_dir}/{version}"):
        log.info("Using the stored version %s in %s", version, model_dir)
        promote_model(spark, model_dir, version)
        return load_model(spark, model_dir, version)
    model = fit_fn()
    save_model(spark, model, model_dir, version)
    return model
