"""Scratch space and checkpoints on shared storage that survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyfold.runtime.files import resolve_hadoop_path
from tallyfold.session import default_settings, is_local_mode

# Without this, shuffle files stay on disk until JVM garbage collection triggers their cleanup.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path inside the shared folder named by `spark.checkpoint.dir`."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


class Interim:
    """Materializes one intermediate DataFrame at a time to its own Parquet files on shared storage.

    Unlike `checkpoint()`, this gives downstream steps column pruning and accurate size statistics.
    The files are deleted when the next DataFrame is materialized or the `with` block exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written: str | None = None

    def __enter__(self) -> "Interim":
        return self

    def __exit__(self, *_) -> None:
        self._release()

    def hold(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back in this object's Spark session.

        Shuffle files are no longer needed after the write, so Spark is configured to delete them.
        """
        path = new_scratch_path(self._spark, "step")
        with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(path)
        self._release()
        self._written = path
        return self._spark.read.schema(df.schema).parquet(path)

    def _release(self) -> None:
        if self._written is not None:
            fs, scratch_path = resolve_hadoop_path(self._spark, self._written)
            fs.delete(scratch_path, True)
            self._written = None


def checkpoint_to_files(df: DataFrame) -> DataFrame:
    """Materialize `df` to Parquet, retaining the files so returned DataFrames can read them."""
    return Interim(df.sparkSession).hold(df)


def checkpoint_preserving_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint `df`, preserving its exact partitioning and row order."""
    sc = df.sparkSession.sparkContext
    root = _get_checkpoint_root(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return df.checkpoint()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyfold-"))
    return sc.getCheckpointDir()
