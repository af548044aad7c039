"""Scratch tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse import storage
from tillhouse.session import temporary_setting

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the checkpoint directory. It is deleted when the application exits."""
    folder = storage.join(get_checkpoint_dir(spark), f"tillhouse-{uuid.uuid4().hex}")
    storage.make_temporary_folder(spark, folder)
    return folder


class Workspace:
    """A temporary folder of scratch tables. When used as a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_scratch_folder(spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        storage.remove_temporary_folder(self._spark, self._folder)

    def store(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``rows`` as Parquet, which truncates the lineage and gives Spark size statistics."""
        path = storage.join(self._folder, uuid.uuid4().hex)
        rows.write.partitionBy(*partition_by).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def store_and_measure(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``store``, but also return the aggregate ``metrics`` observed during the write."""
        observation = Observation()
        materialized = self.store(
            rows.observe(
                observation, *[expr.alias(name) for name, expr in metrics.items()]
            )
        )
        return materialized, observation.get

    def store_and_release(self, rows: DataFrame) -> DataFrame:
        """Like ``store``, but clean up shuffle files immediately instead of waiting for garbage collection."""
        with temporary_setting(self._spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            return self.store(rows)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``rows`` in a scratch table for the lifetime of the application."""
    return Workspace(rows.sparkSession).store(rows, partition_by)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the aggregate ``metrics``."""
    return Workspace(rows.sparkSession).store_and_measure(rows, **metrics)
