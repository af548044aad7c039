"""Streaming file sources that pick up late-arriving files regardless of age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillhouse import storage

FILES_PER_BATCH_SETTING = "spark.tillhouse.filesPerBatch"


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default Spark ignores files that are over a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option(
        "maxFilesPerTrigger", spark.conf.get(FILES_PER_BATCH_SETTING, "10000")
    )


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory or single file as a stream."""
    if not storage.is_folder(spark, path):
        # The streaming file source accepts a single file only through a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    return create_stream_reader(spark).schema(schema).parquet(path)
