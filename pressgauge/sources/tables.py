"""Readers for the Parquet tables in a data directory. Each is a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from pressgauge.operators.sizing import estimate_size_bytes
from pressgauge.sources.schema import TABLE_SCHEMAS

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20

# Approximate micro-batch input limit per core, so that a large backlog is committed incrementally.
_BATCH_BYTES_PER_CORE = 512 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", get_max_batch_bytes(spark)
    )
    # A literal path must be a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the input size limit for one micro-batch, in bytes."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def use_every_core(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a DataFrame with too few file splits across all cores before expensive per-row work.

    Large inputs have enough splits and tiny ones are not worth a shuffle; both are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    estimated_splits = estimate_size_bytes(df) / _MIN_SPLIT_BYTES
    return (
        df.repartition(parallelism, partition_key)
        if 0.5 < estimated_splits < parallelism / 2
        else df
    )
