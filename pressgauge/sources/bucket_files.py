"""Bucketed Parquet directories, which let Spark avoid a shuffle when processing rows by bucket.

Spark reads bucketing metadata only from its catalog, so each call temporarily registers the directory as an
external table. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(df: DataFrame, path: str, num_buckets: int) -> None:
    """Write ``df`` to a new directory, bucketed by ``bucket``. Matching partitioning yields one file per task."""
    with _temp_table_name(df.sparkSession) as table_name:
        df.write.bucketBy(num_buckets, "bucket").saveAsTable(
            table_name, "parquet", path=path
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, num_buckets: int
) -> DataFrame:
    """Read a bucketed directory. Spark treats it as partitioned by ``repartition(num_buckets, "bucket")``."""
    with _temp_table_name(spark) as table_name:
        storage_clause = (
            f"USING parquet CLUSTERED BY (bucket) INTO {num_buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) {storage_clause} LOCATION :path",
            {"path": path},
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"pressgauge_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
