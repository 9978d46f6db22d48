"""Reader for a data directory's corpus tables: ``documents``, ``labels`` and ``conversations``."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
