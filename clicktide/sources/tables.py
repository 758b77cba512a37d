"""Input tables, each stored as a Parquet file or directory and read with its declared schema."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.schemas import TABLES


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet from ``path`` with the schema of the named table."""
    return spark.read.schema(TABLES[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)
