"""Read Parquet tables by name from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from twinsift.sources.files import size_in_bytes

ROW_GROUP_BYTES = 128 << 20


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table without repartitioning it."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning it if needed to use all cores.

    Parquet splits only at row group boundaries, so a table with a few small files would leave most cores idle.
    Only such tables are shuffled; large tables keep their input partitioning.
    """
    df = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < parallelism
        and size_in_bytes(spark, table_path(data_dir, table_name))
        < parallelism * ROW_GROUP_BYTES
    ):
        return df.repartition(parallelism)
    return df
