"""Typed readers of the shop tables stored as Parquet.

A table lives at ``<root>/<name>.parquet``, either one file or a folder of part
files.  Reading with the explicit schema lets Parquet prune columns and push
filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one shop table by name with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def activity_log(spark: SparkSession, root: str) -> DataFrame:
    """The activity log: one row per logged user action."""
    return read_table(spark, root, "activity_log")


def shop_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The sales table: one row per sale of one product."""
    return read_table(spark, root, "shop_transactions")


def products(spark: SparkSession, root: str) -> DataFrame:
    """The catalog feed: one row per catalog entry."""
    return read_table(spark, root, "products")


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of the landed feed files."""
    return read_table(spark, root, "landing_lines")


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of its files.

    A streaming file source needs a folder; when ``path`` names a single Parquet
    file, its folder is watched with a file-name filter for that file.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target) and files.getFileStatus(target).isFile():
        return reader.option("pathGlobFilter", target.getName()).parquet(target.getParent().toString())
    return reader.parquet(path)
