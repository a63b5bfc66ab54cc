"""Landing raw CSV files as a table of lines.

A feed file arrives as ``incoming/<feed>/<yyyy-mm-dd>/chunk-<n>.csv``.  The line
table keeps each line with its file and 1-based line number, which the jobs need
to pick the last entry of a product and to report rejects.  Spark splits large files
among many tasks.  A line's number is its place within its split, plus the number of
lines in the file's earlier splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.fields import csv_fields
from shoplens.session import stored
from shoplens.sources import feeds


def _relative_name(path: Column) -> Column:
    """The file's name from its ``incoming/`` folder on, or the whole path."""
    tail = F.regexp_extract(path, r"(incoming/.*)\z", 1)
    return F.when(tail != "", tail).otherwise(path)


def land_files(spark: SparkSession, base: str, pattern: str = "incoming/*/*/*.csv") -> DataFrame:
    """Read the files matching ``pattern`` below ``base`` into
    ``file_name, line_no, line``, where ``file_name`` is relative to ``base``.
    Lines lose their ``\\n`` break only; a carriage return stays in the line."""
    return land_paths(spark, f"{base.rstrip('/')}/{pattern}")


def land_paths(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Line table of the given CSV files (paths or globs), stored in the shared folder.

    The files are read once.  Places are counted on the stored lines, since a second scan
    might split the files elsewhere.  A file without content has no lines.
    """
    lines = stored(spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")), "landed-lines")
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("path", "split").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
              .withColumn("earlier", F.coalesce(F.sum("lines").over(earlier), F.lit(0))))
    number = F.col("earlier") + F.col("place") - F.col("first") + 1
    return (lines.join(splits.drop("lines"), ["path", "split"])
            .select(_relative_name(F.col("path")).alias("file_name"), number.cast("int").alias("line_no"), "line"))


def read_user_activity_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed activity rows from activity CSV files, as the engagement job accepts them."""
    return feeds.parse_user_activity(land_paths(spark, paths))


def read_transactions_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed sale rows from sales CSV files with a fixed schema; bad values null."""
    return feeds.parse_transactions(land_paths(spark, paths))


# Catalog columns, as named in a catalog file's header line.
CATALOG_HEADER_NAMES = ("ProductID", "ProductName", "ProductCategory", "Price")


def _csv_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Records of CSV files with their file's header: ``file_name, line_no, header, fields, record``.

    ``record`` is the raw text of records with another number of fields than the first file's
    header, which Spark does not split whole; it is null for the others.
    """
    def read(header: bool, schema: str | None = None) -> DataFrame:
        return spark.read.csv(paths, schema=schema, header=header, multiLine=True, quote='"', escape='"',
                              maxCharsPerColumn=-1, columnNameOfCorruptRecord="_malformed")

    columns = read(header=False).columns
    schema = ", ".join(f"`{name}` string" for name in [*columns, "_malformed"])

    def records(header: bool) -> DataFrame:
        whole = F.when(F.col("_malformed").isNull(), F.array(*columns)).otherwise(csv_fields(F.col("_malformed")))
        return read(header, schema).select(
            F.col("_metadata.file_path").alias("file_name"), F.monotonically_increasing_id().alias("line_no"),
            whole.alias("fields"), F.col("_malformed").alias("record"))

    headers = records(header=False).groupBy("file_name").agg(F.min_by("fields", "line_no").alias("header"))
    return records(header=True).join(headers, "file_name")


def read_csv_records(spark: SparkSession, paths: str | list[str], names: tuple[str, ...]) -> DataFrame:
    """The named columns of CSV files as text: ``file_name, line_no, values``.

    Columns are found by each file's own header, so files may order them differently and have
    further ones; a column that a file lacks is null.  A quoted field may hold line breaks and a
    doubled quote stands for one.  Spark reads each file as a stream, so no file is held whole.
    ``line_no`` grows from record to record of a file.  Records with another number of fields than
    their file's header are in :func:`csv_rejects` instead; empty fields are null.
    """
    values = F.array(*[F.nullif(F.get("fields", F.array_position("header", name).cast("int") - 1), F.lit(""))
                       for name in names])
    return (_csv_records(spark, paths).where(F.size("fields") == F.size("header"))
            .select("file_name", "line_no", values.alias("values")))


def csv_rejects(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Records of CSV files with more or fewer fields than their file's header: ``file_name, line_no, fields``."""
    return (_csv_records(spark, paths).where(F.size("fields") != F.size("header"))
            .select("file_name", "line_no", "fields"))


def read_products_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The last entry of each product from catalog CSV files, in order of file and record."""
    records = read_csv_records(spark, paths, CATALOG_HEADER_NAMES)
    # A missing product id is the empty text, as in the line feeds.
    values = F.transform("values", lambda value, i: F.when(i == 0, F.coalesce(value, F.lit(""))).otherwise(value))
    return feeds.parse_products(records.withColumn("values", values))


def read_mixed_record_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Activity and sales CSV files read as one input, lines routed by field count."""
    return feeds.route_mixed_records(land_paths(spark, paths))
