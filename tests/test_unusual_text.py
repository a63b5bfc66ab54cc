"""Fields of any length and keys with any character survive parsing and the text reports."""

from pyspark.sql import functions as F

from shoplens.functions.fields import csv_fields
from shoplens.sources import writers
from shoplens.sources.files import read_products_files

# Made up for the test: keys that end lines in other tools, but not in these reports.
KEYS = ["plain", "cr\r", "tab\tin", "next\u0085line", "sep arator", 'quo"te', "[x]"]


def test_long_quoted_fields(spark):
    long, doubled = "x" * 100_000, '""' * 50_000
    lines = [(f'1,"{long}",a,2',), (f'1,"{doubled}",a,2',)]
    got = [r[0] for r in spark.createDataFrame(lines, "line string").select(csv_fields("line")).collect()]
    assert got == [["1", long, "a", "2"], ["1", '"' * 50_000, "a", "2"]]


def test_catalog_record_over_several_lines(spark, tmp_path):
    file = tmp_path / "catalog.csv"
    file.write_bytes(b'ProductID,ProductName,ProductCategory,Price\n1,"two\nlines, one ""name""",Books,3.50\n2,plain,Toys,4.00\n')
    got = {r.product_id: r.product_name for r in read_products_files(spark, str(file)).collect()}
    assert got == {"1": 'two\nlines, one "name"', "2": "plain"}


def test_report_keys_come_back_unchanged(spark, scratch):
    rows = spark.createDataFrame([(key, i) for i, key in enumerate(KEYS)], "key string, n long")
    writers.write_tsv(rows, f"{scratch}/tsv", "key", "n")
    assert {tuple(r) for r in writers.read_count_lines(spark, f"{scratch}/tsv", "key", "n").collect()} \
        == {(key, i) for i, key in enumerate(KEYS)}
    writers.write_keyed_json(rows, f"{scratch}/json", "key", F.col("n").cast("string"))
    assert {r.key for r in writers.read_keyed_json_lines(spark, f"{scratch}/json").collect()} == set(KEYS)
    hours = rows.select(writers.category_hour_key(F.col("key"), F.lit(7)).alias("key"), "n")
    writers.write_tsv(hours, f"{scratch}/hours", "key", "n")
    assert {r.product_category for r in writers.read_category_hour_lines(spark, f"{scratch}/hours").collect()} == set(KEYS)
