"""Reading raw CSV files from disk end to end, and the generic writers."""

import json
import os
import random
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shoplens.operators import conversion, engagement, hourly, revenue
from shoplens.plans import jobs
from shoplens.session import fresh_dir
from shoplens.sources import feeds
from shoplens.sources.files import (
    land_paths, read_mixed_record_files, read_products_files, read_transactions_files,
    read_user_activity_files,
)
from shoplens.sources.writers import write_keyed_json, write_tsv

# Small made-up shop files: an unknown spelling (AddToCart), a product sold twice,
# an unsold product (p9), a product without a price (p4), a bad time and a catalog
# name with a comma and doubled quotes.
ACTIVITY = """LogID,UserID,ActivityType,ProductID,ActivityTimestamp
1,u1,browse,p1,2024-01-01 09:00:00
2,u1,add_to_cart,p1,2024-01-01 09:01:00
3,u1,purchase,p1,2024-01-01 09:02:00
4,u2,browse,p2,2024-01-01 10:00:00
5,u2,AddToCart,p2,2024-01-01 10:01:00
6,u3,purchase,p5,2024-01-01 11:00:00
7,u3,browse,p9,2024-01-01 11:01:00
8,u4,browse,p6,2024-01-01 12:00:00
9,u4,purchase,p6,2024-01-01 12:01:00
10,u4,purchase,p6,2024-01-01 12:02:00
11,u1,browse,p7,2024-01-01 13:00:00
"""
SALES = """TransactionID,UserID,ProductCategory,ProductID,QuantitySold,RevenueGenerated,TransactionTimestamp
1,u1,Books,p1,1,100.00,2024-01-01 09:02:00
2,u2,Books,p1,3,300.00,2024-01-02 09:59:59
3,u2,Books,p2,1,250.00,2024-01-02 00:00:00
4,u3,Books,p3,1,90.00,2024-01-02 23:59:59
5,u3,Books,p4,1,50.00,2024-01-03 23:00:00
6,u3,Sports,p5,1,20.00,2024-01-01 11:00:00
7,u4,Toys,p6,2,60.00,2024-01-01 12:01:00
8,u1,Garden,p7,1,15.00,not-a-time
"""
CATALOG = '''ProductID,ProductName,ProductCategory,Price
p1,Atlas,Books,999.00
p2,Lexicon,Books,240.00
p3,Novel,Books,40.00
p5,Ball,Outdoor,35.00
p6,"Kite, ""large""",Toys,30.00
p7,Trowel,Garden,15.00
p9,Leaflet,Books,5.00
p1,Atlas,Books,100.00
'''


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    base = tmp_path_factory.mktemp("csv")
    out = {}
    for name, text in [("user_activity", ACTIVITY), ("transactions", SALES), ("products", CATALOG)]:
        path = base / f"{name}.csv"
        path.write_text(text)
        out[name] = str(path)
    return out


def test_jobs_from_csv_files(spark, files):
    activity = read_user_activity_files(spark, files["user_activity"]).withColumn(
        "arrived_ts", F.col("activity_ts"))
    sales = read_transactions_files(spark, files["transactions"]).withColumn(
        "arrived_ts", F.col("transaction_ts"))
    catalog = read_products_files(spark, files["products"]).withColumn(
        "catalog_row", F.col("line_no").cast("bigint"))
    top = [(r.user_id, r.interactions) for r in engagement.top_engaged_users(activity, 3).collect()]
    assert top == [("u1", 4), ("u4", 3), ("u2", 2)]
    rates = sorted(tuple(r) for r in conversion.category_conversion_rate(activity, sales).collect())
    assert rates == [("Books", 3, 1, 1 / 3), ("Garden", 1, 0, 0.0), ("Toys", 1, 2, 2.0)]
    hours = sorted(tuple(r) for r in hourly.category_hour_counts(sales).collect())
    assert hours == [("Books", 0, 1), ("Books", 9, 2), ("Books", 23, 2), ("Sports", 11, 1), ("Toys", 12, 1)]
    top3 = [(r.product_category, r.product_id, r.profit)
            for r in revenue.top_profit_products(sales, catalog).orderBy("product_category", "rank").collect()]
    assert top3 == [("Books", "p1", Decimal("300.00")), ("Books", "p3", Decimal("50.00")),
                    ("Books", "p4", Decimal("50.00")), ("Garden", "p7", Decimal("0.00")),
                    ("Sports", "p5", Decimal("-15.00")), ("Toys", "p6", Decimal("30.00"))]
    kite = [r for r in read_products_files(spark, files["products"]).collect() if r.product_id == "p6"][0]
    assert kite.product_name == 'Kite, "large"'


def test_mixed_files_route_by_field_count(spark, files):
    records = read_mixed_record_files(spark, [files["user_activity"], files["transactions"]])
    kinds = {r.kind: 0 for r in records.collect()}
    assert set(kinds) == {"activity", "transaction"}
    assert records.where("kind = 'activity'").count() == 12 and records.where("kind = 'transaction'").count() == 9


def test_strict_validation_fails_on_a_bad_line(spark, files, scratch):
    lines = land_paths(spark, files["transactions"]).withColumn(
        "file_name", F.concat(F.lit("incoming/transactions/x/"), F.col("file_name")))
    feeds.validate_transactions(lines).write.format("noop").mode("overwrite").save()
    bad = lines.unionByName(spark.createDataFrame(
        [("incoming/transactions/x/extra.csv", 1, "9,u9,Books,p1,1,abc,2024-01-01 09:00:00")], lines.schema))
    with pytest.raises(PySparkException):
        feeds.validate_transactions(bad).write.format("noop").mode("overwrite").save()


def test_timestamp_split_keeps_every_seven_field_line(spark, files):
    lines = land_paths(spark, files["transactions"]).withColumn(
        "file_name", F.concat(F.lit("incoming/transactions/x/"), F.col("file_name")))
    valid, rejected = feeds.split_invalid_timestamps(lines)
    assert valid.count() + rejected.count() == 9
    assert {r.raw_timestamp for r in rejected.collect()} == {"TransactionTimestamp", "not-a-time"}


def test_category_hour_label_and_order(spark, files):
    sales = read_transactions_files(spark, files["transactions"])
    labels = sorted({r.category_hour for r in hourly.with_purchase_hour(sales).collect()})
    assert labels == ["Books@00", "Books@09", "Books@23", "Sports@11", "Toys@12"]
    ordered = hourly.order_by_category_hour(hourly.category_hour_counts(sales)).collect()
    assert [(r.product_category, r.hour) for r in ordered] == [
        ("Books", 0), ("Books", 9), ("Books", 23), ("Sports", 11), ("Toys", 12)]


def test_generic_writers_round_trip(spark, files, scratch):
    sales = read_transactions_files(spark, files["transactions"])
    counts = hourly.category_hour_counts(sales).withColumn(
        "key", F.concat_ws("@", "product_category", F.lpad(F.col("hour").cast("string"), 2, "0")))
    write_tsv(counts, f"{scratch}/tsv", "key", "purchases", ["key"])
    text = open([os.path.join(f"{scratch}/tsv", n) for n in sorted(os.listdir(f"{scratch}/tsv"))
                 if n.startswith("part-")][0]).read().splitlines()
    assert text == ["Books@00\t1", "Books@09\t2", "Books@23\t2", "Sports@11\t1", "Toys@12\t1"]
    totals = revenue.product_revenue_totals(sales).groupBy("product_category").agg(
        F.sum("total_revenue").alias("revenue"))
    write_keyed_json(totals, f"{scratch}/json", "product_category",
                     F.to_json(F.array(F.col("revenue").cast("variant"))), header=("Category", "Revenue"))
    text = open([os.path.join(f"{scratch}/json", n) for n in sorted(os.listdir(f"{scratch}/json"))
                 if n.startswith("part-")][0]).read().splitlines()
    assert text[0] == '"Category"\t"Revenue"'
    parsed = {json.loads(k): json.loads(v)[0] for k, v in (x.split("\t") for x in text[1:])}
    assert parsed == {"Books": 790, "Garden": 15, "Sports": 20, "Toys": 60}


def test_parallel_writer_keeps_order_across_part_files(spark, scratch):
    df = spark.range(0, 5000, numPartitions=7).select(
        F.format_string("k%05d", "id").alias("key"), (F.col("id") % 13).alias("n"))
    # Keep the range partitions apart so that the order across part files is exercised.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_tsv(df, f"{scratch}/big", "key", "n", ["key"], single_file=False)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = sorted(n for n in os.listdir(f"{scratch}/big") if n.startswith("part-"))
    assert len(parts) > 1
    text = []
    for name in parts:
        text.extend(open(os.path.join(f"{scratch}/big", name)).read().splitlines())
    assert text == [f"k{i:05d}\t{i % 13}" for i in range(5000)]


def test_catalog_files_bind_columns_by_header(spark, tmp_path):
    # A made-up catalog file whose columns come in another order than usual.
    path = tmp_path / "catalog.csv"
    path.write_text('Price,ProductCategory,ProductID,ProductName\n12.50,Toys,p1,"Kite, red"\n3.00,Books,p2,Atlas\n')
    got = {r.product_id: (r.product_name, r.product_category, str(r.price))
           for r in read_products_files(spark, str(path)).collect()}
    assert got == {"p1": ("Kite, red", "Toys", "12.50"), "p2": ("Atlas", "Books", "3.00")}


def test_catalog_files_with_different_headers(spark, tmp_path):
    # Made-up catalog files: the usual columns, a further one, and one too few; some records are broken on purpose.
    files = {
        "a.csv": 'ProductID,ProductName,ProductCategory,Price\np1,Atlas,Books,3.00\np2,"Kite,\n""red""",Toys,4.00\nx1,short\n',
        "b.csv": 'Brand,ProductID,ProductName,ProductCategory,Price\nAcme,p3,"Ball,\n""big""",Toys,5.00\n,p1,Atlas 2,Books,6.00\n'
                 'x2,Lamp,Home,7.00\n',
        "c.csv": 'ProductID,ProductName,Price\r\np4,Rope,8.00\r\np5,"Tent\n2",\r\nx3,Oar,Boats,9.00'}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    for paths in (str(tmp_path), [str(tmp_path / name) for name in reversed(files)]):
        catalog, rejects = jobs.catalog_import_job(spark, paths, fresh_dir(spark, "catalog"), fresh_dir(spark, "rejects"))
        assert {r.product_id: (r.product_name, r.product_category, r.price and str(r.price)) for r in catalog.collect()} == {
            "p1": ("Atlas 2", "Books", "6.00"), "p2": ('Kite,\n"red"', "Toys", "4.00"),
            "p3": ('Ball,\n"big"', "Toys", "5.00"), "p4": ("Rope", None, "8.00"), "p5": ("Tent\n2", None, None)}
        assert {(r.file_name[-5:], *[x for x in r.fields if x]) for r in rejects.collect()} == {
            ("a.csv", "x1", "short"), ("b.csv", "x2", "Lamp", "Home", "7.00"), ("c.csv", "x3", "Oar", "Boats", "9.00")}


def test_landing_dirty_files_round_trips_exactly(spark, tmp_path):
    from conftest import data_dir
    from helpers import bag
    from shoplens.sources import tables
    from shoplens.sources.files import land_files
    lines = tables.landing_lines(spark, data_dir("odd"))
    pdf = lines.toPandas().sort_values(["file_name", "line_no"])
    for name, group in pdf.groupby("file_name"):
        # Rows equal in file name and line number are copies; a file holds each line once.
        texts = group.drop_duplicates("line_no").sort_values("line_no")["line"]
        target = tmp_path / name
        target.parent.mkdir(parents=True, exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(texts) + "\n")
    landed = land_files(spark, str(tmp_path))
    assert bag(landed.collect()) == bag(lines.dropDuplicates(["file_name", "line_no"]).collect())
    from_files = jobs.engaged_users_from_lines(landed).collect()
    from_table = jobs.engaged_users_from_lines(lines.dropDuplicates(["file_name", "line_no"])).collect()
    assert [tuple(r) for r in from_files] == [tuple(r) for r in from_table]


def test_large_files_are_split_and_numbered_as_a_plain_reader_does(spark, tmp_path):
    # Made-up lines: empty ones, carriage returns, long characters and one line longer than several splits.
    draw = random.Random(4)
    texts = {"a.csv": ["é" * draw.randint(0, 30) + draw.choice(["", ",x", "\r"]) for _ in range(3000)],
             "b.csv": ["1", "", "y" * 9000, "", "", "2"], "c.csv": [""], "d.csv": ["only"]}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode() + (b"" if name in ("a.csv", "d.csv") else b"\n"))
    (tmp_path / "empty.csv").write_bytes(b"")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert spark.read.text(str(tmp_path / "a.csv"), lineSep="\n").rdd.getNumPartitions() > 8
        got = land_paths(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    texts["a.csv"] = "\n".join(texts["a.csv"]).removesuffix("\n").split("\n")
    assert sorted((os.path.basename(row.file_name), row.line_no, row.line) for row in got) == [
        (name, number, line) for name in sorted(texts) for number, line in enumerate(texts[name], 1)]


def test_revenue_job_parses_each_feed_once(spark, scratch):
    from conftest import data_dir
    from shoplens.sources import tables
    parsed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch

    lines = tables.landing_lines(spark, data_dir("sf0.001"))
    seen = lines.mapInArrow(counted, lines.schema)
    jobs.revenue_report_job(seen, f"{scratch}/report", f"{scratch}/quarantine").collect()
    assert parsed.value <= 2 * lines.count()  # a scan for each of the two feeds
    assert spark.read.parquet(f"{scratch}/quarantine").count() == jobs.revenue_quarantine(lines).count()
