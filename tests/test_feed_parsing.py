"""Line-level rules of the raw feeds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions.fields import comma_fields_trimmed, csv_fields
from shoplens.plans import jobs
from shoplens.schemas import LANDING_LINES
from shoplens.sources import feeds

ACT = "incoming/user_activity/2024-01-01/chunk-00000001.csv"
TX = "incoming/transactions/2024-01-01/chunk-00000001.csv"
CAT = "incoming/products/2024-01-01/chunk-00000001.csv"


def lines(spark, file_name, texts):
    return spark.createDataFrame([(file_name, i + 1, t) for i, t in enumerate(texts)], LANDING_LINES)


@pytest.mark.parametrize("line,fields", [
    ('p6,"Kite, ""large""",Toys,30.00', ["p6", 'Kite, "large"', "Toys", "30.00"]),
    ('a,,b', ["a", "", "b"]), (',a', ["", "a"]), ('a,', ["a", ""]), ('', [""]),
    ('"x",y', ["x", "y"]), ('ab"c,d', ['ab"c', "d"]), ('" spaced ",z', [" spaced ", "z"]),
])
def test_quoted_csv(spark, line, fields):
    assert spark.range(1).select(csv_fields(F.lit(line)).alias("f")).first().f == fields


@pytest.mark.parametrize("line,count", [("1,u1,,", 2), ("1,,", 1), ("", 1), ("a,b,\r", 3), ("1,u1", 2)])
def test_trailing_empty_fields_dropped(spark, line, count):
    assert spark.range(1).select(F.size(comma_fields_trimmed(F.lit(line))).alias("n")).first().n == count


def test_engagement_job_acceptance(spark):
    # Made-up feed lines covering each acceptance rule of the engagement job.
    data = lines(spark, ACT, [
        "LogID,UserID,ActivityType,ProductID,ActivityTimestamp", "", "1,,", "1,u1",
        "1,,browse,p1,2024-01-01 00:00:00", "1,u1,browse,p1,", "1,u1, browse,p1,2024-01-01 00:00:00",
        "1,u1,browse,p1,2024-01-01 00:00:00,x,y", "LogID again"])
    got = {r.user_id: r.interactions for r in jobs.engaged_users_from_lines(data).collect()}
    assert got == {"u1": 4, "": 1}
    rejects = {r.line_no: r.reason for r in feeds.activity_feed_rejects(data).collect()}
    assert rejects == {1: "header", 2: "no_user", 3: "no_user", 9: "header"}


def test_sales_rules_per_job(spark):
    # Made-up sale lines: one per acceptance rule of the revenue and hourly jobs.
    data = lines(spark, TX, [
        "TransactionID,UserID,ProductCategory,ProductID,QuantitySold,RevenueGenerated,TransactionTimestamp",
        "", "1,u1,Books,p1,1,abc,2024-01-01 09:00:00", "1,u1,Books,p1,x,-5.00,2024-01-01 09:00:00",
        "1,u1,Books,p1,1,5.00,", "1,u1,Books,p1,1,5.00,2024-01-01 09:00:00,",
        '1,u1,"Home, Garden",p1,1,5.00,2024-01-01 09:00:00'])
    errors = {r.line_no: r.reason for r in feeds.transaction_validation_errors(data).collect()}
    assert errors == {2: "field_count", 3: "revenue", 6: "field_count", 7: "field_count"}
    hourly = {(r.product_category, r.hour): r.purchases
              for r in jobs.hourly_purchases_from_lines(data).collect()}
    assert hourly == {("Books", 9): 3}
    rejected = {r.line_no for r in feeds.transaction_timestamp_rejects(data).collect()}
    assert rejected == {1}
    typed = {r.line_no: (r.quantity, r.revenue) for r in feeds.read_transactions(data).collect()}
    assert typed[4][0] is None and str(typed[4][1]) == "-5.00" and typed[3][1] is None


def test_catalog_last_entry_wins_and_quotes_unfold(spark):
    # Made-up catalog lines, including a quoted name with a comma and doubled quotes.
    data = lines(spark, CAT, [
        "ProductID,ProductName,ProductCategory,Price", 'p6,"Kite, ""large""",Toys,30.00',
        "p6,Kite,Toys,N/A", "p7,Trowel,Garden,12,50", "p8, Spade ,Garden,9.99"])
    products = {r.product_id: r for r in feeds.read_products(data).collect()}
    assert products["p6"].price is None and products["p6"].line_no == 3
    assert products["p8"].product_name == " Spade "
    assert "p7" not in products
    errors = {r.line_no: r.reason for r in feeds.catalog_validation_errors(data).collect()}
    assert errors == {3: "price", 4: "field_count"}
    priced = jobs.revenue_report_from_lines(lines(spark, TX, ["1,u1,Toys,p6,1,40.00,2024-01-01 09:00:00"])
                                            .unionByName(data)).first()
    assert str(priced.top_products[0].profit) == "10.00"


def test_mixed_records_route_by_field_count(spark):
    data = lines(spark, ACT, ["1,u1,browse,p1,ts", "1,u1,Books,p1,1,2.00,ts", "1,u1", ""])
    kinds = {r.line_no: (r.kind, len(r.fields)) for r in feeds.read_mixed_records(data).collect()}
    assert kinds == {1: ("activity", 5), 2: ("transaction", 7)}


def test_landing_raw_files_round_trip(spark, scratch):
    import os
    folder = os.path.join(scratch, "incoming", "transactions", "2024-01-01")
    os.makedirs(folder)
    with open(os.path.join(folder, "chunk-00000001.csv"), "w", newline="") as fh:
        fh.write("TransactionID,UserID\n1,u1\r\n\n2,u2\n")
    from shoplens.sources.files import land_files
    got = [(r.file_name, r.line_no, r.line) for r in land_files(spark, scratch).orderBy("line_no").collect()]
    name = "incoming/transactions/2024-01-01/chunk-00000001.csv"
    assert got == [(name, 1, "TransactionID,UserID"), (name, 2, "1,u1\r"), (name, 3, ""), (name, 4, "2,u2")]


def test_conversion_job_routes_odd_lines(spark):
    # Made-up activity and sales lines covering each routing rule of the conversion job.
    acts = lines(spark, ACT, [
        "LogID,UserID,ActivityType,ProductID,ActivityTimestamp",
        "1,u1", "1,,browse,p1,2024-01-01 00:00:00", "2,u1, browse,p1,2024-01-01 00:00:00",
        "3,u1,purchase,p1,", "4,u1,browse,p1,2024-01-01 00:00:00,x,y"])
    sales = lines(spark, TX, [
        "TransactionID,UserID,ProductCategory,ProductID,QuantitySold,RevenueGenerated,TransactionTimestamp",
        "1,u1,Books,p1,1,5.00,2024-01-01 09:00:00", "2,u1,Books,p1,1,5.00,2024-01-01 09:00:00,",
        '3,u1,"Home, Garden",p1,1,5.00,2024-01-01 09:00:00'])
    got = {r.product_category: (r.interactions, r.purchases)
           for r in jobs.conversion_rates_from_lines(acts.unionByName(sales)).collect()}
    # p1's last sale line is the 7-field activity line, whose category field is 'browse'.
    assert got == {"browse": (1, 1)}
    only_sales = {r.product_category: (r.interactions, r.purchases)
                  for r in jobs.conversion_rates_from_lines(
                      acts.where(F.col("line_no") != 6).unionByName(sales)).collect()}
    assert only_sales == {"Books": (1, 1)}
