"""Explicit schemas of the shop tables.  Nothing is inferred on read."""

from pyspark.sql.types import (
    ArrayType, BooleanType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)

AMOUNT = DecimalType(18, 2)

ACTIVITY_LOG = StructType([
    StructField("log_id", StringType()),
    StructField("user_id", StringType()),
    StructField("activity_type", StringType()),
    StructField("product_id", StringType()),
    StructField("activity_ts", TimestampNTZType()),
    StructField("arrived_ts", TimestampNTZType()),
])

SHOP_TRANSACTIONS = StructType([
    StructField("transaction_id", StringType()),
    StructField("user_id", StringType()),
    StructField("product_category", StringType()),
    StructField("product_id", StringType()),
    StructField("quantity", IntegerType()),
    StructField("revenue", AMOUNT),
    StructField("transaction_ts", TimestampNTZType()),
    StructField("arrived_ts", TimestampNTZType()),
])

PRODUCTS = StructType([
    StructField("product_id", StringType()),
    StructField("product_name", StringType()),
    StructField("product_category", StringType()),
    StructField("price", AMOUNT),
    StructField("catalog_row", LongType()),
])

LANDING_LINES = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

TABLES = {
    "activity_log": ACTIVITY_LOG,
    "shop_transactions": SHOP_TRANSACTIONS,
    "products": PRODUCTS,
    "landing_lines": LANDING_LINES,
}

__all__ = [
    "ACTIVITY_LOG", "SHOP_TRANSACTIONS", "PRODUCTS", "LANDING_LINES", "TABLES", "AMOUNT",
    "ArrayType", "BooleanType", "StringType", "LongType", "IntegerType",
]
