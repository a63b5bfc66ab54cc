"""Removing re-delivered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.schemas import ACTIVITY_LOG, SHOP_TRANSACTIONS


def dedupe_activity_log(activity: DataFrame) -> DataFrame:
    """One row per log id: the copy that arrived first.

    Rows sharing log id and arrival time are identical, so the earliest arrival
    picks one row unambiguously; running this on its own output changes nothing.
    """
    rest = [c for c in ACTIVITY_LOG.fieldNames() if c not in ("log_id", "arrived_ts")]
    first = F.min(F.struct("arrived_ts", *rest))
    return (activity.groupBy("log_id").agg(first.alias("r"))
            .select("log_id", *[F.col(f"r.{c}").alias(c) for c in rest], F.col("r.arrived_ts")))


def dedupe_transactions(sales: DataFrame) -> DataFrame:
    """One row per distinct sale row (all eight columns, nulls equal).  Distinct
    sales that share a reused transaction id are all kept."""
    return sales.dropDuplicates(SHOP_TRANSACTIONS.fieldNames())


DEDUPE_ACTIVITY_LOG_SQL = """
SELECT log_id, user_id, activity_type, product_id, activity_ts, arrived_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY arrived_ts) AS rn FROM activity_log) AS r
WHERE rn = 1"""

DEDUPE_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM shop_transactions"
