"""The shop's four report jobs end to end, from landed feed lines to text output.

Each ``*_job`` function reads the landed lines (``file_name, line_no, line``),
computes its result as a DataFrame, writes the text report the job has always
produced and returns the result.  The underlying ``*_from_lines`` functions are
the analyses alone, for callers that want the DataFrame without the write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.activity import INTERACTION, PURCHASE, activity_class
from shoplens.functions.fields import comma_fields, field
from shoplens.operators.engagement import top_n
from shoplens.operators.hourly import peak_hours
from shoplens.operators.revenue import nest_revenue_report
from shoplens.session import stored
from shoplens.sources import feeds
from shoplens.sources.files import csv_rejects, read_products_files
from shoplens.sources.writers import (
    category_hour_key, conversion_rate_lines, count_line, read_category_hour_lines, read_count_lines,
    read_revenue_report_lines, revenue_report_lines, write_conversion_rate_lines, write_lines,
)


# ------------------------------------------------------------------ engagement

def engaged_user_counts_from_lines(lines: DataFrame) -> DataFrame:
    """Activity feed lines per user (field 2 as written; the empty string is a
    user), keeping lines with two or more fields and no 'LogID' prefix."""
    kept = feeds.keep_rows_with_user(feeds.drop_header_rows(feeds.feed_lines(lines, feeds.ACTIVITY_FEED),
                                                            "LogID"))
    return (kept.select(field(comma_fields("line"), 2).alias("user_id"))
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("interactions")))


def engaged_users_from_lines(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the most activity feed lines."""
    return top_n(engaged_user_counts_from_lines(lines), n)


def engaged_users_job(lines: DataFrame, out_path: str, n: int = 10) -> DataFrame:
    """Write ``user<TAB>count`` lines of the top ``n`` users in rank order and
    return the written lines parsed back."""
    top = engaged_users_from_lines(lines, n)
    write_lines(top.select(count_line(F.col("user_id"), F.col("interactions")).alias("line"),
                           "interactions", "user_id"),
                out_path, [F.desc("interactions"), F.asc("user_id")])
    return read_count_lines(lines.sparkSession, out_path, "user_id", "interactions")


# ------------------------------------------------------------------ conversion

def conversion_rates_from_lines(lines: DataFrame) -> DataFrame:
    """Conversion rate per category from activity and sales feed lines read as one
    input.  Five-field lines are activity, seven-field lines are sales giving field
    4's product the category in field 3; the last sale line by (file_name,
    line_no) decides a product's category."""
    records = feeds.read_mixed_records(lines)
    f = F.col("fields")
    cls = activity_class(field(f, 3))
    counts = (records.where((F.col("kind") == "activity") & cls.isNotNull())
              .groupBy(field(f, 4).alias("product_id"))
              .agg(F.count_if(cls == INTERACTION).alias("interactions"),
                   F.count_if(cls == PURCHASE).alias("purchases")))
    # The last line of each file first: a hash aggregate, after which few rows are left to rank.
    last_lines = (records.where(F.col("kind") == "transaction")
                  .groupBy(field(f, 4).alias("product_id"), field(f, 3).alias("product_category"), "file_name")
                  .agg(F.max("line_no").alias("line_no")))
    categories = last_lines.groupBy("product_id").agg(
        F.max_by("product_category", F.struct("file_name", "line_no")).alias("product_category"))
    totals = (categories.join(counts, "product_id")
              .groupBy("product_category")
              .agg(F.sum("interactions").cast("bigint").alias("interactions"),
                   F.sum("purchases").cast("bigint").alias("purchases")))
    return (totals.where(F.col("interactions") > 0)
            .withColumn("conversion_rate", F.col("purchases").cast("double") / F.col("interactions")))


def conversion_rate_job(lines: DataFrame, out_path: str) -> DataFrame:
    """Write the label row, then ``JSON category<TAB>JSON rate`` per category.
    The written lines hold no counts, so the rates are returned from a table of their
    own; :func:`read_conversion_rate_lines` parses the written file."""
    rates = stored(conversion_rates_from_lines(lines), "conversion-rates")
    write_conversion_rate_lines(conversion_rate_lines(rates), out_path)
    return rates


# --------------------------------------------------------------------- catalog

def catalog_import_job(spark: SparkSession, paths: str | list[str], out_path: str,
                       rejects_path: str) -> tuple[DataFrame, DataFrame]:
    """Read catalog CSV files and store each product's last entry as a table; return it and,
    as a second table, the records whose number of fields differs from their file's header."""
    (read_products_files(spark, paths).select("product_id", "product_name", "product_category", "price")
     .write.parquet(out_path))
    csv_rejects(spark, paths).write.parquet(rejects_path)
    return spark.read.parquet(out_path), spark.read.parquet(rejects_path)


# ---------------------------------------------------------------------- hourly

def hourly_purchases_from_lines(lines: DataFrame) -> DataFrame:
    """Accepted sale lines per (category, hour), ordered by category and hour.

    A line is accepted when it has seven fields once trailing empty fields are
    dropped and field 7 starts with a leniently readable time; hours roll over
    (hour 25 is hour 1) and the date is not checked."""
    valid, _ = feeds.split_invalid_timestamps(lines)
    return (valid.groupBy("product_category", "hour").agg(F.count(F.lit(1)).alias("purchases"))
            .orderBy("product_category", "hour"))


def _write_category_hours(counts: DataFrame, out_path: str) -> None:
    write_lines(counts.select(count_line(category_hour_key(F.col("product_category"), F.col("hour")),
                                         F.col("purchases")).alias("line"),
                              "product_category", "hour"),
                out_path, ["product_category", "hour"])


def hourly_purchases_job(lines: DataFrame, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``Category@HH<TAB>count`` lines; return the written counts parsed
    back and, as a side output, the seven-field lines whose time could not be read."""
    _write_category_hours(hourly_purchases_from_lines(lines), out_path)
    written = read_category_hour_lines(lines.sparkSession, out_path).orderBy("product_category", "hour")
    return written, feeds.transaction_timestamp_rejects(lines)


def peak_hours_from_lines(lines: DataFrame) -> DataFrame:
    """Each category's busiest hour or hours, counting as the hourly job does."""
    return peak_hours(hourly_purchases_from_lines(lines))


def peak_hours_job(lines: DataFrame, out_path: str) -> DataFrame:
    """Write ``Category@HH<TAB>count`` lines of every category's peak hours and
    return them parsed back."""
    _write_category_hours(peak_hours_from_lines(lines), out_path)
    return read_category_hour_lines(lines.sparkSession, out_path)


# --------------------------------------------------------------------- revenue

def revenue_records(lines: DataFrame) -> DataFrame:
    """What the revenue job takes from the sales and catalog feeds, a row per line.

    A usable line has its product, ``amount`` (a sale's revenue or a catalog price) and, for a
    sale, the category.  Any other line, headers apart, has a ``reason`` and its text instead.
    """
    def parsed(checked: DataFrame, fields: str, category: Column, product: int, amount: int) -> DataFrame:
        fine = F.col("reason").isNull()
        return checked.select("file_name", "line_no", "reason", F.when(~fine, F.col("line")).alias("line"),
                              F.when(fine, category).alias("product_category"),
                              F.when(fine, field(F.col(fields), product)).alias("product_id"),
                              F.when(fine, field(F.col(fields), amount).try_cast("decimal(38,10)")).alias("amount"))

    sales = parsed(feeds.checked_sale_lines(lines), "fields", field(F.col("fields"), 3), 4, 6)
    catalog = parsed(feeds.checked_catalog_records(lines), "values", F.lit(None).cast("string"), 1, 4)
    return (sales.withColumn("feed", F.lit(feeds.SALES_FEED))
            .unionByName(catalog.withColumn("feed", F.lit(feeds.CATALOG_FEED))))


def _set_aside(records: DataFrame) -> DataFrame:
    return records.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def revenue_quarantine(lines: DataFrame) -> DataFrame:
    """Sale and catalog lines the revenue job sets aside, with the reason."""
    return _set_aside(revenue_records(lines))


def _revenue_report(records: DataFrame, k: int) -> DataFrame:
    usable = records.where(F.col("reason").isNull())
    totals = (usable.where(F.col("feed") == feeds.SALES_FEED)
              .groupBy("product_category", "product_id")
              .agg(F.sum("amount").cast("decimal(28,2)").alias("total_revenue"),
                   F.count(F.lit(1)).alias("transactions"))
              .withColumn("avg_revenue", F.col("total_revenue").cast("double") / F.col("transactions")))
    prices = (usable.where(F.col("feed") == feeds.CATALOG_FEED).groupBy("product_id")
              .agg(F.max_by("amount", F.struct("file_name", "line_no")).cast("decimal(18,2)").alias("price")))
    profit = (totals.join(prices, "product_id", "left")
              .withColumn("price", F.coalesce("price", F.lit(0).cast("decimal(18,2)")))
              .withColumn("profit", (F.col("total_revenue") - F.col("price")).cast("decimal(29,2)")))
    return nest_revenue_report(profit, k)


def revenue_report_from_lines(lines: DataFrame, k: int = 3, strict: bool = False) -> DataFrame:
    """Per category: product revenue totals and averages and the ``k`` most
    profitable products, from sale and catalog feed lines.  A product's price is
    its last valid catalog entry by (file_name, line_no), or 0.  Malformed sale
    lines are set aside (see :func:`revenue_quarantine`), or with ``strict`` make
    the query fail."""
    if strict:
        feeds.validate_transactions(lines).write.format("noop").mode("overwrite").save()
    return _revenue_report(revenue_records(lines), k)


def revenue_report_job(lines: DataFrame, out_path: str, quarantine_path: str,
                       k: int = 3) -> DataFrame:
    """Write ``JSON category<TAB>JSON report`` lines and the quarantined lines;
    return the written report parsed back.  The feeds are parsed once, into a table
    that both are made from."""
    records = stored(revenue_records(lines), "revenue-records")
    write_lines(revenue_report_lines(_revenue_report(records, k)), out_path, ["product_category"], single_file=False)
    _set_aside(records).write.mode("errorifexists").parquet(quarantine_path)
    return read_revenue_report_lines(lines.sparkSession, out_path)


ENGAGED_USERS_JOB_SQL = """
SELECT string_split(line, ',')[2] AS user_id, count(*) AS interactions
FROM landing_lines
WHERE starts_with(file_name, 'incoming/user_activity/') AND NOT starts_with(line, 'LogID')
  AND len(string_split(regexp_replace(line, ',+$', ''), ',')) >= 2
GROUP BY 1 ORDER BY interactions DESC, user_id LIMIT 10"""

CONVERSION_RATE_JOB_SQL = """
WITH r AS (
  SELECT file_name, line_no, string_split(line, ',') AS f FROM landing_lines
  WHERE starts_with(file_name, 'incoming/user_activity/') OR starts_with(file_name, 'incoming/transactions/')),
cats AS (
  SELECT f[4] AS product_id, arg_max(f[3], (file_name, line_no)) AS product_category
  FROM r WHERE len(f) = 7 GROUP BY 1),
counts AS (
  SELECT f[4] AS product_id,
         count(*) FILTER (WHERE f[3] IN ('browse', 'add_to_cart')) AS interactions,
         count(*) FILTER (WHERE f[3] = 'purchase') AS purchases
  FROM r WHERE len(f) = 5 GROUP BY 1),
totals AS (
  SELECT c.product_category, CAST(sum(n.interactions) AS BIGINT) AS interactions,
         CAST(sum(n.purchases) AS BIGINT) AS purchases
  FROM cats c JOIN counts n ON c.product_id = n.product_id GROUP BY 1)
SELECT product_category, interactions, purchases, CAST(purchases AS DOUBLE) / interactions AS conversion_rate
FROM totals WHERE interactions > 0"""

HOURLY_PURCHASES_JOB_SQL = """
WITH l AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM landing_lines
           WHERE starts_with(file_name, 'incoming/transactions/')),
p AS (SELECT f[3] AS product_category,
             regexp_extract(f[7], '^(\\d{1,4})-(\\d{1,2})-(\\d{1,2}) (\\d{1,2}):(\\d{1,2}):(\\d{1,2})(\\D|$)',
                            ['y', 'mo', 'd', 'h', 'mi', 's', 'rest']) AS t
      FROM l WHERE len(f) = 7
        AND regexp_matches(f[7], '^\\d{1,4}-\\d{1,2}-\\d{1,2} \\d{1,2}:\\d{1,2}:\\d{1,2}(\\D|$)'))
SELECT product_category,
       CAST(((CAST(t.h AS INTEGER) * 3600 + CAST(t.mi AS INTEGER) * 60 + CAST(t.s AS INTEGER)) // 3600) % 24
            AS INTEGER) AS hour,
       count(*) AS purchases
FROM p GROUP BY 1, 2 ORDER BY 1, 2"""

PEAK_HOURS_JOB_SQL = f"""
WITH counts AS ({HOURLY_PURCHASES_JOB_SQL})
SELECT * FROM counts c
WHERE purchases = (SELECT max(purchases) FROM counts d WHERE d.product_category = c.product_category)"""

REVENUE_QUARANTINE_SQL = """
WITH s AS (SELECT file_name, line_no, line, string_split(line, ',') AS f FROM landing_lines
           WHERE starts_with(file_name, 'incoming/transactions/') AND NOT contains(line, 'TransactionID'))
SELECT file_name, line_no, CASE WHEN len(f) <> 7 THEN 'field_count' ELSE 'revenue' END AS reason, line
FROM s WHERE len(f) <> 7 OR NOT regexp_full_match(f[6], '-?\\d+(\\.\\d+)?')
UNION ALL
SELECT file_name, line_no, reason, line FROM (""" + feeds.CATALOG_VALIDATION_ERRORS_SQL + ") AS c"

REVENUE_REPORT_JOB_SQL = f"""
WITH s AS (
  SELECT string_split(line, ',') AS f FROM landing_lines
  WHERE starts_with(file_name, 'incoming/transactions/') AND NOT contains(line, 'TransactionID')),
totals AS (
  SELECT f[3] AS product_category, f[4] AS product_id,
         CAST(sum(CAST(f[6] AS DECIMAL(38,10))) AS DECIMAL(28,2)) AS total_revenue, count(*) AS n
  FROM s WHERE len(f) = 7 AND regexp_full_match(f[6], '-?\\d+(\\.\\d+)?')
  GROUP BY 1, 2),
entries AS (
  SELECT file_name, line_no, {feeds._csv_field_sql(1)} AS product_id, {feeds._csv_field_sql(4)} AS price_text
  FROM landing_lines
  WHERE starts_with(file_name, 'incoming/products/') AND line <> '{feeds.CATALOG_HEADER}'
    AND regexp_full_match(line, '{feeds._CSV_RECORD4_RE2[1:-1]}')),
prices AS (
  SELECT product_id, CAST(arg_max(CAST(price_text AS DECIMAL(38,10)), (file_name, line_no)) AS DECIMAL(18,2)) AS price
  FROM entries WHERE regexp_full_match(price_text, '-?\\d+(\\.\\d+)?') GROUP BY 1),
profit AS (
  SELECT t.product_category, t.product_id, t.total_revenue,
         CAST(t.total_revenue AS DOUBLE) / t.n AS avg_revenue,
         CAST(t.total_revenue - coalesce(p.price, 0) AS DECIMAL(29,2)) AS profit
  FROM totals t LEFT JOIN prices p ON t.product_id = p.product_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY profit DESC, product_id) AS rn
  FROM profit)
SELECT product_category,
       list({{'product_id': product_id, 'total_revenue': total_revenue}} ORDER BY product_id)
         AS total_revenue_per_product,
       list({{'product_id': product_id, 'avg_revenue': avg_revenue}} ORDER BY product_id)
         AS average_revenue_per_product,
       list({{'total_revenue': total_revenue, 'product_id': product_id, 'avg_revenue': avg_revenue,
              'profit': profit}} ORDER BY rn) FILTER (WHERE rn <= 3) AS top_products
FROM ranked GROUP BY product_category"""
