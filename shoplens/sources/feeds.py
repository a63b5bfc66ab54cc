"""Parsing raw lines of the incoming CSV feed files.

Landed files are held as a table of lines (``file_name, line_no, line``), where
``file_name`` is ``incoming/<feed>/<yyyy-mm-dd>/chunk-<n>.csv`` and ``feed`` is
``user_activity``, ``transactions`` or ``products``.  Each function here selects one
feed with a prefix filter on ``file_name`` (pushed down to the Parquet scan) and
parses every line independently, so the work is a narrow map with no shuffle,
except where a feed keeps only the last entry of a product.

Acceptance rules differ per consumer and are kept as they are:

* the engagement job keeps activity lines with at least two fields once trailing
  empty fields are dropped, and drops lines starting with ``LogID``;
* the revenue job needs sale lines of exactly seven fields (empty fields kept)
  with a decimal revenue, and catalog records of four quoted-CSV fields;
* the hourly job needs seven fields (trailing empties dropped) and a leniently
  readable time;
* the conversion job routes lines by field count, whatever their file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.fields import (
    comma_fields, comma_fields_trimmed, csv_fields, csv_tokens, field,
)
from shoplens.functions.parsing import (
    DECIMAL_PATTERN, LENIENT_TS_PATTERN, lenient_hour, parse_int, parse_money, strict_timestamp,
)

ACTIVITY_FEED = "user_activity"
SALES_FEED = "transactions"
CATALOG_FEED = "products"

# Header lines of the three feeds, as the files carry them.
ACTIVITY_HEADER = "LogID,UserID,ActivityType,ProductID,ActivityTimestamp"
SALES_HEADER = ("TransactionID,UserID,ProductCategory,ProductID,QuantitySold,"
                "RevenueGenerated,TransactionTimestamp")
CATALOG_HEADER = "ProductID,ProductName,ProductCategory,Price"

ACTIVITY_FIELDS = 5
SALES_FIELDS = 7
CATALOG_FIELDS = 4


def feed_lines(lines: DataFrame, *feeds: str) -> DataFrame:
    """Lines of files under ``incoming/<feed>/`` for the given feeds."""
    cond = None
    for feed in feeds:
        c = F.col("file_name").startswith(f"incoming/{feed}/")
        cond = c if cond is None else (cond | c)
    return lines.where(cond)


def file_feed(file_name: str = "file_name"):
    """The feed named by a landed file's path (its second '/'-separated part)."""
    return F.get(F.split(F.col(file_name), "/", -1), 1)


# ------------------------------------------------------------------ row filters

def drop_header_rows(lines: DataFrame, token: str, match: str = "prefix") -> DataFrame:
    """Drop header lines anywhere in the input: lines starting with ``token``
    (``match='prefix'``), containing it (``'contains'``) or equal to it
    (``'equal'``)."""
    line = F.col("line")
    is_header = {"prefix": line.startswith(token), "contains": line.contains(token),
                 "equal": line == token}[match]
    return lines.where(~is_header)


def keep_rows_with_user(lines: DataFrame) -> DataFrame:
    """Keep lines with at least two fields once trailing empty fields are dropped;
    the second field is the user, even when empty."""
    return lines.where(F.size(comma_fields_trimmed("line")) >= 2)


def keep_complete_rows(lines: DataFrame, n: int, trailing_empty: bool = True) -> DataFrame:
    """Keep lines with exactly ``n`` comma fields, counting trailing empty fields
    (``trailing_empty=True``) or not."""
    parts = comma_fields("line") if trailing_empty else comma_fields_trimmed("line")
    return lines.where(F.size(parts) == n)


# ---------------------------------------------------------------- activity feed

def parse_user_activity(lines: DataFrame) -> DataFrame:
    """Typed activity rows from activity lines of any source, as the engagement
    job accepts them: no 'LogID' header, two or more fields.  Fields 1-4 are kept
    exactly as written (null when the line is shorter); ``activity_ts`` is field 5
    when it is exactly 'yyyy-MM-dd HH:mm:ss' and valid."""
    parts = comma_fields("line")
    kept = keep_rows_with_user(drop_header_rows(lines, "LogID"))
    return kept.select("file_name", "line_no",
                       field(parts, 1).alias("log_id"), field(parts, 2).alias("user_id"),
                       field(parts, 3).alias("activity_type"), field(parts, 4).alias("product_id"),
                       strict_timestamp(field(parts, 5)).alias("activity_ts"))


def read_user_activity(lines: DataFrame) -> DataFrame:
    """Typed activity rows from the activity feed of a landed-lines table."""
    return parse_user_activity(feed_lines(lines, ACTIVITY_FEED))


def activity_feed_rejects(lines: DataFrame) -> DataFrame:
    """Activity feed lines the engagement job drops: ``header`` for lines starting
    with 'LogID', ``no_user`` for lines with fewer than two fields."""
    line = F.col("line")
    reason = (F.when(line.startswith("LogID"), F.lit("header"))
              .when(F.size(comma_fields_trimmed(line)) < 2, F.lit("no_user")))
    return (feed_lines(lines, ACTIVITY_FEED).withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "line"))


# ------------------------------------------------------------------- sales feed

def _not_sales_header():
    return ~F.col("line").contains("TransactionID")


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Typed sale rows from sales lines of any source: lines of exactly seven comma
    fields (empty fields kept), headers dropped, unparseable values left null."""
    parts = comma_fields("line")
    kept = keep_complete_rows(drop_header_rows(lines, "TransactionID", "contains"), SALES_FIELDS)
    return kept.select("file_name", "line_no",
                       field(parts, 1).alias("transaction_id"), field(parts, 2).alias("user_id"),
                       field(parts, 3).alias("product_category"), field(parts, 4).alias("product_id"),
                       parse_int(field(parts, 5)).alias("quantity"),
                       parse_money(field(parts, 6)).alias("revenue"),
                       strict_timestamp(field(parts, 7)).alias("transaction_ts"))


def read_transactions(lines: DataFrame) -> DataFrame:
    """Typed sale rows from the sales feed of a landed-lines table."""
    return parse_transactions(feed_lines(lines, SALES_FEED))


def validate_transactions(lines: DataFrame) -> DataFrame:
    """Sales feed lines for a strict run: the query fails on the first non-header
    line without seven fields or with a non-decimal revenue, naming its file and
    line.  Use :func:`transaction_validation_errors` to list them instead."""
    parts = comma_fields("line")
    ok = (F.size(parts) == SALES_FIELDS) & F.coalesce(field(parts, 6).rlike(DECIMAL_PATTERN), F.lit(False))
    message = F.concat(F.lit("invalid sales line "), F.col("file_name"), F.lit(":"),
                       F.col("line_no").cast("string"))
    checked = F.when(ok, F.lit(True)).otherwise(F.raise_error(message))
    return drop_header_rows(feed_lines(lines, SALES_FEED), "TransactionID", "contains").where(checked)


def checked_sale_lines(lines: DataFrame) -> DataFrame:
    """Sales feed lines other than headers with their ``fields`` and the ``reason`` why the
    revenue job cannot sum them: ``field_count`` when the line has not exactly seven fields,
    ``revenue`` when field 6 is not decimal, or null."""
    parts = comma_fields("line")
    reason = (F.when(F.size(parts) != SALES_FIELDS, F.lit("field_count"))
              .when(~F.coalesce(field(parts, 6).rlike(DECIMAL_PATTERN), F.lit(False)),
                    F.lit("revenue")))
    return (feed_lines(lines, SALES_FEED).where(_not_sales_header())
            .select("file_name", "line_no", "line", parts.alias("fields"), reason.alias("reason")))


def transaction_validation_errors(lines: DataFrame) -> DataFrame:
    """Sales feed lines that the revenue job cannot sum, with the reason."""
    return (checked_sale_lines(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", F.size("fields").alias("field_count"), "line"))


def hourly_sales_fields(lines: DataFrame) -> DataFrame:
    """Sales feed lines with exactly seven fields once trailing empty fields are
    dropped, as the hourly job reads them: ``fields`` holds the split."""
    parts = comma_fields_trimmed("line")
    return (feed_lines(lines, SALES_FEED).withColumn("fields", parts)
            .where(F.size("fields") == SALES_FIELDS))


def split_invalid_timestamps(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Seven-field sales lines split by whether the hourly job can read their time:
    ``(valid, rejected)``.  Valid rows carry ``product_category`` and ``hour``;
    rejected ones ``raw_timestamp`` and the whole line (headers land there too)."""
    raw = field(F.col("fields"), 7)
    readable = F.coalesce(raw.rlike(LENIENT_TS_PATTERN), F.lit(False))
    sales = hourly_sales_fields(lines)
    valid = sales.where(readable).select(
        "file_name", "line_no", field(F.col("fields"), 3).alias("product_category"),
        lenient_hour(raw).alias("hour"))
    rejected = sales.where(~readable).select("file_name", "line_no", raw.alias("raw_timestamp"), "line")
    return valid, rejected


def transaction_timestamp_rejects(lines: DataFrame) -> DataFrame:
    """Seven-field sales lines whose time the hourly job cannot read (headers
    included), with the raw timestamp text."""
    return split_invalid_timestamps(lines)[1]


# ----------------------------------------------------------------- catalog feed

def catalog_records(lines: DataFrame, feed_only: bool = True) -> DataFrame:
    """Catalog lines other than the header, with their quoted-CSV ``values``;
    ``feed_only`` keeps only files of the catalog feed."""
    source = feed_lines(lines, CATALOG_FEED) if feed_only else lines
    return drop_header_rows(source, CATALOG_HEADER, "equal").withColumn("values", csv_fields("line"))


def catalog_entries(records: DataFrame) -> DataFrame:
    """All four-field catalog records, typed; ``records`` come from :func:`catalog_records`.
    ``price`` is null unless the field is money text with at most two decimals."""
    v = F.col("values")
    return (records.where(F.size(v) == CATALOG_FIELDS)
            .select(field(v, 1).alias("product_id"), field(v, 2).alias("product_name"),
                    field(v, 3).alias("product_category"),
                    parse_money(field(v, 4)).alias("price"), "file_name", "line_no"))


def parse_products(records: DataFrame) -> DataFrame:
    """Each product's last entry in the catalog by (file_name, line_no)."""
    last = F.max_by(F.struct("product_name", "product_category", "price", "file_name", "line_no"),
                    F.struct("file_name", "line_no"))
    return (catalog_entries(records).groupBy("product_id").agg(last.alias("r"))
            .select("product_id", "r.product_name", "r.product_category", "r.price",
                    "r.file_name", "r.line_no"))


def read_products(lines: DataFrame) -> DataFrame:
    """The catalog feed as quoted CSV, keeping each product's last record."""
    return parse_products(catalog_records(lines))


def checked_catalog_records(lines: DataFrame) -> DataFrame:
    """Catalog records with the ``reason`` why the revenue job cannot use them: ``field_count``
    unless the record has exactly four fields, ``price`` when the price is not decimal, or null."""
    v = F.col("values")
    reason = (F.when(F.size(v) != CATALOG_FIELDS, F.lit("field_count"))
              .when(~F.coalesce(field(v, 4).rlike(DECIMAL_PATTERN), F.lit(False)), F.lit("price")))
    return catalog_records(lines).withColumn("reason", reason)


def catalog_validation_errors(lines: DataFrame) -> DataFrame:
    """Catalog feed lines the revenue job cannot use, with the reason."""
    return (checked_catalog_records(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "line"))


# ---------------------------------------------------------------- mixed records

def route_mixed_records(lines: DataFrame) -> DataFrame:
    """Route lines by field count: 5 fields is ``activity``, 7 is ``transaction``,
    whichever file they came from; other lines are dropped."""
    parts = comma_fields("line")
    kind = (F.when(F.size(parts) == ACTIVITY_FIELDS, F.lit("activity"))
            .when(F.size(parts) == SALES_FIELDS, F.lit("transaction")))
    return (lines.select("file_name", "line_no", kind.alias("kind"), parts.alias("fields"))
            .where(F.col("kind").isNotNull()))


def read_mixed_records(lines: DataFrame) -> DataFrame:
    """Activity and sales feed lines read as one input and routed by field count."""
    return route_mixed_records(feed_lines(lines, ACTIVITY_FEED, SALES_FEED))


# -------------------------------------------------------------------- file audit

def landing_file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: lines that are headers, empty, well-formed (5, 7 or 4
    fields for the activity, sales and catalog feeds) or malformed."""
    feed = file_feed()
    header = (F.when(feed == ACTIVITY_FEED, F.lit(ACTIVITY_HEADER))
              .when(feed == SALES_FEED, F.lit(SALES_HEADER))
              .when(feed == CATALOG_FEED, F.lit(CATALOG_HEADER)))
    expected = (F.when(feed == ACTIVITY_FEED, F.lit(ACTIVITY_FIELDS))
                .when(feed == SALES_FEED, F.lit(SALES_FIELDS))
                .when(feed == CATALOG_FEED, F.lit(CATALOG_FIELDS)))
    count = F.when(feed == CATALOG_FEED, F.size(csv_tokens("line"))).otherwise(F.size(comma_fields("line")))
    line = F.col("line")
    cls = (F.when(F.coalesce(line == header, F.lit(False)), F.lit("header"))
           .when(line == "", F.lit("empty"))
           .when(F.coalesce(count == expected, F.lit(False)), F.lit("well_formed"))
           .otherwise(F.lit("malformed")))
    return (lines.select("file_name", feed.alias("feed"), cls.alias("cls"))
            .groupBy("file_name", "feed")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("cls") == "header").alias("header_lines"),
                 F.count_if(F.col("cls") == "empty").alias("empty_lines"),
                 F.count_if(F.col("cls") == "well_formed").alias("well_formed_lines"),
                 F.count_if(F.col("cls") == "malformed").alias("malformed_lines")))


# DuckDB statements of the feed parsers.  They use a different formulation from
# the Spark code (anchored whole-record patterns instead of token scanning) so the
# comparison is a real cross-check.
_STRICT_TS_SQL = """CASE WHEN regexp_full_match({f}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                      THEN try_strptime({f}, '%Y-%m-%d %H:%M:%S') END"""

READ_USER_ACTIVITY_SQL = f"""
WITH l AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM landing_lines
           WHERE starts_with(file_name, 'incoming/user_activity/')
             AND NOT starts_with(line, 'LogID')
             AND len(string_split(regexp_replace(line, ',+$', ''), ',')) >= 2)
SELECT file_name, line_no, f[1] AS log_id, f[2] AS user_id, f[3] AS activity_type,
       f[4] AS product_id, {_STRICT_TS_SQL.format(f='f[5]')} AS activity_ts
FROM l"""

ACTIVITY_FEED_REJECTS_SQL = """
SELECT file_name, line_no,
       CASE WHEN starts_with(line, 'LogID') THEN 'header' ELSE 'no_user' END AS reason, line
FROM landing_lines
WHERE starts_with(file_name, 'incoming/user_activity/')
  AND (starts_with(line, 'LogID') OR len(string_split(regexp_replace(line, ',+$', ''), ',')) < 2)"""

READ_TRANSACTIONS_SQL = f"""
WITH l AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM landing_lines
           WHERE starts_with(file_name, 'incoming/transactions/')
             AND NOT contains(line, 'TransactionID'))
SELECT file_name, line_no, f[1] AS transaction_id, f[2] AS user_id, f[3] AS product_category,
       f[4] AS product_id,
       CASE WHEN regexp_full_match(f[5], '-?\\d+') THEN TRY_CAST(f[5] AS INTEGER) END AS quantity,
       CASE WHEN regexp_full_match(f[6], '-?\\d+(\\.\\d{{1,2}})?') THEN TRY_CAST(f[6] AS DECIMAL(18,2)) END
         AS revenue,
       {_STRICT_TS_SQL.format(f='f[7]')} AS transaction_ts
FROM l WHERE len(f) = 7"""

TRANSACTION_VALIDATION_ERRORS_SQL = """
WITH l AS (SELECT file_name, line_no, line, string_split(line, ',') AS f FROM landing_lines
           WHERE starts_with(file_name, 'incoming/transactions/')
             AND NOT contains(line, 'TransactionID'))
SELECT file_name, line_no,
       CASE WHEN len(f) <> 7 THEN 'field_count' ELSE 'revenue' END AS reason,
       CAST(len(f) AS INTEGER) AS field_count, line
FROM l WHERE len(f) <> 7 OR NOT regexp_full_match(f[6], '-?\\d+(\\.\\d+)?')"""

TRANSACTION_TIMESTAMP_REJECTS_SQL = """
WITH l AS (SELECT file_name, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
           FROM landing_lines WHERE starts_with(file_name, 'incoming/transactions/'))
SELECT file_name, line_no, f[7] AS raw_timestamp, line FROM l
WHERE len(f) = 7
  AND NOT regexp_matches(f[7], '^\\d{1,4}-\\d{1,2}-\\d{1,2} \\d{1,2}:\\d{1,2}:\\d{1,2}(\\D|$)')"""

# One quoted-CSV field and a four-field record in RE2 syntax.
_CSV_FIELD_RE2 = '("(?:[^"]|"")*"|[^,"]*)'
_CSV_RECORD4_RE2 = "^" + ",".join([_CSV_FIELD_RE2] * 4) + "$"


def _unquote_sql(expr: str) -> str:
    return (f"CASE WHEN starts_with({expr}, '\"') THEN "
            f"replace({expr}[2:-2], '\"\"', '\"') ELSE {expr} END")


def _csv_field_sql(i: int) -> str:
    return _unquote_sql(f"regexp_extract(line, '{_CSV_RECORD4_RE2}', {i})")


_CSV_COUNT_SQL = "len(string_split(regexp_replace(line, '\"(?:[^\"]|\"\")*\"', '', 'g'), ','))"

# All four-field catalog records, as a common table expression.
CATALOG_ENTRIES_CTE = f"""catalog_entries AS (
  SELECT file_name, line_no, product_id, product_name, product_category,
         CASE WHEN regexp_full_match(price_text, '-?\\d+(\\.\\d{{1,2}})?') THEN TRY_CAST(price_text AS DECIMAL(18,2)) END AS price
  FROM (SELECT file_name, line_no, {_csv_field_sql(1)} AS product_id, {_csv_field_sql(2)} AS product_name,
               {_csv_field_sql(3)} AS product_category, {_csv_field_sql(4)} AS price_text
        FROM landing_lines
        WHERE starts_with(file_name, 'incoming/products/') AND line <> '{CATALOG_HEADER}'
          AND regexp_full_match(line, '{_CSV_RECORD4_RE2[1:-1]}')))"""

READ_PRODUCTS_SQL = f"""
WITH {CATALOG_ENTRIES_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY file_name DESC, line_no DESC) AS rn
           FROM catalog_entries)
SELECT product_id, product_name, product_category, price, file_name, line_no FROM ranked WHERE rn = 1"""

CATALOG_VALIDATION_ERRORS_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN NOT regexp_full_match(line, '{_CSV_RECORD4_RE2[1:-1]}') THEN 'field_count'
            ELSE 'price' END AS reason, line
FROM landing_lines
WHERE starts_with(file_name, 'incoming/products/') AND line <> '{CATALOG_HEADER}'
  AND (NOT regexp_full_match(line, '{_CSV_RECORD4_RE2[1:-1]}')
       OR NOT regexp_full_match({_csv_field_sql(4)}, '-?\\d+(\\.\\d+)?'))"""

READ_MIXED_RECORDS_SQL = """
SELECT file_name, line_no,
       CASE len(string_split(line, ',')) WHEN 5 THEN 'activity' ELSE 'transaction' END AS kind,
       string_split(line, ',') AS fields
FROM landing_lines
WHERE (starts_with(file_name, 'incoming/user_activity/') OR starts_with(file_name, 'incoming/transactions/'))
  AND len(string_split(line, ',')) IN (5, 7)"""

LANDING_FILE_AUDIT_SQL = f"""
WITH l AS (
  SELECT file_name, split_part(file_name, '/', 2) AS feed, line,
         CASE WHEN split_part(file_name, '/', 2) = 'products' THEN {_CSV_COUNT_SQL}
              ELSE len(string_split(line, ',')) END AS n
  FROM landing_lines),
c AS (
  SELECT file_name, feed,
         CASE WHEN (feed = 'user_activity' AND line = '{ACTIVITY_HEADER}')
                OR (feed = 'transactions' AND line = '{SALES_HEADER}')
                OR (feed = 'products' AND line = '{CATALOG_HEADER}') THEN 'header'
              WHEN line = '' THEN 'empty'
              WHEN (feed = 'user_activity' AND n = 5) OR (feed = 'transactions' AND n = 7)
                OR (feed = 'products' AND n = 4) THEN 'well_formed'
              ELSE 'malformed' END AS cls
  FROM l)
SELECT file_name, feed, count(*) AS lines,
       count(*) FILTER (WHERE cls = 'header') AS header_lines,
       count(*) FILTER (WHERE cls = 'empty') AS empty_lines,
       count(*) FILTER (WHERE cls = 'well_formed') AS well_formed_lines,
       count(*) FILTER (WHERE cls = 'malformed') AS malformed_lines
FROM c GROUP BY file_name, feed"""
