"""Writers of job outputs as text lines, in the formats the shop's reports use.

* ``key<TAB>count`` lines (engagement and hourly jobs), e.g. ``Books@07<TAB>412``;
* keyed JSON lines, ``JSON key<TAB>JSON value``, with an optional label row
  (conversion job) or a nested report whose tuples are positional mixed-type
  arrays (revenue job).

Lines are formatted by Spark expressions; the writers only order and store them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Label row of the conversion report.
CONVERSION_LABELS = ("Product Category", "Conversion Rate")
# Keys of the nested revenue report, in output order.
REPORT_KEYS = ("total_revenue_per_product", "average_revenue_per_product", "top3_products")


def json_value(c: Column) -> Column:
    """JSON text of one scalar value (a string is quoted and escaped)."""
    listed = F.to_json(F.array(c))
    return F.substr(listed, F.lit(2), F.length(listed) - 2)


def count_line(key: Column, count: Column) -> Column:
    """``key<TAB>count`` with the count in plain decimal digits."""
    return F.concat(key, F.lit("\t"), count.cast("string"))


def category_hour_key(category: Column, hour: Column) -> Column:
    """``Category@HH`` with a zero-padded hour."""
    return F.concat(category, F.lit("@"), F.lpad(hour.cast("string"), 2, "0"))


def keyed_json_line(key: Column, value_json: Column) -> Column:
    """``JSON key<TAB>value`` where ``value_json`` is already JSON text."""
    return F.concat(json_value(key), F.lit("\t"), value_json)


def write_lines(df: DataFrame, path: str, order: list | None = None, line: str = "line",
                single_file: bool = True) -> None:
    """Write the ``line`` column as text, in ``order`` when given.

    The job reports are of bounded size (one line per user of a top list, per
    category, or per category and hour), so by default they are gathered into one
    partition after the upstream work has run in parallel, sorted there and written
    as a single ordered file.  With ``single_file=False`` the lines are range
    partitioned and sorted in parallel, and the part files follow the order.
    ``path`` must not exist yet: an existing output is never replaced.
    """
    if single_file:
        out = df.repartition(1)
        if order:
            out = out.sortWithinPartitions(*order)
    else:
        out = df.orderBy(*order) if order else df
    out.select(line).write.mode("errorifexists").text(path)


def read_lines(spark, path: str) -> DataFrame:
    """Read back text lines written by :func:`write_lines`, in file order."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def revenue_report_json(report: DataFrame) -> Column:
    """The JSON value of a nested revenue report row, tuples as positional arrays:
    ``[id, total]``, ``[id, average]`` and ``[total, id, average, profit]``."""
    def v(c):
        return c.cast("variant")
    totals = F.transform("total_revenue_per_product",
                         lambda x: F.array(v(x["product_id"]), v(x["total_revenue"])))
    averages = F.transform("average_revenue_per_product",
                           lambda x: F.array(v(x["product_id"]), v(x["avg_revenue"])))
    top = F.transform("top_products",
                      lambda x: F.array(v(x["total_revenue"]), v(x["product_id"]),
                                        v(x["avg_revenue"]), v(x["profit"])))
    return F.to_json(F.struct(totals.alias(REPORT_KEYS[0]), averages.alias(REPORT_KEYS[1]),
                              top.alias(REPORT_KEYS[2])))


def revenue_report_lines(report: DataFrame) -> DataFrame:
    """``product_category, line`` with line = JSON category, TAB, JSON report."""
    return report.select("product_category",
                         keyed_json_line(F.col("product_category"), revenue_report_json(report))
                         .alias("line"))


def conversion_rate_lines(rates: DataFrame) -> DataFrame:
    """The label row (null category) followed by one keyed JSON line per category."""
    label = F.concat(json_value(F.lit(CONVERSION_LABELS[0])), F.lit("\t"),
                     json_value(F.lit(CONVERSION_LABELS[1])))
    head = rates.sparkSession.range(1).select(F.lit(None).cast("string").alias("product_category"),
                                               label.alias("line"))
    body = rates.select("product_category",
                        keyed_json_line(F.col("product_category"),
                                        json_value(F.col("conversion_rate"))).alias("line"))
    return head.unionByName(body)


def write_conversion_rate_lines(lines: DataFrame, path: str) -> None:
    """Write the label row first, then the category lines by category."""
    write_lines(lines, path, [F.col("product_category").asc_nulls_first()])


def write_tsv(df: DataFrame, path: str, key: str, value: str, order: list | None = None,
              single_file: bool = True) -> None:
    """Write headerless ``key<TAB>value`` lines, in ``order`` when given."""
    write_lines(df.withColumn("line", count_line(F.col(key), F.col(value))), path, order,
                single_file=single_file)


def write_keyed_json(df: DataFrame, path: str, key: str, value: Column,
                     header: tuple[str, str] | None = None, order: list | None = None,
                     single_file: bool = True) -> None:
    """Write ``JSON key<TAB>JSON value`` lines; ``value`` is a column holding the
    value's JSON text.  An optional ``header`` label pair is written first."""
    body = df.select(F.lit(1).alias("_section"), F.col(key).alias("_key"),
                     keyed_json_line(F.col(key), value).alias("line"))
    if header is not None:
        head = df.sparkSession.range(1).select(
            F.lit(0).alias("_section"), F.lit(None).cast("string").alias("_key"),
            F.concat(json_value(F.lit(header[0])), F.lit("\t"), json_value(F.lit(header[1]))).alias("line"))
        body = head.unionByName(body)
    write_lines(body, path, ["_section", *(order or ["_key"])], single_file=single_file)


# ------------------------------------------------------------ reading back
# A key may hold any character but a line feed, also other kinds of line breaks.

_COUNT_LINE = r"(?s)^(.*)\t(-?[0-9]+)\z"
_CATEGORY_HOUR = r"(?s)^(.*)@([0-9]{2})\z"
_KEYED_JSON = r"(?s)^(.*?)\t(.*)\z"


def read_count_lines(spark, path: str, key: str, value: str) -> DataFrame:
    """Parse ``key<TAB>count`` lines; the key is everything before the last tab."""
    line = F.col("line")
    return read_lines(spark, path).select(
        F.regexp_extract(line, _COUNT_LINE, 1).alias(key),
        F.regexp_extract(line, _COUNT_LINE, 2).cast("bigint").alias(value))


def read_category_hour_lines(spark, path: str, value: str = "purchases") -> DataFrame:
    """Parse ``Category@HH<TAB>count`` lines into category, hour and count."""
    counts = read_count_lines(spark, path, "_key", value)
    return counts.select(F.regexp_extract("_key", _CATEGORY_HOUR, 1).alias("product_category"),
                         F.regexp_extract("_key", _CATEGORY_HOUR, 2).cast("int").alias("hour"), value)


def _json_string(text: Column) -> Column:
    return F.get_json_object(F.concat(F.lit('{"v":'), text, F.lit("}")), "$.v")


def read_keyed_json_lines(spark, path: str, key: str = "key") -> DataFrame:
    """Parse ``JSON key<TAB>JSON value`` lines into the key's text and the value's
    JSON text.  JSON strings escape tabs, so the first tab separates the two."""
    line = F.col("line")
    return read_lines(spark, path).select(
        _json_string(F.regexp_extract(line, _KEYED_JSON, 1)).alias(key),
        F.regexp_extract(line, _KEYED_JSON, 2).alias("value"))


def read_conversion_rate_lines(spark, path: str) -> DataFrame:
    """Categories and rates from conversion lines, the label row left out."""
    rows = read_keyed_json_lines(spark, path, "product_category")
    return (rows.where(F.col("product_category") != CONVERSION_LABELS[0])
            .select("product_category", F.col("value").cast("double").alias("conversion_rate")))


_REPORT_JSON = (f"struct<{REPORT_KEYS[0]}:array<array<string>>,{REPORT_KEYS[1]}:array<array<string>>,"
                f"{REPORT_KEYS[2]}:array<array<string>>>")


def read_revenue_report_lines(spark, path: str) -> DataFrame:
    """The nested revenue report from its JSON lines."""
    rows = read_keyed_json_lines(spark, path, "product_category")
    doc = F.from_json(F.col("value"), _REPORT_JSON)
    return rows.select(
        "product_category",
        F.transform(doc[REPORT_KEYS[0]], lambda x: F.struct(
            x[0].alias("product_id"), x[1].cast("decimal(28,2)").alias("total_revenue")))
        .alias("total_revenue_per_product"),
        F.transform(doc[REPORT_KEYS[1]], lambda x: F.struct(
            x[0].alias("product_id"), x[1].cast("double").alias("avg_revenue")))
        .alias("average_revenue_per_product"),
        F.transform(doc[REPORT_KEYS[2]], lambda x: F.struct(
            x[0].cast("decimal(28,2)").alias("total_revenue"), x[1].alias("product_id"),
            x[2].cast("double").alias("avg_revenue"), x[3].cast("decimal(29,2)").alias("profit")))
        .alias("top_products"))
