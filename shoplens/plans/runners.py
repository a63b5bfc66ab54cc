"""Every analysis run over a folder of shop tables.

Each function takes a SparkSession and the folder that holds the tables
(``activity_log.parquet``, ``shop_transactions.parquet``, ``products.parquet``,
``landing_lines.parquet``) and returns the analysis as a lazy DataFrame.  Jobs that
write tables or keep streaming state do so below the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators import (
    approx, attribution, audience, baskets, catalog as cat, conversion as conv, dedupe, discounts, engagement as eng,
    hourly, levels, outliers, paths, quality, retention, revenue, sessions,
)
from shoplens.operators.categories import product_category_map as build_category_map
from shoplens.plans import buyers, communities, forecast, incremental, jobs, recommendations, reports, segments
from shoplens.schemas import TABLES
from shoplens.session import fresh_dir, stored
from shoplens.sources import feeds, tables as t
from shoplens.sources.writers import (
    category_hour_key, conversion_rate_lines, count_line, revenue_report_lines,
    write_conversion_rate_lines, write_lines,
)
from shoplens.streaming import carts, counts, windows


def top_engaged_users(spark: SparkSession, root: str) -> DataFrame:
    """The ``n`` users with the most activity rows: ``user_id, interactions``."""
    return eng.top_engaged_users(t.activity_log(spark, root))


def user_interaction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Activity rows per non-null user, of any type, every repeat counted."""
    return eng.user_interaction_counts(t.activity_log(spark, root))


def engaged_user_purchases(spark: SparkSession, root: str) -> DataFrame:
    """For the ``n`` most engaged users, their sales rows, spend and purchase events."""
    return eng.engaged_user_purchases(t.activity_log(spark, root), t.shop_transactions(spark, root))


def user_engagement_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per user: activity by kind, first and last activity time, sales and spend."""
    return eng.user_engagement_profile(t.activity_log(spark, root), t.shop_transactions(spark, root))


def top_users_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Per category, the ``k`` users with the most interaction and purchase rows on its
    products: ``product_category, rank, user_id, events``."""
    return eng.top_users_per_category(t.activity_log(spark, root), t.shop_transactions(spark, root))


def user_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per user, runs of activity without a pause of more than 30 minutes."""
    return sessions.user_activity_sessions(t.activity_log(spark, root))


def weekly_user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per week of first activity and later week, how many of its users were active again."""
    return retention.weekly_user_retention(t.activity_log(spark, root))


def time_to_next_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Share of buyers still to return, by days since their purchase."""
    return retention.time_to_next_purchase(t.shop_transactions(spark, root))


def purchase_paths(spark: SparkSession, root: str) -> DataFrame:
    """Orders of up to three site events that at least 1% of all sales follow within a day."""
    return paths.purchase_paths(t.shop_transactions(spark, root), t.activity_log(spark, root))


def sales_level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of at least 14 days in which a category's daily sales keep one level."""
    return levels.sales_level_changes(t.shop_transactions(spark, root))


def category_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected daily sales per category for four weeks, learnt from the sales before them."""
    return forecast.category_sales_forecast(t.shop_transactions(spark, root))[0]


def likely_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Each user's chance to buy within four weeks, learnt from activity and sales before them."""
    return buyers.likely_buyers(t.activity_log(spark, root), t.shop_transactions(spark, root))[0]


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """All buyers in five groups by how recently, how often and for how much they bought."""
    return segments.customer_segments(t.shop_transactions(spark, root))


def product_communities(spark: SparkSession, root: str) -> DataFrame:
    """Groups of products that are mostly bought with each other."""
    return communities.product_communities(t.shop_transactions(spark, root))[0]


def category_discounts(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per category against its value at the list prices of the day of sale."""
    return discounts.category_discounts(t.shop_transactions(spark, root), _lines(spark, root))


def sales_by_last_interaction(spark: SparkSession, root: str) -> DataFrame:
    """Sales per category and kind of the buyer's last event on the product before the sale."""
    return attribution.sales_by_last_interaction(t.shop_transactions(spark, root), t.activity_log(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Per product, the ten products most often bought by the same user on the same day."""
    return baskets.products_bought_together(t.shop_transactions(spark, root))


def revenue_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Sales and refunds of more than 20 times their product's typical size."""
    return outliers.revenue_outliers(t.shop_transactions(spark, root))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten products that each user is likely to buy next, learnt from the time before August 2024."""
    chosen, _hits = recommendations.product_recommendations(t.activity_log(spark, root),
                                                            t.shop_transactions(spark, root))
    return chosen


def product_category_map(spark: SparkSession, root: str) -> DataFrame:
    """One row per sold product: ``product_id, product_category``."""
    return build_category_map(t.shop_transactions(spark, root))


def classified_activity(spark: SparkSession, root: str) -> DataFrame:
    """Activity rows the conversion jobs count, labelled ``activity_class``
    'interaction' or 'purchase'; rows with any other label are dropped."""
    return conv.classified_activity(t.activity_log(spark, root))


def product_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Interaction and purchase rows per product with at least one of either."""
    return conv.product_activity_counts(t.activity_log(spark, root))


def category_activity_totals(spark: SparkSession, root: str) -> DataFrame:
    """Interaction and purchase totals for every category some product maps to."""
    return conv.category_activity_totals(t.activity_log(spark, root), t.shop_transactions(spark, root))


def category_conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    """Purchases per interaction for each category with interactions."""
    return conv.category_conversion_rate(t.activity_log(spark, root), t.shop_transactions(spark, root))


def category_purchase_share(spark: SparkSession, root: str) -> DataFrame:
    """Purchases as a share of all shopping events, labels matched ignoring case."""
    return conv.category_purchase_share(t.activity_log(spark, root), t.shop_transactions(spark, root))


def hourly_conversion_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Conversion rate per category and hour of day of the activity."""
    return conv.hourly_conversion_by_category(t.activity_log(spark, root),
                                              t.shop_transactions(spark, root))


def orphan_activity_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with activity that no categorised sale knows, so the conversion jobs
    drop their activity: ``product_id, activity_rows, in_catalog``."""
    return conv.orphan_activity_products(t.activity_log(spark, root), t.shop_transactions(spark, root),
                                         t.products(spark, root))


def purchases_by_category_hour(spark: SparkSession, root: str) -> DataFrame:
    """The hourly purchase histogram, ordered by category then hour."""
    return hourly.purchases_by_category_hour(t.shop_transactions(spark, root))


def peak_purchase_hours(spark: SparkSession, root: str) -> DataFrame:
    """The busiest hour or hours of day per category."""
    return hourly.peak_purchase_hours(t.shop_transactions(spark, root))


def hourly_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Sales, units and revenue per (category, hour of day)."""
    return hourly.hourly_revenue_by_category(t.shop_transactions(spark, root))


def daily_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales, units and revenue per (calendar date, category)."""
    return hourly.daily_category_sales(t.shop_transactions(spark, root))


def activity_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Activity rows and distinct users per (hour of day, activity class); the class is
    'interaction', 'purchase' or 'other'."""
    return hourly.activity_by_hour(t.activity_log(spark, root))


def category_hour_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per category, whether the hourly histogram and the revenue totals cover the same
    sales: rows with a time versus rows with a product and revenue."""
    return hourly.category_hour_reconciliation(t.shop_transactions(spark, root))


def category_reconciliation_by_arrival_day(spark: SparkSession, root: str) -> DataFrame:
    """The hourly-versus-revenue reconciliation per category and arrival day."""
    return hourly.reconciliation_by_arrival_day(t.shop_transactions(spark, root))


def product_revenue_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per (category, product): revenue sum, sale rows and average revenue per row."""
    return revenue.product_revenue_totals(t.shop_transactions(spark, root))


def product_profit(spark: SparkSession, root: str) -> DataFrame:
    """Revenue totals with the current price and ``profit`` = total revenue minus one
    unit price. This is the shop's own profit figure, not a margin: it ignores
    quantity and may be negative."""
    return revenue.product_profit(t.shop_transactions(spark, root), t.products(spark, root))


def top_profit_products(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` most profitable products per category, ties by product id."""
    return revenue.top_profit_products(t.shop_transactions(spark, root), t.products(spark, root))


def category_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """One nested row per category: every product's total and average revenue by
    product id, and the ``k`` most profitable products."""
    return revenue.category_revenue_report(t.shop_transactions(spark, root), t.products(spark, root))


def unpriced_sold_products(spark: SparkSession, root: str) -> DataFrame:
    """Sold products whose profit falls back to price 0: ``no_entry`` when the catalog
    never lists them, ``null_price`` when their latest entry has no price."""
    return revenue.unpriced_sold_products(t.shop_transactions(spark, root), t.products(spark, root))


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each category's revenue and its share of all revenue (refunds included)."""
    return revenue.category_revenue_share(t.shop_transactions(spark, root))


def current_product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per product: every column of its entry with the largest catalog_row."""
    return cat.current_product_catalog(t.products(spark, root))


def category_mismatch_with_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose recorded category differs exactly from the product's current catalog
    category, counted per (product, sale category)."""
    return cat.category_mismatch_with_catalog(t.shop_transactions(spark, root), t.products(spark, root))


def activity_type_variants(spark: SparkSession, root: str) -> DataFrame:
    """Rows per raw activity label (null is one value) and the label's class, showing
    which spellings the exact-label jobs miss."""
    return quality.activity_type_variants(t.activity_log(spark, root))


def category_label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw category labels that share a normal form (case and white space folded) with
    another raw label, with their row counts in sales and catalog."""
    return quality.category_label_variants(t.shop_transactions(spark, root), t.products(spark, root))


def product_category_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Products sold under two or more category texts, one row per (product, category),
    ``chosen`` marking the category the category map picks."""
    return quality.product_category_conflicts(t.shop_transactions(spark, root))


def duplicate_transaction_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sale rows whose eight columns all repeat (nulls equal), with their copies."""
    return quality.duplicate_transaction_rows(t.shop_transactions(spark, root))


def duplicate_transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids carried by two or more distinct sale rows."""
    return quality.duplicate_transaction_ids(t.shop_transactions(spark, root))


def duplicate_activity_rows(spark: SparkSession, root: str) -> DataFrame:
    """Log ids on two or more rows: ``rows``, distinct ``arrivals`` and
    ``exact_copies`` (rows minus distinct rows)."""
    return quality.duplicate_activity_rows(t.activity_log(spark, root))


def late_activity_rows(spark: SparkSession, root: str) -> DataFrame:
    """Activity rows that reached the log more than ``lateness`` after they happened,
    with the whole seconds of delay."""
    return quality.late_activity_rows(t.activity_log(spark, root))


def late_transaction_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sale rows that reached the table more than ``lateness`` after the sale."""
    return quality.late_transaction_rows(t.shop_transactions(spark, root))


# ------------------------------------------------------------- raw feed lines

def read_user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Typed activity rows from the activity feed of a landed-lines table."""
    return feeds.read_user_activity(t.landing_lines(spark, root))


def activity_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Activity feed lines the engagement job drops: ``header`` for lines starting with
    'LogID', ``no_user`` for lines with fewer than two fields."""
    return feeds.activity_feed_rejects(t.landing_lines(spark, root))


def read_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Typed sale rows from the sales feed of a landed-lines table."""
    return feeds.read_transactions(t.landing_lines(spark, root))


def transaction_validation_errors(spark: SparkSession, root: str) -> DataFrame:
    """Sales feed lines that the revenue job cannot sum: ``field_count`` when the line
    has not exactly seven fields, ``revenue`` when field 6 is not decimal."""
    return feeds.transaction_validation_errors(t.landing_lines(spark, root))


def transaction_timestamp_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Seven-field sales lines whose time the hourly job cannot read (headers
    included), with the raw timestamp text."""
    return feeds.transaction_timestamp_rejects(t.landing_lines(spark, root))


def read_products(spark: SparkSession, root: str) -> DataFrame:
    """The catalog feed as quoted CSV, keeping each product's last record."""
    return feeds.read_products(t.landing_lines(spark, root))


def catalog_validation_errors(spark: SparkSession, root: str) -> DataFrame:
    """Catalog feed lines the revenue job cannot use: ``field_count`` unless the record
    has exactly four fields, else ``price`` when the price is not decimal."""
    return feeds.catalog_validation_errors(t.landing_lines(spark, root))


def read_mixed_records(spark: SparkSession, root: str) -> DataFrame:
    """Activity and sales feed lines read as one input and routed by field count."""
    return feeds.read_mixed_records(t.landing_lines(spark, root))


def landing_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: lines that are headers, empty, well-formed (5, 7 or 4 fields
    for the activity, sales and catalog feeds) or malformed."""
    return feeds.landing_file_audit(t.landing_lines(spark, root))


# ---------------------------------------------------------- whole report jobs

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return t.landing_lines(spark, root)


def engaged_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Write ``user<TAB>count`` lines of the top ``n`` users in rank order and return
    the written lines parsed back."""
    return jobs.engaged_users_job(_lines(spark, root), fresh_dir(spark, "engaged-users"))


def conversion_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the label row, then ``JSON category<TAB>JSON rate`` per category. The
    written lines hold no counts, so the rates are returned as computed;
    :func:`read_conversion_rate_lines` parses the written file."""
    return jobs.conversion_rate_job(_lines(spark, root), fresh_dir(spark, "conversion-rate"))


def hourly_purchases_job(spark: SparkSession, root: str) -> DataFrame:
    """Write ``Category@HH<TAB>count`` lines; return the written counts parsed back
    and, as a side output, the seven-field lines whose time could not be read."""
    counts, _rejects = jobs.hourly_purchases_job(_lines(spark, root), fresh_dir(spark, "hourly-purchases"))
    return counts


def peak_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Write ``Category@HH<TAB>count`` lines of every category's peak hours and return
    them parsed back."""
    return jobs.peak_hours_job(_lines(spark, root), fresh_dir(spark, "peak-hours"))


def revenue_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Write ``JSON category<TAB>JSON report`` lines and the quarantined lines; return
    the written report parsed back."""
    out = fresh_dir(spark, "revenue-report")
    return jobs.revenue_report_job(_lines(spark, root), f"{out}/report", f"{out}/quarantine")


# ------------------------------------------------------------ report text lines

def hourly_counts_tsv_lines(spark: SparkSession, root: str) -> DataFrame:
    """The hourly histogram as ``Category@HH<TAB>count`` lines, also written as text."""
    counts = stored(hourly.category_hour_counts(t.shop_transactions(spark, root)), "hourly-table")
    lines = counts.select(count_line(category_hour_key(F.col("product_category"), F.col("hour")),
                                     F.col("purchases")).alias("line"), "product_category", "hour")
    write_lines(lines, fresh_dir(spark, "hourly-counts"), ["product_category", "hour"])
    return lines.orderBy("product_category", "hour").select("line")


def engaged_users_tsv_lines(spark: SparkSession, root: str) -> DataFrame:
    """The top engaged users as ``user<TAB>count`` lines with their rank."""
    top = stored(eng.top_engaged_users(t.activity_log(spark, root)), "engaged-users-table")
    order = [F.desc("interactions"), F.asc("user_id")]
    # The top list holds at most n rows, so a global window over it is bounded.
    lines = top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       count_line(F.col("user_id"), F.col("interactions")).alias("line"))
    write_lines(lines, fresh_dir(spark, "engaged-users-lines"), ["rank"])
    return lines


def conversion_rate_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """The conversion rates as keyed JSON lines after one label row."""
    rates = stored(conv.category_conversion_rate(t.activity_log(spark, root), t.shop_transactions(spark, root)),
                   "conversion-table")
    lines = conversion_rate_lines(rates)
    write_conversion_rate_lines(lines, fresh_dir(spark, "conversion-lines"))
    return lines


def revenue_report_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """The nested revenue report as ``JSON category<TAB>JSON report`` lines."""
    report = revenue.category_revenue_report(t.shop_transactions(spark, root), t.products(spark, root))
    lines = stored(revenue_report_lines(report), "revenue-table")
    write_lines(lines, fresh_dir(spark, "revenue-lines"), ["product_category"], single_file=False)
    return lines


# ------------------------------------------------------------ combined reports

def category_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """One row per sales category: sales rows, revenue, earliest peak hour, conversion
    rate and the most profitable product with its profit."""
    return reports.category_dashboard(t.activity_log(spark, root), t.shop_transactions(spark, root),
                                      t.products(spark, root))


def product_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per product: browse, cart and purchase events (exact labels), sales rows,
    revenue and the current catalog price (null when unknown)."""
    return reports.product_funnel(t.activity_log(spark, root), t.shop_transactions(spark, root),
                                  t.products(spark, root))


# ----------------------------------------------------------------- estimates

def approx_distinct_users_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per category over activity of any type on categorised
    products."""
    return approx.approx_distinct_users_per_category(t.activity_log(spark, root),
                                                     t.shop_transactions(spark, root))


def approx_distinct_buyers_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per product; exact for small products."""
    return approx.approx_distinct_buyers_per_product(t.shop_transactions(spark, root))


def approx_top_engaged_users(spark: SparkSession, root: str) -> DataFrame:
    """Users holding at least ``support`` of all activity rows, found with bounded
    memory per task."""
    return approx.approx_top_engaged_users(t.activity_log(spark, root))


def approx_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate revenue quartiles per category; the rank error is at most
    n/``accuracy`` rows."""
    return approx.approx_revenue_quantiles(t.shop_transactions(spark, root))


def category_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Estimated users active in both of two categories, per month, from stored daily summaries."""
    daily = stored(audience.daily_audiences(t.activity_log(spark, root), t.shop_transactions(spark, root)), "audiences")
    return (audience.audience_overlap(daily, F.trunc("day", "month")).withColumnRenamed("period", "month"))


# ----------------------------------------------------------------- streaming

def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    return t.stream_table(spark, t.table_path(root, name), name)


def _await(queries) -> None:
    for q in (queries if isinstance(queries, list) else [queries]):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def streaming_user_interaction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Keep per-user counts across micro-batches and write changed counts to the
    changelog at ``sink_path``."""
    out = fresh_dir(spark, "stream-user-counts")
    _await(counts.start_user_interaction_counts(_stream(spark, root, "activity_log"), f"{out}/sink",
                                                f"{out}/checkpoint"))
    return counts.user_interaction_counts_table(spark, f"{out}/sink")


def streaming_category_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    """Keep running sales counts per (category, hour of day), late rows included."""
    out = fresh_dir(spark, "stream-category-hours")
    _await(counts.start_category_hour_counts(_stream(spark, root, "shop_transactions"), f"{out}/sink",
                                             f"{out}/checkpoint"))
    return counts.category_hour_counts_table(spark, f"{out}/sink")


def streaming_top_engaged_users(spark: SparkSession, root: str) -> DataFrame:
    """Keep full per-user counts and rewrite the top-``n`` table every batch."""
    out = fresh_dir(spark, "stream-top-users")
    _await(counts.start_top_engaged_users(_stream(spark, root, "activity_log"), f"{out}/counts",
                                          f"{out}/top", f"{out}/checkpoint"))
    return counts.top_engaged_users_table(spark, f"{out}/top")


def streaming_conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    """Keep per-product counts and categories; write changed products each batch."""
    out = fresh_dir(spark, "stream-conversion")
    _await(counts.start_conversion_rate(_stream(spark, root, "activity_log"),
                                        _stream(spark, root, "shop_transactions"),
                                        f"{out}/sink", f"{out}/checkpoint"))
    return counts.conversion_rate_table(spark, f"{out}/sink")


def windowed_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count activity per one-hour window; late rows go to a quarantine table."""
    out = fresh_dir(spark, "stream-activity-windows")
    _await(windows.start_windowed_activity_counts(_stream(spark, root, "activity_log"), f"{out}/sink",
                                                  f"{out}/late", f"{out}/checkpoint"))
    return windows.windowed_activity_counts_table(spark, f"{out}/sink", f"{out}/late")


def windowed_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales count and revenue per (category, one-hour window); late rows dropped."""
    out = fresh_dir(spark, "stream-category-windows")
    _await(windows.start_windowed_category_sales(_stream(spark, root, "shop_transactions"),
                                                 f"{out}/sink", f"{out}/checkpoint"))
    return windows.windowed_category_sales_table(spark, f"{out}/sink")


# ------------------------------------------------------- maintained tables

def dedupe_activity_log(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate the activity log and write it as a table; return the table."""
    out = fresh_dir(spark, "activity-deduplicated")
    dedupe.dedupe_activity_log(t.activity_log(spark, root)).write.parquet(out)
    return spark.read.schema(TABLES["activity_log"]).parquet(out)


def dedupe_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Drop identical re-delivered sales and write the result as a table."""
    out = fresh_dir(spark, "sales-deduplicated")
    dedupe.dedupe_transactions(t.shop_transactions(spark, root)).write.parquet(out)
    return spark.read.schema(TABLES["shop_transactions"]).parquet(out)


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the price history of the catalog feed as a table a later feed extends."""
    out = fresh_dir(spark, "price-history")
    incremental.extend_price_history(spark, out, t.products(spark, root))
    return incremental.price_history_table(spark, out)


def upsert_product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Merge the catalog feed into a freshly created current-catalog table."""
    out = fresh_dir(spark, "catalog-current")
    incremental.merge_catalog_batch(spark, out, t.products(spark, root))
    return incremental.current_catalog_table(spark, out)


def incremental_revenue_totals(spark: SparkSession, root: str) -> DataFrame:
    """Merge the sales table batch by batch of arrival time into stored totals."""
    out = fresh_dir(spark, "revenue-totals")
    incremental.update_revenue_totals(spark, out, t.shop_transactions(spark, root))
    return incremental.revenue_totals_table(spark, out)


def incremental_activity_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landed activity feed files into a fresh typed activity table."""
    out = fresh_dir(spark, "activity-ingest")
    lines = t.landing_lines(spark, root)
    incremental.ingest_activity_files(spark, lines, out)
    return incremental.ingested_table(spark, out, schema=feeds.read_user_activity(lines).schema)


def incremental_transaction_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landed sales feed files into a fresh typed sales table."""
    out = fresh_dir(spark, "sales-ingest")
    lines = t.landing_lines(spark, root)
    incremental.ingest_sales_files(spark, lines, out)
    return incremental.ingested_table(spark, out, schema=feeds.read_transactions(lines).schema)


HOURLY_COUNTS_TSV_LINES_SQL = """
SELECT product_category || '@' || lpad(CAST(hour(transaction_ts) AS VARCHAR), 2, '0') || chr(9)
       || CAST(count(*) AS VARCHAR) AS line
FROM shop_transactions
WHERE transaction_ts IS NOT NULL AND product_category IS NOT NULL
GROUP BY product_category, hour(transaction_ts)
ORDER BY product_category, hour(transaction_ts)"""

ENGAGED_USERS_TSV_LINES_SQL = """
WITH top AS (
  SELECT user_id, count(*) AS interactions FROM activity_log WHERE user_id IS NOT NULL
  GROUP BY user_id ORDER BY interactions DESC, user_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY interactions DESC, user_id) AS INTEGER) AS rank,
       user_id || chr(9) || CAST(interactions AS VARCHAR) AS line
FROM top"""


def revenue_report_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Sale and catalog feed lines the revenue job sets aside, with the reason."""
    return jobs.revenue_quarantine(_lines(spark, root))


def streaming_late_transaction_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine late sale rows continuously from the sales stream."""
    out = fresh_dir(spark, "stream-late-sales")
    _await(windows.start_late_sale_quarantine(_stream(spark, root, "shop_transactions"), f"{out}/late",
                                              f"{out}/checkpoint"))
    return windows.late_sale_quarantine_table(spark, f"{out}/late")


def streaming_abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Products put in the cart but not bought within two hours."""
    out = fresh_dir(spark, "stream-carts")
    _await(carts.start_abandoned_carts(_stream(spark, root, "activity_log"), f"{out}/sink", f"{out}/checkpoint"))
    return carts.abandoned_carts_table(spark, f"{out}/sink")
