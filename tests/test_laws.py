"""Laws the analyses must keep on dirty data: totals that must reconcile,
idempotence, and results independent of how the data is partitioned."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import bag
from shoplens.operators import dedupe, engagement, hourly, quality, revenue
from shoplens.plans import jobs, runners
from shoplens.sources import feeds, tables


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def test_counts_sum_to_rows(spark, odd):
    activity = tables.activity_log(spark, odd)
    counts = engagement.user_interaction_counts(activity)
    assert counts.agg(F.sum("interactions")).first()[0] == activity.where("user_id IS NOT NULL").count()
    variants = quality.activity_type_variants(activity)
    assert variants.agg(F.sum("rows")).first()[0] == activity.count()


def test_hourly_and_revenue_reconcile(spark, odd):
    sales = tables.shop_transactions(spark, odd)
    recon = {r.product_category: r for r in hourly.category_hour_reconciliation(sales).collect()}
    hours = {r[0]: r[1] for r in hourly.category_hour_counts(sales).groupBy("product_category")
             .agg(F.sum("purchases")).collect()}
    totals = {r[0]: r[1] for r in revenue.product_revenue_totals(sales).groupBy("product_category")
              .agg(F.sum("transactions")).collect()}
    for category, row in recon.items():
        assert row.hourly_rows == hours.get(category, 0)
        assert row.revenue_rows == totals.get(category, 0)
        assert row.difference == row.hourly_rows - row.revenue_rows


def test_dedupe_is_idempotent(spark, odd):
    activity = tables.activity_log(spark, odd)
    once = dedupe.dedupe_activity_log(activity)
    assert once.count() == activity.select("log_id").distinct().count()
    assert bag(dedupe.dedupe_activity_log(once).collect()) == bag(once.collect())
    sales = tables.shop_transactions(spark, odd)
    assert bag(dedupe.dedupe_transactions(dedupe.dedupe_transactions(sales)).collect()) == \
        bag(dedupe.dedupe_transactions(sales).collect())


def test_duplicate_reports_are_consistent(spark, odd):
    rows = quality.duplicate_activity_rows(tables.activity_log(spark, odd)).collect()
    assert all(r.arrivals <= r.rows and r.exact_copies < r.rows for r in rows)
    ids = quality.duplicate_transaction_ids(tables.shop_transactions(spark, odd)).collect()
    assert all(2 <= r.distinct_rows <= r.total_rows for r in ids)


def test_feed_audit_classes_sum_to_lines(spark, odd):
    audit = feeds.landing_file_audit(tables.landing_lines(spark, odd)).collect()
    assert all(r.header_lines + r.empty_lines + r.well_formed_lines + r.malformed_lines == r.lines for r in audit)
    assert sum(r.lines for r in audit) == tables.landing_lines(spark, odd).count()


def test_rejects_and_accepted_lines_partition_the_feed(spark, odd):
    lines = tables.landing_lines(spark, odd)
    activity = feeds.feed_lines(lines, feeds.ACTIVITY_FEED)
    kept = feeds.read_user_activity(lines).count()
    assert kept + feeds.activity_feed_rejects(lines).count() == activity.count()
    engaged = jobs.engaged_user_counts_from_lines(lines)
    assert engaged.agg(F.sum("interactions")).first()[0] == kept
    sales = feeds.feed_lines(lines, feeds.SALES_FEED).where(~F.col("line").contains("TransactionID"))
    summed = feeds.checked_sale_lines(lines).where("reason IS NULL").count()
    assert summed + feeds.transaction_validation_errors(lines).count() == sales.count()


def test_revenue_shares_sum_to_one(spark, odd):
    shares = revenue.category_revenue_share(tables.shop_transactions(spark, odd))
    assert abs(shares.agg(F.sum("share")).first()[0] - 1.0) < 1e-9


def test_mixed_records_shape(spark, odd):
    records = feeds.read_mixed_records(tables.landing_lines(spark, odd)).collect()
    assert all(len(r.fields) == (5 if r.kind == "activity" else 7) for r in records)


@pytest.mark.parametrize("partitions", ["3", "17"])
def test_results_do_not_depend_on_partitioning(spark, odd, partitions):
    names = ["category_conversion_rate", "top_users_per_category", "top_profit_products",
             "category_revenue_report", "product_category_conflicts", "read_products", "conversion_rate_job"]
    base = {n: bag(getattr(runners, n)(spark, odd).collect()) for n in names}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for n in names:
            assert bag(getattr(runners, n)(spark, odd).collect()) == base[n], n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_unpriced_products_have_zero_price_in_profit(spark, odd):
    sales, catalog_rows = tables.shop_transactions(spark, odd), tables.products(spark, odd)
    unpriced = {r.product_id for r in revenue.unpriced_sold_products(sales, catalog_rows).collect()}
    priced = revenue.product_profit(sales, catalog_rows).collect()
    assert unpriced and all(r.price == 0 for r in priced if r.product_id in unpriced)
    assert all(r.profit == r.total_revenue - r.price for r in priced)


def test_mismatches_never_exceed_sales(spark, odd):
    from shoplens.operators import catalog
    sales = tables.shop_transactions(spark, odd)
    mismatched = catalog.category_mismatch_with_catalog(sales, tables.products(spark, odd))
    total = mismatched.agg(F.sum("sales")).first()[0] or 0
    assert total <= sales.where("product_id IS NOT NULL AND product_category IS NOT NULL").count()
    assert mismatched.where("sale_category = catalog_category").count() == 0


def test_arrival_day_reconciliation_sums_to_the_category_one(spark, odd):
    sales = tables.shop_transactions(spark, odd)
    daily = (hourly.reconciliation_by_arrival_day(sales).groupBy("product_category")
             .agg(*[F.sum(c).alias(c) for c in ["all_rows", "hourly_rows", "revenue_rows", "difference"]]))
    cols = ["product_category", "all_rows", "hourly_rows", "revenue_rows", "difference"]
    assert bag(daily.select(*cols).collect()) == bag(hourly.category_hour_reconciliation(sales).select(*cols).collect())
