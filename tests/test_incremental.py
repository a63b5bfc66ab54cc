"""Maintained tables: batch order and size do not matter, repeats change
nothing, and a stopped run resumes without losing or repeating work."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import bag
from shoplens.operators import catalog, revenue
from shoplens.plans import incremental
from shoplens.plans.tables import committed_generations
from shoplens.sources import feeds, tables


def test_catalog_upsert_is_order_free_and_idempotent(spark, scratch):
    products = tables.products(spark, data_dir("odd"))
    parts = products.randomSplit([1.0, 1.0, 1.0], seed=7)
    for part in [parts[2], parts[0], parts[0], parts[1]]:
        incremental.merge_catalog_batch(spark, scratch, part)
    got = incremental.current_catalog_table(spark, scratch)
    assert bag(got.collect()) == bag(catalog.current_product_catalog(products).collect())


def test_price_history_extends_with_a_later_feed(spark, scratch):
    products = tables.products(spark, data_dir("odd"))
    cut = products.agg(F.percentile_approx("catalog_row", 0.5)).first()[0]
    incremental.extend_price_history(spark, scratch, products.where(F.col("catalog_row") <= cut))
    incremental.extend_price_history(spark, scratch, products.where(F.col("catalog_row") > cut))
    got = incremental.price_history_table(spark, scratch)
    expected = catalog.product_price_history(products)
    assert bag(got.select(*expected.columns).collect()) == bag(expected.collect())


def test_revenue_totals_resume_after_a_stop(spark, scratch):
    sales = tables.shop_transactions(spark, data_dir("odd"))
    first = incremental.update_revenue_totals(spark, scratch, sales, batch_days=20, max_batches=3)
    rest = incremental.update_revenue_totals(spark, scratch, sales, batch_days=20)
    again = incremental.update_revenue_totals(spark, scratch, sales, batch_days=20)
    assert first == 3 and rest > 0 and again <= 1
    got = incremental.revenue_totals_table(spark, scratch)
    assert bag(got.collect()) == bag(revenue.product_revenue_totals(sales).collect())
    highs = [g["high"] for _, g in sorted(committed_generations(spark, scratch).items())]
    assert len(highs) == len(set(highs))


def test_file_ingest_survives_a_stop_between_rows_and_ledger(spark, scratch):
    lines = tables.landing_lines(spark, data_dir("odd"))
    sales_files = feeds.feed_lines(lines, feeds.SALES_FEED)
    early = sales_files.where(F.col("file_name") < "incoming/transactions/2024-06")
    assert incremental.ingest_sales_files(spark, early, scratch) is not None

    def stop(_):
        raise RuntimeError("stopped before the ledger entry")

    with pytest.raises(RuntimeError):
        incremental.ingest_landed_files(spark, lines, scratch, feeds.SALES_FEED, feeds.read_transactions, stop)
    assert incremental.ingest_sales_files(spark, lines, scratch) is not None
    assert incremental.ingest_sales_files(spark, lines, scratch) is None
    got = incremental.ingested_table(spark, scratch)
    assert bag(got.collect()) == bag(feeds.read_transactions(lines).collect())
    quarantined = incremental.ingested_table(spark, scratch, "quarantine")
    assert quarantined.count() == incremental.sales_quarantine(sales_files).count()


def test_activity_ingest_in_several_runs(spark, scratch):
    lines = tables.landing_lines(spark, data_dir("odd"))
    for bound in ["incoming/user_activity/2024-05", "incoming/user_activity/2024-07", "incoming/z"]:
        incremental.ingest_activity_files(spark, lines.where(F.col("file_name") < bound), scratch)
    got = incremental.ingested_table(spark, scratch)
    assert bag(got.collect()) == bag(feeds.read_user_activity(lines).collect())


def test_a_stopped_merge_leaves_the_table_and_can_be_retried(spark, scratch):
    products = tables.products(spark, data_dir("odd"))
    first, second = products.randomSplit([1.0, 1.0], seed=3)
    incremental.merge_catalog_batch(spark, scratch, first)
    # A run that stopped after writing its data but before its commit marker.
    first.write.parquet(f"{scratch}/generation=00000001-stopped")
    assert bag(incremental.current_catalog_table(spark, scratch).collect()) == \
        bag(catalog.current_product_catalog(first).collect())
    incremental.merge_catalog_batch(spark, scratch, second)
    assert bag(incremental.current_catalog_table(spark, scratch).collect()) == \
        bag(catalog.current_product_catalog(products).collect())


def test_revenue_totals_with_cuts_inside_a_batch(spark, scratch):
    sales = tables.shop_transactions(spark, data_dir("odd"))
    cuts = [row[0] for row in sales.select(F.explode(F.percentile_approx(
        F.unix_micros(F.col("arrived_ts").cast("timestamp")), [0.2, 0.21, 0.6, 1.0]))).collect()]
    for cut in cuts:
        part = sales.where(F.unix_micros(F.col("arrived_ts").cast("timestamp")) <= cut)
        incremental.update_revenue_totals(spark, scratch, part)
        got = incremental.revenue_totals_table(spark, scratch)
        assert bag(got.collect()) == bag(revenue.product_revenue_totals(part).collect())
    assert incremental.update_revenue_totals(spark, scratch, sales) == 0


def test_empty_inputs_give_empty_tables(spark, scratch):
    sales = tables.shop_transactions(spark, data_dir("odd")).limit(0)
    assert incremental.update_revenue_totals(spark, scratch, sales) == 0
    assert incremental.revenue_totals_table(spark, scratch).count() == 0
    lines = tables.landing_lines(spark, data_dir("odd")).limit(0)
    assert incremental.ingest_activity_files(spark, lines, scratch) is None
    schema = feeds.read_user_activity(lines).schema
    assert incremental.ingested_table(spark, scratch, schema=schema).schema == schema


def test_half_written_commit_is_passed_over(spark, scratch):
    import os
    products = tables.products(spark, data_dir("odd"))
    incremental.merge_catalog_batch(spark, scratch, products)
    open(os.path.join(scratch, "commits", "00000001.json"), "w").close()
    incremental.merge_catalog_batch(spark, scratch, products)
    got = incremental.current_catalog_table(spark, scratch)
    assert bag(got.collect()) == bag(catalog.current_product_catalog(products).collect())
