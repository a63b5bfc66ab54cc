"""Physical plans have the shape the operators are written for: pushed-down scans,
partial aggregation, bounded top-k and no Python in the relational work."""

import contextlib
import io

from conftest import data_dir
from shoplens.plans import runners


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scan_pushes_filters_and_prunes_columns(spark):
    text = plan(runners.purchases_by_category_hour(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(transaction_ts), IsNotNull(product_category)]" in text
    assert "ReadSchema: struct<product_category:string,transaction_ts:timestamp_ntz>" in text


def test_feed_prefix_reaches_the_scan(spark):
    text = plan(runners.read_transactions(spark, data_dir("sf0.001")))
    assert "StringStartsWith(file_name,incoming/transactions/)" in text


def test_global_top_is_take_ordered(spark):
    assert "TakeOrderedAndProject" in plan(runners.top_engaged_users(spark, data_dir("sf0.001")))


def test_per_group_top_is_limited_before_the_shuffle(spark):
    text = plan(runners.top_profit_products(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_aggregations_combine_map_side(spark):
    text = plan(runners.category_conversion_rate(spark, data_dir("sf0.001")))
    assert "partial_count" in text and "partial_max" in text


def test_no_python_in_relational_queries(spark):
    root = data_dir("sf0.001")
    for name in ["category_conversion_rate", "category_revenue_report", "category_dashboard",
                 "revenue_report_job", "hourly_purchases_job", "read_products", "landing_file_audit"]:
        text = plan(getattr(runners, name)(spark, root))
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_grand_totals_are_scalar_subqueries_not_joins(spark):
    root = data_dir("sf0.001")
    text = plan(runners.category_revenue_share(spark, root))
    assert "NestedLoopJoin" not in text and "Cartesian" not in text
    assert "Subquery" in text


def test_heavy_hitters_take_one_pass_without_python(spark):
    text = plan(runners.approx_top_engaged_users(spark, data_dir("sf0.001")))
    assert text.count("Location:") == 1
    assert "Python" not in text and "Pandas" not in text and "Join" not in text


def test_engaged_users_share_one_pass_over_the_log(spark):
    df = runners.engaged_user_purchases(spark, data_dir("sf0.001"))
    df.collect()
    final = plan(df).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final


def test_nested_report_gathers_products_once(spark):
    text = plan(runners.category_revenue_report(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_small_catalog_is_broadcast_without_a_hint(spark):
    df = runners.product_profit(spark, data_dir("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    assert "BroadcastHashJoin" in plan(df)


def test_category_map_hashes_the_fact_table_first(spark):
    df = runners.product_category_map(spark, data_dir("sf0.001"))
    simple = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")
    nodes = [line.strip(" +-:") for line in simple.splitlines() if "partial_max(transaction_ts" in line]
    assert nodes and all(node.startswith("HashAggregate") for node in nodes)
