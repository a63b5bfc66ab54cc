"""Written reports read back to the values they were made from."""

import json
import os
from decimal import Decimal

from conftest import data_dir
from shoplens.operators import conversion, revenue
from shoplens.plans import jobs
from shoplens.sources import tables
from shoplens.sources.writers import (
    conversion_rate_lines, read_lines, revenue_report_lines, write_conversion_rate_lines, write_lines,
)


def text_lines(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                out.extend(fh.read().split("\n")[:-1])
    return out


def test_engaged_users_lines_round_trip(spark, scratch):
    lines = tables.landing_lines(spark, data_dir("odd"))
    top = jobs.engaged_users_job(lines, f"{scratch}/top").collect()
    written = text_lines(f"{scratch}/top")
    assert written == [f"{r.user_id}\t{r.interactions}" for r in top]
    assert read_lines(spark, f"{scratch}/top").count() == len(top)


def test_hourly_lines_are_padded_and_ordered(spark, scratch):
    lines = tables.landing_lines(spark, data_dir("odd"))
    counts, rejects = jobs.hourly_purchases_job(lines, f"{scratch}/hours")
    written = text_lines(f"{scratch}/hours")
    expected = [f"{r.product_category}@{r.hour:02d}\t{r.purchases}" for r in counts.collect()]
    assert written == expected and rejects.count() > 0


def test_conversion_lines_parse_back(spark, scratch):
    root = data_dir("odd")
    rates = conversion.category_conversion_rate(tables.activity_log(spark, root),
                                                tables.shop_transactions(spark, root))
    write_conversion_rate_lines(conversion_rate_lines(rates), f"{scratch}/rates")
    written = text_lines(f"{scratch}/rates")
    assert [json.loads(x) for x in written[0].split("\t")] == ["Product Category", "Conversion Rate"]
    parsed = {}
    for line in written[1:]:
        key, value = line.split("\t")
        parsed[json.loads(key)] = json.loads(value)
    expected = {r.product_category: r.conversion_rate for r in rates.collect()}
    assert parsed.keys() == expected.keys()
    assert all(abs(parsed[k] - v) <= 1e-12 * abs(v) for k, v in expected.items())
    from shoplens.sources.writers import read_conversion_rate_lines
    back = {r.product_category: r.conversion_rate for r in read_conversion_rate_lines(spark, f"{scratch}/rates").collect()}
    assert back == expected


def test_revenue_report_lines_parse_back(spark, scratch):
    root = data_dir("odd")
    report = revenue.category_revenue_report(tables.shop_transactions(spark, root), tables.products(spark, root))
    write_lines(revenue_report_lines(report), f"{scratch}/report", ["product_category"])
    rows = {r.product_category: r for r in report.collect()}
    for line in text_lines(f"{scratch}/report"):
        key, value = line.split("\t")
        row = rows[json.loads(key)]
        doc = json.loads(value, parse_float=Decimal, parse_int=Decimal)
        assert [(p, Decimal(t)) for p, t in doc["total_revenue_per_product"]] == \
               [(x.product_id, x.total_revenue) for x in row.total_revenue_per_product]
        assert [(p, float(a)) for p, a in doc["average_revenue_per_product"]] == \
               [(x.product_id, x.avg_revenue) for x in row.average_revenue_per_product]
        assert [(p, Decimal(pr)) for _, p, _, pr in doc["top3_products"]] == \
               [(x.product_id, x.profit) for x in row.top_products]
