"""Streams over a table delivered as several files in arrival order, processed
one file per micro-batch and restarted from the checkpoint half way."""

import datetime
import os

import pyarrow.parquet as pq
import pytest

from conftest import data_dir, duck
from helpers import bag
from shoplens.operators import conversion, engagement, hourly
from shoplens.schemas import ACTIVITY_LOG
from shoplens.sources.tables import stream_table
from shoplens.streaming import carts, counts, sinks, windows


def split_by_arrival(table: str, folder: str, pieces: int) -> list[str]:
    data = pq.read_table(os.path.join(data_dir("odd"), f"{table}.parquet")).sort_by("arrived_ts")
    os.makedirs(folder)
    step = -(-data.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"chunk-{i}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


def land(paths, folder):
    """Make the given chunk files visible in a stream folder (hard links, no copies)."""
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))


def run(query):
    for q in (query if isinstance(query, list) else [query]):
        q.awaitTermination()
        assert q.exception() is None


@pytest.fixture(scope="module")
def chunks(tmp_path_factory):
    base = tmp_path_factory.mktemp("chunks")
    return {t: split_by_arrival(t, str(base / t), 4) for t in ("activity_log", "shop_transactions")}


def test_user_counts_resume_without_double_counting(spark, chunks, scratch):
    src = os.path.join(scratch, "src")
    land(chunks["activity_log"][:2], src)
    stream = stream_table(spark, src, "activity_log", max_files_per_trigger=1)
    run(counts.start_user_interaction_counts(stream, f"{scratch}/sink", f"{scratch}/ck"))
    land(chunks["activity_log"][2:], src)
    stream = stream_table(spark, src, "activity_log", max_files_per_trigger=1)
    run(counts.start_user_interaction_counts(stream, f"{scratch}/sink", f"{scratch}/ck"))
    got = counts.user_interaction_counts_table(spark, f"{scratch}/sink")
    expected = engagement.user_interaction_counts(spark.read.parquet(*chunks["activity_log"]))
    assert bag(got.collect()) == bag(expected.collect())


def test_top_users_table_follows_every_batch(spark, chunks, scratch):
    stream = stream_table(spark, os.path.dirname(chunks["activity_log"][0]), "activity_log",
                          max_files_per_trigger=1)
    run(counts.start_top_engaged_users(stream, f"{scratch}/counts", f"{scratch}/top", f"{scratch}/ck"))
    got = [tuple(r) for r in counts.top_engaged_users_table(spark, f"{scratch}/top").collect()]
    expected = [tuple(r) for r in engagement.top_engaged_users(
        spark.read.parquet(*chunks["activity_log"])).collect()]
    assert got == expected


def test_category_hours_over_batches(spark, chunks, scratch):
    stream = stream_table(spark, os.path.dirname(chunks["shop_transactions"][0]), "shop_transactions",
                          max_files_per_trigger=1)
    run(counts.start_category_hour_counts(stream, f"{scratch}/sink", f"{scratch}/ck"))
    got = counts.category_hour_counts_table(spark, f"{scratch}/sink")
    expected = hourly.category_hour_counts(spark.read.parquet(*chunks["shop_transactions"]))
    assert bag(got.collect()) == bag(expected.select(*got.columns).collect())


def test_conversion_moves_counts_when_category_changes(spark, chunks, scratch):
    acts = stream_table(spark, os.path.dirname(chunks["activity_log"][0]), "activity_log",
                        max_files_per_trigger=1)
    sales = stream_table(spark, os.path.dirname(chunks["shop_transactions"][0]), "shop_transactions",
                         max_files_per_trigger=1)
    run(counts.start_conversion_rate(acts, sales, f"{scratch}/sink", f"{scratch}/ck"))
    got = counts.conversion_rate_table(spark, f"{scratch}/sink")
    expected = conversion.category_conversion_rate(spark.read.parquet(*chunks["activity_log"]),
                                                   spark.read.parquet(*chunks["shop_transactions"]))
    assert bag(got.collect()) == bag(expected.collect())


def test_windows_match_the_lateness_rule(spark, chunks, scratch):
    stream = stream_table(spark, os.path.dirname(chunks["activity_log"][0]), "activity_log",
                          max_files_per_trigger=1)
    run(windows.start_windowed_activity_counts(stream, f"{scratch}/sink", f"{scratch}/late", f"{scratch}/ck"))
    got = windows.windowed_activity_counts_table(spark, f"{scratch}/sink", f"{scratch}/late")
    expected = duck(data_dir("odd")).execute(windows.WINDOWED_ACTIVITY_COUNTS_SQL).fetchall()
    assert bag(got.collect()) == bag(expected)
    stream = stream_table(spark, os.path.dirname(chunks["shop_transactions"][0]), "shop_transactions",
                          max_files_per_trigger=1)
    run(windows.start_windowed_category_sales(stream, f"{scratch}/sales", f"{scratch}/ck2"))
    got = windows.windowed_category_sales_table(spark, f"{scratch}/sales")
    expected = duck(data_dir("odd")).execute(windows.WINDOWED_CATEGORY_SALES_SQL).fetchall()
    assert bag(got.collect()) == bag(expected)


def test_late_sale_quarantine_is_exactly_once_across_restarts(spark, chunks, scratch):
    from shoplens.operators import quality
    src = os.path.join(scratch, "src")
    land(chunks["shop_transactions"][:2], src)
    run(windows.start_late_sale_quarantine(stream_table(spark, src, "shop_transactions", 1),
                                           f"{scratch}/late", f"{scratch}/ck"))
    land(chunks["shop_transactions"][2:], src)
    run(windows.start_late_sale_quarantine(stream_table(spark, src, "shop_transactions", 1),
                                           f"{scratch}/late", f"{scratch}/ck"))
    got = windows.late_sale_quarantine_table(spark, f"{scratch}/late")
    expected = quality.late_transaction_rows(spark.read.parquet(*chunks["shop_transactions"]))
    assert bag(got.collect()) == bag(expected.collect())


def test_conversion_resumes_after_a_stop(spark, chunks, scratch):
    acts, sales = os.path.join(scratch, "acts"), os.path.join(scratch, "sales")
    land(chunks["activity_log"][:2], acts)
    land(chunks["shop_transactions"][:1], sales)

    def start():
        return counts.start_conversion_rate(stream_table(spark, acts, "activity_log", 1),
                                            stream_table(spark, sales, "shop_transactions", 1),
                                            f"{scratch}/sink", f"{scratch}/ck")
    run(start())
    land(chunks["activity_log"][2:], acts)
    land(chunks["shop_transactions"][1:], sales)
    run(start())
    got = counts.conversion_rate_table(spark, f"{scratch}/sink")
    expected = conversion.category_conversion_rate(spark.read.parquet(*chunks["activity_log"]),
                                                   spark.read.parquet(*chunks["shop_transactions"]))
    assert bag(got.collect()) == bag(expected.collect())


def test_windows_resume_after_a_stop(spark, chunks, scratch):
    src = os.path.join(scratch, "src")
    land(chunks["activity_log"][:2], src)

    def start():
        return windows.start_windowed_activity_counts(stream_table(spark, src, "activity_log", 1),
                                                      f"{scratch}/sink", f"{scratch}/late", f"{scratch}/ck")
    run(start())
    land(chunks["activity_log"][2:], src)
    run(start())
    got = windows.windowed_activity_counts_table(spark, f"{scratch}/sink", f"{scratch}/late")
    expected = duck(data_dir("odd")).execute(windows.WINDOWED_ACTIVITY_COUNTS_SQL).fetchall()
    assert bag(got.collect()) == bag(expected)


@pytest.mark.parametrize("order", [[3, 2, 1, 0], [2, 0, 3, 1], [0, 1, 2, 3]])
def test_windows_are_written_once_in_any_order_of_files(spark, chunks, scratch, order):
    src = os.path.join(scratch, "src")
    for number in order:  # one file per run, so the stream restarts each time
        land([chunks["activity_log"][number]], src)
        run(windows.start_windowed_activity_counts(stream_table(spark, src, "activity_log", 1),
                                                   f"{scratch}/sink", f"{scratch}/late", f"{scratch}/ck"))
    got = windows.windowed_activity_counts_table(spark, f"{scratch}/sink", f"{scratch}/late")
    expected = duck(data_dir("odd")).execute(windows.WINDOWED_ACTIVITY_COUNTS_SQL).fetchall()
    assert bag(got.collect()) == bag(expected)
    closed = sinks.read_batches(spark, f"{scratch}/sink/closed").where("not correction")
    assert closed.count() == closed.select("window_start").distinct().count() > 0


def test_snapshots_keep_the_batches_to_read_few(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 3)
    for batch in range(8):
        rows = spark.createDataFrame([("all", batch), (f"only {batch}", batch)], "key string, n long")
        sinks.write_changes(rows, batch, scratch, ["key"], ["n"])
    os.makedirs(f"{scratch}/snapshots/batch_id=8/attempt=stopped")  # as a stop half way leaves it
    latest = sinks.latest_values(spark, scratch, ["key"], ["n"])
    assert bag(latest.collect()) == bag([("all", 7)] + [(f"only {batch}", batch) for batch in range(8)])
    assert {name.split("/batch_id=")[1][0] for name in latest.inputFiles()} == {"5", "6", "7"}


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 2, 1, 0], [2, 0, 3, 1]])
def test_abandoned_carts_in_any_order_of_files(spark, chunks, scratch, order):
    src = os.path.join(scratch, "src")
    for number in order:  # one file per run, so the stream restarts each time
        land([chunks["activity_log"][number]], src)
        run(carts.start_abandoned_carts(stream_table(spark, src, "activity_log", 1), f"{scratch}/sink", f"{scratch}/ck"))
    got = carts.abandoned_carts_table(spark, f"{scratch}/sink")
    expected = duck(data_dir("odd")).execute(carts.ABANDONED_CARTS_SQL).fetchall()
    assert bag(got.collect()) == bag(expected)


def test_carts_are_settled_written_once_and_forgotten(spark, scratch):
    # Made-up events, each (user, label, minute of the event, minute of arrival); the last number is the run.
    events = [("a", "add_to_cart", 0, 1, 0), ("a", "add_to_cart", 0, 2, 0), ("b", "add_to_cart", 0, 1, 0), ("b", "purchase", 120, 121, 1),
              ("c", "add_to_cart", 0, 1, 0), ("c", "purchase", 121, 122, 1), ("d", "purchase", 5, 6, 0), ("d", "add_to_cart", 4, 90, 1),
              ("e", "add_to_cart", 0, 200, 1), ("f", "Add_To_Cart", 0, 1, 0), ("x", "browse", 240, 241, 2), ("g", "add_to_cart", 500, 501, 3),
              ("a", "purchase", 1, 3, 4), ("h", "add_to_cart", 7, 8, 4), ("d", "add_to_cart", 5, 9, 4)]
    start = datetime.datetime(2024, 3, 31, 0, 30)
    written, carried = [], []
    for number in range(5):
        rows = [(f"{i}", user, label, "p", start + datetime.timedelta(minutes=at), start + datetime.timedelta(minutes=arrived))
                for i, (user, label, at, arrived, run_number) in enumerate(events) if run_number == number]
        spark.createDataFrame(rows, ACTIVITY_LOG).coalesce(1).write.mode("append").parquet(f"{scratch}/src")
        run(carts.start_abandoned_carts(stream_table(spark, f"{scratch}/src", "activity_log"), f"{scratch}/sink", f"{scratch}/ck"))
        written.append(sorted(row.user_id for row in sinks.read_batches(spark, f"{scratch}/sink/abandoned").collect()))
        carried.append(sorted(row.user_id for row in sinks.newest_batch(spark, f"{scratch}/sink/open").where("at is not null").collect()))
    assert written == [[], [], ["a", "c"], ["a", "c"], ["a", "c", "h"]]
    assert carried == [["a", "b", "c", "d"], ["a", "b", "c", "c"], ["c"], ["g"], ["g"]]
    # In the last run older files turned up: a purchase takes back one cart, and another cart was never bought.
    assert sorted(row.user_id for row in carts.abandoned_carts_table(spark, f"{scratch}/sink").collect()) == ["c", "g", "h"]
