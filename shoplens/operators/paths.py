"""Orders of site events that often come before a sale."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.times import MICROS_PER_DAY, epoch_micros
from shoplens.session import stored

Path = tuple[str, ...]


def _timeline(sales: DataFrame, activity: DataFrame, window: int) -> DataFrame:
    """Sales and events that may precede them, as rows (user_id, part, at, activity_type, sales).

    A user's time is cut into parts as long as the window.  An event is put in its own part and
    the next one, so every sale finds all its events in its part, and a busy user is spread over
    as many groups as there are parts.  Repeated events count once.
    """
    def part(at: str):
        return F.col(at) - F.pmod(F.col(at), F.lit(window))

    sold = (sales.where(F.col("user_id").isNotNull() & F.col("transaction_ts").isNotNull())
            .groupBy("user_id", epoch_micros("transaction_ts").alias("at")).agg(F.count(F.lit(1)).alias("sales"))
            .withColumn("part", part("at")))
    events = (activity.where(F.col("user_id").isNotNull() & F.col("activity_type").isNotNull() & F.col("activity_ts").isNotNull())
              .select("user_id", "activity_type", epoch_micros("activity_ts").alias("at")).distinct()
              .withColumn("part", F.explode(F.array(part("at"), part("at") + window)))
              .join(sold.select("user_id", "part").distinct(), ["user_id", "part"], "left_semi"))
    return sold.unionByName(events, allowMissingColumns=True).fillna(0, ["sales"])


def _sales_per_path(rows: pd.DataFrame, paths: list[Path], window: int, open_starts: dict[Path, int]) -> np.ndarray:
    """How many sales of ``rows``, which are in order of time, follow each of ``paths``, themselves in order.

    For every path, the latest start of an occurrence that is complete before a row is carried
    along as a running maximum; a sale follows the path if this start lies within the window.
    ``open_starts`` holds these starts for the first row's group and is left holding the last one's.
    """
    at, part, sales = rows["at"].to_numpy(), rows["part"].to_numpy(), rows["sales"].to_numpy()
    begins = (rows["user_id"] != rows["user_id"].shift()) | (rows["part"] != rows["part"].shift())
    # Times are counted from two windows times the group's number, so that no group sees the one before it.
    base = 2 * window * np.cumsum(begins.to_numpy())
    clock = base + at - part + window
    earlier = np.searchsorted(clock, clock)  # rows before this row's time
    happened = {step: np.flatnonzero(rows["activity_type"].to_numpy() == step) for step in {s for p in paths for s in p}}
    sold = np.flatnonzero(sales > 0)
    counts = np.zeros(len(paths), np.int64)
    starts: list[np.ndarray] = []  # of the current path's first step, first two steps and so on
    for number, path in enumerate(paths):
        shared = len(commonprefix([path, paths[number - 1]])) if number else 0
        del starts[shared:]
        for length in range(shared + 1, len(path) + 1):
            found = np.full(len(rows) + 1, -1)
            found[0] = base[0] + open_starts[path[:length]] if path[:length] in open_starts else -1
            events = happened[path[length - 1]]
            found[events + 1] = starts[-1][earlier[events]] if starts else clock[events]
            starts.append(np.maximum.accumulate(found))
            open_starts.pop(path[:length], None)
            if starts[-1][-1] >= base[-1]:
                open_starts[path[:length]] = int(starts[-1][-1] - base[-1])
        counts[number] = sales[sold[starts[-1][earlier[sold]] >= clock[sold] - window]].sum()
    return counts


def _path_counter(paths: list[Path], window: int):
    """Adds up the sales that follow each of ``paths``; a group may be longer than any batch."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, held, group = np.zeros(len(paths), np.int64), None, None
        open_starts: dict[Path, int] = {}

        def add(rows: pd.DataFrame) -> None:
            nonlocal total, group
            if group != (rows["user_id"].iloc[0], rows["part"].iloc[0]):
                open_starts.clear()
            total = total + _sales_per_path(rows, paths, window, open_starts)
            group = (rows["user_id"].iloc[-1], rows["part"].iloc[-1])

        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            # Rows of the last moment may go on in the next batch.
            moment = rows[["user_id", "part", "at"]]
            ends = len(rows) - int((moment == moment.iloc[-1]).all(axis=1).sum())
            if ends:
                add(rows.iloc[:ends])
            held = rows.iloc[ends:]
        if held is not None:
            add(held)
        yield pd.DataFrame({"path": np.arange(len(paths)), "sales": total})

    return counted


def _followed(timeline: DataFrame, paths: list[Path], window: int) -> dict[Path, int]:
    """How many of all sales follow each of ``paths``."""
    if not paths:
        return {}
    in_order = timeline.repartition("user_id", "part").sortWithinPartitions("user_id", "part", "at")
    sums = (in_order.mapInPandas(_path_counter(paths, window), "path int, sales long")
            .groupBy("path").agg(F.sum("sales").alias("sales")))
    return {paths[row.path]: row.sales for row in sums.collect()}


def purchase_paths(sales: DataFrame, activity: DataFrame, longest: int = 3, min_share: float = 0.01,
                   window: int = MICROS_PER_DAY) -> DataFrame:
    """Paths of up to ``longest`` event types that at least ``min_share`` of all sales follow.

    The buyer has events of these types in this order, on any product, within ``window``
    microseconds before the sale; others may lie between.  A path can't be frequent unless it is
    without any one of its steps, so each length only tries paths built from the frequent ones
    before it.  Only their counts reach the driver: as few as ``min_share`` lets be frequent.
    """
    timeline = stored(_timeline(sales, activity, window), "purchase-timeline")
    total = timeline.agg(F.coalesce(F.sum("sales"), F.lit(0))).first()[0]
    # A type can't precede more sales than there are in the parts that hold it.
    near = (timeline.groupBy("user_id", "part").agg(F.collect_set("activity_type").alias("types"), F.sum("sales").alias("sales"))
            .select(F.explode("types").alias("type"), "sales").groupBy("type").agg(F.sum("sales").alias("sales"))
            .where(F.col("sales") / F.lit(total) >= min_share) if total else None)
    types = sorted(row.type for row in near.collect()) if near else []
    timeline = timeline.where((F.col("sales") > 0) | F.col("activity_type").isin(types))

    found: dict[Path, int] = {}
    candidates: list[Path] = [(t,) for t in types]
    for length in range(1, longest + 1):
        counts = _followed(timeline, candidates, window)
        frequent = {p: n for p, n in counts.items() if n / total >= min_share}
        found |= frequent
        types = sorted({step for p in frequent for step in p})
        longer = {(*p, t) for p, t in product(frequent, types)}
        candidates = sorted(p for p in longer if all(p[:i] + p[i + 1:] in frequent for i in range(length + 1)))
    steps = [f"step_{i + 1}" for i in range(longest)]
    rows = [(*p, *[None] * (longest - len(p)), n, n / total) for p, n in found.items()]
    return sales.sparkSession.createDataFrame(
        rows, ", ".join(f"{step} string" for step in steps) + ", sales long, share double")


PURCHASE_PATHS_SQL = """
WITH s AS (SELECT row_number() OVER () AS sale, user_id, transaction_ts AS ts FROM shop_transactions
           WHERE user_id IS NOT NULL AND transaction_ts IS NOT NULL),
e AS (SELECT DISTINCT s.sale, a.activity_type AS t, a.activity_ts AS ts FROM s JOIN activity_log a
        ON a.user_id = s.user_id AND a.activity_ts >= s.ts - INTERVAL 24 HOUR AND a.activity_ts < s.ts
      WHERE a.activity_type IS NOT NULL),
p AS (SELECT sale, t AS step_1, NULL AS step_2, NULL AS step_3 FROM e
      UNION SELECT a.sale, a.t, b.t, NULL FROM e a JOIN e b ON a.sale = b.sale AND a.ts < b.ts
      UNION SELECT a.sale, a.t, b.t, c.t FROM e a JOIN e b ON a.sale = b.sale AND a.ts < b.ts
                                                  JOIN e c ON c.sale = b.sale AND b.ts < c.ts)
SELECT step_1, step_2, step_3, count(*) AS sales, count(*) / (SELECT count(*) FROM s) AS share
FROM p GROUP BY 1, 2, 3 HAVING count(*) / (SELECT count(*) FROM s) >= 0.01"""
