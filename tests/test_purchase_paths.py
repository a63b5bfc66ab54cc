"""Purchase paths of users with more events in a day than fit in one batch."""

import tracemalloc
from itertools import product

import numpy as np
import pandas as pd

from shoplens.functions.times import MICROS_PER_DAY
from shoplens.operators.paths import _path_counter

TYPES = ("browse", "cart", "search", "wish")
PATHS = sorted(product(TYPES, repeat=3))


def busy_day(n_rows: int) -> pd.DataFrame:
    """One user's made-up events, several at most moments, with a sale at every tenth row."""
    random = np.random.default_rng(5)
    sales = (np.arange(n_rows) % 10 == 9).astype(np.int64)
    return pd.DataFrame({
        "user_id": "u", "part": 0, "at": np.sort(random.integers(0, n_rows // 2, n_rows)),
        "activity_type": np.where(sales > 0, None, random.choice(TYPES, n_rows)), "sales": sales})


def counts(rows: pd.DataFrame, size: int) -> list[int]:
    batches = (rows.iloc[i:i + size].reset_index(drop=True) for i in range(0, len(rows), size))
    return next(_path_counter(PATHS, MICROS_PER_DAY)(batches))["sales"].tolist()


def test_batches_do_not_change_the_counts():
    rows = pd.concat([busy_day(60), busy_day(30).assign(part=MICROS_PER_DAY, at=lambda r: r["at"] + MICROS_PER_DAY),
                      busy_day(40).assign(user_id="v")], ignore_index=True)
    whole = counts(rows, len(rows))
    assert sum(whole) > 0 and all(counts(rows, size) == whole for size in (1, 3, 7, 50))


def test_a_busy_day_is_not_held_whole():
    rows = busy_day(200_000)
    tracemalloc.start()
    counts(rows, 5_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 << 20
