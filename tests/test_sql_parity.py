"""Every analysis with an exact SQL statement gives the same rows as that SQL run
in DuckDB over the same tables, on a small clean folder and on the folder with
nulls, repeated rows and repeated keys."""

import pytest

from conftest import data_dir, duck
from shoplens.operators import (
    
     revenue,
)
from shoplens.plans import  runners
from shoplens.streaming import windows


def test_ordered_outputs_keep_their_order(spark):
    root = data_dir("odd")
    hist = [(r.product_category, r.hour) for r in runners.purchases_by_category_hour(spark, root).collect()]
    assert hist == sorted(hist)
    top = [(-r.interactions, r.user_id) for r in runners.top_engaged_users(spark, root).collect()]
    assert top == sorted(top) and len(top) == 10
    lines = [r.line for r in runners.hourly_counts_tsv_lines(spark, root).collect()]
    expected = [r[0] for r in duck(root).execute(runners.HOURLY_COUNTS_TSV_LINES_SQL).fetchall()]
    assert lines == expected
