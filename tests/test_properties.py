"""Generated inputs checked against independent Python implementations: the standard
csv module for quoted records, datetime for strict times and integer arithmetic
for lenient hours.  Each example is a batch of values evaluated in one query."""

import csv
import datetime as dt
import io
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions.fields import comma_fields_trimmed, csv_fields

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

field_text = st.text(alphabet=st.sampled_from(list('ab ,"é\t1-.')), max_size=8)
records = st.lists(st.lists(field_text, min_size=1, max_size=6), min_size=1, max_size=40)


def csv_line(fields):
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
    return buf.getvalue()


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


@SETTINGS
@given(records)
def test_quoted_records_split_like_python_csv(spark, batch):
    lines = [csv_line(fields) for fields in batch]
    got = evaluate(spark, lines, csv_fields)
    expected = [next(csv.reader([line])) if line else [""] for line in lines]
    assert got == expected


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(["", "a", "x y", "1"]), min_size=1, max_size=8), min_size=1, max_size=40))
def test_trailing_empty_fields_like_java_split(spark, batch):
    lines = [",".join(fields) for fields in batch]
    got = evaluate(spark, lines, lambda c: F.size(comma_fields_trimmed(c)))

    def java_split_count(s):
        parts = s.split(",")
        while len(parts) > 1 and parts[-1] == "":
            parts.pop()
        return len(parts)
    assert got == [java_split_count(line) for line in lines]


digits = st.integers(min_value=0, max_value=99)
lenient = st.builds(
    lambda y, mo, d, h, mi, s, sep, tail: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{tail}",
    st.integers(min_value=0, max_value=9999), digits, digits, digits, digits, digits,
    st.sampled_from([" ", "T", "  "]), st.sampled_from(["", ".5", "Z", "0", " x", "\r"]))


strict = st.builds(
    lambda y, mo, d, h, mi, s, tail: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}{tail}",
    st.integers(min_value=1, max_value=9999), st.integers(0, 13), st.integers(0, 32),
    st.integers(0, 25), st.integers(0, 61), st.integers(0, 61), st.sampled_from(["", "", "", "\r", ".1"]))


# Digits are ASCII only; other Unicode digits such as "\u0660" are not amounts.
money = st.one_of(st.from_regex(r"\A-?[0-9]{1,6}(\.[0-9]{1,3})?\Z"),
                  st.sampled_from(["abc", "1_000", "nan", "", "12.5O", "\u0660", "1\u0663"]))
