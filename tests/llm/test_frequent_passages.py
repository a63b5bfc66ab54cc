"""Passages of so many documents that their windows are compared one by one."""

import re

import pytest

from shoplens.llm import repeats


def test_windows_of_frequent_passages_are_hashed_once(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_DOCUMENTS", 2)
    passage = " ".join(f"w{i}" for i in range(60))
    documents = spark.createDataFrame([(i, f"own{i} {passage}") for i in range(5)], "doc_id long, text string")
    spans = repeats.repeated_spans(documents)
    assert "_single_windows" not in spans._jdf.queryExecution().optimizedPlan().toString()
    covered = {row.place: {i for start, stop in row.spans for i in range(start, stop)} for row in spans.collect()}
    assert covered == {i: set(range(1, 61)) for i in range(1, 5)}


@pytest.fixture
def shuffled(spark):
    """Joins shuffle both sides, and tasks get few rows at a time."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("operator", [repeats.repeat_digests, repeats.remove_repeats])
def test_texts_are_shuffled_once(spark, monkeypatch, shuffled, scratch, operator):
    monkeypatch.setattr(repeats, "MOST_DOCUMENTS", 2)
    common, rare = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "cr")
    rows = [(i, f"own{i} {common}" + f" between{i} {rare}" * (i > 17), "en") for i in range(20)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents")
    found = operator(spark.read.parquet(f"{scratch}/documents"))
    got = {row.doc_id: row.n_removed if "n_removed" in found.columns else len(rows[row.doc_id][1].split()) -
           len(row.text.split()) for row in found.collect()}
    assert got == {i: 60 * (i > 0) + 60 * (i > 18) for i in range(20)}
    # Of the shuffles in the plan that ran, one holds whole texts; the search for repeats reads it again.
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("_packed(") == 1
    assert len(re.findall(r"ReusedExchange \[[^\]]*\btext#", plan)) == 1
