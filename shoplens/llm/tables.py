"""Intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.session import fresh_dir


def saved(frame: DataFrame, label: str) -> DataFrame:
    """The frame, written to a new folder below the shared one and read back from there.

    What follows starts from the files, so a lost executor costs no earlier work.
    """
    path = fresh_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
