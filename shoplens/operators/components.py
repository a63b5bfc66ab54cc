"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b): the smallest node that it is linked to.

    In every pass a node takes the smallest label among its neighbours, then its label's own
    label.  The passes needed grow with the logarithm of the longest chain, not with its length.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = stored(both, "links")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = (both.join(labels.select(F.col("a").alias("b"), "label"), "b")
                .groupBy("a").agg(F.min("label").alias("near")))
        lower = labels.join(near, "a").select("a", "label", F.least("label", "near").alias("lower"))
        jump = labels.select(F.col("a").alias("lower"), F.col("label").alias("jump"))
        step = stored(lower.join(jump, "lower").select(
            "a", F.least("lower", "jump").alias("label"), (F.least("lower", "jump") < F.col("label")).alias("moved")),
            "labels")
        labels = step.select("a", "label")
        if step.where("moved").isEmpty():
            return labels.select(F.col("a").alias("node"), F.col("label").alias("component"))
