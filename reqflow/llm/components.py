"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqflow.llm.texts import staged


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a long``, ``b long``) with the smallest node it is connected to.

    Each step takes the smallest label among a node's neighbours and then the
    label of that label, so long chains shrink quickly.  Labels only fall, and
    the steps end when their sum stays the same.  Returns ``node`` and ``label``.
    """
    links = staged(edges.select("a", "b")
                   .union(edges.select("b", "a"))
                   .union(edges.select("a", "a")).union(edges.select("b", "b")).distinct(), "links")
    labels = staged(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")), "labels")
    before = None
    while True:
        total = labels.agg(F.sum(F.col("label").cast("decimal(20,0)"))).first()[0]
        if total == before:
            return labels
        before = total
        near = (links.join(labels, links["b"] == labels["node"])
                .groupBy("a").agg(F.min("label").alias("near")))
        shortcut = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        labels = staged(near.join(shortcut, "near")
                        .select(F.col("a").alias("node"), F.least("near", "far").alias("label")), "labels")
