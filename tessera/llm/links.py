"""Connected components of a graph given as links between pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, comp) for every node of ``links`` (a, b): the least node it is connected with.

    Every round, a node takes the least label among its neighbours and itself, and then that
    label's own label, so chains shrink geometrically and stars end after two rounds. Labels are
    written after each round. A hub's many links are reduced in each task before they move.
    """
    ends = F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("near")),
                   F.struct(F.col("b").alias("node"), F.col("a").alias("near")),
                   F.struct(F.col("a").alias("node"), F.col("a").alias("near")),
                   F.struct(F.col("b").alias("node"), F.col("b").alias("near")))
    edges = written(links.select(F.inline(ends)).distinct(), "edges")
    labels = written(edges.groupBy("node").agg(F.min("near").alias("comp")), "labels")
    while True:
        offered = edges.join(labels.select(F.col("node").alias("near"), "comp"), "near").groupBy("node").agg(
            F.min("comp").alias("offer"), F.max(F.when(F.col("near") == F.col("node"), F.col("comp"))).alias("old"))
        jumped = offered.join(labels.select(F.col("node").alias("offer"), "comp"), "offer")
        new = written(jumped.select("node", "comp", (F.col("comp") != F.col("old")).alias("changed")), "labels")
        labels = new.select("node", "comp")
        if new.filter("changed").isEmpty():
            return labels
