"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (``a``, ``b``: long).

    Every node repeatedly takes the smallest label among its neighbours and then that label's own label, so the
    number of rounds grows with the logarithm of the longest path.  Rows with a null are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("a", "b").dropna()
    links = links.union(links.select("b", "a")).distinct().checkpoint()
    labels = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("component"))
    while True:
        near = links.join(labels, links.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        closer = labels.join(near, labels.node == near.a).select("node", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        labels = closer.join(jump, "next").select(
            "node", F.least("next", "further").alias("component"), (F.least("next", "further") < F.col("component")).alias("moved")
        ).checkpoint()
        if not labels.where("moved").limit(1).count():
            return labels.select("node", "component")
        labels = labels.drop("moved")
