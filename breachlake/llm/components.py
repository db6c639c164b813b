"""Connected components of a link table, by spreading the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlake.storage.store import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node in links (a, b: bigint).

    Each step takes the smallest label among neighbours, then the label of that label, so the
    number of steps grows with the logarithm of a component's width. Nothing is gathered by
    component: counts and minima are combined before each shuffle, and joins on a node with very
    many links are split by adaptive execution.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).select("node", F.least("node", "component").alias("component")).checkpoint()
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        spread = labels.join(near, F.col("node") == F.col("a")).select("node", F.least("component", "near").alias("next"), "component")
        targets = labels.select(F.col("node").alias("target"), F.col("component").alias("beyond"))
        stepped = spread.join(targets, F.col("next") == F.col("target")).select("node", F.least("next", "beyond").alias("component"), (F.least("next", "beyond") != F.col("component")).alias("moved")).checkpoint()
        labels = stepped.select("node", "component")
        if not stepped.where("moved").limit(1).count():
            return labels
