"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``) can reach.

    Every round a node takes the smallest label among its neighbours and then the
    label of that label, so chains halve from round to round.  Labels are written
    to the shared folder after each round; nothing but a count reaches the driver.
    """
    # Both directions come from one reading of a link: read twice, links that differ from run to run would lose some.
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(links.select(F.inline(ways)).distinct())
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("label")))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"], "left").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("beyond"))
        moved = materialize(
            lower.join(jump, lower["label"] == jump["via"], "left").select("node", "old", F.least("label", "beyond").alias("label"))
        )
        labels = moved.select("node", "label")
        if moved.where("label < old").isEmpty():
            return labels
