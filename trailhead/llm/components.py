"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.llm.shared_files import written


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (a, b): the least node that links lead to.

    Each round takes the least label among neighbours and then that label's own label, so long
    chains shrink quickly. Ends when a round changes nothing; every round is stored on shared files.
    """
    both = written(
        links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        .union(links.select("b", "a"))
        .distinct(),
        "component-links",
    )
    labels = written(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "component-labels")
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("other"), "component"), "other")
            .groupBy("node")
            .agg(F.min("component").alias("near"))
        )
        stepped = labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("step"))
        beyond = labels.select(F.col("node").alias("step"), F.col("component").alias("beyond"))
        found = written(
            stepped.join(beyond, "step", "left").select("node", "before", F.least("step", "beyond").alias("component")), "component-labels"
        )
        labels = found.select("node", "component")
        if found.where("before <> component").isEmpty():
            return labels
