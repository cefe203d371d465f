"""Connected components of nodes that share links, in few rounds also for long chains.

Input is a membership table ``(node, link)``: two nodes are connected when they share a link. Every node
holds a label, at first its own id. A round does three things:

* each link passes on the smallest label of its nodes;
* a label for whose nodes a smaller one was found takes it over, so whole groups join at once;
* each node whose label has itself got another label jumps to that one.

Groups merge by their labels instead of growing by one node a round, so a chain of a thousand nodes takes
about ten rounds. All steps are aggregations with map-side combine or joins on them: no link's
member list is ever gathered and no pair of members is emitted. Labels are checkpointed every round to
the session's checkpoint folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smaller_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """``(node, component, before)``: labels after one exchange over ``edges (node, link)``, and those before it."""
    per_link = edges.join(labels, "node").groupBy("link").agg(F.min("component").alias("least"))
    offered = edges.join(per_link, "link").groupBy("node").agg(F.min("least").alias("offered"))
    seen = labels.join(offered, "node", "left").withColumn("found", F.least("component", "offered"))
    taken = seen.where("found < component").groupBy(F.col("component").alias("node")).agg(F.min("found").alias("taken"))
    return seen.join(taken, "node", "left").select("node", F.least("found", "taken").alias("component"), F.col("component").alias("before"))


def connected_components(memberships: DataFrame, node: str, link: str) -> DataFrame:
    """``(node, component)`` for every node of ``memberships``; component = smallest node id."""
    edges = memberships.select(F.col(node).alias("node"), F.col(link).alias("link")).where("node IS NOT NULL AND link IS NOT NULL")
    edges = edges.distinct().checkpoint(eager=True)
    labels = edges.select("node").distinct().withColumn("component", F.col("node"))
    shared = edges.groupBy("link").count().where("count > 1")
    edges = edges.join(shared, "link", "left_semi").checkpoint(eager=True)  # others connect nothing
    while True:
        found = smaller_labels(edges, labels).checkpoint(eager=True)
        used = found.select(F.col("component").alias("node")).distinct()
        moved = found.where("component <> node").join(used, "node").select(
            F.col("node").alias("component"), F.col("component").alias("next"))
        labels = found.join(moved, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
        if found.where("component <> before").isEmpty() and moved.isEmpty():
            return labels.withColumnRenamed("node", node)
