"""Identity groups linking student ids and emails.

Rows that carry both a student id and an email link the two. The groups are
the connected components of that graph. Each email first stands for its
smallest id, which leaves links only between ids that share an email: few, as
most emails have one id. The components of these ids are found by iterative
minimum-label propagation with pointer jumping: each round every node takes the smallest
label among itself and its neighbours, then the label of its label. Every
step is a join or aggregation over the edge and label tables, and each
round's labels are checkpointed into the shared checkpoint folder, so the
plan stays short and a lost executor costs at most one round.

Node keys put ids before emails (``0<id>`` and ``1<email>``), so a component's
smallest key is its smallest student id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.functions.text import email_key
from trailhead.plans.lineage import checkpointed

ID_PREFIX, EMAIL_PREFIX = "0", "1"


def links(tables: list[DataFrame]) -> DataFrame:
    """Distinct (id node, email node) links of every row with both a student id and an email."""
    parts = [
        t.where(F.col("Student_ID").isNotNull() & F.col("Email").isNotNull()).select(
            F.concat(F.lit(ID_PREFIX), F.col("Student_ID")).alias("u"),
            F.concat(F.lit(EMAIL_PREFIX), email_key(F.col("Email"))).alias("v"),
        )
        for t in tables
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node key of each node's connected component."""
    both = checkpointed(edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct())
    labels = checkpointed(both.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("label")).withColumnRenamed("u", "node"))
    while True:
        # Smallest label among neighbours.
        seen = both.join(labels, both["v"] == labels["node"]).groupBy(both["u"].alias("node")).agg(F.min("label").alias("nb"))
        step = labels.join(seen, "node", "left").select("node", F.least("label", F.coalesce("nb", "label")).alias("label"))
        # Pointer jumping: adopt the label of the label.
        hop = step.alias("s").join(step.alias("t"), F.col("s.label") == F.col("t.node"), "left").select(
            F.col("s.node").alias("node"), F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label")
        )
        hop = checkpointed(hop)
        changed = hop.join(labels, "node").where(hop["label"] != labels["label"]).limit(1).count()
        labels = hop
        if changed == 0:
            return labels


def identity_labels(edges: DataFrame) -> DataFrame:
    """(node, label) of all ids ``u`` and emails ``v`` of ``edges``: the smallest id of each one's component."""
    emails = checkpointed(edges.groupBy("v").agg(F.min("u").alias("first")))
    shared = edges.join(emails, "v").where(F.col("u") != F.col("first")).select("u", F.col("first").alias("v"))
    nodes = edges.select(F.col("u").alias("name"), F.col("u").alias("first")).distinct().unionByName(emails.withColumnRenamed("v", "name"))
    found = nodes.join(component_labels(shared), F.col("first") == F.col("node"), "left")
    return found.select(F.col("name").alias("node"), F.coalesce("label", "first").alias("label"))


def identity_components(tables: list[DataFrame]) -> DataFrame:
    """One row per node: kind (``id``/``email``), name, the component's smallest id, and component size."""
    labels = identity_labels(checkpointed(links(tables)))
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    out = labels.join(sizes, "label")
    return out.select(
        F.when(F.substring("node", 1, 1) == ID_PREFIX, F.lit("id")).otherwise(F.lit("email")).alias("kind"),
        F.expr("substring(node, 2)").alias("name"),
        F.expr("substring(label, 2)").alias("group_id"),
        "size",
    )


def resolve_referral_ids(referrals: DataFrame, components: DataFrame) -> DataFrame:
    """Each referral's student id, filled from its email's identity group when missing.

    ``how`` is ``given`` (the sheet has an id), ``email`` (the group holds one
    id), ``ambiguous`` (it holds several) or ``none`` (the email links to no id).
    """
    ids_per_group = components.where(F.col("kind") == "id").groupBy("group_id").agg(F.count("*").alias("_ids"))
    emails = components.where(F.col("kind") == "email").join(ids_per_group, "group_id").select(
        F.col("name").alias("_email"), "group_id", "_ids"
    )
    keyed = referrals.withColumn("_email", email_key(F.col("Email")))
    joined = keyed.join(emails, "_email", "left")
    how = (
        F.when(F.col("Student_ID").isNotNull(), F.lit("given"))
        .when(F.col("_ids") == 1, F.lit("email"))
        .when(F.col("_ids") >= 2, F.lit("ambiguous"))
        .otherwise(F.lit("none"))
    )
    resolved = F.when(F.col("Student_ID").isNotNull(), F.col("Student_ID")).when(F.col("_ids") == 1, F.col("group_id"))
    return joined.select("Email", "Date", "Student_ID", resolved.alias("resolved_id"), how.alias("how"))
