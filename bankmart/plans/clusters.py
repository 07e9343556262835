"""Identity clusters: customers linked through a shared tax id, phone or email.

Links are never enumerated as all pairs inside a group.  Each shared value
becomes a star: every holder is linked to the smallest customer id holding
that value (a partial aggregate, so a value shared by a third of all
customers stays cheap).  Connected components are then found by turning each
component into a star around its smallest node: every round links nodes to the
smallest one in their neighbourhood, so even a long chain of links takes few
rounds.  Each round is checkpointed into the shared folder, and the links never
outnumber those of the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.operators.lineage import cut_lineage
from bankmart.plans.gold import Gold

IDENTITY_COLUMNS = ("tin", "phone_primary", "email")


def identity_edges(customers: DataFrame, columns: tuple[str, ...] = IDENTITY_COLUMNS) -> DataFrame:
    """Undirected star edges (src, dst) between holders of a shared identifier."""
    stacked = customers.selectExpr(
        "customer_id",
        f"stack({len(columns)}, " + ", ".join(f"'{c}', lower(trim({c}))" for c in columns) + ") AS (kind, value)",
    ).where(F.col("value").isNotNull())
    centers = stacked.groupBy("kind", "value").agg(F.min("customer_id").alias("center"),
                                                   F.count(F.lit(1)).alias("holders"))
    star = (stacked.join(centers.where(F.col("holders") > 1), ["kind", "value"])
            .where(F.col("customer_id") != F.col("center"))
            .select(F.col("customer_id").alias("src"), F.col("center").alias("dst")))
    return star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) where label is the smallest node of the node's component; edges come in both directions."""
    links = cut_lineage(edges.where("src > dst").distinct())  # each from a node to a smaller one
    while True:
        smallest = links.groupBy("src").agg(F.min("dst").alias("low"))
        # Greater neighbours of a node move to its smallest neighbour ...
        moved = (links.join(smallest.withColumnRenamed("src", "dst"), "dst", "left")
                 .select("src", F.coalesce("low", "dst").alias("dst")).distinct())
        # ... then a node and its smaller neighbours all link to the smallest of them.
        smallest = moved.groupBy("src").agg(F.min("dst").alias("low"))
        gathered = moved.join(smallest, "src").where("dst > low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        links = cut_lineage(gathered.unionByName(smallest.withColumnRenamed("low", "dst")).distinct())
        nodes = links.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
        chained = links.join(nodes.select(F.col("src").alias("dst")), "dst", "left_semi").select("dst")
        if chained.unionByName(nodes.where("n > 1").select(F.col("src").alias("dst"))).isEmpty():
            break
    labels = links.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    # Every other node is the smallest of its component.
    rest = edges.select(F.col("src").alias("node")).distinct().join(labels, "node", "left_anti")
    return labels.unionByName(rest.select("node", F.col("node").alias("label")))


def shared_identity_clusters(gold: Gold) -> DataFrame:
    """Current customers in clusters of two or more, with the cluster's smallest id and size."""
    customers = gold.current_customers.select("customer_id", *IDENTITY_COLUMNS)
    labels = connected_components(identity_edges(customers))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label").where(F.col("size") >= 2)
            .select(F.col("node").alias("customer_id"), F.col("label").alias("cluster_id"), "size"))
