"""Connected components of a bipartite node-key graph, by min-label propagation.

Nodes link when they share a key. Rather than materialising node-node edges
(a key on a third of all rows would make the square of that many pairs), the
graph stays bipartite: each round every key takes the least label among its
nodes, then every node takes the least label among its keys, and labels
jump to their own label's label (pointer jumping) so long chains collapse
fast. Rounds repeat until no label changes; there is no cap, and lineage is
cut every round by checkpointing to the shared checkpoint folder.

A key shared by very many nodes would send all of its edges to one task in
the key-to-node join. Such hot keys are found once; their edges are spread
over ``salt_buckets`` salt values and only their key labels are replicated
to match, so no task holds more than a bucket's share of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.operators.lookups import small_enough_to_broadcast
from receiptlens.session import ensure_checkpoint_dir

# Edges on one key above which the key is spread over salt buckets.
HOT_KEY_EDGES = 100_000
SALT_BUCKETS = 32


def connected_components(
    nodes: DataFrame,
    links: DataFrame,
    hot_key_edges: int = HOT_KEY_EDGES,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """``(node, label)`` where ``label`` is the least node of the node's component.

    ``nodes`` has a column ``node``; ``links`` has ``node`` and ``key`` (any
    key kinds folded into one column, NULL keys removed). A node with no link
    is its own component.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    edges = links.select("node", "key").filter(F.col("key").isNotNull()).distinct()

    # Hot keys number at most (edges / hot_key_edges); broadcast them only once counted.
    hot = edges.groupBy("key").agg(F.count(F.lit(1)).alias("_edges")).filter(F.col("_edges") > hot_key_edges).select(
        "key", F.lit(True).alias("_hot")
    ).checkpoint()
    hot_side = F.broadcast(hot) if small_enough_to_broadcast(hot) else hot
    salted_edges = (
        edges.join(hot_side, "key", "left")
        .select(
            "node",
            "key",
            F.when(F.col("_hot"), F.pmod(F.xxhash64("node"), F.lit(salt_buckets))).otherwise(F.lit(0)).cast("int").alias("_salt"),
        )
        .checkpoint()
    )
    every_salt = F.sequence(F.lit(0), F.lit(salt_buckets - 1))

    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        key_label = salted_edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
        replicated = key_label.join(hot_side, "key", "left").select(
            "key",
            "key_label",
            F.explode(F.when(F.col("_hot"), every_salt).otherwise(F.array(F.lit(0)))).alias("_salt"),
        )
        offered = salted_edges.join(replicated, ["key", "_salt"]).groupBy("node").agg(F.min("key_label").alias("offered"))
        merged = labels.join(offered, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("offered"), F.col("label"))).alias("label")
        )
        # Pointer jumping: take the label of the node named by the label.
        # Only labels that moved matter; copies of them meet the many nodes of a large cluster in parts.
        parent = (
            merged.filter("node != label")
            .select(F.col("node").alias("label"), F.col("label").alias("parent_label"))
            .join(merged.select("label").distinct(), "label", "left_semi")
            .withColumn("_salt", F.explode(every_salt))
        )
        salted = merged.withColumn("_salt", F.pmod(F.xxhash64("node"), F.lit(salt_buckets)).cast("int"))
        jumped = salted.join(parent, ["label", "_salt"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("parent_label"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").filter(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels
