"""Connected groups of pins that share an image source.

Two pin ids are linked when some rows give them the same image source. Each image links
its ids through itself (a star), never through all pairs, so a widely shared image costs
one edge per id. Groups are found by min-label propagation over the id–image graph: every
round, each image takes the least label of its ids, and each id the least label of its
images, and then the label of its label (pointer jumping). Rounds repeat until no label
changes; pointer jumping lets long chains converge in far fewer rounds than their length.
Every round's labels are checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(edges: DataFrame, nodes: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Label each node with the least node id of its connected group.

    ``edges`` holds (node, hub): a node attached to a hub; nodes sharing a hub are linked.
    ``nodes`` holds every node once. Returns (node, group). Rounds continue until no label
    changes; ``max_rounds`` only makes a run fail early instead of running on.
    """
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    edges = edges.select("node", "hub").distinct().checkpoint()
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        hub_label = edges.join(labels, "node").groupBy("hub").agg(F.min("label").alias("hub_label"))
        offered = edges.join(hub_label, "hub").groupBy("node").agg(F.min("hub_label").alias("offer"))
        updated = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("_old"))
        # Pointer jumping: a label is a node of the same group, so its own label may be taken
        # too; this shortens chains geometrically and keeps the least id as the fixed point.
        jumps = updated.select(F.col("node").alias("label"), F.col("label").alias("_jump"))
        updated = updated.join(jumps, "label", "left").select(
            "node", F.least("label", F.coalesce("_jump", "label")).alias("label"), "_old")
        updated = updated.checkpoint()
        changed = updated.filter(F.col("label") != F.col("_old")).limit(1).count()
        labels = updated.drop("_old")
        if changed == 0:
            return labels.select("node", F.col("label").alias("group"))
    raise RuntimeError(f"labels still changing after {max_rounds} rounds")


def group_pins_sharing_image(source: DataFrame, image_prefix: str = "https://") -> DataFrame:
    """unique_id, group_id (least id of its group) and group_size for every distinct id."""
    ids = source.filter(F.col("unique_id").isNotNull())
    nodes = ids.select(F.col("unique_id").alias("node")).distinct()
    edges = ids.filter(F.col("image_src").startswith(image_prefix)).select(
        F.col("unique_id").alias("node"), F.col("image_src").alias("hub"))
    groups = connected_groups(edges, nodes)
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group").select(F.col("node").alias("unique_id"), F.col("group").alias("group_id"),
                                              "group_size")
