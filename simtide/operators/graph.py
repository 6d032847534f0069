"""Connected components by iterative minimum-label propagation.

Each round sends every node's label across its edges, keeps the smallest label
seen and then follows each label once (pointer jumping); it stops when no label
changes, after at most the graph's diameter plus one rounds and usually far
fewer. Every round is a join and an aggregation; its result is checkpointed to
the shared checkpoint folder so the lineage stays one round long and a lost
executor only recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simtide.session import ensure_checkpoint_dir


def connected_components(
    nodes: DataFrame, edges: DataFrame, node_col: str = "node", max_rounds: int = 1000
) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has one column ``node_col``; ``edges`` has ``src`` and ``dst``
    referring to nodes. Returns ``node_col, component, component_size``.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    # Inputs are computed once and stored, so no round re-runs their lineage.
    links = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .checkpoint()
    )
    labels = nodes.select(F.col(node_col).alias("node"), F.col(node_col).alias("label")).checkpoint()
    for _ in range(max_rounds):
        sent = links.join(labels, links["src"] == labels["node"]).select(
            F.col("dst").alias("node"), "label"
        )
        propagated = labels.unionByName(sent).groupBy("node").agg(F.min("label").alias("label"))
        # Pointer jumping: a label is a node of the same component, so taking its
        # own label as well shortens long chains and cuts the number of rounds.
        hop = propagated.select(F.col("node").alias("via"), F.col("label").alias("via_label"))
        updated = (
            propagated.join(hop, propagated["label"] == hop["via"])
            .select("node", F.least("label", "via_label").alias("label"))
            .checkpoint()
        )
        changed = (
            updated.alias("u")
            .join(labels.alias("l"), "node")
            .filter(F.col("u.label") != F.col("l.label"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components have not settled after {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count("*").cast("bigint").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias(node_col), F.col("label").alias("component"), "component_size"
    )
