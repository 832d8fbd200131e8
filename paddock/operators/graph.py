"""Iterative graph algorithms over DataFrames.

Graphs are kept as memberships (node, group) rather than node pairs: two nodes are linked
when they share a group. Every step joins memberships with the current node state and
aggregates per group and per node, so a group of any size costs its members' rows, never
their pairs. The state is checkpointed to cut the lineage.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

#: Steps of PageRank whose scores are mixed for the next one.
MIXED = 4


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def min_label_components(members: DataFrame, node: str, group: list[str]) -> DataFrame:
    """Connected components of nodes linked through shared groups.

    Returns ``(node, component)`` where ``component`` is the smallest node id reachable.
    Each step takes, per group, the smallest label of its members and gives every member
    the smallest label of its groups (two hops of the node graph). Labels only fall, and
    the loop ends when no label changes.
    """
    members = _checkpoint(members.select(node, *group).distinct())
    labels = _checkpoint(members.select(node).distinct().withColumn("label", F.col(node)))
    while True:
        group_min = members.join(labels, node).groupBy(*group).agg(F.min("label").alias("glabel"))
        node_min = members.join(group_min, group).groupBy(node).agg(F.min("glabel").alias("new"))
        nxt = (labels.join(node_min, node, "left")
               .select(node, F.least("label", F.coalesce("new", "label")).alias("label"),
                       (F.col("new") < F.col("label")).alias("_changed")))
        nxt = _checkpoint(nxt)
        changed = nxt.where("_changed").limit(1).count()
        labels = nxt.drop("_changed")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def hops_from(members: DataFrame, node: str, group: list[str], source) -> DataFrame:
    """Fewest links from ``source`` to every reachable node (breadth-first search).

    The frontier expands through groups not yet used; nodes already reached keep their
    first (smallest) hop count. Returns ``(node, hops)``; empty when ``source`` has no row.
    """
    members = _checkpoint(members.select(node, *group).distinct())
    frontier = _checkpoint(members.where(F.col(node) == F.lit(source)).select(node).distinct())
    visited = frontier.withColumn("hops", F.lit(0))
    used = None
    step = 0
    while frontier.limit(1).count() > 0:
        step += 1
        groups = members.join(frontier, node).select(*group).distinct()
        if used is not None:
            groups = groups.join(used, group, "left_anti")
        groups = _checkpoint(groups)
        used = groups if used is None else _checkpoint(used.unionByName(groups))
        reached = (members.join(groups, group).select(node).distinct()
                   .join(visited.select(node), node, "left_anti"))
        frontier = _checkpoint(reached)
        visited = _checkpoint(visited.unionByName(frontier.withColumn("hops", F.lit(step))))
    return visited.withColumn("hops", F.col("hops").cast("int"))


def _mixture(products: np.ndarray) -> np.ndarray:
    """Weights, adding up to 1, with which the latest steps' changes nearly cancel out.

    ``products`` are the inner products of the changes, the newest first.
    """
    newest = products[0, 0] - products[0, 1:]
    between = newest[:, None] - products[0, 1:] + products[1:, 1:]
    older = np.linalg.lstsq(between, newest, rcond=1e-12)[0]
    return np.concatenate([[1 - older.sum()], older])


def finish_pagerank(places: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """PageRank over "finished behind" edges, from ``(raceId, driverId, place)`` rows.

    For every race and every pair where driver i's place is larger than driver j's, the
    edge i -> j gains weight 1. The edges are never built: i's out-weight is the number of
    drivers ahead of i summed over races, and the mass reaching j in a race is the suffix
    sum of score/out-weight over the drivers placed behind j, a range window per race.
    Race rows are kept by driver, where they meet the scores, and are shuffled once to their races in
    each step. Drivers without out-edges spread their score evenly. Each step is one job: it
    checkpoints the new state and observes the figures that the next step needs on the way.

    A step starts from a mixture of the latest ``MIXED`` steps' scores (Anderson acceleration), which
    takes about a third of the steps that starting from the last scores takes. Iterates until a step
    changes the scores by less than ``tol`` in all. Returns ``(driver_id, score)``.
    """
    ahead = F.rank().over(Window.partitionBy("raceId").orderBy("place")) - 1
    placed = places.where(F.col("place").isNotNull()).withColumn("_ahead", ahead)
    out_w = placed.groupBy("driverId").agg(F.sum("_ahead").alias("out_w"))
    nodes = _checkpoint(places.select("driverId").distinct().join(out_w, "driverId", "left")
                        .select("driverId", F.coalesce("out_w", F.lit(0)).cast("double").alias("out_w")))
    n, dangling_nodes = nodes.agg(F.count(F.lit(1)), F.count_if(F.col("out_w") == 0)).first()
    rows = _checkpoint(placed.select("driverId", "raceId", "place").repartition("driverId").sortWithinPartitions("driverId"))
    behind = Window.partitionBy("raceId").orderBy("place").rangeBetween(1, Window.unboundedFollowing)
    none = F.array().cast("array<double>")
    # Scores after the latest steps and their changes in these, the newest first.
    state = nodes.where(F.col("driverId").isNotNull()).select("driverId", "out_w", none.alias("scores"), none.alias("changes"))
    score, dangling = F.lit(1.0 / max(n, 1)), dangling_nodes / max(n, 1)
    stranded, products = [], np.zeros((0, 0))
    while n:
        state = state.withColumn("score", score)
        share = F.when(F.col("out_w") > 0, F.col("score") / F.col("out_w")).otherwise(F.lit(0.0))
        inflow = (rows.join(state.select("driverId", share.alias("share")), "driverId")
                  .select("driverId", F.sum("share").over(behind).alias("_in")).groupBy("driverId").agg(F.sum("_in").alias("_in")))
        new = F.lit((1 - damping) / n + damping * dangling / n) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))
        change = F.get("changes", F.lit(0))
        seen = Observation()
        state = _checkpoint(
            state.join(inflow, "driverId", "left").withColumn("new", new)
            .select("driverId", "out_w", F.slice(F.concat(F.array("new"), "scores"), 1, MIXED).alias("scores"),
                    F.slice(F.concat(F.array(F.col("new") - F.col("score")), "changes"), 1, MIXED).alias("changes"))
            .observe(seen, F.sum(F.abs(change)).alias("change"),
                     F.sum(F.when(F.col("out_w") == 0, F.get("scores", F.lit(0)))).alias("dangling"),
                     *(F.sum(change * F.get("changes", F.lit(i))).alias(f"product_{i}") for i in range(MIXED))))
        if (seen.get["change"] or 0.0) < tol:
            break
        stranded = [seen.get["dangling"] or 0.0, *stranded][:MIXED]
        kept = len(stranded)
        products = np.pad(products[: kept - 1, : kept - 1], ((1, 0), (1, 0)))
        products[0] = products[:, 0] = [seen.get[f"product_{i}"] for i in range(kept)]
        weights = _mixture(products)
        score = sum((F.lit(float(w)) * F.get("scores", F.lit(i)) for i, w in enumerate(weights)), F.lit(0.0))
        dangling = float(weights @ stranded)
    return state.select(F.col("driverId").alias("driver_id"), (F.get("scores", F.lit(0)) if n else F.lit(0.0)).alias("score"))
