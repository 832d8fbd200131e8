"""Exact search for the largest inner products, with cover trees over queries and candidates.

Queries and candidates are dealt to blocks, and each pair of blocks is searched in one task. A node
of a tree knows a centre and a radius that covers its vectors, which bounds every score between two
nodes. A pair of nodes is left out when that bound is below the worst k-th score of the query node.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 1024
TOP = 10
QUERIES_PER_BLOCK, CANDIDATES_PER_BLOCK = 2048, 8192
#: Each level of a tree covers its vectors with balls smaller by this factor.
SHRINK = 1.4
LEAF = 32


@dataclass
class Node:
    """Vectors first to last - 1 of a tree's order, all within ``radius`` of ``centre``."""

    first: int
    last: int
    centre: np.ndarray
    radius: float
    norm: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, Node]:
    """An order of the vectors in which each node's are neighbours, and the root.

    Vectors that no ball of the next level would join to another stay together in one leaf.
    """
    order = np.arange(len(vectors))

    def build(first: int, last: int) -> Node:
        own = vectors[order[first:last]]
        centre = own.mean(0)
        away = np.sqrt(((own - centre) ** 2).sum(1))
        node = Node(first, last, centre, float(away.max(initial=0)), float(np.sqrt((centre**2).sum())))
        if last - first <= LEAF or node.radius == 0:
            return node
        ball, free, group, groups = node.radius / SHRINK, np.ones(len(own), bool), np.zeros(len(own), np.int64), 0
        for i in np.argsort(away).tolist():
            if free[i]:
                near = free & (((own - own[i]) ** 2).sum(1) <= ball**2)
                free[near] = False
                groups += near.sum() > 1
                group[near] = groups if near.sum() > 1 else 0
        if groups == 0 or (group == 1).all():
            return node
        by = np.argsort(group, kind="stable")
        order[first:last] = order[first:last][by]
        edges = np.searchsorted(group[by], np.arange(groups + 2)) + first
        node.children = [build(a, b) for a, b in zip(edges[1:-1].tolist(), edges[2:].tolist(), strict=True)]
        if edges[1] > first:
            alone = vectors[order[first : edges[1]]]
            middle = alone.mean(0)
            node.children.append(Node(first, int(edges[1]), middle, float(np.sqrt(((alone - middle) ** 2).sum(1)).max()), float(np.sqrt((middle**2).sum()))))
        return node

    return order, build(0, len(vectors))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors, in floating point where that holds them exactly."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64) if largest < 2**53 else a @ b.T


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of each query's k best vectors other than itself; ties to smaller ids."""
    q_order, q_root = cover_tree(queries.astype(np.float64))
    order, root = cover_tree(vectors.astype(np.float64))
    queries, query_ids, vectors, ids = queries[q_order], query_ids[q_order], vectors[order], ids[order]
    least = np.iinfo(np.int64).min
    best = np.full((len(queries), k), least)
    best_ids = np.full((len(queries), k), -1)

    def bound(q: Node, x: Node) -> float:
        return float(q.centre @ x.centre) + q.radius * x.norm + x.radius * q.norm + q.radius * x.radius

    def score(q: Node, x: Node) -> None:
        rows = slice(q.first, q.last)
        found = products(queries[rows], vectors[x.first : x.last])
        found[query_ids[rows, None] == ids[None, x.first : x.last]] = least
        floor = np.maximum(best[rows, -1], np.partition(found, -k, axis=1)[:, -k] if found.shape[1] > k else least)
        row, col = np.nonzero((found >= floor[:, None]) & (found > least))
        if not len(row):
            return
        n = q.last - q.first
        who = np.concatenate([np.repeat(np.arange(n), k), row])
        what = np.concatenate([best[rows].ravel(), found[row, col]])
        which = np.concatenate([best_ids[rows].ravel(), ids[x.first + col]])
        by = np.lexsort((which, -what.astype(np.float64), who)) if np.abs(found[row, col]).max() < 2**53 else np.lexsort((which, ~what, who))
        starts = np.searchsorted(who[by], np.arange(n))
        chosen = by[starts[:, None] + np.arange(k)]
        best[rows], best_ids[rows] = what[chosen], which[chosen]

    pairs = [(q_root, root)]
    while pairs:
        q, x = pairs.pop()
        top = bound(q, x)
        if top + 1e-9 * abs(top) + 1e-6 < best[q.first : q.last, -1].min():
            continue
        if x.children and (not q.children or x.radius >= q.radius):
            pairs += sorted(((q, c) for c in x.children), key=lambda p: bound(*p))  # the most promising is taken first
        elif q.children:
            pairs += [(c, x) for c in q.children]
        else:
            score(q, x)
    row, col = np.nonzero(best > least)
    return query_ids[row], best_ids[row, col], best[row, col]


def whole_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``v``, each component times 1024 rounded down, of complete finite vectors.

    Rows without an id, and vectors that are null or empty or hold a null, infinite or undefined
    component, are left out. Of rows with the same id one counts, the one with the smallest vector.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return table.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).groupBy("vec_id").agg(F.min(whole).alias("v"))


def top_products(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """Each query's k best other vectors: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id long`` and ``v array<long>``; only vectors of equal length are compared.
    Queries with fewer than k others get them all; an empty table gives no rows.
    """
    vectors = vectors.select("vec_id", "v", F.size("v").alias("width"))
    asked, n = vectors.agg(F.count_if(is_query), F.count(F.lit(1))).first()
    query_blocks, blocks = 1 + asked // QUERIES_PER_BLOCK, 1 + n // CANDIDATES_PER_BLOCK

    def deal(by: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(by)).cast("int")

    def every(by: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(by - 1)))

    queries = vectors.where(is_query).select("*", deal(query_blocks).alias("q"), every(blocks).alias("c")).groupBy("width", "q", "c")
    candidates = vectors.select("*", deal(blocks).alias("c"), every(query_blocks).alias("q")).groupBy("width", "q", "c")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        a, b = (np.array(t["v"].to_pylist(), np.int64) for t in (left, right))
        query, found, score = search(a, left["vec_id"].to_numpy(), b, right["vec_id"].to_numpy(), k)
        return pa.table({"query_id": query, "vec_id": found, "score": score})

    found = queries.cogroup(candidates).applyInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``top_products`` of every hundredth embedding against all others."""
    vectors = whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_products(vectors, F.col("vec_id") % 100 == 0)
