"""Approximate nearest neighbours by cosine, with a forest of random-projection trees.

Each tree halves a bounded sample of the vectors again and again: the difference
of two random members is the direction, the median projection the border.  Every
vector is then placed in one leaf of each tree.  A search walks all trees at once
from one priority queue, nearest borders first, until its leaves hold the wanted
share of all vectors.  Spark joins searches and vectors leaf by leaf, and the
candidates are ranked by their exact cosine.  Both sides of a leaf are compared in
parts of bounded size, however many vectors there are.  The leaves reached first are ranked
first; from the others only candidates at least as near as those already found
are returned, since no other can be in the answer.

Equal vectors are searched once, and of each set of equal vectors only as many
as a result can hold are candidates; ties go to the smaller id, so none is lost.

Defined results: vectors that are null, zero or of another length than most, or
that hold null or non-finite components, take no part; rows without an id neither.
Repeated rows count once.  An id with several vectors can be found by each of
them, and is searched for with the smallest.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableload.llm.tables import stored

SAMPLE = 20_000
PART_ROWS = 20_000


@dataclass(frozen=True)
class Tree:
    """A binary tree: node k has the children 2k and 2k + 1, and the leaves come last."""

    directions: np.ndarray
    borders: np.ndarray
    depth: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, counted from 0."""
        node = np.ones(len(vectors), np.int64)
        for _ in range(self.depth):
            right = np.einsum("ij,ij->i", vectors, self.directions[node]) > self.borders[node]
            node = 2 * node + right
        return node - (1 << self.depth)


def grow_tree(sample: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
    directions = np.zeros((1 << depth, sample.shape[1]))
    borders = np.zeros(1 << depth)
    members = {1: np.arange(len(sample))}
    for node in range(1, 1 << depth):
        inside = members.pop(node)
        if len(inside) > 1:
            a, b = sample[rng.choice(inside, 2, replace=False)]
            direction = a - b
        else:
            direction = rng.normal(size=sample.shape[1])
        size = np.linalg.norm(direction)
        directions[node] = direction / size if size else direction
        along = sample[inside] @ directions[node]
        borders[node] = np.median(along) if len(inside) else 0.0
        members[2 * node], members[2 * node + 1] = inside[along <= borders[node]], inside[along > borders[node]]
    return Tree(directions, borders, depth)


def leaves_to_visit(trees: list[Tree], vector: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """The ``wanted`` leaves (tree, leaf) that the shared queue reaches first."""
    along = [tree.directions @ vector - tree.borders for tree in trees]
    queue = [(0.0, t, 1) for t in range(len(trees))]
    found: list[tuple[int, int]] = []
    while queue and len(found) < wanted:
        crossed, t, node = heapq.heappop(queue)
        if node >= 1 << trees[t].depth:
            found.append((t, node - (1 << trees[t].depth)))
            continue
        margin = float(along[t][node])
        heapq.heappush(queue, (crossed, t, 2 * node + (margin > 0)))
        heapq.heappush(queue, (max(crossed, abs(margin)), t, 2 * node + (margin <= 0)))
    return found


def exact_best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and cosines of its ``k`` nearest vectors, ties to the smaller id."""
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    results = []
    for query, rough in zip(queries, (queries @ vectors.T) / lengths):
        last = np.partition(rough, len(rough) - k)[-k] if len(rough) > k else rough.min()
        near = np.flatnonzero(rough >= last - 1e-9 * np.linalg.norm(query))
        # Summed row by row, so that equal vectors get equal scores.
        scores = (vectors[near] * query).sum(axis=1) / (lengths[near] * np.sqrt((query * query).sum()))
        best = np.lexsort((ids[near], -scores))[:k]
        results.append((ids[near][best], scores[best]))
    return results


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    trees: int = 4,
    leaf_rows: int = 400,
    visited_share: float = 0.35,
    seed: int = 11,
) -> DataFrame:
    """One row (query_id, rank, id, score) for each of the ``k`` nearest found, the query itself excluded.

    ``visited_share`` is the share of each tree's leaves that a search visits on
    average.  Data without clusters, where neighbours are hardly nearer than
    others, needs a large share for a high recall.
    """

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return rows.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))

    rows = usable(vectors)
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], f"query_id bigint, rank int, {id_col} bigint, score double")
    alike = F.size("v") == usual["n"]
    copy = F.dense_rank().over(Window.partitionBy("v").orderBy("id"))
    first_copies = rows.where(alike).withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy")
    points = stored(first_copies.distinct(), "points")
    asked = usable(queries).where(alike).groupBy("id").agg(F.min("v").alias("v"))
    searches = stored(asked.groupBy("v").agg(F.min("id").alias("search")), "searches")

    total = points.count()
    order = F.xxhash64("id", F.lit(seed))
    share = SAMPLE / total
    picked = points.where(F.pmod(order, F.lit(1_000_000)) < 1_000_000 * share) if share < 1 else points
    sample = np.stack(picked.orderBy("id").toPandas()["v"]) if total > 1 else np.ones((1, usual["n"]))
    sample = sample / np.linalg.norm(sample, axis=1)[:, None]
    depth = max(0, min(round(np.log2(total / leaf_rows)) if total > leaf_rows else 0, int(np.log2(len(sample) / 10 + 1))))
    rng = np.random.default_rng(seed)
    forest = [grow_tree(sample, depth, rng) for _ in range(trees)]
    wanted = max(1, round(visited_share * trees * 2**depth))
    held_parts = 1 + total // (PART_ROWS * 2**depth)
    asking_parts = 1 + searches.count() * wanted // (PART_ROWS * trees * 2**depth)

    def place(batches):
        for batch in batches:
            if len(batch):
                v = np.stack(batch["v"])
                v = v / np.linalg.norm(v, axis=1)[:, None]
                for t, tree in enumerate(forest):
                    yield batch.assign(tree=t, leaf=tree.leaves(v))

    def visits(first: int, last: int, rows: DataFrame) -> DataFrame:
        """The leaves from number ``first`` up to ``last`` in each search's order."""

        def search(batches):
            for batch in batches:
                for key, v, bound in zip(batch["search"], batch["v"], batch["bound"]):
                    reached = leaves_to_visit(forest, v / np.linalg.norm(v), last)[first:]
                    if reached:
                        found = pd.DataFrame(reached, columns=["tree", "leaf"])
                        yield found.assign(search=key, v=[v] * len(found), bound=bound)

        return rows.mapInPandas(search, "search bigint, v array<double>, bound double, tree int, leaf bigint")

    def compare(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or held.empty:
            return pd.DataFrame({"search": [], "id": [], "score": []})
        best = exact_best(np.stack(asking["v"]), np.stack(held["v"]), held["id"].to_numpy(), k + 1)
        sizes = [len(ids) for ids, _ in best]
        found = pd.DataFrame(
            {
                "search": np.repeat(asking["search"].to_numpy(), sizes),
                "id": np.concatenate([ids for ids, _ in best]),
                "score": np.concatenate([scores for _, scores in best]),
            }
        )
        return found[found["score"] >= np.repeat(asking["bound"].to_numpy(), sizes)]

    def dealt(rows: DataFrame, key: str, part: str, parts: int, other: str, others: int) -> DataFrame:
        """Deal rows into ``parts`` by their key, once for each part of the other side."""
        own = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias(part)
        return rows.select("*", own, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def ranked(visited: DataFrame) -> DataFrame:
        asking = dealt(visited, "search", "asking", asking_parts, "held", held_parts)
        square = ["tree", "leaf", "asking", "held"]
        pairs = asking.groupBy(*square).cogroup(placed.groupBy(*square))
        return pairs.applyInPandas(compare, "search bigint, id bigint, score double")

    placed = points.mapInPandas(place, "id bigint, v array<double>, tree int, leaf bigint")
    placed = dealt(placed, "id", "held", held_parts, "asking", asking_parts)
    home = min(trees, wanted)
    near = stored(ranked(visits(0, home, searches.withColumn("bound", F.lit(-2.0)))).distinct(), "near")
    # The score of the last one that a result can hold, once there are as many.
    bounds = near.groupBy("search").agg(F.sort_array(F.collect_list("score"), asc=False).alias("scores"))
    bounds = bounds.select("search", F.coalesce(F.get("scores", F.lit(k)), F.lit(-2.0)).alias("bound"))
    found = near.union(ranked(visits(home, wanted, searches.join(bounds, "search", "left").fillna(-2.0, "bound")))).distinct()
    by_nearness = [F.desc("score"), F.asc("id")]
    nearest = F.row_number().over(Window.partitionBy("search").orderBy(*by_nearness))
    answers = found.withColumn("n", nearest).where(F.col("n") <= k + 1).drop("n")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*by_nearness))
    return (
        asked.withColumnRenamed("id", "query_id").join(searches, "v").drop("v")
        .join(answers, "search")
        .where("id <> query_id")
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
