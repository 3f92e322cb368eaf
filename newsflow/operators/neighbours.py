"""Nearest items by cosine for many queries at once, at a recall that holds at any size.

Items lie in cells around centres learned from a bounded sample. A query is
compared with every item of the cells nearest to it; how many cells that takes
is measured, not assumed: some queries are first compared with all items, and
the cells in which their true neighbours lie decide. Data without clear
clusters thus costs more time, never recall.

Cells are compared in blocks of about ``BLOCK`` items and ``BLOCK`` queries, one
matrix product each, so a cell that holds a large share of all items is spread
over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.session import shared_dir, ship_package

BLOCK = 2048
SLICE = 256  # vectors that a task turns into doubles and compares at once, whatever comes in one batch
LEARNING_ROWS = 8192  # vectors, at most about so many, that the centres are learned from
MEASURED_QUERIES = 256  # queries, about so many, that are compared with all items
FOUND = "query_id long, item_id long, similarity double, nearness int"


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = np.empty((len(vectors), len(vectors.iloc[0])))
    for row, vector in zip(rows, vectors):
        row[:] = vector
    for at in range(0, len(rows), SLICE):
        rows[at:at + SLICE] /= np.linalg.norm(rows[at:at + SLICE], axis=1, keepdims=True)
    return rows


def nonzero(vector: Column) -> Column:
    """True for a vector with a value other than 0; false for null."""
    return F.coalesce(F.exists(vector, lambda v: v != 0), F.lit(False))


def _sample(vectors: DataFrame, key: str, total: int, wanted: int, seed: int) -> DataFrame:
    """About ``wanted`` of ``total`` rows, chosen by a hash of their key."""
    share = min(1.0, wanted / max(total, 1))
    return vectors.where(F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 20)) < F.lit(math.ceil(share * (1 << 20))))


def _centres(rows: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Directions of ``count`` groups of the unit vectors, by a few passes of spherical k-means."""
    centres = rows[np.random.default_rng(seed).choice(len(rows), count, replace=False)]
    for _ in range(8):
        nearest = np.argmax(rows @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.where(lengths > 0, lengths, 1), centres)
    return centres


def _nearest_cells(vector: Column, centres: np.ndarray, count: int) -> Column:
    """The ``count`` cells nearest to a vector, nearest first."""
    @F.pandas_udf("array<int>")
    def cells(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype=object)
        found = []
        for at in range(0, len(vectors), SLICE):
            closeness = unit_rows(vectors.iloc[at:at + SLICE]) @ centres.T
            found.extend(np.argsort(-closeness, axis=1, kind="stable")[:, :count].astype(np.int32))
        return pd.Series(found)

    return cells(vector)


def _compare(items: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best items of one block for each query of one block, without those it has seen."""
    if items.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "item_id": [], "similarity": [], "nearness": []})
    items = items.sort_values("item_id")
    ids, vectors = items["item_id"].to_numpy(), unit_rows(items["vector"])
    return pd.concat([_best_items(ids, vectors, queries.iloc[at:at + SLICE], k) for at in range(0, len(queries), SLICE)])


def _best_items(ids: np.ndarray, vectors: np.ndarray, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    similarity = unit_rows(queries["vector"]) @ vectors.T
    for row, seen in zip(similarity, queries["seen"]):
        if seen is not None:
            row[np.isin(ids, seen)] = -np.inf
    # Rounding lets items with equal vectors tie, so that the smaller id comes first.
    best = np.argsort(-np.round(similarity, 12), axis=1, kind="stable")[:, :k]
    found = pd.DataFrame({
        "query_id": np.repeat(queries["query_id"].to_numpy(), best.shape[1]), "item_id": ids[best].ravel(),
        "similarity": np.take_along_axis(similarity, best, axis=1).ravel(),
        "nearness": np.repeat(queries["nearness"].to_numpy(), best.shape[1])})
    return found[np.isfinite(found["similarity"])]


def _blocks(cells: np.ndarray, count: int, sampled: int, total: int) -> list[int]:
    """Into how many blocks each cell's rows go, from the cells of a sample of the rows."""
    rows = np.bincount(cells.ravel(), minlength=count) * (total / max(sampled, 1))
    return [max(1, math.ceil(n / BLOCK)) for n in rows]


def _search(queries: DataFrame, items: DataFrame, seen: DataFrame | None, centres: np.ndarray, near: int, k: int,
            item_blocks: list[int], query_blocks: list[int]) -> DataFrame:
    """The ``k`` best items of each query within its ``near`` nearest cells."""
    spark = items.sparkSession
    # One row per cell: small enough for every task, as there are fewer cells than the root of the item count.
    layout = F.broadcast(spark.createDataFrame(
        list(zip(range(len(centres)), item_blocks, query_blocks)), "cell int, item_blocks int, query_blocks int"))

    def block(key: str, blocks: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(blocks)).cast("int")

    placed = (items.withColumn("cell", F.element_at(_nearest_cells(F.col("vector"), centres, 1), 1))
              .join(layout, "cell").withColumn("part", block("item_id", "item_blocks")))
    asked = (queries.select("query_id", "vector", F.posexplode(_nearest_cells(F.col("vector"), centres, near))
                            .alias("nearness", "cell"))
             .join(layout, "cell").withColumn("chunk", block("query_id", "query_blocks"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("item_blocks") - 1))))
    if seen is None:
        asked = asked.withColumn("seen", F.array("query_id"))
    else:
        by_block = (seen.join(placed.select("item_id", "cell", "part"), "item_id").groupBy("query_id", "cell", "part")
                    .agg(F.collect_set("item_id").alias("seen")))
        asked = asked.join(by_block, ["query_id", "cell", "part"], "left")
    place = ["cell", "part", "chunk"]
    blocks = placed.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)))
    found = (blocks.select(*place, "item_id", "vector").groupBy(*place)
             .cogroup(asked.select(*place, "query_id", "vector", "nearness", "seen").groupBy(*place))
             .applyInPandas(lambda some, others: _compare(some, others, k), FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc(F.round("similarity", 12)), "item_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def nearest_items(queries: DataFrame, items: DataFrame, k: int = 10, seen: DataFrame | None = None,
                  recall: float = 0.95, seed: int = 7) -> DataFrame:
    """For each query the ``k`` items of highest cosine: ``(query_id, item_id, rank, similarity)``.

    ``queries`` holds ``(query_id, vector)`` and ``items`` ``(item_id, vector)``, ids unique;
    null and all-zero vectors are left out. ``seen`` holds ``(query_id, item_id)`` pairs that
    must not be found; without it, a query doesn't find the item of its own id. Similarities
    are exact; ``recall`` is the share of the true best ``k`` that is found on the measured
    queries. A table of at most one block is compared whole, and so is every
    item for a query whose cells hold fewer than ``k``.
    """
    spark = items.sparkSession
    ship_package(spark)
    shared_dir(spark)
    items = items.where(nonzero(F.col("vector"))).select("item_id", "vector")
    queries = queries.where(nonzero(F.col("vector"))).select("query_id", "vector")
    n_items, n_queries = items.count(), queries.count()
    if not n_items or not n_queries:
        return spark.createDataFrame([], "query_id long, item_id long, rank int, similarity double")

    def sampled(vectors: DataFrame, key: str, total: int) -> np.ndarray:
        rows = _sample(vectors, key, total, LEARNING_ROWS, seed).select("vector").toPandas()["vector"]
        return unit_rows(rows) if len(rows) else np.zeros((0, 0))

    if n_items <= BLOCK:
        centres = unit_rows(items.limit(1).toPandas()["vector"])
        found = _search(queries, items, seen, centres, 1, k, [1], [math.ceil(n_queries / BLOCK)])
        return found.select("query_id", "item_id", "rank", "similarity")

    rows = sampled(items, "item_id", n_items)
    count = min(len(rows), math.isqrt(n_items) // 4)
    centres = _centres(rows, count, seed)
    item_blocks = _blocks(np.argmax(rows @ centres.T, axis=1), count, len(rows), n_items)

    measured = _search(_sample(queries, "query_id", n_queries, MEASURED_QUERIES, seed + 1), items, seen, centres,
                       count, k, item_blocks, [1] * count)
    reached = np.sort([r["nearness"] for r in measured.select("nearness").collect()])
    near = int(reached[math.ceil(recall * len(reached)) - 1]) + 1 if len(reached) else count

    asking = sampled(queries, "query_id", n_queries)
    asked_cells = (np.argsort(-(asking @ centres.T), axis=1)[:, :near] if len(asking)
                   else np.zeros((0, near), dtype=int))
    query_blocks = _blocks(asked_cells, count, len(asking), n_queries)
    found = _search(queries, items, seen, centres, near, k, item_blocks, query_blocks).checkpoint()
    if near < count:
        full = found.groupBy("query_id").count().where(F.col("count") >= k)
        rest = queries.join(full, "query_id", "left_anti")
        found = (found.join(full, "query_id", "left_semi").unionByName(
            _search(rest, items, seen, centres, count, k, item_blocks, query_blocks)))
    return found.select("query_id", "item_id", "rank", "similarity")
