"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Rows are dealt evenly into blocks, anchors into chunks, and each pair of them is one task, so
neither a frequent label nor a frequent vector gathers in one place. A task indexes its
block by the two halves of the vectors: each half has a codebook of its own, and every pair
of codewords is a cell. An anchor visits the cells from a heap in the order of the highest
score that a cell can hold, the sum of both halves' scores with their codewords' radii, and
stops when no cell left can change what it has found. Results are therefore exact; how much
is skipped depends on how well the vectors cluster.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.session import ship_package

BLOCK = 16384  # rows of a block and anchors of a chunk, about
CODEWORDS = 16  # per half
FIRST_VISIT = 256  # rows compared before a search first checks whether it may stop; doubles each time


def mine_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """The best negatives for every positive of every row that ``anchor`` selects.

    Components are multiplied by ``scale`` and rounded down, so that scores, inner products with
    the anchor, are whole numbers and the same on every machine. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. A negative has another label
    and a score from ``least`` to ``most`` percent of the positive's; the ``negatives`` highest
    are returned: ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score``. Among equal scores the smaller id comes first.

    Rows without an id, a label or a vector, with a null or non-finite component, or with a vector
    of another length than the longest take no part. Of rows that share an id one counts, that
    with the smallest label and vector. Where fewer rows qualify, fewer are returned. Other
    columns are ignored.
    """
    ship_package(vectors.sparkSession)
    sound = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & sound).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.coalesce(anchor, F.lit(False)).alias("asks"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    rows = rows.filter(F.size("vector") == (size["width"] or 0))
    blocks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(size["rows"] / BLOCK))
    chunks = max(1, math.ceil(size["anchors"] / BLOCK))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def everywhere(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    items = rows.drop("asks").select("*", dealt(blocks).alias("block"), everywhere(chunks).alias("chunk")).groupBy("block", "chunk")
    anchors = rows.filter("asks").drop("asks").withColumn("chunk", dealt(chunks))
    kind = dict(rows.dtypes)["id"]
    found = f"anchor_id {kind}, positive_id {kind}, positive_score long, item_id {kind}, score long"

    def searched(asking: DataFrame, same_label: bool, count: int) -> DataFrame:
        asking = asking.select(*[F.col(c).alias(c) for c in asking.columns], everywhere(blocks).alias("block"))
        pairs = items.cogroup(asking.groupBy("block", "chunk"))
        return pairs.applyInArrow(_search(same_label, count, least, most), found)

    best = [F.desc("score"), "item_id"]
    like = (searched(anchors, True, positives).withColumn("place", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*best)))
            .filter(F.col("place") <= positives).groupBy(F.col("anchor_id").alias("id"))
            .agg(F.collect_list("item_id").alias("positive_ids"), F.collect_list("score").alias("positive_scores")))
    ranks = Window.partitionBy("anchor_id", "positive_id").orderBy(*best)
    return (searched(anchors.join(like, "id"), False, negatives).withColumn("rank", F.row_number().over(ranks))
            .filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("item_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))


def _search(same_label: bool, count: int, least: int, most: int):
    """Compares one chunk of anchors with one block of rows."""
    def search(items: pa.Table, anchors: pa.Table) -> pa.Table:
        out = [[], [], [], [], []]
        if items.num_rows and anchors.num_rows:
            ids, labels, vectors, _ = _columns(items)
            cells = Cells(vectors)
            ids, labels = ids[cells.order], labels[cells.order]
            asking, own, queries, places = _columns(anchors)
            for row, (anchor, label, query) in enumerate(zip(asking, own, queries)):
                fits = (labels == label) & (ids != anchor) if same_label else labels != label
                if same_label:
                    ranges = [(None, None, -math.inf, math.inf)]
                else:
                    wanted = [anchors.column(c)[int(places[row])].as_py() for c in ("positive_ids", "positive_scores")]
                    ranges = [(i, s, -(-least * s // 100), most * s // 100) for i, s in zip(*wanted)]
                for (positive, score, _, _), (hit, scores) in zip(ranges, cells.best(query, fits, ids, [r[2:] for r in ranges], count)):
                    for column, values in zip(out, ([anchor] * len(hit), [positive] * len(hit), [score] * len(hit), hit, scores)):
                        column.extend(values)
        key = items.schema.field("id").type if items.num_columns else anchors.schema.field("id").type
        types = [key, key, pa.int64(), key, pa.int64()]
        names = ["anchor_id", "positive_id", "positive_score", "item_id", "score"]
        return pa.table([pa.array(c, t) for c, t in zip(out, types)], names=names)

    return search


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels, vectors and places of the rows; each id once."""
    table = table.combine_chunks()
    ids, labels = (table.column(c).to_numpy() for c in ("id", "label"))
    vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    if (ids[order][1:] == ids[order][:-1]).any():
        order = np.array(sorted(range(len(ids)), key=lambda i: (ids[i], labels[i], vectors[i].tolist())))
        order = order[np.append(True, ids[order][1:] != ids[order][:-1])]
    return ids[order], labels[order], vectors[order], order


class Cells:
    """Vectors sorted into the cells of two codebooks, one for each half of the components."""

    def __init__(self, vectors: np.ndarray):
        self.half = vectors.shape[1] // 2
        parts = vectors[:, : self.half].astype(float), vectors[:, self.half:].astype(float)
        books = [codebook(p) for p in parts]
        self.centres, self.radii = [b[0] for b in books], [b[2] for b in books]
        cell = books[0][1] * CODEWORDS + books[1][1]
        self.order = np.argsort(cell, kind="stable")
        self.vectors = vectors[self.order]
        self.starts = np.searchsorted(cell[self.order], np.arange(CODEWORDS * CODEWORDS + 1))
        self.places = np.arange(len(vectors))

    def visits(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Places of ever more rows, with the highest score that any row after them can have."""
        bounds, ranked = [], []
        for part, centres, radii in zip((query[: self.half], query[self.half:]), self.centres, self.radii):
            bound = centres @ part + radii * math.sqrt(float(part @ part))
            order = np.argsort(-bound, kind="stable")
            bounds.append(bound[order].tolist())
            ranked.append(order.tolist())
        (first, second), (one, two) = bounds, ranked
        heap, held, size, wanted = [(-first[0] - second[0], 0, 0)], [], 0, FIRST_VISIT
        while heap:
            _, i, j = heapq.heappop(heap)
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = one[i] * CODEWORDS + two[j]
            start, end = self.starts[cell], self.starts[cell + 1]
            if end > start:
                held.append(self.places[start:end])
                size += end - start
            if held and (size >= wanted or not heap):
                # Rounding may lower a bound by far less than one.
                yield np.concatenate(held), -heap[0][0] + 1 if heap else -math.inf
                held, size, wanted = [], 0, 2 * wanted

    def best(self, query: np.ndarray, fits: np.ndarray, ids: np.ndarray, ranges: list[tuple[float, float]],
             count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each range of scores, ids and scores of the ``count`` best rows that fit."""
        found = [(ids[:0], np.zeros(0, np.int64)) for _ in ranges]
        for places, bound in self.visits(query):
            places = places[fits[places]]
            scores = self.vectors[places] @ query
            for n, (low, high) in enumerate(ranges):
                inside = (scores >= low) & (scores <= high)
                if inside.any():
                    all_ids, all_scores = np.append(found[n][0], ids[places[inside]]), np.append(found[n][1], scores[inside])
                    first = np.lexsort((all_ids, -all_scores))[:count]
                    found[n] = all_ids[first], all_scores[first]
            if all(bound < (scores[-1] if len(scores) == count else low) for (_, scores), (low, _) in zip(found, ranges)):
                break
        return found


def codebook(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codewords of the rows by k-means, each row's codeword, and how far from it a row may lie."""
    centres = rows[np.linspace(0, len(rows) - 1, CODEWORDS).astype(int)]
    for step in range(6):
        nearest = np.argmin((centres * centres).sum(axis=1) - 2 * rows @ centres.T, axis=1)
        if step < 5:
            sizes = np.bincount(nearest, minlength=CODEWORDS)[:, None]
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, rows)
            centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    radii = np.zeros(CODEWORDS)
    np.maximum.at(radii, nearest, np.linalg.norm(rows - centres[nearest], axis=1))
    return centres, nearest, radii
