"""Near duplicates: documents linked by the Jaccard similarity of their word shingles.

The join is exact. It narrows the documents in three steps and then searches:

1. All blocks of the corpus tell each other, through compact key lists, how many
   documents hold each shingle. A document can only have a partner if a share of its
   shingles as large as the required similarity occurs elsewhere; the others are done.
2. Equal shingle sets become one. Of each set the rarest shingles, just enough that two
   similar sets must share one, tie sets into groups; no link leaves its group.
3. In each group a T-occurrence search (DivideSkip) finds the sets that share enough
   shingles: the short inverted lists are merged through a heap, the long ones are only
   probed for the sets that can still reach the required overlap.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm import words as W
from newsflow.llm.blocks import fresh_name, ordered_blocks
from newsflow.llm.components import connected_components
from newsflow.llm.keylists import bucket_edges, key_bits, packed, short_keys, unpacked
from newsflow.llm.storage import stored
from newsflow.session import ship_package

BLOCK_BYTES = 8 << 20
#: Shingles that one search task holds; larger groups are searched part against part.
GROUP_SHINGLES = 4 << 20
_LISTS = "bucket int, block int, keys binary, counts binary"
_SETS = "id long, n long, low long, high long, live boolean, keys binary, rare array<long>"


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text", block_bytes: int = BLOCK_BYTES,
                    group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """Groups of documents linked, directly or through others, by similar shingle sets.

    A set holds the distinct runs of ``shingle`` words of a text, A-Z lower-cased; a shorter
    text is one shingle. Two documents link when 100 * common >= ``percent`` * united.
    Returns for each row of ``docs`` its id (as long), ``n_shingles`` and ``component_id``,
    the smallest id of its group. Null, empty and blank texts have no shingles and no links.
    Rows of equal id form one document in the result's grouping but keep a row each; rows
    without an id come back with their size and no component.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = ordered_blocks(docs, "id", "text", block_bytes)
    buckets = max(1, blocks.count // 2)
    groups = docs.withColumn("block", blocks.of(F.col("id"))).groupBy("block")

    def offers(part: pa.Table) -> pa.Table:
        keys, count = np.unique(short_keys(_shingles(part["text"], shingle)[0], buckets), return_counts=True)
        edges = bucket_edges(keys, buckets, key_bits(buckets))
        count = np.minimum(count, 255).astype(np.uint8)
        rows = [(b, packed(keys[lo:hi]), count[lo:hi].tobytes())
                for b, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])) if hi > lo]
        return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int32()),
                         "block": pa.array([part["block"][0].as_py()] * len(rows), pa.int32()),
                         "keys": pa.array([r[1] for r in rows], pa.binary()),
                         "counts": pa.array([r[2] for r in rows], pa.binary())})

    def sets(part: pa.Table, answers: pa.Table) -> pa.Table:
        return _live_sets(part, answers, shingle, percent, buckets)

    counted = groups.applyInArrow(W.frugal(offers), _LISTS).groupBy("bucket").applyInArrow(_holders, _LISTS)
    found = stored(groups.cogroup(counted.groupBy("block")).applyInArrow(W.frugal(sets), _SETS), "shingle-sets")

    same = ["n", "low", "high"]
    unique = stored(found.filter("live and id is not null").groupBy(*same).agg(
        F.min("id").alias("set"), F.min_by(F.struct("keys", "rare"), "id").alias("s"))
        .select(*same, "set", "s.keys", "s.rare"), "unique-sets")
    linked = _linked(unique, percent, group_shingles)
    smallest = unique.join(linked, "set", "left").select(*same, F.coalesce("component", "set").alias("component"))
    grouped = (found.filter("live and id is not null").join(smallest, same)
               .select("id", "n", "component"))
    alone = (found.filter("not live or id is null").select("id", "n", F.col("id").alias("component")))
    return grouped.union(alone).select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                                       F.col("component").alias("component_id"))


def _linked(unique: DataFrame, percent: int, limit: int) -> DataFrame:
    """Components among the distinct sets that share a rare shingle with another set."""
    postings = unique.select("set", F.explode("rare").alias("key"))
    heads = postings.groupBy("key").agg(F.min("set").alias("head"), F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    ties = postings.join(heads, "key").select(F.col("set").alias("a"), F.col("head").alias("b"))
    group_of = stored(connected_components(ties), "groups").withColumnRenamed("component", "grp")
    members = unique.join(group_of, unique.set == group_of.node).select("grp", "set", "n", "keys")
    parts = members.groupBy("grp").agg(F.ceil(F.sum("n") / limit).cast("int").alias("parts"))
    members = stored(members.join(parts, "grp"), "members")

    def search(part: pa.Table) -> pa.Table:
        part = part.sort_by("set")
        joined = _joined([np.frombuffer(k.as_py(), np.uint64) for k in part["keys"]], percent)
        ids = part["set"].to_numpy()
        return pa.table({"a": pa.array(ids, pa.int64()), "b": pa.array(ids[joined], pa.int64())})

    whole = members.filter("parts = 1").groupBy("grp").applyInArrow(search, "a long, b long")
    if not members.filter("parts > 1").limit(1).count():
        return whole.select(F.col("a").alias("set"), F.col("b").alias("component"))
    # Groups beyond one task: every pair of parts meets in a task, and their links are joined afterwards.
    own = F.pmod(F.xxhash64("set"), "parts").cast("int")
    pairs = (members.filter("parts > 1").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other")))
    links = pairs.groupBy("grp", "first", "second").applyInArrow(search, "a long, b long")
    spread = connected_components(links)
    single = members.filter("parts > 1").join(spread, F.col("set") == F.col("node"), "left")
    return (whole.select(F.col("a").alias("set"), F.col("b").alias("component"))
            .union(single.select("set", F.coalesce("component", "set"))))


def _shingles(column: pa.ChunkedArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, text after text and sorted within, and where each text's begin."""
    found, counts = [], []
    for _, texts in W.slices(column):
        data, offsets = W.text_bytes(texts)
        hashes, _, first = W.word_hashes(W.lowered(data), offsets)
        start, text = W.run_starts(first, length)
        keys = W.run_hashes(hashes, length)[start] if len(start) else np.zeros(0, np.uint64)
        size = np.diff(first)
        for i in np.flatnonzero((size > 0) & (size < length)):
            text = np.append(text, i)
            keys = np.append(keys, W.run_hashes(hashes[first[i]: first[i + 1]], int(size[i])) + np.uint64(size[i]))
        order = np.lexsort((keys, text))
        keys, text = keys[order], text[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
        found.append(keys[new])
        counts.append(np.bincount(text[new], minlength=len(texts)))
    sizes = np.concatenate(counts) if counts else np.zeros(0, np.int64)
    return np.concatenate(found) if found else np.zeros(0, np.uint64), np.concatenate([[0], np.cumsum(sizes)])


def _holders(table: pa.Table) -> pa.Table:
    """For every key, how many documents of the corpus hold it (255: so many or more)."""
    lists = [unpacked(x.as_py()) for x in table["keys"]]
    keys, group = np.unique(np.concatenate(lists), return_inverse=True)
    counts = np.concatenate([np.frombuffer(x.as_py(), np.uint8) for x in table["counts"]])
    total = np.minimum(np.bincount(group, counts, len(keys)), 255).astype(np.uint8)[group]
    parts = np.split(total, np.cumsum([len(x) for x in lists])[:-1])
    return pa.table({"bucket": table["bucket"], "block": table["block"],
                     "keys": pa.array([b""] * len(lists), pa.binary()),
                     "counts": pa.array([p.tobytes() for p in parts], pa.binary())})


def _live_sets(part: pa.Table, answers: pa.Table, shingle: int, percent: int, buckets: int) -> pa.Table:
    """Each document's set: its size, a digest of the whole set, and for those that may have partners the keys."""
    rows = part.num_rows
    keys, edges = _shingles(part["text"], shingle)
    size = np.diff(edges)
    short = short_keys(keys, buckets)
    held = np.frombuffer(b"".join(a for _, a in sorted(zip(answers["bucket"].to_pylist(), answers["counts"].to_pylist()))), np.uint8)
    held = held[np.unique(short, return_inverse=True)[1]] if len(keys) else held
    filled = np.flatnonzero(size)

    def each(how, values):
        out = np.zeros(rows, values.dtype)
        if len(filled):
            out[filled] = how.reduceat(values, edges[filled])
        return out

    low, high = each(np.add, keys), each(np.bitwise_xor, W.mixed(keys))
    need = -(-percent * size // 100)
    live = (size > 0) & (each(np.add, (held > 1).astype(np.int64)) >= need)
    sets, rare = [None] * rows, [None] * rows
    for i in np.flatnonzero(live):
        own, count = keys[edges[i]: edges[i + 1]], held[edges[i]: edges[i + 1]]
        order = np.lexsort((own, count))[: size[i] - need[i] + 1]
        sets[i], rare[i] = own.tobytes(), own[order][count[order] > 1].view(np.int64)
    return pa.table({"id": part["id"], "n": pa.array(size, pa.int64()), "low": pa.array(low.view(np.int64)),
                     "high": pa.array(high.view(np.int64)), "live": pa.array(live),
                     "keys": pa.array(sets, pa.binary()), "rare": pa.array(rare, pa.list_(pa.int64()))})


def _joined(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its component, by a T-occurrence search of each set among the earlier ones.

    Sets enter by size, smallest first, so the overlap that a set needs with any earlier
    one is at least ``percent`` of its own size. Sets already in one component are not compared.
    """
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    lists: dict[int, list[int]] = {}
    owner: dict[int, int] = {}  # of each list whose sets are all in one component, one of them
    by_size = sorted(range(len(sets)), key=lambda i: (len(sets[i]), i))
    sizes = [len(sets[i]) for i in by_size]
    for x, i in enumerate(by_size):
        tokens = sets[i].tolist()
        own = sorted((k for k in tokens if k in lists), key=lambda k: len(lists[k]))
        need = -(-percent * len(tokens) // 100)
        if len(own) >= need:
            long = own[len(own) - need + 1:]
            short = own[: len(own) - need + 1]

            def link(y: int, seen: int) -> bool:
                """Whether y shares enough with x: probes the long lists while the required overlap is in reach."""
                common = -(-percent * (len(tokens) + sizes[y]) // (100 + percent))
                left = len(long)
                for k in long:
                    if seen + left < common:
                        return False
                    at = bisect_left(lists[k], y)
                    seen += at < len(lists[k]) and lists[k][at] == y
                    left -= 1
                return seen >= common

            def join(y: int) -> None:
                a, b = root(i), root(by_size[y])
                parent[max(a, b)] = min(a, b)

            for k in short[:1]:  # one likely partner first: lists all of its component need no merge then
                y = lists[k][0]
                if link(y, sum(lists[s][min(bisect_left(lists[s], y), len(lists[s]) - 1)] == y for s in short)):
                    join(y)
            mine = root(i)
            open_lists = [lists[k] for k in short if owner[k] < 0 or root(owner[k]) != mine]
            for y, same in groupby(heapq.merge(*open_lists)):
                seen = sum(1 for _ in same)
                if root(by_size[y]) != root(i) and link(y, seen + _closed(lists, short, open_lists, y)):
                    join(y)
        for k in tokens:
            if k in lists:
                lists[k].append(x)
                if owner[k] >= 0 and root(owner[k]) != root(i):
                    owner[k] = -1
            else:
                lists[k], owner[k] = [x], i
    return np.array([root(i) for i in range(len(sets))], np.int64)


def _closed(lists: dict[int, list[int]], short: list[int], merged: list[list[int]], y: int) -> int:
    """How many of the short lists that were left out of the merge hold y: none if all were merged."""
    if len(merged) == len(short):
        return 0
    known = {id(x) for x in merged}
    rest = [lists[k] for k in short if id(lists[k]) not in known]
    return sum(x[min(bisect_left(x, y), len(x) - 1)] == y for x in rest)


def document_groups(spark, sf_dir: str) -> DataFrame:
    """Documents grouped by at least 85 % common four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=4, percent=85)
