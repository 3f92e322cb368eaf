"""Removal of long passages that repeat across documents.

Fixed-block anchors: every document is cut into non-overlapping reference blocks of
half a window, and every rolling run of that length in every document probes them.
A window that occurs twice contains a whole reference block, so a window without a
hit cannot repeat. Hits are then extended: the windows around them are compared
across the corpus, and neighbouring repeated windows join into maximal repeats.

Documents are handled in blocks that follow the order of their ids. Blocks compare
keys through compact lists (see ``keylists``), each key once per block, so a passage
that a third of all documents share costs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.llm import words as W
from newsflow.llm.blocks import fresh_name, ordered_blocks
from newsflow.llm.keylists import bucket_edges, key_bits, packed, short_keys, unpacked
from newsflow.session import ship_package

BLOCK_BYTES = 8 << 20
_LISTS = "bucket int, block int, keys binary, marks binary"
_ANSWERS = "block int, bucket int, step int, answer binary"


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Cuts every word covered by a window of ``window`` words that also starts in a document of smaller id.

    Returns all rows and columns of ``docs``, the text without those words (white space
    between kept words stays), and ``n_words``, ``n_removed`` and ``repeats``: the maximal
    repeats as first word and number of words. Input columns with these names are replaced.

    A null text stays null and has no words; texts shorter than a window never change.
    Rows of equal id don't remove each other's words; a null id counts as the largest.
    All windows are judged on the texts as given.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed", "repeats")
    blocks = ordered_blocks(docs, id_col, text_col, block_bytes)
    buckets = max(1, blocks.count // 2)
    block = fresh_name(docs, "block")
    dealt = docs.withColumn(block, blocks.of(F.col(id_col).cast("long")))
    own = docs.columns
    names = (id_col, text_col)

    def anchors(part: pa.Table) -> pa.Table:
        found = _Passages(part, names, window)
        keys, held = found.run_keys(buckets)
        return _lists(part[block][0].as_py(), keys, buckets, key_bits(buckets), (held.aligned, held.several))

    def windows(part: pa.Table, answers: pa.Table) -> pa.Table:
        if not part.num_rows:
            return _empty(_LISTS_ARROW)
        found = _Passages(part, names, window)
        keys = found.window_keys(buckets, _answer_bits(answers, 1))[0]
        return _lists(part[block][0].as_py(), keys, buckets, 64, ())

    result = T.StructType(docs.schema.fields + [
        T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("repeats", T.ArrayType(T.StructType([
            T.StructField("first", T.LongType()), T.StructField("words", T.LongType())])))])

    def cut(part: pa.Table, answers: pa.Table) -> pa.Table:
        found = _Passages(part, names, window)
        _, order, local = found.window_keys(buckets, _answer_bits(answers, 1))
        return found.without(part.select(own), local | _answer_bits(answers, 2)[order] if len(order) else local)

    groups = dealt.groupBy(block)
    first = groups.applyInArrow(W.frugal(anchors), _LISTS).groupBy("bucket").applyInArrow(_shared_anchors, _ANSWERS)
    second = (groups.cogroup(first.groupBy("block")).applyInArrow(W.frugal(windows), _LISTS)
              .groupBy("bucket").applyInArrow(_earlier_windows, _ANSWERS))
    return groups.cogroup(first.union(second).groupBy("block")).applyInArrow(W.frugal(cut), result)


_LISTS_ARROW = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("marks", pa.binary())])
_ANSWERS_ARROW = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("step", pa.int32()), ("answer", pa.binary())])


def _empty(schema: pa.Schema) -> pa.Table:
    return schema.empty_table()


def _lists(block: int, keys: np.ndarray, buckets: int, bits: int, marks: tuple[np.ndarray, ...]) -> pa.Table:
    """One row for each bucket that the block has keys for; marks are bit lists, one after the other."""
    edges = bucket_edges(keys, buckets, bits)
    rows = [(b, packed(keys[lo:hi]), b"".join(np.packbits(m[lo:hi]).tobytes() for m in marks))
            for b, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])) if hi > lo]
    return pa.table([pa.array([r[0] for r in rows], pa.int32()), pa.array([block] * len(rows), pa.int32()),
                     pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.binary())],
                    schema=_LISTS_ARROW)


def _answer_bits(answers: pa.Table, step: int) -> np.ndarray:
    """The answers of one step for all keys of a block, in key order."""
    rows = sorted((r["bucket"], r["answer"]) for r in answers.to_pylist() if r["step"] == step)
    bits = [np.unpackbits(np.frombuffer(a, np.uint8, offset=1))[: (len(a) - 1) * 8 - a[0]] for _, a in rows]
    return np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)


def _answer_table(table: pa.Table, step: int, lists: list[np.ndarray], hits: np.ndarray) -> pa.Table:
    """The hits, laid out like the lists one after the other, as bits with the number of unused ones before."""
    ends = np.cumsum([len(x) for x in lists])
    parts = np.split(hits, ends[:-1])
    return pa.table([table["block"], table["bucket"], pa.array([step] * table.num_rows, pa.int32()),
                     pa.array([bytes([-len(p) % 8]) + np.packbits(p).tobytes() for p in parts], pa.binary())],
                    schema=_ANSWERS_ARROW)


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Which keys are a reference block somewhere and occur in two documents or more."""
    lists = [unpacked(x.as_py()) for x in table["keys"]]
    aligned, several = [], []
    for keys, marks in zip(lists, table["marks"]):
        bits = np.unpackbits(np.frombuffer(marks.as_py(), np.uint8)).reshape(2, -1)[:, : len(keys)]
        aligned.append(bits[0])
        several.append(bits[1])
    group, firsts, order = _groups(np.concatenate(lists))
    size = np.diff(np.append(firsts, len(order)))
    anchor = np.maximum.reduceat(np.concatenate(aligned)[order], firsts)
    many = np.maximum.reduceat(np.concatenate(several)[order], firsts) | (size > 1)
    hits = np.empty(len(order), bool)
    hits[order] = (anchor & many).astype(bool)[group]
    return _answer_table(table, 1, lists, hits)


def _earlier_windows(table: pa.Table) -> pa.Table:
    """Which keys an earlier block holds too."""
    lists = [unpacked(x.as_py()) for x in table["keys"]]
    block = np.repeat(table["block"].to_numpy(), [len(x) for x in lists])
    group, firsts, order = _groups(np.concatenate(lists))
    least = np.minimum.reduceat(block[order], firsts)
    hits = np.empty(len(order), bool)
    hits[order] = block[order] > least[group]
    return _answer_table(table, 2, lists, hits)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal keys together: the group of each key in sorted order, where each group starts, and the order."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    return np.cumsum(new) - 1, np.flatnonzero(new), order


class _Held:
    """For each distinct key of a block: whether a reference block has it, and whether two documents do."""

    def __init__(self, aligned: np.ndarray, several: np.ndarray):
        self.aligned, self.several = aligned, several


class _Passages:
    """The words of one block's documents, and its rolling runs."""

    def __init__(self, part: pa.Table, names: tuple[str, str], window: int):
        self.window, self.half, self.text_col = window, max(1, (window + 1) // 2), names[1]
        hashes, places, firsts, at = [], [], [np.zeros(1, np.int64)], 0
        for _, texts in W.slices(part[names[1]]):
            data, offsets = W.text_bytes(texts)
            found, starts, first = W.word_hashes(data, offsets)
            hashes.append(found)
            places.append(starts - np.repeat(offsets[:-1], np.diff(first)))
            firsts.append(first[1:] + at)
            at += len(found)
        self.words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        self.places = np.concatenate(places) if places else np.zeros(0, np.int64)
        self.first = np.concatenate(firsts)
        ids = part[names[0]].to_pandas()
        known = ids.notna().to_numpy()
        self.rank = np.full(len(ids), len(ids), np.int64)
        self.rank[known] = np.unique(ids[known].to_numpy().astype(np.int64), return_inverse=True)[1]

    def run_keys(self, buckets: int) -> tuple[np.ndarray, _Held]:
        """Distinct keys of all rolling runs of half a window, sorted."""
        keys, start, text = self._runs(buckets)
        if not len(keys):
            return keys, _Held(np.zeros(0, bool), np.zeros(0, bool))
        _, firsts, order = _groups(keys)
        aligned = (start - self.first[text]) % self.half == 0
        rank = self.rank[text[order]]
        several = np.minimum.reduceat(rank, firsts) != np.maximum.reduceat(rank, firsts)
        return keys[order][firsts], _Held(np.maximum.reduceat(aligned[order], firsts), several)

    def _runs(self, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        start, text = W.run_starts(self.first, self.half)
        return short_keys(W.run_hashes(self.words, self.half), buckets)[start] if len(start) else np.zeros(0, np.uint64), start, text

    def window_keys(self, buckets: int, hit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows with a hit inside: distinct keys, the key of each window, and whether a smaller id here has it."""
        self.starts = np.zeros(0, np.int64)
        none = np.zeros(0, np.int64)
        keys, start, _ = self._runs(buckets)
        if not hit.any():
            return np.zeros(0, np.uint64), none, np.zeros(0, bool)
        group, _, order = _groups(keys)
        hits = np.zeros(len(self.words) + 1, np.int64)
        hits[start[order] + 1] = hit[group]
        hits = np.cumsum(hits)
        at, text = W.run_starts(self.first, self.window)
        near = hits[at + self.window - self.half + 1] > hits[at]
        self.starts, text = at[near], text[near]
        if not len(self.starts):
            return np.zeros(0, np.uint64), none, np.zeros(0, bool)
        keys = W.run_hashes(self.words, self.window)[self.starts]
        group, firsts, order = _groups(keys)
        rank = self.rank[text]
        least = np.minimum.reduceat(rank[order], firsts)
        key_of = np.empty(len(keys), np.int64)
        key_of[order] = group
        return keys[order][firsts], key_of, rank > least[key_of]

    def without(self, rows: pa.Table, repeated: np.ndarray) -> pa.Table:
        """The rows without the words that repeated windows cover."""
        change = np.zeros(len(self.words) + 1, np.int64)
        hit = self.starts[repeated]
        np.add.at(change, hit, 1)
        np.add.at(change, hit + self.window, -1)
        gone = np.cumsum(change)[:-1] > 0
        total = np.concatenate([[0], np.cumsum(gone)])
        removed = total[self.first[1:]] - total[self.first[:-1]]
        column = rows[self.text_col]
        texts, runs = column.to_pylist() if removed.any() else None, [[]] * len(removed)
        for i in np.flatnonzero(removed):
            lo, hi = self.first[i], self.first[i + 1]
            texts[i], runs[i] = _cut(texts[i], self.places[lo:hi], gone[lo:hi])
        if texts is not None:
            rows = rows.set_column(rows.column_names.index(self.text_col), self.text_col, pa.array(texts, column.type))
        run_type = pa.list_(pa.struct([("first", pa.int64()), ("words", pa.int64())]))
        return (rows.append_column("n_words", pa.array(np.diff(self.first), pa.int64()))
                .append_column("n_removed", pa.array(removed, pa.int64()))
                .append_column("repeats", pa.array(runs, run_type)))


def _cut(text: str, places: np.ndarray, gone: np.ndarray) -> tuple[str, list[dict]]:
    """The text without its gone words, and the runs of them."""
    data = text.encode()
    turns = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    runs = list(zip(turns[::2].tolist(), turns[1::2].tolist()))
    kept, at = [], 0
    for lo, hi in runs:
        kept.append(data[at: places[lo]])
        at = places[hi] if hi < len(places) else len(data)
    kept.append(data[at:])
    return b"".join(kept).decode(), [{"first": lo, "words": hi - lo} for lo, hi in runs]


def documents_without_repeats(spark, sf_dir: str) -> DataFrame:
    """Words of every document, how many repeat a passage of 50 words of an earlier one, and a digest of the rest."""
    cut = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
