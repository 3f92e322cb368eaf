"""Packing of tokenized documents into as few training sequences as possible.

Best-fit decreasing packs partitions of the pieces side by side. A lower bound from dual
feasible functions certifies each partition: where the number of sequences equals the
bound, no packing of these pieces is better and they are done. The other partitions
close their full sequences, exchange what is in the others, and are packed again.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.bytepairs import BytePairs
from newsflow.llm.storage import stored
from newsflow.llm.tokens import Values, once, shared_file, tokenizer_file
from newsflow.llm.wordmemo import WordMemo
from newsflow.llm.words import slices, text_bytes
from newsflow.session import ship_package, spread

#: Pieces that one task packs at a time.
PARTITION_PIECES = 100_000
ROUNDS = 3
_PIECE = "piece int, start long, length long, ids_crc32 long"
_PACKED = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
           "part int, sequence_id long, offset long, closed boolean")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, separator: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """One row for each piece of a document: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its token ids and ``separator``. One longer than ``capacity`` is cut into
    pieces of that length, the last one shorter; no other is cut. ``ids_crc32`` is over the
    piece's ids as little-endian 32-bit numbers. A null or empty text is the separator alone;
    repeated rows are packed each; a null id stays null.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, separator, id_col, text_col), "pieces")
    full = (pieces.filter(F.col("length") == capacity)
            .withColumn("sequence_id", F.monotonically_increasing_id() * 2).withColumn("offset", F.lit(0).cast("long")))
    open_pieces = pieces.filter(F.col("length") < capacity)
    done = [stored(full, "packed")]
    count = open_pieces.count()
    for step in range(ROUNDS):
        parts = max(1, -(-count // partition_pieces))
        last = step == ROUNDS - 1 or parts == 1
        dealt = open_pieces.select(*pieces.columns, F.pmod(F.xxhash64("doc_id", "piece", F.lit(step)), F.lit(parts)).cast("int").alias("part"))
        packed = stored(dealt.groupBy("part").applyInArrow(_packer(capacity, step, last), _PACKED), "packed")
        done.append(packed.filter("closed").select(done[0].columns))
        if last:
            break
        open_pieces = packed.filter("not closed").select(pieces.columns)
        count = open_pieces.count()
        if not count:
            break
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """Every document packed into training sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, separator: int, id_col: str, text_col: str) -> DataFrame:
    """The token ids of every text, cut at ``capacity``, as lengths and checksums."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    shared = shared_file(docs, tokenizer)
    end, step = separator.to_bytes(4, "little"), 4 * capacity

    def cut(batches):
        ids = once(shared, WordIds)
        for batch in batches:
            rows, piece, length, crc = [], [], [], []
            for row, data in enumerate(ids.of(batch.column("text"))):
                data += end
                for at in range(0, len(data), step):
                    part = data[at: at + step]
                    rows.append(row)
                    piece.append(at // step)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array([p * capacity for p in piece], pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return spread(docs).mapInArrow(cut, f"doc_id long, {_PIECE}")


class WordIds:
    """Token ids of texts, with each new word merged once."""

    def __init__(self, text: str):
        self.pairs = BytePairs(text)
        self.ids, self.begin, self.length = Values(np.uint32), Values(np.int64), Values(np.int64)
        self.memo = WordMemo(self._learn, self._forget)

    def _learn(self, words: list[bytes]) -> None:
        for at in range(0, len(words), 20_000):
            ids, count = self.pairs.ids([w.decode() for w in words[at: at + 20_000]])
            self.begin.add(self.ids.size + np.cumsum(count) - count)
            self.length.add(count)
            self.ids.add(ids.astype(np.uint32))

    def _forget(self, words: int) -> None:
        self.ids.cut(int(self.begin.data[words]))
        self.begin.cut(words)
        self.length.cut(words)

    def of(self, texts: pa.Array):
        """The ids of each text as little-endian 32-bit numbers, one text after the other."""
        for _, part in slices(texts):
            number, first = self.memo.of(*text_bytes(part))
            length = self.length.all()[number]
            ends = np.append(0, np.cumsum(length))
            ids = self.ids.all()[np.repeat(self.begin.all()[number] - ends[:-1], length) + np.arange(ends[-1])]
            edges = ends[first]
            for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist()):
                yield ids[lo:hi].astype("<u4").tobytes()


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that pieces of these lengths need at least.

    For every threshold t up to half the capacity, pieces over capacity - t count as a whole
    sequence, those under t as nothing, the others by their length: a dual feasible function,
    so the sum never exceeds the sequences of any packing.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number, total = np.cumsum(count[::-1])[::-1], np.cumsum(count * np.arange(capacity + 1))
    best = -(-int(total[-1]) // capacity)
    for t in range(1, capacity // 2 + 1):
        whole = int(number[capacity - t + 1])
        best = max(best, whole - (-int(total[capacity - t] - total[t - 1]) // capacity))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the sequence of each piece, its place there, and the room left in each sequence.

    Sequences are kept by the room they have left; the bits of one number tell which rooms
    exist, so the tightest fit is found without a search.
    """
    by_room: dict[int, list[int]] = {}
    rooms, room = 0, []
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = rooms >> n
        if fits:
            left = n + (fits & -fits).bit_length() - 1
            s = by_room[left].pop()
            if not by_room[left]:
                rooms &= ~(1 << left)
        else:
            left, s = capacity, len(room)
            room.append(capacity)
        sequence[i], offset[i] = s, capacity - left
        room[s] = left = left - n
        if left:
            by_room.setdefault(left, []).append(s)
            rooms |= 1 << left
    return sequence, offset, np.array(room, np.int64)


def _packer(capacity: int, step: int, last: bool):
    def pack(part: pa.Table) -> pa.Table:
        number = part["part"][0].as_py()
        lengths = part["length"].to_numpy()
        sequence, offset, room = best_fit(lengths, capacity)
        certain = last or len(room) == lower_bound(lengths, capacity)
        closed = np.ones(len(lengths), bool) if certain else room[sequence] == 0
        first = (step << 58) | (number << 32)
        return part.append_column("sequence_id", pa.array((first + sequence) * 2 + 1, pa.int64())).append_column(
            "offset", pa.array(offset, pa.int64())).append_column("closed", pa.array(closed))

    return pack
