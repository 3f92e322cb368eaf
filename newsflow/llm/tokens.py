"""Token counts and token ids of whole texts.

Both work word by word: a tokenizer of this family never joins symbols across white
space, so each task tokenizes a word once and remembers the result. The memory for
that is bounded; words met after it is full are tokenized each time they occur.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.llm.bytepairs import BytePairs
from newsflow.llm.wordmemo import WordMemo
from newsflow.llm.words import slices, text_bytes
from newsflow.session import ship_package, spread

_loaded: dict[str, object] = {}


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Adds ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text to every row.

    ``tokenizer`` is the path of a byte-pair vocabulary with word ends in the JSON format
    of the ``tokenizers`` library, readable where this is called. Special strings inside a
    text count one token each; no begin or end tokens are added. A null text counts as
    empty: no bytes, no tokens. Input columns named like the new ones are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_bytes", "n_tokens")
    shared = shared_file(docs, tokenizer)

    def counted(batches):
        counter = once(shared, TokenCounter)
        for batch in batches:
            texts = batch.column(text_col)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), pa.array(counter.count(texts))],
                names=[*batch.schema.names, "n_bytes", "n_tokens"])

    schema = T.StructType(docs.schema.fields + [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return spread(docs).mapInArrow(counted, schema)


def token_counts(spark, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence of 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return (count_tokens(docs, tokenizer_file("word_bpe_49k.json"))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit")))


def shared_file(docs: DataFrame, tokenizer: str):
    """The vocabulary file for all workers: its size doesn't depend on the data."""
    with open(tokenizer, encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def once(shared, make):
    """One object per worker process and vocabulary, kept between tasks."""
    text = shared.value
    key = f"{make.__qualname__}:{hashlib.sha256(text.encode()).hexdigest()}"
    if key not in _loaded:
        _loaded[key] = make(text)
    return _loaded[key]


class TokenCounter:
    """Tokens of texts: each new word's symbols are merged through a heap, and only counted."""

    def __init__(self, text: str):
        self.pairs = BytePairs(text)
        self.counts = Values(np.int32)
        self.memo = WordMemo(self._learn, self.counts.cut)

    def _learn(self, words: list[bytes]) -> None:
        self.counts.add(np.array([self.pairs.count(w.decode()) for w in words], np.int32))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each UTF-8 text; null counts as empty."""
        found = []
        for _, part in slices(texts):
            number, first = self.memo.of(*text_bytes(part))
            total = np.append(0, np.cumsum(self.counts.all()[number], dtype=np.int64))
            found.append(total[first[1:]] - total[first[:-1]])
        return np.concatenate(found) if found else np.zeros(0, np.int64)


class Values:
    """A numpy array that grows at its end."""

    def __init__(self, dtype):
        self.data, self.size = np.zeros(1 << 12, dtype), 0

    def add(self, new: np.ndarray) -> None:
        if self.size + len(new) > len(self.data):
            self.data = np.append(self.data[: self.size], np.zeros(self.size + 2 * len(new), self.data.dtype))
        self.data[self.size: self.size + len(new)] = new
        self.size += len(new)

    def cut(self, size: int) -> None:
        self.size = size

    def all(self) -> np.ndarray:
        return self.data[: self.size]
