"""Language identification: known words first, character n-grams for the others.

A known word is scored by its frequency in each language. An unseen one falls back to
its characters: at each place the longest known n-gram counts, from four characters
down to one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.llm.storage import stored
from newsflow.llm.tokens import Values
from newsflow.llm.wordmemo import WordMemo
from newsflow.llm.words import give_back, slices, text_bytes
from newsflow.session import ship_package, spread

#: Bounds of what is learned from: texts of each language, languages, and words kept, as many for each language.
SAMPLE_TEXTS, LANGUAGES, WORDS = 4_000, 200, 100_000
LONGEST_GRAM = 4
UNKNOWN = "und"
_letters = regex.compile(r"\p{L}+")


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    sample_texts: int = SAMPLE_TEXTS, words: int = WORDS) -> dict:
    """Word and n-gram scores by language, from rows with a text and a language.

    Learns from at most about ``sample_texts`` whole texts of each language, chosen by a hash
    of the text, and keeps ``words`` words and twice as many n-grams of them, the most frequent
    of every language in equal numbers: the model's size has a bound, and a small language
    keeps its share beside large ones.
    """
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).filter(
        "text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()}
    languages = sorted(sizes)
    if not languages:
        return {"languages": [], "words": ([], []), "grams": ([], [])}
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample_texts / sizes[lang]))])
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.try_element_at(share, F.col("lang")) * 1_000_000)
    by_language = [F.sum(F.when(F.col("lang") == lang, F.col("count")).otherwise(0)).cast("double") for lang in languages]
    counted = stored(_frequent(sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("key"))
                     .groupBy("key", "lang").count().groupBy("key").agg(F.array(*by_language).alias("counts")),
                               words // len(languages)), "language-words")
    # Roots of the counts, so that a few very frequent words don't stand for the whole language.
    roots = [F.sum(F.sqrt(F.get("counts", i))) for i in range(len(languages))]
    grams = _frequent(counted.select("counts", F.explode(_grams(F.concat(F.lit(" "), "key", F.lit(" ")))).alias("key"))
                      .groupBy("key").agg(F.array(*roots).alias("counts"), F.count(F.lit(1)).alias("n")).filter("n > 1"),
                      2 * words // len(languages))
    return {"languages": languages, "words": _scores(counted), "grams": _scores(grams)}


def identify_languages(docs: DataFrame, model: dict, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1, the share of the likelihood) from the whole text of every row.

    A null text, one without any letter, and every text under an empty model is ``und``
    with score 0. Input columns named like the new ones are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches):
        scorer = _Scorer(shared.value)
        for batch in batches:
            best, score = scorer.of(batch.column(text_col))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.string()), pa.array(score, pa.float64())],
                                             names=[*batch.schema.names, "lang_pred", "score"])
        del scorer
        give_back()

    return spread(docs).mapInArrow(predicted, T.StructType(docs.schema.fields + [
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents, by a checksum of the id, is not learned from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = learn_languages(docs.filter(~held_out))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"))


def _grams(marked: Column) -> Column:
    """All runs of one to four characters of a word with marked borders."""
    return F.flatten(F.transform(F.sequence(F.lit(1), F.least(F.lit(LONGEST_GRAM), F.char_length(marked))), lambda n: F.transform(
        F.sequence(F.lit(1), F.char_length(marked) - n + 1), lambda at: F.substring(marked, at, n))))


def _frequent(counted: DataFrame, each: int) -> DataFrame:
    """The keys that are among the ``each`` most frequent of some language."""
    ranks = Window.partitionBy("lang").orderBy(F.desc("count"), "key")
    ranked = (counted.select("key", F.posexplode("counts").alias("lang", "count")).filter("count > 0")
              .withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= each))
    return counted.join(ranked.select("key").distinct(), "key", "left_semi")


def _scores(counted: DataFrame) -> tuple[list[str], np.ndarray]:
    """The keys, and for each its log frequency in every language less the mean over the languages."""
    found = counted.select("key", "counts").toArrow().combine_chunks()
    keys = found["key"].to_pylist()
    if not keys:
        return keys, np.zeros((0, 0), np.float32)
    table = pc.list_flatten(found["counts"]).to_numpy().reshape(len(keys), -1)
    logs = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(table)))
    return keys, (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32)


class _Scorer:
    def __init__(self, model: dict):
        self.languages = model["languages"]
        self.tables = model["words"][1], model["grams"][1]
        self.known, self.grams = (dict(zip(model[part][0], range(len(model[part][0])))) for part in ("words", "grams"))
        self.none = np.zeros(max(1, len(self.languages)), np.float32)
        self.values = [Values(np.float32) for _ in self.none]
        self.memo = WordMemo(self._learn, lambda n: [v.cut(n) for v in self.values], 1_000_000)

    def _learn(self, words: list[bytes]) -> None:
        rows = np.array([sum(map(self._word, _letters.findall(w.decode().lower())), self.none) for w in words])
        for column, values in zip(rows.T, self.values):
            values.add(column)

    def _word(self, word: str) -> np.ndarray:
        number = self.known.get(word)
        if number is not None:
            return self.tables[0][number]
        marked, total = f" {word} ", self.none
        for at in range(len(marked) - 1):
            for n in range(min(LONGEST_GRAM, len(marked) - at), 0, -1):
                gram = self.grams.get(marked[at: at + n])
                if gram is not None:
                    total = total + self.tables[1][gram]
                    break
        return total / (len(marked) - 1)

    def of(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        best, score = [], []
        for _, part in slices(texts):
            number, first = self.memo.of(*text_bytes(part))
            sums = []
            for values in self.values:
                total = np.append(0.0, np.cumsum(values.all()[number], dtype=np.float64))
                sums.append(total[first[1:]] - total[first[:-1]])
            for text, row in zip(part.to_pylist(), np.array(sums).T):
                if not self.languages or text is None or not _letters.search(text):
                    best.append(UNKNOWN)
                    score.append(0.0)
                else:
                    top = int(row.argmax())
                    best.append(self.languages[top])
                    score.append(1 / float(np.exp(np.maximum(row - row[top], -700)).sum()))
        return best, score
