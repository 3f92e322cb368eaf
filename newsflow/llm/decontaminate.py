"""Benchmark decontamination: passages of benchmark items in training documents.

Item-sized windows of the documents are compared with the items by an exact weighted
similarity of word shingles. A window that has no shingle of an item cannot be similar to
it, so windows are only laid where document and item share one: aligned at it, and moved
from there as far as the similarity allows. Nor can one be similar that has none of the
item's rarest shingles, taken until the others weigh too little to reach the similarity
alone: a join on these finds the pairs to compare and misses none. Everything is a
DataFrame operation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Shingles of benchmark items up to which they are sent to every task.
BROADCAST_SHINGLES = 1_000_000
#: Thai, Lao, Burmese, Khmer, kana and Han characters, as ranges: script classes are many times slower.
_UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}]"


def find_leaks(docs: DataFrame, items: DataFrame, shingle: int = 5, similarity: float = 0.8,
               id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Every document that holds a passage like a benchmark item: ``doc_id, item_id, similarity, first_word, n_words``.

    One row for each document and item, with the best window. Words are runs of letters and
    digits, lower-cased; in scripts without spaces every character is a word. The similarity is
    the weight of common shingles of ``shingle`` words over the weight of all, where long words
    weigh more. An item shorter than a shingle is one shingle, found wherever its words stand in
    a row. Null texts hold nothing, and rows of equal id count as one document; documents without
    an id are not searched.
    """
    items = (items.select(F.col(item_col).alias("item_id"), _words(F.col(item_text_col)).alias("item_words"))
             .filter(F.size("item_words") > 0).distinct())
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id is not null and text is not null")
    items = items.withColumn("run", F.least(F.size("item_words"), F.lit(shingle)))
    runs = {r["run"]: r["n"] for r in items.groupBy("run").agg(F.sum(F.size("item_words") - F.col("run") + 1).alias("n")).collect()}
    fit = F.broadcast if sum(runs.values()) <= BROADCAST_SHINGLES else (lambda df: df)

    def shared(run: int) -> DataFrame:
        """Where a document has a run of words of an item: the item's length and where it would start."""
        marks = (items.filter(F.col("run") == run).withColumn("slack", _slack(F.col("item_words"), shingle, similarity))
                 .select(F.size("item_words").alias("n_words"), "slack", F.posexplode(_shingle_keys(F.col("item_words"), run)).alias("at", "key")))
        return (docs.select("doc_id", F.posexplode(_shingle_keys(_words(F.col("text")), run)).alias("place", "key"))
                .join(fit(marks), "key").select("doc_id", "n_words", "slack", (F.col("place") - F.col("at")).alias("start")))

    # A passage repeated in many documents gives one row for each document and window.
    starts = reduce(DataFrame.union, map(shared, sorted(runs) or [shingle])).distinct()
    places = (starts.select("doc_id", "n_words", F.explode(F.sequence(F.col("start") - F.col("slack"), F.col("start") + F.col("slack"))).alias("start"))
              .groupBy("doc_id").agg(F.collect_set(F.struct(F.greatest("start", F.lit(0)).alias("first_word"), "n_words")).alias("places")))
    windows = (docs.join(places, "doc_id").select("doc_id", F.explode(F.array(_words(F.col("text")))).alias("words"), "places")
               .select("doc_id", F.explode(F.transform("places", lambda p: F.struct(
                   p["first_word"].alias("first_word"), p["n_words"].alias("n_words"),
                   F.slice("words", p["first_word"] + 1, p["n_words"]).alias("words")))).alias("w"))
               .select("doc_id", "w.*").filter(F.size("words") > 0).withColumn("same", F.xxhash64("words")))
    texts = windows.groupBy("same").agg(F.first("words").alias("words"))
    near = (texts.withColumn("shingle", F.explode(_shingles(F.col("words"), shingle)))
            .join(fit(_telling_shingles(items, shingle, similarity)), "shingle")
            .select("same", "item_id", "words", "item_words").distinct())
    alike = (near.select("same", "item_id", _similarity(F.col("words"), F.col("item_words"), shingle).alias("similarity"))
             .filter(F.col("similarity") >= similarity))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("before"), "n_words"))
    return (windows.select("doc_id", "first_word", "n_words", "same").join(alike, "same")
            .groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("first_word"), "best.n_words"))


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark table."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def _slack(words: Column, length: int, similarity: float) -> Column:
    """How many shingles an item can lose at one end and still reach the similarity."""
    sizes = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1))),
                        lambda i: F.char_length(F.array_join(F.slice(words, i, length), " ")))

    def losable(sizes: Column) -> Column:
        kept = F.aggregate(sizes, F.lit(0), lambda n, s: n + s) * (1 - similarity)
        return F.aggregate(sizes, F.struct(F.lit(0).alias("n"), kept.alias("left")), lambda a, s: F.struct(
            (a["n"] + F.when(a["left"] >= s, 1).otherwise(0)).alias("n"), (a["left"] - s).alias("left")), lambda a: a["n"])

    return _with(sizes, lambda s: F.greatest(losable(s), losable(F.reverse(s))))


def _telling_shingles(items: DataFrame, length: int, similarity: float) -> DataFrame:
    """Each item's rarest shingles, of which every text of the required similarity has at least one."""
    found = items.select("item_id", "item_words", F.explode(_shingles(F.col("item_words"), length)).alias("shingle"))
    holders = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"))
    item = Window.partitionBy("item_id", "item_words")
    rest = F.sum(F.char_length("shingle")).over(item.orderBy(F.desc("holders"), "shingle").rowsBetween(Window.unboundedPreceding, 0))
    return (found.join(holders, "shingle").withColumn("share", rest / F.sum(F.char_length("shingle")).over(item))
            .filter(F.col("share") >= similarity).select("shingle", "item_id", "item_words"))


def _words(text: Column) -> Column:
    spaced = F.when(text.rlike(_UNSPACED), F.regexp_replace(text, _UNSPACED, " $0 ")).otherwise(text)
    return F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), "")


def _shingle_keys(words: Column, length: int) -> Column:
    """A hash of the ``length`` words from each place on."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    places = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length))
    return _with(hashes, lambda h: F.transform(places, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(length)])))


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shingles(words: Column, length: int) -> Column:
    """The distinct runs of ``length`` words; fewer words are one run."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1))),
                                        lambda i: F.array_join(F.slice(words, i, length), " ")))


def _similarity(a: Column, b: Column, length: int) -> Column:
    """Weight of common distinct shingles over that of all; a shingle weighs its characters."""
    def weight(found: Column) -> Column:
        return F.aggregate(found, F.lit(0), lambda n, s: n + F.char_length(s))

    return _with(F.struct(_shingles(a, length).alias("a"), _shingles(b, length).alias("b")),
                 lambda s: weight(F.array_intersect(s["a"], s["b"])) / weight(F.array_union(s["a"], s["b"])))
