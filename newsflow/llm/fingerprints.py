"""Document fingerprints: a Merkle tree over sections, paragraphs and phrases.

A digest of a paragraph's text is a leaf, a section's digest covers its paragraphs' and the
root covers the sections'. Equal roots mean equal texts; where roots differ, the branches
that differ locate the edit. Each tree also carries short marks of its phrases, which
grade how much two different texts have in common. Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A section ends with a blank line, a paragraph with a line; the ends stay in the text before them.
SECTION_END = r"(?<=\n[ \t\r]{0,9}\n)(?=[^\n])"
PARAGRAPH_END = r"(?<=\n)"
SENTENCE_END = r"(?<=[.!?\n])(?=\s)"
PHRASE = r"\S+(?:\s+\S+){0,3}"


def text_tree(text: Column) -> Column:
    """The tree of a text as ``struct<root, sections: array<struct<digest, paragraphs>>, marks>``; null is empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))

    def section(part: Column) -> Column:
        return F.transform(F.split(part, PARAGRAPH_END), lambda p: F.sha2(p.cast("binary"), 256))

    paragraphs = F.transform(F.split(text, SECTION_END), section)
    sections = F.transform(paragraphs, lambda p: F.struct(
        F.sha2(F.array_join(p, "").cast("binary"), 256).alias("digest"), p.alias("paragraphs")))
    phrases = F.flatten(F.transform(F.split(text, SENTENCE_END),
                                    lambda s: F.transform(F.regexp_extract_all(s, F.lit(PHRASE), F.lit(0)), lambda p: F.xxhash64(p))))
    return F.struct(sections.alias("sections"), F.array_distinct(phrases).alias("marks"))


def with_trees(df: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Adds a tree column for each text column: ``texts`` maps new names to text columns.

    The one-row generator keeps Spark from working a tree out again for each of its uses.
    """
    trees = F.struct(*[text_tree(F.col(text)).alias(name) for name, text in texts.items()])
    made = df.select("*", F.explode(F.array(trees)).alias("_trees"))
    return made.select(*[F.col(c) for c in df.columns if c not in texts], *[F.col(f"_trees.{name}").alias(name) for name in texts])


def root(tree: Column) -> Column:
    """The fingerprint: 64 hexadecimal digits, equal for equal texts only."""
    digests = F.transform(tree["sections"], lambda s: s["digest"])
    return F.sha2(F.array_join(digests, "").cast("binary"), 256)


def likeness(a: Column, b: Column) -> Column:
    """How much two trees have in common: 1 for equal texts, else the share of common phrases."""
    shared, all_marks = F.size(F.array_intersect(a["marks"], b["marks"])), F.size(a["marks"]) + F.size(b["marks"])
    return (F.when(a["sections"] == b["sections"], 1.0).when(all_marks == 0, 0.0)
            .otherwise(F.least(2.0 * shared / all_marks, F.lit(1 - 1e-9))))


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Section and paragraph numbers (from 0) in ``b`` that ``a`` has not: only differing branches are opened."""
    known = F.transform(a["sections"], lambda s: s["digest"])
    paragraphs = F.flatten(F.transform(a["sections"], lambda s: s["paragraphs"]))

    def opened(section: Column, number: Column) -> Column:
        changed = F.transform(section["paragraphs"], lambda p, i: F.struct(
            number.alias("section"), i.alias("paragraph"), F.array_contains(paragraphs, p).alias("known")))
        return F.when(F.array_contains(known, section["digest"]), F.slice(changed, 1, 0)).otherwise(
            F.filter(changed, lambda c: ~c["known"]))

    found = F.flatten(F.transform(b["sections"], opened))
    return F.transform(found, lambda c: F.struct(c["section"].alias("section"), c["paragraph"].alias("paragraph")))


def fingerprint_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``fingerprint`` and the whole ``tree`` to every row; input columns of these names are replaced.

    A null text has the fingerprint of an empty one.
    """
    docs = docs.drop("fingerprint", "tree")
    return with_trees(docs, {"tree": text_col}).withColumn("fingerprint", root(F.col("tree")))


def compare_texts(pairs: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Adds the fingerprints of two texts of each row, their ``likeness`` and the ``edits`` that lead from first to second."""
    names = {"_first": first_col, "_second": second_col}
    made = with_trees(pairs.drop("first_fingerprint", "second_fingerprint", "likeness", "edits"), names)
    a, b = F.col("_first"), F.col("_second")
    return made.withColumns({"first_fingerprint": root(a), "second_fingerprint": root(b), "likeness": likeness(a, b),
                             "edits": edited_paragraphs(a, b)}).drop("_first", "_second")
