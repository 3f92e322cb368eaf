"""License scan: where documents name a license or carry its notice, word for word or edited.

Every run of three words is looked up among those of the templates. A hit votes for its
diagonal, the place where the template would start. A template that stands there unchanged
has a vote for each of its runs; words put in or left out split the votes over neighbouring
diagonals, which are merged again, and the share of the template's words that the merged
hits cover decides. Everything is a DataFrame operation, and texts don't leave their task.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN = 3
#: How far the diagonals of one passage may lie apart: words put in or left out at one place.
SLACK = 4
#: Short names of licenses, found word for word only.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Names and notices of licenses, from their published texts; found with small edits too.
NOTICES = {
    "gnu general public license version 3": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "creative commons attribution sharealike": "cc-by-sa",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache "
    "org licenses license 2 0": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
    "conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license "
    "as published by the free software foundation": "gpl",
}
_BETWEEN = r"[\x00-/:-@\[-`{-\x7F]+"


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                  share: float = 0.85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licenses of every document, one row for each row of ``docs``.

    Words are runs of letters, digits and characters beyond ASCII; case doesn't matter.
    ``phrases`` and ``notices`` name the label of each template, which needs three words or
    more. Returns ``doc_id``; ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how
    often phrases occur, and where the first and the last begin (words from 0, null if there
    are none); ``base_labels``, those of the phrases; ``labels``, with those of notices of
    which at least ``share`` of the words stand together; and ``score``, the largest share
    of the words of a phrase or notice found, 0 without a label. Labels are sorted, distinct
    and joined by commas.

    A null text is empty and has no license. Repeated rows, also those of one id, are scanned
    one by one. Other columns are ignored.
    """
    # A space before and after gives every text one empty word at either end. The Kelvin sign and the dotted
    # capital I are the only characters that turn into ASCII letters; they are letters of other words here.
    text = F.concat(F.lit(" "), F.coalesce(F.col(text_col), F.lit("")), F.lit(" "))
    text = F.lower(F.replace(F.replace(text, F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı")))
    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.split(text, _BETWEEN).alias("words"))
    # Place 0, the empty word, has no hit and keeps documents without any.
    runs = words.select("*", F.posexplode("words").alias("place", "word"))
    runs = runs.withColumn("key", F.when(F.col("place") > 0, F.xxhash64("word", *[F.get("words", F.col("place") + k) for k in range(1, RUN)])))
    same_words = F.slice("words", F.col("place") + 1, RUN) == F.col("run")
    hits = (runs.join(F.broadcast(_template_runs(docs, phrases, notices)), "key", "left").filter((F.col("place") == 0) | same_words)
            .select("row", "doc_id", (F.size("words") - 2).cast("long").alias("n_words"), "template", "label", "exact", "length", "at",
                    (F.col("place") - 1 - F.col("at")).cast("long").alias("diagonal"))
            .repartition("row"))

    ordered = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(ordered) > F.when(F.col("exact"), 0).otherwise(SLACK)
    passages = (hits.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
                .withColumn("passage", F.sum("apart").over(ordered))
                .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "length", "passage")
                .agg(F.min("diagonal").alias("start"), _covered(F.collect_set("at")).alias("covered"))
                .withColumn("share", F.col("covered") / F.col("length"))
                .withColumn("found", F.coalesce(F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(share), F.lit(False))))
    base = F.col("found") & F.col("exact")
    start = F.when(base, F.col("start"))
    return passages.groupBy("row", "doc_id", "n_words").agg(
        F.count_if(base).alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
        _joined(F.when(base, F.col("label"))).alias("base_labels"), _joined(F.when(F.col("found"), F.col("label"))).alias("labels"),
        F.coalesce(F.max(F.when(F.col("found"), F.col("share"))), F.lit(0.0)).alias("score")).drop("row")


def document_licenses(spark, sf_dir: str) -> DataFrame:
    """Licenses named in every document."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def _template_runs(docs: DataFrame, phrases: Mapping[str, str], notices: Mapping[str, str]) -> DataFrame:
    """Every run of the templates with its place: a table that only the parameters make larger."""
    rows = []
    for number, (exact, (text, label)) in enumerate([*((True, t) for t in phrases.items()), *((False, t) for t in notices.items())]):
        words = [w for w in re.split(_BETWEEN, text.lower()) if w]
        if len(words) < RUN:
            raise ValueError(f"a template needs {RUN} words or more: {text!r}")
        rows.append(F.struct(F.lit(number).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"),
                             F.array(*map(F.lit, words)).alias("words")))
    places = F.sequence(F.lit(0), F.size("words") - RUN)
    return (docs.sparkSession.range(1).select(F.inline(F.array(*rows)))
            .select("template", "label", "exact", F.size("words").alias("length"), "words", F.explode(places).alias("at"))
            .withColumn("run", F.slice("words", F.col("at") + 1, RUN))
            .withColumn("key", F.xxhash64(*[F.get("run", F.lit(k)) for k in range(RUN)])).drop("words"))


def _covered(places: Column) -> Column:
    """Words of a template that lie in one of its runs at ``places``."""
    return F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.sequence(p, p + RUN - 1)))))


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(labels)), ",")
