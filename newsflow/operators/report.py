"""Counts and top-k reports over landing records and the article table.

Every aggregate here is a grouped count, computed with partial (map-side)
aggregation before the shuffle, so a hot keyword or category costs one row per
task, not one row per occurrence. Ties are always broken by label so that the
reports are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions.dates import hour_of
from newsflow.functions.json_fields import computed_once


def keyword_counts(records: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each keyword (repeats counted, case-sensitive), largest first.

    Null or empty lists and null items add nothing.
    """
    exploded = records.select(*by, F.explode("keywords").alias("keyword")).where(
        F.col("keyword").isNotNull())
    counts = exploded.groupBy(*by, "keyword").agg(F.count(F.lit(1)).alias("count"))
    return counts


def top_keywords(records: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent keywords, ties by smaller keyword."""
    return keyword_counts(records).orderBy(F.desc("count"), F.asc("keyword")).limit(k)


def top_keywords_per_group(records: DataFrame, group: str, k: int = 5) -> DataFrame:
    """The k most frequent keywords of each group value (null is a group), ranked."""
    counts = keyword_counts(records, by=(group,))
    w = Window.partitionBy(group).orderBy(F.desc("count"), F.asc("keyword"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(group, F.col("rank").cast("int"), "keyword", "count"))


def category_counts(records: DataFrame) -> DataFrame:
    """Records per category value (null is a group), largest first."""
    return (records.groupBy("category").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_first("category")))


def hourly_counts(records: DataFrame) -> DataFrame:
    """Records per two-character hour of the date string, ascending."""
    return (records.groupBy(hour_of(F.col("write_date")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.asc_nulls_first("hour")))


def _section_cells() -> Column:
    """The cells of a daily report that a record counts in: total, category, hour and each keyword."""
    def cell(section: str, label: Column) -> Column:
        return F.struct(F.lit(section).alias("section"), label.cast("string").alias("label"))

    return F.concat(
        F.array(cell("total", F.lit(None)), cell("category", F.col("category")), cell("hour", hour_of(F.col("write_date")))),
        F.coalesce(F.transform(F.filter("keywords", lambda w: w.isNotNull()), lambda w: cell("keyword", w)), F.array()))


def daily_report(records: DataFrame, day: str, k: int = 10) -> DataFrame:
    """The day's report as one table ``(day, section, label, count)``.

    Sections: total (label null), keyword (top k), category and hour. Every record is
    spelled out as the cells it counts in, so one scan and one grouping serve all sections.
    """
    counts = computed_once(records.select(F.inline(_section_cells())).groupBy("section", "label").agg(F.count(F.lit(1)).alias("count")))
    section = F.col("section")
    total = counts.where(section == "total").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("count")).select(
        F.lit("total").alias("section"), F.lit(None).cast("string").alias("label"), "count")
    top = counts.where(section == "keyword").orderBy(F.desc("count"), F.asc("label")).limit(k)
    return total.unionByName(top).unionByName(counts.where(section.isin("category", "hour"))).select(
        F.lit(day).alias("day"), "section", "label", "count")


def daily_reports(records: DataFrame, k: int = 10) -> DataFrame:
    """The daily reports of all days in ``records`` (which need ``day``), worked out together."""
    counts = records.select("day", F.inline(_section_cells())).groupBy("day", "section", "label").agg(F.count(F.lit(1)).alias("count"))
    keywords = counts.where(F.col("section") == "keyword").withColumn(
        "_r", F.row_number().over(Window.partitionBy("day").orderBy(F.desc("count"), F.asc("label")))).where(F.col("_r") <= k).drop("_r")
    return counts.where(F.col("section") != "keyword").unionByName(keywords)


def keyword_trend(records: DataFrame) -> DataFrame:
    """Keyword occurrences per day (records need ``day`` and ``keywords``)."""
    return keyword_counts(records, by=("day",))


def day_hour_counts(records: DataFrame) -> DataFrame:
    """Records per (day, hour of write_date), null hour being a group."""
    return (records.groupBy("day", hour_of(F.col("write_date")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("count")))


def stored_category_counts(articles: DataFrame) -> DataFrame:
    """Stored articles per category as stored, largest first."""
    return (articles.groupBy("category").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("category")))


def writer_activity(articles: DataFrame) -> DataFrame:
    """Articles per (writer, category) with first and last publication time."""
    return articles.groupBy("writer", "category").agg(
        F.count(F.lit(1)).alias("articles"),
        F.min("write_date").alias("first_written"),
        F.max("write_date").alias("last_written"))
