"""Brings a lake up to date in one run: takes in waiting files and archives every finished day.

All days move together. The records are written to their new places first, where readers
don't see them yet; then one entry shows them and hides the files they came from (see
``lake``). A run that dies before that entry leaves the lake as it was, and the next one
does the whole work again, so no record is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions import json_fields as J
from newsflow.operators import report
from newsflow.sources import lake, landing

WAITING_FILE = r"/incoming/(?:source_file=/incoming/)?(realtime|news_archive)/news_(\d{8})_\d{2}\.json(?:/[^/]+)?$"


def waiting_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of waiting hourly files that no run has taken in: ``(zone, day, line, path)``.

    The day is the one in the file's name. Files with other names are left alone.
    """
    lines = lake.read_files(spark, f"{root}/incoming")
    name = F.regexp_replace("path", "%(25)*2F", "/")
    waiting = lines.select(F.regexp_extract(name, WAITING_FILE, 1).alias("zone"),
                           F.try_to_date(F.nullif(F.regexp_extract(name, WAITING_FILE, 2), F.lit("")), "yyyyMMdd").alias("day"), "line", "path")
    return waiting.where("day is not null").join(lake.consumed_files(spark, root), "path", "left_anti")


def close_days(spark: SparkSession, root: str, cutoff: str, run_ts: str) -> bool:
    """Takes in the waiting files of the lake ``root``, then archives the landing records of each day before ``cutoff``.

    Waiting archive files join the archive whatever their day. For each day before the cutoff
    whose archive grows, a report over the whole archived day is stored. Lines that hold no record are
    reported with their file. Returns whether there was anything to do.
    """
    landed = lake.read_realtime(spark, root).select(
        F.lit("realtime").alias("zone"), landing.file_day(F.col("file_name")).alias("day"), "line", "path").where(F.col("day") < cutoff)
    lines = landed.unionByName(waiting_lines(spark, root))
    if lines.isEmpty():
        return False
    # The name of the zone's own day file decides whether a line may wrap its record.
    lines = lines.withColumn("file_name", F.concat(F.lit("/"), "zone", F.lit("/news_"), F.col("day").cast("string"), F.lit(".json")))
    archived = (F.col("zone") == "news_archive") | (F.col("day") < cutoff)
    for target, chosen in (("news_archive", archived), ("realtime", ~archived)):
        records = landing.parse_records(lines.where(chosen), keep_unparsed=False, unwrap=True, extra=("day",))
        (records.withColumn("run", F.lit(run_ts)).write.mode("append").partitionBy("day", "run")
         .option("ignoreNullFields", "false").json(f"{root}/{target}"))
    parsed = J.computed_once(lines.where(~landing.is_blank(F.col("line"))).withColumn(
        "_obj", landing.record_object(F.col("line"), F.col("file_name"))))
    parsed.where(F.col("_obj").isNull()).select("path", "line").write.mode("errorifexists").json(f"{root}/_rejects/closing/run={run_ts}")
    _write_reports(spark, root, cutoff, run_ts)
    lake.complete_run(lines, root, run_ts)
    return True


def _write_reports(spark: SparkSession, root: str, cutoff: str, run_ts: str) -> None:
    """Reports of the days that this run adds archive records to, over old and new records."""
    new = lake.read_files(spark, f"{root}/news_archive/day=*/run={run_ts}").select(
        F.concat(F.lit("/news_archive/news_"), F.regexp_extract("path", "/day=([^/]+)/", 1), F.lit(".json")).alias("file_name"), "line")
    grown = new.select("file_name").distinct()
    old = lake.read_archives(spark, root).select("file_name", "line").join(grown, "file_name", "left_semi")
    records = landing.day_records(old.unionByName(new), keep_unparsed=False).where(F.col("day") < cutoff)
    report.daily_reports(records).write.mode("errorifexists").partitionBy("day").parquet(f"{root}/reports/run={run_ts}")


def stored_reports(spark: SparkSession, root: str) -> DataFrame:
    """The newest report of each closed day: ``(day, section, label, count)``."""
    reports = spark.read.schema("section string, label string, count long, run string, day date").parquet(f"{root}/reports")
    complete = lake.complete_runs(spark, root)
    reports = reports.join(complete, "run", "left_semi")
    newest = reports.groupBy("day").agg(F.max("run").alias("run"))
    return reports.join(newest, ["day", "run"], "left_semi").select("day", "section", "label", "count")


def zone_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(zone, day, records, urls)`` of the lake: records with repeats, and different URLs among them."""
    lines = lake.read_realtime(spark, root).unionByName(lake.read_archives(spark, root))
    zone = F.when(F.col("zone") == "news_archive", "archive").otherwise(F.col("zone"))
    return landing.day_records(lines, keep_unparsed=False).groupBy(zone.alias("zone"), "day").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("url").alias("urls"))
