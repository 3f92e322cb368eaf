"""Lake jobs over day files: daily append, archive, migration and batch outputs.

Layout under a lake root (Spark partition folders, so a day is pruned by
path):

- ``realtime/day=D/``: landing records of publication day D;
- ``news_archive/day=D/version=V/``: archive versions of day D;
- ``manifests/day=D/version=V/``: what version V of day D consumed. A
  version is complete once its manifest exists; readers use the newest
  complete version;
- ``realtime/day=D/run=T/`` and ``news_archive/day=D/run=T/``: records that the run T
  moved there, be it a migration or the closing of finished days;
- ``runs/run=T/``: the files that run T moved records from. This one file completes the
  run for all its days: before it exists readers skip the run's records, from then on
  they skip the files it names;
- ``_rejects/...``: lines that could not be loaded, with file names.

Nothing here deletes data it did not write in the same run: archiving writes
a new version next to the old one and marks the landing files it consumed,
so landing readers skip them; a rerun consumes only files it has not seen.

A dataset that a job replaces as a whole lies in ``data/version=V/`` folders; the newest
version with an entry under ``versions/`` is the one that readers see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow import schemas
from newsflow.functions import json_fields as J
from newsflow.functions.text import strip_unicode
from newsflow.sources import landing


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    """Data files under a folder (hidden ``_``/``.`` files excluded), as ``path``;
    empty when the folder does not exist."""
    try:
        return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                .load(path).select("path"))
    except AnalysisException:
        return spark.createDataFrame([], "path string")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all files below a folder as ``(path, line)``; none when it doesn't exist."""
    try:
        return spark.read.option("recursiveFileLookup", "true").text(path).select(
            F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    except AnalysisException:
        return spark.createDataFrame([], "path string, line string")


def _newest(spark: SparkSession, folder: str) -> str | None:
    """The newest version that has an entry in a folder, or None."""
    versions = read_files(spark, folder).select(F.regexp_extract("path", r"/version=([^/]+)/", 1).alias("v"))
    return versions.where("v <> ''").agg(F.max("v")).first()[0]


def latest_version(spark: SparkSession, root: str, day: str) -> str | None:
    """The newest complete archive version of a day, or None."""
    return _newest(spark, f"{root}/manifests/day={day}")


def _run_entries(spark: SparkSession, root: str) -> DataFrame:
    """``(run, path)``: the complete runs with the files that they moved records from."""
    return read_files(spark, f"{root}/runs").select(_path_part("run").alias("run"), F.col("line").alias("path"))


def complete_runs(spark: SparkSession, root: str) -> DataFrame:
    return _run_entries(spark, root).select("run").distinct()


def _path_part(name: str) -> Column:
    """The value of a partition folder in a file's path, empty where it has none."""
    return F.regexp_extract("path", f"/{name}=([^/]+)/", 1)


def _of_complete_runs(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """The lines without those that an unfinished run wrote."""
    runs = complete_runs(spark, root).unionByName(spark.range(1).select(F.lit("").alias("run")))
    return lines.withColumn("run", _path_part("run")).join(runs, "run", "left_semi").drop("run")


def complete_run(sources: DataFrame, root: str, run_ts: str) -> None:
    """Make a run's records visible and hide the files (``path``) that they came from, in one step."""
    spark = sources.sparkSession
    entry = sources.select(F.col("path").alias("value")).distinct().unionByName(spark.range(1).select(F.lit("").alias("value")))
    entry.coalesce(1).write.mode("errorifexists").text(f"{root}/runs/run={run_ts}")


def consumed_files(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Files (``path``) whose records are already elsewhere: in the newest archive version of their
    day, or where a complete run moved them."""
    moved = _run_entries(spark, root).where("path <> ''").select("path")
    return _archived_files(spark, root, day).unionByName(moved).distinct()


def _newest_manifests(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """``(day, version, path)``: what the newest complete archive version of each day consumed."""
    entries = read_files(spark, f"{root}/manifests" + (f"/day={day}" if day else "")).select(
        _path_part("day").alias("day"), _path_part("version").alias("version"), F.col("line").alias("path"))
    newest = entries.groupBy("day").agg(F.max("version").alias("version"))
    return entries.join(newest, ["day", "version"], "left_semi")


def _archived_files(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    return _newest_manifests(spark, root, day).where("path <> ''").select("path").distinct()


def replace_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write a dataset whole as a new version, then make it the current one; returns it as written.

    Readers see the old version until the new one is complete. Old versions stay.
    """
    version = run_stamp()
    out = f"{path}/data/version={version}"
    df.write.mode("errorifexists").format(fmt).options(**({"ignoreNullFields": "false"} if fmt == "json" else {})).save(out)
    df.sparkSession.range(1).select(F.lit(version).alias("value")).coalesce(1).write.mode("errorifexists").text(
        f"{path}/versions/version={version}")
    return df.sparkSession.read.schema(df.schema).format(fmt).load(out)


def current_dataset(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame | None:
    """The current version of a dataset written by :func:`replace_dataset`, or None before the first."""
    version = _newest(spark, f"{path}/versions")
    return spark.read.schema(schema).format(fmt).load(f"{path}/data/version={version}") if version else None


def append_daily(records: DataFrame, root: str) -> None:
    """Append landing records under their publication day (JSON lines, nulls kept,
    non-ASCII unescaped). ``records`` needs the six fields and ``day``."""
    landing.write_day_files(records, f"{root}/realtime", mode="append")


def read_realtime(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Unconsumed landing lines as ``(file_name, line, path)`` with logical file names."""
    base = f"{root}/realtime" + (f"/day={day}" if day else "")
    lines = _of_complete_runs(spark, root, read_files(spark, base))
    day_col = F.regexp_extract("path", r"/day=(\d{4}-\d{2}-\d{2})/", 1)
    lines = lines.withColumn("file_name", F.concat(F.lit("/realtime/news_"), day_col, F.lit(".json")))
    return lines.join(consumed_files(spark, root, day), "path", "left_anti")


def read_archive(spark: SparkSession, root: str, day: str) -> DataFrame:
    """A day's archived lines as ``(file_name, line, path)``: its newest complete version and
    the records of runs that are not yet part of it."""
    version = latest_version(spark, root, day)
    lines = _of_complete_runs(spark, root, read_files(spark, f"{root}/news_archive/day={day}/run=*")).join(
        consumed_files(spark, root, day), "path", "left_anti")
    if version is not None:
        lines = lines.unionByName(read_files(spark, f"{root}/news_archive/day={day}/version={version}"))
    return lines.select(F.lit(landing.archive_file(day)).alias("file_name"), "line", "path")


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """The archived lines of all days, as :func:`read_archive` gives them for one."""
    lines = read_files(spark, f"{root}/news_archive").withColumn("day", _path_part("day")).withColumn("version", _path_part("version"))
    versions = lines.where("version <> ''").join(
        _newest_manifests(spark, root).select("day", "version").distinct(), ["day", "version"], "left_semi")
    runs = _of_complete_runs(spark, root, lines.where("version = ''")).join(consumed_files(spark, root), "path", "left_anti")
    return versions.unionByName(runs).select(
        F.concat(F.lit("/news_archive/news_"), "day", F.lit(".json")).alias("file_name"), "line", "path")


def merge_archive(existing: DataFrame, day_records: DataFrame) -> DataFrame:
    """Bag union by column name of archived and new records (six fields)."""
    cols = schemas.LANDING_FIELDS
    return existing.select(*cols).unionByName(day_records.select(*cols), allowMissingColumns=True)


def archive_day(spark: SparkSession, root: str, day: str, run_ts: str, partitions: int | None = None) -> dict:
    """Merge a day's unconsumed landing files into a new archive version.

    Steps: read the newest archive version (old wrapped lines unwrapped) and
    the landing files not yet consumed; keep every line that parses to a JSON
    object as a six-field record; write the merged records as a new version
    (``partitions`` files; by default as many as the lines are read in); write the manifest of
    consumed files last, which makes the version current. The old version
    stays in place. Returns paths and counts, including unparsable lines.
    """
    root = root.rstrip("/")
    seen = _archived_files(spark, root, day)
    land = read_realtime(spark, root, day)
    land_files = land.select("path").distinct()
    archive_lines = read_archive(spark, root, day)
    migrated_files = archive_lines.where(F.col("path").contains("/run=")).select("path")
    lines = archive_lines.unionByName(land).select("file_name", "line")
    nonblank = lines.where(~landing.is_blank(F.col("line")))
    parsed = J.computed_once(nonblank.withColumn("_obj", landing.record_object(F.col("line"), F.col("file_name"))))
    bad = parsed.where(F.col("_obj").isNull()).select("file_name", "line")
    good = landing.parse_records(lines, keep_unparsed=False, unwrap=True)
    version = run_ts
    out = f"{root}/news_archive/day={day}/version={version}"
    (good.repartition(partitions) if partitions else good).write.mode("errorifexists").option("ignoreNullFields", "false").json(out)
    rejects = f"{root}/_rejects/archive/day={day}/version={version}"
    bad.write.mode("errorifexists").json(rejects)
    manifest = seen.unionByName(land_files).unionByName(migrated_files).distinct()
    manifest.select(F.col("path").alias("value")).coalesce(1).write.mode("errorifexists").text(
        f"{root}/manifests/day={day}/version={version}")
    return {"archive": out, "rejects": rejects, "version": version,
            "consumed": spark.read.text(f"{root}/manifests/day={day}/version={version}").where("value <> ''").count(),
            "unparsable": spark.read.json(rejects).count()
            if _list_files(spark, rejects).limit(1).count() else 0}


def migrate_jsonl(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load waiting ``*.json`` files of the incoming folders into their zones.

    ``lines`` holds ``(file_name, line)``. Lines are trimmed; blank ones are
    skipped; a line that is not one JSON object is reported with its file
    name. Files under ``/incoming/realtime/`` go to the realtime zone, others
    to the archive zone. Returns ``(loaded, rejected)``.
    """
    incoming = lines.where(F.col("file_name").rlike(r"^/incoming/(realtime|news_archive)/[^/]*\.json$"))
    zone = F.when(F.col("file_name").startswith("/incoming/realtime/"), F.lit("realtime")).otherwise(
        F.lit("archive"))
    trimmed = incoming.withColumn("line", strip_unicode(F.col("line"))).where(F.col("line") != "")
    with_obj = J.computed_once(trimmed.withColumn("_obj", J.parse_object(F.col("line"))).withColumn("zone", zone))
    rejected = with_obj.where(F.col("_obj").isNull()).select("file_name", "line")
    loaded = with_obj.where(F.col("_obj").isNotNull()).select(
        "zone", "file_name", *J.record_fields(F.col("_obj"), schemas.LANDING_FIELDS))
    return loaded, rejected


def write_migration(loaded: DataFrame, rejected: DataFrame, root: str, run_ts: str) -> None:
    """Add migrated records to their zones, where that zone's readers find them, and report rejects.

    A record's day is the one in its file's name, else that of its write date, else ``undated``.
    """
    named = F.regexp_replace(F.regexp_extract("file_name", r"/news_(\d{8})[^/]*$", 1), r"(\d{4})(\d{2})(\d{2})", "$1-$2-$3")
    dated = F.regexp_extract(F.coalesce("write_date", F.lit("")), r"^\d{4}-\d{2}-\d{2}", 0)
    days = F.coalesce(F.nullif(named, F.lit("")), F.nullif(dated, F.lit("")), F.lit("undated"))
    for zone, folder in (("realtime", "realtime"), ("archive", "news_archive")):
        (loaded.where(F.col("zone") == zone)
         .select(*schemas.LANDING_FIELDS, days.alias("day"), F.lit(run_ts).alias("run"))
         .write.mode("append").partitionBy("day", "run").option("ignoreNullFields", "false").json(f"{root}/{folder}"))
    rejected.write.mode("errorifexists").json(f"{root}/_rejects/migration/run={run_ts}")
    complete_run(loaded.sparkSession.createDataFrame([], "path string"), root, run_ts)


def scan_json(spark: SparkSession, path: str, whole_file: bool = False) -> DataFrame:
    """Ad-hoc read of JSON files with an inferred schema; ``whole_file`` reads one
    JSON document per file instead of one per line."""
    return spark.read.option("multiLine", str(whole_file).lower()).json(path)


def run_stamp(now: dt.datetime | None = None) -> str:
    return (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%dT%H%M%S%fZ")


def import_lines(lines: DataFrame, root: str, batch: str = "import") -> None:
    """Lay a table of ``(file_name, line)`` out as lake files, line by line unchanged.

    ``/realtime/news_D.json`` lines go to ``realtime/day=D/batch=<batch>``,
    ``/news_archive/news_D.json`` lines become archive version ``0`` of day D
    (with an empty manifest), and ``/incoming/...`` files keep their relative
    names under ``incoming`` (one folder per file). Files are only added.
    """
    root = root.rstrip("/")
    day = F.regexp_extract("file_name", landing.DAY_FILE, 2)
    zone = F.regexp_extract("file_name", landing.DAY_FILE, 1)
    rt = lines.where(zone == "realtime").select(day.alias("day"), F.lit(batch).alias("batch"),
                                                F.col("line").alias("value"))
    rt.write.mode("append").partitionBy("day", "batch").text(f"{root}/realtime")
    ar = lines.where(zone == "news_archive").select(day.alias("day"), F.lit("0").alias("version"),
                                                    F.col("line").alias("value"))
    ar.write.mode("append").partitionBy("day", "version").text(f"{root}/news_archive")
    (ar.select("day", "version", F.lit("").alias("value")).distinct()
     .write.mode("append").partitionBy("day", "version").text(f"{root}/manifests"))
    inc = lines.where(F.col("file_name").startswith("/incoming/")).select(
        F.col("file_name").alias("source_file"), F.col("line").alias("value"))
    inc.write.mode("append").partitionBy("source_file").text(f"{root}/incoming")
