"""The landing and archive zones: day files of JSON lines.

Zones, relative to a lake root:

- ``/realtime/news_yyyy-MM-dd.json``: landing records, filed under the day of
  the article's publication date;
- ``/news_archive/news_yyyy-MM-dd.json``: archived days; old lines wrap the
  record as ``{"value": "<record JSON>"}``;
- ``/incoming/realtime/`` and ``/incoming/news_archive/``: files waiting for
  migration.

Lines are read as text and parsed with the fixed six-field schema; a field
missing or of another JSON type is null, and a line that is not a JSON object
gives an all-null record (it still counts as a record of its day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow import schemas
from newsflow.functions import json_fields as J
from newsflow.functions.text import strip_unicode

REALTIME_FILE = r"^/realtime/news_(\d{4}-\d{2}-\d{2})\.json$"
ARCHIVE_FILE = r"^/news_archive/news_(\d{4}-\d{2}-\d{2})\.json$"
DAY_FILE = r"^/(realtime|news_archive)/news_(\d{4}-\d{2}-\d{2})\.json$"


def realtime_file(day: str) -> str:
    return f"/realtime/news_{day}.json"


def archive_file(day: str) -> str:
    return f"/news_archive/news_{day}.json"


def read_lines(spark: SparkSession, root: str, pattern: str = "*/*") -> DataFrame:
    """Lines of the lake's files as ``(file_name, line)``, file_name relative to root."""
    root = root.rstrip("/")
    df = spark.read.text(f"{root}/{pattern}")
    rel = F.regexp_extract(F.col("_metadata.file_path"),
                           r"(/(?:realtime|news_archive|incoming)/.*)$", 1)
    return df.select(rel.alias("file_name"), F.col("value").alias("line"))


def is_blank(line: Column) -> Column:
    return F.coalesce(strip_unicode(line) == "", F.lit(True))


def file_day(file_name: Column, pattern: str = DAY_FILE, group: int = 2) -> Column:
    """The date in a day file's name, null for other files."""
    return F.try_to_date(F.nullif(F.regexp_extract(file_name, pattern, group), F.lit("")), "yyyy-MM-dd")


def record_object(line: Column, file_name: Column | None = None) -> Column:
    """VARIANT record of a line; archive lines ``{"value": "<text>"}`` are unwrapped.

    Unwrapping applies to archive-zone files only (when ``file_name`` is given
    and lies in ``/news_archive/``).
    """
    obj = J.parse_object(line)
    if file_name is None:
        return obj
    wrapped = (file_name.startswith("/news_archive/")
               & F.coalesce(J.json_type(obj) == "OBJECT<value: STRING>", F.lit(False)))
    return F.when(wrapped, J.parse_object(J.string_field(obj, "value"))).otherwise(obj)


def parse_records(lines: DataFrame, keep_unparsed: bool = True, unwrap: bool = False,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Landing records of non-blank lines with the six typed fields.

    With ``keep_unparsed`` a line that is not a JSON object gives an all-null
    record; otherwise it is skipped. ``extra`` names input columns to keep.
    """
    kept = lines.where(~is_blank(F.col("line")))
    obj = record_object(F.col("line"), F.col("file_name") if unwrap else None)
    df = J.computed_once(kept.withColumn("_obj", obj))
    if not keep_unparsed:
        df = df.where(F.col("_obj").isNotNull())
    return df.select(*extra, *J.record_fields(F.col("_obj"), schemas.LANDING_FIELDS))


def scan_day(lines: DataFrame, day: str) -> DataFrame:
    """One day's landing file with the fixed schema, selected by file name."""
    day_lines = lines.where(F.col("file_name") == realtime_file(day))
    return parse_records(day_lines, keep_unparsed=True)


def scan_landing(lines: DataFrame) -> DataFrame:
    """Every realtime landing file (name ending in .json), with file name."""
    rt = lines.where(F.col("file_name").startswith("/realtime/") & F.col("file_name").endswith(".json"))
    return parse_records(rt, keep_unparsed=True, extra=("file_name",))


def day_records(lines: DataFrame, zones: tuple[str, ...] = ("realtime", "news_archive"),
                keep_unparsed: bool = True) -> DataFrame:
    """Records of day files of the given zones with ``day`` and ``zone``; archive lines unwrapped."""
    zone = F.regexp_extract("file_name", DAY_FILE, 1)
    df = (lines.withColumn("zone", F.nullif(zone, F.lit("")))
          .where(F.col("zone").isin(*zones))
          .withColumn("day", file_day(F.col("file_name"))))
    return parse_records(df, keep_unparsed=keep_unparsed, unwrap=True,
                         extra=("file_name", "zone", "day"))


def write_day_files(records: DataFrame, root: str, mode: str = "append") -> None:
    """Append landing records as JSON lines partitioned by publication day.

    ``records`` needs the six landing fields and a ``day`` string column. Nulls
    are written as JSON null and non-ASCII text unescaped.
    """
    (records.select(*schemas.LANDING_FIELDS, "day")
     .write.mode(mode).partitionBy("day")
     .option("ignoreNullFields", "false")
     .json(root))
