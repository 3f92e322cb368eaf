"""Date parsing and rendering as column expressions.

All timestamps are publisher wall clock without zone (``TIMESTAMP_NTZ``). An
offset in the text is dropped, never applied, so that the day of an article
never shifts. Parsing builds the value from its fields with
``try_make_timestamp_ntz``, which rejects impossible calendar times and does not
depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsflow import config

# yyyy-MM-dd HH:mm:ss or yyyy-MM-ddTHH:mm:ss, optionally followed by Z or ±HH:MM.
MESSAGE_DATE_PATTERN = (r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):([0-5]\d)"
                        r"(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z")

# yyyy-MM-dd HH:mm:ss exactly.
STRICT_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"

# RFC 822 date with weekday and numeric offset, e.g. "Wed, 07 May 2025 01:21:12 +0900".
RFC822_PATTERN = (r"^[A-Za-z]{3},\s*(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+"
                  r"(\d{1,2}):(\d{2})(?::(\d{2}))?\s+[+-]\d{4}$")

# ISO 8601 date, optional time with optional fraction, optional offset.
ISO8601_PATTERN = (r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d{1,6})?)?)?"
                   r"(?:Z|[+-]\d{2}(?::?\d{2})?)?$")

# English month abbreviations of RFC 822, January first.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def _int(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).try_cast("int")


def _fields_to_ntz(y, mo, d, h, mi, s) -> Column:
    return F.try_make_timestamp_ntz(y, mo, d, h, mi, s)


def parse_message_date(text: Column) -> Column:
    """Wall-clock timestamp of a message date; null unless it has an accepted form
    and names a real calendar time."""
    p = MESSAGE_DATE_PATTERN
    ok = text.rlike(p)
    ts = _fields_to_ntz(_int(text, p, 1), _int(text, p, 2), _int(text, p, 3),
                        _int(text, p, 4), _int(text, p, 5), _int(text, p, 6))
    return F.when(ok, ts)


def parse_strict(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` naming a real time, else null."""
    p = STRICT_DATE_PATTERN
    ts = _fields_to_ntz(_int(text, p, 1), _int(text, p, 2), _int(text, p, 3),
                        _int(text, p, 4), _int(text, p, 5), _int(text, p, 6))
    return F.when(text.rlike(p), ts)


def parse_rfc822(text: Column) -> Column:
    p = RFC822_PATTERN
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]),
                             F.lower(F.regexp_extract(text, p, 2))).cast("int")
    sec = F.coalesce(F.nullif(F.regexp_extract(text, p, 6), F.lit("")), F.lit("0")).try_cast("int")
    ts = _fields_to_ntz(_int(text, p, 3), F.nullif(month, F.lit(0)), _int(text, p, 1),
                        _int(text, p, 4), _int(text, p, 5), sec)
    return F.when(text.rlike(p), ts)


def parse_iso8601(text: Column) -> Column:
    p = ISO8601_PATTERN

    def opt(group: int, default: str) -> Column:
        return F.coalesce(F.nullif(F.regexp_extract(text, p, group), F.lit("")), F.lit(default))

    seconds = F.concat(opt(6, "0"), opt(7, ".0")).try_cast("decimal(16,6)")
    ts = _fields_to_ntz(_int(text, p, 1), _int(text, p, 2), _int(text, p, 3),
                        opt(4, "0").try_cast("int"), opt(5, "0").try_cast("int"), seconds)
    return F.when(text.rlike(p), ts)


def parse_published(published: Column, mode: Column | str,
                    now: dt.datetime | str = "2025-06-01 00:00:00") -> Column:
    """Feed publication date under a publisher's date mode.

    Absent dates become the default date. ``strict`` takes only
    ``yyyy-MM-dd HH:mm:ss`` and uses ``now`` for anything else; ``lenient`` takes
    RFC 822 or ISO 8601, keeps the wall clock and gives null for anything else.
    """
    mode_col = F.lit(mode) if isinstance(mode, str) else mode
    now_col = F.lit(str(now)).cast("timestamp_ntz")
    default = F.lit(config.DEFAULT_PUBLISHED).cast("timestamp_ntz")
    strict = F.coalesce(parse_strict(published), now_col)
    lenient = F.coalesce(parse_rfc822(published), parse_iso8601(published))
    return (F.when(published.isNull(), default)
            .when(mode_col == "strict", strict)
            .otherwise(lenient))


def search_form(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` rendering used by the search index."""
    return F.date_format(ts, config.SEARCH_DATE_FORMAT)


def landing_form(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` rendering used by landing records and messages."""
    return F.date_format(ts, config.LANDING_DATE_FORMAT)


def day_key(ts: Column) -> Column:
    return F.date_format(ts, config.DAY_FORMAT)


def hour_of(date_text: Column) -> Column:
    """Characters 12 and 13 of a date string: '' for short strings, null for null."""
    return F.substring(date_text, 12, 2)
