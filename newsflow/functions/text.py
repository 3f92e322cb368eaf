"""Text column functions: white space, keyword replies, categories, terms, JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsflow import config

# A maximal run of Unicode letters or decimal digits.
TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def normalize_whitespace(col: Column) -> Column:
    """Collapse every run of Unicode white space to one space and trim the ends."""
    return F.trim(F.regexp_replace(col, r"(?U)\s+", " "))


def strip_unicode(col: Column) -> Column:
    """Remove surrounding Unicode white space (``trim`` removes only spaces)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def split_keywords(reply: Column) -> Column:
    """Split a comma-separated keyword reply: strip pieces, drop empty ones,
    keep order and repeats."""
    pieces = F.transform(F.split(reply, ","), strip_unicode)
    return F.filter(pieces, lambda p: p != "")


def coerce_category(col: Column, labels: tuple[str, ...] = config.CATEGORY_LABELS) -> Column:
    """The stripped value when it is exactly one of the labels, else the other label."""
    stripped = strip_unicode(col)
    return F.when(stripped.isin(*labels), stripped).otherwise(F.lit(config.OTHER_LABEL))


def terms(col: Column) -> Column:
    """Lower-cased maximal runs of letters or digits; empty for null text."""
    return F.coalesce(F.regexp_extract_all(F.lower(col), F.lit(TERM_PATTERN), 0),
                      F.array().cast("array<string>"))


def term_counts(found: Column) -> Column:
    """``(term, tf)`` of every distinct term in an array of terms, by term.

    Each row is counted by itself: the terms are sorted, and a term's last place less that of the
    term before it is its count. Memory depends on the longest text only, and nothing is shuffled.
    """
    def counted(ordered: Column) -> Column:
        last = F.filter(F.transform(ordered, lambda t, i: F.when(F.coalesce(F.get(ordered, i + 1) != t, F.lit(True)), i + 1)),
                        lambda i: i.isNotNull())
        return F.get(F.transform(F.array(last), lambda ends: F.transform(ends, lambda end, i: F.struct(
            F.get(ordered, end - 1).alias("term"),
            (end - F.coalesce(F.get(ends, i - 1), F.lit(0))).cast("long").alias("tf")))), 0)

    return F.get(F.transform(F.array(F.array_sort(found)), counted), 0)


def keyword_set(keywords: Column) -> Column:
    """Distinct keywords with surrounding white space removed, empty ones dropped;
    a null list is empty."""
    stripped = F.transform(F.coalesce(keywords, F.array().cast("array<string>")), strip_unicode)
    return F.array_distinct(F.filter(stripped, lambda k: k.isNotNull() & (k != "")))


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL, null when it has none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.lower(F.nullif(host, F.lit("")))


def to_json_text(*cols: Column) -> Column:
    """JSON object text of the columns, nulls kept as JSON null, non-ASCII literal."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def count_occurrences(text: Column, term: Column) -> Column:
    """Non-overlapping, left-to-right occurrences of a literal, non-empty term in the text.

    Lengths are in bytes, which a string knows; its characters would have to be counted for every term.
    """
    removed = F.replace(text, term, F.lit(""))
    return ((F.octet_length(text) - F.octet_length(removed)) / F.octet_length(term)).cast("long")
