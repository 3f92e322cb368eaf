"""Plain-Python statements of the message rules, for brute-force checks on small tables.

These follow the written rules directly, one message at a time; the Spark jobs
must agree with them row for row.
"""

from __future__ import annotations

import datetime as dt
import json
import re

REQUIRED = ("title", "writer", "write_date", "content", "url")
DATE_RE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\Z")


class _Dup(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def parse_object(text):
    """The dict of text that is exactly one JSON object without repeated keys, else None."""
    if text is None or text.startswith("﻿"):
        return None
    try:
        obj = json.loads(text, object_pairs_hook=_no_dups, parse_constant=_reject)
    except (ValueError, _Dup):
        return None
    return obj if isinstance(obj, dict) else None


def _reject(name):
    raise ValueError(name)


def message_date(text):
    m = DATE_RE.match(text)
    if not m:
        return None
    try:
        return dt.datetime(*[int(m.group(i)) for i in range(1, 7)])
    except ValueError:
        return None


def check(value):
    """(reason or None, parsed fields dict or None)."""
    if value is None:
        return "null_value", None
    obj = parse_object(value)
    if obj is None:
        return "bad_json", None
    if any(obj.get(k) is None for k in REQUIRED):
        return "missing_field", None
    if any(not isinstance(obj[k], str) for k in REQUIRED):
        return "wrong_type", None
    if "keywords" in obj and not (isinstance(obj["keywords"], list)
                                  and all(isinstance(x, str) for x in obj["keywords"])):
        return "wrong_type", None
    if "category" in obj and not (obj["category"] is None or isinstance(obj["category"], str)):
        return "wrong_type", None
    wd = message_date(obj["write_date"])
    if wd is None:
        return "bad_date", None
    fields = {k: obj[k] for k in ("title", "writer", "content", "url")}
    fields["write_date"] = wd
    fields["category"] = obj.get("category")
    fields["keywords"] = obj.get("keywords")
    return None, fields


def too_long(f, include_category=False):
    bad = len(f["title"]) > 200 or len(f["url"]) > 200 or len(f["writer"]) > 255
    if include_category and isinstance(f.get("category"), str):
        bad = bad or len(f["category"]) > 50
    return bad


def accepted(messages, stored_urls):
    """url -> (msg_id, fields, received_at) of the first acceptable message of each new URL."""
    out = {}
    for m in sorted(messages, key=lambda m: (m["received_at"], m["topic_partition"], m["msg_offset"])):
        reason, f = check(m["value"])
        if reason or too_long(f) or f["url"] in stored_urls or f["url"] in out:
            continue
        out[f["url"]] = (m["msg_id"], f, m["received_at"])
    return out
