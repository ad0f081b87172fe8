"""Plain-Python versions of the parsing rules, used as brute-force references in tests."""

import datetime as dt
import json
import re

FIELDS = [
    ("stream_id", "string"), ("current_view", "bigint"), ("stream_created_time", "timestamp"),
    ("game_name", "string"), ("broadcaster_id", "bigint"), ("broadcaster_name", "string"),
    ("delay_settings", "string"), ("follower_number", "bigint"), ("partner_status", "string"),
    ("broadcaster_language", "string"), ("total_view_broadcaster", "bigint"), ("language", "string"),
    ("broadcaster_created_time", "timestamp"), ("playback_bitrate", "double"), ("source_resolution", "string"),
]
ALL_FIELDS = FIELDS + [("crawl_time", "timestamp")]
NAME = re.compile(r"^.{4}([0-9]{4}-[0-9]{2}-[0-9]{2}).([0-9]{2}).([0-9]{2}).([0-9]{2}).*$")
INT_MIN, INT_MAX = -(2 ** 63), 2 ** 63 - 1


def crawl_time(name):
    m = NAME.match(name)
    if not m:
        return None
    try:
        return dt.datetime.strptime(f"{m[1]}T{m[2]}:{m[3]}:{m[4]}", "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def _typed(v, kind):
    """(ok, value) for one crawl-file field."""
    if v in ("", "-1"):
        return True, None
    if kind == "bigint":
        if re.fullmatch(r"-?[0-9]+", v) and INT_MIN <= int(v) <= INT_MAX:
            return True, int(v)
        return False, None
    if kind == "double":
        if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
            return True, float(v)
        return False, None
    if kind == "timestamp":
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z", v):
            try:
                return True, dt.datetime.strptime(v, "%Y-%m-%dT%H:%M:%SZ")
            except ValueError:
                return False, None
        return False, None
    return True, v


def parse_line(file_name, line):
    """('blank', None) | ('good', row tuple of 16) | (reason, None); also the line without CR."""
    text = line[:-1] if line.endswith("\r") else line
    if re.fullmatch(r"[ \t]*", text):
        return "blank", None, text
    ct = crawl_time(file_name)
    if ct is None:
        return "no_time", None, text
    parts = text.split("\t")
    if len(parts) != 15:
        return "field_count", None, text
    values = []
    for v, (_, kind) in zip(parts, FIELDS):
        ok, val = _typed(v, kind)
        if not ok:
            return "bad_value", None, text
        values.append(val)
    if values[0] is None:
        return "missing_key", None, text
    return "good", tuple(values) + (ct,), text


def _json_text(v):
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def _instant(v):
    if not isinstance(v, str):
        return None
    try:
        t = dt.datetime.fromisoformat(v)
    except ValueError:
        return None
    if t.tzinfo is None:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def decode_value(value):
    """(reason or None, row tuple of 16 or None) for one topic message value."""
    if value is None:
        return "not_object", None
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_object", None
    if not isinstance(obj, dict):
        return "not_object", None
    row = []
    for name, kind in ALL_FIELDS:
        v = obj.get(name)
        if v is None:
            row.append(None)
        elif kind == "string":
            row.append(v if isinstance(v, str) else _json_text(v))
        elif kind == "bigint":
            row.append(v if isinstance(v, int) and not isinstance(v, bool) and INT_MIN <= v <= INT_MAX else None)
        elif kind == "double":
            row.append(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
        else:
            row.append(_instant(v))
    if row[0] is None or row[-1] is None:
        return "missing_key", None
    return None, tuple(row)
