"""A plain-Python reading of the drop-file rules, used as the tests' reference."""

from __future__ import annotations

import datetime as dt
import re


def split_fields(text):
    """Split on commas outside quotes; None for an unclosed quote."""
    fields, cur, inside = [], [], False
    for ch in text:
        if ch == '"':
            inside = not inside
            cur.append(ch)
        elif ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if inside:
        return None
    fields.append("".join(cur))
    out = []
    for f in fields:
        f = f.strip(" ")
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def id_value(s):
    if re.fullmatch(r"[0-9]+", s) and int(s) < 2 ** 63:
        return int(s)
    return None


def parse_time(s):
    if re.fullmatch(r"[0-9]+", s):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(s))
    for fmt, pat in (("%Y-%m-%d %H:%M:%S", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"),
                     ("%Y-%m-%dT%H:%M:%SZ", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z")):
        if re.fullmatch(pat, s):
            try:
                return dt.datetime.strptime(s, fmt)
            except ValueError:
                return None
    return None


def body(lines):
    for line_id, batch, line_no, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        if line_no == 1 or text == "":
            continue
        yield line_id, batch, line_no, text


def parse_ratings(lines):
    out = []
    for line_id, batch, line_no, text in body(lines):
        f = split_fields(text)
        vals, err = (None, None, None, None), None
        if f is None:
            err = "malformed"
        elif len(f) != 4:
            err = "field_count"
        elif id_value(f[0]) is None:
            err = "bad_user"
        elif id_value(f[1]) is None:
            err = "bad_movie"
        elif not (re.fullmatch(r"[0-9]+(\.[0-9]+)?", f[2]) and 0.5 <= float(f[2]) <= 5.0
                  and float(f[2]) * 2 == int(float(f[2]) * 2)):
            err = "bad_rating"
        elif parse_time(f[3]) is None:
            err = "bad_time"
        else:
            vals = (id_value(f[0]), id_value(f[1]), float(f[2]), parse_time(f[3]))
        out.append((line_id, batch, line_no) + vals + (err,))
    return out


def parse_catalog(lines):
    out = []
    for line_id, batch, line_no, text in body(lines):
        f = split_fields(text)
        vals, err = (None, None, None), None
        if f is None:
            err = "malformed"
        elif len(f) != 3:
            err = "field_count"
        elif id_value(f[0]) is None:
            err = "bad_id"
        elif f[1] == "":
            err = "empty_title"
        else:
            vals = (id_value(f[0]), f[1], f[2])
        out.append((line_id, batch, line_no) + vals + (err,))
    return out
