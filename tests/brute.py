"""Brute-force, one-record-at-a-time versions of the core operators.

They follow the written rules directly in plain Python, with none of the
Spark code, and serve as the expected results in tests.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal, InvalidOperation

MAX_EPOCH_MS = 9_223_372_036_854_775
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$")
NUMBER = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


class Num(str):
    """A JSON number, kept as its text."""


class Obj(list):
    """A JSON object as its (key, value) pairs, in order."""


def _loads(text):
    return json.loads(text, parse_int=Num, parse_float=Num, parse_constant=lambda s: None,
                      object_pairs_hook=Obj)


def _compact(v) -> str:
    if isinstance(v, Obj):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(x) for k, x in v) + "}"
    if isinstance(v, list):
        return "[" + ",".join(_compact(x) for x in v) + "]"
    if isinstance(v, Num):
        return str(v)
    if v is True:
        return "true"
    if v is False:
        return "false"
    if v is None:
        return "null"
    return json.dumps(v, ensure_ascii=False)


def parse(value):
    """Dict of field -> text for a JSON object message, else None."""
    if value is None:
        return None
    try:
        obj = _loads(value)
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, Obj):
        return None
    out = {}
    for k, v in obj:
        out[k] = None if v is None else (v if isinstance(v, str) and not isinstance(v, Num) else _compact(v))
    return out


def to_long(text):
    if text is None or not NUMBER.match(text):
        return None
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    n = int(d)  # truncates toward zero
    return n if -(2 ** 63) <= n < 2 ** 63 else None


def event_ms(fields):
    """(ms or None, source)."""
    if "cqtq" in fields:
        ms = to_long(fields["cqtq"])
        source = "cqtq"
    else:
        source = "@timestamp"
        ts = fields.get("@timestamp")
        ms = None
        if ts is not None and ISO.match(ts):
            try:
                dt = datetime.strptime(ts[:-1], "%Y-%m-%dT%H:%M:%S.%f").replace(tzinfo=timezone.utc)
                ms = int(dt.timestamp() * 1000)
            except ValueError:
                ms = None
    if ms is None or ms < 0 or ms > MAX_EPOCH_MS:
        return None, source
    return ms, source


def contains(text, needle):
    if text is None:
        return False
    if text.startswith("["):
        try:
            arr = json.loads(text)
            if isinstance(arr, list):
                return any((x if isinstance(x, str) else _compact(x)) == needle for x in arr)
        except ValueError:
            pass
    return needle in text


def route(fields, type_needle="custom_ats_2", cg_needle="us-ga-atlanta"):
    if fields is None:
        return "exclude"
    ok = contains(fields.get("type"), type_needle) and contains(fields.get("cachegroup"), cg_needle)
    return "include" if ok else "exclude"


def epoch_ms_of(ts) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return round(ts.timestamp() * 1000)


def timed(rows):
    """Rows (tp, offset, broker_time, value) -> list of dicts for timed records."""
    out = []
    for tp, off, bt, value in rows:
        f = parse(value)
        if f is None:
            continue
        ms, src = event_ms(f)
        if ms is None:
            continue
        out.append({"tp": tp, "off": off, "bt": bt, "bt_ms": epoch_ms_of(bt), "value": value, "f": f,
                    "ms": ms, "src": src, "win": ms - ms % 60000})
    return out


def windowed(records, tags, action="count", field=None):
    """{(win, *tags): (n, total)} for one metric."""
    acc = defaultdict(lambda: [0, 0])
    for r in records:
        vals = [r["f"].get(t) for t in tags]
        if any(v is None for v in vals):
            continue
        m = None
        if action != "count":
            m = to_long(r["f"].get(field))
            if m is None:
                continue
        a = acc[(r["win"], *vals)]
        a[0] += 1
        a[1] += m or 0
    out = {}
    for k, (n, total) in acc.items():
        if action == "count":
            out[k] = (n, None, float(n))
        else:
            t = total if -(2 ** 63) <= total < 2 ** 63 else None
            v = None if t is None else (float(t) if action == "sum" else t / n)
            out[k] = (n, t, v)
    return out


def latest_lookup(records, lookups):
    """{(lookup, key): value} by arrival order (broker time, partition, offset)."""
    best, first = {}, {}
    for r in records:  # a repeated delivery is the same message: its first arrival counts
        first[r["tp"], r["off"]] = min(r["bt_ms"], first.get((r["tp"], r["off"]), r["bt_ms"]))
    for r in records:
        for name, kf, vf in lookups:
            k, v = r["f"].get(kf), r["f"].get(vf)
            if k is None or v is None:
                continue
            order = (first[r["tp"], r["off"]], r["tp"], r["off"])
            cur = best.get((name, k))
            if cur is None or order > cur[0]:
                best[(name, k)] = (order, v)
    return {k: v for k, (_, v) in best.items()}


def ewma(counts, alpha, seconds):
    rate, out = 0.0, []
    for c in counts:
        rate = rate + alpha * (c / seconds - rate)
        out.append(rate)
    return out


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-300)
    return a == b


def current_by_offset(rows, key_cols):
    """Row with the highest ``msg_offset`` per key."""
    cur = {}
    for r in rows:
        k = tuple(r[c] for c in key_cols)
        if k not in cur or r["msg_offset"] > cur[k]["msg_offset"]:
            cur[k] = r
    return cur


def parse_series(series, specs):
    """(measurement, [(tag, value)] or None, known metric)."""
    meas = series.split(",", 1)[0]
    spec = specs.get(meas)
    if spec is None:
        return meas, None, False
    tags = spec["tags"]
    pat = "^" + re.escape(meas) + "".join(
        "," + re.escape(t) + "=" + ("(.*?)" if i < len(tags) - 1 else "(.*)") for i, t in enumerate(tags)) + ",$"
    m = re.match(pat, series, re.S)
    return meas, (None if m is None else [(t, m.group(i + 1)) for i, t in enumerate(tags)]), True


def enrich(tags, group_by, lookup_specs, current):
    """(appended pairs, [(lookup, key)]) for one row's tags."""
    appended, used = [], []
    if tags is None:
        return appended, used
    pairs = list(tags)
    for name in group_by:
        spec = lookup_specs[name]
        names = [t for t, _ in pairs]
        if spec["key_field"] in names and spec["value_field"] not in names:
            key = dict(pairs)[spec["key_field"]]
            value = None if key is None else current.get((name, key))
            appended.append((spec["value_field"], value))
            used.append((name, key))
            pairs.append((spec["value_field"], value))
    return appended, used


def escape(s, chars):
    return "".join("\\" + c if c in chars else c for c in s)


def series_key(measurement, tags):
    return escape(measurement, ", ") + "".join(
        "," + escape(k, ",= ") + "=" + escape(v, ",= ") for k, v in tags if v is not None and v != "")
