"""Plain-Python statements of the payload and notification jobs, for tests.

They walk the rows one by one with the standard ``json`` module; the Spark
jobs must give the same rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

RECORD_KEYS = ["segment", "cod", "asset", "type", "part", "partAcum", "theoricalQty"]


def _parse(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _results(doc):
    if not isinstance(doc, dict):
        return None
    r = doc.get("results")
    return r if isinstance(r, list) else None


def explode(payload_rows):
    """payload_rows: iterable of (payload_id, payload). Returns (keys, rows)."""
    minpos = {}
    recs = []
    for pid, body in payload_rows:
        res = _results(_parse(body)) or []
        for i, rec in enumerate(res):
            rec = rec if isinstance(rec, dict) else {}
            for p, k in enumerate(rec):
                minpos[k] = min(minpos.get(k, 1 << 30), p)
            recs.append((pid, i, rec))
    found = sorted(minpos, key=lambda k: (minpos[k], k))
    keys = [k for k in RECORD_KEYS if k in minpos] + [k for k in found if k not in RECORD_KEYS]
    rows = [(pid, i, *[_text(rec.get(k)) for k in keys]) for pid, i, rec in recs]
    return keys, rows


def validation(payload_rows):
    out = []
    first = {}
    for pid, body in sorted(payload_rows):
        digest = hashlib.sha256(body.encode()).hexdigest()
        dup = first.get(digest)
        first.setdefault(digest, pid)
        doc = _parse(body)
        if doc is None or not isinstance(doc, dict):
            status = "invalid_json"
        elif _results(doc) is None:
            status = "no_results"
        elif not doc["results"]:
            status = "empty_results"
        else:
            status = "ok"
        records = len(doc["results"]) if status == "ok" else None
        incomplete = (
            sum(1 for r in doc["results"] if not (isinstance(r, dict) and all(k in r for k in RECORD_KEYS)))
            if status == "ok"
            else None
        )
        out.append((pid, status, records, incomplete, dup))
    return out


def late(payload_rows):
    out = []
    for pid, body, fetched in payload_rows:
        doc = _parse(body)
        if not isinstance(doc, dict) or not isinstance(doc.get("header"), dict):
            continue
        try:
            header_day = dt.datetime.strptime(doc["header"].get("date") or "", "%d/%m/%y").date()
        except ValueError:
            continue
        fetch_day = fetched.date()
        if header_day != fetch_day:
            out.append((pid, header_day, fetch_day, (fetch_day - header_day).days))
    return out


def _is_raw(key):
    return isinstance(key, str) and key.startswith("data/") and key.endswith(".parquet")


def _s3(rec, *path):
    cur = rec
    for p in path:
        if not isinstance(cur, dict):
            return None
        cur = cur.get(p)
    return cur


def landed(event_rows):
    out = []
    for eid, body in event_rows:
        doc = _parse(body)
        recs = doc.get("Records") if isinstance(doc, dict) else None
        for i, rec in enumerate(recs if isinstance(recs, list) else []):
            key = _s3(rec, "s3", "object", "key")
            if _is_raw(key):
                out.append((eid, i, _s3(rec, "s3", "bucket", "name"), key))
    return out


def decisions(event_rows):
    out = []
    for eid, body in event_rows:
        doc = _parse(body)
        recs = doc.get("Records") if isinstance(doc, dict) else None
        if not isinstance(recs, list):
            out.append((eid, 500, False, None, None, None))
            continue
        row = (eid, 200, False, None, None, len(recs))
        for rec in recs:
            bucket = _s3(rec, "s3", "bucket", "name")
            key = _s3(rec, "s3", "object", "key")
            if _is_raw(key):
                row = (eid, 200, True, bucket, key, len(recs))
                break
            if bucket is None or key is None:
                row = (eid, 500, False, None, None, None)
                break
        out.append(row)
    return out


def by_day(landed_rows):
    groups = {}
    for _eid, _pos, bucket, key in landed_rows:
        m = re.search(r"data_particao=([^/]*)", key.replace("%3D", "="))
        day = None
        if m and re.fullmatch(r"\d{4}-\d{2}-\d{2}", m.group(1)):
            try:
                day = dt.date.fromisoformat(m.group(1))
            except ValueError:
                day = None
        g = groups.setdefault((bucket, day), [0, set()])
        g[0] += 1
        g[1].add(key)
    return [(b, d, n, len(keys)) for (b, d), (n, keys) in groups.items()]
