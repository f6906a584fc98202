"""Brute-force Python versions of query semantics, for small inputs only."""

from __future__ import annotations

import json
import re

import pandas as pd

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace() and not (0x1C <= c <= 0x1F))


def utrim(s):
    return None if s is None else s.strip(WS)


def norm_text(s):
    if s is None:
        return None
    return re.sub(f"[{re.escape(WS)}]+", " ", utrim(s).lower())


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def parse_record(text):
    """(valid, fields) as the snapshot contract defines them."""
    try:
        v = json.loads(text)
    except Exception:
        return False, "not_json", None
    if not isinstance(v, dict):
        return False, "not_object", None
    if v.get("id") is None:
        return False, "missing_id", None
    return True, None, v


def nulls_first_key(values):
    return tuple((x is not None, x if x is not None else "") for x in values)


def read(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def current_listings(folder):
    h = read(folder, "silver_history")
    m = h["execution_time"].dropna().max()
    cur = h[h["execution_time"] == m]
    cols = list(h.columns)
    rows = {}
    for r in cur.itertuples(index=False):
        t = tuple(None if (isinstance(x, float) and pd.isna(x)) else x for x in r)
        k = t[0]
        key = nulls_first_key(t)
        if k not in rows or key < rows[k][0]:
            rows[k] = (key, t)
    return pd.DataFrame([v[1] for v in rows.values()], columns=cols)

