"""History and current-batch reports against plain-Python readings of their rules."""

import math
import os

import pandas as pd
import pytest

from strata.plans import current, history
from tests.brute import WS, current_listings, norm_text, nulls_first_key, read, utrim
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]
TRACKED = ["name", "brewery_type", "city", "state_province", "country", "phone", "website_url", "address_1"]


def _f(name):
    return os.path.join(data_root(), name)


def _none(x):
    return None if (isinstance(x, float) and math.isnan(x)) or x is pd.NA else x


def _versions(folder):
    h = read(folder, "silver_history")
    h = h[h["execution_time"].notna()]
    best = {}
    for r in h.itertuples(index=False):
        vals = tuple(_none(getattr(r, c)) for c in TRACKED)
        k = (r.execution_time, r.id)
        if k not in best or nulls_first_key(vals) < nulls_first_key(best[k]):
            best[k] = vals
    stamps = sorted({k[0] for k in best})
    return best, stamps


@pytest.mark.parametrize("name", FOLDERS)
def test_scd2(spark, name):
    folder = _f(name)
    best, stamps = _versions(folder)
    by_id = {}
    for (t, i), v in best.items():
        by_id.setdefault(i, {})[t] = v
    want = set()
    for i, seen in by_id.items():
        start = None
        for n, t in enumerate(stamps):
            v = seen.get(t)
            prev = seen.get(stamps[n - 1]) if n > 0 else None
            if v is not None and (prev is None or prev != v):
                start = (t, v)
            nxt = seen.get(stamps[n + 1]) if n + 1 < len(stamps) else None
            if v is not None and (n + 1 == len(stamps) or nxt != v):
                valid_to = stamps[n + 1] if n + 1 < len(stamps) else None
                want.add((i, *start[1], start[0], valid_to, valid_to is None))
    got = {tuple(r) for r in history.history_scd2(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_closures(spark, name):
    folder = _f(name)
    best, stamps = _versions(folder)
    ti = TRACKED.index("brewery_type")
    want = set()
    by_id = {}
    for (t, i), v in best.items():
        by_id.setdefault(i, {})[t] = v[ti]
    norm = lambda x: None if x is None else utrim(x).lower()
    for i, seen in by_id.items():
        prev_t = None
        for n, t in enumerate(stamps):
            if t in seen:
                if prev_t is not None and norm(seen[t]) == "closed" and norm(seen[prev_t]) != "closed":
                    want.add((t, i, "closed", seen[prev_t]))
                prev_t = t
            elif n > 0 and stamps[n - 1] in seen:
                want.add((t, i, "vanished", seen[stamps[n - 1]]))
    got = {tuple(r) for r in history.closures_timeline(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_whitespace_anomalies(spark, name):
    folder = _f(name)
    h = read(folder, "silver_history")
    odd_ws = set(WS) - {" "}
    want = {}
    for c in h.columns:
        if c in ("execution_time", "longitude", "latitude"):
            continue
        for t, v in zip(h["execution_time"], h[c]):
            if v is None or not isinstance(v, str) or v == "":
                continue
            if v[0] in odd_ws or v[-1] in odd_ws:
                want.setdefault((t, c), []).append(v)
    want = {k: (len(v), tuple(sorted(set(v))[:3])) for k, v in want.items()}
    got = {(r.execution_time, r.column): (r.padded, tuple(r.examples))
           for r in history.whitespace_anomalies(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_normalized_gold_counts(spark, name):
    folder = _f(name)
    cur = current_listings(folder)
    counts = {}
    for r in cur.itertuples():
        k = tuple((lambda x: None if x is None or x == "" else x)(utrim(_none(getattr(r, c))).lower()
                  if _none(getattr(r, c)) is not None else None) for c in ("brewery_type", "state_province", "city"))
        counts.setdefault(k, set()).add(r.id)
    want = {k: len(v) for k, v in counts.items()}
    rows = current.normalized_gold_counts(spark, folder).collect()
    assert {(r.brewery_type, r.state_province, r.city): r.listings for r in rows} == want
    assert [r.listings for r in rows] == sorted([r.listings for r in rows], reverse=True)


def _hav(la1, lo1, la2, lo2):
    p1, p2 = math.radians(la1), math.radians(la2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, a)))


@pytest.mark.parametrize("name", FOLDERS)
def test_geo_outliers_and_imputation(spark, name):
    folder = _f(name)
    cur = current_listings(folder)
    ok = lambda la, lo: la is not None and lo is not None and -90 <= la <= 90 and -180 <= lo <= 180
    groups = {}
    for r in cur.itertuples():
        la, lo = _none(r.latitude), _none(r.longitude)
        if ok(la, lo):
            groups.setdefault((_none(r.country), _none(r.state_province)), []).append((la, lo))
    med = {k: (pd.Series([p[0] for p in v]).median(), pd.Series([p[1] for p in v]).median()) for k, v in groups.items()}
    want = {}
    for r in cur.itertuples():
        la, lo = _none(r.latitude), _none(r.longitude)
        if la is None or lo is None:
            continue
        if not ok(la, lo):
            want[r.id] = (None, "out_of_range")
        else:
            m = med[(_none(r.country), _none(r.state_province))]
            d = _hav(la, lo, m[0], m[1])
            if d > 1000:
                want[r.id] = (round(d, 6), "far")
    got = {r.id: (None if r.distance_km is None else round(r.distance_km, 6), r.reason)
           for r in current.geo_outliers(spark, folder).collect()}
    assert got == want

    cities = {}
    for r in cur.itertuples():
        la, lo = _none(r.latitude), _none(r.longitude)
        if ok(la, lo):
            cities.setdefault((_none(r.country), _none(r.state_province), _none(r.city)), []).append((la, lo))
    got = {r.id: r for r in current.impute_missing_coordinates(spark, folder).collect()}
    for r in cur.itertuples():
        la, lo = _none(r.latitude), _none(r.longitude)
        g = got[r.id]
        if la is not None and lo is not None:
            assert (g.latitude, g.longitude, g.imputed) == (la, lo, False)
        else:
            pts = cities.get((_none(r.country), _none(r.state_province), _none(r.city)))
            if pts:
                assert g.imputed and math.isclose(g.latitude, sum(p[0] for p in pts) / len(pts))
            else:
                assert (g.latitude, g.longitude, g.imputed) == (None, None, False)


@pytest.mark.parametrize("name", FOLDERS)
def test_website_hosts_and_suffixes(spark, name):
    folder = _f(name)
    cur = current_listings(folder)
    hosts = {}
    for r in cur.itertuples():
        u = _none(r.website_url)
        if u is None:
            continue
        rest = u.split("://", 1)[1] if "://" in u else u
        for ch in "/?#:":
            rest = rest.split(ch, 1)[0]
        h = utrim(rest).lower()
        if h.startswith("www."):
            h = h[4:]
        if h:
            hosts.setdefault(h, []).append(_none(r.country))
    want = {h: (len(v), len({c for c in v if c is not None})) for h, v in hosts.items()}
    got = {r.host: (r.listings, r.countries) for r in current.website_domain_counts(spark, folder).collect()}
    assert got == want

    suf = {}
    for r in cur.itertuples():
        n = norm_text(r.name)
        parts = n.split(" ")
        s = " ".join(parts[-2:]) if len(parts) >= 2 else n
        suf[(_none(r.brewery_type), s)] = suf.get((_none(r.brewery_type), s), 0) + 1
    got = {(r.brewery_type, r.suffix): r.listings for r in current.name_suffix_profile(spark, folder).collect()}
    assert got == suf


@pytest.mark.parametrize("name", FOLDERS)
def test_approximate_queries_within_bounds(spark, name):
    folder = _f(name)
    h = read(folder, "silver_history")
    exact = h.groupby(h["country"].astype(object).where(h["country"].notna(), None), dropna=False)["id"].nunique()
    got = {r.country: r.approx_ids for r in history.approx_distinct_ids_by_country(spark, folder).collect()}
    assert set(got) == set(None if pd.isna(k) else k for k in exact.index)
    for k, v in exact.items():
        k = None if pd.isna(k) else k
        assert abs(got[k] - v) <= (10 if v < 100 else 0.10 * v)

    n = len(h)
    counts = h[h["city"].notna()].groupby("city").size()
    got = {r.city: r.approx_rows for r in history.approx_city_heavy_hitters(spark, folder).collect()}
    for c, v in counts.items():
        if v >= 0.02 * n:
            assert c in got
        if v < 0.015 * n:
            assert c not in got
    for c, v in got.items():
        assert abs(v - counts[c]) <= 0.005 * n

    cur = h[h["execution_time"] == h["execution_time"].dropna().max()]
    c = sorted(cur.groupby(["country", "state_province", "city"], dropna=False).size().tolist())
    for r in current.approx_listing_quantiles(spark, folder).collect():
        ranks = [i + 1 for i, x in enumerate(c) if x == r.value]
        target = math.ceil(r.q * len(c))
        assert any(abs(k - target) <= 0.01 * len(c) + 1 for k in ranks)


@pytest.mark.parametrize("name", FOLDERS)
def test_type_transitions(spark, name):
    folder = _f(name)
    best, stamps = _versions(folder)
    ti = TRACKED.index("brewery_type")
    norm = lambda x: None if x is None or utrim(x) == "" else utrim(x).lower()
    by_id = {}
    for (t, i), v in best.items():
        by_id.setdefault(i, []).append((t, norm(v[ti])))
    want = {}
    for i, seen in by_id.items():
        seen.sort()
        for (t0, a), (t1, b) in zip(seen, seen[1:]):
            if a != b:
                want[(t1, a, b)] = want.get((t1, a, b), 0) + 1
    got = {(r.execution_time, r.from_type, r.to_type): r.listings
           for r in history.listing_type_transitions(spark, folder).collect()}
    assert got == want
