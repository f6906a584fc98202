"""Raw snapshot, crawl and roster queries against plain-Python readings of their rules."""

import json
import os

import pytest

from strata.plans import crawls, jobs, roster, snapshots
from strata.schemas import RECORD_FIELDS
from tests.brute import parse_record, read
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _f(name):
    return os.path.join(data_root(), name)


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def _coord(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("name", FOLDERS)
def test_snapshot_parse(spark, name):
    folder = _f(name)
    got = {(r.snapshot, r.pos): r for r in snapshots.snapshot_parse(spark, folder).collect()}
    raw = read(folder, "bronze_records")
    assert len(got) == len(raw)
    for r in raw.itertuples():
        ok, _, v = parse_record(r.record)
        g = got[(r.snapshot, r.pos)]
        assert g.valid == ok
        for f in RECORD_FIELDS:
            want = None if not ok else (_coord(v.get(f)) if f in ("longitude", "latitude") else _text(v.get(f)))
            assert getattr(g, f) == want, (r.snapshot, r.pos, f)


@pytest.mark.parametrize("name", FOLDERS)
def test_quarantine_reasons(spark, name):
    folder = _f(name)
    got = {(r.snapshot, r.pos): r.reason for r in jobs.quarantine_malformed_records(spark, folder).collect()}
    want = {}
    for r in read(folder, "bronze_records").itertuples():
        ok, reason, _ = parse_record(r.record)
        if not ok:
            want[(r.snapshot, r.pos)] = reason
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_schema_drift(spark, name):
    folder = _f(name)
    got = {(r.snapshot, r.field): (r.present, r.null_values, r.expected)
           for r in snapshots.schema_drift_by_snapshot(spark, folder).collect()}
    want = {}
    snaps = set()
    for r in read(folder, "bronze_records").itertuples():
        ok, _, v = parse_record(r.record)
        if not ok:
            continue
        snaps.add(r.snapshot)
        for k, x in v.items():
            p, n, e = want.get((r.snapshot, k), (0, 0, k in RECORD_FIELDS))
            want[(r.snapshot, k)] = (p + 1, n + (x is None), e)
    for s in snaps:
        for f in RECORD_FIELDS:
            want.setdefault((s, f), (0, 0, True))
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_snapshot_diff_latest_two(spark, name):
    folder = _f(name)
    got = {r.id: (r.change, tuple(r.changed_fields)) for r in snapshots.snapshot_diff_latest_two(spark, folder).collect()}
    raw = read(folder, "bronze_records")
    names = sorted(raw["snapshot"].unique())
    new, old = names[-1], names[-2]

    def versions(snap):
        out = {}
        for r in raw[raw["snapshot"] == snap].sort_values("pos").itertuples():
            ok, _, v = parse_record(r.record)
            if not ok:
                continue
            rec = {}
            for f in RECORD_FIELDS:
                x = v.get(f)
                if f in ("longitude", "latitude"):
                    rec[f] = _coord(x)
                else:
                    t = _text(x)
                    t = t.strip(" ") if t is not None else None
                    rec[f] = (None if t == "" else t) if f == "country" else t
            out[_text(v["id"])] = rec
        return out

    a, b = versions(new), versions(old)
    want = {}
    for i in set(a) | set(b):
        if i not in b:
            want[i] = ("added", ())
        elif i not in a:
            want[i] = ("removed", ())
        else:
            diff = tuple(sorted(f for f in RECORD_FIELDS if f != "id" and a[i][f] != b[i][f]))
            if diff:
                want[i] = ("changed", diff)
    assert got == want


def _crawl_truth(folder):
    pages = read(folder, "listing_pages")
    out = {}
    for cid, g in pages.groupby("crawl_id"):
        ok = g[g["status"] == 200].sort_values(["fetched_at", "fetch_id"])
        first = ok.groupby("page").head(1).set_index("page")
        present = set(g["page"])
        p, records, outcome, end = 1, 0, None, None
        while True:
            if p not in present:
                outcome = "no_end"
                break
            if p not in first.index:
                outcome = "http_error"
                break
            body = first.loc[p, "body"]
            stripped = body.strip(" \t\n\r") if body is not None else ""
            try:
                val = json.loads(stripped) if stripped else None
                parsed = True
            except Exception:
                val, parsed = None, False
            if stripped == "" or (parsed and (val is None or val == [])):
                outcome, end = "complete", p
                break
            if not parsed or not isinstance(val, list):
                outcome = "bad_body"
                break
            records += len(val)
            p += 1
        out[cid] = dict(end_page=end, pages_read=p - 1, outcome=outcome,
                        records=None if outcome in ("http_error", "bad_body") else records,
                        fetches=len(g), failed_fetches=int((g["status"] != 200).sum()))
    return out


@pytest.mark.parametrize("name", FOLDERS)
def test_crawl_end_detection(spark, name):
    folder = _f(name)
    want = _crawl_truth(folder)
    got = {r.crawl_id: dict(end_page=r.end_page, pages_read=r.pages_read, outcome=r.outcome, records=r.records,
                            fetches=r.fetches, failed_fetches=r.failed_fetches)
           for r in crawls.crawl_end_detection(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_bronze_ingest_counts_follow_the_law(spark, name):
    folder = _f(name)
    truth = _crawl_truth(folder)
    rows = jobs.bronze_ingest_crawl(spark, folder).collect()
    per = {}
    for r in rows:
        per[r.crawl_id] = per.get(r.crawl_id, 0) + 1
        assert r.snapshot.startswith("bronze/listing_") and r.snapshot.endswith(".json")
        json.loads(r.record)
    assert per == {c: t["records"] for c, t in truth.items() if t["outcome"] == "complete" and t["records"]}


def _envelope(status, body):
    if status != 200:
        return False, "http_status", None
    try:
        v = json.loads(body) if body is not None else None
        if body is None:
            raise ValueError
    except Exception:
        return False, "bad_json", None
    if not isinstance(v, dict):
        return False, "not_object", None
    if "number" not in v:
        return False, "missing_number", None
    if "people" not in v:
        return False, "missing_people", None
    if v["people"] is not None and not isinstance(v["people"], list):
        return False, "people_not_array", None
    return True, None, v


@pytest.mark.parametrize("name", FOLDERS)
def test_envelope_parse_and_messages(spark, name):
    folder = _f(name)
    got = {r.request_id: r for r in roster.crew_envelope_parse(spark, folder).collect()}
    msgs = {}
    for r in roster.crew_roster_messages(spark, folder).collect():
        msgs.setdefault(r.request_id, []).append(r)
    from strata.operators.envelopes import FALLBACK_NUMBER, FALLBACK_PEOPLE, MESSAGE_TEMPLATE

    for r in read(folder, "crew_responses").itertuples():
        ok, reason, v = _envelope(r.status, r.body)
        g = got[r.request_id]
        assert (g.ok, g.reason) == (ok, reason)
        num = v.get("number") if ok else None
        want_num = num if isinstance(num, int) and not isinstance(num, bool) else None
        assert g.reported_number == want_num
        people = (v.get("people") or []) if ok else None
        assert g.list_length == (len(people) if ok and v.get("people") is not None else None)
        roster_list = [(p.get("craft"), p.get("name")) for p in people] if ok else FALLBACK_PEOPLE
        got_msgs = sorted(msgs.get(r.request_id, []), key=lambda m: m.pos)
        assert [(m.craft, m.name) for m in got_msgs] == roster_list
        for m in got_msgs:
            assert m.used_fallback == (not ok)
            assert m.reported_number == (want_num if ok else FALLBACK_NUMBER)
            want_msg = None if m.name is None or m.craft is None else MESSAGE_TEMPLATE % (m.name, m.craft)
            assert m.message == want_msg


@pytest.mark.parametrize("name", FOLDERS)
def test_crawl_duplicate_records(spark, name):
    folder = _f(name)
    recs = jobs.bronze_ingest_crawl(spark, folder).collect()
    seen = {}
    for r in recs:
        if r.id is not None:
            seen.setdefault((r.crawl_id, r.id), []).append(r.page)
    want = {k: (len(v), tuple(sorted(set(v)))) for k, v in seen.items() if len(v) > 1}
    got = {(r.crawl_id, r.id): (r.copies, tuple(r.pages)) for r in crawls.crawl_duplicate_records(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_crawl_snapshot_reconcile(spark, name):
    folder = _f(name)
    recs = jobs.bronze_ingest_crawl(spark, folder).collect()
    newest = max(r.snapshot for r in recs)
    crawl_ids = {r.id.strip(" ") for r in recs if r.snapshot == newest and r.id is not None}
    raw = read(folder, "bronze_records")
    last = raw["snapshot"].max()
    snap_ids = set()
    for r in raw[raw["snapshot"] == last].itertuples():
        ok, _, v = parse_record(r.record)
        if ok:
            snap_ids.add(_text(v["id"]).strip(" "))
    want = {i: "crawl_only" for i in crawl_ids - snap_ids} | {i: "snapshot_only" for i in snap_ids - crawl_ids}
    got = {r.id: r.side for r in crawls.crawl_snapshot_reconcile(spark, folder).collect()}
    assert got == want
