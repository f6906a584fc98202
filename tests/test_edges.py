"""Hand-built edge cases: trimming, stamps, partition values, empty batches, envelopes."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from strata.functions.stamps import BATCH_STYLE, NAME_STYLE, format_stamp, stamp_from_name, utc_date
from strata.operators.aggregates import gold_counts
from strata.operators.batches import ensure_batch_column, latest_batch, stamp_batch
from strata.operators.envelopes import parse_envelope, with_fallback
from strata.operators.snapshots import parse_snapshot, promote
from strata.sources import lake as store

GOLD = "brewery_type string, country string, state_province string, city string, execution_time string"


def test_two_batch_golden_case(spark):
    # made-up listings: superseded, deleted, padded, cross-country, case, null and blank keys
    rows = [
        ("micro", "Aland", "North", "Oak", "1"), ("closed", "Aland", "North", "Oak", "1"),
        ("micro", "Aland", "North", "Oak", "2"), (" micro ", " Aland", "North", "Oak ", "2"),
        ("micro", "Borea", "North", "Oak", "2"), ("Micro", "Aland", "North", "Oak", "2"),
        ("large", None, None, "Elm", "2"), ("large", None, None, "Elm", "2"), ("  ", "  ", "South", "Fir", "2"),
    ]
    df = spark.createDataFrame(rows, GOLD)
    trimmed = df.select(*[F.trim(c).alias(c) for c in df.columns])
    got = [tuple(r) for r in gold_counts(latest_batch(trimmed)).collect()]
    assert got == [("micro", "North", "Oak", 3), ("large", None, "Elm", 2), ("", "South", "Fir", 1),
                   ("Micro", "North", "Oak", 1)]


def test_only_spaces_are_trimmed_in_silver(spark):
    # made-up record with deliberately odd padding and types
    rec = {"id": " a ", "name": "\tTab\t", "city": " Nbsp ", "country": "   ", "brewery_type": "x\n",
           "state_province": " s ", "tags": [" keep "], "latitude": "12.5", "longitude": True}
    raw = spark.createDataFrame([("bronze/listing_20250102_030405.json", 0, json.dumps(rec))],
                                "snapshot string, pos bigint, record string")
    r = promote(raw).collect()[0]
    assert (r.id, r.name, r.city, r.country, r.brewery_type, r.state_province) == (
        "a", "\tTab\t", " Nbsp", None, "x\n", "s")
    assert r.latitude == 12.5 and r.longitude is None and r.execution_time == "2025-01-02 03:04:05"
    untrimmed = parse_snapshot(raw).collect()[0]
    assert untrimmed.id == " a " and untrimmed.country == "   "


def test_stamps_drop_fractions_and_ignore_the_session_zone(spark):
    ts = dt.datetime(2025, 2, 10, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(format_stamp("ts", NAME_STYLE), format_stamp("ts", BATCH_STYLE), utc_date("ts")).first()
            assert tuple(r) == ("20250210_235959", "2025-02-10 23:59:59", dt.date(2025, 2, 10))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    names = spark.createDataFrame([("bronze/sub/listing_20250131_061014.json",), ("bronze/x.json",)], "k string")
    assert [r[0] for r in names.select(stamp_from_name("k")).collect()] == ["2025-01-31 06:10:14", None]


def test_partition_values_round_trip(spark):
    root = tempfile.mkdtemp(prefix="strata-parts-")
    countries = ["A/B=c", "New Land", "Österreich", "007", "", None]
    rows = [(f"id{i}", "n", c, "2025-01-01 00:00:00") for i, c in enumerate(countries)]
    df = spark.createDataFrame(rows, "id string, name string, country string, execution_time string")
    h = store.SilverHistory(spark, root)
    h.append_batch(df, "2025-01-01 00:00:00")
    got = {r.id: r.country for r in h.read().collect()}
    assert got == {"id0": "A/B=c", "id1": "New Land", "id2": "Österreich", "id3": "007", "id4": None, "id5": None}


def test_newest_batch_edge_cases(spark):
    empty = spark.createDataFrame([], GOLD)
    assert latest_batch(empty).count() == 0
    nulls = spark.createDataFrame([("a", None, None, None, None)], GOLD)
    assert latest_batch(nulls).count() == 0
    mixed = spark.createDataFrame([("a", None, None, None, None), ("b", None, None, None, "2")], GOLD)
    assert [r.brewery_type for r in latest_batch(mixed).collect()] == ["b"]


def test_stamp_and_ensure(spark):
    df = spark.createDataFrame([("a", None), ("b", "old")], "id string, execution_time string")
    assert {r.execution_time for r in stamp_batch(df, "new").collect()} == {"new"}
    assert sorted((r.id, r.execution_time) for r in ensure_batch_column(df, "new").collect()) == [("a", None), ("b", "old")]
    assert {r.execution_time for r in ensure_batch_column(df.drop("execution_time"), "new").collect()} == {"new"}


def test_envelope_fallback_rules(spark):
    # made-up roster responses covering each failure and non-failure case
    rows = [
        (1, 503, "<html>busy</html>"),
        (2, 200, '{"number": 2, "people": [{"craft": "A"'),
        (3, 200, '{"number": 2}'),
        (4, 200, '{"number": 5, "people": []}'),
        (5, 200, '{"number": null, "people": [{"craft": "A", "name": "x"}]}'),
        (6, 200, '{"number": "2", "people": [{"name": " y "}, {"craft": "B", "name": null}]}'),
        (7, 200, '[1, 2]'),
        (8, 200, None),
        (9, 200, '{"number": 1, "people": {"craft": "A"}}'),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, status int, body string")
    p = {r.request_id: r for r in with_fallback(parse_envelope(df)).collect()}
    assert {k: v.reason for k, v in p.items()} == {
        1: "http_status", 2: "bad_json", 3: "missing_people", 4: None, 5: None, 6: None, 7: "not_object",
        8: "bad_json", 9: "people_not_array"}
    assert [p[k].used_fallback for k in range(1, 10)] == [True, True, True, False, False, False, True, True, True]
    assert p[4].list_length == 0 and p[4].reported_number == 5 and p[4].roster == []
    assert p[5].reported_number is None and p[6].reported_number is None
    assert [(e.craft, e.name) for e in p[6].roster] == [(None, " y "), ("B", None)]
    assert p[1].reported_number == 12 and len(p[1].roster) == 12


def test_trim_strings_only_top_level_spaces(spark):
    from strata.functions.text import trim_strings

    # made-up row with tab, newline and no-break-space padding, a nested string and a dotted name
    df = spark.createDataFrame(
        [(" a ", "\tb\n", " c ", ("  keep  ",), 5, "  ")],
        "`x.y` string, t string, n string, s struct<inner:string>, i int, blank string",
    )
    r = trim_strings(df).first()
    assert df.columns == trim_strings(df).columns
    assert (r["x.y"], r.t, r.n, r.s.inner, r.i, r.blank) == ("a", "\tb\n", " c", "  keep  ", 5, "")
    twice = trim_strings(trim_strings(df)).first()
    assert twice == r


def test_json_snapshot_layouts(spark):
    from strata.functions.records import to_json_records

    root = tempfile.mkdtemp(prefix="strata-json-")
    # made-up records, one with a null field
    rows = [{"id": "1", "name": "A", "x": None}, {"id": "2", "name": "B", "x": 1.5}]
    with open(f"{root}/listing_20250101_000000.json", "w") as fh:
        json.dump(rows, fh)
    arr = store.read_json_snapshot(spark, f"{root}/listing_20250101_000000.json", "id string, name string, x double")
    assert sorted(tuple(r) for r in arr.collect()) == [("1", "A", None), ("2", "B", 1.5)]
    lines = to_json_records(arr)
    lines.write.text(f"{root}/lines")
    back = store.read_json_snapshot(spark, f"{root}/lines", "id string, name string, x double")
    assert sorted(tuple(r) for r in back.collect()) == [("1", "A", None), ("2", "B", 1.5)]
    assert all('"x":' in r.record for r in lines.collect())
