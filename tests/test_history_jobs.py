"""Jobs that clean, complete or widen the history, on small tables that the tests build."""

import json
import os

import pytest
from pyspark.sql import functions as F

from strata.operators.changes import last_known
from strata.operators.envelopes import outages
from strata.operators.spelling import respell, trim_columns
from strata.plans import jobs
from strata.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from strata.session import read_table, run_dir
from strata.sources.lake import SilverHistory
from tests.conftest import data_root
from tests.helpers import assert_same, spark_rows


def silver(spark, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in SILVER_COLUMNS) for r in rows], SILVER_SCHEMA)


def test_outages_end_at_the_next_success(spark):
    rows = [  # made up: url, hour, request, reason of the failure
        ("a", 1, 1, "bad_json"), ("a", 1, 2, "http_status"), ("a", 1, 3, None), ("a", 1, 4, "http_status"),
        ("a", 4, 5, "http_status"), ("a", 6, 6, None), ("a", 7, 7, "bad_json"), ("b", 1, 8, None), ("b", 9, 9, "bad_json"),
    ]
    parsed = spark.createDataFrame(rows, "url string, hour int, request_id long, reason string").select(
        "url", "request_id", "reason", F.col("reason").isNull().alias("ok"), F.timestamp_seconds(F.col("hour") * 3600).alias("requested_at"))
    found = sorted((r.first_request, r.url, r.failures, r.reasons, r.ended_at and r.ended_at.hour) for r in outages(parsed).collect())
    hour = {h: r.requested_at.hour for r in parsed.collect() for h in [r.request_id]}
    assert found == [
        (1, "a", 2, ["bad_json", "http_status"], hour[3]), (4, "a", 2, ["http_status"], hour[6]),
        (7, "a", 1, ["bad_json"], None), (9, "b", 1, ["bad_json"], None)]


def test_last_known_values(spark):
    rows = [
        dict(id="x", execution_time="1", name="Old", phone="1", city="A"), dict(id="x", execution_time="2", name="New", phone=" "),
        dict(id="x", execution_time="3", name=" ", phone=None), dict(id="x", execution_time="3", name="b"), dict(id="x", execution_time="3", name="a"),
        dict(id="gone", execution_time="2", name="Gone"), dict(id="empty", execution_time="3"), dict(id="x", name="unstamped", city="B"),
    ]
    found = {r.id: tuple(r)[1:] for r in last_known(silver(spark, *rows), ["name", "phone", "city"]).collect()}
    assert found == {"x": ("a", "1", "A", ["city", "phone"], "1"), "empty": (None, None, None, [], None)}


def test_one_spelling_per_value(spark):
    names = ["Ale", "ale", "ale ", "ALE", "ALE", "\tBar ", "BAR", "  ", None, "Älé", "älé"]
    rows = trim_columns(silver(spark, *[dict(id=str(i), city=n, name=n) for i, n in enumerate(names)]), ["city", "name"])
    found = respell(rows, ["city", "state"])
    cities = {int(r.id): r.city for r in found.collect()}
    assert [cities[i] for i in range(len(names))] == ["ALE"] * 5 + ["BAR"] * 2 + [None] * 2 + ["Älé"] * 2
    assert {r.name for r in found.collect()} == {"Ale", "ale", "ALE", "Bar", "BAR", None, "Älé", "älé"}
    assert sorted(spark_rows(respell(found, ["city", "state"])), key=str) == sorted(spark_rows(found), key=str)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_clean_rebuild_keeps_rows_and_is_stable(spark, table):
    folder = os.path.join(data_root(), table)
    before, after = read_table(spark, folder, "silver_history"), jobs.history_clean_rebuild(spark, folder)
    same = ["id", "execution_time", "longitude", "latitude"]
    assert_same(spark_rows(after.select(same)), spark_rows(before.select(same)))
    for c in jobs.RESPELLED:
        assert after.agg(F.count_distinct(c) == F.count_distinct(F.lower(c))).first()[0]
    assert_same(spark_rows(respell(after, jobs.RESPELLED)), spark_rows(after))


def test_new_fields_become_columns(spark):
    records = [
        ("bronze/listing_20250101_000000.json", {"id": "1"}),
        ("bronze/listing_20250102_000000.json", {"id": "1", "name": " n ", "updated_at": " t ", "tags": ["b ", "a"], "run": 1.50, "Name": "x"}),
        ("bronze/listing_20250102_000000.json", {"id": "2", "tags": "[\"no list\"]", "updated_at": None}),
        ("bronze/listing_20250102_000000.json", {"id": "3", "tags": []}),
        ("bronze/listing_20250102_000000.json", {"updated_at": "without an id"}),
    ]
    raw = spark.createDataFrame([(s, i, json.dumps(r)) for i, (s, r) in enumerate(records)], "snapshot string, pos long, record string")
    lake = jobs.Lake(run_dir(spark, "test"))
    base = silver(spark, dict(id="old", execution_time="2024-01-01 00:00:00"), dict(id="replaced", execution_time="2025-01-02 00:00:00"))
    first = raw.where("pos = 0")
    jobs.promote_snapshots(first, lake, base)  # a batch from before new fields were kept
    jobs.promote_snapshots(raw.where("pos > 0"), lake, base, all_fields=True)
    history = SilverHistory(spark, lake.silver, base, all_columns=True).read()
    other = [c for c in history.columns if c not in (*SILVER_COLUMNS, "tags", "updated_at")]
    assert [c.rsplit("_", 1)[0] for c in sorted(other)] == ["name", "run"]
    found = {(r.id, r.execution_time[:10]): (r.name, r.updated_at, r.tags, *[r[c] for c in sorted(other)]) for r in history.collect()}
    nothing = (None,) * 5
    assert found == {
        ("old", "2024-01-01"): nothing, ("1", "2025-01-01"): nothing, ("1", "2025-01-02"): ("n", "t", ["b ", "a"], "x", "1.5"),
        ("2", "2025-01-02"): nothing, ("3", "2025-01-02"): (None, None, [], None, None)}
    assert SilverHistory(spark, lake.silver, base).read().columns == SILVER_COLUMNS


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_new_fields_change_nothing_else(spark, table):
    folder = os.path.join(data_root(), table)
    found = jobs.silver_keep_new_fields(spark, folder)
    assert found.columns == [*SILVER_COLUMNS, "updated_at", "tags"]
    lake = jobs.Lake(run_dir(spark, "test"))
    base = read_table(spark, folder, "silver_history")
    jobs.promote_snapshots(read_table(spark, folder, "bronze_records"), lake, base)
    assert_same(spark_rows(found.select(SILVER_COLUMNS)), spark_rows(jobs.silver_history(spark, lake, base).select(SILVER_COLUMNS)))
    assert found.where("tags IS NOT NULL AND updated_at IS NOT NULL").count() > 0
