"""Audited snapshots, array files and country folders on their way into the lake."""

import json

from pyspark.sql import functions as F

from strata.operators import snapshots as snap
from strata.operators.changes import fill_gaps
from strata.plans import jobs, takeover
from strata.schemas import RECORD_FIELDS
from strata.session import read_table
from strata.sources import lake as store
from tests.helpers import spark_rows


def raw(spark, sizes):
    """Made-up snapshots of so many elements; a negative number leaves out the key ``phone``."""
    rows = []
    for day, size in enumerate(sizes, 1):
        record = {f: None for f in RECORD_FIELDS if size > 0 or f != "phone"} | {"city": f"day {day}"}
        rows += [(f"bronze/listing_202503{day:02d}_000000.json", i, json.dumps(record | {"id": str(i)})) for i in range(abs(size))]
        rows.append((f"bronze/listing_202503{day:02d}_000000.json", 999, '{"id": "cut'))
    return spark.createDataFrame(rows, "snapshot string, pos bigint, record string")


def test_snapshots_are_compared_with_the_one_published_last(spark, tmp_path):
    lake = jobs.Lake(str(tmp_path))
    rows = takeover.promote_audited(raw(spark, [100, 50, 130, 81, -80, 101]), lake).orderBy("snapshot").collect()
    got = [(r.elements, r.valid_elements, r.compared_with and r.compared_with[8:10], r.size_ratio, r.failed_checks, r.published) for r in rows]
    assert got == [
        (101, 100, None, None, [], True), (51, 50, "01", 0.5, ["size"], False), (131, 130, "01", 1.3, ["size"], False),
        (82, 81, "01", 0.81, [], True), (81, 80, "04", 80 / 81, ["schema"], False), (102, 101, "04", 101 / 81, [], True)]
    assert {r.city: r.aggregated_breweries for r in store.read_published(spark, lake.gold_export()).collect()} == {"day 6": 101}
    assert len(store.SilverHistory(spark, lake.silver).committed()) == 3
    assert spark.read.json(lake.table("alerts")).count() == 3 and spark.read.parquet(lake.quarantine).count() == 3


def test_gold_keeps_its_last_good_state_when_all_are_held(spark, tmp_path, odd):
    base, lake = read_table(spark, odd, "silver_history"), jobs.Lake(str(tmp_path))
    rows = takeover.promote_audited(raw(spark, [1, 2]), lake, base).collect()
    assert not any(r.published for r in rows) and len({r.compared_with for r in rows}) == 1
    assert spark_rows(store.read_published(spark, lake.gold_export())) == spark_rows(jobs.gold_publish_counts(spark, odd))


def test_each_array_file_becomes_a_batch(spark, tmp_path):
    bucket, lake = tmp_path / "bucket", jobs.Lake(str(tmp_path / "lake"))
    bucket.mkdir()
    texts = {"01": '[{"id": " a ", "country": ""},\n {"id": "a"}, {"name": "no id"}, 7]', "02": "[]", "03": '[{"id": "b"}]', "04": "[null]"}
    for day, text in texts.items():
        (bucket / f"listing_202503{day}_000000.json").write_text(text)
    for _ in range(2):  # the second time replaces the first
        got = sorted((r.execution_time[8:10], r.id, r.country) for r in takeover.take_over_bucket(spark, str(bucket), lake).collect())
        assert got == [("01", "a", None), ("01", "a", None), ("03", "b", None)]
    assert sorted(r.record for r in spark.read.parquet(lake.quarantine).collect()) == ["7", "null", '{"name": "no id"}']


def test_a_folder_counts_its_newest_stamp_or_everything(spark, tmp_path, odd):
    history = read_table(spark, odd, "silver_history")
    old = history.where("execution_time IS NULL").drop("execution_time")
    for name, rows in (("plain", old), ("mixed", old), ("mixed", history.where("execution_time IS NOT NULL"))):
        rows.write.mode("append").partitionBy("country").parquet(str(tmp_path / name))
    found = {name: takeover.publish_folder(spark, str(tmp_path / name), jobs.Lake(str(tmp_path / f"gold-{name}")), "2025-03-01 00:00:00")
             for name in ("plain", "mixed", "missing")}
    assert found["plain"].agg(F.sum("aggregated_breweries")).first()[0] == old.count()
    assert spark_rows(found["mixed"]) == spark_rows(jobs.gold_publish_counts(spark, odd))
    assert found["missing"].collect() == []


def test_repairing_gaps_again_adds_nothing(spark, odd):
    once = fill_gaps(read_table(spark, odd, "silver_history")).checkpoint()
    assert once.where("filled").count() > 0
    assert sorted(spark_rows(fill_gaps(once).drop("filled")), key=repr) == sorted(spark_rows(once.drop("filled")), key=repr)


def test_valid_elements_of_array_files_equal_those_of_the_stored_records(spark, sf0001):
    records = read_table(spark, sf0001, "bronze_records")
    contents = takeover.snapshot_contents(records).select("snapshot", "elements", "valid_elements")
    expected = snap.record_counts(records).select("snapshot", "elements", "valid")
    assert sorted(spark_rows(contents)) == sorted(spark_rows(expected))
