import random
import zlib
from collections import Counter

from strata.llm import sharding


def test_shards_have_near_equal_bytes_and_gapless_places(make_docs, tmp_path):
    draw = random.Random(2)
    rows = [(i, "é" * draw.randint(0, 200), "web") for i in range(20_000)]
    found = sharding.shard_documents(make_docs(rows), 16, str(tmp_path / "map")).collect()
    text = {i: t.encode() for i, t, _ in rows}
    assert all(r.size == len(text[r.id]) + 1 and r.text_crc32 == zlib.crc32(text[r.id]) for r in found)
    load, places = Counter(), {}
    for r in found:
        load[r.shard] += r.size
        places.setdefault(r.shard, []).append(r.position)
    assert set(load) == set(range(16)) and max(load.values()) < 1.01 * min(load.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_one_more_shard_takes_slots_only_into_itself():
    size = {s: 1000 + s % 7 for s in range(4096)}
    before = sharding.rebalance(size, 16)
    after = sharding.rebalance(size, 17, before)
    moved = {s for s in size if before[s] != after[s]}
    assert {after[s] for s in moved} == {16} and len(moved) < 4096 / 16


def test_a_stored_map_is_edited_and_keeps_its_versions(spark, odd_docs, tmp_path):
    root = str(tmp_path / "map")
    first = sharding.shard_documents(odd_docs, 4, root).collect()
    assert len(first) == odd_docs.count()
    again = sharding.shard_documents(odd_docs, 4, root).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert sharding.load_map(spark, root, 1).count() == sharding.load_map(spark, root).count() == sharding.SLOTS


def test_an_empty_table_gives_no_rows(make_docs):
    assert sharding.shard_documents(make_docs([])).collect() == []


def test_a_map_whose_save_was_cut_short_is_passed_over(spark, make_docs, tmp_path):
    root, docs = str(tmp_path / "map"), make_docs([(i, "text", "web") for i in range(50)])
    (tmp_path / "map/version=000001/try=a").mkdir(parents=True)
    first = sorted(sharding.shard_documents(docs, 4, root).collect())
    (tmp_path / "map/version=000002/try=b").mkdir(parents=True)
    (tmp_path / "map/version=000002/try=b/part-0.parquet").write_bytes(b"PAR1")
    assert sorted(sharding.shard_documents(docs, 4, root).collect()) == first
