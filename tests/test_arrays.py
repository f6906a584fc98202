"""Array files are read by many tasks; wherever the borders fall, the elements are the same."""

import json
import random

import pytest

from strata.sources.arrays import read_array_snapshots

# Made up for the test: texts full of what could be mistaken for structure.
TRAPS = ["}", "{", '"}', "\\", '\\"}', "],[", "a\nb", "é}ü{", '{"id": 1}', ",", ""]


def elements(draw, count):
    for i in range(count):
        kind = draw.random()
        if kind < 0.1:
            yield draw.choice([1, None, "x}y", [1, {"a": "}"}], [], True, {}])
        else:
            yield {"id": f"{i}", "name": "".join(draw.choices(TRAPS, k=draw.randint(0, 12))), "tags": [{"t": draw.choice(TRAPS)}] * draw.randint(0, 3)}


@pytest.mark.parametrize("split_bytes", [97, 1000, 1 << 27])
def test_every_element_is_read_once_and_in_order(spark, tmp_path, split_bytes):
    draw, files = random.Random(split_bytes), {}
    for n, count in enumerate([0, 1, 2, 60, 150]):
        files[f"listing_{n}.json"] = made = list(elements(draw, count))
        text = ("\n , " if n % 2 else ",").join(json.dumps(e, ensure_ascii=n % 2 == 0, indent=n if n > 3 else None) for e in made)
        (tmp_path / f"listing_{n}.json").write_text(f" [{text}\n] ", encoding="utf-8")
    (tmp_path / "listing_9.txt").write_text("[5]")
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", 0)
        rows = read_array_snapshots(spark, str(tmp_path), "in/").collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    got = {name: [] for name in files}
    for row in sorted(rows, key=lambda r: (r.snapshot, r.pos)):
        got[row.snapshot.removeprefix("in/")].append(json.loads(row.record))
    assert got == files
    assert len({(r.snapshot, r.pos) for r in rows}) == len(rows)


def test_a_file_cut_short_keeps_its_whole_elements(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"id": "1"}, {"id": "2"}, {"id": "3", "na')
    got = [r.record for r in read_array_snapshots(spark, str(tmp_path)).orderBy("pos").collect()]
    assert got == ['{"id": "1"}', '{"id": "2"}', '{"id": "3", "na']
