import random
import re

import pytest
import xxhash

from strata.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(values, radius):
    group = {v: v for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= radius and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {v: new if g == old else g for v, g in group.items()}
    return group


def test_fingerprints_and_groups_of_odd_rows(odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    groups = plain_groups({plain_fingerprint(t) for _, t in rows}, 2)
    got = simhash.near_duplicate_groups(odd_docs).collect()
    assert len(got) == len(rows)
    want = [(i, plain_fingerprint(t), min((j for j, u in rows if j is not None and groups[plain_fingerprint(u)] == groups[plain_fingerprint(t)]),
                                          default=None)) for i, t in rows]
    assert sorted(map(str, want)) == sorted(str((r.id, r.fingerprint % (1 << 64), r.component_id)) for r in got)


@pytest.mark.parametrize("size", [simhash.SHARD_SIZE, 3])
def test_links_join_exactly_the_fingerprints_within_reach(spark, monkeypatch, size):
    monkeypatch.setattr(simhash, "SHARD_SIZE", size)  # with 3, most shards are split
    draw = random.Random(3)
    values = {0}
    for _ in range(40):
        value = draw.getrandbits(64)
        for _ in range(8):  # a chain in steps of one to three bits
            values.add(value)
            for _ in range(draw.randint(1, 3)):
                value ^= 1 << draw.randrange(64)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint bigint"), 2).collect()
    assert all(((r.a ^ r.b) % (1 << 64)).bit_count() <= 2 for r in links)
    want, got = plain_groups(values, 2), {v: v for v in values}
    for r in links:
        old, new = got[r.a % (1 << 64)], got[r.b % (1 << 64)]
        got = {v: new if g == old else g for v, g in got.items()}
    assert len(set(zip(want.values(), (got[v] for v in want)))) == len(set(want.values())) == len(set(got.values()))


def test_split_shards_have_a_largest_size():
    whole = (1 << 64) - 1
    free = [(~(mask | finer) & whole).bit_count() for mask in simhash.shard_masks(2) for finer in simhash.shard_masks(2, ~mask & whole)]
    assert len(free) == 100 and 1 << max(free) <= 2048


def test_long_texts_are_added_up_in_slices(monkeypatch):
    text = " ".join(f"Word{i % 97}" for i in range(1000))
    monkeypatch.setattr(simhash, "SLICE_SHINGLES", 7)
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def test_one_document_of_each_group_stays(odd_docs, make_docs):
    left = simhash.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    # 1, 2 and 8 say the same, 3 to 5 nothing at all; a row without an id can't be told apart.
    assert sorted((r.doc_id for r in left.collect() if r.doc_id is not None)) == [1, 3, 6, 7, 9]
    assert left.where("doc_id IS NULL").count() == 2
    assert simhash.drop_near_duplicates(make_docs([])).collect() == []
