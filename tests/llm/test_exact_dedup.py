import hashlib
import random
from collections import Counter

import pytest

from strata.llm import exact_dedup


def check(rows, found):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(hashlib.sha256((text or "").encode()).digest(), []).append(doc_id)
    assert len(found) == len(rows)
    for row in found:
        ids = groups[bytes(row.digest)]
        assert row.group_size == len(ids)
        assert row.keep_id == max((i for i in ids if i is not None), default=None)
    kept = Counter(bytes(r.digest) for r in found if r.kept)
    assert kept == dict.fromkeys(groups, 1)
    assert all(r.id == r.keep_id for r in found if r.kept)


@pytest.mark.parametrize("counters", [1, 3, 1024])
def test_frequent_and_rare_copies_follow_one_rule(make_docs, counters):
    draw = random.Random(5)
    rows = [(i, f"text {min(int(draw.paretovariate(0.7)), 90)}", "web") for i in range(1500)]
    check(rows, exact_dedup.find_copies(make_docs(rows), counters=counters).collect())


def test_odd_rows(odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    check(rows, exact_dedup.find_copies(odd_docs).collect())
    left = exact_dedup.drop_copies(odd_docs)
    assert left.columns == odd_docs.columns
    texts = [r.text or "" for r in left.collect()]
    assert sorted(texts) == sorted({text or "" for _, text in rows})


def test_an_empty_table_gives_no_rows(make_docs):
    assert exact_dedup.find_copies(make_docs([])).collect() == []
    assert exact_dedup.drop_copies(make_docs([])).collect() == []
