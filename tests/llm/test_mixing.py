import random

from strata.llm import mixing


def plain_targets(sizes):
    """Raise a common level step by step; ``sizes`` in the order of the sources."""
    weight = {s: 1 + i % 3 for i, s in enumerate(sizes)}
    rest, target, total = dict(sizes), {}, sum(sizes.values())
    while rest:
        level = (total - sum(target.values())) / sum(weight[s] for s in rest)
        full = [s for s in rest if level * weight[s] > 3 * sizes[s]]
        for s in full or list(rest):
            target[s] = 3.0 * sizes[s] if full else level * weight[s]
            del rest[s]
    return target


def test_each_source_meets_its_target(make_docs):
    draw = random.Random(1)
    share = {"a": 900, "b": 60, "c": 10, "d": 300, None: 100}
    rows = [(i, " ".join(["word"] * draw.randint(1, 60)), s) for i, s in enumerate(s for s, n in share.items() for _ in range(n))]
    found = mixing.mix_sources(make_docs(rows)).collect()
    assert sorted(r.id for r in found) == list(range(len(rows)))
    source = {i: s for i, _, s in rows}
    sizes = {s: sum(r.size for r in found if source[r.id] == s) for s in share}
    targets = plain_targets(sizes)
    for s in share:
        own = [r for r in found if source[r.id] == s]
        assert all(r.source_size == sizes[s] and abs(r.target - targets[s]) < 1e-6 for r in own)
        assert abs(sum(r.taken for r in own) - targets[s]) <= 31
        assert max(r.copies for r in own) - min(r.copies for r in own) <= 1 and max(r.copies for r in own) <= 3
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix_sources(make_docs(rows[::-1])).collect()))


def test_a_large_document_leaves_no_gap(make_docs):
    draw = random.Random(2)
    sizes = [(s, n) for s in "abc" for n in [4000, 3000, 2500] + [draw.randint(5, 40) for _ in range(400)]]
    found = mixing.mix_sources(make_docs([(i, "w " * n, s) for i, (s, n) in enumerate(sizes)])).collect()
    for source in "abc":
        own = [r for r in found if sizes[r.id][0] == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 20


def test_ranges_stay_small_whatever_the_texts_weigh(make_docs):
    rows = mixing._measured(make_docs([(i, f"{i} 12345 67890" if i % 9 else "plain words", "a") for i in range(20_000)]), "doc_id", "text", "source", 7)
    assert rows.groupBy("range").count().agg({"count": "max"}).first()[0] <= 60


def test_odd_rows(odd_docs, make_docs):
    found = mixing.mix_sources(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r.id: r.size for r in found if r.id} == {1: 4, 2: 4, 3: 0, 4: 0, 5: 0, 6: 200_000, 7: 6, 8: 4, 9: 6}
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert mixed.count() == sum(r.copies for r in found)
    assert mixing.mix_sources(make_docs([])).collect() == mixing.mixed_documents(make_docs([])).collect() == []
