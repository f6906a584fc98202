"""Near-duplicate names and linked-id clusters against brute force over the same listings."""

import os

from strata.operators import profile
from strata.operators.matching import similar_names
from strata.plans import current
from tests.brute import current_listings, levenshtein, norm_text
from tests.conftest import data_root


def _folder(name):
    return os.path.join(data_root(), name)


def test_fuzzy_names_equal_brute_force(spark):
    for folder in [_folder("sf0.01"), _folder("odd")]:
        got = {(r.id_a, r.id_b, r.distance) for r in current.fuzzy_name_duplicates(spark, folder).collect()}
        cur = current_listings(folder)
        cur = cur[cur["city"].notna()]
        want = set()
        rows = list(cur.itertuples(index=False))
        for i, a in enumerate(rows):
            for b in rows[i + 1:]:
                if (a.country, a.state_province, a.city) != (b.country, b.state_province, b.city):
                    continue
                na, nb = norm_text(a.name), norm_text(b.name)
                if na == "" and nb == "":
                    continue
                d = levenshtein(na, nb)
                if d <= 2:
                    ia, ib = sorted([a.id, b.id])
                    want.add((ia, ib, d))
        assert got == want


def test_similar_names_finds_every_pair_within_two_edits(spark):
    # made-up names with one or two edits, shifts at both ends, short and empty strings
    names = ["brewhouse", "brewhous", "rewhouse", "brewhousee", "brxwhouse", "bwehouse", "ab", "a", "",
             "xy", "brewery co", "brewery c", "brewery co.", "b", "zzzzzzzzzzzz", "zzzzzzzzzz"]
    rows = [(f"id{i:02d}", "X", n) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "id string, city string, name string")
    got = {(r.id_a, r.id_b, r.distance) for r in similar_names(df, ["city"], "name").collect()}
    want = set()
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            d = levenshtein(a[2], b[2])
            if d <= 2 and not (a[2] == "" and b[2] == ""):
                want.add((a[0], b[0], d))
    assert got == want


def test_similar_names_covers_long_and_repeated_names(spark):
    # made-up names: copies, nulls, edits before, at and past the compared opening, and a missing state
    long = "the old harbour brewing and malting company of the north"
    names = [long, long, "x" + long, long + "yz", long[:31] + "q" + long[32:], long[:30] + long[32:], long[1:] + "s",
             long[:32], long[:33], long[:34], long[:35], long[3:], "", "", "a", None, "øl", "øl bar", "ål"]
    rows = [(f"id{i:02d}", state, "X", n) for i, n in enumerate(names) for state in [None if i % 5 else "S"]]
    rows += [(f"no{i:02d}", None, "X", n) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "id string, state string, city string, name string")
    got = [(r.id_a, r.id_b, r.distance) for r in similar_names(df, ["state", "city"], "name").collect()]
    want = []
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a[1] == b[1] and a[3] is not None and b[3] is not None and (a[3] or b[3]):
                d = levenshtein(a[3], b[3])
                if d <= 2:
                    want.append((a[0], b[0], d))
    assert sorted(got) == sorted(want)


def _most_joined_rows(node):
    """The largest number of rows that a join of an executed plan put out."""
    kind = node.nodeName()
    if kind == "AdaptiveSparkPlan":
        return _most_joined_rows(node.executedPlan())
    if "QueryStage" in kind:
        return _most_joined_rows(node.plan())
    own = node.metrics().apply("numOutputRows").value() if "Join" in kind else 0
    children = node.children()
    return max([own, *(_most_joined_rows(children.apply(i)) for i in range(children.size()))])


def test_common_endings_make_no_candidates(spark):
    # made-up names of one length in one city, all with the same ending and far apart in front
    rows = [(f"id{i:03d}", "X", "".join(chr(97 + i // 20**p % 20) * 3 for p in range(2)) + " brewing company")
            for i in range(400)]
    df = similar_names(spark.createDataFrame(rows, "id string, city string, name string"), ["city"], "name")
    assert df.collect() == []
    assert _most_joined_rows(df._jdf.queryExecution().executedPlan()) <= len(rows)


def test_entity_clusters_equal_union_find(spark):
    folder = _folder("sf0.01")
    got = {r.id: (r.cluster_id, r.cluster_size) for r in current.entity_resolution_clusters(spark, folder).collect()}
    cur = current_listings(folder)
    parent = {i: i for i in cur["id"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def digits(p):
        return "".join(ch for ch in p if "0" <= ch <= "9") if p is not None else None

    by = {}
    hosts = {r.id: h for r, h in zip(
        cur.itertuples(), spark.createDataFrame(cur[["website_url"]].astype(object).where(cur[["website_url"]].notna(), None))
        .select(profile.website_host("website_url")).toPandas().iloc[:, 0])}
    for r in cur.itertuples():
        d = digits(r.phone)
        if d is not None and len(d) == 10 and d[0] not in "01":
            by.setdefault(("p", d), []).append(r.id)
        if hosts.get(r.id) is not None:
            by.setdefault(("h", hosts[r.id]), []).append(r.id)
    for ids in by.values():
        for x in ids[1:]:
            a, b = find(ids[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for i in parent:
        comp.setdefault(find(i), []).append(i)
    want = {}
    for members in comp.values():
        for i in members:
            want[i] = (min(members), len(members))
    assert got == want
