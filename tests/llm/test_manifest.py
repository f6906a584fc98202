import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from strata.llm import manifest, queries

COLUMNS = ["doc_id", "source", "text"]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(digests, fan):
    """Top node, and for each digest the siblings before and after it, level by level."""
    paths, at, nodes = [[] for _ in digests], list(range(len(digests))), digests
    while len(nodes) > 1:
        runs = [nodes[i:i + fan] for i in range(0, len(nodes), fan)]
        for path, place in zip(paths, at):
            run, i = runs[place // fan], place % fan
            path.append(("".join(run[:i]), "".join(run[i + 1:])))
        at, nodes = [place // fan for place in at], [h(*run) for run in runs]
    return nodes[0], paths


def expected(rows, fan):
    """``(id, group, leaf, subroot, root, path)`` in plain Python."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), leaf_of(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for _, leaf in sorted(groups[name])], fan) for name in names]
    root, tops = tree([top for top, _ in trees], fan)
    out = []
    for name, (subroot, paths), above in zip(names, trees, tops):
        for ((known, i), leaf), path in zip(sorted(groups[name]), paths):
            out.append((i if known else None, name, leaf, subroot, root, path + above))
    return sorted(out, key=repr)


def found(frame):
    return sorted([(r.id, r.group, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in frame.collect()], key=repr)


@pytest.mark.parametrize("fan, digits", [(2, 2), (3, 1), (16, 3)])
def test_all_proofs_equal_those_of_a_plain_tree(make_docs, monkeypatch, fan, digits):
    monkeypatch.setattr(manifest, "FAN", fan)
    monkeypatch.setattr(manifest, "DIGITS", digits)
    draw = random.Random(3)
    rows = [(i * 7 % 600, f"text {i}", "hot" if i % 3 else draw.choice(["a", "b", "Z", "é", None, ""])) for i in range(300)]
    rows.append((9999, "alone", "zz"))
    made = manifest.dataset_manifest(make_docs(rows), COLUMNS)
    assert found(made) == expected([(i, source, text) for i, text, source in rows], fan)


def test_odd_rows(odd_docs):
    made = manifest.dataset_manifest(odd_docs, COLUMNS)
    assert found(made) == expected([tuple(r) for r in odd_docs.select(*COLUMNS).collect()], manifest.FAN)
    assert made.where(manifest.fold(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0


def test_one_row_and_none(make_docs):
    (row,) = manifest.dataset_manifest(make_docs([(1, "a", "web")]), COLUMNS).collect()
    assert row.leaf == row.subroot == row.root and row.path == []
    assert manifest.dataset_manifest(make_docs([]), COLUMNS).collect() == []


def test_only_changed_texts_fail_their_proof(spark, odd):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = queries.document_proofs(spark, odd).collect()
    assert len(rows) == len(docs) and len({r.root for r in rows}) == 1
    for r in rows:
        text = docs[r.doc_id].text or ""
        changed = zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and any("A" <= c <= "Z" for c in text)
        assert r.verified == (not changed) and (r.folded_root == r.root) == r.verified
