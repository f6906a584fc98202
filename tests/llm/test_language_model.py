import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm import language_model


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def check(rows, learnt, found):
    count = Counter(t for i, text, _ in rows if learnt(i) for t in tokens(text))
    total, types, text = sum(count.values()), len(count), {i: t for i, t, _ in rows}
    assert len(found) == len(rows)
    for row in (r for r in found if r.id is not None):
        own = tokens(text[row.id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(count[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((count[t] + 1) / (total + types + 1)) for t in own), rel=1e-6)
        assert math.isfinite(row.score) and row.score <= 0


def test_counts_match_a_plain_reading_and_context_helps(make_docs, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 5_000)  # several chunks and key ranges
    monkeypatch.setattr(language_model, "RANGE_BYTES", 10_000)
    draw, rows = random.Random(4), []
    for i in range(400):  # each word has three likely followers
        word, text = draw.randrange(100), []
        for _ in range(draw.randint(0, 60)):
            text.append(f"Word{word}")
            word = (word * 7 + draw.choice([1, 2, 3])) % 100
        rows.append((i, " ".join(text), "web"))
    found = language_model.score_texts(make_docs(rows), F.col("doc_id") % 4 != 0).collect()
    check(rows, lambda i: i % 4, found)
    held_out = [r for r in found if not r.learn]
    assert len(held_out) == 100
    assert sum(r.score for r in held_out) > 0.75 * sum(r.base_score for r in held_out)


def test_odd_rows(odd_docs, make_docs):
    rows = [(r.doc_id, r.text, None) for r in odd_docs.collect()]
    check(rows, lambda i: i is not None and i != 7, language_model.score_texts(odd_docs, F.col("doc_id") != 7).collect())
    assert language_model.score_texts(make_docs([]), F.lit(True)).collect() == []
    unlearnt = language_model.score_texts(odd_docs, F.lit(False)).collect()
    assert len(unlearnt) == len(rows) and all(r.n_known == r.train_tokens == 0 for r in unlearnt)
