import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm import languages, queries

# Made up for the tests.
WORDS = ["the", "then", "than", "hat", "that", "tea", "a", "ten", "neat", "eaten", "été", "über"]


def plain_model(words, counts, order):
    """Interpolated Kneser-Ney straight from its definition: the chance of a letter after a context."""
    raw = [Counter() for _ in range(order + 1)]
    for word, n in zip(words, counts):
        text = f" {word} "
        for i in range(1, len(text)):
            for k in range(1, min(order, i + 1) + 1):
                raw[k][(text[i - k + 1:i], text[i], i - k + 1 == 0)] += n
    symbols = len({c for word in words for c in f" {word} "}) + 1
    tables = []
    for k in range(1, order + 1):
        used = defaultdict(int)
        for (context, letter, begins), n in raw[k].items():
            if k == order or (begins and k > 1):
                used[context, letter] += n
        if k < order:
            for context, letter in {(context, letter) for context, letter, _ in raw[k + 1]}:
                if not (k > 1 and (context[1:], letter, True) in raw[k]):
                    used[context[1:], letter] += 1
        once, twice = (sum(n == m for n in used.values()) for m in (1, 2))
        tables.append((used, once / (once + 2 * twice) if once and twice else 0.5))

    def chance(context, letter):
        if not context:
            shorter = 1 / symbols
        else:
            shorter = chance(context[1:], letter)
        used, discount = tables[len(context)]
        after = {c: n for (before, c), n in used.items() if before == context}
        if not after:
            return shorter
        total = sum(after.values())
        return max(after.get(letter, 0) - discount, 0) / total + discount * len(after) / total * shorter

    return lambda word: sum(math.log(chance(f" {word} "[max(0, i - order + 1):i], f" {word} "[i])) for i in range(1, len(word) + 2))


def test_scores_follow_the_definition():
    counts = np.arange(len(WORDS)) % 4 + 1
    model = languages.KneserNey(WORDS, counts)
    expected = plain_model(WORDS, counts.tolist(), languages.ORDER)
    asked = [*WORDS, "theta", "xyz", "eat", "hathathat", "é"]
    text, place = languages._letters(asked)
    found = np.add.reduceat(model.score(languages._grams(text), place), np.flatnonzero(place == 0))
    assert found == pytest.approx([expected(word) for word in asked], rel=1e-5)


def test_chances_add_up_to_one():
    model = languages.KneserNey(WORDS, np.ones(len(WORDS)))
    letters = sorted({c for word in WORDS for c in word} | {"z"})  # one unknown letter
    for start in ("", "th", "ea", "zz"):
        asked = [start + c for c in letters]
        text, place = languages._letters(asked)
        scores = model.score(languages._grams(text), place)
        after = [scores[i] for i in np.flatnonzero(place == len(start) + 1)]
        text, place = languages._letters([start])
        end = model.score(languages._grams(text), place)[-1] if start else -np.inf  # no word is empty
        empty = 0 if start else math.exp(model.score(*(lambda t, p: (languages._grams(t), p))(*languages._letters([""])))[-1])
        assert sum(np.exp(after)) + math.exp(end) + empty == pytest.approx(1, rel=1e-4)


def test_held_out_documents(spark, sf001):
    rows = queries.document_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 150
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert np.mean([r.accepted for r in rows]) > 0.95


def test_texts_unlike_all_languages_are_not_accepted(spark, sf001, make_docs):
    models = languages.train_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    texts = ["qxzw kjvq zzkx wqpv xkcd " * 20, "это другой язык и другие буквы " * 10]
    found = languages.identify_languages(make_docs([(i, t, "web") for i, t in enumerate(texts)]), models).collect()
    assert [r.accepted for r in found] == [False, False] and all(r.language in models.languages for r in found)


def test_odd_rows_and_none(odd_docs, make_docs):
    models = languages.train_languages(odd_docs, "source")
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    rows = languages.identify_languages(odd_docs, models).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert 0 <= r.score <= 1
        if r.id is not None:
            assert (r.language == "und") == (not any(c.isalpha() for c in texts[r.id] or ""))
    nothing = languages.train_languages(make_docs([]), "source")
    assert nothing.languages == [] and {r.language for r in languages.identify_languages(odd_docs, nothing).collect()} == {"und"}
    assert languages.identify_languages(make_docs([]), models).collect() == []


def test_long_texts_are_read_whole(monkeypatch):
    text = "Some words and ANOTHER one " * 50
    expected = [w for part in languages._text_words(text) for w in part]
    monkeypatch.setattr(languages, "_PART_LETTERS", 64)
    parts = list(languages._text_words(text))
    assert len(parts) > 10 and [w for part in parts for w in part] == expected
