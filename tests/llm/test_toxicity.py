import random

from strata.llm import toxicity

MILD, HARSH = [f"plain{i}" for i in range(200)], ["idiot", "scum", "vermin", "moron"]


def made_up(draw, i):
    """A text of plain words; in every fourth one, invented insults are mixed in."""
    words = draw.choices(MILD, k=draw.randint(5, 80))
    if i % 4 == 0:
        words[draw.randrange(len(words))] = draw.choice(HARSH)
        words.append(draw.choice(HARSH))
    return (i, " ".join(words), "web"), (i, int(i % 4 == 0))


def test_held_out_documents_are_told_apart(spark, make_docs):
    draw = random.Random(6)
    rows, labels = zip(*[made_up(draw, i) for i in range(1200)])
    docs = make_docs(list(rows))
    known = spark.createDataFrame([*labels[:900], (None, 1), (5, None), (10**9, 1)], "doc_id bigint, toxic int")
    model = toxicity.train_toxicity(docs, known)
    assert len(model[0]) < 5_000
    score = {r.id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(score) == 1200 and all(0 <= s <= 1 for s in score.values())
    assert sum((score[i] >= 0.5) == bool(y) for i, y in labels[900:]) >= 0.95 * 300
    left = toxicity.drop_toxic(docs, model)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, s in score.items() if s < 0.5}
    again = toxicity.train_toxicity(docs.repartition(5), known)
    assert sorted(zip(*model[:2])) == sorted(zip(*again[:2]))


def test_odd_rows_and_missing_labels(spark, odd_docs, make_docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 1), (3, 0), (6, 0)], "doc_id bigint, toxic int")
    for known in (labels, labels.limit(0)):
        model = toxicity.train_toxicity(odd_docs, known)
        found = toxicity.score_toxicity(odd_docs, model).collect()
        assert len(found) == odd_docs.count() and all(0 <= r.score <= 1 for r in found)
        assert len({r.score for r in found if r.id in (3, 4, 5)}) == 1
    assert toxicity.score_toxicity(make_docs([]), model).collect() == []
    assert toxicity.drop_toxic(make_docs([]), model).collect() == []


def test_training_keeps_within_its_number_of_features(spark, make_docs):
    docs = make_docs([(i, "scum " + " ".join(f"w{i}x{j}" for j in range(500)), "web") for i in range(40)])
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id bigint, toxic int")
    assert len(toxicity.train_toxicity(docs, labels, most_features=100)[0]) == 0  # not even one text fits
    assert len(toxicity.train_toxicity(docs, labels)[0]) > 0
