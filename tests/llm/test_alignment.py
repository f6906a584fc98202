import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from strata.llm import alignment

# Made up for the tests, to meet control strings, the space mark, joined letters, rare scripts and odd white space.
ODD_TEXTS = [
    None, "", " ", "  two  spaces ", "<|endoftext|> <s> </s> <0x0A> is text", "a▁b", "Don't  stop\n\n\tnow", "é é \U0001f600\U0001f468‍\U0001f469",
    "ภาษา 中文 الع", "\x00 nul", "a" * 3000, "the cat the cat the cat", " x　y",
]


@pytest.fixture(scope="module")
def plain():
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(f"{folder}/{alignment.BYTE_BPE}")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECES}")
    letters = alignment.byte_level_letters()

    def tokens(text):
        """Both encodings as ``(id, first byte, end)``, from the whole text at once."""
        if not text:
            return [], []
        of_a = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        of_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                for i in b.encode(text)]
        out = []
        for found in (of_a, of_b):
            if b"".join(t for _, t in found) != (" " + text).encode():
                return [], []
            at, spans = 0, []
            for i, t in found:
                spans.append((i, at, at + len(t)))
                at += len(t)
            out.append(spans)
        return out

    return tokens


def expected(texts, tokens):
    """``(n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` per text, by comparing all tokens."""
    encoded = [tokens(text) for text in texts]
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in encoded]
    counts = Counter(pair for found in links for pair in found)
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(most.get(j, 0), n)
    out = []
    for (a, b), found in zip(encoded, links):
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [(",".join(str(i) for i, s, _ in a if start <= s < end), ",".join(str(i) for i, s, _ in b if start <= s < end))
                  for start, end in zip([0, *ends], ends)]
        out.append((len(a), len(b), len(groups), len(found), sum(counts[p] == most[p[1]] for p in found),
                    sum(counts[p] for p in found), ";".join(map("|".join, groups))))
    return out


def run(make_docs, texts, **options):
    docs = make_docs([(i, text, "web") for i, text in enumerate(texts)])
    rows = alignment.with_link_counts(alignment.align_texts(docs), **options).orderBy("id").collect()
    return [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in rows]


@pytest.mark.parametrize("frequent", [0, 20, alignment.FREQUENT_LINKS])
def test_all_links_and_counts(spark, sf0001, make_docs, plain, frequent):
    real = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").where("length(text) < 900").select("text").collect()]
    texts = ODD_TEXTS + real[:40]
    assert run(make_docs, texts, frequent=frequent) == expected(texts, plain)


def test_texts_cut_into_parts_give_the_same_tokens(make_docs, plain, monkeypatch):
    text = "Some words, it's 12 or 345  and more; Ünïcode 日本 語 x_y " * 30
    whole = alignment.Aligner(*(alignment._read(None, name) for name in (alignment.BYTE_BPE, alignment.PIECES)))
    others = ["one more", None, "a▁b", text]
    expect = whole.align_texts([text, *others])
    monkeypatch.setattr(alignment, "PART_LETTERS", 50)
    monkeypatch.setattr(alignment, "_GROUP_LETTERS", 300)
    assert len(whole.parts(text)) > 10
    found = whole.align_texts([text, *others])
    assert found[0][:2] == tuple(map(len, plain(text))) and found[2] == found[3] == alignment.NOTHING
    for one, other in zip(found, expect):
        assert one[:5] == other[:5] and one.links.tolist() == other.links.tolist() and one.times.tolist() == other.times.tolist()


def test_odd_rows_and_none(odd_docs, make_docs):
    rows = alignment.with_link_counts(alignment.align_texts(odd_docs)).collect()
    assert len(rows) == odd_docs.count()
    assert all((r.n_a == 0) == (r.groups == "") for r in rows)
    assert alignment.with_link_counts(alignment.align_texts(make_docs([]))).collect() == []
