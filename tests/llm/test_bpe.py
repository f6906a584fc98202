import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tiktoken.load import load_tiktoken_bpe

from strata.llm import bpe


@pytest.fixture(scope="module")
def library():
    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    return tiktoken.Encoding("plain", pat_str=bpe.PIECES, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def encoder(library):
    return bpe.PrefixEncoder(library._mergeable_ranks)


def test_documents_encode_as_in_the_library_and_decode_to_their_bytes(spark, odd_docs, library):
    tokenizer = bpe.Tokenizer(spark)
    tokens = odd_docs.select("text", tokenizer.encode("text").alias("tokens"))
    for row in tokens.select("text", "tokens", tokenizer.decode("tokens").alias("bytes")).collect():
        assert row.tokens == library.encode_ordinary(row.text or "")
        assert bytes(row.bytes) == (row.text or "").encode()
    for row in odd_docs.select("text", tokenizer.round_trip("text").alias("both")).collect():
        assert row.both.tokens == library.encode_ordinary(row.text or "") and bytes(row.both.decoded) == (row.text or "").encode()


def test_an_empty_table_gives_no_rows(spark, make_docs):
    assert make_docs([]).select(bpe.Tokenizer(spark).encode("text")).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text("abcdehinorst ' ", max_size=80))
def test_any_text_encodes_as_in_the_library(encoder, library, text):
    assert encoder.encode(text) == library.encode_ordinary(text)


@settings(max_examples=200, deadline=None)
@given(st.binary(max_size=40), st.binary(max_size=40))
def test_appended_bytes_go_on_from_the_stored_prefixes(encoder, start, more):
    known = encoder.last_tokens(start)
    assert encoder.last_tokens(start + more, known) == encoder.last_tokens(start + more)


def test_a_very_long_piece_is_encoded_whole(encoder, library):
    text = "abracadabra" * 2_000
    assert encoder.encode(text) == library.encode_ordinary(text)
