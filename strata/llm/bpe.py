"""Byte-level BPE: exact encoding that can go on after an append or near an edit, and decoding.

For every prefix of a word there is exactly one token that its encoding can end with: a
token that ends there and may follow the last token of the prefix before it. Two tokens may
follow each other when merging their joined bytes gives the two again. So one pass over the
bytes stores a last token per prefix, and the encoding is read backwards from the end.
Prefixes before an edit keep their tokens.
"""

from __future__ import annotations

import base64
import math
import os
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Cuts a text into the pieces that are encoded separately, as published with the vocabulary.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary used by default, in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.tiktoken"


class PrefixEncoder:
    """Encodes with the ranks of a vocabulary, ``{token bytes: rank}``."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PIECES):
        self.ranks, self.pieces = ranks, regex.compile(pattern)
        self.tokens = {i: token for token, i in ranks.items()}
        self.sizes = {i: len(token) for token, i in ranks.items()}
        self.longest = max(self.sizes.values())
        self.may_follow = lru_cache(1 << 16)(self._may_follow)
        self.parts: dict[int, tuple[int, int]] = {}  # the two tokens that were joined last
        self.found = ahocorasick.Automaton()
        for token, i in ranks.items():
            parts = self._merge(token)
            if len(parts) == 2:
                self.parts[i] = ranks[parts[0]], ranks[parts[1]]
            if len(parts) <= 2:  # others can't come out of merging
                self.found.add_word(token.decode("latin-1"), (len(token), i))
        self.found.make_automaton()

    def _merge(self, token: bytes) -> list[bytes]:
        """Join the pair of lowest rank, leftmost first, until two parts are left or nothing joins."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == math.inf:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives the two again.

        Merges are undone from the latest on. At no time may the parts on either side of the
        border have a merge of their own that comes before the next one undone.
        """
        tokens, parts, undone = self.tokens, self.parts, math.inf
        while self.ranks.get(tokens[left] + tokens[right], math.inf) >= undone:
            if left in parts and (left > right or right not in parts):
                undone, left = left, parts[left][1]
            elif right in parts:
                undone, right = right + 1, parts[right][0]  # of equal merges the border's comes first
            else:
                return True
        return False

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``piece``; the first ``len(known)`` are taken over.

        Item 0 stands for the empty prefix. To append, pass all items of the shorter piece; after
        an edit, those up to its first byte.
        """
        last = list(known or [-1])
        reach = max(0, len(last) - 1 - self.longest)
        wanted, may_follow = len(last) - 1, self.may_follow  # where the next prefix ends
        for end, (size, token) in self.found.iter(piece.decode("latin-1"), reach):
            if end == wanted and (end < size or may_follow(last[end + 1 - size], token)):
                last.append(token)
                wanted += 1
        return last

    def read_back(self, last: list[int]) -> list[int]:
        """The encoding that ends with the last item."""
        out, at, sizes = [], len(last) - 1, self.sizes
        while at:
            token = last[at]
            out.append(token)
            at -= sizes[token]
        out.reverse()
        return out

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else self.read_back(self.last_tokens(piece))

    def encode(self, text: str) -> list[int]:
        return [i for piece in self.pieces.findall(text) for i in self.encode_piece(piece.encode())]


class _KnownPieces(dict):
    """Encodings of the pieces met so far, as bytes of 32-bit numbers.

    When it is full, only the pieces met since then are kept: those before are looked up once more before they go.
    """

    def __init__(self, encoder: PrefixEncoder, most: int = 180_000):
        super().__init__()
        self.encoder, self.most, self.older = encoder, most, {}

    def __missing__(self, piece: str) -> bytes:
        found = self.older.get(piece)
        if found is None:
            found = array("i", self.encoder.encode_piece(piece.encode())).tobytes()
        if len(piece) < 64:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[piece] = found
        return found


@lru_cache(2)
def _load(vocabulary: bytes) -> tuple[PrefixEncoder, _KnownPieces]:
    encoder = PrefixEncoder({base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())})
    return encoder, _KnownPieces(encoder)


@lru_cache(2)
def _token_table(vocabulary: bytes) -> pa.Array:
    """The bytes of every token at its number; numbers without a token stand for no bytes."""
    tokens = {int(b): base64.b64decode(a) for a, b in map(bytes.split, vocabulary.splitlines())}
    return pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary())


def _encoded(texts: pa.Array, vocabulary: bytes) -> pa.ListArray:
    encoder, known = _load(vocabulary)
    cut = encoder.pieces.findall
    found = [b"".join(map(known.__getitem__, cut(text.as_py() or ""))) for text in texts]
    ends = np.cumsum([0, *(len(f) // 4 for f in found)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))


def _decoded(rows: pa.ListArray, vocabulary: bytes) -> pa.Array:
    # Looked-up tokens lie one after another in memory, so only the rows' ends have to be found.
    taken = _token_table(vocabulary).take(rows.flatten())
    ends = np.append(0, np.cumsum(pc.binary_length(taken).to_numpy()))
    rows_end = np.append(0, np.cumsum(rows.value_lengths().fill_null(0).to_numpy()))
    found = pa.Array.from_buffers(pa.large_binary(), len(rows), [
        None, pa.py_buffer(ends[rows_end].astype(np.int64)), taken.buffers()[2] or pa.py_buffer(b"")])
    return pc.if_else(rows.is_valid(), found, None).cast(pa.binary())


class Tokenizer:
    """Encoding and decoding of columns with the rank file at ``path``.

    The file, whose size doesn't depend on the data, is read once and sent to the executors.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
            self.vocabulary = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column | str) -> Column:
        """Token numbers ``array<int>`` of whole texts, without special tokens; a null text is empty."""
        vocabulary = self.vocabulary

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return _encoded(texts, vocabulary.value)

        # Marked so that Spark computes the tokens once, also where a decoder or another column uses them.
        return encode.asNondeterministic()(text)

    def decode(self, tokens: Column | str) -> Column:
        """The bytes that token numbers stand for; cast them to string to get the text. Null stays null."""
        vocabulary = self.vocabulary

        @F.arrow_udf("binary")
        def decode(rows: pa.Array) -> pa.Array:
            return _decoded(rows, vocabulary.value)

        return decode(tokens)

    def round_trip(self, text: Column | str) -> Column:
        """``struct<tokens, decoded>``: the text's token numbers and the bytes that these give when they are decoded.

        The same as :meth:`decode` after :meth:`encode`, but the tokens reach Python only once.
        """
        vocabulary = self.vocabulary

        @F.arrow_udf("struct<tokens: array<int>, decoded: binary>")
        def both(texts: pa.Array) -> pa.Array:
            tokens = _encoded(texts, vocabulary.value)
            return pa.StructArray.from_arrays([tokens, _decoded(tokens, vocabulary.value)], ["tokens", "decoded"])

        return both.asNondeterministic()(text)
