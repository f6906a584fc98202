"""Which tokens of two tokenizers cover the same text.

A text is encoded by both. Where a token of each ends at the same byte and the next ones of both begin
with a space, the text can be cut: nothing reaches over that border. What lies between two borders is
mostly one word, so a few windows make up most of a corpus, and each is aligned once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import PIECES as PATTERN
from strata.session import run_dir, shared_dir

#: The vocabularies used by default, in the folder that TOKENIZER_DIR names.
BYTE_BPE, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Links between tokens that are frequent enough to be sent to every executor: at most so many.
FREQUENT_LINKS = 250_000

#: Longer texts are encoded in parts, which end before a space between two words.
PART_LETTERS = 1 << 16
_GROUP_LETTERS = 1 << 19  # of parts that are aligned in one go
_ROWS = 512
_BORDER = regex.compile(r"(?<=[\p{L}\p{N}]) (?=[\p{L}\p{N}])")


class Alignment(NamedTuple):
    """Of one text: how many tokens of either kind, groups and links; the groups as text; distinct links and how often each occurs."""

    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    groups: str
    links: np.ndarray
    times: np.ndarray


NOTHING = Alignment(0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64))


def byte_level_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for themselves, others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_ranks(file: bytes) -> dict[bytes, int]:
    """Bytes and number of every token in a byte-level BPE file, without special tokens.

    Numbers must follow the order of the merges, as they do where a vocabulary was numbered while it was
    learnt; only then do they say which merge comes first.
    """
    found, letters = json.loads(file), byte_level_letters()
    vocabulary, merges = found["model"]["vocab"], found["model"]["merges"]
    order = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    if order != sorted(order):
        raise ValueError("the numbers of the tokens don't follow the order of the merges")
    special = {token["content"] for token in found["added_tokens"]}
    return {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}


def _joined(parts: list[Alignment]) -> Alignment:
    """The alignment of a text from those of its parts, one after another."""
    if len(parts) == 1:
        return parts[0]
    links, at = np.unique(np.concatenate([p.links for p in parts]), return_inverse=True)
    times = np.zeros(len(links), np.int64)
    np.add.at(times, at, np.concatenate([p.times for p in parts]))
    return Alignment(*(sum(p[i] for p in parts) for i in range(4)), ";".join([p.groups for p in parts]), links, times)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...`` up to its size, then the same for the next start."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _join(ends: np.ndarray, texts: pa.Array, between: str) -> pa.Array:
    """Runs of ``texts`` up to each end, joined."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), texts), between)


class _Vocabulary:
    """The bytes of each token, their number, and whether they begin with a space."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = pa.array(tokens, pa.large_binary())
        self.numbers = pa.array(map(str, range(len(tokens))), pa.string())
        self.sizes = np.array([len(t) for t in tokens])
        self.spaced = np.array([t.startswith(b" ") for t in tokens])

    def spell(self, encoded: list[list[int]], texts: list[bytes]) -> list[bool]:
        """For each text whether its tokens give it back."""
        ids = np.fromiter(chain.from_iterable(encoded), np.int64)
        made = (self.bytes.take(pa.array(ids)).buffers()[2] or pa.py_buffer(b"")).to_pybytes()
        if made == b"".join(texts) and all(encoded):
            ends = np.cumsum(self.sizes[ids])[np.cumsum([len(e) for e in encoded]) - 1]
            return (ends == np.cumsum([len(t) for t in texts])).tolist()
        return [b"".join(self.bytes.take(pa.array(e, pa.int64())).to_pylist()) == t for e, t in zip(encoded, texts)]


class Aligner:
    """Aligns texts between a byte-level BPE and a piece model that writes spaces as U+2581."""

    def __init__(self, byte_bpe: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        ranks = byte_level_ranks(byte_bpe)
        self.a = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        tokens = {i: token for token, i in ranks.items()}
        self.vocabulary_a = _Vocabulary([tokens.get(i, b"") for i in range(max(tokens) + 1)])
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.vocabulary_b = _Vocabulary([
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else b"" if self.b.is_control(i) or self.b.is_unknown(i)
            else name.replace("▁", " ").encode() for i, name in enumerate(names)])
        self.cuts = not any("▁" in name.lstrip("▁") for name in names)  # no piece reaches from one word into the next

    def parts(self, text: str) -> list[str]:
        """The text without the spaces at which it is cut; either tokenizer puts one before each part."""
        out, start = [], 0
        while self.cuts and len(text) - start > PART_LETTERS and (border := _BORDER.search(text, start + PART_LETTERS)):
            out.append(text[start:border.start()])
            start = border.end()
        return [*out, text[start:]]

    def align_parts(self, parts: list[str]) -> list[Alignment | None]:
        """The alignment of each part; None if the tokens don't spell it."""
        texts = [f" {part}".encode() for part in parts]
        of_a = [self.a.encode_ordinary(f" {part}") for part in parts]
        of_b = self.b.encode(parts, num_threads=1)
        good = [x and y for x, y in zip(self.vocabulary_a.spell(of_a, texts), self.vocabulary_b.spell(of_b, texts))]
        of_a, of_b = ([found for found, fine in zip(encoded, good) if fine] for encoded in (of_a, of_b))
        aligned = iter(self._align(of_a, of_b) if of_a else ())
        return [next(aligned) if fine else None for fine in good]

    def _align(self, of_a: list[list[int]], of_b: list[list[int]]) -> list[Alignment]:
        """Cut encodings of the same texts into windows and align each distinct window once.

        Every text begins with a space, so no window reaches from one into the next.
        """
        a, b = (np.fromiter(chain.from_iterable(encoded), np.int64) for encoded in (of_a, of_b))
        lengths_a, lengths_b = np.array(list(map(len, of_a))), np.array(list(map(len, of_b)))
        ends_a, ends_b = np.cumsum(self.vocabulary_a.sizes[a]), np.cumsum(self.vocabulary_b.sizes[b])
        border = np.zeros((2, ends_a[-1] + 1), bool)
        border[0, ends_a] = border[1, ends_b] = True
        i, j = np.flatnonzero(border[1, ends_a])[:-1] + 1, np.flatnonzero(border[0, ends_b])[:-1] + 1
        anchors = self.vocabulary_a.spaced[a[i]] & self.vocabulary_b.spaced[b[j]]
        starts_a, starts_b = np.append(0, i[anchors]), np.append(0, j[anchors])
        sizes_a, sizes_b = np.diff(starts_a, append=len(a)), np.diff(starts_b, append=len(b))

        # A window is known by its token numbers, with the number of its A tokens ahead of them.
        ends = np.cumsum(1 + sizes_a + sizes_b)
        begins = ends - 1 - sizes_a - sizes_b
        keys = np.empty(ends[-1], np.int32)
        keys[begins] = sizes_a
        keys[_ranges(begins + 1, sizes_a)] = a
        keys[_ranges(begins + 1 + sizes_a, sizes_b)] = b
        known = pa.Array.from_buffers(pa.large_binary(), len(ends), [
            None, pa.py_buffer(np.append(0, ends) * 4), pa.py_buffer(keys)]).dictionary_encode()
        window = known.indices.to_numpy()
        first = np.empty(len(known.dictionary), np.int64)
        first[window[::-1]] = np.arange(len(window))[::-1]
        groups, n_groups, links, n_links = self._align_windows(
            a[_ranges(starts_a[first], sizes_a[first])], b[_ranges(starts_b[first], sizes_b[first])], np.cumsum(sizes_a[first]))

        until = np.searchsorted(starts_a, np.cumsum(lengths_a))  # windows up to the end of each text
        texts = _join(until, groups.take(pa.array(window)), ";").to_pylist()
        groups_until = np.cumsum(n_groups[window])[until - 1]
        links_until = np.cumsum(n_links[window])[until - 1]
        found = links[_ranges((np.cumsum(n_links) - n_links)[window], n_links[window])]
        counts = zip(lengths_a.tolist(), lengths_b.tolist(), np.diff(groups_until, prepend=0).tolist(),
                     np.diff(links_until, prepend=0).tolist(), texts, np.split(found, links_until[:-1]))
        return [Alignment(*count, *np.unique(pairs, return_counts=True)) for *count, pairs in counts]

    def _align_windows(self, a: np.ndarray, b: np.ndarray, until: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Groups as text and their number, links and their number, for windows that lie one after another.

        ``until`` says where the A tokens of each window end. A group ends wherever a token of each ends.
        Between any two neighbouring ends lies one link, as just one token of each covers these bytes.
        """
        ends_a, ends_b = np.cumsum(self.vocabulary_a.sizes[a]), np.cumsum(self.vocabulary_b.sizes[b])
        border = np.zeros((2, ends_a[-1] + 1), bool)
        border[0, ends_a] = border[1, ends_b] = True
        ends = np.flatnonzero(border[0] | border[1])
        in_a, in_b = border[0, ends], border[1, ends]
        past_a, past_b, both = np.cumsum(in_a), np.cumsum(in_b), in_a & in_b
        links = a[past_a - in_a] << 32 | b[past_b - in_b]
        links_until = np.searchsorted(ends, ends_a[until - 1]) + 1
        groups_until = np.cumsum(both)[links_until - 1]
        sides = (_join(past[both], numbers.take(pa.array(ids)), ",") for past, numbers, ids in (
            (past_a, self.vocabulary_a.numbers, a), (past_b, self.vocabulary_b.numbers, b)))
        groups = _join(groups_until, pc.binary_join_element_wise(*sides, "|"), ";")
        return groups, np.diff(groups_until, prepend=0), links, np.diff(links_until, prepend=0)

    def align_texts(self, texts: list[str | None]) -> list[Alignment]:
        """The same for whole texts; one without tokens, or with a part that isn't spelt, has none."""
        found: list[list[Alignment | None]] = [[] for _ in texts]
        rows, parts, letters = [], [], 0

        def add() -> None:
            for row, aligned in zip(rows, self.align_parts(parts) if parts else ()):
                found[row].append(aligned)

        for row, text in enumerate(texts):
            for part in self.parts(text) if text else ():
                rows.append(row)
                parts.append(part)
                letters += len(part)
                if letters > _GROUP_LETTERS:
                    add()
                    rows, parts, letters = [], [], 0
        add()
        return [_joined(aligned) if aligned and None not in aligned else NOTHING for aligned in found]


@lru_cache(1)
def _load(byte_bpe: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_bpe, pieces)


def _read(path: str | None, name: str) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])


def align_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", byte_bpe: str | None = None,
                pieces: str | None = None) -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, groups, links)`` for every row of ``docs``.

    A space and the text are encoded by the byte-level BPE (A) and the piece model (B) in the given files.
    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: token numbers up to each byte where a token of both ends.
    ``links`` counts the pairs of tokens that share a byte. Null and empty texts, and those that a tokenizer
    does not give back byte by byte, have no tokens and an empty ``groups``.
    """
    spark: SparkSession = docs.sparkSession
    # Two files whose size doesn't depend on the data.
    files = spark.sparkContext.broadcast((_read(byte_bpe, BYTE_BPE), _read(pieces, PIECES)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _load(*files.value)
        for batch in (batch.slice(row, _ROWS) for batch in batches for row in range(0, len(batch), _ROWS)):
            found = aligner.align_texts(batch.column(1).to_pylist())
            numbers = np.array([f[:4] for f in found], np.int64)
            pairs, times = np.concatenate([f.links for f in found]), np.concatenate([f.times for f in found])
            ends = np.cumsum([0, *(len(f.links) for f in found)])
            flat = pa.StructArray.from_arrays(
                [pa.array(c.astype(np.int32)) for c in (pairs >> 32, pairs & 0xFFFFFFFF, times)],
                fields=list(_LINK))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, numbers.T), pa.array([f.groups for f in found], pa.string()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
                ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    kind = docs.select(id_column).schema[0].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        run, f"id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links array<struct<a: int, b: int, times: int>>")


def _frequent(counts: DataFrame, most: int) -> int:
    """The least power of two that at most ``most`` counts reach."""
    sizes = counts.groupBy(F.length(F.bin("count")).alias("bits")).count().orderBy(F.desc("bits")).collect()  # 63 rows at most
    least, seen = 63, 0
    for bits, rows in sizes:
        seen += rows
        if seen > most:
            break
        least = bits
    return 1 << (least - 1)


def with_link_counts(aligned: DataFrame, frequent: int = FREQUENT_LINKS) -> DataFrame:
    """Replace ``links`` by how common they are: ``n_best`` and ``count_sum``.

    ``aligned`` has a column ``links`` as from :func:`align_texts`; it is written once and other columns stay. A pair's
    count is the number of its links in all texts. ``n_best`` counts the links whose pair is the most
    frequent one of its B token, ties included, and ``count_sum`` adds up the counts of all links.

    The most frequent pairs are looked up in place; only links of rarer ones are shuffled.
    """
    spark = aligned.sparkSession
    shared_dir(spark)
    path = run_dir(spark, "token-links")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    links = stored.select("row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.sum("times").alias("count"))
    # A B token meets at most as many A tokens as their vocabulary holds.
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    counts = counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best")).checkpoint()
    least = _frequent(counts, frequent)
    near = links.join(F.broadcast(counts.where(F.col("count") >= least)), ["a", "b"], "left")
    far = near.where("count IS NULL").select("row", "a", "b", "times").join(counts.where(F.col("count") < least), ["a", "b"])
    sums = near.where("count IS NOT NULL").unionByName(far).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return stored.join(sums, "row", "left").select(
        *[c for c in aligned.columns if c != "links"], F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"))
