"""Score texts with a bigram model whose estimates are mixed by deleted interpolation.

Counting all bigrams of a corpus row by row would move far more than the corpus itself. So
documents meet in chunks, each chunk sends its distinct words and bigrams once, packed by key
range, and gets their counts in the whole corpus back in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import lower, mix, text_slices, word_hashes, word_ranges
from strata.session import run_dir, shared_dir

CHUNK_BYTES = 8 << 20
#: Text whose words and bigrams share a key range.
RANGE_BYTES = 16 << 20
END = np.uint64(1)  # stands for the end of a text, and before its first word
PAIR_BYTES = 5

_REQUEST = "part int, chunk int, words binary, word_counts binary, pairs binary, pair_counts binary"
_ANSWER = "part int, chunk int, word_counts binary, pair_counts binary"


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, an ``END`` after each text, and the number of tokens of each text."""
    hashes, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for _, _, data, offsets in text_slices(texts.combine_chunks()):
        starts, ends, number = word_ranges(data, offsets)
        hashes.append(word_hashes(lower(data), starts, ends))
        counts.append(number)
    words, lengths = np.concatenate(hashes), np.concatenate(counts) + 1
    tokens = np.full(lengths.sum(), END)
    inside = np.ones(len(tokens), bool)
    inside[np.cumsum(lengths) - 1] = False
    tokens[inside] = words
    return tokens, lengths


def _pairs(tokens: np.ndarray) -> np.ndarray:
    return mix(np.concatenate([[END], tokens[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _pack(counts: np.ndarray) -> bytes:
    """Counts as bytes, all first bytes before all second ones and so on: mostly zeros, which compress away."""
    return counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _part_ends(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where the key ranges begin and end in sorted keys."""
    borders = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, borders), [len(keys)]])


def _requests(parts: int):
    """The distinct words and bigrams of a chunk by key range, with their counts in its training texts."""

    def run(chunk: pa.Table) -> pa.Table:
        tokens, lengths = _tokens(chunk["text"])
        learnt = np.repeat(chunk["learn"].to_numpy().astype(bool), lengths)
        packed = []
        for keys, size in ((tokens, 8), (_pairs(tokens), PAIR_BYTES)):
            distinct, at = np.unique(keys, return_inverse=True)
            counts = np.bincount(at[learnt], minlength=len(distinct))
            # Within a range the low bytes tell bigrams apart; ranges hold about as many keys at any scale.
            raw = distinct.view(np.uint8).reshape(-1, 8)[:, :size]
            ends = _part_ends(distinct, parts)
            packed += [[raw[a:b].tobytes() for a, b in zip(ends, ends[1:])],
                       [_pack(counts[a:b]) for a, b in zip(ends, ends[1:])]]
        rows = [(i, chunk["chunk"][0].as_py(), *row) for i, row in enumerate(zip(*packed)) if row[0] or row[2]]
        names = ["part", "chunk", "words", "word_counts", "pairs", "pair_counts"]
        kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return run


def _summed(keys: pa.ChunkedArray, counts: pa.ChunkedArray, size: int) -> list[bytes]:
    """For each row's keys their counts over all rows, in the row's own order."""
    sizes = [len(k) // size for k in keys.to_pylist()]
    padded = np.zeros((sum(sizes), 8), np.uint8)
    padded[:, :size] = np.frombuffer(b"".join(keys.to_pylist()), np.uint8).reshape(-1, size)
    _, at = np.unique(padded.view(np.uint64).ravel(), return_inverse=True)
    total = np.bincount(at, weights=np.concatenate([_unpack(c) for c in counts.to_pylist()]))
    found, ends = total[at].astype(np.int64), np.cumsum([0, *sizes])
    return [_pack(found[a:b]) for a, b in zip(ends, ends[1:])]


def _answer(part: pa.Table) -> pa.Table:
    return pa.table({
        "part": part["part"], "chunk": part["chunk"],
        "word_counts": pa.array(_summed(part["words"], part["word_counts"], 8), pa.binary()),
        "pair_counts": pa.array(_summed(part["pairs"], part["pair_counts"], PAIR_BYTES), pa.binary()),
    })


def _attach(kind: str, chunk: pa.Table, answers: pa.Table) -> pa.Table:
    """Per text the corpus counts of its words and bigrams, token by token, as integers of ``kind``."""
    tokens, lengths = _tokens(chunk["text"])
    ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    answers = answers.sort_by("part")
    columns = [chunk["id"].combine_chunks(), chunk["learn"].combine_chunks()]
    for keys, name in ((tokens, "word_counts"), (_pairs(tokens), "pair_counts")):
        counts = np.concatenate([_unpack(c) for c in answers[name].to_pylist()])
        columns.append(pa.ListArray.from_arrays(ends, pa.array(counts[np.unique(keys, return_inverse=True)[1]].astype(kind))))
    return pa.table(columns, names=["id", "learn", "words", "pairs"])


def corpus_counts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, learn, words, pairs)``: for each token how often it, and it after its
    predecessor, occur in the texts with ``learn``. The last token is the end of the text.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    size, rows = docs.agg(F.coalesce(F.sum(F.octet_length(text_column)), F.lit(0)), F.count(F.lit(1))).first()
    chunk = F.pmod(F.xxhash64(id_column, text_column), F.lit(size // CHUNK_BYTES + 1)).cast("int")
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                        F.col(text_column).alias("text"), chunk.alias("chunk"))
    answers = (
        texts.groupBy("chunk").applyInArrow(_requests(size // RANGE_BYTES + 1), _REQUEST)
        .groupBy("part").applyInArrow(_answer, _ANSWER)
    )
    kind = texts.schema["id"].dataType.simpleString()
    # No count exceeds the bytes and ends of all texts.
    narrow = size + rows < 1 << 31
    number = "int" if narrow else "bigint"
    found = texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda chunk, answers: _attach("int32" if narrow else "int64", chunk, answers),
        f"id {kind}, learn boolean, words array<{number}>, pairs array<{number}>")
    path = run_dir(spark, "corpus-counts")
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


# ---------------------------------------------------------------- mixture weights

_STEPS = 4  # levels per doubling when tokens are grouped for learning the weights
_SLICE_TOKENS = 1 << 18


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows holding about ``_SLICE_TOKENS`` tokens each, so that long texts need no more memory."""
    for batch in batches:
        ends = np.cumsum(batch.column("words").value_lengths().to_numpy())
        row = 0
        while row < len(batch):
            done = ends[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(ends, done + _SLICE_TOKENS, "right")))
            yield batch.slice(row, end - row)
            row = end


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each token, of the context before it and of both together; number of tokens per text."""
    words, pairs = batch.column("words"), batch.column("pairs")
    lengths = words.value_lengths().to_numpy()
    word = words.flatten().to_numpy().astype(np.float64)
    ends = np.cumsum(lengths)
    context = np.concatenate([word[-1:], word[:-1]])
    context[ends - lengths] = word[ends - 1]  # a text begins after an end
    return word, context, pairs.flatten().to_numpy().astype(np.float64), lengths


def context_bucket(count: np.ndarray) -> np.ndarray:
    """Contexts share mixture weights with others about as frequent: one bucket for each doubling."""
    return np.frexp(count.astype(np.float64))[1]


def _level(x: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.where(x > 0, np.clip(np.abs(np.log2(x)) * _STEPS + 1.5, 1, 255), 0).astype(np.int64)


def _deleted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group training tokens by what the model would know of them had they been left out."""
    cells = np.zeros(1 << 22, np.int64)
    for batch in _slices(batches):
        word, context, pair, _ = _flat(batch)
        key = context_bucket(context - 1) << 16 | _level((pair - 1) / np.maximum(context - 1, 1)) << 8 | _level(word - 1)
        np.add.at(cells, key, 1)
    kept = np.flatnonzero(cells)
    yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(cells[kept])], ["cell", "tokens"])


def mixture_weights(counts: DataFrame, tokens: int, types: int, rounds: int = 50) -> np.ndarray:
    """Weights of bigram, word and uniform estimate for each context bucket, by expectation-maximisation.

    Each training token is held out in turn: its own occurrence is taken from all counts. All
    tokens take part; they are grouped into cells first, whose number doesn't grow with the corpus.
    """
    found = (
        counts.where("learn").select("words", "pairs").mapInArrow(_deleted, "cell bigint, tokens bigint")
        .groupBy("cell").agg(F.sum("tokens").alias("tokens")).orderBy("cell").toPandas()
    )
    cell, weight = found["cell"].to_numpy(np.int64), found["tokens"].to_numpy(np.float64)
    bucket, pair, word = cell >> 16, cell >> 8 & 255, cell & 255
    chances = np.stack([
        np.where(pair > 0, 2.0 ** (-(pair - 1) / _STEPS), 0),
        np.where(word > 0, 2.0 ** ((word - 1) / _STEPS) / max(tokens - 1, 1), 0),
        np.full(len(cell), 1 / (types + 1)),
    ], axis=1)
    mixed = np.full((64, 3), 1 / 3)
    for _ in range(rounds):
        share = mixed[bucket] * chances
        share *= (weight / share.sum(axis=1))[:, None]
        total = np.full((64, 3), 1e-3)  # buckets without tokens keep equal weights
        np.add.at(total, bucket, share)
        mixed = total / total.sum(axis=1, keepdims=True)
    return mixed


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, learn, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    Tokens are the words, A-Z in lower case, and one end; a null or empty text is just its end.
    Counts come from the rows with ``learn``. ``base_score`` is the log10 probability of the
    text under add-one word frequencies, ``score`` that under the mixture of bigram, word and
    uniform estimates, whose weights depend on how frequent the context is.
    """
    counts = corpus_counts(docs, learn, id_column, text_column)
    once = F.aggregate("words", F.lit(0.0), lambda total, n: total + 1 / n)  # adds up to 1 for each distinct token
    tokens, types = counts.where("learn").agg(F.sum(F.size("words")), F.round(F.sum(once)).cast("long")).first()
    tokens, types = tokens or 0, types or 0
    mixed = mixture_weights(counts, tokens, types)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            word, context, pair, lengths = _flat(batch)
            weights = mixed[context_bucket(context)]
            chance = weights[:, 0] * pair / np.maximum(context, 1) + weights[:, 1] * word / max(tokens, 1) + weights[:, 2] / (types + 1)
            starts = np.cumsum(lengths) - lengths
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("learn"), pa.array(lengths.astype(np.int64)),
                pa.array(np.add.reduceat((word > 0).astype(np.int64), starts)), pa.array(np.full(len(batch), tokens)),
                pa.array(np.add.reduceat(np.log10((word + 1) / (tokens + types + 1)), starts)),
                pa.array(np.add.reduceat(np.log10(chance), starts)),
            ], ["id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = counts.schema["id"].dataType.simpleString()
    return counts.mapInArrow(score, f"id {kind}, learn boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                                    "base_score double, score double")
