"""Language of a text, by character models with interpolated Kneser-Ney smoothing.

Each language has a model of its words, letter by letter. A text has the language whose model needs the fewest bits
per letter. As the score of a text is the sum over its words, a word is scored once and remembered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import mix

ORDER = 5
#: The models learn from at most about so many passages of so many letters, shared evenly by the languages.
TRAINING_PASSAGES, PASSAGE_LETTERS = 2048, 4096
#: Languages that can be learnt: the ones with the most text.
LANGUAGES = 200
#: One passage in so many is set aside to calibrate scores and rejection.
CALIBRATION = 5
#: A text is not accepted when its cross-entropy lies so many standard deviations above that of passages set aside.
DEVIATIONS = 5.0
#: What texts without letters, or scored without any model, get.
UNDETERMINED = "und"

_WORD = r"\p{L}[\p{L}\p{M}]*"
_find_words = regex.compile(_WORD).findall
_SLICE_WORDS, _PART_LETTERS, _REMEMBERED = 1 << 18, 1 << 20, 1 << 23
_BASE = 0x9E3779B97F4A7C15


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each between two spaces, and every letter's place in its word."""
    text = np.frombuffer("".join([f" {word} " for word in words]).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    lengths = np.array([len(word) + 2 for word in words])
    return text, np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _grams(text: np.ndarray) -> list[np.ndarray]:
    """For each order from 0 on a hash of the n-gram that ends at each letter. Those that begin in an earlier word mean nothing."""
    sums, out = np.zeros(len(text), np.uint64), [np.zeros(len(text), np.uint64)]
    for order in range(1, ORDER + 1):
        sums[order - 1:] += (text[:len(text) - order + 1] + np.uint64(1)) * np.uint64(pow(_BASE, order - 1, 2**64))
        out.append(mix(sums + np.uint64(order)))
    return out


def _sorted(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, values = np.concatenate(keys), np.concatenate(values)
    order = np.argsort(keys)
    return keys[order], values[order].astype(np.float32)


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values at ``keys`` and which of them are there."""
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return table[1][at], table[0][at] == keys


class KneserNey:
    """Sorted hashes of n-grams with their log probability, and of contexts with the log weight of the shorter context."""

    def __init__(self, words: list[str], counts: np.ndarray):
        text, place = _letters(words)
        grams = _grams(text)
        weight = np.repeat(counts.astype(np.float64), [len(word) + 2 for word in words])
        self.symbols = len(np.unique(text)) + 1  # and one for all others
        probabilities, contexts = ([], []), ([], [])
        shorter = (np.zeros(1, np.uint64), np.full(1, 1 / self.symbols))
        for order in range(1, ORDER + 1):
            # A letter is predicted, so it isn't the space before a word.
            there = np.flatnonzero((place >= order - 1) & (place > 0))
            keys, first, at = np.unique(grams[order][there], return_index=True, return_inverse=True)
            first = there[first]
            used = np.bincount(at, weights=weight[there])
            if order < ORDER:  # count the letters it follows instead, unless it begins with the word
                longer = np.flatnonzero(place >= order)
                longer = longer[np.unique(grams[order + 1][longer], return_index=True)[1]]
                follows = np.bincount(np.searchsorted(keys, grams[order][longer]), minlength=len(keys))
                used = np.where((place[first] == order - 1) & (order > 1), used, follows)
            once, twice = np.sum(used == 1), np.sum(used == 2)
            discount = once / (once + 2 * twice) if once and twice else 0.5
            before = grams[order - 1][first - 1] if order > 1 else np.zeros(len(first), np.uint64)
            context, of = np.unique(before, return_inverse=True)
            total, kinds = np.bincount(of, weights=used), np.bincount(of)
            left = discount * kinds / total
            at = np.searchsorted(shorter[0], grams[order - 1][first])
            chance = (used - discount) / total[of] + left[of] * shorter[1][at]
            shorter = keys, chance
            for kept, found in ((probabilities, (keys, chance)), (contexts, (context, left))):
                kept[0].append(found[0])
                kept[1].append(np.log(found[1]))
        self.probabilities, self.contexts = _sorted(*probabilities), _sorted(*contexts)

    def score(self, grams: list[np.ndarray], place: np.ndarray) -> np.ndarray:
        """Log probability of every letter after those before it in its word; 0 for the space before a word."""
        total, open_ = np.zeros(len(place)), np.flatnonzero(place > 0)
        for order in range(ORDER, 0, -1):
            now = place[open_] >= order - 1
            at = open_[now]
            value, known = _look_up(self.probabilities, grams[order][at])
            total[at[known]] += value[known]
            missed = at[~known]
            weight, seen = _look_up(self.contexts, grams[order - 1][missed - 1] if order > 1 else np.zeros(len(missed), np.uint64))
            total[missed[seen]] += weight[seen]
            open_ = np.concatenate([open_[~now], missed])
        total[open_] -= np.log(self.symbols)
        return total


@dataclass(frozen=True)
class LanguageModels:
    """One model per language, and how their scores are read."""

    languages: list[str]
    models: list[KneserNey]
    mean: np.ndarray  # of each language: cross-entropy per letter of its own texts
    spread: np.ndarray  # its variance between texts
    noise: np.ndarray  # and within them, per letter
    temperature: float  # by which log probabilities are divided before they are compared

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        if not words:
            return np.zeros((0, len(self.models)))
        text, place = _letters(words)
        grams, starts = _grams(text), np.flatnonzero(place == 0)
        return np.stack([np.add.reduceat(model.score(grams, place), starts) for model in self.models], axis=1)


def training_words(docs: DataFrame, language_column: str = "lang", id_column: str = "doc_id", text_column: str = "text",
                   passages: int = TRAINING_PASSAGES) -> DataFrame:
    """``(language, passage, word, times)`` of a sample of passages from all over the texts that have a language.

    ``passage`` is null for words to learn from and names the passage of those set aside. The sample hangs on ids
    and lengths alone, and its size doesn't grow with the table.
    """
    text = F.lower(F.col(text_column))
    rows = docs.where(F.col(language_column).isNotNull() & (F.length(text_column) > 0)).select(
        F.col(id_column).alias("id"), F.col(language_column).cast("string").alias("language"), text.alias("text"),
        F.ceil(F.length(text) / PASSAGE_LETTERS).cast("int").alias("parts"))
    sizes = rows.groupBy("language").agg(F.sum("parts").alias("all")).orderBy(F.desc("all"), "language").limit(LANGUAGES).collect()
    share = {r["language"]: passages / len(sizes) / r["all"] for r in sizes}
    if not share:
        return rows.sparkSession.createDataFrame([], "language string, passage bigint, word string, times bigint")
    shares = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("language")]
    drawn = F.filter(F.sequence(F.lit(0), F.col("parts") - 1),
                     lambda i: F.pmod(F.xxhash64("id", i), F.lit(1 << 30)) < F.col("share") * float(1 << 30))
    place = F.xxhash64(F.lit("set aside"), "id", "part")
    return (
        rows.withColumn("share", shares).where("share IS NOT NULL").withColumn("part", F.explode(drawn))
        .select("language", F.when(F.pmod(place, F.lit(CALIBRATION)) == 0, place).alias("passage"),
                F.explode(F.regexp_extract_all(F.substring("text", F.col("part") * PASSAGE_LETTERS + 1, F.lit(PASSAGE_LETTERS)),
                                               F.lit(f"({_WORD})"))).alias("word"))
        .groupBy("language", "passage", "word").agg(F.count(F.lit(1)).alias("times"))
    )


def train_languages(docs: DataFrame, language_column: str = "lang", id_column: str = "doc_id", text_column: str = "text",
                    passages: int = TRAINING_PASSAGES) -> LanguageModels:
    """Models of all languages in ``language_column``; rows without one are left out.

    The words of a bounded sample are counted in Spark and the models made from the counts. A language whose sample
    has no word to learn from is not learnt.
    """
    found = training_words(docs, language_column, id_column, text_column, passages).toPandas()
    found = found.sort_values(["language", "word", "passage"], ignore_index=True)
    aside = found["passage"].notna()
    learnt = {name: rows for name, rows in found[~aside].groupby("language")}
    models = [KneserNey(rows["word"].tolist(), rows["times"].to_numpy()) for rows in learnt.values()]
    untuned = LanguageModels(list(learnt), models, *np.ones((3, len(models))), 1.0)
    return _calibrated(untuned, found[aside & found["language"].isin(list(learnt))])


def _calibrated(untuned: LanguageModels, aside: pd.DataFrame) -> LanguageModels:
    """Set mean, variances and temperature by passages that the models haven't seen."""
    names, models = untuned.languages, untuned.models
    own, times = aside["language"].map({name: i for i, name in enumerate(names)}).to_numpy(np.int64), aside["times"].to_numpy()
    scores = untuned.word_scores(aside["word"].tolist())
    letters = aside["word"].str.len().to_numpy(np.float64) + 1
    needed = -scores[np.arange(len(own)), own]
    mean, spread, noise = np.full(len(names), np.inf), np.zeros(len(names)), np.zeros(len(names))
    for i in range(len(names)):
        mine = own == i
        if mine.any():  # a language without such passages accepts every text
            n, bits = letters[mine] * times[mine], needed[mine] * times[mine]
            mean[i] = bits.sum() / n.sum()
            noise[i] = (times[mine] * (needed[mine] - mean[i] * letters[mine]) ** 2).sum() / n.sum()
            _, passage = np.unique(aside["passage"].to_numpy()[mine], return_inverse=True)
            spread[i] = np.var(np.bincount(passage, bits) / np.bincount(passage, n))
    temperatures = np.geomspace(0.5, 8, 25)

    def loss(temperature: float) -> float:
        scaled = scores / temperature
        top = scaled.max(axis=1, keepdims=True)
        return float((times * (np.log(np.exp(scaled - top).sum(axis=1)) + top[:, 0] + needed / temperature)).sum())

    best = min(temperatures, key=loss) if len(own) else 1.0
    return LanguageModels(names, models, mean, spread, noise, float(best))


class _KnownWords(dict):
    """Numbers of the words met so far, with their scores; started anew when it is full."""

    def __init__(self, models: LanguageModels):
        super().__init__()
        self.models, self.new = models, []
        self.most = _REMEMBERED // max(len(models.models), 1)
        self.scores = np.zeros((0, len(models.models)))

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def look_up(self, words: list[str]) -> np.ndarray:
        if len(self) > self.most:
            self.clear()
            self.scores = self.scores[:0]
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            self.scores, self.new = np.concatenate([self.scores, self.models.word_scores(self.new)]), []
        return self.scores[at]


def _text_words(text: str | None) -> Iterator[list[str]]:
    """All words of a text in lower case; a long one is read in parts that end at a space."""
    start, text = 0, text or ""
    while start < len(text):
        end = text.find(" ", start + _PART_LETTERS)
        end = len(text) if end < 0 else end
        yield _find_words(text[start:end].lower())
        start = end


def _slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Words with the row that each is in, some hundred thousand at a time."""
    rows, counts, words = [], [], []
    for row, text in enumerate(texts):
        for found in _text_words(text.as_py()):
            rows.append(row)
            counts.append(len(found))
            words += found
            if len(words) >= _SLICE_WORDS:
                yield np.repeat(rows, counts), words
                rows, counts, words = [], [], []
    yield np.repeat(np.array(rows, np.int64), counts), words


def identify_languages(docs: DataFrame, models: LanguageModels, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, language, score, accepted)`` for every row of ``docs``.

    ``score`` is the chance of the language against the other ones. ``accepted`` is false when the text
    is unlike all that was learnt, such as one in another language. Texts that are null or have no letter
    get ``und``, score 0 and are not accepted; so do all texts if nothing was learnt. Of equal languages the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)  # bounded by the training sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        known, names = _KnownWords(models), np.array([*models.languages, UNDETERMINED], object)
        for batch in batches:
            total, letters = np.zeros((len(models.models), len(batch))), np.zeros(len(batch))
            for rows, words in _slices(batch.column(1)) if models.models else ():
                letters += np.bincount(rows, np.fromiter(map(len, words), np.int64, len(words)) + 1, len(batch))
                for of, found in zip(total, known.look_up(words).T):
                    of += np.bincount(rows, found, len(batch))
            best, some = np.full(len(batch), len(models.languages)), letters > 0
            score, accepted = np.zeros(len(batch)), np.zeros(len(batch), bool)
            if some.any():
                total, n = total[:, some], letters[some]
                best[some] = at = np.argmax(total / n, axis=0)
                top = total.max(axis=0)
                score[some] = 1 / np.exp((total - top) / models.temperature).sum(axis=0)
                limit = models.mean[at] + DEVIATIONS * np.sqrt(models.spread[at] + models.noise[at] / n)
                accepted[some] = -top / n <= limit
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted)],
                ["id", "language", "score", "accepted"])

    kind = docs.select(id_column).schema[0].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"id {kind}, language string, score double, accepted boolean")
