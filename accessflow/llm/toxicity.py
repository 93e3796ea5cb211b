"""Toxicity of documents from a string-kernel support vector machine.

The kernel counts common subsequences of ``SUBSEQUENCE`` characters and weighs
each by ``DECAY`` per character it spans, so an insult with inserted or missing
characters still resembles the plain one. Landmarks are character runs that tell
labelled toxic texts from clean ones. Kernel values of a text's words against them,
added up (the Nyström map), turn the text into a short vector for a linear machine.
So one plain insult is enough, while a word stem that clean texts use now and then
counts only where several of its words meet. Words count without the punctuation
inside them too, and the machine also learns from copies of toxic texts whose
suspicious words got a letter inserted, so it knows what such a word is worth.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import log
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUBSEQUENCE = 3
DECAY = 0.5
LABELLED_ROWS = 12_000
# Less similar words say nothing of a landmark, words from WHOLE on hold it whole,
# and more words than MOST_WORDS add nothing.
LEAST_SIMILAR, WHOLE, MOST_WORDS = 0.5, 0.95, 4.0
# How many times likelier in toxic rows a landmark must be.
LIKELIER = 10
RUN_LENGTHS = range(4, 10)
WORD_LIMIT = 32
REMEMBERED_WORDS = 1_000_000
# A text on the machine's border gets the score from which it counts as toxic.
SCORE_SLOPE, BORDER_SCORE = 4.0, 0.7

# Letters set apart by single spaces count as one word as well.
SPACED = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
MARKS = re.compile(r"[\W_]+")


def plain_word(token: str) -> str:
    """A token in lower case without punctuation around it, marked at its start."""
    word = token.lower()
    return "^" + (word if word.isalpha() else EDGES.sub("", word.replace(" ", "")))


def word_forms(token: str) -> set[str]:
    """A token's plain word, and the same without the punctuation inside it."""
    word = plain_word(token)
    return {word} if word[1:].isalpha() else {word, "^" + MARKS.sub("", word)}


def disguised(token: str) -> str:
    """A token with a letter inserted among its first ones, both chosen by checksum."""
    choice = crc32(token.encode("utf-8", "replace"))
    place = 1 + choice % max(1, min(len(token), RUN_LENGTHS[-1]) - 1)
    return token[:place] + ascii_lowercase[choice // 64 % 26] + token[place:]


def tokens_of(text: str) -> set[str]:
    """Distinct words between white space, and runs of spaced letters."""
    return {*text.split(), *SPACED.findall(text)}


def _codes(words: list[str], width: int) -> np.ndarray:
    """Character codes, one row per word, padded with 0."""
    joined = np.array(words, dtype=f"<U{width}")
    return joined.view(np.uint32).reshape(len(words), width)


def subsequence_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gap-weighted common subsequences of each pair of rows of character codes."""
    count, width = left.shape[0], right.shape[1]
    # below[q][j]: subsequences of length q that end before row i, column j.
    below = np.zeros((SUBSEQUENCE, width + 1, count), dtype=np.float32)
    below[0] = 1
    total = np.zeros(count, dtype=np.float32)
    square = np.float32(DECAY * DECAY)
    for i in range(left.shape[1]):
        letter = left[:, i]
        if not letter.any():
            break
        same = ((right.T == letter) & (letter != 0)) * square
        total += (same * below[SUBSEQUENCE - 1, :-1]).sum(axis=0)
        for q in range(SUBSEQUENCE - 1, 0, -1):
            ending = same * below[q - 1, :-1]
            for j in range(1, width):
                ending[j] += np.float32(DECAY) * ending[j - 1]
            below[q, 1:] = np.float32(DECAY) * below[q, 1:] + ending
    return total


def holds_with_insertion(words: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether each word begins with its landmark but for one inserted character.

    Both have one row of character codes per pair.
    """
    width, any_letter = marks.shape[1], marks == 0
    before = np.logical_and.accumulate(any_letter | (words[:, :width] == marks), axis=1)
    after = any_letter | (words[:, 1:width + 1] == marks)
    after = np.logical_and.accumulate(after[:, ::-1], axis=1)[:, ::-1]
    return (before[:, :-1] & after[:, 1:] & ~any_letter[:, 1:]).any(axis=1)


def _letters(codes: np.ndarray) -> np.ndarray:
    """Bit set of the characters in each row."""
    bits = np.where(codes != 0, np.uint64(1) << (codes.astype(np.uint64) & np.uint64(63)), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


@dataclass
class ToxicityModel:
    """Landmarks and their weights; ``bias`` is the value of a text like none of them."""

    landmarks: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = -1.0

    def similarities(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Kernel of every word with every landmark, relative to the landmark's own.

        The second result tells which words hold it with one character inserted.
        A word that lacks more than a fifth of a landmark's letters counts as
        unlike it, which spares most pairs the kernel.
        """
        if not self.landmarks or not words:
            nothing = np.zeros((len(words), len(self.landmarks)), dtype=np.float32)
            return nothing, nothing > 0
        marks = _codes(self.landmarks, max(map(len, self.landmarks)))
        own = subsequence_kernel(marks, marks)
        codes = _codes(words, WORD_LIMIT)
        wanted = _letters(marks)
        missing = np.bitwise_count(wanted & ~_letters(codes)[:, None])
        row, mark = np.nonzero(missing <= np.bitwise_count(wanted) // 5)
        found = np.zeros((len(words), len(marks)), dtype=np.float32)
        inserted = np.zeros(found.shape, dtype=bool)
        for at in range(0, len(row), 100_000):
            r, m = row[at:at + 100_000], mark[at:at + 100_000]
            found[r, m] = subsequence_kernel(codes[r], marks[m]) / own[m]
            inserted[r, m] = holds_with_insertion(codes[r], marks[m])
        return found, inserted


def _pieces(word: str) -> list[str]:
    """A word, or overlapping parts of one longer than ``WORD_LIMIT``."""
    step = WORD_LIMIT // 2
    return [word[at:at + WORD_LIMIT] for at in range(0, max(1, len(word) - step), step)]


class TextVectors:
    """Turns texts into vectors and remembers those of words between batches."""

    def __init__(self, model: ToxicityModel):
        self.model, self.known = model, {}

    def _learn(self, tokens: list[str]) -> None:
        parts = [(i, part) for i, token in enumerate(tokens)
                 for word in word_forms(token) for part in _pieces(word)]
        near, inserted = self.model.similarities([part for _, part in parts])
        near = np.hstack([np.clip((near - LEAST_SIMILAR) / (1 - LEAST_SIMILAR), 0, 1), near >= WHOLE,
                          inserted & (near < WHOLE)])
        self.known.update(dict.fromkeys(tokens))
        for at in np.flatnonzero(near.any(axis=1)):
            token = tokens[parts[at][0]]
            before = self.known[token]
            self.known[token] = near[at] if before is None else np.maximum(before, near[at])

    def vectors(self, texts: Iterable[str | None]) -> np.ndarray:
        """One row per text: how many of its different words resemble each landmark, hold it,
        and hold it with one character inserted."""
        return self._sums([tokens_of(text or "") for text in texts])

    def disguised_vectors(self, texts: Iterable[str | None]) -> np.ndarray:
        """The same for texts whose words that hold a landmark get a letter inserted."""
        tokens = [tokens_of(text or "") for text in texts]
        self._look_up(tokens)
        whole = slice(len(self.model.landmarks), 2 * len(self.model.landmarks))
        return self._sums([{disguised(token) if (near := self.known[token]) is not None and near[whole].any()
                            else token for token in own} for own in tokens])

    def _look_up(self, tokens: list[set[str]]) -> None:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list(set().union(*tokens) - self.known.keys())
        for at in range(0, len(new), 20_000):
            self._learn(new[at:at + 20_000])

    def _sums(self, tokens: list[set[str]]) -> np.ndarray:
        self._look_up(tokens)
        found = np.zeros((len(tokens), 3 * len(self.model.landmarks)))
        for row, own in zip(found, tokens):
            for near in filter(lambda value: value is not None, map(self.known.__getitem__, own)):
                row += near
        return np.minimum(found, MOST_WORDS)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        vectors = self.vectors(texts)
        value = vectors @ self.model.weights + self.model.bias
        return 1 / (1 + np.exp(-SCORE_SLOPE * value - log(BORDER_SCORE / (1 - BORDER_SCORE))))


def labelled_rows(labels: DataFrame, usable: Column, key: str, label: str) -> DataFrame:
    """At most ``LABELLED_ROWS`` labelled keys, chosen by a hash, with ``toxic``."""
    return (labels.where(usable & F.col(label).isNotNull()).select(key, F.col(label).alias("toxic"))
            .orderBy(F.xxhash64(key), key).limit(LABELLED_ROWS))


def labelled_words(texts: DataFrame) -> DataFrame:
    """Words of labelled texts, given as ``text, toxic``, with their evidence.

    ``toxic`` and ``clean`` count the different words that stand before a word in
    toxic and in clean rows. Counting those instead of rows makes a text that was
    copied many times speak once.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, toxic in zip(batch.column(0), batch.column(1)):
                text = value.as_py() or ""
                tokens = text.split()
                pairs = {*zip(tokens, ["", *tokens]), *((token, "") for token in SPACED.findall(text))}
                rows = [(part, before) for token, before in pairs for part in _pieces(plain_word(token))
                        if len(part) > SUBSEQUENCE]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([word for word, _ in rows], pa.string()),
                     pa.array([before for _, before in rows], pa.string()),
                     pa.array([toxic.as_py() == 1] * len(rows), pa.bool_())],
                    names=["word", "before", "toxic"])

    return (texts.select("text", "toxic")
            .mapInArrow(split, "word string, before string, toxic boolean").groupBy("word", "before")
            .agg(F.max(F.col("toxic").cast("long")).alias("toxic"),
                 F.max((~F.col("toxic")).cast("long")).alias("clean"))
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def choose_landmarks(words: DataFrame) -> list[str]:
    """Beginnings of words with far more evidence in toxic rows than chance would give.

    Evidence is the log-likelihood gain over an even spread between toxic and
    clean rows; it must exceed what the best of all runs tried would reach by
    chance. All such runs come to the driver, no more than the labelled texts hold,
    and are taken greedily, the longest first among equals; a run adds nothing if
    it shares most of its parts of ``SUBSEQUENCE`` characters with one already taken.
    """
    total = words.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
                      F.count(F.lit(1)).alias("words")).first()
    if not total["toxic"] or not total["clean"]:
        return []
    chance = log(total["words"] * len(RUN_LENGTHS))
    odds = total["toxic"] / total["clean"]
    runs = F.array_distinct(F.array(*[F.left("word", F.lit(length)) for length in RUN_LENGTHS]))
    counted = (words.select("toxic", "clean", F.explode(runs).alias("run"))
               .where(F.length("run") >= RUN_LENGTHS[0]).groupBy("run")
               .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    even = (F.col("toxic") + F.col("clean")) * (odds / (1 + odds))
    gain = F.col("toxic") * F.log(F.col("toxic") / even) - F.col("toxic") + even
    best = (counted.where((F.col("toxic") >= 3) & (F.col("toxic") >= LIKELIER * odds * F.col("clean")))
            .withColumn("gain", gain).where(F.col("gain") > chance)
            .orderBy(F.desc("gain"), F.desc(F.length("run")), "run").collect())
    taken: list[str] = []
    holders: dict[str, list[int]] = {}
    for run in (row["run"] for row in best):
        parts = {run[i:i + SUBSEQUENCE] for i in range(len(run) - SUBSEQUENCE + 1)}
        shared = Counter(number for part in parts for number in holders.get(part, ()))
        if 2 * max(shared.values(), default=0) <= len(parts):
            for part in parts:
                holders.setdefault(part, []).append(len(taken))
            taken.append(run)
    return taken


def _train(features: np.ndarray, signs: np.ndarray, cost: float = 10.0,
           steps: int = 60) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by Newton steps."""
    rows = np.hstack([features, np.ones((len(features), 1))])
    ridge = np.eye(rows.shape[1])
    ridge[-1, -1] = 1e-6
    solution = np.zeros(rows.shape[1])
    for _ in range(steps):
        inside = signs * (rows @ solution) < 1
        active = rows[inside]
        new = np.linalg.solve(ridge + cost * active.T @ active, cost * active.T @ signs[inside])
        if np.allclose(new, solution, atol=1e-6):
            break
        solution = new
    return solution[:-1], float(solution[-1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
                 key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit the model on at most ``LABELLED_ROWS`` labelled rows that ``usable`` admits.

    Equal texts teach once. Without toxic labels the model calls every text clean.
    """
    chosen = labelled_rows(labels, F.lit(True) if usable is None else usable, key, label)
    texts = (documents.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key)
             .select("text", "toxic"))
    model = ToxicityModel(choose_landmarks(labelled_words(texts).checkpoint()))
    if not model.landmarks:
        return model

    rows = (_text_vectors(texts, model).groupBy("text_hash")
            .agg(F.first("vector").alias("vector"), F.max("toxic").alias("toxic"))
            .orderBy("text_hash").collect())
    # The Nyström map: kernel values times the inverse root of the landmarks' kernel.
    values, vectors = np.linalg.eigh(_symmetric(model.similarities(model.landmarks)[0]))
    root = np.kron(np.eye(3), vectors @ np.diag(1 / np.sqrt(np.maximum(values, 0.05))) @ vectors.T)
    signs = np.array([1.0 if row["toxic"] == 1 else -1.0 for row in rows])
    weights, model.bias = _train(np.array([row["vector"] for row in rows]) @ root, signs)
    model.weights = root @ weights
    return model


def _text_vectors(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Vectors of all texts, and of a copy of each toxic one with disguised words."""
    frozen = ToxicityModel(model.landmarks)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maker = TextVectors(frozen)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                hashes, toxic, values = (column.to_pylist() for column in part.columns)
                found = list(maker.vectors(values))
                copied = [i for i, label in enumerate(toxic) if label == 1]
                found += list(maker.disguised_vectors(values[i] for i in copied))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes + [~hashes[i] for i in copied], pa.int64()),
                     pa.array(toxic + [1] * len(copied), pa.int32()),
                     pa.array(found, pa.list_(pa.float64()))],
                    names=["text_hash", "toxic", "vector"])

    return (texts.select(F.xxhash64("text").alias("text_hash"), F.col("toxic").cast("int").alias("toxic"), "text")
            .mapInArrow(describe, "text_hash long, toxic int, vector array<double>"))


def _symmetric(kernel: np.ndarray) -> np.ndarray:
    return (kernel + kernel.T) / 2


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text",
                   score: str = "toxicity") -> DataFrame:
    """Add a column with a score from 0 to 1 for every whole text.

    Null and blank texts get the score of a text without any suspicious word. An
    existing column of that name is replaced; repeated rows get equal scores.
    """
    documents = documents.drop(score)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    place = documents.columns.index(text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextVectors(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                scores = scorer.scores(part.column(place).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)],
                                                 names=[*part.schema.names, score])

    return documents.mapInArrow(judge, f"{schema}, `{score}` double")
