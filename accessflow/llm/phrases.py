"""Find phrases whose words stand together far more often than apart.

Every run of words has a Rabin-Karp fingerprint, taken from numpy prefix
polynomials without building the run. Counting goes in two passes. The first
counts fingerprints of words and word pairs. The second counts longer runs too,
but only those made of frequent pairs, and sends a pointer to one occurrence
along. Only phrases that turn out frequent are cut out of their texts, where a
second look confirms the fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accessflow.llm.seen_filter import PACKED, SeenFilter, build_filter, pack_hashes
from accessflow.session import write_and_reread

MAX_WORDS = 4
MIN_COUNT = 30
TOP_PHRASES = 2000
SCALE = 2_000_000
COVERED_PERCENT = 80
RANK_SHARES = 64

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
GAPS = b" \t"
# Texts are joined up to this many bytes for one round of numpy work.
SLICE_BYTES = 1 << 19
# Fingerprints that a task holds before it counts them.
PRINTS_AT_ONCE = 1 << 21

_KIND = np.zeros(256, np.int8)
_KIND[list(GAPS)] = 1
_KIND[list(PIECE_ENDS)] = 2
_MASK = (1 << 64) - 1


class Polynomial:
    """Fingerprints of spans modulo 2**64, from the polynomial of the whole sequence up to each place."""

    def __init__(self, seed: int):
        numbers = np.random.default_rng(seed).integers(0, 1 << 63, 258, dtype=np.uint64)
        self.base = int(numbers[256]) * 2 + 1
        self.byte_values = numbers[:256] * np.uint64(2) + np.uint64(1)
        self.byte_values[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = self.byte_values[list(b"abcdefghijklmnopqrstuvwxyz")]
        self.powers = self.inverse = np.ones(1, np.uint64)

    def prefixes(self, values: np.ndarray) -> np.ndarray:
        if len(self.powers) <= len(values):
            size = 2 * len(values) + 1
            for name, base in (("powers", self.base), ("inverse", pow(self.base, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[:len(values)], out=sums[1:])
        return sums

    def spans(self, prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((prefixes[ends] - prefixes[starts]) * self.inverse[starts])


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


# Kept by each worker: the fingerprint itself and a second one that tells collisions apart.
PRINTS = (Polynomial(1), Polynomial(2))


class Runs(NamedTuple):
    """All runs of ``size`` words of one slice: text row, first byte, end byte, both fingerprints."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    print: np.ndarray
    check: np.ndarray


class Slice:
    """Words of several texts, and the runs of words that lie within one piece."""

    def __init__(self, rows: Sequence[int], firsts: Sequence[int], parts: Sequence[bytes], languages: np.ndarray):
        data = np.frombuffer(b"\n".join(parts), np.uint8)
        kind = _KIND[data]
        edges = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        part_starts = np.cumsum([0] + [len(part) + 1 for part in parts])
        part = np.searchsorted(part_starts, self.starts, "right") - 1
        self.rows, self.shift = np.array(rows, np.int64)[part], (np.array(firsts) - part_starts[:-1])[part]
        self.pieces = np.cumsum(kind == 2)[self.starts]
        self.languages = languages[self.rows]
        self.prefixes = []
        for polynomial in PRINTS:
            words = polynomial.spans(polynomial.prefixes(polynomial.byte_values[data]), self.starts, self.ends)
            self.prefixes.append(polynomial.prefixes(words))

    def first_words(self, size: int, allowed: np.ndarray | None = None) -> np.ndarray:
        """Places of the words where a run of ``size`` words begins, if ``allowed`` there."""
        first = np.arange(max(0, len(self.starts) - size + 1))
        fits = self.pieces[first] == self.pieces[first + size - 1]
        return first[fits if allowed is None else fits & allowed[:len(first)]]

    def frequent_at(self, size: int, frequent: SeenFilter) -> np.ndarray:
        """For each word whether a frequent run of ``size`` words begins there."""
        found = np.zeros(len(self.starts), bool)
        found[self.first_words(size)[frequent.may_hold(self.runs(size).print)]] = True
        return found

    def runs(self, size: int, allowed: np.ndarray | None = None) -> Runs:
        """Runs of ``size`` words; ``allowed`` picks them by their first word."""
        first = self.first_words(size, allowed)
        prints = [_mix(polynomial.spans(prefixes, first, first + size) + self.languages[first] + np.uint64(size))
                  for polynomial, prefixes in zip(PRINTS, self.prefixes)]
        return Runs(self.rows[first], self.starts[first] + self.shift[first],
                    self.ends[first + size - 1] + self.shift[first], *prints)


def slices(texts: Iterable[bytes | None], languages: Sequence[str]) -> Iterator[Slice]:
    """Whole texts in slices of about ``SLICE_BYTES``; longer texts are cut where a piece ends."""
    codes = np.array([xxhash.xxh3_64_intdigest(language) for language in languages], np.uint64)
    rows: list[int] = []
    firsts: list[int] = []
    parts: list[bytes] = []
    size = 0
    for row, text in enumerate(texts):
        text, at = text or b"", 0
        while at < len(text):
            end = len(text)
            if end - at > SLICE_BYTES:
                ends = (text.find(mark, at + SLICE_BYTES) for mark in map(bytes, zip(PIECE_ENDS)))
                end = min((found for found in ends if found >= 0), default=end)
            rows.append(row)
            firsts.append(at)
            parts.append(text[at:end])
            size, at = size + end - at, end
            if size >= SLICE_BYTES:
                yield Slice(rows, firsts, parts, codes)
                rows, firsts, parts, size = [], [], [], 0
    if parts:
        yield Slice(rows, firsts, parts, codes)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def frequent_prints(texts: DataFrame, min_count: int, sizes: Sequence[int],
                    shorter: Broadcast[SeenFilter] | None = None) -> DataFrame:
    """``print``: fingerprints of runs of ``sizes`` words found ``min_count`` times or more.

    With ``shorter``, the frequent runs of one word less, other runs are not counted.
    """
    def candidates(part: Slice, size: int) -> np.ndarray:
        if shorter is None:
            return part.runs(size).print
        begins = part.frequent_at(size - 1, shorter.value)
        return part.runs(size, begins & np.append(begins[1:], False)).print

    def counted_once(held: list[np.ndarray]) -> pa.RecordBatch:
        prints, times = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([_signed(prints), pa.array(times)], names=["print", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for part in slices((text.as_py() for text in batch.column("text")), batch.column("lang").to_pylist()):
                held += [candidates(part, size) for size in sizes]
                if sum(map(len, held)) >= PRINTS_AT_ONCE:
                    yield counted_once(held)
                    held = []
        if held:
            yield counted_once(held)

    counted = texts.select("lang", "text").mapInArrow(count, "print long, times long")
    return counted.groupBy("print").agg(F.sum("times").alias("times")).where(F.col("times") >= min_count).select("print")


RUN_COUNTS = ("lang string, words int, print long, check long, times long, text_id long, "
              "start long, stop long")


def count_runs(texts: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Exact counts of frequent runs of up to ``max_words`` words, with a pointer to one occurrence.

    Rows with ``words`` 0 hold the number of all words of a language.
    """
    found, frequent = [], None
    for sizes in [(1, 2), *[(size,) for size in range(3, max_words + 1)]]:
        prints = frequent_prints(texts, min_count, sizes, frequent)
        found.append(write_and_reread(prints, "frequent-prints"))
        packed = reduce(DataFrame.union, found).mapInArrow(
            lambda batches: (pack_hashes(batch.column(0).to_numpy().view(np.uint64)) for batch in batches), PACKED)
        frequent = build_filter(packed, again_only=False)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang").to_pylist()
            ids = batch.column("text_id").to_numpy()
            for part in slices((text.as_py() for text in batch.column("text")), languages):
                names, words = np.unique(np.array(languages)[part.rows], return_counts=True)
                zeros = pa.array(np.zeros(len(names), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names.tolist(), pa.string()), pa.array(np.zeros(len(names), np.int32)), zeros, zeros,
                     pa.array(words), zeros, zeros, zeros], names=texts_columns)
                yield from frequent_runs(part, languages, ids)

    def frequent_runs(part: Slice, languages: list[str], ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        for size in range(1, max_words + 1):
            runs = part.runs(size, part.frequent_at(size, frequent.value))
            order = np.lexsort((runs.check, runs.print))
            prints, checks = runs.print[order], runs.check[order]
            new = np.flatnonzero(np.append(True, (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1]))
                                 if len(prints) else [])
            at, times = order[new], np.diff(np.append(new, len(prints)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([languages[row] for row in runs.rows[at]], pa.string()),
                 pa.array(np.full(len(at), size, np.int32)), _signed(runs.print[at]), _signed(runs.check[at]),
                 pa.array(times), pa.array(ids[runs.rows[at]]), pa.array(runs.starts[at]), pa.array(runs.ends[at])],
                names=texts_columns)

    texts_columns = [column.split()[0] for column in RUN_COUNTS.split(", ")]
    counted = texts.select("lang", "text", "text_id").mapInArrow(count, RUN_COUNTS)
    return (counted.groupBy("lang", "words", "print", "check")
            .agg(F.sum("times").alias("times"), *[F.first(c).alias(c) for c in ("text_id", "start", "stop")])
            .where((F.col("times") >= min_count) | (F.col("words") == 0)))


def materialise(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """Cut the phrases out of their texts and keep those whose fingerprints agree: ``lang, phrase, words, times``."""
    wanted = runs.select("text_id").distinct()
    sources = (texts.join(wanted, "text_id", "left_semi").groupBy("text_id").agg(F.first("text").alias("text")))
    found = runs.join(sources, "text_id").select(
        "lang", "words", "print", "check", "times",
        F.expr("substring(text, CAST(start + 1 AS INT), CAST(stop - start AS INT))").alias("phrase"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right = np.zeros(batch.num_rows, bool)
            sizes = batch.column("words").to_numpy()
            prints, checks = (batch.column(c).to_numpy().view(np.uint64) for c in ("print", "check"))
            for part in slices(batch.column("phrase").to_pylist(), batch.column("lang").to_pylist()):
                lengths = np.bincount(part.rows, minlength=batch.num_rows)
                for size in np.unique(sizes):
                    whole = part.runs(int(size))
                    same = ((prints[whole.rows] == whole.print) & (checks[whole.rows] == whole.check)
                            & (lengths[whole.rows] == size))
                    right[whole.rows[same]] = True
            yield batch.filter(pa.array(right)).select(["lang", "words", "times", "phrase"])

    words = F.split(F.translate(F.col("phrase").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ\t",
                                "abcdefghijklmnopqrstuvwxyz "), " ")
    return (found.mapInArrow(confirm, "lang string, words int, times long, phrase binary")
            .select("lang", "words", "times", F.array_remove(words, "").alias("parts"))
            .withColumn("phrase", F.array_join("parts", " ")))


def _exact(value: Column) -> Column:
    return value.cast("decimal(19,0)")


def score_phrases(counts: DataFrame, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """Phrases of two words or more with the score of their weakest cut, without covered ones.

    Cut after its first words, a phrase found ``a`` times has a first part found
    ``l`` times and a rest found ``r`` times; the cut scores ``SCALE * a / (l + r)``,
    rounded down. A phrase is covered by a longer one that holds it and is found at
    least ``covered_percent`` as often.
    """
    phrases = counts.where(F.col("words") > 1)
    part = counts.select("lang", F.col("phrase").alias("part"), "times")
    cuts = phrases.select("lang", "phrase", F.col("times").alias("a"), "parts",
                          F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k",
                       F.array_join(F.slice("parts", 1, F.col("k")), " ").alias("head"),
                       F.array_join(F.slice("parts", F.col("k") + 1, F.size("parts")), " ").alias("rest"))
    cuts = (cuts.join(part.select("lang", F.col("part").alias("head"), F.col("times").alias("l")), ["lang", "head"])
            .join(part.select("lang", F.col("part").alias("rest"), F.col("times").alias("r")), ["lang", "rest"]))
    # DIV on decimals: the product may pass 64 bits, and a fraction could be rounded up.
    cuts = cuts.withColumn("score", F.expr(
        f"{SCALE} * CAST(a AS DECIMAL(19, 0)) DIV CAST(l + r AS DECIMAL(19, 0))"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    size = F.size("parts")
    held = (phrases.where(F.col("words") > 2)
            .select("lang", "parts", "times", F.explode(F.sequence(F.lit(2), size - 1)).alias("n"))
            .select("lang", "parts", "times", "n", F.explode(F.sequence(F.lit(1), size - F.col("n") + 1)).alias("at"))
            .select("lang", F.array_join(F.slice("parts", F.col("at"), F.col("n")), " ").alias("phrase"), "times")
            .groupBy("lang", "phrase").agg(F.max("times").alias("longer")))
    covered = 100 * _exact(F.col("longer")) >= covered_percent * _exact(F.col("a"))
    return (weakest.join(held, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def mine_phrases(documents: DataFrame, text: str = "text", language: str = "lang", min_count: int = MIN_COUNT,
                 max_words: int = MAX_WORDS, top: int = TOP_PHRASES) -> DataFrame:
    """The best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Phrases are runs of 2 to ``max_words`` words, A-Z in lower case, that no mark of
    ``PIECE_ENDS`` parts, found ``min_count`` times or more; ``n`` counts all words of
    the language. Ties in score go to the more frequent phrase, then to the one that
    sorts first. Every row counts, also repeated ones. A null language is ``und``; null
    and empty texts have no words. Without any frequent phrase the result is empty.
    """
    texts = documents.select(F.coalesce(F.col(language), F.lit("und")).alias("lang"),
                             F.col(text).cast("binary").alias("text")).where(F.col("text").isNotNull())
    texts = texts.withColumn("text_id", F.xxhash64("text"))
    runs = write_and_reread(count_runs(texts, min_count, max_words), "run-counts")
    totals = runs.where(F.col("words") == 0).select("lang", F.col("times").alias("n"))
    counts = write_and_reread(materialise(runs.where(F.col("words") > 0), texts), "frequent-phrases")

    def best(scored: DataFrame, *groups: str) -> DataFrame:
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("a"), "phrase")
        return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    # First the best of each share of a language, so that no task gets all its phrases.
    shares = score_phrases(counts).withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(RANK_SHARES)))
    return (best(best(shares, "lang", "share"), "lang").join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
