"""Quality rules for documents: text statistics and a learned decision list.

The statistics are built-in expressions evaluated within each row, so no text is
shuffled. A decision list is a sequence of threshold conjunctions, read top to
bottom: ``symbol_share >= 0.11 AND ... -> reject``. It is learned by sequential
covering from labelled statistics: grow one conjunction on two thirds of the
rows, prune it on the last third, remove what it covers, repeat. The result is an
ordered Spark ``CASE WHEN`` that people can read and edit.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.operators.intake import rows_where

SPACES = "\t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "#*$%&|<>"
WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
LABELLED_ROWS = 6_000
FEATURES = ["word_length", "symbol_share", "dup_line_share", "repeat_share", "upper_share", "mark_share"]


class Condition(NamedTuple):
    feature: str
    at_least: bool
    threshold: float

    def holds(self, row: Sequence[float]) -> bool:
        value = row[FEATURES.index(self.feature)]
        return value >= self.threshold if self.at_least else value < self.threshold


Rule = tuple[Condition, ...]


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it many times inside ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """How many words lie in a ``WINDOW``-word run that occurs twice or more.

    Windows are hashed, sorted together with their places, and compared with
    their neighbours: n log n steps for n words, within the row.
    """
    def windows(words: Column) -> Column:
        return F.transform(F.slice(words, 1, F.size(words) - (WINDOW - 1)), lambda word, i: F.struct(
            F.xxhash64(word, *[F.get(words, i + step) for step in range(1, WINDOW)]).alias("hash"),
            i.alias("at")))

    def total(placed: Column) -> Column:
        def seen_at(i: Column, hash_: Column) -> Column:
            return F.coalesce(F.get(placed, i)["hash"] == hash_, F.lit(False))

        marked = F.transform(placed, lambda x, i: F.when(
            seen_at(i + 1, x["hash"]) | seen_at(i - 1, x["hash"]), x["at"]))
        begin = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))
        return F.aggregate(
            F.sort_array(F.array_compact(marked)), begin,
            lambda sofar, at: F.struct(
                (sofar["words"] + at + WINDOW - F.greatest(sofar["end"], at)).alias("words"),
                (at + WINDOW).cast("long").alias("end")),
            lambda sofar: sofar["words"])

    return F.when(F.size(words) > WINDOW, _let(F.sort_array(windows(words)), total)).otherwise(
        F.lit(0).cast("long"))


def _characters(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def text_statistics(text: Column) -> Column:
    """Struct of the statistics of one whole text; null counts as empty.

    Words are runs of characters other than ASCII white space. ``n_dup_lines``
    counts lines with a word that equal an earlier line.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, " " + SPACES, "") != "")
    return _let(words, lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.translate(text, " " + SPACES, "")).cast("long").alias("word_chars"),
        _characters(text, SYMBOLS).alias("n_symbols"),
        _let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))
        .cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
        _characters(text, UPPER).alias("n_upper"),
        _characters(text, "!?").alias("n_marks"),
        F.size(lines).cast("long").alias("n_lines")))


def with_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct column ``stats`` (replacing one of that name)."""
    return documents.withColumn("stats", text_statistics(F.col(text)))


def features(stats: Column) -> dict[str, Column]:
    """Shares that do not depend on a text's length, 0 for an empty text."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(stats[part].cast("double"), stats[whole]), F.lit(0.0))

    return {"word_length": share("word_chars", "n_words"), "symbol_share": share("n_symbols", "word_chars"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"),
            "upper_share": share("n_upper", "word_chars"), "mark_share": share("n_marks", "n_words")}


def base_failed(stats: Column) -> Column:
    """Too few words, or more than half of them in repeated runs."""
    return ((stats["n_words"] < MIN_WORDS)
            | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]))


def _best_condition(bad: list, good: list) -> tuple[float, Condition | None]:
    """The threshold with the largest information gain for covering ``bad`` rows."""
    before = log2(len(bad) / (len(bad) + len(good)))
    best: tuple[float, Condition | None] = (0.0, None)
    for place, feature in enumerate(FEATURES):
        ordered = sorted([(row[place], 1) for row in bad] + [(row[place], 0) for row in good])
        bad_below = good_below = 0
        for (value, is_bad), (following, _) in zip(ordered, ordered[1:]):
            bad_below, good_below = bad_below + is_bad, good_below + 1 - is_bad
            if value == following:
                continue
            for at_least, p, n in ((False, bad_below, good_below),
                                   (True, len(bad) - bad_below, len(good) - good_below)):
                if p and (gain := p * (log2(p / (p + n)) - before)) > best[0]:
                    best = gain, Condition(feature, at_least, (value + following) / 2)
    return best


def _covers(rule: Rule, row: Sequence[float]) -> bool:
    return all(condition.holds(row) for condition in rule)


def learn_rules(rows: Sequence[tuple[Sequence[float], bool]], min_precision: float = 0.95,
                max_rules: int = 12, max_conditions: int = 4) -> list[Rule]:
    """Sequential covering over ``(features, is_bad)`` rows; returns rules for bad rows.

    Stops when no bad row is left or a new rule is right on fewer than
    ``min_precision`` of the rows that it covers.
    """
    grow = [row for i, row in enumerate(rows) if i % 3]
    prune = [row for i, row in enumerate(rows) if not i % 3]
    rules: list[Rule] = []
    while len(rules) < max_rules:
        bad, good = ([x for x, is_bad in grow if is_bad == kind] for kind in (True, False))
        rule: Rule = ()
        while bad and good and len(rule) < max_conditions:
            _, condition = _best_condition(bad, good)
            if condition is None:
                break
            rule += (condition,)
            bad, good = ([x for x in side if condition.holds(x)] for side in (bad, good))
        if not rule:
            break

        def worth(part: Rule) -> float:
            hits = [is_bad for x, is_bad in prune if _covers(part, x)]
            return (2 * sum(hits) - len(hits)) / len(hits) if hits else -1.0

        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda part: (worth(part), -len(part)))
        hits = [is_bad for x, is_bad in grow + prune if _covers(rule, x)]
        if sum(hits) < max(2, min_precision * len(hits)):
            break
        rules.append(rule)
        grow, prune = ([row for row in part if not _covers(rule, row[0])] for part in (grow, prune))
    return rules


def fit_rules(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
              label: str = "quality") -> list[Rule]:
    """Learn rules from at most ``LABELLED_ROWS`` labelled documents (0 is bad).

    The rows are chosen by a hash of their key, before any text is read, and
    only the ones that the base rules pass can teach something new.
    """
    chosen = (labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("good"))
              .orderBy(F.xxhash64(key), key).limit(LABELLED_ROWS))
    rows = with_statistics(documents.select(key, text).join(F.broadcast(chosen), key), text)
    values = features(F.col("stats"))
    # Sorted after collecting: a distributed sort would compute the statistics twice.
    sample = sorted(rows_where(rows, ~base_failed(F.col("stats"))).select(
        F.xxhash64(key, F.lit(1)).alias("order"), *[values[name].alias(name) for name in FEATURES],
        (F.col("good") == 0).alias("bad")).collect())
    return learn_rules([(tuple(row)[1:-1], row["bad"]) for row in sample])


def rules_column(rules: Sequence[Rule], stats: Column) -> Column:
    """The decision list as an ordered conditional: true where no rule rejects."""
    values = features(stats)
    verdict = None
    for rule in rules:
        fits = reduce(Column.__and__, [
            values[c.feature] >= c.threshold if c.at_least else values[c.feature] < c.threshold
            for c in rule])
        verdict = F.when(fits, False) if verdict is None else verdict.when(fits, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def judge_quality(documents: DataFrame, rules: Sequence[Rule], text: str = "text") -> DataFrame:
    """Add ``stats``, ``base_failed`` and ``kept`` to every document.

    Null and blank texts fail the base rules. Repeated rows get equal verdicts;
    existing columns of those three names are replaced.
    """
    judged = with_statistics(documents, text).withColumn("base_failed", base_failed(F.col("stats")))
    return judged.withColumn("kept", ~F.col("base_failed") & rules_column(rules, F.col("stats")))
