"""Repeated lines and phrases against plain Python versions. All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from accessflow.llm import line_dedup, phrases, seen_filter

SPACES = " \t\n\x0b\x0c\r"
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_dedup(rows):
    """Kept text, lines and dropped lines of ``(key, text)`` rows."""
    def key_of(line):
        found = line.strip(SPACES).translate(A_TO_Z)
        return found if len(found) >= 10 else None

    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None:
                holders[key_of(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if key_of(line) is None or doc is None or doc == min(holders[key_of(line)])]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


LINES = ["Accept all cookies now", " accept ALL cookies now\t", "short", "", "Ünïcödé 123", "ünïcödé 123", "ÜÜÜÜÜ",
         "a line that stands alone", "\x0bsubscribe to our letter\r", "subscribe to our letter", "   ", "0123456789"]


def test_repeated_lines_equal_a_plain_version(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join(rng.choices(LINES + [f"own line number {i} {k}" for k in range(9)], k=rng.randrange(1, 9))))
            for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "\n\n"), (None, LINES[0]), (None, None), rows[7], (8, LINES[0]),
             (-4, LINES[9]), (1003, "x" * 300_000 + "\n" + LINES[0])]
    docs = spark.createDataFrame([(*row, 1, "q") for row in rows],
                                 "doc_id long, text string, n_lines int, holder string").repartition(5)
    cleaned = line_dedup.drop_repeated_lines(docs)
    assert cleaned.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert Counter(map(tuple, cleaned.collect())) == Counter(plain_dedup(rows))
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_filter_passes_what_came_twice_and_little_else(spark):
    rng = np.random.default_rng(4)
    hashes = rng.integers(0, 1 << 63, 40_000, dtype=np.uint64) * np.uint64(2)
    again = hashes[:2_000]

    def rows(batches):
        for batch in batches:
            for part in batch.column(0).to_pylist():
                yield seen_filter.pack_hashes(np.array_split(hashes, 4)[part] if part < 4 else again)

    packed = spark.range(5).repartition(5).mapInArrow(rows, seen_filter.PACKED)
    seen_again = seen_filter.build_filter(packed, again_only=True).value
    assert seen_again.may_hold(again).all()
    assert seen_again.may_hold(hashes[2_000:]).mean() < 0.01
    once = seen_filter.build_filter(packed, again_only=False).value
    assert once.may_hold(hashes).all()
    assert once.may_hold(hashes + np.uint64(1)).mean() < 0.01


def plain_phrases(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(A_TO_Z)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        covered = set()
        for longer, times in candidates.items():
            for size in range(2, len(longer)):
                for at in range(len(longer) - size + 1):
                    part = longer[at:at + size]
                    if 100 * times >= 80 * candidates[part]:
                        covered.add(part)
        scored = []
        for phrase, a in candidates.items():
            if phrase not in covered:
                score, _, l, r = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k,
                                      found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def phrase_rows():
    rng = random.Random(6)
    words = "of the and to in New york city é über data.set x\x00y 日本 ".split(" ")
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"])
                       for _ in range(rng.randrange(60)))
        rows.append((rng.choice(["en", "en", "de", None, "und"]), text + rng.choice(["", "In new York City"])))
    return rows + [("en", None), ("en", ""), ("xx", "alone"), (None, " .\t. "), rows[3], rows[3]]


def test_phrases_equal_a_plain_count(spark, phrase_rows):
    docs = spark.createDataFrame([(*row, 0, "q") for row in phrase_rows],
                                 "lang string, text string, words int, phrase string").repartition(3)
    found = phrases.mine_phrases(docs, min_count=12, top=40)
    assert sorted(map(tuple, found.collect())) == plain_phrases(phrase_rows, 12, 40)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_long_texts_are_cut_between_pieces_only(phrase_rows, monkeypatch):
    texts = [text.encode() if text else None for _, text in phrase_rows]
    languages = [lang or "und" for lang, _ in phrase_rows]

    def prints():
        return Counter(p for part in phrases.slices(texts, languages) for size in (1, 2, 3, 4)
                       for p in part.runs(size).print.tolist())

    whole = prints()
    monkeypatch.setattr(phrases, "SLICE_BYTES", 40)
    assert prints() == whole


def test_exact_scores_beyond_64_bits(spark):
    big = 6_000_000_000_000
    counts = spark.createDataFrame(
        [("en", 1, big * 3, ["a"], "a"), ("en", 1, big + 1, ["b"], "b"), ("en", 2, big, ["a", "b"], "a b")],
        "lang string, words int, times long, parts array<string>, phrase string")
    row = phrases.score_phrases(counts).first()
    assert row["score"] == 2_000_000 * big // (4 * big + 1)
