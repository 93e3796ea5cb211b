"""Quality rules, licences, toxicity, token counts and BPE against plain Python versions.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import tiktoken

from accessflow.llm import byte_bpe, license_scans, quality_rules, token_counts, toxicity

SCHEMA = "doc_id long, text string, stats string, score string, kept int"
ODD = [None, "", " \t\n", "one", "a a a a a a a", "x\ny\nx\n\nx \n x", "#$% <b> | !!!", "é日本 語\x0b語 K ",
       "ab " * 3000, "Under the MIT-License, under the mit license", "cc by nc cc by nc", "word " * 60]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(5)
    texts = ODD + ["\n".join(" ".join(rng.choices("the of and to in it was on red blue".split(), k=rng.randrange(1, 12)))
                             for _ in range(12)) for _ in range(40)]
    rows = [(i, text, "old", "old", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:3], SCHEMA)


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i:i + 3])].append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in quality_rules.SYMBOLS),
            len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_a_plain_version(documents):
    judged = quality_rules.judge_quality(documents, [])
    assert judged.count() == documents.count()
    for row in judged.collect():
        want = plain_statistics(row["text"])
        assert tuple(row["stats"])[:5] == want, row["text"]
        assert row["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert row["kept"] == (not row["base_failed"])


def test_learned_rules_find_a_planted_conjunction():
    rng = random.Random(1)
    rows = []
    for _ in range(1500):
        x = [rng.random() for _ in quality_rules.FEATURES]
        rows.append((x, x[1] > 0.7 and x[4] < 0.4))
    rules = quality_rules.learn_rules(rows[:1000])
    guesses = [any(all(c.holds(x) for c in rule) for rule in rules) for x, _ in rows[1000:]]
    assert np.mean([guess == bad for guess, (_, bad) in zip(guesses, rows[1000:])]) > 0.97


def test_rules_in_spark_equal_rules_in_python(spark, documents):
    """Several rules, conditions of both kinds, and rows that no rule covers."""
    C = quality_rules.Condition
    rules = [(C("symbol_share", True, 0.2), C("word_length", False, 9.0)),
             (C("repeat_share", True, 0.4),),
             (C("upper_share", False, 0.01), C("dup_line_share", True, 0.3))]
    stats = quality_rules.with_statistics(documents).withColumn(
        "passes", quality_rules.rules_column(rules, quality_rules.F.col("stats")))
    values = quality_rules.features(quality_rules.F.col("stats"))
    verdicts = set()
    for row in stats.select("passes", *[values[name] for name in quality_rules.FEATURES]).collect():
        assert row[0] == (not any(all(c.holds(row[1:]) for c in rule) for rule in rules))
        verdicts.add(row[0])
    assert verdicts == {True, False}


def test_rules_without_labels_keep_everything(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.fit_rules(documents, labels) == []


def test_phrases_equal_a_plain_search(documents):
    for row in license_scans.scan_licenses(documents).collect():
        text = {r["doc_id"]: r["text"] for r in documents.collect()}[row["doc_id"]] if row["n_base"] else None
        if text is None:
            assert row["first_word"] is None and row["base_labels"] == ""
            continue
        words = re.findall(r"[a-z0-9\x80-￿]+", text.lower())
        starts = [i for phrase, _ in license_scans.PHRASES for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert (row["n_base"], row["first_word"], row["last_word"]) == (len(starts), min(starts), max(starts))
        assert row["score"] == 1.0


def test_near_copies_of_notices_equal_brute_force(spark):
    rng = random.Random(2)
    rows = []
    for i in range(60):
        label, notice = rng.choice(license_scans.TEMPLATES)
        words = [w for w in notice.split() if rng.random() > 0.2]
        rows.append((i, " ".join(["filler"] * rng.randrange(30) + words + ["end"] * rng.randrange(30))))
    words = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", license_scans.license_words(license_scans.F.col("text")).alias("words"))
    ordered = license_scans.ordered_templates(words, license_scans.TEMPLATES)
    got = {(r["doc_id"], r["first_word"], r["label"]) for r in license_scans.matching_blocks(words, ordered).collect()}
    want = set()
    for i, text in rows:
        tokens = text.split()
        for start in range(0, len(tokens), license_scans.BLOCK_STEP):
            block = set(tokens[start:start + license_scans.BLOCK_WORDS])
            want |= {(i, start, label) for label, notice in license_scans.TEMPLATES
                     if len(block & set(notice.split())) >= license_scans.needed(len(set(notice.split())))}
    assert got == want and want


def test_every_paragraph_and_variant_of_a_notice_gets_its_own_label(spark):
    cc = "This work is licensed under a Creative Commons Attribution%s 4.0 International License."
    cases = [
        (cc % "", "cc-by"), (cc % "-NonCommercial", "cc-by-nc"), (cc % "-ShareAlike", "cc-by-sa"),
        (cc % "-NoDerivatives", "cc-by-nd"), (cc % "-NonCommercial-ShareAlike", "cc-by-nc-sa"),
        (cc % "-Non-Commercial-No Derivatives", "cc-by-nc-nd"),
        ((cc % "-NonCommercial").replace("Commons", "Comons"), "cc-by-nc"),
        ("word " * 39 + cc % "-NonCommercial", "cc-by-nc"),
        (cc % "" + " For commercial use ask us.", "cc-by"),
        (cc % "" + " Pictures: " + cc % "-NonCommercial", "cc-by,cc-by-nc"),
        ("The above copyright notice and this permission notice shall be included in all copies or substantial "
         "portions of the Software.", "mit"),
        ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
         "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
         "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER "
         "IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE", "mit"),
        ("Redistributions of source code must retain the above copyright notice, this list of conditions and the "
         "following disclaimer.", "bsd"),
        ('THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
         "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
         "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
         "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
         "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
         "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT", "bsd"),
        ("This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
         "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.", "gpl"),
        ("You should have received a copy of the GNU General Public License along with this program.", "gpl"),
    ]
    texts = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {row["doc_id"]: row["labels"] for row in license_scans.scan_licenses(texts).collect()}
    assert [(text, got[i]) for i, (text, _) in enumerate(cases)] == cases


def test_toxicity_on_unseen_rows_and_spellings(spark):
    rng = random.Random(3)
    calm = ["".join(rng.choices(["ba", "lo", "mi", "ter", "un", "so"], k=3)) for _ in range(400)]
    rows = []
    for i in range(700):
        words, toxic = rng.choices(calm, k=40), i % 5 == 0
        if toxic:
            for insult in rng.sample(["grobnik", "zwackel", "pfurzer"], 2):
                words.insert(rng.randrange(40), insult)
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic").where("doc_id < 500")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), labels)
    scored = toxicity.score_toxicity(table.where("doc_id >= 500"), model, score="toxicity").collect()
    assert np.mean([(r["toxicity"] >= 0.7) == (r["toxic"] == 1) for r in scored]) > 0.97
    calm_text = " ".join(calm[:20])
    plain, gapped, clean = toxicity.TextVectors(model).scores(
        [calm_text + " grobnik zwackel", calm_text + " gro-bnik zwac.kel", calm_text])
    assert plain >= 0.7 and gapped > clean
    # Made-up insults, each with one character inserted.
    disguises = ["gro-bnik zwa*ckel", "grob.nik zwack.el", "groxbnik zwaackel", "gqrobnik pfurbzer"]
    assert min(toxicity.TextVectors(model).scores(f"{calm_text} {words}" for words in disguises)) >= 0.7
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x")], "doc_id long, text string, toxicity string")
    assert len({r["toxicity"] for r in toxicity.score_toxicity(odd, model).collect()}) == 1


def test_stems_that_clean_texts_share_count_only_together(spark):
    rng = random.Random(8)
    calm = ["".join(rng.choices(["ba", "lo", "mi", "ter", "un", "so"], k=3)) for _ in range(400)]
    rows = []
    for i in range(900):
        toxic = i % 6 == 0
        stems = ["vrazzok" + rng.choice(["ba", "lo", "mi", "ter", "un", "so"]) * rng.randrange(1, 3)
                 for _ in range(5 if toxic else i % 8 == 1)]
        rows.append((i, " ".join(rng.choices(calm, k=40) + stems), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.where("doc_id < 600"))
    scored = toxicity.score_toxicity(table.where("doc_id >= 600"), model).collect()
    assert np.mean([(r["toxicity"] >= 0.7) == (r["toxic"] == 1) for r in scored]) > 0.95


def test_every_separate_stem_with_evidence_is_learned(spark):
    rng = random.Random(9)
    stems = ["^" + "".join(rng.choices("bcdfghklmnprstvwz", k=7)) for _ in range(60)]
    calm = [("^" + "".join(rng.choices("aeioulmnst", k=7)), 0, 40) for _ in range(300)]
    words = spark.createDataFrame([(stem, 40, 0) for stem in stems] + calm, "word string, toxic long, clean long")
    found = toxicity.choose_landmarks(words)
    assert all(any(stem.startswith(run) for run in found) for stem in stems)


def test_toxicity_without_toxic_labels_calls_all_clean(spark, documents):
    model = toxicity.fit_toxicity(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r["toxicity"] < 0.7 for r in toxicity.score_toxicity(documents, model).collect())


def greedy_pieces(word, pieces):
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
        count += 1 if size else len(word[0].encode())
        word = word[size or 1:]
    return count


def test_piece_counts_equal_longest_match_first():
    rng = random.Random(4)
    for _ in range(30):
        pieces = {"".join(rng.choices("abcé▁", k=rng.randrange(1, 6))) for _ in range(25)}
        counter = token_counts.PieceCounter(pieces)
        for _ in range(100):
            word = "▁" + "".join(rng.choices("abcdé", k=rng.randrange(0, 14)))
            assert counter.count(word) == greedy_pieces(word, pieces), (word, pieces)


def test_token_counts_of_odd_rows(documents):
    counts = token_counts.count_tokens(documents, ("▁one", "a", "▁a")).collect()
    assert len(counts) == documents.count()
    assert {(r["n_words"], r["n_tokens"]) for r in counts if r["doc_id"] in (0, 1, 2)} == {(0, 0)}


def test_bpe_equals_a_reference_encoder_and_decodes_back(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        bpe = byte_bpe.ByteBpe(file.read())
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                  mergeable_ranks=bpe.transducer.ranks)
    texts = [text or "" for text in ODD] + ["a  b\n \n c", "\n\n  x", "🎉🎉 naïve I'LL it's", "=" * 300, "zq" * 200]
    for text in texts:
        ids = bpe.encode(text).tolist()
        assert ids == reference.encode_ordinary(text), text
        assert "".join(bpe.decode_stream(ids, tokens_per_step=1)) == text
    for row in byte_bpe.round_trip(documents.where("doc_id < 12"), path).collect():
        assert row["decoded_sha256"] == hashlib.sha256((ODD[row["doc_id"]] or "").encode()).hexdigest()
