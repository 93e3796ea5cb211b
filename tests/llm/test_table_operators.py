"""Packing, archives, neighbours, URL rules and near duplicates on small made-up tables."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from accessflow.llm import near_duplicates, nearest, packing, url_filters, warc
from accessflow.llm.chunk_table import ChunkTable
from accessflow.session import write_and_reread


def test_pieces_fill_sequences_without_gaps(spark):
    rng = random.Random(1)
    lengths = [rng.choice([1, 7, 100, 100, 333, 900, 1024, 2048]) for _ in range(3000)]
    pieces = write_and_reread(spark.createDataFrame(
        [(i, 0, 0, n, 0) for i, n in enumerate(lengths)],
        "doc_id long, piece int, start long, length long, ids_crc32 long"), "test-pieces")
    places = defaultdict(list)
    for row in packing.pack_pieces(pieces).collect():
        places[row["sequence_id"]].append((row["offset"], row["length"]))
    assert sum(map(len, places.values())) == len(lengths)
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    assert len(places) <= sum(lengths) / packing.SEQUENCE_TOKENS * 1.02 + 1


def test_pieces_equal_a_plain_cut_of_each_text(spark):
    """Ids, cuts and checksums against one call of the tokenizer per whole text."""
    rng = random.Random(12)
    words = "the of data  über naïve 日本語 don't it's x\ty \n\n 12345 !? <|endoftext|> a".split(" ")
    texts = [None, "", " ", "  two  spaces ", "<|endoftext|>", "w" * 500] + [
        " ".join(rng.choices(words, k=rng.randrange(1, 90))) for _ in range(60)]
    rows = list(enumerate(texts)) + [(None, "no id"), (7, texts[7])]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    want = Counter()
    for key, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        cuts = sorted({0, *range(len(ids), 0, -16)})
        for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
            packed = np.array(ids[start:stop], dtype="<u4").tobytes()
            want[key, piece, start, stop - start, zlib.crc32(packed)] += 1
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.tokenize_pieces(documents, path, limit=16)
    assert Counter(map(tuple, pieces.collect())) == want


def test_chunks_encoded_together_keep_their_own_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        encode = packing.cached_tokenizer(file.read()).encode
    tokenizer = Tokenizer.from_file(path)
    chunks = [f" {word}{end}" for word in ("a", "it's", "漢字", "é1!", "unheard-of") for end in ("", "\n", "  ", "\t\n")]
    chunks *= packing.CHUNKS_AT_ONCE // len(chunks) + 2
    firsts = ["", "first", " "]
    want = [np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
            for text in firsts + chunks]
    assert encode(firsts, chunks) == want
    assert encode(firsts, []) == want[:3]


def test_texts_are_encoded_by_distinct_chunks():
    """Repeated chunks are encoded once and kept; others leave no trace in a worker's memory."""
    asked = []

    def encode(firsts, chunks):
        asked.append((sorted(firsts), sorted(chunks)))
        return [text.encode() for text in firsts + chunks]

    table = ChunkTable(encode)
    texts = ["a b  b c ", None, "", " b\u00a0x \u00a0y \n z", "b b", " ", "日 本 b"]
    for part in (pa.array(texts), pa.array(["left out", *texts])[1:]):
        assert table.encode_texts(part) == [(text or "").encode() for text in texts]
    assert table.encode_texts(pa.array([], pa.string())) == []
    assert asked[0] == (sorted(["a", " b\u00a0x \u00a0y \n", "b", " ", "日"]),
                        sorted([" b ", " b", " c ", " z", " 本"]))
    assert table.chunks.to_pylist() == [" b"]
    assert all(" b" not in chunks for _, chunks in asked[1:])


def test_packing_nothing_gives_nothing(spark):
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    assert packing.pack_pieces(spark.createDataFrame([], schema)).count() == 0


def test_archives_give_back_every_page(spark):
    long = "<p>é</p>" * 40
    pages = spark.createDataFrame(
        [(1, "http://a.b/\r\nX: y", long, 0), (2, None, None, 0), (3, "u", long, 0), (4, "u", "short", 0),
         (5, "u", "short", 0), (6, "u", "x" * 2_000_000, 0), (7, "u", long, 0)],
        "page_id long, url string, html string, payload int")
    bundles = write_and_reread(warc.write_bundles(warc.with_revisits(pages)), "test-warc")
    rows = {r["page_id"]: r for r in warc.read_bundles(bundles).collect()}
    assert {i: r["refers_to"] for i, r in rows.items()} == {1: None, 2: None, 3: 1, 4: None, 5: None, 6: None, 7: 1}
    assert bytes(rows[1]["payload"]).decode() == long and rows[3]["payload_digest"] == rows[1]["payload_digest"]
    assert rows[3]["payload_bytes"] == len(long.encode()) and rows[2]["payload_bytes"] == 0
    assert next(warc.parse_records(warc.read_record(bundles, 4)))["payload"] == b"short"
    assert warc.read_bundles(warc.write_bundles(warc.with_revisits(pages.limit(0)))).count() == 0


def test_neighbours_reach_recall_and_exact_scores(spark):
    random_state = np.random.default_rng(0)
    vectors = random_state.standard_normal((3000, 16)).astype(np.float32)
    vectors[200:240] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5100, [1.0, 2.0]), (5200, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 3000, 100))
    exact, hits = vectors.astype(float), 0
    for query, got in found.items():
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(len(exact)), distance))[:10]
        hits += len(set(best) & {i for i, _ in got})
        assert all(score == distance[i] for i, score in got) and len(got) == 10
    assert hits >= 0.9 * 10 * len(found)
    assert [i for i, _ in found[100]] == list(range(200, 210))
    assert nearest.nearest_neighbours(table.where("vec_id >= 5000"), F.lit(True)).count() <= 0


def test_url_rules_equal_a_plain_search(spark):
    urls = [None, "", "no scheme", "http://EXAMPLE.com/en/1?x", "https://www.example.com/en/", "http://a.net/es/2#f",
            "http://net/fr/", "http://xnet/fr/", "ftp://example.com", "http://example.com/x?u=http://b.net/es/"] * 2
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    many = [(f"h{i}.org", f"/{i}/", "block") for i in range(2000)]
    rules = url_filters.rule_table(spark, url_filters.RULES + many)
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_filters.judge_urls(pages, rules).collect()}
    for i, url in enumerate(urls):
        host, path = "", ""
        if "://" in (url or ""):
            rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
            host, path = rest.split("/")[0].lower(), rest[len(rest.split("/")[0]):]
        fits = [(len(h + p), h + p, action) for h, p, action in url_filters.RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert got[i] == (host, max(fits)[1] if fits else None, max(fits)[2] if fits else "allow"), url


def brute_components(texts):
    sets = {}
    for i, text in texts:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {i: new if c == old else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one two", "One  two", "a b c d e", "a b c d e f"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([8, 30, 150]))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy[:rng.randrange(len(copy) * 9 // 10, len(copy) + 1)]))
    rows = list(enumerate(texts))
    got = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got.collect()} == brute_components(rows)


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(2)
    borders = near_duplicates.band_borders()
    for size in (5, 9, 40, 200, 1500):
        for _ in range(40):
            whole = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            part = np.sort(rng.choice(whole, int(np.ceil(0.8 * len(whole))), replace=False))
            a, b = (set(near_duplicates.set_signatures(s, borders).tolist()) for s in (whole, part))
            assert a & b


def test_groups_of_many_blocks_equal_small_ones(spark, monkeypatch):
    """Groups cut into blocks of two members find the same links as whole groups."""
    rng = random.Random(8)
    shared = [f"s{i}" for i in range(60)]
    texts = [" ".join(shared + [f"{i // 3}x{k}" for k in range(12)] + rng.sample(["u", "v", "w"], 1)) for i in range(45)]
    rows = list(enumerate(texts))
    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", 2)
    got = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got.collect()} == brute_components(rows)


def test_near_duplicates_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_components(empty).count() == 0
