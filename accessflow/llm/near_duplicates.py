"""Exact similarity join of documents on word shingles, with PartEnum signatures.

Two documents link when their shingle sets have a Jaccard similarity of at least
``threshold``. Sets are put into size bands, so that a linked pair lies in one
band or in neighbours. Within a band a linked pair differs in at most ``k``
shingles. The shingle domain is cut into parts of ``CELLS`` cells each, more than
``k / 2`` parts and some spare ones: in at least one part the sets then differ in
one cell at most. Each part gives a signature for every choice of all cells but
one, so linked sets share one. A choice of empty cells gives none. A set with more
parts that have such a choice than spare ones might only agree on those; it
repeats with another partition until it has few, and so does any partner that
could be missed.

Documents with equal sets are one class. Signature groups link each class to the
least class of the group; after these links are checked and components formed,
only members of different components within a group are still to be compared.
That is done on parity sketches: two bits per shingle bound the difference of
two sets from below, so they rule out pairs but never a link. What is left is
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accessflow.llm.shingles import SHINGLE_WORDS, mix, shingle_sets
from accessflow.operators.components import component_stars
from accessflow.session import write_and_reread

THRESHOLD = Fraction(80, 100)
BAND_GROWTH = Fraction(5, 4)
CELLS = 3
SPARE_SHARE = 0.12
GROUP_ROWS = 1_000
ANCHOR_SHARES = 64
PAIRS = "u long, v long"


def band_borders(threshold: Fraction = THRESHOLD, largest: int = 1 << 34) -> np.ndarray:
    """Least set size of each band; linked sizes lie in one band or in neighbours."""
    growth = max(BAND_GROWTH, 1 / threshold)
    borders = [1]
    while borders[-1] < largest:
        borders.append(max(borders[-1] + 1, -int(-borders[-1] * growth // 1)))
    return np.array(borders)


def differences(size: int, threshold: Fraction = THRESHOLD) -> int:
    """Most shingles in which two linked sets of at most ``size`` each can differ."""
    return int(2 * size * (1 - threshold) / (1 + threshold))


def set_signatures(shingles: np.ndarray, borders: np.ndarray, threshold: Fraction = THRESHOLD) -> np.ndarray:
    """All signatures of one sorted set of distinct shingles; none if it can only link to equal sets."""
    size = len(shingles)
    own = int(np.searchsorted(borders, size, side="right")) - 1
    bands = [own] + [own + 1] * (Fraction(size) / threshold >= int(borders[own + 1]))
    found = [np.empty(0, np.uint64)]
    for band in bands:
        most = differences(int(borders[band + 1]) - 1, threshold)
        if not most:
            continue
        needed = most // 2 + 1
        spare = 1 + int(SPARE_SHARE * needed)
        cells = (needed + spare) * CELLS
        for attempt in range(64):
            hashes = shingles if not attempt else np.sort(mix(shingles + np.uint64(attempt)))
            cell = ((hashes >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)
            starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
            filled = cell[starts].astype(np.int64)
            sums, held = np.zeros(cells, np.uint64), np.zeros(cells, np.int64)
            sums[filled], held[filled] = np.add.reduceat(mix(hashes), starts), 1
            sums, held = sums.reshape(-1, CELLS), held.reshape(-1, CELLS)
            others = (held.sum(axis=1, keepdims=True) > held).ravel()
            rest = (sums.sum(axis=1, keepdims=True, dtype=np.uint64) - sums).ravel()
            left_out = np.flatnonzero(others)
            tag = mix(left_out.astype(np.uint64) + np.uint64((band * 64 + attempt) << 40))
            found.append(mix(rest[left_out] + tag))
            if np.count_nonzero(~others.reshape(-1, CELLS).all(axis=1)) <= spare:
                break
    return np.concatenate(found)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit number that stands for the whole set."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Parity of the shingles in each of 64 or more buckets, about two per shingle."""
    bits = max(6, int(2 * len(shingles) - 1).bit_length())
    buckets = (shingles & np.uint64((1 << bits) - 1)).astype(np.int64)
    return np.packbits(np.bincount(buckets, minlength=1 << bits) & 1).astype(np.uint8).tobytes()


def _sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and shingle set of every text."""
    for first, shingles, borders in shingle_sets(column, width):
        for row, (begin, end) in enumerate(zip(borders, borders[1:]), first):
            yield row, shingles[begin:end]


def document_sets(documents: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """Size, id and parity sketch of every document's shingle set; null id if empty."""
    key_type = documents.schema[key].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, sketches = [], [], []
            for _, shingles in _sets(batch.column(1), width):
                sizes.append(len(shingles))
                ids.append(set_id(shingles) if len(shingles) else None)
                sketches.append(parity_sketch(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(sketches, pa.binary())], names=[key, "n_shingles", "set_id", "sketch"])

    return documents.select(key, text).mapInArrow(
        describe, f"`{key}` {key_type}, n_shingles long, set_id long, sketch binary")


def signature_rows(documents: DataFrame, text: str, width: int, threshold: Fraction) -> DataFrame:
    """One row ``(signature, set_id)`` per signature; a task gives equal sets once."""
    borders = band_borders(threshold)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            if len(seen) > 1_000_000:
                seen.clear()
            for first, shingles, ends in shingle_sets(batch.column(0), width):
                signatures, ids = [], []
                for begin, end in zip(ends, ends[1:]):
                    own = set_id(shingles[begin:end]) if end > begin else None
                    if own is not None and own not in seen:
                        seen.add(own)
                        signatures.append(set_signatures(shingles[begin:end], borders, threshold))
                        ids.append(np.full(len(signatures[-1]), own))
                if ids:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(signatures).view(np.int64)), pa.array(np.concatenate(ids))],
                        names=["signature", "set_id"])

    return documents.select(text).mapInArrow(sign, "signature long, set_id long")


def least_difference(sketches: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Lower bounds for the difference between one set and others of equal sketch width."""
    return np.bitwise_count(sketches ^ other).sum(axis=-1)


def folded(sketch: bytes, width: int) -> np.ndarray:
    """A sketch narrowed to ``width`` bytes, as if it had been made with fewer buckets."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, dtype=np.uint8).reshape(-1, width), axis=0)


def _may_link(size_a, size_b, difference, threshold: Fraction):
    """Whether sets of these sizes that differ at least so much can still link."""
    top, bottom = threshold.numerator, threshold.denominator
    smaller, larger = np.minimum(size_a, size_b), np.maximum(size_a, size_b)
    return ((smaller * bottom >= larger * top)
            & (difference * (bottom + top) <= (size_a + size_b) * (bottom - top)))


class PairsMet:
    """The pairs compared among a few thousand ids, with a byte for each instead of Python objects."""

    def __init__(self) -> None:
        self.places: dict[int, int] = {}
        self.met = np.zeros((64, 64), dtype=bool)

    def places_of(self, ids: np.ndarray) -> np.ndarray:
        """Row and column of each id in ``met``."""
        places = np.array([self.places.setdefault(i, len(self.places)) for i in ids.tolist()])
        if len(self.places) > len(self.met):
            grown = np.zeros((2 * len(self.places),) * 2, dtype=bool)
            grown[:len(self.met), :len(self.met)] = self.met
            self.met = grown
        return places


def compare_groups(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Pairs within a group, from different components, that sketches do not rule out.

    ``rows`` has ``anchor, block, signature, set_id, component, n_shingles,
    sketch``; the anchor is the least component of a group, which most groups of
    similar texts have in common. Groups of one anchor go to one task per block
    of members, which compares a pair once, however many signatures it shares.
    Partitions are sorted, so a task holds one group at a time.
    """
    place = ["anchor", "block", "signature"]

    def pairs(ids, components, sizes, sketches, known: PairsMet) -> tuple[np.ndarray, np.ndarray]:
        width = min(map(len, sketches))
        sketches = np.stack([folded(sketch, width) for sketch in sketches])
        places, found = known.places_of(ids), [(np.empty(0, np.int64),) * 2]
        for i in range(len(ids) - 1):
            unmet = ~known.met[places[i], places[i + 1:]]
            rest = np.flatnonzero(unmet & (components[i + 1:] != components[i])) + i + 1
            known.met[places[i], places[rest]] = known.met[places[rest], places[i]] = True
            near = rest[_may_link(sizes[i], sizes[rest], least_difference(sketches[rest], sketches[i]), threshold)]
            found.append((np.minimum(ids[i], ids[near]), np.maximum(ids[i], ids[near])))
        return tuple(map(np.concatenate, zip(*found)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: pa.Table | None = None
        known, known_at = PairsMet(), None

        def finished(table: pa.Table, last: bool) -> tuple[list[pa.RecordBatch], pa.Table]:
            nonlocal known, known_at
            keys = np.stack([table[name].to_numpy() for name in place])
            borders = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), len(table)]
            ends = borders[1:] if last else borders[1:-1]
            ids, components, sizes = (table[n].to_numpy() for n in ("set_id", "component", "n_shingles"))
            sketches, found = table["sketch"].to_pylist(), []
            for begin, end in zip(borders, ends):
                if known_at != (at := tuple(keys[:2, begin])):
                    known, known_at = PairsMet(), at
                near = pairs(ids[begin:end], components[begin:end], sizes[begin:end], sketches[begin:end], known)
                if len(near[0]):
                    found.append(near)
            batches = [pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found)],
                                                  names=["u", "v"])] if found else []
            return batches, table.slice(borders[len(ends)])

        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                found, waiting = finished(pa.concat_tables([waiting, table]) if waiting else table, False)
                yield from found
        if waiting:
            yield from finished(waiting, True)[0]

    return (rows.repartition("anchor", "block").sortWithinPartitions(*place)
            .select(*place, "set_id", "component", "n_shingles", "sketch")
            .mapInArrow(compare, PAIRS))


def linked_pairs(pairs: DataFrame, sets: DataFrame, texts: DataFrame, width: int,
                 threshold: Fraction) -> DataFrame:
    """The pairs ``(u, v)`` of set ids that really link, compared on whole texts.

    ``sets`` has one row ``set_id, n_shingles, sketch, document`` per set and
    ``texts`` has ``document, text``.
    """
    def rule_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.to_pydict()
            keep = []
            for a, b, size_a, size_b in zip(*(columns[n] for n in ("su", "sv", "nu", "nv"))):
                narrow = min(len(a), len(b))
                least = least_difference(folded(a, narrow), folded(b, narrow))
                keep.append(bool(_may_link(size_a, size_b, least, threshold)))
            yield batch.select(["u", "v", "du", "dv"]).filter(pa.array(keep, pa.bool_()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for (_, a), (_, b) in zip(_sets(batch.column(2), width), _sets(batch.column(3), width)):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                union = len(a) + len(b) - shared
                keep.append(shared * threshold.denominator >= union * threshold.numerator)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), F.col("n_shingles").alias(f"n{name}"),
                           F.col("sketch").alias(f"s{name}"), F.col("document").alias(f"d{name}"))

    document_type = sets.schema["document"].dataType.simpleString()
    possible = write_and_reread(
        pairs.distinct().join(side("u"), "u").join(side("v"), "v")
        .select("u", "v", "nu", "nv", "su", "sv", "du", "dv")
        .mapInArrow(rule_out, f"{PAIRS}, du {document_type}, dv {document_type}"), "possible-links")
    asked = possible.select(F.explode(F.array("du", "dv")).alias("document")).distinct()
    needed = write_and_reread(texts.join(asked, "document", "left_semi"), "compared-texts")
    return (possible.join(needed.select(F.col("document").alias("du"), F.col("text").alias("tu")), "du")
            .join(needed.select(F.col("document").alias("dv"), F.col("text").alias("tv")), "dv")
            .select("u", "v", "tu", "tv").mapInArrow(compare, PAIRS))


def near_duplicate_components(documents: DataFrame, key: str = "doc_id", text: str = "text",
                              width: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD) -> DataFrame:
    """Return ``key, n_shingles, component_id`` for every document.

    ``component_id`` is the least key that can be reached over links, the
    document's own included. A text of fewer than ``width`` words has one
    shingle, its word sequence; null and blank texts have none and link with
    nothing. Repeated rows of one key fall into the component of their text. An
    empty table gives an empty result.
    """
    described = write_and_reread(document_sets(documents, key, text, width), "document-sets")
    sets = (described.where(F.col("set_id").isNotNull()).groupBy("set_id", "n_shingles", "sketch")
            .agg(F.min(key).alias("document")))
    texts = documents.select(F.col(key).alias("document"), F.col(text).alias("text"))
    same = Window.partitionBy("signature")
    groups = write_and_reread(
        signature_rows(documents, text, width, threshold)
        .withColumn("leader", F.min("set_id").over(same)).withColumn("last", F.max("set_id").over(same))
        .where(F.col("leader") != F.col("last")).select("signature", "set_id", "leader").distinct(),
        "signature-groups")

    near_leader = groups.where(F.col("set_id") != F.col("leader")).select(
        F.col("leader").alias("u"), F.col("set_id").alias("v"))
    links = write_and_reread(linked_pairs(near_leader, sets, texts, width, threshold), "leader-links")
    found = component_stars(links).select(F.col("u").alias("set_id"), F.col("v").alias("component"))

    members = groups.join(found, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed = (members.groupBy("signature").agg(F.min("component").alias("a"), F.max("component").alias("b"))
             .where("a != b").select("signature", F.col("a").alias("anchor")))
    unsure = write_and_reread(members.join(mixed, "signature"), "mixed-groups")
    # Anchors with several blocks are few; each is listed once per share, so that its rows spread over tasks.
    blocks = (unsure.groupBy("anchor").agg(F.count_distinct("set_id").alias("members"))
              .where(F.col("members") > GROUP_ROWS)
              .select("anchor", F.ceil(F.col("members") / GROUP_ROWS).cast("int").alias("blocks"),
                      F.explode(F.sequence(F.lit(0), F.lit(ANCHOR_SHARES - 1))).alias("share")))
    open_rows = (unsure.withColumn("share", F.pmod(F.xxhash64("set_id", "signature"), F.lit(ANCHOR_SHARES)).cast("int"))
                 .join(blocks, ["anchor", "share"], "left")
                 .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
                 .withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                 .withColumn("block", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"))
                 .join(sets.drop("document"), "set_id"))
    more = linked_pairs(compare_groups(open_rows, threshold), sets, texts, width, threshold)
    stars = component_stars(links.unionByName(more)).select(
        F.col("u").alias("set_id"), F.col("v").alias("component"))

    placed = (described.join(stars, "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    least = placed.where(F.col("component").isNotNull()).groupBy("component").agg(F.min(key).alias("least"))
    return (placed.join(least, "component", "left")
            .select(key, "n_shingles", F.coalesce("least", key).alias("component_id")))
