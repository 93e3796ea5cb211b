"""Repair conversations so that their roles alternate, at the least cost.

A repaired conversation may open with a system turn; then user and assistant
take turns, and the assistant has the last word. Turns are kept, given another
role, deleted or inserted. After each turn only four things can matter: nothing
said yet, or who spoke last. So a cost vector over four states says all about a
stretch of turns, from the front or from the back. The two vectors meet in the
middle, the cheapest crossing with the least audit is chosen, and each half is
solved the same way: no table of all turns is kept.

The same search runs on two levels. A conversation is cut into blocks, each
summed up by its costs between any two states, which settles the states at the
borders; then every block is repaired on its own. So a conversation that holds a
large share of all turns is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.session import write_and_reread

SPACES = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
LEGAL_PAIRS = ("su", "ua", "au")

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# States: nothing said yet, or the initial of the last role. Each has the states
# that a turn may lead to, by the turn's initial.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ROLES = {USER: "user", ASSISTANT: "assistant"}

# One way through a turn or a block: state before, state after, cost, and a mark
# that sorts as the audit does among ways from the same state.
Step = tuple[int, int, int, str | int]


def _answer(state: int) -> int:
    """The user or assistant state that may follow."""
    return NEXT[state].get("a", USER)


@lru_cache
def turn_steps(kind: str) -> tuple[Step, ...]:
    """Ways through one turn, perhaps after an insertion.

    ``kind`` is ``b`` (blank), ``d`` (duplicate) or else the initial of the role, in
    upper case if the text breaks off; other roles are ``o``.
    """
    extra = TRUNCATED if kind.isupper() else 0
    steps = []
    for begin in range(4):
        for state, price, audit in ((begin, 0, ""), (_answer(begin), INSERT, "I")):
            steps.append((begin, state, price + DELETE, audit + "D"))
            if kind in "bd":
                continue
            if kind.lower() in NEXT[state]:
                steps.append((begin, NEXT[state][kind.lower()], price + extra, audit + "K"))
            steps.append((begin, _answer(state), price + extra + RELABEL, audit + "R"))
    return tuple(steps)


# After the last turn, insertions give the assistant the last word.
ENDING: tuple[Step, ...] = ((START, START, 0, ""), (ASSISTANT, START, 0, ""),
                            (USER, START, INSERT, "I"), (SYSTEM, START, 2 * INSERT, "II"))


def costs_from(begin: int, stretch: Sequence[Sequence[Step]]) -> dict[int, tuple[int, int]]:
    """Least cost of reaching each state, and the place of its least audit among all states.

    Audits up to the same turn are never a beginning of one another, so their order
    stays the same whatever follows.
    """
    vector = {begin: (0, 0)}
    for steps in stretch:
        best: dict[int, tuple] = {}
        for before, after, cost, mark in steps:
            if before in vector:
                way = (vector[before][0] + cost, vector[before][1], mark)
                if after not in best or way < best[after]:
                    best[after] = way
        order = sorted(way[1:] for way in best.values())
        vector = {state: (way[0], order.index(way[1:])) for state, way in best.items()}
    return vector


def costs_to(end: int, stretch: Sequence[Sequence[Step]]) -> dict[int, int]:
    """Least cost from each state before the stretch to ``end`` after it."""
    vector = {end: 0}
    for steps in reversed(stretch):
        best: dict[int, int] = {}
        for before, after, cost, _ in steps:
            if after in vector:
                best[before] = min(best.get(before, cost + vector[after]), cost + vector[after])
        vector = best
    return vector


def cheapest_path(stretch: Sequence[Sequence[Step]], begin: int, end: int) -> list[Step]:
    """The steps of the cheapest way from ``begin`` to ``end``, on ties the one with the least audit."""
    if len(stretch) == 1:
        return [min((step for step in stretch[0] if step[:2] == (begin, end)), key=lambda step: step[2:])]
    middle = len(stretch) // 2
    ahead, behind = costs_from(begin, stretch[:middle]), costs_to(end, stretch[middle:])
    crossing = min(((cost + behind[state], order, state) for state, (cost, order) in ahead.items()
                    if state in behind))[2]
    return cheapest_path(stretch[:middle], begin, crossing) + cheapest_path(stretch[middle:], crossing, end)


@lru_cache(maxsize=100_000)
def block_steps(kinds: str) -> list[list[int]]:
    """The ways through a block of turns, marked by the order of their audits."""
    stretch = [turn_steps(kind) for kind in kinds]
    return [[begin, end, cost, order] for begin in range(4)
            for end, (cost, order) in costs_from(begin, stretch).items()]


def _block_steps(kinds: pd.Series) -> pd.Series:
    return kinds.map(block_steps)


BORDERS = "cost long, ending string, borders array<struct<block: long, begin: int, end: int>>"


def _borders(blocks: pd.Series) -> pd.DataFrame:
    """States at the borders of a conversation's blocks, given in order."""
    found = []
    for parts in blocks:
        stretch = [[tuple(step) for step in part["steps"]] for part in parts] + [ENDING]
        *path, ending = cheapest_path(stretch, START, START)
        found.append((sum(step[2] for step in path) + ending[2], ending[3],
                      [{"block": part["block"], "begin": step[0], "end": step[1]}
                       for part, step in zip(parts, path)]))
    return pd.DataFrame(found, columns=["cost", "ending", "borders"])


@lru_cache(maxsize=100_000)
def repair_block(kinds: str, begin: int, end: int, ending: str = "") -> tuple[str, list[int], list[str | None]]:
    """Audit of a block, and per turn of the result its source (-1: none) and new role (null: its own)."""
    audit = "".join(step[3] for step in cheapest_path([turn_steps(kind) for kind in kinds], begin, end)) + ending
    state, turn, sources, roles = begin, 0, [], []
    for edit in audit:
        if edit != "D":
            state = NEXT[state][kinds[turn].lower()] if edit == "K" else _answer(state)
            sources.append(-1 if edit == "I" else turn)
            roles.append(None if edit == "K" else ROLES[state])
        turn += edit != "I"
    return audit, sources, roles


REPAIRED = "audit string, sources array<int>, roles array<string>"


def _repaired(kinds: pd.Series, begin: pd.Series, end: pd.Series, ending: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([repair_block(*block) for block in zip(kinds, begin, end, ending)],
                        columns=["audit", "sources", "roles"])


def turn_kinds(turns: DataFrame) -> DataFrame:
    """Columns ``conversation, turn, role, text, copy, kind`` for each turn (see ``turn_steps``).

    Equal rows are counted first and numbered by ``copy``, and the first place of a
    text is a grouped minimum, so a text that fills a conversation costs little.
    """
    copies = turns.groupBy("conversation", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    copies = copies.withColumn("digest", F.sha2("text", 256))
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    first = copies.groupBy(F.col("conversation").alias("in"), F.col("role").alias("by"),
                           F.col("digest").alias("said")).agg(F.min(place).alias("first"))
    rows = copies.join(first, F.col("conversation").eqNullSafe(F.col("in")) & (F.col("role") == F.col("by"))
                       & (F.col("digest") == F.col("said")))
    rows = rows.select("conversation", "turn", "role", "text", (place != F.col("first")).alias("later"),
                       F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    body, initial = F.rtrim("text", F.lit(SPACES)), F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    kind = (F.when(body == "", "b").when(F.col("later") | (F.col("copy") > 1), "d")
            .when(F.right(body, F.lit(1)).isin(*SENTENCE_ENDS), known).otherwise(F.upper(known)))
    return rows.select("conversation", "turn", "role", "text", "copy", kind.alias("kind"))


def conversation_blocks(turns: DataFrame) -> DataFrame:
    """Blocks of turns in order: ``block, conversation, kinds, roles, texts``.

    Turns are range-partitioned over all conversations, so a long one is spread over
    partitions; a block is what one Arrow batch holds of a conversation.
    """
    order = ["conversation", "turn", "role", "text", "copy"]
    rows = (turns.repartitionByRange("conversation", "turn", "role", F.substring("text", 1, 64), "copy")
            .sortWithinPartitions(*order))
    key_type = turns.schema["conversation"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            keys, kinds = batch.column(0), "".join(batch.column(3).to_pylist())
            values = keys.to_pylist()
            borders = [0, *[i for i in range(1, len(values)) if values[i] != values[i - 1]], len(values)]
            if not values:
                continue
            ends = pa.array(borders, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(number, number + len(borders) - 1)), keys.take(pa.array(borders[:-1])),
                 pa.array([kinds[a:b] for a, b in zip(borders, borders[1:])]),
                 pa.ListArray.from_arrays(ends, batch.column(1)), pa.ListArray.from_arrays(ends, batch.column(2))],
                names=["block", "conversation", "kinds", "roles", "texts"])
            number += len(borders) - 1

    return rows.select("conversation", "role", "text", "kind").mapInArrow(
        cut, f"block long, conversation {key_type}, kinds string, roles array<string>, texts array<string>")


def _illegal(initials: Column) -> Column:
    """How many neighbours in an array of initials may not follow one another."""
    pairs = F.transform(initials, lambda initial, i: F.concat(F.get(initials, i - 1), initial))
    return F.size(F.filter(pairs, lambda pair: ~pair.isin(*LEGAL_PAIRS)))


def repair_conversations(conversations: DataFrame, key: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """Repair all conversations; returns a report and the repaired turns.

    ``conversations`` has ``key, turn, role, text``. The report has one row per
    conversation: ``key, blank, duplicate, truncated, illegal, cost``, that is turns
    without text, turns said before by the same role, turns that break off, and
    neighbouring turns in a wrong order, each counted before the repair. Keeping a
    turn is free; the other costs are constants of this module. Blank and repeated
    turns have to go.

    The second table has ``key, block, audit, turns``: blocks in order, with the
    initials of all edits (Keep, Rerole, Delete, Insert) and an array of
    ``role, text``. Of equally cheap repairs the one whose audit sorts first is taken.

    Turns are ordered by ``turn``, nulls first, then by role and text. A null role or
    text counts as one space, an empty role as well. Repeated rows are duplicates.
    Rows with a null key are one conversation. Empty tables give empty results.
    """
    space = F.lit(" ")
    role = F.coalesce(F.when(F.col("role") != "", F.col("role")), space)
    turns = conversations.select(F.col(key).alias("conversation"), "turn", role.alias("role"),
                                 F.coalesce("text", space).alias("text"))
    blocks = write_and_reread(conversation_blocks(turn_kinds(turns)), "conversation-blocks")

    initials = F.transform("roles", lambda name: F.substring(name, 1, 1))
    parts = blocks.select(
        "conversation", "block", F.pandas_udf(_block_steps, "array<array<int>>")("kinds").alias("steps"), _illegal(initials).alias("illegal"),
        F.get("roles", F.lit(0)).alias("opens"), F.element_at("roles", -1).alias("closes"),
        *[F.length(F.regexp_replace("kinds", f"[^{kinds}]", "")).alias(name)
          for name, kinds in (("blank", "b"), ("duplicate", "d"), ("truncated", "SUAO"))])
    whole = parts.groupBy("conversation").agg(
        F.sort_array(F.collect_list(F.struct("block", "steps", "opens", "closes"))).alias("blocks"),
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal")])
    at_borders = F.transform("blocks", lambda part, i: F.when(i > 0, ~F.concat(
        F.substring(F.get("blocks", i - 1)["closes"], 1, 1), F.substring(part["opens"], 1, 1)).isin(*LEGAL_PAIRS)))
    solved = write_and_reread(whole.select(
        F.col("conversation").alias(key), "blank", "duplicate", "truncated",
        (F.col("illegal") + F.size(F.filter(at_borders, lambda wrong: wrong))).alias("illegal"),
        F.pandas_udf(_borders, BORDERS)("blocks").alias("solved")), "conversation-borders")
    report = solved.select(key, "blank", "duplicate", "truncated", "illegal", "solved.cost")

    borders = (solved.select("solved.ending", F.posexplode("solved.borders").alias("at", "border"),
                             F.size("solved.borders").alias("n"))
               .select("border.*", F.when(F.col("at") == F.col("n") - 1, F.col("ending")).otherwise("")
                       .alias("ending")))
    repaired = blocks.join(borders, "block").withColumn(
        "repair", F.pandas_udf(_repaired, REPAIRED)("kinds", "begin", "end", "ending"))
    text = repaired.select(F.col("conversation").alias(key), "block", "repair.audit", F.transform(
        "repair.sources", lambda source, i: F.struct(
            F.coalesce(F.get("repair.roles", i), F.get("roles", source)).alias("role"),
            F.when(source < 0, "").otherwise(F.get("texts", source)).alias("text"))).alias("turns"))
    return report, text
