"""Finds faults in the turns of conversations and repairs each conversation with the cheapest edits.

A repaired conversation is empty, or holds an optional system turn and then user and assistant turns in alternation,
the last by the assistant.  Edits are found by one shortest-path search whose weights are plain integers.  The high
digits of a weight hold the cost of a path.  Fixed-width digits below them hold the path's edit letters, the first one
highest, with zeros after the last.  The least integer is therefore the cheapest path and, among equally cheap ones,
the one whose letters come first in the alphabet.

Spark numbers all turns in one order.  Only one letter for each turn is gathered for a conversation, as many as the
list of edits that is returned for it, so one conversation may hold most of the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondspark.llm.staging import staged
from fondspark.operators.common import global_rank

WHITE = " \t\n\x0b\x0c\r"
INITIALS = "sua"  # of the roles that a repaired conversation may hold
SOUND, UNFINISHED, SURPLUS = range(3)  # a turn is in order, ends in mid-sentence, or has to go
LETTERS = " DIKR"  # delete, insert, keep, rerole: the digit of a letter is its place here
DELETE_COST, INSERT_COST, REROLE_COST, UNFINISHED_COST = 3, 2, 2, 1
DIGIT_BITS = 3
WINDOW = 64  # turns whose letters stand in one integer
GATHERED = 1024  # turns whose letters are joined in one step
IMPOSSIBLE = 1 << 60  # cost of a state that no repaired conversation ends in
PLAN = "struct<cost: long, illegal: long, audit: string, outcome: array<string>>"
START, SYSTEM, USER, ASSISTANT = range(4)  # what stands before a place
EXPECTED = (USER, USER, ASSISTANT, USER)  # what an edit may put there
KEPT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})  # what may stay there


def turn_code(initial: Column, fault: Column) -> Column:
    """A turn's role and fault as one letter."""
    role = F.coalesce(F.nullif(F.instr(F.lit(INITIALS), initial), F.lit(0)), F.lit(len(INITIALS) + 1)) - 1
    return F.char(F.lit(ord("a")) + F.when(initial == "", len(INITIALS)).otherwise(role) * 3 + fault)


def read_code(letter: str) -> tuple[str, int]:
    """The role's initial, or '?' for a role that can't stay, and the fault."""
    role, fault = divmod(ord(letter) - ord("a"), 3)
    return (INITIALS + "?")[role], fault


@lru_cache(maxsize=1 << 14)
def weights(codes: str, ahead: tuple[int, ...], last: bool) -> tuple[int, ...]:
    """The least weight of the edits of some turns for each state before them.

    ``ahead`` holds the costs of what follows.  Inserted turns stand before the turn they belong to, or after the last
    turn of all, so no path's letters are the beginning of another's and costs alone join one window to the next.
    """
    width = DIGIT_BITS * (2 * len(codes) + 1)
    digits = (1 << width) - 1

    def step(letter: str, cost: int, rest: int) -> int:
        first = LETTERS.index(letter) << (width - DIGIT_BITS)
        return ((rest >> width) + cost) << width | first | (rest & digits) >> DIGIT_BITS

    after = [cost << width for cost in ahead]
    if last:
        after[USER] = step("I", INSERT_COST, after[ASSISTANT])
    for letter in reversed(codes):
        role, fault = read_code(letter)
        extra = UNFINISHED_COST if fault == UNFINISHED else 0
        before = []
        for state in range(4):
            paths = [step("D", DELETE_COST, after[state])]
            if fault != SURPLUS:
                paths.append(step("R", REROLE_COST + extra, after[EXPECTED[state]]))
                if role in KEPT[state]:
                    paths.append(step("K", extra, after[KEPT[state][role]]))
            before.append(min(paths))
        # Two inserted turns in a row never pay: without them the same turns may follow.
        after = [min(before[state], step("I", INSERT_COST, before[EXPECTED[state]])) for state in range(4)]
    return tuple(after)


def spelled(weight: int, turns: int) -> tuple[int, str]:
    """The cost and the letters that a weight holds."""
    places = 2 * turns + 1
    letters = (LETTERS[weight >> DIGIT_BITS * place & 7] for place in reversed(range(places)))
    return weight >> DIGIT_BITS * places, "".join(letters).rstrip()


def cheapest_edits(codes: str) -> tuple[int, str, list[str]]:
    """The cost, the letters of all edits, and what comes of each turn.

    What comes of a turn is a string: ``=`` is the turn as it was, ``U`` and ``A`` are its text as user or assistant,
    and ``u`` and ``a`` are new turns without text.
    """
    windows = [codes[at : at + WINDOW] for at in range(0, len(codes), WINDOW)]
    found, base, ahead = [], 0, (0, IMPOSSIBLE, IMPOSSIBLE, 0)
    for place, window in enumerate(reversed(windows)):
        found.append(weights(window, ahead, place == 0))
        costs = [spelled(weight, len(window))[0] for weight in found[-1]]
        base += min(costs)
        ahead = tuple(min(cost - min(costs), IMPOSSIBLE) for cost in costs)
    audit, outcome, state = [], [], START
    for window, least in zip(windows, reversed(found)):
        letters = spelled(least[state], len(window))[1]
        audit.append(letters)
        turn, now = 0, ""
        for letter in letters:
            if letter == "K":
                state, now = KEPT[state][read_code(window[turn])[0]], now + "="
            elif letter != "D":
                state = EXPECTED[state]
                name = "ua"[state == ASSISTANT]
                now += name if letter == "I" else name.upper()
            if letter != "I":
                outcome.append(now)
                turn, now = turn + 1, ""
        if now:
            outcome[-1] += now
    return base + ahead[START], "".join(audit), outcome


def illegal_neighbours(codes: str) -> int:
    """Neighbouring turns whose roles never stand side by side in a repaired conversation."""
    roles = "".join(read_code(letter)[0] for letter in codes)
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def plan_edits(codes: pd.Series) -> pd.DataFrame:
    """The cheapest edits of each conversation, given its turns' codes."""
    rows = [(cost, illegal_neighbours(text), audit, outcome) for text in codes for cost, audit, outcome in [cheapest_edits(text)]]
    return pd.DataFrame(rows, columns=["cost", "illegal", "audit", "outcome"])


def with_faults(turns: DataFrame) -> DataFrame:
    """All turns numbered by conversation and turn (nulls first), each with its first fault.

    Turns of one number stand by role and text hash, so copies stand together.
    """
    texts = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("text_hash", F.sha2("text", 256))
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text_hash")]
    numbered = global_rank(texts, order, "place")
    first = numbered.groupBy("conv_id", "role", "text_hash").agg(F.min("place").alias("place"))
    numbered = numbered.join(first.select("place", F.lit(True).alias("_first")), "place", "left")
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = (
        F.when(end == "", "blank").when(F.col("_first").isNull(), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    )
    return numbered.withColumn("fault", fault).drop("_first", "text_hash")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest edits of each conversation, and the turns of the repaired conversations.

    ``turns`` has conv_id, turn, role and text.  The report has one row for each conv_id, null included: gaps in its
    numbering, turns by first fault (blank, duplicate, truncated), illegal neighbours, and the cost and letters of the
    edits.  The repaired turns have conv_id, role and text, in the order of place and part.  Null roles and texts count
    as empty; a turn whose role doesn't begin with s, u or a can't stay as it is.  An empty table gives no rows, and
    other columns are ignored.
    """
    turns = staged(with_faults(turns), "turns")
    fault = F.when(F.col("fault").isin("blank", "duplicate"), SURPLUS).when(F.col("fault").isNotNull(), UNFINISHED)
    letter = F.struct("place", turn_code(F.left("role", F.lit(1)), F.coalesce(fault, F.lit(SOUND))).alias("code"))

    def joined(parts: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(parts)), lambda part: part["code"]), "")

    pieces = turns.select("conv_id", "place", letter.alias("part")).groupBy(
        "conv_id", F.floor(F.col("place") / GATHERED).alias("piece")
    )
    pieces = pieces.agg(F.min("place").alias("place"), joined("part").alias("code"))
    codes = pieces.select("conv_id", "place", F.struct("place", "code").alias("part")).groupBy("conv_id")
    codes = codes.agg(F.min("place").alias("first"), joined("part").alias("codes"))
    plan = F.pandas_udf(plan_edits, PLAN)("codes").alias("plan")
    plans = staged(codes.select("conv_id", "first", plan), "edit-plans")

    def count(fault: str) -> Column:
        return F.count_if(F.coalesce(F.col("fault") == fault, F.lit(False))).alias(fault)

    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = turns.groupBy(F.col("conv_id").alias("_id")).agg(
        F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"), count("blank"), count("duplicate"), count("truncated")
    )
    report = plans.join(faults, F.col("conv_id").eqNullSafe(F.col("_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "plan.illegal", "plan.cost", "plan.audit"
    )
    outcome = plans.select("first", F.posexplode("plan.outcome")).where("col != ''")
    outcome = outcome.select((F.col("first") + F.col("pos")).alias("place"), F.split("col", "").alias("parts"))
    parts = turns.join(outcome, "place").select("conv_id", "place", F.posexplode("parts").alias("part", "kind"), "role", "text")
    role = F.when(F.col("kind") == "=", F.col("role")).when(F.lower("kind") == "u", "user").otherwise("assistant")
    text = F.when(F.col("kind").isin("u", "a"), "").otherwise(F.col("text"))
    return report, parts.select("conv_id", "place", "part", role.alias("role"), text.alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns as ``role:text`` lines, for turns ordered by place and part.

    A digest can only be taken in order, so one task reads a conversation; it never holds more than a batch of turns.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            ids, digests = [], []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if running is None or conv_id != current:
                    if running is not None:
                        ids.append(current)
                        digests.append(running.hexdigest())
                    current, running, mark = conv_id, hashlib.sha256(), ""
                else:
                    mark = "\n"
                running.update(f"{mark}{role}:{text}".encode())
            kind = batch.schema.field(0).type
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests, pa.string())], ["conv_id", "sha256"])
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([running.hexdigest()])], ["conv_id", "sha256"])

    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "role", "text")
    return lines.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
