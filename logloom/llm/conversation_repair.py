"""Repair of conversations whose turns are damaged or out of turn.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. The cheapest edits that make it so are found by dynamic programming from the last
turn back to the first. The costs of all continuations are kept only at checkpoints, about a square
root of the turns apart; a walk from the first turn on computes the rest again, one stretch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.turns import TURN_ORDER, turn_digest
from logloom.session import materialize

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: First letters of roles; a turn's code is its fault times ``OTHER + 1`` plus the number of its role.
ROLES = "sua"
OTHER = len(ROLES)
LEGAL_PAIRS = {(0, 1), (1, 2), (2, 1)}
#: What the turns so far end with: nothing, or a role (its number plus one).
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}


def choices(code: int, state: int) -> list[tuple[str, int, int]]:
    """The edits of a turn, in alphabetical order: letter, state after it, cost."""
    fault, role = divmod(code, OTHER + 1)
    found = [(DELETE, state, DELETE_COST)]
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if role + 1 == FOLLOWING[state] or (state == START and role + 1 == SYSTEM):
            found.append((KEEP, role + 1, extra))
        found.append((REROLE, FOLLOWING[state], extra + REROLE_COST))
    return found


CHOICES = [[choices(code, state) for state in range(4)] for code in range(4 * (OTHER + 1))]
#: The same with a turn inserted before, which leaves the turn itself for the next edit.
STEPS = [[sorted([*edits, (INSERT, FOLLOWING[state], INSERT_COST)]) for state, edits in enumerate(states)]
         for states in CHOICES]


def with_inserts(costs: list[int]) -> list[int]:
    """The costs from each state if turns may first be inserted (two at most are of use)."""
    for _ in range(2):
        costs = [min(cost, INSERT_COST + costs[FOLLOWING[state]]) for state, cost in enumerate(costs)]
    return costs


def costs_before(code: int, costs: list[int]) -> list[int]:
    """The least costs from each state before a turn, from those after it."""
    return with_inserts([min(cost + costs[after] for _, after, cost in edits) for edits in CHOICES[code]])


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost of making turns sound, and the first of the cheapest edits in ASCII order."""
    step = isqrt(len(codes)) + 1
    costs = with_inserts([0, 3 * INSERT_COST, 3 * INSERT_COST, 0])
    checkpoints = {len(codes): costs}
    for place in range(len(codes) - 1, -1, -1):
        costs = costs_before(codes[place], costs)
        if place % step == 0:
            checkpoints[place] = costs
    total, state, edits = costs[START], START, []
    for first in range(0, len(codes), step):
        last = min(first + step, len(codes))
        stretch = [checkpoints[last]]
        for place in range(last - 1, first - 1, -1):
            stretch.append(costs_before(codes[place], stretch[-1]))
        for place in range(first, last):
            here, after = stretch[last - place], stretch[last - place - 1]
            moved = False
            while not moved:
                for letter, following, cost in STEPS[codes[place]][state]:
                    moved = letter != INSERT
                    if cost + (after if moved else here)[following] == here[state]:
                        break
                state = following
                edits.append(letter)
    while state in (SYSTEM, USER):
        state = FOLLOWING[state]
        edits.append(INSERT)
    return total, "".join(edits)


def diagnose(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits.

    ``turns`` has ``conv_id, turn, role, text``. Turns without a number come first, and equal numbers
    go by role, then by a digest of the text; null roles and texts are empty, and rows without
    ``conv_id`` are left out. The first fault of a turn counts: ``blank``, ``duplicate`` (role and text
    occur earlier) or ``truncated`` (does not end with ``.``, ``!`` or ``?``). ``gaps`` are missing turn
    numbers and ``illegal`` neighbouring roles that never follow each other. ``audit`` has a letter for
    each edit, in order: D(elete), I(nsert), K(eep), R(e-role); ``cost`` is their cost.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ending = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    first_letter = F.instr(F.lit(ROLES), F.substring("role", 1, 1))
    role_number = F.when((F.char_length("role") > 0) & (first_letter > 0), first_letter - 1).otherwise(OTHER)
    fault = (F.when(F.col("ending") == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
             .when(~F.col("ending").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    coded = (turns.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), text.alias("text"))
             .select("conv_id", "turn", "role", turn_digest().alias("digest"), ending.alias("ending"))
             .withColumn("code", (fault * (OTHER + 1) + role_number).cast("int"))
             .repartition("conv_id").sortWithinPartitions("conv_id", *TURN_ORDER)
             .select("conv_id", "turn", "code"))

    def report(conv_id, codes: bytearray, numbers: list) -> tuple:
        faults = [code // (OTHER + 1) for code in codes]
        roles = [code % (OTHER + 1) for code in codes]
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        return (conv_id, gaps, *(faults.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)),
                sum(pair not in LEGAL_PAIRS for pair in pairwise(roles)), *cheapest_edits(bytes(codes)))

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, codes, numbers, id_type = None, bytearray(), [], None
        for batch in batches:
            id_type = batch.schema.field(0).type
            reports = []
            for conv_id, turn, code in zip(*(column.to_pylist() for column in batch.columns)):
                if conv_id != current:
                    if codes:
                        reports.append(report(current, codes, numbers))
                    current, codes, numbers = conv_id, bytearray(), []
                codes.append(code)
                if turn is not None and (not numbers or turn != numbers[1]):
                    numbers = [numbers[0], turn, numbers[2] + 1] if numbers else [turn, turn, 1]
            yield as_batch(reports, id_type)
        if codes:
            yield as_batch([report(current, codes, numbers)], id_type)

    def as_batch(reports: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        columns = zip(*reports) if reports else [[] for _ in names]
        types = [id_type, *[pa.int64()] * 6, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(list(column), type_) for column, type_ in zip(columns, types)], names)

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return coded.mapInArrow(run, f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, "
                                 "illegal long, cost long, audit string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the cheapest edits to ``turns``: the repaired turns, and the report of :func:`diagnose`.

    Repaired turns have ``conv_id, role, text, edit`` (I, K or R). Those of a conversation lie in one
    partition, one after the other, and pass by as a stream, however many there are. Its edits come
    ahead of them as a row of their own, so the texts are shuffled once.
    """
    reports = materialize(diagnose(turns), "conversation-reports")
    texts = (turns.where("conv_id IS NOT NULL")
             .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
             .select("conv_id", F.lit(False).alias("ahead"), "turn", "role", turn_digest().alias("digest"), "text"))
    edits = reports.select("conv_id", F.lit(True).alias("ahead"), F.lit(None).cast(turns.schema["turn"].dataType),
                           F.lit(None).cast("string"), F.lit(None).cast("binary"), F.col("audit"))
    ordered = (texts.union(edits).repartition("conv_id")
               .sortWithinPartitions("conv_id", F.desc("ahead"), *TURN_ORDER)
               .select("conv_id", "ahead", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, letters, state, id_type = None, iter(""), START, None
        for batch in batches:
            id_type = batch.schema.field(0).type
            repaired = []
            for conv_id, ahead, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if ahead:
                    for letter in letters:
                        state = FOLLOWING[state]
                        repaired.append((current, NAMES[state], "", letter))
                    current, letters, state = conv_id, iter(text), START
                    continue
                while (letter := next(letters)) == INSERT:
                    state = FOLLOWING[state]
                    repaired.append((conv_id, NAMES[state], "", letter))
                if letter == KEEP:
                    state = ROLES.index(role[0]) + 1
                    repaired.append((conv_id, role, text, letter))
                elif letter == REROLE:
                    state = FOLLOWING[state]
                    repaired.append((conv_id, NAMES[state], text, letter))
            yield as_batch(repaired, id_type)
        last = []
        for letter in letters:
            state = FOLLOWING[state]
            last.append((current, NAMES[state], "", letter))
        if last:
            yield as_batch(last, id_type)

    def as_batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(list(column), type_) for column, type_ in zip(columns, [id_type, *[pa.string()] * 3])],
            ["conv_id", "role", "text", "edit"])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(run, f"conv_id {id_type}, role string, text string, edit string"), reports
