"""Give damaged chat conversations back a valid order of speakers.

A valid conversation is empty, or an optional system turn followed by user and
assistant turns in alternation, ending with the assistant. Turns can be kept,
deleted, given the other speaker, or put in empty where one is missing, each
at a price; the cheapest sequence of edits wins. What may follow depends only on the
last speaker, so a position in a conversation is described by four states.

The edits are found by Hirschberg's divide and conquer. A vector of the four
states' costs runs forward from the start of a stretch, another runs backward
from its end, and both meet in the middle, at the state where their sum is
least. Both halves are then solved alike, so no table of all positions is kept.

Turns are sorted over all tasks by conversation and turn, and cut into pieces
of bounded size, so one very long conversation spreads over many tasks.
Of such a conversation only one byte for each turn comes together, as much as the
string of edits that it returns anyway.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollkeep.llm.stored import stored

WHITE_SPACE = " \t\n\r\x0b\x0c"
SENTENCE_ENDS = tuple(".!?")
PIECE_TURNS = 100_000
PIECE_CHARS = 4 << 20

# Faults of a turn, in the order in which they are looked for, and the classes of speakers.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
SPEAKERS = "sua"
ALTERNATING = {(0, 1), (1, 2), (2, 1)}

# States: before any turn, and after a turn of the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
TURN_AFTER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ENDS = (START, ASSISTANT)
NEVER = 1 << 40
DELETION, CHANGE, INSERTION, TRUNCATION = 2, 1, 5, 5

# Edits name the speaker that they give a turn; an audit shows only their kind.
KEEP, DELETE = "K", "D"
CHANGED = {USER: "u", ASSISTANT: "a"}
INSERTED = {USER: "U", ASSISTANT: "A"}
NAMES = {"u": "user", "a": "assistant", "U": "user", "A": "assistant"}
KINDS = str.maketrans("uaUA", "RRII")
END = -1


def turn_code(role: str, fault: int) -> int:
    """One byte with all that the edits of a turn depend on."""
    speaker = SPEAKERS.find(role[0]) if role else -1
    return fault * 4 + (speaker if speaker >= 0 else 3)


@cache
def moves(code: int) -> dict[tuple[int, int], tuple[int, str, str]]:
    """(state before, state after) a turn -> the cheapest (cost, audit, edits) between them.

    The edits hold at most two insertions, which come before the turn's own edit. At
    END there is no turn, only insertions that complete the conversation.
    """
    found: dict[tuple[int, int], tuple[int, str, str]] = {}

    def offer(before: int, after: int, cost: int, edits: str) -> None:
        move = (cost, edits.translate(KINDS), edits)
        found[before, after] = min(found.get((before, after), move), move)

    for before in STATES:
        state, cost, edits = before, 0, ""
        for _ in range(3):
            if code == END:
                if state in ENDS:
                    offer(before, state, cost, edits)
            else:
                fault, speaker = divmod(code, 4)
                offer(before, state, cost + DELETION, edits + DELETE)
                if fault in (SOUND, TRUNCATED):
                    stays = cost + (TRUNCATION if fault == TRUNCATED else 0)
                    following = TURN_AFTER[state]
                    offer(before, following, stays + CHANGE, edits + CHANGED[following])
                    if speaker + 1 == following or (speaker == 0 and state == START):
                        offer(before, speaker + 1, stays, edits + KEEP)
            state = TURN_AFTER[state]
            cost, edits = cost + INSERTION, edits + INSERTED[state]
    return found


@cache
def forward(costs: tuple[tuple[int, int], ...], code: int) -> tuple[tuple[int, int], ...]:
    """Each state's (cost, rank of its audit) one turn later, costs counted from the least.

    The audits of two states always differ, and neither continues the other, as
    each ends with the edit of the same turn. So their order never changes later.
    """
    best: dict[int, tuple] = {}
    for (before, after), (cost, audit, _) in moves(code).items():
        reached = (costs[before][0] + cost, costs[before][1], audit)
        best[after] = min(best.get(after, reached), reached)
    order = {audit: rank for rank, audit in enumerate(sorted({b[1:] for b in best.values()}))}
    least = min(b[0] for b in best.values())
    return tuple(
        (min(best[s][0] - least, NEVER), order[best[s][1:]]) if s in best else (NEVER, len(order)) for s in STATES)


@cache
def backward(costs: tuple[int, ...], code: int) -> tuple[int, ...]:
    """Each state's cost to the end from one turn earlier, counted from the least."""
    best = [NEVER] * len(STATES)
    for (before, after), (cost, _, _) in moves(code).items():
        best[before] = min(best[before], cost + costs[after])
    least = min(best)
    return tuple(min(cost - least, NEVER) for cost in best)


def _solve(codes: list[int], start: int, stop: int, first: int, last: int) -> Iterator[tuple[int, str]]:
    """(cost, edits) of each turn of codes[start:stop] on the best way from state ``first`` to ``last``."""
    if stop - start == 1:
        cost, _, edits = moves(codes[start])[first, last]
        yield cost, edits
        return
    middle = (start + stop) // 2
    before = tuple((0 if s == first else NEVER, 0) for s in STATES)
    after = tuple(0 if s == last else NEVER for s in STATES)
    for i in range(start, middle):
        before = forward(before, codes[i])
    for i in range(stop - 1, middle - 1, -1):
        after = backward(after, codes[i])
    crossing = min(STATES, key=lambda s: (before[s][0] + after[s], before[s][1]))
    yield from _solve(codes, start, middle, first, crossing)
    yield from _solve(codes, middle, stop, crossing, last)


def cheapest_edits(codes: bytes) -> tuple[int, list[str]]:
    """The total cost, and the edits of each turn; insertions after the last turn stand at the end.

    Of equally cheap edits, those whose audit sorts first.
    """
    turns = [*codes, END]
    costs = tuple((0 if s == START else NEVER, 0) for s in STATES)
    for code in turns:
        costs = forward(costs, code)
    last = min(ENDS, key=lambda s: costs[s])
    steps = list(_solve(turns, 0, len(turns), START, last))
    return sum(cost for cost, _ in steps), [edits for _, edits in steps]


PIECES = ("conv_id {id}, piece bigint, whole boolean, codes binary, first_turn bigint, last_turn bigint, n_turns bigint,"
          " turns array<struct<role:string,text:string>>")


class _Piece:
    """Consecutive turns of one conversation, as they are read."""

    def __init__(self, conv_id, number: int, whole: bool):
        self.conv_id, self.number, self.whole = conv_id, number, whole
        self.codes, self.turns, self.n_chars = bytearray(), [], 0
        self.first_turn = self.last_turn = None
        self.n_turns = 0

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        end = text.rstrip(WHITE_SPACE)
        fault = BLANK if not end else DUPLICATE if seen else SOUND if end.endswith(SENTENCE_ENDS) else TRUNCATED
        self.codes.append(turn_code(role, fault))
        self.turns.append({"role": role, "text": text})
        self.n_chars += len(text)
        if turn is not None and turn != self.last_turn:
            self.n_turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "piece": self.number, "whole": self.whole, "codes": bytes(self.codes),
                "first_turn": self.first_turn, "last_turn": self.last_turn, "n_turns": self.n_turns, "turns": self.turns}


def _read_pieces(batches: Iterator[pa.RecordBatch], most_turns: int) -> Iterator[_Piece]:
    """Pieces of the sorted turns of one task; those at its borders may go on in another task."""
    number = TaskContext.get().partitionId() << 33
    piece, marked, previous = None, None, None
    for batch in batches:
        for conv_id, turn, key, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (piece is None or conv_id != piece.conv_id
                    or len(piece.turns) >= most_turns or piece.n_chars >= PIECE_CHARS):
                begins = piece is not None and conv_id != piece.conv_id
                if piece is not None:
                    piece.whole &= begins
                    yield piece
                number += 1
                piece = _Piece(conv_id, number, begins)
            if role is None:
                marked = (turn, key)
            else:
                piece.add(turn, role, text, (turn, key) in (marked, previous))
                previous = (turn, key)
    if piece is not None:
        piece.whole = False
        yield piece


def _cut(schema: pa.Schema, most_turns: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_chars = [], 0
        for piece in _read_pieces(batches, most_turns):
            if piece.turns:
                rows.append(piece.row())
                n_chars += piece.n_chars
            if n_chars >= PIECE_CHARS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return cut


REPORT = ("struct<gaps:bigint,blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,audit:string,"
          "plans:array<struct<piece:bigint,edits:array<string>>>>")


def _report(parts) -> dict:
    """What the turns in all pieces of a conversation amount to, with the edits of each piece."""
    codes = b"".join(part["codes"] for part in parts)
    faults, speakers = [c // 4 for c in codes], [c % 4 for c in codes]
    numbered = [part for part in parts if part["n_turns"]]
    n_turns = sum(part["n_turns"] for part in numbered) - sum(
        a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:]))
    gaps = numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - n_turns if numbered else 0
    cost, edits = cheapest_edits(codes)
    plans, start = [], 0
    for part in parts:
        stop = start + len(part["codes"])
        plans.append({"piece": part["piece"], "edits": edits[start : stop if part is not parts[-1] else None]})
        start = stop
    return {
        "gaps": gaps, "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE),
        "truncated": faults.count(TRUNCATED),
        "illegal": sum(pair not in ALTERNATING for pair in zip(speakers, speakers[1:])),
        "cost": cost, "audit": "".join(edits).translate(KINDS), "plans": plans}


def _edited(turns, edits: list[str]) -> list[tuple[str, str]]:
    """The turns after their edits; edits beyond the last turn are insertions."""
    out = []
    for i, steps in enumerate(edits):
        for step in steps:
            if step in "UA":
                out.append((NAMES[step], ""))
            elif step != DELETE:
                role, text = turns[i]["role"], turns[i]["text"]
                out.append((NAMES.get(step, role), text))
    return out


def _in_order(turns: DataFrame) -> DataFrame:
    """All turns sorted over the tasks, each repeated one after a row without a role that says so.

    Where the same speaker said the same earlier in a conversation, that is
    known from grouping all turns by a digest, since the earlier turn may be in another task.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    conversation = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    said = F.unhex(F.md5(F.concat_ws("\n", conversation, F.char_length(role), role, text)))
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), said.alias("said"), role.alias("role"), text.alias("text"))
    at = F.struct("turn")
    repeated = rows.groupBy("said").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first != last")
    marks = rows.select("conv_id", "turn", "said").join(repeated.select("said", "first"), "said").where(at > F.col("first"))
    missing = F.lit(None).cast("string")
    order = ["conv_id", "turn", "said"]
    return (rows.unionByName(marks.select(*order, missing.alias("role"), missing.alias("text")))
            .repartitionByRange(*order).sortWithinPartitions(*order, "role"))


def repair_conversations(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Repair the conversations of ``turns`` (conv_id, turn, role, text).

    The result has a row for each piece of a conversation (of ``piece_turns`` turns at
    most), nearly always just one: conv_id, piece, whole (whether it is the only one), repaired (its turns
    after the edits, as role and text), and report, which stands with the first piece:

    * gaps: turn numbers missing between the lowest and the highest,
    * blank, duplicate, truncated: turns without text, turns that repeat an earlier
      one, and turns that don't end a sentence, each counted once in this order,
    * illegal: neighbouring turns whose speakers can't follow each other,
    * cost and audit: the price of the edits and their kinds in order (K keep,
      D delete, R change the speaker, I insert).

    Turns are taken by number, those without one first, and turns with the same number
    in a fixed order. A null role or text counts as one space, and rows without
    conv_id form one conversation. An empty table gives an empty result.
    """
    columns = PIECES.format(id=turns.schema["conv_id"].dataType.simpleString())
    ordered = _in_order(turns)
    schema = pa.schema([
        ("conv_id", _arrow_type(turns)), ("piece", pa.int64()), ("whole", pa.bool_()), ("codes", pa.binary()),
        ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("n_turns", pa.int64()),
        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    pieces = stored(ordered.mapInArrow(_cut(schema, piece_turns), columns), "conversations")
    reported = F.udf(_report, REPORT, useArrow=True)
    edited = F.udf(_edited, "array<struct<role:string,text:string>>", useArrow=True)
    part = F.struct("piece", "codes", "first_turn", "last_turn", "n_turns")
    result = ["conv_id", "piece", "whole", "report", edited("turns", "edits").alias("repaired")]
    whole = pieces.where("whole").withColumn("report", reported(F.array(part))).withColumn(
        "edits", F.col("report.plans")[0]["edits"])
    # Few conversations have several pieces: the very long ones and those at the tasks' borders.
    split = pieces.where("NOT whole")
    reports = stored(
        split.groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("parts")).select(reported("parts").alias("report")),
        "reports")
    plans = reports.select("report", F.posexplode("report.plans").alias("place", "plan")).select(
        F.when(F.col("place") == 0, F.col("report")).alias("report"), "plan.piece", "plan.edits")
    return whole.select(*result).unionByName(split.join(plans, "piece").select(*result)).withColumn(
        "report", F.col("report").dropFields("plans"))


def _arrow_type(turns: DataFrame) -> pa.DataType:
    return turns.select("conv_id").limit(0).toArrow().schema.field("conv_id").type


def _lines(repaired: str):
    return F.array_join(F.transform(repaired, lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")


def with_digest(repaired: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, report, and the SHA-256 of its repaired turns as ``role:text`` lines.

    A digest takes bytes in order, so the pieces of a long conversation pass through
    one task, one at a time.
    """
    lines = repaired.select("conv_id", "piece", "whole", "report", F.size("repaired").alias("n"), _lines("repaired").alias("lines"))
    single = lines.where("whole").select("conv_id", "report", F.sha2("lines", 256).alias("sha256"))
    several = lines.where("NOT whole").drop("whole").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    fields = {"conv_id": repaired.schema["conv_id"].dataType, "report": repaired.schema["report"].dataType}
    layout = ", ".join(f"{name} {kind.simpleString()}" for name, kind in fields.items()) + ", sha256 string"
    return single.unionByName(several.mapInArrow(_digests, layout))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def finished(row: dict, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([row | {"sha256": digest.hexdigest()}], schema)

    current, digest, started, schema = None, None, False, None
    for batch in batches:
        schema = pa.schema([batch.schema.field("conv_id"), batch.schema.field("report"), ("sha256", pa.string())])
        for row in batch.to_pylist():
            if current is None or row["conv_id"] != current["conv_id"]:
                if current is not None:
                    yield finished(current, digest)
                current, digest, started = {k: row[k] for k in ("conv_id", "report")}, hashlib.sha256(), False
            if row["n"]:
                digest.update((("\n" if started else "") + row["lines"]).encode())
                started = True
    if current is not None:
        yield finished(current, digest)
