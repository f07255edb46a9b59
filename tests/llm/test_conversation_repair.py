import hashlib
import random
import re

import pytest

from rollkeep.llm import conversation_repair
from rollkeep.llm.conversation_repair import cheapest_edits, repair_conversations, turn_code, with_digest

LAYOUT = "conv_id long, turn long, role string, text string, piece string"
VALID = re.compile(r"(s?(ua)+)?")


def plain_faults(turns):
    """The first fault of each (role, text), found by looking at all earlier turns."""
    faults = []
    for i, (role, text) in enumerate(turns):
        said = text.strip(" \t\n\r\x0b\x0c")
        faults.append(1 if not said else 2 if (role, text) in turns[:i] else 3 if said[-1] not in ".!?" else 0)
    return faults


def all_repairs(turns, faults):
    """Every way to edit the turns, with at most one insertion at each place, as (cost, audit, repaired)."""
    inserts = [(0, "", [])] + [(5, "I", [(role, "")]) for role in ("user", "assistant")]
    found = inserts
    for (role, text), fault in zip(turns, faults, strict=True):
        edits = [(2, "D", [])]
        if fault in (0, 3):
            extra = 5 if fault else 0
            edits += [(extra, "K", [(role, text)])] + [(1 + extra, "R", [(r, text)]) for r in ("user", "assistant")]
        steps = [(a + b, x + y, p + q) for a, x, p in edits for b, y, q in inserts]
        found = [(a + b, x + y, p + q) for a, x, p in found for b, y, q in steps]
    return [f for f in found if VALID.fullmatch("".join(role[:1] or "?" for role, _ in f[2]))]


def made_up_turns(rng, n):
    """Invented chat turns with faults of every kind."""
    return [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", "User"]),
             rng.choice(["Yes.", "No!", "Why?", "well", " \n", "", "Sure. \n", "é。", f"Turn {i}."])) for i in range(n)]


def test_edits_are_the_cheapest_of_all_and_their_audit_sorts_first():
    rng = random.Random(4)
    for _ in range(150):
        turns = made_up_turns(rng, rng.randint(0, 4))
        faults = plain_faults(turns)
        cost, audit, _ = min(all_repairs(turns, faults), key=lambda f: f[:2])
        codes = bytes(turn_code(role, fault) for (role, _), fault in zip(turns, faults, strict=True))
        got, edits = cheapest_edits(codes)
        assert (got, "".join(edits).translate(conversation_repair.KINDS)) == (cost, audit), turns


def table_edits(codes):
    """The cheapest edits of a long conversation from a full table of best audits for each state."""
    best = {conversation_repair.START: (0, "")}
    for code in [*codes, conversation_repair.END]:
        later = {}
        for (before, after), (cost, audit, _) in conversation_repair.moves(code).items():
            if before in best:
                way = (best[before][0] + cost, best[before][1] + audit)
                later[after] = min(later.get(after, way), way)
        best = later
    return min(best.values())


def test_long_conversations_equal_a_full_table():
    rng = random.Random(5)
    for n in (1, 2, 3, 50, 333):
        codes = bytes(rng.choice([0, 1, 2, 1, 2, 3, 5, 9, 13, 14]) for _ in range(n))
        cost, edits = cheapest_edits(codes)
        assert (cost, "".join(edits).translate(conversation_repair.KINDS)) == table_edits(codes)


@pytest.mark.parametrize("piece_turns", [conversation_repair.PIECE_TURNS, 3])
def test_conversations_equal_a_plain_repair(spark, piece_turns):
    rng = random.Random(6)
    talks = {c: made_up_turns(rng, rng.randint(1, 4)) for c in range(40)} | {None: made_up_turns(rng, 4)}
    # Turn numbers with gaps; every fifth conversation starts with a turn without a number.
    numbers = {c: sorted(rng.sample(range(-3, 9), len(t))) for c, t in talks.items()}
    rows = [(c, None if c is not None and c % 5 == 0 and i == 0 else numbers[c][i], *turn, "clash")
            for c, talk in talks.items() for i, turn in enumerate(talk)]
    rng.shuffle(rows)
    got = {r.conv_id: r for r in with_digest(repair_conversations(spark.createDataFrame(rows, LAYOUT).repartition(3), piece_turns)).collect()}
    assert got.keys() == talks.keys()
    for c, talk in talks.items():
        faults = plain_faults(talk)
        cost, audit, repaired = min(all_repairs(talk, faults), key=lambda f: f[:2])
        known = [n for i, n in enumerate(numbers[c]) if not (c is not None and c % 5 == 0 and i == 0)]
        gaps = known[-1] - known[0] + 1 - len(known) if known else 0
        starts = [role[:1] for role, _ in talk]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(starts, starts[1:]))
        r = got[c].report
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (
            gaps, faults.count(1), faults.count(2), faults.count(3), illegal, cost, audit), talk
        assert got[c].sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in repaired).encode()).hexdigest()


def test_one_long_conversation_over_many_tasks(spark):
    # An invented conversation with a repeated answer, far from its first one, and copies of one turn.
    talk = [("user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(600)]
    talk[401] = talk[3]
    rows = [(1, i, *turn, "clash") for i, turn in enumerate(talk)] + [(1, 600, "user", "Copy.", "clash")] * 3
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = repair_conversations(spark.createDataFrame(rows, LAYOUT).repartition(3))
        assert found.count() > 1 and found.where("report IS NOT NULL").count() == 1
        report = with_digest(found).collect()[0].report
    finally:
        spark.conf.set(setting, before)
    assert (report.duplicate, report.blank, report.truncated) == (3, 0, 0)
    assert report.cost == table_edits(bytes(
        turn_code(role, 2 if i == 401 else 0) for i, (role, _) in enumerate(talk)) + bytes([1, 9, 9]))[0]


def test_empty_table_and_missing_values(spark):
    assert with_digest(repair_conversations(spark.createDataFrame([], LAYOUT))).collect() == []
    rows = with_digest(repair_conversations(spark.createDataFrame([(7, None, None, None, None)], LAYOUT))).collect()
    assert [(r.conv_id, r.report.blank, r.report.cost, r.report.audit) for r in rows] == [(7, 1, 2, "D")]
    assert rows[0].sha256 == hashlib.sha256(b"").hexdigest()
