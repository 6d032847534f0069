"""Conversation repair against a plain search over all edits; all conversations here are made up."""

import hashlib
import random

import pytest

from simtide.llm import turn_repair as T


def plain_report(turns):
    """The report of one conversation, by trying all edits turn by turn."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    seen, faults, rows = set(), [], []
    for _, role, text in turns:
        role, text = role or "", text or ""
        visible = text.strip(" \t\n\v\f\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
        rows.append((role, text))
    # The best (cost, initials, lines) per role initial of the last turn; "" is an empty conversation.
    after = {"": "su", "s": "u", "u": "a", "a": "u"}

    def inserted(ways):
        for _ in range(3):
            for last, (cost, edits, lines) in list(ways.items()):
                for role in ("user", "assistant"):
                    if role[0] in after[last]:
                        way = (cost + 3, edits + "I", [*lines, f"{role}:"])
                        ways[role[0]] = min(ways.get(role[0], way), way)
        return ways

    ways = {"": (0, "", [])}
    for (role, text), fault in zip(rows, faults):
        found = {}

        def add(last, way):
            found[last] = min(found.get(last, way), way)

        every = [(last, way) for last, way in ways.items()]
        for last, (cost, edits, lines) in every:
            starts = [(last, cost, edits, lines)]
            for _ in range(2):
                was, c, e, l = starts[-1]
                role_in = "assistant" if "a" in after[was] else "user"
                starts.append((role_in[0], c + 3, e + "I", [*l, f"{role_in}:"]))
            for was, c, e, l in starts:
                add(was, (c + 4, e + "D", l))
                if fault in ("blank", "duplicate"):
                    continue
                c += 3 if fault else 0
                if role[:1] and role[0] in after[was]:
                    add(role[0], (c, e + "K", [*l, f"{role}:{text}"]))
                for new in ("user", "assistant"):
                    if new[0] in after[was]:
                        add(new[0], (c + 3, e + "R", [*l, f"{new}:{text}"]))
        ways = found
    cost, audit, lines = min(way for last, way in inserted(ways).items() if last in ("", "a"))
    numbers = {t[0] for t in turns} - {None}
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def made_up(rng, n):
    texts = ["yes.", "no!", "why?", "cut", " \t", "", None, "so.\n", "é…", "a. b"]
    return [(rng.choice([None, *range(n)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]), rng.choice([*texts, f"t{i}."])) for i in range(n)]


@pytest.mark.parametrize("bits", [16, 1])
def test_report_equals_a_plain_search(spark, monkeypatch, bits):
    # With pieces of two turns, nearly every conversation is cut.
    monkeypatch.setattr(T, "PIECE_BITS", bits)
    rng = random.Random(bits)
    wanted = {conv_id: made_up(rng, rng.randint(1, 14)) for conv_id in [None, -5, 1 << 60, *range(120)]}
    wanted[500] = [(i, "user" if i % 2 == 0 else "assistant", f"turn {i}.") for i in range(400)] + [(None, "user", "turn 3.")] * 3
    rows = [(conv_id, *turn, "x") for conv_id, turns in wanted.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(5)
    named = spark.createDataFrame([(i,) for i in [*wanted, 999]], "conv_id long")
    found = {r["conv_id"]: r.asDict() for r in T.repair_report(turns, named).collect()}
    assert found.keys() == {*wanted, 999}
    for conv_id, turns in wanted.items():
        assert {k: v for k, v in found[conv_id].items() if k != "conv_id"} == plain_report(turns), (conv_id, turns)
    assert found[999] == {"conv_id": 999, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}


def test_no_turns_give_no_report(spark):
    assert T.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_long_conversations_are_solved_in_little_memory():
    # 60,000 turns with the odd one missing: every gap costs one edit.
    letters = ("EI" * 50 + "I") * 600
    total, ends = T.reach(letters, T.from_state(T.START))
    edits = [e for e, _ in T.cheapest_edits(letters, T.START, T.ASSISTANT)]
    assert len(edits) == len(letters) and total + ends[T.ASSISTANT][0] == 3 * 600
