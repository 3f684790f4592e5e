"""Repair of conversations: the cheapest edits against exhaustive search, and what they leave."""

import random
import re
from functools import lru_cache

import pytest

from sortiekit.llm import turn_repair
from sortiekit.llm.turn_repair import cheapest_edits, repair_reports, repaired_turns


def exhaustive(codes):
    wanted, after = (1, 1, 2, 1), (2, 2, 3, 2)  # states: start, after the system turn, a pair open, a pair shut

    @lru_cache(None)
    def best(i, state, inserts):
        found = [(0, "")] if i == len(codes) and state in (0, 3) else []
        steps = [(5, "I", (i, after[state], inserts - 1))] if inserts else []
        if i < len(codes):
            steps.append((2, "D", (i + 1, state, inserts)))
            role, late = codes[i] % 4, 5 * (codes[i] >= 4)
            if codes[i] < 8:
                steps.append((late, "K", (i + 1, after[state], inserts)) if role == wanted[state] else (late + 1, "R", (i + 1, after[state], inserts)))
                if state == role == 0:
                    steps.append((late, "K", (i + 1, 1, inserts)))
        found += [(cost + rest[0], letter + rest[1]) for cost, letter, place in steps if (rest := best(*place))]
        return min(found, default=None)

    return best(0, 0, 4)[1]


@pytest.mark.parametrize("codes", [[0, 1, 1, 2, 2, 3, 5, 6, 8, 4, 7], [1, 2, 1, 2, 0, 8]])
def test_audits_equal_exhaustive_search(codes):
    rng = random.Random(6)
    for _ in range(2_000):
        turns = bytes(rng.choices(codes, k=rng.randrange(12)))
        assert cheapest_edits(turns) == exhaustive(turns)


def test_long_conversations():
    rng = random.Random(7)
    turns = bytes(rng.choice([8, 5, 6, 1]) if rng.random() < 0.1 else i % 2 + 1 for i in range(400) if rng.random() > 0.05)
    assert cheapest_edits(turns) == exhaustive(turns)


def test_repaired_turns_alternate(spark):
    # turns made up for the test; two conversations lack their id
    rows = [("a", 0, "system", "Be kind."), ("a", 1, "user", "Hi!"), ("a", 2, "user", "Are you there?"), ("a", 3, "assistant", "Yes."),
            ("b", 5, "assistant", "So"), ("b", 7, "tool", "ok."), ("b", 7, "tool", "ok."), ("b", None, None, None),
            (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."), ("c", 1, "user", " \n"), ("d", 1, "user", "long " * 300_000 + ".")]
    table = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string").repartition(5)
    found = repaired_turns(table).collect()
    own = lambda key: sorted((r for r in found if r.conv_id == key), key=lambda r: r.step)
    for key in ("a", "b", None, "c", "d"):
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in own(key) if r.edit != "D"))
        assert [r.step for r in own(key)] == list(range(len(own(key))))
    assert [(r.edit, r.turn, r.text) for r in own("a")] == [("K", 0, "Be kind."), ("D", 1, "Hi!"), ("K", 2, "Are you there?"), ("K", 3, "Yes.")]
    assert [r.fault for r in own("b")] == ["blank", "truncated", None, "duplicate"]
    reports = {r.conv_id: tuple(r)[1:-1] for r in repair_reports(table).collect()}
    assert reports["a"] == (0, 0, 0, 0, 1, 2, "KDKK") and reports["b"][:5] == (1, 1, 1, 1, 3) and reports[None] == (0, 0, 0, 0, 0, 0, "KK")
    assert all(reports[key][-1] == "".join(r.edit for r in own(key)) for key in reports)
    assert repaired_turns(table.limit(0)).count() == 0


def test_results_come_in_batches(spark, monkeypatch):
    rows = [(i, t, ("user", "assistant")[t % 2], f"Turn {t}.") for i in range(50) for t in range(10)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    monkeypatch.setattr(turn_repair, "BATCH_ROWS", 7)
    assert repaired_turns(table).where("edit = 'K'").count() == 500
    assert repair_reports(table).where("cost = 0 and audit = 'KKKKKKKKKK'").count() == 50
