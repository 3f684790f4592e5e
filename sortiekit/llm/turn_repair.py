"""Repair conversations whose turns don't alternate, at the least cost.

A sound conversation is empty, or has an optional system turn and then pairs of a
user's and an assistant's turn.  For every feasible length such a conversation's
roles are a fixed string, and the turns are aligned to it with Wagner and Fischer's
edit distance.  Two such strings end alike, so one table, filled from the end, holds
the alignments to all lengths.  The cheapest alignment found so far bounds how far
the others can stray (Ukkonen's band); of equally cheap ones, the alphabetically
first audit is kept.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sortiekit.llm.columns import WHITE_SPACE, text_of

DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
"""Cost of each edit, and of a cut-off turn that stays."""

INITIALS = "sua"
FAULTS = (None, "truncated", "blank", "duplicate")
BATCH_ROWS = 2_000

_OTHER = len(INITIALS)
_MUST_GO = 8
_FAR = np.int64(1 << 40)
_FOR_ALIGNMENT = bytes(min(code, _MUST_GO) for code in range(256))


class _Table:
    """Costs of aligning the turns from each place on with the last r roles, within a band.

    ``plain`` rows lack the leading system turn or have it behind them; in ``led``
    ones it is still to come.
    """

    def __init__(self, codes: bytes, spare: int):
        self.codes = np.frombuffer(codes, np.uint8)
        able, sound = self.codes < _MUST_GO, self.codes < 4
        after = lambda flags: np.append(np.cumsum(flags[::-1])[::-1], 0)
        self._low = np.maximum(after(sound) - 1 - spare // 2, 0)
        self._high = after(able) + spare // INSERT
        lengths = np.arange(self._high[0] + 1)
        self.role = np.where(lengths % 2, 2, 1)
        self._inserts = INSERT * lengths
        last = np.full(len(lengths), _FAR), np.full(len(lengths), _FAR)
        last[0][: self._high[-1] + 1] = self._inserts[: self._high[-1] + 1]
        self._step = isqrt(len(codes)) + 1
        self._saved = {len(codes): last}
        for place in range(len(codes) - 1, -1, -1):
            last = self._before(place, *last)
            if place % self._step == 0:
                self._saved[place] = last
        self.first = last

    def turn(self, place: int) -> tuple[int, int]:
        """Role and added cost of a turn that stays."""
        code = int(self.codes[place])
        return code % 4, CUT_OFF * (code >= 4)

    def _before(self, place: int, plain: np.ndarray, led: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, high = self._low[place], self._high[place] + 1
        costs, led_costs = plain[low:high] + DELETE, led[low:high] + DELETE
        if self.codes[place] < _MUST_GO:
            role, added = self.turn(place)
            one = max(low, 1)
            stays = plain[one - 1 : high - 1] + added + REROLE * (self.role[one:high] != role)
            costs[one - low :] = np.minimum(costs[one - low :], stays)
            if role == 0:
                led_costs = np.minimum(led_costs, plain[low:high] + added)
        inserts = self._inserts[low:high]
        found = np.full(len(plain), _FAR), np.full(len(plain), _FAR)
        found[0][low:high] = np.minimum.accumulate(costs - inserts) + inserts
        found[1][low:high] = led_costs
        return found

    def rows(self) -> Iterator[tuple[int, tuple, tuple]]:
        """Each place with its row and the next one; rows are computed again from one in every few that was saved."""
        for start in range(0, len(self.codes), self._step):
            end = min(start + self._step, len(self.codes))
            rows = [self._saved[end]]
            for place in range(end - 1, start - 1, -1):
                rows.append(self._before(place, *rows[-1]))
            for place in range(start, end):
                yield place, rows[end - place], rows[end - place - 1]


@functools.lru_cache(maxsize=50_000)
def cheapest_edits(codes: bytes) -> str:
    """The audit of the cheapest repair: K(eep), R(erole), D(elete) and I(nsert) in order.

    A turn's code is the place of its role in ``INITIALS`` (3 for other roles), plus
    4 if it is cut off, or 8 if it must go.
    """
    kinds = np.frombuffer(codes, np.uint8)
    least = DELETE * int((kinds >= 4).sum())
    spare = 8
    while True:
        table = _Table(codes, spare)
        plain, led = (row[::2] for row in table.first)
        total = int(min(plain.min(), led[1:].min(initial=_FAR)))
        if total - least <= spare:
            break
        spare = min(total - least, 4 * spare)
    return _first_audit(table, total, 2 * np.flatnonzero(plain == total), 2 * np.flatnonzero(led[1:] == total) + 2)


def _first_audit(table: _Table, left: int, open_: np.ndarray, led: np.ndarray) -> str:
    """Follow all cheapest alignments at once and keep those with the first letter; ``left`` is their cost to come."""
    audit = []
    for place, (plain, _), (next_plain, next_led) in table.rows():
        role, added = table.turn(place)
        while True:
            gone = open_[next_plain[open_] + DELETE == left], led[next_led[led] + DELETE == left]
            if len(gone[0]) or len(gone[1]):
                audit.append("D")
                (open_, led), left = gone, left - DELETE
                break
            some = open_[open_ > 0]
            more = some[plain[some - 1] + INSERT == left]
            if len(more):
                audit.append("I")
                open_, led, left = more - 1, led[:0], left - INSERT
                continue
            fits = table.role[some] == role
            kept = some[fits & (next_plain[some - 1] + added == left)] - 1
            if role == 0:
                kept = np.union1d(kept, led[next_plain[led] + added == left])
            if len(kept):
                audit.append("K")
                open_, left = kept, left - added
            else:
                audit.append("R")
                open_, left = some[~fits & (next_plain[some - 1] + added + REROLE == left)] - 1, left - added - REROLE
            led = led[:0]
            break
    return "".join(audit) + "I" * (left // INSERT)


def _in_order(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns conversation by conversation: first only their codes, then whole.

    So a task knows a conversation's repair before it meets the first text, and
    never holds more than one text and a byte for each turn.
    """
    own = turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
                       text_of(role).alias("role"), text_of(text).alias("text")).repartition("conversation")
    seen = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("turn")) > 1
    place = F.row_number().over(Window.partitionBy("conversation").orderBy("turn", "role", "text", "seen"))
    words = F.btrim("text", F.lit(WHITE_SPACE))
    fault = F.when(words == "", 2).when(F.col("seen"), 3).when(~F.right(words, F.lit(1)).isin(".", "!", "?"), 1).otherwise(0)
    first = F.substring("role", 1, 1)
    known = F.when(first == INITIALS[0], 0).when(first == INITIALS[1], 1).when(first == INITIALS[2], 2).otherwise(_OTHER)
    coded = own.withColumn("seen", seen).select("conversation", "turn", "role", "text", place.alias("place"), (4 * fault + known).alias("code"))
    nothing = F.lit(None).cast("string")
    twice = F.array(F.struct(F.lit(False).alias("whole"), nothing.alias("role"), nothing.alias("text")), F.struct(F.lit(True).alias("whole"), "role", "text"))
    return coded.select("conversation", "turn", "place", "code", F.inline(twice)).sortWithinPartitions("conversation", "whole", "place")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, turn, role before, role, text, fault, edit) in order; None after each conversation."""
    codes, edits, pairs, conversation = bytearray(), None, 0, None

    def inserted():
        nonlocal edits, pairs
        while edits and edits[-1] == "I":
            edits.pop()
            pairs += 1
            yield conversation, None, None, ("assistant", "user")[pairs % 2], "", None, "I"

    for batch in batches:
        columns = (batch.column(name).to_pylist() for name in ("conversation", "turn", "code", "whole", "role", "text"))
        for key, turn, code, whole, role, text in zip(*columns):
            if not whole:
                if edits is not None:
                    yield from inserted()
                    yield None
                    codes, edits, pairs = bytearray(), None, 0
                codes.append(code)
                continue
            if edits is None:
                conversation, edits = key, list(reversed(cheapest_edits(bytes(codes).translate(_FOR_ALIGNMENT))))
            yield from inserted()
            edit = edits.pop()
            new_role = role
            if edit != "D" and not (edit == "K" and code % 4 == 0):
                pairs += 1
                new_role = role if edit == "K" else ("assistant", "user")[pairs % 2]
            yield conversation, turn, role, new_role, text, FAULTS[code // 4], edit
    if edits is not None:
        yield from inserted()
        yield None


def _through(turns: DataFrame, use: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str, names: tuple[str, str, str, str]) -> DataFrame:
    ordered = _in_order(turns, *names)
    key = StructField(names[0], ordered.schema["conversation"].dataType)
    schema = StructType([key, *StructType.fromDDL(columns).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        rows, arrow = [], to_arrow_schema(schema)
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)
        for row in use(_edited(batches)):
            rows.append(row)
            if len(rows) == BATCH_ROWS:
                yield pack()
                rows.clear()
        if rows:
            yield pack()

    return ordered.mapInArrow(run, schema)


def repaired_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every turn with its fault and what the cheapest repair does to it; added turns too.

    Returns the conversation's id and ``step`` (from 0), ``turn``, ``role`` (the new
    one), ``text``, ``fault`` (null, ``truncated``, ``blank`` or ``duplicate``) and
    ``edit`` (K, R, D or I).  Turns go in the order of their number, nulls first, then of
    role and text.  A blank turn, or one whose role and text came before, must go.
    Null ids form one conversation; null roles and texts count as empty.
    """
    def numbered(edited: Iterator[tuple]) -> Iterator[tuple]:
        step = 0
        for row in edited:
            if row is None:
                step = 0
                continue
            key, number, _, new_role, own, fault, edit = row
            yield key, step, number, new_role, own, fault, edit
            step += 1

    return _through(turns, numbered, "step long, turn long, role string, text string, fault string, edit string", (conversation, turn, role, text))


def repair_reports(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, and the audit, cost and checksum of the repair of ``repaired_turns``.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``illegal`` the neighbours whose roles can't follow one another.
    """
    price = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}

    def summed(edited: Iterator[tuple]) -> Iterator[tuple]:
        fresh = lambda: ({None: 0, "truncated": 0, "blank": 0, "duplicate": 0}, [], hashlib.sha256(), [])
        faults, audit, digest, numbers = fresh()
        key, cost, illegal, different, before, lines = None, 0, 0, 0, None, 0
        for row in edited:
            if row is None:
                gaps = numbers[1] - numbers[0] + 1 - different if numbers else 0
                yield key, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(audit), digest.hexdigest()
                faults, audit, digest, numbers = fresh()
                cost, illegal, different, before, lines = 0, 0, 0, None, 0
                continue
            key, number, old_role, new_role, own, fault, edit = row
            audit.append(edit)
            cost += price[edit] + CUT_OFF * (fault == "truncated" and edit != "D")
            if edit != "I":
                faults[fault] += 1
                illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
                if number is not None and (not numbers or numbers[1] != number):
                    different += 1
                    numbers = [numbers[0] if numbers else number, number]
            if edit != "D":
                digest.update(f"{chr(10) if lines else ''}{new_role}:{own}".encode())
                lines += 1

    return _through(turns, summed, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string",
                    (conversation, turn, role, text))
