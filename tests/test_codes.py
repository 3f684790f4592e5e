"""Weapon combinations and misspelt codes against plain versions over rows that the tests make up."""

import itertools
import math
import random

import pytest
from sortiekit.operators.spelling import probable_codes


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_probable_codes_equal_comparing_all(spark):
    rng = random.Random(8)
    listed = ["GP BOMB 500 (M1)", "GP BOMB 500 (K1)", "FLARE 30", "FLARES 30", "MINE", "A", "", "ROCKET 19 TUBE", "ÉCLAIR 7"]
    unknown = {"gp bomb 500 (m1)", " FLARE 30 ", "FLAR 30", "FLARE 40", "MIEN", "B", "7", "x" * 5000, "GP BOMB 500 (J1)", "ECLAIR 7"}
    for code in listed:  # slips of the keyboard, made up for the test
        for _ in range(12):
            text = list(code)
            for _ in range(rng.randint(1, 3)):
                place = rng.randint(0, len(text))
                text[place:place + rng.randint(0, 1)] = rng.choice(["", "E", "M", " ", "-", "4"])
            unknown.add("".join(text))
    unknown -= set(listed)
    rows = [(code,) for code in sorted(unknown)] * 2 + [(None,), ("MINE",)]
    schema = "code string"
    found = probable_codes(spark.createDataFrame(rows, schema), spark.createDataFrame([(c,) for c in listed + [None, "MINE"]], schema), "code")

    digits = lambda text: [x for x in text if x in "0123456789"]
    expected = {}
    for code in unknown:
        near = [(_distance(code.strip().upper(), other), other) for other in listed
                if digits(code) == digits(other) and len(code) < 100]
        near = [n for n in near if n[0] <= 2]
        fewest = min(near)[0] if near else None
        nearest = [other for edits, other in near if edits == fewest]
        expected[code] = (2, nearest[0] if len(nearest) == 1 else None, fewest, len(nearest))
    assert {r.code: tuple(r)[1:] for r in found.collect()} == expected
    assert expected["MIEN"] == (2, "MINE", 2, 1) and expected["FLARE 40"][1] is None


def test_empty_lists_of_codes(spark):
    none, one = spark.createDataFrame([], "code string"), spark.createDataFrame([("A",)], "code string")
    assert probable_codes(none, one, "code").count() == 0
    assert [tuple(r) for r in probable_codes(one, none, "code").collect()] == [("A", 1, None, None, 0)]
