"""Judge documents by rules, once, and apply policies to the stored outcome.

The ledger holds each document's measurements and one bit for every rule that
it fails.  A policy is a set of rules: changing it, comparing two, or asking what
a single rule costs reads the bits again, never the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortiekit.llm.columns import UPPER, WHITE_SPACE, let, text_of

SYMBOLS = "#*$%&|<>"

RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "capitals": "100 * n_capitals > 30 * word_chars",
    "long_words": "word_chars > 12 * n_words",
    "short_words": "word_chars < 2 * n_words",
}
"""Each rule and when a document fails it.  The position is the rule's bit: add rules at the end."""

POLICIES = {
    1: ("few_words", "repeated_words"),
    2: ("few_words", "repeated_words", "symbols", "repeated_lines", "capitals", "long_words", "short_words"),
}
"""The rules that each version of the policy applies."""


def mask_of(*rules: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _with_equal_neighbour(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values of a sorted array whose key equals that of the value before or after."""
    same = lambda a, b: F.coalesce(key(a) == key(b), F.lit(False))
    return let(values, lambda own: F.filter(own, lambda v, i: same(v, F.get(own, i - 1)) | same(v, F.get(own, i + 1))))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of three words found more than once in the text.

    Each window becomes a number: the low bits of its hash above, its position
    below.  After sorting, equal windows are neighbours.  In very long texts the bits
    that are left may also be equal by chance, so neighbours are compared again by
    their whole hash.
    """
    def of_windows(words: Column, bits: Column) -> Column:
        whole = lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])
        window = lambda i: F.call_function("shiftleft", whole(i), bits).bitwiseOR(i.cast("long"))
        position = lambda code: code.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1).cast("int")
        codes = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window))
        alike = _with_equal_neighbour(codes, lambda code: F.call_function("shiftright", code, bits))
        hashed = F.sort_array(F.transform(F.transform(alike, position), lambda at: F.struct(whole(at).alias("hash"), at.alias("at"))))
        twice = F.transform(_with_equal_neighbour(hashed, lambda found: found["hash"]), lambda found: found["at"].cast("long"))
        covered = F.aggregate(
            F.sort_array(twice), F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end")),
            lambda sofar, at: F.struct((sofar["words"] + at + 3 - F.greatest(at, sofar["end"])).alias("words"), (at + 3).alias("end")))
        return covered["words"]

    some = lambda w: F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(
        let(F.length(F.bin(F.size(w).cast("long"))), lambda bits: of_windows(w, bits)))
    return let(words, some)


def rule_ledger(docs: DataFrame, text_column: str = "text", ledger: str = "ledger") -> DataFrame:
    """Add the struct column ``ledger``: the measurements and ``failures``, the bits of the failed rules.

    Words lie between ASCII white space.  A null text counts as an empty one: it
    has no words and fails ``few_words``.  All columns of ``docs`` stay; one
    named like the ledger is replaced.
    """
    def measured(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITE_SPACE))) > 0)
        words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda word: word != "")
        counted = lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))
        return F.struct(
            let(words, counted).alias("words"),
            F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
            _count_of(text, SYMBOLS).alias("n_symbols"), _count_of(text, UPPER).alias("n_capitals"),
            let(lines, lambda own: F.struct(F.size(own).cast("long").alias("n_lines"),
                                            (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"))).alias("lines"))

    def judged(m: Column) -> Column:
        values = {"n_words": m["words"]["n_words"], "n_repeat_words": m["words"]["n_repeat_words"],
                  "n_lines": m["lines"]["n_lines"], "n_dup_lines": m["lines"]["n_dup_lines"],
                  **{name: m[name] for name in ("word_chars", "n_symbols", "n_capitals")}}
        return F.struct(*(value.alias(name) for name, value in values.items()))

    rows = docs.select(F.struct("*").alias("row"), let(text_of(text_column), measured).alias("measured"))
    rows = rows.select("row", judged(F.col("measured")).alias("m"))
    bits = [F.when(F.expr(_on_struct(rule)), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    failures = reduce(Column.bitwiseOR, bits).alias("failures")
    kept = [F.col(f"row.`{name}`") for name in docs.columns if name != ledger]
    return rows.select(*kept, F.struct("m.*", failures).alias(ledger))


def _on_struct(rule: str) -> str:
    return " ".join(f"m.{part}" if part[0].isalpha() else part for part in rule.split())


def passes(failures: Column, policy: int) -> Column:
    """Whether a document with these failure bits meets a version of the policy."""
    return failures.bitwiseAND(F.lit(mask_of(*POLICIES[policy]))) == 0


def ablations(ledgers: DataFrame, policy: int, ledger: str = "ledger") -> DataFrame:
    """For each rule of a policy: documents that fail it, and those kept if it alone were left out.

    Counts by distinct bits first, so the texts' number doesn't matter afterwards.
    Returns ``rule``, ``n_failed``, ``n_failed_alone``.
    """
    counts = ledgers.groupBy(F.col(f"{ledger}.failures").bitwiseAND(F.lit(mask_of(*POLICIES[policy]))).alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(mask_of(rule)).alias("bit")) for rule in POLICIES[policy])))
    has = F.col("r.bit").bitwiseAND(F.col("bits")) != 0
    return counts.select("bits", "count", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(has, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"))
