"""Personal data in texts: plain patterns, and spans that a semi-Markov field adds.

The patterns find the well-formed cases.  A semi-Markov conditional random field,
fitted on what they find, looks at whole candidate spans (their shape, digits and
checksum) and chooses boundaries and kinds together by dynamic programming over
spans of a few words.  It reads only runs of words with a digit or an ``@``: all
other words can't be part of a span.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortiekit.llm.columns import bounded_sample

KINDS = ("email", "ip", "card", "phone")
SPAN_WORDS = 5
TRAINING_DOCUMENTS = 3_000
"""Documents with a digit or an ``@`` that the field is fitted on, at most; taken in the order of a hash."""

TRAINING_RUN_WORDS = 50
"""Longer runs of words with digits are not learned from: they are tables of numbers and would outweigh all else."""

STEPS = 60
TRAILING = ".,;:!?)'\""

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_SPECIAL = re.compile(r"[0-9@]")
_SPECIAL_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_SHAPES = ((re.compile(r"[^\W\d_]+"), "a"), (re.compile(r"\d+"), "9"))

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, by kind and then by place."""
    if not _SPECIAL.search(text):
        return []
    digits = lambda found: "".join(_DIGITS.findall(found[0]))
    byte = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
    return [
        *(("email", *span) for span in _emails(text)),
        *(("ip", *m.span()) for m in _IP.finditer(text) if all(map(byte, m[0].split(".")))),
        *(("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        *(("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15),
    ]


def _runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words with a digit or an ``@``, as offsets without trailing punctuation."""
    runs: list[list[tuple[int, int]]] = []
    before = None
    for word in _SPECIAL_WORD.finditer(text):
        if before is None or text[before : word.start()] != " ":
            runs.append([])
        runs[-1].append((word.start(), word.start() + len(word[0].rstrip(TRAILING))))
        before = word.end()
    return runs


def _features(span: str, words: int) -> tuple[str, ...]:
    """What the field sees of a whole candidate span."""
    shape = span
    for pattern, short in _SHAPES:
        shape = pattern.sub(short, shape)
    digits = "".join(_DIGITS.findall(span))
    luhn = 13 <= len(digits) <= 19 and passes_luhn(digits)
    parts = span.split(".")
    ip = len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts)
    return (f"shape {shape}", f"digits {min(len(digits), 20)}", f"words {words}", f"luhn {luhn}", f"ip {ip}",
            f"first {shape[:1]}", f"at {span.count('@')}", "any")


def _candidates(text: str, run: list[tuple[int, int]]) -> list[tuple[int, int, tuple[str, ...]]]:
    return [(i, j, _features(text[run[i][0] : run[j - 1][1]], j - i))
            for j in range(1, len(run) + 1) for i in range(max(0, j - SPAN_WORDS), j)]


@dataclass
class SpanModel:
    """Weights of span features for each kind; a word outside all spans weighs nothing."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def decode(self, text: str) -> list[Span]:
        """The most likely spans of a text."""
        found: list[Span] = []
        for run in _runs(text) if self.weights else []:
            best, choice = [0.0] + [-np.inf] * len(run), [(0, -1)] * (len(run) + 1)
            for i, j, features in _candidates(text, run):
                scores = sum(self.weights.get(f, 0.0) for f in features) + np.zeros(len(KINDS))
                kind = int(scores.argmax())
                outside = best[i] if j == i + 1 else -np.inf
                if (value := max(outside, best[i] + scores[kind])) > best[j]:
                    best[j], choice[j] = value, (i, -1 if value == outside else kind)
            j = len(run)
            while j:
                i, kind = choice[j]
                if kind >= 0:
                    found.append((KINDS[kind], run[i][0], run[j - 1][1]))
                j = i
        return found

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """Spans of the patterns, and these with what the field adds beside them."""
        base = pattern_spans(text)
        added = [s for s in (self.decode(text) if _SPECIAL.search(text) else [])
                 if s[2] > s[1] and all(s[2] <= b[1] or s[1] >= b[2] for b in base)]
        return base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))


def fit(texts: list[str]) -> SpanModel:
    """Fit a field to what the patterns find in these texts; without a find it adds nothing."""
    seen: Counter = Counter()
    for text in texts:
        base = {(start, end): KINDS.index(kind) for kind, start, end in pattern_spans(text)}
        for run in _runs(text):
            if len(run) > TRAINING_RUN_WORDS:
                continue
            candidates = _candidates(text, run)
            gold = tuple((i, j, kind) for i, j, _ in candidates if (kind := base.get((run[i][0], run[j - 1][1]), -1)) >= 0)
            seen[len(run), tuple(candidates), gold] += 1
    if not any(gold for _, _, gold in seen):
        return SpanModel()
    names = {f: n for n, f in enumerate(dict.fromkeys(f for _, cs, _ in seen for *_, fs in cs for f in fs))}
    runs = [(size, [(i, j, [names[f] for f in fs]) for i, j, fs in cs], gold, count) for (size, cs, gold), count in seen.items()]
    weights = np.zeros((len(names), len(KINDS)))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        gradient = -0.02 * weights
        for size, candidates, gold, count in runs:
            scores = [weights[fs].sum(axis=0) for _, _, fs in candidates]
            ahead, back = np.full(size + 1, -np.inf), np.full(size + 1, -np.inf)
            ahead[0] = back[size] = 0
            totals = [np.logaddexp.reduce(np.append(s, 0.0) if j == i + 1 else s) for (i, j, _), s in zip(candidates, scores)]
            for (i, j, _), total in zip(candidates, totals):
                ahead[j] = np.logaddexp(ahead[j], ahead[i] + total)
            for (i, j, _), total in sorted(zip(candidates, totals), key=lambda c: -c[0][0]):
                back[i] = np.logaddexp(back[i], total + back[j])
            for (i, j, fs), score in zip(candidates, scores):
                missed = -np.exp(ahead[i] + score + back[j] - ahead[size])
                for kind in (k for a, b, k in gold if (a, b) == (i, j)):
                    missed[kind] += 1
                gradient[fs] += count * missed
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        weights += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return SpanModel({name: weights[n] for name, n in names.items()})


def fit_on(docs: DataFrame, text_column: str = "text", max_documents: int = TRAINING_DOCUMENTS) -> SpanModel:
    """Fit a field to at most ``max_documents`` rows whose text has a digit or an ``@``."""
    rows = docs.select(F.col(text_column).cast("string").alias("text")).where("text rlike '[0-9@]'")
    return fit([row["text"] for row in bounded_sample(rows, "text", max_documents)])


def personal_data(text: Column, model: SpanModel) -> Column:
    """Arrays ``base`` (by the patterns) and ``spans`` (all) of ``kind``, ``start``, ``end``.

    Offsets are code points, the end exclusive.  A null text has no spans.
    """
    span = "array<struct<kind:string,start:int,end:int>>"

    @F.pandas_udf(f"base {span}, spans {span}")
    def found(texts: pd.Series) -> pd.DataFrame:
        as_rows = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]
        return pd.DataFrame([tuple(map(as_rows, model.spans(text))) for text in texts], columns=["base", "spans"])

    return found(F.coalesce(text.cast("string"), F.lit("")))
