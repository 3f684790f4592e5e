"""Benchmark items that documents contain, with a few words changed.

If a text contains an item with at most k words changed, added or missing, and the
item is cut into k + 1 pieces, one piece at least is there unchanged.  So exact
hits of pieces find every candidate, and Myers' bit-parallel edit distance decides.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortiekit.llm.words import WordCodes, shingle_codes, split_words
from sortiekit.workspace import Workspace

ERRORS_PER_WORD = 0.2
ITEMS_PER_BLOCK = 20_000
"""Items that one pass over the texts holds in memory."""

SHORT_ITEM_WORDS = 5
"""An item with fewer words, such as a one-word answer, counts only where it is a whole line."""

SLICE_WORDS = 300_000
_FILTER_BITS = np.uint64((1 << 20) - 1)
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def closest(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Least number of edits between the pattern and any stretch of the text, and where that first ends."""
    masks: dict[int, int] = defaultdict(int)
    for i, word in enumerate(pattern):
        masks[word] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, edits = full, 0, len(pattern)
    best = (edits, 0)
    for end, word in enumerate(text, 1):
        equal = masks.get(word, 0)
        across = (((equal & up) + up) ^ up) | equal
        rise, fall = down | ~(across | up) & full, up & across
        edits += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        equal |= down
        up, down = fall | ~(equal | rise) & full, rise & equal
        if edits < best[0]:
            best = (edits, end)
    return best


def _is_line(text: str, start: int, end: int) -> bool:
    """Whether nothing else stands on the lines of this part of a text."""
    before, after = text[text.rfind("\n", 0, start) + 1 : start], text[end:].split("\n", 1)[0]
    return not before.strip() and not after.strip()


class ItemIndex:
    """The pieces of benchmark items by their number of words."""

    def __init__(self, items: list[tuple[int, str]], errors_per_word: float):
        self._codes = WordCodes(bare=True)
        self.items = []
        self._pieces: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            words = self._codes.of(split_words(text))
            if not len(words):
                continue
            budget = int(len(words) * errors_per_word)
            cuts = [len(words) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                self._pieces[end - start][int(shingle_codes(words[start:end], end - start)[0])].append((len(self.items), start))
            self.items.append((item_id, words.tolist(), budget))
        self._filters = {}
        for length, pieces in self._pieces.items():
            self._filters[length] = np.zeros(int(_FILTER_BITS) + 1, bool)
            self._filters[length][np.array(list(pieces), np.uint64) & _FILTER_BITS] = True

    def find(self, texts: list[str]) -> list[list[dict]]:
        """For each text, its items with edits and code point offsets."""
        words = [split_words(text) for text in texts]
        ends = np.cumsum([len(w) for w in words])
        codes = self._codes.of([word for own in words for word in own])
        self._codes.trim()
        candidates: dict[tuple[int, int], set[int]] = defaultdict(set)
        for length, pieces in self._pieces.items():
            runs = shingle_codes(codes, length)
            hits = np.flatnonzero(self._filters[length][runs & _FILTER_BITS])
            for at, code in zip(hits.tolist(), runs[hits].tolist()):
                for item, offset in pieces.get(code, ()):
                    text = int(np.searchsorted(ends, at, "right"))
                    if at + length <= ends[text]:
                        candidates[text, item].add(at - offset)
        found: list[list[dict]] = [[] for _ in texts]
        for (text, item), starts in sorted(candidates.items()):
            begin, end = int(ends[text]) - len(words[text]), int(ends[text])
            found[text] += self._verified(texts[text], codes, begin, end, item, sorted(starts))
        return found

    def _verified(self, text: str, codes: np.ndarray, begin: int, end: int, item: int, starts: list[int]) -> list[dict]:
        item_id, pattern, budget = self.items[item]
        found, done = [], begin
        for start in starts:
            low, high = max(done, start - budget), min(end, start + len(pattern) + budget)
            window = codes[low:high].tolist()
            edits, stop = closest(pattern, window)
            if edits > budget:
                continue
            _, length = closest(pattern[::-1], window[:stop][::-1])
            done = low + stop
            found.append((edits, done - length - begin, done - begin))
        if not found:
            return []
        offsets = [word.span() for word in _WORD.finditer(text)]
        places = [(edits, offsets[a][0], offsets[b - 1][1]) for edits, a, b in found]
        if len(pattern) < SHORT_ITEM_WORDS:
            places = [(edits, start, end) for edits, start, end in places if _is_line(text, start, end)]
        return [{"item_id": item_id, "edits": edits, "start": start, "end": end} for edits, start, end in places]


def _search(items: list[tuple[int, str]], errors_per_word: float):
    index: list[ItemIndex] = []

    @F.pandas_udf("array<struct<item_id:bigint,edits:int,start:int,end:int>>")
    def search(texts: pd.Series) -> pd.Series:
        if not index:
            index.append(ItemIndex(items, errors_per_word))
        found, part, size = [], [], 0
        for text in texts:
            part.append(text)
            size += len(text) // 5
            if size > SLICE_WORDS:
                found += index[0].find(part)
                part, size = [], 0
        return pd.Series(found + index[0].find(part))

    return search


def item_blocks(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, one at least; write what one block gives before taking the next."""
    items = items.select(F.col(id_column).cast("long").alias("item_id"), F.col(text_column).cast("string").alias("text")).dropna()
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct()
        yield [tuple(row) for row in own.collect()]


def benchmark_passages(text: Column, items: list[tuple[int, str]], errors_per_word: float = ERRORS_PER_WORD) -> Column:
    """The benchmark items of one block in a text: array of ``item_id``, ``edits``, ``start``, ``end``.

    An item counts if at most one word in five (``errors_per_word``) is changed,
    added or missing.  Case and punctuation around words don't matter.  An item of
    fewer than five words counts only where it is a whole line.  Items without words
    match nothing; a null or empty text has no items.  Offsets are code points, the
    end exclusive.
    """
    return _search(items, errors_per_word)(F.coalesce(text.cast("string"), F.lit("")))


def passages_in(docs: DataFrame, items: DataFrame, text_column: str = "text") -> DataFrame:
    """One row for each item in each text: the other columns of ``docs`` and those of ``benchmark_passages``."""
    work, found = Workspace(docs.sparkSession, "benchmark-passages"), []
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    for block in item_blocks(items):
        found.append(work.save(docs.select(*others, F.inline(benchmark_passages(F.col(text_column), block)))))
    return reduce(DataFrame.union, found)


def without_passages(docs: DataFrame, items: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has none of the items."""
    work, kept = Workspace(docs.sparkSession, "clean-documents"), docs
    for number, block in enumerate(item_blocks(items)):
        clean = F.size(benchmark_passages(F.col(text_column), block)) == 0
        kept = (work.save(kept) if number else kept).where(clean)
    return kept
