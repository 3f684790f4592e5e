"""Encode and decode texts with a SentencePiece vocabulary that merges pairs.

Merging ends in the only sequence of pieces in which each neighbouring pair, merged
on its own, stays as it is.  So every prefix of a text has one last piece: the
piece that ends there and is compatible with the last piece of the prefix before
it.  One pass of an automaton, which finds all pieces that end at a place, fills a
table of these last pieces; read backwards from the end, the table gives the ids.
The time grows with the text's length alone, whatever the text.
"""

from __future__ import annotations

import array
import functools
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
"""What vocabularies have in place of a space."""

CACHED_WORDS = 700_000
CACHED_PAIRS = 1_000_000

LETTERS, MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", ".,;:!?"
"""Characters between which a word is cut if no piece joins them; that only saves time."""

_NONE, _UNLISTED = -1, -2
_LONE_BYTES = re.compile("[\udc80-\udcff]")


class PieceTokenizer:
    """Ids of texts by the merging rules of a vocabulary file, and texts of ids."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self._pieces = {i: model.id_to_piece(i) for i in normal}
        self._ids = {piece: i for i, piece in self._pieces.items()}
        self._scores = {piece: model.get_score(i) for piece, i in self._ids.items()}
        self._bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self._unknown = model.unk_id()
        self._surfaces = {i: piece.replace(SPACE, " ").encode() for i, piece in self._pieces.items()}
        self._surfaces |= {i: bytes([value]) for value, i in self._bytes.items()} | {self._unknown: " ⁇ ".encode()}
        if missing := set("".join(self._ids)).difference(self._ids):
            raise ValueError(f"characters of pieces that aren't pieces themselves: {sorted(missing)[:5]}")
        self._automaton = ahocorasick.Automaton()
        for piece, i in self._ids.items():
            self._automaton.add_word(piece, (i, len(piece)))
        self._automaton.make_automaton()
        self._pairs: dict[tuple[int, int], bool] = {}
        # no piece goes on with a space after another character, or contains a character that isn't a piece: cut there
        apart = "".join(c for c in "\n\t\r" if c not in self._ids)
        joined = any(SPACE in piece.lstrip(SPACE) for piece in self._ids)
        self._words = re.compile("(?s:.+)" if joined else f"{SPACE}+[^{SPACE}{apart}]*|[^{SPACE}{apart}]+" + (f"|[{apart}]" if apart else ""))
        cuts = f"(?<=[{LETTERS}])(?=[{MARKS}])|(?<=[{MARKS}])(?=[{LETTERS}])"
        self._cuts = re.compile(cuts if not any(re.search(cuts, piece) for piece in self._ids) else "(?!)")
        self._known: dict[str, bytes] = {}
        self._controls = {i for i in ids if model.is_control(i)}

    def _merged(self, text: str) -> list[str]:
        """The pieces that merging leaves of a short text: best score first, then the leftmost pair."""
        parts = list(text)
        while True:
            pairs = [(-self._scores[pair], i) for i in range(len(parts) - 1) if (pair := parts[i] + parts[i + 1]) in self._scores]
            if not pairs:
                return parts
            _, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _stays_apart(self, before: int, piece: int) -> bool:
        own = self._pieces[piece]
        return self._merged(self._pieces[before] + own) == [self._pieces[before], own] if before >= 0 else self._merged(own) == [own]

    def _last_pieces(self, word: str) -> list[int]:
        """The last piece of each prefix of a part of a text that no piece crosses."""
        last = [_NONE if c in self._ids else _UNLISTED for c in word]
        last.append(_NONE)  # of the empty prefix, at index -1
        pairs = self._pairs
        for end, (piece, length) in self._automaton.iter(word):
            if last[end] == _NONE:
                before = last[end - length]
                if before != _NONE or end + 1 == length:
                    pair = before, piece
                    apart = pairs.get(pair)
                    if apart is None:
                        apart = pairs[pair] = self._stays_apart(before, piece)
                    if apart:
                        last[end] = piece
        return last

    def _word(self, word: str) -> bytes:
        last = self._last_pieces(word)
        found, end = array.array("i"), len(word) - 1
        while end >= 0:
            piece = last[end]
            if piece == _UNLISTED:
                found.extend([self._bytes[value] for value in reversed(word[end].encode())] if self._bytes else [self._unknown])
                end -= 1
            else:
                found.append(piece)
                end -= len(self._pieces[piece])
        found.reverse()
        return found.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as 32-bit numbers, one after another; an empty text has none."""
        if not text:
            return b""
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        if len(self._pairs) > CACHED_PAIRS:
            self._pairs.clear()
        known = self._known
        words = self._words.findall(SPACE + text.replace(" ", SPACE))
        for word in set(words).difference(known):
            parts = self._cuts.split(word)
            for part in parts:
                if part not in known:
                    known[part] = self._word(part)
            known[word] = b"".join([known[part] for part in parts])
        return b"".join(map(known.__getitem__, words))

    def decode(self, ids: list[int]) -> str:
        """The text of ids; control pieces have none, and each byte that belongs to no character becomes U+FFFD."""
        if not self._controls.isdisjoint(ids):
            runs: list[list[int]] = [[]]
            for i in ids:
                runs[-1].append(i) if i not in self._controls else runs.append([])
            first, *rest = [run for run in runs if run] or [[]]
            return self.decode(first) + "".join(map(self._plain, rest))
        text = self._plain(ids)
        return text[1:] if ids and self._pieces.get(ids[0], "").startswith(SPACE) else text

    def _plain(self, ids: list[int]) -> str:
        text = b"".join(map(self._surfaces.__getitem__, ids)).decode("utf-8", "surrogateescape")
        return text if text.isascii() else _LONE_BYTES.sub("\ufffd", text)


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str) -> PieceTokenizer:
    return PieceTokenizer(path)


def _lists(own: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(ids) // 4 for ids in own)], dtype=np.int64).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(own), "<i4"))


def piece_ids(text: Column, path: str) -> Column:
    """The ids of a text by the vocabulary file at ``path``; a null or empty text has none.

    Every executor reads the file at the same path.  There is no begin or end id.
    """
    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return _lists([_tokenizer(path).encode(text.as_py()) for text in texts])

    return encoded(F.coalesce(text.cast("string"), F.lit("")))


def piece_text(ids: Column, path: str) -> Column:
    """The text of an array of ids; null for a null array."""
    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return pa.array([_tokenizer(path).decode(own.values.to_numpy().tolist()) if own.is_valid else None for own in lists], pa.string())

    return decoded(ids)


def piece_round_trip(text: Column, path: str) -> Column:
    """``ids`` of a text as by ``piece_ids`` and the ``text`` that these give back, to see what a vocabulary loses."""
    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def both(texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(path)
        own = [tokenizer.encode(text.as_py()) for text in texts]
        back = [tokenizer.decode(np.frombuffer(ids, "<i4").tolist()) for ids in own]
        return pa.StructArray.from_arrays([_lists(own), pa.array(back, pa.string())], ["ids", "text"])

    return both(F.coalesce(text.cast("string"), F.lit("")))
