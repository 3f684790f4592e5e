"""Pack tokenised documents into training sequences with hardly any room left.

Sum-of-squares packing: each piece goes where the sum of the squared numbers of
open sequences with equal gaps becomes smallest.  That keeps gaps of every size
on offer, so later pieces find one that fits.  Long pieces go first.
"""

from __future__ import annotations

import base64
import functools
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortiekit.llm.columns import text_of
from sortiekit.workspace import Workspace

PIECES_PER_GROUP = 20_000
"""Pieces that are packed together; a group leaves a few sequences with room."""

CACHED_WORDS = 200_000

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the vocabulary's tokenizer splits a text before it merges bytes."""

ADDED_TOKENS = {"<|endoftext|>": 50256}
"""Texts that the vocabulary's tokenizer takes for one token each; the rank file lacks them."""


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers, encoding a word seen again only once.

    A byte-level tokenizer never joins text across a single space between two
    words, and the space goes to the token that follows.  So new words can be
    encoded in one go and told apart by the tokens that begin with a space.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS)
        self._opens = np.zeros(self._encoding.max_token_value + 1, bool)
        self._opens[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True
        self._words: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode(text, allowed_special="all"), "<u4")

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if first != first.rstrip():
            return self._encode(text).tobytes()
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
        if new := list(set(words).difference(self._words)):
            if any(not word or word != word.strip() for word in new):  # more white space may join the space
                return self._encode(text).tobytes()
            ids = self._encode(" " + " ".join(new))
            starts = 4 * np.flatnonzero(self._opens[ids])
            ids, ends = ids.tobytes(), [*starts[1:].tolist(), 4 * len(ids)]
            self._words.update(zip(new, (ids[a:b] for a, b in zip(starts.tolist(), ends)), strict=True))
        return (self._encode(first).tobytes() if first else b"") + b"".join(map(self._words.__getitem__, words))


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def _cut(ids: bytes, capacity: int) -> list[tuple[int, int, int, int]]:
    """Piece, start, length and checksum, in text order; all but the first have exactly ``capacity`` tokens."""
    count = len(ids) // 4
    first = (count - 1) % capacity + 1
    found = []
    for piece, end in enumerate(range(first, count + 1, capacity)):
        start = end - capacity if piece else 0
        found.append((piece, start, end - start, zlib.crc32(memoryview(ids)[4 * start : 4 * end])))
    return found


def _pieces(ranks_path: str, capacity: int, end_id: int, with_ids: bool):
    kind = "piece:int,start:bigint,length:bigint,ids_crc32:bigint" + (",ids:array<int>" if with_ids else "")
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf(f"array<struct<{kind}>>")
    def pieces(texts: pa.Array) -> pa.Array:
        encoder = _encoder(ranks_path)
        found, ends, ids = [], [0], bytearray()
        for text in texts:
            own = encoder.encode(text.as_py()) + end
            found += _cut(own, capacity)
            ends.append(len(found))
            if with_ids:
                ids += own
        piece, start, length, crc32 = np.array(found, np.int64).reshape(-1, 4).T
        columns = {"piece": pa.array(piece.astype(np.int32)), "start": pa.array(start), "length": pa.array(length), "ids_crc32": pa.array(crc32)}
        if with_ids:  # the pieces follow one another without a gap
            columns["ids"] = pa.ListArray.from_arrays(np.append(0, length.cumsum()).astype(np.int32), np.frombuffer(ids, "<i4"))
        return pa.ListArray.from_arrays(np.array(ends, np.int32), pa.StructArray.from_arrays(list(columns.values()), list(columns)))

    return pieces


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place all documents in sequences of at most ``capacity`` tokens.

    A document is its token ids, then ``end_id``; a null or empty text is
    ``end_id`` alone.  Only a document that is longer than a sequence is cut.
    ``ranks_path`` names a byte-level vocabulary (lines of base64 token and
    rank) that every executor can open.  Returns one row for each piece, equal
    rows included: ``doc_id``, ``piece``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` (its place
    in the sequence) and, if asked for, the token ``ids`` themselves.
    """
    work = Workspace(docs.sparkSession, "packing")
    cut = _pieces(ranks_path, capacity, end_id, with_ids)(text_of(text_column))
    pieces = work.save(docs.select(F.col(id_column).alias("doc_id"), F.inline(cut)))
    pieces = pieces.withColumn("row", F.monotonically_increasing_id())
    whole = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")).drop("row")

    short = pieces.where(F.col("length") < capacity)
    groups = max(1, round(short.count() / PIECES_PER_GROUP))
    short = short.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups))).drop("row")
    schema = short.drop("group").schema.add("sequence_id", "long").add("offset", "long")

    def packed(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        order = np.argsort(-lengths, kind="stable")
        sequences, offsets = np.empty_like(lengths), np.empty_like(lengths)
        sequences[order], offsets[order] = sum_of_squares(lengths[order], capacity)
        sequences = sequences * groups + group["group"][0].as_py()
        return group.drop_columns("group").append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(offsets))

    return short.groupBy("group").applyInArrow(packed, schema).unionByName(whole)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its place there, taking the pieces in the given order.

    No further sequence is opened for a piece that fits into one, once the open
    ones have room for all pieces that are left.
    """
    open_with = np.zeros(capacity + 1, np.int64)  # open sequences for each gap
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequences, places = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    never = 4 * len(lengths) + 4
    opened, room, left = 0, 0, int(lengths.sum())
    for i, length in enumerate(lengths.tolist()):
        # a piece that turns a gap g into g - length adds 2 * (open_with[g - length] - open_with[g] + 1)
        change = 2 * (open_with[: capacity + 1 - length] - open_with[length:] + 1)
        change[0] = 1 - 2 * open_with[length]  # a full sequence isn't open any more
        change[open_with[length:] == 0] = never
        gap = int(change.argmin()) + length
        fits = change[gap - length] < never
        fresh = 2 * open_with[capacity - length] + 1 if length < capacity else 0
        if fits and (room >= left or change[gap - length] <= fresh):
            sequence = stacks[gap].pop()
            open_with[gap] -= 1
        else:
            sequence, gap, opened, room = opened, capacity, opened + 1, room + capacity
        sequences[i], places[i] = sequence, capacity - gap
        room, left = room - length, left - length
        if rest := gap - length:
            stacks[rest].append(sequence)
            open_with[rest] += 1
    return sequences, places
