"""Piece ids and texts against the sentencepiece library."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from sortiekit.llm.piece_tokens import PieceTokenizer, piece_ids, piece_round_trip, piece_text

PARTS = [*"aetoinshr  \n\t▁é你好𝒳.,!<s>", " the", " and", "  ", "        ", "\x00", "ing", "�", "don't", "3.14", "km²."]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_texts():
    rng = random.Random(4)
    return ["".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(3_000)] + [" " * n for n in range(40)] + ["ab" * 50_000, "", " \n "]


def test_ids_and_texts_equal_the_library(path):
    own, library = PieceTokenizer(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in made_texts():
        ids = np.frombuffer(own.encode(text), "<i4").tolist()
        assert ids == library.encode(text)
        assert own.decode(ids) == library.decode(ids)


def test_any_ids_decode_like_the_library(path):
    own, library = PieceTokenizer(path), sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(5)
    for _ in range(3_000):  # also control pieces and bytes that form no character
        ids = [rng.choice([rng.randrange(32_000), rng.randrange(3, 259), rng.randrange(3)]) for _ in range(rng.randrange(8))]
        assert own.decode(ids) == library.decode(ids)


def test_columns_with_null_repeated_and_no_rows(spark, path):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [None, "", "same text", "same text", *made_texts()[:200]]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "ids long, text string")
    found = rows.select("ids", piece_ids(F.col("text"), path).alias("pieces")).select("ids", "pieces", piece_text(F.col("pieces"), path).alias("text"))
    assert {r.ids: (r.pieces, r.text) for r in found.collect()} == {
        i: (library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t in enumerate(texts)}
    both = rows.select("ids", piece_round_trip(F.col("text"), path).alias("made")).select("ids", "made.ids", "made.text")
    assert sorted(map(str, both.collect())) == sorted(str(r).replace("pieces=", "ids=") for r in found.collect())
    assert found.limit(0).count() == both.limit(0).count() == 0
    assert spark.range(1).select(piece_text(F.lit(None).cast("array<int>"), path).alias("text")).first().text is None
