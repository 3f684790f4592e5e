"""Licence notices in documents.

Windows over the text's word shingles overlap in all but one shingle; their
lengths are powers of two, and a template is looked for with the window length
next above its own.  Each window has a MinHash signature, and a window that
agrees with a template in any band is a candidate.  With one hash a band and 24
bands, a window that holds four fifths of a template (a similarity of 0.36 or
more) is found with a probability above 0.9999 (``collision_probability``).  The
exact share of the template's shingles then decides.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sortiekit.llm.license_texts import LICENSE_TEXTS
from sortiekit.llm.words import WordCodes, shingle_codes, split_words

BANDS = 24
SHINGLE_WORDS = 5
CONTAINED = 0.8
SLICE_WORDS = 400_000
LARGEST_COLLECTION = 16_000_000
"""Most bytes of licence texts that a folder may hold, since every task has them all."""

NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files, to deal in the Software without restriction",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                "provided that the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-text": "This work is licensed under a Creative Commons Attribution",
}
"""Public licences' usual notices, by SPDX identifier where there is one.  A name with ``-text`` is a licence's opening."""

TEMPLATES = NOTICES | LICENSE_TEXTS

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_FACTORS = (np.random.default_rng(7).integers(1, 1 << 62, BANDS, np.uint64) << np.uint64(1)) | np.uint64(1)


def collision_probability(similarity: float, bands: int = BANDS) -> float:
    """Chance that two sets of this Jaccard similarity agree in a band."""
    return 1 - (1 - similarity) ** bands


def _hashes(codes: np.ndarray, band: int) -> np.ndarray:
    return (codes * _FACTORS[band] >> np.uint64(32)).astype(np.uint32)


class TemplateIndex:
    """Signatures of licence templates by window length."""

    def __init__(self, notices: dict[str, str], size: int = SHINGLE_WORDS):
        self._size, self._codes = size, WordCodes(bare=True)
        self._templates = []
        self._windows: dict[int, list[int]] = {}
        for name, notice in notices.items():
            words = self._codes.of(split_words(notice))
            shingles = np.unique(shingle_codes(words, min(size, len(words))))
            if len(words) < size:
                raise ValueError(f"the notice {name} has fewer than {size} words")
            self._windows.setdefault(1 << (len(shingles) - 1).bit_length(), []).append(len(self._templates))
            self._templates.append((name, shingles, [_hashes(shingles, band).min() for band in range(BANDS)]))

    def find(self, texts: list[str]) -> list[list[dict]]:
        words = [split_words(text) for text in texts]
        ends = np.cumsum([len(w) for w in words])
        codes = shingle_codes(self._codes.of([word for own in words for word in own]), self._size)
        self._codes.trim()
        places: dict[int, list[np.ndarray]] = {}
        longest = max(self._windows)
        beyond = np.full(longest - 1, np.iinfo(np.uint32).max, np.uint32)  # so that the last shingles have whole windows too
        for band in range(BANDS):
            lowest, length = np.concatenate([_hashes(codes, band), beyond]), 1
            while True:
                for template in self._windows.get(length, ()):
                    places.setdefault(template, []).append(np.flatnonzero(lowest == self._templates[template][2][band]))
                if length >= longest:
                    break
                lowest, length = np.minimum(lowest[:-length], lowest[length:]), 2 * length
        held: dict[int, list[tuple]] = {}
        for template, hits in places.items():
            name, shingles, _ = self._templates[template]
            for text, share, start, end in self._verified(template, np.unique(np.concatenate(hits)), codes, ends):
                agreeing = round((2 * share - 1) * len(shingles))  # shingles that it has, less those that it lacks
                held.setdefault(text, []).append((start, end, agreeing, name, share))
        found: list[list[dict]] = [[] for _ in texts]
        for text, notices in held.items():
            first = int(ends[text]) - len(words[text])
            offsets = [word.span() for word in _WORD.finditer(texts[text])]
            found[text] = [{"license": name, "contained": share, "start": offsets[start - first][0], "end": offsets[end - first - 1][1]}
                           for start, end, _, name, share in _apart(notices)]
        return found

    def _verified(self, template: int, windows: np.ndarray, codes: np.ndarray, ends: np.ndarray):
        """Stretches that hold enough of the template: text, share, first word, end word."""
        _, shingles, _ = self._templates[template]
        reach = 2 * len(shingles)
        groups = np.split(windows, np.flatnonzero(np.diff(windows) > reach) + 1) if len(windows) else []
        for group in groups:
            low, high = max(0, int(group[0]) - reach), min(len(codes), int(group[-1]) + 2 * reach)
            held = low + np.flatnonzero(np.isin(codes[low:high], shingles))
            text = np.searchsorted(ends, held, "right")
            whole = held + self._size <= ends[np.minimum(text, len(ends) - 1)]
            held, text = held[whole], text[whole]
            for stretch in np.split(np.arange(len(held)), np.flatnonzero((np.diff(held) > len(shingles)) | (np.diff(text) > 0)) + 1):
                share = len(np.unique(codes[held[stretch]])) / len(shingles)
                if share >= CONTAINED:
                    yield int(text[stretch[0]]), share, int(held[stretch[0]]), int(held[stretch[-1]]) + self._size


def _apart(notices: list[tuple]) -> list[tuple]:
    """Notices in the order of their place; of two that overlap, the one that agrees in more shingles."""
    kept: list[tuple] = []
    for notice in sorted(notices):
        if not kept or notice[0] >= kept[-1][1]:
            kept.append(notice)
        elif notice[2:4] > kept[-1][2:4]:
            kept[-1] = notice
    return kept


def licenses_in(spark: SparkSession, folder: str) -> dict[str, str]:
    """The licence texts of a folder, one in each file, by file name without ``.txt``."""
    files = spark.read.format("binaryFile").load(folder)
    size = files.agg(F.sum("length")).first()[0] or 0
    if size > LARGEST_COLLECTION:
        raise ValueError(f"{folder} holds {size} bytes of licence texts; at most {LARGEST_COLLECTION} can be looked for at once")
    name = F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"\.txt$", "")
    return {row["name"]: row["text"] for row in files.select(name.alias("name"), F.col("content").cast("string").alias("text")).collect()}


def license_notices(text: Column, notices: dict[str, str] = TEMPLATES) -> Column:
    """The licence notices in a text: array of ``license``, ``contained``, ``start``, ``end``.

    A notice counts if the text has four fifths of its shingles of five words
    close together; two equal notices close together count as one.  Of notices that
    overlap, such as a licence and its opening, the one that agrees in more shingles
    counts.  Case and punctuation around words don't matter.  A null or empty text
    has none.  Offsets are code points, the end exclusive.  ``licenses_in`` reads
    other texts to look for.
    """
    index: list[TemplateIndex] = []

    @F.pandas_udf("array<struct<license:string,contained:double,start:int,end:int>>")
    def search(texts: pd.Series) -> pd.Series:
        if not index:
            index.append(TemplateIndex(notices))
        found, part, size = [], [], 0
        for text in texts:
            part.append(text)
            size += len(text) // 5
            if size > SLICE_WORDS:
                found += index[0].find(part)
                part, size = [], 0
        return pd.Series(found + index[0].find(part))

    return search(F.coalesce(text.cast("string"), F.lit("")))
