"""Licence texts inside documents.

The shingles of a text are cut into blocks of ``s``, a power of two, and every
two neighbouring blocks form a window, so a template of at most ``s`` shingles
lies whole in some window.  Then at least a quarter of the window's shingles are
the template's, and each MinHash band (of one row) agrees with a chance of a
quarter or more.  With ``BANDS`` bands, all of them miss a template once in
100,000 times.  Retrieved templates are verified by the exact share of their
shingles that the window contains.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.corpus import read_table
from cohortkit.llm.shingles import combine_words, word_hashes, word_spans

CONTAINMENT = 0.75
BANDS = 40
FOUND = "array<struct<licence:string,containment:double,start:int,end:int>>"

# Notices by which works name their licence, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                "(at your option) any later version."],
    **{spdx: [f"This work is licensed under the GNU {name}, version {version}.",
              f"This {work} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {name} as "
              f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
              "later version."]
       for spdx, name, version, work, mark in [
           ("GPL-2.0", "General Public License", "2", "program", ";"),
           ("LGPL-2.1", "Lesser General Public License", "2.1", "library", ";"),
           ("LGPL-3.0", "Lesser General Public License", "3", "program", ":"),
           ("AGPL-3.0", "Affero General Public License", "3", "program", ":")]},
    **{f"CC-{kind}-4.0": [f"Licensed under CC {kind} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 "
                          "International License."]
       for kind, name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                          ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]},
    "CC0-1.0": ["Licensed under CC0 1.0 Universal.", "To the extent possible under law, the author has waived all copyright "
                "and related or neighboring rights to this work."],
    "ISC": ["Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"],
}

_rng = np.random.default_rng(13)
_FLIPS = _rng.integers(1, 1 << 63, BANDS, dtype=np.uint64)
_FACTORS = _rng.integers(1, 1 << 63, BANDS, dtype=np.uint64) | np.uint64(1)


def shingles_with_words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Shingle hashes in text order, word starts and ends, and the bytes that
    they are offsets in.  Punctuation separates words."""
    data = re.sub(r"[^\w.]|\.(?!\w)", lambda m: " " * len(m[0].encode()), text or "").encode()
    array = np.frombuffer(data, dtype=np.uint8)
    starts, ends = word_spans(array)
    return combine_words(word_hashes(array, starts, ends)), starts, ends, data


def permuted(shingles: np.ndarray, bands: slice) -> np.ndarray:
    """Shingle hashes as each band orders them, one row per band."""
    return (shingles ^ _FLIPS[bands, None]) * _FACTORS[bands, None]


class TemplateIndex:
    """Band values of all templates, by block size."""

    def __init__(self, templates: dict[str, list[str]]):
        self.templates = [(name, np.unique(shingles_with_words(t)[0])) for name, texts in templates.items() for t in texts]
        self.bands: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for n, (_, shingles) in enumerate(self.templates):
            if len(shingles):
                block = 1 << int(len(shingles) - 1).bit_length()
                for value in permuted(shingles, slice(None)).min(axis=1).tolist():
                    self.bands[block][value].add(n)
        self.blocks = sorted(self.bands)
        self.endings = {block: np.zeros(1 << 16, dtype=bool) for block in self.blocks}    # last 16 bits of band values
        for block, at in self.bands.items():
            self.endings[block][np.array(list(at), dtype=np.uint64).astype(np.uint16)] = True

    def retrieve(self, shingles: np.ndarray) -> set[tuple[int, int, int]]:
        """(template, first shingle, end) of every window that shares a band."""
        found, together = set(), max(1, (1 << 20) // len(shingles))
        for band in range(0, BANDS, together):
            low, size = permuted(shingles, slice(band, band + together)), 1
            for block in self.blocks:
                if block > size and low.shape[1] > 1:
                    low = np.minimum.reduceat(low, np.arange(0, low.shape[1], block // size), axis=1)
                    size = block
                windows = np.minimum(low[:, :-1], low[:, 1:]) if low.shape[1] > 1 else low
                for b, w in zip(*np.nonzero(self.endings[block][windows.astype(np.uint16)])):
                    for n in self.bands[block].get(int(windows[b, w]), ()):
                        found.add((n, int(w) * size, (int(w) + 2) * size))
        return found

    def licences(self, text: str | None) -> list[dict]:
        """Licences found, with the best containment and its place in the text."""
        shingles, starts, ends, data = shingles_with_words(text)
        best: dict[str, tuple[float, int, int]] = {}
        for n, first, end in sorted(self.retrieve(shingles)) if len(shingles) else ():
            name, template = self.templates[n]
            inside = np.flatnonzero(np.isin(shingles[first:end], template)) + first
            share = len(np.unique(shingles[inside])) / len(template)
            if share >= CONTAINMENT and share > best.get(name, (0,))[0]:
                last = min(inside[-1] + 4, len(ends) - 1)
                best[name] = share, *(len(data[:k].decode(errors="ignore")) for k in (starts[inside[0]], ends[last]))
        # Notices of one family share most words; the one that fits a place best counts there.
        return [dict(zip(("licence", "containment", "start", "end"), (name, *b))) for name, b in sorted(best.items())
                if not any(o[0] > b[0] and o[1] < b[2] and b[1] < o[2] for o in best.values())]


def find_licences(docs: DataFrame, templates: dict[str, list[str]] | None = None, column: str = "licences") -> DataFrame:
    """``docs`` with the array ``column`` of licences whose notices its ``text``
    contains.  It is empty for NULL and empty texts and where none is found.
    ``templates`` maps licence names to notices."""
    templates = templates or TEMPLATES

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.Series:
        index = TemplateIndex(templates)
        return pd.Series([index.licences(t) for t in texts], dtype=object)

    return docs.withColumn(column, scan("text"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document of a corpus folder."""
    return find_licences(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
