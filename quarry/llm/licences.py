"""Finding licence notices with a trained paragraph classifier.

Each paragraph (a line of text) is judged by multinomial logistic regression
over its hashed words and word pairs, a long one in overlapping windows of
about the length of a notice, so that the words around a notice do not hide it. The classes are the licence families
below and "none". The classifier learns from notices written out of the
templates with gaps, foreign words and other version numbers, and from
paragraphs of a bounded sample of the documents themselves as "none".

Its probabilities are calibrated on notices and paragraphs that it has not
seen. Each prediction is then compared with the family's templates. A paragraph
that shares little with them is no notice after all. One that shares some, or
whose family is not ``SURE``, is a notice of an "unknown" licence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.textarrays import BLANK, FOLD, Texts, running, shingles, slices
from quarry.session import table_path

# Short notices by which works state their licence.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "You may not use this file except in compliance with the License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Released under the BSD License",
    ],
    "creative-commons": [
        "Licensed under CC BY 4.0",
        "Licensed under CC BY-SA 4.0",
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Licensed under the GNU Lesser General Public License",
    ],
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "mozilla": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License",
    ],
}
NONE, UNKNOWN = "none", "unknown"
FAMILIES = [NONE, *TEMPLATES]

FEATURES = 1 << 15
# Documents whose paragraphs stand for "none" when fitting, at most about.
FIT_DOCUMENTS = 500
# Notices made from each template.
VARIANTS = 60
STEPS = 300
SURE = 0.9
# Words judged together, and how far apart such windows begin: any notice of up to WINDOW - STRIDE words is in one as a whole.
WINDOW, STRIDE = 32, 8
# Share of a template's word pairs that confirms its family, and that any notice must have.
CONFIRMED = 0.6
LIKE_A_NOTICE = 0.3

FOUND_TYPE = "array<struct<line: int, family: string, probability: double, likeness: double>>"


@dataclass
class Paragraphs:
    """Hashed words and word pairs of the lines that have words; line i owns ``grams[bounds[i]:bounds[i + 1]]``."""

    text: np.ndarray
    line: np.ndarray
    words: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def means(self, weights: np.ndarray) -> np.ndarray:
        """Per line, the weights of its words and pairs, summed and divided by the root of their number."""
        total = lambda grams: np.concatenate([np.zeros((1, weights.shape[1])), np.cumsum(weights[_bucket(grams)], axis=0, dtype=float)])
        words, pairs = total(self.words), total(shingles(self.words, 2))
        sums = words[self.last] - words[self.first] + pairs[self.last - 1] - pairs[self.first]
        return sums / np.sqrt(2 * (self.last - self.first) - 1)[:, None]

    def windows(self) -> Paragraphs:
        """The same lines, with long ones in overlapping windows of ``WINDOW`` words."""
        count = np.maximum(1, -(-(self.last - self.first - WINDOW) // STRIDE) + 1)
        of = np.repeat(np.arange(len(count)), count)
        first = self.first[of] + STRIDE * (np.arange(len(of)) - running(count)[:-1][of])
        return Paragraphs(self.text[of], self.line[of], self.words, first, np.minimum(first + WINDOW, self.last[of]))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(FEATURES - 1)).astype(np.int64)


def paragraphs(texts: Texts) -> Paragraphs:
    line_start, line_end = texts.lines()
    counts = texts.line_counts()
    folded = Texts(FOLD[texts.data], texts.offsets)
    start, end = folded.spans(BLANK)
    first, last = np.searchsorted(start, line_start), np.searchsorted(start, line_end)
    filled = first < last
    owner = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(owner)) - running(counts)[:-1][owner]
    return Paragraphs(owner[filled], number[filled], folded.hashes(start, end), first[filled], last[filled])


def _of(lines: list[str]) -> Paragraphs:
    return paragraphs(next(slices(pa.array(["\n".join(lines)]), 1 << 40)))


def notices(background: list[str], rng: np.random.Generator) -> tuple[list[str], list[int]]:
    """Notices made from the templates, with dropped words, other numbers, and words of the background around them."""
    lines, families = [], []
    filler = [w for line in background for w in line.split()] or ["the"]
    for family, templates in enumerate(TEMPLATES.values(), 1):
        for words in (t.split() for t in templates):
            for _ in range(VARIANTS):
                kept = [w for w in words if rng.random() > 0.08] or words
                kept = ["".join(str(rng.integers(1, 9)) if c.isdigit() and rng.random() < 0.3 else c for c in w) for w in kept]
                around = [filler[i] for i in rng.integers(len(filler), size=rng.integers(0, 12))]
                cut = rng.integers(len(around) + 1)
                lines.append(" ".join([*around[:cut], *kept, *around[cut:]]))
                families.append(family)
    return lines, families


def fit_classifier(background: list[str], seed: int = 5) -> tuple[np.ndarray, float]:
    """Weights (feature by family) and the temperature that suits lines held out from training."""
    rng = np.random.default_rng(seed)
    background = [line for line in background if len(line.split()) > 1 and not _mentions(line)] or ["nothing here"]
    lines, families = notices(background, rng)
    lines, y = [*lines, *background], np.array([*families, *[0] * len(background)])
    p = _of(lines)
    words, pairs = _bucket(p.words), _bucket(shingles(p.words, 2))
    size = p.last - p.first
    row = np.repeat(np.arange(len(size)), size)
    inside = row[1:] == row[:-1]
    rows, grams = np.concatenate([row, row[:-1][inside]]), np.concatenate([words, pairs[inside]])
    value = (1 / np.sqrt(2 * size - 1))[rows]
    y = y[: len(size)]
    used, grams = np.unique(grams, return_inverse=True)
    train = rng.random(len(y)) < 0.8
    target = np.eye(len(FAMILIES))[y]
    balance = (train / np.bincount(y[train], minlength=len(FAMILIES)).clip(1)[y])[:, None]
    weights, speed = np.zeros((len(used), len(FAMILIES))), np.zeros((len(used), len(FAMILIES)))

    def logits() -> np.ndarray:
        return np.stack([np.bincount(rows, weights[grams, k] * value, len(y)) for k in range(len(FAMILIES))], axis=1)

    for _ in range(STEPS):
        error = (_softmax(logits()) - target) * balance
        gradient = np.stack([np.bincount(grams, error[rows, k] * value, len(used)) for k in range(len(FAMILIES))], axis=1)
        speed = 0.9 * speed - 2.0 * (gradient + 1e-5 * weights)
        weights += speed
    held = logits()[~train]
    loss = lambda t: -np.log(_softmax(held * t)[np.arange(len(held)), y[~train]] + 1e-12).mean()
    temperature = min((0.5, 0.7, 1.0, 1.4, 2.0, 3.0, 4.0), key=loss) if len(held) else 1.0
    full = np.zeros((FEATURES, len(FAMILIES)), np.float32)
    full[used] = weights
    return full, temperature


def _mentions(line: str) -> bool:
    """Whether a background line may be a notice itself and so must not teach "none"."""
    return any(w in line.lower() for w in ("licen", "copyright", "redistribut"))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _likeness(words: np.ndarray, templates: list[np.ndarray]) -> float:
    """The largest share of a template's neighbouring word pairs that is in the paragraph."""
    pairs = shingles(words, 2)
    return max(float(np.isin(t, pairs).mean()) for t in templates)


def licence_notices(docs: DataFrame) -> DataFrame:
    """One row for each licence notice: ``doc_id``, ``line`` (from 0), ``family``, ``probability``, ``likeness``.

    ``likeness`` is the share of the best template's word pairs. A line has one
    notice at most, that of the window most like a template, the first one in a
    tie. Texts are searched whole, however long. Null and empty texts have no
    notices, repeated rows have the same ones each, and an empty table none.
    """
    total = docs.count()
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30))
    sample = docs.where(place < int((1 << 30) * min(1.0, FIT_DOCUMENTS / max(total, 1)))).select("text").toArrow()["text"]
    background = sorted({line for text in sample.to_pylist() if text for line in text.split("\n")})
    weights, temperature = fit_classifier(background)
    templates = {f: [shingles(_of([t]).words, 2) for t in ts] for f, ts in TEMPLATES.items()}

    def find(column: pa.Array) -> pa.Array:
        out = []
        for texts in slices(column):
            p = paragraphs(texts).windows()
            found: list[dict[int, dict]] = [{} for _ in range(len(texts))]
            probability = _softmax(p.means(weights) * temperature) if len(p.first) else np.zeros((0, len(FAMILIES)))
            for i in np.flatnonzero(probability[:, 0] < 1 - SURE):
                best = int(probability[i, 1:].argmax()) + 1
                likeness = _likeness(p.words[p.first[i] : p.last[i]], templates[FAMILIES[best]])
                lines, line = found[p.text[i]], int(p.line[i])
                if likeness >= LIKE_A_NOTICE and likeness > lines.get(line, {"likeness": 0})["likeness"]:
                    known = probability[i, best] >= SURE and likeness >= CONFIRMED
                    lines[line] = {"line": line, "family": FAMILIES[best] if known else UNKNOWN,
                                   "probability": float(probability[i, best]), "likeness": likeness}
            out += [list(lines.values()) for lines in found]
        return pa.array(out, _FOUND)

    return docs.select("doc_id", F.inline(F.arrow_udf(find, FOUND_TYPE)("text")))


_FOUND = pa.list_(pa.struct([
    ("line", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("likeness", pa.float64())]))


def licence_scan_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every licence notice found in the documents, with its family."""
    return licence_notices(spark.read.parquet(table_path(tables, "documents")))
