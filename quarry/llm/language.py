"""Language identification by nearest centroid over character n-grams.

A text becomes a vector of character n-gram weights: how often each n-gram
occurs, damped, times how few training texts have it, scaled to length one.
The training texts of a language are clustered, since one language has several
kinds of text, and a new text gets the language of the most similar centroid
by cosine. A text that is less similar to its centroid than nearly all training
texts were is marked as not accepted: it may be in a language never seen.

The centroids come from at most ``FIT_TEXTS`` labelled texts per language,
chosen by a hash of their id. All texts are then scored where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.textarrays import Texts, slices
from quarry.session import stored, table_path

# Labelled texts per language that the centroids are fitted on, at most about.
FIT_TEXTS = 600
CENTROIDS = 4
FEATURES = 1 << 13
GRAMS = (1, 2, 3)
# Share of training texts that may lie further from their centroid than an accepted text.
REJECTED_SHARE = 0.005
UNKNOWN = "und"

_LETTER = r"\p{L}"
_SCALE = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def _fold() -> np.ndarray:
    """For each byte what an n-gram sees: small letters, bytes of other scripts, and one blank for the rest."""
    table = np.zeros(256, np.uint32)
    table[0x80:] = np.arange(0x80, 0x100)
    table[ord("a") : ord("z") + 1] = table[ord("A") : ord("Z") + 1] = np.arange(1, 27)
    return table


_FOLD = _fold()


def gram_counts(texts: Texts) -> np.ndarray:
    """Occurrences of each hashed n-gram of bytes, one row per text; n-grams of blanks alone do not count."""
    codes = _FOLD[texts.data]
    codes[1:][(texts.data[1:] >= 0x80) & (texts.data[:-1] == 0xC3) & (texts.data[1:] < 0x9F)] += 0x20  # É as é
    owner = np.repeat(np.arange(len(texts), dtype=np.int64) * FEATURES, np.diff(texts.offsets))
    counts = np.zeros(len(texts) * FEATURES, np.float32)
    for n in GRAMS:
        m = len(codes) - n + 1
        if m <= 0:
            continue
        mixed, seen = np.full(m, n * 0x27D4EB2F & 0xFFFFFFFF, np.uint32), np.zeros(m, np.uint32)
        for i in range(n):
            part = codes[i : m + i]
            mixed = (mixed ^ part) * _SCALE[i]
            mixed ^= mixed >> np.uint32(15)
            seen |= part
        whole = (owner[:m] == owner[n - 1 :]) & (seen > 0)
        counts += np.bincount(owner[:m][whole] + (mixed[whole] & np.uint32(FEATURES - 1)), minlength=len(counts))
    return counts.reshape(len(texts), FEATURES)


@dataclass
class Centroids:
    """One row per cluster: its direction, its language, and the least similarity that it accepts."""

    idf: np.ndarray
    directions: np.ndarray
    languages: np.ndarray
    least: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        similarity = _unit(np.sqrt(counts) * self.idf) @ self.directions.T
        best = similarity.argmax(axis=1)
        return best, np.clip(similarity[np.arange(len(best)), best], 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def cluster(rows: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from rows spread by farthest-first choice: centroids, and each row's cluster."""
    chosen = [int((rows @ rows.mean(axis=0)).argmax())]
    while len(chosen) < min(k, len(rows)):
        chosen.append(int((rows @ rows[chosen].T).max(axis=1).argmin()))
    centres = rows[chosen]
    for _ in range(rounds):
        own = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([rows[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))]))
    return centres, (rows @ centres.T).argmax(axis=1)


def count_blocks(column: pa.Array) -> Iterator[np.ndarray]:
    """``gram_counts`` of a column, for up to 256 texts at a time."""
    for part in slices(column, 1 << 20):
        for first in range(0, len(part), 256):
            offsets = part.offsets[first : first + 257]
            yield gram_counts(Texts(part.data[offsets[0] : offsets[-1]], offsets - offsets[0]))


def _texts_with_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row: for each feature the texts that have it, then the texts that have any."""
    total = np.zeros(FEATURES + 1)
    for batch in batches:
        for counts in count_blocks(batch.column(0)):
            total += np.append((counts > 0).sum(axis=0), (counts.sum(axis=1) > 0).sum())
    yield pa.RecordBatch.from_arrays([pa.array([total])], ["having"])


def fit_on(known: DataFrame) -> Centroids | None:
    """Centroids of the rows of ``known`` (doc_id, text, lang); rows without a text or a language are left out.

    Each language is clustered in a task of its own, on about ``FIT_TEXTS``
    texts chosen by their doc_id. Only the centroids reach the caller. None
    when no text has a letter.
    """
    known = known.where("text is not null and lang is not null")
    totals = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    if not totals:
        return None
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in totals.items() for x in (lang, FIT_TEXTS / n))), F.col("lang"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = stored(known.where(place < share).select("doc_id", "text", "lang"), "language_sample")
    having = sample.select("text").mapInArrow(_texts_with_gram, "having array<double>").agg(Summarizer.sum(array_to_vector("having")).alias("n"))
    summed = having.select(vector_to_array("n").alias("n")).first()[0]
    if not summed or not summed[-1]:
        return None
    idf = (1 + np.log(summed[-1] / (1 + np.array(summed[:-1])))).clip(0.1).astype(np.float32)

    def fit(texts: pa.Table) -> pa.Table:
        texts = texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        counts = np.concatenate(list(count_blocks(texts["text"].combine_chunks())))
        rows = _unit(np.sqrt(counts[counts.sum(axis=1) > 0]) * idf)
        centres, own = cluster(rows, CENTROIDS) if len(rows) else (rows, np.zeros(0, int))
        used = np.unique(own)
        similarity = (rows * centres[own]).sum(axis=1)
        least = [float(np.quantile(similarity[own == c], REJECTED_SHARE)) for c in used]
        return pa.table({"lang": pa.array([texts["lang"][0].as_py()] * len(used), pa.string()), "cluster": pa.array(used, pa.int64()),
                         "direction": pa.array(list(centres[used]), pa.list_(pa.float32())), "least": pa.array(least, pa.float64())})

    found = sample.groupBy("lang").applyInArrow(fit, "lang string, cluster long, direction array<float>, least double").orderBy("lang", "cluster").toArrow()
    directions = found["direction"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    return Centroids(idf, directions, np.array(found["lang"].to_pylist(), object), found["least"].to_numpy())


def identify(centroids: Centroids | None, text: str = "text") -> Column:
    """Struct of ``lang``, ``score`` (cosine, 0 to 1) and ``accepted`` for a text column.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when nothing could be learned.
    """

    @F.arrow_udf("lang string, score double, accepted boolean")
    def of(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        known = has_letter.to_numpy(zero_copy_only=False) & (centroids is not None)
        languages, score, accepted = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts), bool)
        at = 0
        for rows in count_blocks(texts) if centroids else ():
            best, similarity = centroids.nearest(rows)
            here = slice(at, at := at + len(rows))
            languages[here], score[here] = centroids.languages[best], similarity
            accepted[here] = similarity >= centroids.least[best]
        languages[~known], score[~known], accepted[~known] = UNKNOWN, 0, False
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(score), pa.array(accepted)], ["lang", "score", "accepted"]
        )

    return of.asNondeterministic()(text, F.coalesce(F.col(text).rlike(_LETTER), F.lit(False)))


def language_id_job(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned on the two thirds of the documents that are not held out."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    centroids = fit_on(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(centroids).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")
