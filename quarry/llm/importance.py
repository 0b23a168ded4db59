"""Drawing the documents that look most like a target text collection.

Words and runs of words are hashed into buckets, which are counted over all
documents and over the target. A bucket's gain is the logarithm of how much
commoner it is in the target, and a document's weight is the sum of the gains
of its features. Random noise from a Gumbel distribution is added to each
weight; taking the highest sums is then a draw without replacement in which
each document's chance follows its weight. A radix sort ranks the sums.

The noise comes from a hash of the document's id, so a draw can be repeated.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import free_name, quoted
from quarry.llm.radix import radix_ranked
from quarry.llm.textarrays import Texts, byte_set, running, shingles, slices
from quarry.session import stored, table_path

# Digits, small letters and everything beyond ASCII make words.
_OUTSIDE = ~byte_set("0123456789abcdefghijklmnopqrstuvwxyz")
_OUTSIDE[0x80:] = False


@dataclass(frozen=True)
class Features:
    """How texts are turned into features: runs of 1 to ``longest`` words, in ``buckets`` buckets."""

    buckets: int = 10_000
    longest: int = 1

    def of(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bucket of every feature, the text it is in, and every text's number of words."""
        capital = (texts.data >= ord("A")) & (texts.data <= ord("Z"))
        small = Texts(np.where(capital, texts.data | 0x20, texts.data), texts.offsets)
        start, end = small.spans(_OUTSIDE)
        words, raw = small.hashes(start, end), small.data.tobytes()
        owner = np.searchsorted(small.offsets, start, "right") - 1
        buckets, owners = [], []
        for n in range(1, self.longest + 1):
            inside = np.flatnonzero(owner[: len(owner) - n + 1] == owner[n - 1 :])
            hashes = (words if n == 1 else shingles(words, n))[inside]
            _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            spans = [(start[inside[first] + i].tolist(), end[inside[first] + i].tolist()) for i in range(n)]
            runs = zip(*([raw[a:b] for a, b in zip(*s, strict=True)] for s in spans), strict=True)
            bucket = np.fromiter((zlib.crc32(b" ".join(run)) % self.buckets for run in runs), np.int64, len(first))
            buckets.append(bucket[which])
            owners.append(owner[inside])
        return np.concatenate(buckets), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def bucket_counts(texts: DataFrame, features: Features) -> np.ndarray:
    """How often each bucket occurs in the column ``text``; a null text has no features."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for piece in slices(batch.column(0)):
                total += np.bincount(features.of(piece)[0], minlength=features.buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(features.buckets, np.int64)
    for bucket, n in counted.collect():
        out[bucket] = n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of how much likelier it is in the target, rounded down."""
    s, t = source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def weighed(text: str | Column, gain: np.ndarray, features: Features) -> Column:
    """A text's ``n_words`` and ``n_features``, and its ``weight``: the sum of its features' gains."""

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def of(column: pa.Array) -> pa.Array:
        found = [np.zeros((3, 0), np.int64)]
        for piece in slices(column):
            bucket, owner, words = features.of(piece)
            order = np.argsort(owner, kind="stable")
            ends = np.searchsorted(owner[order], np.arange(len(piece) + 1))
            found.append(np.stack([words, np.diff(ends), np.diff(running(gain[bucket[order]])[ends])]))
        return pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(found, axis=1))), ["n_words", "n_features", "weight"])

    return of(text)


def gumbel_noise(key: str | Column, seed: int) -> Column:
    """1000 times a standard Gumbel variable, rounded down, from a hash of ``seed`` and ``key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resampled(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024, features: Features = Features(),
) -> DataFrame:
    """``docs`` without its text, with ``n_features``, ``weight``, ``score`` and ``rank``; rows not drawn have a null rank.

    Of the rows with ``least_words`` words or more, ``percent`` in a hundred
    are drawn, those with the highest scores, ties by smaller ``doc_id``. A
    null or empty text has no features and weight 0. Repeated rows score the
    same and take places of their own; a null ``doc_id`` comes after all
    others among equal scores. Without a target text all features are judged
    by how rare they are. An empty table stays empty. Columns of ``docs`` that
    have the name of a new one are replaced.
    """
    gain = gains(bucket_counts(docs, features), bucket_counts(target, features))
    new = ("n_features", "weight", "score", "rank")
    found, words = free_name(docs, "found"), free_name(docs, "n_words")
    rest = [q for c, q in zip(docs.columns, quoted(docs), strict=True) if c.lower() not in (*new, "text")]
    scored = docs.withColumn(found, weighed("text", gain, features)).select(
        *rest, F.col(found)["n_words"].alias(words), F.col(found)["n_features"].alias("n_features"), F.col(found)["weight"].alias("weight"),
        (F.col(found)["weight"] + gumbel_noise("doc_id", seed)).alias("score"))
    scored = stored(scored, "importance")
    long, short = F.col(words) >= least_words, F.col(words) < least_words
    ranked, rows = radix_ranked(scored.where(long), [("score", True), ("doc_id", False)])
    drawn = ranked.withColumn("rank", F.when(F.col("rank") <= rows * percent // 100, F.col("rank")))
    return drawn.unionByName(scored.where(short).withColumn("rank", F.lit(None).cast("long"))).drop(words)


def importance_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is among the tenth drawn."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    return resampled(docs, spark.read.parquet(table_path(tables, "benchmark")))
