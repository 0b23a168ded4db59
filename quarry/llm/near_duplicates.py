"""Near-duplicate documents by SimHash fingerprint, found with vantage-point trees.

A text's fingerprint has 64 bits. Each is the majority vote of the same bit in
the hashes of the text's word shingles, so texts that share most shingles
differ in few bits. Texts within ``reach`` bits are linked, and linked texts
form groups.

Equal fingerprints are merged first, which takes exact copies out of the
search. A tree grown on a bounded sample deals the distinct fingerprints out
to shards; those near a boundary go to every shard where a neighbour may be.
Each shard searches a tree of its own and reports one link per fingerprint to
its group, never all pairs, and the links of all shards are joined into
components. Distinct fingerprints within a few bits of each other are limited
in number, so a shard stays small however often a text is copied.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import quoted
from quarry.llm.vantage import groups_within, grow, leaves_of
from quarry.operators.components import connected_components
from quarry.session import stored, table_path

SHINGLE_WORDS = 3
REACH = 2
HASH_SEED = 42

# Distinct fingerprints that a shard is meant to hold, besides those it shares with others.
SHARD_SIZE = 4096
# Fingerprints that the shards' tree is grown on, at most: half a megabyte for each 65,536.
SAMPLE = 1 << 20


def simhash(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one UTF-8 text; ASCII capitals count as small letters, no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[: len(words) - width] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[width - 1 :].tolist())], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprint(text: str | Column, width: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed long; a null text has no words."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary())
        return pa.array([simhash(t.as_buffer().to_pybytes() if t.is_valid else b"", width) for t in texts], pa.int64())

    return of(text)


def fingerprint_groups(prints: DataFrame, reach: int = REACH) -> DataFrame:
    """(``node``, ``component``) for the values of ``fingerprint`` that have a neighbour within ``reach`` bits.

    Repeated values count once. ``component`` is the smallest fingerprint of
    the group; fingerprints without a neighbour have no row.
    """
    points = stored(prints.select("fingerprint").where("fingerprint is not null").distinct(), "fingerprints")
    total = points.count()
    share = min(1.0, SAMPLE / max(total, 1), 64 / SHARD_SIZE)
    shuffled = F.pmod(F.xxhash64("fingerprint", F.lit(5)), F.lit(1 << 40)) < int(share * (1 << 40))
    sample = points.where(shuffled).toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64)
    tree, _ = grow(np.sort(sample), reach, max(16, int(share * SHARD_SIZE)))

    def deal(batches):
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            rows, shards = leaves_of(tree, values, reach)
            yield pa.RecordBatch.from_arrays([pa.array(shards), pa.array(values[rows].view(np.int64))], ["shard", "fingerprint"])

    def link(shard: pa.Table) -> pa.Table:
        values = np.sort(shard.column("fingerprint").to_numpy()).view(np.uint64)
        group = groups_within(values, reach)
        linked = np.flatnonzero(group != np.arange(len(values)))
        return pa.table({"a": values[linked].view(np.int64), "b": values[group[linked]].view(np.int64)})

    dealt = points.mapInArrow(deal, "shard int, fingerprint long")
    return connected_components(dealt.groupBy("shard").applyInArrow(link, "a long, b long"), "a", "b")


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, reach: int = REACH) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest ``doc_id`` of the group, per row of ``docs``.

    A document without a neighbour is its own group. Texts without a word all
    have fingerprint 0 and are linked like others. A repeated row has a result
    for each copy. Rows without a ``doc_id`` never give a group its name.
    """
    prints = stored(docs.select("doc_id", fingerprint("text", width).alias("fingerprint")), "simhash")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = fingerprint_groups(prints, reach).withColumnRenamed("node", "fingerprint")
    named = first.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(named.join(names, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, reach: int = REACH) -> DataFrame:
    """One document of each group, the one with the smallest ``doc_id``, with the columns it came with.

    Of repeated rows of one ``doc_id`` one stays. Rows without a ``doc_id``
    cannot be told apart and all stay.
    """
    groups = stored(near_duplicate_groups(docs, width, reach).where("doc_id is not null"), "near_duplicates")
    later = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(later, "doc_id", "left_anti").select(*quoted(docs))
    repeated = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(*quoted(docs)).dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(*quoted(docs)).unionByName(once)


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the group of near-duplicates it belongs to."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return near_duplicate_groups(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
