"""Finding benchmark items inside training documents.

An item leaks when a stretch of a document as long as the item holds nearly
all of its five-word shingles. Only stretches that share a shingle with some
item can, so those are located first, by one pass over the documents that
looks up each shingle's hash. Each such window then gets a SimHash fingerprint
of its words. Fingerprints are cut into ``REACH + 1`` blocks: a window and an
item of its size within ``REACH`` bits agree in one block at least, so a join
on the blocks finds every item within reach. Last, the items' own shingles are
counted in the window, each weighted by how few items have it.

Everything is DataFrame functions. The benchmark's shingles are sent to all
executors while they are few, and joined by shuffle beyond that; the documents
are never grouped or moved, except for those with a window to look at.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import free_name, quoted
from quarry.session import stored, table_path

SHINGLE_WORDS = 5
SIMILAR = 0.8
# Bits in which a window's fingerprint may differ from an item's. With a fifth of the words replaced it is 13 on average
# and hardly ever more than this.
REACH = 23
# Benchmark shingles sent to every executor, at most: some 50 MB.
BROADCAST_SHINGLES = 1_000_000

_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F\s]+"
# Scripts that put no spaces between words: Thai to Myanmar, Khmer, and Japanese and Chinese.
_UNSPACED = "[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF]"


def words(text: str | Column) -> Column:
    """The words of a text in small letters, without the marks and white space between them; null has none.

    In scripts without spaces each character counts as a word.
    """
    small = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when(small.rlike(_UNSPACED), F.regexp_replace(small, f"({_UNSPACED})", " $1 ")).otherwise(small)
    return F.array_remove(F.split(spaced, _NOT_WORD), "")


def run_hashes(rows: DataFrame, of: str, width: int, *keep: str | Column) -> DataFrame:
    """``keep``, the place ``at`` and the ``hash`` of each run of ``width`` words, one row each."""
    runs = F.greatest(F.size(of) - (width - 1), F.lit(0))
    zipped = F.arrays_zip(*(F.slice(of, i + 1, runs).alias(f"w{i}") for i in range(width)))
    found = rows.select(*keep, F.posexplode(zipped).alias("at", "run"))
    return found.withColumn("hash", F.xxhash64(*(F.col("run")[f"w{i}"] for i in range(width)))).drop("run")


def shingle_texts(of: str) -> Column:
    """Each run of ``SHINGLE_WORDS`` words as one string, without repeats; all words if there are fewer."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(of) - (SHINGLE_WORDS - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(of, i, SHINGLE_WORDS), " ")))


def simhash(of: str) -> Column:
    """64-bit fingerprint of an array of words: each bit is the majority of that bit in the words' hashes."""
    hashes = F.transform(of, lambda w: F.xxhash64(w))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)),
        F.struct(hashes.alias("h"), F.lit(0).cast("long").alias("bits")),
        lambda acc, bit: F.struct(acc["h"].alias("h"), acc["bits"].bitwiseOR(F.when(
            2 * F.size(F.filter(acc["h"], lambda h: F.getbit(h, bit) == 1)) > F.size(acc["h"]),
            F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))).alias("bits")),
        lambda acc: acc["bits"],
    )


def blocks(fingerprint: str) -> Column:
    """The fingerprint's ``REACH + 1`` blocks, each with its number, as strings to join on."""
    bounds = [round(i * 64 / (REACH + 1)) for i in range(REACH + 2)]
    return F.array(*(
        (F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) * (REACH + 1) + i)
        for i, (a, b) in enumerate(zip(bounds, bounds[1:]))
    ))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Items with their words, fingerprint and weighted shingles. An item without a word cannot be found.

    One of fewer than ``SHINGLE_WORDS`` words has a single shingle, all of it.
    """
    items = benchmark.select("item_id", words("text").alias("w")).where(F.size("w") > 0).distinct()
    parts = items.select("item_id", "w", F.explode(shingle_texts("w")).alias("shingle"))
    weights = parts.groupBy("shingle").agg((1 / F.count(F.lit(1))).alias("weight"))
    return parts.join(weights, "shingle").groupBy("item_id", "w").agg(
        F.collect_list(F.struct("shingle", "weight")).alias("shingles"), F.sum("weight").alias("total"),
    ).withColumn("print", simhash("w"))


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and item found in it: ``row``, ``doc_id``, ``item_id``, ``start``, ``length``, ``similarity``.

    ``start`` and ``length`` count words of the best window and ``row`` is the
    hash of ``doc_id`` and ``text``, so rows without an id are told apart. A
    null text or item holds nothing. Repeated rows and items are found once,
    and of equally similar windows the first. Texts are searched whole.
    """
    items = stored(benchmark_items(benchmark), "benchmark_items").withColumn("length", F.size("w"))
    row = F.xxhash64("doc_id", "text").alias("row")
    texts = docs.select(row, words("text").alias("w")).select("row", "w", F.size("w").alias("n"))
    found = []
    # Items shorter than a shingle are looked up whole, by runs of their own length.
    for width in sorted({min(r["length"], SHINGLE_WORDS) for r in items.select("length").distinct().collect()} or {SHINGLE_WORDS}):
        long = F.col("length") >= width if width == SHINGLE_WORDS else F.col("length") == width
        anchors = run_hashes(items.where(long), "w", width, "length").distinct()
        if anchors.count() <= BROADCAST_SHINGLES:
            anchors = F.broadcast(anchors)
        runs = run_hashes(texts, "w", width, "row", "n").withColumnRenamed("at", "pos")
        start = F.greatest(F.lit(0), F.least(F.col("pos") - F.col("at"), F.col("n") - F.col("length")))
        found.append(runs.join(anchors, "hash").select("row", start.alias("start"), "length"))
    places = stored(reduce(DataFrame.union, found).distinct(), "windows")

    texts = docs.select("doc_id", "text", row).join(places.select("row").distinct(), "row", "left_semi")
    texts = texts.select("row", "doc_id", words("text").alias("words")).dropDuplicates(["row"])
    windows = places.join(texts, "row").select("row", "doc_id", "start", "length", F.slice("words", F.col("start") + 1, F.col("length")).alias("v"))
    # Stored, or every use of a fingerprint or of the shingles below would compute them again.
    windows = stored(windows.select("row", "doc_id", "start", "length", simhash("v").alias("window_print"), shingle_texts("v").alias("have")), "window_prints")
    windows = windows.withColumn("block", F.explode(blocks("window_print")))
    blocked = items.drop("w").withColumn("block", F.explode(blocks("print")))
    near = windows.join(blocked, ["length", "block"]).where(
        F.bit_count(F.col("window_print").bitwiseXOR(F.col("print"))) <= REACH)
    covered = F.aggregate(
        F.filter("shingles", lambda s: F.array_contains(F.col("have"), s["shingle"])),
        F.lit(0.0), lambda total, s: total + s["weight"]) / F.col("total")
    checked = near.withColumn("similarity", covered).where(F.col("similarity") >= SIMILAR - 1e-9)
    best = F.max(F.struct("similarity", -F.col("start"), "length")).alias("best")
    return checked.groupBy("row", "doc_id", "item_id").agg(best).select(
        "row", "doc_id", "item_id", (-F.col("best")["col2"]).alias("start"), "best.length", "best.similarity")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with the columns they came with."""
    row = free_name(docs, "row")
    leaks = stored(leaked_items(docs, benchmark), "leaks").select(F.col("row").alias(row)).distinct()
    return docs.withColumn(row, F.xxhash64("doc_id", "text")).join(leaks, row, "left_anti").select(*quoted(docs))


def decontamination_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each benchmark item found in a document, with its place in words and how much of it is there."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    benchmark = spark.read.parquet(table_path(tables, "benchmark"))
    return leaked_items(docs, benchmark).drop("row")
