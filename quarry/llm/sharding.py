"""Dealing documents into shards of equal row counts that keep equal texts together.

Documents with equal texts are linked. Every document starts in a shard given
by a hash. In each round the linked documents see where most of their
neighbours are and move there, as far as the shard still has room for linked
documents: its quota is shared out among all that want to enter. Documents
without links then fill the shards up, so that the counts differ by one at
most.

A text with more copies than a shard has rows cannot stay in one place. Its
copies are cut into parts that nearly fill a shard, and each part moves as a
group of its own.

A round aggregates the members per group and shard before it shuffles and
joins one decision per group back to the linked documents alone. Rows are
numbered within buckets of even size, never over a whole shard or table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import stored, table_path

SHARDS = 24
ROUNDS = 8
# Share of a shard that the copies of one text may fill together.
PART = 0.9
# Buckets that each shard is numbered in.
BUCKETS = 1024

_UNIT = 1 << 30


def _part(key: str, n, salt: int):
    """A whole number below ``n`` that depends on the row's key only."""
    return F.pmod(F.xxhash64(key, F.lit(salt)), n)


def propagate_shards(members: DataFrame, shards: int, room: int, rounds: int = ROUNDS) -> DataFrame:
    """Move ``members`` (``row``, ``link``, ``shard``) of a link into common shards with at most about ``room`` each.

    Each round only moves documents to the shard that holds most of their
    link, so links get shorter; it ends when nobody wants to move or no shard
    that is wanted has room.
    """
    members = stored(members, "members")
    for round_ in range(rounds):
        counts = stored(members.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n")), "link_shards")
        loads = dict(counts.groupBy("shard").agg(F.sum("n")).collect())
        free = {s: max(0, room - loads.get(s, 0)) for s in range(shards)}
        # A full shard keeps what it has, and still attracts nobody.
        roomy = F.col("shard").isin([s for s in free if free[s]])
        best = F.max(F.when(roomy, F.struct("n", _part("link", _UNIT, 1).bitwiseXOR(F.col("shard")), "shard"))).alias("best")
        targets = counts.groupBy("link").agg(best, F.sum("n").alias("all"), F.max("n").alias("most"))
        targets = stored(
            targets.where("best is not null and best.n < all and 2 * best.n >= most")
            .select("link", F.col("best.shard").alias("target"), (F.col("all") - F.col("best.n")).alias("movers")), "targets")
        wanted = dict(targets.groupBy("target").agg(F.sum("movers")).collect())
        if not wanted:
            break
        quota = [int(_UNIT * min(1.0, free[s] / wanted[s])) if s in wanted else 0 for s in range(shards)]
        admitted = _part("row", _UNIT, 2 + round_) < F.element_at(F.array(*map(F.lit, quota)), F.col("target") + 1)
        members = stored(members.join(targets.select("link", "target"), "link", "left").select(
            "row", "link", F.when(F.coalesce(admitted, F.lit(False)), F.col("target")).otherwise(F.col("shard")).alias("shard")),
            "members")
    return members


def numbered(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` with ``place``, counting from 0 within each ``shard``, those with ``linked`` first."""
    rows = rows.withColumn("bucket", F.when(F.col("linked"), 0).otherwise(BUCKETS) + _part("row", BUCKETS, 99))
    sizes = rows.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")
    starts = F.broadcast(sizes.select("shard", "bucket", before.alias("before")))  # at most 2 * BUCKETS rows a shard
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("row")) - 1
    return rows.withColumn("within", within).join(starts, ["shard", "bucket"]).withColumn(
        "place", F.col("before") + F.col("within")).drop("bucket", "within", "before")


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 8 for the id. Shards differ by one
    row at most, and slots count from 0 in each. A null text has no links;
    empty texts are equal to each other. Repeated rows each get a slot.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64("doc_id", "text").alias("row"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text", F.octet_length(text))).alias("copy_of"),
    ), "documents")
    total = rows.count()
    share = max(1, total // shards)

    copies = rows.where("copy_of is not null").groupBy("copy_of").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    part = F.floor(_part("row", _UNIT, 0) / _UNIT * F.col("copies") / max(2, int(PART * share)))
    linked = rows.join(copies, "copy_of").select("row", F.xxhash64("copy_of", part).alias("link"))
    members = linked.distinct().withColumn("shard", _part("row", shards, 1).cast("int"))
    moved = propagate_shards(members, shards, share).select("row", F.col("shard").alias("found"))
    dealt = rows.join(moved, "row", "left").select(
        "doc_id", "size", "text_crc32", "row", F.col("found").isNotNull().alias("linked"),
        F.coalesce("found", _part("row", shards, 1).cast("int")).alias("shard"))
    placed = stored(numbered(dealt, shards), "places")
    return _level(placed, shards, total)


def _level(placed: DataFrame, shards: int, total: int) -> DataFrame:
    """Hand the rows beyond each shard's exact share to the shards that lack some."""
    have = dict(placed.groupBy("shard").agg(F.count(F.lit(1))).collect())
    goal = [total // shards + (s < total % shards) for s in range(shards)]
    over, lack, spare, ends = [], [], 0, []
    for s in range(shards):
        over.append(spare - goal[s])
        spare += max(0, have.get(s, 0) - goal[s])
        lack.append(have.get(s, 0) - (ends[-1] if ends else 0))
        ends.append((ends[-1] if ends else 0) + max(0, goal[s] - have.get(s, 0)))
    of = lambda values, at: F.element_at(F.array(*(F.lit(v).cast("long") for v in values)), at + 1)
    stays = F.col("place") < of(goal, F.col("shard"))
    turn = of(over, F.col("shard")) + F.col("place")
    taker = F.size(F.filter(F.array(*(F.lit(e).cast("long") for e in ends)), lambda end: end <= turn))
    moved = placed.withColumn("to", F.when(stays, F.col("shard")).otherwise(taker))
    slot = F.when(stays, F.col("place")).otherwise(of(lack, F.col("to")) + turn)
    return moved.select("doc_id", "size", "text_crc32", F.col("to").alias("shard"), slot.alias("slot"))


def balanced_shards_job(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and slot of every document, with row counts that differ by one at most."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return balanced_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
