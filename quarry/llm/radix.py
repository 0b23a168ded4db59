"""Ranking all rows of a table by a distributed radix sort, last digit first.

The key columns are joined to one composite number, and each pass sorts by one
digit of it. A pass is a counting sort: rows are counted per digit and chunk
of neighbouring rows, running totals of these counts say where each digit of
each chunk begins in the new order, and a row's place there is that plus its
number among the chunk's rows with the same digit. Passes are stable, so after
the last one the rows are in order and a row's place is its rank.

No task sees more than a chunk of one digit, however many rows share it, and
each pass is stored: a lost executor costs at most the current pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.frames import free_name, quoted
from quarry.session import stored

DIGIT_BITS = 12
CHUNK_ROWS = 8192


def composite_key(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> tuple[list[tuple[Column, int]], int]:
    """Non-negative numbers of at most 63 bits that order the rows, least significant first, and the number of rows.

    ``keys`` are whole-number columns, the most significant first, each with
    whether it falls. Nulls come after all values.
    """
    ends = [f(F.col(c)).alias(f"{name}{i}") for i, (c, _) in enumerate(keys) for name, f in (("low", F.min), ("high", F.max), ("n", F.count))]
    found = df.agg(F.count(F.lit(1)).alias("rows"), *ends).first()
    parts = []
    for i, (name, falls) in reversed(list(enumerate(keys))):
        low, high, column = found[f"low{i}"] or 0, found[f"high{i}"] or 0, F.col(name).cast("long")
        if high - low < 1 << 63:
            numbers = [(F.lit(high) - column if falls else column - F.lit(low), (high - low).bit_length())]
        else:  # the difference needs more than a long: the halves are parts of their own
            halves = [(column.bitwiseAND(F.lit(0xFFFFFFFF)), 0, 0xFFFFFFFF), (F.shiftright(column, 32), -1 << 31, (1 << 31) - 1)]
            numbers = [(F.lit(b) - h if falls else h - F.lit(a), 32) for h, a, b in halves]
        parts += [(F.coalesce(n, F.lit(0)), bits) for n, bits in numbers if bits]
        if found[f"n{i}"] < found["rows"]:
            parts.append((F.col(name).isNull().cast("long"), 1))
    packed: list[tuple[Column, int]] = []
    for number, bits in parts:
        if packed and packed[-1][1] + bits <= 63:
            below, used = packed[-1]
            packed[-1] = (below.bitwiseOR(F.shiftleft(number, used)), used + bits)
        else:
            packed.append((number, bits))
    return packed, found["rows"]


def radix_ranked(df: DataFrame, keys: Sequence[tuple[str, bool]], rank: str = "rank") -> tuple[DataFrame, int]:
    """``df`` with each row's place in the order of ``keys``, from 1 without gaps, and the number of rows.

    ``keys`` as for ``composite_key``. Rows with equal keys are ranked in an
    arbitrary order that does not change from one read of the result to the
    next. An empty table stays empty.
    """
    place, chunk, digit, at = (free_name(df, name) for name in ("place", "chunk", "digit", "starts_at"))
    numbers, rows = composite_key(df, keys)
    in_chunks = F.floor(F.col(place) / CHUNK_ROWS)
    # Before the first pass any order will do, once it is written down.
    spread = stored(df.withColumn(place, F.monotonically_increasing_id()), "digit_pass").withColumn(chunk, in_chunks)
    passes = [(number, shift) for number, bits in numbers for shift in range(0, bits, DIGIT_BITS)] or [(F.lit(0).cast("long"), 0)]
    for number, shift in passes:
        dealt = spread.withColumn(digit, F.shiftright(number, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)))
        counts = dealt.groupBy(digit, chunk).agg(F.count(F.lit(1)).alias("n"))
        starts = _starts(stored(counts, "digit_counts"), digit, chunk, at)
        within = F.row_number().over(Window.partitionBy(digit, chunk).orderBy(place)) - 1
        moved = dealt.withColumn(place, within).join(starts, [digit, chunk])
        moved = moved.select(*quoted(df), (F.col(at) + F.col(place)).alias(place))
        spread = stored(moved, "digit_pass").withColumn(chunk, in_chunks)
    return spread.select(*quoted(df), (F.col(place) + 1).alias(rank)), rows


def _starts(counts: DataFrame, digit: str, chunk: str, at: str) -> DataFrame:
    """Where each digit of each chunk begins: after all lower digits, and the same digit in earlier chunks."""
    totals = counts.groupBy(digit).agg(F.sum("n").alias("n"))
    # One row for each digit, so at most 2 ** DIGIT_BITS of them.
    lower = totals.select(digit, (F.sum("n").over(Window.orderBy(digit)) - F.col("n")).alias("lower"))
    earlier = F.sum("n").over(Window.partitionBy(digit).orderBy(chunk)) - F.col("n")
    return counts.select(digit, chunk, earlier.alias(at)).join(lower, digit).select(digit, chunk, (F.col(at) + F.col("lower")).alias(at))
