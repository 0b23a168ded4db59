"""Sliding event-time windows built from panes.

A window of length L sliding by S (L a multiple of S) is the union of L/S
consecutive panes of length S. Counting per (pane, key) first and expanding
each pane count into the L/S windows that contain it gives the same counts as
expanding every event, but the expansion then runs over aggregated rows
instead of raw events: the pane aggregate's partial step has already shrunk a
hot key to one row per task and pane.

Window starts are multiples of S since the epoch, as ``window()`` places them.
Times are handled as epoch microseconds, so panes and windows are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = 1_000_000


def pane_start(ts: Column, slide_seconds: int) -> Column:
    """Start of the pane holding ``ts``, in epoch seconds (floor, also before 1970)."""
    micros = F.unix_micros(ts)
    width = slide_seconds * MICROS
    return ((micros - F.pmod(micros, F.lit(width))) / MICROS).cast("bigint")


def window_starts(pane: Column, length_seconds: int, slide_seconds: int) -> Column:
    """Starts (epoch seconds) of the windows that contain the pane starting at ``pane``."""
    if length_seconds % slide_seconds:
        raise ValueError("window length must be a multiple of the slide")
    return F.sequence(pane - (length_seconds - slide_seconds), pane, F.lit(slide_seconds).cast("bigint"))


def expand_panes(panes: DataFrame, length_seconds: int, slide_seconds: int, pane_col: str = "pane") -> DataFrame:
    """Each pane row repeated once per window containing it, with ``window_start`` in seconds."""
    return panes.withColumn(
        "window_start", F.explode(window_starts(F.col(pane_col), length_seconds, slide_seconds))
    )


def window_bounds(start_seconds: Column, length_seconds: int) -> list[Column]:
    """``window_start`` and ``window_end`` timestamps for a start in epoch seconds."""
    return [
        F.timestamp_seconds(start_seconds).alias("window_start"),
        F.timestamp_seconds(start_seconds + length_seconds).alias("window_end"),
    ]
