"""Small helpers for jobs that add columns of their own to a caller's table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if the table has a column called that already (case ignored)."""
    return f"{name}_{uuid.uuid4().hex[:8]}" if name.lower() in {c.lower() for c in df.columns} else name


def quoted(df: DataFrame) -> list[str]:
    """The columns of ``df`` as selectable names, also where a name holds a dot."""
    return [f"`{c.replace('`', '``')}`" for c in df.columns]
