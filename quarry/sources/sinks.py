"""Writers: JSON Lines, ``(key,value)`` text lines, and plain text.

Writers never replace existing output: the target folder must not exist,
so a rerun cannot silently mix with or erase an earlier result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row; null fields are left out of each object."""
    df.write.mode("errorifexists").json(path)


def pair_lines(key: Column, value: Column) -> Column:
    """``(key,value)`` text, as a pair prints on the JVM."""
    return F.format_string("(%s,%s)", key, value)


def write_text_lines(df: DataFrame, column: Column, path: str, single_file: bool = False) -> None:
    """Write one text line per row. ``single_file`` gathers the result into one task and file;
    use it only for results known to be small."""
    out = df.select(column.alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)
