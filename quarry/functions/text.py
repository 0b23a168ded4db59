"""Text expressions that reproduce JVM string semantics on Spark columns.

The jobs were specified against ``String.split``, ``String.length`` and
``String.trim``. Spark's own ``split``, ``length`` and ``trim`` differ on
trailing empty fields, characters above U+FFFF and tabs, so these helpers
spell the JVM behaviour out with built-in expressions (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jvm_tokens(c) -> Column:
    """Space tokens of a line as ``line.split(" ")`` gives them.

    An empty line has one empty token, a line of only spaces has none;
    otherwise trailing spaces are dropped and every single space separates,
    so a run of k spaces inside or at the start yields k-1 empty tokens. Only
    U+0020 separates: tabs and punctuation stay inside tokens.
    """
    c = _col(c)
    trimmed = F.rtrim(c)
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def jvm_split(c, sep: str = ",") -> Column:
    """``line.split(sep)`` for a one-character literal separator.

    Trailing empty fields are dropped, so a line of only separators has no
    field, while an empty line keeps its single empty field, as on the JVM.
    """
    c = _col(c)
    quoted = _regex_quote(sep)
    stripped = F.regexp_replace(c, f"(?:{quoted})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def split_all(c, sep: str = ",") -> Column:
    """Split on every occurrence of a literal separator, keeping all empty fields."""
    return F.split(_col(c), _regex_quote(sep), -1)


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)


def utf16_length(c) -> Column:
    """Length in UTF-16 code units, as ``String.length``: a character above U+FFFF counts 2."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("bigint")


# Characters ``String.trim`` removes: everything at or below U+0020.
_JVM_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def jvm_trim(c) -> Column:
    """``String.trim``: remove every character at or below U+0020 from both ends."""
    return F.regexp_replace(_col(c), _JVM_TRIM, "")


def strip_one_cr(c) -> Column:
    """Drop one trailing carriage return left by Windows line ends."""
    return F.regexp_replace(_col(c), "\r\\z", "")


def normalize_name(c) -> Column:
    """Name key: white space removed at both ends, every letter upper-cased."""
    return F.upper(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))
