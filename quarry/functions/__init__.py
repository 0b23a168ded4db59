"""Column expressions: number parsing, JVM-compatible text handling, name keys."""

from quarry.functions.numbers import parse_decimal, parse_whole
from quarry.functions.text import (
    jvm_split,
    jvm_tokens,
    jvm_trim,
    normalize_name,
    strip_one_cr,
    utf16_length,
)

__all__ = [
    "jvm_split",
    "jvm_tokens",
    "jvm_trim",
    "normalize_name",
    "parse_decimal",
    "parse_whole",
    "strip_one_cr",
    "utf16_length",
]
