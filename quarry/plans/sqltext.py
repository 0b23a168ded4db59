"""Building blocks for the result SQL kept beside each job.

The SQL constants state, in plain SQL over tables registered under their own
names, what each job returns; the tests run them on DuckDB and compare. These
snippets spell the shared parsing rules once, in the same terms as
``quarry.functions``.
"""

from quarry.functions.numbers import DECIMAL_TEXT, WHOLE_TEXT

# White space trimmed around numbers before the cast, as the pattern allows it.
WS_SQL = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def decimal_sql(col: str) -> str:
    """SQL of ``parse_decimal``: a double, or null for text that is not a decimal number."""
    return (
        f"(CASE WHEN regexp_matches({col}, '{DECIMAL_TEXT}') "
        f"THEN TRY_CAST(trim({col}, {WS_SQL}) AS DOUBLE) END)"
    )


def whole_sql(col: str) -> str:
    """SQL of ``parse_whole``: a 32-bit integer, or null."""
    return (
        f"(CASE WHEN regexp_matches({col}, '{WHOLE_TEXT}') "
        f"THEN TRY_CAST(trim({col}, {WS_SQL}) AS INTEGER) END)"
    )


def late_sql(col: str) -> str:
    """1 when the parsed delay is above zero, 0 when at or below, null when unknown."""
    d = decimal_sql(col)
    return f"(CASE WHEN {d} > 0 THEN 1 WHEN {d} <= 0 THEN 0 END)"


def tokens_sql(col: str) -> str:
    """SQL of ``jvm_tokens``: space tokens as ``String.split(" ")`` gives them."""
    return (
        f"(CASE WHEN {col} = '' THEN [''] WHEN rtrim({col}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({col}, ' '), ' ') END)"
    )
