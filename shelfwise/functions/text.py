"""Text column expressions: trimming, literal checks, summary cleaning, line splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by ``trim_blanks``: blank, tab and carriage return. Spark's own
# trim only removes blanks.
BLANKS = "[ \\t\\r]"

# Regular expressions for the literals accepted in export lines.
INTEGER_LITERAL = "^[+-]?[0-9]+$"
DECIMAL_LITERAL = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$"

# Summary limits of the catalog: longer text keeps its first 9990 code points and
# gets six dots; code points above U+FFFF are replaced by a marker.
SUMMARY_MAX_CHARS = 10000
SUMMARY_KEEP_CHARS = 9990
SUMMARY_ELLIPSIS = "......"
ASTRAL_MARKER = "#emoji#"
ASTRAL_PATTERN = "[\\x{10000}-\\x{10FFFF}]"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c) -> Column:
    """Remove leading and trailing blanks, tabs and carriage returns."""
    return F.regexp_replace(col_of(c), f"^{BLANKS}+|{BLANKS}+$", "")


def trim_whitespace(c) -> Column:
    """Remove leading and trailing blanks, tabs, carriage returns and line feeds."""
    return F.regexp_replace(col_of(c), "^[ \\t\\r\\n]+|[ \\t\\r\\n]+$", "")


def is_integer_literal(c) -> Column:
    return F.coalesce(col_of(c).rlike(INTEGER_LITERAL), F.lit(False))


def is_decimal_literal(c) -> Column:
    return F.coalesce(col_of(c).rlike(DECIMAL_LITERAL), F.lit(False))


def int_or_null(c) -> Column:
    """The 32-bit integer written in a literal, or null when it is not one."""
    c = col_of(c)
    return F.when(is_integer_literal(c), c.try_cast("int"))


def bigint_or_null(c) -> Column:
    c = col_of(c)
    return F.when(is_integer_literal(c), c.try_cast("bigint"))


def double_or_null(c) -> Column:
    c = col_of(c)
    return F.when(is_decimal_literal(c), c.try_cast("double"))


def drop_trailing_separators(c, separator_regex: str) -> Column:
    """Remove trailing empty fields, the way Java's ``String.split`` drops them."""
    return F.regexp_replace(col_of(c), f"({separator_regex})+$", "")


def truncate_summary(c) -> Column:
    """Cut text longer than 10000 code points to 9990 code points plus six dots."""
    c = col_of(c)
    return F.when(F.length(c) > SUMMARY_MAX_CHARS,
                  F.concat(F.substring(c, 1, SUMMARY_KEEP_CHARS), F.lit(SUMMARY_ELLIPSIS))
                  ).otherwise(c)


def mask_astral(c) -> Column:
    """Replace every code point above U+FFFF (emoji, rare CJK) by ``#emoji#``."""
    return F.regexp_replace(col_of(c), ASTRAL_PATTERN, ASTRAL_MARKER)


def clean_summary(c) -> Column:
    """Truncate first and mask second, the order the catalog has always used."""
    return mask_astral(truncate_summary(c))
