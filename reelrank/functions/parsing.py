"""Text parsing expressions for the `::`-delimited catalog and rating files.

Everything here is a Spark ``Column`` built from built-in functions, so parsing
stays in the JVM and is vectorised by whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEP = "::"

# These end in \z, as $ also matches before a final line break.
# Digits only, ASCII: no sign, no spaces, no decimal mark.
PLAIN_INTEGER = r"^[0-9]+\z"
# An optionally signed ASCII integer.
SIGNED_INTEGER = r"^-?[0-9]+\z"
# An optionally signed decimal number with '.' as the decimal mark.
SIGNED_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def strip_line(line: Column, leading: str, trailing: str) -> Column:
    """Remove runs of the ``leading`` characters at the start and ``trailing`` at the end.

    Both arguments are regex character-class bodies, for example ``" \\t"``.
    """
    return F.regexp_replace(line, f"^[{leading}]+|[{trailing}]+\\z", "")


def split_fixed(text: Column, n: int) -> list[Column]:
    """Split at the first ``n - 1`` separators into exactly ``n`` fields.

    Missing fields are the empty string; further separators stay in the last field.
    """
    parts = F.split(text, FIELD_SEP, n)
    return [F.coalesce(F.get(parts, i), F.lit("")) for i in range(n)]


def is_decimal_integer(text: Column, signed: bool = False) -> Column:
    """True when ``text`` is an ASCII decimal integer that fits a 64-bit long."""
    pattern = SIGNED_INTEGER if signed else PLAIN_INTEGER
    return F.coalesce(
        F.regexp_like(text, F.lit(pattern)) & text.try_cast("bigint").isNotNull(),
        F.lit(False),
    )


def is_decimal_number(text: Column) -> Column:
    """True when ``text`` is a signed decimal number with '.' as its mark."""
    return F.coalesce(
        F.regexp_like(text, F.lit(SIGNED_DECIMAL)) & text.try_cast("double").isNotNull(),
        F.lit(False),
    )
