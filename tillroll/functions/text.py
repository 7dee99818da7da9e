"""Text cleaning expressions for the string columns of invoice lines.

Two rules, applied to every string column:

* *strip* removes leading and trailing white space;
* *delete* removes every character that is not a Unicode letter (category L),
  number (category N, so ``½`` stays), underscore or white space.

White space here is the Unicode White_Space property plus the four
information separators U+001C..U+001F, which is what a Python ``str`` treats
as space.  Java's ``\\s`` and ``trim`` know only ASCII, so the class is spelled
out.  The two profiles differ only in order: the dashboard strips and then
deletes (``" CAFÉ_1 &"`` gives ``"CAFÉ_1 "``), the batch job deletes and then
strips (``"CAFÉ_1"``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode White_Space code points, and U+001C..U+001F, as a regex class body:
# U+0009..U+000D, U+001C..U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE_CLASS = (
    r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

# Everything that is not a letter, number, underscore or white space.
SYMBOL_PATTERN = r"[^\p{L}\p{N}_" + WHITE_SPACE_CLASS + "]"

# The same characters one by one, for trimming: that looks at the ends of a text only.
WHITE_SPACE = "".join(
    chr(code)
    for first, last in (
        (0x9, 0xD), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
        (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000),
    )
    for code in range(first, last + 1)
)

PROFILES = ("dashboard", "batch")


def strip_padding(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITE_SPACE))


def delete_symbols(c: Column) -> Column:
    return F.regexp_replace(c, SYMBOL_PATTERN, "")


def clean_text_column(c: Column, profile: str) -> Column:
    """One column cleaned in the order of ``profile``; null stays null."""
    if profile == "dashboard":
        return delete_symbols(strip_padding(c))
    if profile == "batch":
        return strip_padding(delete_symbols(c))
    raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def clean_text(df: DataFrame, profile: str, columns: list[str] | None = None) -> DataFrame:
    """Clean ``columns`` (default: every string column) in one projection."""
    cols = string_columns(df) if columns is None else list(columns)
    if not cols:
        return df
    return df.withColumns({c: clean_text_column(F.col(c), profile) for c in cols})
