"""Field splitting, trimming and strict number parsing.

All helpers return Column expressions, so they run inside whole-stage
codegen with no Python in the execution path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters U+0000..U+0020, the set Java's String.trim removes.
_CONTROL_CHARS = "".join(chr(i) for i in range(0x21))

# Token separators for free text: space, tab, newline, carriage return, form feed.
_TEXT_TOKEN = r"[^ \t\n\r\f]+"

# Ends with \z, as $ would also match before a final line break.
_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are worked out once per row.

    The optimizer copies the expression of a plain column into every filter and
    column that uses it, which for parsed text can cost many times the parsing.
    It leaves columns that come out of an array of rows as they are.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def split_fields(c: Column | str, sep: str) -> Column:
    """Split on a one-character separator and drop trailing empty fields.

    Empty fields between separators are kept; an empty line, or one made only
    of separators, has no fields at all.  ``sep`` must be a single character.
    Parsers that need only a few fields should prefer ``field_count`` and
    ``nth_field``, which do not build the array.
    """
    if len(sep) != 1:
        raise ValueError("sep must be one character")
    klass = "[" + ("\\" + sep if sep in "]\\^-" else sep) + "]"
    stripped = F.rtrim(_col(c), F.lit(sep))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, klass, -1)
    )


def field_count(c: Column | str, sep: str) -> Column:
    """Number of fields after splitting on ``sep`` and dropping trailing
    empty fields (0 for an empty line or one made only of separators)."""
    stripped = F.rtrim(_col(c), F.lit(sep))
    seps = F.length(stripped) - F.length(F.replace(stripped, F.lit(sep), F.lit("")))
    return F.when(stripped == "", F.lit(0)).otherwise(seps + 1)


def nth_field(c: Column | str, sep: str, i: int, count: Column) -> Column:
    """Field ``i`` (0-based) of ``c`` split on ``sep``, or NULL when
    ``count`` (see ``field_count``) says the line has no such field.

    Two prefix scans with ``substring_index``; no regex and no array, so the
    expression stays cheap even when the optimizer copies it into filters.
    """
    c = _col(c)
    value = F.substring_index(F.substring_index(c, sep, i + 1), sep, -1)
    return F.when(count > i, value)


def field(fields: Column, i: int) -> Column:
    """The i-th (0-based) field, or NULL when the array is shorter."""
    return F.get(fields, i)


def strip_control(c: Column | str) -> Column:
    """Remove characters up to U+0020 (spaces, tabs, CR, LF) at both ends."""
    return F.trim(_col(c), F.lit(_CONTROL_CHARS))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty after strip_control."""
    return strip_control(c) == ""


def parse_int(c: Column | str, pattern: str = _INTEGER) -> Column:
    """Strict 32-bit integer: optional sign and ASCII digits only, else NULL."""
    c = _col(c)
    return F.when(c.rlike(pattern), c.try_cast("int"))


def parse_long(c: Column | str, pattern: str = _INTEGER) -> Column:
    """Strict 64-bit integer: optional sign and ASCII digits only, else NULL."""
    c = _col(c)
    return F.when(c.rlike(pattern), c.try_cast("bigint"))


def tokens(c: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, CR, LF and form feed."""
    return F.regexp_extract_all(_col(c), F.lit(_TEXT_TOKEN), 0)


def display_number(c: Column | str, places: int = 2) -> Column:
    """A ratio or share as text with ``places`` decimals (half-even rounding,
    so 0.625 shows as 0.62; thousands separators), for presentation only;
    reports keep exact doubles."""
    return F.format_number(_col(c).cast("double"), places)
