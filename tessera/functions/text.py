"""String expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_text(col: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping every empty token.

    ``'a  b'`` split on one space gives ``['a', '', 'b']`` and an empty line
    gives ``['']``; the separator is matched literally, not as a pattern.
    """
    return F.split(_col(col), re.escape(sep), -1)


def join_fields(sep: str, *cols: Column | str) -> Column:
    """Convert the columns to text and join them with ``sep`` (nulls skipped)."""
    return F.concat_ws(sep, *[_col(c).cast("string") for c in cols])


def strip_pattern(col: Column | str, pattern: str) -> Column:
    """Delete every match of a regular expression."""
    return F.regexp_replace(_col(col), pattern, "")


def prefix(col: Column | str, n: int) -> Column:
    """The first ``n`` characters."""
    return F.substring(_col(col), 1, n)


def escape_lines(col: Column | str) -> Column:
    """Text on one line: backslashes doubled, line feeds as ``\\n`` and carriage returns as ``\\r``."""
    c = F.replace(_col(col), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(c, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def unescape_lines(col: Column | str) -> Column:
    """The text that :func:`escape_lines` was given."""
    def breaks(part):
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    return F.array_join(F.transform(split_text(col, "\\\\"), breaks), "\\")


def cast_to(col: Column | str, data_type: str) -> Column:
    """Cast that yields null instead of failing on dirty input.

    ``'binary_utf8'`` encodes text as UTF-8 bytes and ``'string'`` on binary
    decodes UTF-8.
    """
    c = _col(col)
    if data_type == "binary_utf8":
        return F.encode(c, "UTF-8")
    return F.try_cast(c, data_type) if hasattr(F, "try_cast") else c.try_cast(data_type)


def format_percent_units(hundredths: Column | str) -> Column:
    """Write a percentage held in hundredths of a percent as text.

    ``2500`` gives ``'25.0%'``, ``3333`` gives ``'33.33%'`` and ``0`` gives
    ``'0.0%'``: plain decimals, trailing zeros dropped but one decimal kept.
    """
    units = _col(hundredths).cast("long")
    text = F.format_string("%d.%02d", F.floor(units / 100).cast("long"), F.pmod(units, F.lit(100)))
    trimmed = F.regexp_replace(text, "0+$", "")
    return F.concat(F.regexp_replace(trimmed, r"\.$", ".0"), F.lit("%"))
