"""JSON and CSV expressions for text held in a column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Written as the null marker when parsing CSV, so that an unquoted empty
# field reads as null while a quoted empty field ("") stays an empty string.
CSV_NULL_SENTINEL = "\u0001"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json(col: Column | str, schema: T.StructType | str) -> Column:
    """Parse JSON text into a struct; malformed text gives null fields."""
    return F.from_json(_col(col), schema)


def parse_csv(col: Column | str, schema: T.StructType | str, corrupt_column: str | None = None) -> Column:
    """Parse one CSV line into a struct.

    Fields may be quoted with double quotes, a quote inside a quoted field is
    doubled.  When ``corrupt_column`` names a STRING field of ``schema``, lines
    with the wrong number of fields or a value that does not fit its type keep
    their raw text there.
    """
    options = {"escape": '"', "nullValue": CSV_NULL_SENTINEL, "mode": "PERMISSIVE"}
    if corrupt_column:
        options["columnNameOfCorruptRecord"] = corrupt_column
    if isinstance(schema, T.StructType):
        schema = schema.simpleString()[len("struct<"):-1].replace(":", " ")
    return F.from_csv(_col(col), schema, options)


def to_csv_line(*cols: Column | str) -> Column:
    """One CSV line: fields with a comma, quote or line break are quoted and
    inner quotes doubled; null is an empty field and empty text is ``""``."""
    return F.to_csv(F.struct(*[_col(c) for c in cols]), {
        "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
