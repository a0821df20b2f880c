"""Column expressions built only from Spark's JVM functions.

They stay inside whole-stage code generation: no Python runs per row.
"""

from tessera.functions.arrays import manhattan, pluck_first
from tessera.functions.numeric import (
    ratio_half_up_decimal,
    ratio_half_up_double,
    ratio_half_up_units,
    round_to,
    safe_divide,
)
from tessera.functions.structured import parse_csv, parse_json, to_csv_line
from tessera.functions.temporal import days_between, epoch_ms_to_day, epoch_seconds_year, parse_offset
from tessera.functions.text import (
    cast_to,
    format_percent_units,
    join_fields,
    prefix,
    split_text,
    strip_pattern,
)

__all__ = [
    "cast_to", "days_between", "epoch_ms_to_day", "epoch_seconds_year", "format_percent_units",
    "join_fields", "manhattan", "parse_csv", "parse_json", "parse_offset", "pluck_first", "prefix",
    "ratio_half_up_decimal", "ratio_half_up_double", "ratio_half_up_units", "round_to",
    "safe_divide", "split_text", "strip_pattern", "to_csv_line",
]
