"""Parsers for raw meter fields. Malformed values become null and never raise, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from kerbside.schemas import DOUBLE, INT, TEXT, TIME

# Spark's casts also accept "NaN", "1d", tabs and date-only strings, so validate the format before casting.
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_WHOLE_AND_FRACTION_PATTERN = r"\A *[+-]?\d+(?:\.\d*)? *\z"
_FRACTION_ONLY_PATTERN = r"\A *[+-]?\.\d+ *\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_text(column: str) -> Column:
    """Return the string unchanged, or null if it is empty."""
    return F.expr(f"CASE WHEN {column} <> '' THEN {column} END")


def parse_double(column: str) -> Column:
    """Parse a double from ASCII digits with an optional sign, decimal point, exponent and surrounding spaces."""
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast({column} AS DOUBLE) END"
    )


def parse_int(column: str) -> Column:
    """Parse a 32-bit integer, truncating any fractional part, so ``1.9`` becomes 1."""
    return F.expr(f"""CASE
        WHEN {column} RLIKE r'{_WHOLE_AND_FRACTION_PATTERN}' THEN try_cast(substring_index({column}, '.', 1) AS INT)
        WHEN {column} RLIKE r'{_FRACTION_ONLY_PATTERN}' THEN 0 END""")


def parse_time(column: str) -> Column:
    """Parse a valid wall-clock timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``."""
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({column} AS TIMESTAMP_NTZ) END"
    )


_PARSERS = {TEXT: parse_text, DOUBLE: parse_double, INT: parse_int, TIME: parse_time}


def parse_column(column: str, data_type: DataType) -> Column:
    return _PARSERS[data_type](column)
