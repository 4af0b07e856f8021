"""Line breaks in text, written so that a line of a CSV file is always one whole record.

A file can then be split between tasks at any line. Each backslash starts a
two-character code: ``\\b`` for a backslash, ``\\n`` for a line feed, ``\\r`` for a
carriage return. Text without those three characters stays as it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F, types as T

# Backslashes are coded first and decoded last, so that no code is read as part of another.
CODES = (("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r"))


def _in_strings(df: DataFrame, pairs: tuple[tuple[str, str], ...]) -> DataFrame:
    def replaced(field: T.StructField) -> Column:
        column = F.col(f"`{field.name}`")
        if not isinstance(field.dataType, T.StringType):
            return column
        return reduce(lambda c, p: F.replace(c, F.lit(p[0]), F.lit(p[1])), pairs, column).alias(field.name)
    return df.select(*map(replaced, df.schema.fields))


def coded_breaks(df: DataFrame) -> DataFrame:
    """``df`` with the line breaks and backslashes of its string columns as codes."""
    return _in_strings(df, CODES)


def restored_breaks(df: DataFrame) -> DataFrame:
    """The text that :func:`coded_breaks` was given."""
    return _in_strings(df, tuple((code, text) for text, code in reversed(CODES)))
