"""Strict number parsing and validation of numeric columns.

Spark's casts ignore padding and accept strings such as '1d' or 'Infinity'. Input files must match
the stricter patterns below, which give the same result whether or not ANSI mode is enabled.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]++"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def whole(pattern: str) -> str:
    """Anchor a pattern at both ends. A '$' would also match before a trailing line separator."""
    return rf"\A(?:{pattern})\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier.

    Expressions over dozens of columns are written as SQL strings in this package, because building
    them from Column objects takes thousands of calls into the JVM.
    """
    return "`" + name.replace("`", "``") + "`"


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; return null if invalid or out of range."""
    return F.when(text.rlike(whole(INTEGER_PATTERN)), text.try_cast("bigint"))


def is_finite(value: Column) -> Column:
    """Return whether the value is finite: false for null, NaN and positive or negative infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def all_finite(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return whether all the given numeric columns are finite in each row; never null."""
    dtypes = dict(df.dtypes)
    conditions = [f"{quoted(name)} IS NOT NULL" for name in columns]
    conditions += [
        f"abs({quoted(name)}) < double('inf')"
        for name in columns
        if dtypes[name] in ("double", "float")
    ]
    return F.expr(" AND ".join(conditions) or "true")


def array_of(columns: Sequence[str], element_type: str = "double") -> Column:
    """Combine the given columns into an array of `element_type`."""
    elements = ", ".join(f"CAST({quoted(name)} AS {element_type})" for name in columns)
    return F.expr(f"CAST(array({elements}) AS array<{element_type}>)")


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as one JSON string and constant-folded there."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return numerator / denominator, or NaN if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(float("nan")))


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function. Extreme margins saturate to exactly 0 or 1."""
    return 1.0 / (1.0 + F.exp(-margin))
