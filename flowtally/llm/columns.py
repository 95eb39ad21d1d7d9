"""Column expressions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def find_all(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide a non-negative value using exact integer division."""
    return F.call_function("div", value.cast("long"), F.lit(divisor).cast("long"))


def ceil_div(value: Column, divisor: Column | int) -> Column:
    return floor_div(value + divisor - 1, divisor)


def explode_range(stop: Column) -> Column:
    """Generate one row per integer from 0 to `stop` - 1, or no rows if `stop` is not positive."""
    return F.explode(F.when(stop > 0, F.sequence(F.lit(0), stop - 1)))
