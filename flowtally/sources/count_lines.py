"""Parser for partial word counts in `word<TAB>count` format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions.numbers import parse_integer
from flowtally.functions.text import strip


def parse_counts(lines: DataFrame) -> DataFrame:
    """Parse each valid line into `word` and `count` columns.

    Each line is stripped and split on the first tab. Lines without a tab, or whose remainder is
    not a single integer, are skipped.
    """
    parts = F.split(strip("line"), "\t", 2)
    return (
        lines.select(parts.alias("pieces"))
        .select(
            F.get("pieces", 0).alias("word"),
            parse_integer(strip(F.get("pieces", 1))).alias("count"),
        )
        .where(F.col("count").isNotNull())
    )
