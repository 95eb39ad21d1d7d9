"""Text normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space, which ends at U+3000, and the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WORD_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]+"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or contains only spaces."""
    return F.ltrim(text) == ""


def fold_case(text: Column, case_sensitive: bool = False) -> Column:
    """Lowercase the text using full Unicode rules, unless `case_sensitive` is set."""
    return text if case_sensitive else F.lower(text)


def words(text: Column | str) -> Column:
    """Split the text on whitespace into an array of non-empty tokens."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def split_on_spaces(text: Column | str) -> Column:
    """Split the text on single spaces, keeping empty tokens."""
    return F.split(text, " ", -1)
