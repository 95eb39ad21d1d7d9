"""Parse headerless CSV lines into typed rows.

A layout maps column names, in field order, to 'int', 'bigint', 'double' or 'string'. Missing,
empty and unparsable fields become null without affecting other fields. 'NaN' parses as NaN in
double columns, strings are kept verbatim, and extra fields are dropped. Parsing also works on
streaming DataFrames.

Double quotes are literal characters unless `quotes` is set. In that case, a quoted field may
contain commas, and a backslash inside it escapes a quote or another backslash.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.numbers import NUMBER_PATTERN, literal_array, quoted, whole
from flowtally.functions.text import is_blank

Layout = Mapping[str, str]

# Fast-path patterns for fields that are always valid and that Spark's CSV parser reads as specified
# above. The parser treats U+0000 and U+FFFF as special characters even with quoting disabled.
_PLAIN_FIELD = {
    "int": r"[0-9]{1,9}+",
    "bigint": r"[0-9]{1,18}+",
    "double": r"[0-9]{1,18}+\.?+[0-9]{0,18}+",
    "string": r'[^,"\\\x{0}\x{ffff}]++',
}
_QUOTED_FIELD = r'"(?:[^"\\]++|\\(?s:.))*+"'
_NEXT_FIELD = rf"\G({_QUOTED_FIELD}|[^,]*+),"


def layout_to_ddl(layout: Layout) -> str:
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in layout.items()
    )


def field_count(line: Column | str = "line", quotes: bool = False) -> Column:
    """Count the fields in a line: the number of comma delimiters plus one."""
    if quotes:
        return F.size(_split_raw_fields(line))
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1


def extract_field(position: int, quotes: bool = False) -> Column:
    """Extract the field at a 1-based position without parsing the rest of the line.

    Returns null if the field is missing or empty.
    """
    if quotes:
        return F.nullif(
            F.get(_extract_leading_fields(position, quotes), position - 1), F.lit("")
        )
    return F.expr(f"nullif(split_part(line, ',', {position}), '')")


def parse_lines(lines: DataFrame, layout: Layout, quotes: bool = False) -> DataFrame:
    """Parse non-blank lines and append the layout's typed columns to the input columns.

    Nearly all lines match the fast-path patterns and go directly to Spark's CSV parser, which is
    several times faster than casting each field. The remaining lines are split first: string
    columns come from the split fields, and only valid numbers are passed to the parser.
    """
    width = len(layout)
    fallback_fields = F.when(
        ~_is_plain(layout, quotes), _extract_leading_fields(width, quotes)
    )
    fast_path_sql = """replace(line, '"')""" if quotes else "line"
    is_number_sql = f"p RLIKE r'{whole(NUMBER_PATTERN)}' AND abs(try_cast(p AS double)) < double('inf')"
    fallback_sql = f"array_join(transform(_pieces, p -> if(p = 'NaN' OR {is_number_sql}, p, '')), ',')"
    record = F.from_csv(
        F.expr(f"coalesce({fallback_sql}, {fast_path_sql})"),
        layout_to_ddl(layout),
        {"quote": ""},
    )
    select_exprs = [
        (
            f"if(_pieces IS NULL, {name}, nullif(get(_pieces, {position}), '')) AS {name}"
            if data_type == "string"
            else name
        )
        for position, (name, data_type) in enumerate(
            zip(map(quoted, layout), layout.values())
        )
    ]
    # Unlike a regular projection, inlining a single-element array blocks predicate pushdown.
    # Otherwise, each downstream filter would reparse the line for every column it references.
    return (
        lines.where(~is_blank("line"))
        .withColumn("_pieces", fallback_fields)
        .select("*", F.inline(F.array(record)))
        .selectExpr(*map(quoted, lines.columns), *select_exprs)
    )


def is_complete(layout: Layout) -> Column:
    """Check that a parsed row has no null or NaN in any layout column."""
    return ~F.expr(" OR ".join(_missing_value_predicates(layout)))


def parse_valid_rows(
    lines: DataFrame, layout: Layout, quotes: bool = False
) -> DataFrame:
    """Parse lines and keep only complete rows, as required for strict training."""
    return parse_lines(lines, layout, quotes).where(is_complete(layout))


def find_invalid_lines(
    lines: DataFrame, layout: Layout, quotes: bool = False
) -> DataFrame:
    """Return the original non-blank lines that fail `is_complete`, with error details.

    Adds `field_count`, `bad_fields`, `first_bad_column` and that column's `reason`: 'missing',
    'nan' or 'unparsable'. Fast-path lines are always valid, so they are skipped without parsing.
    """
    error_flags = F.expr(f"array({', '.join(_missing_value_predicates(layout))})")
    error_position = F.array_position("_faults", True).cast("int")
    raw_value = F.coalesce(
        F.try_element_at(_extract_leading_fields(len(layout), quotes), error_position),
        F.lit(""),
    )
    is_double_column = (
        F.element_at(literal_array(layout.values(), "string"), error_position)
        == "double"
    )
    reason = (
        F.when(raw_value == "", "missing")
        .when((raw_value == "NaN") & is_double_column, "nan")
        .otherwise("unparsable")
    )
    return (
        parse_lines(lines.where(~_is_plain(layout, quotes)), layout, quotes)
        .where(~is_complete(layout))
        .select(*lines.columns, error_flags.alias("_faults"))
        .select(
            *lines.columns,
            field_count(quotes=quotes).alias("field_count"),
            F.size(F.array_remove("_faults", False)).alias("bad_fields"),
            F.element_at(literal_array(layout, "string"), error_position).alias(
                "first_bad_column"
            ),
            reason.alias("reason"),
        )
    )


def raise_on_invalid_lines(invalid_lines: DataFrame) -> None:
    """Enforce strict mode: if any line is invalid, raise ValueError with its location and cause."""
    for row in invalid_lines.take(1):
        raise ValueError(
            f"Line {row.line_id} of {row.file_name} is incomplete: "
            f"{row.first_bad_column} is {row.reason}."
        )


def _is_plain(layout: Layout, quotes: bool) -> Column:
    field_patterns = [_PLAIN_FIELD[data_type] for data_type in layout.values()]
    if quotes:
        field_patterns = [f'(?:{pattern}|"{pattern}")' for pattern in field_patterns]
    return F.col("line").rlike(whole(",".join(field_patterns)))


def _split_raw_fields(line: Column | str) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD))


def _extract_leading_fields(max_fields: int, quotes: bool) -> Column:
    """Extract up to `max_fields` fields, preserving quotes that do not enclose an entire field."""

    def unquote(field: Column) -> Column:
        unescaped = F.regexp_replace(
            field.substr(F.lit(2), F.length(field) - 2), r'\\(["\\])', "$1"
        )
        return F.when(field.rlike(whole(_QUOTED_FIELD)), unescaped).otherwise(field)

    if quotes:
        return F.transform(F.slice(_split_raw_fields("line"), 1, max_fields), unquote)
    return F.slice(F.split("line", ",", max_fields + 1), 1, max_fields)


def _missing_value_predicates(layout: Layout) -> list[str]:
    return [
        (
            f"({quoted(name)} IS NULL OR isnan({quoted(name)}))"
            if data_type == "double"
            else f"{quoted(name)} IS NULL"
        )
        for name, data_type in layout.items()
    ]
