"""Pieces of DuckDB SQL that the statements beside the queries share."""

from collections.abc import Iterable

from flowtally.schema import FEATURES

WHITESPACE = r"\t-\r\x1c-\x1f\x{85}\p{Z}"
INTEGER = "[+-]?[0-9]+"
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_CASE_IGNORABLE = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:\x{2018}\x{2019}"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE}]+|[{WHITESPACE}]+$', '', 'g')"


def lower(text: str) -> str:
    """Full Unicode lower-casing; DuckDB's own knows neither the dotted I nor the final sigma."""
    final_sigma = rf"([{_CASED}][{_CASE_IGNORABLE}]*)Σ([{_CASE_IGNORABLE}]*([^{_CASED}{_CASE_IGNORABLE}]|$))"
    dotted = f"replace({text}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted}, '{final_sigma}', '\1ς\2', 'g'))"


def words(text: str) -> str:
    return f"regexp_extract_all({text}, '[^{WHITESPACE}]+')"


def parse(text: str, kind: str) -> str:
    if kind == "string":
        return f"nullif({text}, '')"
    if kind == "double":
        value = f"try_cast({text} AS DOUBLE)"
        is_number = f"regexp_full_match({text}, '{NUMBER}') AND isfinite({value})"
        return f"CASE WHEN {text} = 'NaN' OR {is_number} THEN {value} END"
    return f"CASE WHEN regexp_full_match({text}, '{INTEGER}') THEN try_cast({text} AS {kind}) END"


def label(class_name: str = "attack") -> str:
    return f"(CASE WHEN trim({class_name}, ' ') IN ('normal', 'normal.') THEN 0 ELSE 1 END)::DOUBLE"


def all_finite(names: Iterable[str] = FEATURES) -> str:
    return " AND ".join(f'isfinite("{name}"::DOUBLE)' for name in names)


def values(names: Iterable[str] = FEATURES) -> str:
    return "[" + ", ".join(f'"{name}"::DOUBLE' for name in names) + "]"


def texts(items: Iterable[str] = FEATURES) -> str:
    return "[" + ", ".join(f"'{item}'" for item in items) + "]"


WORDS = f"(SELECT file_name, written_at, unnest({words(lower('line'))}) AS word FROM text_lines)"

# DuckDB may answer a range test from Parquet statistics, which say nothing about NaN.
VALID_SCORE = "score BETWEEN 0 AND 1 AND NOT isnan(score)"
USABLE_SCORES = (
    f"(SELECT * FROM detector_scores WHERE label IN (0, 1) AND {VALID_SCORE})"
)

# Every usable record at every node that it passes in every stored tree.
TREE_VISITS = f"""(
    WITH RECURSIVE usable AS (
        SELECT record_id, {values()} AS features FROM connection_records WHERE {all_finite()}
    ), walk AS (
        SELECT record_id, tree_name, node_path FROM usable, stored_trees WHERE node_path = 'T'
        UNION ALL
        SELECT record_id, tree_name, node_path
            || if(features[list_position({texts()}, feature)] <= threshold, 'L', 'R')
        FROM walk JOIN stored_trees USING (tree_name, node_path) JOIN usable USING (record_id)
        WHERE feature IS NOT NULL
    )
    SELECT walk.*, feature IS NULL AS is_leaf, prediction, captured_at, service, {label()} AS label
    FROM walk JOIN stored_trees USING (tree_name, node_path)
    JOIN connection_records USING (record_id)
)"""
