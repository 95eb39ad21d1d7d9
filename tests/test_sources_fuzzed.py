"""Fuzz tests comparing the line parsers with pure Python on randomly corrupted synthetic lines."""

import math
import random
import re

from flowtally.sources import csv_records
from flowtally.sources.count_lines import parse_counts
from flowtally.sources.sparse_vectors import parse_vectors
from tests.support import assert_same_rows, make_lines_df, collect_rows

COLUMN_TYPES = {
    "first": "string",
    "n": "bigint",
    "x": "double",
    "middle": "string",
    "y": "double",
}
FUZZ_TOKENS = [
    *"0123456789" * 2,
    *",,..+-eE::  \t\"'\\#dfxN_",
    "NaN",
    "null",
    "9" * 18,
    "",
]
FUZZ_TOKENS += map(
    chr, [0, 1, 0x1A, 0x1F, 0x7F, 0x85, 0xA0, 0x663, 0x2028, 0xFEFF, 0xFFFF, 0x1F331]
)


def generate_corrupted_lines(line, count=6000):
    rng = random.Random(line)
    for _ in range(count):
        tokens = list(line)
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(tokens) + 1)
            tokens[start : start + rng.randrange(2)] = [rng.choice(FUZZ_TOKENS)]
        yield "".join(tokens)


def integer(text):
    if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
        return int(text)
    return None


def number(text):
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return float(text) if math.isfinite(float(text)) else None
    return None


def test_csv_lines(spark):
    parsers = {
        "bigint": integer,
        "double": lambda text: math.nan if text == "NaN" else number(text),
        "string": lambda text: text or None,
    }
    lines = list(generate_corrupted_lines("a,12,0.5,b,3"))
    expected = []
    for line_id, line in enumerate(lines, start=1):
        fields = zip(COLUMN_TYPES.values(), line.split(",") + [""] * len(COLUMN_TYPES))
        expected.append((line_id, *(parsers[dtype](text) for dtype, text in fields)))
    lines_df = make_lines_df(spark, lines)
    parsed_df = csv_records.parse_lines(lines_df, COLUMN_TYPES).select(
        "line_id", *COLUMN_TYPES
    )
    assert_same_rows(collect_rows(parsed_df), expected)
    invalid_ids = [row[:1] for row in expected if None in row or math.nan in row]
    assert_same_rows(
        collect_rows(
            csv_records.find_invalid_lines(lines_df, COLUMN_TYPES).select("line_id")
        ),
        invalid_ids,
    )


def test_vector_lines(spark):
    lines = list(generate_corrupted_lines("1 2:0.5 3:4 17:1"))
    expected = []
    for line_id, line in enumerate(lines, start=1):
        label, *pairs = filter(None, line.split(" "))
        indices = [integer(pair.partition(":")[0]) for pair in pairs]
        values = [number(pair.partition(":")[2]) for pair in pairs]
        if None in (number(label), *indices, *values):
            continue
        if all(low < high for low, high in zip([0, *indices], [*indices, 2**31])):
            expected.append(
                (line_id, number(label), [index - 1 for index in indices], values)
            )
    parsed_df = parse_vectors(make_lines_df(spark, lines)).where("well_formed")
    assert_same_rows(
        collect_rows(parsed_df.select("line_id", "label", "indices", "values")),
        expected,
    )


def test_count_lines(spark):
    lines = list(generate_corrupted_lines("ab\t12"))
    split_lines = (line.strip().partition("\t") for line in lines)
    counts = [(word, integer(raw_count.strip())) for word, _, raw_count in split_lines]
    expected = [(word, count) for word, count in counts if count is not None]
    assert_same_rows(collect_rows(parse_counts(make_lines_df(spark, lines))), expected)
