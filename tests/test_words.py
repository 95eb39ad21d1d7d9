import re
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowtally import storage
from flowtally.functions import text
from flowtally.operators import skip_patterns, words
from flowtally.plans import words as word_queries
from flowtally.sources.pattern_files import read_optional_patterns
from tests.awkward_tables import TEXT_LINES
from tests.support import (
    make_lines_df,
    get_query_plan,
    collect_rows,
    write_lines,
    write_tables,
)

PATTERN_LISTS = {
    "order matters": ([",", "--", "ab"], True),
    "unicode classes": (
        [r"\d", r"\W$", r"^\w\w", r"y\sz.w", r"[^\S ]", r"[\Wa]"],
        True,
    ),
    "empty matches": (["q*", "a?"], True),
    "boundaries and flags": ([r"\be\b", "(?i)straße"], True),
    "repeated group": (["(ab|c)+"], False),
    "python syntax": ([r"(?P<letter>\w)(?P=letter)", "a{,2}b", "{"], False),
    "loose syntax": (["[a[b]", "[]&,-]", "c{,2}b", "{"], True),
    "long list": ([chr(code) * 2 for code in range(0xC0, 0x140)] + ["a"], True),
}


def count_words_in_python(lines, case_sensitive=False, patterns=()):
    counts = Counter()
    for line in lines:
        line = line.strip() if case_sensitive else line.strip().lower()
        for pattern in patterns:
            line = re.sub(pattern, "", line)
        counts.update(line.split())
    return counts


def test_whitespace_handling_matches_python(spark):
    code_points = [
        code for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    line = "x".join(map(chr, code_points))
    padded = F.lit(f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}")
    df = make_lines_df(spark, [line]).select(text.words("line"), text.strip(padded))
    assert collect_rows(df) == [(line.split(), "a b")]
    assert text.WHITE_SPACE == "".join(filter(str.isspace, line))


def test_verbatim_count_keeps_empty_tokens_and_tabs(spark):
    counts_df = words.count_verbatim(make_lines_df(spark, ["A a  b ", "", "a\tB"]))
    assert dict(collect_rows(counts_df)) == {"A": 1, "a": 1, "b": 1, "a\tB": 1, "": 3}


@pytest.mark.parametrize("case_sensitive", [False, True])
@pytest.mark.parametrize("patterns", [[], ["NOTE:", ",", "^>+"]])
def test_word_count_matches_python_reference(spark, case_sensitive, patterns):
    counts_df = words.count_words(
        make_lines_df(spark, TEXT_LINES), (), case_sensitive, patterns
    )
    assert dict(collect_rows(counts_df)) == count_words_in_python(
        TEXT_LINES, case_sensitive, patterns
    )


@pytest.mark.parametrize("patterns, in_jvm", PATTERN_LISTS.values(), ids=PATTERN_LISTS)
def test_patterns_follow_python_regex_semantics(spark, patterns, in_jvm):
    lines = [*TEXT_LINES, "٣ {a} [b]\v", "abc" * 30_000]
    lines_df = make_lines_df(spark, lines)
    expected_stats = []
    for position, pattern in enumerate(patterns, start=1):
        matches_per_line = [
            [match[0] for match in re.finditer(pattern, line) if match[0]]
            for line in lines
        ]
        matches = sum(matches_per_line, [])
        num_changed_lines = sum(map(bool, matches_per_line))
        expected_stats.append(
            (position, pattern, len(matches), num_changed_lines, len("".join(matches)))
        )
        lines = [re.sub(pattern, "", line) for line in lines]
    cleaned_df = skip_patterns.remove_patterns(lines_df, patterns)
    assert [line for _, _, line in sorted(collect_rows(cleaned_df))] == lines
    assert ("Python" not in get_query_plan(cleaned_df)) == in_jvm
    assert (
        sorted(collect_rows(skip_patterns.measure_pattern_effects(lines_df, patterns)))
        == expected_stats
    )


# Each case is (pattern, input line, expected output after Perl removes all matches).
PERL_CASES = [
    (r"\p{P}", "¡hi, $there!", "hi $there"),
    ("[[:punct:]]", "¡hi, $there!", "hi there"),
    ("[^[:alpha:][:^ascii:]]", "a1 é€", "aé€"),
    (r"b\z", "bob", "bo"),
    (r"\bthe\b", "the théthe other", " théthe other"),
    ("(?i)HÍ", "híHÍ hi", " hi"),
    (r"\Q.*\E|\x{e9}", "a.*bé", "ab"),
    (r"[\d-x]\h", "1\xa0-\tx w ", "w "),
]


def test_perl_syntax_is_consistent_across_jvm_and_python(spark):
    for pattern, line, expected in PERL_CASES:
        for variant, in_python in ((pattern, False), (f"{pattern}(?:§§)*", True)):
            cleaned_df = skip_patterns.remove_patterns(
                make_lines_df(spark, [line]), [variant]
            )
            assert (
                cleaned_df.first().line,
                "Python" in get_query_plan(cleaned_df),
            ) == (expected, in_python)


@pytest.mark.parametrize("fillers", [0, 195])
def test_pattern_semantics_are_independent_of_list_length(spark, tmp_path, fillers):
    patterns = [
        r"\p{P}",
        r"\bthe\b",
        *(f"q{n}" for n in range(fillers)),
        "(?i)(HI)+",
        "[[:punct:]]",
        r"b\z",
    ]
    tables = write_tables(
        tmp_path,
        skip_patterns={"line_id": range(len(patterns)), "line": patterns},
        text_lines={
            "line_id": [1],
            "file_name": ["a"],
            "line": ["Hi, The other: the $5 cab!"],
        },
    )
    expected_counts = {"other": 1, "5": 1, "ca": 1}
    assert (
        dict(collect_rows(word_queries.word_count_skip_patterns(spark, tables)))
        == expected_counts
    )
    assert dict(
        collect_rows(word_queries.word_count_case_sensitive(spark, tables))
    ) == expected_counts | {"The": 1}
    assert collect_rows(word_queries.input_words_counter(spark, tables)) == [
        ("a", 1, 6, 3)
    ]
    pattern_stats = sorted(
        collect_rows(word_queries.skip_pattern_effects(spark, tables))
    )
    expected_stats = [
        (3, 1, 3),
        (2, 1, 6),
        *[(0, 0, 0)] * fillers,
        (1, 1, 2),
        (1, 1, 1),
        (1, 1, 1),
    ]
    assert [row[2:] for row in pattern_stats] == expected_stats


def test_read_optional_patterns_suppresses_only_file_read_errors(
    spark, tmp_path, monkeypatch
):
    path = write_lines(tmp_path / "patterns.txt", [" b ", "", "a", "b"])
    assert read_optional_patterns(spark, path) == ["b", "a"]
    assert read_optional_patterns(spark, str(tmp_path / "missing.txt")) == []

    def raise_null_pointer(*_):
        spark._jvm.java.util.Objects.requireNonNull(None)

    monkeypatch.setattr(storage, "_locate", raise_null_pointer)
    with pytest.raises(Exception, match="NullPointerException"):
        read_optional_patterns(spark, path)


def test_finds_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    word = (
        F.when(F.col("id") % 3 == 0, "hot")
        .when(F.col("id") % 999 == 1, "frequent")
        .when(F.col("id") % 2100 == 2, "rare")
        .otherwise(F.col("id").cast("string"))
    )
    lines_df = spark.range(600_000, numPartitions=6).select(word.alias("line"))
    assert sorted(collect_rows(words.find_frequent_words(lines_df, 0.001))) == [
        ("frequent", pytest.approx(601, abs=150), 600_000),
        ("hot", pytest.approx(200_000, abs=150), 600_000),
    ]
