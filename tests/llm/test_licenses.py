import pytest

from flowtally.llm import queries
from flowtally.llm.license_templates import LicenseTemplate, make_notice_template
from flowtally.llm.licenses import scan_licenses
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_same_rows, get_query_plan, collect_rows, write_tables

WORDS = [f"w{number}" for number in range(20)]


def test_license_labels_handles_edge_cases(spark, tmp_path):
    mit_notice = (
        "Permission is hereby granted, free of any charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction"
    )
    no_match = (0, None, None, "", "", 0.0)
    cases = [
        (
            1,
            "MIT-License; mit\nlicense, CC BY-NC",
            7,
            3,
            0,
            4,
            "cc-by,mit",
            "cc-by,cc-by-nc,mit",
            1.0,
        ),
        (
            2,
            "cc cc by by GNU General Public_License",
            8,
            2,
            1,
            4,
            "cc-by,gpl",
            "cc-by,gpl",
            1.0,
        ),
        (3, "gnu general public general public license", 6, *no_match),
        (4, "MİT license, émit license, mit\xa0license, apache licenses", 7, *no_match),
        (5, mit_notice, 30, 0, None, None, "", "mit", 29 / 30),
        (
            6,
            generate_text(1, 200_000) + " Apache License",
            200_002,
            1,
            200_000,
            200_000,
            "apache",
            "apache",
            1.0,
        ),
        *[(7, "cc by", 2, 1, 0, 0, "cc-by", "cc-by", 1.0)] * 2,
        (7, "cc", 1, *no_match),
        (None, "mit license", 2, 1, 0, 0, "mit", "mit", 1.0),
        (8, None, 0, *no_match),
        (9, "", 0, *no_match),
    ]
    ids, texts, *_ = map(list, zip(*cases))
    input_dir = write_tables(
        tmp_path, documents={"doc_id": ids, "text": texts, "row": ids, "words": ids}
    )
    result_df = queries.license_labels(spark, input_dir)
    assert_same_rows(collect_rows(result_df), [(case[0], *case[2:]) for case in cases])
    assert "Python" not in get_query_plan(result_df) and "Arrow" not in get_query_plan(
        result_df
    )


def test_merges_matches_only_on_nearby_diagonals(spark):
    token_lists = [
        ["x", *WORDS[:10], "x", "x", *WORDS[10:]],
        [*WORDS[:8], *WORDS[11:]],
        [*WORDS[:10], *["x"] * 7, *WORDS[10:]],
        [*WORDS[10:], *WORDS[:10]],
        WORDS * 2,
    ]
    documents_df = make_documents_df(spark, enumerate(map(" ".join, token_lists)))
    scanned_df = scan_licenses(
        documents_df, [make_notice_template("own", " ".join(WORDS))]
    )
    matches_by_doc_id = {
        row.doc_id: [
            (match.first_word, match.last_word, match.score) for match in row.matches
        ]
        for row in scanned_df.collect()
    }
    assert matches_by_doc_id == {
        0: [(1, 22, 20 / 22)],
        1: [(0, 16, 17 / 20)],
        2: [],
        3: [],
        4: [(0, 19, 1), (20, 39, 1)],
    }


def test_accepts_empty_input_and_rejects_empty_templates(spark):
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
    for templates in ([], [LicenseTemplate("none", "--")]):
        with pytest.raises(ValueError):
            scan_licenses(make_documents_df(spark, []), templates)
