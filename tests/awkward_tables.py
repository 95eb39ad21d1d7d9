"""Small edge-case versions of every table. All content is synthetic test data."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from flowtally.schema import FEATURE_TYPES, FEATURES

NAN, INF = float("nan"), float("inf")
ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
TIMESTAMP_TYPE = pa.timestamp("us")

# Deliberately corrupted fields.
BAD_FIELDS = [
    *(
        "",
        " ",
        " 1",
        "1 ",
        "1\t",
        "+3",
        "-0",
        "007",
        "2.0",
        "1e3",
        ".5",
        "5.",
        ".",
        "-",
        "1e999",
    ),
    *(
        "NaN",
        "nan",
        "Infinity",
        "Inf",
        "1d",
        "1f",
        "0x10",
        "٣",
        "1\x85",
        '"1"',
        "\0",
        "tcp",
    ),
    *("2147483648", "9223372036854775807", "9223372036854775808", "9" * 400),
]
CLASS_NAMES = [
    "normal",
    "normal.",
    " normal ",
    "normal\t",
    "Normal",
    'a"b',
    "\\N",
    "null",
    "\0x",
    "#",
]

TEXT_LINES = [
    *(
        "",
        " ",
        "\t",
        "A a  b ",
        "a\tB",
        "x\xa0y\x1fz\x85w\u2028v\u3000u",
        "zero\u200bwidth",
    ),
    *(
        "İstanbul ΟΔΟΣ ΟΔΟΣ. Σ STRAßE",
        "e\u0301 é É",
        "it's \"so\" 'a\"b' back\\slash \x07",
    ),
    *(
        "> NOTE: a,b c.",
        "  >> quoted",
        "null NaN",
        "\U0001f331 Ｚ \U000e0001",
        "-,- aab",
    ),
]

VECTOR_LINES = [
    *(
        "0 1:1.5 3:2",
        "  1   2:4  ",
        "1",
        "-1 1:0",
        "1.0 +2:1e2 007:-.5",
        "",
        "  ",
        " # note",
    ),
    *(
        "? 1:1",
        "1 0:1",
        "1 3:1 2:1",
        "1 2:1 2:2",
        "1 2:",
        "1 2",
        "1 1:NaN",
        "1\t1:1",
        "1 1:1:1",
    ),
    *("0 2147483647:1", "0 2147483648:1", "0 -3:1", "0 1:1 # tail"),
]

WORD_COUNT_LINES = [
    *(
        "a\t1",
        "a\t2",
        " a\t +4 ",
        "a \t007",
        "A\t1",
        "b\tx",
        "c\t-1",
        "d\t1\t2",
        "e\t1.0",
        "f",
    ),
    *(
        "\t5",
        "g\t",
        "",
        "z\t1",
        "z\t-1",
        "two words\t\t3",
        "big\t3000000000",
        "big\t1_0",
    ),
    *("huge\t9223372036854775808", "\xa0h\t2\u3000"),
]


def make_csv_line(overrides=(), class_name="normal"):
    fields = ["0.5" if dtype == "double" else "1" for dtype in FEATURE_TYPES.values()]
    for position, text in dict(overrides).items():
        fields[position] = text
    return ",".join([*fields, class_name])


def make_csv_lines():
    corrupt_lines = [
        make_csv_line({position: text})
        for text in BAD_FIELDS
        for position in (0, 2, 24, 40)
    ]
    ragged_lines = [
        "",
        "  ",
        "\t",
        ",",
        "1,2,3",
        make_csv_line() + ",extra",
        ",".join([make_csv_line()] * 600),
    ]
    class_lines = [
        make_csv_line(class_name=name) for name in [*CLASS_NAMES, "", "\uffff"]
    ]
    return [
        make_csv_line(),
        ",".join([*FEATURES, "attack"]),
        *corrupt_lines,
        *ragged_lines,
        *class_lines,
    ]


def connection_records(rng):
    def make_record(record_id):
        values = [
            round(rng.random(), 1) if dtype == "double" else rng.randrange(12)
            for dtype in FEATURE_TYPES.values()
        ]
        values[FEATURES.index("num_outbound_cmds")] = 0
        values[FEATURES.index("diff_srv_rate")] = 0.1
        if record_id % 9 == 0:
            values[rng.randrange(41)] = None
        if record_id % 13 == 0:
            values[24] = rng.choice([NAN, INF, -INF, -0.0])
        if record_id % 3 == 0:
            values[2] = 10
        captured_at = rng.choice(
            [datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 21, 23, 30)]
        )
        if record_id % 7 == 0:
            captured_at, values[2] = rng.choice([None, datetime(2025, 3, 22)]), 99
        return record_id, captured_at, *values, rng.choice([*CLASS_NAMES, None])

    return [make_record(record_id) for record_id in range(200)]


def detector_scores(rng, records):
    delays = [
        timedelta(microseconds=n) for n in (-1, 0, 1, 3_600_000_000, 3_600_000_001)
    ]

    def make_score_row():
        record_id, captured_at, *_ = rng.choice(
            [records[1], *rng.choices(records, k=2)]
        )
        return (
            rng.choice([record_id] * 9 + [-5]),
            rng.choice(["a", "B", "é"]),
            captured_at
            and rng.choice([None, *(captured_at + delay for delay in delays)]),
            rng.choice([0.0, 1.0] * 5 + [None, NAN, 0.5]),
            rng.choice([rng.random()] * 6 + [0.0, 0.5, 1.0, None, NAN, -1.0, 1.5]),
        )

    rows = [make_score_row() for _ in range(900)]
    return [
        *rows,
        *rows[:50],
        (2, "calm", None, 0.0, 0.9),
        (2, "broken", None, 1.0, NAN),
    ]


def write_edge_case_tables(output_dir):
    def write(name, rows, **column_types):
        schema = pa.schema(
            {
                column: ARROW_TYPES.get(dtype, dtype)
                for column, dtype in column_types.items()
            }
        )
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")

    def write_with_line_ids(name, rows, **column_types):
        indexed_rows = [(line_id, *row) for line_id, row in enumerate(rows)]
        write(name, indexed_rows[::-1], line_id="bigint", **column_types, line="string")

    def write_lines_by_file(name, **lines_by_file):
        rows = [
            (file_name, line)
            for file_name, lines in lines_by_file.items()
            for line in lines
        ]
        write_with_line_ids(name, rows, file_name="string")

    rng = random.Random(7)
    records = connection_records(rng)
    record_types = {
        "record_id": "bigint",
        "captured_at": TIMESTAMP_TYPE,
        **FEATURE_TYPES,
        "attack": "string",
    }
    write("connection_records", records, **record_types)
    write(
        "detector_scores",
        detector_scores(rng, records),
        record_id="bigint",
        detector="string",
        scored_at=TIMESTAMP_TYPE,
        label="double",
        score="double",
    )

    write_lines_by_file(
        "coded_csv_lines", mixed=make_csv_lines(), blank=[" "], bad=["x"]
    )
    write_lines_by_file(
        "named_csv_lines",
        mixed=["", *make_csv_lines()],
        typed=[
            make_csv_line({0: "2147483648", 4: "", 5: "NaN", 6: "9" * 20}),
            make_csv_line({4: ""}),
        ],
        torn=["1,2", make_csv_line()],
        wide=[make_csv_line() + ",1"],
        blank=["", " "],
    )
    write_lines_by_file("count_lines", tally=WORD_COUNT_LINES)
    vector_rows = [
        *(("binary", "v", line) for line in VECTOR_LINES),
        ("multiclass", "w", "3"),
    ]
    write_with_line_ids(
        "vector_lines", vector_rows, folder="string", file_name="string"
    )

    timestamps = [
        None,
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 23, 59, 59, 999999),
    ]
    text_rows = [
        (f"f{index}", written_at, line)
        for index, written_at in enumerate(timestamps)
        for line in TEXT_LINES
    ]
    text_rows.append(("silent", None, " "))
    write_with_line_ids(
        "text_lines", text_rows, file_name="string", written_at=TIMESTAMP_TYPE
    )
    patterns = ["^>+", " , ", "", "--", ",", "NOTE:", r"\.", "q*", "ab", "never"]
    write_with_line_ids("skip_patterns", [(pattern,) for pattern in patterns])
    documents = [
        ("\n".join(TEXT_LINES), "en"),
        ("A\na", "en"),
        (None, "de"),
        ("", "de"),
        ("a", None),
    ]
    document_rows = [(doc_id, *document) for doc_id, document in enumerate(documents)]
    write("documents", document_rows, doc_id="bigint", text="string", lang="string")

    runs = [
        *[(1, "tree", 1, 0.9, 0.8, None)] * 2,
        (1, "tree", 1, 0.9, 0.7, NAN),
        (1, "logistic", 1, 0.8, 0.75 + 1e-13, 2.5),
        (1, ' odd, "name"\n', 1, 0.5, 0.1, INF),
        (2, "logistic", 1, 1.0, NAN, 1e-300),
        (2, "logistic", 2, 0.5, 0.5, 1.0),
        (3, "", 1, 0.5, NAN, None),
    ]
    write(
        "run_reports",
        [
            (experiment_id, model, run, 221, 7, 3, *metrics)
            for experiment_id, model, run, *metrics in runs
        ],
        experiment_id="bigint",
        model="string",
        **dict.fromkeys(["run", "split_no", "train_count", "test_count"], "bigint"),
        **dict.fromkeys(
            ["train_accuracy", "test_accuracy", "elapsed_seconds"], "double"
        ),
    )

    deep_tree_nodes = [("live", "T" + "R" * 70, None, None, 1.0)]
    for depth in range(70):
        path = "T" + "R" * depth
        deep_tree_nodes.append(
            ("live", path, FEATURES[depth % 41], -1.0 if depth % 3 else 0.0, None)
        )
        deep_tree_nodes.append(("live", path + "L", None, None, float(depth % 2)))
    shallow_tree_nodes = [
        ("stump", "T", None, None, 0.0),
        ("idle", "T", "count", 1e9, None),
        ("idle", "TL", None, None, 0.0),
        ("idle", "TR", None, None, 1.0),
    ]
    string_columns = dict.fromkeys(["tree_name", "node_path", "feature"], "string")
    write(
        "stored_trees",
        deep_tree_nodes + shallow_tree_nodes,
        **string_columns,
        threshold="double",
        prediction="double",
    )
    weights = {
        "count": 0.3,
        "hot": -200.0,
        "service=10": 2.0,
        "service=*": -1.0,
        "flag=03": 9.0,
    }
    write("stored_weights", weights.items(), term="string", weight="double")
