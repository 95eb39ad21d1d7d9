"""Extract the main text of web pages using per-host wrapper induction.

1. Each page is reduced to its `shape`: an expression of its tags, with simple repeats collapsed.
2. Spark aggregates statistics for each term of each shape across all pages of a host. Even a host
   with a billion pages reduces to one row per distinct shape.
3. A host's shapes are aligned and merged one at a time into its wrapper (see `wrappers`). The
   wrapper's term statistics distinguish article slots from boilerplate (see `main_content`).
4. The selected slots are joined back to the pages on host and shape.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.llm.batches import iter_utf8_bytes
from flowtally.llm.columns import ascii_lower, ceil_div
from flowtally.llm.main_content import Evidence, main_slots
from flowtally.llm.staging import materialise, broadcast_stored_if_small, workspace
from flowtally.llm.url_filter import HOST_AND_PATH
from flowtally.llm.wrappers import SLOT, Term, read_page

BLOCK_SEPARATOR = "\n\n"
MAX_COHORT_TERMS = 50_000
PAGES_PER_BATCH = 512

TERM_SCHEMA = (
    "host string, shape binary, number int, expression string, occurrences long, chars long, "
    "link_chars long, digest long"
)
PARSED_SCHEMA = "page_id long, url string, host string, shape binary, blocks array<string>, slots array<int>"
SLOT_SELECTION_SCHEMA = (
    "host string, shape binary, n_pages long, main array<int>, wrapper string"
)


@dataclass(frozen=True)
class Wrappers:
    """The `main` slots per `host` and `shape`. One row per wrapper also holds its expression."""

    choices: DataFrame

    def expressions(self) -> DataFrame:
        """Return each `host` with its `wrapper`, such as `<body><h1>#text</>(<p>#text</>)+</>`."""
        return self.choices.where(F.col("wrapper").isNotNull()).select(
            "host", "wrapper"
        )


def infer_wrappers(pages: DataFrame, cohort_terms: int = MAX_COHORT_TERMS) -> Wrappers:
    """Infer wrappers from all `pages`. Pages whose URL has no host are grouped as a single host.

    If a host's distinct shapes total more than `cohort_terms` terms, they are hash-partitioned into
    cohorts, each with its own wrapper, so that no task aligns an unbounded number of shapes.
    """
    sums = [F.sum(name).alias(name) for name in ("occurrences", "chars", "link_chars")]
    digest_bounds = F.min("digest").alias("lowest"), F.max("digest").alias("highest")
    term_stats = F.struct(
        "number", "occurrences", "chars", "link_chars", "lowest", "highest"
    )
    with workspace(pages.sparkSession) as store:
        shapes = store(
            _with_host(pages)
            .select("host", "html")
            .mapInArrow(_describe_terms, TERM_SCHEMA)
            .groupBy("host", "shape", "number", "expression")
            .agg(F.count("*").alias("n_pages"), *sums, *digest_bounds)
            .groupBy("host", "shape")
            .agg(
                F.max("expression").alias("expression"),
                F.max("n_pages").alias("n_pages"),
                F.sort_array(F.collect_list(term_stats)).alias("terms"),
            )
        )
        n_cohorts = ceil_div(F.sum(F.size("terms")), cohort_terms).alias("cohorts")
        return Wrappers(
            materialise(
                shapes.join(store(shapes.groupBy("host").agg(n_cohorts)), "host")
                .withColumn("cohort", F.pmod(F.xxhash64("shape"), "cohorts"))
                .groupBy("host", "cohort")
                .applyInArrow(_select_main_slots, SLOT_SELECTION_SCHEMA)
            )
        )


def extract_main_text(
    pages: DataFrame, cohort_terms: int = MAX_COHORT_TERMS
) -> DataFrame:
    """Return the article `text` and its length `n_chars` for each (`page_id`, `url`, `html`) row.

    The text consists of the article's blocks in page order, including the headline, separated by
    blank lines. Menus, headers, footers, sidebars, notices, ads, forms and comments are excluded.

    Null or empty HTML, or a page without an article, gives an empty string. For a host with a
    single page, extraction relies on that page's markup alone. Duplicate rows are preserved, null
    ids and URLs pass through, and other columns are ignored. Pages are never truncated, ties go to
    the first container, and empty input gives an empty result.
    """
    selected_slots = infer_wrappers(pages, cohort_terms).choices.select(
        "host", "shape", "main"
    )
    main_blocks = F.filter(
        "blocks", lambda _, i: F.array_contains("main", F.col("slots")[i])
    )
    return (
        _with_host(pages)
        .mapInArrow(_parse_pages, PARSED_SCHEMA)
        .join(
            broadcast_stored_if_small(selected_slots, "main"), ["host", "shape"], "left"
        )
        .select(
            "page_id", "url", F.concat_ws(BLOCK_SEPARATOR, main_blocks).alias("text")
        )
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = ascii_lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST_AND_PATH, 1))
    return pages.select(
        F.col("page_id").cast("long"), "url", host.alias("host"), "html"
    )


def _read_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[tuple]]]:
    """Yield small batches of pages, with each page's shape, expression, terms and blocks."""
    for batch in batches:
        for start in range(0, len(batch), PAGES_PER_BATCH):
            chunk = batch.slice(start, PAGES_PER_BATCH)
            parsed = []
            for page in iter_utf8_bytes(chunk["html"]):
                root, blocks = read_page(page.decode(errors="replace"))
                expression = json.dumps(root.to_lists(), separators=(",", ":"))
                shape = xxhash.xxh3_128_digest(expression.encode())
                parsed.append((shape, expression, list(root.walk()), blocks))
            yield chunk, parsed


def _describe_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stat_fields = dict.fromkeys(
        ("occurrences", "chars", "link_chars", "digest"), pa.int64()
    )
    key_fields = {
        "host": pa.string(),
        "shape": pa.binary(),
        "number": pa.int32(),
        "expression": pa.string(),
    }
    for chunk, parsed in _read_pages(batches):
        rows = []
        for host, (shape, expression, terms, blocks) in zip(
            chunk["host"].to_pylist(), parsed
        ):
            for term_index, term in enumerate(terms):
                text_stats = 0, 0, 0
                if term.label == SLOT:
                    texts, link_chars = zip(
                        *(blocks[block_index] for block_index in term.members)
                    )
                    text = "".join(texts)
                    text_stats = (
                        len(text),
                        sum(link_chars),
                        xxhash.xxh3_64_intdigest(text.encode()) >> 1,
                    )
                rows.append(
                    (
                        host,
                        shape,
                        term_index,
                        None if term_index else expression,
                        len(term.members),
                        *text_stats,
                    )
                )
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(key_fields | stat_fields))
        )


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, parsed in _read_pages(batches):
        shapes, texts, slots = [], [], []
        for shape, _, terms, blocks in parsed:
            slot_by_block = {
                block_index: term_index
                for term_index, term in enumerate(terms)
                if term.label == SLOT
                for block_index in term.members
            }
            shapes.append(shape)
            texts.append([text for text, _ in blocks])
            slots.append(
                [slot_by_block[block_index] for block_index in range(len(blocks))]
            )
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in ("page_id", "url", "host")},
                "shape": pa.array(shapes, pa.binary()),
                "blocks": pa.array(texts, pa.list_(pa.string())),
                "slots": pa.array(slots, pa.list_(pa.int32())),
            }
        )


def _select_main_slots(cohort: pa.Table) -> pa.Table:
    """Align a cohort's shapes, most frequent first, and select the main content slots of each."""
    cohort = cohort.sort_by([("n_pages", "descending"), ("shape", "ascending")])
    shapes, wrapper = cohort.to_pylist(), None
    for shape in shapes:
        root = Term.from_lists(json.loads(shape["expression"]))
        for term, stats in zip(root.walk(), shape["terms"]):
            term.members.append((shape["shape"], shape["n_pages"], stats))
        if wrapper is None:
            wrapper = root
        else:
            wrapper.absorb(root)

    evidence = {}
    for term in wrapper.walk():
        aggregated = _aggregate_evidence(term.members)
        evidence.update(
            {(shape, stats["number"]): aggregated for shape, _, stats in term.members}
        )
    selected_slots = [
        main_slots(
            Term.from_lists(json.loads(shape["expression"])),
            [
                evidence[shape["shape"], term_index]
                for term_index in range(len(shape["terms"]))
            ],
        )
        for shape in shapes
    ]
    wrapper_column = pa.array([str(wrapper), *[None] * (len(shapes) - 1)], pa.string())
    return (
        cohort.select(["host", "shape", "n_pages"])
        .append_column("main", pa.array(selected_slots, pa.list_(pa.int32())))
        .append_column("wrapper", wrapper_column)
    )


def _aggregate_evidence(members: list[tuple[bytes, int, dict]]) -> Evidence:
    total_pages = sum({shape: n_pages for shape, n_pages, _ in members}.values())
    term_stats = [member[2] for member in members]
    digests = {stats[bound] for stats in term_stats for bound in ("lowest", "highest")}
    sums = (
        sum(stats[name] for stats in term_stats)
        for name in ("occurrences", "chars", "link_chars")
    )
    return Evidence(total_pages, *sums, constant=total_pages > 1 and len(digests) == 1)
