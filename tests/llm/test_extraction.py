import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowtally.frames import create_small_dataframe
from flowtally.llm import queries
from flowtally.llm.extraction import extract_main_text, infer_wrappers
from flowtally.llm.wrappers import SLOT, read_page
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, read_pandas, collect_rows

MENU = "".join(
    f"<li><a href='/{name}'>{name}</a>" for name in ("Home", "News", "About")
)
BOILERPLATE_TEXT = generate_text(0, 120)

# Synthetic site layouts. Only the first four identify the main content by tag, class or ID.
LAYOUTS = {
    "semantic": """<header><h1>Our site</h1><nav><ul>{menu}</ul></nav></header><main><article>
        <header><h1>{title}</h1></header>{body}<aside>{advert}</aside><form>Mail <input></form>
        </article><section id="comments">{comments}</section></main><footer>{print}</footer>""",
    "named": """<form><div class="page with-sidebar"><div class="cookie-notice">{print}</div>
        <div class="post"><h1>{title}</h1><div class="entry-content">{body}<div class="adSlot">
        {advert}</div></div></div><div class="post-comments">{comments}</div></div></form>""",
    "joined": """<div id="topnav"><ul>{menu}</ul></div><main><h1>{title}</h1>{body}
        <ins class="adsbygoogle">{advert}</ins><ol class="commentlist"><li>{advert}</ol>
        <div id="rightsidebar"><p>{print}</p></div></main>""",
    "nested": """<article><h1>{title}</h1>{body}<div><h3>{advert}</h3><ul>{menu}</ul></div>
        <section><h2>Letters</h2><article><p>{advert}</p></article></section></article>""",
    "opaque": """<div class="k"><ul>{menu}</ul></div><div class="q">{advert}</div><div class="w">
        <h1>{title}</h1>{body}<div class="z">Thanks for reading us.</div></div>
        <div class="v"><h3>Reactions</h3>{comments}</div><div class="y"><p>{print}</p></div>""",
    "numbered": """<div class="c1">{menu}</div><div class="c2"><h1>{title}</h1>{body}
        <div class="c3">{advert}</div></div><div class="c4"><p>{advert}<p>{advert}</div>""",
    "serial": """<div id="b1"><ul>{menu}</ul></div><header><h1>{title}</h1></header>
        <div id="b2">{body}</div><div id="b3">{advert}</div><div id="b4">{comments}</div>""",
    "bare": """<div><ul>{menu}</ul></div><div><h1>{title}</h1>{body}</div><div>{comments}</div>
        <div><p>{print}</p></div>""",
    "tabled": """<table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}<td>{advert}
        <tr><td>{print}</table>""",
}


def generate_page(layout, page_id):
    """Return the HTML of a synthetic page and its expected article text."""
    title = generate_text(page_id + 1, 5)
    blocks = [
        generate_text(1000 + 20 * page_id + i, 40) for i in range(1 + page_id % 5)
    ]
    tags = ["h2" if i == 2 else "p" for i in range(len(blocks))]
    comments = (
        f"<div class='c'><div class='u'>{generate_text(seed, 2)}</div><p>{generate_text(seed, 30)}</p></div>"
        for seed in range(5000 + 10 * page_id, 5000 + 10 * page_id + page_id * 3 % 7)
    )
    page = LAYOUTS[layout].format(
        menu=MENU,
        title=title,
        body="".join(f"<{tag}>{block}</{tag}>" for tag, block in zip(tags, blocks)),
        advert=generate_text(3000 + page_id, 12),
        comments="".join(comments),
        print=BOILERPLATE_TEXT,
    )
    return f"<html><head><title>{title}</title></head><body>{page}", "\n\n".join(
        [title, *blocks]
    )


def make_pages_df(spark, rows):
    schema = "page_id long, url string, html string, host int, text int, shape int"
    return create_small_dataframe(
        spark, ((*row, 7, 7, 7) for row in rows), schema
    ).repartition(3)


def infer_wrapper_string(*pages):
    wrapper, *other_wrappers = (read_page(page)[0] for page in pages)
    for other in other_wrappers:
        wrapper.absorb(other)
    return str(wrapper).removeprefix("<body>").removesuffix("</>")


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a <b>b</b>c<br>d<p> e\n\xa0f", ["a bc d", "e f"]),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#xe9;&eacute; 1 < 2", ["<p> &amp; ééé 1 < 2"]),
        ('<script>x="</p>"</script><STYLE>p{}</STYLE>a<!-- <p>b -->c', ["ac"]),
        (
            '<p title="a>b">c<button>no</button><span hidden>no</span>d</div></p>e',
            ["cd", "e"],
        ),
        ("<p>a<br>b<br> <BR/>c</p>", ["a b", "c"]),
        ("a<hr>b<script>never closed", ["a", "b"]),
        ("&#" + "0" * 5000 + "65;", ["A"]),
        ("<div>" * 3000 + "a<p>b", ["a", "b"]),
        (
            "<p>a <ins>b</ins><span class=ad>no <span>no</span></span><span id=add>c",
            ["a bc"],
        ),
    ],
    ids=range(9),
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert [text for text, _ in read_page(page)[1]] == blocks


def test_mismatches_become_optional_or_repeated():
    assert infer_wrapper_string("<h1>a</h1><p>b", "<h1>c</h1><h2>d</h2><p>e<p>f") == (
        "<h1>#text</>(<h2>#text</>)?(<p>#text</>)+"
    )
    assert (
        infer_wrapper_string("<div>a</div>", "<div>a</div><div>b</div>")
        == "(<div>#text</>)+"
    )
    assert (
        infer_wrapper_string(*["<div>a</div><div>b</div>"] * 2)
        == "<div>#text</><div>#text</>"
    )
    assert (
        infer_wrapper_string("<dt>a<dd>b", "<dt>a<dd>b<dt>c<dd>d", "")
        == "(<dt>#text</><dd>#text</>)*"
    )


TAG_SOUP = st.lists(
    st.sampled_from("<div> </div> <p> </p> <li> <ul> </ul> <td> x x x".split()),
    max_size=60,
)


@settings(deadline=None, database=None)
@given(st.lists(TAG_SOUP.map("".join), min_size=1, max_size=4))
def test_alignment_assigns_each_block_to_exactly_one_slot(pages):
    (wrapper, *other_wrappers), blocks_by_page = zip(*map(read_page, pages))
    for other in other_wrappers:
        wrapper.absorb(other)
    assigned_blocks = [
        block for term in wrapper.walk() if term.label == SLOT for block in term.members
    ]
    assert sorted(assigned_blocks) == sorted(
        i for blocks in blocks_by_page for i in range(len(blocks))
    )


def test_removes_boilerplate_across_layouts(spark):
    rows, expected = [], []
    for layout in LAYOUTS:
        for page_id in range(12):
            page, text = generate_page(layout, page_id)
            for host in (layout, "all-layouts"):
                rows.append((page_id, f"https://{host}.example/{layout}", page))
                expected.append((*rows[-1][:2], text, len(text)))
    assert_same_rows(
        collect_rows(extract_main_text(make_pages_df(spark, rows))), expected
    )


def test_handles_edge_case_pages_in_small_cohorts(spark):
    page, text = generate_page("semantic", 3)
    paragraphs = [generate_text(seed, 30) for seed in range(3000)]
    cases = [
        *[(1, "http://copies.example/", page, text)] * 3,
        (None, None, page, text),
        (2, "no host", None, ""),
        (3, "http://a.example/", "", ""),
        (
            4,
            "http://a.example/",
            "<nav>Home</nav><article></article><footer>Us</footer>",
            "",
        ),
        (5, "http://b.example/", "just  text 😀", "just text 😀"),
        (
            6,
            "http://c.example/",
            "<p>" + "<p>".join(paragraphs),
            "\n\n".join(paragraphs),
        ),
        (7, "http://d.example/", "<div>" * 500 + "deep", "deep"),
        (
            9,
            "http://f.example/",
            "<div><div>one</div><div>and two</div></div>",
            "one\n\nand two",
        ),
        (
            10,
            "http://g.example/",
            "<div class=t><p>a</div><aside>no</aside>" * 2,
            "a\n\na",
        ),
        *((8, "http://e.example/", *generate_page("named", i)) for i in range(10)),
    ]
    result_df = extract_main_text(
        make_pages_df(spark, [case[:3] for case in cases]), cohort_terms=60
    )
    assert_same_rows(
        collect_rows(result_df),
        [(i, url, text, len(text)) for i, url, _, text in cases],
    )


def test_extracts_full_article_for_single_page_hosts(spark):
    text = generate_text(1, 30)
    cases = [
        (
            "<div><div class=h><h1>The title</h1></div><div class=b><p>a",
            ["The title", "a"],
        ),
        (
            f"<h1>a</h1><div class=b><div class=p>{text}</div><pre>b</pre></div>",
            ["a", text, "b"],
        ),
        (f"<article><p>{text}<section><h2>a</h2></section><p>b", [text, "a", "b"]),
        (f"<article><p>{text}<section class=commentary><p>a</section>", [text, "a"]),
        (f"<article><h1>a</h1><article><p>{text}</article></article>", ["a", text]),
    ]
    rows = [
        (page_id, f"http://{page_id}.example/", page)
        for page_id, (page, _) in enumerate(cases)
    ]
    texts = dict(
        collect_rows(
            extract_main_text(make_pages_df(spark, rows)).select("page_id", "text")
        )
    )
    assert texts == {
        page_id: "\n\n".join(blocks) for page_id, (_, blocks) in enumerate(cases)
    }


def test_renders_inferred_wrapper_expression_per_host(spark):
    rows = [
        (1, "http://A.example/1", "<h1>a</h1><p>b"),
        (2, "http://a.example/2", "<p>c<p>d"),
    ]
    assert collect_rows(infer_wrappers(make_pages_df(spark, rows)).expressions()) == [
        ("a.example", "<body>(<h1>#text</>)?(<p>#text</>)+</>")
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, [])).count() == 0


def test_query_returns_article_element_text(spark, data_dir):
    expected = []
    for page in read_pandas(data_dir, "pages").itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (re.sub("<.*?>", "", block) for block in re.split("<p>|<h1>", article))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(collect_rows(queries.page_texts(spark, data_dir)), expected)
