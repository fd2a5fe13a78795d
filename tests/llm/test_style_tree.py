"""Tests for main text extraction on synthetic sites with known article content."""

import html
import re

import pyarrow.parquet as pq
import pytest

from stopwise.llm.markup import Page
from stopwise.llm.queries import page_main_texts
from stopwise.llm.style_tree import extract_main_text
from tests.llm.corpus import collect_by_id, generate_text

SCHEMA = "page_id long, url string, html string"
MENU = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in generate_text(1, 8).split()
)

# In each template, {fixed} is the same on all pages, and {other} and {more} are not part of the article.
TEMPLATES = {
    "semantic": (
        "<header><h1>Site</h1><nav><ul>{menu}</ul></nav></header><main><article><header><h1>{title}</h1></header>{body}"
        '<div class="share-bar">{other}</div></article><section id="comments"><article><p>{more}</article></section>'
        "</main><aside>{other}</aside><form><p>{fixed}<button>Go</button></form><footer>{fixed}</footer>"
    ),
    "meaningless-classes": (
        '<div class="k1"><p>{fixed}<p>{fixed} too</div><div class="k2"><ul>{menu}</ul></div><div class="k3">'
        '<div class="k4"><h1>{title}</h1><div class="k5">Posted on day {number}</div>{body}<p class="k6">{fixed}</div>'
        '<div class="k7"><div class="k8"><p>{other}</div><div class="k8"><p>{more}</div></div></div>'
    ),
    "bare-divs": (
        "<div>{fixed}</div><div><h1>{title}</h1></div><div>{body}</div><div><p>{other}</div><div>{fixed}</div>"
    ),
    "table": "<table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}<td>{fixed}<tr><td>{other}</table>",
    "line-breaks": '<ul>{menu}</ul><h1>{title}</h1><div class="text has-comments">{lines}</div><div>{fixed}</div>',
    "boxed-paragraphs": "<div><h1>{title}</h1><div><p>{fixed}</div></div><div>{boxes}</div><div>{other}</div>",
    "flat": "<ul>{menu}</ul><h1>{title}</h1>{body}<div>{fixed}</div>",
    "wrapped": (
        '<form><div class="with-sidebar"><div><h1>{title}</h1>{body}</div><div class="sidebar">{other}</div></form>'
    ),
}


def generate_page(site, page_id):
    """Return a row for the pages table and its expected main text."""
    blocks = [
        generate_text(page_id, 5),
        *(generate_text(1000 * page_id + i, 35) for i in range(2 + page_id % 4)),
    ]
    if "{body}" in TEMPLATES[site]:
        blocks.insert(2, "Background")
    body = "".join(
        f"<h2>{block}</h2>" if block == "Background" else f"<p>{block}</p>"
        for block in blocks[1:]
    )
    parts = {
        "fixed": generate_text(2, 200),
        "other": generate_text(-page_id, 12) + "!",
        "more": generate_text(f"x{page_id}", 30),
        "menu": MENU,
    }
    parts |= {
        "lines": "<br> <br>".join(blocks[1:]),
        "boxes": "".join(f"<div><p>{text}</div>" for text in blocks[1:]),
    }
    markup = TEMPLATES[site].format(title=blocks[0], body=body, number=page_id, **parts)
    return (page_id, f"https://{site}.example.org/{page_id}", markup), "\n\n".join(
        blocks
    )


def collect_main_texts(spark, rows):
    return [
        row.text
        for row in sorted(
            extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
        )
    ]


def test_page_main_texts_returns_article_for_each_sample_page(
    spark, sample_dir, empty_dir
):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected[page["page_id"]] = (page["page_id"], page["url"], text, len(text))
    assert collect_by_id(page_main_texts(spark, sample_dir)) == expected
    assert page_main_texts(spark, empty_dir).count() == 0


def test_removes_boilerplate_for_every_site_template(spark, no_broadcasts):
    pages = [
        generate_page(site, 100 * site_no + page_no)
        for site_no, site in enumerate(TEMPLATES, 1)
        for page_no in range(9)
    ]
    assert collect_main_texts(spark, [row for row, _ in pages]) == [
        text for _, text in pages
    ]


def test_detecting_unmarked_boilerplate_requires_multiple_pages_per_site(spark):
    pages = [generate_page("flat", page_id) for page_id in range(1, 5)]
    same_host_texts = collect_main_texts(spark, [row for row, _ in pages])
    distinct_host_texts = collect_main_texts(
        spark,
        [(n, f"http://host{n}.example.org", markup) for (n, _, markup), _ in pages],
    )
    assert same_host_texts == [text for _, text in pages]
    assert all(text.endswith(generate_text(2, 200)) for text in distinct_host_texts)


def test_preserves_data_table_with_headers_repeated_across_pages(spark):
    cells_by_page = [
        ["Year", "Riders", str(2000 + n), f"{123_456_789 * n:,}"] for n in range(1, 7)
    ]
    table = '<table class="figures"><tr><th>{}<th>{}<tr><td>{}<td>{}</table>'
    rows = [
        (n, "http://a.example", f"<p>{generate_text(n, 50)}{table.format(*cells)}")
        for n, cells in enumerate(cells_by_page)
    ]
    assert collect_main_texts(spark, rows) == [
        "\n\n".join([generate_text(n, 50), *cells])
        for n, cells in enumerate(cells_by_page)
    ]


def test_handles_edge_case_rows(spark):
    (_, url, markup), text = generate_page("semantic", 1)
    long_text = generate_text(3, 100_000)
    rows = [
        (1, url, markup),
        (1, url, markup),
        (2, url, markup + "<!-- served again -->"),
        (3, None, markup),
    ]
    rows += [
        (4, "no host", None),
        (5, "http://a.example", ""),
        (6, "http://b.example", "<nav>menu</nav>"),
    ]
    rows += [
        (7, None, "no markup"),
        (8, "http://c.example", "<div>" * 3000 + long_text),
        (None, None, "<p>no id"),
    ]
    pages_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS layout", "3 AS page"
    )
    actual = extract_main_text(
        pages_df, keep=["page_id", "text", "layout", "page"]
    ).collect()
    assert [row.text for row in actual] == [text] * 4 + [
        "",
        "",
        "",
        "no markup",
        long_text,
        "no id",
    ]
    assert {(row.layout, row.page) for row in actual} == {(2, 3)}


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<P>a  &amp;\n b&nbsp;c &#x1F600;&lt;p&gt;<p>un<b>broken</B> x<br>y",
            ["a & b c 😀<p>", "unbroken x y"],
        ),
        (
            '<script>var p="</p><p>no"</script><style>p{}</style><title>no</title>yes<!-- <p>no -->',
            ["yes"],
        ),
        (
            "<p title=\"a > b\" class='>'>1 < 2 and 3 <4</p></div></p>tail<p",
            ["1 < 2 and 3 <4", "tail"],
        ),
        (
            '<div hidden><p>no</div><p>a<span style="display: none">no</span> <span class="ad">no</span>b',
            ["a b"],
        ),
        (
            '<pre>x <span class="comment"># kept</span></pre><ul><li>a<li>b<ul><li>c</ul>d</ul>',
            ["x # kept", *"abcd"],
        ),
        ("a&#" + "9" * 5000 + ";<hr>b<script>never closed", ["a\ufffd", "b"]),
    ],
)
def test_parses_malformed_html_like_a_browser(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks
