"""Tests for main-text extraction from HTML. All pages and reader comments are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fillbook.llm.corpus import read_table
from fillbook.llm.corpus_queries import page_texts
from fillbook.llm.html_blocks import parse_page
from fillbook.llm.html_text import extract_main_text, extract_page_text
from tests.comparison import assert_same_rows
from tests.llm.texts import generate_text, with_conflicting_columns

TITLE = "A headline"
FIRST = generate_text(1, 70)
SECOND = generate_text(2, 50)
THIRD = generate_text(3, 60)
BODY = (
    f"<p>{FIRST}<h2>Part two</h2><p>Short.<ul><li>one<li>two <b>words</b></ul>"
    f"<blockquote><p>{SECOND}</p></blockquote><table><tr><td>cell<td>other</table><p>{THIRD}</p>"
)
EXPECTED_ARTICLE_BLOCKS = [
    TITLE,
    FIRST,
    "Part two",
    "Short.",
    "one",
    "two words",
    SECOND,
    "cell",
    "other",
    THIRD,
]
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(12))
    + "</ul>"
)
NOISE = generate_text(9, 14)
REPLIES = "".join(
    f"<div><b>reader{n}</b><p>{generate_text(20 + n, 30)}</p></div>" for n in range(15)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article><header><h1>{TITLE}</h1></header>
        {BODY}<aside>{NOISE}</aside><footer>{NOISE}</footer></article><section id="comments">{REPLIES}</section></main>
        <form><label>{NOISE}</label></form><footer><p>{generate_text(4, 300)}</p></footer>""",
    "named divs": f"""<div class="cookieNotice"><p>{NOISE}</div>
        <div class="page has-sidebar"><div id="menu">{MENU}</div>
        <div class="post"><h1>{TITLE}</h1><div class="post-body">{BODY}<div class="ad-slot">{NOISE}</div></div></div>
        <div class="sidebar"><p>{generate_text(5, 90)}</p></div><div class="comment-list">{REPLIES}</div></div>""",
    "nameless divs": f"""<div class="k1">{MENU}</div><div class="k2">{NOISE}</div><div class="k3"><h1>{TITLE}</h1>{BODY}
        {MENU}</div><div class="k4">{REPLIES}</div><div class="k5"><h3>More</h3><p>{NOISE}</p></div>""",
    "bare divs": f"""<div>{MENU}</div><div><p>{NOISE}</p></div><div><h1>{TITLE}</h1>{BODY}</div><div>{REPLIES}</div>
        <div><p>{NOISE}</p></div>""",
    "table": f"""<table><tr><td colspan=3>{NOISE}<tr><td>{MENU}<td><h1>{TITLE}</h1>{BODY}<td><p>{NOISE}
        <tr><td>&copy; {NOISE}</table>""",
    "all in a form": f"<form><div>{MENU}</div><div class=a><h1>{TITLE}</h1>{BODY}</div><div>{NOISE}</div></form>",
    "one wrapper": f"<div class=k1><h1>{TITLE}</h1><div class=k2>{BODY}</div><div class=k3>{REPLIES}</div></div>",
    "misleading name": f'<div><h1>{TITLE}</h1><div class="post-body comments-open">{BODY}</div></div><div>{NOISE}',
    "no container": f"<nav>{MENU}</nav><h1>{TITLE}</h1>{BODY}<footer>{NOISE}",
    "second-level title": f"<div><h1><a href=/>Site</a></h1>{MENU}</div><div><h2>{TITLE}</h2><div>{BODY}</div></div>",
}


def extract_block_texts(html: str) -> list[str]:
    return [block.text for block in parse_page(html)[1]]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n\n") == EXPECTED_ARTICLE_BLOCKS


def test_extracts_all_individually_wrapped_sections_and_paragraphs():
    paragraphs = [FIRST, "Tiny.", generate_text(4, 400), SECOND]
    for template in (
        "<section><p>{}</p></section>",
        "<div class=text><p>{}</p></div>",
        "<div>{}</div>",
        "{}<br><br>",
    ):
        page = f"<div class=k1>{NOISE}</div><div class=k2><h1>{TITLE}</h1>{''.join(map(template.format, paragraphs))}</div>"
        assert extract_page_text(page).split("\n\n") == [TITLE, *paragraphs], template


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<P>a &amp;lt; b&nbsp;&#233;&#x1F600; &copy &bogus; 1 < 2",
            ["a &lt; b é😀 © &bogus; 1 < 2"],
        ),
        (
            "<p> in<i>line</i>\n\t <a href='x>y'>link</a><br>next<br> <br>block",
            ["inline link next", "block"],
        ),
        (
            '<title>t</title><script>"<p>x</p>"</script><style>p{}</style>a<!-- <p>b --> c',
            ["a c"],
        ),
        (
            "<p><b>open<p>next</div></p></p>tail<script>never closed<p>x",
            ["open", "next", "tail"],
        ),
        (
            'a<i hidden>b</i><div style="DISPLAY: none"><p>c</div><button>d</button><svg><path/></svg>e',
            ["a", "e"],
        ),
        (f"<p>&#{'9' * 9000};<a href='cut off", ["�"]),
    ],
    ids=["references", "inline", "no prose", "unbalanced", "hidden", "absurd"],
)
def test_parses_markup_like_a_browser(html, expected):
    assert extract_block_texts(html) == expected


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <h1> <a> </a> <li> <td> <br> <nav> <!-- < > = ' & x.".split()
        )
    )
)
@settings(deadline=None, max_examples=300)
def test_malformed_html_yields_subsequence_of_parsed_blocks(fragments):
    remaining = iter(extract_block_texts("".join(fragments)))
    assert all(
        block in remaining
        for block in extract_page_text("".join(fragments)).split("\n\n")
        if block
    )


def test_preserves_rows_and_columns_for_edge_case_pages(spark):
    paragraphs = [generate_text(seed, 30) for seed in range(3000)]
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU}</nav>"),
        (None, "bare text"),
        (5, "<div>" * 20_000 + "deep"),
    ]
    pages += [(6, "<p>".join(["", *paragraphs]))] * 2
    df = spark.createDataFrame(pages, "page_id long, html string")
    df = with_conflicting_columns(df).withColumn("text", lit(0))
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (None, "bare text"),
        (5, "deep"),
        *[(6, "\n\n".join(paragraphs))] * 2,
    ]
    assert_same_rows(
        extract_main_text(df).select("page_id", "text").collect(), expected
    )


def test_sample_page_texts_match_article_elements(spark, large_folder):
    pages = read_table(spark, large_folder, "pages").collect()
    texts = [
        "\n\n".join(
            extract_block_texts(page.html.split("<article>")[1].split("</article>")[0])
        )
        for page in pages
    ]
    expected = [
        (page.page_id, page.url, text, len(text)) for page, text in zip(pages, texts)
    ]
    assert_same_rows(page_texts(spark, large_folder).collect(), expected)
