import html
import math
import re

import pytest

from clicktide.llm import queries
from clicktide.llm.extraction import composite_density, extract_main_text
from clicktide.llm.tables import SCHEMAS, read_corpus_table
from clicktide.session import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    records,
    with_conflicting_columns,
)

# These pages are synthetic test data, and some are intentionally malformed.
ONE = generate_text(1, 90)
TWO = generate_text(2, 70)
OTHER = generate_text(3, 200)
BODY = f"<p>{ONE}</p><p>{TWO}</p>"
ARTICLE = f"{ONE} {TWO}"
MENU_HTML = (
    "<div><ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
    + "</ul></div>"
)
EXTRACTION_CASES = {
    "density alone": (
        f"{MENU_HTML}<div>Buy now and save</div><div>{BODY}</div><div>All rights kept</div>",
        ARTICLE,
    ),
    "title beside the body": (
        f"{MENU_HTML}<div><h1>Title</h1><div>{BODY}</div></div>{MENU_HTML}",
        f"Title {ARTICLE}",
    ),
    "split article": (
        f"{MENU_HTML}<div><div>{BODY}</div>{MENU_HTML}<div>{BODY}</div></div>",
        f"{ARTICLE} {ARTICLE}",
    ),
    "one paragraph": (
        f"{MENU_HTML}<div>Buy now and save</div><div><p>{ONE}</p></div><div>All rights kept</div>",
        ONE,
    ),
    "unnamed column": (
        f"{MENU_HTML}<div class='x1'>{BODY}</div><div class='x2'><p>{generate_text(4, 80)}</p></div>",
        ARTICLE,
    ),
    "short section": (
        f"{MENU_HTML}<section>{BODY}</section><section><p>The end</p></section>",
        f"{ARTICLE} The end",
    ),
    "links inside": (f"<div><p>{ONE}</p>{MENU_HTML}<p>{TWO}</p></div>", ARTICLE),
    "table layout": (
        f"<table><tr><td>{MENU_HTML}<td>{ONE}<br>{TWO}<tr><td>Imprint</table>",
        ARTICLE,
    ),
    "longer comments": (
        f"<div>{BODY}</div><div id='userComments'><article><p>{OTHER}</p></article></div>",
        ARTICLE,
    ),
    "furniture": (
        f"<header>{OTHER}</header><div class='cookie-bar'>{OTHER}</div><main>{BODY}<form>{OTHER}</form>"
        f"<aside>{OTHER}</aside><p hidden>{OTHER}</p></main><footer>{OTHER}</footer>",
        ARTICLE,
    ),
    "wrapping form": (
        f"<form><div class='has-sidebar'><article>{BODY}</article></div></form>",
        ARTICLE,
    ),
    "own header": (
        f"<article><header><h1>Title</h1></header><section>{BODY}</section></article>",
        f"Title {ARTICLE}",
    ),
    "anchored heading": (
        f"<article><h2 id='market-share'>Share</h2>{BODY}</article>",
        f"Share {ARTICLE}",
    ),
    "coloured listing": (
        f"<article>{BODY}<pre><code>x = 1 <span class='token comment'># why</span></code></pre></article>",
        f"{ARTICLE} x = 1 # why",
    ),
    "references": (
        "<p>a&amp;b &lt;i&gt; &#233;&#x4e2d;  c\n\td<b>e</b>f <a href=x>g</a></p>",
        "a&b <i> é中 c def g",
    ),
    "unclosed tags": (
        f"<article><h1>Title<p><b>{ONE}<br><p>{TWO}</i><a href='cut",
        f"Title {ARTICLE}",
    ),
    "scripts": (
        f"<title>T</title><script>x='</p>'</script><style>p{{}}</style><!-- <p>c</p> --><![x]>{BODY}",
        ARTICLE,
    ),
    "deep": ("<div>" * 20_000 + BODY, ARTICLE),
    "long": (f"<article>{BODY * 1500}</article>", " ".join([ARTICLE] * 1500)),
    "plain text": ("just text", "just text"),
    "only a menu": (MENU_HTML, ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = create_local_df(
        spark,
        [(None, name, page) for name, (page, _) in EXTRACTION_CASES.items()] * 2,
        SCHEMAS["pages"],
    )
    return (
        extract_main_text(with_conflicting_columns(pages, "text")).toArrow().to_pylist()
    )


@pytest.mark.parametrize("name", EXTRACTION_CASES)
def test_main_text_is_extracted(extracted, name):
    assert [row["text"] for row in extracted if row["url"] == name] == [
        EXTRACTION_CASES[name][1]
    ] * 2


def test_other_columns_and_empty_tables_pass_through(spark, extracted):
    assert_conflicting_columns_preserved(extracted)
    assert (
        records(extract_main_text(create_local_df(spark, [], SCHEMAS["pages"]))) == []
    )


def test_composite_density_matches_formula():
    base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.25) == pytest.approx(
        25 * math.log(100 / 20 * 4 / 2, base)
    )
    assert (
        composite_density(100, 4, 100, 4, 0.25)
        == composite_density(0, 0, 0, 0, 0.25)
        == 0
    )


def test_query_returns_text_of_each_article_element(spark, medium_dir):
    def extract_article_text(page_html):
        inner_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = records(read_corpus_table(spark, medium_dir, "pages"))
    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in pages
    ]
    assert (
        sorted(map(tuple, queries.main_texts(spark, medium_dir).collect())) == expected
    )
