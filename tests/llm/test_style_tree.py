"""Test main text extraction on synthetic sites with known article content."""

from __future__ import annotations

import math

import pytest

from starloom.llm.style_tree import extract_main_text, build_site_style_tree
from tests.llm.support import (
    generate_text,
    create_partitioned_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted

SCHEMA = "page_id long, url string, html string"


def extract_page_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    pages_df = create_partitioned_df(
        spark, [(n, *page) for n, page in enumerate(pages)], SCHEMA
    )
    return [
        text
        for _, text in collect_sorted(extract_main_text(pages_df), "page_id", "text")
    ]


def generate_article(seed: int) -> list[str]:
    return [
        generate_text(seed, 5),
        "A line that every article has.",
        *(generate_text(100 * seed + n, 30) for n in range(1 + seed % 4)),
    ]


def generate_unmarked_page(seed: int) -> str:
    """Generate a page with no semantic markup identifying the article."""
    return (
        f"<body><div>The Daily Invention, with all the news that fits</div><div>Buy {generate_text(seed % 3, 9)} now</div>"
        f"<div><div>{''.join(f'<p>{block}' for block in generate_article(seed))}<p class=x7>Tell your friends.</p></div>"
        f"<div><h3>About us</h3><p>{generate_text(999, 60)}</p></div></div><p>All rights reserved.</p></body>"
    )


def test_detects_and_removes_boilerplate_per_site(spark):
    pages = [
        (
            f"https://{'WWW.' * (seed % 2)}daily.example:80/{seed}",
            generate_unmarked_page(seed),
        )
        for seed in range(1, 41)
    ]
    texts = extract_page_texts(
        spark, [*pages, ("http://other.example/", generate_unmarked_page(1))]
    )
    assert texts[:-1] == ["\n".join(generate_article(seed)) for seed in range(1, 41)]
    assert "All rights reserved." in texts[-1]


def test_duplicate_pages_retain_article_text(spark):
    seeds = [1] * 15 + list(range(2, 30))
    pages = [("daily.example/a", generate_unmarked_page(seed)) for seed in seeds]
    assert extract_page_texts(spark, pages) == [
        "\n".join(generate_article(seed)) for seed in seeds
    ]


TEMPLATES = {
    "table-layout": "<table><tr><td>{notice}<tr><td>{menu}<td>{article}<td>{advert}<tr><td>{notice}</table>",
    "optional-notice": "<div class=a1>{menu}</div>{sometimes}<div class=a3>{article}</div><div class=a4>{notice}</div>",
    "unmarked-comments": "<div id=page-{seed}><div>{article}</div><div>{advert}</div><div>{comments}</div></div>",
    "teasers": "<article>{article}<span class=ad>{advert}</span></article><article><p>{teaser}</p></article>",
}


def test_extracts_articles_from_varied_templates(spark):
    def render_page(template: str, seed: int) -> str:
        headline, *paragraphs = generate_article(seed)
        return template.format(
            seed=seed,
            article=f"<h2>{headline}</h2><p>{'<p>'.join(paragraphs)}<table><tr><th>Price<td>free</table>",
            menu="<ul><li><a href=/>Home</a><li><a href=/about>About</a></ul>",
            notice=generate_text(998, 30),
            sometimes=f"<div class=a2>{generate_text(997, 30)}</div>" * (seed % 2),
            advert=generate_text(seed % 3, 12),
            comments="".join(
                f"<div><b>Reader {n}</b><p>{generate_text(7 * seed + n, 20)}</div>"
                for n in range(seed % 5)
            ),
            teaser=generate_text(5000 + seed, 10),
        )

    seeds = range(1, 31)
    pages = [
        (f"http://{site}.example/", render_page(TEMPLATES[site], seed))
        for site in TEMPLATES
        for seed in seeds
    ]
    assert extract_page_texts(spark, pages) == [
        "\n".join([*generate_article(seed), "Price", "free"]) for seed in seeds
    ] * len(TEMPLATES)


def test_presentation_and_content_entropy(spark):
    bodies = ["<p>same</p>", "<p>same</p>", "<p>some</p>", "<p>more</p><p>text</p>"]
    pages_df = create_partitioned_df(
        spark,
        [(0, "http://a.example", f"<div>{body}</div>") for body in bodies],
        SCHEMA,
    )
    node = build_site_style_tree(pages_df).filter("styles = 2").first()
    assert node.pages == 4
    assert node.presentation == pytest.approx(
        -0.75 * math.log(0.75, 4) - 0.25 * math.log(0.25, 4)
    )
    assert node.content == pytest.approx(1 - 2 / 5 * math.log(2, 4))


SINGLE_PAGES = {
    "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->"
    "<p>a &amp; b&#33;\n <b>c</b>d<br>e": "a & b! cd\ne",
    "<header><h1>Site</h1></header><nav>n</nav><article><header><h1>T</h1></header><p>body<aside>s</aside>"
    "<div class='ad-slot'>ad</div><ul><li>1<li>2</ul></article><div id=comments><article>mine</article></div>"
    "<form>f</form><div class=cookieNotice>c</div><footer>f</footer>": "T\nbody\n1\n2",
    "<div><a href=/>Home</a> | <a href=/b>More</a></div>"
    "<div><p>See <a href=/c>this</a> for more.</div>": "See this for more.",
    "<form><div class='page has-sidebar'><h1>T</h1><p>body</p></div></form>": "T\nbody",
    "<div><h1>T</h1><div><p>the whole story</p></div></div><div><div>me too</div></div>": "T\nthe whole story",
    "<main><table><tr><td>1<td>2<tr><td>3</table><p hidden>h<p style='display: none'>h</main>x": "1\n2\n3",
    "</div></p><![bogus]><p>broken <i>but</p> whole": "broken but\nwhole",
    "<nav>only a menu</nav><article></article>": "",
    "<div>" * 5000 + "deep": "deep",
    "<p>word " * 20_000: "\n".join(["word"] * 20_000),
    "plain text": "plain text",
    "": "",
    None: "",
}


def test_single_page_sites_fall_back_to_markup_heuristics(spark):
    assert extract_page_texts(spark, [(None, html) for html in SINGLE_PAGES]) == list(
        SINGLE_PAGES.values()
    )


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    pages_df = with_conflicting_columns(
        create_partitioned_df(
            spark, [(None, "http://a.example", "<nav>n</nav><p>kept")] * 2, SCHEMA
        )
    )
    texts_df = extract_main_text(
        pages_df.selectExpr("*", "'old' AS text", "0 AS layout")
    )
    assert (
        collect_sorted(texts_df, "page_id", "document", "layout", "text")
        == [(None, "document", 0, "kept")] * 2
    )
    assert extract_main_text(create_partitioned_df(spark, [], SCHEMA)).isEmpty()
