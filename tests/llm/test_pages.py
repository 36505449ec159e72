"""Test main-text extraction on pages with known article text. All pages are synthetic."""

import re
from html import unescape

import pytest

from countyworks.llm import jobs
from countyworks.llm.page_templates import extract_main_text
from tests.llm.made_up import generate_text, with_clashing_columns
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows

SCHEMA = "page_id bigint, url string, html string"

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>
        {paragraphs}<div class="adSlot">{advert}</div><form><p>Sign up</p></form></article>
        <section id="comments">{comments}</section></main><aside><p>{teaser}</p></aside><footer>{legal}</footer>""",
    "named": """<div class="page has-sidebar"><div class="top-menu">{menu}</div><div class="story"><h1>{title}</h1>
        <div class="text">{paragraphs}</div></div><div class="sidebar">{teaser}</div>
        <div class="comment-list">{comments}</div></div><div class="cookie">{legal}</div>""",
    "nameless": """<div>{menu}</div><div><p>{legal}</p></div><div><h1>{title}</h1><div>{advert}</div>{paragraphs}
        <p>Thanks for reading.</p></div><div>{comments}</div><div>{legal}</div>""",
    "obscure": """<div class="x1"><div class="qa">{menu}</div><div class="qb"><h1>{title}</h1></div>
        <div class="qc">{paragraphs}</div><div class="qd">{comments}</div><div class="qe">{legal}</div></div>""",
    "tabular": "<table><tr><td>{menu}<td><h1>{title}</h1>{paragraphs}<td>{advert}</table><center>{legal}</center>",
}


def site(rng, layout: str, n_pages: int):
    """Yield (HTML, expected article text) pairs for a synthetic site."""
    legal = generate_text(rng, 150)
    adverts = [generate_text(rng, 12) for _ in range(3)]
    for _ in range(n_pages):
        title, *paragraphs = blocks = [
            generate_text(rng, 5),
            *(generate_text(rng, 40) for _ in range(rng.randint(2, 6))),
        ]
        comments = (
            f"<div><div>{generate_text(rng, 2)}</div><p>{generate_text(rng, 30)}</p></div>"
            for _ in range(rng.randrange(9))
        )
        page = LAYOUTS[layout].format(
            title=title,
            paragraphs="".join(f"<p>{text}</p>" for text in paragraphs),
            menu="".join(f'<a href="/">{generate_text(rng, 3)}</a> ' for _ in range(9)),
            comments="".join(comments),
            advert=rng.choice(adverts),
            teaser=generate_text(rng, 30),
            legal=legal,
        )
        yield page, "\n\n".join(blocks)


def assert_extracted(spark, cases, **options):
    pages_df = spark.createDataFrame(
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)], SCHEMA
    )
    extracted_df = extract_main_text(with_clashing_columns(pages_df), **options)
    assert_same_rows(
        extracted_df,
        [(page_id, url, text) for page_id, (url, _, text) in enumerate(cases)],
    )


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "sf0.1"])
def test_job_extracts_exact_article_text(spark, data_root, dataset):
    def extract_article(html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    location = str(data_root / dataset)
    pages = read_rows(location, "pages")
    expected = [
        (row["page_id"], row["url"], text := extract_article(row["html"]), len(text))
        for row in pages
    ]
    assert_same_rows(jobs.page_texts(spark, location), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_site_templates_detect_unlabeled_boilerplate(
    spark, dice, small_batches, broadcast_bytes
):
    cases = [
        (f"https://{layout}.example.org/", *page)
        for layout in LAYOUTS
        for page in site(dice, layout, 30)
    ]
    assert_extracted(spark, cases, broadcast_bytes=broadcast_bytes)


def test_single_page_hosts_use_markup_heuristics(spark, dice):
    pages = [
        page
        for layout in ("semantic", "named", "tabular")
        for page in site(dice, layout, 8)
    ]
    assert_extracted(
        spark, [(f"http://{i}.example.org", *page) for i, page in enumerate(pages)]
    )


def test_duplicate_articles_are_not_treated_as_boilerplate(spark, dice):
    duplicate_page, *unique_pages = site(dice, "semantic", 21)
    cases = [("http://mirror.example.org", *duplicate_page)] * 5
    assert_extracted(
        spark,
        cases
        + [
            ("http://mixed.example.org", *page)
            for page in [duplicate_page] * 10 + unique_pages
        ],
    )


@pytest.mark.parametrize("layout", ["semantic", "named", "tabular"])
def test_preserves_recurring_headings_list_items_and_cells_for_any_host_size(
    spark, dice, layout
):
    pages = []
    for i, (html, text) in enumerate(site(dice, layout, 300)):
        ingredient = dice.choice(["salt", "flour", "eggs"])
        difficulty = dice.choice(["Easy", "Hard"])
        blocks = [
            "Ingredients",
            generate_text(dice, 2) if i == 0 else ingredient,
            "Method",
            difficulty,
            "Serves",
            str(i % 4),
        ]
        recipe = "<h2>{}</h2><ul><li>{}</ul><h3>{}</h3><ol><li><p>{}</ol><table><tr><th>{}<td>{}</table>"
        links = '<ul class="more"><li><a href="/">All recipes</a></ul>'
        last_paragraph = text.rpartition("\n")[2]
        html = html.replace(
            f"{last_paragraph}</p>",
            f"{last_paragraph}</p>{recipe.format(*blocks)}{links}",
        )
        pages.append((html, "\n\n".join([text, *blocks])))
    assert_extracted(
        spark,
        [
            (f"https://{size}.example.org/", *page)
            for size in (3, 300)
            for page in pages[:size]
        ],
    )


def test_handles_edge_case_markup(spark, dice):
    long_text = generate_text(dice, 100_000)
    cases = {
        None: "",
        "": "",
        "<script>a = '<p>no</p>'</script><style>p{}</style><!-- <p>no</p> --><title>no</title>": "",
        "plain &lt;b&gt; &amp;amp; a < b&#33; caf&eacute;&nbsp; \n x": "plain <b> &amp; a < b! café x",
        '<P title="a>b">un<B>closed<br>a<br> <br>b<p>c<svg><text>no</text></svg><i': "unclosed a\n\nb\n\nc",
        "<article><ul><li>one<li>two</ul><p hidden>no<p>see <a href=x>it</a> here</div>": "one\n\ntwo\n\nsee it here",
        "<div>" * 5000 + "deep": "deep",
        f"<article><p>{long_text}": long_text,
    }
    urls = [None, "not a url", "http://odd.example.org/"]
    assert_extracted(
        spark, [(url, html, text) for url in urls for html, text in cases.items()]
    )


def test_empty_input(spark):
    assert_extracted(spark, [])
