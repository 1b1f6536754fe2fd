"""Tests for template inference and main-text extraction. The sites are synthetic."""

import html
import itertools
import re

import pytest

from spinledger.llm import queries
from spinledger.llm.markup import TEXT
from spinledger.llm.templates import (
    hash_class_orders,
    infer_templates,
    extract_main_text,
)
from tests.llm.corpus import generate_text, stored, with_conflicting_columns
from tests.support import collect_sorted_rows


def make_sentence(seed, num_words=25):
    return " ".join(generate_text(seed, num_words).split())


def article(number):
    return [
        make_sentence(10 * number + i, 3 if number == 0 else 60)
        for i in range(2 + number % 3)
    ]


def render_paragraphs(lines):
    return f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line}" for line in lines[1:])


def unlabelled_page(number):
    """Build a page with no semantic markup to identify the article."""
    return (
        '<div class="t"><a href="/">Home</a> <a href="/a">All stories</a></div>'
        f'<div class="k"><p>{make_sentence(-1, 90)}</p></div>'
        f'<div class="w"><div class="l"><p>{make_sentence(900 + number, 20)}</p></div>'
        f'<div class="m">{render_paragraphs(article(number))}<p>Tell your friends!</div></div>'
        f'<div class="z">Page {number} of this site</div>'
    )


def discussed_page(number):
    """Build a page whose article element ends in reader comments with opaque class names."""
    comments = "".join(
        f'<div class="r"><b>reader {number}.{n}</b><p>{make_sentence(500 + 10 * number + n)}</p></div>'
        for n in range(number % 4)
    )
    return f'<article>{render_paragraphs(article(number))}<div class="d"><h3>Your say</h3>{comments}</div>'


def make_sections(number):
    seeds = range(700 + 10 * number, 701 + 10 * number + number % 3)
    return [(make_sentence(seed, 3), make_sentence(seed + 100)) for seed in seeds]


def make_sectioned_page(number):
    sections = "".join(
        f'<section><h2>{heading}</h2><p>{text}</p><a href="#">Back to top</a></section>'
        for heading, text in make_sections(number)
    )
    return f"<article>{render_paragraphs(article(number))}{sections}</article>"


def extract_text_rows(spark, rows):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    )
    return collect_sorted_rows(extract_main_text(pages_df), "page_id", "text")


SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just 1 < 2 text": "just 1 < 2 text",
    "<P title='a>b'>A&amp;B &#233;\n\t<B>c</b>d<br>e</i></div><p>cut <a href=": "A&B é cd\ne\ncut",
    "<script>'<p>x'</script><!-- <p>y --><style>p{}</style><p>z<script>never closed": "z",
    '<div class="has-sidebar"><header>Site</header><main>'
    "<article><header><h1>Title</h1>By me</header>"
    '<p>One <a href="/">link</a><span class="ad">Buy</span></p><aside>Aside</aside><p hidden>No</p>'
    '<ul><li>Two<li><a href="/">Next</a></ul><form><p>Mail</p></form><p>Two</p>'
    '<section id="comments"><article><p>First!</p></article></section></article></main></div>': (
        "Title\nOne link\nTwo\nTwo"
    ),
    "<form><nav>Menu</nav><h1>All</h1><p>in a form</form>": "All\nin a form",
    "<nav>Only a menu</nav>": "",
    "<div>" * 5000 + "deep": "deep",
    "<article>" + "<p>long</p>" * 20_000: "\n".join(["long"] * 20_000),
}


@pytest.fixture(scope="module")
def texts(spark):
    quoting_articles = [
        [*article(n), *["A much quoted passage."] * (n % 2)] for n in range(12)
    ]
    sites = {
        "unlabelled": [unlabelled_page(number) for number in range(8)],
        "discussed": [discussed_page(number) for number in range(8)],
        "sectioned": [make_sectioned_page(number) for number in range(8)],
        "copies": [
            f"<article>{render_paragraphs(article(1))}</article><footer>{n}"
            for n in range(6)
        ],
        "quoting": [
            f"<article>{render_paragraphs(lines)}</article>"
            for lines in quoting_articles
        ],
        **{f"single{n}": [page] for n, page in enumerate(SINGLE_PAGE_CASES)},
    }
    keys = [
        (site, number) for site, pages in sites.items() for number in range(len(pages))
    ]
    rows = [
        (i, f"https://{site}.example/{n}", sites[site][n])
        for i, (site, n) in enumerate(keys)
    ]
    return {keys[page_id]: text for page_id, text in extract_text_rows(spark, rows)}


def test_template_locates_short_and_long_articles_without_semantic_markup(texts):
    assert [texts["unlabelled", n].split("\n") for n in range(8)] == [
        article(n) for n in range(8)
    ]


def test_drops_reader_comments_and_keeps_article_sections(texts):
    for n in range(8):
        assert texts["discussed", n].split("\n") == article(n)
        assert texts["sectioned", n].split("\n") == [
            *article(n),
            *itertools.chain(*make_sections(n)),
        ]


def test_duplicates_and_shared_passages_are_not_treated_as_boilerplate(texts):
    assert texts["copies", 0].split("\n") == article(1)
    assert texts["quoting", 3].split("\n") == [*article(3), "A much quoted passage."]


def test_pages_without_template_fall_back_to_markup(texts):
    assert [texts[f"single{n}", 0] for n in range(len(SINGLE_PAGE_CASES))] == list(
        SINGLE_PAGE_CASES.values()
    )


@pytest.mark.parametrize("layout", [unlabelled_page, discussed_page])
@pytest.mark.parametrize(
    "usual", ['<div class="story">{}</div>', "<article>{}</article>"]
)
def test_rare_layout_on_large_host_gets_separate_template(spark, layout, usual):
    pages = [
        layout(n) if n < 8 else usual.format(render_paragraphs(article(n)))
        for n in range(300)
    ]
    actual = extract_text_rows(
        spark, [(n, "https://large.example/", page) for n, page in enumerate(pages)]
    )
    assert actual == [(n, "\n".join(article(n))) for n in range(300)]


def test_rare_layout_template_applies_to_unseen_pages(spark):
    def make_pages_df(pages):
        rows = [(n, "https://large.example/", page) for n, page in enumerate(pages)]
        return spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")

    training_df = make_pages_df(
        [
            unlabelled_page(n) if n < 8 else render_paragraphs(article(n))
            for n in range(100)
        ]
    )
    extracted_df = extract_main_text(
        make_pages_df([unlabelled_page(8)]), infer_templates(training_df)
    )
    assert extracted_df.first().text.split("\n") == article(8)


def test_duplicate_pages_with_distinct_markup_keep_article_text(spark):
    pages = [(render_paragraphs(article(n)), article(n)) for n in range(3, 100)]
    for n, tag in enumerate(["pre", "h4", "blockquote"]):
        pages += [
            (
                f"{render_paragraphs(article(n))}<{tag}>Quote</{tag}>",
                [*article(n), "Quote"],
            )
        ] * 4
    rows = [
        (n, "https://large.example/", f"<article>{body}")
        for n, (body, _) in enumerate(pages)
    ]
    assert extract_text_rows(spark, rows) == [
        (n, "\n".join(lines)) for n, (_, lines) in enumerate(pages)
    ]


def test_equivalence_classes_must_be_ordered_and_nested():
    def get_valid_classes(sequence, *classes):
        members = [
            {"token": token, "vector": vector, "pages": 9 - vector}
            for vector, tokens in enumerate(classes)
            for token in tokens
        ]
        return [
            vector
            for vector, order in hash_class_orders(sequence, members)
            if order is not None
        ]

    assert get_valid_classes([0, 4, 5, 4, 5, 1], [0, 1], [4, 5]) == [0, 1]
    assert get_valid_classes([0, 4, 5, 5, 4, 1], [0, 1], [4, 5]) == [0]
    assert get_valid_classes([0, 4, 1, 5], [0, 1], [4, 5]) == [0]
    assert get_valid_classes([0, TEXT, 1], [0, 1], [TEXT]) == [0]


def test_handles_empty_input_nulls_and_duplicate_rows(spark):
    assert extract_text_rows(spark, []) == []
    assert (
        extract_text_rows(spark, [(None, None, "<p>same")] * 5) == [(None, "same")] * 5
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_expected(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        return text, len(text)

    pages = stored(sample_dir, "pages", "page_id", "url", "html")
    actual = collect_sorted_rows(queries.page_texts(spark, str(sample_dir)))
    assert actual == sorted(
        (page_id, url, *extract_expected(page)) for page_id, url, page in pages
    )
