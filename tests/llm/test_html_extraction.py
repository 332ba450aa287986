"""Tests that the highest-scoring span of a page is its article, with or without semantic markup."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import PAGES_SCHEMA, random_text
from tests.rows import table, collect_sorted_tuples
from tickloom.llm.html_extraction import (
    ContentWeights,
    find_max_subarray,
    extract_main_text,
    fit_content_weights,
    label_by_markup,
)

MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Item {n}</a></li>' for n in range(6))
    + "</ul>"
)
FIRST = random_text(40, 1)
SECOND = random_text(25, 2)


def make_page(article: str) -> str:
    return (
        '<!DOCTYPE html><html><head><title>Site</title><script>var t="</p>";</script></head>'
        f'<body class="sidebar"><header>Site name</header><nav>{MENU}</nav>'
        f'<div class="ad">{random_text(30, 3)}</div><article>{article}</article>'
        f'<section id="comments"><article><p>{random_text(300, 4)}</p></article></section>'
        "<footer>&copy; Site</footer></body></html>"
    )


@pytest.fixture(scope="module")
def weights(spark):
    htmls = [
        make_page(
            f"<h1>Title</h1><p>{random_text(50, n)}</p><p><b>{random_text(9, n)}<br>"
        )
        for n in range(40)
    ]
    rows = [
        (0, None, html)
        for html in [*htmls, None, "", "<p>no label</p>", "</main><main>"]
    ]
    return fit_content_weights(label_by_markup(table(spark, PAGES_SCHEMA, rows)))


@given(st.lists(st.integers(-5, 5)))
def test_max_subarray_matches_brute_force(scores):
    total, span = find_max_subarray(scores)
    offsets = range(len(scores) + 1)
    assert (
        total
        == sum(scores[span])
        == max(sum(scores[a:b]) for a in offsets for b in offsets)
    )


def test_max_subarray_returns_first_span_on_tie():
    assert find_max_subarray([0, 2, -5, 2]) == (2, slice(1, 2))


def test_word_weights_are_positive_and_tag_weights_are_not(weights):
    assert all(
        (score > 0) == kind.startswith("#")
        for (_, kind), score in weights.scores.items()
    )
    assert weights.scores["unmarked", "li"] < 10 * weights.scores["unmarked", "b"]


CASES = {
    "references": (
        make_page("<h1>A &amp;amp; B</h1><p> x&lt;y&#233;&#x41;\n\t z&nbsp;w</p>"),
        "A &amp; B x<yéA z w",
    ),
    "inline": (
        make_page("<p>un<b>break</b>able<br>next<!-- <p>no</p> --> one"),
        "unbreakable next one",
    ),
    "quotes": (make_page('<p title="a > b">1 < 2 and 3 > 2</p>'), "1 < 2 and 3 > 2"),
    "short ends": (
        make_page(f"<header><h1>Hi</h1></header><p>{FIRST}<p>Bye"),
        f"Hi {FIRST} Bye",
    ),
    "furniture inside": (
        make_page(
            f'<p>{FIRST}<aside>{MENU}</aside><p class="ad-slot">Buy<p>End.<form>Mail</form>'
        ),
        f"{FIRST} End.",
    ),
    "lists": (make_page("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>"), "a b c d"),
    "hidden": (
        make_page('<p>a b</p><p hidden>c</p><p style="display: none">d</p>'),
        "a b",
    ),
    "no article": (make_page(""), ""),
    "unmarked": (
        f"<div>{MENU}</div><div><p>{FIRST}</p><p>{SECOND}</p></div><div>{MENU}All rights</div>",
        f"{FIRST} {SECOND}",
    ),
    "wrapped in a form": (
        f"<form><nav>{MENU}</nav><article>{FIRST}</article></form>",
        FIRST,
    ),
    "form after text": (
        f"<p>Welcome</p><form><article>{FIRST}</article></form>",
        FIRST,
    ),
    "state in a class": (
        f'<article class="post comments-open"><p>{FIRST}</article>',
        FIRST,
    ),
    "layout wrappers": (
        '<a href="#c">Skip to content</a><div class="content-sidebar-wrap">'
        f'<div class="page-sidebar"><article><p>{FIRST}</article></div></div>',
        FIRST,
    ),
    "topics in ids": (
        make_page(
            f'<p>{FIRST}<h2 id="related-work">Work</h2><section id="social-history">Past</section>'
            '<pre>x <span class="hljs-comment"># why</span></pre><ul class="related-posts"><li>More'
        ),
        f"{FIRST} Work Past x # why",
    ),
    "cut off": (f'<article><p>{FIRST}<script>var x = "<p>', FIRST),
    "plain text": ("just  some words", "just some words"),
    "endless number": (f"<main>a &#{'9' * 5000}; b", "a � b"),
}


@pytest.mark.parametrize("case", CASES)
def test_extracts_only_article_text(weights, case):
    html, expected = CASES[case]
    assert weights.main_text(html) == expected
    assert ContentWeights.from_counts({}).main_text(html) == expected


def test_learns_tag_weights_from_labels(spark):
    rows = "".join(f"<tr><td>cell{n}</td></tr>" for n in range(30))
    html = f"<p>{FIRST}</p><table>{rows}</table>"
    schema = "html string, content_start long, content_end long"
    for end, last_word in [
        (len(html), "cell29"),
        (html.index("<table"), FIRST.split()[-1]),
    ]:
        fitted_weights = fit_content_weights(
            table(spark, schema, [(html, 0, end)] * 20)
        )
        assert fitted_weights.main_text(html).split()[-1] == last_word


def test_fitted_weights_extract_articles_without_semantic_tags_or_class_names(
    spark, sample_dir
):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    fitted_weights = fit_content_weights(
        label_by_markup(pages_df.filter("page_id % 2 = 0"))
    )
    held_out = [row.html for row in pages_df.filter("page_id % 2 = 1").collect()]

    def compute_accuracy(weights: ContentWeights) -> float:
        stripped = (re.sub(r' class="\w*"', "", html) for html in held_out)
        stripped = (
            re.sub("(article|nav|footer|aside|header)>", "div>", html)
            for html in stripped
        )
        pairs = zip(
            map(weights.main_text, stripped), map(fitted_weights.main_text, held_out)
        )
        return sum(actual == expected for actual, expected in pairs) / len(held_out)

    assert (
        compute_accuracy(fitted_weights) >= 0.98
        and compute_accuracy(ContentWeights.from_counts({})) < 0.5
    )


def test_learns_boilerplate_class_names_from_labels(spark):
    def make_html(extra: str = "") -> str:
        return f'<div class="sidebar"><p>{FIRST}{extra}<p>{SECOND}</div><p class="reklame">Kauf</p>'

    labelled_row = make_html(), make_html().index("<p>"), make_html().index("</div>")
    schema = "html string, content_start long, content_end long"
    fitted_weights = fit_content_weights(table(spark, schema, [labelled_row] * 60))
    assert (
        "reklame" in fitted_weights.furniture
        and "sidebar" not in fitted_weights.furniture
    )
    assert (
        fitted_weights.main_text(make_html('<p class="reklame">Jetzt</p>'))
        == f"{FIRST} {SECOND}"
    )


def test_handles_null_empty_and_deeply_nested_pages(spark, weights):
    nested_html = make_page("<div><p><b>😀 word" * 30_000)
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(None, None, None), (None, None, ""), *[(1, None, nested_html)] * 2],
    )
    extracted_df = extract_main_text(pages_df.withColumn("text", F.lit(0)), weights)
    assert (
        collect_sorted_tuples(extracted_df, "page_id", "n_chars")
        == [(None, 0)] * 2 + [(1, 7 * 30_000 - 1)] * 2
    )
