"""Test that main text extraction recovers the articles embedded in generated pages."""

import html
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from ledgerlight.llm.extraction import (
    infer_templates,
    extract_main_text,
    page_main_text,
)
from ledgerlight.llm.kernels.templates import Page, Template
from tests.llm.corpora import (
    collect_and_check_passthrough,
    generate_text,
    stored,
    with_conflicting_columns,
)

PAGE_COLUMNS = "page_id long, url string, html string"

# Only the last layout has semantic tags or names that identify the article.
LAYOUTS = {
    "divs": """<div class=a1>{menu}</div><div class=b2>{stock}</div><div class=c3>
        <div class=d4><h1>{title}</h1>{paragraphs}<p>Tell your friends about us.</p>
        <div class=e5>{stock}</div></div><div class=f6><h3>Readers say</h3>{comments}</div></div>
        <div class=g7><p>{about}</p></div>""",
    "table": """<table><tr><td class=l>{menu}<td class=m><h1>{title}</h1>{paragraphs}
        <td class=r>{about}</table>{offer}<center>Page {number} of many</center>""",
    "split": """<div id=top><h1>The Site</h1>{menu}</div><div id=post-{number}><h1>{title}</h1>
        <div class=when>Day {number}</div><div class=body>{paragraphs}{offer}{menu}</div></div>
        <div>{comments}</div>""",
    "lines": """{menu}<div class=x><h1>{title}</h1>{divs}</div><div class=y>{about}</div>""",
    "named": """<form><header>{stock}</header><div class="page has-sidebar"><article>
        <header><h1>{title}</h1></header>{paragraphs}<div class=adSlot>{noise}</div>
        <section id=comments><article><p>{noise} {noise}</article></section></article>
        <aside>{noise}</aside></div></form>""",
}


def generate_page(layout: str, page_number: int) -> tuple[str, str]:
    """Return a generated HTML page and its expected article text."""
    rng = random.Random(f"{layout} {page_number}")

    def sample_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.getrandbits(40), rng.randint(min_words, max_words))

    title = sample_text(3, 8)
    lines = [sample_text(3, 60) for _ in range(rng.randint(1, 6))]
    comments = [
        f"<div class=h8><b>{sample_text(1, 2)}</b><p>{sample_text(5, 90)}</div>"
        for _ in lines[1:] * 2
    ]
    body = LAYOUTS[layout].format(
        title=title,
        number=page_number,
        paragraphs="".join(f"<p>{line}</p>" for line in lines),
        divs="".join(f"<div class=line>{line}</div>" for line in lines),
        menu="<ul>"
        + "".join(f"<li><a href=/>{sample_text(1, 9)}</a>" for _ in range(5))
        + "</ul>",
        stock=generate_text(rng.randrange(3), 30),
        about=generate_text(99, 400),
        offer="<div class=i9><h4>Offer</h4><p>Two for one.</div>" * (page_number % 2),
        comments="".join(comments),
        noise=sample_text(200, 300),
    )
    return f"<html><head><title>{title}</title></head><body>{body}", "\n".join(
        [title, *lines]
    )


def run_extraction(spark, rows: list[tuple]) -> list[tuple]:
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGE_COLUMNS)
    ).withColumn("text", lit(0))
    return collect_and_check_passthrough(
        extract_main_text(pages_df, infer_templates(pages_df)), "page_id", "text"
    )


@pytest.mark.parametrize(
    "source, text",
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f", "a bc d\ne\nf"),
        (
            "<p>&lt;p&gt; &amp;lt; &#233;&#x1F600;&nbsp;&bogus; 1 < 2",
            "<p> &lt; é😀 &bogus; 1 < 2",
        ),
        (
            "<script>'</p><p>no'</SCRIPT><style>p{}</style><!-- <p>no --><P title='a>b'>yes",
            "yes",
        ),
        ("<p>yes<script>never closed", "yes"),
        (
            "<p>a <button>no <i>no</i></button>b<span hidden>no<span>no</span>no</span>",
            "a b",
        ),
        ("<div><p>a</div></div></p><nav><p>menu", "a"),
        (
            "<article><h1>T</h1><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>",
            "T\na\nb\nc\nd",
        ),
        (
            "<article><p>Some longer text.<p><a href=/>A link</a>",
            "Some longer text.\nA link",
        ),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        ("plain text", "plain text"),
        pytest.param("<p>a&#" + "9" * 5000 + ";", "a�", id="endless reference"),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep nesting"),
        pytest.param("ok" + '<a b="' * 50_000, "ok", id="unclosed quotes"),
    ],
)
def test_parses_html_like_a_browser(source, text):
    assert Page(source).main_text(Template([])) == text


@pytest.mark.usefixtures("as_if_large")
def test_templates_recover_articles_missed_by_single_page_extraction(spark):
    cases = [
        (layout, *generate_page(layout, number))
        for layout in LAYOUTS
        for number in range(20)
    ]
    rows = [
        (n, f"https://{host}.test/{n}", page) for n, (host, page, _) in enumerate(cases)
    ]
    assert [text for _, text in sorted(run_extraction(spark, rows))] == [
        text for *_, text in cases
    ]
    assert (
        sum(Page(page).main_text(Template([])) != text for _, page, text in cases) > 30
    )


@pytest.mark.usefixtures("as_if_large")
def test_infers_template_for_each_layout_of_a_host(spark):
    sections = [*[(layout, 20) for layout in [*LAYOUTS, "divs"]], ("lines", 300)]
    cases = [
        (page.replace("<body>", f"<body><div class=part{section}>"), text)
        for section, (layout, num_pages) in enumerate(sections)
        for page, text in (generate_page(layout, number) for number in range(num_pages))
    ]
    rows = [(n, f"https://one.test/{n}", page) for n, (page, _) in enumerate(cases)]
    assert sum(text != cases[n][1] for n, text in run_extraction(spark, rows)) == 0


@pytest.mark.parametrize("row_tokens", [0, 10**6])
def test_whole_and_per_token_templates_extract_same_text(spark, row_tokens):
    cases = [
        (layout, *generate_page(layout, number))
        for layout in LAYOUTS
        for number in range(20)
    ] * 2
    rows = [
        (n, f"https://{host}.test/{n}", page) for n, (host, page, _) in enumerate(cases)
    ]
    rows += [(200, None, "<p>alone"), (201, "https://divs.test", None)]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGE_COLUMNS))
    result_df = extract_main_text(pages_df, infer_templates(pages_df), row_tokens)
    expected = [*(text for *_, text in cases), "alone", ""]
    assert sorted(collect_and_check_passthrough(result_df, "page_id", "text")) == list(
        enumerate(expected)
    )


def test_templates_generalize_to_unseen_pages(spark):
    cases = [generate_page("table", number) for number in range(30)]
    rows = [(n, "https://one.test", page) for n, (page, _) in enumerate(cases)]
    train_df, holdout_df = (
        spark.createDataFrame(split, PAGE_COLUMNS) for split in (rows[:20], rows[20:])
    )
    actual = (
        extract_main_text(holdout_df, infer_templates(train_df))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in actual] == [text for _, text in cases[20:]]


def test_few_near_duplicates_without_headline_do_not_form_a_layout(spark):
    articles = [f"<p>{generate_text(n, 40)}" for n in range(30)] + [
        f"<p>{generate_text(30, 40)}<pre>code"
    ] * 3
    rows = [
        (n, "https://one.test", f"<article>{article}</article><div>Visit {n}</div>")
        for n, article in enumerate(articles)
    ]
    expected = [article[3:].replace("<pre>", "\n") for article in articles]
    assert [text for _, text in sorted(run_extraction(spark, rows))] == expected


def count_incomplete_articles(spark, tag: str, articles: list[str]) -> int:
    """Count a host's articles that aren't extracted intact. A counter makes each page unique."""
    rows = [
        (n, "https://one.test", f"<{tag}>{article}</{tag}><div class=z>Visit {n}</div>")
        for n, article in enumerate(articles)
    ]
    expected = [
        "\n".join(filter(None, re.split("<.*?>", article))) for article in articles
    ]
    return sum(text != expected[n] for n, text in run_extraction(spark, rows))


@pytest.mark.parametrize("tag", ["article", "div"])
def test_heavily_duplicated_article_is_extracted_intact(spark, tag):
    *unique_articles, duplicate = [
        f"<h1>{generate_text(n, 4)}</h1><p>{generate_text(n + 5000, 40)}</p>"
        for n in range(4001)
    ]
    duplicate += f"<div class=lead>{generate_text(1, 20)}</div><ul><li>one<li>two</ul>"
    duplicate += (
        "<blockquote>Well said.</blockquote><table><tr><td>left<td>right</table>"
    )
    assert (
        count_incomplete_articles(spark, tag, unique_articles + [duplicate] * 2000) == 0
    )


@pytest.mark.parametrize("tag", ["article", "div"])
def test_preserves_recurring_values_on_large_host(spark, tag):
    articles = [
        f"<h1>{generate_text(n, 4)}</h1><p>{generate_text(n + 5000, 40)}</p><div class=year>{1990 + n % 9}</div>"
        f"<table><tr><td>{('yes', 'no')[n % 2]}<td>{generate_text(n % 5, 12) if n else 'unique'}</table>"
        f"<div class=needs><ul><li>{generate_text(n % 7, 12)}<li>{n % 3} eggs</ul></div>"
        for n in range(600)
    ]
    assert count_incomplete_articles(spark, tag, articles) == 0


def test_removes_boilerplate_but_keeps_unique_text_in_same_element(spark):
    cases = [generate_page("divs", number) for number in range(60)]
    unique_text, (page, text) = generate_text(1000, 30), cases[0]
    cases[0] = (
        re.sub("(?<=<div class=e5>)[^<]*", unique_text, page),
        f"{text}\n{unique_text}",
    )
    rows = [(n, "https://one.test", page) for n, (page, _) in enumerate(cases)]
    assert [text for _, text in sorted(run_extraction(spark, rows))] == [
        text for _, text in cases
    ]


def test_handles_edge_case_rows_and_duplicate_articles(spark):
    def make_page(*lines: str) -> str:
        return f"<nav>{generate_text(len(lines), 3)}</nav><article><h1>{'<p>'.join(lines)}</article>"

    def make_article(seed: int, *extra_lines: str) -> tuple[str, str]:
        lines = [generate_text(seed, 4), generate_text(-seed, 40), *extra_lines]
        return make_page(f"{lines[0]}</h1>", *lines[1:]), re.sub(
            "<.*?>", "", "\n".join(lines)
        )

    cases = [
        (1, None, *make_article(1)),
        (None, "", *make_article(2)),
        (3, "http://[", *make_article(3)),
    ]
    cases += [(4, "http://a.test", None, ""), (5, "http://a.test", "", "")]
    cases += [(6, "http://copies.test", *make_article(6))] * 4
    cases += [(7, "http://mostly.test", *make_article(7, "<ul><li>point</ul>"))] * 4
    cases += [
        (n, "HTTP://me@Mostly.test:80/", *make_article(n, "A common quote."))
        for n in (8, 9, 10)
    ]
    cases += [
        (
            11,
            "http://a.test",
            *make_article(11, *[generate_text(n, 20) for n in range(5000)]),
        )
    ]
    actual = run_extraction(spark, [case[:3] for case in cases])
    assert Counter(actual) == Counter((case[0], case[3]) for case in cases)


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []) == []


def test_extracts_articles_from_sample_pages(spark, sample_folder):
    expected = set()
    for page_id, url, source in stored(
        sample_folder, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<.*?>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.add((page_id, url, text, len(text)))
    assert set(map(tuple, page_main_text(spark, sample_folder).collect())) == expected
