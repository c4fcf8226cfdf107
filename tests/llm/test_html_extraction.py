"""Tests for main-text extraction on synthetic HTML pages with various layouts."""

import html
import random
import re

import numpy as np
import pytest

from tests.llm.support import collect_ordered, generate_text, with_conflicting_columns
from tests.support import create_df, records, collect_sorted_tuples
from tripline.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    main_text,
    gaussian_smooth,
)
from tripline.llm.queries import page_texts

NAV_LINKS_HTML = "".join(
    f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(8)
)
LINK_BAR_HTML = " | ".join(f'<a href="/{n}">Item {n}</a>' for n in range(6))
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><p>{other}</p></header><nav><ul>{links}</ul></nav><main>
        <article><header><h1>{title}</h1></header>{paragraphs}<footer>Filed under things</footer>
        <section><article><p>{other}</p></article></section></article></main>
        <aside><article><p>{other}</p></article></aside><footer>{other}</footer>""",
    "named": """<div id="cookieNotice"><p>{other}</p></div><div class="page has-sidebar">
        <div class="post"><h1>{title}</h1><div class="ad-slot">{other}</div>
        <div class="body">{paragraphs}</div></div><div id="comments"><h3>Comments</h3>
        <div><p>{other}</p><p>{other}</p></div></div><div class="sidebar">{other}</div></div>""",
    "nameless": """<div><div>{bar}</div><div><ul>{links}</ul></div></div><div><span>We use
        cookies.</span><button>Fine</button></div><div><h1>{title}</h1>{paragraphs}<div>{bar}</div>
        </div><div><h3>More</h3><ul>{links}</ul></div><div><div><b>Reader</b><p>{short}</p></div>
        <div><b>Guest</b><p>{short}</p></div></div><div><i>All</i> <i>rights</i> reserved</div>""",
    "wordy": """<div><p>{short}</p></div><div>{bar}</div><div><h1>{title}</h1>{paragraphs}</div>
        <div><p>{other}</p></div><section id="reader-comments"><p>{other}{other}</p></section>""",
    "bare": """<div>{bar}</div><div><div><h1>{title}</h1>{bare_divs}</div><div><div>{short}</div>
        <div>{short}</div></div></div><div>{short}</div>""",
    "table": """<table><tr><td colspan=2>{bar}<tr><td><ul>{links}</ul>
        <td><h1>{title}</h1>{paragraphs}<tr><td><font size=1>Small print</font></table>""",
    "flat": """<div>{bar}</div><h1>{title}</h1>{paragraphs}<ul>{links}</ul>
        <form><label>Your mail</label><input></form><div><small>Small print</small></div>""",
    "wrapped": """<form><div class="sidebar-layout"><ul>{links}</ul><div><h1>{title}</h1>{divs}
        </div><div role="contentinfo">{other}</div></div></form>""",
}
SPLIT_ARTICLE_LAYOUTS = {
    "lead and body": """<div class=post><h1>T</h1><div class=lead><p>{}</p></div>
        <div class=body><p>{}</p></div></div>""",
    "titled lead": """<div id=post><div><h1>T</h1><p>{}</p></div><div><p>{}</p></div></div>""",
    "nested": """<div class=top><h1>T</h1><div class=lead>{}</div></div>
        <div class=row><div class=body>{}</div></div>""",
    "unwrapped": """<h1>T</h1><div><p>{}</p></div><section><p>{}</p></section>""",
    "lead and article": """<h1>T</h1><div class=lead><p>{}</p></div><article><p>{}</p></article>""",
    "sibling articles": """<article><h1>T</h1><p>{}</p></article><div class=ad>Buy now</div>
        <article class=more><p>{}</p></article>""",
    "articles under a title": """<main><h1>T</h1><article><p>{}</p></article>
        <article><p>{}</p></article></main>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    rng = random.Random(layout)
    for seed in range(60):
        sizes = [80, *rng.choices([1, 4, 30, 120, 900], k=rng.randint(0, 9))]
        blocks = [
            generate_text(seed + i, n)
            for i, n in enumerate(rng.sample(sizes, len(sizes)))
        ]
        page = LAYOUTS[layout].format(
            title="A title",
            paragraphs="".join(f"<p>{block}</p>" for block in blocks),
            divs="".join(f'<div class="text">{block}</div>' for block in blocks),
            bare_divs="".join(f"<div>{block}</div>" for block in blocks),
            other=generate_text(seed, 150, "de"),
            short=generate_text(seed, 25, "de"),
            links=NAV_LINKS_HTML,
            bar=LINK_BAR_HTML,
        )
        head = "<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style></head><body>"
        assert main_text(head + page) == "\n".join(["A title", *blocks])


@pytest.mark.parametrize("story", SPLIT_ARTICLE_LAYOUTS)
@pytest.mark.parametrize(
    "sizes", [(300, 400), (400, 300), (60, 900), (900, 60)], ids=str
)
def test_extracts_full_article_split_across_containers(story, sizes):
    blocks = [generate_text(seed, n) for seed, n in enumerate(sizes)]
    page = f"""<body><div>{LINK_BAR_HTML}</div>{SPLIT_ARTICLE_LAYOUTS[story].format(*blocks)}<div>Small print</div>
        <div class=comments><p>{generate_text(2, 150, "de")}</p></div></body>"""
    assert main_text(page) == "\n".join(["T", *blocks])


@pytest.mark.parametrize("tag", ["article", "div"])
def test_filters_sibling_text_by_text_to_tag_ratio(tag):
    article_text = generate_text(0, 400)
    sibling_text = generate_text(1, 300)
    page = f"<main><{tag}><h1>T</h1><p>{article_text}</p></{tag}><ul>{NAV_LINKS_HTML}</ul><div><p>{{}}</div></main>"
    tag_heavy_html = " ".join(
        f"<span><b>{word}</b></span>" for word in sibling_text.split()
    )
    assert main_text(page.format(sibling_text)) == f"T\n{article_text}\n{sibling_text}"
    assert main_text(page.format(tag_heavy_html)) == f"T\n{article_text}"


def test_keeps_short_articles_next_to_denser_lead():
    lead = "lead " * 40 + "end"
    first_article = "one " * 5 + "end"
    last_article = "two " * 5 + "end"
    page = f"""<p>{lead}</p><div></div><article><p>{first_article}</p></article>
        <div class=ad><p>Buy now</p></div><article><p>{last_article}</p></article>"""
    assert main_text(page) == f"{lead}\n{first_article}\n{last_article}"


def test_smoothing_preserves_paragraph_between_ads():
    *body, ending = blocks = [generate_text(seed, 100) for seed in range(12)]
    paragraphs = "".join(f"<p>{block}</p>" for block in body)
    ads = "<div class=ad>Buy now</div>" * 3
    page = f"""<div class=post><h1>T</h1><div class=body>{paragraphs}</div>{ads}
        <div class=ending><p>{ending}</p></div>{ads}</div>"""
    assert main_text(page) == "\n".join(["T", *blocks])


@pytest.mark.parametrize(
    "page, text",
    [
        ("plain  text", "plain text"),
        (
            "<p> a&amp;b &lt;i&gt;&nbsp;\n&#x1F600;<b>c</b>d<br>e<p>f",
            "a&b <i> 😀cd\ne\nf",
        ),
        (
            "<p>a<script>s='</p>'</script><!-- no --> b<span hidden>no</span></div></b>",
            "a b",
        ),
        (
            "<article>a<ul><li>one<li>two</ul><p><a href=x>Source</a>",
            "a\none\ntwo\nSource",
        ),
        ("<pre><code>x <span class=comment># why</span></code></pre>", "x # why"),
        ("<p>a&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;<![odd]>", "a\ufffdA"),
        ("<nav><a href=x>Home</a><article><h1>Title</h1><p>Text", "Title\nText"),
        ("<p>a" + "<!-- never closed>" * 50_000, "a"),
        (
            "<article><h1>Title</h1><p>Brief</article><div><p>" + "long " * 25,
            "Title\nBrief",
        ),
        ("<p>cut off <a hre", "cut off"),
        ("<nav>Home</nav><footer>Imprint</footer>", ""),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, "deep"),
    ],
    ids=lambda value: ascii(value[:20]),
)
def test_handles_markup_edge_cases(page, text):
    assert main_text(page) == text


def test_handles_random_malformed_html():
    rng = random.Random(1)
    tags = "p div a li td tr nav article h1 main br svg form table b select".split()
    fragments = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", "<{} class=ad/>")
    ]
    for _ in range(2000):
        page = "".join(
            rng.choices(
                [*fragments, *["word "] * 9, "<", "<a href>", "<p class>"], k=30
            )
        )
        assert all(line == line.strip() != "" for line in main_text(page).splitlines())


def test_smoothing_raises_short_lines_near_long_lines_above_threshold():
    ratios = np.array([1, 1, 1, 1, 20, 20, 1, 20, 20, 1, 1, 1, 1.0])
    smoothed = gaussian_smooth(ratios, sigma=1)
    assert np.flatnonzero(ratios >= cluster_threshold(ratios)).tolist() == [4, 5, 7, 8]
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == list(
        range(3, 10)
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    html_by_page_id = dict(
        collect_sorted_tuples(
            spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id", "html"
        )
    )
    actual = records(page_texts(spark, sample_dir))
    assert len(actual) == len(html_by_page_id)
    for row in actual:
        article = re.search(
            "<article>(.*)</article>", html_by_page_id[row["page_id"]], re.DOTALL
        )[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert row["text"] == "\n".join(filter(None, blocks))
        assert row["n_chars"] == len(row["text"])


def test_returns_one_row_per_input_row(spark):
    rows = [
        (0, None),
        (1, ""),
        (2, "<p>same"),
        (2, "<p>same"),
        (3, "<p>a long page</p>" * 60_000),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id long, html string", rows)
    )
    result_df = extract_main_text(pages_df.withColumn("text", pages_df.page_id))
    assert collect_ordered(result_df, "text", "page_id")[:4] == ["", "", "same", "same"]
    assert result_df.filter("page_id = 3").first().text == "\n".join(
        ["a long page"] * 60_000
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
