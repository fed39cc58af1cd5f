"""Tests for main text extraction from synthetic HTML pages with different layouts."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm.extraction import (
    composite_density,
    extract_main_text,
    with_main_text,
)
from tests.llm.corpus import (
    assert_rows_pass_through,
    generate_prose,
    with_conflicting_columns,
)

PARAGRAPHS = [generate_prose(seed, 28) for seed in range(4)] + ["Short."]
ARTICLE_HTML = "<h1>Title</h1>" + "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(12)) + "</ul>"
)
COMMENTS_HTML = f"<p>{generate_prose(9, 28)}</p>" * 9
DATED_COMMENTS_HTML = (
    f"<div><b>Sam</b> <time>May 1</time><p>{generate_prose(9, 90)}</p></div>" * 9
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <nav> <a href> <svg> <h1> <h2> <time> <![ < & x".split()

PAGE_LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>
        <aside>{COMMENTS_HTML}</aside><footer>All the small print</footer>""",
    "unlabelled": f"""<div>{LINKS_HTML}</div><div>We use cookies.</div><div><div>{ARTICLE_HTML}</div>
        <div>{LINKS_HTML}</div></div><div>Small print <a href="/">home</a></div>""",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Small print</table>",
    "longer comments": f"""<div class="post">{ARTICLE_HTML}</div>
        <div id="userComments"><article>{COMMENTS_HTML}</article></div>""",
    "dated comments": f"<div>{ARTICLE_HTML}</div><div>{DATED_COMMENTS_HTML}</div>",
    "announced comments": f"<div>{ARTICLE_HTML}</div><div><h2><b>9</b> Comments</h2>{COMMENTS_HTML}</div>",
    "comments inside": f"""<article>{ARTICLE_HTML}<h3>Comments (9)</h3>{COMMENTS_HTML}
        <h3>Leave a reply</h3><p>Be kind.</p></article>""",
    "clutter inside": f"""<article>{ARTICLE_HTML}<div class="ad-slot">Buy now</div>{LINKS_HTML}
        <form>Sign up</form><p hidden>Hidden</p><p style="display: none">Hidden</p></article>""",
    "labelled wrapper": f"""<form><div class="with-sidebar"><div>{ARTICLE_HTML}</div>
        <div class="sidebar">More</div></div></form>""",
    "labelled article": f'<article class="has-comments">{ARTICLE_HTML}</article><nav>{COMMENTS_HTML}</nav>',
    "wordy neighbours": f"<div>{generate_prose(7, 99)}</div><main>{ARTICLE_HTML}</main><div>{generate_prose(8, 99)}</div>",
    "lead apart": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML.replace('</p>', '</p><div>', 1)}</div></div>",
    "scripts": f"""<head><title>Tab</title><style>p {{}}</style><script>a = "<p>no</p>"</script>
        </head><!-- <p>no</p> --><![if x]><body>{ARTICLE_HTML}""",
}


@pytest.mark.parametrize("design", PAGE_LAYOUTS)
def test_extracts_article_without_boilerplate(design):
    assert extract_main_text(PAGE_LAYOUTS[design]) == "\n".join(["Title", *PARAGRAPHS])


def test_extracts_article_split_across_containers():
    first, second = (
        "<div><p>{}</p><p>{}</p></div>".format(*PARAGRAPHS[start:]) for start in (0, 2)
    )
    assert extract_main_text(f"{first}<div>{LINKS_HTML}</div>{second}") == "\n".join(
        PARAGRAPHS[:4]
    )


@pytest.mark.parametrize("count", [30, 300])
@pytest.mark.parametrize(
    "layout",
    [
        "<div>{head}{text}{tail}</div>",
        "{head}{text}{tail}",
        "<div>{head}<div><div>{text}</div></div>{tail}</div>",
        "<div>{head}<div>{text}<div>{links}</div></div>{tail}</div><div><p>{other}</p></div>",
    ],
    ids=["wrapped", "bare", "nested", "columns"],
)
def test_long_article_keeps_first_and_last_paragraphs(layout, count):
    first, *middle, last = (generate_prose(seed, 28) for seed in range(count + 2))
    article = layout.format(
        head=f"<div class=head><h1>Title</h1><p>{first}</p></div>",
        text=f"<div class=text><p>{'<p>'.join(middle)}</div>",
        tail=f"<div class=end><p>{last}</p></div><div class=promo>{COMMENTS_HTML}</div>",
        links=LINKS_HTML,
        other=generate_prose(999, 28),
    )
    html = f"<div>{LINKS_HTML}</div><div>We use cookies.</div>{article}"
    assert extract_main_text(html).splitlines() == ["Title", first, *middle, last]


@pytest.mark.parametrize(
    "html",
    [
        f"<div><h1>A question</h1><div>{DATED_COMMENTS_HTML}</div></div>",
        f"<article>{ARTICLE_HTML}<div>{DATED_COMMENTS_HTML}</div></article>",
        f"<article>{ARTICLE_HTML}<h2>Comments</h2>{DATED_COMMENTS_HTML}<h2>Naming</h2><p>Be brief.</p></article>",
    ],
    ids=["forum", "live report", "section on comments"],
)
def test_keeps_main_content_that_resembles_comments(html):
    assert extract_main_text(html).count(" ".join(generate_prose(9, 90).split())) == 9


def test_handles_block_tags_whitespace_and_html_entities():
    html = "<article><p> a\n\tb<b>c</b> <a href=x>&lt;d&gt;</a><br>&#233;&amp;lt;<p><i>e<p> <p>f"
    assert extract_main_text(html) == "a bc <d>\né&lt;\ne\nf"


def test_composite_density_matches_formula():
    base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.25) == pytest.approx(
        25 * math.log(5 * 2, base)
    )
    assert (
        composite_density(100, 4, 100, 4, 0.25) == composite_density(0, 1, 0, 0, 0) == 0
    )


def test_handles_deeply_nested_and_very_long_pages():
    assert (
        extract_main_text("<div>" * 20_000 + "Deep down" + "</span>" * 20_000)
        == "Deep down"
    )
    assert extract_main_text("<p>Again and again" * 20_000).count("\n") == 19_999
    assert extract_main_text(
        ARTICLE_HTML + "<h2>" * 20_000 + "Comments"
    ) == extract_main_text(ARTICLE_HTML)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_normalized_nonempty_lines(fragments):
    text = extract_main_text(" ".join(fragments))
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


def test_handles_edge_case_rows(spark):
    pages = [
        (None, None),
        (1, ""),
        (2, f"<nav>{LINKS_HTML}</nav>"),
        *[(3, "Bare text")] * 2,
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, "page_id long, html string")
    )
    rows = assert_rows_pass_through(with_main_text, pages_df, "text")
    assert [row.text for row in rows] == ["", "", "", "Bare text", "Bare text"]
