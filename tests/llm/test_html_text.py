"""Tests that HTML extraction keeps the full article and removes boilerplate. All inline pages are synthetic."""

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indexpanel.llm import queries
from indexpanel.llm.html_text import (
    score_containers,
    extract_main_text,
    extract_page_text,
)
from tests.llm.support import make_df, records, add_conflicting_columns
from tests.support.brute_force import read

PAGES_SCHEMA = pa.schema([("page_id", pa.int64()), ("html", pa.string())])
ONE, TWO, OTHER = (
    f"{word} paragraph, which runs on, and on, for long enough to be prose."
    for word in "ABX"
)
LINKS_HTML = (
    "<ul>" + '<li><a href="/">Somewhere else, entirely, on this site</a>' * 6 + "</ul>"
)
LINK_LINES = ["Somewhere else, entirely, on this site"] * 6
BODY_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
SUBTITLED = BODY_HTML.replace("h1", "h2")
LONG = " ".join([OTHER] * 6)
COMMENT_THREAD_HTML = f"<div><a href=/reader>A reader</a><p>{LONG}</p></div>" * 8
SIGNED_COMMENTS_HTML = "".join(
    f"<div><b>{name}</b><p>{OTHER}</p></div>"
    for name in ("Anna", "Bernd K.", "Cem, 3. Mai")
)
INTRO_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p>"
DATED_COMMENT_HTML = f"<div><b>Anna</b> <time>3. Mai</time><p>{OTHER}</p></div>"
CITATION_LINES = ["Roe, J. (2001). On harvests.", "Poe, K. (2003). On prices."]
CITATIONS_HTML = "".join(
    f"<li><a href=https://site{i}.example/>{line}</a>"
    for i, line in enumerate(CITATION_LINES)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{BODY_HTML}</article><footer>{OTHER}</footer>",
    "unnamed": f"<div>{LINKS_HTML}</div><div><div>{BODY_HTML}</div><div>Small print.</div></div>",
    "long comments": f"<div>{BODY_HTML}</div><div id='userComments'>{f'<article><p>{OTHER}</article>' * 30}</div>",
    "unnamed comments": f"<p>Notice.<div>{BODY_HTML}</div><div>{f'<div><p>{OTHER}</div>' * 8}</div><p>Small print.",
    "title apart": f"<div><h1>Title</h1></div><div><p>{ONE}<h2 class=section-header>Short.</h2><p>{TWO}</div>{LINKS_HTML}",
    "clutter inside": f"<main>{BODY_HTML}<aside>{OTHER}</aside><div class=ad-slot>{OTHER}</div><form>{OTHER}</form>{LINKS_HTML}",
    "siblings": f"<h1>Title</h1><div class=x><p>{ONE}<p>Short.</div><div>{LINKS_HTML}</div><div class=x><p>{TWO}</div>",
    "sections": f"<article><header><h1>Title</h1>By X</header><section><p>{ONE}<p>Short.</section><section>{TWO}",
    "blog": f"<div class=post><div class=post-header><h1>Title</h1>By X</div><p>{ONE}<p>Short.<p>{TWO}</div>",
    "wrapped in a form": f"<form><div class='page has-sidebar'>{BODY_HTML}</div><div class=sidebar>{OTHER}</div></form>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>Title<br>{ONE}<br><br>Short.<br>{TWO}<tr><td>Small print.</table>",
    "hidden": f"<title>X</title><div>{BODY_HTML}<p hidden>X<p style='display: none'>X</p><script>a='</p>X'</script><!--X-->",
    "notice": f"<div role=dialog>{OTHER * 9}</div><div class='cookie_notice'>{OTHER}</div>{BODY_HTML}",
    "wrapper named for its sidebar": f"<div class=sidebar-right><article>{SUBTITLED}</article><aside>{OTHER}</aside>",
    "post open to comments": f"<article class='post comments-open'>{BODY_HTML}</article><div class=comments>{COMMENT_THREAD_HTML}</div>",
    "long unnamed thread": f"<div>{BODY_HTML}</div><div>{COMMENT_THREAD_HTML}</div>",
    "long replies as articles": f"<main><article>{BODY_HTML}</article><section>{f'<article><p>{LONG}</article>' * 5}",
    "long replies as a list": f"<article>{BODY_HTML}</article><ol>{f'<li>{LONG}' * 8}</ol>",
    "replies inside the article": f"<article>{BODY_HTML}<section>{f'<article><p>{OTHER}</article>' * 5}</section></article>",
    "long unnamed notice": f"<div>{f'<p>{LONG}' * 4}</div><article>{BODY_HTML}</article>",
    "menu on one line": f"<div><p><a href=/>Home</a> | <a href=/us>About us</a></p>{BODY_HTML}</div>",
    "body in an inner article": f"<article><h1>Title</h1><article><p>{ONE}<p>Short.<p>{TWO}</article></article>",
    "form without a title": f"<form id=form1><div class=menu>{LINKS_HTML}</div><div>{SUBTITLED}</div><footer>{OTHER}",
    "long sign-up form": f"<div>{SUBTITLED}</div><form class=newsletter><div class=content>{LONG}</div></form>",
    "long unnamed form": f"<div>{SUBTITLED}</div><form><p>{LONG}</p></form>",
    "counted comments inside": f"<article>{BODY_HTML}<h2>2 Comments</h2><p>{LONG}<h3>A reader</h3><p>{LONG}</article>",
    "signed comments inside": f"<div>{BODY_HTML}<h3>Comments</h3>{COMMENT_THREAD_HTML}<h3>Leave a Reply</h3><p>{OTHER}</div>",
    "heading of named comments": f"<article>{BODY_HTML}<h2>Comments</h2><div class=comments>{COMMENT_THREAD_HTML}</div></article>",
    "comments midway": f"<main><h1>Title</h1><p>{ONE}<div><h2>Replies (8)</h2>{COMMENT_THREAD_HTML}</div><p>Short.<p>{TWO}",
    "sections named for their subjects": (
        f"<article><h1>Title</h1><section id=side-effects><p>{ONE}</section>"
        f"<section id=social-impact><h2>Short.</h2><p>{TWO}</section></article>"
    ),
    "boxes named for their subjects": (
        f"<div><h1>Title</h1><div class=informed-consent><p>{ONE}</div><p class=notice-period>Short.<p>{TWO}</div>"
    ),
    "heading named for its subject": f"<article><h1>Title</h1><p>{ONE}<h2 id=related-work>Short.</h2><p>{TWO}",
    "heading with an anchor": f"<article><h1>Title</h1><p>{ONE}<h2 id=short class=section-header>Short.</h2><p>{TWO}",
    "header of a section": f"<div><h1>Title</h1><p>{ONE}<div class=section-header><h2>Short.</h2></div><p>{TWO}</div>",
    "unnamed footer": f"<div>{BODY_HTML}</div><div>{OTHER}</div>",
    "comments by one reader": f"<article>{BODY_HTML}<h2>Kommentare</h2>{f'<div><b>Leser</b><p>{OTHER}</div>' * 3}",
    "post named for its subject": f"{LINKS_HTML}<div class='post social-policy'>{SUBTITLED}</div>",
    "post in a category": f"<div class='post advertising'>{SUBTITLED}</div><div class=advertising>{OTHER}</div>",
    "lead in the header": f"<article><header><h1>Title</h1>By X<p>{ONE}</p></header><p>Short.<p>{TWO}</article>",
    "last paragraph beside": f"<div>{INTRO_HTML}</div><p>{TWO}</p><p>Small print.",
    "notice above the title": f"<p>{OTHER}</p><div>{BODY_HTML}</div>",
    "last paragraph after an advert": f"<div>{INTRO_HTML}</div><div class=ad>{OTHER}</div><div><p>{TWO}</div>",
    "comments in another language": f"<div>{BODY_HTML}<h2>Kommentare</h2>{SIGNED_COMMENTS_HTML}</div>",
    "comments in a box of their own": f"<article>{BODY_HTML}<section><h2>Vos avis</h2><div>{COMMENT_THREAD_HTML}</div></section>",
    "comments signed below": f"<main>{BODY_HTML}<ol>{f'<li><p>{OTHER}</p><time>Yesterday</time>' * 3}</ol></main>",
    "adverts with longer names": (
        f"<article>{INTRO_HTML}<div class=ad-leaderboard><p>{OTHER}</div><div class=cookie-law>{OTHER}</div><p>{TWO}"
    ),
    "buttons": f"<article>{INTRO_HTML}<span class=share>Share</span> <ins class=adsbygoogle>X</ins><p>{TWO}</article>",
    "heading of dropped links": f"<article>{BODY_HTML}<h2>Mehr zum Thema</h2>{LINKS_HTML}</article>",
    "two dated comments": f"<div>{BODY_HTML}<h3>Kommentare</h3>{DATED_COMMENT_HTML * 2}</div>",
    "one dated comment": f"<div>{BODY_HTML}<section><h3>1 Kommentar</h3>{DATED_COMMENT_HTML}</section></div>",
    "comment by its microdata": f"<div>{BODY_HTML}<div itemtype=https://schema.org/Comment><p>{OTHER}</div></div>",
    "advert by its label": f"<article>{INTRO_HTML}<div aria-label=Advertisement>{OTHER}</div><p>{TWO}",
    "section labelled for its subject": f"<article>{INTRO_HTML}<section aria-label='Side effects'><p>{TWO}",
    "box hidden from screen readers": f"<article>{INTRO_HTML}<div aria-hidden=true>{OTHER}</div><p>{TWO}",
    "page behind a dialog": f"<div aria-hidden=true><article>{BODY_HTML}</article></div><div role=dialog>{OTHER}</div>",
    "copyright line": f"<div>{BODY_HTML}</div><p>© 2020 Example. {OTHER}</p>",
    "sharing links": f"<article>{BODY_HTML}<ul><li><a href=//a.example>Mail</a><li><a href=//b.example>Post</a></ul>",
    "links to other sites beside": f"<div>{BODY_HTML}</div><ul>{CITATIONS_HTML}</ul>",
    "heading between parts": f"<div><h1>Title</h1><p>{ONE}</div><h2>Short.</h2><div>Advertisement</div><p>{TWO}",
    "list between parts": f"<div><h1>Title</h1><p>{ONE}</div><div><ul><li>Short.</ul></div><div><p>{TWO}</div>",
    "rows of a grid": "".join(
        f"<div class=row><div class=col>{cell}</div><div>{LINKS_HTML}</div></div>"
        for cell in (INTRO_HTML, f"<p>{TWO}", "Top")
    ),
    "title above the columns": f"<h1>Title</h1>By X<div><div><p>{ONE}<p>Short.<p>{TWO}</div><div>{LINKS_HTML}</div></div>",
    "header beside the article": f"<main><header><h1>Title</h1><p>{ONE}</header><article><p>Short.<p>{TWO}</article>",
    "name of the site": f"<div><h1>Site</h1><p>{OTHER}</div><article>{SUBTITLED}</article>",
    "main part by its role": f"<div role=main>{BODY_HTML}</div><div><p>{OTHER}</div>",
    "text of an unnamed form": f"<div>{BODY_HTML}</div><div><h3>Stay in touch</h3><p>{OTHER}<form><input></form></div>",
    "linked title": f"<div class=post><h2><a href=/post>Title</a></h2><div class=entry><p>{ONE}<p>Short.<p>{TWO}",
    "linked title in a box": f"<article><div><h1><a href=/post>Title</a></h1></div><p>{ONE}<p>Short.<p>{TWO}",
    "linked name of the site": f"<h1><a href=/>Site</a></h1><div class=entry><p>Title<p>{ONE}<p>Short.<p>{TWO}",
    "long bare comments": f"<article>{BODY_HTML}<div class=comments>{f'<p>{LONG}' * 5}</div></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_same_article_from_each_layout(layout):
    assert (
        extract_page_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}")
        == f"Title\n{ONE}\nShort.\n{TWO}"
    )


def test_handles_entities_whitespace_and_inline_markup():
    page = "<article><p> a&amp;b &lt;p&gt; &#233;&eacute;\n\t<b>bo</b>ld <a href=x>link</a> <ul><li>one<li>two</ul>tail"
    assert extract_page_text(page) == "a&b <p> éé bold link\none\ntwo\ntail"
    assert (
        extract_page_text(
            "<b><p>one</b> two</p><pre><span class=comment># note</span></pre>"
        )
        == "one two\n# note"
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div><h1>Title</h1>{COMMENT_THREAD_HTML}</div>",
        f"<article><h1>Title</h1><div>{COMMENT_THREAD_HTML}",
    ],
)
def test_keeps_bylined_blocks_that_form_the_article_body(page):
    assert extract_page_text(LINKS_HTML + page) == "\n".join(
        ["Title", *["A reader", LONG] * 8]
    )


@pytest.mark.parametrize(
    ("part", "lines"),
    [
        (
            "<p>The <span class=share-price>42.10</span> figure <b class=ad>rose</b>",
            ["The 42.10 figure rose"],
        ),
        (
            "<table><tr><td class=share-price>42.10<td><span class=notice>Late</span></table>",
            ["42.10", "Late"],
        ),
        (f"{LINKS_HTML}<p>{TWO}", [*LINK_LINES, TWO]),
        (
            f"<div>{LINKS_HTML}</div><div><a href=/>Buy</a></div><p>End.",
            [*LINK_LINES, "End."],
        ),
        (f"<h2 id=navigation>Navigation</h2><p>{TWO}", ["Navigation", TWO]),
        (
            "".join(
                f"<section id={name.lower()}><h2>{name}</h2><p>{TWO}</section>"
                for name in ("Bread", "Cookies")
            ),
            ["Bread", TWO, "Cookies", TWO],
        ),
        (
            "".join(f"<div><b>Step {number}</b><p>{TWO}</div>" for number in "123"),
            ["Step 1", TWO, "Step 2", TWO, "Step 3", TWO],
        ),
        (
            f"{SIGNED_COMMENTS_HTML}<p>{TWO}",
            ["Anna", OTHER, "Bernd K.", OTHER, "Cem, 3. Mai", OTHER, TWO],
        ),
    ],
    ids=[
        "named words",
        "named cells",
        "sources",
        "boxed sources",
        "anchor",
        "anchored sections",
        "steps",
        "voices",
    ],
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_article_content_that_resembles_boilerplate(tag, part, lines):
    assert extract_page_text(
        f"{LINKS_HTML}<{tag}><h1>Title</h1><p>{ONE}</p>{part}</{tag}>"
    ) == "\n".join(["Title", ONE, *lines])


@pytest.mark.parametrize(
    ("heading", "tag", "labels"),
    [
        ([], "strong", ["Wheat", "Barley", "Oats"]),
        (["The interview"], "b", ["Host:", "Guest:", "Host:", "Guest:"]),
        (["As it happened"], "time", ["1 May", "2 May", "3 May"]),
        (["History"], "b", ["1990", "1995-99", "2004"]),
    ],
    ids=["glossary", "interview", "live report", "years"],
)
def test_trailing_labelled_entries_are_not_treated_as_comments(heading, tag, labels):
    entries = "".join(f"<div><{tag}>{label}</{tag}><p>{TWO}</div>" for label in labels)
    page = (
        f"<article><h1>Title</h1><p>{ONE}<h2>{''.join(heading)}</h2>{entries}</article>"
    )
    assert extract_page_text(page).split("\n") == [
        "Title",
        ONE,
        *heading,
        *(line for label in labels for line in (label, TWO)),
    ]


@pytest.mark.parametrize(
    ("start", "end"), [("<section>", "</section>"), ("<div class=part>", "</div>")]
)
def test_extracts_full_article_despite_long_subsection(start, end):
    nested_section = (
        f"{start}<h2>A</h2><p>Short.{start}<h3>B</h3>{f'<p>{LONG}' * 9}{end}{end}"
    )
    page = f"{LINKS_HTML}{start}<h1>Title</h1><p>{ONE}{nested_section}{start}<h2>C</h2><p>{TWO}{end}{end}"
    assert extract_page_text(page).split("\n") == [
        "Title",
        ONE,
        "A",
        "Short.",
        "B",
        *[LONG] * 9,
        "C",
        TWO,
    ]


def test_article_with_byline_and_date_is_not_treated_as_comment():
    page = f"<div><h2>Title</h2><p>{ONE}<h3>Report</h3><div>Anna <time>3 May</time><p>{LONG}</div></div>"
    assert extract_page_text(page).split("\n") == [
        "Title",
        ONE,
        "Report",
        "Anna 3 May",
        LONG,
    ]


@pytest.mark.parametrize("box", ["{}", "<section>{}</section>"])
def test_keeps_citations_and_blockquote_attribution(box):
    blockquote = f"<blockquote><p>{TWO}<footer>A poet</footer></blockquote>"
    citations = f"<h2>Read</h2><ol>{CITATIONS_HTML}</ol>"
    page = f"{LINKS_HTML}<article><h1>Title</h1><p>{ONE}{blockquote}{box.format(citations)}</article>"
    assert extract_page_text(page).split("\n") == [
        "Title",
        ONE,
        TWO,
        "A poet",
        "Read",
        *CITATION_LINES,
    ]


def test_keeps_long_text_despite_boilerplate_class_name():
    assert (
        extract_page_text(f"{LINKS_HTML}<div class=sidebar><p>{LONG}<p>{LONG}</div>")
        == f"{LONG}\n{LONG}"
    )


def test_selects_first_container_on_score_tie():
    page = "".join(
        f"<div><div><div><p>{text}</div>{LINKS_HTML}</div></div>" for text in (ONE, TWO)
    )
    assert (
        sorted(score_containers(page).values())[-2:] == [4.64, 4.64]
        and extract_page_text(page) == ONE
    )


PARAGRAPH_STRATEGY = st.tuples(st.integers(1, 80), st.integers(0, 4), st.booleans())


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.recursive(
            PARAGRAPH_STRATEGY,
            lambda children: st.lists(children, min_size=1, max_size=4),
        ),
        min_size=1,
        max_size=4,
    )
)
def test_container_scores_match_recursive_reference(tree):
    """``tree`` is a nested list whose leaves are ``(num_words, num_commas, is_link)`` paragraphs."""
    expected = {}

    def make_text(num_words: int, num_commas: int) -> str:
        return "word " * num_words + "," * num_commas + "end."

    def collect_paragraphs(node, depth: int) -> list[tuple]:
        if isinstance(node, tuple):
            return [(len(make_text(*node[:2])), *node[1:], depth)]
        return [
            paragraph
            for child in node
            for paragraph in collect_paragraphs(child, depth + 1)
        ]

    def render(node, element_id: str) -> str:
        if isinstance(node, tuple):
            return f"<p><a{' href=x' * node[2]}>{make_text(*node[:2])}</a></p>"
        paragraphs = collect_paragraphs(node, 0)
        depth_weights = {1: 1, 2: 1 / 2, 3: 1 / 6, 4: 1 / 9, 5: 1 / 12}
        raw_score = sum(
            (min(n / 25, 1) + num_commas + min(n / 100, 3))
            * depth_weights.get(depth, 0)
            for n, num_commas, _, depth in paragraphs
        )
        if raw_score:
            expected[element_id] = (
                raw_score
                * sum(n for n, _, is_link, _ in paragraphs if not is_link)
                / sum(n for n, *_ in paragraphs)
            )
        return f"<div id={element_id}>{''.join(render(child, f'{element_id}.{i}') for i, child in enumerate(node))}</div>"

    actual = score_containers(render(tree, "0"))
    assert {
        element.id: score for element, score in actual.items() if element.id
    } == pytest.approx(expected)


BLOCK_STRATEGY = st.tuples(
    st.sampled_from(["prose", "heading", "list", "label", "links"]), st.integers(1, 9)
)


@settings(max_examples=300, deadline=None)
@given(st.lists(BLOCK_STRATEGY, max_size=4), st.lists(BLOCK_STRATEGY, max_size=4))
def test_sibling_selection_matches_reference(before, after):
    """Random sibling blocks surround a main block with the title and 24 paragraphs, which always scores highest."""
    blocks = [*before, ("prose", 24), *after]
    main_index = len(before)
    templates = {
        "prose": "<p>{}",
        "heading": "<h2>{}</h2>",
        "list": "<li>{}",
        "label": "{}<br>",
    }
    page, lines = "", []
    for i, (kind, count) in enumerate(blocks):
        title = ["Title"] * (i == main_index)
        block_lines = [f"{i} {ONE}" if kind == "prose" else f"Line {i}"] * count
        inner_html = "".join(
            map(templates.get(kind, "<a href=/>{}</a><br>").format, block_lines)
        )
        page += f"<div>{'<h1>Title</h1>' * len(title)}{inner_html}</div>"
        lines.append(title + block_lines)

    def score_block(i: int) -> float:
        return sum(
            min(len(line) / 25, 1) + line.count(",") + min(len(line) / 100, 3)
            for line in lines[i]
        )

    prose_indices = [i for i, (kind, _) in enumerate(blocks) if kind == "prose"]
    article_indices = [
        i
        for i in prose_indices
        if i >= main_index or score_block(i) >= 0.2 * 2 * score_block(main_index)
    ]
    expected_indices = [
        i
        for i in range(article_indices[0], article_indices[-1] + 1)
        if blocks[i][0] not in ("label", "links")
    ]
    assert extract_page_text(page).split("\n") == [
        line for i in expected_indices for line in lines[i]
    ]


def test_keeps_article_about_comments():
    page = f"<article><h1>10 Responses</h1><p>{ONE}<h2>Comments</h2><p>{TWO}<p>{OTHER}</article>"
    assert extract_page_text(page) == f"10 Responses\n{ONE}\nComments\n{TWO}\n{OTHER}"


@pytest.mark.parametrize(("article", "expected"), [("", ""), ("<p>Hi", "Hi")])
def test_short_article_does_not_fall_back_to_boilerplate(article, expected):
    assert (
        extract_page_text(
            f"{LINKS_HTML}<div class=ad>{OTHER}</div><article>{article}</article><footer>{OTHER}"
        )
        == expected
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< </ > <![ <!-- & &# p a div li td b nav script article x <p> </p> <div>".split()
        )
    )
)
def test_malformed_html_yields_normalized_text(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_edge_case_rows(spark):
    pages = [
        None,
        "",
        " ",
        "plain  text",
        "<div>" * 20_000 + "deep",
        f"<p>{ONE}" * 30_000,
    ]
    rows = [*enumerate(pages), (None, "<p>twice"), (None, "<p>twice")]
    actual = records(
        extract_main_text(
            add_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA), "text")
        ),
        "page_id",
    )
    expected = [
        "",
        "",
        "",
        "plain text",
        "deep",
        "\n".join([ONE] * 30_000),
        "twice",
        "twice",
    ]
    assert [row["text"] for row in actual] == expected
    assert records(extract_main_text(make_df(spark, [], PAGES_SCHEMA)), "page_id") == []


def test_on_sample_tables(spark, sample_dir):
    expected = []
    for page in sorted(read(sample_dir, "pages"), key=lambda row: row["page_id"]):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append(
            {
                "page_id": page["page_id"],
                "url": page["url"],
                "text": text,
                "n_chars": len(text),
            }
        )
    assert records(queries.extract_articles(spark, sample_dir), "page_id") == expected
