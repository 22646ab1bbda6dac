"""HTML text extraction tests. All pages are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinfold.llm.html_text import extract_text, main_text
from tests.llm.texts import generate_text

ONE, TWO, THREE, COMMENT = (generate_text(seed, 60) for seed in range(4))
MENU = '<ul><li><a href="/a">Home</a><li><a href="/b">About us</a><li><a href="/c">Shop</a></ul>'
BODY = f"<h1>Title</h1><p>{ONE}<p>Short line.<p>{TWO}</p>"
ARTICLE_TEXT = f"Title {ONE} Short line. {TWO}"


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{BODY}</article><footer>{THREE}</footer>",
        f"<main><article>{BODY}<section id='comments'><article><p>{COMMENT}</article></section></article></main>",
        f"<article>{BODY}</article><section><h2>Responses</h2><article><p>{COMMENT}</p></article></section>",
        f"<div class='cookieBar'>{THREE}</div><div class='post has-sidebar'>{BODY}</div><aside>{COMMENT}</aside>",
        f"<div>{MENU}</div><div>{BODY}</div><div><h3>Readers say</h3><p>{COMMENT}</p></div><div>© 2024</div>",
        f"<div><div>Title</div><div>{ONE}</div><div>Short line.</div><div>{TWO}</div></div><div>{THREE}</div>",
        f"<table><tr><td>{MENU}<td><b>Title</b><br>{ONE}<br><br>Short line.<br>{TWO}<tr><td>© 2024</table>",
        f"<body>{MENU}{BODY}<p><a href='/more'>More stories</a><p>© 2024</body>",
        f"<form><main>{BODY}<form><label>Mail</label><button>Send</button></form></main></form>",
        f"<article><header><h1>Title</h1><p>By someone</header><p>{ONE}<div class=ad>{THREE}</div>"
        f"<p>Short line.<p hidden>{COMMENT}<p>{TWO}<p><a href=/x>Share</a> <a href=/y>Print</a></article>",
        f"<title>No</title><script>var end='</p>'</script><!-- <p>no --><STYLE>p{{}}</STYLE><article>{BODY}",
        f"<div><div><h1>Site</h1><p>Our motto{MENU}</div><div>{BODY.replace('h1', 'h2')}</div><p>© 2024</div>",
        f"<div class='menu-open'><nav>{MENU}</nav><div>{BODY}</div></div><footer>© 2024</footer>",
        f"<div class=x><h1>Title</h1><p>{ONE}<p>Short line.</div><div class=y>Buy now</div><div class=x>{TWO}</div>",
        f"<div id=story>{BODY}</div><div><article><p>{COMMENT}</article><article><p>Nice.</article></div>",
    ],
    ids=range(15),
)
def test_extracts_only_article_text(html):
    assert main_text(html) == ARTICLE_TEXT


PARAGRAPHS_HTML = f"<p>{ONE}<p>Short line.<p>{TWO}</p>"
COMMENTS_HTML = (
    f"<div><b>A reader</b><p>{COMMENT}</p><a href=#reply>Reply</a></div>" * 5
)
LAYOUTS = {
    "named header": f"<article><div class=entry-header><h1>Title</h1><p>By someone</div><div>{PARAGRAPHS_HTML}</div></article>",
    "header of a named article": f"<div class=post><header><h1>Title</h1></header>{PARAGRAPHS_HTML}</div><footer>{THREE}",
    "heading named header": f"<article><h2 class=section-header>Title</h2>{PARAGRAPHS_HTML}</article>",
    "title before the article": f"<header>{MENU}</header><main><h1>Title</h1><article>{PARAGRAPHS_HTML}</article></main>",
    "state in a class": f"<article class='post comments-open'><h2>Title</h2>{PARAGRAPHS_HTML}</article><footer>{THREE}",
    "wrapper named sidebar": f"<div class=sidebar-wrap><div class=content><h2>Title</h2>{PARAGRAPHS_HTML}</div><aside>{THREE}",
    "page in a form": f"<form>{MENU}<article><h2>Title</h2>{PARAGRAPHS_HTML}</article><div id=footer>{THREE}</div></form>",
    "long thread": f"<div><div><h2>Title</h2>{PARAGRAPHS_HTML}</div><div><h3>5 comments</h3>{COMMENTS_HTML}</div></div>",
    "thread in the article": f"<article>{BODY}<section><h2>Kommentare (5)</h2>{COMMENTS_HTML}</section></article>",
    "loose thread": f"<body>{MENU}{BODY}<h2>Comments</h2><h3>A reader</h3><p>{COMMENT}</p></body>",
    "box of links": f"<article><h1>Title</h1><div><h3>See also</h3>{MENU}</div>{PARAGRAPHS_HTML}<h3>More</h3>{MENU}</article>",
    "advert label": f"<article><h1>Title</h1><div><span>Advertisement</span></div>{PARAGRAPHS_HTML}</article>",
    "copyright line": f"<body>{MENU}{BODY}<p>© 2024 {THREE}</p></body>",
    "teaser": f"<article>{BODY}</article><div><article><h1><a href=/x>Other</a></h1><p>{THREE[:90]}</article></div>",
    "glued names": f"<div id=content>{BODY}<ol class=commentlist><li>{COMMENT}</ol><div id=cookiebanner>{THREE}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_preserves_titles_and_removes_unmarked_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE_TEXT


LEAD = generate_text("lead", 90)
BYLINE = "<div class=post-title><h1>Title</h1><p>By X</p></div>"
INTRO = f"<div class=intro><h1>Title</h1><p>{LEAD}</div>"
PARAGRAPHS_TEXT = f"{ONE} Short line. {TWO}"
SPLIT_CONTENT_LAYOUTS = {
    "title box": (
        f"<div class=post>{BYLINE}<div class=post-body>{PARAGRAPHS_HTML}</div></div>",
        f"Title By X {PARAGRAPHS_TEXT}",
    ),
    "lead box": (
        f"{INTRO}<div class=rest>{PARAGRAPHS_HTML}<p>The end.</div>",
        f"Title {LEAD} {PARAGRAPHS_TEXT} The end.",
    ),
    "lead longer than the body": (
        f"{INTRO}<div class=rest>{ONE}</div>",
        f"Title {LEAD} {ONE}",
    ),
    "headed body": (
        f"{INTRO}<div><h3>Part</h3>{PARAGRAPHS_HTML}</div>",
        f"Title {LEAD} Part {PARAGRAPHS_TEXT}",
    ),
    "loose body": (f"{BYLINE}{PARAGRAPHS_HTML}", f"Title By X {PARAGRAPHS_TEXT}"),
    "verse": (
        f"{BYLINE}<div><p>One line<p>and another</div>",
        "Title By X One line and another",
    ),
    "last section": (
        f"<div>{BODY}</div><section><h2>End</h2><p>{THREE}</section>",
        f"{ARTICLE_TEXT} End {THREE}",
    ),
    "lead before the largest box": (
        f"<div><p>{THREE}</div><div>{PARAGRAPHS_HTML}</div>",
        f"{THREE} {PARAGRAPHS_TEXT}",
    ),
    "article of a title alone": (
        f"<article><h1>Title</h1></article><div>{PARAGRAPHS_HTML}</div>",
        ARTICLE_TEXT,
    ),
}


@pytest.mark.parametrize("layout", SPLIT_CONTENT_LAYOUTS)
def test_extracts_full_article_split_across_containers(layout):
    html, expected = SPLIT_CONTENT_LAYOUTS[layout]
    assert main_text(f"<body>{MENU}{html}{MENU}<p>© 2024</body>") == expected


def test_stop_word_filter_applies_to_unmarked_containers_but_not_code_or_other_languages():
    keywords = " ".join(f"keyword{n}" for n in range(40))
    assert main_text(f"<div>{BODY}<p>{keywords}</div>") == ARTICLE_TEXT
    assert (
        main_text(f"<div>{BODY}<pre>{keywords}</pre></div>")
        == f"{ARTICLE_TEXT} {keywords}"
    )
    assert main_text(f"<div><h1>Title</h1><p>{keywords}</div>") == f"Title {keywords}"


def test_preserves_sections_and_notices_inside_article():
    html = f"<article>{BODY}<h2>Comments on style</h2><p>{THREE}<h2>Licence</h2><p>© 2024 The author</article>"
    assert (
        main_text(html)
        == f"{ARTICLE_TEXT} Comments on style {THREE} Licence © 2024 The author"
    )


def test_prefers_short_article_over_longer_comments():
    html = f"<article><p>Hi</article><div id=comments><article><h3>A reader</h3><p>{COMMENT}</article></div>"
    assert main_text(html) == "Hi"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*re.findall("<[^>]*>", " ".join(LAYOUTS.values())), ONE, "Comments", "x"]
        )
    )
)
def test_strips_tags_and_normalises_whitespace_for_any_tag_order(fragments):
    text = main_text("".join(fragments))
    assert "<" not in text and text == " ".join(text.split())


def test_entities_are_decoded_once_and_inline_tags_add_no_whitespace():
    html = '<article><p title="a>b"> x &amp;lt; y\n\t&#233;t<b>&eacute;</b> 1 < 2<br>z</p></article>'
    assert main_text(html) == "x &lt; y été 1 < 2 z"


def test_short_block_inherits_classification_from_neighbours():
    link = "<p><a href='/'>Elsewhere</a>"
    assert (
        main_text(f"<p>{ONE}<p>between good<p>{TWO}{link}<p>between bad{link}")
        == f"{ONE} between good {TWO}"
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<a x='", "<!--", "<script ", "</b>", "<p><b>", "<h2>x", "<", "<i a=\"'"],
)
def test_malformed_markup_takes_linear_time(piece):
    start = time.thread_time()
    main_text(piece * 50_000)
    assert time.thread_time() - start < 5


def test_extract_text_returns_text_for_every_row(frame):
    long_text = generate_text(9, 100_000)
    rows = [
        (1, None, 0),
        (2, "", 0),
        (3, MENU, 0),
        (None, f"<p>{long_text}", 0),
        (4, BODY, 0),
        (4, BODY, 0),
    ]
    pages = frame("page_id int, html string, text int", *rows)
    assert [row.text for row in extract_text(pages).collect()] == [
        "",
        "",
        "",
        long_text,
        ARTICLE_TEXT,
        ARTICLE_TEXT,
    ]
    assert extract_text(pages.filter("page_id < 0")).collect() == []
