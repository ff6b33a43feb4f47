"""Main text of pages whose names, titles and articles are easily taken for something else (all pages are made up)."""

import pytest

from tidewater.llm.main_text import main_text

LONG = "The harbour was built in the years after the great flood, when the town had lost both of its mills. " * 3
LONG = LONG.strip()
LINKS = "<ul><li><a href='/a'>One more</a></li><li><a href='/b'>Another</a></li></ul>"

PAGES = {
    "a section with a topic in its name": (
        f"<article><h1>Town</h1><p>{LONG}</p><section class='social-history'><h2>People</h2><p>{LONG}</p></section>"
        f"<div id='search-and-rescue'><p>{LONG}</p></div><p>End.</p></article>",
        ["Town", LONG, "People", LONG, LONG, "End."],
    ),
    "notices inside an article": (
        f"<article><p>{LONG}</p><div class='newsletter-signup'><p>{LONG}</p></div><div class='ad-slot-3'>{LONG}</div>"
        f"<div class='related-towns'>{LINKS}</div><div class='reader-comments'><p>{LONG}</p></div></article>",
        [LONG],
    ),
    "the id of a heading": (f"<article><h2 id='notices'>Notices</h2><p>{LONG}</p></article>", ["Notices", LONG]),
    "a title in an element of its own": (
        f"<body><nav>{LINKS}</nav><div><h1>Town</h1></div><div>By A. Writer</div><div>{f'<p>{LONG}</p>' * 6}</div></body>",
        ["Town", "By A. Writer", *[LONG] * 6],
    ),
    "a short article after a long one": (
        f"<article>{f'<p>{LONG}</p>' * 8}</article><article><h2>Brief</h2><p>Rain.</p><p>Wind.</p><p>Sun.</p><p>Fog.</p></article>",
        [*[LONG] * 8, "Brief", "Rain.", "Wind.", "Sun.", "Fog."],
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_content_stays_and_the_rest_goes(name):
    page, lines = PAGES[name]
    assert main_text(page) == "\n\n".join(lines)


def test_a_very_long_page_is_read_whole():
    assert main_text(f"<article>{'<p>word</p>' * 100_000}</article>").count("word") == 100_000
