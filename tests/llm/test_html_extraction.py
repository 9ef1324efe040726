"""Tests for main-text extraction on synthetic HTML pages with various layouts."""

import random
from dataclasses import dataclass

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starfold.llm.html_extraction import extract_main_text, html_to_main_text
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, get_physical_plan

FIRST_PARAGRAPH = "The river rose overnight, flooding the lower fields, the mill and the old road to town."
SECOND_PARAGRAPH = "By morning, the water had begun to fall again, and the ferry, though late, was running."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
BOILERPLATE_TEXT = "Buy one, get one, tell your friends, tell your family, and then come back, every single day."
LINKS = "".join(
    f'<li><a href="/{number}">Another long story, with commas, number {number}</a>'
    for number in range(9)
)
COMMENTS = f'<div class="comments">{f"<p>{BOILERPLATE_TEXT}</p>" * 9}</div>'
FRAGMENTS = "<p> </p> <div> </div> <li> <td> <nav> <main> <form> <h1> <a href=x> </a> <![ <!-- < & &#x x".split()

PAGES = {
    "landmarks": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article><h1>Flood</h1>{BODY}</article>"
        f"<aside>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}</footer>",
        f"Flood {TEXT}",
    ),
    "no hints at all": (
        f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div>Since 1901</div>",
        TEXT,
    ),
    "class names": (
        f'<div id="cookieNotice">{BOILERPLATE_TEXT}</div><div class="story">{BODY}<div class="ad-slot">{BOILERPLATE_TEXT}</div></div>',
        TEXT,
    ),
    "comments longer than the story": (
        f'<div>{BODY}</div><section id="comments">{f"<article><p>{BOILERPLATE_TEXT}</p></article>" * 9}</section>',
        TEXT,
    ),
    "siblings continue the story": (
        f"<h1>Flood</h1><div>{BODY * 2}</div><div>{LINKS}</div><div>{BODY}</div><p>The end.</p>",
        f"Flood {TEXT} {TEXT} {TEXT} The end.",
    ),
    "parts that each lie deep in wrappers of their own": (
        "".join(
            f'<div class="e{size}">{"<div>" * 6}{BODY * size}{"</div>" * 7}'
            for size in (1, 2)
        )
        + f'<div><div><div class="ad">{BOILERPLATE_TEXT}</div></div></div><div><div><div>Since 1901</div></div></div>',
        f"{TEXT} {TEXT} {TEXT}",
    ),
    "a short last part of the same class": (
        f'<div class="part">{BODY * 3}</div><div class="part">Ends.</div><div>Since 1901</div>',
        f"{TEXT} {TEXT} {TEXT} Ends.",
    ),
    "sections of one article": (
        f"<article><header><h1>Flood</h1><p>By a reporter</p></header><section>{BODY * 6}</section>"
        "<section><h2>Later</h2><ul><li>Dry<li>Calm</ul></section></article>",
        f"Flood {' '.join([TEXT] * 6)} Later Dry Calm",
    ),
    "a layout that wraps the story": (
        f'<form><div class="sidebar-left"><div class="sidebar">{BOILERPLATE_TEXT}</div><main>{BODY}</main></div></form>',
        TEXT,
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}</table>",
        TEXT,
    ),
    "scripts, forms and hidden text": (
        f'<title>No</title><article>{BODY}<script>a = "</p>no"</script><style>p {{}}</style><!-- no -->'
        f'<form><p>{BOILERPLATE_TEXT}</p><button>Go</button></form><p hidden>no</p><p style="display: none">no</p></article>',
        TEXT,
    ),
    "inline markup and references": (
        '<p>Fish &amp; ch<b>ip</b>s\n\t&#8364;3, <a href="/x">see <i>here</i></a>, &lt;b&gt; is&nbsp;text </p>',
        "Fish & chips €3, see here, <b> is text",
    ),
    "unclosed tags": (
        f"<nav><a href='/'>Home</nav><article><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}",
        TEXT,
    ),
    "a very short story": (
        f"<article><p>No.</p></article><footer>{BOILERPLATE_TEXT}</footer>",
        "No.",
    ),
    "only furniture": (f"<nav>{LINKS}</nav><footer>{BOILERPLATE_TEXT}</footer>", ""),
    "plain text": (" just  words ", "just words"),
    "a state among the article's classes": (
        f'<article class="post comments-open"><h1>Flood</h1>{BODY * 3}</article>{COMMENTS}',
        f"Flood {TEXT} {TEXT} {TEXT}",
    ),
    "a topic in the article's id": (
        f'<article id="post-chocolate-cookies">{BODY}</article>{COMMENTS}',
        TEXT,
    ),
    "a topic in a plain container's id": (
        f'<div id="post-chocolate-cookies">{BODY}</div>{COMMENTS}',
        TEXT,
    ),
    "a headline under a name of furniture": (
        f'<div id="cookies"><h1>Cookies</h1>{BODY}</div>',
        f"Cookies {TEXT}",
    ),
    "a story in a form": (
        f"<div>Since 1901</div><form><div>{BODY}</div><div>{LINKS}</div></form>",
        TEXT,
    ),
    "a form that fills the article": (
        f"<main><h2>Flood</h2><form>{BODY}</form></main>",
        f"Flood {TEXT}",
    ),
    "a story beside its sidebar in one wrapper": (
        f'<div class="content-sidebar-wrap"><div>{BODY}</div><div class="sidebar"><p>{BOILERPLATE_TEXT * 4}</p></div></div>',
        TEXT,
    ),
    "a story that only the second reading finds": (
        f'<div class="widget Blog">{BODY * 2}</div><div><div><a href="/">Back</a> to the start, or on</div></div>',
        f"{TEXT} {TEXT}",
    ),
    "a story in a layout, and nothing else": (
        f'<div class="sidebar-left">{BODY}</div>',
        TEXT,
    ),
    "sections that are named by their topics": (
        f'<article>{BODY}<section id="related-work"><p>Others wrote.</p></section>'
        '<div id="ad-hoc-dams"><h2>Ad hoc dams</h2><p>Sand.</p></div>'
        f'<section id="related"><h2>Related</h2><p>{BOILERPLATE_TEXT}</p></section>{COMMENTS}</article>',
        f"{TEXT} Others wrote. Ad hoc dams Sand.",
    ),
    "inline adverts": (
        f'<article><p>{FIRST_PARAGRAPH} <span class="advert"><span>Buy</span> now</span></p><ins class="adsbygoogle ad">Buy</ins>'
        f'<p>{SECOND_PARAGRAPH}<a class="sponsored" href="/">Buy</a> <span class="comment"># code</span></p></article>',
        f"{TEXT} # code",
    ),
    "only named furniture": (
        f'<div class="footer">{BOILERPLATE_TEXT}</div><form>{BOILERPLATE_TEXT}</form>{COMMENTS}',
        "",
    ),
    "a tie between containers": (
        "".join(
            f"<div><div><p>{text}</p></div><div>Since 1901</div></div>"
            for text in (FIRST_PARAGRAPH, FIRST_PARAGRAPH.upper())
        ),
        FIRST_PARAGRAPH,
    ),
    "deep nesting": (
        "<div>" * 20_000 + FIRST_PARAGRAPH + "</span>" * 20_000,
        FIRST_PARAGRAPH,
    ),
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_main_text(layout):
    html, expected = PAGES[layout]
    assert html_to_main_text(html) == expected


@dataclass(eq=False)
class _Node:
    """A DOM node: either a container with ``children`` or a paragraph whose entire ``text`` may be a link."""

    children: list["_Node"]
    text: str = ""
    is_link: bool = False
    is_advert: bool = False

    @classmethod
    def drawn(cls, rng, depth):
        if not depth or rng.random() < 0.4:
            return cls(
                [], generate_text(rng.random(), rng.randint(1, 70)), rng.random() < 0.25
            )
        children = [cls.drawn(rng, depth - 1) for _ in range(rng.randint(1, 4))]
        return cls(children, is_advert=depth == 1 and rng.random() < 0.3)

    def html(self):
        if self.text:
            return (
                f'<p><a href="/">{self.text}</a></p>'
                if self.is_link
                else f"<p>{self.text}</p>"
            )
        return (
            ('<div class="ad">' if self.is_advert else "<div>")
            + "".join(map(_Node.html, self.children))
            + "</div>"
        )

    def paths(self, ancestors=()):
        yield (*ancestors, self)
        for child in self.children:
            yield from () if child.is_advert else child.paths((*ancestors, self))

    def chars(self, links_only=False):
        return sum(
            len(path[-1].text)
            for path in self.paths()
            if path[-1].is_link or not links_only
        )

    def link_density(self):
        return self.chars(links_only=True) / max(self.chars(), 1)

    def points(self, depth_weights=(0, 1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)):
        text_score = (1 + self.text.count(",") + min(len(self.text) / 100, 3)) * min(
            len(self.text) / 25, 1
        )
        total = depth_weights[0] * text_score + sum(
            child.points(depth_weights[1:]) for child in self.children
        )
        return total * (0.005 if self.is_advert else 1)

    def unwrapped_score(self):
        wrapped_nodes = [
            path[-1] for path in self.paths() if path[-1].chars() == self.chars()
        ]
        return max(node.points() for node in wrapped_nodes) * (1 - self.link_density())

    def texts(self):
        content_nodes = [
            node
            for node in self.children
            if node.text or (node.link_density() <= 0.8 and not node.is_advert)
        ]
        return (
            [self.text]
            if self.text
            else [text for child in content_nodes for text in child.texts()]
        )


def _extract_text_recursively(root):
    *ancestors, best_node = max(
        root.paths(), key=lambda path: path[-1].points() * (1 - path[-1].link_density())
    )
    min_sibling_score = 0.2 * best_node.points() * (1 - best_node.link_density())
    while ancestors and ancestors[-1].chars() == best_node.chars():
        best_node = ancestors.pop()

    def is_main_content(node):
        is_prose = not node.is_advert and node.link_density() <= 0.25
        return node is best_node or (
            is_prose and (node.text or node.unwrapped_score() >= min_sibling_score)
        )

    content_nodes = filter(
        is_main_content, ancestors[-1].children if ancestors else [best_node]
    )
    return " ".join(text for node in content_nodes for text in node.texts())


def test_matches_recursive_reference_on_random_pages():
    for rng in map(random.Random, range(300)):
        root = _Node([_Node.drawn(rng, 4) for _ in range(3)])
        assert html_to_main_text(
            "".join(map(_Node.html, root.children))
        ) == _extract_text_recursively(root)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = html_to_main_text(" ".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_without_shuffle(spark):
    rows = [(1, None), (2, ""), (3, BODY), (3, BODY), (None, BODY * 5_000)]
    pages_df = documents(
        spark, [(*row, 7) for row in rows], "page_id long, html string, text int"
    )
    extracted_df = extract_main_text(pages_df)
    expected = [
        (1, ""),
        (2, ""),
        (3, TEXT),
        (3, TEXT),
        (None, " ".join([TEXT] * 5_000)),
    ]
    assert_same_rows(extracted_df.select("page_id", "text"), expected)
    assert (
        extracted_df.columns == pages_df.columns
        and "Exchange" not in get_physical_plan(extracted_df)
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()
