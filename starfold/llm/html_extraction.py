"""Extract the main text of an HTML page by scoring its element tree.

A page is parsed into a tree of elements and a list of text blocks. Text is dropped from elements whose tag
or role marks them as boilerplate, such as scripts and menus. Every other block is scored by its length and
comma count. Scores propagate to the block's ancestors and are then discounted by link density. The
highest-scoring container is kept, together with the siblings that continue its content.

A class or id only flags an element as suspected boilerplate, which down-weights the blocks inside it. If that
leaves little text, the page is rescored with weaker penalties. The best container and its ancestors are unflagged.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from starfold.llm.batches import with_batched_column
from starfold.llm.words import utf8_bytes

# Void elements (no end tag), paragraph-level elements, and block-level elements.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup hr html "
    "main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
# Containers that can be part of the main content but never all of it.
PASSAGE_TAGS = frozenset(
    "blockquote details dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes, where HTML makes the end tag optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and ARIA roles that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object script select style svg template "
    "textarea title video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Class and id words that indicate adverts, other boilerplate, and either boilerplate or an article's topic.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | set(
    "breadcrumb breadcrumbs comment comments disqus gdpr newsletter pagination popup".split()
)
AMBIGUOUS_WORDS = frozenset(
    "consent cookie cookies notice recommended related replies reply share sharing social subscribe".split()
)
# These indicate boilerplate too, but also appear in layout wrappers around the article, such as "sidebar-left".
LAYOUT_WORDS = frozenset(
    "banner footer header masthead menu modal nav navbar navigation sidebar toolbar widget".split()
)
# Words that indicate main content, and words that carry no signal either way.
CONTENT_WORDS = frozenset("article blog content entry main post story".split())
NEUTRAL_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container form inline inner item items left links list "
    "page panel posts primary right secondary section signup site slot stories text thread top unit wrap "
    "wrapper".split()
)
# Class names with these prefixes describe a state or a topic, not the element's purpose.
DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

FULL_PARAGRAPH_CHARS = 25
CHARS_PER_POINT = 100
MAX_LENGTH_POINTS = 3
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
LANDMARK_POINTS = 10
SIBLING_SCORE_RATIO = 0.2
PROSE_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.8
# Score multiplier for each boilerplate level, in the first and second scoring pass.
SCORING_PASS_WEIGHTS = ((1, 0.1, 0.02, 0.005), (1, 0.5, 0.1, 0.005))
# The first pass is accepted if it finds a landmark, or this many characters and this fraction of the page's prose.
ENOUGH_CHARS, ENOUGH_SHARE = 250, 0.25
# Minimum length and score for a down-weighted container to qualify as main content.
STORY_CHARS, STORY_SCORE = 140, 0.5
# Inside an article, a flagged element with this fraction of the page's prose is treated as main content.
FULL_ARTICLE_RATIO = 0.8

# On a heading or table row, a class or id such as "header" says nothing about the page layout.
_NAME_CHECKED_TAGS = BLOCK_TAGS - HEADING_TAGS - {"tfoot", "th", "thead", "tr"}
_TEXT_CONTENT_TAGS = PARAGRAPH_TAGS | {"article", "section"}
_BOILERPLATE_HINT_WORDS = BOILERPLATE_WORDS | AMBIGUOUS_WORDS | LAYOUT_WORDS
_KNOWN_WORDS = _BOILERPLATE_HINT_WORDS | CONTENT_WORDS | NEUTRAL_WORDS
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class _BoilerplateLevel(IntEnum):
    """How strongly an element's tag, classes and id suggest that it is boilerplate."""

    NONE = 0
    MAY_WRAP = 1
    LAYOUT = 2
    FURNITURE = 3


_TAG_BOILERPLATE_LEVELS = {
    "form": _BoilerplateLevel.MAY_WRAP,
    "header": _BoilerplateLevel.LAYOUT,
}


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    is_furniture: bool = False
    is_landmark: bool = False
    doubt: _BoilerplateLevel = _BoilerplateLevel.NONE
    style_class: str | None = None
    names: Sequence[list[str]] = ()
    holds_landmark: bool = False
    holds_headline: bool = False
    prose_chars: int = 0
    kept: bool = False
    trust: float = 1.0
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        return (self.points + LANDMARK_POINTS * self.is_landmark * self.trust) * (
            1 - self.link_density
        )

    def upwards(self) -> Iterator["_Element"]:
        element = self
        while element:
            yield element
            element = element.parent


class _TextBlock(NamedTuple):
    element: _Element
    text: str
    link_chars: int


def _tokenize_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]


def _classify_name_words(
    words: list[str], tag: str, has_content_name: bool
) -> _BoilerplateLevel:
    """Classify a tokenized class or id. Unknown words weaken the signal, as they may describe a state or a topic."""
    hint_words = _BOILERPLATE_HINT_WORDS.intersection(words)
    if not hint_words:
        return _BoilerplateLevel.NONE
    if not _KNOWN_WORDS.issuperset(words):
        return (
            _BoilerplateLevel.NONE
            if tag in _TEXT_CONTENT_TAGS and hint_words <= AMBIGUOUS_WORDS
            else _BoilerplateLevel.MAY_WRAP
        )
    if not hint_words <= LAYOUT_WORDS:
        return _BoilerplateLevel.FURNITURE
    wraps_content = has_content_name or (
        words[0] in CONTENT_WORDS and words[-1] in NEUTRAL_WORDS
    )
    return _BoilerplateLevel.MAY_WRAP if wraps_content else _BoilerplateLevel.LAYOUT


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> _Element:
    tag_level = _TAG_BOILERPLATE_LEVELS.get(tag, _BoilerplateLevel.NONE)
    element = _Element(
        tag, parent, tag in BOILERPLATE_TAGS, tag in ("article", "main"), tag_level
    )
    if attributes and tag not in ("html", "body", "main"):
        element.style_class = attributes.get("class")
        role = (attributes.get("role") or "").lower()
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        element.is_furniture |= bool(hidden or role in BOILERPLATE_ROLES)
        element.is_landmark |= (
            role in ("article", "main") or attributes.get("itemprop") == "articleBody"
        )
        names = f"{element.style_class or ''} {attributes.get('id') or ''}".split()
        element.names = names = [
            _tokenize_name(name)
            for name in names
            if not name.startswith(DESCRIPTIVE_PREFIXES)
        ]
        if tag in _NAME_CHECKED_TAGS:
            has_content_name = any(
                words and CONTENT_WORDS.issuperset(words) for words in names
            )
            element.doubt = max(
                [
                    tag_level,
                    *[
                        _classify_name_words(words, tag, has_content_name)
                        for words in names
                    ],
                ]
            )
        elif tag not in BLOCK_TAGS:
            # An inline element is never the main container, so a false positive only loses its own text.
            element.is_furniture |= any(
                ADVERT_WORDS & set(words) and _KNOWN_WORDS >= set(words)
                for words in names
            )
    return element


@dataclass(eq=False)
class _ParsedPage(HTMLParser):
    """A page's elements and text blocks in document order. Inline elements are omitted unless they are boilerplate."""

    elements: list[_Element] = field(default_factory=lambda: [_Element("", None)])
    blocks: list[_TextBlock] = field(default_factory=list)

    def __post_init__(self):
        HTMLParser.__init__(self)
        self._current, self._open = self.elements[0], Counter()
        self._pieces, self._link_pieces, self._in_link = [], [], False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if self._current.tag == "p":
                self._leave()
            while self._current.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._leave()
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        if tag == "br":
            self._pieces.append(" ")
        elif tag not in VOID_TAGS:
            element = _build_element(tag, dict(attrs), self._current)
            element.is_furniture |= self._current.is_furniture and tag != "main"
            if tag in BLOCK_TAGS or element.is_furniture:
                self.elements.append(element)
                self._current = element
                self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        self._in_link &= tag not in ("a", "li", "nav", "td")
        while self._open[tag] and self._leave() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._current.is_furniture:
            self._pieces.append(data)
            if self._in_link:
                self._link_pieces.append(data)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        HTMLParser.close(self)
        self._end_block()

    def _leave(self) -> str:
        tag = self._current.tag
        self._open[tag] -= 1
        self._current = self._current.parent
        return tag

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                container = self._current
                while container.is_furniture:
                    container = container.parent
                link_text = " ".join(" ".join(self._link_pieces).split())
                self.blocks.append(
                    _TextBlock(container, text, min(len(link_text), len(text)))
                )
            self._pieces, self._link_pieces = [], []


def _unflag_content_wrappers(page: _ParsedPage) -> None:
    """Reset the boilerplate level of elements whose class or id matches their heading, or that wrap the article."""
    for element, text, link_chars in page.blocks:
        element.prose_chars += len(text) - link_chars
        is_wrapper_heading = (
            element.tag in HEADING_TAGS
            and element.parent.doubt == _BoilerplateLevel.MAY_WRAP
        )
        if is_wrapper_heading and _tokenize_name(text) in element.parent.names:
            element.parent.doubt = _BoilerplateLevel.NONE
    for element in page.elements[:0:-1]:
        element.holds_headline |= element.tag in ("h1", "main")
        # Reader comments are often marked up as articles too, and are often longer than the main content.
        is_excluded = (
            element.doubt == _BoilerplateLevel.FURNITURE and not element.holds_headline
        )
        element.holds_landmark = not is_excluded and (
            element.holds_landmark or element.is_landmark
        )
        element.parent.prose_chars += 0 if is_excluded else element.prose_chars
        element.parent.holds_landmark |= element.holds_landmark
        element.parent.holds_headline |= element.holds_headline
    total_prose_chars = page.elements[0].prose_chars
    in_landmark = set()
    for element in page.elements:
        if element.is_landmark or element.parent in in_landmark:
            in_landmark.add(element)
        if element.doubt and element.tag != "header":
            wraps_article = (
                element.holds_landmark or element.holds_headline
            ) and 2 * element.prose_chars > total_prose_chars
            has_most_prose = element.prose_chars >= max(
                STORY_CHARS, FULL_ARTICLE_RATIO * total_prose_chars
            )
            if wraps_article or (
                has_most_prose
                and element in in_landmark
                and element.doubt == _BoilerplateLevel.MAY_WRAP
            ):
                element.doubt = _BoilerplateLevel.NONE


def _score_text(text: str) -> float:
    base_score = (
        1
        + text.count(",")
        + text.count("，")
        + min(len(text) / CHARS_PER_POINT, MAX_LENGTH_POINTS)
    )
    return base_score * min(len(text) / FULL_PARAGRAPH_CHARS, 1)


def _score(page: _ParsedPage, level_weights: Sequence[float]) -> None:
    """Score every element. A flagged element's characters do not count towards its ancestors."""
    for element in page.elements:
        parent_weight = (
            element.parent.trust if element.parent and element.tag != "main" else 1
        )
        element.trust, element.chars, element.link_chars, element.points = (
            parent_weight * level_weights[element.doubt],
            0,
            0,
            0,
        )
    for element, text, link_chars in page.blocks:
        element.chars += len(text)
        element.link_chars += link_chars
        container = element.parent if element.tag in PARAGRAPH_TAGS else element
        points = _score_text(text) * element.trust
        for weight, ancestor in zip(
            ANCESTOR_WEIGHTS, container.upwards(), strict=False
        ):
            ancestor.points += weight * points
    for element in page.elements[:0:-1]:
        if not element.doubt:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars


def _is_content_candidate(element: _Element) -> bool:
    return (
        element.chars > 0
        if element.trust == 1
        else element.chars >= STORY_CHARS and element.score >= STORY_SCORE
    )


def _find_best_container(page: _ParsedPage) -> _Element | None:
    """Return the top candidate of the first pass that finds enough text, unflagging it and rescoring if needed."""
    min_chars = max(ENOUGH_CHARS, ENOUGH_SHARE * page.elements[0].prose_chars)
    for level_weights in SCORING_PASS_WEIGHTS:
        _score(page, level_weights)
        top_candidate = max(
            filter(_is_content_candidate, page.elements),
            key=lambda element: element.score,
            default=None,
        )
        if top_candidate and (
            top_candidate.chars >= min_chars
            or any(element.is_landmark for element in top_candidate.upwards())
        ):
            break
    if top_candidate and top_candidate.trust < 1:
        for element in top_candidate.upwards():
            element.doubt = _BoilerplateLevel.NONE
        _score(page, level_weights)
    return top_candidate


def _propagate_wrapper_scores(page: _ParsedPage) -> None:
    """Propagate points to wrappers that add no text, so that nesting depth alone does not penalise a sibling."""
    for element in page.elements[:0:-1]:
        if not element.doubt and element.parent.chars == element.chars:
            element.parent.points = max(element.parent.points, element.points)


def _expand_container(top_candidate: _Element) -> _Element:
    """Expand a container to its enclosing article, and past any wrappers that add no text."""
    container = next(
        (element for element in top_candidate.upwards() if element.tag == "article"),
        top_candidate,
    )
    while container.parent and (
        container.tag in PASSAGE_TAGS | PARAGRAPH_TAGS
        or container.parent.chars == container.chars
    ):
        container.parent.points = max(container.parent.points, container.points)
        container.parent.is_landmark |= container.is_landmark
        container = container.parent
    return container


def _is_content_sibling(sibling: _Element, container: _Element) -> bool:
    """Return whether a sibling is main content. A landmark delimits the content, so only landmarks can extend it."""
    if (
        sibling.doubt
        or sibling.link_density > PROSE_LINK_DENSITY
        or (container.is_landmark and not sibling.is_landmark)
    ):
        return False
    has_same_style = bool(container.style_class) and (
        sibling.tag,
        sibling.style_class,
    ) == (container.tag, container.style_class)
    return (
        has_same_style
        or sibling.tag in PARAGRAPH_TAGS | PASSAGE_TAGS
        or sibling.score >= SIBLING_SCORE_RATIO * container.score
    )


def _is_menu(element: _Element) -> bool:
    return (
        element.tag not in PARAGRAPH_TAGS | {"td", "th", "tr"}
        and element.link_density > MENU_LINK_DENSITY
    )


def html_to_main_text(html: str) -> str:
    """Return a page's main text in document order, with character references decoded and whitespace collapsed."""
    page = _ParsedPage()
    page.feed(html.removeprefix("\ufeff"))
    page.close()
    _unflag_content_wrappers(page)
    if not (top_candidate := _find_best_container(page)):
        return ""
    in_article = {element for element in top_candidate.upwards() if element.is_landmark}
    _propagate_wrapper_scores(page)
    container = _expand_container(top_candidate)
    for element in page.elements:
        if element.parent is container.parent:
            element.kept = element is container or _is_content_sibling(
                element, container
            )
        elif element.parent:
            element.kept = element.parent.kept and not (
                element.doubt or (element.link_chars and _is_menu(element))
            )
        if element.parent in in_article:
            in_article.add(element)
            # Keep the article's own headline, even when it is inside the article's header.
            element.kept |= element.tag == "h1" and container in element.upwards()
    return " ".join(block.text for block in page.blocks if block.element.kept)


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [
            html_to_main_text(page.decode(errors="replace"))
            for page in pages.to_pylist()
        ],
        pa.string(),
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main text extracted from each row's full ``html``, without a shuffle.

    Null, empty and boilerplate-only pages yield an empty string. Malformed and deeply nested markup
    is parsed to the end, and score ties go to the first container. Rows are processed independently,
    including duplicates. Other columns pass through, but an existing ``text`` column is replaced.
    Empty input yields an empty result.
    """
    return with_batched_column(
        pages, "text", "string", utf8_bytes("html"), lambda: _extract_main_text_batch
    )
