"""Parse a web page into text blocks in linear time, tolerating malformed HTML."""

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property, lru_cache
from typing import NamedTuple, Self


class ContentZone(IntEnum):
    """How explicitly the markup identifies a region of the page as main content."""

    UNMARKED = 0
    CONTENT = 1
    ARTICLE = 2


class BoilerplateHint(IntEnum):
    """How explicitly the markup identifies an element as boilerplate."""

    NONE = 0
    # A class or id contains an ambiguous word, as in `social-impact`.
    HINTED = 1
    # The element has a class or id such as `ad-slot`, or is a form, a page header or a nested article.
    NAMED = 2
    # The tag or ARIA role denotes boilerplate, or a class or id denotes reader comments.
    DECLARED = 3


class BoilerplateCandidate(NamedTuple):
    """An element that may be boilerplate. `around` is the ID of the enclosing candidate; ID 0 is the page itself."""

    suspicion: BoilerplateHint
    around: int


@dataclass(frozen=True)
class TextBlock:
    """A run of text in a block `element`, with the IDs of its `article` and innermost candidate (`suspect`), or 0."""

    text: str
    link_length: int
    zone: ContentZone
    element: str
    article: int
    suspect: int

    @cached_property
    def words(self) -> list[str]:
        return _WORD.findall(self.text.lower())

    @property
    def is_heading(self) -> bool:
        return self.element in _HEADING_TAGS

    @property
    def is_title(self) -> bool:
        return self.element == "h1" and not self.link_length


@dataclass(frozen=True)
class Outline:
    """The visible text of a page and its structure.

    Attributes:
        blocks: Text blocks in page order, with character references decoded and whitespace collapsed.
        parts: The block index range of each multi-block container, innermost first, followed by the whole page.
        suspects: Boilerplate candidates indexed by ID, outermost first.
    """

    blocks: list[TextBlock]
    parts: list[range]
    suspects: list[BoilerplateCandidate]

    def only(self, indices: Sequence[int]) -> Self:
        """Return an outline restricted to the blocks at `indices`, which must be in ascending order."""
        spans = [
            range(bisect_left(indices, span.start), bisect_left(indices, span.stop))
            for span in self.parts
        ]
        multi_block_spans = [span for span in spans[:-1] if len(span) > 1]
        return type(self)(
            [self.blocks[i] for i in indices],
            [*multi_block_spans, spans[-1]],
            self.suspects,
        )

    def holders(self) -> list[range]:
        """Return the index range of each block's innermost container."""
        containers = [range(0)] * len(self.blocks)
        pending = []
        next_index = 0
        for span in self.parts:
            pending += range(next_index, span.stop)
            next_index = span.stop
            while pending and pending[-1] >= span.start:
                containers[pending.pop()] = span
        return containers


_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start and end a block.
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
# Block elements that can contain an article, an article section or a reader comment.
_CONTAINER_TAGS = frozenset("article center div form li main section td".split())
# Elements without an end tag, and elements implicitly closed by the next sibling with the same tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
# Elements that render no body text, and elements whose nested `div`s inherit their block tag.
_SKIPPED_TAGS = frozenset(
    "audio button canvas label noscript object select svg template video".split()
)
_QUOTE_TAGS = frozenset("blockquote figure pre".split())
# Tags, ARIA roles and class or id words that explicitly mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_COMMENT_WORDS = frozenset("comment commentlist comments replies".split())
# Words that indicate boilerplate regardless of the other words in the class or id.
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    """ad ads advert advertisement adverts breadcrumb breadcrumbs footer gdpr masthead modal nav navbar newsletter
    pager pagination popup promo sidebar signup sponsored subscribe toolbar topbar widget""".split()
)
# Words that reliably indicate boilerplate only when used alone, with each other, or with layout or content words.
_AMBIGUOUS_WORDS = frozenset(
    """advertising banner consent cookie cookies copyright disclaimer foot login menu navigation notice recommended
    related reply share sharing side social sponsor""".split()
)
_LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box buttons col column container icons left links list main page panel posts
    primary right secondary section site slot stories tools top wrap wrapper""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>script|style|title|textarea|iframe)(?=[\s/>]) (?:[^<>]*/> | .*?(?:</(?P=raw)\s*>|\Z))
    | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+) (?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Names that describe a page's layout, topic or state, not the element: "has-sidebar", "tag-cookies", "share-enabled".
_DESCRIPTIVE_NAME = re.compile(
    r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*|(?<!\S)\S*[-_](?:allowed|closed|disabled|enabled|free|open)(?!\S)"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD = re.compile(r"\w+")
# A trailing slash in a tag, unless it is part of an unquoted attribute value.
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Numeric character references too long for any code point, which may also exceed the digit limit of `int`.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


def parse_outline(page: str) -> Outline:
    """Parse an HTML page into an `Outline`. A single `<br>` counts as whitespace, and two in a row end a block."""
    parser = _OutlineParser()
    position = 0
    for token in _TOKEN.finditer(page):
        if token.start() > position:
            parser.add_text(page[position : token.start()])
        position = token.end()
        if token["closing"]:
            parser.close(token["name"].lower())
        elif token["name"]:
            parser.open(token["name"].lower(), token["attributes"])
    parser.add_text(page[position:])
    return parser.finish()


class _Tag(NamedTuple):
    """Properties parsed from a start tag. `names` holds the words of the class or id that determines `suspicion`."""

    is_shown: bool = True
    zone: ContentZone = ContentZone.UNMARKED
    suspicion: BoilerplateHint = BoilerplateHint.NONE
    names: frozenset[str] = frozenset()
    is_main: bool = False


class _Element(NamedTuple):
    name: str = ""
    is_shown: bool = True
    zone: ContentZone = ContentZone.UNMARKED
    in_link: bool = False
    # Tag of the innermost block element among this element and its ancestors.
    block: str = ""
    first_block: int = 0
    # IDs of the outermost article and innermost boilerplate candidate among this element and its ancestors, or 0.
    article: int = 0
    suspect: int = 0


class _OutlineParser:
    def __init__(self) -> None:
        self._blocks: list[TextBlock] = []
        self._parts: list[range] = []
        self._suspects = [BoilerplateCandidate(BoilerplateHint.NONE, 0)]
        self._articles = 0
        # Class or id words of the boilerplate candidates that have no block yet, by candidate ID.
        self._unheard: dict[int, frozenset[str]] = {}
        self._stack = [_Element()]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Element]] = []
        self._after_break = False

    def add_text(self, source: str) -> None:
        if self._stack[-1].is_shown:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub("�", source))
                if "&" in source
                else source
            )
            self._pieces.append((text, self._stack[-1]))
            self._after_break &= not text.strip()

    def open(self, name: str, attributes: str) -> None:
        if name == "br":
            if self._after_break:
                self.end_block()
            self.add_text(" ")
            self._after_break = True
        elif name in _BLOCK_TAGS:
            self.close("p")
            if name in _SIBLING_CLOSED_TAGS and self._stack[-1].block == name:
                self.close(name)
        elif name == "a":
            self.close("a")
        if name in _VOID_TAGS or (
            _SELF_CLOSING.search(attributes[-2:]) and name != "a"
        ):
            return
        parent = self._stack[-1]
        tag = _parse_tag(name, attributes, parent.zone)
        zone = max(parent.zone, tag.zone)
        candidate_id = 0 if tag.is_main else parent.suspect
        # Inside code blocks, classes such as `comment` are for syntax highlighting.
        if tag.suspicion and not (
            self._open_counts["pre"] or self._open_counts["code"]
        ):
            self._suspects.append(BoilerplateCandidate(tag.suspicion, candidate_id))
            candidate_id = len(self._suspects) - 1
            self._unheard[candidate_id] = tag.names
        self._articles += zone == ContentZone.ARTICLE and not parent.article
        article_id = self._articles if zone == ContentZone.ARTICLE else 0
        in_link = parent.in_link or (name == "a" and "href" in attributes.lower())
        block_tag = (
            name
            if name in _BLOCK_TAGS
            and not (name == "div" and parent.block in _QUOTE_TAGS)
            else parent.block
        )
        is_visible = parent.is_shown and tag.is_shown
        self._stack.append(
            _Element(
                name,
                is_visible,
                zone,
                in_link,
                block_tag,
                len(self._blocks),
                article_id,
                candidate_id,
            )
        )
        self._open_counts[name] += 1

    def close(self, name: str) -> None:
        """Close the innermost open element with this tag name, along with any unclosed descendants."""
        if name in _BLOCK_TAGS:
            self.end_block()
        target_count = self._open_counts[name] - 1
        while self._open_counts[name] > target_count >= 0:
            element = self._stack.pop()
            self._open_counts[element.name] -= 1
            span = range(element.first_block, len(self._blocks))
            if len(span) > 1 and element.name in _CONTAINER_TAGS:
                self._parts.append(span)

    def end_block(self) -> None:
        """Flush the buffered text as a block, dropping inline boilerplate such as a share button within other text."""
        fragments, self._pieces = self._pieces, []
        text_elements = [element for text, element in fragments if text.strip()]
        if not text_elements:
            return
        owner = min(text_elements, key=lambda element: element.suspect)
        fragments = [
            (text, element)
            for text, element in fragments
            if element.suspect == owner.suspect
            or self._suspects[element.suspect].suspicion < BoilerplateHint.NAMED
        ]
        link_length = sum(
            len(" ".join(text.split()))
            for text, element in fragments
            if element.in_link
        )
        text = " ".join("".join(text for text, _ in fragments).split())
        block = TextBlock(
            text, link_length, owner.zone, owner.block, owner.article, owner.suspect
        )
        self._blocks.append(block)
        # A class or id that is a slug of its heading, such as "ad-blocking", is a link anchor and only a weak signal.
        name_words = self._unheard.pop(owner.suspect, frozenset())
        if (
            block.is_heading
            and name_words - _BOILERPLATE_WORDS - _AMBIGUOUS_WORDS - _LAYOUT_WORDS
            and name_words == {*block.words}
        ):
            self._suspects[owner.suspect] = self._suspects[owner.suspect]._replace(
                suspicion=BoilerplateHint.HINTED
            )

    def finish(self) -> Outline:
        self.end_block()
        while len(self._stack) > 1:
            self.close(self._stack[-1].name)
        return Outline(
            self._blocks, [*self._parts, range(len(self._blocks))], self._suspects
        )


@lru_cache(maxsize=1024)
def _parse_tag(name: str, source: str, around: ContentZone) -> _Tag:
    attributes = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(source)
    }
    role = attributes.get("role", "").lower()
    if name in ("html", "body"):
        return _Tag()
    if (
        name in _SKIPPED_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return _Tag(is_shown=False)
    # The main element is never boilerplate, regardless of the class or id of any wrapper around it.
    if name == "main" or role == "main":
        return _Tag(zone=ContentZone.CONTENT, is_main=True)
    names = _DESCRIPTIVE_NAME.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    ).split()
    names = [
        frozenset(word.lower() for word in _NAME_WORD.findall(name)) for name in names
    ] or [frozenset()]
    strongest_name = max(names, key=_classify_name_words)
    words = frozenset().union(*names)
    is_article = name == "article" or role == "article"
    is_article_body = is_article or attributes.get("itemprop") == "articleBody"
    zone = (
        ContentZone.ARTICLE
        if is_article_body
        else ContentZone.CONTENT if words & _CONTENT_WORDS else ContentZone.UNMARKED
    )
    if name in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return _Tag(zone=zone, suspicion=BoilerplateHint.DECLARED)
    is_page_header = (
        name == "header" or "header" in words
    ) and around < ContentZone.CONTENT
    if (
        name == "form"
        or is_page_header
        or (is_article and around == ContentZone.ARTICLE)
    ):
        return _Tag(
            zone=zone,
            suspicion=max(_classify_name_words(strongest_name), BoilerplateHint.NAMED),
        )
    return _Tag(
        zone=zone, suspicion=_classify_name_words(strongest_name), names=strongest_name
    )


def _classify_name_words(words: frozenset[str]) -> BoilerplateHint:
    if words & _BOILERPLATE_WORDS:
        return (
            BoilerplateHint.DECLARED
            if words & _COMMENT_WORDS
            else BoilerplateHint.NAMED
        )
    if words & _AMBIGUOUS_WORDS:
        return (
            BoilerplateHint.NAMED
            if words <= _AMBIGUOUS_WORDS | _LAYOUT_WORDS | _CONTENT_WORDS
            else BoilerplateHint.HINTED
        )
    return BoilerplateHint.NONE
