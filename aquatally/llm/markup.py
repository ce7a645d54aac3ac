"""Parse HTML, including malformed markup, into a tree of block-level elements and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new text block. All others are treated as inline and excluded from tag paths.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is excluded from the page text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
# Keywords in a class or id that indicate user comments and other boilerplate.
_COMMENT_WORDS = frozenset(
    "comment comments discussion disqus replies reply respond responses".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies"
    " copyright foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager"
    " pagination popup promo recommended related share sharing side sidebar signup social sponsor sponsored subscribe"
    " toolbar topbar widget".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Modifier classes such as "has-sidebar" or "tag-social" describe an element without identifying its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag)-\S*|(?<![a-z])(?:has|no|with|without)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Element:
    """A block-level element. ``label`` holds the tokens of its class attribute, falling back to its id."""

    tag: str
    parent: "Element | None" = None
    label: str = ""
    depth: int = 0
    in_article: bool = False
    is_furniture: bool = False
    # A form, or an element with a class like "sidebar-layout", is not boilerplate if it wraps the whole page.
    may_wrap_page: bool = False


@dataclass(frozen=True)
class Block:
    """A run of whitespace-normalized text directly inside a block element, with its link character count."""

    element: Element
    text: str
    link_chars: int


def parse_blocks(html: str) -> tuple[str, list[Element], list[Block]]:
    """Return the page title, all block elements (parents before children), and the text blocks in document order."""
    parser = _BlockParser()
    parser.feed(html.replace("<![", "<!"))
    parser.close()
    parser.end_block()
    return " ".join(parser.title.split()), parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._current = Element("body")
        self.title, self.elements, self.blocks = "", [self._current], []
        self._open_tags: Counter[str] = Counter()
        self._unread: tuple[str, int] | None = None
        self._parts: list[str] = []
        self._in_link, self._link_chars = False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self._current.tag in HEADINGS or self._current.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close()
            self._open(tag, {name: value or "" for name, value in attrs})
        elif tag in _SKIPPED_TAGS:
            self._unread = self._unread or (tag, self._current.depth)
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag in ("br", "hr"):
            self._parts.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self.end_block()
            while self._close() != tag:
                pass
        elif self._unread and self._unread[0] == tag:
            self._unread = None
        elif tag == "a":
            self._in_link = False
        elif tag in ("p", "br"):
            self._parts.append(" ")

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._parts.append(data)
            self._link_chars += self._in_link and len(data.strip())
        elif self._unread[0] == "title":
            self.title += data

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(self._current, text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._current
        element = Element(
            tag,
            parent,
            depth=parent.depth + 1,
            in_article=parent.in_article or tag == "article",
        )
        _classify_element(element, attributes)
        if not element.is_furniture and (
            tag in ("main", "article") or attributes.get("role") == "main"
        ):
            self._clear_wrappers(tag == "article")
        self._current = element
        self._open_tags[tag] += 1
        self.elements.append(element)

    def _clear_wrappers(self, forms_only: bool) -> None:
        """Clear the boilerplate flag on ancestors that are page wrappers.

        Ancestors of the main element wrap the page. For an article, only enclosing forms count as wrappers, since
        a sidebar may contain article teasers.
        """
        ancestor = self._current if self._open_tags["form"] or not forms_only else None
        while ancestor:
            if ancestor.may_wrap_page and (ancestor.tag == "form" or not forms_only):
                ancestor.is_furniture = False
            ancestor = ancestor.parent

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open_tags[closed.tag] -= 1
        self._in_link = False
        if self._unread and self._unread[1] > self._current.depth:
            self._unread = None
        return closed.tag


def _classify_element(element: Element, attributes: dict[str, str]) -> None:
    """Set the element's label, and flag it as boilerplate if its tag or attributes indicate non-article content."""
    class_tokens, id_tokens = (
        _tokenize_names(attributes.get(name, "")) for name in ("class", "id")
    )
    tokens = {*class_tokens, *id_tokens, element.tag}
    if element.in_article or tokens & {"article", "entry", "post"}:
        # An article's own header contains its title, so it is not boilerplate.
        tokens.discard("header")
    is_explicit_boilerplate = (
        bool(tokens & _COMMENT_WORDS)
        or (element.tag in _BOILERPLATE_TAGS and element.tag in tokens)
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
    is_likely_boilerplate = element.tag == "form" or (
        element.tag != "main" and bool(tokens & _BOILERPLATE_WORDS)
    )
    element.label = " ".join(class_tokens or id_tokens)
    element.is_furniture, element.may_wrap_page = (
        is_explicit_boilerplate or is_likely_boilerplate,
        not is_explicit_boilerplate,
    )


def _tokenize_names(names: str) -> list[str]:
    return [
        word.lower()
        for word in re.findall(
            r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", _MODIFIER_CLASS_PATTERN.sub("", names)
        )
    ]
