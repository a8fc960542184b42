"""Parse a web page into an element tree and a list of text blocks, and flag its boilerplate."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = _HEADINGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
TEXT_GROUP_TAGS = frozenset("blockquote dl ol table ul".split())
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | TEXT_GROUP_TAGS
    | set(
        """article aside body center details dialog div fieldset figure footer form header hgroup hr
        html main menu nav section tbody td tfoot th thead tr""".split()
    )
)
_FORMATTING_TAGS = frozenset("b big em font i small span strong u".split())
ARTICLE_TAGS = frozenset(("article", "main"))

# Optional end tags: start tag -> (tags it implicitly closes, tags that bound the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, BLOCK_TAGS),
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer head iframe label menu nav noscript object option
    script select style svg template textarea title video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments consent cookie
    cookies newsletter pagination popup promo related replies reply share sharing social sponsor
    sponsored subscribe""".split()
)
_UNLIKELY_CONTENT_KEYWORDS = frozenset(
    """alert banner copyright discussion foot footer header masthead menu modal nav navbar
    navigation notice side sidebar signup toolbar topbar widget""".split()
)
_CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())
_MODIFIER_KEYWORDS = frozenset(
    "category enabled free has no open tag with without".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DISCUSSION_HEADING = re.compile(
    r"(?i)[\d\W]*(reader )?(comments?|replies|responses)[\d\W]*"
)
_PARAGRAPH_THRESHOLD = 3


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its classification flags and scoring statistics.

    `furniture` marks boilerplate, which is never part of an article. `suspect` marks likely
    boilerplate, which is also `dropped` unless `holds_article` is set. `article` is the nearest
    enclosing <article> element.
    """

    tag: str
    parent: "Element | None" = None
    children: list = field(default_factory=list)
    classes: str | None = None
    article: "Element | None" = None
    named_as_article: bool = False
    holds_article: bool = False
    furniture: bool = False
    suspect: bool = False
    in_suspect: bool = False
    in_form: bool = False
    in_link: bool = False
    dropped: bool = False
    kept: bool = False
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0

    def link_density(self) -> float:
        """Return the fraction of the element's text that is inside links."""
        return self.link_chars / max(self.chars, 1)

    def is_title(self) -> bool:
        """Return whether this is a heading in the header of an article that was not dropped."""
        in_article_header = (
            self.parent.tag == "header" and self.parent.parent is self.article
        )
        return self.tag in _HEADINGS and in_article_header and not self.article.dropped

    def has_many_paragraphs(self) -> bool:
        """Return whether the element has too many paragraphs to be a form's help text."""
        return sum(child.tag == "p" for child in self.children) >= _PARAGRAPH_THRESHOLD


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, with its innermost enclosing block element."""

    element: Element
    text: str
    link_chars: int


class Page(HTMLParser):
    """Parser that collects elements and text blocks in document order, repairing malformed HTML."""

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("html")]
        self.blocks: list[Block] = []
        self._open = self.elements[:]
        self._open_blocks = self.elements[:]
        self._depths: dict[str, list[int]] = {}
        self._parts: list[str] = []
        self._link_chars, self._line_is_blank = 0, False
        # Browsers treat marked sections as comments, whereas HTMLParser rejects unknown ones.
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! ["))
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._end_block()
        self._drop_furniture()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in _HEAD_TAGS and self._open[-1].tag == "head":
            self._close("head")
        if tag in _IMPLIED_END_TAGS:
            close_depth, boundary_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > boundary_depth:
                self._close(self._open[close_depth].tag)
        if tag in BLOCK_TAGS and (
            not self._open[-1].furniture or self._open[-1].tag == "p"
        ):
            self._close("p")
            self._end_block()
        if tag == "br":
            self._break_line()
        if tag not in _VOID_TAGS:
            self._push(_create_element(tag, dict(attrs), self._open[-1]))

    def handle_endtag(self, tag: str) -> None:
        if tag in _HEADINGS and (depth := self._innermost(_HEADINGS)):
            tag = self._open[depth].tag
        block_tags = {self._open_blocks[-1].tag}
        if tag not in _FORMATTING_TAGS or self._innermost({tag}) > self._innermost(
            block_tags
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.furniture:
            self._parts.append(data)
            self._line_is_blank &= data.isspace()
            if element.in_link:
                self._link_chars += sum(map(len, data.split()))

    def _innermost(self, tags: set[str]) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def _push(self, element: Element) -> None:
        element.parent.children.append(element)
        self.elements.append(element)
        self._depths.setdefault(element.tag, []).append(len(self._open))
        self._open.append(element)
        if element.tag in BLOCK_TAGS and not element.furniture:
            self._open_blocks.append(element)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        depth = self._depths[tag][-1] if tag in self._depths else len(self._open)
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if not self._depths[element.tag]:
                del self._depths[element.tag]
            if element is self._open_blocks[-1]:
                self._end_block()
                self._open_blocks.pop()

    def _break_line(self) -> None:
        """Treat a single line break as whitespace; end the block on a second consecutive one."""
        if self._line_is_blank and not self._open[-1].furniture:
            self._end_block()
        self._parts.append(" ")
        self._line_is_blank = not self._open[-1].furniture

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(Block(self._open_blocks[-1], text, self._link_chars))
        self._parts, self._link_chars = [], 0

    def _drop_furniture(self) -> None:
        """Drop boilerplate, keeping the article title and any `suspect` wrapping the article."""
        for block in self.blocks:
            heading = block.element
            section = block.element.parent
            if (
                heading.tag in _HEADINGS
                and section.children[0] is heading
                and section.parent
            ):
                section.suspect |= bool(_DISCUSSION_HEADING.fullmatch(block.text))
        for element in reversed(self.elements[1:]):
            if not element.furniture:
                element.holds_article |= (
                    element.in_form and element.has_many_paragraphs()
                )
                element.parent.holds_article |= element.holds_article
        for element in self.elements[1:]:
            is_boilerplate = (
                element.furniture or element.suspect and not element.holds_article
            )
            element.dropped = (
                is_boilerplate or element.parent.dropped and not element.is_title()
            )
            in_suspect_subtree = element.suspect or element.parent.in_suspect
            element.in_suspect = in_suspect_subtree and element.tag not in ARTICLE_TAGS


def _create_element(tag: str, attributes: dict, parent: Element) -> Element:
    """Create an element and classify it by its tag and attributes."""
    token_sets = _tokenize_id_and_classes(attributes) if attributes else []
    keywords = set().union(*token_sets)
    is_article = tag in ARTICLE_TAGS or attributes.get("role") == "main"
    is_layout = tag in ("html", "body", "main")
    element = Element(
        tag, parent, classes=attributes.get("class"), in_link=parent.in_link
    )
    element.in_form = parent.tag == "form" or parent.in_form
    element.in_link |= tag == "a" and "href" in attributes
    element.article = element if tag == "article" else parent.article
    element.named_as_article = (
        is_article or bool(keywords & _CONTENT_KEYWORDS) and not is_layout
    )
    element.furniture = (
        parent.furniture
        or tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or not is_layout
        and (bool(keywords & _BOILERPLATE_KEYWORDS) or _is_hidden(attributes))
    )
    element.suspect = tag in ("form", "header") or (
        not (is_layout or is_article) and bool(keywords & _UNLIKELY_CONTENT_KEYWORDS)
    )
    element.holds_article = is_article or any(
        tokens <= _CONTENT_KEYWORDS for tokens in token_sets
    )
    return element


def _tokenize_id_and_classes(attributes: dict) -> list[set[str]]:
    """Return a token set for the id and each class, skipping modifiers such as `has-sidebar`."""
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    token_sets = (
        {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)} for name in names
    )
    return [
        tokens for tokens in token_sets if tokens and not tokens & _MODIFIER_KEYWORDS
    ]


def _is_hidden(attributes: dict) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    has_hidden_attribute = (
        "hidden" in attributes or attributes.get("aria-hidden") == "true"
    )
    return (
        has_hidden_attribute or "display:none" in style or "visibility:hidden" in style
    )
