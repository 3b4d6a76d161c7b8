"""Split HTML into text blocks, each annotated with structural features from the surrounding markup."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from itertools import count

# Matches a comment, a declaration, or a tag with its attributes. Unterminated markup extends to the end of the page.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <(?:[!?]|/[^a-z])[^>]*+>?
      | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,}")

# End-tag patterns for raw text elements, whose content is neither parsed as markup nor rendered as page text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "script style title textarea iframe noscript noembed noframes".split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
_CONTAINER_TAGS = frozenset("article div main section td".split())
# Elements that are implicitly closed by another start tag with the same name.
_ITEM_TAGS = frozenset("a dd dt li option td th tr".split())

# Tags, ARIA roles and class or id tokens that indicate boilerplate.
_ASIDE_TAGS = frozenset(
    "aside button dialog footer form label menu nav object select svg template".split()
)
_ASIDE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_ASIDE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising aside banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply respond share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Tokens that indicate article content, and prefixes of modifier classes to ignore, such as "has-sidebar".
_ARTICLE_WORDS = frozenset("article entry post story".split())
_QUALIFIERS = frozenset("category has is no tag with without".split())

# Default container id for blocks outside any container element.
BODY = 0


class Region(IntEnum):
    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


@dataclass(slots=True)
class Block:
    text: str
    link_density: float
    region: Region
    # Number of enclosing elements marked as boilerplate (menus, ads, comments, etc.).
    asides: int
    # Heading tag name, or None if the block is not a heading.
    heading: str | None
    # Id of the container element holding this block and its siblings.
    container: int
    # Id of the element that defines the region. Distinguishes multiple articles on the same page.
    mark: int


def split_blocks(html: str) -> list[Block]:
    """Return non-empty text blocks in document order, in linear time. Handles malformed HTML much like a browser."""
    state, position = _PageState(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        state.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["name"] or "").lower()
        if markup["end"]:
            state.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        elif tag:
            state.open(tag, markup["attributes"])
    state.add_text(html[position:])
    state.end_block()
    return state.blocks


@dataclass(slots=True)
class _Element:
    name: str = ""
    region: Region = Region.UNMARKED
    asides: int = 0
    heading: str | None = None
    container: int = BODY
    mark: int = BODY
    is_link: bool = False
    # Hidden elements and inline asides, such as buttons, are skipped without splitting the surrounding text.
    is_left_out: bool = False


class _PageState:
    """Parser state: the stack of open elements and the current block."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [_Element()]
        self._open = Counter()
        self._containers = count(BODY + 1)
        self._parts = []
        self._linked = 0
        self._after_break = False

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].is_left_out:
            text = (
                unescape(_OVERLONG_CHARREF_PATTERN.sub("&#65533", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._parts.append(text)
            self._after_break &= text.isspace()
            if self._stack[-1].is_link:
                self._linked += len(" ".join(text.split()))

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self.end_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag in _ITEM_TAGS and self._stack[-1].name == tag:
            self.close(tag)
        if (
            tag not in _VOID_TAGS
            and not raw_attrs.endswith(('"/', "'/", " /"))
            and raw_attrs != "/"
        ):
            self._push(tag, raw_attrs)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        open_count = self._open[tag]
        while self._open[tag] == open_count > 0 and (
            tag in _BLOCK_TAGS or self._stack[-1].name not in _BLOCK_TAGS
        ):
            self._open[self._stack.pop().name] -= 1

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element = self._stack[-1]
            link_density = self._linked / len(text)
            self.blocks.append(
                Block(
                    text,
                    link_density,
                    element.region,
                    element.asides,
                    element.heading,
                    element.container,
                    element.mark,
                )
            )
        self._parts, self._linked, self._after_break = [], 0, False

    def _push(self, tag: str, raw_attrs: str) -> None:
        parent = self._stack[-1]
        attrs = (
            {
                key.lower(): "".join(value)
                for key, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        region, is_aside, is_hidden = _classify_element(
            tag, {} if tag in ("html", "body") else attrs, parent.region
        )
        container_id = (
            next(self._containers) if tag in _CONTAINER_TAGS else parent.container
        )
        element = _Element(
            tag,
            region,
            asides=parent.asides + (is_aside and tag in _BLOCK_TAGS),
            heading=tag if tag in _HEADING_TAGS else parent.heading,
            container=container_id,
            mark=(
                container_id
                if region > parent.region or tag == "article"
                else parent.mark
            ),
            is_link=parent.is_link or tag == "a" and "href" in attrs,
            is_left_out=parent.is_left_out
            or is_hidden
            or is_aside
            and tag not in _BLOCK_TAGS,
        )
        self._stack.append(element)
        self._open[tag] += 1


def _classify_element(
    tag: str, attrs: dict[str, str], parent_region: Region
) -> tuple[Region, bool, bool]:
    """Return (region, is_aside, is_hidden) for an element nested in `parent_region`."""
    tokens, role = {tag}, attrs.get("role")
    for (
        identifier
    ) in f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('itemprop', '')}".split():
        parts = [part.lower() for part in _NAME_PART_PATTERN.findall(identifier)]
        if _QUALIFIERS.isdisjoint(parts[:1]):
            tokens.update(parts)
    if tokens & _ARTICLE_WORDS and (tag in _CONTAINER_TAGS or tag == "header"):
        region = Region.ARTICLE
    else:
        region = (
            max(parent_region, Region.MAIN) if "main" in (tag, role) else parent_region
        )
    is_site_header = "header" in tokens and region is Region.UNMARKED
    is_aside = (
        is_site_header
        or tag in _ASIDE_TAGS
        or role in _ASIDE_ROLES
        or bool(tokens & _ASIDE_WORDS)
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return region, is_aside, bool(is_hidden)
