"""Parse HTML into blocks of visible text, each assigned a content zone based on its markup."""

import html
import re
from collections import Counter, defaultdict
from typing import NamedTuple

# Content zones, derived from a block's ancestors and ordered by likelihood of being main text.
CHROME, PLAIN, MAIN, ARTICLE = range(4)

# HTML tag names grouped by parsing behavior.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noframes"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label
    mark nobr picture q rp rt ruby s samp select small source span strike strong sub sup svg time tt
    u var wbr""".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li option td th tr".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())

# Keywords in class names, ids and ARIA roles that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disqus foot
    footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related replies reply search share sharing side sidebar social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
_HEADER_NAMES = frozenset(["head", "header"])

# Class names with these prefixes describe a state or topic rather than the element's purpose.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")

_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RELEVANT_ATTRIBUTES = re.compile("class|id|role|hidden|style")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMBER = re.compile(r"&#0*([0-9]{8})[0-9]*")

# Start tags repeat often, so cache the parsed elements for up to this many short tags.
_TAG_CACHE_SIZE = 1 << 14
_MAX_CACHED_TAG_LENGTH = 200


class Block(NamedTuple):
    """A text block, such as a paragraph, heading or list item, with whitespace collapsed."""

    zone: int
    tag: str
    text: str


class _Element(NamedTuple):
    tag: str
    block_tag: str
    zone: int
    unseen: bool
    linked: bool


_element_cache: dict[tuple, _Element] = {}


def parse_blocks(page: str) -> list[Block]:
    """Return a page's non-empty blocks in order. Malformed HTML is parsed on a best-effort basis.

    A form or an element with a misleading class name sometimes wraps the whole page, so an element
    containing the page's title and most of its text is never classified as boilerplate.
    """
    parts = _MARKUP.split(page)
    parser = _BlockParser(parts)
    wrapper_idx = parser.wrapper()
    return (_BlockParser(parts, wrapper_idx) if wrapper_idx else parser).blocks


class _BlockParser:
    """Builds blocks from a page's tags and text while tracking the stack of open elements."""

    def __init__(self, parts: list[str], wrapper_idx: int = 0) -> None:
        self.blocks: list[Block] = []
        self._wrapper = wrapper_idx
        self._open = [_Element("", "body", PLAIN, False, False)]
        self._open_marks = [0]
        self._depths: defaultdict[str, int] = defaultdict(int)
        self._marked_by: list[int] = []
        self._pieces: list[str] = []
        self._link_characters = 0

        self._add_text(parts[0])
        tags = zip(*(parts[offset::5] for offset in range(2, 6)))
        for tag_idx, (closing, tag, attributes, text) in enumerate(tags, 1):
            if closing:
                self._close(tag.lower())
            elif tag:
                self._start(tag_idx, tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def wrapper(self) -> int:
        """Return the index of the boilerplate tag wrapping an ``h1`` and most of the text, or 0."""
        indexed_blocks = list(zip(self._marked_by, self.blocks))
        candidates = [
            tag_idx
            for tag_idx, block in indexed_blocks
            if tag_idx and block.tag == "h1"
        ]
        if not candidates:
            return 0
        text_lengths: Counter[int] = Counter()
        for tag_idx, block in indexed_blocks:
            text_lengths[tag_idx] += len(block.text)
        threshold = text_lengths.total() / 2
        return next(
            (tag_idx for tag_idx in candidates if text_lengths[tag_idx] > threshold), 0
        )

    def _start(self, tag_idx: int, tag: str, attributes: str) -> None:
        depths = self._depths
        if tag not in _INLINE_TAGS:
            if self._pieces:
                self._break()
            if (
                depths["p"]
                and tag not in _VOID_TAGS
                and not self._within_unseen_inline()
            ):
                self._close("p")
            if tag in _CLOSED_BY_SIBLING and self._open[-1].block_tag == tag:
                self._close(tag)
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and (tag == "svg" or depths["svg"])
        ):
            return
        if attributes and not _RELEVANT_ATTRIBUTES.search(attributes.lower()):
            attributes = ""
        in_code = depths["pre"] + depths["code"] > 0
        cache_key = self._open[-1], tag, attributes, in_code, tag_idx == self._wrapper
        if (element := _element_cache.get(cache_key)) is None:
            element = _build_element(*cache_key)
            if len(_element_cache) >= _TAG_CACHE_SIZE:
                _element_cache.clear()
            if len(tag) + len(attributes) <= _MAX_CACHED_TAG_LENGTH:
                _element_cache[cache_key] = element
        self._open.append(element)
        self._open_marks.append(
            (self._open_marks[-1] or tag_idx) if element.zone == CHROME else 0
        )
        depths[tag] += 1

    def _close(self, tag: str) -> None:
        is_inline = tag in _INLINE_TAGS
        depths = self._depths
        stack = self._open
        if self._pieces and not is_inline:
            self._break()
        closed_tag = None if depths[tag] else tag
        while closed_tag != tag:
            # An unmatched inline end tag must not close a block element.
            if is_inline and stack[-1].tag not in _INLINE_TAGS and not stack[-1].unseen:
                return
            closed_tag = stack.pop().tag
            self._open_marks.pop()
            depths[closed_tag] -= 1

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            if "&" in text:
                text = html.unescape(_LONG_NUMBER.sub(r"&#\1", text))
            self._pieces.append(text)
            self._link_characters += len(text.strip()) if element.linked else 0

    def _end_block(self) -> None:
        text = "".join(self._pieces).strip()
        # The ASCII space is the only printable whitespace character.
        if "  " in text or not text.isprintable():
            text = " ".join(text.split())
        if text:
            element = self._open[-1]
            is_menu = element.zone < ARTICLE and self._link_characters > 0.7 * len(text)
            zone = CHROME if is_menu and element.block_tag != "h1" else element.zone
            self.blocks.append(Block(zone, element.block_tag, text))
            self._marked_by.append(self._open_marks[-1])
        self._pieces, self._link_characters = [], 0

    def _break(self) -> None:
        if not self._within_unseen_inline():
            self._end_block()

    def _within_unseen_inline(self) -> bool:
        return self._open[-1].unseen and bool(
            self._depths["svg"] or self._depths["select"]
        )


def _build_element(
    parent: _Element, tag: str, attributes: str, in_code: bool, is_wrapper: bool
) -> _Element:
    """Build the element for a start tag."""
    is_inline = tag in _INLINE_TAGS
    names, is_hidden = _parse_attributes(attributes)
    zone = _classify_zone(tag, names, parent.zone)
    if is_wrapper:
        zone = ARTICLE if tag == "article" else parent.zone
    skip_text = parent.unseen or is_hidden or tag in _NON_TEXT_TAGS
    if is_inline:
        # Inside <pre> or <code>, a class such as "comment" is only syntax highlighting.
        skip_text = skip_text or (zone == CHROME != parent.zone and not in_code)
        zone = parent.zone
    block_tag = parent.block_tag if is_inline else tag
    in_link = parent.linked or tag == "a"
    return _Element(tag, block_tag, zone, skip_text, in_link)


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the keywords in an element's class, id and role, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    labels = " ".join(
        label for label in labels if not label.startswith(_MODIFIER_PREFIXES)
    )
    is_hidden = "hidden" in values or bool(
        _HIDING_STYLE.search(values.get("style", ""))
    )
    return frozenset(map(str.lower, _NAME_PART.findall(labels))), is_hidden


def _classify_zone(tag: str, names: frozenset[str], parent_zone: int) -> int:
    if tag in ("html", "body"):
        return parent_zone
    if tag == "main":
        return max(parent_zone, MAIN)
    if parent_zone == CHROME or tag in _BOILERPLATE_TAGS or names & _BOILERPLATE_NAMES:
        return CHROME
    if tag == "article":
        # Per the HTML standard, a nested article is a comment or other related content.
        return CHROME if parent_zone == ARTICLE else ARTICLE
    # Inside main content, a header contains the title rather than the site name.
    return (
        CHROME
        if parent_zone == PLAIN and (tag == "header" or names & _HEADER_NAMES)
        else parent_zone
    )
