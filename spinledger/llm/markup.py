"""Parse an HTML page into block-level elements and the text blocks they contain.

Each element and text block is identified by a *token*: a hash of its path of tags and class names,
plus its text in the case of a block. The same tag therefore has different tokens in different
contexts.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# The two lowest bits of a token encode its type.
OPENS, CLOSES, TEXT, KINDS = 0, 1, 2, 4

CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())
_BLOCK_TAGS = CONTAINER_TAGS.union(
    PROSE_TAGS,
    _OPTIONAL_END_TAGS,
    "address aside caption details dialog dl fieldset figcaption figure footer header".split(),
    "menu nav ol summary tfoot thead ul".split(),
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
# Tags and class/id/role keywords that mark an element as boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies search
    share sidebar social sponsor sponsored subscribe""".split()
)

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(iframe|noscript|script|style|textarea|title)[\s>].*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


@dataclass(eq=False)
class Element:
    """A block-level element. `holds` contains its own tag and the tags of all its descendants."""

    tag: str
    token: int
    parent: "Element | None" = None
    is_furniture: bool = False
    holds: set[str] = field(default_factory=set)


@dataclass(eq=False)
class Block:
    """Text between two block-level tags or line breaks. `chars` is its length excluding links."""

    token: int
    parent: Element
    text: str
    chars: int


class Page:
    """A parsed page: all `tokens` in order, and `elements` and `blocks` without marked boilerplate.

    The parser accepts any input, including missing or unmatched end tags and truncated pages.
    """

    def __init__(self, content: bytes):
        self.root = Element("", OPENS)
        self.tokens, self.elements, self.blocks = [OPENS], [self.root], []
        self._open = [("", self.root, False, False)]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        segments = _MARKUP.split(content.decode(errors="replace"))
        for text, slash, tag, attributes in zip(
            segments[::5], segments[2::5], segments[3::5], segments[4::5]
        ):
            if text:
                self._add_text(text)
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes.lower())
        self._add_text(segments[-1])
        while len(self._open) > 1:
            self._pop()
        self._end_block()
        self.tokens.append(CLOSES)
        self._drop_furniture()

    def chars_of(self, blocks: list[Block]) -> Counter[Element]:
        """Count the non-link characters of `blocks` in each element, including its descendants."""
        char_counts = Counter()
        for block in blocks:
            char_counts[block.parent] += block.chars
        for element in self.elements[:0:-1]:
            char_counts[element.parent] += char_counts[element]
        return char_counts

    def _add_text(self, text: str) -> None:
        _, _, is_hidden, is_link = self._open[-1]
        if not is_hidden:
            self._parts.append(html.unescape(text))
            self._link_chars += is_link and len(_normalize_whitespace(self._parts[-1]))

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := _normalize_whitespace("".join(self._parts)):
            parent = self._open[-1][1]
            self.tokens.append(_hash_token(parent, text) + TEXT)
            self.blocks.append(
                Block(self.tokens[-1], parent, text, len(text) - self._link_chars)
            )
        self._parts, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr") or tag in _BLOCK_TAGS:
            self._end_block()
        if tag in _BLOCK_TAGS:
            current_tag = self._open[-1][1].tag
            if current_tag == "p" or (current_tag == tag and tag in _OPTIONAL_END_TAGS):
                self._end(current_tag)
        elif tag in ("br", "hr") or tag in _IGNORED_TAGS or attributes.endswith("/"):
            return
        _, parent, is_hidden, is_link = self._open[-1]
        keywords, is_boilerplate = _inspect_attributes(tag, attributes)
        if tag in _BLOCK_TAGS:
            parent = Element(
                tag, _hash_token(parent, f"{tag} {keywords}"), parent, is_boilerplate
            )
            self.elements.append(parent)
            self.tokens.append(parent.token)
        else:
            is_hidden = is_hidden or is_boilerplate
        self._open.append((tag, parent, is_hidden, is_link or tag == "a"))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        """Handle an end tag. An inline end tag never closes a block-level element."""
        while self._open_tags[tag] and (
            tag in _BLOCK_TAGS or self._open[-1][0] not in _BLOCK_TAGS
        ):
            if self._pop() == tag:
                break

    def _pop(self) -> str:
        tag, element, _, _ = self._open[-1]
        if tag in _BLOCK_TAGS:
            self._end_block()
            self.tokens.append(element.token + CLOSES)
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _drop_furniture(self) -> None:
        """Remove boilerplate but keep main content wrappers, even a form or a `has-menu` div."""
        for element in self.elements[:0:-1]:
            element.holds.add(element.tag)
            element.parent.holds |= element.holds
        char_counts = self.chars_of(self.blocks)
        for element in self.elements[1:]:
            has_article = (
                "article" in element.holds
                or 2 * char_counts[element] > char_counts[self.root]
            )
            is_wrapper = element.tag in CONTAINER_TAGS and (
                "main" in element.holds or ("h1" in element.holds and has_article)
            )
            is_boilerplate = element.is_furniture and not is_wrapper
            element.is_furniture = is_boilerplate or element.parent.is_furniture
            if element.tag == "h1" and element.parent.tag == "header":
                if (article := element.parent.parent).tag == "article":
                    element.parent, element.is_furniture = article, article.is_furniture
        self.elements = [
            element for element in self.elements if not element.is_furniture
        ]
        self.blocks = [block for block in self.blocks if not block.parent.is_furniture]


def _normalize_whitespace(text: str) -> str:
    """Collapse whitespace. Space is the only printable whitespace, so most text skips the split."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _hash_token(parent: Element, value: str) -> int:
    return (
        xxhash.xxh3_64_intdigest(value.encode(errors="replace"), parent.token) >> 3
    ) * KINDS


def _inspect_attributes(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's class, id and role keywords, and whether it is marked as boilerplate."""
    if not attributes:
        return "", tag in _BOILERPLATE_TAGS
    attrs = dict(_ATTRIBUTE.findall(attributes))
    keywords = re.findall(
        "[a-z]+", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(keywords)
    )
    return " ".join(keywords), is_boilerplate
