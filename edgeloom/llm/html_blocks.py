"""Parse HTML into a sequence of text blocks in linear time, tolerating malformed markup."""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from typing import NamedTuple

# Block roles: prose, links only, or marked as boilerplate by its element.
TEXT, LINKS, FURNITURE = range(3)
# A container's semantic type, as declared by the markup.
UNDECLARED, MAIN, ARTICLE = range(3)
# Number of times a container's weight is halved when its class or id partly or fully matches boilerplate names,
# or when it is a nested article, which is how the HTML standard marks up user comments.
WEAK_HINT, SURE_HINT, COMMENT_HINT = 1, 3, 5

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
RELEVANT_ATTRIBUTE = re.compile("class|id|role|style|itemprop", re.IGNORECASE)
# Numbers with this many digits are not valid code points, and Python refuses to convert very long ones.
OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{20,};?")

# Standard HTML tags, grouped by how they affect text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table td th tr ul".split()
)
TAG_IDS = {tag: tag_id for tag_id, tag in enumerate(sorted(BLOCK_TAGS))}
PARAGRAPH = TAG_IDS["p"]
CONTAINER_TAGS = frozenset("article div main td".split())
HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
NO_HEADING = 7
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object select svg template video".split()
)
# Maps an element to the start tags that implicitly close it when its end tag is omitted.
CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
}
CLOSED_BY["tr"] = ("tr",)

# ARIA roles, and tokens in class names and ids, that indicate boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsor sponsored subscribe".split()
)
# Generic tokens that describe a container's position or type but say nothing about its content.
LAYOUT_NAMES = frozenset(
    "area articles bar block bottom box button buttons container form inner item left link links list page post posts "
    "reader right section site slot top unit user widget wrap wrapper".split()
)
# Class names such as "has-sidebar" describe a wrapper, not the boilerplate element itself.
WRAPPER_NAMES = frozenset(["has", "no", "with"])
# Maximum number of distinct start tags whose classification a parser caches.
TAG_CACHE_SIZE = 4096


class Block(NamedTuple):
    """Text block metadata. ``slot`` is a hash of the block's DOM path, stable across pages that share a template."""

    slot: int
    box: int
    tag: int
    heading: int
    is_declared: bool
    role: int


class Container(NamedTuple):
    """A layout element spanning blocks ``start:end``. Container 0 is the page, and parents precede their children.

    ``shape`` distinguishes containers with the same slot by their first block. Inside a declared article, only
    elements with a boilerplate hint become containers.
    """

    slot: int
    shape: int
    parent: int
    start: int
    end: int
    declares: int
    hint: int


class Page(NamedTuple):
    texts: list[str]
    blocks: list[Block]
    boxes: list[Container]


class _TagInfo(NamedTuple):
    label: bytes
    is_furniture: bool
    is_header: bool
    declares: int
    hint: int


class _Element(NamedTuple):
    """An open element. A block keeps only its parts with the lowest ``remoteness``: 0 content, 1 hinted inline, 2 boilerplate."""

    tag: str
    remoteness: int
    declared: int
    block: Block


class PageParser:
    """Extract the visible text between block-level tags, decoding character references and collapsing whitespace."""

    def __init__(self) -> None:
        self._meanings: dict[tuple[str, str], _TagInfo] = {}
        self._start_page()

    def read(self, page_html: str) -> Page:
        tokens = MARKUP.split(page_html)
        self._add_text(tokens[0])
        for closing, tag, attributes, text in zip(
            *(tokens[group :: MARKUP.groups + 1] for group in range(2, 6))
        ):
            if closing:
                self._close(tag.lower())
            elif tag:
                self._open(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        page = Page(self._texts, self._blocks, self._measured_boxes())
        self._start_page()
        return page

    def _start_page(self) -> None:
        self._texts: list[str] = []
        self._blocks: list[Block] = []
        self._boxes = [(0, 0, UNDECLARED, 0)]
        self._stack = [
            _Element(
                "", 0, UNDECLARED, Block(0, 0, TAG_IDS["body"], NO_HEADING, False, TEXT)
            )
        ]
        self._depths: defaultdict[str, int] = defaultdict(int)
        self._parts: list[tuple[_Element, bool, str]] = []

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._parts.append((self._stack[-1], self._depths["a"] > 0, text))

    def _open(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_block()
            if tag != "br" and self._depths["p"]:
                self._close("p")
            while tag in CLOSED_BY.get(self._stack[-1].tag, ()):
                self._close(self._stack[-1].tag)
        if tag in VOID_TAGS or (
            attributes.endswith("/") and not is_block and tag != "a"
        ):
            return
        label, is_boilerplate, is_header, semantic_type, hint = self._meaning(
            tag, attributes
        )
        (
            _,
            boilerplate_level,
            scope_type,
            (slot, container_id, block_tag, heading, _, _),
        ) = self._stack[-1]
        if scope_type == ARTICLE and semantic_type:
            semantic_type, hint = (
                (ARTICLE, COMMENT_HINT) if tag == "article" else (UNDECLARED, 0)
            )
        # Only penalize headers outside declared content: an article's own header contains its title.
        if is_header and not scope_type:
            hint = SURE_HINT
        if is_boilerplate or (boilerplate_level == FURNITURE and semantic_type != MAIN):
            boilerplate_level = FURNITURE
        elif is_block or semantic_type:
            boilerplate_level = 0
        elif hint == SURE_HINT and not self._depths["pre"]:
            boilerplate_level = 1
        if is_block:
            slot = zlib.crc32(label, slot)
            block_tag = TAG_IDS[tag]
            heading = HEADING_LEVELS.get(tag, heading)
        if boilerplate_level != FURNITURE and (
            semantic_type or hint or (tag in CONTAINER_TAGS and scope_type != ARTICLE)
        ):
            self._boxes.append((slot, container_id, semantic_type, hint))
            container_id = len(self._boxes) - 1
            scope_type = max(scope_type, semantic_type)
        block = Block(
            slot,
            container_id,
            block_tag,
            heading,
            scope_type > 0,
            FURNITURE if boilerplate_level == FURNITURE else TEXT,
        )
        self._stack.append(_Element(tag, boilerplate_level, scope_type, block))
        self._depths[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its descendants. An unmatched end tag closes no element."""
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._depths[tag]:
            closed_tag = self._stack.pop().tag
            self._depths[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _end_block(self) -> None:
        """Flush buffered text as a block, dropping inline boilerplate such as a button in a paragraph."""
        if not self._parts:
            return
        parts, self._parts = self._parts, []
        if nonblank_parts := [
            (element[1:], is_link) for element, is_link, text in parts if text.strip()
        ]:
            (boilerplate_level, _, block), _ = min(nonblank_parts)
            texts = [
                text
                for element, _, text in parts
                if element.remoteness <= boilerplate_level
            ]
            is_link_only = block.role == TEXT and all(
                is_link for _, is_link in nonblank_parts
            )
            self._texts.append(" ".join("".join(texts).split()))
            self._blocks.append(block._replace(role=LINKS) if is_link_only else block)

    def _measured_boxes(self) -> list[Container]:
        starts = [len(self._blocks)] * len(self._boxes)
        ends = [0] * len(self._boxes)
        for i, block in enumerate(self._blocks):
            starts[block.box], ends[block.box] = min(starts[block.box], i), i + 1
        containers = []
        for i, (slot, parent, semantic_type, hint) in reversed(
            list(enumerate(self._boxes))
        ):
            start, end = starts[i], ends[i]
            starts[parent], ends[parent] = min(starts[parent], start), max(
                ends[parent], end
            )
            shape = zlib.crc32(self._blocks[start].slot.to_bytes(4), slot) if end else 0
            containers.append(
                Container(
                    slot, shape, parent, min(start, end), end, semantic_type, hint
                )
            )
        return containers[::-1]

    def _meaning(self, tag: str, attributes: str) -> _TagInfo:
        cache_key = tag, (
            attributes if attributes and RELEVANT_ATTRIBUTE.search(attributes) else ""
        )
        if cache_key not in self._meanings:
            if len(self._meanings) >= TAG_CACHE_SIZE:
                self._meanings.clear()
            self._meanings[cache_key] = _classify_tag(*cache_key)
        return self._meanings[cache_key]


def _classify_tag(tag: str, attribute_text: str) -> _TagInfo:
    attributes = {
        name: "".join(values)
        for name, *values in ATTRIBUTE.findall(attribute_text.lower())
    }
    label = f"<{tag} {re.sub('[0-9]+', '', attributes.get('class', attributes.get('id', '')))}".encode()
    if tag == "main" or attributes.get("role") == "main":
        return _TagInfo(label, False, False, MAIN, 0)
    if tag in ("html", "body"):
        return _TagInfo(label, False, False, UNDECLARED, 0)
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    is_boilerplate = (
        is_hidden
        or tag in BOILERPLATE_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
    )
    semantic_type = (
        ARTICLE
        if tag == "article" or attributes.get("itemprop") == "articlebody"
        else UNDECLARED
    )
    names = [
        set(re.findall("[a-z]+", name))
        for key in ("class", "id")
        for name in attributes.get(key, "").split()
    ]
    is_header = tag == "header" or any(
        name - LAYOUT_NAMES == {"header"} for name in names
    )
    # Treat a form only as a boilerplate hint, because some sites wrap the whole page in one.
    return _TagInfo(
        label,
        is_boilerplate,
        is_header,
        semantic_type,
        max([SURE_HINT * (tag == "form"), *map(_boilerplate_hint, names)]),
    )


def _boilerplate_hint(name: set[str]) -> int:
    if name.isdisjoint(BOILERPLATE_NAMES) or not name.isdisjoint(WRAPPER_NAMES):
        return 0
    return SURE_HINT if name <= BOILERPLATE_NAMES | LAYOUT_NAMES else WEAK_HINT
