"""Segment an HTML page into leaf text blocks, with features derived from each block's ancestors and text."""

import html
import re
from collections import Counter
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|iframe)(?=[\s>])[^>]*>?(.*?)(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    | <[!?][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""\shidden\s*(?:=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""",
    re.IGNORECASE,
)

# Elements that start a new text block. All others are inline.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header label legend li main menu nav ol option p pre section select summary svg
    table tbody td tfoot th thead tr ul""".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})

# Open elements that each start tag implicitly closes (in addition to <p>), because their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

# Elements that structure text within the enclosing container instead of starting a new one.
_FLOW_TAGS = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split())

# As in browsers, elements nested deeper than this become siblings. Their text is preserved.
_MAX_DEPTH = 256


class Element(NamedTuple):
    """An open block element, with the features its descendants inherit and the ID of its nearest container."""

    tag: str
    features: frozenset[str]
    container: int


class TextBlock(NamedTuple):
    """A run of text between block boundaries. ``continues`` is true if the previous block has the same container."""

    text: str
    features: list[str]
    continues: bool


def extract_text_blocks(page: str | None) -> list[TextBlock]:
    """Return a page's text blocks in order, with entities decoded and whitespace collapsed. Accepts malformed HTML."""
    title, leaves = _parse_html(page or "")
    prose_lengths = Counter()
    for text, link_density, element in leaves:
        prose_lengths[element.container] += len(text) * (1 - link_density)
    max_prose_length = max(prose_lengths.values(), default=0) or 1
    landmarks = {"in:article", "in:main"}.intersection(
        f for _, _, element in leaves for f in element.features
    )

    blocks = []
    prev_container = None
    heading_container = None
    for text, link_density, element in leaves:
        if element.tag == "h1":
            heading_container = element.container
        features = [
            *element.features,
            *(f"not {landmark}" for landmark in landmarks - element.features),
            f"tag:{element.tag}",
            f"words:{min((text.count(' ') + 1).bit_length(), 7)}",
            f"links:{round(3 * link_density)}",
            f"prose:{int(4 * prose_lengths[element.container] / max_prose_length)}",
            f"heading:{heading_container and heading_container == element.container}",
            f"sentence:{text[-1] in '.!?'}",
            f"copyright:{'©' in text}",
            f"title:{title.startswith(text)}",
        ]
        blocks.append(TextBlock(text, features, element.container == prev_container))
        prev_container = element.container
    return blocks


def _parse_html(page: str) -> tuple[str, list[tuple[str, float, Element]]]:
    """Return the page title and a ``(text, link density, element)`` tuple for each block."""
    stack, leaves, fragments = [Element("body", frozenset(), 1)], [], []
    title, in_link, link_chars, offset = "", False, 0, 0

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(fragments).split()):
            leaves.append((text, min(link_chars / len(text), 1), stack[-1]))
        fragments.clear()
        link_chars = 0

    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > offset:
            fragments.append(html.unescape(page[offset : match.start()]))
            link_chars += len(fragments[-1]) * in_link
        offset = match.end()
        raw_tag, raw_text, closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag == "a":
            in_link = not closing
        elif raw_tag.lower() == "title":
            title = title or " ".join(html.unescape(raw_text).split())
        elif tag in _BREAK_TAGS:
            flush_block()
        elif tag in _BLOCK_TAGS:
            flush_block()
            if closing:
                in_link = False
                _pop_element(stack, tag)
            elif not (tag == "svg" and attributes.endswith("/")):
                _push_element(stack, tag, attributes, offset)
    fragments.append(html.unescape(page[offset:]))
    flush_block()
    return title, leaves


def _push_element(
    stack: list[Element], tag: str, attributes: str, element_id: int
) -> None:
    while (
        stack[-1].tag == "p"
        or stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ())
        or len(stack) > _MAX_DEPTH
    ):
        stack.pop()
    features = [f"in:{tag}"]
    if attributes:
        features += [
            f"name:{token.lower()}"
            for token in _NAME_TOKEN_PATTERN.findall(
                " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
            )
        ]
        features += ["hidden"] if _HIDDEN_PATTERN.search(attributes) else []
    if "in:article" in stack[-1].features and tag not in _FLOW_TAGS:
        features.append(f"article>{tag}")
    stack.append(
        Element(
            tag,
            stack[-1].features.union(features),
            stack[-1].container if tag in _FLOW_TAGS else element_id,
        )
    )


def _pop_element(stack: list[Element], tag: str) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag:
            del stack[depth:]
            return
