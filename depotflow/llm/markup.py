"""Parse HTML into a node tree and a token sequence of tags and visible text. Content is classified elsewhere."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

# HTML elements grouped by parsing and layout behaviour.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
_EMBEDDED_TAGS = frozenset("audio canvas datalist object svg video".split())
_IMPLIED_TAGS = frozenset("body head html link meta".split())
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary td th".split()
)
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | frozenset(
    "address article aside br center colgroup details dialog div dl fieldset figure footer form header hgroup hr "
    "main menu nav ol optgroup option search section select table tbody tfoot thead tr ul".split()
)
_KNOWN = INLINE_TAGS | _BLOCK_TAGS
_HOLDS_TEXT = INLINE_TAGS | _TEXT_BLOCK_TAGS

# Elements with optional end tags: tag -> (open elements it implicitly closes, containers that limit the scope).
_AUTO_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "option": (("option",), ("select",)),
    "tr": (("tr", "td", "th"), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    **dict.fromkeys(
        ("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot", "tr"), ("table",))
    ),
}
_NEVER_EMPTY_TAGS = frozenset({"a", "p", *_AUTO_CLOSE_RULES})

_TAG_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|style", re.IGNORECASE)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?![\w-])[^>]*+>?", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}


@dataclass(eq=False, repr=False, slots=True)
class Node:
    """An element, or a text node if ``name`` is empty. Nodes are indexed in document order, with the root at 0."""

    name: str
    start: int
    parent: int
    # Elements store their class, id and role; text nodes store their text with character references decoded.
    attributes: tuple[str, str, str] = ("", "", "")
    text: str = ""

    @property
    def breaks(self) -> bool:
        """Whether this node is a block-level element, whose tags end a text block."""
        return bool(self.name) and self.name not in INLINE_TAGS


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> tuple[str, str, str] | None:
    """Return the class, id and role from an attribute string, or None if the element is hidden."""
    values = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = "hidden" in values or values.get("aria-hidden", "").lower() == "true"
    if is_hidden or re.search(r"(?i)display:\s*none", values.get("style", "")):
        return None
    return values.get("class", ""), values.get("id", ""), values.get("role", "")


def parse_html(page: str) -> tuple[list[Node], list[int]]:
    """Return the nodes and each token's node index. Text nodes emit one token; elements emit a start and an end token.

    Comments, scripts, styles, hidden elements and the contents of embedded media are skipped. An end tag
    also closes any unclosed descendants, and an unmatched end tag becomes a standalone node. A list item, row
    or cell implicitly closes the previous one. Unknown elements are treated as ``span`` within text and as
    blocks elsewhere. Runs in linear time.
    """
    nodes = [Node("body", -1, -1)]
    tokens = []
    nodes_with_text = set()
    pos = 0
    stack = [("body", 0)]
    open_depths = defaultdict(list, body=[0])

    def add_node(
        name: str,
        start: int,
        parsed_attributes: tuple[str, str, str] | None = ("", "", ""),
        text: str = "",
    ) -> int | None:
        if parsed_attributes is None or (parent := stack[-1][1]) is None:
            return None
        if text and not text.isspace():
            nodes_with_text.add(parent)
        elif (
            name
            and name not in _KNOWN
            and (parent in nodes_with_text or nodes[parent].name in _HOLDS_TEXT)
        ):
            name = "span"
        tokens.append(len(nodes))
        nodes.append(Node(name, start, parent, parsed_attributes, text))
        return tokens[-1]

    def close_in_scope(names: Iterable[str], scope_tags: Iterable[str]) -> None:
        for name in names:
            if open_depths[name] and all(
                open_depths[scope_tag][-1:] < open_depths[name][-1:]
                for scope_tag in scope_tags
            ):
                close_element(name)

    def close_element(name: str) -> None:
        closed_name = None
        while closed_name != name:
            closed_name, node_index = stack.pop()
            open_depths[closed_name].pop()
            if node_index:
                tokens.append(node_index)

    while tag := _TAG_PATTERN.search(page, pos):
        if (start := tag.start()) > pos:
            add_node("", pos, text=html.unescape(page[pos:start]))
        pos, (is_end_tag, name, attributes) = tag.end(), tag.groups()
        if name is None or (name := name.lower()) in _IMPLIED_TAGS:
            continue
        if name in _RAW_TEXT_END_PATTERNS:
            if not is_end_tag and not attributes.endswith("/"):
                pos = (
                    end_match.end()
                    if (end_match := _RAW_TEXT_END_PATTERNS[name].search(page, pos))
                    else len(page)
                )
        elif is_end_tag and open_depths[name]:
            close_element(name)
        elif (
            is_end_tag
            or name in _VOID_TAGS
            or (attributes.endswith("/") and name not in _NEVER_EMPTY_TAGS)
        ):
            add_node(name, start)
        else:
            if open_depths["p"] and name in _BLOCK_TAGS:
                close_element("p")
            if name in _AUTO_CLOSE_RULES:
                close_in_scope(*_AUTO_CLOSE_RULES[name])
            elif stack[-1][0] == name == "a":
                close_element(name)
            parsed_attributes = (
                None
                if name in _EMBEDDED_TAGS
                else _parse_attributes(
                    attributes if _RELEVANT_ATTRIBUTE_PATTERN.search(attributes) else ""
                )
            )
            open_depths[name].append(len(stack))
            stack.append((name, add_node(name, start, parsed_attributes)))
    if pos < len(page):
        add_node("", pos, text=html.unescape(page[pos:]))
    close_element("body")
    return nodes, tokens
