"""Hashed features for each element and text node of an HTML page. No feature is inherently positive or negative.

Markup features (``marks``) cover element names, the words in classes, ids and roles, and the short
heading a node appears under. Context features (``settings``) compare a node's shape with its siblings':
the amount of text and link text, and the headings each contains. A node inherits both from its ancestors.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

from depotflow.llm.markup import INLINE_TAGS, Node, parse_html

NUM_FEATURES = 1 << 20
Features = tuple[int, ...]
_BIAS_FEATURES = (0,)

# HTML heading ranks, and the elements used for running text rather than layout.
_RANKS = {f"h{rank}": rank for rank in range(1, 7)}
_UNRANKED = 7
_TEXT_FLOW_TAGS = INLINE_TAGS | {
    "",
    *_RANKS,
    *"blockquote br dd dl dt figcaption figure hr li ol p pre ul".split(),
}

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LETTERS = re.compile(r"[^\W\d_]+")
_CAPTION_WORDS = 4
_SENTENCE_WORDS = 7
_SHARES = (0.04, 0.2, 0.5, 0.85)

# Limit on inherited features, regardless of nesting depth. Those from the nearest ancestors are kept.
_MAX_INHERITED_FEATURES = 128


class _NodeShape(NamedTuple):
    name: int
    # Highest heading contained: the page's top rank (1 for an h1, else 2), the next rank (3), lower (4) or none (0).
    heading: int
    # Bucketed values: container depth to the main text, paragraph count, link density and share of the page's prose.
    depth: int
    body: int
    links: int
    share: int
    # Whether the node contains the text that follows the page's top-ranked heading.
    leads: bool


class _NodeStats:
    """Text statistics for a node's subtree. ``prose`` counts the words outside links and headings."""

    __slots__ = (
        "caption",
        "children",
        "follows",
        "linked",
        "main",
        "paragraphs",
        "prose",
        "rank",
        "words",
    )

    def __init__(self) -> None:
        self.words = self.prose = self.linked = self.paragraphs = 0
        self.rank = self.follows = _UNRANKED
        self.children = []
        self.caption = ""
        self.main = ()


class Page:
    """A page's ``nodes`` and ``tokens`` (see ``parse_html``), with per-node ``words``, ``marks`` and ``settings``.

    ``own_marks`` excludes inherited features. The element that starts at ``masked_start`` is treated as a ``div``.
    """

    def __init__(self, source: str, masked_start: int | None = None):
        self.nodes, self.tokens = parse_html(source)
        for node in self.nodes if masked_start is not None else ():
            if node.start == masked_start:
                node.name = "div"
        self._tallies = _compute_node_stats(self.nodes)
        self.words = [stats.words for stats in self._tallies]
        self.marks, self.own_marks, self.settings = (
            [features] * len(self.nodes) for features in (_BIAS_FEATURES, (), ())
        )
        for index, stats in enumerate(self._tallies):
            if stats.children:
                self._describe(index, stats.children)

    def _shape(self, index: int) -> _NodeShape:
        stats = self._tallies[index]
        page_stats = self._tallies[0]
        heading = (
            min(stats.rank, 2)
            if stats.rank == page_stats.rank
            else min(2 + stats.rank - page_stats.rank, 4)
        )
        return _NodeShape(
            _stable_hash(self.nodes[index].name),
            heading * (stats.rank < _UNRANKED),
            min(len(stats.main), 2),
            bool(stats.prose) + min(stats.paragraphs, 2),
            (4 * stats.linked > stats.words) + (4 * stats.linked > 3 * stats.words),
            bisect(_SHARES, stats.prose / (page_stats.prose or 1)),
            stats.follows == page_stats.rank,
        )

    def _describe(self, parent: int, children: Sequence[int]) -> None:
        nodes = self.nodes
        node_stats = self._tallies
        parent_markup = self.marks[parent]
        parent_context = self.settings[parent]
        for child in children:
            self.marks[child], self.settings[child] = parent_markup, parent_context
        nonempty_children = [child for child in children if node_stats[child].words]
        # Legacy pages wrap their whole layout in elements like ``font``, so the tag alone does not imply running text.
        has_layout = (
            nodes[index].name not in _TEXT_FLOW_TAGS
            or nodes[index].breaks > nodes[parent].breaks
            for index in nonempty_children
        )
        if nodes[parent].name in _TEXT_FLOW_TAGS and not any(has_layout):
            for child in nonempty_children:
                if name := nodes[child].name:
                    self.own_marks[child] = _inline_features(
                        name, nodes[child].attributes[0]
                    )
                    self.marks[child] = _inherit_features(
                        parent_markup, self.own_marks[child]
                    )
            return
        shapes = {index: self._shape(index) for index in (parent, *nonempty_children)}
        caption = ""
        preceding = self._landmarks(nonempty_children, shapes)
        following = self._landmarks(nonempty_children[::-1], shapes)[::-1]
        for child, *neighbors in zip(nonempty_children, preceding, following):
            stats = node_stats[child]
            if stats.rank < _UNRANKED and (
                not stats.prose or stats.rank == node_stats[0].rank
            ):
                caption = stats.caption * (stats.rank > 1)
            # A name can mean something different on a lead element that contains the headline or much of the text.
            shape = shapes[child]
            prominence = shape.leads and (shape.heading in (1, 2)) + 2 * (
                5 * stats.prose > 2 * node_stats[parent].prose
            )
            own_markup = _element_features(
                shape,
                prominence,
                nodes[child].attributes,
                caption,
                stats.caption * bool(stats.prose),
            )
            self.own_marks[child], self.marks[child] = own_markup, _inherit_features(
                parent_markup, own_markup + _nesting_features(shape.name, parent_markup)
            )
            self.settings[child] = _inherit_features(
                parent_context, _context_features(shape, shapes[parent], *neighbors)
            )

    def _landmarks(
        self, siblings: Sequence[int], shapes: dict[int, _NodeShape]
    ) -> list[tuple]:
        """For each sibling, describe three preceding ones: the nearest, the one with the top heading and the longest."""
        nodes, node_stats, results, landmarks = self.nodes, self._tallies, [], ()

        def score_similarity(a: int, b: int) -> int:
            same_structure = (
                nodes[a].name == nodes[b].name
                and node_stats[a].main == node_stats[b].main
            )
            return same_structure + (
                same_structure and nodes[a].attributes[0] == nodes[b].attributes[0]
            )

        for index in siblings:
            results.append(
                tuple(
                    [
                        (shapes[other], score_similarity(index, other))
                        for other in landmarks
                    ]
                )
            )
            _, top_heading, longest = landmarks or (index,) * 3
            top_heading = (
                index
                if node_stats[index].rank <= node_stats[top_heading].rank
                else top_heading
            )
            landmarks = (
                index,
                top_heading,
                (
                    index
                    if node_stats[index].prose > node_stats[longest].prose
                    else longest
                ),
            )
        return results


def _count_words(text: str) -> int:
    """Count words, estimating from the byte length for scripts written without spaces."""
    words = text.split()
    return (
        len(words)
        if 20 * len(words) > len(text)
        else max(len(words), len("".join(words).encode()) // 8)
    )


def _compute_node_stats(nodes: Sequence[Node]) -> list[_NodeStats]:
    node_stats = [_NodeStats() for _ in nodes]
    inherited_state = [(False, _UNRANKED)]
    pending_rank = _UNRANKED
    for index, node in enumerate(nodes[1:], 1):
        (in_link, rank), stats = inherited_state[node.parent], node_stats[index]
        inherited_state.append(
            (in_link or node.name == "a", _RANKS.get(node.name, rank))
        )
        node_stats[node.parent].children.append(index)
        if word_count := node.text and _count_words(node.text):
            stats.words, stats.linked, stats.rank, pending_rank = (
                word_count,
                word_count * in_link,
                rank,
                min(pending_rank, rank),
            )
            if word_count <= _CAPTION_WORDS and not in_link:
                stats.caption = " ".join(
                    _LETTERS.findall(node.text.strip()[:50].lower())
                )
            if rank == _UNRANKED and not in_link:
                stats.prose, stats.follows, stats.paragraphs = (
                    word_count,
                    pending_rank,
                    int(word_count >= _SENTENCE_WORDS),
                )
                pending_rank = _UNRANKED if stats.paragraphs else pending_rank

    for node, stats in zip(reversed(nodes), reversed(node_stats)):
        max_prose = 0
        for child in map(node_stats.__getitem__, stats.children):
            if child.words:
                stats.caption = "" if stats.words else child.caption
                stats.rank, stats.follows = min(stats.rank, child.rank), min(
                    stats.follows, child.follows
                )
                stats.words, stats.prose = (
                    stats.words + child.words,
                    stats.prose + child.prose,
                )
                stats.linked, stats.paragraphs = (
                    stats.linked + child.linked,
                    stats.paragraphs + child.paragraphs,
                )
                if child.prose > max_prose:
                    max_prose, stats.main = child.prose, child.main
        if node.name not in _TEXT_FLOW_TAGS:
            stats.main = (node.name, *stats.main[:2])
    return node_stats


@lru_cache(maxsize=1 << 12)
def _stable_hash(text: str) -> int:
    return zlib.crc32(text.encode(errors="replace"))


def _hash_features(namespace: str, *features: tuple) -> Features:
    """Hash features to indices. Features are numeric tuples, whose hashes, unlike strings', are stable across processes."""
    return tuple(
        [
            hash(feature) % NUM_FEATURES
            for feature in enumerate(features, _stable_hash(namespace))
        ]
    )


def _tokenize_attribute(attribute: str) -> list[str]:
    """Tokenise camelCase names both split and whole: ``cookieBar`` is informative in part, ``sideBar`` as a whole."""
    return sorted(
        {
            word.lower()
            for word in _NAME_WORD.findall(f"{attribute} {attribute.lower()}")
        }
    )


@lru_cache(maxsize=1 << 14)
def _inherit_features(outer: Features, own: Features) -> Features:
    return tuple(dict.fromkeys(own + outer))[:_MAX_INHERITED_FEATURES]


@lru_cache(maxsize=1 << 12)
def _inline_features(name: str, classes: str) -> Features:
    """Return the markup features of an element within running text."""
    return sum(
        (
            _hash_features(f"{name} {word}", ())
            for word in ("", *_tokenize_attribute(classes))
        ),
        _BIAS_FEATURES,
    )


@lru_cache(maxsize=1 << 14)
def _element_features(
    shape: _NodeShape,
    standing: int,
    attributes: tuple[str, str, str],
    caption: str,
    text: str,
) -> Features:
    classes, element_id, role = attributes
    # A multi-word id is often a section title, so its words are hashed as separate features.
    is_phrase = "-" in element_id or "_" in element_id
    words = _tokenize_attribute(f"{classes} {role} {element_id * (not is_phrase)}")
    content = (
        bool(shape.heading),
        shape.body if standing else min(shape.body, 2),
        bool(shape.links),
    )
    features = _BIAS_FEATURES + _hash_features("standing", (standing,))
    features += _hash_features(
        "element",
        (shape.name,),
        (shape.name, standing),
        (shape.name, standing, content),
    )
    for word in words:
        features += _hash_features(
            f"named {word}", (bool(standing),), (standing,), (standing, content)
        )
    for word in _tokenize_attribute(element_id * is_phrase):
        features += _hash_features(
            f"anchored {word}", (shape.name, bool(standing), bool(shape.heading))
        )
    return (
        features
        + _hash_features(f"under {caption}", (), ()) * bool(caption)
        + _hash_features(f"says {text}", (), ()) * bool(text)
    )


@lru_cache(maxsize=1 << 14)
def _nesting_features(name: int, outer: Features) -> Features:
    """Return the markup features of an element nested in another with the same tag name."""
    return (
        _hash_features("nested", (name,), (name,))
        if _hash_features("element", (name,))[0] in outer
        else ()
    )


def _context_features(
    shape: _NodeShape, parent: _NodeShape, preceding: tuple, following: tuple
) -> Features:
    neighbor_summary = tuple(
        [
            side and (side[1][0].heading, side[2][0].body)
            for side in (preceding, following)
        ]
    )
    features = _position_features(shape, parent, neighbor_summary)
    for side, landmarks in enumerate((preceding, following)):
        for role, landmark in enumerate(landmarks):
            if role != 1 or landmark[0].heading:
                features += _sibling_features(shape, 3 * side + role, *landmark)
    return features


@lru_cache(maxsize=1 << 14)
def _position_features(
    shape: _NodeShape, parent: _NodeShape, flanks: tuple
) -> Features:
    return _hash_features(
        "place",
        (shape.depth, shape.body, shape.links, shape.heading, shape.leads),
        (shape.depth, shape.heading, shape.share, shape.leads),
        (parent.name, shape.name),
        (parent.name, shape.depth, shape.heading, *map(bool, flanks)),
        (parent.depth, parent.share, parent.body, shape.depth, shape.heading),
        (parent.depth, parent.share >= 3, parent.heading, shape.heading),
        (shape.depth, shape.links, flanks),
    )


@lru_cache(maxsize=1 << 16)
def _sibling_features(
    shape: _NodeShape, role: int, other: _NodeShape, likeness: int
) -> Features:
    similarity_key = likeness and (likeness, shape.name)
    return _hash_features(
        "sibling",
        (role, other.name, bool(shape.heading), other.leads),
        (role, other.name, other.heading, shape.heading, likeness),
        (role, other.depth, other.heading, other.body, shape.heading),
        (
            role,
            other.depth,
            other.body,
            similarity_key,
            shape.depth,
            shape.body,
            shape.links,
        ),
        (
            role,
            bool(other.depth),
            other.heading,
            other.share,
            similarity_key,
            shape.share,
        ),
    )
