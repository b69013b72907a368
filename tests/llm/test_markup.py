"""Test parsing synthetic HTML pages into visible text blocks, before any content scoring."""

import pytest

from depotflow.llm.markup import parse_html

MARKUP_CASES = {
    "unknown elements in a paragraph": (
        "<p>a <acronym>b</acronym> <x-ago>c</x-ago><o:p></o:p> d",
        ["a b c d"],
    ),
    "a formula and a picture in a line": (
        "<div>a <math><mi>x</mi></math> <picture><source></picture>b",
        ["a x b"],
    ),
    "unknown elements as layout": (
        "<app-top>a</app-top> <app-story>b</app-story>",
        ["a", "b"],
    ),
    "a hidden row without an end": (
        "<table><tr hidden><td>no<tr><td>a<td>b</table>c",
        ["a", "b", "c"],
    ),
    "a hidden head without an end": (
        "<table><thead hidden><tr><th>no<tbody><tr><td>a</table>",
        ["a"],
    ),
    "a hidden term without an end": ("<dl><dt hidden>no<dd>a</dl>", ["a"]),
    "a hidden item with an open child": ("<ul><li hidden><b>no<li>a</ul>", ["a"]),
    "a list in a hidden item": (
        "<ul><li hidden>no<ul><li>no<li>no</ul>no<li>a</ul>",
        ["a"],
    ),
    "a table in a hidden cell": (
        "<table><tr><td hidden><table><tr><td>no</table>no<td>a</table>",
        ["a"],
    ),
    "a drawing in a drawing": (
        "<p>a <svg><svg><text>no</text></svg><text>no</text></svg>b",
        ["a b"],
    ),
    "a drawing without an end": ("<div>a<svg><text>no</div><div>b</div>", ["a", "b"]),
    "stand-ins for media": (
        "<p>a</p><video><source>no</video><canvas><p>no</canvas><p>b",
        ["a", "b"],
    ),
}


def extract_text_blocks(html):
    nodes, tokens = parse_html(html)
    text = "".join(
        "\n" if nodes[node_id].breaks else nodes[node_id].text for node_id in tokens
    )
    return [block.strip() for block in text.split("\n") if block.strip()]


@pytest.mark.parametrize(("page", "blocks"), MARKUP_CASES.values(), ids=MARKUP_CASES)
def test_extracts_only_visible_text_blocks(page, blocks):
    assert extract_text_blocks(page) == blocks


def test_unclosed_table_rows_are_parsed_as_siblings():
    nodes, _ = parse_html("<table>" + "<tr><td><b>a<td>b" * 5000)
    assert {nodes[node.parent].name for node in nodes if node.name == "tr"} == {"table"}
    assert {nodes[node.parent].name for node in nodes if node.name == "td"} == {"tr"}
