"""Synthetic labelled pages in common web layouts, for corpora with no labels or labels from only a few sites.

Pages are generated at random from the templates below and contain placeholder text. A model trained
on them learns markup and structure, which generalize to any language.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from depotflow.llm.frames import Columns, map_arrow_batches

# Alternatives are separated by "|". {name} expands to another template and {12} to roughly that many words.
# [Brackets] mark the main content; (parentheses) mark boilerplate that is identifiable from its own markup.
_TEMPLATES = {
    "page": """{top}{columns}{bottom} | {top}{columns}{bottom} | {top}{columns}{bottom} | {columns} | {column}
        | <div {wrapper}>{top}{columns}{bottom}</div> | {top}<div {wrapper}>{top}{columns}</div>{bottom}
        | <div {wrapper}><div {wrapper}>{top}{columns}</div>{bottom}</div>{some} | {rare page} | {rare page}""",
    "rare page": """<form {plain}>{top}{columns}{bottom}</form> | {some}{notice}{some} | {menu}{footer} | [{text}]
        | {top}<table><tr><td>{links}</td><td>[{headline}{body}]</td><td>{loose}{after}</td></tr></table>{bottom}
        | <table><tr><td>{top}</td></tr><tr><td>{links}</td><td>[{headline}{body}]</td></tr>
            <tr><td>{6}</td></tr></table>
        | {menu}{some}[<h1>{6}</h1>{blocks}]{trail}{footer} | (<nav>{links}</nav>){furniture}{footer}
        | {menu}<div>[<p>{20}</p>{blocks}]</div>{footer} | {menu}[<p>{20}</p>{blocks}]{footer} | {notice}""",
    "top": " | {masthead} | {menu} | {masthead}{menu} | {furniture}{top} | {menu}{furniture} | {menu}{loose}",
    "bottom": " | {footer} | {footer} | {furniture}{bottom} | {links} | <div {plain}>{links}<p>{6}</p></div>",
    "columns": """{column} | {column} | <main {wrapper}>{column}</main>{side} | <div {wrapper}>{column}</div>{side}
        | <div {wrapper}>{side}{column}{side}</div> | {side}<div {wrapper}>{column}</div> | {box}{loose}""",
    "column": """{box} | {box} | {box}{after} | {box}{after} | {some}{box}{after}{after} | {edge}[{chapters}]{trail}
        | <div {wrapper}>{side}[{headline}{blocks}]{trail}</div> | {untitled}{after}""",
    "box": """<article {wrapper}>{story}</article> | <article {wrapper}>{story}</article>
        | <main {wrapper}>{story}</main>
        | <div {wrapper}>{story}</div> | <div {wrapper}>{story}</div> | <section {wrapper}>{story}</section>
        | <article {plain}>[{headline}{body}]{replied}</article> | {parted}""",
    "parted": """<main {plain}>[{headline}<article {plain}>{body}</article>]</main>
        | <div {plain}>[<div class="{state}"><div {wrapper}><h1>{6}</h1></div></div>
            <div class="{state}"><div {wrapper}><p>{30}</p>{blocks}</div></div>]</div>""",
    "untitled": """<article {plain}>[{body}]</article> | <main>[{body}]</main>
        | <div {plain}>[{blocks}<p>{90}</p>]</div>
        | <div {plain}>[<p>{30}</p><p>{30}</p>]</div> | {site}<article>[{body}]</article>
        | <h1>{2}</h1><main>[{body}]</main>
        | <h1>{1}</h1><article>[<p>{text}</p>]</article> | <h1>{2}</h1><article>[<p>{5}</p>]</article>""",
    "story": """[{headline}{body}] | {edge}[{headline}{some}{body}]{trail} | [{headline}{body}]{trail}
        | {edge}[{headline}{body}] | [{headline}{brief}] | {edge}[{headline}{blocks}]{links}""",
    "replied": """<section>{teasers}</section> | <section><article>{blocks}<p>{90}</p></article></section> | {teasers}
        | <div><article><p>{60}</p><p>{60}</p></article></div>""",
    "brief": "<p>{3}</p> | <p><b>{4}</b></p> | <div {plain}>{10}</div> | <p>{12}</p>",
    "headline": """<h1 {anchor}>{6}</h1> | <h1>{6}</h1> | <h1>{2}</h1> | <h2 {plain}>{6}</h2> | <h1>{6}</h1>{byline}
        | <header {plain}><h1>{6}</h1>{byline}</header> | <div class="{subject}-header"><h1>{6}</h1>{byline}</div>
        | <h1 class="{subject}-title">{6}</h1> | <h2><a>{6}</a></h2>{byline}""",
    "byline": " | <p {plain}>{4}</p> | <div {plain}>{1} <a>{2}</a> <time>{3}</time></div> | <p>{18}</p>",
    "body": """{blocks} | {blocks} | {blocks} | <p>{text}</p> | <div {inner}>{blocks}</div> | <div {inner}>{text}</div>
        | <div {inner}><div {plain}>{blocks}</div></div> | {text}<br><br>{text} | {blocks}{section}{section}
        | {section}{section} | {boxed}{boxed}{some}{boxed} | <div>{text}</div><div>{text}</div><div>{text}</div>
        | <div class="text">{blocks}</div>{some}<div class="text">{blocks}</div> | {nested}{nested}{nested}""",
    "nested": '<div><div class="text"><p>{text}</p></div></div>',
    "chapters": """<section {anchor}><h1>{6}</h1>{blocks}</section>{some}{section}{section}
        | <section><h1>{6}</h1><p>{text}</p></section>{section} | <div><h1>{6}</h1><p>{30}</p></div>{boxed}{boxed}
        | <div {plain}><h1>{6}</h1></div>{boxed}{boxed} | <h1>{6}</h1>{body}""",
    "section": """<section {anchor}>{subhead}{blocks}</section> | <section {anchor}>{subhead}<p>{30}</p></section>
        | <section {anchor}>{blocks}</section> | <section {anchor}><p>{text}</p></section>
        | <div {anchor}>{subhead}{blocks}</div>""",
    "boxed": "<div><p>{text}</p></div>",
    "subhead": "<h2 {anchor}>{3}</h2> | <h2>{3}</h2> | <h3>{3}</h3>",
    "blocks": """<p>{text}</p> | <p>{text}</p>{block} | <p>{text}</p>{blocks} | <p>{text}</p>{block}{blocks}
        | <p>{text}</p>{furniture}{blocks} | <p>{text}</p>{furniture}{some}<p>{2}</p>""",
    "cited": """<ul><li><a>{5}</a></li></ul> | <ul><li><a>{5}</a></li><li><a>{5}</a></li></ul> | <p><a>{5}</a></p>
        | <div {plain}><a>{5}</a></div>""",
    "block": """<p>{text}</p> | <p {plain}>{2}</p> | {subhead}<p>{text}</p> | <ul><li>{4}</li><li>{text}</li></ul>
        | <ol><li>{2}</li><li>{2}</li><li>{2}</li></ol> | <blockquote><p>{text}</p></blockquote> | <hr><p>{text}</p>
        | <figure {plain}><img><figcaption>{8}</figcaption></figure> | <div {plain}><p>{text}</p></div>
        | <table><tr><th>{1}</th><th>{1}</th></tr><tr><td>{2}</td><td>{1}</td></tr></table>
        | <pre><code>{4} <span class="comment">{8}</span></code></pre> | <pre><span class="comment">{12}</span></pre>
        | <dl><dt>{1}</dt><dd>{9}</dd></dl> | <ul><li>{2}</li><li>{2}</li></ul> | {cited}<p>{text}</p>""",
    "text": """{3} | {12} | {20} | {30} | {60} | {120} | {15} <a>{2}</a> {15} | {3} <a>{3}</a> {2} | <b>{20}</b>
        | <em>{2}</em> {25} <strong>{1}</strong> | {10} <span {plain}>{3}</span> {6} <a>{2}</a> | {20}<br>{4}""",
    "edge": " | | {links} | {furniture}",
    "trail": """ | {links} | {furniture} | {furniture}{trail} | {comments} | {subhead}{links}
        | <section>{teasers}</section>""",
    "after": """{furniture} | {comments} | {teasers} | <div {plain}>{teasers}</div> | {loose} | <div>{remarks}</div>
        | <div {plain}>{subhead}{signed}{signed}</div> | <section {plain}>{subhead}{signed}{signed}</section>
        | {subhead}<ul><li>{signature}<p>{25}</p></li><li>{signature}<p>{40}</p></li></ul>""",
    "signed": "<div {plain}>{signature}<p>{25}</p></div> | <div>{signature}<p>{60}</p></div>{signed}",
    "unsigned": "<p>{60}</p><p>{60}</p> | <p>{10}</p>{unsigned} | <p>{40}</p>{unsigned}",
    "signature": "<span {plain}>{1}</span> | <b>{2}</b> | <div {plain}>{2}</div> | <cite>{1}</cite> | <a>{1}</a>",
    "side": """ | | (<aside {plain}>{filling}</aside>) | (<div {sidebar}>{filling}</div>) | <div {plain}>{links}</div>
        | (<div {sidebar}><h1>{1}</h1><p>{8}</p></div>) | (<div {sidebar}>{filling}{filling}</div>)""",
    "sidebar": 'class="sidebar" | id="sidebar" | class="widget-area" | role="complementary" | class="sideBar"',
    "masthead": """<header {plain}>{site}</header> | <header>{site}{menu}</header> | <div id="header">{site}</div>
        | <div class="site-header">{site}{menu}</div> | (<div class="masthead" role="banner">{site}</div>)""",
    "site": "<h1>{2}</h1> | <h1><a>{2}</a></h1><p>{5}</p> | <a>{2}</a> | {2}",
    "menu": '(<nav {plain}>{links}</nav>) | (<nav>{links}</nav>) | (<div class="{navigation}">{links}</div>) | {links}',
    "navigation": "nav | navbar | menu | navigation | breadcrumb | breadcrumbs | pagination | toolbar | topbar | tags",
    "links": """<ul>{items}</ul> | <ul>{items}</ul> | <div {plain}><ul>{items}</ul></div> | <p><a>{1}</a> <a>{2}</a></p>
        | <div><a>{1}</a> <a>{1}</a> <a>{2}</a></div> | <div><a>{1}</a> / <a>{1}</a> / <a>{1}</a></div>
        | <p><a>{1}</a> - <a>{1}</a></p>""",
    "items": """<li><a>{1}</a></li><li><a>{1}</a></li> | <li><a>{6}</a></li><li><a>{6}</a></li>
        | <li><a>{2}</a></li>{items}""",
    "loose": """<div>{10}</div> | <div {plain}>{4}</div> | <div><div>{2}</div></div>
        | <div {plain}><p>{6}</p>{links}</div>""",
    "teasers": "<article {plain}>{teaser}</article> | <article>{teaser}</article>{teasers}",
    "teaser": """<h2><a>{5}</a></h2><p>{15}</p> | <h3><a>{5}</a></h3><p>{15}</p> | <h3>{5}</h3><p>{10} <a>{2}</a></p>
        | <p>{10}</p> | <p>{30}</p><p>{30}</p> | <h3>{4}</h3><p>{10}</p> | <h2>{4}</h2><p>{6}</p>""",
    "remarks": "<div><p>{18}</p></div><div><p>{18}</p></div> | <div><b>{1}</b><p>{25}</p></div>{remarks}",
    "comments": """(<section id="{replies}">{subhead}{remarks}</section>) | (<div class="{replies}">{remarks}</div>)
        | (<div id="{replies}"><p>{40}</p><p>{40}</p></div>) | (<section class="{replies}">{subhead}{teasers}</section>)
        | <div>({reply heading}{remarks})</div> | <div>({reply heading}<p>{40}</p><p>{40}</p>)</div>
        | <div {plain}>({reply heading}{unsigned})</div> | <section>({reply heading}{unsigned})</section>
        | ({reply heading}<p>{20}</p><p>{20}</p>) | (<ol class="comment-list"><li class="comment">{20}</li></ol>)
        | (<article class="comment"><p>{20}</p></article><div class="comment"><p>{40}</p></div>)
        | <article><p>{40}</p><p>{40}</p></article><article><p>{15}</p></article>""",
    "replies": "comments | comments | comment-list | commentList | comments-area | replies | disqus_thread | responses",
    "reply heading": "<h2>{reply caption}</h2> | <h3>{reply caption}</h3>",
    "reply caption": """Comments | 3 Comments | Leave a comment | Leave a reply | Reader comments | Kommentare
        | Commentaires | Comentarios | Related articles | Related posts""",
    "footer": """(<footer {plain}>{filling}</footer>) | (<footer>{6}</footer>) | (<div id="footer">{filling}</div>)
        | (<div class="site-footer" role="contentinfo">{filling}</div>) | (<p class="copyright">{6}</p>)""",
    "notice": """(<div class="cookie-{suffix}"><h1>{2}</h1><p>{12}</p></div>) | (<div class="consent">{filling}</div>)
        | (<div class="{kind}-notice"><h1>{2}</h1><p>{12}</p></div>)""",
    "some": " | | {furniture}",
    "furniture": """(<div class="{named}">{filling}</div>) | (<div class="{named}">{filling}</div>) | {control}
        | (<div class="{named}">{filling}</div>) | (<p class="{named}">{6}</p>) | (<div id="{kind}">{filling}</div>)
        | (<section class="{named}">{filling}</section>) | (<aside {plain}>{filling}</aside>) | (<nav>{links}</nav>)
        | (<ul class="{navigation}">{items}</ul>) | (<div id="{kind}-{suffix}">{10}</div>)""",
    "control": """(<form {plain}>{filling}<input><button>{1}</button></form>) | (<form><label>{2}</label><input></form>)
        | (<button>{2}</button>) | (<select><option>{1}</option></select>) | (<dialog>{filling}</dialog>)
        | (<div>Advertisement</div>) | (<div role="{role}">{filling}</div>) | (<form>{2}<input></form>)""",
    "role": "dialog | alertdialog | alert | navigation | complementary | search",
    "filling": """{2} | {10} | <p>{10}</p> | <p>{25}</p> | {12} <a>{2}</a> | {links} | <h3>{2}</h3>{links}
        | <h3>{2}</h3><p>{15}</p> | <p>{15}</p><button>{1}</button> | <h2>{2}</h2>{links}""",
    "named": "{kind} | {kind} | {kind}-{suffix} | {subject}-{kind} | {kind} {look}",
    "kind": """ad | ad | ads | advert | advertisement | banner | cookie | consent | modal | newsletter | notice | popup
        | promo | related | share | sharing | social | sponsored | subscribe | sidebar | widget | alert | comments""",
    "suffix": "box | bar | slot | links | wrapper | container | banner | notice | posts | {1}",
    "subject": "post | entry | article | story | page | main | content | {1}",
    "look": """row | col | container | wrapper | inner | clearfix | wide | left | right | text | block | meta | {1}
        | {1}""",
    "plain": ' | | | class="{look}" | class="{look} {look}" | id="{look}"',
    "inner": """{plain} | class="{subject}-body" | class="{subject}-content" | class="content"
        | class="{subject} {state}" """,
    "wrapper": '{plain} | {plain} | class="{subject}" | id="{subject}" | class="{subject} {state}" | class="{state}"',
    # Wrapper classes are often named after adjacent boilerplate, and anchor IDs can be named after any topic.
    "state": "{1}-{around} | {around}-{1} | {around}-{look} | {1}-{around}-{look}",
    "around": """{kind} | {kind} | {kind} | {kind} | {kind} | {navigation} | header | footer | footer
        | header | footer | sidebar | sidebar | nav | menu | comment | comments | ad | ads | share | social
        | banner""",
    "anchor": ' | | id="{1}" | id="{topic}-{1}" | id="{1}-{topic}"',
    "topic": "related | social | {kind} | {kind} | {navigation}",
}
_TEMPLATE_CHOICES = {
    name: [choice.strip() for choice in choices.split("|")]
    for name, choices in _TEMPLATES.items()
}
_SLOT = re.compile(r"\{([\w ]+)}")
_LABEL = re.compile(r"[][()]")


def starter_page(seed: int) -> tuple[str, int, int, list[tuple[int, int]]]:
    """Generate a page and return its HTML, the start and end offsets of its main content, and its boilerplate spans."""
    rng = random.Random(seed)

    def expand_slot(slot: re.Match) -> str:
        if not slot[1].isdigit():
            return _SLOT.sub(expand_slot, rng.choice(_TEMPLATE_CHOICES[slot[1]]))
        word = "".join(rng.choices("bdfgkmpqvwxz", k=5))
        n_words = round(int(slot[1]) * rng.uniform(0.51, 1.49))
        return " ".join([word] * n_words)

    labelled_html = _SLOT.sub(expand_slot, "{page}")
    offsets = {label: [] for label in "[]()"}
    for n_preceding, label in enumerate(_LABEL.finditer(labelled_html)):
        offsets[label[0]].append(label.start() - n_preceding)
    return (
        _LABEL.sub("", labelled_html),
        *(offsets["["] + offsets["]"] or (0, 0)),
        list(zip(offsets["("], offsets[")"])),
    )


def generate_starter_pages(spark: SparkSession, n_pages: int = 3000) -> DataFrame:
    """Generate ``n_pages`` synthetic pages, labelled in the format that ``ContentModel.fit`` expects."""

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield list(map(list, zip(*map(starter_page, batch["id"].to_pylist()))))

    label_schema = "content_start int, content_end int, furniture array<struct<start: int, end: int>>"
    return map_arrow_batches(
        spark.range(n_pages), generate_batches, f"html string, {label_schema}"
    )
