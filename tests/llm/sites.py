"""Synthetic site templates, held out from model training, and the expected main content of each page."""

import random
from collections import Counter

from tests.llm.corpus import prose

# {title} and {a} to {d} are the main content blocks, in that order. Everything else is boilerplate.
TEMPLATES = {
    "blog": """<body class="home single"><div id="page" class="hfeed site"><header id="masthead"><hgroup>
        <h1 class="site-title"><a href=/>{word}</a></h1><h2>{line}</h2></hgroup><nav>{menu}</nav></header>
        <div id="primary"><div id="content"><div class="hentry type-post tag-social"><h2 class="posttitle">{title}</h2>
        <div class="entry"><p>{a}</p><p>{b}</p><p>{c}</p><p>{d}</p><div class="sharedaddy sd-sharing">{menu}</div></div>
        </div><div id="respond"><h3>Leave a Reply</h3><form><p>{line}</p></form></div></div></div>
        <div id="secondary"><div class="widget"><h3>{word}</h3>{menu}</div></div>
        <div id="colophon">{line}</div></div>""",
    "newspaper": """<div class="gdpr"><p>{remark}</p><button>OK</button></div><div class="l-top">{menu}</div>
        <div class="l-grid"><div class="l-8"><div class="c-head"><h1 class="c-head__title">{title}</h1></div>
        <div class="c-copy"><p>{a}</p><div class="c-ad c-ad--mpu">{line}</div><p>{b}</p><h2>{c}</h2><p>{d}</p>
        </div></div>
        <div class="l-4"><h2>{word}</h2>{teasers}</div></div><div class="l-bottom">{menu}<small>{line}</small></div>""",
    "manual": """<div class="wy-grid-for-nav"><nav class="wy-nav-side">{menu}{menu}</nav>
        <section class="wy-nav-content-wrap"><div class="wy-nav-content"><ul class="wy-breadcrumbs"><li>
        <a>{word}</a></ul>
        <div role="main" class="document"><div class="section" id="intro"><h1>{title}</h1><p>{a}</p>
        <div class="highlight"><pre>{b}</pre></div><div class="section" id="sharing-data"><h2>{c}</h2><p>{d}</p></div>
        </div></div><footer><a>{word}</a><p>{line}</p></footer></div></section></div>""",
    "tables": """<center><table width=760><tr><td colspan=3><img src=logo.gif> <font size=1>{line}</font></td></tr>
        <tr><td valign=top><a>{word}</a><br><a>{word}</a><br><a>{word}</a></td><td><h2>{title}</h2>
        <font face=arial>{a}<br><br>{b}<br><br><b>{c}</b><br>{d}</font></td><td>{line}</td></tr>
        <tr><td colspan=3><a>{word}</a> | <a>{word}</a></td></tr></table></center>""",
    "utility classes": """<div id="root"><div class="flex h-16">{menu}</div><div class="mx-auto max-w-2xl">
        <h1 class="text-3xl">{title}</h1><div class="css-1x9k"><p class="mt-4">{a}</p></div><div class="css-1x9k">
        <p class="mt-4">{b}</p></div><div class="css-1x9k"><h3>{c}</h3></div><div class="css-1x9k">
        <p class="mt-4">{d}</p>
        </div></div><div class="grid gap-4">{teasers}</div><div class="bg-black"><span>{line}</span></div></div>""",
    "magazine": """<a class="skip" href="#m">{word}</a><header>{menu}</header><main id="m"><article><header>
        <h1>{title}</h1>
        <p class="standfirst">{a}</p></header><aside><h4>{word}</h4>{menu}</aside><div itemprop="articleBody"><p>{b}</p>
        <figure><img><figcaption>{c}</figcaption></figure><div class="newsletter-signup"><p>{line}</p></div><p>{d}</p>
        </div><footer>{line}</footer></article><section class="user-comments"><div><p>{remark}</p></div>
        <div><p>{remark}</p></div><div><p>{remark}</p></div></section></main><footer>{menu}</footer>""",
    "wiki": """<div id="mw-head">{menu}</div><div id="content" class="mw-body"><h1 id="firstHeading">{title}</h1>
        <div id="bodyContent"><div class="mw-parser-output"><p>{a}</p><div id="toc" role="navigation">{menu}</div>
        <p>{b}</p><h2><span class="mw-headline">{c}</span></h2><ul><li>{d}</li></ul></div>
        <div id="catlinks">{menu}</div>
        </div></div><div id="mw-panel"><h3>{word}</h3>{menu}</div><div id="footer"><ul><li>{remark}</li></ul></div>""",
    "shop": """<div class="strip">{line}</div><div class="hd">{menu}</div><div class="bd"><div class="rail">{menu}{menu}
        </div><div class="pane"><h1>{title}</h1><p>{a}</p><p>{b}</p><ul><li>{c}</li></ul><p>{d}</p></div>
        <div class="rail">{teasers}</div></div><div class="ft"><p>{remark}</p></div>""",
    # In the next two templates, one content block looks like boilerplate and can only be identified by its position.
    "press office": """<div class="bar">{menu}</div><div class="release"><h1>{title}</h1><p>{a}</p><p>{b}</p>
        <ul><li><a href=report.pdf>{c}</a></li></ul><p>{d}</p></div><div class="base">{menu}</div>""",
    "letter": """<header>{menu}</header><main><h1>{title}</h1><p>{a}</p><p>{b}</p>
        <div class="centred"><a href=#>{c}</a></div><p>{d}</p></main><footer>{line}</footer>""",
}


def generate_page(template: str, seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    word_count_ranges = {
        "title": (3, 10),
        "a": (10, 60),
        "b": (10, 120),
        "c": (2, 8),
        "d": (5, 60),
    }
    content = {
        name: prose(rng, rng.randint(*bounds))
        for name, bounds in word_count_ranges.items()
    }
    menu_items = "".join(
        f"<li><a href=#>{prose(rng, rng.randint(1, 3))}</a></li>"
        for _ in range(rng.randint(3, 12))
    )
    teasers = "".join(
        f"<div><a href=#><h3>{prose(rng, 6)}</h3></a><p>{prose(rng, 14)}</p></div>"
        for _ in range(3)
    )
    boilerplate = {
        "word": prose(rng, 1),
        "line": prose(rng, rng.randint(4, 14)),
        "remark": prose(rng, rng.randint(15, 50)),
    }
    return template.format(
        **content, **boilerplate, menu=f"<ul>{menu_items}</ul>", teasers=teasers
    ), "\n".join(content.values())


def compute_precision_recall(actual, expected) -> tuple[float, float]:
    """Return word-level precision and recall, micro-averaged over all pages."""
    word_counts = [
        [Counter(text.split()) for text in texts] for texts in (actual, expected)
    ]
    true_positives = sum((a & b).total() for a, b in zip(*word_counts, strict=True))
    return tuple(
        true_positives / sum(counter.total() for counter in counters)
        for counters in word_counts
    )
