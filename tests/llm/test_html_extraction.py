"""Test main content extraction on synthetic HTML pages."""

import math
import random

import pytest

from depotflow.llm.html_extraction import (
    ContentModel,
    ContentExtractor,
    max_sum_subarray,
    label_pages_from_markup,
)
from depotflow.llm.page_features import Page
from tests.frames import create_dataframe, collect_records, collect_sorted_rows
from tests.llm.corpus import prose
from tests.llm.sites import TEMPLATES, generate_page, compute_precision_recall

PAGES_SCHEMA = "page_id bigint, html string"
MENU_HTML = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in "home news sport weather".split()
)

EXTRACTION_CASES = {
    None: "",
    "": "",
    "just text, 1 < 2": "just text, 1 < 2",
    f"<nav><ul>{MENU_HTML}</ul></nav><footer>All rights reserved</footer>": "",
    """<title>T</title><script>a="</p><p>x"</script><header><h1>Site</h1></header><div class="cookie-bar">We use cookies
    </div><main><article><header><h1>Fish &amp; chips</h1></header><p>One\n  two&nbsp;&#51;<b>x</b>y<br>four
    <p class=ad>Buy now<p title="a>b">Five<!-- no --><aside><ul><li><a>More</a></ul></aside><form>Name <input></form>
    <p><b>Six.<section id="comments"><article><p>First post and many more words</article></section></article>
    <div>Unmarked words after the story, of which there are quite a few</div></main><FOOTER>Legal</FOOTER>""": (
        "Fish & chips\nOne two 3xy\nfour\nFive\nSix."
    ),
    f"""<body class="sidebar"><div><div><ul>{MENU_HTML}</ul></div></div><div class="has-sidebar"><h2>A story</h2>
    <p>It has a <a href=x>link</a> in its first paragraph.<p>And it has a second one.</div>
    <div><div>Tiny</div></div>""": (
        "A story\nIt has a link in its first paragraph.\nAnd it has a second one."
    ),
    "<h1>Site</h1><article><p>A short story.</article><div>A remark that is longer than that</div>": "A short story.",
    "<article></b></div><p>Cut off here <a href='": "Cut off here",
    "<form><div><h1>word</h1>" * 20_000 + "<main>story": "story",
    "<article>" + "<p><b>word " * 20_000: "\n".join(["word"] * 20_000),
}

STORY_SENTENCE = (
    "The ferry left the pier an hour late, and nobody on board seemed to mind."
)
STORY = f"<h1>Late</h1><p>{STORY_SENTENCE}</p>"
REMARK = "<p>I was there and I did mind.</p>"

# Layouts with misleading or minimal semantic markup. All have the same main content.
LAYOUTS = {
    "a form around the page": f"<form><nav>{MENU_HTML}</nav><div>{STORY}</div><footer>Legal</footer></form>",
    "a wrapper named after its sidebar": f'<div class="sidebar-left"><div class="sidebar">{REMARK}</div>{STORY}</div>',
    "an article named after its state": f'<article class="comments-open">{STORY}<div id="comments">{REMARK * 9}',
    "comments as articles": f"<article>{STORY}</article><article>{REMARK * 9}</article><article>{REMARK}</article>",
    "comments as nested articles": f"<article>{STORY}<section><article>{REMARK * 9}</article></section></article>",
    "only a teaser as article": f"<div>{STORY}</div><div><article>{REMARK}</article></div>",
    "comments known by their heading": f"<main>{STORY}<div><h2>12 Comments</h2>{REMARK * 12}</div></main>",
    "names in camel case": f'<main><p class="cookieBar">Accept</p>{STORY}<div id="commentList">{REMARK}</div></main>',
    "one word in camel case": f'<main>{STORY}<div class="sideBar">{REMARK}</div></main>',
    "a story in several boxes": f'<div class="post"><div class="post-header"><h1>Late</h1></div><div>{STORY_SENTENCE}</div>',
    "an anchor that sounds like furniture": f'<article><h1 id="late-notice">Late</h1><p>{STORY_SENTENCE}</article>',
    "highlighted code": f'<article><h1>Late</h1><pre><span class="comment">{STORY_SENTENCE}</span></pre></article>',
    **{
        f"a wrapper called {class_name}": f'<div class="{class_name}"><nav>{MENU_HTML}</nav><article>{STORY}</article></div>'
        for class_name in ("page header-fixed", "sticky-footer-wrapper", "ad-free")
    },
    "a headline before the article": f"<nav>{MENU_HTML}</nav><main><h1>Late</h1><article><p>{STORY_SENTENCE}</p></article></main>",
    "signed remarks under any heading": f"<div>{STORY}</div><div><h3>Voices</h3>"
    + f"<div><b>Al</b>{REMARK}</div>" * 6,
    "an article that is open to comment": f'<article class="post comment-open">{STORY}</article>',
    "a lesser headline and a teaser": f"<div><h2>Late</h2><p>{STORY_SENTENCE}</p></div><article>{REMARK}</article>",
    **{
        f"bare links {position} the story in {tag}": f"<{tag}>{layout}</{tag}>"
        for tag in ("main", "article")
        for position, layout in {
            "before": f"<ul>{MENU_HTML}</ul>{STORY}",
            "after": f"{STORY}<ul>{MENU_HTML}</ul>",
        }.items()
    },
}

# Layouts whose main content has three paragraphs.
LONGER_LAYOUTS = {
    "sibling sections": f"<nav>{MENU_HTML}</nav><section>{STORY}</section>"
    + f"<section><p>{STORY_SENTENCE}</p></section>" * 2,
    "sections under a headline": "<div><h1>Late</h1>"
    + f"<section><p>{STORY_SENTENCE}</p></section>" * 3,
    "a box for each paragraph": f"<ul>{MENU_HTML}</ul><div><h1>Late</h1>"
    + f"<div><p>{STORY_SENTENCE}</p></div>" * 3,
    "boxes as paragraphs": "<div><h1>Late</h1>"
    + f"<div>{STORY_SENTENCE}</div>" * 3
    + "</div><footer>Legal</footer>",
    "a headline in the first box": f"<div><div>{STORY}</div>"
    + f"<div><p>{STORY_SENTENCE}</p></div>" * 2,
    "topics that sound like furniture": f'<article>{STORY}<section id="related-work"><p>{STORY_SENTENCE}</section>'
    f'<section id="social-impact"><p>{STORY_SENTENCE}</section></article>',
    "a long box of links in the middle": f"<div>{STORY}<aside><ul>{MENU_HTML * 10}</ul></aside><p>{STORY_SENTENCE}<p>{STORY_SENTENCE}</div>",
}


@pytest.fixture(scope="module")
def starter_model(spark):
    """Return the model fitted when the corpus has no labelled pages."""
    return ContentModel.fit(
        label_pages_from_markup(create_dataframe(spark, PAGES_SCHEMA, []))
    )


def test_max_sum_subarray_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(12))]
        max_sum = max(
            sum(scores[start:end]) for start in range(13) for end in range(13)
        )
        assert sum(scores[max_sum_subarray(scores)]) == max_sum
    assert max_sum_subarray([2, -3, 2]) == slice(0, 1)


def test_extracts_expected_text_with_starter_and_fitted_models(spark, starter_model):
    pages_df = create_dataframe(spark, PAGES_SCHEMA, list(enumerate(EXTRACTION_CASES)))
    for model in (starter_model, ContentModel.fit(label_pages_from_markup(pages_df))):
        assert collect_sorted_rows(model.extract(pages_df), "page_id", "text") == list(
            enumerate(EXTRACTION_CASES.values())
        )


def test_extracts_only_main_content_from_misleading_layouts(spark, starter_model):
    pages_df = create_dataframe(
        spark, "layout string, html string", list((LAYOUTS | LONGER_LAYOUTS).items())
    )
    expected = dict.fromkeys(LAYOUTS, f"Late\n{STORY_SENTENCE}") | dict.fromkeys(
        LONGER_LAYOUTS, "Late" + f"\n{STORY_SENTENCE}" * 3
    )
    for model in (starter_model, ContentModel.fit(label_pages_from_markup(pages_df))):
        assert dict(collect_sorted_rows(model.extract(pages_df))) == expected


def test_excludes_boilerplate_that_contains_a_headline(spark, starter_model):
    notice_html = f'<div class="cookie-notice"><h1>Your privacy</h1>{REMARK}</div>'
    sidebar_html = (
        f'<div class="sidebar"><h1>About</h1>{REMARK}</div><div>{STORY}</div>'
    )
    result_df = starter_model.extract(
        create_dataframe(spark, PAGES_SCHEMA, [(1, notice_html), (2, sidebar_html)])
    )
    assert collect_sorted_rows(result_df) == [(1, ""), (2, f"Late\n{STORY_SENTENCE}")]


def test_model_generalizes_to_layouts_without_semantic_markup(spark, starter_model):
    rng = random.Random(3)
    pages = []
    expected_texts = []
    layouts = [
        "<nav>{menu}</nav><div>{notice}</div><article>{headline}{body}</article><div>{remarks}</div>",
        "<div><ul>{menu}</ul></div><div>{notice}</div><div>{headline}<div>{body}</div></div><div>{remarks}</div>",
        "<table><tr><td>{menu}</td><td>{headline}{body}</td><td><div>{notice}</div>{remarks}</td></tr></table>",
    ]
    for layout in layouts * 20:
        headline, *blocks = article = [
            prose(rng, num_words) for num_words in (6, 80, 3, 50, 1)
        ]
        parts = {
            "menu": MENU_HTML,
            "notice": prose(rng, 12),
            "headline": f"<h1>{headline}</h1>",
        }
        parts["remarks"] = "".join(
            f"<div><p>{prose(rng, 20)}</p></div>" for _ in range(3)
        )
        pages.append(
            layout.format(body="".join(f"<p>{block}</p>" for block in blocks), **parts)
        )
        expected_texts.append("\n".join(article))
    pages = create_dataframe(spark, PAGES_SCHEMA, list(enumerate(pages)))
    for model in (starter_model, ContentModel.fit(label_pages_from_markup(pages))):
        assert collect_sorted_rows(model.extract(pages), "page_id", "text") == list(
            enumerate(expected_texts)
        )


def test_learns_boilerplate_tags_from_labels(spark):
    rng, rows, expected = random.Random(2), [], []
    for page_id in range(60):
        boilerplate, article = "".join(
            f"<tr><td>{prose(rng, 3)}</td></tr>" for _ in range(4)
        ), [prose(rng, 30), prose(rng, 2)]
        content = "".join(f"<div>{block}</div>" for block in article)
        rows.append(
            (
                page_id,
                boilerplate + content + boilerplate,
                len(boilerplate),
                len(boilerplate + content),
            )
        )
        expected.append((page_id, "\n".join(article)))
    pages_df = create_dataframe(
        spark, f"{PAGES_SCHEMA}, content_start int, content_end int", rows
    )
    model = ContentModel.fit(pages_df.filter("page_id < 40"), starters=0)
    holdout_df = pages_df.filter("page_id >= 40")
    assert (
        collect_sorted_rows(model.extract(holdout_df), "page_id", "text")
        == expected[40:]
    )
    assert (
        collect_sorted_rows(ContentModel().extract(holdout_df), "page_id", "text")
        != expected[40:]
    )


def test_scores_are_positive_for_words_and_negative_for_tags(starter_model):
    for template in TEMPLATES.values():
        page = Page(generate_page(template, 1)[0])
        extractor = ContentExtractor(starter_model)
        for node_id, score in zip(
            page.tokens, extractor.scores(page, extractor.furniture(page)), strict=True
        ):
            assert (
                score < 0
                if page.nodes[node_id].name
                else (score > 0) == (page.words[node_id] > 0)
            )


def test_training_and_subarray_scan_each_reduce_error_on_held_out_templates(
    starter_model,
):
    pages, expected_texts = zip(
        *(
            generate_page(template, seed)
            for template in TEMPLATES.values()
            for seed in range(25)
        )
    )
    extractor = ContentExtractor(starter_model)

    def extract_without_scan(html):
        page = Page(html)
        token_scores = zip(
            page.tokens, extractor.scores(page, extractor.furniture(page))
        )
        selected_ids = [
            node_id
            for node_id, score in token_scores
            if page.nodes[node_id].name
            or score >= page.words[node_id] * math.log(2) / 2
        ]
        return extractor.text_of(page, selected_ids, extractor.furniture(page))

    def compute_error(extract_fn):
        extracted_texts = list(map(extract_fn, pages))
        return 2 - sum(compute_precision_recall(extracted_texts, expected_texts))

    trained_error, untrained_error, no_scan_error = map(
        compute_error,
        [
            extractor.main_text,
            ContentExtractor(ContentModel()).main_text,
            extract_without_scan,
        ],
    )
    assert (
        trained_error < 0.01
        and untrained_error > 10 * trained_error
        and no_scan_error > trained_error
    )


def test_model_fitted_on_labelled_sample_generalizes_to_unlabelled_pages_of_same_site(
    spark,
):
    rng, rows, expected = random.Random(4), [], []
    for page_id in range(320):
        tag = "article" if page_id < 300 else "div"
        article = (prose(rng, 5), prose(rng, 40))
        boilerplate = (
            f'<div class="kasten"><h1>{prose(rng, 5)}</h1><p>{prose(rng, 60)}</p></div>'
        )
        rows.append(
            (
                page_id,
                f"{boilerplate}<{tag}><h1>{article[0]}</h1><p>{article[1]}</p></{tag}>",
            )
        )
        expected.append((page_id, "\n".join(article)))
    pages_df = create_dataframe(spark, PAGES_SCHEMA, rows)
    model = ContentModel.fit(label_pages_from_markup(pages_df), 100, starters=0)
    unlabelled_df = pages_df.filter("page_id >= 300")
    assert (
        collect_sorted_rows(model.extract(unlabelled_df))
        == expected[300:]
        != collect_sorted_rows(ContentModel().extract(unlabelled_df))
    )


def test_preserves_extra_columns_and_duplicate_rows_and_handles_empty_input(spark):
    pages_df = create_dataframe(
        spark, PAGES_SCHEMA, [(None, "<p>Hi"), (None, "<p>Hi")]
    ).selectExpr("*", "'old' AS text", "'mine' AS row")
    assert (
        collect_records(ContentModel().extract(pages_df))
        == [{"page_id": None, "row": "mine", "text": "Hi"}] * 2
    )
    empty_df = create_dataframe(spark, PAGES_SCHEMA, [])
    assert (
        ContentModel.fit(label_pages_from_markup(empty_df)).extract(empty_df).count()
        == 0
    )
