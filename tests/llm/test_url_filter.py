"""Tests for URL filtering, checked against brute-force rule matching. All hosts and rule lists are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from depotflow.llm.url_filter import UrlFilter, canonical_parts, parse_rules
from tests.frames import create_dataframe, collect_records, collect_sorted_rows
from tests.llm.corpus import sort_rows
from tests.shuffles import shuffled_rows, shuffles_of_writes

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "a.b/x",
        "://",
        "x:///a",
        "h://a?b.a/x",
        "h://a#/x",
        "h://b.a/x?u=h://a/",
        "?h://A.B/X",
        "h://É.a/é",
    ),
    *(
        "h://a.",
        "h://.a/",
        "h://b..a//",
        "h://a:80/x",
        "h://u@a/x",
        "h://a\n/x\ny",
        "h://a/\U0001f68c/x",
    ),
    "h://" + "b." * 50_000 + "a" + "/x" * 50_000,
]


def brute_force_url_verdict(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            verdict,
            host_suffix + path_prefix,
        )
        for host_suffix, path_prefix, verdict in rules
        if (not host_suffix or f".{host}".endswith(f".{host_suffix}"))
        and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def compile_url_filter(spark, *lines):
    return UrlFilter.compile(
        parse_rules(
            create_dataframe(spark, "value string", [(line,) for line in lines])
        )
    )


@pytest.mark.parametrize(
    "options", [{}, {"prefix_bits": 2}, {"prefix_bits": 5, "max_broadcast": 0}], ids=str
)
def test_verdicts_match_brute_force_despite_hash_prefix_collisions(spark, options):
    rng = random.Random(1)

    def generate_host_and_path(max_parts):
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_parts)))
        return host, "".join(
            rng.choices(
                ["/x", "/", "/xy", "/X", "/\U0001f68c"], k=rng.randrange(max_parts)
            )
        )

    rules = [
        (*generate_host_and_path(4), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    rows = [
        *enumerate(
            EDGE_CASE_URLS
            + [
                "https://{}{}?q=/x".format(*generate_host_and_path(6))
                for _ in range(600)
            ]
        )
    ]
    rows += [(None, "h://a/x"), (None, "h://a/x"), rows[-1]]
    verdicts_df = UrlFilter.compile(
        create_dataframe(spark, RULES, rules), **options
    ).judge(create_dataframe(spark, PAGES, rows))
    expected = sort_rows(
        (page_id, url, *brute_force_url_verdict(url, rules)) for page_id, url in rows
    )
    assert (
        collect_sorted_rows(verdicts_df) == expected
        and len({row[4] for row in expected}) > 30
    )


def test_parses_rule_lists_and_resolves_conflicts(spark):
    lines = [
        "# a comment",
        "",
        None,
        "Ads.Test  # a domain",
        "allow a.test/docs",
        "block a.test/docs",
        "allow b.test/",
    ]
    url_filter = compile_url_filter(spark, *lines, "block test/ab", "block /secret/")
    urls = [
        "h://x.ads.test",
        "h://roads.test",
        "h://a.test/docs2",
        "h://b.test/ab",
        "h://other/secret/1",
    ]
    assert collect_sorted_rows(
        url_filter.judge(create_dataframe(spark, PAGES, enumerate(urls))),
        "page_id",
        "rule",
        "verdict",
    ) == [
        (0, "ads.test", "block"),
        (1, None, "allow"),
        (2, "a.test/docs", "block"),
        (3, "b.test/", "allow"),
        (4, "/secret/", "block"),
    ]


def test_handles_null_rule_fields_and_rejects_unknown_verdict(spark):
    rules_df = create_dataframe(
        spark, RULES, [(None, "/", "block"), ("a", "/x", None), ("a", None, "block")]
    )
    pages_df = create_dataframe(spark, PAGES, [(1, "h://a/x"), (2, "h://b/")])
    verdicts_df = UrlFilter.compile(rules_df.withColumn("digest", F.lit("mine"))).judge(
        pages_df
    )
    assert collect_sorted_rows(verdicts_df, "page_id", "rule") == [(1, "a"), (2, None)]
    with pytest.raises(ValueError, match="verdict"):
        compile_url_filter(spark, "deny a/")


def test_canonicalization_prevents_rule_bypass(spark):
    expected_parts = {
        "http://user@Bad..Test.:8080": ("bad.test", "/"),
        "http://%42ad.test/a/./b/../%63+d//e?x": ("bad.test", "/a/c+d/e"),
        "http://bad.test/../../a/b/..": ("bad.test", "/a/"),
        "http://bad.test@good.test/100%": ("good.test", "/100%"),
    }
    pages_df = create_dataframe(spark, PAGES, enumerate(expected_parts))
    assert {
        url: tuple(parts)
        for url, *parts in collect_sorted_rows(
            pages_df.select("url", *canonical_parts(F.col("url")))
        )
    } == expected_parts
    url_filter = compile_url_filter(spark, "bad.test/")
    assert collect_sorted_rows(url_filter.keep_allowed(pages_df), "page_id") == [
        (0,),
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(
        url_filter.keep_allowed(pages_df, canonical=True), "page_id"
    ) == [(3,)]


def test_preserves_extra_columns_and_handles_empty_inputs(spark):
    pages_df = create_dataframe(spark, PAGES, [(1, "h://a/"), (2, "h://b/")])
    extra_columns = dict.fromkeys(
        ["row", "task", "salt", "prefix", "host_stem", "a.b", "host", "verdict"], "mine"
    )
    pages_df = pages_df.withColumns({name: F.lit("mine") for name in extra_columns})
    url_filter = compile_url_filter(spark, "allow a/")
    assert collect_records(url_filter.keep_allowed(pages_df, default="block")) == [
        {"page_id": 1, "url": "h://a/", **extra_columns}
    ]
    output_columns = {"host": "b", "path": "/", "rule": None, "verdict": "block"}
    (record,) = collect_records(
        url_filter.judge(pages_df, "block").filter("page_id = 2")
    )
    assert record == {"page_id": 2, "url": "h://b/"} | extra_columns | output_columns
    assert url_filter.judge(pages_df.limit(0)).count() == 0
    assert (
        collect_sorted_rows(
            compile_url_filter(spark).judge(pages_df), "rule", "verdict"
        )
        == [(None, "allow")] * 2
    )


def test_pages_of_skewed_host_are_not_shuffled(spark):
    pages_df = spark.range(30_000).selectExpr(
        "concat('h://', IF(id % 3 = 0, 'hot', string(id)), '.test/en/', id) AS url"
    )
    url_filter = compile_url_filter(spark, "hot.test/en/")
    with shuffles_of_writes() as shuffle_row_counts:
        verdicts_df = url_filter.judge(pages_df)
    assert (
        sum(shuffle_row_counts) + shuffled_rows(verdicts_df) < 20
        and verdicts_df.filter("verdict = 'block'").count() == 10_000
    )
