"""Test URL rules against hand-written cases and model accuracy on held-out data. All URLs are synthetic."""

import random

import pytest

from hashmark.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlModel, filter_urls
from hashmark.workspace import create_small_df

RULES = [
    UrlRule(ALLOW, "test", "/"),
    UrlRule(BLOCK, "shop.test", "/en/"),
    UrlRule(ALLOW, "www.shop.test", "/en/"),
    UrlRule(ALLOW, "tie.invalid", "/"),
    UrlRule(BLOCK, "tie.invalid", "/"),
]
RULE_SCHEMA = "verdict string, host string, path string"
BLOCK_ALL_MODEL = UrlModel([9.0, 0.0])


def create_pages_df(spark, rows):
    return create_small_df(spark, rows, "page_id bigint, url string").selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in ("host", "path", "rule", "features", "key")),
    )


def create_labelled_urls_df(spark, rows):
    return create_small_df(spark, rows, "url string, blocked boolean")


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    cases = {
        "http://A.Shop.TEST/en/X?q=/de/#f": (
            "a.shop.test",
            "/en/X",
            "shop.test/en/",
            BLOCK,
        ),
        "https://www.shop.test/en/": (
            "www.shop.test",
            "/en/",
            "www.shop.test/en/",
            ALLOW,
        ),
        "https://myshop.test/en/1": ("myshop.test", "/en/1", "test/", ALLOW),
        "https://shop.test/EN/": ("shop.test", "/EN/", "test/", ALLOW),
        "https://shop.test?to=http://x.test/": ("shop.test", "", None, BLOCK),
        "x://É.test:80/a\nb://c": ("É.test:80", "/a\nb://c", None, BLOCK),
        "://tie.invalid/": ("tie.invalid", "/", "tie.invalid/", BLOCK),
        "http://test/" + "🏈" * 100_000: ("test", "/" + "🏈" * 100_000, "test/", ALLOW),
        **dict.fromkeys([None, "", "shop.test/en/"], ("", "", None, BLOCK)),
    }
    rows = [*enumerate(cases), (None, None), (0, ""), (0, "")]
    results = filter_urls(
        create_pages_df(spark, rows), BLOCK_ALL_MODEL, RULES
    ).collect()
    assert [row[:5] for row in results] == [
        (page_id, *cases[url]) for page_id, url in rows
    ]


def test_rule_table_too_large_to_broadcast_is_joined_by_domain(never_broadcasting):
    blocklist_df = never_broadcasting.range(0, 50_000, 2).selectExpr(
        f"'{BLOCK}' AS verdict",
        "concat('site', id, '.test') AS host",
        "string(NULL) AS path",
    )
    extra_rules = [
        (ALLOW, "test", "/"),
        (ALLOW, "site0.test", "/3"),
        (BLOCK, None, "/"),
    ]
    rules_df = blocklist_df.union(
        create_small_df(never_broadcasting, extra_rules, RULE_SCHEMA)
    )
    sites = {n: n % 3 and n for n in range(1500)}
    urls = [(n, f"http://www.site{site}.test/{n}") for n, site in sites.items()]

    def get_expected_row(page_id, site):
        if site == 0 and str(page_id).startswith("3"):
            return page_id, "site0.test/3", ALLOW
        return (
            (page_id, "test/", ALLOW)
            if site % 2
            else (page_id, f"site{site}.test", BLOCK)
        )

    results_df = filter_urls(
        create_pages_df(never_broadcasting, urls), BLOCK_ALL_MODEL, rules_df
    )
    actual = sorted(results_df.select("page_id", "rule", "verdict").collect())
    assert actual == [
        get_expected_row(page_id, site) for page_id, site in sites.items()
    ]


def test_model_classifies_held_out_urls_by_host_and_path(spark):
    rng = random.Random(0)

    def make_example(index):
        name, page = ("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(2))
        host = "casino" if index % 8 == 0 else "garden"
        path = "cheap-pills" if index % 8 == 1 else "news"
        return f"https://{name}-{host}.invalid/{path}/{page}", index % 8 < 2

    training = [make_example(n) for n in range(200)]
    holdout = [make_example(n) for n in range(80)]
    model = UrlModel.fit(
        create_labelled_urls_df(spark, [*training, (None, False), ("http://x/", None)])
    )
    results = filter_urls(
        create_pages_df(spark, list(enumerate(url for url, _ in holdout))), model
    ).collect()
    assert [row.verdict == BLOCK for row in results] == [
        blocked for _, blocked in holdout
    ]


def test_handles_empty_inputs_and_rejects_invalid_verdict(spark):
    model = UrlModel.fit(create_labelled_urls_df(spark, []))
    assert filter_urls(create_pages_df(spark, [(1, "http://a/")]), model).first()[
        4:
    ] == (ALLOW, 0.5)
    assert filter_urls(create_pages_df(spark, []), model, RULES).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        filter_urls(create_pages_df(spark, []), model, [UrlRule("maybe", "test", "/")])
