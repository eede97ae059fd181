"""Tests for URL rule matching and verdict propagation through redirects and canonical links. All sites are made up."""

import random
from pathlib import Path
from urllib.parse import urljoin

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.samples import assert_clashing_columns_preserved, with_clashing_columns
from tests.support import to_sorted_tuples
from ticketrail.llm.jobs import judged_pages
from ticketrail.llm.support import urls
from ticketrail.llm.url_filter import (
    ALLOW,
    BLOCK,
    extract_url_aliases,
    apply_url_rules,
    build_rule_table,
)

RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def run_url_filter(
    spark: SparkSession,
    page_urls: list[str | None],
    links: list[tuple] = (),
    rules: dict = RULES,
) -> DataFrame:
    pages_df = spark.createDataFrame(
        list(enumerate(page_urls)), "page_id long, url string"
    )
    aliases_df = spark.createDataFrame(list(links), "source string, target string")
    return apply_url_rules(
        with_clashing_columns(pages_df), build_rule_table(spark, rules), aliases_df
    )


def test_applies_longest_matching_rule_for_host_or_parent_domain(
    spark: SparkSession,
) -> None:
    cases = [
        (
            "https://Shop.EXAMPLE.net/en/a?b#c",
            "shop.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        *[("https://example.net/EN/", "example.net", "/EN/", "net/", BLOCK)] * 2,
        ("https://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        ("https://example.net?/en/", "example.net", "", None, ALLOW),
        ("https://internet/", "internet", "/", None, ALLOW),
        ("x://É.org/fr/a://b.net/\n", "É.org", "/fr/a://b.net/\n", "org/fr/", ALLOW),
        (
            "https://" + "a." * 30_000 + "net/",
            "a." * 30_000 + "net",
            "/",
            "net/",
            BLOCK,
        ),
        ("example.net/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    result_df = run_url_filter(spark, [case[0] for case in cases])
    assert [
        row[1:]
        for row in to_sorted_tuples(
            result_df, "page_id", "url", "host", "path", "rule", "verdict"
        )
    ] == cases
    assert_clashing_columns_preserved(result_df)


def test_block_propagates_to_all_aliases_unless_one_is_explicitly_allowed(
    spark: SparkSession,
) -> None:
    redirect_chain = [f"https://short.example/{hop}" for hop in range(6)]
    links = [
        *zip(redirect_chain, [*redirect_chain[1:], "https://spam.net/"]),
        (redirect_chain[3], redirect_chain[0]),
        ("https://bad.net/x", "HTTPS://Mirror.example/x#part"),
        ("https://old.net/a", "https://wiki.example/a"),
        ("https://wiki.example/a", "https://wiki.org/fr/a"),
        ("https://plain.example/1", "https://plain.example/2"),
        (None, "https://spam.net/"),
        ("no scheme", "https://spam.net/"),
    ]
    cases = [
        (redirect_chain[0], BLOCK, "net/"),
        ("https://mirror.example/x", BLOCK, "net/"),
        ("https://mirror.example/x?other", ALLOW, None),
        ("https://wiki.example/a", ALLOW, "org/fr/"),
        ("https://old.net/a", BLOCK, None),
        ("https://wiki.org/fr/a", ALLOW, None),
        ("https://plain.example/1", ALLOW, None),
        ("no scheme", ALLOW, None),
        (None, ALLOW, None),
    ]
    result_df = run_url_filter(spark, [case[0] for case in cases], links)
    assert [
        row[1:]
        for row in to_sorted_tuples(
            result_df, "page_id", "url", "verdict", "alias_rule"
        )
    ] == cases


def test_allow_wins_ties_and_incomplete_rules_are_ignored(spark: SparkSession) -> None:
    rule_rows = [("a.com", "/", BLOCK), ("a.com", "/", ALLOW), ("b.com", None, BLOCK)]
    rule_rows += [("com", "/", None), (None, "/", BLOCK)]
    rules_df = spark.createDataFrame(
        rule_rows, "host string, path string, action string"
    )
    pages_df = spark.createDataFrame(
        [(f"http://{name}.com/",) for name in "abc"], "url string"
    )
    result_df = apply_url_rules(
        pages_df, rules_df, spark.createDataFrame([], "source string, target string")
    )
    assert [
        verdict for _, verdict in to_sorted_tuples(result_df, "url", "verdict")
    ] == [ALLOW, BLOCK, ALLOW]


def test_extracts_canonical_links_and_meta_refreshes_outside_comments_and_scripts(
    spark: SparkSession,
) -> None:
    html_samples = [
        '<link rel="stylesheet" href="/a.css"><LINK href=\'../b?x=1&amp;y=2\'\n rel="canonical"/>',
        '<meta content="0; URL=\'//other.example/\'" http-equiv="Refresh">'
        + "<p>text" * 100_000,
        '<!-- <link rel=canonical href=/no> --><script>"<link rel=canonical href=/no>"</script><meta name=a>',
        "",
        None,
    ]
    pages_df = spark.createDataFrame(
        [("https://a.example/x/y/z", html) for html in html_samples],
        "url string, html string",
    )
    targets = to_sorted_tuples(extract_url_aliases(pages_df), "target")
    assert targets == [("https://a.example/x/b?x=1&y=2",), ("https://other.example/",)]


def test_resolve_url_matches_urljoin(spark: SparkSession) -> None:
    links = "g ./g g/ /g //g/h ?y g?y#s . .. ../ ../g ../../../g /./g g/../h .g http://b/c".split()
    cases = [
        (base, link, urljoin(base, link))
        for base in ("http://a/b/c/d?q", "http://a")
        for link in links
    ]
    cases_df = spark.createDataFrame(cases, "base string, link string, expected string")
    assert to_sorted_tuples(
        cases_df, "base", "link", urls.resolve_url(F.col("base"), F.col("link"))
    ) == sorted(cases)


def test_empty_input_returns_empty_output_and_empty_rules_allow_all(
    spark: SparkSession,
) -> None:
    assert to_sorted_tuples(run_url_filter(spark, [])) == []
    assert to_sorted_tuples(
        run_url_filter(spark, ["https://spam.net/"], rules={}), "rule", "verdict"
    ) == [(None, ALLOW)]


def test_rejects_unknown_action(spark: SparkSession) -> None:
    with pytest.raises(ValueError, match="action"):
        build_rule_table(spark, {"net/": "maybe"})


def test_job_matches_reference_connected_components_on_random_graph(
    spark: SparkSession, tmp_path: Path
) -> None:
    rng = random.Random(0)
    rule_by_site = {
        "a.net/x/": "net/",
        "b.org/fr/": "org/fr/",
        "example.com/de/": "example.com/de/",
        "c.example/": None,
    }
    sampled_sites = rng.choices(list(rule_by_site), [2, 1, 1, 16], k=300)
    rule_by_url = {
        f"https://{site}{i}": rule_by_site[site] for i, site in enumerate(sampled_sites)
    }
    links = [tuple(rng.sample(list(rule_by_url), 2)) for _ in range(150)]
    canonical_urls = dict(links[:40])
    pages = [
        (page_id, url, f'<link rel="canonical" href="{canonical_urls.get(url, url)}">')
        for page_id, url in enumerate(rule_by_url)
    ]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    spark.createDataFrame(links[40:], "source string, target string").write.parquet(
        f"{tmp_path}/redirects.parquet"
    )
    build_rule_table(spark, RULES).write.parquet(f"{tmp_path}/url_rules.parquet")

    aliases = {url: {url} for url in rule_by_url}
    for source, target in [*canonical_urls.items(), *links[40:]]:
        component = aliases[source] | aliases[target]
        aliases |= dict.fromkeys(component, component)
    has_only_block_rules = {
        url: {RULES[rule_by_url[alias]] for alias in aliases[url] if rule_by_url[alias]}
        == {BLOCK}
        for url in rule_by_url
    }
    expected = {
        url: RULES[rule] if rule else BLOCK if has_only_block_rules[url] else ALLOW
        for url, rule in rule_by_url.items()
    }
    assert (
        dict(to_sorted_tuples(judged_pages(spark, str(tmp_path)), "url", "verdict"))
        == expected
    )
    assert (
        sum(has_only_block_rules[url] for url in rule_by_url if not rule_by_url[url])
        > 10
    )
