import random
from itertools import pairwise
from urllib.parse import urljoin

from pyspark.sql import functions as F

from quotelake.llm import queries
from quotelake.llm.sql import URL_RULE_VERDICTS_SQL
from quotelake.llm.urls import (
    address,
    filter_allowed_pages,
    apply_url_rules,
    resolve_url,
    build_rule_table,
)
from quotelake.operators.frames import create_local_dataframe
from tests.building import find_connected_components, values
from tests.comparing import assert_matches_sql

SCHEMA = "page_id bigint, url string, html string"


def pages(spark, rows):
    """Build a DataFrame of synthetic pages from (url, html) tuples, with IDs starting at 0."""
    return create_local_dataframe(
        spark, ((page_id, *row) for page_id, row in enumerate(rows)), SCHEMA
    )


def canonical(link):
    return f"<head><LINK href='{link}' rel=canonical></head>"


def refresh(link):
    return f'<meta http-equiv="Refresh" content="0; URL={link}">'


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://WWW.Example.COM/en/1?x=/y#z": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "https://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/fr/://example.com/": (
            "net",
            "/fr/://example.com/",
            "net/fr/",
            "block",
        ),
        "https://É.org/es/": ("É.org", "/es/", None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = apply_url_rules(
        pages(spark, [(url, None) for url in expected]),
        build_rule_table(spark, queries.URL_RULES),
    )
    assert [
        row[1:]
        for row in values(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    ] == list(expected.values())


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    rules = [
        ("block", "bad.example/"),
        ("allow", "good.example/"),
        ("block", "good.example/"),
        ("other", "f.example/"),
    ]
    rows = [
        ("https://a.example/1", canonical("https://bad.example/x"), "block"),
        ("https://a.example/dir/2", refresh("../1?utm_source=feed"), "block"),
        ("https://b.example/", canonical("//c.example/hop"), "block"),
        ("https://good.example/", canonical("http://a.example/1#top"), "allow"),
        ("https://user@BAD.example:443/y", None, "block"),
        (
            "https://d.example/",
            f"<!-- {canonical('//bad.example/x')} --><a href='//bad.example/x'>",
            "allow",
        ),
        ("https://e.example/", canonical("https://f.example/"), "allow"),
        ("https://bad.example/z", canonical("https://g.example/"), "block"),
        ("https://g.example", "", "block"),
    ]
    redirects = [("http://c.example/hop", "https://a.example/dir/2"), (None, "/")]
    redirects_df = create_local_dataframe(spark, redirects, "url string, target string")
    verdicts_df = apply_url_rules(
        pages(spark, [row[:2] for row in rows]),
        build_rule_table(spark, rules),
        redirects_df,
    )
    actual = values(verdicts_df, "page_id", "verdict", "alias_group", "blocked_by")
    assert [row[1] for row in actual] == [row[2] for row in rows]
    assert actual[2:4] == [
        (2, "block", "a.example/1", "bad.example/x"),
        (3, "allow", "a.example/1", None),
    ]


def test_block_propagation_matches_brute_force_on_star_chain_and_small_components(
    spark,
):
    rng, count = random.Random(0), 900
    hosts = rng.choices(["bad", "good", "plain"], [1, 2, 30], k=count)
    urls = [f"https://{host}.example/{rng.getrandbits(64):x}" for host in hosts]
    targets = dict.fromkeys(range(300), 0) | dict(pairwise(range(300, 600)))
    targets |= {page: rng.randrange(600, count) for page in range(600, count, 2)}
    links = {
        page: rng.choice([canonical, refresh])(urls[target])
        for page, target in targets.items()
    }

    roots = find_connected_components(count, list(targets.items()))
    blocked_roots = {
        root for root, host in zip(roots, hosts, strict=True) if host == "bad"
    }
    expected = [
        "block" if roots[page] in blocked_roots and hosts[page] != "good" else "allow"
        for page in range(count)
    ]
    rules = build_rule_table(
        spark, [("block", "bad.example/"), ("allow", "good.example/")]
    )
    verdicts_df = apply_url_rules(
        pages(spark, [(url, links.get(page)) for page, url in enumerate(urls)]), rules
    )
    assert values(verdicts_df, "page_id", "verdict") == list(enumerate(expected))
    assert {0, 300} < blocked_roots < set(roots)


def test_url_resolution_matches_urljoin(spark):
    links = [
        "",
        *"g ./g g/ /g //g.example/x ?y g?y #s . .. ../g ../../../g g/../h ftp://x/y".split(),
    ]
    cases = [
        (base, link)
        for base in ("http://a.example/b/c/d?q", "http://a.example/")
        for link in links
    ]
    unresolvable_cases = [("http://a.example/", "mailto:x"), ("no base", "/g")]
    df = create_local_dataframe(
        spark, cases + unresolvable_cases, "base string, link string"
    )
    actual = [
        row[0]
        for row in df.select(
            address(resolve_url(F.col("base"), F.col("link")))
        ).collect()
    ]
    assert actual == [
        urljoin(*case).partition("://")[2].partition("#")[0] for case in cases
    ] + [None, None]


def test_filter_preserves_columns_of_edge_case_rows(spark):
    long_url = "https://" + "a." * 20_000 + "net/es/" + "b/" * 100_000
    rows = [(1, "https://x.org/", "<!--" * 100_000)] * 2 + [
        (None, None, None),
        (2, "", ""),
        (2, long_url, None),
    ]
    input_df = create_local_dataframe(spark, rows, SCHEMA).withColumns(
        {name: F.lit(name) for name in ("host", "verdict", "row")}
    )
    allowed_df = filter_allowed_pages(
        input_df, build_rule_table(spark, queries.URL_RULES)
    )
    assert allowed_df.dtypes == input_df.dtypes
    assert values(allowed_df, "page_id", "verdict") == [
        (page_id, "verdict") for page_id in (None, 1, 1, 2)
    ]


def test_empty_tables(spark):
    assert apply_url_rules(
        pages(spark, []), build_rule_table(spark, queries.URL_RULES)
    ).isEmpty()
    assert values(
        apply_url_rules(
            pages(spark, [("https://x.net/es/", "")]), build_rule_table(spark, [])
        ),
        "verdict",
    ) == ["allow"]


def test_url_filter_job_matches_reference_sql(spark, medium_data):
    verdicts_df = queries.url_filter(spark, medium_data).drop(
        "alias_group", "blocked_by"
    )
    assert_matches_sql(verdicts_df, medium_data, URL_RULE_VERDICTS_SQL)
