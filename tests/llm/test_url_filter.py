from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import lit

from gaintree.llm import plans, plans_sql
from gaintree.llm.url_filter import extract_aliases, apply_url_rules
from gaintree.sources.frames import create_local_df
from tests.helpers import assert_matches_sql, assert_rows
from tests.llm.corpora import with_clashing_columns

# All hosts and pages here are made up.
RULES = [
    ("bad.test", "", "block"),
    ("bad.test", "/ok/", "allow"),
    ("GOOD.test", None, "allow"),
    ("tie.test", "/", "block"),
    ("tie.test", "/", "allow"),
    (None, "/", "block"),
    ("free.test", "/", "maybe"),
    ("bad.test", "", "block"),
]

ALIASES = [
    ("http://short.test/1", "https://hop.test/x"),
    ("http://HOP.test/x#top", "http://bad.test/uncrawled"),
    ("http://bad.test/uncrawled", "http://mirror.test"),
    ("http://mirror.test/", "http://short.test/1"),
    ("http://both.test/", "http://bad.test/b"),
    ("http://both.test/", "http://good.test/"),
    ("http://free.test/", "http://free.test/"),
    (None, "http://bad.test/b"),
    ("no scheme", "http://bad.test/uncrawled"),
]

EXPECTED_VERDICTS = [
    (
        "http://WWW.Bad.test/Page?x#y",
        "www.bad.test",
        "/Page",
        "bad.test",
        "block",
        None,
    ),
    ("http://bad.test/ok/1", "bad.test", "/ok/1", "bad.test/ok/", "allow", None),
    ("http://notbad.test/?u=http://bad.test/", "notbad.test", "/", None, "allow", None),
    ("http://tie.test/", "tie.test", "/", "tie.test/", "allow", None),
    ("http://tie.test?x", "tie.test", "", None, "allow", None),
    ("http://short.test/1", "short.test", "/1", None, "block", "bad.test"),
    ("http://short.test/1", "short.test", "/1", None, "block", "bad.test"),
    ("http://short.test/1?other", "short.test", "/1", None, "allow", None),
    ("https://mirror.test/", "mirror.test", "/", None, "block", "bad.test"),
    ("http://both.test/", "both.test", "/", None, "allow", "good.test"),
    ("http://good.test/", "good.test", "/", "good.test", "allow", None),
    ("http://bad.test/b", "bad.test", "/b", "bad.test", "block", None),
    ("http://free.test/", "free.test", "/", None, "allow", None),
    (
        "http://" + "a." * 50_000 + "bad.test",
        "a." * 50_000 + "bad.test",
        "",
        "bad.test",
        "block",
        None,
    ),
    ("no scheme", "", "", None, "allow", None),
    ("", "", "", None, "allow", None),
    (None, "", "", None, "allow", None),
]


def get_url_verdicts(spark, urls, rules, aliases):
    pages_df = with_clashing_columns(
        create_local_df(spark, urls, "url string")
    ).withColumn("verdict", lit("stale"))
    rules = create_local_df(spark, rules, "host string, path string, verdict string")
    verdicts_df = apply_url_rules(
        pages_df, rules, create_local_df(spark, aliases, "url string, target string")
    )
    assert verdicts_df.columns == [
        *pages_df.columns,
        "host",
        "path",
        "rule",
        "alias_rule",
    ]
    return verdicts_df.select("url", "host", "path", "rule", "verdict", "alias_rule")


@pytest.mark.parametrize("path", ["broadcast", "shuffled_lookups"])
def test_block_rules_propagate_to_aliases_unless_allow_rule_overrides(
    spark, request, path
):
    if path != "broadcast":
        request.getfixturevalue(path)
    assert_rows(
        get_url_verdicts(spark, [row[:1] for row in EXPECTED_VERDICTS], RULES, ALIASES),
        EXPECTED_VERDICTS,
    )


def test_empty_input_returns_no_rows(spark):
    assert get_url_verdicts(spark, [], [], []).isEmpty()


def test_extract_aliases_resolves_canonical_links_and_meta_refreshes(spark):
    base_url = "https://site.test/a/b/page?id=1#top"
    hrefs = [
        "http://x.test/",
        "//x.test/y",
        "/root",
        "other",
        "./here",
        "../up",
        "../../../top",
        "?id=2",
        "#end",
    ]
    pages = [
        (base_url, f'<p>{"x" * 100_000}<link rel="canonical" href="{href}">')
        for href in hrefs
    ]
    pages += [
        (
            base_url,
            "<LINK HREF='/q?a=1&amp;b=2' REL=Canonical><meta content=\"0; URL='/moved'\" http-equiv=refresh>",
        ),
        (
            base_url,
            '<link rel="stylesheet" href="/style"><a rel="canonical" href="/no"><meta name="x" content="url=/no">',
        ),
        (base_url, None),
        (None, '<link rel="canonical" href="/orphan">'),
    ]
    expected = [
        (base_url, urljoin(base_url, href)) for href in [*hrefs, "/q?a=1&b=2", "/moved"]
    ]
    assert_rows(
        extract_aliases(create_local_df(spark, pages, "url string, html string")),
        expected,
    )


def test_url_verdicts_job_matches_sql_when_pages_have_no_aliases(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")
    assert_matches_sql(
        plans.url_verdicts(spark, tables_dir).drop("alias_rule"),
        plans_sql.URL_RULE_VERDICTS,
        tables_dir,
    )
