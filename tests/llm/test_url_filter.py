"""Tests that explicit URL rules take precedence and that the template tree blocks branches that are mostly spam."""

import pyarrow as pa
from pyspark.sql.functions import col

from tallyhouse.llm import queries
from tallyhouse.llm.url_filter import TreeSettings, filter_urls
from tests.llm.support import (
    as_multiset,
    make_data_dir,
    generate_text,
    make_df_with_clashing_columns,
)

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
LABELLED_URL_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "spam": pa.bool_()}
)


def run_url_filter(spark, labelled_urls, **settings):
    """Run the filter and return a mapping of URL to (template, verdict)."""
    rows = [
        {"page_id": n, "url": url, "spam": spam}
        for n, (url, spam) in enumerate(labelled_urls)
    ]
    pages = make_df_with_clashing_columns(spark, rows, LABELLED_URL_SCHEMA)
    verdicts = filter_urls(
        pages, col("spam"), settings=TreeSettings(**settings)
    ).collect()
    assert len(verdicts) == len(rows)
    return {rows[row.page_id]["url"]: (row.template, row.verdict) for row in verdicts}


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tmp_path):
    cases = {
        "https://WWW.Example.NET/en/1?next=/de/#x": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?a/b": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "x://a.example.com/de/http://b.org/fr/": (
            "a.example.com",
            "/de/http://b.org/fr/",
            "example.com/de/",
            "block",
        ),
        "://É.org/fr/a\nb": ("É.org", "/fr/a\nb", "org/fr/", "allow"),
        "http://deep.example"
        + "/a1" * 20_000: ("deep.example", "/a1" * 20_000, None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [
        {"page_id": n or None, "url": url, "html": None} for n, url in enumerate(cases)
    ] * 2
    actual = queries.url_verdicts(
        spark, make_data_dir(tmp_path, rows, "pages", PAGE_SCHEMA)
    ).collect()
    assert as_multiset(row[:5] for row in actual) == as_multiset(
        (row["page_id"], *cases[row["url"]]) for row in rows
    )


def test_merges_similar_branches_and_blocks_spam_branch(spark):
    urls = [
        (f"http://a.example/{segment}/{n}", n % 10 == 0)
        for segment in ("news", "blog", "help")
        for n in range(20)
    ]
    urls += [(f"http://a.example/promo/{n}", n != 7) for n in range(60)]
    urls += [("http://a.example/promo/999", None), ("http://b.example/promo/1", None)]
    verdicts = run_url_filter(spark, urls)
    assert (
        verdicts["http://a.example/promo/999"]
        == verdicts["http://a.example/promo/7"]
        == ("/promo/{n}", "block")
    )
    assert (
        verdicts["http://a.example/news/10"]
        == verdicts["http://a.example/help/3"]
        == ("/*/{n}", "allow")
    )
    assert verdicts["http://b.example/promo/1"] == ("/promo/{n}", "allow")


def test_aggregates_label_counts_across_merged_subtrees(spark):
    users = [generate_text(n, 3).replace(" ", "") for n in range(30)]
    verdicts = run_url_filter(
        spark,
        [
            (f"x://a/u/{user}/{page}", page == "ads")
            for user in users
            for page in ("ads", "posts")
        ],
    )
    assert set(verdicts.values()) == {("/u/*/ads", "block"), ("/u/*/*", "allow")}


def test_generalises_ids_and_deep_paths_and_allows_low_support_templates(spark):
    urls = [
        ("x://a/0f8fad5b-d9cb-469f-a165-70867728950e/p12.html/c/d", True),
        ("x://b/", True),
    ]
    assert set(run_url_filter(spark, urls, depth=2).values()) == {
        ("/{id}/p{n}.html/**", "allow"),
        ("", "allow"),
    }


def test_pages_are_labelled_by_their_visible_text(spark, tmp_path):
    bodies = {
        "shout": "BUY NOW $$$ CHEAP ###",
        "read": "<script>A|B|C|D|E</script>calm words &amp; more",
    }
    pages = [
        (f"http://a.example/{segment}/{n}", f"<p>{body}</p>")
        for segment, body in bodies.items()
        for n in range(20)
    ]
    rows = [
        {"page_id": n, "url": url, "html": html} for n, (url, html) in enumerate(pages)
    ]
    actual = queries.url_verdicts(
        spark, make_data_dir(tmp_path, rows, "pages", PAGE_SCHEMA)
    ).collect()
    assert {(row.path.split("/")[1], row.verdict) for row in actual} == {
        ("shout", "block"),
        ("read", "allow"),
    }
