"""All sites and pages here are made up for the tests."""

import random
import re

import pyarrow.parquet as pq

from tests.llm.support import create_df, collect_sorted_tuples
from wakeline.llm.url_aliases import extract_declared_links, infer_alias_links

PAGES = "page_id bigint, url string, html string"
LINKS = "source string, target string"


def test_extracts_canonical_and_refresh_links_anywhere_in_html(spark):
    html_bodies = [
        '<LINK href="/a?x=1&amp;y=2" REL=Canonical>',
        "<p>filler</p>" * 100_000
        + "<meta content=\"0; URL='../b'\" http-equiv='refresh'/>",
        '<link\nrel="canonical" href="//other.com/c">',
        '<!-- <link rel="canonical" href="/no"> --><script>"<link rel=canonical href=/no>"</script>',
        '<link rel="stylesheet" href="/no"><meta http-equiv="refresh" content="30"><link rel="canonical">',
        '<link rel="canonical" href="http://[broken">',
        "",
        None,
    ]
    pages = [
        (page_id, f"https://site.com/dir/sub/{page_id}", body)
        for page_id, body in enumerate(html_bodies)
    ] + [(9, None, html_bodies[0])]
    assert [
        target
        for _, target in collect_sorted_tuples(
            extract_declared_links(create_df(spark, pages, PAGES))
        )
    ] == [
        "https://site.com/a?x=1&y=2",
        "https://site.com/dir/b",
        "https://other.com/c",
    ]


def test_infers_aliases_from_mirror_hosts_and_tracking_parameters(spark):
    urls = [
        "http://WWW.a.com/x",
        "http://a.com/?utm_source=s&id=1&gclid=2#top",
        "http://a.com/?utm_x=",
    ]
    urls += ["http://m.com/", None]
    assert collect_sorted_tuples(
        infer_alias_links(create_df(spark, enumerate(urls), PAGES))
    ) == [
        (urls[0], "http://a.com/x"),
        (urls[1], "http://a.com/?id=1#top"),
        (urls[2], "http://a.com/"),
    ]
