"""Test URL parsing and rules against a Python reference, and template learning on synthetic labels. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_corpus_df, lower_ascii
from tests.support.frames import row_counts, create_df
from tillhouse.llm.path_templates import TreeSettings, path_segments
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.url_filter import classify_urls, looks_like_spam

DDL = "page_id long, url string, label boolean"


def brute_force(url):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best_rule = max(matching_rules, key=lambda rule: len(str(rule)), default=None)
    return (
        host,
        path,
        best_rule and str(best_rule),
        best_rule.verdict if best_rule else "allow",
    )


def test_longest_matching_rule_takes_precedence(spark):
    hosts = [
        "org",
        "Example.ORG",
        "a.example.org",
        "badexample.org",
        "example.org:80",
        "x.com",
        "É.net",
        "",
        "xorg",
    ]
    paths = [
        "",
        "/",
        "/es/1",
        "/es",
        "/en/12?q=/es/",
        "/EN/1",
        "/fr/#a",
        "/de/x",
        "?/de/",
        "#://b/",
        "/a\nb",
    ]
    urls = [f"https://{host}{path}" for host in hosts for path in paths]
    rows = [
        *enumerate([*urls, None, "", "example.org/es/", "a://b/" + "c/" * 5000]),
        (None, urls[3]),
        (3, urls[3]),
    ]
    pages_df = create_corpus_df(spark, [(*row, None) for row in rows], DDL)
    classified_df = classify_urls(
        pages_df, F.col("label"), URL_RULES, settings=TreeSettings(levels=2)
    )
    expected = Counter((page_id, *brute_force(url)) for page_id, url in rows)
    assert (
        row_counts(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_templates_generalise_from_noisy_labels_to_unlabelled_urls(spark):
    rng = random.Random(0)

    def random_name():
        return "".join(rng.choices("ghijklmnopqrstuvwxyz", k=8))

    url_patterns = [
        ("a.test", lambda: f"/news/{rng.randrange(10**6)}", False),
        ("a.test", lambda: f"/user/{random_name()}/profile", False),
        ("a.test", lambda: f"/user/{random_name()}/links", True),
        ("b.test", lambda: f"/user/{random_name()}/links", False),
        ("c.test", lambda: f"/{rng.choice(['en', 'fr'])}/offer", True),
    ]
    rows, true_labels = [], {}
    for page_id in range(1000):
        host, make_path, true_labels[page_id] = url_patterns[
            page_id % len(url_patterns)
        ]
        is_mislabelled = page_id % 47 == 0 and host != "c.test"
        rows.append(
            (
                page_id,
                f"http://{host}{make_path()}",
                true_labels[page_id] != is_mislabelled if page_id < 500 else None,
            )
        )

    classified_rows = classify_urls(
        create_corpus_df(spark, rows, DDL), F.col("label")
    ).collect()
    assert {
        row.page_id: row.verdict == "block" for row in classified_rows
    } == true_labels
    assert {(row.host, row.template) for row in classified_rows} == {
        ("a.test", "/news/{n}"),
        ("a.test", "/user/*/profile"),
        ("a.test", "/user/*/links"),
        ("b.test", "/user/*/links"),
        ("c.test", "/*/offer"),
    }


def test_single_spam_page_does_not_block_its_host(spark):
    rows = [
        (0, "http://new.test/a/b", True),
        *((page_id, "http://old.test", False) for page_id in range(1, 19)),
    ]
    result = (
        classify_urls(create_corpus_df(spark, rows, DDL), F.col("label"))
        .filter("page_id = 0")
        .first()
    )
    assert result.verdict == "allow" and result.bad_share == pytest.approx(
        (1 + 4 / 20) / (1 + 4)
    )


def test_path_segments_normalise_numbers_and_ids_and_keep_remainder_in_last_level(
    spark,
):
    paths_df = create_df(
        spark,
        "path string",
        [("//p-12.html/123e4567-e89b-12d3-a456-426614174000/x/7/",)],
    )
    segments = paths_df.select(
        path_segments(F.col("path"), TreeSettings(levels=3))
    ).first()[0]
    assert segments == ["p-{n}.html", "{id}", "x/{n}"]


def test_spam_label_is_derived_from_page_content(spark):
    labels = {
        "<p>Best CASINO</p>": True,
        "buy$$$ " * 10: True,
        "<p>It spills.</p>": False,
        "": None,
        None: None,
    }
    pages_df = create_df(spark, "html string", zip(labels))
    assert (
        dict(pages_df.select("html", looks_like_spam(F.col("html"))).collect())
        == labels
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            create_corpus_df(spark, [], DDL), F.col("label"), URL_RULES
        ).count()
        == 0
    )
