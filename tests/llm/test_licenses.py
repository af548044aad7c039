"""Test license name detection against a brute-force search, and fuzzy matching of notices to templates."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    create_corpus_df,
    lower_ascii,
    edge_case_rows,
    generate_text,
)
from tests.support.frames import row_counts
from tillhouse.llm.license_templates import NOTICES, Template
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.queries import license_labels

NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def brute_force(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = [
        (start, label)
        for name, label in NAMES.items()
        for start in range(len(words))
        if words[start : start + len(name.split())] == name.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def labels_by_id(scanned_df):
    return {
        row.doc_id: [match.label for match in row.matches]
        for row in scanned_df.collect()
    }


def test_finds_all_occurrences_of_common_license_names(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "MIT ",
        "mit_",
        "License ",
        "license\n",
        "licenseé ",
        "Apache-",
        "General Public ",
        "public ",
        "x ",
    ]
    rows = [
        *edge_case_rows(),
        *((i, "".join(rng.choices(fragments, k=i % 15))) for i in range(300)),
    ]
    create_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    labeled_rows = license_labels(spark, str(tmp_path)).collect()
    assert Counter(tuple(row)[:6] for row in labeled_rows) == Counter(
        (doc_id, *brute_force(text)) for doc_id, text in rows
    )
    assert all(
        row.labels == row.base_labels and row.score == (row.n_base > 0)
        for row in labeled_rows
    )


def test_finds_notice_at_end_of_long_text(spark):
    rows = [
        (i, f"{generate_text(5000, 0)}\n * {notice.text.upper()}")
        for i, notice in enumerate(NOTICES)
    ]
    matches_df = scan_licenses(create_corpus_df(spark, rows)).selectExpr(
        "doc_id", "inline(matches)"
    )
    expected = Counter((i, notice.label, 5000, 1.0) for i, notice in enumerate(NOTICES))
    assert row_counts(matches_df, "doc_id", "label", "start", "score") == expected


def test_fuzzy_notice_match_requires_exact_key_phrases(spark):
    text = NOTICES[0].text
    rows = [
        (
            1,
            text.replace("any person", "any natural or legal person").replace(
                "associated", "related"
            ),
        ),
        (2, text.replace("without restriction", "with restriction")),
        (3, f"free of charge {generate_text(19, 0)} without restriction"),
        (4, text.removesuffix("without restriction")),
        (5, "without restriction"),
    ]
    scanned_df = scan_licenses(create_corpus_df(spark, rows).coalesce(1))
    assert labels_by_id(scanned_df) == {1: ["mit"], 2: [], 3: [], 4: [], 5: []}
    assert 0.7 < scanned_df.filter("doc_id = 1").first().matches[0].score < 1


def test_missing_rare_word_is_penalized_more_than_missing_common_word(spark):
    rows = [
        (1, "own terms common"),
        (2, "own terms x rare"),
        *((i, "common") for i in range(3, 40)),
    ]
    template = Template("own", "own terms common rare", ("own terms",))
    scanned_df = scan_licenses(
        create_corpus_df(spark, rows), [template], least_score=0.9
    )
    assert {
        doc_id for doc_id, labels in labels_by_id(scanned_df).items() if labels
    } == {2}


def test_handles_empty_input_and_rejects_key_phrase_missing_from_template(spark):
    assert scan_licenses(create_corpus_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="elsewhere"):
        scan_licenses(
            create_corpus_df(spark, []), [Template("own", "own terms", ("elsewhere",))]
        )
