"""Test near-duplicate connected components against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpora import (
    create_corpus_df,
    replace_random_words,
    lower_ascii,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support.frames import row_counts
from tillhouse.llm import jaccard_join
from tillhouse.llm.jaccard_join import drop_near_duplicates, find_near_duplicates


def build_shingles(words, shingle_size):
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force(rows, shingle_size, threshold):
    shingle_sets = [
        build_shingles(split_on_whitespace(lower_ascii(text)), shingle_size)
        for _, text in rows
    ]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, labels):
        member_ids = [row[0] for row, label in zip(rows, labels) if label == component]
        yield doc_id, len(shingles), min(
            (key for key in member_ids if key is not None), default=None
        ), len(member_ids)


def assert_matches_brute_force(
    spark, rows, words=5, threshold=Fraction(4, 5), **options
):
    components_df = find_near_duplicates(
        create_corpus_df(spark, rows),
        words=words,
        threshold=float(threshold),
        **options,
    )
    columns = ("doc_id", "n_shingles", "component_id", "component_size")
    assert row_counts(components_df, *columns) == Counter(
        brute_force(rows, words, threshold)
    )


def numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def rows_with_near_duplicates():
    texts = [
        *(
            replace_random_words(generate_text(150, "near"), 1 + i % 4, i)
            for i in range(70)
        ),
        *(numbered_words(1000 + 8 * step, 1100 + 8 * step) for step in range(25)),
        *(f"{generate_text(60, 'template')} serial{i}" for i in range(20)),
        *(f"{generate_text(30, 'footer')} {generate_text(4, i)}" for i in range(20)),
        *(
            f"{generate_text(100, 'notice')} {numbered_words(100 * length, 101 * length)}"
            for length in range(4, 26)
        ),
        *[
            numbered_words(0, 104),
            numbered_words(0, 84),
            numbered_words(200, 304),
            numbered_words(200, 283),
        ],
        *["Two  WORDS", "two\nwords", "two words more", "É", "é"],
    ]
    ids = random.Random(0).sample(range(800), len(texts))
    return [*edge_case_rows(), *zip(ids, texts)]


def test_handles_duplicates_chains_templates_and_threshold_boundary(spark):
    assert_matches_brute_force(spark, rows_with_near_duplicates(), block_bytes=60_000)


def test_tiling_skewed_buckets_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_TILE_SETS", 6)
    assert_matches_brute_force(spark, rows_with_near_duplicates())


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1)])
def test_random_sets_over_a_small_vocabulary(spark, monkeypatch, threshold):
    monkeypatch.setattr(jaccard_join, "_TILE_SETS", 25)
    rng = random.Random(1)
    rows = [
        (i, " ".join(rng.choices("abcdefghijklmnopqr", k=rng.randint(1, 12))))
        for i in range(200)
    ]
    assert_matches_brute_force(spark, rows, words=1, threshold=threshold)


def test_documents_that_share_only_boilerplate_are_never_compared(spark):
    rows = [
        (i, f"{numbered_words(0, 100)} {numbered_words(200 + 20 * i, 215 + 20 * i)}")
        for i in range(50)
    ]
    threshold = Fraction(4, 5)
    profiles_df = jaccard_join._build_profiles(
        create_corpus_df(spark, rows), 5, threshold, 1 << 20
    ).filter("prefix IS NOT NULL")
    assert profiles_df.count() == 50
    assert jaccard_join._assign_buckets(
        profiles_df.withColumn("group_id", jaccard_join._group_id(threshold)), threshold
    ).isEmpty()


def test_keeps_one_row_per_component(spark):
    text_a = generate_text(100, 1)
    text_b = generate_text(100, 2)
    rows = [
        (5, text_a),
        (3, replace_random_words(text_a, 1, 0)),
        (3, replace_random_words(text_a, 1, 0)),
        (None, text_a),
        (5, text_b),
    ]
    docs_df = create_corpus_df(
        spark, [*rows, (None, generate_text(9, 3)), (7, ""), (8, None)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert row_counts(deduped_df, "doc_id", "text") == Counter(
        [rows[1], rows[4], (None, generate_text(9, 3)), (7, ""), (8, None)]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, None)]], ids=["no rows", "no words"]
)
def test_handles_empty_input(spark, rows):
    assert_matches_brute_force(spark, rows)
