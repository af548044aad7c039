"""Test the suffix index against a naive suffix sort, and span removal against a brute-force sliding window lookup."""

import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_corpus_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tests.support.frames import row_counts
from tillhouse.llm import repeated_spans
from tillhouse.llm.arrays import flatten
from tillhouse.llm.collection_index import build_index
from tillhouse.llm.repeated_spans import find_repeated_spans, remove_repeated_spans


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(b"ab\x00"), max_size=9).map(bytes), max_size=7)
)
@example([bytes(range(256)), bytes(range(256)), b"\xff" * 300])
def test_index_matches_naive_suffix_sort(texts):
    data, offsets = flatten(pa.array(texts, pa.binary()))
    index = build_index(data, offsets)
    rows = sorted(
        (text[start:], text_idx, start)
        for text_idx, text in enumerate(texts)
        for start in range(len(text) + 1)
    )
    suffixes = [suffix for suffix, _, _ in rows]

    preceding_bytes = [
        index.alphabet[symbol - 1] if symbol else None for symbol in index.transform
    ]
    assert preceding_bytes == [
        texts[text_idx][start - 1] if start else None for _, text_idx, start in rows
    ]
    assert list(index.common) == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert [rows[row][1:] for row in index.rows()] == sorted(
        row[1:] for row in rows if row[0]
    )


def brute_force(rows, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for start in range(len(data) - length + 1):
            min_id_by_window.setdefault(data[start : start + length], doc_id)
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if min_id_by_window[data[start : start + length]] < doc_id:
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, length=50, **options):
    result_rows = find_repeated_spans(
        create_corpus_df(spark, rows), length=length, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )
    assert actual == Counter(brute_force(rows, length))


def rows_with_repeated_spans():
    passage = generate_text(70, "passage")
    line = "A line that many documents share, but short."
    return [
        *edge_case_rows(),
        *(
            (i, f"{generate_text(20, i)} {passage[i:]} {generate_text(9, -i)}")
            for i in range(25)
        ),
        *(
            (100 + i, replace_random_words(generate_text(120, "near"), i % 4, i))
            for i in range(25)
        ),
        *(
            (200 + i, f"{generate_text(8, i % 9)} {line} {generate_text(8, i % 7)}")
            for i in range(40)
        ),
        (300, "ba" * 60 + "c" + "ab" * 24),
        (1000, "c" + "ab" * 300 + generate_text(20_000, "long")[-300:]),
    ]


@pytest.mark.parametrize(
    "block_bytes", [1 << 22, 25_000], ids=["one block", "several blocks"]
)
def test_handles_duplicates_shared_passages_and_periodic_text(spark, block_bytes):
    assert_matches_brute_force(
        spark, rows_with_repeated_spans(), block_bytes=block_bytes
    )


def test_skewed_anchors_produce_same_spans(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "_CROWDED", 4)
    assert_matches_brute_force(spark, rows_with_repeated_spans(), block_bytes=50_000)


def test_random_text_over_two_letter_alphabet(spark):
    rng = random.Random(0)
    rows = [
        (rng.randrange(40), "".join(rng.choices("aé", [4, 1], k=rng.randrange(150))))
        for _ in range(60)
    ]
    assert_matches_brute_force(spark, rows, length=17, block_bytes=2_500)


def test_match_requires_min_length_within_one_earlier_document(spark):
    text = "".join(f"{i:03}" for i in range(60))
    rows = [
        (1, text[:30]),
        (2, text[30:60]),
        (3, text[:60]),
        (4, text[:49]),
        (5, text[:50]),
        (6, text[100:] * 2),
    ]
    spans_df = find_repeated_spans(create_corpus_df(spark, rows)).filter(
        "size(spans) > 0"
    )
    assert row_counts(spans_df, "doc_id", "kept") == {(5, b""): 1}


def test_exact_duplicates_with_and_without_partial_duplicates(spark):
    text = generate_text(60, "copied")
    duplicates = [(7, text), (5, text), (5, text), (9, text)]
    assert_matches_brute_force(spark, duplicates, block_bytes=400)
    assert_matches_brute_force(
        spark,
        [*duplicates, (1, text[13:63]), (2, text[101:150]), (6, text[200:255])],
        block_bytes=400,
    )


def test_deduplicates_long_periodic_text(spark):
    text = "ever so " * 250_000
    spans_df = find_repeated_spans(
        create_corpus_df(spark, [(1, text), (2, f"new {text}end")])
    )
    assert row_counts(spans_df, "doc_id", "kept") == {
        (1, text.encode()): 1,
        (2, b"newnd"): 1,
    }


def test_removal_respects_utf8_boundaries_and_preserves_columns(spark):
    shared = generate_text(20, 0)
    docs_df = create_corpus_df(
        spark, [(1, f"é{shared}é"), (2, f"a©{shared}èz"), (3, shared), (4, None)]
    )
    deduped_df = remove_repeated_spans(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert set(row_counts(deduped_df, "doc_id", "text")) == {
        (1, f"é{shared}é"),
        (2, "az"),
        (4, ""),
    }
    assert set(row_counts(deduped_df.drop("text"))) <= set(
        row_counts(docs_df.drop("text"))
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None)], [(1, "short")]], ids=["no rows", "nulls", "no window"]
)
def test_handles_empty_null_and_short_input(spark, rows):
    assert_matches_brute_force(spark, rows)
