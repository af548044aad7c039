"""Test Stupid Backoff scores against a pure Python reference implementation."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_corpus_df,
    replace_random_words,
    lower_ascii,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support.frames import row_counts
from tillhouse.llm import blocks
from tillhouse.llm.language_model import score_documents

ROWS = [
    *edge_case_rows(),
    *((i, replace_random_words(generate_text(60, i % 7), 8, i)) for i in range(40)),
]


def ngrams(words, order):
    counts = Counter(
        tuple(words[end - n : end])
        for n in range(1, order + 1)
        for end in range(n, len(words) + 1)
    )
    counts[()] = len(words)
    return counts


def brute_force(rows, order, is_training_doc=lambda doc_id: True):
    tokenized_docs = [
        (doc_id, split_on_whitespace(lower_ascii(text))) for doc_id, text in rows
    ]
    corpus_counts = Counter()
    for doc_id, words in tokenized_docs:
        corpus_counts.update(ngrams(words, order) if is_training_doc(doc_id) else {})

    def score(ngram, doc_counts):
        if count := corpus_counts[ngram] - doc_counts[ngram]:
            return count / (corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]])
        return 0.4 * (
            score(ngram[1:], doc_counts)
            if len(ngram) > 1
            else 1 / max(corpus_counts[()] - doc_counts[()], 1)
        )

    for doc_id, words in tokenized_docs:
        doc_counts = ngrams(words, order) if is_training_doc(doc_id) else Counter()
        doc_ngrams = [
            tuple(words[max(0, end - order) : end]) for end in range(1, len(words) + 1)
        ]
        yield doc_id, len(words), round(
            sum(math.log10(score(ngram, doc_counts)) for ngram in doc_ngrams), 5
        )


def collect_scores(scored_df):
    return Counter(
        (row.doc_id, row.n_words, round(row.log10_score, 5))
        for row in scored_df.collect()
    )


@pytest.mark.parametrize("order", [1, 3])
def test_leave_one_out_scores_match_brute_force(spark, order):
    scored_df = score_documents(
        create_corpus_df(spark, ROWS), order=order, block_bytes=30_000
    )
    assert collect_scores(scored_df) == Counter(brute_force(ROWS, order))


def test_multilevel_aggregation_preserves_scores(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_FAN_IN", 3)
    scored_df = score_documents(
        create_corpus_df(spark, ROWS), order=2, block_bytes=10_000
    )
    assert collect_scores(scored_df) == Counter(brute_force(ROWS, 2))


def test_model_trained_on_subset_scores_held_out_documents(spark):
    scored_df = score_documents(
        create_corpus_df(spark, ROWS), counted=F.col("doc_id") < 20
    )
    assert collect_scores(scored_df) == Counter(
        brute_force(ROWS, 3, lambda doc_id: doc_id is not None and doc_id < 20)
    )
    perplexity = {row.doc_id: row.perplexity for row in scored_df.collect()}
    assert perplexity[30] * 10 < perplexity[905] and perplexity[900] is None


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, rows):
    assert row_counts(score_documents(create_corpus_df(spark, rows))) == Counter(
        [(1, 0, 0, 0, 0.0, None)] * len(rows)
    )
