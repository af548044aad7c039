"""Test text statistics against pure Python, the label model on votes of known accuracy, and predictions against labels."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    create_corpus_df,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support.frames import row_counts
from tillhouse.llm.corpus import read_table
from tillhouse.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from tillhouse.llm.quality import drop_low_quality, score_quality
from tillhouse.llm.queries import quality_verdicts
from tillhouse.llm.text_statistics import text_statistics

CLEAN_ROWS = [(i, generate_text(40 + 5 * i, i)) for i in range(60)]
# Deliberately corrupted synthetic text.
LOW_QUALITY_ROWS = [
    (100, generate_text(80, "a").replace(" ", "### ")),
    (101, generate_text(80, "b").replace(" ", " | ")),
    (102, generate_text(80, "c").upper().replace(" ", "!! ")),
    (103, " ".join(word for word in generate_text(9, "d").split() for _ in range(7))),
]


def base_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_are_exact_without_python_udfs_or_shuffles(spark, capsys):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "b\n", "\n", "#é\r\n", " "]
    rows = [
        *edge_case_rows(),
        *LOW_QUALITY_ROWS,
        *((i, "".join(rng.choices(fragments, k=i))) for i in range(100)),
    ]
    stats_df = text_statistics(create_corpus_df(spark, rows), "doc_id")
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert row_counts(stats_df, *columns) == Counter(
        (doc_id, *base_counts(text)) for doc_id, text in rows
    )
    stats_df.explain()
    assert not re.search("Python|Pandas|InArrow|Exchange", capsys.readouterr().out)


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = random.Random(0)
    accuracy_on_good = (0.98, 0.95, 0.9, 0.7, 0.99)
    accuracy_on_bad = (0.9, 0.6, 0.8, 0.7, 0.4)

    def simulate_vote(is_good, rule):
        if rng.random() < 0.2:
            return ABSTAIN
        return (
            GOOD
            if (rng.random() < (accuracy_on_good if is_good else accuracy_on_bad)[rule])
            == is_good
            else BAD
        )

    true_labels = [rng.random() < 0.7 for _ in range(30_000)]
    model = fit_label_model(
        Counter(
            "".join(simulate_vote(label, rule) for rule in range(5))
            for label in true_labels
        ),
        5,
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_rejects_low_quality_documents_but_tolerates_one_bad_vote(spark):
    wrapped_row = (
        200,
        generate_text(90, "wrapped").replace("\n", " ").replace("a ", "a\n"),
    )
    scores_by_id = {
        row.doc_id: row
        for row in score_quality(
            create_corpus_df(spark, [*CLEAN_ROWS, *LOW_QUALITY_ROWS, wrapped_row])
        ).collect()
    }
    assert {doc_id for doc_id, row in scores_by_id.items() if not row.kept} == dict(
        LOW_QUALITY_ROWS
    ).keys()
    assert scores_by_id[200].votes.count(BAD) == 1 and not any(
        row.base_failed for row in scores_by_id.values()
    )


def test_drops_only_short_documents_from_clean_corpus(spark):
    docs_df = create_corpus_df(spark, [*CLEAN_ROWS, *edge_case_rows()])
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert row_counts(filtered_df) == Counter(
        tuple(row)
        for row in docs_df.collect()
        if len(split_on_whitespace(row.text)) >= 20
    )


def test_predictions_agree_with_held_out_labels(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    predictions_df = (
        quality_verdicts(spark, sf_dir)
        .where("NOT base_failed")
        .select("doc_id", "kept")
    )
    confusion = row_counts(
        predictions_df.join(read_table(spark, sf_dir, "labels"), "doc_id"),
        "quality",
        "kept",
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.05 * confusion[0, False]
    )


def test_handles_empty_input(spark):
    assert drop_low_quality(create_corpus_df(spark, [])).count() == 0
