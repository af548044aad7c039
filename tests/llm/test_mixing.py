"""Test mixture targets against exact fractions, and training positions against the schedule integrals."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.llm.corpora import (
    create_corpus_df,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support.frames import row_counts, create_df
from tillhouse.llm.mixing import arrange_documents, measure_documents, plan_mixture
from tillhouse.llm.queries import plan_curriculum

DDL = "doc_id long, text string, source string"
SOURCES = ["hot"] * 12 + ["Zeta", "alpha", "", "\uffff", "🎂", None]
ROWS = [
    *((i, generate_text(5 + i % 40, i), SOURCES[i % len(SOURCES)]) for i in range(200)),
    *((*row, "odd") for row in edge_case_rows()),
    (300, "", "wordless"),
]


def create_schedules_df(spark, **schedules_by_source):
    return create_df(
        spark, "source string, schedule array<double>", schedules_by_source.items()
    )


def exact_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        scale = (Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_sources = [
            source
            for source, weight in uncapped_weights.items()
            if weight * scale > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del uncapped_weights[source]


@pytest.fixture(scope="module")
def plan(spark):
    return plan_curriculum(create_corpus_df(spark, ROWS, DDL))


def test_sources_meet_targets_within_two_epochs(plan):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in ROWS:
        sizes[source] += len(split_on_whitespace(text))
    targets = exact_targets(sizes)

    assert row_counts(plan, "doc_id", "size") == Counter(
        (doc_id, len(split_on_whitespace(text))) for doc_id, text, _ in ROWS
    )
    for row in plan.collect():
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            float(targets[row.source])
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_plan_is_independent_of_row_order_and_partitioning(spark, plan):
    rerun_df = plan_curriculum(create_corpus_df(spark, ROWS[::-1], DDL).repartition(5))
    assert sorted(map(repr, rerun_df.collect())) == sorted(map(repr, plan.collect()))


def test_arranges_whole_documents_in_training_order(spark, plan):
    docs_df = create_corpus_df(spark, ROWS, DDL)
    arranged_df = arrange_documents(docs_df, plan)
    expected_samples = [
        (sample.position, row.row_key, row.doc_id)
        for row in plan.collect()
        for sample in row.readings
        if 2 * sample.words >= row.size
    ]
    rows = arranged_df.collect()
    assert arranged_df.columns == docs_df.columns and set(rows) <= set(
        docs_df.collect()
    )
    assert [row.doc_id for row in rows] == [
        doc_id for *_, doc_id in sorted(expected_samples)
    ]


def test_positions_follow_the_schedules(spark):
    rows = [
        (i, "word " * 10, ("rising", "falling", "unplanned")[i % 3]) for i in range(600)
    ]
    schedules_df = create_schedules_df(
        spark, rising=[0.0, 0.5, 1.0], falling=[1.0, 0.5, 0.0]
    )
    plan_rows = plan_mixture(
        measure_documents(create_corpus_df(spark, rows, DDL)),
        schedules_df,
        volume=2 / 3,
    ).collect()

    times = defaultdict(list)
    for row in plan_rows:
        for sample in row.readings:
            times[row.source].append(sample.time)
            assert sample.position == pytest.approx(4000 * sample.time)
    quantiles = [(i + 0.5) / 200 for i in range(200)]
    assert sorted(times["rising"]) == pytest.approx([q**0.5 for q in quantiles])
    assert sorted(times["falling"]) == pytest.approx(
        [1 - (1 - q) ** 0.5 for q in quantiles]
    )
    assert "unplanned" not in times


def test_source_respects_schedule_start_and_max_epochs(spark):
    sizes_df = measure_documents(
        create_corpus_df(spark, [(i, "a b", "late") for i in range(9)], DDL)
    )
    plan_rows = plan_mixture(
        sizes_df,
        create_schedules_df(spark, late=[0.0, 0.0, 1.0]),
        volume=10,
        most_epochs=3,
    ).collect()
    assert {row.taken for row in plan_rows} == {6}
    assert all(0.5 < sample.time < 1 for row in plan_rows for sample in row.readings)


@pytest.mark.parametrize(
    "bad", [{"a": [1.0]}, {"a": [1.0, -1.0]}, {"a": [1.0, 1.0], "b": [1.0, 1.0, 1.0]}]
)
def test_rejects_malformed_schedules(spark, bad):
    sizes_df = measure_documents(
        create_corpus_df(spark, [(1, "x", "a"), (2, "y", "b")], DDL)
    )
    with pytest.raises(ValueError):
        plan_mixture(sizes_df, create_schedules_df(spark, **bad))


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)]], ids=["no rows", "no words"]
)
def test_handles_empty_input(spark, rows):
    assert row_counts(
        plan_curriculum(create_corpus_df(spark, rows, DDL)), "target", "taken"
    ) == Counter([(0.0, 0)] * len(rows))
