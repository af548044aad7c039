"""Score text quality with weak supervision: rules vote or abstain, and a label model combines their votes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import wrap_with_row_key, row_key
from tillhouse.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from tillhouse.llm.text_statistics import text_statistics
from tillhouse.scratch import materialize

# Hard filter, applied regardless of votes: the text is too short to score or too repetitive.
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
# Limits the distinct vote patterns, the only data collected to the driver, to 3 ** MAX_RULES.
MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """A labelling function that compares ``measure`` with the ``good`` and ``bad`` thresholds.

    ``measure`` is a SQL expression over the text statistics. The rule abstains when its value is null or strictly
    between the thresholds.
    """

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        scaled_measure = (F.expr(self.measure) - self.good) / (self.bad - self.good)
        return (
            F.when(scaled_measure <= 0, GOOD)
            .when(scaled_measure >= 1, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", good=0.02, bad=0.1),
    Rule("odd_words", "try_divide(n_odd_words, n_words)", good=0.2, bad=0.35),
    Rule(
        "letterless_words", "try_divide(n_letterless_words, n_words)", good=0.1, bad=0.3
    ),
    Rule(
        "word_length", "abs(try_divide(word_chars, n_words) - 5.25)", good=1.5, bad=2.25
    ),
    Rule("capitals", "try_divide(n_capitals, word_chars)", good=0.15, bad=0.4),
    Rule("variety", "try_divide(ln(n_distinct_words), ln(n_words))", good=0.8, bad=0.7),
    Rule("stutters", "try_divide(n_stutters, n_words)", good=0.05, bad=0.2),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", good=0.1, bad=0.4),
    Rule("repeated_passages", "try_divide(n_repeat_words, n_words)", good=0.1, bad=0.3),
    Rule(
        "sentence_length",
        "try_divide(n_words, n_sentences + sign(n_words))",
        good=35,
        bad=70,
    ),
    Rule("line_ends", "try_divide(n_ended_lines, n_lines)", good=0.8, bad=0.3),
)


def score_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    least_probability: float = 0.5,
) -> DataFrame:
    """Estimate rule accuracies from all ``documents``, without labels, and score each document.

    Returns one row per input row: ``doc_id``, ``row_key``, the ``text_statistics`` columns, ``votes`` in the order
    of ``rules``, the posterior probability ``quality``, ``base_failed`` (see ``BASE_FAILURE_CONDITION``) and
    ``kept``. A document is kept if ``base_failed`` is false and ``quality`` is at least ``least_probability``, so
    the other rules can outweigh a single negative vote.

    Text that is null or has no words gets no votes and fails. Ids are passed through and may be null or
    duplicated. Duplicate rows each count towards the estimate and get the same result. Other columns only affect
    ``row_key``.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    stats_df = text_statistics(documents, "doc_id", row_key(documents))
    votes_df = materialize(
        stats_df.withColumn("votes", F.concat(*[rule.vote() for rule in rules]))
    )
    model = fit_label_model(
        dict(votes_df.groupBy("votes").count().collect()), len(rules)
    )
    scored_df = votes_df.withColumns(
        {
            "quality": model.probability(F.col("votes")),
            "base_failed": F.expr(BASE_FAILURE_CONDITION),
        }
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= least_probability)
    )


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    least_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with all their original columns."""
    rejected_df = score_quality(
        documents, rules, least_probability=least_probability
    ).filter("NOT kept")
    rejected_df = materialize(rejected_df.select("row_key").distinct())
    return (
        wrap_with_row_key(documents)
        .join(rejected_df, "row_key", "left_anti")
        .select("document.*")
    )
