"""What the quality rules know about a text. Everything is counted within its row, by built-in expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import WORD_PATTERN, text_or_empty
from tillhouse.operators.columns import with_column_computed_once

REPEAT_WINDOW = 8

# Letters, in lower case after the first, with the usual punctuation around them.
_PLAIN_WORD_PATTERN = (
    r"""[("'\p{Pi}¿¡]?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+[)"\p{Pf}]?[.,;:!?]?[)"'\p{Pf}]?"""
)
_LINE_END_PATTERN = r"""[.!?…"”»)]\s*$"""
# The patterns below see a text's words with exactly one space before and after each.
_COUNTED_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_odd_words": rf" (?![a-z]++ |{_PLAIN_WORD_PATTERN} )[^ ]",
    "n_letterless_words": r" [^ \p{L}]++(?= )",
    "n_capitals": r"\p{Lu}",
    "n_sentences": r"[.!?] ",
}


def text_statistics(documents: DataFrame, *keep: Column | str) -> DataFrame:
    """The columns ``keep`` and these counts of each ``text``, all 0 for a null or wordless one.

    ``n_words`` between ASCII white space, ``word_chars`` (their code points), ``n_distinct_words``,
    ``n_stutters`` (words equal to the one before), ``n_odd_words`` (not plain letters with usual punctuation),
    ``n_letterless_words``, ``n_symbols``, ``n_capitals``, ``n_sentences``; ``n_lines`` that have a word, of which
    ``n_dup_lines`` equal an earlier one and ``n_ended_lines`` end like a sentence; and ``n_repeat_words``, the
    words in any window of ``REPEAT_WINDOW`` words that the text has more than once.
    """
    rows = documents.select(
        F.struct(*keep).alias("kept"), text_or_empty().alias("text")
    )
    rows = _with_window_hashes(
        with_column_computed_once(
            rows, "words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
        )
    )
    rows = with_column_computed_once(
        rows,
        "lines",
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    rows = with_column_computed_once(
        rows, "spaced", F.concat_ws(" ", F.lit(""), "words", F.lit(""))
    )
    words, lines = F.col("words"), F.col("lines")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length("spaced") - F.size(words) - 1,
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_stutters": F.size(
            F.filter(words, lambda word, place: word == F.get(words, place - 1))
        ),
        **{
            name: F.regexp_count("spaced", F.lit(pattern))
            for name, pattern in _COUNTED_PATTERNS.items()
        },
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_ended_lines": F.size(
            F.filter(
                lines, lambda line: F.right(line, F.lit(4)).rlike(_LINE_END_PATTERN)
            )
        ),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    return rows.select(
        "kept.*", *[count.cast("long").alias(name) for name, count in counts.items()]
    )


def _with_window_hashes(rows: DataFrame) -> DataFrame:
    """Add a 64-bit hash of each window of ``words``. Every step hashes two neighbouring windows into a longer one."""
    windows, covered = F.col("words"), 1
    while covered < REPEAT_WINDOW:
        step = min(covered, REPEAT_WINDOW - covered)
        rows = with_column_computed_once(
            rows, "following", F.slice(windows, step + 1, F.size(windows))
        )
        rows = with_column_computed_once(
            rows,
            "windows",
            F.zip_with(windows, "following", lambda a, b: F.xxhash64(a, b)),
        )
        windows = F.col("windows")
        covered = covered + step
    whole = F.greatest(F.size(windows) - REPEAT_WINDOW + 1, F.lit(0))
    return with_column_computed_once(
        rows.drop("following"), "windows", F.slice(windows, 1, whole)
    )


def _count_repeated_words(windows: Column) -> Column:
    """Equal windows are neighbours once sorted. Most texts have none, and are spared the sorting."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            before, after = (F.get(ordered, place + step)["window"] for step in (-1, 1))
            return (entry["window"] == before) | (entry["window"] == after)

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        whole = F.lit(REPEAT_WINDOW)
        gains = F.transform(
            starts,
            lambda start, place: F.least(start - F.get(starts, place - 1), whole),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    numbered = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    in_repeats = _let(_let(F.sort_array(numbered), repeated_starts), covered)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        in_repeats
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once even if ``use`` names it inside a lambda."""
    return F.transform(F.array(value), use)[0]
