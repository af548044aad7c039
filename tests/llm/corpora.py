"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import create_df

Row = tuple[int | None, str | None]

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "block counted document fingerprint host kept n_words offset path place position quality row_key size "
    "source_key spans words with.dot"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ñu".split()


def generate_text(num_words: int, seed: object) -> str:
    """Generate sentences of random synthetic words, up to three sentences per line."""
    rng = random.Random(str(seed))
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return ``text`` with ``num_edits`` random word replacements applied."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = "".join(rng.choices(_SYLLABLES, k=4))
    return " ".join(words)


def edge_case_rows() -> list[Row]:
    """Return rows with nulls, empty and very long texts, unusual characters, duplicate rows and ids, and extreme ids."""
    duplicate_text = generate_text(40, "twice")
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f"),
        (903, "One"),
        (
            904,
            "ÉA\u00a0b\u2028c 🎂\x00\x1c  x\n\n\ny <|endoftext|>\n\n<|endoftext|> it's  ",
        ),
        (905, generate_text(20_000, "long")),
        (906, "ab" * 5_000),
        (907, duplicate_text),
        (907, duplicate_text),
        (907, generate_text(40, "same id")),
        (None, duplicate_text),
        (None, generate_text(40, "no id")),
        (None, None),
        (-(2**63), generate_text(30, "lowest")),
        (2**63 - 1, generate_text(30, "lowest")),
    ]


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a two-partition DataFrame from ``rows``, adding columns that conflict with the operators' internal ones."""
    conflicting_cols = {
        name: F.lit("x" if i % 2 else None).cast("string")
        for i, name in enumerate(CONFLICTING_COLUMNS)
    }
    return create_df(spark, schema, rows).coalesce(2).withColumns(conflicting_cols)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()
