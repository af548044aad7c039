"""Allow or block URLs using explicit rules, falling back to learned path templates."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.path_templates import TreeSettings, learn_templates, path_segments
from tillhouse.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Spam keywords, and punctuation sequences that are unusual in normal prose.
_SPAM_WORDS = (
    "casino",
    "jackpot",
    "lottery",
    "payday",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
)
_SPAM_PUNCTUATION_PATTERN = r"[#*$%]{3}|!!|(?:&amp;){3}"


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    *,
    max_bad_share: float = 0.5,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each page's ``url`` as allowed or blocked. ``is_bad`` is the label, null for unlabelled pages.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and the path
    continues up to ``?`` or ``#``. The longest match in ``rules`` takes precedence, with ties going to the first.
    If no rule matches, a URL is blocked when the smoothed share of bad pages under its template exceeds
    ``max_bad_share``; see ``learn_templates``. Without any labels the templates block nothing.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and
    ``bad_share``. A null URL, or one without ``://``, has an empty host and path. IDs are passed through and
    may be null or duplicated; duplicate rows count as separate pages. Other columns are ignored.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    path = F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)
    parsed = pages.select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        is_bad.cast("boolean").alias("is_bad"),
    )
    parsed = materialize(
        parsed.withColumn("segments", path_segments(F.col("path"), settings))
    )

    scored = parsed.join(
        learn_templates(parsed, settings), ["host", "segments"]
    ).withColumn("fit", _best_matching_rule(rules))
    template_verdict = F.when(F.col("bad_share") > max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce("fit.verdict", template_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "fit.rule", verdict, "template", "bad_share"
    )


def looks_like_spam(html: Column) -> Column:
    """Return a heuristic spam label, or null for pages without content. Aggregating by template smooths label noise."""
    has_keyword = html.rlike(rf"(?i)\b(?:{'|'.join(_SPAM_WORDS)})\b")
    return F.when(
        F.octet_length(html) > 0,
        has_keyword | (F.regexp_count(html, F.lit(_SPAM_PUNCTUATION_PATTERN)) >= 10),
    )


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    best = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"the verdict of {rule} is neither {ALLOW} nor {BLOCK}")
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        best = best.when(
            is_match,
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
    return best
