"""Queries that run each operator with production settings on a full table in the ``source`` directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    jaccard_join,
    language_model,
    licenses,
    mixing,
    packing,
    quality,
    repeated_spans,
    token_counts,
)
from tillhouse.llm.corpus import read_table, tokenizer_file
from tillhouse.llm.license_templates import COMMON_NAMES, TEMPLATES
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    looks_like_spam,
)
from tillhouse.operators.ranking import with_row_index

COUNTING_VOCABULARY = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "byte_bpe_50k.json"

# Weights at the start, middle and end of training. They average 3 (decreasing), 1 (increasing) and 2 (constant).
CURRICULUM = ((4.0, 3.0, 2.0), (0.0, 1.0, 2.0), (2.0, 2.0, 2.0))

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def document_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    vocabulary = token_counts.read_vocabulary(tokenizer_file(COUNTING_VOCABULARY))
    return token_counts.count_tokens(read_table(spark, source, "documents"), vocabulary)


def plan_curriculum(documents: DataFrame) -> DataFrame:
    """Plan the mixture, assigning ``CURRICULUM`` schedules round-robin to sources in code point order, nulls last."""
    measured = mixing.measure_documents(documents)
    sources = measured.select("source", F.isnull("source").alias("unnamed")).distinct()
    schedules = F.array(*[F.lit(list(schedule)) for schedule in CURRICULUM])
    ranked = with_row_index(sources, ["unnamed", "source"], "rank")
    schedule = F.get(schedules, (F.col("rank") % len(CURRICULUM)).cast("int"))
    return mixing.plan_mixture(
        measured, ranked.select("source", schedule.alias("schedule"))
    )


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words sampled from each document, ordered by its first position in training."""
    plan = plan_curriculum(read_table(spark, source, "documents"))
    positions = [
        "get(readings, 0).position AS first_position",
        "get(readings, 1).position AS second_position",
    ]
    mixture_df = plan.selectExpr(
        "doc_id", "size", "source_size", "target", "taken", "source", *positions
    )
    return mixture_df.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model trained on all other documents."""
    return language_model.score_documents(read_table(spark, source, "documents"))


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality filter result and the main statistics behind it."""
    scored_df = quality.score_quality(read_table(spark, source, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality", "votes"
    )


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the licences each document mentions. The base columns cover only the three most common names."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    common_ids = [TEMPLATES.index(template) for template in COMMON_NAMES]
    scanned = licenses.scan_licenses(read_table(spark, source, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["template"].isin(common_ids))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels(F.col("base")).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token training sequences."""
    sequences = packing.pack_documents(
        read_table(spark, source, "documents"), tokenizer_file(TRAINING_TOKENIZER)
    )
    return packing.list_pieces(sequences).drop("token_ids")


def repeated_span_summary(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a SHA-256 digest of the deduplicated text."""
    return repeated_spans.find_repeated_spans(
        read_table(spark, source, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. Path templates are learned from the fetched page content."""
    return classify_urls(
        read_table(spark, source, "pages"), looks_like_spam(F.col("html")), URL_RULES
    )


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to its connected component of near duplicates."""
    components = jaccard_join.find_near_duplicates(
        read_table(spark, source, "documents")
    )
    return components.select("doc_id", "n_shingles", "component_id", "component_size")
