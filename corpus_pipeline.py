"""Build training sequences from raw documents: filter, deduplicate, remove repeated spans, mix and pack."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import jaccard_join, mixing, packing, quality, repeated_spans
from tillhouse.llm.corpus import read_table, tokenizer_file
from tillhouse.llm.queries import TRAINING_TOKENIZER, plan_curriculum
from tillhouse.scratch import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return quality.drop_low_quality(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group. Empty texts are retained."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans found in a lower-id document and recompute ``n_chars``. Drop documents emptied by the removal."""
    deduped_df = repeated_spans.remove_repeated_spans(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort documents into training order. Documents sampled twice appear twice; those with no words are dropped."""
    return mixing.arrange_documents(docs, plan_curriculum(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences in storage order and return the pieces with their token ids."""
    storage_order = [
        F.input_file_name(),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]
    return packing.list_pieces(
        packing.pack_documents(
            docs, tokenizer_file(TRAINING_TOKENIZER), order=storage_order
        )
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    workspace = Workspace(spark)
    for _, stage in STAGES:
        docs = workspace.store_and_release(stage(spark, docs, sf_dir))
    return docs
