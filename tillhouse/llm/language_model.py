"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007) trained on the corpus."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import blocks
from tillhouse.llm.arrays import (
    hash_ngrams,
    hash_strings,
    lengths_to_offsets,
    split_words,
)
from tillhouse.operators.schema import union_by_name
from tillhouse.scratch import Workspace, materialize

_ENCODED_SCHEMA = "block long, doc_ids array<long>, counted binary, lengths binary, vocabulary binary, words binary"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_unseen long, n_full_order long, log10_score double"
)


def score_documents(
    documents: DataFrame,
    *,
    counted: Column | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Score each document with leave-one-out n-gram counts from the corpus, or from rows matching ``counted``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A word's score is the count of the n-gram ending
    at it divided by the count of its context. An unseen n-gram scores ``backoff`` times the next lower order's
    score, down to the unigram relative frequency; an unseen word scores ``backoff`` times the relative frequency
    of a word seen once. A document's own n-grams are excluded, since otherwise it would never back off.

    Each order has its own unpruned count table, partitioned by a 64-bit hash. The tables are joined to the
    documents' exploded n-grams as described in ``blocks``, one order at a time to limit disk usage.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_unseen`` (out-of-vocabulary words),
    ``n_full_order`` (words whose highest-order n-gram was seen), the summed ``log10_score`` and ``perplexity``.
    Null or blank texts score 0 with a null perplexity. Duplicate rows count as separate copies, and ids, including
    nulls, are passed through. A null in ``counted`` is treated as false. Other columns are ignored.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    is_counted = F.lit(True) if counted is None else F.coalesce(counted, F.lit(False))
    partitioned = blocks.partition_into_blocks(
        documents, is_counted.alias("counted"), block_bytes=block_bytes
    )

    with Workspace(documents.sparkSession) as workspace:
        encoded = workspace.store_and_release(
            partitioned.groups.applyInArrow(_encode_block, _ENCODED_SCHEMA)
        )
        totals = union_by_name(
            workspace.store_and_release(
                _ngram_totals(encoded, n, partitioned.count)
            ).withColumn("length", F.lit(n))
            for n in range(1, order + 1)
        )
        cogrouped = encoded.groupBy("block").cogroup(totals.groupBy("block"))
        scores = materialize(
            cogrouped.applyInArrow(
                lambda block, counts: _score_block(block, counts, order, backoff),
                _SCORES_SCHEMA,
            )
        )
    return scores.withColumn(
        "perplexity", F.expr("pow(10, try_divide(-log10_score, n_words))")
    )


class _HashedWords:
    """The word hashes of one encoded block."""

    def __init__(self, row: dict):
        self.lengths = blocks.decompress_integers(row["lengths"]).astype(np.int64)
        self.offsets = lengths_to_offsets(self.lengths)
        self.hashes = np.cumsum(blocks.decompress_integers(row["vocabulary"]))[
            blocks.decompress_integers(row["words"])
        ]
        self.document = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.place = np.arange(len(self.hashes)) - self.offsets[self.document]
        self.counted = blocks.decompress_integers(row["counted"]).astype(bool)[
            self.document
        ]

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram end positions, the distinct n-gram keys, and each occurrence's index into the keys.

        Key 0 represents the empty n-gram, whose count is the total word count.
        """
        ends = np.flatnonzero(self.place >= n - 1)
        ngram_hashes = hash_ngrams(self.hashes, self.offsets, n)[ends]
        keys, key_indices = np.unique(
            np.append(ngram_hashes, np.uint64(0)), return_inverse=True
        )
        return ends, keys, key_indices[:-1]

    def counts_elsewhere(self, n: int, totals: np.ndarray) -> np.ndarray:
        """Return the count of the n-gram ending at each word, excluding occurrences in the same document."""
        ends, _, key_indices = self.ngrams(n)
        _, pair_indices, pair_counts = np.unique(
            self.document[ends] << 32 | key_indices,
            return_inverse=True,
            return_counts=True,
        )
        counts = np.zeros(len(self.hashes), np.int64)
        counts[ends] = (
            totals[key_indices] - pair_counts[pair_indices] * self.counted[ends]
        )
        return counts

    def sum_by_document(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.document, values, len(self.lengths)).astype(np.float64)


def _encode_block(block: pa.Table) -> pa.Table:
    words, offsets = split_words(block["text"])
    vocabulary, word_ids = np.unique(hash_strings(words), return_inverse=True)
    return pa.table(
        {
            "block": block["block"][:1],
            "doc_ids": pa.array([block["doc_id"].to_pylist()], pa.list_(pa.int64())),
            "counted": [blocks.compress_integers(block["counted"].to_numpy())],
            "lengths": [blocks.compress_integers(np.diff(offsets))],
            "vocabulary": [
                blocks.compress_integers(np.diff(vocabulary, prepend=np.uint64(0)))
            ],
            "words": [blocks.compress_integers(word_ids)],
        }
    )


def _ngram_totals(encoded: DataFrame, n: int, block_count: int) -> DataFrame:
    def count_ngrams(batches):
        for batch in batches:
            for row in batch.to_pylist():
                words = _HashedWords(row)
                ends, keys, key_indices = words.ngrams(n)
                counts = np.bincount(
                    key_indices[words.counted[ends]], minlength=len(keys)
                )
                counts[0] = words.counted.sum()
                yield from blocks.build_cells(
                    row["block"], keys, counts, block_count
                ).to_batches()

    return blocks.compute_corpus_totals(
        encoded.drop("doc_ids").mapInArrow(count_ngrams, blocks.CELLS_SCHEMA),
        block_count,
    )


def _score_block(
    block: pa.Table, totals: pa.Table, order: int, backoff: float
) -> pa.Table:
    (row,) = block.to_pylist()
    words = _HashedWords(row)

    def read_ngram_totals(n: int) -> np.ndarray:
        return blocks.read_totals(totals.filter(pc.equal(totals["length"], n)))

    unigram_totals = read_ngram_totals(1)
    total_words = np.maximum(
        unigram_totals[0] - words.lengths[words.document] * words.counted, 1
    )
    counts = words.counts_elsewhere(1, unigram_totals)
    is_unseen = counts == 0
    scores = np.where(is_unseen, backoff, counts) / total_words
    for n in range(2, order + 1):
        context_counts = np.maximum(np.roll(counts, 1), 1)
        counts = words.counts_elsewhere(n, read_ngram_totals(n))
        scores[words.place >= n - 1] *= backoff
        scores = np.where(counts > 0, counts / context_counts, scores)
    return pa.table(
        {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "n_words": words.lengths,
            "n_unseen": words.sum_by_document(is_unseen).astype(np.int64),
            "n_full_order": words.sum_by_document(counts > 0).astype(np.int64),
            "log10_score": words.sum_by_document(np.log10(scores)),
        }
    )
