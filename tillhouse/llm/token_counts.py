"""Count unigram model tokens using a trie, so that words with a common prefix share computation."""

import math
from array import array
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import bounded_batches
from tillhouse.llm.corpus import select_binary_text, with_valid_text

WORD_START = "▁"
# Subtracted from the lowest piece score to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0
# Batch size limit in bytes of text. One trie is built per batch.
_TRIE_BYTES = 16 << 20

SuffixTable = Mapping[str, list[tuple[int, float]]]


def read_vocabulary(path: str) -> dict[str, float]:
    """Read the pieces of a SentencePiece model and their log probabilities.

    Unigram models store log probabilities directly. BPE models store only ranks, which are converted using
    Zipf's law; token counts then reflect the most probable segmentation rather than the BPE merge order.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        index
        for index in range(len(model))
        if not any(check(index) for check in special_checks)
    ]
    scores = [model.get_score(index) for index in ids]
    if all(score.is_integer() for score in scores):
        harmonic = sum(1 / rank for rank in range(1, len(ids) + 1))
        scores = [-math.log(rank * harmonic) for rank in range(1, len(ids) + 1)]
    return dict(zip(model.id_to_piece(ids), scores))


def count_tokens(documents: DataFrame, vocabulary: Mapping[str, float]) -> DataFrame:
    """Count the tokens in the most probable segmentation of each text, given each piece's log probability.

    Text is split into pre-tokens at every space, and each is prefixed with ``WORD_START``. Out-of-vocabulary
    characters count as one token per UTF-8 byte. Ties are broken in favour of the longer final piece.

    Returns one row per input row, without a shuffle: ``doc_id``, ``n_pretokens``, ``n_tokens`` and the
    segmentation's ``log_probability``. All metrics are 0 for null or empty text. IDs are passed through and may
    be null or duplicated. Other columns are ignored.
    """
    if not vocabulary:
        raise ValueError("the vocabulary is empty")
    suffix_table = build_suffix_table(vocabulary)
    unknown_score = min(vocabulary.values()) - UNKNOWN_PENALTY

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, _TRIE_BYTES):
            yield _count_batch(batch, suffix_table, unknown_score)

    texts = select_binary_text(with_valid_text(documents))
    return texts.mapInArrow(
        count_partition,
        "doc_id long, n_pretokens long, n_tokens long, log_probability double",
    )


class PretokenTrie:
    """A trie of distinct pre-tokens, stored in preorder as each node's depth and incoming character.

    Pre-tokens are inserted in sorted order, so each branches from the previous one after their common prefix.
    ``terminals`` holds the index of each pre-token's final node.
    """

    def __init__(self, sorted_pretokens: Iterable[str]):
        self.depths = array("i")
        self.terminals = array("q")
        branches, previous = [], ""
        for pretoken in sorted_pretokens:
            prefix_length = min(len(previous), len(pretoken))
            for depth in range(prefix_length):
                if previous[depth] != pretoken[depth]:
                    prefix_length = depth
                    break
            branches.append(pretoken[prefix_length:])
            self.depths.extend(range(prefix_length + 1, len(pretoken) + 1))
            self.terminals.append(len(self.depths) - 1)
            previous = pretoken
        self.characters = "".join(branches)

    def best_splits(
        self, suffix_table: SuffixTable, unknown_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and token count of each pre-token's best segmentation, using one Viterbi step per node.

        Each piece ending at a node is scored on top of the best segmentation at the ancestor where it starts.
        ``path`` holds each ancestor's score, token count and longest suffix that is a prefix of some piece.
        """
        scores = array("d")
        counts = array("q")
        path = [(0.0, 0, "")]
        neg_inf = -math.inf
        for depth, character in zip(self.depths, self.characters):
            del path[depth:]
            parent_score, parent_count, suffix = path[-1]
            suffix += character
            while (pieces := suffix_table.get(suffix)) is None:
                suffix = suffix[1:]
            best_score, count, length = neg_inf, 0, 0
            for length, score in pieces:
                ancestor = path[-length]
                if ancestor[0] + score > best_score:
                    best_score = ancestor[0] + score
                    count = ancestor[1] + 1
            if length != 1 and parent_score + unknown_score > best_score:
                best_score = parent_score + unknown_score
                count = parent_count + len(character.encode())
            path.append((best_score, count, suffix))
            scores.append(best_score)
            counts.append(count)
        terminals = np.asarray(self.terminals)
        return np.asarray(scores)[terminals], np.asarray(counts)[terminals]


def build_suffix_table(vocabulary: Mapping[str, float]) -> SuffixTable:
    """Map each piece prefix to the (length, score) of its suffixes that are in the vocabulary, longest first."""
    prefixes = {
        piece[:length] for piece in vocabulary for length in range(len(piece) + 1)
    }
    return {
        prefix: [
            (len(prefix) - i, vocabulary[prefix[i:]])
            for i in range(len(prefix))
            if prefix[i:] in vocabulary
        ]
        for prefix in prefixes
    }


def _count_batch(
    batch: pa.RecordBatch, suffix_table: SuffixTable, unknown_score: float
) -> pa.RecordBatch:
    is_empty = pc.binary_length(batch["text"]).to_numpy() == 0
    texts = batch["text"].take(pa.array(np.arange(len(batch)), mask=is_empty))
    pretokens = pc.split_pattern(texts, b" ")
    dict_encoded = pretokens.flatten().dictionary_encode()
    order = pc.sort_indices(dict_encoded.dictionary)
    sorted_words = (
        WORD_START + word.decode()
        for word in dict_encoded.dictionary.take(order).to_pylist()
    )
    indices = np.argsort(order.to_numpy())[dict_encoded.indices.to_numpy()]
    scores, counts = (
        values[indices]
        for values in PretokenTrie(sorted_words).best_splits(
            suffix_table, unknown_score
        )
    )
    lengths = pc.list_value_length(pretokens).fill_null(0).to_numpy().astype(np.int64)
    row_indices = np.repeat(np.arange(len(batch)), lengths)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_pretokens": lengths,
            "n_tokens": np.bincount(row_indices, counts, len(batch)).astype(np.int64),
            "log_probability": np.bincount(row_indices, scores, len(batch)).astype(
                float
            ),
        }
    )
