"""Detect licence notices by looking up their rarest words in a positional inverted index."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.arrays import bounded_batches, split_words
from tillhouse.llm.corpus import select_binary_text
from tillhouse.llm.license_templates import TEMPLATES, Template

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "template": pa.int32(),
            "label": pa.string(),
            "score": pa.float64(),
        }
    )
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    least_score: float = 0.7,
    drift: int = 4,
) -> DataFrame:
    """Find all occurrences of ``templates`` in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A first pass computes
    the corpus-wide inverse document frequency (IDF) of the template words. Each template is then looked up by the
    rarest word in its key phrases, which every match must contain. For each hit, the postings of the other words
    are intersected by relative position, with a tolerance of ``drift`` words. The score is the matched fraction
    of the template's total IDF. A match must score at least ``least_score`` and contain all key phrases.

    Returns one row per input row, without shuffling texts: ``doc_id``, ``n_words`` and ``matches``. Matches are
    sorted by ``start`` (zero-based word offset) and ``template`` (index into ``templates``), and include ``label``
    and ``score``. Null texts are treated as empty and have no matches. Ids are passed through, so they may be
    null or duplicated. Other columns are ignored.
    """
    texts = select_binary_text(documents)
    vocabulary = sorted(
        {word for template in templates for word in _words(template.text)}
    )
    idf = _inverse_document_frequencies(texts, vocabulary)
    indexed_templates = [
        _Indexed.of(template, vocabulary, idf) for template in templates
    ]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            postings = _Postings(batch["text"], vocabulary)
            matches = [[] for _ in range(len(batch))]
            for template_index, template in enumerate(indexed_templates):
                for row, start, score in template.find(postings, least_score, drift):
                    matches[row].append((start, template_index, template.label, score))
            sorted_matches = pa.array(map(sorted, matches), _MATCHES_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(postings.offsets),
                    "matches": sorted_matches,
                }
            )

    return texts.mapInArrow(
        scan_batches,
        f"doc_id long, n_words long, matches {from_arrow_type(_MATCHES_TYPE).simpleString()}",
    )


class _Postings:
    """A positional index of the vocabulary words in a batch of texts. Positions are relative to the whole batch."""

    def __init__(self, texts: pa.Array, vocabulary: list[bytes]):
        words, self.offsets = split_words(texts, _SEPARATORS)
        word_ids = (
            pc.index_in(words, pa.array(vocabulary, words.type))
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.flatnonzero(word_ids >= 0)
        self._positions = positions[np.argsort(word_ids[positions], kind="stable")]
        self._firsts = np.searchsorted(
            word_ids[self._positions], np.arange(len(vocabulary) + 1)
        )

    def of(self, word_id: int) -> np.ndarray:
        return self._positions[self._firsts[word_id] : self._firsts[word_id + 1]]

    def rows(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def has(
        self, word_id: int, rows: np.ndarray, positions: np.ndarray, drift: int = 0
    ) -> np.ndarray:
        """Return whether each of ``rows`` contains ``word_id`` within ``drift`` words of the given position."""
        start = np.maximum(positions - drift, self.offsets[rows])
        end = np.minimum(positions + drift + 1, self.offsets[rows + 1])
        return np.searchsorted(self.of(word_id), start) < np.searchsorted(
            self.of(word_id), end
        )


@dataclass(frozen=True)
class _Indexed:
    """A template encoded as word ids and IDF weights, with the positions of its key phrases and their rarest word."""

    label: str
    words: list[int]
    weights: np.ndarray
    phrases: list[range]
    rarest: int

    @classmethod
    def of(
        cls, template: Template, vocabulary: list[bytes], idf: np.ndarray
    ) -> "_Indexed":
        words = _words(template.text)
        phrases = [
            _find_phrase_positions(_words(phrase), words)
            for phrase in template.key_phrases or [template.text]
        ]
        word_ids = [vocabulary.index(word) for word in words]
        rarest_pos = max(
            (pos for phrase in phrases for pos in phrase),
            key=lambda pos: idf[word_ids[pos]],
        )
        return cls(template.label, word_ids, idf[word_ids], phrases, rarest_pos)

    def find(
        self, postings: _Postings, least_score: float, drift: int
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the row index, starting word offset and score of each match."""
        hits = postings.of(self.words[self.rarest])
        if not len(hits):
            return
        rows = postings.rows(hits)
        starts = hits - self.rarest
        present = np.array(
            [
                postings.has(word_id, rows, starts + pos, drift)
                for pos, word_id in enumerate(self.words)
            ]
        )
        scores = 1 - (self.weights[:, None] * ~present).sum(axis=0) / self.weights.sum()

        def matches_phrase(phrase: range, shift: int) -> np.ndarray:
            return np.all(
                [
                    postings.has(self.words[pos], rows, starts + pos + shift)
                    for pos in phrase
                ],
                axis=0,
            )

        matched = scores >= least_score
        for phrase in self.phrases:
            shifts = [0] if self.rarest in phrase else range(-drift, drift + 1)
            matched &= np.any(
                [matches_phrase(phrase, shift) for shift in shifts], axis=0
            )
        relative_starts = np.maximum(starts - postings.offsets[rows], 0)
        yield from zip(
            rows[matched].tolist(),
            relative_starts[matched].tolist(),
            scores[matched].tolist(),
        )


def _words(text: str) -> list[bytes]:
    return split_words(pa.array([text.encode()]), _SEPARATORS)[0].to_pylist()


def _find_phrase_positions(phrase: list[bytes], words: list[bytes]) -> range:
    for start in range(len(words)):
        if phrase and words[start : start + len(phrase)] == phrase:
            return range(start, start + len(phrase))
    raise ValueError(
        f"the key phrase {b' '.join(phrase).decode()!r} is not in its template"
    )


def _inverse_document_frequencies(
    texts: DataFrame, vocabulary: list[bytes]
) -> np.ndarray:
    """Compute a smoothed, strictly positive IDF for each vocabulary word.

    Each task emits one document frequency per word, followed by its total document count.
    """

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in bounded_batches(batches):
            postings = _Postings(batch["text"], vocabulary)
            counts[:-1] += [
                len(np.unique(postings.rows(postings.of(word_id))))
                for word_id in range(len(vocabulary))
            ]
            counts[-1] += len(batch)
        yield pa.record_batch({"word": np.arange(len(counts)), "texts": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_documents, "word long, texts long"
    )
    totals = dict(partial_counts.groupBy("word").sum("texts").collect())
    *doc_frequencies, doc_count = (
        totals.get(word_id, 0) for word_id in range(len(vocabulary) + 1)
    )
    return np.log((doc_count + 2) / (np.array(doc_frequencies) + 1))
