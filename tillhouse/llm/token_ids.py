"""Encode batches of text as token IDs, caching the IDs of each distinct word."""

import json
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.arrays import flatten, lengths_to_offsets, unflatten

ID_BYTES = 4
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_START_SPACE = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_IS_ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))
_REMEMBERED_BYTES = 24 << 20
_DECAY_FACTOR = 0.9
_WORDS_PER_CALL = 128


class TextEncoder:
    """Encode text with a ``tokenizers`` definition, without added special tokens, padding or truncation.

    A byte-level tokenizer never merges across the last space or line feed before a word, nor a letter or digit
    with the punctuation after it. Text is split into words at those boundaries and their IDs are cached. The least
    frequently used words are evicted when the cache is full. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._starts_word = _build_word_start_table(json.loads(definition))
        self._ends_word = _build_word_end_table(self._tokenizer)
        self._token_bytes = _token_bytes(self._tokenizer)
        self._words = self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.float32)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token IDs packed as little-endian uint32. ``texts`` must be valid UTF-8 bytes."""
        if not self._starts_word.any():
            return [
                self._encode_in_turn([text]).tobytes() for text in texts.to_pylist()
            ]
        data, offsets = flatten(texts)
        is_boundary = self._safe_cuts(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        _, word_offsets, ids = self._ids_of(unflatten(data, boundaries)).buffers()
        return unflatten(
            ids,
            np.frombuffer(word_offsets, np.int64)[np.searchsorted(boundaries, offsets)],
        ).to_pylist()

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Flag safe split points: a space or line feed before a word in the same text, or punctuation after a word."""
        mask = np.zeros(len(data) + 1, bool)
        separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        mask[separators] = self._starts_word[data[separators + 1]]
        mask[offsets - 1] = False
        mask[1:-1] |= _lookup_byte_flags(
            data[:-1], _IS_ALPHANUMERIC
        ) & _lookup_byte_flags(data[1:], self._ends_word)
        return mask

    def _ids_of(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget_rare_words()
        return ids

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and caching any that are missing."""
        # The cache is the larger side, so build the hash table on the input words and probe it with the cache.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[cache_hits]] = cache_hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays([self._ids, self._encode_new(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[cache_indices] += 1
        return cache_indices

    def _forget_rare_words(self) -> None:
        """Evict the 25% of words used by the fewest batches. Decay usage counts so the cache adapts to recent input."""
        top = np.sort(
            np.argsort(-self._uses, kind="stable")[: len(self._uses) * 3 // 4]
        )
        self._words, self._ids, self._uses = (
            self._words.take(top),
            self._ids.take(top),
            self._uses[top] * _DECAY_FACTOR,
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode concatenated words to amortise call overhead, then split the IDs per word by token byte length."""
        data, offsets = flatten(words)
        can_concat = self._safe_cuts(data, offsets)[offsets]
        can_concat[::_WORDS_PER_CALL] = False
        ids = self._encode_in_turn(unflatten(data, offsets[~can_concat]).to_pylist())
        return unflatten(
            ids,
            ID_BYTES
            * np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets),
        )

    def _encode_in_turn(self, texts: list[bytes]) -> np.ndarray:
        """Encode texts one at a time to stay on the task's core, using the batch API to skip character offsets."""
        encoded = (
            self._tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
            for text in texts
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in encoded),
            f"<u{ID_BYTES}",
        )


def _lookup_byte_flags(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length by ID, assuming the vocabulary represents each byte as one character."""
    lengths = {index: len(token) for token, index in tokenizer.get_vocab().items()}
    lengths |= {
        index: len(token.content.encode())
        for index, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _build_word_start_table(definition: dict) -> np.ndarray:
    """Build a per-byte lookup of whether text can be split before a space or line feed preceding that byte."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    can_split = (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in added_tokens
        )
    )
    starts_word = np.full(256, bool(can_split))
    starts_word[
        [*_MAY_START_SPACE, *(token["content"].encode()[0] for token in added_tokens)]
    ] = False
    return starts_word


def _build_word_end_table(tokenizer: Tokenizer) -> bytes:
    """Build a per-byte lookup of whether text can be split between a letter or digit and that byte.

    Never split inside an added token, or before an underscore, which stops one from matching as a single word.
    """
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    delimiters = set(string.punctuation).difference("_", *added_tokens)
    return bytes(chr(byte) in delimiters for byte in range(256))
