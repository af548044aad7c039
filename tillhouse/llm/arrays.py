"""NumPy helpers for the texts that one task holds."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"
BATCH_BYTES = 4 << 20


def bounded_batches(
    batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of ``text``, plus at most one long document."""
    for batch in batches:
        filled = (
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1] // size
        )
        for start, end in zip(*find_runs(filled)):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these ``lengths`` start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The members of all ranges ``[start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the stretches of equal neighbours."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    edges = np.flatnonzero(is_edge)
    return edges[:-1], edges[1:]


def flatten(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of binary ``texts`` and the offsets of the texts among them."""
    wide = texts.cast(pa.large_binary())
    chunks = wide.chunks if isinstance(wide, pa.ChunkedArray) else [wide]
    _, offsets, data = pa.concat_arrays(
        [pa.array([], pa.large_binary()), *chunks]
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``flatten``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
) -> tuple[pa.Array, np.ndarray]:
    """The words of binary ``texts``, with A-Z in lower case, and the offsets of the texts among the words."""
    gap, values = separators[:1], texts.to_pylist()
    joined = gap.join([b"", *values, b""]).lower()
    in_word = np.frombuffer(
        joined.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[0::2], edges[1::2]
    words = unflatten(
        joined.translate(None, separators), lengths_to_offsets(ends - starts)
    )
    return words, np.searchsorted(
        starts, lengths_to_offsets([len(value) + 1 for value in values])
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each binary value."""
    encoded = values.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    return hashes[encoded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one. The constants are those of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(words: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """For each word hash, a hash of the ``length`` words that end there; of fewer at the start of a text."""
    firsts = offsets[:-1][np.diff(offsets) > 0]
    grams = words
    for _ in range(length - 1):
        before = np.roll(mix64(grams), 1)
        before[firsts] = 0
        grams = before + words
    return grams
