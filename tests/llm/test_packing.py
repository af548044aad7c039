"""Test that sequence packing preserves every document's token ids with little padding."""

import os
import string
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from tests.llm.corpora import create_corpus_df, edge_case_rows, generate_text
from tillhouse.llm import packing, token_ids
from tillhouse.llm.corpus import tokenizer_file
from tillhouse.llm.differencing import balance_partitions, pack_windows
from tillhouse.llm.packing import list_pieces, pack_documents
from tillhouse.llm.queries import TRAINING_TOKENIZER
from tillhouse.llm.token_ids import TextEncoder

TEXT_PARTS = [*"  \n\t\r\xa0\u3000\x1c", *"aÉ7.<€", "'s", "<|endoftext|>"]


def ids_to_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


class RecordingEncoder(TextEncoder):
    """Encoder that records all text passed to the tokenizer."""

    tokenised = b""

    def _encode_in_turn(self, texts):
        self.tokenised += b"".join(texts)
        return super()._encode_in_turn(texts)


def assert_same_ids(encoder, tokenizer, texts):
    expected = [
        ids_to_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.binary())) == expected


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(name):
    tokenizer_json = Path(tokenizer_file(name)).read_text()
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=1000, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_PARTS), max_size=12).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    @example(["\n\n", "a"])
    def check(texts):
        expected = [
            ids_to_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.binary())) == expected

    check()


@pytest.mark.parametrize(
    "added", [[], [AddedToken("a.a"), AddedToken("aa", single_word=True)]]
)
def test_splitting_on_punctuation_preserves_token_ids(added):
    tokenizer = Tokenizer.from_file(tokenizer_file(TRAINING_TOKENIZER))
    tokenizer.add_tokens(added)
    encoder = TextEncoder(tokenizer.to_str())
    parts = (
        st.sampled_from(TEXT_PARTS)
        | st.sampled_from(string.punctuation)
        | st.sampled_from(["a", "ll", "7"])
    )

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(st.lists(parts, max_size=12).map("".join), min_size=1, max_size=6))
    @example(["a.a, aa_ aa!", "a", "...", "we'll'7,7<|endoftext|>"])
    def check(texts):
        assert_same_ids(encoder, tokenizer, texts)

    check()


def test_word_is_tokenized_once_regardless_of_trailing_punctuation():
    tokenizer = Tokenizer.from_file(tokenizer_file(TRAINING_TOKENIZER))
    encoder = RecordingEncoder(tokenizer.to_str())
    assert_same_ids(encoder, tokenizer, [" coffee coffee, coffee. coffee? coffee's"])
    assert encoder.tokenised.count(b"coffee") == 1


def test_cache_eviction_retains_frequent_words(monkeypatch):
    monkeypatch.setattr(token_ids, "_REMEMBERED_BYTES", 10_000)
    tokenizer = Tokenizer.from_file(tokenizer_file(TRAINING_TOKENIZER))
    encoder = RecordingEncoder(tokenizer.to_str())
    for seed in range(30):
        assert_same_ids(encoder, tokenizer, [generate_text(100, seed) + " coffee"])
    assert encoder.tokenised.count(b"coffee") == 1
    assert encoder._words.nbytes + encoder._ids.nbytes <= 10_000


def test_tasks_on_same_worker_share_one_encoder(spark, setting, monkeypatch, tmp_path):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", 4 * spark.sparkContext.defaultParallelism)
    log_path = tmp_path / "workers"

    def create_logged_encoder(tokenizer_json):
        with log_path.open("a") as log_file:
            print(os.getpid(), file=log_file)
        return TextEncoder(tokenizer_json)

    monkeypatch.setattr(packing, "TextEncoder", create_logged_encoder)
    docs_df = create_corpus_df(spark, [(i, " a") for i in range(1000)])
    packed_df = pack_documents(docs_df, tokenizer_file(TRAINING_TOKENIZER))
    assert sum(sequence.n_tokens for sequence in packed_df.collect()) == 2000
    assert set(Counter(log_path.read_text().split()).values()) == {1}


def test_differencing_balances_window_loads():
    assert [load for load, _ in balance_partitions([8, 7, 6, 5, 4], 2)] == [14, 16]
    assert [load for load, _ in balance_partitions([8, 7, 6, 5, 4], 3)] == [8, 11, 11]
    assert (
        len(pack_windows([8, 7, 6, 5, 4], 16)) == 2
        and len(pack_windows([8, 7, 6, 5, 4], 15)) == 3
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_packs_each_item_once_within_window_capacity(sizes):
    windows = pack_windows(sizes, 50)
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in window) <= 50 for window in windows)


def test_packs_each_token_once_with_little_padding(spark):
    path = tokenizer_file(TRAINING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    rows = [
        *edge_case_rows(),
        *((i, generate_text(i * 37 % 900, i)) for i in range(200)),
    ]
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )

    actual = Counter()
    sequence_lengths = defaultdict(int)
    for piece in (
        list_pieces(pack_documents(create_corpus_df(spark, rows), path))
        .orderBy("offset")
        .collect()
    ):
        ids = struct.unpack(f"<{piece.length}I", piece.token_ids)
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
        assert (
            piece.ids_crc32 == zlib.crc32(piece.token_ids)
            and piece.offset == sequence_lengths[piece.sequence_id]
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert actual == expected
    assert max(
        sequence_lengths.values()
    ) <= 2048 and expected.total() > 0.97 * 2048 * len(sequence_lengths)


@pytest.mark.parametrize("words, stored", [(0, 1), (2, 16), (3, 4), (15, 16)])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, words, stored):
    docs_df = create_corpus_df(spark, [(1, " a" * words)])
    (sequence,) = pack_documents(
        docs_df, tokenizer_file(TRAINING_TOKENIZER), capacity=16, pad_id=9
    ).collect()
    assert sequence.n_tokens == words + 1
    assert sequence.token_ids[4 * words :] == ids_to_bytes(
        [1] + [9] * (stored - words - 1)
    )


def test_preserves_document_order_across_pools(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = create_corpus_df(spark, [(i, " a" * (i % 5)) for i in range(200)])
    packed_df = pack_documents(
        docs_df,
        tokenizer_file(TRAINING_TOKENIZER),
        capacity=8,
        order=[-F.col("doc_id")],
        pool=6,
    )
    doc_ids = [
        piece.doc_id
        for sequence in sorted(packed_df.collect())
        for piece in sequence.pieces
    ]
    assert len(doc_ids) == 200 and all(
        abs(199 - position - doc_id) < 6 for position, doc_id in enumerate(doc_ids)
    )


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack_documents(
            create_corpus_df(spark, []), tokenizer_file(TRAINING_TOKENIZER)
        ).count()
        == 0
    )
