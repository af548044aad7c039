"""Test digests and distances against a Python reference, and check that they separate edits from unrelated text."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_corpus_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tests.support.frames import row_counts, create_df
from tillhouse.llm import fingerprints
from tillhouse.llm.fingerprints import (
    MAX_DISTANCE,
    difference,
    compute_digest,
    fingerprint_documents,
    digest_similarity,
)


def bucket_codes(fingerprint):
    return [
        byte >> shift & 3
        for byte in bytes.fromhex(fingerprint)[3:]
        for shift in (6, 4, 2, 0)
    ]


def reference_distance(left, right):
    diffs = [
        abs(int(left[field], 16) - int(right[field], 16))
        for field in (slice(2, 4), 4, 5)
    ]
    header_distance = (left[:2] != right[:2]) + sum(
        12 * diff - 11 for diff in diffs if diff
    )
    body_distance = sum(
        (0, 1, 2, 6)[abs(a - b)]
        for a, b in zip(bucket_codes(left), bucket_codes(right))
    )
    return min(header_distance + body_distance, MAX_DISTANCE)


def test_bucket_codes_match_triplet_count_quartiles_for_long_text():
    data = generate_text(3000, 0).encode()
    padded, counts = bytes(4) + data, [0] * 128
    for pair, (multiplier,) in zip(
        combinations(range(4), 2), fingerprints._MULTIPLIERS.tolist()
    ):
        for start in range(len(data)):
            triplet = sum(padded[start + offset] << 8 * offset for offset in (*pair, 4))
            counts[triplet * multiplier % 2**64 >> 57] += 1
    quartiles = sorted(counts)[31:96:32]
    assert bucket_codes(compute_digest(data)) == [
        sum(count > quartile for quartile in quartiles) for count in counts
    ]


def test_computes_digest_for_every_row(spark):
    rows = edge_case_rows()
    actual = row_counts(
        fingerprint_documents(create_corpus_df(spark, rows)), "doc_id", "fingerprint"
    )
    assert actual == Counter(
        (doc_id, compute_digest((text or "").encode())) for doc_id, text in rows
    )
    assert {len(fingerprint) for _, fingerprint in actual} == {70}
    assert fingerprint_documents(create_corpus_df(spark, [])).count() == 0


def test_distances_are_exact_symmetric_and_bounded(spark):
    rng = random.Random(0)
    digests = [
        compute_digest(
            replace_random_words(generate_text(200, seed % 3), seed, seed).encode()
        )
        for seed in range(12)
    ]
    digests += [compute_digest(b""), rng.randbytes(35).hex()]
    pairs = [(left, right) for left in digests for right in digests]
    pairs_df = create_df(
        spark, "one string, other string", [*pairs, (None, digests[0])]
    )
    expected = Counter(
        [
            *((*pair, reference_distance(*pair)) for pair in pairs),
            (None, digests[0], None),
        ]
    )
    assert (
        row_counts(pairs_df.select("*", difference(F.col("one"), F.col("other"))))
        == expected
    )


def test_similarity_decreases_with_more_edits(spark):
    def generate_variants(seed):
        text = generate_text(400, seed)
        return [
            text,
            replace_random_words(text, 4, seed),
            replace_random_words(text, 120, seed),
            generate_text(400, seed).upper(),
        ]

    digests = [
        tuple(compute_digest(text.encode()) for text in generate_variants(seed))
        for seed in range(20)
    ]
    df = create_df(
        spark, "own string, light string, heavy string, other string", digests
    )
    for identical, light_edit, heavy_edit, unrelated in df.select(
        [digest_similarity(df.own, df[name]) for name in df.columns]
    ).collect():
        assert 1 == identical > light_edit > heavy_edit > unrelated >= 0
