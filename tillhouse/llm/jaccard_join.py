"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

Prefix filtering: with shingles sorted by ascending document frequency, two similar sets must share a shingle in
their *prefixes*. Sets with the same size and prefix form a *group*, and candidates are generated per group rather
than per document (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).

Candidate pairs are never materialized. Each prefix shingle uses one of its group ids as a bucket key (``home``),
and each set is replicated to the buckets of its prefix, so every candidate pair shares a bucket. Within a bucket,
``set_linking`` filters and verifies the candidates and emits one edge per member. Large buckets are split into
*tiles* of bounded size, and the bucket's representative set, the *pivot*, is replicated to every tile. Sets that
connect to the pivot within their tile need no further comparison with each other, so a large cluster of near
duplicates takes linear time. Only the remaining sets are compared against all tiles.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import blocks
from tillhouse.llm.arrays import (
    hash_ngrams,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    split_words,
)
from tillhouse.llm.corpus import wrap_with_row_key, row_key
from tillhouse.llm.set_linking import link_sets
from tillhouse.operators.graph import connected_components
from tillhouse.operators.skew import allow_skew_split
from tillhouse.scratch import Workspace, materialize

_PROFILES_SCHEMA = "row_key string, doc_id long, size long, set_id string, prefix array<long>, shared binary"
_TILE_SETS = 512
_TILE_SHINGLES = 1 << 20


def find_near_duplicates(
    documents: DataFrame,
    *,
    words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A shingle is ``words`` consecutive words, or the
    whole text if it is shorter, and is identified by a 64-bit hash. Null or blank texts have no shingles and
    never match.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component, null if all are null), ``component_size`` in rows, ``row_key``, and ``is_first``, which flags the
    component's first row. Matching uses only the text, not the id. Null ids sort last, ties are broken by the
    smaller row key, and identical rows get the same result. Other columns only affect the row key.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "words must be at least 1, and threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    with Workspace(documents.sparkSession) as workspace:
        profiles = workspace.store_and_release(
            _build_profiles(documents, words, ratio, block_bytes)
        )
        components = connected_components(
            _build_edges(profiles, ratio, workspace)
        ).withColumnRenamed("node", "set_id")
        members = profiles.join(components, "set_id", "left").select(
            "row_key",
            "doc_id",
            "size",
            F.coalesce("component", "set_id").alias("component"),
        )
        members = workspace.store(members)
        component_stats = members.groupBy("component").agg(
            F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key")).alias("first"),
            F.count("*").alias("members"),
        )
        return materialize(
            members.join(allow_skew_split(component_stats), "component").selectExpr(
                "doc_id",
                "size AS n_shingles",
                "first.doc_id AS component_id",
                "members AS component_size",
                "row_key",
                "row_key = first.row_key AS is_first",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, *, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate to one copy of the first row of each ``find_near_duplicates`` component, keeping all columns."""
    first_keys = (
        find_near_duplicates(documents, words=words, threshold=threshold)
        .filter("is_first")
        .select("row_key")
    )
    return (
        wrap_with_row_key(documents)
        .dropDuplicates(["row_key"])
        .join(first_keys.distinct(), "row_key")
        .select("document.*")
    )


def _build_profiles(
    documents: DataFrame, words: int, ratio: Fraction, block_bytes: int
) -> DataFrame:
    partitioned = blocks.partition_into_blocks(
        documents, row_key(documents), block_bytes=block_bytes
    )
    block_count = partitioned.count

    def count_shingles(block: pa.Table) -> pa.Table:
        shingles, _, shingle_indices = _shingle_sets(block, words)
        return blocks.build_cells(
            block["block"][0].as_py(),
            shingles,
            np.bincount(shingle_indices),
            block_count,
        )

    totals = blocks.compute_corpus_totals(
        partitioned.groups.applyInArrow(count_shingles, blocks.CELLS_SCHEMA),
        block_count,
    )
    return partitioned.groups.cogroup(totals.groupBy("block")).applyInArrow(
        lambda block, block_totals: _profile_block(
            block, blocks.read_totals(block_totals), words, ratio
        ),
        _PROFILES_SCHEMA,
    )


def _shingle_sets(
    block: pa.Table, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingles, then its distinct (row index, shingle index) pairs as two arrays."""
    tokens, offsets = split_words(block["text"])
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - words + 1, lengths > 0)
    ngram_hashes = hash_ngrams(hash_strings(tokens), offsets, words)[
        concat_ranges(offsets[1:] - counts, counts)
    ]
    shingles, shingle_indices = np.unique(ngram_hashes, return_inverse=True)
    pairs = np.sort(np.repeat(np.arange(len(counts)), counts) << 32 | shingle_indices)
    return shingles, *np.divmod(pairs[find_runs(pairs)[0]], 1 << 32)


def _profile_block(
    block: pa.Table, doc_frequencies: np.ndarray, words: int, ratio: Fraction
) -> pa.Table:
    """Build each row's prefix and shingle set, excluding shingles unique to that row.

    Unique shingles sort first and count towards the prefix length, but can never match.
    """
    shingles, row_indices, shingle_indices = _shingle_sets(block, words)
    frequency_order = np.argsort(doc_frequencies, kind="stable")
    rank = np.empty_like(frequency_order)
    rank[frequency_order] = np.arange(len(rank))
    ordered = shingles[
        frequency_order[np.sort(row_indices << 32 | rank[shingle_indices]) & 0xFFFFFFFF]
    ].view(np.int64)

    sizes = np.bincount(row_indices, minlength=len(block))
    singleton_counts = np.bincount(
        row_indices[doc_frequencies[shingle_indices] == 1], minlength=len(block)
    )
    min_overlap = -(-sizes * ratio.numerator // ratio.denominator)
    prefix_sizes = np.minimum(sizes - min_overlap + 1, sizes)
    offsets = lengths_to_offsets(sizes)

    set_ids = block["row_key"].to_pylist()
    prefixes = [None] * len(block)
    shared = [None] * len(block)
    for index in np.flatnonzero(singleton_counts < prefix_sizes):
        row_shingles = ordered[offsets[index] : offsets[index + 1]]
        set_ids[index] = xxhash.xxh3_128_hexdigest(row_shingles)
        prefixes[index] = row_shingles[singleton_counts[index] : prefix_sizes[index]]
        shared[index] = row_shingles[singleton_counts[index] :].tobytes()
    return pa.table(
        {
            "row_key": block["row_key"],
            "doc_id": block["doc_id"],
            "size": sizes,
            "set_id": set_ids,
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "shared": pa.array(shared, pa.binary()),
        }
    )


def _build_edges(
    profiles: DataFrame, ratio: Fraction, workspace: Workspace
) -> DataFrame:
    """Return enough (``node``, ``neighbour``) edges between set ids to span each similarity graph component."""
    candidates = profiles.filter("prefix IS NOT NULL").withColumn(
        "group_id", _group_id(ratio)
    )
    assignments = workspace.store_and_release(_assign_buckets(candidates, ratio))
    sets = candidates.selectExpr(
        "set_id", "group_id", "size", "size(prefix) AS prefix_size", "shared"
    )
    sets = workspace.store_and_release(
        sets.join(assignments, "group_id", "left_semi").dropDuplicates(["set_id"])
    )
    buckets, metrics = workspace.store_and_measure(
        assignments.groupBy("home").agg(
            _tile_count(F.sum("sets"), F.sum(F.col("sets") * F.col("size"))).alias(
                "tiles"
            ),
            F.expr("min(if(group_id = home, first_set, NULL)) AS pivot"),
        ),
        most_tiles=F.max("tiles"),
    )
    members = sets.join(
        assignments.select("group_id", "home").join(buckets, "home"), "group_id"
    )

    tile_sql = "array(pmod(xxhash64(set_id), tiles))"
    tile = F.expr(f"explode(if(set_id = pivot, sequence(0, tiles - 1), {tile_sql}))")
    edges = workspace.store_and_release(
        _link_tiles(members.withColumns({"tile": tile, "probes": F.lit(True)}), ratio)
    )
    if (metrics["most_tiles"] or 0) > 1:
        unmatched = (
            edges.join(buckets.filter("tiles > 1"), "home")
            .filter("root <> pivot")
            .select("home", "tiles", "set_id")
        )
        unmatched = workspace.store_and_release(unmatched.join(sets, "set_id"))
        bands = workspace.store(
            unmatched.groupBy("home").agg(
                _tile_count(F.count("*"), F.sum("size")).alias("bands")
            )
        )
        # Split sets not connected to the pivot into bands. Each (band, tile) pair gets one cell: band * tiles + tile.
        first_cell = "pmod(xxhash64(set_id), bands) * tiles"
        probe_side = unmatched.join(bands, "home").withColumns(
            {
                "tile": F.expr(
                    f"explode(sequence({first_cell}, {first_cell} + tiles - 1))"
                ),
                "probes": F.lit(True),
            }
        )
        build_side = members.join(bands, "home").withColumns(
            {
                "tile": F.expr(
                    f"explode(sequence({tile_sql}[0], bands * tiles - 1, tiles))"
                ),
                "probes": F.lit(False),
            }
        )
        cells = probe_side.unionByName(build_side, allowMissingColumns=True)
        edges = edges.union(
            workspace.store_and_release(
                _link_tiles(cells, ratio).filter("set_id <> root")
            )
        )
    return edges.selectExpr("set_id AS node", "root AS neighbour")


def _group_id(ratio: Fraction) -> Column:
    """Hash size and prefix, with the singleton shingle fraction in the high bits so lower ids are better pivots."""
    singleton_fraction = f"greatest(0, {float(1 - ratio)} - (size(prefix) - 1) / size)"
    return F.expr(
        f"shiftleft(bigint(127 * {singleton_fraction}), 56) + shiftrightunsigned(xxhash64(size, prefix), 8)"
    )


def _assign_buckets(candidates: DataFrame, ratio: Fraction) -> DataFrame:
    """Return one row per group and bucket (``home``) in which the group may have a match.

    Applies a positional filter: two sets can only overlap in the suffix (``rest``) starting at their first common
    shingle. The smaller set's suffix must be long enough to match a set of its own size, and the larger set's to
    match the smallest such set. This prunes documents that only have a lot of boilerplate in common.
    """
    groups = candidates.groupBy("group_id", "size", "prefix").agg(
        F.count_distinct("set_id").alias("sets"), F.min("set_id").alias("first_set")
    )
    # The number of shingles after the prefix is the set's minimum overlap minus one.
    suffix_size = F.expr(
        f"(size * {ratio.numerator} - 1) div {ratio.denominator} + size(prefix) - place"
    )
    postings = groups.select(
        "*", F.posexplode("prefix").alias("place", "shingle")
    ).withColumn("rest", suffix_size)

    def may_match(other_size: Column) -> Column:
        return (
            F.col("rest") * ratio.denominator
            >= (F.col("size") + other_size - F.col("rest")) * ratio.numerator
        )

    may_be_smaller = may_match(F.col("size"))
    buckets = postings.groupBy("shingle").agg(
        F.min(F.when(may_be_smaller, F.col("group_id"))).alias("home"),
        F.min(F.when(may_be_smaller, F.col("size"))).alias("smallest"),
        F.sum("sets").alias("holders"),
    )
    assignments = postings.join(
        allow_skew_split(buckets.filter("holders > 1")), "shingle"
    ).filter(may_match(F.col("smallest")))
    return (
        assignments.select("group_id", "home")
        .distinct()
        .join(groups.drop("prefix"), "group_id")
    )


def _tile_count(set_count: Column, shingle_count: Column) -> Column:
    return F.least(
        F.ceil(F.greatest(set_count / _TILE_SETS, shingle_count / _TILE_SHINGLES)),
        F.ceil(set_count / 2),
    )


def _link_tiles(members: DataFrame, ratio: Fraction) -> DataFrame:
    columns = [
        "home",
        "tile",
        "set_id",
        "size",
        "prefix_size",
        "shared",
        "probes",
        "set_id <=> pivot AS is_pivot",
    ]
    tiles = members.selectExpr(*columns).groupBy("home", "tile")
    return tiles.applyInArrow(
        lambda tile: link_sets(tile, ratio), "home long, set_id string, root string"
    )
