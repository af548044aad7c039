"""Test deduplication, schema, ranking, graph and basket operators against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.types import StructType

from tests.support.frames import row_counts, create_df
from tillhouse.operators import duplicates
from tillhouse.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from tillhouse.operators.graph import connected_components, find_roots
from tillhouse.operators.ranking import with_row_index
from tillhouse.operators.schema import SchemaMismatch, conform_to_schema


def test_max_row_per_key_compares_columns_in_order_with_nulls_lowest(spark):
    df = create_df(
        spark,
        "k int, a string, b int",
        [(1, "", 1), (1, None, 9), (None, "Z", 1), (None, "a", None)],
    )
    assert set(row_counts(duplicates.max_row_per_key(df, ["k"], ["a", "b"]))) == {
        (1, "", 1),
        (None, "a", None),
    }


def test_repeat_rows_and_count_duplicates_round_trip(spark):
    counted_rows = {("a", 1), ("b", 10_000), ("c", 10_001), (None, 25_000)}
    repeated_df = duplicates.repeat_rows(
        create_df(spark, "v string, n bigint", [*counted_rows, ("none", 0)]), "n"
    )
    assert (
        set(row_counts(duplicates.count_duplicates(repeated_df, "n"))) == counted_rows
    )


def test_rows_are_distinct_when_any_field_differs(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a|", ""),
        ("a", "|"),
        ("ab", "c"),
        ("a", "bc"),
        *[("A", "")] * 3,
    ]
    assert tuple(
        duplicates.summarize_duplicates(
            create_df(spark, "x string, y string", rows)
        ).first()
    ) == (10, 8, 1, 3)


def test_multiset_difference_counts_duplicates(spark):
    left_df = create_df(spark, "v string", [("same",), ("more",), ("more",), (None,)])
    right_df = create_df(spark, "v string", [("more",), ("same",), ("new",), (None,)])
    assert set(
        row_counts(duplicates.multiset_difference(left_df, right_df, "l", "r"))
    ) == {("more", 2, 1), ("new", 0, 1)}


def test_fills_blanks_with_group_maximum(spark):
    rows = [
        (1, ""),
        (1, None),
        (1, "A"),
        (1, "B"),
        (2, ""),
        (2, None),
        (None, ""),
        (None, "C"),
    ]
    filled_df = duplicates.fill_blanks_from_group(
        create_df(spark, "k int, v string", rows), ["k"], ["v"]
    )
    assert row_counts(filled_df, "k", "v") == {
        (1, "B"): 3,
        (1, "A"): 1,
        (2, ""): 1,
        (2, None): 1,
        (None, "C"): 2,
    }


@pytest.mark.parametrize(
    "declared, permission, expected",
    [
        ("b string, a int, c date", "allow_missing", ("7", 1, None)),
        ("a int", "allow_undeclared", (1,)),
        ("a int, b bigint", "allow_casts", (1, 7)),
    ],
)
def test_schema_mismatch_raises_unless_explicitly_allowed(
    spark, declared, permission, expected
):
    df = create_df(spark, "a int, b string", [(1, "7")])
    schema = StructType.fromDDL(declared)
    with pytest.raises(SchemaMismatch):
        conform_to_schema(df, schema)
    assert row_counts(conform_to_schema(df, schema, **{permission: True})) == {
        expected: 1
    }


def test_row_index_is_contiguous_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(i * 7 % 5, f"n{i}") for i in range(300)]
    indexed_df = with_row_index(
        create_df(spark, "a int, b string", rows), ["a", "b"], "position"
    )
    assert set(row_counts(indexed_df)) == {
        (*row, position) for position, row in enumerate(sorted(rows))
    }


@pytest.mark.parametrize("length", [0, 3, 4, 70])
def test_find_roots_resolves_chains_and_returns_null_for_cycles(spark, length):
    parents = {f"c{n + 1}": f"c{n}" for n in range(length)}
    parents |= {
        "self": "self",
        "x": "y",
        "y": "z",
        "z": "x",
        "tail": "x",
        "longer tail": "tail",
    }
    roots_df = find_roots(
        create_df(spark, "node string, parent string", parents.items())
    )
    expected = [
        (node, "c0", int(node[1:])) if node[0] == "c" else (node, None, None)
        for node in parents
    ]
    assert row_counts(roots_df, "node", "root", "depth") == Counter(expected)


def test_connected_components_on_chains_stars_and_random_edges(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(range(80)),
        *((100, leaf) for leaf in range(101, 160)),
        (7, 8),
        (8, 7),
        (500, 500),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(300, 400)) for _ in range(110)]
    expected: list[set[int]] = []
    for edge in edges:
        overlapping = [nodes for nodes in expected if nodes & set(edge)]
        expected = [nodes for nodes in expected if nodes not in overlapping] + [
            set(edge).union(*overlapping)
        ]

    actual: dict[int, list[int]] = {}
    for node, component in connected_components(
        create_df(spark, "node int, neighbour int", edges)
    ).collect():
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        sorted(nodes) for nodes in expected if len(nodes) > 1
    )
    assert all(component in members for component, members in actual.items())


def random_baskets(sizes, catalogue_size):
    rng = random.Random(0)
    return [
        sorted(rng.sample([f"p{i}" for i in range(catalogue_size)], size))
        for size in sizes
    ]


def create_baskets_df(spark, baskets):
    rows = [(f"b{i}", item) for i, basket in enumerate(baskets) for item in basket]
    return create_df(spark, "basket string, item string", rows)


@pytest.mark.parametrize("min_baskets", [1, 3, 6])
def test_frequent_pair_counts_are_exact_across_basket_sizes(spark, min_baskets):
    baskets = (
        random_baskets([1, 2, 3, 4] * 25 + [15, 18, 20, 39, 40], 40)
        + [["p1", "p2"]] * 30
        + [["rare"]]
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    assert row_counts(
        find_frequent_pairs(
            create_baskets_df(spark, baskets), min_baskets, block_size=4
        )
    ) == Counter(expected)


def test_frequent_pairs_avoid_pair_explosion_on_large_basket(spark):
    baskets = [[f"p{i}" for i in range(100_000)], ["p1", "p2"], ["p1", "p2", "p3"]]
    assert row_counts(find_frequent_pairs(create_baskets_df(spark, baskets), 3)) == {
        ("p1", "p2", 3, 3, 3): 1
    }


def test_finds_frequent_itemsets_of_every_size(spark):
    baskets = random_baskets([1, 2, 3, 5, 8] * 10, 12) + [["rare"]] * 2
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 9)
        for itemset in combinations(basket, size)
    )
    actual = find_frequent_itemsets(create_baskets_df(spark, baskets), 3).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (list(items), count) for items, count in counts.items() if count >= 3
    )


def test_frequent_itemsets_handle_baskets_with_many_frequent_items(spark):
    catalogue = [f"p{i}" for i in range(1500)]
    baskets = [catalogue, catalogue, ["p1", "p2"], *([item] for item in catalogue)]
    actual = find_frequent_itemsets(create_baskets_df(spark, baskets), 3).collect()
    assert sorted(row["items"] for row in actual) == sorted(
        [["p1", "p2"], *([item] for item in catalogue)]
    )
