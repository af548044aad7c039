"""Test merge_join, with and without salting, against a nested-loop reference implementation."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.frames import row_counts, create_df
from tillhouse.operators import skew
from tillhouse.operators.joins import drop_blank_matches, fill_unmatched, merge_join
from tillhouse.sources.feed_layouts import LINES, ORDER_LINES, TICKETS
from tillhouse.sources.feeds import open_feeds

LEFT_DDL = "a int, b string, shared string, only_left int"
RIGHT_DDL = "a int, b string, shared string, only_right int"
RESULT_COLUMNS = ("a", "b", "shared", "only_left", "only_right", "matched")


def generate_join_rows(seed, hot_keys):
    rng = random.Random(seed)
    keys = [
        (rng.choice([*range(12), None]), rng.choice(["x", "", None])) for _ in range(40)
    ] + hot_keys * 12
    return [(*key, rng.choice(["p", "q", None]), rng.randrange(2)) for key in keys]


def nested_loop_join(left, right, how):
    def keys_match(lrow, rrow):
        return lrow[:2] == rrow[:2] and None not in lrow[:2]

    rows = [
        (*lrow[:2], lrow[2] if how == "right" else rrow[2], lrow[3], rrow[3], True)
        for lrow in left
        for rrow in right
        if keys_match(lrow, rrow)
    ]
    if how in ("left", "outer"):
        rows += [
            (*lrow, None, False)
            for lrow in left
            if not any(keys_match(lrow, rrow) for rrow in right)
        ]
    if how in ("right", "outer"):
        rows += [
            (*rrow[:3], None, rrow[3], False)
            for rrow in right
            if not any(keys_match(lrow, rrow) for lrow in left)
        ]
    return Counter(rows)


@pytest.mark.parametrize("skewed", [False, True])
@pytest.mark.parametrize("how", ["left", "right", "inner", "all", "outer"])
def test_merge_join_matches_nested_loop_join(spark, setting, how, skewed):
    setting(skew.ROWS_PER_TASK_SETTING, 3)
    left = generate_join_rows(1, [(1, "x"), (2, "x"), (50, "x"), (None, "x")])
    right = generate_join_rows(2, [(1, "x"), (3, ""), (60, "x"), (None, "x")])
    joined_df = merge_join(
        create_df(spark, LEFT_DDL, left),
        create_df(spark, RIGHT_DDL, right),
        ["a", "b"],
        how,
        matched="matched",
        skewed=skewed,
    )
    assert sorted(joined_df.columns) == sorted(RESULT_COLUMNS)
    assert row_counts(joined_df, *RESULT_COLUMNS) == nested_loop_join(left, right, how)


def test_salting_handles_many_hot_keys(spark, setting):
    setting(skew.ROWS_PER_TASK_SETTING, 1)
    hot_rows_df = spark.range(24_000).selectExpr("id div 2 AS key", "id AS value")
    assert skew.find_hot_keys({"right": hot_rows_df.select("key")}).count() == 12_000
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = merge_join(
        spark.range(12_001).toDF("key"), hot_rows_df, "key", skewed=True
    )
    assert row_counts(joined_df) == row_counts(hot_rows_df) + Counter([(12_000, None)])


def test_detects_hot_key_in_highly_compressed_file(spark, source):
    source.add(ORDER_LINES, {})
    table_path = source.folder / f"{ORDER_LINES.name}.parquet"
    pq.write_table(
        pq.read_table(table_path).take([0] * 600_000), table_path / "copies.parquet"
    )
    assert (table_path / "copies.parquet").stat().st_size < 100_000
    assert open_feeds(spark, source.path).skewed(ORDER_LINES)


def test_salting_distributes_hot_key_after_prior_join_on_same_key(spark, setting):
    setting(skew.ROWS_PER_TASK_SETTING, 100)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys_df = spark.range(50).toDF("key")
    skewed_df = spark.range(6000).selectExpr(
        "if(id < 5990, 7, id) AS key", "id AS value"
    )
    joined_df = merge_join(
        merge_join(keys_df, keys_df, "key"), skewed_df, "key", skewed=True
    )
    rows_per_partition = row_counts(joined_df.select(F.spark_partition_id()))
    assert rows_per_partition.total() == 5990 + 49
    assert max(rows_per_partition.values()) < 2000


def test_splits_hot_key_in_join_with_own_aggregate(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(0, 60_000, numPartitions=12).selectExpr(
        "if(id % 100 > 0, 7, id) AS key", "id AS value"
    )
    totals_df = skew.allow_skew_split(skewed_df.groupBy("key").count())
    rows = (
        skewed_df.join(totals_df, "key")
        .select(F.spark_partition_id(), "value", "count")
        .collect()
    )
    assert max(Counter(row[0] for row in rows).values()) < len(rows) / 4


def test_keeps_both_join_keys_when_names_differ(spark):
    left_df = create_df(spark, "code string", [("1",), ("2",)])
    right_df = create_df(spark, "id string", [("1",)])
    assert set(row_counts(merge_join(left_df, right_df, "code", right_on="id"))) == {
        ("1", "1"),
        ("2", None),
    }


@pytest.mark.parametrize(
    "arguments, error",
    [
        ({"on": "a", "how": "cross"}, ValueError),
        ({"on": []}, ValueError),
        ({"on": ["a", "a"]}, ValueError),
        ({"on": "absent"}, ValueError),
        ({"on": ["a", "b"], "right_on": "a"}, ValueError),
        ({"on": "a", "matched": "shared"}, ValueError),
        ({"on": {"a": "a"}}, TypeError),
        ({"on": [1]}, TypeError),
    ],
)
def test_rejects_invalid_join_arguments(spark, arguments, error):
    with pytest.raises(error):
        merge_join(
            create_df(spark, LEFT_DDL, []), create_df(spark, RIGHT_DDL, []), **arguments
        )


def test_distinguishes_matched_nulls_from_unmatched_rows(spark):
    left_df = create_df(spark, "key int", [(1,), (2,), (3,)])
    joined_df = merge_join(
        left_df,
        create_df(spark, "key int, kind string", [(1, "a"), (2, None)]),
        "key",
        matched="matched",
    )
    assert set(
        row_counts(fill_unmatched(joined_df, {"kind": "none"}), "key", "kind")
    ) == {(1, "a"), (2, None), (3, "none")}
    assert set(row_counts(drop_blank_matches(joined_df, "kind"), "key")) == {(1,), (3,)}


def test_feeds_detect_hot_keys(spark, source, setting):
    source.add(LINES, *[{"transaction_number": f"R{i}"} for i in range(60)])
    source.add(ORDER_LINES, *[{"order_id": str(i)} for i in range(60)])
    source.add(
        TICKETS, *[{"transaction_number": "", "order_id": str(i)} for i in range(60)]
    )
    assert not open_feeds(spark, source.path).skewed(TICKETS)
    setting(skew.ROWS_PER_TASK_SETTING, 20)
    feeds = open_feeds(spark, source.path)
    assert feeds.skewed(LINES, TICKETS) and not feeds.skewed(LINES, ORDER_LINES)


def test_unpaid_tickets_are_excluded_from_join_unless_a_line_can_match(
    spark, source, setting
):
    setting(skew.ROWS_PER_TASK_SETTING, 20)
    source.add(
        TICKETS,
        {},
        *[{"transaction_number": "", "order_id": str(i)} for i in range(60)],
    )
    filtered_feeds = open_feeds(spark, source.path).joinable_to(LINES)
    assert filtered_feeds.valid(TICKETS).count() == 1 and not filtered_feeds.skewed(
        TICKETS
    )
    source.add(LINES, {"transaction_number": ""})
    assert (
        open_feeds(spark, source.path).joinable_to(LINES).valid(TICKETS).count() == 61
    )
