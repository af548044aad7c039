"""Graph analysis of receipts linked by returns and customers linked by loyalty cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import decimals_to_double, sum_columns
from tillhouse.functions.text import filled, is_non_empty
from tillhouse.operators.graph import connected_components, find_roots
from tillhouse.operators.skew import allow_skew_split
from tillhouse.scratch import materialize
from tillhouse.sources.feed_layouts import HEADERS, RECEIPT_KEY
from tillhouse.sources.feeds import open_feeds


def return_chain_roots(spark: SparkSession, source: str) -> DataFrame:
    """Trace every return through its chain of exchanges to the original sale.

    The status is ``resolved`` if the chain ends at a sale, ``missing`` if it ends at a transaction number with no
    header, or ``cycle`` if it loops.
    """
    headers = open_feeds(spark, source).current(
        HEADERS,
        RECEIPT_KEY,
        "st_transaction_date",
        "st_flag_return",
        "st_trans_num_return",
    )
    parent = F.when(F.col("st_flag_return") == 1, filled("st_trans_num_return"))
    receipts = materialize(
        headers.select(RECEIPT_KEY, "st_transaction_date", parent).toDF(
            "node", "date", "parent"
        )
    )
    returns = receipts.filter("parent IS NOT NULL")
    sales = receipts.filter("parent IS NULL").selectExpr(
        "node AS root", "date AS sale_date"
    )
    returns_with_roots = returns.join(find_roots(returns), "node").join(
        sales, "root", "left"
    )
    return returns_with_roots.selectExpr(
        f"node AS {RECEIPT_KEY}",
        "CASE WHEN root IS NULL THEN 'cycle' WHEN sale_date IS NULL THEN 'missing' ELSE 'resolved' END AS status",
        "root AS root_transaction_number",
        "depth",
        "CAST(datediff(date, sale_date) AS bigint) AS days_since_sale",
    )


def customer_card_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group customers into connected components by shared loyalty cards, and sum each group's net sales."""
    headers = open_feeds(spark, source).current(
        HEADERS, "st_customer_id", "loyalty_card", exact=["st_net_price"]
    )
    customer_sales = materialize(
        headers.filter(is_non_empty("st_customer_id"))
        .groupBy(
            F.col("st_customer_id").alias("node"), filled("loyalty_card").alias("card")
        )
        .agg(*sum_columns(net_sales="st_net_price"))
    )
    # Linking a card's users to its lowest customer ID connects them all with one edge each.
    card_sales = customer_sales.filter("card IS NOT NULL")
    representatives = card_sales.groupBy("card").agg(F.min("node").alias("neighbour"))
    components = connected_components(
        card_sales.join(allow_skew_split(representatives), "card")
    )

    # All users of a card are in the same group, so count it only for its representative to avoid double counting.
    contributions = customer_sales.unionByName(
        representatives.selectExpr("neighbour AS node", "1 AS cards"),
        allowMissingColumns=True,
    )
    customers = materialize(
        contributions.groupBy("node")
        .agg(F.count("cards").alias("cards"), *sum_columns(net_sales="net_sales"))
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    groups = customers.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_customers"),
        *sum_columns(group_cards="cards", group_net_sales="net_sales"),
    )
    members = customers.selectExpr("node AS st_customer_id", "component")
    return decimals_to_double(
        members.join(allow_skew_split(groups), "component").drop("component")
    )
