"""Cluster branches by transaction time of day and day of week."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import is_non_empty
from tillhouse.operators.ranking import with_row_index
from tillhouse.scratch import materialize_with_metrics
from tillhouse.sources.feed_layouts import HEADERS
from tillhouse.sources.feeds import open_feeds

# Maps each branch profile feature to the SQL predicate for the receipts it counts.
SHARE_FEATURES = {
    "morning_share": "hour(sold_at) < 11",
    "evening_share": "hour(sold_at) >= 17",
    "weekend_share": "weekday(sold_at) >= 5",
}
# Stop once an iteration reduces the cost by less than this fraction.
CONVERGENCE_TOLERANCE = 0.005

Centroid = tuple[float, ...]


def branch_segments(
    spark: SparkSession, source: str, *, segments: int = 4
) -> DataFrame:
    """Cluster branches by their share of morning, evening and weekend receipts.

    k-means is initialised from equal-frequency buckets of the morning share. The cost never increases, so the
    result is at least as compact as those buckets, and it does not depend on a random seed.
    """
    headers = open_feeds(spark, source).current(HEADERS, "st_branch_id", "sold_at")
    shares = [
        F.expr(f"count_if({predicate}) / count(*) AS {name}")
        for name, predicate in SHARE_FEATURES.items()
    ]
    profiles, metrics = materialize_with_metrics(
        headers.filter(is_non_empty("st_branch_id"))
        .groupBy("st_branch_id")
        .agg(F.count("*").alias("receipts"), *shares),
        branches=F.count("*"),
    )
    if not metrics["branches"]:
        return profiles.withColumn("segment", F.lit(0).cast("bigint"))
    ranked = with_row_index(profiles, ["morning_share", "st_branch_id"], "position")
    initial_assignments = ranked.withColumn(
        "segment", F.expr(f"{segments} * position div {metrics['branches']}")
    )
    return _run_kmeans(profiles, initial_assignments, segments)


def _run_kmeans(
    profiles: DataFrame, initial_assignments: DataFrame, segments: int
) -> DataFrame:
    """Run Lloyd's algorithm, reinitialising an empty cluster at the profile farthest from its nearest centroid."""
    centroids, cost = _compute_centroids_and_cost(initial_assignments)
    while True:
        assignments = profiles.withColumn(
            "segment", _nearest_centroid(centroids)["segment"]
        )
        centroids, new_cost = _compute_centroids_and_cost(assignments)
        if len(centroids) < segments and (
            outlier := _find_farthest_profile(profiles, centroids)
        ):
            centroids.append(outlier)
        elif new_cost >= cost * (1 - CONVERGENCE_TOLERANCE):
            return assignments
        cost = new_cost


def _compute_centroids_and_cost(assignments: DataFrame) -> tuple[list[Centroid], float]:
    """Return each segment's centroid and the total within-cluster sum of squares."""
    # When all values are equal, use that value as the mean to avoid floating-point error.
    means = [
        F.expr(f"if(min({name}) = max({name}), min({name}), avg({name})) AS {name}")
        for name in SHARE_FEATURES
    ]
    cost = F.count("*") * sum(F.var_pop(name) for name in SHARE_FEATURES)
    rows = sorted(
        assignments.groupBy("segment").agg(*means, cost.alias("cost")).collect()
    )
    return [tuple(row[name] for name in SHARE_FEATURES) for row in rows], sum(
        row.cost for row in rows
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its index as ``segment``."""
    candidates = []
    for index, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(SHARE_FEATURES, centroid)
        )
        candidates.append(f"struct({distance} AS distance, {index}L AS segment)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _find_farthest_profile(
    profiles: DataFrame, centroids: list[Centroid]
) -> Centroid | None:
    distance = _nearest_centroid(centroids)["distance"]
    row = (
        profiles.filter(distance > 0)
        .orderBy(distance.desc(), *SHARE_FEATURES)
        .select(*SHARE_FEATURES)
        .first()
    )
    return tuple(row) if row else None
