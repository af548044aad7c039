"""Learn which URL path patterns predict bad pages on each host by building a template tree level by level."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.schema import union_by_name
from tillhouse.operators.skew import allow_skew_split
from tillhouse.scratch import Workspace, materialize


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for building the template tree.

    A segment with fewer than ``least_pages`` pages is treated as variable. Branches are similar if their bad-page
    rates are within ``separation`` standard errors. A parent's rate is the prior for each child, weighted as
    ``smoothing`` labelled pages. ``levels`` is the maximum depth below the host; the last level holds the
    remainder of a longer path.
    """

    least_pages: int = 3
    separation: float = 2.0
    smoothing: float = 4.0
    levels: int = 6


def path_segments(path: Column, settings: TreeSettings) -> Column:
    """Split ``path`` into non-empty segments, replacing hex ids with ``{id}`` and other numbers with ``{n}``."""
    masked_path = F.regexp_replace(
        path,
        r"(?<![0-9A-Za-z-])(?=[a-fA-F-]*+\d)[0-9a-fA-F-]{16,}+(?![A-Za-z])",
        "{id}",
    )
    segments = F.array_remove(
        F.split(F.regexp_replace(masked_path, r"\d+", "{n}"), "/"), ""
    )
    return F.array_remove(
        F.split(F.array_join(segments, "/"), "/", settings.levels), ""
    )


def learn_templates(pages: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``template`` and its ``bad_share`` for each distinct (``host``, ``segments``) in ``pages``.

    ``is_bad`` is null for unlabelled pages. Branches that are variable or statistically similar to their siblings
    are merged, along with their subtrees, into the wildcard ``*``. A node's bad-page rate is smoothed towards its
    parent's, and a host's towards the global rate. A node that contains all of its parent's labelled pages adds
    no information and inherits the parent's rate. Pages are pre-aggregated by path, and each level uses only
    aggregations and joins that Spark can split, so a large host is never processed by a single task.
    """
    counts = [
        F.count("*").alias("pages"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    ]
    with Workspace(pages.sparkSession) as workspace:
        paths, metrics = workspace.store_and_measure(
            pages.groupBy("host", "segments").agg(*counts),
            depth=F.max(F.size("segments")),
            bad_share=F.sum("bad") / (F.sum("labelled") + 1),
        )
        hosts = paths.groupBy("host").agg(*_sum_page_counts())
        hosts = hosts.select(
            "host",
            _smoothed_bad_share(F.lit(metrics["bad_share"] or 0.0), settings).alias(
                "bad_share"
            ),
        )
        active = workspace.store(
            paths.join(allow_skew_split(hosts), "host").withColumn(
                "template", F.lit("")
            )
        )
        finished = []
        for level in range(metrics["depth"] or 0):
            active = workspace.store(_descend(active, level, settings))
            finished.append(active.filter(F.size("segments") == level))
            active = active.filter(F.size("segments") > level)
        leaves = union_by_name([*finished, active]).withColumn(
            "template", F.expr("if(template = '', '/', template)")
        )
        return materialize(leaves.select("host", "segments", "template", "bad_share"))


def _descend(paths: DataFrame, level: int, settings: TreeSettings) -> DataFrame:
    """Assign each path to a child of its current node. Paths that end at the node get a leaf with an empty segment."""
    node_keys = ["host", "template"]
    paths = paths.withColumn("segment", F.coalesce(F.get("segments", level), F.lit("")))
    branches = paths.groupBy(*node_keys, "segment").agg(
        *_sum_page_counts(), F.max("bad_share").alias("parent_share")
    )
    parents = paths.groupBy(*node_keys).agg(*_sum_page_counts("parent_"))

    is_literal = (F.col("segment") == "") | (
        F.col("pages") >= settings.least_pages
    ) & _differs_from_siblings(settings)
    child = F.when(is_literal, F.col("segment")).otherwise("*")
    branches = branches.join(allow_skew_split(parents), node_keys).withColumn(
        "child", child
    )
    children = branches.groupBy(*node_keys, "child", "parent_labelled").agg(
        *_sum_page_counts(), F.max("parent_share").alias("prior")
    )
    bad_share = F.when(F.expr("labelled = parent_labelled"), F.col("prior")).otherwise(
        _smoothed_bad_share(F.col("prior"), settings)
    )
    children = children.select(*node_keys, "child", bad_share.alias("bad_share"))

    child_lookup = branches.select(*node_keys, "segment", "child").join(
        allow_skew_split(children), [*node_keys, "child"]
    )
    assigned = paths.drop("bad_share").join(
        allow_skew_split(child_lookup), [*node_keys, "segment"]
    )
    return assigned.withColumn(
        "template", F.expr("concat_ws('/', template, nullif(child, ''))")
    ).drop("segment", "child")


def _differs_from_siblings(settings: TreeSettings) -> Column:
    """Return whether a branch has no siblings or differs from them according to a two-proportion z-test."""
    pooled = "try_divide(parent_bad, parent_labelled)"
    rate_diff = "try_divide(bad, labelled) - try_divide(parent_bad - bad, parent_labelled - labelled)"
    variance = f"{pooled} * (1 - {pooled}) * (try_divide(1, labelled) + try_divide(1, parent_labelled - labelled))"
    return F.expr(
        f"pages = parent_pages OR abs({rate_diff}) > {settings.separation} * sqrt({variance})"
    )


def _sum_page_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in ("pages", "labelled", "bad")]


def _smoothed_bad_share(prior: Column, settings: TreeSettings) -> Column:
    smoothed = F.try_divide(
        F.col("bad") + prior * settings.smoothing,
        F.col("labelled") + settings.smoothing,
    )
    return F.coalesce(smoothed, prior)
