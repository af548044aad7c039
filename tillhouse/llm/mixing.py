"""Mix data sources using weights that vary over the course of training.

Training time runs from 0 to 1. A source's *schedule* gives its weight at evenly spaced times, with linear
interpolation in between. The full integral is the source's overall weight, which determines its target word
count, and the integral up to a given time is its cumulative demand: how much of the target has been consumed by
then. Each source cycles through its documents in a fixed pseudo-random order. Inverting the cumulative demand
gives the time at which each document is read.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import WORD_PATTERN, wrap_with_row_key, row_key, text_or_empty
from tillhouse.scratch import Workspace, materialize

# Approximate row limit per bucket for cumulative sums, so that no source is processed by a single task.
_ROWS_PER_BUCKET = 200_000
_MIN_BUCKETS = 1024


def measure_documents(documents: DataFrame) -> DataFrame:
    """Materialize the columns needed for mixing: ``doc_id``, ``row_key``, ``source`` and ``size`` (word count)."""
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    return materialize(documents.select("doc_id", row_key(documents), "source", size))


def plan_mixture(
    doc_sizes: DataFrame,
    schedules: DataFrame,
    *,
    volume: float = 1.5,
    most_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Plan how much of each document in ``doc_sizes`` is read during training, and when.

    ``schedules`` has one row per ``source`` with its ``schedule``: an array of at least two non-negative weights,
    of the same length for all sources. A budget of ``volume`` times the total word count is allocated by overall
    weight. Each target is capped at ``most_epochs`` times the source's size, and the excess is redistributed.

    Returns the rows of ``doc_sizes`` with ``source_size``, ``target``, ``taken`` (total words read) and
    ``readings``. Each read has an ``epoch``, the number of ``words`` read, the scheduled ``time`` of its midpoint,
    and a ``position``: the cumulative words consumed across all sources by then. A source's last read is
    truncated so that its target is met to the nearest word.

    A null source is treated like any other. Sources with no schedule or zero weight are not sampled, and null or
    blank texts are never read. Duplicate rows are separate documents, and ids may be null. The plan is
    deterministic for the given rows and ``seed``, regardless of row order or partitioning.
    """
    if volume < 0 or most_epochs <= 0:
        raise ValueError(
            "volume must not be negative, and most_epochs must be positive"
        )
    with Workspace(doc_sizes.sparkSession) as workspace:
        sources, max_rows = _summarise_sources(doc_sizes, schedules, workspace)
        sources = workspace.store(_with_targets(sources, volume, most_epochs))
        plan = _with_offsets(doc_sizes, sources, max_rows, seed, workspace).withColumn(
            "readings", _build_epoch_reads(_overall_rates(sources), ceil(most_epochs))
        )
        total_words_read = F.expr(
            "aggregate(readings, 0L, (words, reading) -> words + reading.words) AS taken"
        )
        return materialize(
            plan.select(
                *doc_sizes.columns,
                "source_size",
                "target",
                total_words_read,
                "readings",
            )
        )


def arrange_documents(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return ``documents`` in training order: one row per read in ``plan``, sorted by position.

    Texts are never truncated, so a source's final read is included only if it covers at least half the document.
    """
    reads = plan.select("row_key", "size", F.inline("readings")).filter(
        "2 * words >= size"
    )
    scheduled_docs = (
        wrap_with_row_key(documents).dropDuplicates(["row_key"]).join(reads, "row_key")
    )
    return scheduled_docs.orderBy("position", "row_key").select("document.*")


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("source_key")


def _summarise_sources(
    doc_sizes: DataFrame, schedules: DataFrame, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Return each source's size, schedule and overall weight, along with the maximum row count of any source."""
    sizes = doc_sizes.groupBy(_source_key()).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    source_schedules = schedules.groupBy(_source_key()).agg(
        F.max(F.col("schedule").cast("array<double>")).alias("schedule"),
        F.count("*").alias("schedules"),
    )
    weight = F.coalesce(_cumulative_demand(F.col("schedule"), F.lit(1.0)), F.lit(0.0))
    sources, metrics = workspace.store_and_measure(
        sizes.join(source_schedules, "source_key", "left").withColumn("weight", weight),
        most_rows=F.max("rows"),
        uneven=F.expr("min(array_size(schedule)) <> max(array_size(schedule))"),
        invalid=F.expr(
            "any(schedules > 1 OR array_size(array_compact(schedule)) < greatest(2, array_size(schedule)))"
        ),
        negative=F.expr("any(array_min(schedule) < 0)"),
    )
    if metrics["uneven"] or metrics["invalid"] or metrics["negative"]:
        raise ValueError(
            "each source needs one schedule of non-negative weights, all of one length of at least 2"
        )
    return sources, metrics["most_rows"] or 0


def _with_targets(sources: DataFrame, volume: float, most_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count and ``rates``, its schedule scaled to words per unit of time."""
    cap = F.col("source_size") * float(most_epochs)
    weight = F.col("weight")
    scale, prev_capped_count = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        total_words, capped_words, uncapped_weight, capped_count = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            break
        scale = max(
            scale, (volume * total_words - (capped_words or 0)) / uncapped_weight
        )
        prev_capped_count = capped_count
    targets = sources.withColumn("target", F.least(weight * scale, cap))
    return targets.withColumn(
        "rates",
        F.expr("transform(schedule, rate -> try_divide(rate * target, weight))"),
    )


def _overall_rates(sources: DataFrame) -> Column:
    """Sum the rates across all sources, using decimals so the result is independent of summation order."""
    knots = (
        sources.select(F.posexplode("rates"))
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(38, 9)")))
    )
    return F.lit([float(rate or 0) for _, rate in sorted(knots.collect())]).cast(
        "array<double>"
    )


def _with_offsets(
    doc_sizes: DataFrame,
    sources: DataFrame,
    max_rows: int,
    seed: int,
    workspace: Workspace,
) -> DataFrame:
    """Join each row to its source and add ``offset``, the word count of the preceding rows in that source."""
    bucket_bits = (max(_MIN_BUCKETS, max_rows // _ROWS_PER_BUCKET) - 1).bit_length()
    sort_key = F.xxhash64("row_key", F.lit(seed))
    rows = doc_sizes.select(
        "*",
        _source_key(),
        sort_key.alias("turn"),
        F.shiftright(sort_key, 64 - bucket_bits).alias("stretch"),
    )

    def sum_preceding_words(partition_cols: list[str], *order_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("size").over(window) - F.col("size")

    buckets = rows.groupBy("source_key", "stretch").agg(F.sum("size").alias("size"))
    buckets = buckets.withColumn(
        "first", sum_preceding_words(["source_key"], "stretch")
    ).drop("size")
    buckets = workspace.store(
        buckets.join(
            sources.select("source_key", "source_size", "target", "rates"), "source_key"
        )
    )
    keys = ["source_key", "stretch"]
    return rows.join(buckets, keys).withColumn(
        "offset", F.col("first") + sum_preceding_words(keys, "turn", "row_key")
    )


def _build_epoch_reads(overall_rates: Column, epoch_count: int) -> Column:
    def start_offset(epoch: Column) -> Column:
        return epoch * F.col("source_size") + F.col("offset")

    def words_read(epoch: Column) -> Column:
        return F.least(
            F.col("size"), F.round("target").cast("long") - start_offset(epoch)
        )

    def build_read(epoch: Column, time: Column) -> Column:
        position = _cumulative_demand(overall_rates, time).alias("position")
        return F.struct(
            epoch.alias("epoch"),
            words_read(epoch).alias("words"),
            time.alias("time"),
            position,
        )

    active_epochs = F.filter(
        F.sequence(F.lit(0), F.lit(epoch_count - 1)),
        lambda epoch: words_read(epoch) > 0,
    )
    times = F.transform(
        active_epochs,
        lambda epoch: _time_at_demand(
            F.col("rates"), start_offset(epoch) + words_read(epoch) / 2
        ),
    )
    return F.zip_with(active_epochs, times, build_read)


def _phases(rates: Column) -> Column:
    """Split a schedule into linear phases, each with a duration (``width``), initial rate (``first``) and ``slope``."""
    count = F.greatest(F.size(rates) - 1, F.lit(1))

    def build_phase(end_rate: Column, index: Column) -> Column:
        start_rate = F.get(rates, index)
        return F.struct(
            (1 / count).alias("width"),
            start_rate.alias("first"),
            ((end_rate - start_rate) * count).alias("slope"),
        )

    return F.transform(F.slice(rates, 2, count), build_phase)


def _phase_integral(phase: Column, duration: Column) -> Column:
    return (phase["first"] + phase["slope"] * duration / 2) * duration


def _cumulative_demand(rates: Column, time: Column) -> Column:
    """Integrate a schedule from 0 to ``time``."""

    def integrate_phase(phase: Column, index: Column) -> Column:
        return _phase_integral(
            phase,
            F.greatest(
                F.lit(0.0), F.least(time - index * phase["width"], phase["width"])
            ),
        )

    return F.aggregate(
        F.transform(_phases(rates), integrate_phase),
        F.lit(0.0),
        lambda total, area: total + area,
    )


def _time_at_demand(rates: Column, demand: Column) -> Column:
    """Return the earliest time at which the integral of a schedule reaches ``demand``."""

    def consume_phase(state: Column, phase: Column) -> Column:
        remaining = state["left"]
        area = _phase_integral(phase, phase["width"])
        rate_at_demand = F.sqrt(
            F.greatest(phase["first"] ** 2 + 2 * phase["slope"] * remaining, F.lit(0.0))
        )
        partial_duration = F.try_divide(2 * remaining, phase["first"] + rate_at_demand)
        elapsed = (
            F.when(remaining <= 0, 0.0)
            .when(remaining >= area, phase["width"])
            .otherwise(partial_duration)
        )
        return F.struct(
            (remaining - area).alias("left"), (state["time"] + elapsed).alias("time")
        )

    return F.aggregate(
        _phases(rates),
        F.struct(demand.alias("left"), F.lit(0.0).alias("time")),
        consume_phase,
    )["time"]
