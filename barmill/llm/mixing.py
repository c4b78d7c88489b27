"""Weighted data source mixing with curriculum ordering.

A source's weight determines how many words it contributes, and its schedule determines when. The
schedule gives relative sampling rates at evenly spaced points in training, linearly interpolated.
Its integral is the cumulative demand for the source's words, and each document is placed where
that demand reaches the document's midpoint. Implemented entirely with Spark SQL expressions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.errors import SettingsError
from barmill.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_id,
    text_or_empty,
    with_shuffled_running_total,
)
from barmill.operators.joins import lookup_join
from barmill.operators.totals import with_running_total
from barmill.storage import materialize

# Takes one row per ``source`` and adds a ``share`` column built by :meth:`SourceWeight.column`.
Recipe = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SourceWeight:
    """A source's mixing weight and its sampling schedule over the course of training.

    Schedules are normalized, so only relative values matter. All schedules in a mix must have the
    same length.
    """

    weight: float
    schedule: tuple[float, ...] = (1.0, 1.0)

    def __post_init__(self) -> None:
        if (
            len(self.schedule) < 2
            or min(self.weight, *self.schedule) < 0
            or not any(self.schedule)
        ):
            raise SettingsError(
                f"{self} needs two moments, some emphasis and nothing negative"
            )

    def column(self) -> Column:
        """Return a struct of the weight, the unit-area schedule and its cumulative integral."""
        areas = _cumulative_trapezoid(self.schedule)
        return F.struct(
            F.lit(float(self.weight)).alias("weight"),
            F.lit([rate / areas[-1] for rate in self.schedule]).alias("rates"),
            F.lit([area / areas[-1] for area in areas]).alias("demand"),
        )


def weights_by_name(
    weights: Mapping[str | None, SourceWeight], others: SourceWeight
) -> Recipe:
    """Build a recipe that assigns weights by source name, defaulting to ``others``."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        source = F.col("source")
        cases = [
            F.when(source.eqNullSafe(name), weight.column())
            for name, weight in weights.items()
        ]
        return sources.withColumn("share", F.coalesce(*cases, others.column()))

    return assign_weights


def weights_round_robin(weights: Sequence[SourceWeight]) -> Recipe:
    """Build a recipe that assigns weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = F.col("source").asc_nulls_last()
        partitioned = sources.repartitionByRange(order).withColumn(
            "range", F.spark_partition_id()
        )
        ranked = with_running_total(
            materialize(partitioned), [], F.col("range"), [order], F.lit(1)
        )
        assigned = F.array(*[weight.column() for weight in weights])[
            F.col("before") % len(weights)
        ]
        return ranked.withColumn("share", assigned).drop("range", "before")

    return assign_weights


def mix_sources(
    docs: DataFrame,
    recipe: Recipe,
    *,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how often each document is sampled and at which training positions.

    A total of ``budget`` times the corpus word count is allocated to sources by weight. Each target
    is capped at ``max_epochs`` times the source size, and the excess is redistributed. Whole
    documents are sampled in a deterministic shuffled order that repeats each epoch, so every source
    ends within half a document of its target.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``,
    ``taken`` (words sampled), and ``positions``: for each occurrence of the document, the number of
    training words scheduled before its midpoint.

    A null source is treated as a regular source. Null texts and texts without words are never
    sampled. Rows with a null ``doc_id`` are dropped, duplicate ids resolve to the greatest text and
    then source, and other columns are ignored.
    """
    doc_sizes = materialize(
        deduplicate_by_id(docs.select("doc_id", "text", "source")).select(
            "doc_id",
            # Wrap the source in a struct to make the join key null-safe.
            F.struct("source").alias("key"),
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
        )
    )
    source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        recipe(source_sizes.withColumn("source", F.col("key.source")))
    )
    sources = sources.withColumn("target", _capped_target(sources, budget, max_epochs))
    rates = _overall_rates(sources)

    shuffled = with_shuffled_running_total(
        doc_sizes, "key", "doc_id", F.col("size"), seed
    )
    size, target = F.col("size"), F.col("target")
    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)),
        lambda epoch: epoch * F.col("source_size") + F.col("before") + size / 2,
    )
    sampled = F.filter(midpoints, lambda midpoint: (size > 0) & (midpoint < target))
    return lookup_join(shuffled, sources, ["key"]).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (size * F.size(sampled)).alias("taken"),
        F.transform(
            sampled, lambda midpoint: _training_position(midpoint / target, rates)
        ).alias("positions"),
    )


def expand_in_training_order(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per occurrence in ``mix``, range-sorted by ``position`` and id.

    ``docs`` must be unique on ``doc_id``. Its columns are preserved, except that an existing
    ``position`` column is replaced.
    """
    sampled = materialize(mix.filter(F.col("taken") > 0).select("doc_id", "positions"))
    joined = lookup_join(
        docs.drop("position"), sampled.toDF("doc_id", "position"), ["doc_id"]
    )
    return joined.withColumn("position", F.explode("position")).orderBy(
        "position", "doc_id"
    )


def _cumulative_trapezoid(rates: Sequence[float]) -> list[float]:
    return [0.0, *accumulate((left + right) / 2 for left, right in pairwise(rates))]


def _capped_target(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute each source's capped word target by water-filling.

    Raises the words per unit of weight until an iteration caps no additional source.
    """
    weight = F.col("share.weight")
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return F.least(weight * level, cap)
        level = next_level


def _overall_rates(sources: DataFrame) -> list[float]:
    """Return the combined word rate of all sources at each schedule point."""
    # Decimal sums are order-independent, so reruns produce identical results.
    word_rate = (F.col("target") * F.col("rate")).cast("decimal(28, 6)")
    rate_rows = (
        sources.select("target", F.posexplode("share.rates").alias("moment", "rate"))
        .groupBy("moment")
        .agg(
            F.sum(word_rate).cast("double").alias("rate"), F.count("*").alias("sources")
        )
        .collect()
    )
    if len({row.sources for row in rate_rows}) > 1:
        raise SettingsError("the schedules of one mix must have the same length")
    return [row.rate for row in sorted(rate_rows)] or [0.0, 0.0]


def _training_position(fraction: Column, overall_rates: Sequence[float]) -> Column:
    """Return the total words scheduled by the time this source reaches ``fraction`` of its target."""
    rates = F.col("share.rates")
    cdf = F.col("share.demand")
    segment = F.size(F.filter(cdf, lambda value: value < fraction)) - 1
    # Invert the CDF within the segment: solve rate * t + slope * t^2 / 2 = delta for t.
    rate = rates[segment]
    slope = rates[segment + 1] - rates[segment]
    delta = fraction - cdf[segment]
    t = (
        2
        * delta
        / (rate + F.sqrt(F.greatest(rate * rate + 2 * slope * delta, F.lit(0.0))))
    )

    overall = F.lit(list(overall_rates))
    cumulative = F.lit(_cumulative_trapezoid(overall_rates))
    return cumulative[segment] + t * (
        overall[segment] + (overall[segment + 1] - overall[segment]) * t / 2
    )
