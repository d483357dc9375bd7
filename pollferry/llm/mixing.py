"""Mix data sources according to target weights that change over the course of training.

Training time runs from 0 to 1. The integral of a source's weight schedule gives its share of all words, and the
running integral gives its cumulative demand: the number of its words due by a given time. Each source's documents are
shuffled, concatenated and repeated per epoch. Inverting the cumulative demand at a document's word offset gives its
scheduled time, and the cumulative demand of all sources at that time is its position in the training order.

Uses only built-in Spark functions. Supports any number of sources, including skewed input where one has most rows.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollferry.llm.rows import (
    ROW_KEY_COLUMN,
    deduplicate_by_key,
    row_key,
    text_or_empty,
    unused_column_name,
)
from pollferry.operators.joins import join_lookup
from pollferry.operators.ordered import with_preceding_sum
from pollferry.operators.sizing import repartition_small_input
from pollferry.sources.scratch import Workspace, materialize

_DRAW_COLUMNS = ("epoch", "words", "position")


@dataclass(frozen=True)
class Schedule:
    """A piecewise linear weight schedule with ``knots`` evenly spaced points from the start to the end of training.

    ``weights`` maps a source's name and zero-based index (in code point order, nulls last) to its array of weights.
    """

    knots: int
    weights: Callable[[Column, Column], Column]

    @classmethod
    def cycling(cls, curves: Sequence[Sequence[float]]) -> "Schedule":
        """Assign ``curves`` to sources in round-robin order."""
        return cls(
            _knot_count(curves),
            lambda _, index: F.array(*map(_weights_array, curves))[
                (index % len(curves)).cast("int")
            ],
        )

    @classmethod
    def by_name(
        cls, curves: dict[str, Sequence[float]], others: Sequence[float]
    ) -> "Schedule":
        """Assign ``curves`` by source name, with ``others`` as the default curve."""

        def lookup_weights(name: Column, _: Column) -> Column:
            return F.coalesce(
                *[
                    F.when(name == key, _weights_array(curve))
                    for key, curve in curves.items()
                ],
                _weights_array(others),
            )

        return cls(_knot_count([*curves.values(), others]), lookup_weights)


@dataclass(frozen=True)
class Curriculum:
    """A data mix that samples ``volume`` times the corpus word count, capping each source at ``max_epochs`` epochs.

    A capped source's shortfall is redistributed to the other sources by weight. Words are split on ASCII whitespace.
    """

    schedule: Schedule
    volume: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_epochs <= 0:
            raise ValueError(
                "volume must not be negative, and max_epochs must be positive."
            )

    def plan(self, documents: DataFrame) -> DataFrame:
        """Schedule the documents and sort them by their first training position, with unsampled documents last.

        Returns one row per input row with its key ``row``, ``doc_id``, ``source``, ``size`` in words, its source's
        ``source_size`` and ``target``, the number of words ``taken``, and its ``draws`` (``epoch``, ``words`` and
        ``position``). Each source's last draw is truncated to meet its target word count exactly.

        Null or blank texts have size 0 and are never sampled. Text length is unlimited. Null is a valid source.
        Rows with null IDs and duplicate rows are treated as regular documents and ordered by hash. Other columns are
        ignored. Empty input produces empty output.
        """
        sort_key = F.get("draws", 0)["position"].asc_nulls_last()
        return self._placed(documents).orderBy(sort_key, ROW_KEY_COLUMN)

    def training_order(self, documents: DataFrame) -> DataFrame:
        """Return one row of ``documents`` per draw in the ``plan``, sorted by position.

        Adds or overwrites the columns ``epoch``, ``position`` and ``words`` (the number of leading words to read).
        """
        join_key = unused_column_name(documents, ROW_KEY_COLUMN)
        draws = materialize(
            self._placed(documents).select(
                F.struct(ROW_KEY_COLUMN, "source").alias(join_key), F.inline("draws")
            )
        )
        keyed = documents.drop(*_DRAW_COLUMNS).withColumn(
            join_key, F.struct(row_key().alias(ROW_KEY_COLUMN), "source")
        )
        return (
            deduplicate_by_key(keyed, join_key)
            .join(draws, join_key)
            .orderBy("position", join_key, "epoch")
            .drop(join_key)
        )

    def _placed(self, documents: DataFrame) -> DataFrame:
        word_count = (
            F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+"))
            .cast("long")
            .alias("size")
        )
        # Wrap the source in a struct to make it a null-safe join key.
        rows = repartition_small_input(
            documents.select("doc_id", "text", F.struct("source").alias("origin"))
        )
        with Workspace() as work:
            doc_sizes = work.store(
                rows.select(row_key().alias(ROW_KEY_COLUMN), "origin", word_count)
            )
            sources = materialize(self._demands(doc_sizes, work))
            shuffled = doc_sizes.withColumn(
                "order",
                F.struct(
                    F.xxhash64(F.lit(self.seed), ROW_KEY_COLUMN).alias("hash"),
                    ROW_KEY_COLUMN,
                ),
            )
            with_offsets = with_preceding_sum(
                shuffled, ["origin"], "order", "size", "before"
            )
        knots = range(self.schedule.knots)
        rate_sums = sources.agg(
            *[
                F.zeroifnull(F.sum(F.col("rates")[knot].cast("decimal(38,6)")))
                for knot in knots
            ]
        )
        total_rates = [F.lit(float(rate)) for rate in rate_sums.first()]

        def build_draw(epoch: Column) -> Column:
            start = epoch * F.col("source_size") + F.col("before")
            words = F.least(F.col("size"), F.col("quota") - start)
            scheduled_time = _inverse_cumulative_demand(
                start + words / 2, [F.col("rates")[knot] for knot in knots]
            )
            return F.struct(
                epoch.alias("epoch"), words.alias("words"), scheduled_time.alias("due")
            )

        def add_position(draw: Column) -> Column:
            return draw.withField(
                "position", F.round(_cumulative_demand(draw["due"], total_rates), 3)
            ).dropFields("due")

        epoch_draws = F.transform(
            F.sequence(F.lit(0), F.lit(math.ceil(self.max_epochs) - 1)), build_draw
        )
        draws = F.transform(
            F.filter(epoch_draws, lambda draw: draw["words"] > 0), add_position
        )
        sampled_words = F.aggregate(
            "draws", F.lit(0).cast("long"), lambda acc, draw: acc + draw["words"]
        ).alias("taken")
        scheduled = join_lookup(with_offsets, sources, ["origin"]).withColumn(
            "draws", draws
        )
        return scheduled.select(
            ROW_KEY_COLUMN,
            f"{ROW_KEY_COLUMN}.doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            sampled_words,
            "draws",
        )

    def _demands(self, doc_sizes: DataFrame, work: Workspace) -> DataFrame:
        """Compute each source's ``target`` word count, integer ``quota`` and ``rates`` in words per unit of time."""
        source_sizes = doc_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size")
        )
        name = F.col("origin.source")
        with_sort_key = source_sizes.withColumns(
            {
                "order": F.struct(name.isNull(), name),
                "one": F.lit(1),
                "corpus": F.lit(0),
            }
        )
        numbered = with_preceding_sum(
            with_sort_key, ["corpus"], "order", "one", "number"
        )
        curve = [F.col("curve")[knot] for knot in range(self.schedule.knots)]
        sources = work.store(
            numbered.withColumn(
                "curve", self.schedule.weights(name, F.col("number"))
            ).select(
                "origin",
                "source_size",
                "curve",
                _cumulative_demand(F.lit(1.0), curve).alias("weight"),
            )
        )
        max_words = F.col("source_size") * float(self.max_epochs)
        target = F.when(
            F.col("weight") > 0,
            F.least(max_words, F.col("weight") * self._level(sources)),
        ).otherwise(0.0)
        rates = F.array(
            *[F.zeroifnull(F.try_divide(weight * target, "weight")) for weight in curve]
        )
        quota = F.least(F.round(target), F.floor(max_words)).cast("long").alias("quota")
        return sources.select(
            "origin", "source_size", target.alias("target"), quota, rates.alias("rates")
        )

    def _level(self, sources: DataFrame) -> float:
        """Compute words per unit of weight by water-filling, until uncapped sources cover the others' shortfall."""
        weight = F.col("weight")
        size = F.col("source_size")
        level, prev_n_capped = 0.0, -1
        while True:
            is_capped = (weight > 0) & (size * float(self.max_epochs) <= weight * level)
            # Sum as decimals because, unlike with doubles, the result does not depend on row order.
            uncapped_weight = F.sum(F.when(~is_capped, weight).cast("decimal(38,15)"))
            totals = sources.agg(
                F.count_if(is_capped),
                F.sum(size),
                F.sum(F.when(is_capped, size)),
                uncapped_weight,
            ).first()
            n_capped, total_words, capped_words, uncapped_weight = (
                value or 0 for value in totals
            )
            if n_capped == prev_n_capped or not uncapped_weight:
                return level
            level = (
                self.volume * total_words - self.max_epochs * capped_words
            ) / float(uncapped_weight)
            prev_n_capped = n_capped


def _knot_count(curves: Sequence[Sequence[float]]) -> int:
    lengths = {len(curve) for curve in curves}
    if len(lengths) != 1 or min(lengths) < 2 or min(map(min, curves)) < 0:
        raise ValueError(
            "All curves need the same number of weights, two or more, and none negative."
        )
    return min(lengths)


def _weights_array(weights: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(weight)) for weight in weights])


def _cumulative_demand(time: Column, rates: Sequence[Column]) -> Column:
    """Integrate the piecewise linear ``rates`` from 0 to ``time``."""
    n_segments = len(rates) - 1
    elapsed_fractions = [
        F.least(F.greatest(time * n_segments - segment, F.lit(0.0)), F.lit(1.0))
        for segment in range(n_segments)
    ]
    return (
        sum(
            fraction * (start_rate + (end_rate - start_rate) * fraction / 2)
            for fraction, start_rate, end_rate in zip(
                elapsed_fractions, rates, rates[1:]
            )
        )
        / n_segments
    )


def _inverse_cumulative_demand(demand: Column, rates: Sequence[Column]) -> Column:
    """Return the earliest time at which the integral of piecewise linear ``rates`` reaches a positive ``demand``."""
    n_segments = len(rates) - 1
    remaining, times = demand * n_segments, []
    for segment, (start_rate, end_rate) in enumerate(zip(rates, rates[1:])):
        # Use the form of the quadratic formula that also holds when the rate is constant or starts at zero.
        fraction = F.try_divide(
            2 * remaining,
            start_rate
            + F.sqrt(
                F.greatest(
                    start_rate * start_rate + 2 * (end_rate - start_rate) * remaining,
                    F.lit(0.0),
                )
            ),
        )
        times.append(
            F.when(
                remaining <= (start_rate + end_rate) / 2,
                (segment + fraction) / n_segments,
            )
        )
        remaining -= (start_rate + end_rate) / 2
    return F.coalesce(*times, F.lit(1.0))
