"""Resample sources to match target weights using entropy balancing (Hainmueller, 2012).

Each document is assigned a sampling rate. Among all rates that meet every source's target word count, entropy
balancing picks those closest in KL divergence to sampling each document once. The rates are exponentially tilted:

    rate = min(max_copies, exp(source tilt * document word count))

so long documents absorb most of the adjustment and as many documents as possible are unaffected. The tilts minimise
the convex dual problem and are solved with Newton's method, using one aggregation per step for all gradients and
curvatures. Rates are then rounded to copy counts. Everything runs in Spark SQL, and only aggregates are collected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    exp,
    explode,
    first,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    nanvl,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from gaintree.errors import GainTreeError, InvalidDataError
from gaintree.llm.columns import (
    pack_rows,
    row_key,
    unpack_rows,
    text_or_empty,
    word_count,
)
from gaintree.operators.joins import ROWS_PER_SLICE, lookup_join
from gaintree.operators.running import add_running_totals
from gaintree.sources.folders import PersistFn, materialize, scratch_tables

_MAX_NEWTON_STEPS = 200
_RELATIVE_TOLERANCE = 1e-5


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: float, max_copies: int, seed: int = 0
) -> DataFrame:
    """Compute how many copies of each row to include in the mix. `docs` must also have a `source` column.

    `weights` has a `weight` for each `source`. A total of `budget` times the corpus word count is allocated by weight.
    Each source is capped at `max_copies` times its own word count, and any excess is redistributed to the others.

    Returns one row per input row: `doc_id`, `size` (in words), `source_size`, the source's `target`, `taken` (words
    sampled), `source`, `rate` and `copies`. A source deviates from its target by at most half its longest document.

    Null is treated as a regular source, and sources without a positive weight get no copies. Documents with no words
    get one copy, unless their source's target is 0. Duplicate rows are all counted and get the same number of copies.
    The result is deterministic for the given rows and `seed`, regardless of row order or partitioning.
    """
    plan = _compute_copies_by_key(docs, weights, budget, max_copies, seed)
    return _repeat_rows(plan, "n_rows").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "rate",
        "copies",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget: float, max_copies: int, seed: int = 0
) -> DataFrame:
    """Return each row of `docs` unchanged, repeated according to its copy count from `plan_mix`."""
    plan = _compute_copies_by_key(docs, weights, budget, max_copies, seed)
    overrides = plan.filter("copies != 1").select("key", "copies")
    rows = lookup_join(
        pack_rows(docs, key=row_key("source", "text")),
        overrides,
        "key",
        overrides.count(),
    )
    return unpack_rows(_repeat_rows(rows.fillna(1, ["copies"]), "copies"))


def _repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    return df.withColumn(
        "copy", explode(array_repeat(lit(True), col(count_col).cast("int")))
    )


def _compute_copies_by_key(
    docs: DataFrame, weights: DataFrame, budget: float, max_copies: int, seed: int
) -> DataFrame:
    if not (budget >= 0 and max_copies >= 1):
        raise InvalidDataError(
            "budget must not be negative, and max_copies must be at least 1"
        )
    doc_sizes = docs.select(
        row_key("source", "text").alias("key"),
        "source",
        word_count(text_or_empty()).alias("size"),
    )
    with scratch_tables(docs.sparkSession, "mixing") as persist:
        row_counts = doc_sizes.groupBy("key", "source", "size").agg(
            count("*").alias("n_rows")
        )
        unique_docs = persist(
            row_counts.withColumn("words", col("size") * col("n_rows"))
        )
        # Documents with the same source and size share a rate, so the solver only needs this histogram.
        histogram = persist(
            unique_docs.groupBy("source", "size").agg(F.sum("words").alias("words"))
        )
        sources = persist(_join_source_weights(histogram, weights))
        n_sources = sources.count()
        tilts = _solve_tilts(
            histogram,
            _allocate_targets(sources, budget, max_copies),
            n_sources,
            max_copies,
            persist,
        )
        doc_rates = lookup_join(unique_docs, tilts, "source", n_sources).withColumn(
            "rate", _sampling_rate(max_copies)
        )
        return materialize(
            _round_rates(doc_rates, unique_docs.count(), n_sources, seed), "mix-plan"
        )


def _join_source_weights(histogram: DataFrame, weights: DataFrame) -> DataFrame:
    """Return `source`, `source_size` and `weight`, using the maximum weight if a source has several."""
    clean_weights = weights.select(
        "source", nanvl(col("weight").cast("double"), lit(0.0)).alias("weight")
    )
    weight = greatest(F.max("weight"), lit(0.0)).alias("weight")
    by_source = histogram.unionByName(clean_weights, allowMissingColumns=True).groupBy(
        "source"
    )
    return by_source.agg(F.sum("words").alias("source_size"), weight).filter(
        isnotnull("source_size")
    )


def _allocate_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate target word counts by weight until the budget is exhausted or every source reaches its cap."""
    weight = col("weight")
    limit = col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= limit)
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, limit).otherwise(0.0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "source",
                "source_size",
                least(weight * words_per_weight, limit).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when(col("target") > 0, capped_rate).otherwise(0.0)


def _solve_tilts(
    histogram: DataFrame,
    targets: DataFrame,
    n_sources: int,
    max_copies: int,
    persist: PersistFn,
) -> DataFrame:
    """Solve for each source's `tilt` and add it to `targets`.

    The dual's gradient is the sampled word count minus the target. Its Hessian is diagonal because each document
    has one source. Falls back to bisection when a Newton step would leave the interval bracketing the solution.
    """
    tilt = col("tilt")
    target = col("target")
    gradient = col("gradient")
    max_tilt = lit(math.log(max_copies) + 1)
    state = targets.withColumns(
        {
            "tilt": when(
                target >= col("source_size") * float(max_copies), max_tilt
            ).otherwise(0.0),
            "low": least(log(try_divide(target, "source_size")), lit(0.0)) - 1,
            "high": max_tilt,
        }
    )
    sampled_words = col("words") * _sampling_rate(max_copies)
    derivatives = (
        (F.sum(sampled_words) - target).alias("gradient"),
        F.sum(
            when(_sampling_rate(max_copies) < max_copies, sampled_words * col("size"))
        ).alias("curvature"),
    )
    converged = F.abs(gradient) <= greatest(target * _RELATIVE_TOLERANCE, lit(0.25))
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(gradient, "curvature")
    next_tilt = (
        when(converged, tilt)
        .when((newton_tilt > low) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )

    columns = state.columns
    for _ in range(_MAX_NEWTON_STEPS):
        with_derivatives = (
            lookup_join(histogram, state.select(columns), "source", n_sources)
            .groupBy(columns)
            .agg(*derivatives)
        )
        state = persist(
            with_derivatives.withColumns({"tilt": next_tilt, "low": low, "high": high})
        )
        if not state.agg(count_if(~converged)).first()[0]:
            return state.select("source", "source_size", "target", "tilt")
    raise GainTreeError(
        f"the mixing rates did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def _round_rates(
    doc_rates: DataFrame, n_docs: int, n_sources: int, seed: int
) -> DataFrame:
    """Floor each rate, then round documents up in random order until their source reaches its target.

    Uses Pareto order sampling (Rosén, 1997): the probability of rounding up closely matches the fractional part
    of the rate and, unlike with independent draws, the error in the total is bounded.
    """
    doc_rates = doc_rates.withColumn("whole", floor("rate").cast("int"))
    shortfall = (first("target") - F.sum(col("whole") * col("words"))).alias(
        "shortfall"
    )
    doc_rates = lookup_join(
        doc_rates, doc_rates.groupBy("source").agg(shortfall), "source", n_sources
    )

    fraction = col("rate") - col("whole")
    uniform_draw = (shiftrightunsigned(xxhash64("key", lit(seed)), 12) + 0.5) / 2.0**52
    candidates = doc_rates.filter(fraction > 0).withColumn(
        "turn", _logit(uniform_draw) - _logit(fraction)
    )
    # Any unit-width range of the sort key `turn` is expected to contain at most a quarter of the rows.
    bucket = floor(col("turn") * max(128, n_docs // ROWS_PER_SLICE))
    running_totals = add_running_totals(
        candidates, ["source"], "turn", ["words"], bucket
    )
    should_round_up = col("left_words") - col("words") / 2 < col("shortfall")

    columns = ["key", "source", "size", "n_rows", "source_size", "target", "rate"]
    rounded = running_totals.select(
        *columns, (col("whole") + should_round_up.cast("int")).alias("copies")
    )
    return rounded.unionByName(
        doc_rates.filter(fraction == 0).select(*columns, col("whole").alias("copies"))
    )


def _logit(probability: Column) -> Column:
    return log(probability) - log1p(-probability)
