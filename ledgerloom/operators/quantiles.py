"""Quantiles of groups too large for one task. Input is in long format: key columns and a ``value`` column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    inline,
    lit,
    percentile_approx,
)

from ledgerloom.operators.skew import join_lookup
from ledgerloom.sources.storage import materialize

# At this accuracy, a sketch's rank error is at most 1/10,000 of the group size.
SKETCH_ACCURACY = 10_000

_MIN_ACCURACY = 10
_GRID_STEPS = 200


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute an approximate percentile and the non-null count ``n`` per group and ``percent`` in a single pass."""
    return (
        df.where("value IS NOT NULL")
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            percentile_approx(
                "value", [percentile / 100 for percentile in percentiles], accuracy
            ).alias("value"),
        )
        .select(
            *keys,
            "n",
            inline(arrays_zip(lit(list(percentiles)).alias("percent"), "value")),
        )
        .select(*keys, "percent", "n", "value")
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute ``n``, ``mean`` and the named exact, interpolated quantiles for each group with a non-null value.

    Spark's ``percentile`` collects every distinct value of a group in one task. To avoid this, sketches first find
    bounds guaranteed to contain the quantile. Clamping values to these bounds does not change the quantile, so the
    final pass collects only the values in between: at most ``2 * accuracy``, regardless of group size.
    ``df`` is scanned at least twice, so it should preferably be materialized.
    """
    non_null = df.where("value IS NOT NULL")
    quantile_aggs = (
        F.expr(
            f"percentile(greatest(_below_{name}, least(_above_{name}, value)), {probability}D) AS {name}"
        )
        for name, probability in quantiles.items()
    )
    bounded = with_quantile_bounds(non_null, keys, quantiles, accuracy)
    return bounded.groupBy(*keys).agg(
        count("*").alias("n"), avg("value").alias("mean"), *quantile_aggs
    )


def with_quantile_bounds(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float], accuracy: int
) -> DataFrame:
    """Add ``_below_<name>`` and ``_above_<name>`` (null if unbounded), with at most ``2 * accuracy`` values in between.

    Each pass sketches only the values between the previous bounds and by default reduces them by a factor of 100.
    One pass is therefore enough for two million values per group, and four passes for a trillion.
    """
    if accuracy < _MIN_ACCURACY:
        raise ValueError(
            f"A sketch with an accuracy below {_MIN_ACCURACY} narrows nothing down."
        )
    bound_cols = [
        f"_{side}_{name}" for name in quantiles for side in ("below", "above")
    ]
    bounded = df.withColumns(dict.fromkeys(bound_cols, F.expr("double(NULL)")))
    candidate_exprs = dict.fromkeys(quantiles, "value")
    while True:
        agg_exprs = [
            expr
            for name, probability in quantiles.items()
            for expr in _next_bounds_aggregates(
                name, probability, candidate_exprs[name], accuracy
            )
        ]
        # Groups that are already small enough need no bounds, so omit them from the lookup table.
        group_stats = bounded.groupBy(*keys).agg(
            count("*").alias("_n"), *map(F.expr, agg_exprs)
        )
        bounds = materialize(group_stats.where(col("_n") > 2 * accuracy), "brackets")
        bounded = join_lookup(df, bounds.select(*keys, *bound_cols), keys)
        if bounds.where(
            " OR ".join(f"_left_{name} > {2 * accuracy}" for name in quantiles)
        ).isEmpty():
            return bounded
        candidate_exprs = {
            name: f"if(value <= _below_{name} OR value >= _above_{name}, NULL, value)"
            for name in quantiles
        }


def _next_bounds_aggregates(
    name: str, probability: float, candidate_expr: str, accuracy: int
) -> list[str]:
    """Build SQL aggregates for a quantile's next bounds and the maximum number of values left between them.

    The sketch only accepts constant ranks, so it is queried on a fixed grid, and the bounds are the grid points a
    safe margin to either side of the target rank. A bound is left unchanged if the quantile is too close to it.
    """
    num_steps = min(_GRID_STEPS, accuracy)
    margin = 2 / accuracy
    grid = f"percentile_approx({candidate_expr}, array({', '.join(f'{n / num_steps}D' for n in range(num_steps + 1))}), {accuracy})"
    relative_rank = f"try_divide({probability}D * (count(*) - 1) - count_if(value <= _below_{name}), count({candidate_expr}))"
    lower_index = (
        f"least(floor(({relative_rank} - {margin}D) * {num_steps}), {num_steps})"
    )
    upper_index = f"ceil(({relative_rank} + {margin}D) * {num_steps})"
    bound_exprs = (
        f"coalesce(if(count({candidate_expr}) > {2 * accuracy}, get({grid}, try_cast({index} AS int)), NULL), max({bound_col}))"
        f" AS {bound_col}"
        for bound_col, index in (
            (f"_below_{name}", lower_index),
            (f"_above_{name}", f"greatest({upper_index}, 0)"),
        )
    )
    return [
        *bound_exprs,
        f"count({candidate_expr}) * {2 / num_steps + 3 * margin}D AS _left_{name}",
    ]
