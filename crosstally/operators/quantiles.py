"""Approximate quantiles of weighted rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstally.operators.ordered import with_cumulative_weights

# The rank error is at most 1 / _HISTOGRAM_POINTS + 1 / _SKETCH_ACCURACY of the group's weight, that is 0.6%.
_HISTOGRAM_POINTS = 200
_SKETCH_ACCURACY = 1000


def estimate_weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's total weight ``n`` and, per named probability, an observed value near that quantile.

    Spark's quantile sketch does not support weights, so a row is added to one sketch per set bit of its weight; all
    rows in a sketch then have equal weight. Each sketch is queried at evenly spaced points, and only those are sorted.
    """
    ranks = F.expr(
        f"array({', '.join(f'{(point + 0.5) / _HISTOGRAM_POINTS}D' for point in range(_HISTOGRAM_POINTS))})"
    )
    points = (
        df.withColumn(
            "digit",
            F.explode_outer(
                F.sequence(F.lit(0), F.ceil(F.log2(weight_col)).cast("int"))
            ),
        )
        .filter(F.getbit(weight_col, "digit") == 1)
        .groupBy(*keys, "digit")
        .agg(
            F.expr("shiftleft(count(*), digit)").alias("weight"),
            F.percentile_approx(value_col, ranks, _SKETCH_ACCURACY).alias("points"),
        )
        .withColumn(value_col, F.explode("points"))
    )
    window = Window.partitionBy(*keys)
    ranked = points.withColumns(
        {
            "reached": F.sum("weight").over(window.orderBy(value_col)),
            "whole": F.sum("weight").over(window),
        }
    )
    quantile_cols = [
        F.min(
            F.when(F.col("reached") >= probability * F.col("whole"), F.col(value_col))
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    return ranked.groupBy(*keys).agg(
        F.expr(f"sum(weight) div {_HISTOGRAM_POINTS} AS n"), *quantile_cols
    )


def compress_histogram(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    num_points: int,
) -> DataFrame:
    """Compress each group to at most about ``2 * num_points`` of its values, preserving its total weight exactly.

    The cumulative weight at any value changes by at most half of ``1 / num_points`` of that total.
    """
    weight_below = F.col(f"{weight_col}_below")
    total = F.col(f"{weight_col}_total")
    step = F.greatest(F.floor(total / num_points), F.lit(1))

    def round_to_grid(cumulative: Column) -> Column:
        return F.when(cumulative == total, total).otherwise(
            F.least(F.floor(cumulative / step + 0.5) * step, total)
        )

    rounded_weight = round_to_grid(weight_below + F.col(weight_col)) - round_to_grid(
        weight_below
    )
    reweighted = with_cumulative_weights(
        histogram, keys, value_col, weight_col
    ).withColumn(weight_col, rounded_weight)
    return reweighted.filter(F.col(weight_col) > 0).select(histogram.columns)
