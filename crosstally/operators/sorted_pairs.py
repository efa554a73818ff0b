"""Exact order statistics over all matching pairs of two tables, without generating the pairs.

A pair's measure must be non-null and monotonic in the left value. With the left values sorted, the measures of one
right value against a range of them are then bounded by the measures at the range's endpoints. Only ranges that could
still affect the result are split further, which takes a logarithmic number of iterations of about m + n rows each.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.operators.joins import join_null_safe
from crosstally.operators.ordered import with_cumulative_weights
from crosstally.storage.scratch import materialize

PIECES_PER_CUT = 32


class SortedPairs:
    """The pairs from joining two tables on ``keys``, each with a ``value`` column. ``measure`` takes two column names.

    ``stretches`` represents all pairs as ranges: each row has the join keys, the number of ``pairs``, and their
    minimum (``least``) and maximum (``most``) measure.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        measure: Callable[[str, str], Column],
    ):
        self.keys, self.measure = list(keys), measure
        left_counts = left.groupBy(*keys, "value").agg(
            F.count("*").alias("rows"), F.lit(1).alias("values")
        )
        self._left = materialize(
            with_cumulative_weights(left_counts, keys, "value", "rows", "values")
        )
        full_ranges = self._left.filter("values_below = 0").selectExpr(
            *keys, "0L AS first", "values_total - 1 AS last"
        )
        right_counts = right.groupBy(*keys, F.col("value").alias("right_value")).agg(
            F.count("*").alias("right_rows")
        )
        self.stretches = materialize(
            self._measured(join_null_safe(right_counts, full_ranges, keys))
        )

    def median(self, group_cols: Sequence[str]) -> DataFrame:
        """Return the pair count ``n`` and the ``median`` measure grouped by ``group_cols``, a subset of the keys."""
        return self._median(self.stretches, group_cols, F.col("least"), F.col("most"))

    def median_deviation(
        self, medians: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        """Add ``mad``, the median absolute deviation, to the result of :meth:`median`."""
        above = F.col("least") - F.col("centre")
        below = F.col("centre") - F.col("most")
        with_median = join_null_safe(
            self.stretches,
            medians.select(*group_cols, F.col("median").alias("centre")),
            group_cols,
        )
        min_dev = F.greatest(above, below, F.lit(0.0))
        max_dev = F.greatest(F.abs(above), F.abs(below))
        deviations = self._median(with_median, group_cols, min_dev, max_dev).select(
            *group_cols, F.col("median").alias("mad")
        )
        return join_null_safe(medians, deviations, group_cols)

    def resolve(self, ranges: DataFrame, is_candidate: Column) -> DataFrame:
        """Split ranges matching ``is_candidate`` until each has a single measure, pruning non-matching subranges."""
        is_unresolved = F.col("least") < F.col("most")
        while (
            not (ranges := materialize(ranges.filter(is_candidate)))
            .filter(is_unresolved)
            .isEmpty()
        ):
            ranges = ranges.filter(~is_unresolved).unionByName(
                self._cut(ranges.filter(is_unresolved))
            )
        return ranges

    def _median(
        self, ranges: DataFrame, group_cols: Sequence[str], low: Column, high: Column
    ) -> DataFrame:
        """Compute the exact median per group by iteratively narrowing its bounds.

        The lower median of ``low`` and the upper median of ``high`` bound both true middle values. A range outside
        these bounds is only counted as below or above from then on.
        """
        group_cols = list(group_cols)
        midpoint_offset = 2 * (F.col("pairs_below") + F.col("pairs")) - F.col(
            "pairs_total"
        )
        value = F.col("value")
        resolved = ranges.select(*group_cols, low.alias("value"), "pairs").limit(0)
        while True:
            endpoints = (
                ranges.select(
                    *group_cols,
                    F.posexplode(F.array(low, high)).alias("end", "value"),
                    "pairs",
                )
                .unionByName(resolved.withColumn("end", F.explode(F.lit([0, 1]))))
                .groupBy(*group_cols, "end", "value")
                .agg(F.sum("pairs").alias("pairs"))
            )
            bounds = materialize(
                with_cumulative_weights(
                    endpoints, [*group_cols, "end"], "value", "pairs"
                )
                .groupBy(group_cols)
                .agg(
                    F.max("pairs_total").alias("n"),
                    F.min(
                        F.when((F.col("end") == 0) & (midpoint_offset >= 0), value)
                    ).alias("floor"),
                    F.min(
                        F.when((F.col("end") == 1) & (midpoint_offset > 0), value)
                    ).alias("ceiling"),
                )
            )
            resolved_value = (
                F.when(high < F.col("floor"), float("-inf"))
                .when(low > F.col("ceiling"), float("inf"))
                .when(low == high, low)
            )
            classified = join_null_safe(ranges, bounds, group_cols).withColumn(
                "value", resolved_value
            )
            unresolved = classified.filter(value.isNull()).select(ranges.columns)
            if unresolved.isEmpty():
                return bounds.select(
                    *group_cols,
                    "n",
                    ((F.col("floor") + F.col("ceiling")) / 2).alias("median"),
                )
            all_resolved = resolved.unionByName(
                classified.filter(value.isNotNull()).select(resolved.columns)
            )
            resolved = materialize(
                all_resolved.groupBy(*group_cols, "value").agg(
                    F.sum("pairs").alias("pairs")
                )
            )
            ranges = materialize(self._cut(unresolved))

    def _cut(self, ranges: DataFrame) -> DataFrame:
        subranges = (
            ranges.withColumn(
                "step", F.expr(f"(last - first) DIV {PIECES_PER_CUT} + 1")
            )
            .withColumn("first", F.explode(F.sequence("first", "last", "step")))
            .withColumn("last", F.expr("least(last, first + step - 1)"))
        )
        return self._measured(subranges.drop("step", "least", "most", "pairs"))

    def _measured(self, ranges: DataFrame) -> DataFrame:
        first_values = self._left.selectExpr(
            *self.keys, "values_below AS first", "value AS first_value", "rows_below"
        )
        last_values = self._left.selectExpr(
            *self.keys,
            "values_below AS last",
            "value AS last_value",
            "rows_below + rows AS rows_through",
        )
        endpoint_measures = [
            self.measure(endpoint, "right_value")
            for endpoint in ("first_value", "last_value")
        ]
        return join_null_safe(
            join_null_safe(ranges, first_values, [*self.keys, "first"]),
            last_values,
            [*self.keys, "last"],
        ).select(
            *ranges.columns,
            F.least(*endpoint_measures).alias("least"),
            F.greatest(*endpoint_measures).alias("most"),
            F.expr("(rows_through - rows_below) * right_rows").alias("pairs"),
        )
