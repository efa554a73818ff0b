"""Tests for the aggregations used to infer the components of totals, using synthetic values."""

from collections import Counter
from math import copysign, log
from random import Random

import pyarrow as pa
import pytest

from crosstally.analysis import hierarchy
from crosstally.analysis.gaps import MATCH_TOLERANCE, tally_matches, tally_moves
from tests.making import create_df

SUMS = {1: {10: [], 11: [2, 3]}, 4: {12: [1, 9]}, 8: {13: [1]}}


def test_batch_aggregates_match_scalar_reference():
    rng = Random(5)
    observations = [
        {
            item: float(rng.randint(-3, 3))
            for item in sorted(rng.sample(range(7), rng.randint(1, 6)))
        }
        for _ in range(4500)
    ]
    expected = Counter()
    for item_values in observations:
        for total in (total for total in SUMS if item_values.get(total)):
            sign = copysign(1, item_values[total])
            for candidate_id, components in SUMS[total].items():
                residual = item_values[total] - sum(
                    item_values.get(component, 0) for component in components
                )
                expected["observations", candidate_id, None] += 1
                expected["matches", candidate_id, None] += (
                    abs(residual) <= MATCH_TOLERANCE
                )
                for item in item_values.keys() - {total}:
                    new_residual = (
                        residual + item_values[item]
                        if item in components
                        else residual - item_values[item]
                    )
                    expected["closed", candidate_id, item] += log(
                        (abs(residual) + MATCH_TOLERANCE)
                        / (abs(new_residual) + MATCH_TOLERANCE)
                    )
                    expected["mended", candidate_id, item] += (
                        residual * sign < -MATCH_TOLERANCE
                    ) - (new_residual * sign < -MATCH_TOLERANCE)

    batch = pa.RecordBatch.from_pylist(
        [
            {"items": [*observation], "values": [*observation.values()]}
            for observation in observations
        ]
    )
    actual = Counter()
    for result_batch in (*tally_moves([batch], SUMS), *tally_matches([batch], SUMS)):
        for row in result_batch.to_pylist():
            for metric in row.keys() - {"total", "number", "item"}:
                actual[metric, row["number"], row.get("item")] += row[metric]
    assert dict(actual) == pytest.approx(dict(expected))


def test_scoring_moves_does_not_explode_item_pairs(spark):
    observations_df = create_df(
        spark,
        "items array<long>, values array<double>",
        [([1, 2], [3.0, 3.0]), ([1], [1.0])],
    )
    moves_df = hierarchy._score_moves(
        observations_df, create_df(spark, "total long, parts array<long>", [(1, [])])
    )
    assert [row.bold.item for row in moves_df.collect()] == [2]
    assert "Generate" not in moves_df._jdf.queryExecution().executedPlan().toString()
