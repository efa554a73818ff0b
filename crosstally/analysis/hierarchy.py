"""Infer which items are totals, and their components, from the reported values alone.

An *observation* is the set of values that one file reports for an area and year. A greedy local search evaluates all
items as candidate totals in parallel. Each iteration runs one aggregation over all observations to score adding or
removing each item, then applies the best move per candidate. Residuals are scored on a log scale, which downweights
bad values and rewards exact matches. The cost of an iteration scales with the number of co-occurring items rather
than the size of the code list, and even rare items can be components.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstally import codes
from crosstally.analysis.gaps import Candidates, tally_matches, tally_moves
from crosstally.analysis.nesting import select_consistent_sums, nest_sums
from crosstally.loads import fao_lines
from crosstally.storage.scratch import materialize
from crosstally.storage.shipping import ship_library

MIN_MATCH_RATIO = 0.25
MIN_MATCHES = 10
# Starting points per total. Several are needed because an unrelated item can be the best first component by chance.
NUM_SEARCH_STARTS = 3

_OBSERVATION_KEYS = ["file_id", "area_code", "year"]
# The search initially penalizes overshooting the total more than any residual, to exclude items that are merely similar
# in magnitude. Once it stalls, it continues without the penalty, which totals with negative components require.
_OVERSHOOT_COST = 40.0
_MIN_GAIN = 1e-3


def discover_hierarchy(
    lines: DataFrame,
    min_matches: int = MIN_MATCHES,
    num_starts: int = NUM_SEARCH_STARTS,
) -> DataFrame:
    """Return one row per total and component, for sums that match at least ``min_matches`` and 25% of observations.

    ``part_level`` is 1 if the component is itself a total, otherwise 2. ``observations`` counts those with a nonzero
    total, and ``agreement`` is the fraction of them in which the components sum to the total.
    """
    observations = materialize(_build_observations(lines))
    match_counts = _count_matches(
        observations, _search_candidate_sums(observations, num_starts)
    )
    supported_sums = match_counts.filter(
        f"matches >= greatest({min_matches}, {MIN_MATCH_RATIO} * observations)"
    )
    totals = materialize(nest_sums(select_consistent_sums(supported_sums)))
    levels = totals.select(
        F.col("total").alias("part_item_code"), F.lit(codes.TOTAL_LEVEL).alias("level")
    )
    return (
        _count_matches(observations, totals)
        .withColumn("part_item_code", F.explode("parts"))
        .join(levels, "part_item_code", "left")
        .select(
            F.col("total").alias("total_item_code"),
            "part_item_code",
            F.coalesce("level", F.lit(codes.COMPONENT_LEVEL))
            .cast("long")
            .alias("part_level"),
            "observations",
            F.try_divide("matches", "observations").alias("agreement"),
        )
    )


def _build_observations(lines: DataFrame) -> DataFrame:
    """Collect each observation's sorted, deduplicated ``items`` and their ``values``. Missing items count as zero."""
    valid_lines = lines.filter(
        fao_lines.is_usable()
        & fao_lines.is_all_gases()
        & (F.abs("value") < float("inf"))
    )
    # Observations are small but compute-heavy, so set the partition count explicitly to prevent AQE from coalescing.
    return (
        valid_lines.repartition(
            int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *_OBSERVATION_KEYS,
        )
        .groupBy(*_OBSERVATION_KEYS, "item_code")
        .agg(F.max("value").alias("value"))
        .groupBy(_OBSERVATION_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("item_code", "value"))).alias(
                "figures"
            )
        )
        .select(
            F.col("figures.item_code").alias("items"),
            F.col("figures.value").alias("values"),
        )
    )


def _aggregate_tallies(
    observations: DataFrame,
    sums: DataFrame,
    tally_fn: Callable,
    tally_schema: str,
    *keys: str,
) -> DataFrame:
    """Apply ``tally_fn`` to all observations and sum its metrics by ``total``, ``parts`` and any extra ``keys``.

    Only the candidate sums are collected to the driver: a few per item code, regardless of the number of observations.
    """
    ship_library(observations.sparkSession)
    # Identify candidates by hash to avoid shuffling the parts arrays during the aggregation.
    sums_with_id = sums.select("total", "parts", F.xxhash64("parts").alias("number"))
    candidates: Candidates = {}
    for total, parts, candidate_id in sums_with_id.collect():
        candidates.setdefault(total, {})[candidate_id] = parts
    tallies = observations.mapInArrow(
        partial(tally_fn, sums=candidates),
        f"total bigint, number bigint, {tally_schema}",
    )
    group_keys = ["total", "number", *keys]
    aggregated = tallies.groupBy(group_keys).agg(
        *(F.sum(name).alias(name) for name in tallies.columns if name not in group_keys)
    )
    return aggregated.join(sums_with_id, ["total", "number"]).drop("number")


def _search_candidate_sums(observations: DataFrame, num_starts: int) -> DataFrame:
    """Run each search until no move lowers its residual cost, and return the final ``total, parts``."""
    items = observations.select(F.explode("items").alias("total")).distinct()
    gain_window = Window.partitionBy("total").orderBy(F.desc("cautious"))
    searches = materialize(
        _score_moves(
            observations,
            materialize(
                items.selectExpr("total", "cast(array() AS array<bigint>) AS parts")
            ),
        )
        .withColumn("place", F.row_number().over(gain_window))
        .filter(F.col("place") <= num_starts)
        .selectExpr(
            "total",
            "array(cautious.item) AS parts",
            "true AS is_cautious",
            "true AS is_active",
        )
    )
    use_penalty = F.col("is_cautious") & (F.col("cautious.gain") > _MIN_GAIN)
    move_item = F.when(use_penalty, F.col("cautious.item")).when(
        F.col("bold.gain") > _MIN_GAIN, F.col("bold.item")
    )
    next_parts = (
        F.when(move_item.isNull(), F.col("parts"))
        .when(F.array_contains("parts", move_item), F.array_remove("parts", move_item))
        .otherwise(F.sort_array(F.array_append("parts", move_item)))
    )
    while not (active_searches := searches.filter("is_active")).isEmpty():
        moves = _score_moves(observations, active_searches).groupBy("total", "parts")
        best_moves = moves.agg(
            F.max("cautious").alias("cautious"), F.max("bold").alias("bold")
        )
        # Deduplicate searches that reach the same candidate sum.
        searches = materialize(
            searches.join(best_moves, ["total", "parts"], "left")
            .select(
                "total",
                next_parts.alias("parts"),
                use_penalty.alias("is_cautious"),
                move_item.alias("item"),
            )
            .groupBy("total", "parts")
            .agg(
                F.bool_or("is_cautious").alias("is_cautious"),
                (F.count("item") > 0).alias("is_active"),
            )
        )
    return searches.filter(F.size("parts") > 0).select("total", "parts")


def _score_moves(observations: DataFrame, sums: DataFrame) -> DataFrame:
    """Score adding or removing each item for each candidate sum.

    ``cautious`` and ``bold`` are ``(gain, item)`` structs, scored with and without the overshoot penalty respectively.
    """

    def build_move(gain: Column) -> Column:
        return F.struct(F.round(F.nanvl(gain, F.lit(0.0)), 4).alias("gain"), "item")

    base_gain = F.col("closed")
    return _aggregate_tallies(
        observations,
        sums,
        tally_moves,
        "item bigint, closed double, mended bigint",
        "item",
    ).select(
        "total",
        "parts",
        build_move(base_gain + _OVERSHOOT_COST * F.col("mended")).alias("cautious"),
        build_move(base_gain).alias("bold"),
    )


def _count_matches(observations: DataFrame, sums: DataFrame) -> DataFrame:
    """For each candidate sum, count the ``observations`` with a nonzero total and the ``matches`` among them."""
    return _aggregate_tallies(
        observations, sums, tally_matches, "observations bigint, matches bigint"
    )
