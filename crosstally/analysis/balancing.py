"""Iteratively adjust component values to match the totals of two overlapping hierarchies.

Balancing one hierarchy unbalances the other, so the algorithm alternates between them. Each (area, year) group
is small and independent. Rows are repartitioned and sorted once, then all sweeps run on Arrow batches that hold
hundreds of groups, which avoids a sort per iteration.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.codes import COMPONENT_LEVEL, TOTAL_LEVEL

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HIERARCHIES = ("ipcc", "fao")
_GROUP_KEYS = ["area_code", "year"]
_RESULT_SCHEMA = "area_code bigint, year bigint, item_code bigint, start_value double, balanced_value double"


def balance_hierarchies(
    fao_data: DataFrame, fao_items: DataFrame, sweeps: int
) -> DataFrame:
    """Return each component's value before and after ``sweeps`` balancing passes over both hierarchies."""
    level_filters = [
        F.col(f"{hierarchy}_category_level").isin(TOTAL_LEVEL, COMPONENT_LEVEL)
        for hierarchy in HIERARCHIES
    ]
    return (
        fao_data.where(F.isnotnull("value"))
        .groupBy(*_GROUP_KEYS, "item_code")
        .agg(F.sum("value").alias("start_value"))
        # Summing duplicates and dropping unmatched items bounds each group by the size of the item dimension.
        .join(
            fao_items.where(F.greatest(*level_filters)).drop("item_name"), "item_code"
        )
        .repartition(*_GROUP_KEYS)
        .sortWithinPartitions(*_GROUP_KEYS)
        .mapInPandas(partial(_balance_batches, sweeps=sweeps), _RESULT_SCHEMA)
    )


def _balance_batches(
    batches: Iterator[pd.DataFrame], sweeps: int
) -> Iterator[pd.DataFrame]:
    """Balance each batch, carrying its last group over because a group can span batch boundaries."""
    carryover_pdf = None
    for batch in batches:
        pdf = pd.concat([carryover_pdf, batch], ignore_index=True)
        is_last_group = (pdf[_GROUP_KEYS] == pdf[_GROUP_KEYS].iloc[-1]).all(axis=1)
        carryover_pdf = pdf[is_last_group]
        if not is_last_group.all():
            yield _balance_rows(pdf[~is_last_group], sweeps)
    if carryover_pdf is not None:
        yield _balance_rows(carryover_pdf, sweeps)


def _balance_rows(pdf: pd.DataFrame, sweeps: int) -> pd.DataFrame:
    values = pdf["start_value"].to_numpy().copy()
    hierarchy_arrays = [
        _build_category_arrays(pdf, hierarchy) for hierarchy in HIERARCHIES
    ]
    for _ in range(sweeps):
        for category_ids, is_part, totals, shares in hierarchy_arrays:
            residuals = totals - np.bincount(category_ids, np.where(is_part, values, 0))
            values += shares * residuals[category_ids]
    is_component = np.any([is_part for _, is_part, _, _ in hierarchy_arrays], axis=0)
    return pdf[[*_GROUP_KEYS, "item_code", "start_value"]].assign(
        balanced_value=values
    )[is_component]


def _build_category_arrays(pdf: pd.DataFrame, hierarchy: str) -> tuple[np.ndarray, ...]:
    """Return per-row category IDs, a component mask, per-category totals and each row's share of the residual."""
    code = pdf[f"{hierarchy}_category_code"]
    level = pdf[f"{hierarchy}_category_level"]
    category_ids = (
        pdf.groupby([*_GROUP_KEYS, code], dropna=False, sort=False).ngroup().to_numpy()
    )
    is_part = (level == COMPONENT_LEVEL).to_numpy()
    is_total = ((level == TOTAL_LEVEL) & code.notna()).to_numpy()
    start_values = pdf["start_value"].to_numpy()

    has_total = np.bincount(category_ids, is_total)[category_ids] > 0
    weights = np.where(is_part & has_total, np.abs(start_values), 0)
    shares = np.divide(
        weights,
        np.bincount(category_ids, weights)[category_ids],
        out=np.zeros_like(weights),
        where=weights > 0,
    )
    return (
        category_ids,
        is_part,
        np.bincount(category_ids, np.where(is_total, start_values, 0)),
        shares,
    )
