"""Incremental refresh of the yearly comparison as exports are merged.

Rows are recomputed per country: revising one year affects the moving averages of adjacent years and all later
running totals, but no other country.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.functions.measures import nan_to_null
from crosstally.loads import fao
from crosstally.loads.target import create_if_absent, merge_into_target
from crosstally.models import core, staging
from crosstally.operators.merge import UPDATED_AT, UPDATED_VIA
from crosstally.session import run_concurrently
from crosstally.storage.files import Location
from crosstally.storage.scratch import materialize
from crosstally.storage.warehouse import Layer
from crosstally.workspace import Workspace

TABLE = "datasets_comparison"


class IncrementalComparison:
    """Materialized comparison table, where ``refreshed_at`` is the timestamp of a country's latest archived export.

    Each table version records the input versions it was built from, so a refresh also picks up changed dimensions
    and changes that other jobs have made to the fact tables.
    """

    def __init__(self, workspace: Workspace):
        self.work = workspace
        self.facts = create_if_absent(
            workspace, fao.ARCHIVE_RULE, workspace.supplied_path("fao_data")
        )
        self.table = workspace.warehouse.table(
            Layer.LIVE, TABLE, bucket_by="country_code"
        )
        self._catch_up()
        self._register()

    def merge(self, staged_df: DataFrame) -> None:
        """Upsert one batch into the FAO table and recompute the affected countries. Idempotent."""
        self._catch_up()
        affected_countries, _ = run_concurrently(
            self.work.spark,
            lambda: self._countries_of(staged_df),
            lambda: merge_into_target(self.work, staged_df, fao.ARCHIVE_RULE),
        )
        self._refresh(affected_countries)
        self._register()

    def _catch_up(self) -> None:
        """Refresh the countries in changed FAO buckets, or rebuild the whole table if any other input changed."""
        snapshot = self.table.snapshot()
        inputs = self._inputs()
        fact_snapshot = self.facts.snapshot()
        if not (
            snapshot
            and snapshot.built_from
            and snapshot.built_from["others"] == inputs["others"]
        ):
            comparison_df = self._compare(
                self._cw_totals(), self.facts.read(), self.work["countries"]
            )
            self.table.replace(comparison_df, inputs)
        elif changed_buckets := {
            n
            for n, folder in fact_snapshot.folders.items()
            if folder != snapshot.built_from["fao"].get(str(n))
        }:
            self._refresh(
                self._countries_of(fact_snapshot.read(self.work.spark, changed_buckets))
            )

    def _inputs(self) -> dict:
        supplied_path = self.work.supplied_path("fao_data")
        fingerprints = [
            self.work.fingerprint(name)
            for name in ("cw_data", "cw_items", "fao_items", "countries")
        ]
        return {
            "others": [
                *fingerprints,
                supplied_path
                and Location(self.work.spark, supplied_path).fingerprint(),
            ],
            "fao": self.facts.snapshot().folders,
        }

    def _countries_of(self, df: DataFrame) -> DataFrame:
        return materialize(self._category_totals(df).select("country_code").distinct())

    def _refresh(self, country_codes: DataFrame) -> None:
        countries = self.work["countries"].join(
            country_codes.toDF("iso_alpha3_code"), "iso_alpha3_code", "left_semi"
        )
        cw_totals = self._cw_totals().join(country_codes.toDF("iso_code3"), "iso_code3")
        fao_data = self.facts.read_buckets(
            countries.withColumnRenamed("m49_code", "area_code")
        )
        self.table.replace_keys(
            self._compare(cw_totals, fao_data, countries), country_codes, self._inputs()
        )

    def _compare(
        self, cw_totals: DataFrame, fao_data: DataFrame, countries: DataFrame
    ) -> DataFrame:
        fao_totals = staging.get_fao_totals(
            nan_to_null(fao_data), self.work["fao_items"], countries
        )
        # Derive refreshed_at from the merged table, not the batch, so it does not depend on batch boundaries.
        archived_totals = self._category_totals(
            fao_data.filter(F.col(UPDATED_VIA) == fao.ARCHIVE_RULE.channel)
        )
        refresh_times = archived_totals.groupBy("country_code").agg(
            F.max(UPDATED_AT).alias("refreshed_at")
        )
        return core.build_yearly_comparison(
            staging.yearly_totals(cw_totals, fao_totals)
        ).join(refresh_times, "country_code", "left")

    def _cw_totals(self) -> DataFrame:
        return staging.get_cw_totals(self.work["cw_data"], self.work["cw_items"])

    def _category_totals(self, df: DataFrame) -> DataFrame:
        totals = df.join(
            staging.filter_category_totals(self.work["fao_items"]),
            "item_code",
            "left_semi",
        )
        return staging.with_country_code(totals, self.work["countries"])

    def _register(self) -> None:
        self.work.warehouse.register(Layer.LIVE, TABLE, self.table.snapshot())


def split_by_upload_time(staged_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split staged rows into ``num_batches`` equal-length intervals of upload time, earliest first."""
    if num_batches < 1:
        raise ValueError("At least one run is needed.")
    upload_time = F.col(UPDATED_AT)
    min_ts, max_ts = staged_df.agg(
        F.unix_micros(F.min(upload_time)), F.unix_micros(F.max(upload_time))
    ).first()
    if min_ts is None:
        return []
    bounds = [
        F.timestamp_micros(F.lit(min_ts + (max_ts + 1 - min_ts) * i // num_batches))
        for i in range(num_batches + 1)
    ]
    return [
        staged_df.filter((upload_time >= start) & (upload_time < end))
        for start, end in pairwise(bounds)
    ]
